"""Household usage: daily energy, typical-day patterns, tariffs and bills.

Resolved readings arrive clustered by (connection, date), so daily totals
need no further shuffle.  Per-connection steps work on daily rows, at most a
year of them per connection, so a connection with many meters never lands
whole in one task.  Quantiles are exact; each group holds one value per day.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridspan.functions import day_name, is_weekend, round_half_even, season
from gridspan.functions.periods import period_label
from gridspan.operators.lowess import lowess
from gridspan.operators.timeseries import day_slice, iqr_filter, trailing_year
from gridspan.plans.ingest import (
    daily_weather,
    latest_edits,
    long_carbon,
    readings_at_nodes,
    resolve_prices,
    resolve_readings,
    tariff_plans,
    tariff_rates,
    with_spot_price,
)
from gridspan.session import write_table
from gridspan.sources.raw import RawTables

SLOT = ["season", "is_weekend", "period"]
DAY_TYPES = ["season", "is_weekend"]
# Offered free-hour starts (1-based periods).
FREE_HOUR_STARTS = tuple(range(1, 14)) + tuple(range(19, 34)) + tuple(range(43, 48))


@dataclass(frozen=True)
class PatternParams:
    pattern_q: float = 0.60
    day_lo_q: float = 0.25
    day_hi_q: float = 0.75
    carbon_q: float = 0.35
    carbon_since: int = 2022
    projection_year: int = 2022


def round3(c):
    return round_half_even(c, 3)


# --------------------------------------------------------------------------
# Daily energy
# --------------------------------------------------------------------------


def day_totals(readings: DataFrame) -> DataFrame:
    """Per connection and date: total kWh (0 if all null), max, min, non-null count."""
    return readings.groupBy("icp", "read_date").agg(
        F.coalesce(F.sum("kwh"), F.lit(0.0)).alias("total_kwh"),
        F.max("kwh").alias("max_kwh"),
        F.min("kwh").alias("min_kwh"),
        F.count("kwh").alias("periods"),
    )


def daily_usage_of(readings: DataFrame) -> DataFrame:
    """Daily kWh per connection over its trailing year, with day name and type."""
    daily = trailing_year(day_totals(readings), ["icp"], "read_date")
    return daily.select(
        "icp",
        "read_date",
        F.col("total_kwh").alias("daily_kwh"),
        day_name("read_date").alias("day_name"),
        is_weekend("read_date").alias("is_weekend"),
    )


def typical_days_of(readings: DataFrame, params: PatternParams = PatternParams()) -> DataFrame:
    """Readings (all periods) of each connection's ordinary days.

    Ordinary days of the trailing year have a total within the connection-season's
    quartile bounds.  Each day travels as one row with its at most 50 readings, so
    the readings are resolved once and stay clustered by connection.
    """
    days = readings.groupBy("icp", "read_date").agg(
        F.coalesce(F.sum("kwh"), F.lit(0.0)).alias("daily_kwh"),
        F.collect_list(F.struct("period", "kwh")).alias("readings"),
    )
    recent = trailing_year(days, ["icp"], "read_date").withColumns(
        {"season": season("read_date"), "is_weekend": is_weekend("read_date")}
    )
    ordinary = iqr_filter(recent, ["icp", "season"], "daily_kwh", params.day_lo_q, params.day_hi_q)
    return ordinary.select("icp", "season", "is_weekend", "read_date", F.inline("readings"))


def load_pattern_of(typical: DataFrame, params: PatternParams = PatternParams()) -> DataFrame:
    """Per connection and slot: 60th percentile, min and max kWh, rounded to 3 places."""
    values = typical.where(F.col("kwh").isNotNull() & F.col("period").between(1, 48))
    slots = values.groupBy("icp", *SLOT).agg(
        round3(F.percentile("kwh", params.pattern_q)).alias("pattern_kwh"),
        round3(F.min("kwh")).alias("min_kwh"),
        round3(F.max("kwh")).alias("max_kwh"),
    )
    day = Window.partitionBy("icp", *DAY_TYPES)
    return slots.withColumn("day_total_kwh", F.sum("pattern_kwh").over(day))


def carbon_pattern_of(carbon: DataFrame, params: PatternParams = PatternParams()) -> DataFrame:
    """Per season, day type and period: 35th percentile, min and max g/kWh."""
    import datetime as dt

    values = carbon.where(
        (F.col("trading_date") >= F.lit(dt.date(params.carbon_since, 1, 1)))
        & F.col("period").between(1, 48)
        & F.col("g_per_kwh").isNotNull()
    )
    return values.groupBy(
        season("trading_date").alias("season"),
        is_weekend("trading_date").alias("is_weekend"),
        "period",
    ).agg(
        round3(F.percentile("g_per_kwh", params.carbon_q)).alias("ci_p35"),
        round3(F.min("g_per_kwh")).alias("ci_min"),
        round3(F.max("g_per_kwh")).alias("ci_max"),
    )


def priced_pattern_of(
    pattern: DataFrame, rates: DataFrame, plans: list[str], carbon_pat: DataFrame
) -> DataFrame:
    """Every pattern slot under every plan, with the slot's rate and intensity.

    ``plans`` comes from the sheet's columns, so each slot is fanned out by a
    generator; rates (plans x 96 slots) and the carbon pattern (192 slots) are
    bounded by their definitions and broadcast.
    """
    fanned = pattern.select(
        "icp", *SLOT, "pattern_kwh", F.explode(F.array(*[F.lit(p) for p in plans])).alias("plan_id")
    )
    return (
        fanned.join(F.broadcast(rates), ["plan_id", "is_weekend", "period"], "left")
        .join(
            F.broadcast(carbon_pat.select(*SLOT, F.col("ci_p35").alias("ci_g_per_kwh"))),
            SLOT,
            "left",
        )
        .select(
            "icp",
            "plan_id",
            *SLOT,
            "pattern_kwh",
            "rate_kwh",
            "ci_g_per_kwh",
            F.col("pattern_kwh").alias("proposal_kwh"),
        )
    )


def apply_proposal_of(
    priced: DataFrame, edits: DataFrame | None, free_start: int | None = None
) -> DataFrame:
    """Overlay the latest edits on the priced pattern; mark the free hour unbilled."""
    if free_start is not None and free_start not in FREE_HOUR_STARTS:
        raise ValueError(f"free hour start {free_start} is not an offered start")
    out = priced.drop("proposal_kwh")
    if edits is not None:
        out = out.join(
            latest_edits(edits).withColumnRenamed("proposal_kwh", "_edit"),
            ["icp", *SLOT],
            "left",
        )
        proposal = F.coalesce(F.col("_edit"), F.col("pattern_kwh"))
    else:
        proposal = F.col("pattern_kwh")
    if free_start is None:
        billable = F.lit(1)
    else:
        billable = F.when(F.col("period").between(free_start, free_start + 1), 0).otherwise(1)
    return out.select(
        "icp",
        "plan_id",
        *SLOT,
        "pattern_kwh",
        proposal.alias("proposal_kwh"),
        "rate_kwh",
        "ci_g_per_kwh",
        billable.cast("int").alias("billable"),
    )


def typical_day_cost_of(proposed: DataFrame) -> DataFrame:
    """Cost and kg of the typical day per connection, plan, season and day type."""

    def total(expr):
        return F.coalesce(F.sum(expr), F.lit(0.0))

    return proposed.groupBy("icp", "plan_id", *DAY_TYPES).agg(
        total(F.col("rate_kwh") * F.col("pattern_kwh") * F.col("billable")).alias("pattern_cost"),
        total(F.col("rate_kwh") * F.col("proposal_kwh") * F.col("billable")).alias(
            "proposal_cost"
        ),
        total(F.col("ci_g_per_kwh") * F.col("pattern_kwh") / 1000).alias("pattern_kg"),
        total(F.col("ci_g_per_kwh") * F.col("proposal_kwh") / 1000).alias("proposal_kg"),
        (total(F.col("pattern_kwh")) - total(F.col("proposal_kwh"))).alias("unallocated_kwh"),
    )


def calendar_counts(years: DataFrame) -> DataFrame:
    """Days per season and day type for each year in ``years`` (column ``year``)."""
    dates = years.select(
        "year",
        F.explode(
            F.sequence(F.make_date("year", F.lit(1), F.lit(1)), F.make_date("year", F.lit(12), F.lit(31)))
        ).alias("d"),
    )
    return dates.groupBy(
        "year", season("d").alias("season"), is_weekend("d").alias("is_weekend")
    ).agg(F.count(F.lit(1)).alias("days"))


def annual_projection(day_costs: DataFrame, counts: DataFrame) -> DataFrame:
    """Yearly cost and kg: typical days weighted by the year's day counts."""
    weighted = day_costs.join(F.broadcast(counts.select(*DAY_TYPES, "days")), DAY_TYPES, "left")
    n = F.coalesce(F.col("days"), F.lit(0))
    return weighted.groupBy("icp", "plan_id").agg(
        F.sum(F.col("pattern_cost") * n).alias("annual_pattern_cost"),
        F.sum(F.col("proposal_cost") * n).alias("annual_proposal_cost"),
        F.sum(F.col("pattern_kg") * n).alias("annual_pattern_kg"),
        F.sum(F.col("proposal_kg") * n).alias("annual_proposal_kg"),
        F.count(F.lit(1)).cast("int").alias("day_types"),
    )


# --------------------------------------------------------------------------
# Jobs
# --------------------------------------------------------------------------


def _readings(t: RawTables) -> DataFrame:
    return resolve_readings(t.interval_reads).rows


def daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily energy per connection over its trailing year."""
    return daily_usage_of(_readings(RawTables(spark, data_dir)))


def typical_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of each connection's ordinary days."""
    return typical_days_of(_readings(RawTables(spark, data_dir)))


def load_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical half-hourly load per connection, season and day type."""
    return load_pattern_of(typical_days_of(_readings(RawTables(spark, data_dir))))


def approx_load_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical load for very many connections.

    A slot's group holds one value per ordinary day (at most a season), so
    the exact percentile's state is bounded however many connections there
    are, and Spark spills the aggregate when groups outgrow memory.  It meets
    any approximate-quantile rank bound with zero error.
    """
    return load_pattern_of(typical_days_of(_readings(RawTables(spark, data_dir))))


def carbon_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical grid intensity per season, day type and period since 2022."""
    return carbon_pattern_of(long_carbon(RawTables(spark, data_dir).carbon_intensity))


def _priced(t: RawTables, params: PatternParams = PatternParams()) -> DataFrame:
    pattern = load_pattern_of(typical_days_of(_readings(t), params), params)
    rates = tariff_rates(t.tariff_sheet).rows
    carbon_pat = carbon_pattern_of(long_carbon(t.carbon_intensity), params)
    return priced_pattern_of(pattern, rates, tariff_plans(t.tariff_sheet), carbon_pat)


def priced_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each connection's typical-day slots under every plan."""
    return _priced(RawTables(spark, data_dir))


def apply_proposal(spark: SparkSession, data_dir: str, free_start: int | None = None) -> DataFrame:
    """Users' latest edits over the priced pattern, with the free hour unbilled."""
    t = RawTables(spark, data_dir)
    return apply_proposal_of(_priced(t), t.shift_requests, free_start)


def typical_day_cost(
    spark: SparkSession, data_dir: str, free_start: int | None = None
) -> DataFrame:
    """Cost and carbon of each connection's typical day per plan and day type."""
    t = RawTables(spark, data_dir)
    return typical_day_cost_of(apply_proposal_of(_priced(t), t.shift_requests, free_start))


def _projection(
    t: RawTables, edits: DataFrame | None, free_start: int | None, params: PatternParams
) -> tuple[DataFrame, DataFrame]:
    priced = _priced(t, params)
    proposed = apply_proposal_of(priced, edits, free_start)
    spark = t.spark
    counts = calendar_counts(
        spark.range(1).select(F.lit(params.projection_year).alias("year"))
    )
    return annual_projection(typical_day_cost_of(proposed), counts), priced


def household_bill_projection(
    spark: SparkSession,
    data_dir: str,
    free_start: int | None = None,
    params: PatternParams = PatternParams(),
) -> DataFrame:
    """Yearly bill and carbon per connection and plan, pattern and proposal; written."""
    t = RawTables(spark, data_dir)
    projection, _ = _projection(t, t.shift_requests, free_start, params)
    return write_table(projection, "bill_projection")


def cheapest_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheapest eligible plan per connection and the saving against its own plan.

    A plan is eligible when every slot of the connection's pattern has a rate.
    Eligibility is counted in the same aggregates as the yearly cost, so the
    pattern pipeline runs once.
    """
    t = RawTables(spark, data_dir)
    params = PatternParams()
    proposed = apply_proposal_of(_priced(t, params), None, None)
    day_costs = proposed.groupBy("icp", "plan_id", *DAY_TYPES).agg(
        F.coalesce(F.sum(F.col("rate_kwh") * F.col("pattern_kwh") * F.col("billable")), F.lit(0.0)).alias(
            "pattern_cost"
        ),
        F.count(F.when(F.col("rate_kwh").isNull(), 1)).alias("_missing"),
    )
    counts = calendar_counts(spark.range(1).select(F.lit(params.projection_year).alias("year")))
    weighted = day_costs.join(F.broadcast(counts.select(*DAY_TYPES, "days")), DAY_TYPES, "left")
    n = F.coalesce(F.col("days"), F.lit(0))
    costs = (
        weighted.groupBy("icp", "plan_id")
        .agg(
            F.sum(F.col("pattern_cost") * n).alias("annual_pattern_cost"),
            F.sum("_missing").alias("_missing"),
        )
        .where(F.col("_missing") == 0)
        .select("icp", "plan_id", "annual_pattern_cost")
    )
    # A connection's costs, one per plan, stay on one row, so its own plan's is found without another pass.
    by_plan = costs.groupBy("icp").agg(
        F.min(F.struct("annual_pattern_cost", "plan_id")).alias("_best"),
        F.map_from_entries(F.collect_list(F.struct("plan_id", "annual_pattern_cost"))).alias("_costs"),
    )
    own = t.icp_registry.select("icp", F.col("plan_id").alias("own_plan_id"))
    own_cost = F.try_element_at("_costs", F.col("own_plan_id"))
    return by_plan.join(own, "icp", "left").select(
        "icp",
        F.col("_best.plan_id").alias("best_plan_id"),
        F.col("_best.annual_pattern_cost").alias("best_cost"),
        "own_plan_id",
        own_cost.alias("own_cost"),
        (own_cost - F.col("_best.annual_pattern_cost")).alias("saving"),
    )


def calendar_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days per season and day type in each year the meter reads cover."""
    years = (
        RawTables(spark, data_dir)
        .interval_reads.select(F.year("read_date").alias("year"))
        .where(F.col("year").isNotNull())
        .distinct()
    )
    return calendar_counts(years).select(
        F.col("year").cast("int").alias("year"), "season", "is_weekend", "days"
    )


def day_interval_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per connection and day: total, largest, smallest kWh and periods read."""
    return day_totals(_readings(RawTables(spark, data_dir)))


def household_day_detail(spark: SparkSession, data_dir: str, day: dt.date | str = "latest") -> DataFrame:
    """One day of each connection by half-hour, with the day's total, largest and smallest energy.

    ``day`` is a date or ``'latest'``, each connection's own last day with
    readings.  Half-hours without a reading give no row.
    """
    chosen = day_slice(_readings(RawTables(spark, data_dir)), day, ["icp"], "read_date")
    whole_day = Window.partitionBy("icp", "read_date")
    return chosen.select(
        "icp",
        "read_date",
        "period",
        period_label("period").alias("period_label"),
        "kwh",
        F.coalesce(F.sum("kwh").over(whole_day), F.lit(0.0)).alias("day_total_kwh"),
        F.max("kwh").over(whole_day).alias("day_max_kwh"),
        F.min("kwh").over(whole_day).alias("day_min_kwh"),
    )


def series_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per connection: first and last date, smallest positive and largest kWh."""
    r = _readings(RawTables(spark, data_dir))
    return r.groupBy("icp").agg(
        F.min("read_date").alias("first_date"),
        F.max("read_date").alias("last_date"),
        F.min(F.when(F.col("kwh") > 0, F.col("kwh"))).alias("min_positive_kwh"),
        F.max("kwh").alias("max_kwh"),
    )


def regional_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily temperatures averaged over all stations' report lines."""
    from gridspan.plans.grid import regional_weather

    return regional_weather(RawTables(spark, data_dir))


def usage_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily energy beside the temperatures at the connection's station."""
    t = RawTables(spark, data_dir)
    usage = daily_usage_of(_readings(t)).select("icp", "read_date", "daily_kwh")
    # A connection's year stays on one row, so the readings are resolved once.
    years = usage.groupBy("icp").agg(
        F.max("read_date").alias("_last"),
        F.map_from_entries(F.collect_list(F.struct("read_date", "daily_kwh"))).alias("_usage"),
    )
    station = t.icp_registry.select("icp", "station")
    days = (
        years.join(station, "icp", "left")
        .select("icp", "station", "_usage", F.explode(F.sequence(F.date_sub("_last", 364), F.col("_last"))).alias("obs_date"))
        .select("icp", "station", "obs_date", F.col("_usage")[F.col("obs_date")].alias("daily_kwh"))
    )
    # Daily energy is never null, so a null is a day without readings.
    weather = daily_weather(t.weather_lines).rows.withColumn("_w", F.lit(True))
    out = days.join(weather, ["station", "obs_date"], "left").where(F.col("daily_kwh").isNotNull() | F.col("_w").isNotNull())
    return out.select("icp", "obs_date", "daily_kwh", "tmin_c", "tavg_c", "tmax_c")


def weather_response_of(days: DataFrame, normals: DataFrame) -> DataFrame:
    """How each connection's daily energy follows the temperature, and its use at a normal one.

    ``days`` has icp, daily_kwh and tavg_c; a day counts if both are known.
    ``normals`` has normal_tavg_c per icp.  The straight line needs three days and two
    different temperatures; without them its columns are null.
    """
    energy, warmth = F.col("daily_kwh"), F.col("tavg_c")
    both = energy.isNotNull() & warmth.isNotNull()
    x, y = F.when(both, warmth), F.when(both, energy)
    fitted = days.groupBy("icp").agg(
        F.count(x).alias("days"),
        F.avg(y).alias("mean_daily_kwh"),
        F.avg(x).alias("_mean_x"),
        ((F.count(x) >= 3) & (F.min(x) < F.max(x))).alias("_line"),
        (F.min(y) < F.max(y)).alias("_varied"),
        F.covar_pop(y, x).alias("_covariance"),
        F.var_pop(x).alias("_var_x"),
        F.var_pop(y).alias("_var_y"),
    )
    slope = F.when(F.col("_line"), F.try_divide("_covariance", "_var_x"))
    return fitted.join(normals, "icp", "left").select(
        "icp",
        "days",
        "mean_daily_kwh",
        slope.alias("kwh_per_degree"),
        F.when(F.col("_line") & F.col("_varied"), F.try_divide(slope * F.col("_covariance"), "_var_y")).alias("r_squared"),
        "normal_tavg_c",
        (F.col("mean_daily_kwh") + slope * (F.col("normal_tavg_c") - F.col("_mean_x"))).alias("normal_daily_kwh"),
    )


def weather_normalised_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily energy per degree, and at the long-run mean temperature of each connection's station."""
    t = RawTables(spark, data_dir)
    stations = daily_weather(t.weather_lines).rows.groupBy("station").agg(F.avg("tavg_c").alias("normal_tavg_c"))
    normals = t.icp_registry.select("icp", "station").join(stations, "station").select("icp", "normal_tavg_c")
    return weather_response_of(usage_with_weather(spark, data_dir), normals)


def usage_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robust LOWESS trend of each connection's trailing-year daily energy."""
    usage = daily_usage_of(_readings(RawTables(spark, data_dir))).select(
        "icp", F.datediff("read_date", F.lit("1970-01-01")).alias("day"), "read_date", "daily_kwh"
    )
    fitted = lowess(usage, ["icp"], "day", "daily_kwh", out="trend_kwh", frac=0.08, iterations=3)
    return fitted.select(
        "icp", F.date_add(F.lit("1970-01-01"), F.col("day")).alias("read_date"), "daily_kwh", "trend_kwh"
    )


# --------------------------------------------------------------------------
# Actual readings against carbon, tariffs and spot prices
# --------------------------------------------------------------------------


def meter_emissions_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly kWh and grid carbon per connection from actual half-hourly reads.

    Long carbon is one row per date and period, bounded by the calendar, so
    it is broadcast to the readings.
    """
    t = RawTables(spark, data_dir)
    carbon = long_carbon(t.carbon_intensity).select(
        F.col("trading_date").alias("read_date"), "period", "g_per_kwh"
    )
    joined = _readings(t).join(F.broadcast(carbon), ["read_date", "period"], "left")
    matched = F.col("g_per_kwh").isNotNull()
    return joined.groupBy("icp", F.year("read_date").cast("int").alias("year")).agg(
        F.coalesce(F.sum("kwh"), F.lit(0.0)).alias("kwh_total"),
        F.coalesce(F.sum(F.when(matched, F.col("kwh") * F.col("g_per_kwh") / 1000)), F.lit(0.0)).alias(
            "kg"
        ),
        F.coalesce(F.sum(F.when(~matched, F.col("kwh"))), F.lit(0.0)).alias("unmatched_kwh"),
    )


def actual_bill_on_tariff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly energy charge per connection on its own plan, from actual reads."""
    t = RawTables(spark, data_dir)
    plans = t.icp_registry.where(F.col("plan_id").isNotNull()).select("icp", "plan_id")
    rates = tariff_rates(t.tariff_sheet).rows
    joined = (
        _readings(t)
        .join(plans, "icp")
        .withColumn("is_weekend", is_weekend("read_date"))
        .join(F.broadcast(rates), ["plan_id", "is_weekend", "period"], "left")
    )
    priced = F.col("rate_kwh").isNotNull()
    return joined.groupBy("icp", F.year("read_date").cast("int").alias("year"), "plan_id").agg(
        F.coalesce(F.sum("kwh"), F.lit(0.0)).alias("kwh_total"),
        F.coalesce(F.sum(F.when(priced, F.col("kwh") * F.col("rate_kwh"))), F.lit(0.0)).alias("cost"),
        F.coalesce(F.sum(F.when(~priced, F.col("kwh"))), F.lit(0.0)).alias("unpriced_kwh"),
    )


def spot_exposure_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly cost per connection had its load been bought at its node's spot price."""
    t = RawTables(spark, data_dir)
    readings = readings_at_nodes(t.interval_reads, t.icp_registry.where(F.col("node").isNotNull()))
    joined = with_spot_price(readings, resolve_prices(t.node_prices))
    priced = F.col("price_mwh").isNotNull()
    agg = joined.groupBy("icp", F.year("read_date").cast("int").alias("year"), "node").agg(
        F.coalesce(F.sum("kwh"), F.lit(0.0)).alias("kwh_total"),
        F.coalesce(F.sum(F.when(priced, F.col("kwh") * F.col("price_mwh") / 1000)), F.lit(0.0)).alias(
            "spot_cost"
        ),
        F.coalesce(F.sum(F.when(~priced, F.col("kwh"))), F.lit(0.0)).alias("unpriced_kwh"),
        F.sum(F.when(priced, F.col("kwh"))).alias("_priced_kwh"),
    )
    return agg.select(
        "icp",
        "year",
        "node",
        "kwh_total",
        "spot_cost",
        "unpriced_kwh",
        F.try_divide(F.lit(1000.0) * F.col("spot_cost"), F.col("_priced_kwh")).alias("avg_price_mwh"),
    )


def monthly_peak_demand_of(readings: DataFrame) -> DataFrame:
    """Peak and average half-hourly demand (kW = kWh x 2) per connection and month.

    The peak's date and period break ties to the earliest; it is one
    algebraic aggregate, so a large connection combines map-side.
    """
    values = readings.where(F.col("kwh").isNotNull())
    day_number = F.datediff("read_date", F.lit("1970-01-01"))
    agg = values.groupBy(
        "icp",
        F.year("read_date").cast("int").alias("year"),
        F.month("read_date").cast("int").alias("month"),
    ).agg(
        F.max(F.struct(F.col("kwh"), (-day_number).alias("nd"), (-F.col("period")).alias("np"))).alias("pk"),
        F.avg("kwh").alias("avg_kwh"),
        F.count("kwh").alias("periods"),
    )
    peak_kw = F.col("pk.kwh") * 2
    return agg.select(
        "icp",
        "year",
        "month",
        peak_kw.alias("peak_kw"),
        F.date_add(F.lit("1970-01-01"), -F.col("pk.nd")).alias("peak_date"),
        (-F.col("pk.np")).cast("int").alias("peak_period"),
        (F.col("avg_kwh") * 2).alias("avg_kw"),
        F.when(peak_kw > 0, F.col("avg_kwh") * 2 / peak_kw).alias("load_factor"),
        "periods",
    )


def monthly_peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak and average demand and load factor per connection and month."""
    return monthly_peak_demand_of(_readings(RawTables(spark, data_dir)))

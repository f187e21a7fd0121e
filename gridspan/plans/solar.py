"""Solar net metering: what arrays of a given size save at metered sites.

A scenario is a set of (array, size) pairs; its generation per period is the
sum of unit yield x size over its arrays.  A site's net load is its metered
load minus generation; import is billed at the retail rate, export earns the
spot price, and carbon is counted on import only.

Scenarios are parameter tables (a handful of rows) and are broadcast; every
other join is an equi-join on site or location, date and period.  Date and
year filters are applied to the raw scans, so Parquet skips other days.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspan.functions import floor_zero, format_measure, is_weekend, round_half_even
from gridspan.operators.timeseries import day_slice, keep_days
from gridspan.plans.grid import daily_median_of
from gridspan.plans.ingest import (
    long_carbon,
    parse_interval_reads,
    read_halfhours,
    resolve_prices,
    resolve_readings,
    solar_yields,
    tariff_rates,
)
from gridspan.session import write_table
from gridspan.sources.raw import RawTables

# Default systems: an east/west array of 1700 split evenly plus 250 facing
# north, and a single 250 array at 31 degrees.
DEFAULT_SCENARIOS = (
    ("ew_north", "East", 850.0),
    ("ew_north", "West", 850.0),
    ("ew_north", "North", 250.0),
    ("tilt31", "A31", 250.0),
)
DEFAULT_PLAN = "amba_1"
DEFAULT_NODE = "HUA2201"
SWEEP_SIZES = (8, 16, 24, 32, 40, 48, 56, 64)

INTERVAL_KEY = ["site_id", "scenario_id", "trading_date", "period"]


def round3(c):
    return round_half_even(c, 3)


def scenario_table(spark: SparkSession, scenarios: Sequence[tuple[str, str, float]]) -> DataFrame:
    rows = [(s, a, float(size)) for s, a, size in scenarios]
    df = spark.createDataFrame(rows, "scenario_id string, array string, size double")
    counts = df.groupBy("scenario_id").agg(F.count(F.lit(1)).alias("n_arrays"))
    return df.join(counts, "scenario_id")


def generation_of(yields: DataFrame, scenarios: DataFrame) -> DataFrame:
    """kWh per location, scenario, date and period where all its arrays have a yield."""
    joined = yields.join(F.broadcast(scenarios), "array")
    agg = joined.groupBy("station", "scenario_id", "trading_date", "period").agg(
        F.sum(F.col("unit_yield") * F.col("size")).alias("_kwh"),
        F.count(F.lit(1)).alias("_rows"),
        F.count("unit_yield").alias("_values"),
        F.first("n_arrays").alias("_n"),
    )
    return agg.where(F.col("_rows") == F.col("_n")).select(
        "station",
        "scenario_id",
        "trading_date",
        "period",
        F.when(F.col("_values") == F.col("_rows"), F.col("_kwh")).alias("generation_kwh"),
    )


def single_array_generation(yields: DataFrame, size: float) -> DataFrame:
    """Generation of one array at ``size``; the scenario id is the array name."""
    return yields.select(
        "station",
        F.col("array").alias("scenario_id"),
        "trading_date",
        "period",
        (F.col("unit_yield") * F.lit(float(size))).alias("generation_kwh"),
    )


def _load_per(readings: DataFrame, site: list[str]) -> DataFrame:
    agg = readings.groupBy(*site, "read_date", "period").agg(
        F.sum("kwh").alias("_kwh"),
        F.count(F.lit(1)).alias("_rows"),
        F.count("kwh").alias("_values"),
    )
    return agg.select(
        *site,
        F.col("read_date").alias("trading_date"),
        "period",
        F.when(F.col("_values") == F.col("_rows"), F.col("_kwh")).alias("load_kwh"),
    )


def site_load(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Per site, date and period: summed kWh of its connections, null if any is null."""
    return _load_per(readings.join(registry.select("icp", "site_id"), "icp"), ["site_id"])


def site_locations(registry: DataFrame) -> DataFrame:
    """Each site's location: the smallest station among its connections."""
    return (
        registry.groupBy("site_id")
        .agg(F.min("station").alias("station"))
        .where(F.col("station").isNotNull())
    )


def generation_days(generation: DataFrame) -> DataFrame:
    """Per location and date, a map from period to the generation of every scenario."""
    day = ["station", "trading_date"]
    periods = generation.repartition(*day).groupBy(*day, "period").agg(
        F.collect_list(F.struct("scenario_id", "generation_kwh")).alias("generated")
    )
    by_period = F.map_from_entries(F.collect_list(F.struct("period", "generated")))
    return periods.groupBy(*day).agg(by_period.alias("by_period"))


def net_load_of(readings: DataFrame, registry: DataFrame, generation: DataFrame) -> DataFrame:
    """Solar intervals: load, generation and net per site, scenario, date and period.

    The site's location comes last; days lie together by location and date.

    Readings are shuffled once, by location and date.  That serves the sum over a
    site's connections, the join with the location's generation and daily totals.
    Whole days are joined, which hold at most 50 periods.
    """
    places = registry.select("icp", "site_id").join(site_locations(registry), "site_id")
    located = readings.join(places, "icp").repartition("station", "read_date")
    days = _load_per(located, ["site_id", "station"]).groupBy("site_id", "station", "trading_date").agg(
        F.collect_list(F.struct("period", "load_kwh")).alias("loads")
    )

    def in_scenarios(load):
        return F.transform(
            F.coalesce(F.col("by_period")[load["period"]], F.array()),
            lambda g: F.struct(
                load["period"].alias("period"),
                load["load_kwh"].alias("load_kwh"),
                g["scenario_id"].alias("scenario_id"),
                g["generation_kwh"].alias("generation_kwh"),
            ),
        )

    joined = days.join(generation_days(generation), ["station", "trading_date"]).select(
        "site_id", "station", "trading_date", F.inline(F.flatten(F.transform("loads", in_scenarios)))
    )
    return joined.select(
        "site_id",
        "scenario_id",
        "trading_date",
        "period",
        "load_kwh",
        "generation_kwh",
        (F.col("load_kwh") - F.col("generation_kwh")).alias("net_kwh"),
        "station",
    )


def plan_rates_of(rates: DataFrame, plan: str) -> DataFrame:
    return rates.where(F.col("plan_id") == plan).select("is_weekend", "period", "rate_kwh")


def node_prices_of(prices: DataFrame, node: str) -> DataFrame:
    return prices.where(F.col("node") == node).select("trading_date", "period", "price_mwh")


def billing_of(intervals: DataFrame, plan_rates: DataFrame, node_prices: DataFrame) -> DataFrame:
    """Per interval with a rate and a price: baseline cost, cost with solar, export revenue.

    The floor applies to money: importing at a negative spot price earns revenue.
    ``node_prices`` are one node's, so the calendar bounds them.
    """
    joined = (
        intervals.withColumn("is_weekend", is_weekend("trading_date"))
        .join(F.broadcast(plan_rates), ["is_weekend", "period"])
        .join(F.broadcast(node_prices), ["trading_date", "period"])
    )
    return joined.withColumns(
        {
            "baseline_cost": round3(F.col("load_kwh") * F.col("rate_kwh")),
            "solar_cost": floor_zero(F.col("net_kwh") * F.col("rate_kwh")),
            "export_revenue": floor_zero(-F.col("net_kwh") / 1000 * F.col("price_mwh")),
        }
    )


def emissions_of(intervals: DataFrame, carbon: DataFrame) -> DataFrame:
    """Per interval with a carbon row: kg and t without and with solar, rounded per period."""
    g = carbon.select("trading_date", "period", "g_per_kwh")
    joined = intervals.join(F.broadcast(g), ["trading_date", "period"])
    load_g = F.col("load_kwh") * F.col("g_per_kwh")
    net_g = F.col("net_kwh") * F.col("g_per_kwh")
    return joined.withColumns(
        {
            "kg_without": round3(load_g / 1000),
            "kg_with": floor_zero(round3(net_g / 1000)),
            "t_without": round3(load_g / 1000000),
            "t_with": floor_zero(round3(net_g / 1000000)),
        }
    )


def measured_intervals(
    intervals: DataFrame, plan_rates: DataFrame, node_prices: DataFrame, carbon: DataFrame
) -> DataFrame:
    """Intervals with both money and carbon measures (rate, price and carbon present)."""
    return emissions_of(billing_of(intervals, plan_rates, node_prices), carbon)


SUM_COLUMNS = [
    "load_kwh",
    "generation_kwh",
    "baseline_cost",
    "solar_cost",
    "export_revenue",
]


def _sum0(c: str):
    return F.coalesce(F.sum(c), F.lit(0.0)).alias(c)


def savings_summary_of(measured: DataFrame) -> DataFrame:
    """Totals per site and scenario, and final cost = cost with solar - export revenue."""
    agg = measured.groupBy("site_id", "scenario_id").agg(
        *[_sum0(c) for c in SUM_COLUMNS + ["t_without", "t_with"]]
    )
    return agg.select(
        "site_id",
        "scenario_id",
        *SUM_COLUMNS,
        (F.col("solar_cost") - F.col("export_revenue")).alias("final_cost"),
        "t_without",
        "t_with",
    )


# --------------------------------------------------------------------------
# Inputs
# --------------------------------------------------------------------------


class SolarInputs:
    """Raw feeds narrowed to a date range, parsed once per job."""

    def __init__(
        self,
        t: RawTables,
        first: dt.date | None = None,
        last: dt.date | None = None,
    ):
        def between(col):
            cond = F.lit(True)
            if first is not None:
                cond = cond & (F.col(col) >= F.lit(first))
            if last is not None:
                cond = cond & (F.col(col) <= F.lit(last))
            return cond

        self.t = t
        self.readings = resolve_readings(t.interval_reads.where(between("read_date"))).rows
        self.yields = solar_yields(t.solar_yield.where(between("trading_date"))).rows
        self.prices = resolve_prices(t.node_prices.where(between("trading_date")))
        self.carbon = long_carbon(t.carbon_intensity.where(between("trading_date")))
        self.rates = tariff_rates(t.tariff_sheet).rows
        self.registry = t.icp_registry

    def generation(self, scenarios=DEFAULT_SCENARIOS) -> DataFrame:
        return generation_of(self.yields, scenario_table(self.t.spark, scenarios))

    def intervals(self, generation: DataFrame) -> DataFrame:
        return net_load_of(self.readings, self.registry, generation)

    def measured(self, generation: DataFrame, plan=DEFAULT_PLAN, node=DEFAULT_NODE) -> DataFrame:
        return measured_intervals(
            self.intervals(generation),
            plan_rates_of(self.rates, plan),
            node_prices_of(self.prices, node),
            self.carbon,
        )


def _year(year: int | None):
    if year is None:
        return None, None
    return dt.date(year, 1, 1), dt.date(year, 12, 31)


# --------------------------------------------------------------------------
# Jobs
# --------------------------------------------------------------------------


def solar_generation(spark: SparkSession, data_dir: str, scenarios=DEFAULT_SCENARIOS) -> DataFrame:
    """Half-hourly kWh of each scenario at each yield location."""
    return SolarInputs(RawTables(spark, data_dir)).generation(scenarios)


def net_load(spark: SparkSession, data_dir: str, scenarios=DEFAULT_SCENARIOS) -> DataFrame:
    """Half-hourly net load per site and scenario; negative is export."""
    s = SolarInputs(RawTables(spark, data_dir))
    return s.intervals(s.generation(scenarios)).drop("station")


def solar_billing(
    spark: SparkSession,
    data_dir: str,
    scenarios=DEFAULT_SCENARIOS,
    plan: str = DEFAULT_PLAN,
    node: str = DEFAULT_NODE,
) -> DataFrame:
    """Half-hourly baseline cost, cost with solar and export revenue."""
    s = SolarInputs(RawTables(spark, data_dir))
    billed = billing_of(
        s.intervals(s.generation(scenarios)), plan_rates_of(s.rates, plan), node_prices_of(s.prices, node)
    )
    return billed.select(
        *INTERVAL_KEY, "rate_kwh", "price_mwh", "baseline_cost", "solar_cost", "export_revenue"
    )


def solar_emissions(spark: SparkSession, data_dir: str, scenarios=DEFAULT_SCENARIOS) -> DataFrame:
    """Half-hourly kg and t without and with solar."""
    s = SolarInputs(RawTables(spark, data_dir))
    out = emissions_of(s.intervals(s.generation(scenarios)), s.carbon)
    return out.select(*INTERVAL_KEY, "g_per_kwh", "kg_without", "kg_with", "t_without", "t_with")


def solar_daily(
    spark: SparkSession,
    data_dir: str,
    scenarios=DEFAULT_SCENARIOS,
    plan: str = DEFAULT_PLAN,
    node: str = DEFAULT_NODE,
) -> DataFrame:
    """Daily load, generation, money, carbon and price measures per site and scenario."""
    s = SolarInputs(RawTables(spark, data_dir))
    measured = s.measured(s.generation(scenarios), plan, node)
    daily = measured.groupBy("site_id", "scenario_id", "trading_date").agg(
        *[_sum0(c) for c in SUM_COLUMNS + ["kg_without", "kg_with"]],
        F.avg("rate_kwh").alias("mean_rate_kwh"),
        F.avg("g_per_kwh").alias("mean_g_per_kwh"),
    )
    median = daily_median_of(s.prices.where(F.col("node") == node)).select(
        "trading_date", F.col("median_c_kwh").alias("median_spot_c_kwh")
    )
    return daily.join(median, "trading_date", "left").select(
        "site_id",
        "scenario_id",
        "trading_date",
        *SUM_COLUMNS,
        "kg_without",
        "kg_with",
        "mean_rate_kwh",
        "mean_g_per_kwh",
        "median_spot_c_kwh",
    )


def solar_savings_summary(
    spark: SparkSession,
    data_dir: str,
    scenarios=DEFAULT_SCENARIOS,
    plan: str = DEFAULT_PLAN,
    node: str = DEFAULT_NODE,
    year: int = 2022,
) -> DataFrame:
    """Yearly solar savings per site and scenario from the raw feeds; written."""
    s = SolarInputs(RawTables(spark, data_dir), *_year(year))
    summary = savings_summary_of(s.measured(s.generation(scenarios), plan, node))
    return write_table(summary, "solar_savings_summary")


COMPARISON_COLUMNS = [
    "generation_kwh",
    "baseline_cost",
    "solar_cost",
    "export_revenue",
    "final_cost",
    "t_without",
    "t_with",
]


def comparison_of(s: SolarInputs, size: float, plan: str, node: str) -> DataFrame:
    generation = single_array_generation(s.yields, size)
    summary = savings_summary_of(s.measured(generation, plan, node))
    return summary.select("site_id", F.col("scenario_id").alias("array"), *COMPARISON_COLUMNS)


def solar_system_comparison(
    spark: SparkSession,
    data_dir: str,
    size: float = 250.0,
    year: int = 2022,
    plan: str = DEFAULT_PLAN,
    node: str = DEFAULT_NODE,
) -> DataFrame:
    """Every single-array system of one size per site, on yearly savings and carbon."""
    s = SolarInputs(RawTables(spark, data_dir), *_year(year))
    return comparison_of(s, size, plan, node)


def solar_summary_text(
    spark: SparkSession,
    data_dir: str,
    size: float = 250.0,
    year: int = 2022,
    plan: str = DEFAULT_PLAN,
    node: str = DEFAULT_NODE,
) -> DataFrame:
    """The system comparison as report text."""
    s = SolarInputs(RawTables(spark, data_dir), *_year(year))
    c = comparison_of(s, size, plan, node)
    return c.select(
        "site_id",
        "array",
        format_measure("generation_kwh", 2, suffix=" kWh").alias("generation_text"),
        format_measure("baseline_cost", 2, prefix="$").alias("baseline_text"),
        format_measure("solar_cost", 2, prefix="$").alias("solar_cost_text"),
        format_measure("export_revenue", 2, prefix="$").alias("revenue_text"),
        format_measure("final_cost", 2, prefix="$").alias("final_cost_text"),
        format_measure("t_without", 3, suffix=" ton").alias("t_without_text"),
        format_measure("t_with", 3, suffix=" ton").alias("t_with_text"),
    )


def solar_day_detail(
    spark: SparkSession,
    data_dir: str,
    day: dt.date = dt.date(2022, 2, 1),
    scenarios=DEFAULT_SCENARIOS,
    plan: str = DEFAULT_PLAN,
    node: str = DEFAULT_NODE,
) -> DataFrame:
    """One day's half-hours per site and scenario."""
    s = SolarInputs(RawTables(spark, data_dir), day, day)
    m = s.measured(s.generation(scenarios), plan, node)
    return m.select(
        "site_id",
        "scenario_id",
        "period",
        "load_kwh",
        "generation_kwh",
        "net_kwh",
        (F.col("rate_kwh") * 100).alias("rate_c_kwh"),
        (F.col("price_mwh") / 10).alias("spot_c_kwh"),
        "baseline_cost",
        "solar_cost",
        "export_revenue",
        "kg_without",
        "kg_with",
    )


def day_parts(
    intervals: DataFrame, readings: DataFrame, registry: DataFrame, yields: DataFrame, scenarios: DataFrame
) -> DataFrame:
    """The load of every meter and the generation of every array behind solar ``intervals``.

    One row per interval and connection with a reading ('meter') or array of the
    scenario ('array'); nulls are kept.  Each kind sums up to the interval's load or
    generation.  Readings of other days are left out first, where they lie.
    """
    keys = intervals.select(*INTERVAL_KEY)
    connections = registry.select("icp", "site_id")
    days = keys.select("site_id", F.col("trading_date").alias("read_date")).distinct().join(connections, "site_id")
    load = keep_days(readings, days, ["icp"]).join(connections, "icp").withColumnRenamed("read_date", "trading_date")
    meters = keys.join(load, ["site_id", "trading_date", "period"]).select(
        *INTERVAL_KEY, F.lit("meter").alias("part"), F.col("icp").alias("source"), "kwh"
    )
    sizes = scenarios.groupBy("scenario_id", "array").agg(F.sum("size").alias("size"))
    arrays = (
        keys.join(site_locations(registry), "site_id")
        .join(F.broadcast(sizes), "scenario_id")
        .join(yields, ["station", "array", "trading_date", "period"])
        .select(
            *INTERVAL_KEY,
            F.lit("array").alias("part"),
            F.col("array").alias("source"),
            (F.col("unit_yield") * F.col("size")).alias("kwh"),
        )
    )
    return meters.unionByName(arrays)


def solar_meter_day_detail(
    spark: SparkSession, data_dir: str, day: dt.date | None = None, scenarios=DEFAULT_SCENARIOS
) -> DataFrame:
    """One day of each solar site by half-hour, split into meters and arrays.

    Without a ``day`` it is each site and scenario's first one with solar intervals.
    """
    s = SolarInputs(RawTables(spark, data_dir), day, day)
    generation = s.generation(scenarios)
    if day is None:
        # The half-hours that were read tell the day, so only its readings are needed in full.
        halfhours = read_halfhours(parse_interval_reads(s.t.interval_reads).rows)
        found = net_load_of(halfhours.withColumn("kwh", F.lit(None).cast("double")), s.registry, generation)
        intervals = day_slice(found, "earliest", ["site_id", "scenario_id"])
    else:
        intervals = s.intervals(generation)
    return day_parts(intervals, s.readings, s.registry, s.yields, scenario_table(spark, scenarios))


def solar_size_sweep(
    spark: SparkSession,
    data_dir: str,
    array: str = "North",
    sizes: Sequence[int] = SWEEP_SIZES,
    year: int = 2022,
    plan: str = DEFAULT_PLAN,
    node: str = DEFAULT_NODE,
) -> DataFrame:
    """Yearly cost and saving per site for each array size of the sweep."""
    s = SolarInputs(RawTables(spark, data_dir), *_year(year))
    scenarios = [(str(size), array, float(size)) for size in sizes]
    summary = savings_summary_of(s.measured(s.generation(scenarios), plan, node))
    return summary.select(
        "site_id",
        F.col("scenario_id").cast("int").alias("size"),
        "generation_kwh",
        "baseline_cost",
        "export_revenue",
        "final_cost",
        (F.col("baseline_cost") - F.col("final_cost")).alias("saving"),
    )


def self_consumption_of(intervals: DataFrame) -> DataFrame:
    """Per site, scenario and year: generation used on site and load met by it."""
    valid = intervals.where(F.col("load_kwh").isNotNull() & F.col("generation_kwh").isNotNull())
    used = F.least(F.greatest(F.col("load_kwh"), F.lit(0.0)), F.col("generation_kwh"))
    agg = valid.groupBy("site_id", "scenario_id", F.year("trading_date").cast("int").alias("year")).agg(
        F.sum("load_kwh").alias("load_kwh"),
        F.sum("generation_kwh").alias("generation_kwh"),
        F.sum(used).alias("self_used_kwh"),
    )
    return agg.select(
        "site_id",
        "scenario_id",
        "year",
        "load_kwh",
        "generation_kwh",
        "self_used_kwh",
        F.try_divide("self_used_kwh", "generation_kwh").alias("self_consumption_share"),
        F.try_divide("self_used_kwh", "load_kwh").alias("self_sufficiency_share"),
    )


def solar_self_consumption(
    spark: SparkSession, data_dir: str, scenarios=DEFAULT_SCENARIOS, year: int | None = None
) -> DataFrame:
    """Share of each scenario's generation used on site, and of load it meets."""
    s = SolarInputs(RawTables(spark, data_dir), *_year(year))
    return self_consumption_of(s.intervals(s.generation(scenarios)))

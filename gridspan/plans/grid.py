"""Grid generation, emissions and spot price reports.

Inputs are the long tables of ``ingest``: generation per fuel and period,
carbon per period and resolved prices.  Day and year filters are applied to
the raw scans, so Parquet skips what a report does not need.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspan.functions import period_label, round_half_even
from gridspan.functions.calendar import in_years
from gridspan.plans.ingest import (
    FUELS,
    long_carbon,
    long_generation,
    report_data_lines,
    resolve_prices,
    temperature_summary,
)
from gridspan.operators.timeseries import pivot_fuels, stack_series
from gridspan.session import write_table
from gridspan.sources.jdbc import read_sql_table, year_predicate
from gridspan.sources.raw import RawTables

DEFAULT_NODES = ("HUA2201", "HUB2201")


def fuel_column(fuel: str, unit: str = "gwh") -> str:
    """Report column of a fuel, e.g. ``cogen_gwh`` for Co-Gen."""
    return fuel.lower().replace("-", "") + "_" + unit


FUEL_GWH = [fuel_column(f) for f in FUELS]


# --------------------------------------------------------------------------
# Rollups
# --------------------------------------------------------------------------


def generation_by_fuel(long_gen: DataFrame, grain: str = "day") -> DataFrame:
    """GWh per fuel and day (``grain='day'``) or calendar year, with the total.

    The pivot lists the fuels, so Spark plans it as one conditional aggregate.
    """
    key = (
        F.col("trading_date") if grain == "day" else F.year("trading_date").alias("year")
    )
    key_name = "trading_date" if grain == "day" else "year"
    pivoted = (
        long_gen.groupBy(key)
        .pivot("fuel", list(FUELS))
        .agg(F.sum("mwh"))
    )
    gwh = [(F.coalesce(F.col(f"`{f}`"), F.lit(0.0)) / 1000).alias(fuel_column(f)) for f in FUELS]
    out = pivoted.select(key_name, *gwh)
    total = F.col(FUEL_GWH[0])
    for c in FUEL_GWH[1:]:
        total = total + F.col(c)
    return out.withColumn("total_gwh", total)


def emission_rollup(long_c: DataFrame, long_gen: DataFrame, grain: str = "day") -> DataFrame:
    """Kilotonnes, GWh and intensity per day or year present in either input."""
    if grain == "day":
        c_key, g_key, key_name = F.col("trading_date"), F.col("trading_date"), "trading_date"
    else:
        c_key = F.year("trading_date").alias("year")
        g_key = F.year("trading_date").alias("year")
        key_name = "year"
    carbon = long_c.groupBy(c_key).agg(F.coalesce(F.sum("emission_t"), F.lit(0.0)).alias("t_sum"))
    gen = long_gen.groupBy(g_key).agg(F.coalesce(F.sum("mwh"), F.lit(0.0)).alias("mwh_sum"))
    both = carbon.join(gen, key_name, "full_outer")
    intensity = F.when(
        F.col("mwh_sum") != 0, F.lit(1000.0) * F.col("t_sum") / F.col("mwh_sum")
    )
    return both.select(
        key_name,
        (F.col("t_sum") / 1000).alias("emission_kt"),
        (F.col("mwh_sum") / 1000).alias("generation_gwh"),
        intensity.alias("intensity_g_per_kwh"),
    )


def daily_spot_average_of(prices: DataFrame) -> DataFrame:
    """Mean of the day's non-null resolved prices per node, and how many there were."""
    return prices.groupBy("node", "trading_date").agg(
        F.avg("price_mwh").alias("avg_price_mwh"),
        F.count("price_mwh").alias("periods"),
    )


def daily_median_of(prices: DataFrame, exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Median price per node and day, and the same in c/kWh rounded to 2 places.

    A node-day has at most 50 prices, so the exact median holds a bounded
    group; ``exact=False`` uses a quantile sketch instead.
    """
    median = (
        F.median("price_mwh")
        if exact
        else F.percentile_approx("price_mwh", 0.5, accuracy).cast("double")
    )
    med = prices.groupBy("node", "trading_date").agg(median.alias("median_mwh"))
    return med.withColumn("median_c_kwh", round_half_even(F.col("median_mwh") / 10, 2))


def fuel_shares(yearly: DataFrame) -> DataFrame:
    """Each fuel's GWh and percentage of its year's total."""
    stacked = F.array(
        *[F.struct(F.lit(f).alias("fuel"), F.col(fuel_column(f)).alias("gwh")) for f in FUELS]
    )
    return yearly.select("year", "total_gwh", F.inline(stacked)).select(
        "year",
        "fuel",
        "gwh",
        F.try_divide(F.lit(100.0) * F.col("gwh"), F.col("total_gwh")).alias("share_pct"),
        "total_gwh",
    )


def stack(long_gen: DataFrame, order=FUELS) -> DataFrame:
    """Running total of MWh across fuels in ``order`` at each date and period.

    The window holds one date-period's seven fuels, however large the input.
    """
    rank = F.lit(None).cast("int")
    for i, f in enumerate(order):
        rank = F.when(F.col("fuel") == f, F.lit(i)).otherwise(rank)
    stacked = stack_series(
        long_gen.withColumn("_rank", rank), ["trading_date", "period"], "_rank", "mwh", "stacked_mwh"
    )
    return stacked.select("trading_date", "period", "fuel", "mwh", "stacked_mwh")


# --------------------------------------------------------------------------
# Jobs
# --------------------------------------------------------------------------


def _long_gen(tables: RawTables, first=None, last=None) -> DataFrame:
    raw = tables.generation_detail.where(in_years("trading_date", first, last))
    return long_generation(raw).rows


def _long_carbon(tables: RawTables, first=None, last=None) -> DataFrame:
    return long_carbon(tables.carbon_intensity.where(in_years("trading_date", first, last)))


def generation_by_fuel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """GWh per fuel and day with the day's total."""
    return generation_by_fuel(_long_gen(RawTables(spark, data_dir)), "day")


def generation_by_fuel_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """GWh per fuel and calendar year with the year's total."""
    out = generation_by_fuel(_long_gen(RawTables(spark, data_dir)), "year")
    return out.withColumn("year", F.col("year").cast("int"))


def emission_rollup_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    return emission_rollup(_long_carbon(t), _long_gen(t), "day")


def emission_rollup_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    out = emission_rollup(_long_carbon(t), _long_gen(t), "year")
    return out.withColumn("year", F.col("year").cast("int"))


def daily_spot_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average resolved spot price per node and day."""
    return daily_spot_average_of(resolve_prices(RawTables(spark, data_dir).node_prices))


def daily_median_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median resolved spot price per node and day, in $/MWh and c/kWh."""
    return daily_median_of(resolve_prices(RawTables(spark, data_dir).node_prices))


def approx_daily_median_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median per node and day for very many nodes.

    Node-days are bounded (at most 50 prices each), so the exact median's
    per-group state stays small at any node count; it meets an
    approximate-median rank bound with zero error.
    """
    return daily_median_of(resolve_prices(RawTables(spark, data_dir).node_prices), exact=True)


def fuel_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fuel's percentage of the year's generation."""
    yearly = generation_by_fuel(_long_gen(RawTables(spark, data_dir)), "year")
    return fuel_shares(yearly).select(
        F.col("year").cast("int").alias("year"), "fuel", "gwh", "share_pct"
    )


def generation_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stacked half-hourly generation in the fixed fuel order."""
    return stack(_long_gen(RawTables(spark, data_dir)))


def grid_overview(
    spark: SparkSession, data_dir: str, first: int | None = None, last: int | None = None
) -> DataFrame:
    """Per year and fuel: GWh, share, the year's total and its emissions; written."""
    t = RawTables(spark, data_dir)
    gen = long_generation(t.generation_detail.where(in_years("trading_date", first, last)))
    write_table(gen.quarantine, "grid_overview_quarantine")
    yearly = generation_by_fuel(gen.rows, "year")
    # Emissions only for years that have carbon rows.
    carbon_years = (
        _long_carbon(t, first, last)
        .groupBy(F.year("trading_date").alias("year"))
        .agg((F.coalesce(F.sum("emission_t"), F.lit(0.0)) / 1000).alias("year_emission_kt"))
    )
    report = (
        fuel_shares(yearly)
        .join(carbon_years, "year", "left")
        .select(
            F.col("year").cast("int").alias("year"),
            "fuel",
            "gwh",
            "share_pct",
            F.col("total_gwh").alias("year_total_gwh"),
            "year_emission_kt",
        )
    )
    return write_table(report, "grid_overview")


def regional_weather(tables: RawTables) -> DataFrame:
    """One daily temperature series for the region: all stations' lines per date."""
    return temperature_summary(report_data_lines(tables.weather_lines).rows, ["obs_date"])


def grid_year_panel(
    spark: SparkSession, data_dir: str, year: int = 2022, nodes=DEFAULT_NODES
) -> DataFrame:
    """One year day by day and node: temperatures, carbon, generation, prices."""
    t = RawTables(spark, data_dir)
    gen = _long_gen(t, year, year)
    carbon = _long_carbon(t, year, year)
    weather = regional_weather(t).where(in_years("obs_date", year, year))
    weather = weather.withColumnRenamed("obs_date", "trading_date")
    prices = resolve_prices(
        t.node_prices.where(in_years("trading_date", year, year) & F.col("node").isin(*nodes))
    )
    # Null on dates without carbon rows (the rollup is a full outer join).
    emissions = emission_rollup(carbon, gen, "day").select(
        "trading_date", "emission_kt", "intensity_g_per_kwh"
    )
    gen_daily = generation_by_fuel(gen, "day")
    avg = daily_spot_average_of(prices).select("node", "trading_date", "avg_price_mwh")
    dates = (
        gen.select("trading_date")
        .union(carbon.select("trading_date"))
        .union(weather.select("trading_date"))
        .union(prices.select("trading_date"))
        .distinct()
    )
    panel = (
        dates.select("trading_date", F.explode(F.array(*[F.lit(n) for n in nodes])).alias("node"))
        .join(weather, "trading_date", "left")
        .join(emissions, "trading_date", "left")
        .join(gen_daily, "trading_date", "left")
        .join(avg, ["trading_date", "node"], "left")
    )
    return panel.select(
        "trading_date",
        "node",
        "tmax_c",
        "tmin_c",
        "tavg_c",
        "emission_kt",
        "intensity_g_per_kwh",
        *FUEL_GWH,
        "total_gwh",
        "avg_price_mwh",
    )


def grid_day_panel(
    spark: SparkSession, data_dir: str, day: dt.date = dt.date(2022, 1, 1), nodes=DEFAULT_NODES
) -> DataFrame:
    """One day by period and node: carbon, generation of all fuels and prices."""
    t = RawTables(spark, data_dir)
    on_day = F.col("trading_date") == F.lit(day)
    gen = long_generation(t.generation_detail.where(on_day)).rows
    carbon = long_carbon(t.carbon_intensity.where(on_day))
    prices = resolve_prices(t.node_prices.where(on_day & F.col("node").isin(*nodes)))
    fuel_mwh = pivot_fuels(gen, ["period"], FUELS)
    fuel_mwh = fuel_mwh.select(
        "period", *[F.col(f"`{f}`").alias(fuel_column(f, "mwh")) for f in FUELS]
    )
    periods = (
        gen.select("period")
        .union(carbon.select("period"))
        .union(prices.select("period"))
        .where(F.col("period").between(1, 50))
        .distinct()
    )
    panel = (
        periods.select("period", F.explode(F.array(*[F.lit(n) for n in nodes])).alias("node"))
        .join(carbon.select("period", "g_per_kwh", "emission_t"), "period", "left")
        .join(fuel_mwh, "period", "left")
        .join(prices.select("period", "node", "price_mwh"), ["period", "node"], "left")
    )
    return panel.select(
        "period",
        "node",
        period_label("period").alias("period_label"),
        "g_per_kwh",
        "emission_t",
        *[fuel_column(f, "mwh") for f in FUELS],
        "price_mwh",
    )


# Stored tables dashboards read, with their partitioning.
ROLLUP_TABLES = {
    "daily_generation_by_fuel": ("year",),
    "yearly_generation_by_fuel": (),
    "daily_emissions": ("year",),
    "yearly_emissions": (),
    "daily_spot_average": ("year",),
}


def _with_year(df: DataFrame, col: str) -> DataFrame:
    return df.withColumn("year", F.year(col))


def store_daily_generation(gen: DataFrame) -> DataFrame:
    """Write daily generation by fuel under its own name, by year, and return a reader of it."""
    daily = _with_year(generation_by_fuel(gen, "day"), "trading_date")
    return write_table(daily, "daily_generation_by_fuel", partition_by=("year",), by_name=True)


def materialise_grid_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily and yearly grid tables; return the yearly overview.

    Long generation and carbon are written once and every rollup reads the
    stored copies, so the wide feeds are parsed a single time.
    """
    t = RawTables(spark, data_dir)
    gen = write_table(
        long_generation(t.generation_detail).rows.withColumn("year", F.year("trading_date")),
        "rollup_long_generation",
        partition_by=("year",),
    )
    carbon = write_table(
        long_carbon(t.carbon_intensity).withColumn("year", F.year("trading_date")),
        "rollup_long_carbon",
        partition_by=("year",),
    )
    prices = resolve_prices(t.node_prices)
    store_daily_generation(gen)
    yearly_gen = write_table(generation_by_fuel(gen, "year"), "yearly_generation_by_fuel", by_name=True)
    write_table(
        _with_year(emission_rollup(carbon, gen, "day"), "trading_date"),
        "daily_emissions",
        partition_by=("year",),
        by_name=True,
    )
    write_table(emission_rollup(carbon, gen, "year"), "yearly_emissions", by_name=True)
    write_table(
        _with_year(daily_spot_average_of(prices), "trading_date"),
        "daily_spot_average",
        partition_by=("year",),
        by_name=True,
    )
    yearly_emissions = emission_rollup(carbon, gen, "year")
    carbon_year = carbon.groupBy(F.year("trading_date").alias("year")).agg(
        F.sum("emission_t").alias("t_sum")
    )
    years = yearly_gen.select("year").union(carbon_year.select("year")).distinct()
    return (
        years.join(yearly_gen, "year", "left")
        .join(carbon_year, "year", "left")
        .join(yearly_emissions.select("year", "intensity_g_per_kwh"), "year", "left")
        .select(
            F.col("year").cast("int").alias("year"),
            *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in FUEL_GWH],
            F.coalesce(F.col("total_gwh"), F.lit(0.0)).alias("total_gwh"),
            (F.col("t_sum") / 1000).alias("emission_kt"),
            "intensity_g_per_kwh",
        )
    )


def extract_grid_table(
    spark: SparkSession,
    source: str,
    table: str,
    first: int | None = None,
    last: int | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a grid rollup or detail table, filtered by years.

    ``source`` is a JDBC URL (the operator's database) or a folder of stored
    Parquet tables; either way the year filter is pushed to the source.
    """
    from gridspan.sources.jdbc import GRID_TABLES

    column = GRID_TABLES.get(table, "trading_date")
    predicate = year_predicate(column, first, last) if first is not None else None
    if source.startswith("jdbc:"):
        return read_sql_table(spark, source, table, predicate, properties)
    df = spark.read.parquet(f"{source.rstrip('/')}/{table}")
    return df.where(predicate) if predicate is not None else df


def grid_sql_extract(spark: SparkSession, data_dir: str, year: int = 2022) -> DataFrame:
    """Daily generation by fuel for one year, read back from its stored table.

    Only that table is brought up to date first; the other rollups stay as they are.
    """
    from gridspan.session import table_root

    store_daily_generation(long_generation(RawTables(spark, data_dir).generation_detail).rows)
    return extract_grid_table(spark, table_root(spark), "daily_generation_by_fuel", year, year)

"""Ingest: raw feeds to clean, long, keyed tables.

* resolved readings  -- one kWh per connection, date and period
* resolved prices    -- one price per node, date and period
* long generation    -- MWh per fuel, date and period, absent fuels completed
* long carbon        -- g/kWh and tCO2 per date and period
* tariff rates       -- $/kWh per plan, day type and period
* daily weather      -- temperatures per station and date
* solar yields       -- kWh per unit of array size per period
* latest edits       -- users' typical-day edits, latest per slot

Rows that cannot be parsed are not dropped silently: each ingest returns them
as a quarantine table with a reason, and the jobs write it beside the result.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspan.functions import nan_to_null, parse_period, periods_in_day, round_half_even
from gridspan.functions.calendar import parse_short_date
from gridspan.functions.periods import period_from_column_name, with_period
from gridspan.operators.resolve import latest_per_key, split_valid
from gridspan.session import write_table
from gridspan.sources.files import read_meter_profiles
from gridspan.sources.raw import RawTables

# Grid fuels in stacking order, spelled as reports print them.
FUELS = ("Wind", "Hydro", "Geo", "Gas", "Diesel", "Coal", "Co-Gen")


class Ingested(NamedTuple):
    rows: DataFrame
    quarantine: DataFrame


# --------------------------------------------------------------------------
# Meter reads
# --------------------------------------------------------------------------

READING_KEY = ("icp", "meter_serial", "register", "read_date", "period")
#: Half-hours of a day that share a row while readings are resolved.
HALFHOURS_TOGETHER = 10


def parse_interval_reads(raw: DataFrame) -> Ingested:
    """Parse period labels, turn NaN into null and quarantine bad labels."""
    parsed = with_period(
        raw.select(
            "icp",
            "meter_serial",
            "register",
            "read_date",
            "trading_period",
            nan_to_null("kwh").alias("kwh"),
            "read_type",
            "loaded_at",
            "source_file",
        )
    )
    valid = (F.col("period") >= 1) & (F.col("period") <= periods_in_day("read_date"))
    reason = F.when(F.col("period").isNull(), F.lit("unparsable period label")).otherwise(
        F.lit("period beyond the day's count")
    )
    good, bad = split_valid(parsed, valid, reason)
    return Ingested(good.drop("trading_period", "source_file"), bad)


def read_halfhours(parsed: DataFrame) -> DataFrame:
    """The half-hours that resolved readings have, whatever their kWh: ``(icp, read_date, period)``."""
    return parsed.select("icp", "read_date", "period").distinct()


def load_order() -> F.Column:
    """Load time and read type as one number: later loads are larger, then actual reads."""
    kind = F.when(F.col("read_type") == "A", 2).when(F.col("read_type").isNotNull(), 1).otherwise(0)
    return F.coalesce(F.unix_micros("loaded_at") * 3, F.lit(-(1 << 62))) + kind


def reading_winners(parsed: DataFrame, together: Sequence[str] = ("icp", "read_date")) -> DataFrame:
    """kWh of each reading key: the latest load, actual before estimate, larger kWh.

    Load time and read type become one number, so both steps aggregate by hash
    without sorting.  The rows are shuffled once, clustered by ``together``, some of
    (icp, read_date, period).  That serves both steps, the sum over meters and later
    groups by these columns, such as daily totals.  Rows stay in the order of their
    file, so they compress to a few bytes each.
    """
    clustered = parsed.select(*READING_KEY, load_order().alias("_order"), "kwh").repartition(*together)
    largest = clustered.groupBy(*READING_KEY, "_order").agg(F.max("kwh").alias("kwh"))
    return largest.groupBy(*READING_KEY).agg(F.max_by("kwh", "_order").alias("kwh"))


def sum_over_meters(winners: DataFrame) -> DataFrame:
    """Connection kWh per date and period: sum over meters and registers.

    Null when every winning value is null.
    """
    return winners.groupBy("icp", "read_date", "period").agg(F.sum("kwh").alias("kwh"))


def resolve_by_day(parsed: DataFrame, together: Sequence[str] = ("icp", "read_date")) -> DataFrame:
    """The same readings as ``sum_over_meters(reading_winners(parsed))``, in far less memory.

    The rows are shuffled once, clustered by ``together``: some of (icp, read_date) and
    attributes of the connection, which the result keeps.  Several half-hours of a day
    then share a row, so that a task's aggregates hold their ids once and need not spill.
    """
    places = range(HALFHOURS_TOGETHER)
    connection = list(dict.fromkeys([*together, "icp", "read_date"]))
    meter = [*connection, "meter_serial", "register", "_block"]
    place = (F.col("period") - 1) % HALFHOURS_TOGETHER

    def was_read(i: int) -> F.Column:
        return F.col("_read").bitwiseAND(F.lit(1 << i)) != 0

    # Energy and period change from row to row: side by side they compress best.
    clustered = parsed.select(
        *connection, "meter_serial", "register", load_order().alias("_order"), "kwh", "period"
    ).repartition(*together)
    blocks = clustered.withColumn("_block", ((F.col("period") - 1 - place) / HALFHOURS_TOGETHER).cast("int"))
    read = F.bit_or("_read").alias("_read")
    loads = blocks.groupBy(*meter, "_order").agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1), place)).alias("_read"),
        *(F.max(F.when(place == i, F.col("kwh"))).alias(f"_{i}") for i in places),
    )
    winners = loads.groupBy(*meter).agg(
        read, *(F.max_by(f"_{i}", F.when(was_read(i), F.col("_order"))).alias(f"_{i}") for i in places)
    )
    sums = winners.groupBy(*connection, "_block").agg(read, *(F.sum(f"_{i}").alias(f"_{i}") for i in places))
    halfhours = F.array(
        *(
            F.struct(
                (F.col("_block") * HALFHOURS_TOGETHER + i + 1).alias("period"),
                F.col(f"_{i}").alias("kwh"),
                was_read(i).alias("_found"),
            )
            for i in places
        )
    )
    return sums.select(*connection, F.inline(halfhours)).where("_found").drop("_found")


def resolve_readings(raw: DataFrame, together: Sequence[str] = ("icp", "read_date")) -> Ingested:
    """Raw meter reads to resolved readings ``(icp, read_date, period, kwh)``, clustered by ``together``."""
    parsed = parse_interval_reads(raw)
    readings = resolve_by_day(parsed.rows, together).select("icp", "read_date", "period", "kwh")
    return Ingested(readings, parsed.quarantine)


def resolved_readings(tables: RawTables) -> DataFrame:
    return resolve_readings(tables.interval_reads).rows


def readings_at_nodes(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Resolved readings of registered connections with their pricing node, clustered by node and date."""
    located = parse_interval_reads(raw).rows.join(registry.select("icp", "node"), "icp")
    return resolve_by_day(located, ("node", "read_date"))


def ingest_interval_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw meter files into resolved readings; write them by year and month."""
    result = resolve_readings(RawTables(spark, data_dir).interval_reads)
    write_table(result.quarantine, "interval_reads_quarantine")
    readings = result.rows.withColumns(
        {"year": F.year("read_date"), "month": F.month("read_date")}
    )
    stored = write_table(readings, "readings", partition_by=("year", "month"))
    return stored.select("icp", "read_date", "period", "kwh")


def import_meter_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Half-hourly readings from a folder of household profiles, one CSV file per connection.

    A file is named ``icp<connection>.csv`` and has the columns date, period label and
    kWh under a header.  Every line gives a row; an unknown label gives a null period.
    """
    lines = read_meter_profiles(spark, folder, "read_date date, label string, kwh double")
    return with_period(lines, "label").select(F.col("meter_id").alias("icp"), "read_date", "period", "kwh")


# --------------------------------------------------------------------------
# Spot prices
# --------------------------------------------------------------------------


def resolve_prices(raw: DataFrame) -> DataFrame:
    """One price per node, date and period.

    A final row beats any interim row; among rows of the same kind the latest
    publication wins; remaining ties take the larger price, null lowest.
    """
    prepared = raw.select(
        "node",
        "trading_date",
        F.col("trading_period").cast("int").alias("period"),
        nan_to_null("price_mwh").alias("price_mwh"),
        (F.col("price_type") == "F").alias("is_final"),
        "published_at",
    )
    return latest_per_key(
        prepared,
        ["node", "trading_date", "period"],
        order=[F.col("is_final"), F.col("published_at")],
        values=["price_mwh", "is_final"],
    )


def resolved_prices(tables: RawTables) -> DataFrame:
    return resolve_prices(tables.node_prices)


def with_spot_price(readings: DataFrame, prices: DataFrame) -> DataFrame:
    """Readings, which have their node, with its price in their half-hour, null if unknown.

    A node's prices of a day come as one map, so readings clustered by node and date
    stay where they are.
    """
    known = prices.where(F.col("period").isNotNull())
    days = known.groupBy("node", F.col("trading_date").alias("read_date")).agg(
        F.map_from_entries(F.collect_list(F.struct("period", "price_mwh"))).alias("_prices")
    )
    joined = readings.join(days, ["node", "read_date"], "left")
    return joined.withColumn("price_mwh", F.col("_prices")[F.col("period")]).drop("_prices")


def ingest_node_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve price publications; write them partitioned by year."""
    prices = resolved_prices(RawTables(spark, data_dir)).withColumn(
        "year", F.year("trading_date")
    )
    stored = write_table(prices, "resolved_prices", partition_by=("year",))
    return stored.select("node", "trading_date", "period", "price_mwh", "is_final")


# --------------------------------------------------------------------------
# Generation
# --------------------------------------------------------------------------


def _numbered_columns(df: DataFrame, prefix: str) -> list[tuple[int, str]]:
    pattern = re.compile(rf"^{prefix}(\d+)$", re.IGNORECASE)
    found = [(period_from_column_name(c), c) for c in df.columns if pattern.match(c)]
    return sorted(found)


def normalise_fuel(code) -> F.Column:
    """Canonical fuel name for a code, ignoring case and surrounding spaces."""
    key = F.lower(F.trim(code))
    expr = F.lit(None).cast("string")
    for fuel in FUELS:
        expr = F.when(key == fuel.lower(), F.lit(fuel)).otherwise(expr)
    return expr


def long_generation(raw: DataFrame) -> Ingested:
    """Wide unit-day generation to MWh per fuel, date and period.

    Every date in the feed gets all seven fuels and every period column: a fuel
    with no unit row that day is 0, a fuel whose units all lack a period is
    null.
    """
    periods = _numbered_columns(raw, "tp")
    tp_cols = [c for _, c in periods]
    # Rows equal in unit and date are exact copies: keep one.  The copy removal
    # combines map-side; the deduplicated rows are then clustered by date once,
    # and the per-fuel sums and the completion run inside that clustering.
    per_unit = (
        raw.select("trading_date", "gen_code", "fuel_code", *[nan_to_null(c).alias(c) for c in tp_cols])
        .distinct()
        .repartition("trading_date")
        .withColumn("fuel", normalise_fuel("fuel_code"))
    )
    quarantine = per_unit.where(F.col("fuel").isNull()).withColumn(
        "quarantine_reason", F.lit("unknown fuel code")
    )
    per_fuel = per_unit.groupBy("trading_date", "fuel").agg(
        F.array(*[F.sum(c) for c in tp_cols]).alias("mwh_by_period")
    )
    per_day = per_fuel.groupBy("trading_date").agg(
        F.map_from_entries(
            F.collect_list(
                F.when(F.col("fuel").isNotNull(), F.struct("fuel", "mwh_by_period"))
            )
        ).alias("by_fuel")
    )
    zeros = F.array_repeat(F.lit(0.0), len(tp_cols))
    numbers = F.array(*[F.lit(p) for p, _ in periods])
    completed = per_day.select(
        "trading_date", F.explode(F.array(*[F.lit(f) for f in FUELS])).alias("fuel"), "by_fuel"
    ).select(
        "trading_date",
        "fuel",
        F.arrays_zip(
            numbers.alias("period"),
            F.coalesce(F.col("by_fuel")[F.col("fuel")], zeros).alias("mwh"),
        ).alias("cells"),
    )
    rows = completed.select("fuel", "trading_date", F.inline("cells")).select(
        "fuel", "trading_date", F.col("period").cast("int").alias("period"), "mwh"
    )
    return Ingested(rows, quarantine)


def ingest_generation_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    result = long_generation(RawTables(spark, data_dir).generation_detail)
    write_table(result.quarantine, "generation_quarantine")
    stored = write_table(
        result.rows.withColumn("year", F.year("trading_date")),
        "long_generation",
        partition_by=("year",),
    )
    return stored.select("fuel", "trading_date", "period", "mwh")


# --------------------------------------------------------------------------
# Carbon
# --------------------------------------------------------------------------


def long_carbon(raw: DataFrame) -> DataFrame:
    """Wide daily carbon to g/kWh and tCO2 per date and period, nulls kept."""
    intensity = dict(_numbered_columns(raw, "c_int"))
    emission = dict(_numbered_columns(raw, "etp"))
    numbers = sorted(set(intensity) | set(emission))
    cells = F.array(
        *[
            F.struct(
                F.lit(n).alias("period"),
                (nan_to_null(intensity[n]) if n in intensity else F.lit(None).cast("double")).alias(
                    "g_per_kwh"
                ),
                (nan_to_null(emission[n]) if n in emission else F.lit(None).cast("double")).alias(
                    "emission_t"
                ),
            )
            for n in numbers
        ]
    )
    # Rows repeating a date are copies.
    days = raw.dropDuplicates(["trading_date"])
    return days.select("trading_date", F.inline(cells)).select(
        "trading_date", F.col("period").cast("int").alias("period"), "g_per_kwh", "emission_t"
    )


def ingest_carbon_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = long_carbon(RawTables(spark, data_dir).carbon_intensity)
    stored = write_table(
        rows.withColumn("year", F.year("trading_date")), "long_carbon", partition_by=("year",)
    )
    return stored.select("trading_date", "period", "g_per_kwh", "emission_t")


# --------------------------------------------------------------------------
# Tariffs
# --------------------------------------------------------------------------


def tariff_plans(sheet: DataFrame) -> list[str]:
    """Plan columns of a wide sheet: every column after the two slot columns."""
    return [c for c in sheet.columns if c not in ("is_we", "trading_period")]


def tariff_rates(sheet: DataFrame, scale: Mapping[str, float] | None = None) -> Ingested:
    """Wide plan sheet to ``(plan_id, is_weekend, period, rate_kwh)``.

    Rates are taken as given, except that ``scale`` names factors by plan, such as
    0.01 for a plan quoted in cents.
    """
    scale = scale or {}
    flag = F.upper(F.trim("is_we"))
    prepared = sheet.select(
        F.when(flag == "TRUE", True).when(flag == "FALSE", False).alias("is_weekend"),
        parse_period("trading_period").alias("period"),
        "is_we",
        "trading_period",
        *[(F.col(p).cast("double") * scale.get(p, 1.0)).alias(p) for p in tariff_plans(sheet)],
    )
    good, bad = split_valid(
        prepared,
        F.col("is_weekend").isNotNull() & F.col("period").isNotNull(),
        "unparsable day type or period",
    )
    long = good.unpivot(
        ["is_weekend", "period"], tariff_plans(sheet), "plan_id", "rate_kwh"
    ).select("plan_id", "is_weekend", "period", "rate_kwh")
    return Ingested(long, bad)


def ingest_tariff_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    result = tariff_rates(RawTables(spark, data_dir).tariff_sheet)
    write_table(result.quarantine, "tariff_quarantine")
    return write_table(result.rows, "tariff_rates")


# --------------------------------------------------------------------------
# Weather reports
# --------------------------------------------------------------------------

REPORT_PREAMBLE = 15
REPORT_FOOTER = 7
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _report_field(fields, header, name: str):
    idx = F.array_position(header, F.lit(name))
    return F.when(idx > 0, F.trim(F.try_element_at(fields, idx.cast("int"))))


def _temperature(text):
    """Parsed value, null for a missing marker, NaN marks a value that failed."""
    missing = text.isNull() | (text == "") | (text == "-")
    return F.when(missing, F.lit(None).cast("double")).when(
        text.rlike(DECIMAL), text.cast("double")
    ).otherwise(F.lit(float("nan")))


def report_data_lines(lines: DataFrame) -> Ingested:
    """Data lines of station reports as (station, obs_date, tmax_c, tmin_c).

    Per report, lines are ranked by number; the first 15 and the last 7 are
    dropped and the next one is the header.  Fields are found by header name.
    A report is one station-year, so its window is small whatever the scale.
    """
    from pyspark.sql import Window

    per_file = Window.partitionBy("file_name")
    ranked = lines.select(
        "file_name",
        "line_no",
        "line",
        F.row_number().over(per_file.orderBy("line_no")).alias("rank"),
        F.count(F.lit(1)).over(per_file).alias("n_lines"),
    )
    header = (
        ranked.where(F.col("rank") == REPORT_PREAMBLE + 1)
        .select("file_name", F.transform(F.split("line", ","), lambda x: F.trim(x)).alias("header"))
    )
    body = ranked.where(
        (F.col("rank") > REPORT_PREAMBLE + 1)
        & (F.col("rank") <= F.col("n_lines") - REPORT_FOOTER)
        & (F.trim("line") != "")
    )
    joined = body.join(header, "file_name", "left")
    fields = F.split("line", ",")
    station_txt = _report_field(fields, F.col("header"), "Station")
    date_txt = _report_field(fields, F.col("header"), "Date(NZST)")
    obs_date = parse_short_date(date_txt)
    # A line cut short before its last needed field can't be trusted.
    needed = ("Station", "Date(NZST)", "Tmax(C)", "Tmin(C)")
    last_needed = F.greatest(*(F.array_position("header", F.lit(name)) for name in needed))
    parsed = joined.select(
        "file_name",
        "line_no",
        "line",
        F.coalesce(F.size(fields) >= last_needed, F.lit(False)).alias("complete"),
        F.when(station_txt.rlike(r"^[0-9]+$"), station_txt.cast("int")).alias("station"),
        obs_date.alias("obs_date"),
        _temperature(_report_field(fields, F.col("header"), "Tmax(C)")).alias("tmax_c"),
        _temperature(_report_field(fields, F.col("header"), "Tmin(C)")).alias("tmin_c"),
    )
    ok = (
        F.col("complete")
        & F.col("station").isNotNull()
        & F.col("obs_date").isNotNull()
        & ~F.coalesce(F.isnan("tmax_c"), F.lit(False))
        & ~F.coalesce(F.isnan("tmin_c"), F.lit(False))
    )
    good, bad = split_valid(parsed, ok, "unparsable data line")
    return Ingested(good.select("station", "obs_date", "tmax_c", "tmin_c"), bad)


def temperature_summary(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Mean Tmax and Tmin per key; Tavg is their mean (or the one present)."""
    agg = lines.groupBy(*keys).agg(F.avg("tmax_c").alias("tmax"), F.avg("tmin_c").alias("tmin"))
    tavg = F.coalesce((F.col("tmax") + F.col("tmin")) / 2, F.col("tmax"), F.col("tmin"))
    return agg.select(
        *keys,
        round_half_even("tmax", 2).alias("tmax_c"),
        round_half_even("tmin", 2).alias("tmin_c"),
        round_half_even(tavg, 2).alias("tavg_c"),
    )


def daily_weather(lines: DataFrame) -> Ingested:
    data = report_data_lines(lines)
    return Ingested(temperature_summary(data.rows, ["station", "obs_date"]), data.quarantine)


def ingest_weather_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    result = daily_weather(RawTables(spark, data_dir).weather_lines)
    write_table(result.quarantine, "weather_quarantine")
    return write_table(result.rows, "daily_weather")


# --------------------------------------------------------------------------
# Solar yields
# --------------------------------------------------------------------------


def solar_yields(raw: DataFrame) -> Ingested:
    parsed = with_period(
        raw.select(
            "station",
            "array",
            "trading_date",
            "trading_period",
            nan_to_null("yield_kw_m2").alias("unit_yield"),
        )
    )
    good, bad = split_valid(parsed, F.col("period").isNotNull(), "unparsable period label")
    return Ingested(good.select("station", "array", "trading_date", "period", "unit_yield"), bad)


def ingest_solar_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    result = solar_yields(RawTables(spark, data_dir).solar_yield)
    write_table(result.quarantine, "solar_yield_quarantine")
    stored = write_table(
        result.rows.withColumn("year", F.year("trading_date")), "solar_yields", partition_by=("year",)
    )
    return stored.select("station", "array", "trading_date", "period", "unit_yield")


# --------------------------------------------------------------------------
# Typical-day edits
# --------------------------------------------------------------------------


def latest_edits(requests: DataFrame) -> DataFrame:
    """Latest edit per (icp, season, is_weekend, period); ties take the larger kWh."""
    return latest_per_key(
        requests.withColumn("proposal_kwh", nan_to_null("proposal_kwh")),
        ["icp", "season", "is_weekend", "period"],
        order=[F.col("edited_at")],
        values=["proposal_kwh"],
    )

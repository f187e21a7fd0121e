"""Plan checks: no Python in the hot path, filters reach the scan, one shuffle to resolve reads."""

import contextlib
import datetime as dt
import io
import re

from gridspan.plans import battery, billing, cfd, grid, ingest, solar, usage
from gridspan.sources.raw import RawTables


def _plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def test_jobs_stay_in_the_jvm(spark, small_dir):
    for job in (usage.household_bill_projection, cfd.cfd_sell_only_sweep, solar.solar_daily,
                grid.grid_year_panel, usage.usage_trend):
        plan = _plan(job(spark, small_dir))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__
        assert "FlatMapGroupsInPandas" not in plan, job.__name__


def test_reading_resolution_combines_then_clusters(spark, small_dir):
    """One clustering by (icp, read_date) serves the copies, the winners, the
    per-period sum and the daily totals, without a sort."""
    readings = ingest.resolve_readings(RawTables(spark, small_dir).interval_reads).rows
    plan = _plan(usage.day_totals(readings))
    exchanges = re.findall(r"^\(\d+\) Exchange", plan, flags=re.MULTILINE)
    assert len(exchanges) == 1
    assert "hashpartitioning(icp#" in plan and "SortAggregate" not in plan


def test_resolving_aggregates_hold_days_not_halfhours(spark, small_dir):
    """No aggregate keeps a row with all ids for each half-hour, so large tasks need not spill."""
    plan = _plan(ingest.resolve_readings(RawTables(spark, small_dir).interval_reads).rows)
    keys = re.findall(r"^Keys \[\d+\]: (.*)", plan, flags=re.MULTILINE)
    assert any("meter_serial#" in k for k in keys) and not any(re.search(r"\bperiod#", k) for k in keys)


def test_monthly_bills_shuffle_readings_once(spark, small_dir):
    plan = _plan(billing.tariff_bill_with_fixed_charges(spark, small_dir))
    assert len(re.findall(r"hashpartitioning\(icp#", plan)) == 1


def test_usage_with_weather_scans_the_reads_once(spark, small_dir):
    plan = _plan(usage.usage_with_weather(spark, small_dir))
    assert len(re.findall(r"^Location: .*interval_reads", plan, flags=re.MULTILINE)) == 1


def test_spot_prices_meet_readings_by_day(spark):
    day, threshold = dt.date(2022, 3, 2), "spark.sql.autoBroadcastJoinThreshold"
    readings = spark.createDataFrame(
        [("a", day, 1, 5.0, "n"), ("a", day, 2, 1.0, "n"), ("b", day, 1, 2.0, None)],
        "icp string, read_date date, period int, kwh double, node string",
    )
    prices = spark.createDataFrame([("n", day, 1, 100.0), ("m", day, 2, 9.0)],
                                   "node string, trading_date date, period int, price_mwh double")
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        priced = ingest.with_spot_price(readings, prices)
        plan = _plan(priced)
        rows = {(r["icp"], r["period"]): r["price_mwh"] for r in priced.collect()}
    finally:
        spark.conf.set(threshold, before)
    assert not re.search(r"hashpartitioning\([^)]*period#", plan)
    assert rows == {("a", 1): 100.0, ("a", 2): None, ("b", 1): None}


def test_solar_intervals_shuffle_days_not_halfhours(spark):
    """Readings meet their location's generation by date, and one node's prices come to them."""
    day, threshold = dt.date(2022, 3, 2), "spark.sql.autoBroadcastJoinThreshold"
    readings = spark.createDataFrame(
        [("a", day, 1, 5.0), ("b", day, 1, 2.0), ("a", day, 2, 1.0), ("b", day, 2, None), ("a", day, 3, 4.0)],
        "icp string, read_date date, period int, kwh double",
    )
    registry = spark.createDataFrame([("a", 1, 7), ("b", 1, None)], "icp string, site_id int, station int")
    generation = spark.createDataFrame(
        [(7, "s", day, 1, 3.0), (7, "t", day, 1, None), (7, "s", day, 2, 2.0), (7, "s", day, 4, 2.0), (8, "s", day, 3, 9.0)],
        "station int, scenario_id string, trading_date date, period int, generation_kwh double",
    )
    rates = spark.createDataFrame([(False, 1, 0.25)], "is_weekend boolean, period int, rate_kwh double")
    prices = spark.createDataFrame([(day, 1, 100.0)], "trading_date date, period int, price_mwh double")
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        intervals = solar.net_load_of(readings, registry, generation)
        plan = _plan(solar.billing_of(intervals, rates, prices))
        rows = {(r["scenario_id"], r["period"]): (r["load_kwh"], r["generation_kwh"], r["net_kwh"]) for r in intervals.collect()}
    finally:
        spark.conf.set(threshold, before)
    assert not re.search(r"hashpartitioning\([^)]*period#", plan)
    assert rows == {("s", 1): (7.0, 3.0, 4.0), ("t", 1): (7.0, None, None), ("s", 2): (None, 2.0, None)}


def test_meter_day_reads_energy_once(spark, small_dir):
    """Finding each site's day needs no energy, and other days stay where they are."""
    plan = _plan(solar.solar_meter_day_detail(spark, small_dir))
    schemas = re.findall(r"^ReadSchema: .*trading_period:string.*", plan, flags=re.MULTILINE)
    assert len(schemas) > 1 and sum("kwh:" in schema for schema in schemas) == 1


def test_battery_series_gather_days_not_halfhours(spark, small_dir):
    plan = _plan(battery.solar_battery_savings(spark, small_dir))
    gathered = re.findall(r"Exchange\nInput \[\d+\]: (.*)\nArguments: hashpartitioning\(site_id#\d+L, scenario_id#", plan)
    assert gathered and not any("period#" in columns for columns in gathered)


def test_year_filter_reaches_the_scan(spark, small_dir):
    s = solar.SolarInputs(RawTables(spark, small_dir), dt.date(2022, 1, 1), dt.date(2022, 12, 31))
    plan = _plan(s.readings)
    assert "GreaterThanOrEqual(read_date,2022-01-01)" in plan
    assert "LessThanOrEqual(read_date,2022-12-31)" in plan


def test_scan_prunes_columns(spark, small_dir):
    plan = _plan(usage.series_extent(spark, small_dir))
    schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schema and all("source_file" not in line for line in schema)

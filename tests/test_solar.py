"""Solar money and carbon rules on hand-built intervals (invented for the test)."""

import datetime as dt

from pyspark.sql import functions as F

from gridspan.plans import solar
from tests.helpers import close

DAY = dt.date(2022, 3, 2)  # a Wednesday


def _intervals(spark, rows):
    return spark.createDataFrame(
        [(1, "s", DAY, p, load, gen, load - gen) for p, load, gen in rows],
        "site_id bigint, scenario_id string, trading_date date, period int, "
        "load_kwh double, generation_kwh double, net_kwh double",
    )


def test_billing_examples(spark):
    intervals = _intervals(spark, [(1, 10.0, 4.0), (2, 2.0, 6.0), (3, 10.0, 4.0)])
    rates = spark.createDataFrame([(False, p, 0.25) for p in (1, 2, 3)], "is_weekend boolean, period int, rate_kwh double")
    prices = spark.createDataFrame(
        [(DAY, 1, 100.0), (DAY, 2, 100.0), (DAY, 3, -50.0)], "trading_date date, period int, price_mwh double"
    )
    got = {r["period"]: r for r in solar.billing_of(intervals, rates, prices).collect()}
    assert (got[1]["baseline_cost"], got[1]["solar_cost"], got[1]["export_revenue"]) == (2.5, 1.5, 0.0)
    assert (got[2]["baseline_cost"], got[2]["solar_cost"]) == (0.5, 0.0) and close(got[2]["export_revenue"], 0.4)
    assert (got[3]["baseline_cost"], got[3]["solar_cost"]) == (2.5, 1.5) and close(got[3]["export_revenue"], 0.3)


def test_emission_examples(spark):
    intervals = _intervals(spark, [(1, 10.0, 4.0), (2, 2.0, 6.0)])
    carbon = spark.createDataFrame([(DAY, 1, 120.0), (DAY, 2, 120.0)], "trading_date date, period int, g_per_kwh double")
    got = {r["period"]: r for r in solar.emissions_of(intervals, carbon).collect()}
    assert (got[1]["kg_without"], got[1]["kg_with"], got[1]["t_without"], got[1]["t_with"]) == (1.2, 0.72, 0.001, 0.001)
    assert (got[2]["kg_without"], got[2]["kg_with"], got[2]["t_without"], got[2]["t_with"]) == (0.24, 0.0, 0.0, 0.0)


def test_generation_needs_every_array_and_propagates_null(spark):
    yields = spark.createDataFrame(
        [
            (7, "East", DAY, 1, 0.1), (7, "West", DAY, 1, 0.2), (7, "North", DAY, 1, 0.3),
            (7, "East", DAY, 2, 0.1), (7, "West", DAY, 2, None), (7, "North", DAY, 2, 0.3),
            (7, "East", DAY, 3, 0.1), (7, "North", DAY, 3, 0.3),
        ],
        "station int, array string, trading_date date, period int, unit_yield double",
    )
    gen = solar.generation_of(yields, solar.scenario_table(spark, solar.DEFAULT_SCENARIOS))
    got = {(r["scenario_id"], r["period"]): r["generation_kwh"] for r in gen.collect()}
    assert close(got[("ew_north", 1)], 0.1 * 850 + 0.2 * 850 + 0.3 * 250)
    assert ("ew_north", 2) in got and got[("ew_north", 2)] is None
    assert ("ew_north", 3) not in got and ("tilt31", 1) not in got
    zero = solar.generation_of(yields, solar.scenario_table(spark, [("z", "East", 0.0)]))
    assert all(r["generation_kwh"] == 0.0 for r in zero.collect())


def test_site_load_null_if_any_connection_null(spark):
    readings = spark.createDataFrame(
        [("a", DAY, 1, 1.0), ("b", DAY, 1, 2.0), ("a", DAY, 2, 1.0), ("b", DAY, 2, None), ("a", DAY, 3, 5.0)],
        "icp string, read_date date, period int, kwh double",
    )
    registry = spark.createDataFrame(
        [("a", 1, 20), ("b", 1, 10), ("c", 2, None)], "icp string, site_id bigint, station int"
    )
    got = {r["period"]: r["load_kwh"] for r in solar.site_load(readings, registry).collect()}
    assert got == {1: 3.0, 2: None, 3: 5.0}
    locs = {r["site_id"]: r["station"] for r in solar.site_locations(registry).collect()}
    assert locs == {1: 10}


def test_size_zero_saves_nothing_but_negative_price_imports(spark, small_dir):
    """With no array, cost with solar is the baseline up to rounding, and the
    only revenue is from importing in periods of negative spot price."""
    s = solar.SolarInputs(solar.RawTables(spark, small_dir), dt.date(2022, 1, 1), dt.date(2022, 12, 31))
    measured = s.measured(s.generation([("zero", "North", 0.0)]))
    negative = {
        r["site_id"]: r["rev"]
        for r in measured.where("price_mwh < 0")
        .groupBy("site_id")
        .agg(F.sum(-F.col("load_kwh") / 1000 * F.col("price_mwh")).alias("rev"))
        .collect()
    }
    summary = solar.savings_summary_of(measured).collect()
    assert summary
    for r in summary:
        assert r["generation_kwh"] == 0.0
        assert close(r["export_revenue"], negative.get(r["site_id"], 0.0), 1e-9)
        assert abs(r["solar_cost"] - r["baseline_cost"]) <= 0.0005 * 48 * 366


def test_size_sweep_generation_grows(spark, small_dir):
    rows = solar.solar_size_sweep(spark, small_dir).collect()
    by_site = {}
    for r in rows:
        by_site.setdefault(r["site_id"], []).append((r["size"], r["generation_kwh"]))
    for series in by_site.values():
        gens = [g for _, g in sorted(series)]
        assert gens == sorted(gens)


def test_summary_text_matches_comparison(spark, small_dir):
    text = {(r["site_id"], r["array"]): r for r in solar.solar_summary_text(spark, small_dir).collect()}
    comp = solar.solar_system_comparison(spark, small_dir).collect()
    assert len(text) == len(comp) > 0
    for c in comp:
        t = text[(c["site_id"], c["array"])]
        assert t["generation_text"].endswith(" kWh") and t["baseline_text"].startswith("$")
        assert abs(float(t["final_cost_text"][1:].replace(",", "")) - c["final_cost"]) <= 0.005 + 1e-9
        assert abs(float(t["t_with_text"][:-4].replace(",", "")) - c["t_with"]) <= 0.0005 + 1e-12

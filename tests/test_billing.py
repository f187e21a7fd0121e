"""Bills, margins, completed series and weather response on rows made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridspan.plans import billing, solar, usage
from gridspan.plans.ingest import resolve_readings
from gridspan.sources.raw import RawTables

READINGS = "icp string, read_date date, period int, kwh double"
CHARGES = "plan_id string, daily_charge double, demand_charge double, rate_scale double"
RATES = "plan_id string, is_weekend boolean, period int, rate_kwh double"
DAY = dt.date(2022, 3, 2)


def flat_rates(spark, plan, rate):
    return spark.createDataFrame([(plan, w, p, rate) for w in (True, False) for p in range(1, 49)], RATES)


def bills(spark, readings, charges, plan="p"):
    plans = spark.createDataFrame([("a", plan)], "icp string, plan_id string")
    out = billing.yearly_bills(
        spark.createDataFrame(readings, READINGS), plans, flat_rates(spark, "p", 0.25), spark.createDataFrame(charges, CHARGES)
    )
    return {r.year: r for r in out.collect()}


def test_bill_of_one_day(spark):
    r = bills(spark, [("a", DAY, p, 0.5) for p in range(1, 49)], [("p", 1.0, 5.0, None)])[2022]
    assert (r.energy_cost, r.fixed_cost, r.demand_cost, r.total_cost) == (6.0, 1.0, 5.0, 12.0)


def test_bill_of_years_without_readings(spark):
    readings = [("a", dt.date(2020, 12, 30), 1, 2.0), ("a", dt.date(2022, 1, 3), 1, -2.0), ("a", dt.date(2022, 1, 3), 49, 7.0)]
    found = bills(spark, readings, [("p", 2.0, None, None)])
    assert {y: (r.billed_days, r.energy_cost, r.total_cost) for y, r in found.items()} == {
        2020: (2, 0.5, 4.5), 2021: (365, 0.0, 730.0), 2022: (3, -0.5, 5.5)}
    assert found[2022].unpriced_kwh == 7.0
    unknown = bills(spark, readings, [("p", None, 5.0, None)])
    assert unknown[2022].fixed_cost is None and unknown[2022].total_cost is None and unknown[2022].demand_cost == 70.0
    assert bills(spark, readings, [])[2020].demand_cost == 0


def test_rates_in_cents_are_scaled(spark):
    sheet = spark.createDataFrame([("TRUE", "0:00", 25.0, 0.3)], "is_we string, trading_period string, c double, d double")
    rates = billing.scaled_rates(sheet, spark.createDataFrame([("c", 1.0, None, 0.01)], CHARGES)).collect()
    assert {r.plan_id: r.rate_kwh for r in rates} == {"c": 0.25, "d": 0.3}


def test_margin_counts_connections_and_unpriced_energy(spark):
    readings = [("a", DAY, 1, 2.0), ("a", DAY, 2, 1.0), ("b", DAY, 1, 4.0), ("c", DAY, 1, 9.0), ("a", DAY, 3, None)]
    registry = spark.createDataFrame(
        [("a", "p", "n"), ("b", "p", "n"), ("c", "p", None), ("d", None, "n")], "icp string, plan_id string, node string")
    prices = spark.createDataFrame([("n", DAY, 1, 100.0), ("n", DAY, 2, -500.0)],
                                   "node string, trading_date date, period int, price_mwh double")
    r = billing.plan_margins(spark.createDataFrame(readings, READINGS), registry, flat_rates(spark, "p", 0.3), prices).first()
    assert (r.plan_id, r.year, r.month, r.connections, r.kwh, r.unpriced_kwh) == ("p", 2022, 3, 2, 7.0, 9.0)
    assert r.spot_cost == pytest.approx(0.6 - 0.5) and r.margin == pytest.approx(2.1 - 0.1)
    assert r.margin_c_kwh == pytest.approx(100 * 2.0 / 7)


def test_weather_line(spark):
    days = spark.createDataFrame(
        [("a", 10.0, 20.0), ("a", 12.0, 15.0), ("a", 17.0, 10.0), ("a", None, 3.0), ("a", 5.0, None),
         ("b", 1.0, 4.0), ("b", 2.0, 5.0), ("c", 3.0, 5.0), ("c", 3.0, 5.0), ("c", 4.0, 5.0), ("d", None, 1.0),
         ("e", 2.0, 1.0), ("e", 2.0, 2.0), ("e", 2.0, 3.0)],
        "icp string, daily_kwh double, tavg_c double")
    normals = spark.createDataFrame([("a", 12.0), ("c", 12.0), ("e", 9.0)], "icp string, normal_tavg_c double")
    found = {r.icp: r for r in usage.weather_response_of(days, normals).collect()}
    assert found["a"].days == 3 and found["a"].kwh_per_degree == pytest.approx(-0.7)
    assert found["a"].normal_daily_kwh == pytest.approx(15.1)
    assert found["b"].kwh_per_degree is None and found["b"].mean_daily_kwh == 1.5
    assert found["c"].kwh_per_degree is None and found["c"].normal_daily_kwh is None
    assert (found["d"].days, found["d"].mean_daily_kwh) == (0, None)
    assert found["e"].r_squared is None and found["e"].normal_daily_kwh == 2.0


@pytest.mark.parametrize("last", [False, True])
def test_parts_sum_to_load_and_generation(spark, small_dir, last):
    day = solar.net_load(spark, small_dir).agg(F.max("trading_date")).first()[0] if last else None
    parts = solar.solar_meter_day_detail(spark, small_dir, day)
    total = F.when(F.count("kwh") == F.count("*"), F.sum("kwh"))
    sums = {(*r[:4], r.part): r.total for r in parts.groupBy(*solar.INTERVAL_KEY, "part").agg(total.alias("total")).collect()}
    days = parts.select("site_id", "scenario_id", "trading_date").distinct()
    net = solar.net_load(spark, small_dir).join(days, days.columns, "left_semi").collect()
    assert len(sums) == 2 * len(net) > 0
    for r in net:
        key = (r.site_id, r.scenario_id, r.trading_date, r.period)
        assert sums[*key, "meter"] == (None if r.load_kwh is None else pytest.approx(r.load_kwh))
        assert sums[*key, "array"] == (None if r.generation_kwh is None else pytest.approx(r.generation_kwh))

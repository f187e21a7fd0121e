"""Batteries against plain loops (energy and prices made up for the tests)."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from gridspan.plans import battery, cfd
from gridspan.plans.ingest import resolved_prices
from gridspan.sources.raw import RawTables

BILLED = "site_id long, scenario_id string, trading_date date, period int, net_kwh double, rate_kwh double, price_mwh double"


def walk(rows, b):
    """The battery step by step, as its rules say."""
    out, charge = {}, 0.0
    for _, _, day, _, net, rate, price in sorted(rows, key=lambda r: (r[2], r[3])):
        year = out.setdefault(day.year, [0.0] * 4)
        left = net
        if net is not None and net < 0:
            c = min(-net, b.limit_kwh, (b.capacity_kwh - charge) / b.efficiency)
            charge, left = charge + b.efficiency * c, net + c
            year[0] += c
        elif net is not None and net > 0:
            d = min(net, b.limit_kwh, charge)
            charge, left = charge - d, net - d
            year[1] += d
        for i, n in ((2, net), (3, left)):
            if n is not None:
                year[i] += max(n * rate, 0) if rate is not None else 0
                year[i] -= max(-n / 1000 * price, 0) if price is not None else 0
    return out


def series(site, seed):
    draw = random.Random(seed)
    rows = []
    for day in range(0, 500, draw.choice([1, 3])):
        for period in range(1, 49):
            net = draw.choice([None, 0.0, draw.uniform(-300, 300), draw.uniform(-40, 60)])
            rows.append((site, "s", dt.date(2020, 10, 1) + dt.timedelta(day), period, net,
                         draw.choice([None, 0.2, 0.3]), draw.choice([None, -50.0, 90.0, 300.0])))
    return rows


@pytest.mark.parametrize("b", [battery.SiteBattery(), battery.SiteBattery(20, 1500, 0.5), battery.SiteBattery(capacity_kwh=0)])
def test_equals_a_plain_loop(spark, b):
    sites = {site: series(site, site) for site in range(4)}
    rows = spark.createDataFrame([r for s in sites.values() for r in s], BILLED).repartition(5)
    found = {(r.site_id, r.year): r for r in battery.battery_savings_of(rows, b).collect()}
    expected = {(site, year): v for site, s in sites.items() for year, v in walk(s, b).items()}
    assert set(found) == set(expected)
    for key, values in expected.items():
        r = found[key]
        assert (r.charged_kwh, r.discharged_kwh, r.cost_without, r.cost_with) == pytest.approx(values, rel=1e-9, abs=1e-6)
        assert r.saving == r.cost_without - r.cost_with
        assert b.capacity_kwh or r.saving == 0


def test_stores_no_more_than_it_loses(spark):
    rows = [(1, "s", dt.date(2022, 1, 1), p, n, 0.3, 100.0) for p, n in enumerate([-100.0, 50.0, 60.0], 1)]
    r = battery.battery_savings_of(spark.createDataFrame(rows, BILLED)).first()
    assert (r.charged_kwh, r.discharged_kwh) == pytest.approx((100.0, 90.0))


def test_without_capacity_nothing_is_saved(spark, small_dir):
    rows = battery.solar_battery_savings(spark, small_dir, battery=battery.SiteBattery(capacity_kwh=0)).collect()
    assert rows and all(r.saving == 0 and r.charged_kwh == 0 for r in rows)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.1", "odd"])
def test_forecast_beats_repeating_the_day_before(spark, data_root, folder):
    out = battery.battery_forecast_dispatch(spark, os.path.join(data_root, folder)).toPandas()
    for _, phase in out.sort_values("trading_date").groupby("phase"):
        assert phase.forecast_value.isna().tolist() == [True] + [False] * (len(phase) - 1)
        naive = phase.asset_value.diff().abs()[1:].mean()
        error = (phase.forecast_value - phase.asset_value).abs()[1:].mean()
        assert error <= naive
    assert (out.profit <= out.best_profit + 1e-12).all()


def test_later_prices_do_not_change_a_forecast(spark, small_dir):
    prices = resolved_prices(RawTables(spark, small_dir))
    day = dt.date(2021, 6, 15)
    changed = prices.withColumn("price_mwh", F.when(F.col("trading_date") < F.lit(day), F.col("price_mwh")).otherwise(
        F.col("period") * 37.0))
    params = cfd.CfdParams(cycle_cost=5.0)
    before, after = (
        {(r.trading_date, r.phase): r for r in battery.forecast_dispatch_of(p, params).where(F.col("trading_date") <= F.lit(day)).collect()}
        for p in (prices, changed)
    )
    assert {k: r.forecast_value for k, r in before.items()} == {k: r.forecast_value for k, r in after.items()}
    assert before[day, 1].asset_value != after[day, 1].asset_value
    for r in after.values():
        assert r.run == int(r.forecast_value is not None and r.forecast_value > 5)
        assert r.profit == r.run * (r.asset_value - 5)

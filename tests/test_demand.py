"""Network peaks, controlled load and the grid's response, on small tables made up for the tests."""

import datetime as dt
import itertools
import os

import numpy as np
import pytest

from gridspan.plans import battery, marginal
from gridspan.plans.marginal_sql import MARGINAL_GRID_RESPONSE_SQL
from tests.helpers import assert_frames_match, run_duckdb

DAY = dt.date(2022, 1, 3)
READINGS = "icp string, read_date date, period int, kwh double"


def best_by_trial(prices, b):
    """Greatest earnings of all schedules."""
    best = 0.0
    for moves in itertools.product((-1, 0, 1), repeat=len(prices)):
        levels = np.cumsum(moves)
        if len(moves) == 0 or (levels.min() >= 0 and levels.max() <= b.slots):
            value = sum(-p * b.cap_mwh * (m / b.efficiency if m > 0 else m) for m, p in zip(moves, prices))
            best = max(best, value)
    return best


@pytest.mark.parametrize("slots", [0, 1, 2, 3])
def test_site_value_is_the_best_of_all_schedules(spark, slots):
    b = battery.TradingBattery(slots=slots)
    rng = np.random.default_rng(slots)
    series = {"E": [50, 60, 100, 100], "N": [None, None], "M": [-20, None, -5, 30]}
    series |= {f"R{i}": [float(p) for p in rng.integers(-50, 200, 7)] for i in range(4)}
    rows = [
        (n, DAY + dt.timedelta(i // 48), i % 48 + 1, None if p is None else float(p))
        for n, prices in series.items()
        for i, p in enumerate(prices)
    ]
    found = battery.site_values_of(
        spark.createDataFrame(rows[::-1], "node string, trading_date date, period int, price_mwh double"), b
    ).collect()
    values = {r.node: r.best_value for r in found}
    for node, prices in series.items():
        assert values[node] == pytest.approx(best_by_trial([p for p in prices if p is not None], b))
    assert slots != 3 or values["E"] == pytest.approx(15.5556, abs=1e-4)
    assert all(r.site_rank == 1 + sum(v > r.best_value for v in values.values()) for r in found)


def halfhours(spark, rows):
    """Wind and gas share the total in known parts; the other fuels stand still."""
    generation = [
        (fuel, d, p, {"Wind": 0.25 * t, "Gas": 0.75 * t}.get(fuel, 1.0)) for d, p, t in rows for fuel in marginal.FUELS
    ]
    carbon = [(d, p, 0.3 * t) for d, p, t in rows]
    return marginal.complete_halfhours(
        spark.createDataFrame(generation, "fuel string, trading_date date, period int, mwh double"),
        spark.createDataFrame(carbon, "trading_date date, period int, emission_t double"),
    )


def test_steps_cross_midnight_and_stop_at_gaps(spark):
    short, long = dt.date(2022, 9, 25), dt.date(2022, 4, 3)
    rows = [(short, 46, 10.0), (short, 47, 99.0), (short + dt.timedelta(1), 1, 30.0), (short + dt.timedelta(1), 3, 5.0)]
    rows += [(long, 50, 1.0), (long + dt.timedelta(1), 1, 4.0)]
    steps = marginal.steps_of(halfhours(spark, rows), ["total"]).collect()
    assert {(r.trading_date, r.period, r.total) for r in steps} == {
        (short + dt.timedelta(1), 1, 20.0),
        (long + dt.timedelta(1), 1, 3.0),
    }


def test_slopes_tell_which_fuel_follows(spark):
    days = [dt.date(2022, 1, 3) + dt.timedelta(i) for i in range(3)]
    rows = [(d, p, 100.0 * p + 10 * i * p) for i, d in enumerate(days) for p in (1, 2)]
    rows += [(d, p, 7.0 * p) for d in days for p in (10, 11)]
    found = {r.period: r for r in marginal.marginal_response(halfhours(spark, rows)).collect()}
    r = found[2]
    assert (r.steps, r.wind, r.gas, r.hydro) == (3, pytest.approx(0.25), pytest.approx(0.75), pytest.approx(0))
    assert r.marginal_g_per_kwh == pytest.approx(300)
    assert found[11].steps == 3 and found[11].wind is None and found[11].marginal_g_per_kwh is None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "job,sql,keys",
    [
        (marginal.marginal_grid_response, MARGINAL_GRID_RESPONSE_SQL, ["season", "is_weekend", "period"]),
    ],
)
def test_matches_reference_sql(spark, data_root, folder, job, sql, keys):
    path = os.path.join(data_root, folder)
    actual = job(spark, path).toPandas()
    assert len(actual)
    assert_frames_match(actual, run_duckdb(sql, path), keys, rel=1e-7)

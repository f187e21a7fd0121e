"""Battery and contract back-tests on hand-built prices (invented for the test)."""

import datetime as dt
import itertools
import random
from dataclasses import replace

import pytest

from gridspan.plans import cfd
from gridspan.plans.ingest import resolved_prices
from gridspan.sources.raw import RawTables
from tests.helpers import close

DAY = dt.date(2022, 3, 1)


def _prices(spark, rows):
    return spark.createDataFrame(
        rows, "node string, trading_date date, period int, price_mwh double"
    )


def _example_day(spark, day=DAY, null_hedge_period=None):
    """Asset: phase 1 charge 50 / discharge 150, phase 2 charge 60 / discharge 50.
    Hedge: phase 1 charge 60 / discharge 170, phase 2 charge 130 / discharge 140."""
    asset = {3: 50, 4: 50, 5: 50, 15: 150, 16: 150, 17: 150, 23: 60, 24: 60, 25: 60, 37: 50, 38: 50, 39: 50}
    hedge = {3: 60, 4: 60, 5: 60, 15: 170, 16: 170, 17: 170, 23: 130, 24: 130, 25: 130, 37: 140, 38: 140, 39: 140}
    rows = [("HUA2201", day, p, float(v)) for p, v in asset.items()]
    rows += [
        ("HUB2201", day, p, None if p == null_hedge_period else float(v)) for p, v in hedge.items()
    ]
    # Other periods and another node must not matter.
    rows += [("HUA2201", day, 30, 999.0), ("OTHER", day, 3, 1e6)]
    return _prices(spark, rows)


def _by_phase(df, col):
    return {r["phase"]: r[col] for r in df.collect()}


def test_battery_value(spark):
    rows = cfd.ledger(_example_day(spark), cfd.CfdParams(), 2022)
    assert close(_by_phase(rows, "asset_value")[1], 60.0)
    assert close(_by_phase(rows, "asset_value")[2], -6.0)


def test_two_sided_and_sell_only_values(spark):
    two = cfd.ledger(_example_day(spark), cfd.CfdParams(), 2022)
    assert close(_by_phase(two, "cfd_value")[1], -6.0)
    assert close(_by_phase(two, "cfd_value")[2], 36.0)
    sell = cfd.ledger(_example_day(spark), cfd.CfdParams(option=cfd.SELL_ONLY), 2022)
    assert close(_by_phase(sell, "cfd_value")[1], 18.0)
    assert close(_by_phase(sell, "cfd_value")[2], 78.0)


def test_null_price_keeps_strike_leg(spark):
    rows = cfd.ledger(_example_day(spark, null_hedge_period=16), cfd.CfdParams(), 2022)
    r = [x for x in rows.collect() if x["phase"] == 1][0]
    assert close(r["sell_strike_leg"], 0.2 * 200 * 3)
    assert close(r["sell_spot_leg"], 0.2 * 340)


def test_ledger_dispatch_with_cycle_cost(spark):
    rows = cfd.ledger(_example_day(spark), cfd.CfdParams(cycle_cost=10.0), 2022).collect()
    by = {r["phase"]: r for r in rows}
    assert by[1]["run"] == 1 and close(by[1]["revenue"], 54.0)
    assert by[2]["run"] == 0 and close(by[2]["revenue"], 36.0)


def test_summaries_for_one_day(spark):
    params = cfd.CfdParams(cycle_cost=10.0, days=1)
    s = {r["phase"]: r for r in cfd.yearly_summaries(
        cfd.ledger(_example_day(spark), params, 2022), params, [2022]).collect()}
    assert [close(s[p]["always_run_profit"], v) for p, v in (("1", 50), ("2", -16), ("total", 34))] == [True] * 3
    assert [close(s[p]["cfd_only_profit"], v) for p, v in (("1", -6), ("2", 36), ("total", 30))] == [True] * 3
    assert [close(s[p]["combined_profit"], v) for p, v in (("1", 44), ("2", 20), ("total", 64))] == [True] * 3
    assert [close(s[p]["optimised_profit"], v) for p, v in (("1", 44), ("2", 36), ("total", 80))] == [True] * 3
    assert s["1"]["optimised_cycles"] == 1 and s["2"]["optimised_cycles"] == 0
    for p in ("1", "2", "total"):
        assert s[p]["optimised_profit"] >= s[p]["cfd_only_profit"]


def test_year_without_rows_gives_zeros_but_counts_cost(spark):
    params = cfd.CfdParams(cycle_cost=1.0)
    s = cfd.yearly_summaries(cfd.ledger(_example_day(spark), params, 2020, 2022), params, [2020, 2022])
    rows = {(r["year"], r["phase"]): r for r in s.collect()}
    assert close(rows[(2020, "1")]["cfd_only_profit"], 0.0)
    assert close(rows[(2020, "1")]["always_run_profit"], -365.0)
    assert close(rows[(2020, "total")]["always_run_profit"], -730.0)


def test_dates_without_window_rows_still_count(spark):
    day2 = DAY + dt.timedelta(days=1)
    prices = _example_day(spark).union(_prices(spark, [("HUB2201", day2, 44, 10.0)]))
    rows = cfd.ledger(prices, cfd.CfdParams(), 2022).where(f"trading_date = '{day2}'").collect()
    assert len(rows) == 2 and all(close(r["asset_value"], 0.0) and close(r["cfd_value"], 0.0) for r in rows)


@pytest.mark.parametrize("option,grid", [(cfd.TWO_SIDED, cfd.TWO_SIDED_GRID), (cfd.SELL_ONLY, cfd.SELL_ONLY_GRID)])
def test_sweep_rows_equal_single_runs(spark, small_dir, option, grid):
    prices = resolved_prices(RawTables(spark, small_dir)).cache()
    params = cfd.CfdParams(option=option, cycle_cost=5.0)
    swept = {
        (r["year"], r["c1"], r["d1"], r["c2"], r["d2"]): r
        for r in cfd.sweep(prices, params, grid, [2021, 2022]).collect()
    }
    combos = list(itertools.product(grid[0][0], grid[0][1], grid[1][0], grid[1][1]))
    assert len(swept) == 2 * len(combos)
    random.seed(3)
    for c1, d1, c2, d2 in random.sample(combos, 3):
        p = replace(params, phases=(
            cfd.Phase(c1, d1, 100.0, 200.0), cfd.Phase(c2, d2, 200.0, 270.0)))
        single = {
            (r["year"], r["phase"]): r
            for r in cfd.yearly_summaries(cfd.ledger(prices, p, 2021, 2022), p, [2021, 2022]).collect()
        }
        for year in (2021, 2022):
            row = swept[(year, c1, d1, c2, d2)]
            assert close(row["optimised_profit_1"], single[(year, "1")]["optimised_profit"], 1e-9)
            assert close(row["optimised_profit_total"], single[(year, "total")]["optimised_profit"], 1e-9)
            assert close(row["cfd_only_total"], single[(year, "total")]["cfd_only_profit"], 1e-9)
            assert close(row["always_run_total"], single[(year, "total")]["always_run_profit"], 1e-9)
            assert close(row["combined_total"], single[(year, "total")]["combined_profit"], 1e-9)


def test_sweep_sizes(spark, small_dir):
    assert cfd.cfd_scenario_sweep(spark, small_dir).count() == 3 * 256
    assert cfd.cfd_sell_only_sweep(spark, small_dir).count() == 3 * 2688

"""Contract sizes on costs and prices made up for the tests."""

import datetime as dt
import os

import numpy as np
import pytest

from gridspan.plans import hedging
from gridspan.plans.hedging_sql import SPOT_HEDGE_COVER_SQL
from tests.helpers import assert_frames_match, run_duckdb


def cover(spark, costs, hubs):
    days = [dt.date(2022, 1, 1) + dt.timedelta(i) for i in range(len(costs))]
    rows = spark.createDataFrame([("a", d, float(c)) for d, c in zip(days, costs)], "icp string, read_date date, daily_cost double")
    prices = spark.createDataFrame([(d, float(h)) for d, h in zip(days, hubs)], "read_date date, hub double")
    return hedging.hedge_cover(rows, prices).first()


def test_best_size_and_what_it_leaves(spark):
    r = cover(spark, [1, 2, 6], [50, 100, 150])
    assert r.hedge_kw == pytest.approx(2.0833, abs=1e-4)

    def deviation(kw):
        return np.std(np.array([1, 2, 6]) - kw * 24 / 1000 * (np.array([50, 100, 150]) - 80))

    assert r.hedged_sd == pytest.approx(deviation(r.hedge_kw)) and r.hedged_sd <= r.cost_sd
    assert all(deviation(r.hedge_kw + step) > r.hedged_sd for step in (-0.1, 0.1))


@pytest.mark.parametrize("costs,hubs", [([1, 2], [50, 60]), ([1, 2, 3], [50, 50, 50])])
def test_no_line_without_three_days_and_two_prices(spark, costs, hubs):
    r = cover(spark, costs, hubs)
    assert r.days == len(costs) and r.hedge_kw is None and r.hedged_sd is None and r.cost_sd > 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    actual = hedging.spot_hedge_cover(spark, path).toPandas()
    assert len(actual)
    assert_frames_match(actual, run_duckdb(SPOT_HEDGE_COVER_SQL, path), ["icp", "year"])

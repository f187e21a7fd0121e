"""Usage patterns, tariffs and bills on hand-built rows (invented for the test)."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from gridspan.operators.lowess import lowess
from gridspan.plans import usage
from tests.helpers import close

SLOT_SCHEMA = (
    "icp string, plan_id string, season string, is_weekend boolean, period int, "
    "pattern_kwh double, rate_kwh double, ci_g_per_kwh double, proposal_kwh double"
)


def _flat_priced(spark, day_types=(("high", False), ("high", True), ("low", False), ("low", True))):
    rows = []
    for season, weekend in day_types:
        for p in range(1, 49):
            rate = 0.276 if 15 <= p <= 42 else 0.108
            rows.append(("icp1", "plan", season, weekend, p, 0.5, rate, 100.0, 0.5))
    return spark.createDataFrame(rows, SLOT_SCHEMA)


def test_typical_day_cost_and_free_hour(spark):
    priced = _flat_priced(spark, (("high", False),))
    cost = usage.typical_day_cost_of(usage.apply_proposal_of(priced, None)).first()
    assert close(cost["pattern_cost"], 4.944) and close(cost["proposal_cost"], 4.944)
    assert close(cost["pattern_kg"], 2.4) and close(cost["unallocated_kwh"], 0.0)
    free = usage.typical_day_cost_of(usage.apply_proposal_of(priced, None, free_start=43)).first()
    assert close(free["proposal_cost"], 4.836) and close(free["pattern_kg"], 2.4)


def test_unedited_proposal_equals_pattern(spark):
    out = usage.apply_proposal_of(_flat_priced(spark), None).collect()
    assert all(r["proposal_kwh"] == r["pattern_kwh"] and r["billable"] == 1 for r in out)


def test_latest_edit_wins_and_cleared_cell_falls_back(spark):
    priced = _flat_priced(spark, (("high", False),))
    t = dt.datetime(2022, 1, 1)
    edits = spark.createDataFrame(
        [
            ("icp1", "high", False, 10, 2.0, t),
            ("icp1", "high", False, 10, 3.0, t + dt.timedelta(hours=1)),
            ("icp1", "high", False, 10, 3.0, t + dt.timedelta(hours=1)),
            ("icp1", "high", False, 11, 1.0, t),
            ("icp1", "high", False, 11, None, t + dt.timedelta(hours=1)),
            ("icp1", "high", False, 12, 1.0, t),
            ("icp1", "high", False, 12, 4.0, t),
            ("icp1", "low", True, 12, 9.0, t),
        ],
        "icp string, season string, is_weekend boolean, period int, proposal_kwh double, edited_at timestamp",
    )
    got = {r["period"]: r["proposal_kwh"] for r in usage.apply_proposal_of(priced, edits).collect()}
    assert got[10] == 3.0 and got[11] == 0.5 and got[12] == 4.0 and got[13] == 0.5
    assert len(got) == 48


def test_annual_projection_of_flat_load(spark):
    priced = _flat_priced(spark)
    counts = usage.calendar_counts(spark.range(1).select(F.lit(2022).alias("year")))
    proj = usage.annual_projection(usage.typical_day_cost_of(usage.apply_proposal_of(priced, None)), counts).first()
    assert close(proj["annual_pattern_kg"], 876.0)
    assert close(proj["annual_pattern_cost"], 1804.56)
    assert proj["day_types"] == 4
    free = usage.annual_projection(
        usage.typical_day_cost_of(usage.apply_proposal_of(priced, None, free_start=43)), counts
    ).first()
    assert close(free["annual_proposal_cost"], 1765.14)


def test_calendar_counts_2022_and_leap_year(spark):
    counts = usage.calendar_counts(spark.createDataFrame([(2022,), (2020,)], "year int"))
    got = {(r["year"], r["season"], r["is_weekend"]): r["days"] for r in counts.collect()}
    assert got[(2022, "high", False)] == 131 and got[(2022, "high", True)] == 53
    assert got[(2022, "low", False)] == 129 and got[(2022, "low", True)] == 52
    assert sum(v for (y, _, _), v in got.items() if y == 2020) == 366


def _readings(spark, values, icp="icp1", start=dt.date(2022, 6, 1)):
    rows = []
    for d, day_values in enumerate(values):
        for p, v in enumerate(day_values, start=1):
            rows.append((icp, start + dt.timedelta(days=d), p, v))
    return spark.createDataFrame(rows, "icp string, read_date date, period int, kwh double")


def test_load_pattern_percentile_and_bounds(spark):
    # Five ordinary weekdays would be filtered by the quartile rule, so build
    # the pattern from typical rows directly.
    typical = spark.createDataFrame(
        [("icp1", "high", False, dt.date(2022, 6, i + 1), 1, v) for i, v in enumerate([1.0, 2.0, 3.0, 4.0, 10.0])]
        + [("icp1", "high", False, dt.date(2022, 6, 9), 1, None), ("icp1", "high", False, dt.date(2022, 6, 9), 49, 7.0)],
        "icp string, season string, is_weekend boolean, read_date date, period int, kwh double",
    )
    row = usage.load_pattern_of(typical).first()
    assert row["pattern_kwh"] == 3.4 and row["min_kwh"] == 1.0 and row["max_kwh"] == 10.0
    assert row["day_total_kwh"] == 3.4 and row["period"] == 1


def test_carbon_pattern_percentile(spark):
    rows = [(dt.date(2022, 6, 6) + dt.timedelta(days=7 * i), 1, float(v), 0.0) for i, v in enumerate([1, 2, 3, 4, 10])]
    rows.append((dt.date(2021, 6, 7), 1, 500.0, 0.0))
    carbon = spark.createDataFrame(rows, "trading_date date, period int, g_per_kwh double, emission_t double")
    r = usage.carbon_pattern_of(carbon).first()
    assert r["ci_p35"] == 2.4 and r["ci_min"] == 1.0 and r["ci_max"] == 10.0


def test_daily_usage_trailing_year_and_independence(spark):
    days = [[1.0] * 48 for _ in range(400)]
    a = _readings(spark, days, "a", dt.date(2021, 1, 1))
    b = _readings(spark, [[None] * 48, [2.0] * 48], "b", dt.date(2022, 3, 1))
    alone = usage.daily_usage_of(a).orderBy("read_date").collect()
    both = usage.daily_usage_of(a.union(b))
    assert len(alone) == 365 and alone[0]["read_date"] == dt.date(2021, 1, 1) + dt.timedelta(days=35)
    assert both.where("icp = 'a'").count() == 365
    bd = {r["read_date"]: r["daily_kwh"] for r in both.where("icp = 'b'").collect()}
    assert bd == {dt.date(2022, 3, 1): 0.0, dt.date(2022, 3, 2): 96.0}


def test_typical_days_share_bounds_across_day_types(spark):
    totals = [1, 2, 3, 4, 5, 6, 7, 8]
    r = _readings(spark, [[t / 48] * 48 for t in totals], start=dt.date(2022, 6, 6))
    kept = {x["read_date"] for x in usage.typical_days_of(r).collect()}
    # Q1 = 2.75 and Q3 = 6.25 over all eight days, weekdays and weekends alike.
    assert kept == {dt.date(2022, 6, 6) + dt.timedelta(days=i) for i in (2, 3, 4, 5)}


def _numpy_lowess(xs, ys, frac=0.08, iterations=3):
    n = len(xs)
    k = max(2, int(np.floor(frac * n)))
    rw = np.ones(n)
    fit = ys.copy()
    for _ in range(iterations + 1):
        fit = np.empty(n)
        for i in range(n):
            d = np.abs(xs - xs[i])
            dmax = np.sort(d)[k - 1]
            w = np.where(d < dmax, (1 - (d / dmax) ** 3) ** 3, 0.0) * rw
            if (w > 0).sum() < 2:
                fit[i] = ys[i]
                continue
            xb = (w * xs).sum() / w.sum()
            yb = (w * ys).sum() / w.sum()
            sxx = (w * (xs - xb) ** 2).sum()
            fit[i] = yb + ((w * (xs - xb) * (ys - yb)).sum() / sxx) * (xs[i] - xb) if sxx > 0 else yb
        e = ys - fit
        med = np.median(np.abs(e))
        rw = np.where(e == 0, 1.0, 0.0) if med == 0 else (1 - np.minimum(1, np.abs(e) / (6 * med)) ** 2) ** 2
    return fit


def test_lowess_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    rows, expected = [], {}
    for g, n in enumerate([2, 30, 365]):
        xs = np.sort(rng.choice(2000, n, replace=False)).astype(float)
        ys = np.sin(xs / 90) * 10 + rng.normal(0, 1, n)
        if n > 10:
            ys[3] += 80  # an outlier the robustness passes should discount
        rows += [(g, int(x), float(y)) for x, y in zip(xs, ys)]
        expected[g] = _numpy_lowess(xs, ys)
    df = spark.createDataFrame(rows, "g int, x int, y double")
    got = lowess(df, ["g"], "x", "y").toPandas()
    for g, fit in expected.items():
        part = got[got.g == g].sort_values("x")
        assert np.allclose(part.trend.to_numpy(), fit, rtol=1e-9, atol=1e-9)


def test_usage_trend_rows(spark, small_dir):
    trend = usage.usage_trend(spark, small_dir)
    daily = usage.daily_usage(spark, small_dir)
    assert trend.count() == daily.count()
    assert trend.where("trend_kwh IS NULL").count() == 0

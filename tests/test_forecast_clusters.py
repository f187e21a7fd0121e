"""Forecasts on held-out days and clustering on made-up load shapes."""

import datetime as dt

import numpy as np
import pytest

from gridspan.plans import clusters, forecast

START = dt.date(2022, 1, 3)  # a Monday


def _weekly_series(spark, icps, days):
    rows = []
    for icp, base in icps:
        for d in range(days):
            day = START + dt.timedelta(days=d)
            rows.append((icp, day, base + 3.0 * (day.weekday() >= 5) + 0.5 * day.weekday()))
    return spark.createDataFrame(rows, "icp string, read_date date, daily_kwh double")


def test_weekday_forecast_on_held_out_days(spark):
    history = _weekly_series(spark, [("a", 10.0), ("b", 4.0)], 140)
    train = history.where(f"read_date < '{START + dt.timedelta(days=126)}'")
    held_out = {(r["icp"], r["read_date"]): r["daily_kwh"] for r in history.where(
        f"read_date >= '{START + dt.timedelta(days=126)}'").collect()}
    fc = forecast.weekday_forecast(train, horizon=14, weeks=8).collect()
    assert len(fc) == 2 * 14
    errors = [abs(r["forecast_kwh"] - held_out[(r["icp"], r["forecast_date"])]) for r in fc]
    last = {r["icp"]: r["daily_kwh"] for r in train.where(
        f"read_date = '{START + dt.timedelta(days=125)}'").collect()}
    naive = [abs(last[icp] - v) for (icp, _), v in held_out.items()]
    assert max(errors) < 1e-9 and np.mean(naive) > 0.5


def test_forecast_accuracy_scores_held_out_days(spark):
    history = _weekly_series(spark, [("a", 10.0)], 140)
    row = forecast.forecast_accuracy(history, holdout=14).first()
    assert row["days"] == 14 and row["mae_kwh"] < 1e-9
    assert row["naive_mae_kwh"] > 0.5 and abs(row["skill"] - 1.0) < 1e-9


def test_monthly_trend_forecast_recovers_a_trend(spark):
    rows = []
    for k in range(24):
        month = dt.date(2020 + k // 12, k % 12 + 1, 1)
        rows.append((1, month, 100.0 + 5.0 * k))
    monthly = spark.createDataFrame(rows, "phase int, month_start date, cfd_value double")
    out = sorted(forecast.monthly_trend_forecast(monthly, ["phase"], "cfd_value", 3).collect(),
                 key=lambda r: r["ahead"])
    assert [r["month_start"] for r in out] == [dt.date(2022, 1, 1), dt.date(2022, 2, 1), dt.date(2022, 3, 1)]
    assert np.allclose([r["forecast"] for r in out], [220.0, 225.0, 230.0], atol=1e-6)


def test_clusters_group_by_shape(spark):
    # Made-up patterns: three morning-peak and three evening-peak connections
    # at very different scales.
    rows = []
    for i, (shape, scale) in enumerate([("am", 1), ("am", 5), ("am", 20), ("pm", 1), ("pm", 7), ("pm", 30)]):
        peak = 16 if shape == "am" else 38
        for season in ("high", "low"):
            for weekend in (False, True):
                for p in range(1, 49):
                    kwh = scale * (0.2 + (2.0 if abs(p - peak) <= 3 else 0.0))
                    rows.append((f"c{i}-{shape}", season, weekend, p, kwh))
    pattern = spark.createDataFrame(rows, "icp string, season string, is_weekend boolean, period int, pattern_kwh double")
    out = clusters.cluster_shapes(clusters.shape_vectors(pattern), k=2).collect()
    by_shape = {}
    for r in out:
        by_shape.setdefault(r["icp"].split("-")[1], set()).add(r["cluster"])
    assert len(by_shape["am"]) == 1 and len(by_shape["pm"]) == 1 and by_shape["am"] != by_shape["pm"]
    peaks = {r["icp"]: r["peak_period"] for r in out}
    assert all(v in (13, 14, 15, 16, 17, 18, 19) for k, v in peaks.items() if k.endswith("am"))


@pytest.mark.parametrize("connections", [0, 1, 3])
def test_fewer_connections_than_clusters(spark, connections):
    rows = [(f"c{i}", "high", False, p, 1.0 + (p == 10 * i + 5)) for i in range(connections) for p in range(1, 49)]
    pattern = spark.createDataFrame(rows, "icp string, season string, is_weekend boolean, period int, pattern_kwh double")
    out = clusters.cluster_shapes(clusters.shape_vectors(pattern), k=4).collect()
    assert len({r["cluster"] for r in out}) == len(out) == connections

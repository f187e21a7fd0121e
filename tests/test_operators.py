"""General series operators on small hand-built rows."""

import datetime as dt

from pyspark.sql import functions as F

from gridspan.operators import timeseries as ts
from gridspan.operators.resolve import latest_per_key, split_valid

D1, D2, D3 = dt.date(2021, 12, 31), dt.date(2022, 1, 1), dt.date(2022, 6, 1)


def _series(spark):
    rows = [("a", D1, 1, 1.0), ("a", D2, 1, 2.0), ("a", D2, 49, 3.0), ("b", D3, 2, None), ("b", D2, 2, 5.0)]
    return spark.createDataFrame(rows, "k string, trading_date date, period int, v double")


def test_filters(spark):
    s = _series(spark)
    assert ts.filter_years(s, 2022).count() == 4
    assert ts.filter_years(s, 2021, 2021).count() == 1
    assert ts.filter_years(s, 2022, open_ended=True).count() == 4
    assert ts.regular_periods(s).count() == 4
    latest = {(r["k"], r["trading_date"]) for r in ts.day_slice(s, "latest", ["k"]).collect()}
    assert latest == {("a", D2), ("b", D3)}
    earliest = {(r["k"], r["trading_date"]) for r in ts.day_slice(s, "earliest", ["k"]).collect()}
    assert earliest == {("a", D1), ("b", D2)}
    assert ts.day_slice(s, D1).count() == 1
    nodes = spark.createDataFrame([("N1",), ("N2",)], "node string")
    assert ts.filter_nodes(nodes, ["N2"]).count() == 1


def test_trailing_year(spark):
    rows = [("a", dt.date(2021, 1, 1) + dt.timedelta(days=i)) for i in range(400)]
    df = spark.createDataFrame(rows, "k string, read_date date")
    kept = ts.trailing_year(df, ["k"])
    assert kept.count() == 365
    assert kept.agg(F.min("read_date")).first()[0] == dt.date(2021, 1, 1) + dt.timedelta(days=35)


def test_select_and_parse_measures(spark):
    df = spark.createDataFrame([("x", " 1.5", "-", "", "NaN")], "id string, a string, b string, c string, d string")
    out = ts.parse_measures(ts.select_columns(df, drop_positions=[0]), ["a", "b", "c", "d"]).first()
    assert tuple(out) == (1.5, None, None, None)
    renamed = ts.select_columns(df, names=["id"], prefix="a", rename={"a": "alpha"})
    assert renamed.columns == ["id", "alpha"]


def test_flag_windows(spark):
    df = spark.range(1, 8).select(F.col("id").cast("int").alias("period"))
    flags = ts.flag_windows(df, {"charge": 3}).where("charge = 1")
    assert [r["period"] for r in flags.collect()] == [3, 4, 5]


def test_unpivot(spark):
    df = spark.createDataFrame([(D2, 1.0, None, 3.0)], "trading_date date, TP1 double, TP2 double, TP10 double")
    rows = sorted((r["period"], r["mwh"]) for r in ts.unpivot_periods(df, ["trading_date"], "TP", "mwh").collect())
    assert rows == [(1, 1.0), (2, None), (10, 3.0)]
    wide = spark.createDataFrame([(1, 0.1, 0.2)], "slot int, p1 double, p2 double")
    long = ts.unpivot_variants(wide, ["slot"], ["p1", "p2"], "plan_id", "rate")
    assert sorted((r["plan_id"], r["rate"]) for r in long.collect()) == [("p1", 0.1), ("p2", 0.2)]


def test_joins(spark):
    a = spark.createDataFrame([(D2, 1, 1.0), (D2, 2, 2.0)], "trading_date date, period int, x double")
    b = spark.createDataFrame([(D2, 2, 5.0), (D2, 3, 6.0)], "trading_date date, period int, y double")
    assert ts.align_intervals(a, b).count() == 1
    assert ts.align_panel([a, b], ["trading_date", "period"]).count() == 3
    days = spark.createDataFrame([("a", D2)], "k string, trading_date date")
    assert ts.keep_days(_series(spark), days, ["k"], "trading_date").count() == 2


def test_aggregates(spark):
    s = _series(spark)
    daily = {(r["k"], r["trading_date"]): r["v"] for r in ts.daily_rollup(s, ["k"], ["v"]).collect()}
    assert daily[("b", D3)] == 0.0 and daily[("a", D2)] == 5.0
    stats = {r["k"]: (r["total"], r["max"], r["min"], r["n"]) for r in ts.interval_stats(s, ["k"], "v").collect()}
    assert stats["b"] == (5.0, 5.0, 5.0, 1)
    vals = spark.createDataFrame([("g", float(v)) for v in (1, 2, 3, 4, 10)], "g string, v double")
    prof = ts.quantile_profile(vals, ["g"], "v", 0.6).first()
    assert (prof["quantile"], prof["min"], prof["max"]) == (3.4, 1.0, 10.0)
    kept = sorted(r["v"] for r in ts.iqr_filter(vals, ["g"], "v").collect())
    assert kept == [2.0, 3.0, 4.0]


def test_windows(spark):
    df = spark.createDataFrame([("y", "a", 1.0, 1), ("y", "b", 3.0, 2), ("z", "a", 0.0, 1)],
                               "y string, f string, v double, o int")
    shares = {(r["y"], r["f"]): r["share_pct"] for r in ts.share_of_total(df, ["y"], "v").collect()}
    assert shares[("y", "a")] == 25.0 and shares[("z", "a")] is None
    stacked = {(r["y"], r["f"]): r["stacked"] for r in ts.stack_series(df, ["y"], "o", "v").collect()}
    assert stacked[("y", "b")] == 4.0


def test_query_table(spark):
    s = ts.query_table(_series(spark), F.col("k") == "a", ["trading_date", "period"], ["v"])
    assert s.columns == ["k", "trading_date", "period"] and s.count() == 3


def test_latest_per_key_and_split(spark):
    df = spark.createDataFrame([("k", 1, 5.0), ("k", 2, None), ("k", 2, 1.0), ("j", 1, None)], "key string, t int, v double")
    got = {r["key"]: (r["t"], r["v"]) for r in latest_per_key(df, ["key"], ["t"], ["t", "v"]).collect()}
    assert got == {"k": (2, 1.0), "j": (1, None)}
    good, bad = split_valid(df, F.col("v").isNotNull(), "no value")
    assert good.count() == 2 and bad.where("quarantine_reason = 'no value'").count() == 2

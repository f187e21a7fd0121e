import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from gridspan.functions import (
    convert_units,
    floor_zero,
    format_measure,
    parse_period,
    period_code,
    period_label,
    periods_in_day,
    round_half_even,
    row_mean,
    season,
    is_weekend,
    day_name,
    parse_short_date,
)


def test_parse_period_labels(spark):
    labels = ["0:00", "00:00", "0:30", "00:30", "9:30", "23:30", "TP49", "TP50", "TP02",
              "12:15", "x", "", None, "24:00", "1:3"]
    df = spark.createDataFrame([(s,) for s in labels], "s string")
    got = [r[0] for r in df.select(parse_period("s")).collect()]
    assert got == [1, 1, 2, 2, 20, 48, 49, 50, 2, None, None, None, None, 49, None]


def test_periods_in_day_follow_daylight_saving(spark):
    days = [dt.date(2022, 4, 3), dt.date(2022, 9, 25), dt.date(2022, 4, 10), dt.date(2021, 4, 4),
            dt.date(2021, 9, 26), dt.date(2022, 1, 1)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    assert [r[0] for r in df.select(periods_in_day("d")).collect()] == [50, 46, 48, 50, 46, 48]


def test_period_label_and_code(spark):
    df = spark.range(1, 51).select(F.col("id").cast("int").alias("p"))
    rows = df.select(period_label("p"), period_code("p")).collect()
    assert rows[0][0] == "00:00" and rows[1][0] == "00:30" and rows[47][0] == "23:30"
    assert rows[48][0] == "TP49" and rows[49][0] == "TP50"
    assert rows[0][1] == "TP01" and rows[49][1] == "TP50"


def test_round_half_even_matches_numpy(spark):
    xs = [i * 0.0005 for i in range(-2000, 2000)]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = np.array([r[0] for r in df.select(round_half_even("x", 3)).collect()])
    assert np.array_equal(got, np.round(np.array(xs), 3))


def test_floor_zero_keeps_null(spark):
    df = spark.createDataFrame([(-1.5,), (0.0,), (2.0,), (None,)], "x double")
    assert [r[0] for r in df.select(floor_zero("x")).collect()] == [0.0, 0.0, 2.0, None]


def test_row_mean_skips_nulls(spark):
    df = spark.createDataFrame([(1.0, 3.0), (None, 4.0), (None, None)], "a double, b double")
    assert [r[0] for r in df.select(row_mean("a", "b")).collect()] == [2.0, 4.0, None]


def test_format_measure(spark):
    df = spark.createDataFrame([(1234.5, -12.0, 1.2344)], "a double, b double, c double")
    row = df.select(
        format_measure("a", 2, prefix="$"),
        format_measure("b", 2, prefix="$"),
        format_measure("c", 3, suffix=" ton"),
        format_measure("a", 2, suffix=" kWh"),
    ).first()
    assert tuple(row) == ("$1,234.50", "$-12.00", "1.234 ton", "1,234.50 kWh")


def test_format_rounds_exact_binary_half_even(spark):
    # 0.125 is exact in binary (a true tie); 0.135 is slightly above the tie.
    df = spark.createDataFrame([(0.125,), (0.375,), (0.135,)], "x double")
    assert [r[0] for r in df.select(format_measure("x", 2)).collect()] == ["0.12", "0.38", "0.14"]


def test_units(spark):
    df = spark.createDataFrame([(155.0,)], "x double")
    row = df.select(convert_units("x", "$/MWh", "c/kWh"), convert_units("x", "c/kWh", "$/MWh")).first()
    assert row[0] == 15.5 and row[1] == 1550.0


def test_calendar_attributes(spark):
    df = spark.createDataFrame([(dt.date(2022, 5, 1),), (dt.date(2022, 11, 7),)], "d date")
    rows = df.select(season("d"), is_weekend("d"), day_name("d")).collect()
    assert tuple(rows[0]) == ("high", True, "Sunday")
    assert tuple(rows[1]) == ("low", False, "Monday")


def test_parse_short_date(spark):
    df = spark.createDataFrame([("01/01/99",), ("1/2/69",), ("31/12/68",), ("31/02/21",), ("2021-01-01",)], "s string")
    got = [r[0] for r in df.select(parse_short_date("s")).collect()]
    assert got == [dt.date(1999, 1, 1), dt.date(1969, 2, 1), dt.date(2068, 12, 31), None, None]

"""File readers and writers round-trip small made-up feeds."""

import datetime as dt
import os

from gridspan.sources import (
    read_interval_csv,
    read_meter_profiles,
    read_report_lines,
    read_tariff_csv,
    write_result,
)
from gridspan.sources.jdbc import day_predicate, year_predicate


def test_interval_csv_and_meter_profiles(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "meters")
    os.makedirs(folder)
    for meter in ("0001", "0002"):
        with open(os.path.join(folder, f"icp{meter}.csv"), "w") as f:
            f.write("Date,Trading_Period,Consumption\n2022-01-01,00:00,1.5\n2022-01-01,00:30,2.5\n")
    schema = "Date string, Trading_Period string, Consumption double"
    one = read_interval_csv(spark, os.path.join(folder, "icp0001.csv"), schema, "Date")
    assert [r["Date"] for r in one.collect()] == [dt.date(2022, 1, 1)] * 2
    both = read_meter_profiles(spark, folder, schema)
    assert sorted(set(r["meter_id"] for r in both.collect())) == ["0001", "0002"]
    assert both.count() == 4


def test_report_lines(spark, scratch_dir):
    path = os.path.join(scratch_dir, "station_1.txt")
    with open(path, "w") as f:
        f.write("first\nsecond\n\nfourth\n")
    rows = read_report_lines(spark, path).orderBy("line_no").collect()
    assert [(r["line_no"], r["line"]) for r in rows] == [(1, "first"), (2, "second"), (3, ""), (4, "fourth")]
    assert rows[0]["file_name"] == "station_1.txt"


def test_tariff_csv(spark, scratch_dir):
    path = os.path.join(scratch_dir, "plans.csv")
    with open(path, "w") as f:
        f.write("isWE,Trading_Period,p1,p2\nTRUE,0:00,0.2,0.3\nFALSE,0:30,0.25,\n")
    sheet = read_tariff_csv(spark, path)
    assert sheet.columns == ["is_we", "trading_period", "p1", "p2"]
    assert [tuple(r) for r in sheet.collect()] == [("TRUE", "0:00", 0.2, 0.3), ("FALSE", "0:30", 0.25, None)]


def test_write_result_round_trip(spark, scratch_dir):
    df = spark.createDataFrame([(2022, "a", 1.0), (2021, "b", None)], "year int, k string, v double")
    for fmt in ("parquet", "json", "csv"):
        path = os.path.join(scratch_dir, f"out_{fmt}")
        write_result(df, path, fmt, partition_by=("year",))
        back = spark.read.format(fmt).option("header", True).load(path)
        assert sorted(r["k"] for r in back.collect()) == ["a", "b"]
        assert sorted(int(r["year"]) for r in back.collect()) == [2021, 2022]


def test_predicates_are_columns(spark):
    df = spark.createDataFrame(
        [(dt.date(2020, 5, 1), 2020), (dt.date(2022, 1, 1), 2022)], "trading_date date, year int"
    )
    assert df.where(year_predicate("trading_date", 2021)).count() == 1
    assert df.where(year_predicate("year", 2020, 2020)).count() == 1
    assert df.where(day_predicate("trading_date", dt.date(2022, 1, 1))).count() == 1


def test_report_csv_and_tariffs(spark, scratch_dir):
    from gridspan.sources import read_report_csv, read_tariffs

    path = os.path.join(scratch_dir, "report.txt")
    # A made-up report: two preamble lines, header, data, one footer line.
    with open(path, "w") as f:
        f.write("p1\np2\nStation,Tmax\n7,20.5\n\n8,-\nend\n")
    rows = read_report_csv(spark, path, "station INT, tmax STRING", skip_head=2, skip_foot=1).collect()
    assert [(r["station"], r["tmax"]) for r in rows] == [(7, "20.5"), (8, "-")]
    sheet = os.path.join(scratch_dir, "sheet.csv")
    with open(sheet, "w") as f:
        f.write("isWE,Trading_Period,p1,p2\nTRUE,0:00,0.2,0.3\n")
    rates = read_tariffs(spark, sheet, plans=["p2"]).collect()
    assert [(r["plan_id"], r["is_weekend"], r["period"], r["rate_kwh"]) for r in rates] == [("p2", True, 1, 0.3)]

"""Ingest rules on small hand-built feeds, odd rows included (all invented for the test)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridspan.plans import ingest
from gridspan.sources.raw import RawTables

T0 = dt.datetime(2022, 1, 10, 8, 0)
READ_SCHEMA = (
    "icp string, meter_serial string, register string, read_date date, trading_period string, "
    "kwh double, read_type string, source_file string, loaded_at timestamp"
)


def _reads(spark, rows):
    return spark.createDataFrame(rows, READ_SCHEMA)


def test_resolution_rules(spark):
    d = dt.date(2022, 1, 5)
    later = T0 + dt.timedelta(days=3)
    rows = [
        # estimate revised by a later actual
        ("A", "M1", "UN", d, "0:00", 1.0, "E", "f1.csv", T0),
        ("A", "M1", "UN", d, "00:00", 1.5, "A", "f1_r1.csv", later),
        # equal load time: actual beats estimate; then larger kWh; null lowest
        ("A", "M1", "UN", d, "0:30", 9.0, "E", "f2.csv", T0),
        ("A", "M1", "UN", d, "0:30", 2.0, "A", "f2.csv", T0),
        ("A", "M1", "UN", d, "1:00", None, "A", "f3.csv", T0),
        ("A", "M1", "UN", d, "1:00", 3.0, "A", "f3.csv", T0),
        # second meter and register are summed into the connection
        ("A", "M2", "CN", d, "0:00", 0.25, "A", "f4.csv", T0),
        # exact repeat counts once
        ("A", "M2", "CN", d, "0:30", 0.5, "A", "f4.csv", T0),
        ("A", "M2", "CN", d, "0:30", 0.5, "A", "f4.csv", T0),
        # NaN is null; all-null period stays null
        ("A", "M1", "UN", d, "1:30", float("nan"), "A", "f5.csv", T0),
        # bad labels are quarantined
        ("A", "M1", "UN", d, "TP49", 1.0, "A", "f6.csv", T0),
        ("A", "M1", "UN", d, "1:15", 1.0, "A", "f6.csv", T0),
        ("A", "M1", "UN", d, "junk", 1.0, "A", "f6.csv", T0),
    ]
    result = ingest.resolve_readings(_reads(spark, rows))
    got = {r["period"]: r["kwh"] for r in result.rows.collect()}
    assert got == {1: 1.75, 2: 2.5, 3: 3.0, 4: None}
    assert result.quarantine.count() == 3


def test_reloaded_file_changes_nothing(spark):
    d = dt.date(2022, 2, 1)
    base = [("B", "M1", "UN", d, f"{h}:00", float(h), "A", "x.csv", T0) for h in range(10)]
    again = [r[:8] + (T0 + dt.timedelta(days=30),) for r in base]
    first = {r["period"]: r["kwh"] for r in ingest.resolve_readings(_reads(spark, base)).rows.collect()}
    both = {r["period"]: r["kwh"] for r in ingest.resolve_readings(_reads(spark, base + again)).rows.collect()}
    assert first == both


def test_long_day_keeps_periods_49_and_50(spark):
    d = dt.date(2022, 4, 3)
    short = dt.date(2022, 9, 25)
    rows = [
        ("C", "M", "UN", d, "TP50", 1.0, "A", "f", T0),
        ("C", "M", "UN", short, "22:30", 1.0, "A", "f", T0),
        ("C", "M", "UN", short, "23:00", 1.0, "A", "f", T0),
    ]
    result = ingest.resolve_readings(_reads(spark, rows))
    assert sorted((r["read_date"], r["period"]) for r in result.rows.collect()) == [(d, 50), (short, 46)]
    assert result.quarantine.count() == 1


def test_empty_input_gives_empty_output(spark):
    assert ingest.resolve_readings(_reads(spark, [])).rows.count() == 0


def test_both_ways_to_resolve_agree(spark, small_dir):
    parsed = ingest.parse_interval_reads(RawTables(spark, small_dir).interval_reads).rows
    by_day = {(r.icp, r.read_date, r.period): r.kwh for r in ingest.resolve_by_day(parsed).collect()}
    single = {(r.icp, r.read_date, r.period): r.kwh for r in ingest.sum_over_meters(ingest.reading_winners(parsed)).collect()}
    assert by_day.keys() == single.keys() and len(by_day)
    assert all(v == pytest.approx(single[k]) if v is not None else single[k] is None for k, v in by_day.items())


def test_price_resolution(spark):
    d = dt.date(2022, 5, 5)
    rows = [
        ("N", d, 1, 10.0, "I", T0),
        ("N", d, 1, 12.0, "I", T0 + dt.timedelta(hours=1)),
        ("N", d, 1, 11.0, "F", T0 + dt.timedelta(days=1)),
        ("N", d, 2, 20.0, "I", T0),
        ("N", d, 2, None, "F", T0 + dt.timedelta(days=1)),
        ("N", d, 3, 30.0, "I", T0),
        ("N", d, 3, 31.0, "I", T0),
        ("N", d, 3, 31.0, "I", T0),
        ("n", d, 3, 1.0, "F", T0),
    ]
    df = spark.createDataFrame(
        rows, "node string, trading_date date, trading_period int, price_mwh double, price_type string, published_at timestamp"
    )
    got = {(r["node"], r["period"]): (r["price_mwh"], r["is_final"]) for r in ingest.resolve_prices(df).collect()}
    assert got == {("N", 1): (11.0, True), ("N", 2): (None, True), ("N", 3): (31.0, False), ("n", 3): (1.0, True)}


def test_tariff_rates_can_be_scaled_by_plan(spark):
    sheet = spark.createDataFrame([("TRUE", "0:00", 20.0, 0.3)], "is_we string, trading_period string, a double, b double")
    rates = {r["plan_id"]: r["rate_kwh"] for r in ingest.tariff_rates(sheet, {"a": 0.01}).rows.collect()}
    assert rates == {"a": 0.2, "b": 0.3}


def test_tariff_sheet_to_rates(spark):
    sheet = spark.createDataFrame(
        [(" true ", "0:00", 0.2, 25.0), ("FALSE", "23:30", None, 26.0)],
        "is_we string, trading_period string, p_a double, p_b double",
    )
    rows = {(r["plan_id"], r["is_weekend"], r["period"]): r["rate_kwh"] for r in ingest.tariff_rates(sheet).rows.collect()}
    assert rows == {("p_a", True, 1): 0.2, ("p_b", True, 1): 25.0, ("p_a", False, 48): None, ("p_b", False, 48): 26.0}


def _report(name, data_lines):
    """A made-up station report: 15 preamble lines, header, data, 7 footer lines."""
    lines = [f"preamble {i}" for i in range(15)]
    lines.append("Station,Date(NZST),Tmax(C),Period(Hrs),Tmin(C),Extra")
    lines += data_lines
    lines += [f"footer {i}" for i in range(7)]
    return [(name, i + 1, text) for i, text in enumerate(lines)]


def test_weather_reports(spark):
    rows = _report("a.txt", ["5, 01/01/99 , 20.0,24,10.0,x", "5,01/01/99,22.0,24,-,x", "", "5,02/01/21,-,24,,x",
                             "5,31/02/21,1,24,1,x", "5,03/01/21,abc,24,1,x"])
    rows += _report("b.txt", ["6,01/01/99,30.5,24,20.25,x"])
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    out = ingest.daily_weather(lines)
    got = {(r["station"], r["obs_date"]): (r["tmax_c"], r["tmin_c"], r["tavg_c"]) for r in out.rows.collect()}
    assert got[(5, dt.date(1999, 1, 1))] == (21.0, 10.0, 15.5)
    assert got[(5, dt.date(2021, 1, 2))] == (None, None, None)
    assert got[(6, dt.date(1999, 1, 1))] == (30.5, 20.25, 25.38)
    assert out.quarantine.count() == 2


def test_carbon_long_keeps_nulls_and_copies_once(spark):
    cols = [f"c_int{i} double" for i in range(1, 4)] + [f"etp{i} double" for i in range(1, 4)]
    schema = "trading_date date, " + ", ".join(cols)
    d = dt.date(2022, 1, 1)
    raw = spark.createDataFrame([(d, 1.0, None, 3.0, 0.1, 0.2, None), (d, 1.0, None, 3.0, 0.1, 0.2, None)], schema)
    rows = sorted(ingest.long_carbon(raw).collect(), key=lambda r: r["period"])
    assert [(r["period"], r["g_per_kwh"], r["emission_t"]) for r in rows] == [(1, 1.0, 0.1), (2, None, 0.2), (3, 3.0, None)]


def test_solar_yield_labels(spark):
    raw = spark.createDataFrame(
        [(1, "East", dt.date(2022, 1, 1), "12:00", 0.1), (1, "East", dt.date(2022, 1, 1), "bad", 0.2),
         (1, "East", dt.date(2022, 1, 1), "TP49", None)],
        "station int, array string, trading_date date, trading_period string, yield_kw_m2 double",
    )
    out = ingest.solar_yields(raw)
    assert sorted((r["period"], r["unit_yield"]) for r in out.rows.collect()) == [(25, 0.1), (49, None)]
    assert out.quarantine.count() == 1


def test_many_copies_of_one_reading_resolve_once(spark):
    """A file reloaded thousands of times (made-up rows) still yields one value."""
    d = dt.date(2022, 7, 1)
    values = {"icp": "H", "meter_serial": "M1", "register": "UN", "read_date": d, "trading_period": "12:00",
              "kwh": 0.75, "read_type": "A", "source_file": "hot.csv", "loaded_at": T0}
    copies = spark.range(20000).select(*[F.lit(v).alias(k) for k, v in values.items()])
    others = _reads(spark, [("H", "M1", "UN", d, "12:30", 0.25, "A", "hot.csv", T0)])
    got = {r["period"]: r["kwh"] for r in ingest.resolve_readings(copies.union(others)).rows.collect()}
    assert got == {25: 0.75, 26: 0.25}

import datetime as dt

from gridspan.plans import cfd, ingest, usage


def test_results_with_other_options_stay_readable(spark, small_dir):
    first = cfd.cfd_ledger(spark, small_dir)
    rows = first.count()
    cfd.cfd_ledger(spark, small_dir, cfd.CfdParams(option=cfd.SELL_ONLY))
    assert first.count() == rows
    assert len(first.collect()) == rows


def test_short_weather_line_is_quarantined(spark):
    """The report is made up for the test."""
    header = "Station,Date(NZST),Tmax(C),Period(Hrs),Tmin(C)"
    lines = ["preamble"] * 15 + [header, "7,01/02/22,20.5,24,10.5", "7,02/02/22,21.0"] + ["footer"] * 7
    df = spark.createDataFrame([("f", i + 1, x) for i, x in enumerate(lines)], "file_name string, line_no int, line string")
    result = ingest.report_data_lines(df)
    assert [(r.station, r.obs_date, r.tmax_c, r.tmin_c) for r in result.rows.collect()] == [
        (7, dt.date(2022, 2, 1), 20.5, 10.5)
    ]
    assert [r.line for r in result.quarantine.collect()] == ["7,02/02/22,21.0"]


def test_day_detail_has_the_latest_day(spark, small_dir):
    rows = usage.household_day_detail(spark, small_dir).collect()
    latest = {r.icp: r.last_date for r in usage.series_extent(spark, small_dir).collect()}
    assert {r.icp: r.read_date for r in rows} == latest
    one = [r for r in rows if r.icp == rows[0].icp]
    known = [r.kwh for r in one if r.kwh is not None]
    assert abs(one[0].day_total_kwh - sum(known)) < 1e-9
    assert (one[0].day_max_kwh, one[0].day_min_kwh) == (max(known, default=None), min(known, default=None))

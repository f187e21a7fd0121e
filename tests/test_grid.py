"""Grid rollups: completion of absent fuels, long days, shares and stacking."""

import datetime as dt

from pyspark.sql import functions as F

from gridspan.plans import grid
from gridspan.plans.ingest import FUELS, long_generation
from tests.helpers import close

DAY = dt.date(2022, 4, 3)  # 50 trading periods


def _units(spark):
    cols = ", ".join(f"tp{i} double" for i in range(1, 51))
    schema = f"trading_date date, gen_code string, fuel_code string, {cols}"
    base = [float(i) for i in range(1, 51)]
    rows = [
        (DAY, "W1", "Wind", *base),
        (DAY, "W1", "Wind", *base),  # exact copy
        (DAY, "W2", " WIND ", *[1.0] * 50),
        (DAY, "H1", "Hydro", *[None] * 50),
        (DAY, "X1", "Nuclear", *[5.0] * 50),
    ]
    return spark.createDataFrame(rows, schema)


def test_long_generation_completion(spark):
    out = long_generation(_units(spark))
    rows = out.rows.collect()
    assert len(rows) == 7 * 50
    got = {(r["fuel"], r["period"]): r["mwh"] for r in rows}
    assert got[("Wind", 1)] == 2.0 and got[("Wind", 50)] == 51.0
    assert got[("Hydro", 7)] is None
    assert got[("Coal", 49)] == 0.0
    assert [r["fuel_code"] for r in out.quarantine.collect()] == ["Nuclear"]


def test_daily_rollup_and_stack_law(spark):
    long = long_generation(_units(spark)).rows
    daily = grid.generation_by_fuel(long, "day").first()
    assert close(daily["wind_gwh"], (sum(range(1, 51)) + 50) / 1000)
    assert daily["hydro_gwh"] == 0.0 and daily["coal_gwh"] == 0.0
    stacked = grid.stack(long).where("fuel = 'Co-Gen'").collect()
    totals = {r["period"]: r["mwh"] or 0.0 for r in long.groupBy("period").agg(F.sum("mwh").alias("mwh")).collect()}
    assert all(close(r["stacked_mwh"], totals[r["period"]]) for r in stacked)


def test_shares_sum_to_100(spark, small_dir):
    shares = grid.fuel_share(spark, small_dir)
    for r in shares.groupBy("year").agg(F.sum("share_pct").alias("s")).collect():
        assert close(r["s"], 100.0, 1e-9)
    assert shares.count() == 7 * shares.select("year").distinct().count()
    assert set(x["fuel"] for x in shares.collect()) == set(FUELS)


def test_day_panel_of_empty_day(spark, small_dir):
    assert grid.grid_day_panel(spark, small_dir, day=dt.date(1999, 1, 1)).count() == 0


def test_extract_reads_stored_rollups_by_year(spark, small_dir):
    rows = grid.grid_sql_extract(spark, small_dir, year=2021)
    years = {r["trading_date"].year for r in rows.collect()}
    assert years == {2021}

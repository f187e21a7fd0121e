"""Comparison helpers shared by the tests."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

RAW_TABLES = (
    "interval_reads",
    "icp_registry",
    "node_prices",
    "generation_detail",
    "carbon_intensity",
    "tariff_sheet",
    "plan_charges",
    "weather_lines",
    "solar_yield",
    "shift_requests",
)


def run_duckdb(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, keys, rel=1e-9):
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = actual.sort_values(list(keys)).reset_index(drop=True)
    b = expected.sort_values(list(keys)).reset_index(drop=True)
    for c in a.columns:
        x, y = a[c], b[c]
        if x.dtype.kind == "f" or y.dtype.kind == "f":
            xv = x.astype(float).to_numpy()
            yv = y.astype(float).to_numpy()
            assert (np.isnan(xv) == np.isnan(yv)).all(), f"nulls differ in {c}"
            diff = np.abs(xv - yv) / np.maximum(1.0, np.abs(yv))
            worst = np.nanmax(diff) if len(diff) and not np.all(np.isnan(diff)) else 0.0
            assert worst <= rel, f"{c} differs by {worst}"
        else:
            xs = x.astype(str).to_numpy()
            ys = y.astype(str).to_numpy()
            bad = xs != ys
            assert not bad.any(), f"{c}: {xs[bad][:3]} vs {ys[bad][:3]}"


def close(a, b, tol=1e-9):
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)

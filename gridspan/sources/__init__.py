"""Readers of raw feeds and writers of result tables."""

from gridspan.sources.files import (
    read_interval_csv,
    read_meter_profiles,
    read_report_csv,
    read_report_lines,
    read_tariff_csv,
    read_tariffs,
    write_result,
)
from gridspan.sources.jdbc import read_sql_table
from gridspan.sources.raw import RawTables

__all__ = [
    "RawTables",
    "read_interval_csv",
    "read_meter_profiles",
    "read_report_csv",
    "read_report_lines",
    "read_sql_table",
    "read_tariff_csv",
    "read_tariffs",
    "write_result",
]

"""Relational sources: grid rollup and detail tables held in a database.

Predicates are passed as Spark ``Column``s and pushed into the database query
by the JDBC source; values are never pasted into SQL text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The rollup and detail tables a grid database holds, with their date column.
GRID_TABLES = {
    "daily_generation_by_fuel": "trading_date",
    "yearly_generation_by_fuel": "year",
    "daily_emissions": "trading_date",
    "yearly_emissions": "year",
    "daily_spot_average": "trading_date",
    "generation_detail": "trading_date",
    "carbon_intensity": "trading_date",
    "node_prices": "trading_date",
    "daily_weather": "obs_date",
}


def read_sql_table(
    spark: SparkSession,
    url: str,
    table: str,
    predicate: Column | None = None,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a database table, optionally in parallel ranges, with a pushed filter."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 8))
        )
    df = reader.load()
    return df.where(predicate) if predicate is not None else df


def year_predicate(column: str, first: int, last: int | None = None) -> Column:
    """Rows of the years ``first`` to ``last`` (or from ``first`` on when last is None)."""
    c = F.col(column)
    if column == "year":
        return (c >= first) & (c <= last) if last is not None else c >= first
    cond = c >= F.lit(dt.date(first, 1, 1))
    if last is not None:
        cond = cond & (c <= F.lit(dt.date(last, 12, 31)))
    return cond


def day_predicate(column: str, day: dt.date) -> Column:
    return F.col(column) == F.lit(day)

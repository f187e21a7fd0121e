"""General operators on half-hourly series keyed by entity, date and period.

Each is a small composition of built-in DataFrame operations that the jobs
reuse; all carry entity keys through, so one call handles every meter, site,
node or scenario at once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridspan.functions import nan_to_null, period_from_column_name
from gridspan.functions.calendar import in_years

INTERVAL = ["trading_date", "period"]


# --------------------------------------------------------------------------
# Filters and projections
# --------------------------------------------------------------------------


def filter_years(df: DataFrame, first: int, last: int | None = None, date_col: str = "trading_date",
                 open_ended: bool = False) -> DataFrame:
    """One year, an inclusive range, or (``open_ended``) every year from ``first`` on.

    Written as date bounds so Parquet statistics and partitions prune.
    """
    if open_ended:
        return df.where(F.col(date_col) >= F.lit(dt.date(first, 1, 1)))
    return df.where(in_years(date_col, first, first if last is None else last))


def day_slice(df: DataFrame, day: dt.date | str, keys: Sequence[str] = (), date_col: str = "trading_date"
              ) -> DataFrame:
    """One day's rows: a date, or each key's ``'latest'`` / ``'earliest'`` date.

    Rows without a key or date are left out.  Ranking the dates of a key lets every
    task drop all but its own first ones before rows are shuffled.
    """
    if isinstance(day, dt.date):
        return df.where(F.col(date_col) == F.lit(day))
    if day not in ("latest", "earliest"):
        raise ValueError("day is a date, 'latest' or 'earliest'")
    latest = day == "latest"
    if not keys:
        chosen = df.agg((F.max if latest else F.min)(date_col).alias(date_col))
        return df.join(chosen, date_col, "left_semi")
    order = F.desc(date_col) if latest else F.asc(date_col)
    place = F.rank().over(Window.partitionBy(*keys).orderBy(order))
    return df.dropna(subset=[*keys, date_col]).withColumn("_place", place).where(F.col("_place") == 1).drop("_place")


def trailing_year(df: DataFrame, keys: Sequence[str], date_col: str = "read_date", days: int = 365
                  ) -> DataFrame:
    """Rows from each key's latest date minus ``days - 1`` to that date, inclusive.

    Apply it to daily rows: the window then holds at most the key's days.
    """
    latest = F.max(date_col).over(Window.partitionBy(*keys))
    return df.withColumn("_latest", latest).where(
        F.col(date_col) >= F.date_sub(F.col("_latest"), days - 1)
    ).drop("_latest")


def filter_nodes(df: DataFrame, nodes: Iterable[str], node_col: str = "node") -> DataFrame:
    return df.where(F.col(node_col).isin(list(nodes)))


def regular_periods(df: DataFrame, period_col: str = "period") -> DataFrame:
    """Drop the daylight-saving periods 49 and 50."""
    return df.where(F.col(period_col) <= 48)


def select_columns(df: DataFrame, names: Sequence[str] = (), prefix: str | None = None,
                   drop_positions: Sequence[int] = (), rename: dict[str, str] | None = None) -> DataFrame:
    """Projection by name, by prefix, or by dropping positions, then renaming."""
    cols = list(df.columns)
    if drop_positions:
        cols = [c for i, c in enumerate(cols) if i not in set(drop_positions)]
    if names or prefix:
        cols = [c for c in cols if c in set(names) or (prefix is not None and c.startswith(prefix))]
    out = df.select(*cols)
    return out.withColumnsRenamed(rename) if rename else out


def parse_measures(df: DataFrame, cols: Sequence[str], sentinel: str = "-") -> DataFrame:
    """Missing-value marker (and blanks) to null, then to double; NaN becomes null."""
    exprs = {}
    for c in cols:
        text = F.trim(F.col(c).cast("string"))
        exprs[c] = nan_to_null(
            F.when((text == sentinel) | (text == ""), F.lit(None)).otherwise(text).try_cast("double")
        )
    return df.withColumns(exprs)


def flag_windows(df: DataFrame, windows: dict[str, int], length: int = 3, period_col: str = "period"
                 ) -> DataFrame:
    """0/1 column per named window of ``length`` periods starting at its value."""
    p = F.col(period_col)
    return df.withColumns(
        {name: p.between(start, start + length - 1).cast("int") for name, start in windows.items()}
    )


def query_table(df: DataFrame, filters: Column | None = None, order_by: Sequence[str | Column] = (),
                hide: Sequence[str] = ()) -> DataFrame:
    """A user's filter, multi-column sort and hidden columns over a result table."""
    out = df.where(filters) if filters is not None else df
    if order_by:
        out = out.orderBy(*order_by)
    return out.drop(*hide) if hide else out


# --------------------------------------------------------------------------
# Reshaping
# --------------------------------------------------------------------------


def unpivot_periods(df: DataFrame, ids: Sequence[str], prefix: str, value: str) -> DataFrame:
    """Melt ``<prefix><n>`` columns into (``period`` = n, ``value``) rows; nulls are kept."""
    cols = [c for c in df.columns if c.lower().startswith(prefix.lower()) and c[len(prefix):].isdigit()]
    cells = F.array(
        *[F.struct(F.lit(period_from_column_name(c)).alias("period"), F.col(c).cast("double").alias(value))
          for c in cols]
    )
    return df.select(*ids, F.inline(cells))


def pivot_fuels(df: DataFrame, index: Sequence[str], fuels: Sequence[str], value: str = "mwh",
                fuel_col: str = "fuel") -> DataFrame:
    """One column per fuel (listed, so Spark plans one conditional aggregate).

    Expects one row per index and fuel; duplicate keys are an input error the
    caller should resolve first.
    """
    return df.groupBy(*index).pivot(fuel_col, list(fuels)).agg(F.first(value))


def unpivot_variants(df: DataFrame, ids: Sequence[str], cols: Sequence[str], name: str, value: str
                     ) -> DataFrame:
    """Turn one column per plan, tilt or node into (name, value) rows."""
    return df.unpivot(list(ids), list(cols), name, value)


# --------------------------------------------------------------------------
# Joins
# --------------------------------------------------------------------------


def align_intervals(*dfs: DataFrame, on: Sequence[str] = INTERVAL) -> DataFrame:
    """Inner equi-join of series on date and period; unmatched periods drop out."""
    out = dfs[0]
    for other in dfs[1:]:
        out = out.join(other, list(on), "inner")
    return out


def align_panel(dfs: Sequence[DataFrame], on: Sequence[str]) -> DataFrame:
    """Series on one shared axis, each keeping its own points (full outer joins)."""
    out = dfs[0]
    for other in dfs[1:]:
        out = out.join(other, list(on), "full_outer")
    return out


def keep_days(readings: DataFrame, days: DataFrame, keys: Sequence[str], date_col: str = "read_date"
              ) -> DataFrame:
    """Readings on the listed (key, date) pairs."""
    return readings.join(days.select(*keys, date_col), [*keys, date_col], "left_semi")


# --------------------------------------------------------------------------
# Aggregates and windows
# --------------------------------------------------------------------------


def daily_rollup(df: DataFrame, keys: Sequence[str], sums: Sequence[str], means: Sequence[str] = (),
                 date_col: str = "trading_date") -> DataFrame:
    """Per key and date: sums of quantities (0 if none) and unweighted means."""
    return df.groupBy(*keys, date_col).agg(
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in sums],
        *[F.avg(c).alias(c) for c in means],
    )


def quantile_profile(df: DataFrame, keys: Sequence[str], value: str, q: float, digits: int | None = 3
                     ) -> DataFrame:
    """Per group: linearly interpolated quantile, min and max (rounded half to even)."""
    from gridspan.functions import round_half_even

    def rnd(c):
        return round_half_even(c, digits) if digits is not None else c

    return df.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        rnd(F.percentile(value, q)).alias("quantile"),
        rnd(F.min(value)).alias("min"),
        rnd(F.max(value)).alias("max"),
    )


def interval_stats(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Total (0 if none), maximum, minimum and count of non-null values per key."""
    return df.groupBy(*keys).agg(
        F.coalesce(F.sum(value), F.lit(0.0)).alias("total"),
        F.max(value).alias("max"),
        F.min(value).alias("min"),
        F.count(value).alias("n"),
    )


def iqr_filter(df: DataFrame, keys: Sequence[str], value: str, lo: float = 0.25, hi: float = 0.75
               ) -> DataFrame:
    """Rows whose value lies within their group's quantiles, bounds inclusive.

    Apply it to daily rows: a group's window then holds at most its days, and
    the input is read once.
    """
    bounds = F.percentile(value, F.array(F.lit(lo), F.lit(hi))).over(Window.partitionBy(*keys))
    return (
        df.withColumn("_q", bounds)
        .where(F.col(value).between(F.col("_q")[0], F.col("_q")[1]))
        .drop("_q")
    )


def share_of_total(df: DataFrame, keys: Sequence[str], value: str, out: str = "share_pct") -> DataFrame:
    """Each row's percentage of its group's total; null when the total is 0."""
    total = F.sum(value).over(Window.partitionBy(*keys))
    return df.withColumn(out, F.try_divide(F.lit(100.0) * F.col(value), total))


def stack_series(df: DataFrame, keys: Sequence[str], order: Column | str, value: str,
                 out: str = "stacked") -> DataFrame:
    """Running total of ``value`` across series in ``order`` at each key (nulls as 0)."""
    w = (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.withColumn(out, F.sum(F.coalesce(F.col(value), F.lit(0.0))).over(w))

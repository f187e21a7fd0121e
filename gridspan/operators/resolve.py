"""Pick one winning row per key.

Feeds deliver revisions, reloads and exact copies.  ``latest_per_key`` keeps,
per key, the row whose ordering tuple is largest, comparing the tuple field by
field with nulls lowest.  It is one aggregate (``max`` of a struct), so Spark
combines rows map-side before the shuffle and never holds a key's rows in
memory at once, however many rows a hot key has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspan.functions._util import as_col


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    values: Sequence[str],
) -> DataFrame:
    """One row per ``keys``: ``values`` of the row with the largest ``order``.

    Ties on the whole order tuple are broken by the values themselves, so the
    result does not depend on row order.
    """
    fields = [as_col(o).alias(f"_o{i}") for i, o in enumerate(order)]
    fields += [F.col(v).alias(v) for v in values]
    winner = F.max(F.struct(*fields)).alias("_win")
    return df.groupBy(*keys).agg(winner).select(
        *keys, *[F.col(f"_win.{v}").alias(v) for v in values]
    )


def split_valid(df: DataFrame, valid: Column, reason: Column | str) -> tuple[DataFrame, DataFrame]:
    """Split rows into (kept, quarantined); quarantined rows carry a reason."""
    flagged = df.withColumn("_ok", F.coalesce(valid, F.lit(False)))
    kept = flagged.where(F.col("_ok")).drop("_ok")
    reason_col = F.lit(reason) if isinstance(reason, str) else reason
    bad = flagged.where(~F.col("_ok")).drop("_ok").withColumn("quarantine_reason", reason_col)
    return kept, bad

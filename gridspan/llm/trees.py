"""Merge one partial result per task into one for the whole table, a few at a time."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from gridspan.session import cut_lineage

#: Partial results that one task merges.
FAN_IN = 32


def merge_tree(parts: DataFrame, merge: Callable[[pd.DataFrame], dict], fan_in: int = FAN_IN) -> Row | None:
    """The merged row of ``parts``, or None if there are none.

    ``parts`` has a column ``part`` that numbers the tasks from 0.  ``merge`` gets
    at most ``fan_in`` rows in the order of their numbers and returns the other
    columns of the row that replaces them.  It runs on single rows too.
    """

    def one(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("part", ignore_index=True)
        return pd.DataFrame([{"part": rows["part"][0] // fan_in, **merge(rows)}])

    parts = cut_lineage(parts)
    last = parts.agg(F.max("part")).first()[0]
    while last:
        parts = parts.groupBy(F.floor(F.col("part") / fan_in)).applyInPandas(one, parts.schema)
        last //= fan_in
    return parts.first()

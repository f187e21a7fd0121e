"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspan.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id for every node of ``links`` (a, b): node, component.

    Each round first ties all larger neighbours of a node to its smallest one,
    then all smaller neighbours likewise, until every component is a star around
    its smallest node.  Nodes appear only if they have a link to another one;
    repeated links and links of a node to itself change nothing.
    """
    links = links.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    links = cut_lineage(links.distinct())
    state = _state(links)
    while True:
        both = links.unionAll(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        # Larger neighbours go to the smallest node around.
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        large = (
            both.where(F.col("root") > F.col("node"))
            .join(least, "node")
            .select(F.col("root").alias("node"), F.col("least").alias("root"))
            .distinct()
        )
        # Smaller neighbours and the node itself go to the smallest of them.
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = (
            large.join(least, "node")
            .select(F.col("root").alias("node"), F.col("least").alias("root"))
            .unionAll(least.select("node", F.col("least").alias("root")))
            .where(F.col("node") != F.col("root"))
            .distinct()
        )
        links = cut_lineage(small)
        before, state = state, _state(links)
        if before == state:
            return links.groupBy("node").agg(F.min("root").alias("component"))


def _state(links: DataFrame) -> tuple:
    """Number and checksum of the links, which stay the same once nothing changes."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38)"))).first())

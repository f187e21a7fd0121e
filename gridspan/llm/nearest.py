"""Approximate nearest neighbours by navigable small-world graphs.

Vectors are dealt into shards of bounded size.  Each shard gets a layered graph:
every vector is linked to near ones among those before it, so early vectors keep
long links, and a sixteenth of each layer is repeated in the next.  A query runs
down the layers greedily and widens its search in the lowest; the shards'
results are merged.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridspan.session import cut_lineage

SHARD_ROWS = 8_000
QUERY_BLOCK = 2_000
#: Links kept per vector, and candidates they are chosen from.
LINKS = 24
CANDIDATES = 48
#: Vectors that a search in the lowest layer keeps in view.
BREADTH = 160
LAYER_SHARE = 16


def spread_links(vectors: np.ndarray, near: np.ndarray, distances: np.ndarray, most: int) -> np.ndarray:
    """Of neighbours ordered by distance, those nearer to the vector than to any chosen before."""
    between = ((vectors[near][:, None] - vectors[near][None]) ** 2).sum(axis=2)
    chosen: list[int] = []
    for i, distance in enumerate(distances):
        if len(chosen) == most:
            break
        if not chosen or between[i, chosen].min() > distance:
            chosen.append(i)
    rest = [i for i in range(len(near)) if i not in chosen][: most // 2 - len(chosen)] if len(chosen) < most // 2 else []
    return near[chosen + rest]


def link_layer(vectors: np.ndarray, links: int = LINKS, candidates: int = CANDIDATES) -> np.ndarray:
    """Neighbours of each vector as a flat table of row numbers, -1 where there are fewer.

    Each vector is linked, both ways, to some of the nearest before it.
    """
    n = len(vectors)
    norms = (vectors**2).sum(axis=1)
    linked: list[list[int]] = [[] for _ in range(n)]
    for first in range(0, n, 512):
        rows = np.arange(first, min(n, first + 512))
        distances = norms[rows, None] + norms[None, : rows[-1] + 1] - 2 * vectors[rows] @ vectors[: rows[-1] + 1].T
        distances[np.arange(rows[-1] + 1)[None] >= rows[:, None]] = np.inf
        width = min(candidates, distances.shape[1])
        near = np.argpartition(distances, width - 1, axis=1)[:, :width]
        for row, found, away in zip(rows, near, np.take_along_axis(distances, near, axis=1), strict=True):
            order = np.argsort(away)[: np.isfinite(away).sum()]
            if len(order):
                for other in spread_links(vectors, found[order], away[order], links // 2).tolist():
                    linked[row].append(other)
                    linked[other].append(int(row))
    table = np.full((n, links), -1, dtype=np.int32)
    for row, others in enumerate(linked):
        near = np.array(others, dtype=np.int64)
        if len(near) > links:
            away = ((vectors[near] - vectors[row]) ** 2).sum(axis=1)
            order = np.argsort(away)
            near = spread_links(vectors, near[order], away[order], links)
        table[row, : len(near)] = near
    return table


def search_layer(
    vectors: np.ndarray, table: np.ndarray, query: np.ndarray, starts: list[int], breadth: int
) -> list[tuple[float, int]]:
    """The ``breadth`` nearest rows that a best-first walk from ``starts`` finds, by squared distance."""
    seen = np.zeros(len(vectors), dtype=bool)
    seen[starts] = True
    away = ((vectors[starts] - query) ** 2).sum(axis=1)
    ahead = list(zip(away.tolist(), starts, strict=True))
    heapq.heapify(ahead)
    best = [(-d, row) for d, row in ahead]
    heapq.heapify(best)
    while ahead:
        distance, row = heapq.heappop(ahead)
        if len(best) >= breadth and distance > -best[0][0]:
            break
        near = table[row]
        near = near[near >= 0]
        near = near[~seen[near]]
        if not len(near):
            continue
        seen[near] = True
        for d, other in zip(((vectors[near] - query) ** 2).sum(axis=1).tolist(), near.tolist(), strict=True):
            if len(best) < breadth:
                heapq.heappush(best, (-d, other))
            elif d < -best[0][0]:
                heapq.heapreplace(best, (-d, other))
            else:
                continue
            heapq.heappush(ahead, (d, other))
    return sorted((-d, row) for d, row in best)


def build_shard(rows: pd.DataFrame) -> pd.DataFrame:
    """One row with a shard's vectors and the flat neighbour arrays of its layers.

    Rows come in hash order, so the first sixteenth of a layer is a fair sample
    of it and makes the next layer.
    """
    rows = rows.sort_values("_order", kind="stable")
    vectors = np.stack(rows["embedding"].to_numpy()).astype(np.float64)
    layers, size = [], len(vectors)
    while True:
        layers.append(link_layer(vectors[:size]).tobytes())
        if size <= LAYER_SHARE:
            break
        size = size // LAYER_SHARE
    return pd.DataFrame(
        {"shard": [rows["shard"].iloc[0]], "ids": [list(rows["ids"])], "vectors": [vectors.tobytes()], "layers": [layers]}
    )


def search_shard(vectors: np.ndarray, layers: list[np.ndarray], query: np.ndarray, most: int) -> list[int]:
    """Rows of about the ``most`` nearest vectors of one shard."""
    starts = list(range(len(layers[-1])))[:LAYER_SHARE]
    for table in reversed(layers[1:]):
        starts = [row for _, row in search_layer(vectors[: len(table)], table, query, starts, LAYER_SHARE)]
    found = search_layer(vectors, layers[0], query, starts, max(BREADTH, most))
    return [row for _, row in found[:most]]


def nearest(
    vectors: DataFrame, queries: DataFrame, neighbours: int = 10, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """The nearest vectors found for each query: query_id, rank, vec_id, score.

    Both inputs have ``vec_id`` and ``embedding``; a query's own id is never among
    its results.  ``score`` is the Euclidean distance in double precision; ties go
    to the smaller id.  Vectors that are null, all zeros, of another length than
    most, or hold a null or non-finite component take no part.  Equal vectors
    share one place in the graph with their smallest ids, as many as a result
    can hold.  A query that is there twice is answered once.
    """
    usable = usable_vectors(vectors)
    length = usable.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = usable.where(F.size("embedding") == length["n"])
    asked = usable_vectors(queries).where(F.size("embedding") == length["n"]).dropDuplicates(["vec_id"])

    same = Window.partitionBy("embedding").orderBy("vec_id")
    places = (
        usable.withColumn("_nth", F.row_number().over(same))
        .where(F.col("_nth") <= neighbours + 1)
        .groupBy("embedding")
        .agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
    )
    places = cut_lineage(places)
    shards = places.count() // shard_rows + 1
    order = F.xxhash64(F.col("ids")[0])
    index = (
        places.withColumn("_order", order)
        .withColumn("shard", F.pmod("_order", F.lit(shards)))
        .groupBy("shard")
        .applyInPandas(build_shard, "shard long, ids array<array<long>>, vectors binary, layers array<binary>")
    )
    blocks = (
        asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(asked.count() // QUERY_BLOCK + 1)))
        .groupBy("block")
        .agg(F.collect_list(F.struct("vec_id", "embedding")).alias("queries"))
        .select("queries")
    )
    width = length["n"]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                held = np.frombuffer(row.vectors, dtype=np.float64).reshape(-1, width)
                layers = [np.frombuffer(t, dtype=np.int32).reshape(-1, LINKS) for t in row.layers]
                found = []
                for query in row.queries:
                    wanted = np.asarray(query["embedding"], dtype=np.float64)
                    for at in search_shard(held, layers, wanted, neighbours + 1):
                        score = float(np.sqrt(((held[at] - wanted) ** 2).sum()))
                        found += [(query["vec_id"], i, score) for i in row.ids[at] if i != query["vec_id"]]
                yield pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    found = index.crossJoin(blocks).select("ids", "vectors", "layers", "queries")
    merged = found.repartition(shards).mapInPandas(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        merged.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= neighbours)
        .select("query_id", "rank", "vec_id", "score")
    )


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows whose vector is not null, has only finite components and is not all zeros."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", "embedding").where(finite & F.exists("embedding", lambda x: x != 0))


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0))

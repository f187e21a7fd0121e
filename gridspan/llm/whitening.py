"""Whiten embeddings: uncorrelated components of unit variance, the strongest first.

Entries are put on an integer grid, so sums over any number of rows are exact.
Every task reduces its centred rows block by block to one small triangular factor
(QR), and the factors are merged as a tree.  The singular values and right
vectors of the last factor are the spread and direction of the components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from gridspan.llm.singular import right_vectors
from gridspan.llm.trees import merge_tree
from gridspan.session import cut_lineage

#: Grid steps per unit of an entry, and the grid value of 0.
SCALE = 1024
ORIGIN = 100_000
COMPONENTS = 8
#: Sums and differences of grid values have to stay below this to be exact.
LARGEST = 1 << 62


@dataclass(frozen=True)
class Whitening:
    """What whitening needs to know of the rows it was fitted on.

    ``sums`` are exact per dimension; ``directions`` holds one unit vector per
    component, ``variances`` their variances and ``total_variance`` that of all
    dimensions together.
    """

    rows: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float


def on_grid(column: pa.Array, size: int) -> np.ndarray:
    """Vectors of one length as a matrix of grid values."""
    entries = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    steps = np.floor(SCALE * entries)
    if np.abs(steps).max(initial=0) >= LARGEST // 2:
        raise ValueError("an entry is too large for exact sums")
    return steps.astype(np.int64) + ORIGIN


def off_centre(grid: np.ndarray, rows: int, sums: np.ndarray) -> np.ndarray:
    """``rows`` times each vector's difference to the mean, exactly."""
    if rows * int(np.abs(grid).max(initial=0)) >= LARGEST:
        raise ValueError("entries are too large for exact differences over so many rows")
    return rows * grid - sums


def triangle(rows: np.ndarray) -> np.ndarray:
    """Square triangular factor with the same products of columns as ``rows``."""
    factor = np.linalg.qr(rows, mode="r")
    return np.vstack([factor, np.zeros((rows.shape[1] - len(factor), rows.shape[1]))])


def merge_factors(parts: pd.DataFrame) -> dict:
    """One factor for the rows of several, each centred on its own mean.

    The means' distances from the common mean, weighted by rows, stand for what
    lies between the parts.
    """
    counts = parts["n"].tolist()
    sums = [np.array(s, dtype=object) for s in parts["sums"]]
    n, total = sum(counts), sum(sums)
    if max(map(abs, total)) >= LARGEST:
        raise ValueError("entries are too large for exact sums over so many rows")
    between = [((s * n - total * k) / (n * k)).astype(float) * np.sqrt(k) for k, s in zip(counts, sums, strict=True)]
    size = len(total)
    factors = [np.frombuffer(f).reshape(size, size) for f in parts["factor"]]
    return {"n": n, "sums": total.tolist(), "factor": triangle(np.vstack([*factors, *between])).tobytes()}


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector is not null, has only finite entries, and is as long as most (of equals, the shorter)."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = vectors.where(finite & (F.size("embedding") > 0))
    sizes = whole.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return whole.where(F.size("embedding") == (sizes["size"] if sizes else 0))


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Whitening of all ``vectors``, which have one length; None without rows.

    Directions without variance are left out, so there can be fewer than
    ``components``.  Repeated rows count each time.
    """

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            column = batch.column(0)
            grid = on_grid(column, len(column[0]))
            sums = grid.sum(axis=0)
            factor = triangle(off_centre(grid, len(grid), sums) / len(grid))
            block = {"n": len(grid), "sums": sums.tolist(), "factor": factor.tobytes()}
            merged = merge_factors(pd.DataFrame([merged, block])) if merged else block
        if merged:
            row = {"part": TaskContext.get().partitionId(), **merged}
            yield pa.RecordBatch.from_pylist([row], schema=pa.schema(names))

    names = {"part": pa.int64(), "n": pa.int64(), "sums": pa.list_(pa.int64()), "factor": pa.binary()}
    parts = vectors.select("embedding").mapInArrow(reduce, "part long, n long, sums array<long>, factor binary")
    whole = merge_tree(parts, merge_factors)
    if whole is None:
        return None
    size = len(whole["sums"])
    factor = np.frombuffer(whole["factor"]).reshape(size, size)
    squares, directions = right_vectors(factor, components)
    return Whitening(
        whole["n"], np.array(whole["sums"]), directions, squares / whole["n"], float((factor**2).sum()) / whole["n"]
    )


def whiten(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """Replace ``embedding`` by ``whitened``, one number per component, and add ``deviation``.

    ``deviation`` is the squared distance from the mean in grid steps, times the
    squared number of fitted rows: an exact integer, or null if it needs more than
    64 bits.
    """
    kept = [c for c in vectors.columns if c not in ("embedding", "whitened", "deviation")]
    scaled = (fitted.directions / np.sqrt(fitted.variances)[:, None]).T

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = off_centre(on_grid(batch.column("embedding"), len(fitted.sums)), fitted.rows, fitted.sums)
            fits = (away.astype(float) ** 2).sum(axis=1) < 2 * LARGEST * (1 - 1e-9)
            squares = (np.where(fits[:, None], away, 0) ** 2).sum(axis=1)
            whitened = away / fitted.rows @ scaled
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c) for c in kept),
                    pa.array(squares, mask=~fits),
                    pa.ListArray.from_arrays(
                        np.arange(len(away) + 1, dtype=np.int32) * whitened.shape[1], whitened.ravel()
                    ),
                ],
                names=[*kept, "deviation", "whitened"],
            )

    added = [StructField("deviation", LongType()), StructField("whitened", ArrayType(DoubleType()))]
    return vectors.select(*kept, "embedding").mapInArrow(run, StructType([*(vectors.schema[c] for c in kept), *added]))


def identity_error(whitened: DataFrame, components: int) -> float:
    """Largest entry by which the covariance of the ``whitened`` rows differs from the identity."""
    pairs = combinations_with_replacement(range(components), 2)
    entries = [F.abs(F.covar_pop(F.get("whitened", F.lit(i)), F.get("whitened", F.lit(j))) - int(i == j)) for i, j in pairs]
    return whitened.agg(F.array_max(F.array(*entries))).first()[0]


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The eight strongest whitened components of every embedding, one row each."""
    vectors = usable(spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding"))
    fitted = fit(vectors)
    found = 0 if fitted is None else len(fitted.variances)
    if not found:
        return spark.createDataFrame(
            [],
            "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double",
        )
    whitened = cut_lineage(whiten(vectors, fitted))
    explained = F.array(*(F.lit(float(v / fitted.total_variance)) for v in fitted.variances))
    rows = whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(fitted.rows).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, "place").alias("explained"),
        F.lit(identity_error(whitened, found)).alias("identity_error"),
    )

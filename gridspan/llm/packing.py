"""Pack token sequences of documents into training sequences of one fixed length.

Documents are cut only where they are longer than a sequence.  Sequences are
filled by minimum bin slack: for each bin, a bitset subset-sum finds the fullest
combination of the lengths still left, and that combination is taken out.  The
search runs on the histogram of lengths (at most one entry per length), so its
cost does not depend on the number of documents; Spark then places every piece
by its rank among the pieces of its length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridspan.llm.byte_ids import byte_ids
from gridspan.llm.texts import slices, utf8
from gridspan.llm.vocabulary import tokenizer_path
from gridspan.session import cut_lineage

CAPACITY = 1024
END_ID = 2
VOCABULARY = "byte_bpe_50k.json"
#: Pieces that one task ranks together.
BLOCK_ROWS = 200_000


def cut_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
) -> DataFrame:
    """Token pieces of each whole document: doc_id, piece, start, length, ids.

    A document is its text's ids followed by ``end_id``; ``ids`` holds
    little-endian unsigned 32-bit integers.  Only a document longer than
    ``capacity`` is cut: all its pieces have ``capacity`` tokens but the first,
    which takes what is left over.  A null or empty text gives one piece holding
    just the end token.  Repeated rows give repeated pieces.
    """
    path = tokenizer or tokenizer_path(VOCABULARY)
    end = end_id.to_bytes(4, "little")
    names = ["doc_id", "piece", "start", "length", "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_ids(path)
        for batch in batches:
            for part in slices(batch):
                rows = []
                for doc, text in zip(part.column("doc_id").to_pylist(), utf8(part.column("text")), strict=True):
                    ids = encoder.encode(text) + end
                    total = len(ids) // 4
                    start, stop = 0, total % capacity or capacity
                    piece = 0
                    while start < total:
                        rows.append((doc, piece, start, stop - start, ids[4 * start : 4 * stop]))
                        start, stop, piece = stop, stop + capacity, piece + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v, type=t) for v, t in zip(zip(*rows, strict=True), types, strict=True)], names=names
                )

    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids binary"
    )


def fullest_combination(left: dict[int, int], capacity: int) -> dict[int, int]:
    """The longest item left, with the items that leave the least slack beside it.

    ``left`` counts the items of each length.  Bit s of a bitset says that the
    lengths seen so far can add up to s; the sets before each length lead back
    from the highest total to the items that make it.
    """
    longest = max(left)
    room = capacity - longest
    within = (1 << room + 1) - 1
    sums, steps = 1, []
    for length in sorted(left, reverse=True):
        if length > room:
            continue
        steps.append((length, sums))
        added = sums
        for _ in range(min(left[length] - (length == longest), room // length)):
            added = added << length & within
            sums |= added
        if sums >> room & 1:
            break
    total = sums.bit_length() - 1
    found = {longest: 1}
    for length, before in reversed(steps):
        while not before >> total & 1:
            total -= length
            found[length] = found.get(length, 0) + 1
    return found


def plan_bins(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go, for a histogram of lengths.

    Rows: length, first rank, pieces of this length per bin, first bin, offset in
    the bin; the rank runs over the pieces of a length.  A combination is used as
    often as the lengths left allow.
    """
    left = {length: n for length, n in counts.items() if n}
    ranks = dict.fromkeys(left, 0)
    rows, bins = [], 0
    while left:
        found = fullest_combination(left, capacity)
        times = min(left[length] // n for length, n in found.items())
        offset = 0
        for length, n in found.items():
            rows.append((length, ranks[length], n, bins, offset))
            offset += length * n
            ranks[length] += n * times
            left[length] -= n * times
            if not left[length]:
                del left[length]
        bins += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def _rank_within(pieces: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Rank the pieces of each length from 0, in blocks so that no task gets a whole length."""
    blocks = pieces.count() // BLOCK_ROWS + 1
    blocked = pieces.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    sizes = blocked.groupBy("length", "_block").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("length", "_block").orderBy(*order)
    return (
        blocked.withColumn("_rank", F.row_number().over(inside))
        .join(sizes, ["length", "_block"])
        .withColumn("_rank", F.col("_rank") + F.col("_before") - 1)
        .drop("_block", "_before")
    )


def pack(pieces: DataFrame, order: Sequence[str], capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to pieces with a ``length`` from 1 to ``capacity``.

    ``order`` names columns that tell pieces apart; exact repeats are placed too.
    Each sequence is filled from offset 0 without gaps.  Columns of the input
    with the two names are replaced.  An empty input gives an empty result.
    """
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    pieces = cut_lineage(pieces.select(*columns))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = plan_bins(counts, capacity)
    keys = plan[:, 0] << 48 | plan[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        row = plan[np.searchsorted(keys, length.to_numpy() << 48 | rank.to_numpy(), side="right") - 1]
        nth = rank.to_numpy() - row[:, 1]
        return pd.DataFrame(
            {"sequence_id": row[:, 3] + nth // row[:, 2], "offset": row[:, 4] + nth % row[:, 2] * row[:, 0]}
        )

    ranked = _rank_within(pieces, [F.col(c) for c in order])
    return ranked.withColumn("_at", place("length", "_rank")).select(*columns, "_at.sequence_id", "_at.offset")


def place_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Place of every document piece in the packed sequences, with a checksum of its ids.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset.
    """
    pieces = cut_documents(docs, tokenizer, capacity)
    return pack(
        pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")),
        ("doc_id", "piece"),
        capacity,
    )


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """The packed sequences: every document piece with its token ids and its place.

    Adds ``ids`` (little-endian unsigned 32-bit integers) to the columns of
    ``place_documents``; the ids of a sequence's pieces, joined by offset, fill
    it without gaps.  The documents are read and encoded twice, so that ids are
    neither stored nor moved before their place is known.
    """
    same = ["start", "length", "ids_crc32"]
    key = F.struct("doc_id", "piece").alias("_key")  # equal even if the id is null
    places = (
        place_documents(docs, tokenizer, capacity)
        .groupBy(key)
        .agg(F.array_sort(F.collect_list(F.struct(*same, "sequence_id", "offset"))).alias("_places"))
    )
    # Pieces of repeated ids take their places in the same order.
    nth = F.row_number().over(Window.partitionBy("_key").orderBy(*same))
    pieces = cut_documents(docs, tokenizer, capacity).select("*", F.crc32("ids").alias("ids_crc32"), key)
    return (
        pieces.withColumn("_nth", nth)
        .join(places, "_key")
        .withColumn("_at", F.get("_places", F.col("_nth") - 1))
        .select("doc_id", "piece", *same, "_at.sequence_id", "_at.offset", "ids")
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents of a corpus packed into sequences of 1024 tokens."""
    return place_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))

"""Join of documents whose sets of word n-grams have a high Jaccard similarity.

Two sets this similar must share one of the rarest n-grams of each, so only
documents that meet in such a prefix are compared, and each pair once.  Three
things keep the work in proportion to the corpus:

* Documents with equal sets become one before anything is compared.
* Frequencies are counted, and prefixes built, on the lowest n-grams by hash.
  Similar sets share a known number of these, and a document that shares fewer
  with all others together is out.
* The result is groups, so documents that meet are first compared with one of
  them; only those that this leaves in different groups are compared again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField

from gridspan.llm.components import connected_components
from gridspan.llm.texts import WordCache, annotate, slices, utf8
from gridspan.session import cut_lineage

#: Shared n-grams that must be seen among the lowest by hash.
SHARED = 32
#: Most ids that are sent to every task (16 MB).
BROADCAST_IDS = 2_000_000
#: Bits of a set's parity map, and of its folded copy that goes with every n-gram.
BITS, FEW_BITS = 2048, 512
_MIX = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def _scramble(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly; different ones stay different."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(_MIX[1])
    values = (values ^ values >> np.uint64(27)) * np.uint64(_MIX[2])
    return values ^ values >> np.uint64(31)


class Shingler:
    """Sorted 64-bit hashes of the distinct word n-grams of texts."""

    def __init__(self, words: int):
        self.size = words
        self.words = WordCache(lambda w: blake2b(w, digest_size=8).digest(), limit=400_000)

    def __call__(self, text: bytes | None) -> np.ndarray:
        words = text.lower().split() if text else []
        hashes = np.frombuffer(self.words.join(words), dtype=np.uint64)
        size = min(self.size, len(hashes))
        if not size:
            return hashes
        total = np.full(len(hashes) - size + 1, size, dtype=np.uint64)
        for i in range(size):
            total = _scramble(total * np.uint64(_MIX[0]) + hashes[i : len(hashes) - size + 1 + i])
        return np.unique(total)


def least_size(size: Column | int, percent: int) -> Column | int:
    """Fewest n-grams that a set similar to one of ``size`` shares with it, and so has."""
    if isinstance(size, int):
        return -(-percent * size // 100)
    return F.ceil(size * percent / F.lit(100)).cast("long")


def sketch(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Size, checksum, lowest n-grams and parity map of every document's set.

    Each n-gram flips one bit of the map, so two maps differ in no more bits than
    their sets differ in n-grams.
    """

    def start():
        shingle = Shingler(words)

        def one(text: bytes | None):
            grams = shingle(text)
            if not len(grams):
                return 0, None, None, None, None
            needed = least_size(len(grams), percent)
            lowest = grams[: len(grams) - needed + min(needed, SHARED)].view(np.int64)
            flips = np.bincount((grams % np.uint64(BITS)).astype(np.int64), minlength=BITS)
            parity = np.packbits(flips % 2 == 1).view(np.int64)
            folded = np.bitwise_xor.reduce(parity.reshape(-1, FEW_BITS // 64))
            return len(grams), blake2b(grams.tobytes(), digest_size=16).digest(), lowest, parity, folded

        def compute(texts):
            return list(zip(*map(one, texts), strict=True))

        return compute

    fields = [
        StructField("n_shingles", LongType()),
        StructField("checksum", BinaryType()),
        StructField("lowest", ArrayType(LongType())),
        StructField("parity", ArrayType(LongType())),
        StructField("folded", ArrayType(LongType())),
    ]
    return annotate(docs, start, fields, keep=["doc_id"])


def prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """The rarest shared n-grams of each set: gram, doc_id, n_shingles, folded, shared, place.

    ``shared`` counts the set's low n-grams that others have too, ``place`` runs
    over them from the rarest.
    """
    grams = sets.select("doc_id", F.explode("lowest").alias("gram"))
    # Counted beside the rows, so the n-grams are shuffled once.
    common = grams.withColumn("_n", F.count("*").over(Window.partitionBy("gram"))).where(F.col("_n") > 1)
    # Both of two similar sets show this many common n-grams among their lowest.
    needed = F.least(F.lit(SHARED), least_size(least_size(F.col("n_shingles"), percent), percent))
    ordered = (
        common.groupBy("doc_id")
        .agg(F.array_sort(F.collect_list(F.struct("_n", "gram"))).alias("_grams"))
        .join(sets.select("doc_id", "n_shingles", "folded"), "doc_id")
        .withColumns({"shared": F.size("_grams"), "_needed": needed})
        .where(F.col("shared") >= F.col("_needed"))
    )
    return (
        ordered.select(
            "doc_id",
            "n_shingles",
            "folded",
            "shared",
            F.posexplode(F.slice("_grams", F.lit(1), (F.col("shared") - F.col("_needed") + 1).cast("int"))).alias(
                "place", "_gram"
            ),
        )
        .withColumn("gram", F.col("_gram.gram"))
        .drop("_gram")
    )


def _not_too_far(a: str, b: str, bits: str, size: int, percent: int) -> Column:
    """Whether two parity maps differ in no more bits than similar sets can differ in n-grams."""
    flips = (F.bit_count(F.col(f"{a}.{bits}")[i].bitwiseXOR(F.col(f"{b}.{bits}")[i])) for i in range(size // 64))
    both = F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles")
    return (100 + percent) * reduce(Column.__add__, flips) <= (100 - percent) * both


def _may_be_similar(percent: int) -> Column:
    """Length, positional and suffix filters on two members a and b of a prefix n-gram.

    The parity maps stand in for a suffix filter: they bound the difference of
    the whole sets, not only of what lies behind the common n-gram.
    """
    small, large = (f(F.col("a.n_shingles"), F.col("b.n_shingles")) for f in (F.least, F.greatest))
    left = F.least(*(F.col(f"{x}.shared") - F.col(f"{x}.place") for x in "ab"))
    seen = F.least(*(F.col(f"{x}.place") for x in "ab"))
    return (
        (100 * small >= percent * large)
        & (left + seen >= F.least(F.lit(SHARED), least_size(small, percent)))
        & _not_too_far("a", "b", "folded", FEW_BITS, percent)
    )


def _pairs(met: DataFrame, maps: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs (a, b) of the members in ``met`` whose full parity maps are near enough."""
    pairs = met.select(F.greatest("a.doc_id", "b.doc_id").alias("a"), F.least("a.doc_id", "b.doc_id").alias("b"))
    pairs = pairs.where(F.col("a") != F.col("b")).distinct()
    for side in "ab":
        pairs = pairs.join(
            maps.select(F.col("doc_id").alias(side), F.struct("n_shingles", "parity").alias(f"_{side}")), side
        )
    return pairs.where(_not_too_far("_a", "_b", "parity", BITS, percent)).select("a", "b")


def _verify(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those pairs (a, b) whose whole sets are similar enough.

    Only the texts that occur in a pair are stored and shuffled.
    """
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = cut_lineage(only(docs, cut_lineage(ids)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingle = Shingler(words)
        last, other = None, np.zeros(0, dtype=np.uint64)
        for batch in batches:
            for part in slices(batch):
                linked = []
                for b, one, two in zip(part["b"].to_pylist(), utf8(part["_a"]), utf8(part["_b"]), strict=True):
                    if b != last:  # pairs come in the order of b
                        last, other = b, shingle(two)
                    grams = shingle(one)
                    common = len(np.intersect1d(grams, other, assume_unique=True))
                    linked.append(100 * common >= percent * (len(grams) + len(other) - common))
                yield part.select(["a", "b"]).filter(pa.array(linked, type=pa.bool_()))

    return (
        pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("_a")), "a")
        .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("_b")), "b")
        .select("a", "b", "_a", "_b")
        .mapInArrow(run, "a long, b long")
    )


def only(rows: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows whose doc_id is (or, for left_anti, is not) in ``ids``.

    Up to BROADCAST_IDS ids go to every task, which leaves the rows where they
    are; beyond that both sides are shuffled.
    """
    return rows.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc_id", how)


def similar_groups(docs: DataFrame, words: int = 3, percent: int = 90, text: str = "text") -> DataFrame:
    """Groups of documents linked by similar sets of ``words``-grams.

    Texts are compared in lower case (A-Z) by the words between ASCII white
    space; a text with fewer words counts as one n-gram.  Two documents link when
    their intersection is at least ``percent`` % of their union.  Returns doc_id,
    n_shingles and component_id, the smallest id that links lead to.  A null text
    or one without words has no n-grams and links with nothing.  ``doc_id`` is
    taken to be unique; rows that repeat one with the same text are returned as
    often.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col(text).alias("text"))
    sketched = cut_lineage(sketch(docs, words, percent))
    sums = sketched.select("doc_id", "checksum").where(F.col("checksum").isNotNull())
    first = sums.groupBy("checksum").agg(F.min("doc_id").alias("first"))
    copies = sums.join(first, "checksum").where(F.col("doc_id") != F.col("first")).select("doc_id")
    sets = only(sketched.where(F.col("checksum").isNotNull()), cut_lineage(copies), "left_anti")
    met = cut_lineage(prefixes(sets, percent))
    members = met.select("doc_id").distinct()
    maps = cut_lineage(only(sketched.select("doc_id", "n_shingles", "parity"), members).dropDuplicates(["doc_id"]))

    # Everyone who meets in an n-gram is compared with the smallest id there.
    same_gram = Window.partitionBy("gram")
    member = F.struct(*met.columns)
    with_hub = met.select(member.alias("a"), F.min_by(member, "doc_id").over(same_gram).alias("b"))
    pairs = cut_lineage(_pairs(with_hub.where(_may_be_similar(percent)), maps, percent))
    links = cut_lineage(_verify(pairs, docs, words, percent))
    joined = connected_components(links)

    # Those who meet but are still in different groups are compared with each other.
    grouped = met.join(joined.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id")
    )
    ends = {"_low": F.min("component").over(same_gram), "_high": F.max("component").over(same_gram)}
    grouped = cut_lineage(grouped.withColumns(ends).where(F.col("_low") < F.col("_high")).drop(*ends))
    elsewhere = (F.col("a.gram") == F.col("b.gram")) & (F.col("a.component") < F.col("b.component"))
    across = grouped.alias("a").join(grouped.alias("b"), elsewhere & _may_be_similar(percent))
    rest = cut_lineage(_pairs(across, maps, percent).join(pairs, ["a", "b"], "left_anti"))
    more = cut_lineage(_verify(rest, docs, words, percent))
    if not more.isEmpty():
        joined = connected_components(
            joined.select(F.col("node").alias("a"), F.col("component").alias("b")).unionAll(more)
        )

    return (
        sketched.select("doc_id", "n_shingles", "checksum")
        .join(first, "checksum", "left")
        .join(joined.withColumnRenamed("node", "first"), "first", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id"))
    )


def drop_similar(docs: DataFrame, words: int = 5, percent: int = 80, text: str = "text") -> DataFrame:
    """One document of each group of similar ones: the one with the smallest id.

    All columns are kept.  Documents without words stay, and rows that repeat an
    id share its fate.
    """
    groups = similar_groups(docs, words, percent, text)
    dropped = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    return only(docs, cut_lineage(dropped), "left_anti").select(*docs.columns)


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their three-word sequences."""
    return similar_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))

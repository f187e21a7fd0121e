"""Mix the documents of several sources into output shards at set shares.

Each source's documents stand in hash order, and its words are cut into blocks of
one size.  A source's target is a number of words; whole passes over its blocks
and part of another make it up, each pass in another order.  How many blocks of
each source go into a shard is drawn by splitting the whole mix in halves down to
single shards, each time without replacement (multivariate hypergeometric).  So
every shard is a fair sample of the mix, the shards' blocks never overlap, and the
quotas add up exactly.  Within a shard the pieces are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from math import gcd

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridspan.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
#: Words of a block, and blocks of an output shard.
BLOCK_WORDS = 16_384
SHARD_BLOCKS = 256
#: Weights of the sources in order, repeated as often as needed.
WEIGHTS = (3, 1, 2)
#: Words of the mix as a share of all words, and of a source at most as a multiple of its own.
SHARE = 1.5
MOST_PASSES = 2
#: Documents that one task puts in order together.
BUCKET_ROWS = 200_000


def line_up(docs: DataFrame, text: str = "text", seed: int = 0) -> DataFrame:
    """Size in words of each document and its place among its source's words.

    Returns doc_id, source, size and ``start``, the words of the source's documents
    before it in hash order.  A null text has no words.  Repeated rows stand behind
    each other.  No task gets a whole source: parts of the hash range are put in
    order by themselves.
    """
    size = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
    order = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 1)
    sized = cut_lineage(docs.select("doc_id", "source", size.alias("size"), order.alias("_order")))
    width = (1 << 63) // (sized.count() // BUCKET_ROWS + 1)
    bucketed = sized.withColumn("_bucket", F.floor(F.col("_order") / float(width)))
    before = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (
        bucketed.groupBy("source", "_bucket")
        .agg(F.sum("size").alias("_words"))
        .select(F.col("source").alias("_source"), F.col("_bucket").alias("_of"), _sum0("_words", before).alias("_before"))
    )
    inside = Window.partitionBy("source", "_bucket").orderBy("_order", "doc_id", "size")
    joined = bucketed.withColumn("_inside", _sum0("size", inside.rowsBetween(Window.unboundedPreceding, -1))).join(
        buckets, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_bucket") == F.col("_of"))
    )
    return joined.select("doc_id", "source", "size", (F.col("_before") + F.col("_inside")).alias("start"))


def _sum0(column: str, window):
    return F.coalesce(F.sum(column).over(window), F.lit(0))


def share_out(sizes: Sequence[int], weights: Sequence[float], total: float, most: float = MOST_PASSES) -> list[float]:
    """Targets in proportion to the weights that add up to ``total``, none above ``most`` times its size.

    What a full source can't take is shared among the others by weight.
    """
    targets = [0.0] * len(sizes)
    open_ = [i for i, size in enumerate(sizes) if size]
    while open_:
        part = total / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * part > most * sizes[i]]
        for i in full or open_:
            targets[i] = float(most * sizes[i]) if full else weights[i] * part
        total -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in full] if full else []
    return targets


@dataclass(frozen=True)
class Source:
    """A source's words, how many of them the mix takes, and the orders of its blocks.

    Draw r of a source is block ``step * r + first`` (modulo ``blocks``) of pass
    r // blocks; ``orders`` holds step and first of each pass.
    """

    name: str | None
    size: int
    target: float
    block_words: int
    orders: tuple[tuple[int, int], ...]

    @property
    def blocks(self) -> int:
        return -(-self.size // self.block_words)

    @property
    def wanted(self) -> int:
        """Words the mix takes: the target, rounded."""
        return round(self.target)

    def words_before(self, draw: int) -> int:
        """Words of the first draws; the last block of a source is shorter than the others."""
        passes, rest = divmod(draw, self.blocks)
        if not rest:
            return passes * self.size
        step, first = self.orders[passes]
        short_at = (self.blocks - 1 - first) * pow(step, -1, self.blocks) % self.blocks
        missing = self.blocks * self.block_words - self.size if short_at < rest else 0
        return passes * self.size + rest * self.block_words - missing

    @property
    def draws(self) -> int:
        """Blocks that it takes to reach the wanted words; the last of them may be used in part."""
        least, most = 0, self.blocks * len(self.orders)
        while least < most:
            middle = (least + most) // 2
            least, most = (least, middle) if self.words_before(middle) >= self.wanted else (middle + 1, most)
        return least


def plan_sources(
    sizes: Sequence[tuple[str | None, int]], weights: Sequence[float], share: float, block_words: int, seed: int
) -> list[Source]:
    """Targets and block orders of all sources, by code point and null last."""
    ordered = sorted(sizes, key=lambda s: (s[0] is None, s[0] or ""))
    repeated = [weights[i % len(weights)] for i in range(len(ordered))]
    targets = share_out([size for _, size in ordered], repeated, share * sum(size for _, size in ordered))
    sources = []
    for number, ((name, size), target) in enumerate(zip(ordered, targets, strict=True)):
        draw = np.random.default_rng([seed, number])
        blocks = max(1, -(-size // block_words))
        orders = []
        while len(orders) < MOST_PASSES:
            step, first = (int(x) for x in draw.integers(blocks, size=2))
            if gcd(step, blocks) == 1:
                orders.append((step, first))
        sources.append(Source(name, size, target, block_words, tuple(orders)))
    return sources


class SplittingTree:
    """Deals draws of each source out to shards by random halving.

    A node is a range of shards.  Its draws are known from its parent's, so any
    task finds a shard's draws by going down from the root, and all tasks agree.
    """

    def __init__(self, draws: Sequence[int], shards: int, seed: int):
        self.draws = np.array(draws, dtype=np.int64)
        self.total = int(self.draws.sum())
        self.shards = shards
        self.seed = seed
        self.left_part = lru_cache(maxsize=4096)(self._left_part)

    def _left_part(self, low: int, high: int, *held: int) -> np.ndarray:
        """Draws of each source that go to the left half of the shards from ``low`` to ``high``."""
        middle = (low + high) // 2
        size = self.total * middle // self.shards - self.total * low // self.shards
        draw = np.random.default_rng([self.seed, low, high])
        return draw.multivariate_hypergeometric(np.array(held), size, method="marginals")

    def shard(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """First draw of each source in a shard, and how many follow each other from there."""
        low, high, first, held = 0, self.shards, np.zeros_like(self.draws), self.draws
        while high - low > 1:
            middle, left = (low + high) // 2, self.left_part(low, high, *held.tolist())
            if number < middle:
                high, held = middle, left
            else:
                low, first, held = middle, first + left, held - left
        return first, held


def draw_blocks(spark: SparkSession, sources: Sequence[Source], shard_blocks: int = SHARD_BLOCKS, seed: int = 0) -> DataFrame:
    """Every block of the mix: shard, source_number, copy (pass), block and words taken from its start."""
    draws = [s.draws if s.wanted else 0 for s in sources]
    shards = max(1, -(-sum(draws) // shard_blocks))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tree = SplittingTree(draws, shards, seed)
        for batch in batches:
            for shard in batch["id"].tolist():
                for number, (first, n) in enumerate(zip(*tree.shard(shard), strict=True)):
                    if n:
                        yield blocks_of(sources[number], np.arange(first, first + n)).assign(
                            shard=shard, source_number=number
                        )[names]

    names = ["shard", "source_number", "copy", "block", "words"]
    return spark.range(shards).mapInPandas(deal, "shard long, source_number int, copy int, block long, words long")


def blocks_of(source: Source, draws: np.ndarray) -> pd.DataFrame:
    """Pass, block and words of a source's draws; the very last draw stops at the wanted number of words."""
    copy = draws // source.blocks
    step, first = np.array(source.orders, dtype=np.int64)[copy].T
    words = np.full(len(draws), source.block_words)
    last = draws == source.draws - 1
    words[last] = source.wanted - source.words_before(source.draws - 1)
    return pd.DataFrame({"copy": copy, "block": (step * (draws % source.blocks) + first) % source.blocks, "words": words})


def mix(
    lined_up: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    block_words: int = BLOCK_WORDS,
    shard_blocks: int = SHARD_BLOCKS,
    seed: int = 0,
) -> tuple[DataFrame, list[Source]]:
    """Pieces of documents in the mix, and what was planned for each source.

    ``lined_up`` comes from ``line_up``.  Pieces have shard, place (from 0 in the
    shard), doc_id, source_number, start (as in the input), copy, first_word (in the
    document, from 0) and words.  Documents are only cut where blocks end.  The
    same input gives the same mix.  There is one plan entry per source, which the
    driver and every task hold.
    """
    found = lined_up.groupBy("source").agg(F.sum("size").alias("size")).collect()
    sources = plan_sources([(r["source"], r["size"]) for r in found], weights, share, block_words, seed)
    blocks = draw_blocks(lined_up.sparkSession, sources, shard_blocks, seed)

    end = F.col("start") + F.col("size")
    touched = F.sequence(F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words))
    parts = lined_up.where("size > 0").select(
        "doc_id", source_number(sources).alias("source_number"), "start", end.alias("_end"), F.explode(touched).alias("block")
    )
    from_ = F.greatest("start", F.col("block") * block_words)
    to = F.least("_end", F.col("block") * block_words + F.least("words", F.lit(block_words)))
    pieces = parts.join(blocks, ["source_number", "block"]).select(
        "shard", "doc_id", "source_number", "start", "copy", (from_ - F.col("start")).alias("first_word"), (to - from_).alias("words")
    )
    shuffled = Window.partitionBy("shard").orderBy(
        F.xxhash64("doc_id", "start", "copy", "first_word", F.lit(seed)), "doc_id", "start", "copy", "first_word"
    )
    return pieces.where("words > 0").withColumn("place", F.row_number().over(shuffled) - 1), sources


def source_number(sources: Sequence[Source]):
    """Place of a row's source in the plan."""
    named = [F.struct(F.lit(s.name).alias("k"), F.lit(i).alias("v")) for i, s in enumerate(sources) if s.name is not None]
    unnamed = next((i for i, s in enumerate(sources) if s.name is None), None)
    known = F.try_element_at(F.map_from_entries(F.array(*named)), "source") if named else F.lit(None)
    return F.coalesce(known, F.lit(unnamed)).cast("int")


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    documents = cut_lineage(line_up(spark.read.parquet(f"{sf_dir}/documents.parquet")))
    pieces, sources = mix(documents)
    taken = pieces.groupBy("doc_id", "source_number", "start").agg(F.sum("words").alias("taken"))
    plan = spark.createDataFrame(
        [(i, s.size, s.target) for i, s in enumerate(sources)], "source_number int, source_size long, target double"
    )
    numbered = documents.withColumn("source_number", source_number(sources)).join(F.broadcast(plan), "source_number")
    return numbered.join(taken, ["doc_id", "source_number", "start"], "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0).cast("long").alias("taken"),
    )

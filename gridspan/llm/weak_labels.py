"""Quality classifier learned without hand-made labels.

Simple labellers vote on each text and overlap.  Expectation-maximisation over
how often each combination of votes occurs estimates how accurate every labeller
is, which turns votes into probabilities.  A linear scorer on hashed features of
the text learns these probabilities and so also judges texts on which the
labellers are silent or split.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, ByteType, DoubleType, StructField

from gridspan.llm.measures import base_measures
from gridspan.llm.texts import WordCache, annotate
from gridspan.session import cut_lineage

BAD, GOOD, SILENT = 1, 0, -1
#: Defect -> share from which a text surely has it.  These labellers are silent below.
DEFECTS = {
    "symbols": 0.03,
    "shouting": 0.15,
    "loose_marks": 0.10,
    "exclamations": 0.10,
    "repeated_words": 0.30,
    "repeated_lines": 0.30,
    "same_word_again": 0.10,
}
#: Share of plain words outside repeated passages up to which a text is surely bad, and from which it is surely good.
PLAIN_WORDS = (0.7, 0.9)
#: Texts with fewer words are too short for shares to tell anything.
LEAST_WORDS = 5
FEATURES = 512
#: So many texts are used to fit the scorer, picked by a hash of their id.
FIT_ROWS = 10_000
REJECT_ABOVE = 0.5

#: Shapes of lower-case words, capitalised words and numbers.
PLAIN_SHAPES = {b"a", b"Aa", b"A", b"0"}
_KINDS = bytes.maketrans(
    bytes(range(0x41, 0x5B)) + bytes(range(0x61, 0x7B)) + bytes(range(0x30, 0x3A)) + bytes(range(0x80, 0x100)),
    b"A" * 26 + b"a" * 26 + b"0" * 10 + b"a" * 128,
)
_RUN = re.compile(rb"(.)\1+", re.DOTALL)
#: First bytes of letters of scripts without spaces: Thai, Lao, Burmese, Khmer, kana and Han.
_UNSPACED = re.compile(rb"\xe0[\xb8-\xbb]|\xe1[\x80-\x82\x9e\x9f]|[\xe3-\xe9]")
#: Such letters with the marks that close them, or what stands between them.
_PARTS = re.compile(rb"[\x80-\xff]+[!-/:-@\[-`{-~]*|[\x00-\x7f]+")
_WIDE_MARKS = str.maketrans("，、。！？：；", ",,.!?:;")


def word_shape(kinds: bytes) -> bytes:
    """Kinds of a word's characters with runs of one kind cut to one."""
    return _RUN.sub(rb"\1", kinds)


def word_parts(word: bytes) -> list[bytes]:
    """The word itself, or the parts of a run in a script that puts no spaces between words."""
    if not _UNSPACED.search(word):
        return [word]
    return _PARTS.findall(word.decode("utf-8", "replace").translate(_WIDE_MARKS).encode()) or [word]


def _bucket(feature: bytes) -> int:
    """Hash of a feature that is the same in every process (FNV-1a)."""
    value = 0xCBF29CE484222325
    for byte in feature:
        value = (value ^ byte) * 0x100000001B3 & 0xFFFFFFFFFFFFFFFF
    return (value >> 32) % FEATURES


class TextFeatures:
    """Shares that the labellers judge, and hashed features for the scorer."""

    def __init__(self):
        self.kinds = WordCache(self._describe)
        self.words = WordCache(
            lambda word: self.kinds.join([part.translate(_KINDS) for part in word_parts(word)]), limit=300_000
        )

    @staticmethod
    def _describe(kinds: bytes) -> bytes:
        """Feature bucket of a word's shape, and flags: all upper case, only marks, exclaims, plain."""
        shape = word_shape(kinds)
        flags = (
            len(kinds) > 1 and b"A" in shape and b"a" not in shape,
            b"A" not in shape and b"a" not in shape and b"0" not in shape,
            shape.endswith(b"!"),
            shape.rstrip(b",.;:?)") in PLAIN_SHAPES,
        )
        return np.array([_bucket(shape), *flags], dtype="<u2").tobytes()

    def __call__(self, text: bytes | None) -> tuple[dict[str, float], np.ndarray]:
        words = text.split() if text else []
        features = np.zeros(FEATURES, dtype=np.float32)
        if not words:
            return {}, features
        chars, symbols, lines, repeated = base_measures(text, words)
        table = np.frombuffer(self.words.join(words), dtype="<u2").reshape(-1, 5)
        loud, loose, exclaims, plain = table[:, 1:].mean(axis=0)
        shares = {
            "symbols": symbols / chars,
            "shouting": loud,
            "loose_marks": loose,
            "exclamations": exclaims,
            "repeated_words": repeated / len(words),
            "repeated_lines": lines / (text.count(b"\n") + 1),
            "same_word_again": sum(map(bytes.__eq__, words, words[1:])) / len(words),
            "plain_words": plain * (1 - repeated / len(words)),
        }
        features += np.bincount(table[:, 0], minlength=FEATURES) / len(table)
        for name, share in shares.items():
            features[_bucket(f"{name} {int(20 * share + 0.999)}".encode())] += 1
        return shares, features


def vote(shares: dict[str, float], n_words: int) -> list[int]:
    """One vote per labeller; all are silent on very short texts."""
    if n_words < LEAST_WORDS:
        return [SILENT] * (len(DEFECTS) + 1)
    bad, good = PLAIN_WORDS
    plain = shares["plain_words"]
    votes = [BAD if shares[k] >= least else SILENT for k, least in DEFECTS.items()]
    return [*votes, BAD if plain <= bad else GOOD if plain >= good else SILENT]


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Accuracy of each labeller, and the probability that texts with each row of votes are bad.

    ``votes`` has a row per combination and ``counts`` its number of texts.  A
    labeller's accuracy is the share of its votes that are right; it starts at
    0.9 and is held above chance, which settles which class is the bad one.
    """
    accuracy, share = np.full(votes.shape[1], 0.9), 0.1
    says_bad, speaks = votes == BAD, votes != SILENT
    for _ in range(rounds):
        weight = np.log(accuracy / (1 - accuracy))
        odds = np.where(says_bad, weight, np.where(speaks, -weight, 0)).sum(axis=1) + np.log(share / (1 - share))
        bad = 1 / (1 + np.exp(-odds))
        right = np.where(says_bad, bad[:, None], 1 - bad[:, None]) * speaks
        accuracy = np.clip((counts @ right + 9) / (counts @ speaks + 10), 0.6, 0.99)
        share = np.clip(counts @ bad / counts.sum(), 0.001, 0.5)
    return accuracy, bad


def fit_linear(features: np.ndarray, target: np.ndarray, rounds: int = 12, ridge: float = 1.0) -> np.ndarray:
    """Weights, the constant last, of a logistic scorer for probabilities (Newton's method)."""
    x = np.hstack([features, np.ones((len(features), 1))]).astype(np.float32)
    weights = np.zeros(x.shape[1], dtype=np.float32)
    keep_small = np.diag(np.append(np.full(x.shape[1] - 1, ridge), 1e-3)).astype(np.float32)
    for _ in range(rounds):
        guess = 1 / (1 + np.exp(-np.clip(x @ weights, -15, 15)))
        slope = (x * (guess * (1 - guess))[:, None]).T @ x + keep_small
        weights = weights + np.linalg.solve(slope, x.T @ (target.astype(np.float32) - guess) - keep_small @ weights)
    return weights


@dataclass(frozen=True)
class QualityModel:
    """Linear scorer: a text's features times ``weights`` give the log-odds that it is bad."""

    weights: np.ndarray


def fitting_order(docs: DataFrame, text: str, doc_id: str, fit_rows: int) -> DataFrame:
    """Texts with ``fit_order``, a hash by which to pick ``fit_rows`` of them, null where it is surely too high.

    The hash covers id and text, so neither copies of a text nor rows without an
    id are picked together.  Texts without a word are never picked.
    """
    has_word = F.coalesce(F.col(text).rlike(r"\S"), F.lit(False))
    # A few more than needed, as the hashes don't spread evenly.
    share = (fit_rows + 5 * fit_rows**0.5) / max(docs.where(has_word).count(), 1)
    order = F.pmod(F.xxhash64(doc_id, text), F.lit(1 << 40))
    low = order < int(min(1.0, share) * (1 << 40))
    return docs.select(text, F.when(has_word & low, order).alias("fit_order"))


def train(docs: DataFrame, text: str = "text", fit_rows: int = FIT_ROWS, doc_id: str = "doc_id") -> QualityModel:
    """Learn the scorer from the texts alone.

    All texts are voted on, and the labellers' accuracies follow from the counts
    of vote combinations.  The scorer is fitted on ``fit_rows`` texts that have
    words, or on all if there are fewer: those whose ``doc_id`` has the lowest
    hashes.  Without any such text everything scores as good.
    """

    def start():
        describe = TextFeatures()

        def compute(texts):
            found = [describe(t) for t in texts]
            votes = [vote(s, len(t.split()) if t else 0) for t, (s, _) in zip(texts, found, strict=True)]
            return votes, [f.astype("<f4").tobytes() for _, f in found]

        return compute

    named = [StructField("votes", ArrayType(ByteType())), StructField("features", BinaryType())]
    ordered = fitting_order(docs, text, doc_id, fit_rows)
    voted = annotate(ordered, start, named, text=text, keep=["fit_order"])
    picked = F.when(F.col("fit_order").isNotNull(), F.col("features"))
    voted = cut_lineage(voted.select("votes", "fit_order", picked.alias("features")))
    combinations = voted.groupBy("votes").count().toPandas()
    sample = voted.where(F.col("fit_order").isNotNull()).orderBy("fit_order").limit(fit_rows).toPandas()
    if sample.empty:
        return QualityModel(np.append(np.zeros(FEATURES), -10.0))
    votes = np.array(combinations["votes"].tolist())
    _, bad = estimate_accuracies(votes, combinations["count"].to_numpy())
    by_votes = dict(zip(map(tuple, votes), bad, strict=True))
    target = np.array([by_votes[tuple(v)] for v in sample["votes"]])
    features = np.frombuffer(b"".join(sample["features"]), dtype="<f4").reshape(-1, FEATURES)
    return QualityModel(fit_linear(features, target))


def score(docs: DataFrame, model: QualityModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``bad_probability`` and ``kept`` to each whole text.

    A text is kept up to a probability of one half.  A text that is null or has
    no word has nothing to judge: its probability is 1 and it is not kept.
    """

    def start():
        describe = TextFeatures()

        def one(text: bytes | None) -> float:
            _, features = describe(text)
            if not features.any():
                return 1.0
            return float(1 / (1 + np.exp(-(features @ model.weights[:-1] + model.weights[-1]))))

        def compute(texts):
            found = [one(t) for t in texts]
            return found, [p <= REJECT_ABOVE for p in found]

        return compute

    fields = [StructField("bad_probability", DoubleType()), StructField("kept", BooleanType())]
    return annotate(docs, start, fields, text=text, keep=keep)


def classified_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Probability of low quality and verdict for every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return score(docs, train(docs), keep=["doc_id"])

"""Language identification of texts that may mix languages.

Each word is scored under every language by its letter trigrams.  The scripts of
a word's letters narrow the languages it may belong to, and Viterbi decoding
with a penalty for switching labels runs of words, so that a foreign name does
not split a sentence but a foreign passage gets its own span.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from gridspan.llm.texts import annotate, slices, utf8

UNDETERMINED = "und"
#: Trigrams are counted in this many hash buckets per language.
BUCKETS = 1 << 16
#: Log-odds that a change of language between two words has to win.
SWITCH_PENALTY = 12.0
#: First and last code point of the letters of common scripts.
SCRIPTS = {
    "latin": ((0x41, 0x24F), (0x1E00, 0x1EFF)),
    "greek": ((0x370, 0x3FF), (0x1F00, 0x1FFF)),
    "cyrillic": ((0x400, 0x52F),),
    "hebrew": ((0x590, 0x5FF),),
    "arabic": ((0x600, 0x6FF), (0x750, 0x77F)),
    "devanagari": ((0x900, 0x97F),),
    "thai": ((0xE00, 0xE7F),),
    "kana": ((0x3040, 0x30FF),),
    "hangul": ((0xAC00, 0xD7AF),),
    "han": ((0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x3FFFF)),
}
LETTERS = re.compile(r"[^\W\d_]+")


def script_of(word: str) -> str:
    """The script of a word's first letter, ``other`` outside the listed ranges."""
    code = ord(word[0])
    for name, ranges in SCRIPTS.items():
        if any(low <= code <= high for low, high in ranges):
            return name
    return "other"


@lru_cache(maxsize=1)
def letter_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each code point up to 65,535: whether it is a letter, its lower case, and its script's number."""
    letters = [chr(c) for c in range(1 << 16)]
    names = [*SCRIPTS, "other"]
    lower = [ord(c.lower()) if len(c.lower()) == 1 else ord(c) for c in letters]
    scripts = np.full(1 << 16, len(SCRIPTS), dtype=np.uint8)
    for name, ranges in SCRIPTS.items():
        for low, high in ranges:
            scripts[low : high + 1] = names.index(name)
    return np.array([c.isalpha() for c in letters]), np.array(lower, dtype=np.uint32), scripts


@dataclass(frozen=True)
class Words:
    """Words of a text: where each starts and ends, its script, and the trigrams around all letters."""

    starts: np.ndarray
    ends: np.ndarray
    scripts: np.ndarray
    buckets: np.ndarray  # one per letter
    first_bucket: np.ndarray  # of each word


def words_of(text: bytes) -> Words:
    """Runs of letters; a trigram is a letter with its neighbours, a word's border counting as a space."""
    is_letter, lower, scripts = letter_tables()
    whole = np.frombuffer(text.decode("utf-8", "replace").encode("utf-32-le"), dtype=np.uint32)
    codes = np.minimum(whole, (1 << 16) - 1)
    mask = np.concatenate([[False], is_letter[codes], [False]])
    # Letters beyond the tables are rare, so each distinct one is looked up.
    beyond = np.flatnonzero(whole >= 1 << 16)
    distinct, which = np.unique(whole[beyond], return_inverse=True)
    rare = [chr(c) for c in distinct]
    mask[beyond + 1] = np.array([c.isalpha() for c in rare], dtype=bool)[which]
    starts, ends = (np.flatnonzero(e) for e in (mask[1:] & ~mask[:-1], mask[:-1] & ~mask[1:]))
    marked = np.full(len(mask), 32, dtype=np.uint64)
    marked[1:-1][mask[1:-1]] = lower[codes[mask[1:-1]]]
    if rare:
        small = np.array([ord(c.lower()) for c in rare], dtype=np.uint64)[which]
        marked[beyond + 1] = np.where(mask[beyond + 1], small, 32)
    at = np.flatnonzero(mask)
    mixed = (marked[at - 1] * np.uint64(0x9E3779B1) + marked[at]) * np.uint64(0x85EBCA77) + marked[at + 1]
    buckets = (mixed * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(48)).astype(np.int64) % BUCKETS
    lengths = ends - starts
    found = scripts[codes[starts]]
    found[whole[starts] >= 0x20000] = list(SCRIPTS).index("han")
    return Words(starts, ends, found, buckets, np.cumsum(lengths) - lengths)


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of trigram buckets per language, and the scripts each is written in."""

    languages: tuple[str, ...]
    scores: np.ndarray  # bucket x language
    scripts: np.ndarray  # script x language: whether the language is written in it

    def word_scores(self, words: Words) -> np.ndarray:
        """Score of each word under each language, 0 for the best; languages of other scripts are ruled out."""
        total = np.add.reduceat(self.scores[words.buckets], words.first_bucket, axis=0)
        allowed = self.scripts[words.scripts]
        ruled_out = ~allowed & allowed.any(axis=1)[:, None]
        total = np.where(ruled_out, total.min(axis=1)[:, None] - 2 * SWITCH_PENALTY, total)
        return total - total.max(axis=1)[:, None]


def train(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn trigram frequencies and scripts from every labelled text.

    Rows with a null text or language are left out.  Tasks count words per
    language first, and Spark adds up the bucket counts; the model holds one
    number per bucket and language, whatever the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(BUCKETS, dtype=np.int64))
        scripts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(SCRIPTS) + 1, dtype=np.int64))
        for batch in batches:
            for part in slices(batch):
                found = defaultdict(list)
                for value, name in zip(utf8(part.column(text)), part.column(lang).to_pylist(), strict=True):
                    found[name].append(words_of(value))
                for name, texts in found.items():
                    sums[name] += np.bincount(np.concatenate([w.buckets for w in texts]), minlength=BUCKETS)
                    seen = np.concatenate([w.scripts for w in texts])
                    scripts[name] += np.bincount(seen, minlength=len(SCRIPTS) + 1)
        rows = [(name, int(b), int(v[b])) for name, v in sums.items() for b in np.flatnonzero(v)]
        rows += [(name, -1 - int(s), int(v[s])) for name, v in scripts.items() for s in np.flatnonzero(v)]
        if rows:
            arrays = [pa.array(c) for c in zip(*rows, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, names=["lang", "bucket", "n"])

    usable = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    sums = (
        usable.select(text, lang).mapInArrow(count, "lang string, bucket long, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = tuple(sorted(set(sums["lang"])))
    column = {name: i for i, name in enumerate(languages)}
    counts = np.full((BUCKETS, len(languages)), 0.5)
    grams = sums[sums["bucket"] >= 0]
    counts[grams["bucket"], grams["lang"].map(column).astype(int)] += grams["n"]
    words = np.zeros((len(SCRIPTS) + 1, len(languages)))
    seen = sums[sums["bucket"] < 0]
    words[-1 - seen["bucket"], seen["lang"].map(column).astype(int)] = seen["n"]
    # A few foreign words don't add a script to a language.
    scripts = words >= np.maximum(0.01 * words.sum(axis=0), 1)
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32), scripts)


def best_path(scores: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """Language of each word: the highest sum of word scores less ``penalty`` per switch.

    Keeping one language throughout is best if no stretch of words gains more
    elsewhere than the switches into and out of it cost; this settles most texts
    without going word by word.
    """
    main = int(scores.sum(axis=0).argmax())
    others = np.delete(scores, main, axis=1).max(axis=1, initial=-np.inf)
    gain = np.concatenate([[0.0], np.cumsum(others - scores[:, main])])
    rise = (gain - np.minimum.accumulate(gain)).max()
    if scores.shape[1] == 1 or rise <= penalty:
        return np.full(len(scores), main)
    back = np.empty(scores.shape, dtype=np.int64)
    own, value = np.arange(scores.shape[1]), np.zeros(scores.shape[1])
    for i, row in enumerate(scores):
        best = value.argmax()
        stay = value >= value[best] - penalty
        back[i] = np.where(stay, own, best)
        value = np.where(stay, value, value[best] - penalty) + row
    path = np.empty(len(scores), dtype=np.int64)
    at = int(value.argmax())
    for i in range(len(scores) - 1, -1, -1):
        path[i] = at
        at = back[i, at]
    return path


def identify(
    docs: DataFrame, model: LanguageModel, text: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Add lang_pred, score and spans (lang, start, end) to each whole text.

    ``spans`` cover runs of words of one language, in code points, end
    exclusive.  ``lang_pred`` is the language with most letters and ``score`` its
    share of all letters.  A text that is null or has no letter is ``und`` with
    score 0 and no span; so is every text if nothing was learned.
    """
    span = StructType(
        [StructField("lang", StringType()), StructField("start", LongType()), StructField("end", LongType())]
    )
    fields = [
        StructField("lang_pred", StringType()),
        StructField("score", DoubleType()),
        StructField("spans", ArrayType(span)),
    ]

    def start():
        width = len(model.languages)

        def label(text: bytes | None):
            words = words_of(text) if text and width else None
            if words is None or not len(words.starts):
                return UNDETERMINED, 0.0, []
            path = best_path(model.word_scores(words))
            letters = np.bincount(path, weights=words.ends - words.starts, minlength=width)
            edges = [0, *(np.flatnonzero(np.diff(path)) + 1), len(path)]
            spans = [
                (model.languages[path[a]], int(words.starts[a]), int(words.ends[b - 1]))
                for a, b in zip(edges, edges[1:], strict=False)
            ]
            best = int(letters.argmax())
            return model.languages[best], float(letters[best] / letters.sum()), spans

        def compute(texts):
            return list(zip(*map(label, texts), strict=True))

        return compute

    return annotate(docs, start, fields, text=text, keep=keep)


def in_holdout(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept apart for testing: a fixed quarter by checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled ones outside the held-out quarter."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = train(docs.where(~in_holdout()))
    named = identify(docs.drop("lang"), model, keep=["doc_id"])
    return named.select("doc_id", in_holdout().alias("held_out"), "lang_pred", "score", "spans")

"""Quality rules from how a public tokenizer copes with a text.

A tokenizer made on ordinary writing cuts it into few, varied pieces.  Text that
needs many pieces per character, falls back to single bytes or repeats the same
pieces is unlike that writing.  What is ordinary differs between languages, so
each language, or script where no language is given, gets its own bands from the
middle half of its distinct texts.  Junk widens that middle half once it is a
quarter of a group, so every band also has a fixed greatest width.
"""

from __future__ import annotations

from functools import lru_cache, reduce

import numpy as np
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField

from gridspan.llm.language_id import LETTERS, script_of
from gridspan.llm.measures import base_measures
from gridspan.llm.texts import WordCache, annotate
from gridspan.llm.vocabulary import tokenizer_path
from gridspan.session import cut_lineage

VOCABULARY = "piece_bpe_32k.model"
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
#: Measure -> how far a text may stray to its bad side (-1 low, 1 high) from the group's median:
#: in widths of the middle half, at least, and at most.
BANDS = {
    "chars_per_piece": (-1, 4.0, 0.25, 1 / 3),
    "byte_share": (1, 5.0, 0.05, 0.15),
    "mark_share": (1, 4.0, 0.05, 0.15),
    "entropy_gap": (1, 2.5, 0.5, 2.0),
}
#: Measures that depend on how well the tokenizer knows a language, so other languages tell nothing about them.
OF_LANGUAGE = ("chars_per_piece", "byte_share")
#: A group with fewer distinct texts is judged by the next larger one.
LEAST_TEXTS = 30
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@lru_cache(maxsize=1)
def word_pieces(path: str) -> tuple[WordCache, np.ndarray, np.ndarray]:
    """Piece ids of words, and which ids stand for single bytes and for marks alone."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    single = np.array([model.is_byte(i) for i in range(model.vocab_size())])
    texts = (model.id_to_piece(i).strip("\u2581") for i in range(model.vocab_size()))
    marks = np.array([bool(t) and not any(map(str.isalnum, t)) for t in texts])

    def pieces(word: bytes) -> bytes:
        return np.array(model.encode(word.decode("utf-8", "replace")), dtype=np.uint32).tobytes()

    return WordCache(pieces, limit=500_000), single, marks


def measure(
    docs: DataFrame, tokenizer: str | None = None, text: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Add counts and tokenizer measures of each whole text.

    Counts: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words.
    Measures: chars_per_piece, byte_share (pieces that are single bytes),
    mark_share (pieces without letter or digit), entropy_gap (bits by which the
    entropy of the pieces falls short of that of as many different pieces) and
    the script of the first letter.  A null or empty text has
    counts of 0 and null measures.  ``text_hash`` is the same for equal texts.
    """
    path = tokenizer or tokenizer_path(VOCABULARY)

    def start():
        pieces, single, marks = word_pieces(path)

        def one(text: bytes | None):
            words = text.split() if text else []
            if not words:
                return *[0] * len(COUNTS), *[None] * len(BANDS), None
            counts = base_measures(text, words)
            ids = np.frombuffer(pieces.join(words), dtype=np.uint32)
            used = np.bincount(ids)
            used = used[used > 0]
            gap = float((used * np.log2(used)).sum() / len(ids))
            letter = LETTERS.search(text.decode("utf-8", "replace"))
            script = script_of(letter[0]) if letter else "none"
            shares = float(single[ids].mean()), float(marks[ids].mean())
            return len(words), *counts, counts[0] / len(ids), *shares, gap, script

        def compute(texts):
            return list(zip(*map(one, texts), strict=True))

        return compute

    fields = [StructField(c, LongType()) for c in COUNTS]
    fields += [StructField(c, DoubleType()) for c in BANDS]
    fields.append(StructField("script", StringType()))
    kept = [c for c in (docs.columns if keep is None else keep) if c != "text_hash"]
    hashed = docs.withColumn("text_hash", F.xxhash64(text))
    return annotate(hashed, start, fields, text=text, keep=[*kept, "text_hash"])


def base_failed() -> Column:
    """Too few words, or too many of them in repeated passages."""
    return (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    )


def _middles(ordinary: DataFrame, level: str, *by: str) -> DataFrame:
    """Number of texts, median length and quartiles of all measures per group, in one column named ``level``."""
    quartiles = (F.percentile_approx(c, [0.25, 0.5, 0.75], 1000).alias(c) for c in BANDS)
    found = ordinary.groupBy(*by).agg(
        F.count("*").alias("texts"), F.percentile_approx("_length", 0.5).alias("length"), *quartiles
    )
    return F.broadcast(found.select(*by, F.struct("texts", "length", *BANDS).alias(level)))


def _inside(measure: str) -> Column:
    """Whether a measure lies within the band of the smallest group that has enough texts."""
    side, widths, least, most = BANDS[measure]
    enough = F.lit(True) if measure in OF_LANGUAGE else F.col("_in_language.texts") >= LEAST_TEXTS
    group = F.when(F.col("_alike.texts") >= LEAST_TEXTS, F.col("_alike")).otherwise(
        F.when(enough, F.col("_in_language")).otherwise(F.col("_in_script"))
    )
    low, middle, high = (group[measure][i] for i in range(3))
    away = side * (F.col(measure) - middle)
    if measure == "entropy_gap":
        # Twice the length adds one bit at most.
        away -= F.greatest(F.col("_length") - group["length"], F.lit(0))
    limit = most * middle if measure == "chars_per_piece" else F.lit(most)
    return away <= F.least(F.greatest(widths * (high - low), F.lit(least)), limit)


def judge(measured: DataFrame, lang: str = "lang") -> DataFrame:
    """Add base_failed and kept to measured documents.

    A document is kept unless the base rules fail or a measure lies outside its
    group's band.  Groups are languages; documents without one are grouped by
    script.  The entropy gap grows with the length of a text, so texts are
    compared among those of like length, or with their whole language if these
    are few.  Marks and entropy of a rare language are compared with its script.

    A band reaches as far from the median as ``BANDS`` says, at most 0.15 for
    shares, 2 bits for the entropy gap and a third of the median for characters
    per piece, which differ most between languages and scripts.  Copies of a text
    count once.
    """
    length = F.floor(F.log2(F.greatest(F.col("n_words"), F.lit(1)))).cast("int")
    script = F.coalesce(F.col("script"), F.lit("none"))
    group = F.coalesce(F.col(lang), F.concat(F.lit("script "), script))
    grouped = measured.withColumns(
        {"base_failed": base_failed(), "_script": script, "_group": group, "_length": length}
    )
    levels = {"_alike": ("_group", "_length"), "_in_language": ("_group",), "_in_script": ("_script",)}
    ordinary = (
        grouped.where(~F.col("base_failed")).select("_script", "_group", "_length", "text_hash", *BANDS).distinct()
    )
    for level, by in levels.items():
        grouped = grouped.join(_middles(ordinary, level, *by), list(by), "left")
    inside = reduce(Column.__and__, map(_inside, BANDS))
    return grouped.withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(True))).select(
        *measured.columns, "base_failed", "kept"
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word counts, tokenizer measures and verdict of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang", "text")
    judged = judge(cut_lineage(measure(docs, keep=["doc_id", "lang"])))
    return judged.select("doc_id", *COUNTS, "base_failed", "kept", *BANDS)

"""Line up two tokenizers' tokens of the same texts and count which ids end together.

A byte-level vocabulary (A) and a piece vocabulary (B) cut the same bytes in
different places.  Where a token of each ends on the same byte, the two are
linked, and the text up to there since the last such place is a group.

Two tokens can only end together if one's bytes end with the other's, so the
vocabularies bound the pairs there can be, whatever the size of the corpus.  A
minimal perfect hash numbers these pairs.  A first pass over the texts counts
links in one dense vector per task, which are summed as a tree; a second pass
lines the texts up again and looks the counts of their links up.  Words repeat,
so each pass lines most of them up once per task.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField

from gridspan.llm.byte_ids import ByteIds
from gridspan.llm.perfect_hash import PerfectHash
from gridspan.llm.texts import WordCache, annotate, slices, utf8
from gridspan.llm.trees import merge_tree
from gridspan.llm.vocabulary import byte_tokens, tokenizer_path

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
#: A space on its own between two words; no token of either kind goes on across one, it only starts there.
SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
#: Words that are encoded as one text.
WORDS_AT_ONCE = 512
#: Stand for the links and the measures of a word whose bytes a tokenizer changes.
CHANGED = np.array([-1], dtype=np.int32).tobytes()
UNUSABLE = np.array([0, 0, 0, 0, 0, 1]).tobytes()


def pair_keys(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a.astype(np.uint64) << np.uint64(32) | b.astype(np.uint64)


def piece_bytes(pieces: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """What each piece stands for in a text; control pieces stand for nothing."""

    def one(i: int) -> bytes:
        if pieces.is_control(i) or pieces.is_unknown(i):
            return b""
        name = pieces.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode()

    return [one(i) for i in range(pieces.get_piece_size())]


def possible_pairs(tokens: dict[bytes, int], pieces: list[bytes]) -> np.ndarray:
    """Keys of all pairs of ids whose bytes can end together: one ends with the other."""
    ids: dict[bytes, list[int]] = {}
    for i, piece in enumerate(pieces):
        if piece:
            ids.setdefault(piece, []).append(i)
    a, b = [], []
    for token, i in tokens.items():
        for start in range(len(token)):
            for j in ids.get(token[start:], ()):
                a.append(i)
                b.append(j)
    for piece, found in ids.items():
        for start in range(1, len(piece)):
            if (i := tokens.get(piece[start:])) is not None:
                a += [i] * len(found)
                b += found
    return pair_keys(np.array(a), np.array(b))


@dataclass
class Lined:
    """Tokens of some words in a row, each behind a space, and where two end together."""

    words: list[str]
    a: np.ndarray
    b: np.ndarray
    #: Places in ``a`` and ``b`` of the linked tokens, which are the last ones of each group.
    a_linked: np.ndarray
    b_linked: np.ndarray
    #: Links up to the end of each word, from 0 on.
    ends: np.ndarray

    def per_word(self, values: np.ndarray) -> np.ndarray:
        """Sums over each word's links."""
        return np.diff(np.concatenate([[0], np.cumsum(values)])[self.ends])


class Aligner:
    """Encodes words in both ways, many at a time, and finds where tokens end together."""

    def __init__(self, byte_path: str, piece_path: str):
        self.byte_ids = ByteIds(byte_path, plain=True)
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        tokens = byte_tokens(byte_path)
        self.a_sizes = np.zeros(max(tokens.values()) + 1, dtype=np.int64)
        self.a_sizes[list(tokens.values())] = list(map(len, tokens))
        self.b_bytes = piece_bytes(self.pieces)
        self.b_sizes = np.array(list(map(len, self.b_bytes)))
        # Written forms of each id, inside and at the end of its part of a group.
        self.written = [b"%d%c" % (i, end) for i in range(len(self.a_sizes)) for end in b",|"]
        self.written += [b"%d%c" % (i, end) for i in range(len(self.b_bytes)) for end in b",;"]

    def line_up(self, words: list[str]) -> Iterator[Lined | str]:
        """All ``words`` lined up; a word whose bytes a tokenizer changes comes back as it is."""
        # White space at the end of a word would run together with the next space.
        whole = [w for w in words if not w[-1].isspace()]
        rows = [whole[i : i + WORDS_AT_ONCE] for i in range(0, len(whole), WORDS_AT_ONCE)]
        rows += [[w] for w in words if w[-1].isspace()]
        while rows:
            again = []
            texts = [" ".join(row) for row in rows]
            for row, text, b in zip(rows, texts, self.pieces.encode(texts, num_threads=1), strict=True):
                lined = self._line_up_row(row, text, np.array(b, dtype=np.int64))
                if lined is not None:
                    yield lined
                elif len(row) == 1:
                    yield row[0]
                else:
                    again += [[w] for w in row]
            rows = again

    def _line_up_row(self, words: list[str], text: str, b: np.ndarray) -> Lined | None:
        a = self.byte_ids.ids(" " + text).astype(np.int64)
        whole = b" " + text.encode()
        # A byte-level vocabulary changes no bytes; the other one may.
        if b"".join(map(self.b_bytes.__getitem__, b.tolist())) != whole:
            return None
        a_stops, b_stops = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        a_linked = np.flatnonzero(_among(a_stops, b_stops))
        word_stops = np.cumsum([0, *(len(w.encode()) + 1 for w in words)])
        ends = np.searchsorted(a_stops[a_linked], word_stops, side="right")
        return Lined(words, a, b, a_linked, np.flatnonzero(_among(b_stops, a_stops)), ends)

    def write_groups(self, lined: Lined) -> list[bytes]:
        """Groups of each word: A ids, a bar, B ids and a semicolon, with commas between ids."""
        a_last, b_last = (np.zeros(len(ids), dtype=np.int64) for ids in (lined.a, lined.b))
        a_last[lined.a_linked] = b_last[lined.b_linked] = 1
        # A group's B tokens follow its A tokens, so each token moves by the other kind's tokens before it.
        a_before, b_before = (np.concatenate([[0], linked + 1]) for linked in (lined.a_linked, lined.b_linked))
        order = np.empty(len(lined.a) + len(lined.b), dtype=np.int64)
        order[np.arange(len(lined.a)) + b_before[np.cumsum(a_last) - a_last]] = 2 * lined.a + a_last
        order[np.arange(len(lined.b)) + a_before[np.cumsum(b_last) - b_last + 1]] = (
            2 * (len(self.a_sizes) + lined.b) + b_last
        )
        written = list(map(self.written.__getitem__, order.tolist()))
        return [b"".join(written[s:e]) for s, e in pairwise((a_before + b_before)[lined.ends].tolist())]


def _among(values: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Whether each value is one of the ``others``; both rise and end with the same value."""
    return others[np.searchsorted(others, values)] == values


@lru_cache(maxsize=1)
def aligner(byte_path: str, piece_path: str) -> Aligner:
    """One aligner per worker process."""
    return Aligner(byte_path, piece_path)


def link_places(pairs: PerfectHash, lined: Lined) -> np.ndarray:
    """Place of each link's pair of ids."""
    places = pairs.places(pair_keys(lined.a[lined.a_linked], lined.b[lined.b_linked]))
    if (places < 0).any():
        raise ValueError("two tokens end together although neither ends with the other")
    return places


class WordTable(dict):
    """What is known of words, worked out for many new ones at a time.

    ``describe`` turns a list of words into pairs of a word and its value.  Very long
    words are forgotten after use, and all words once there are ``limit``.
    """

    def __init__(self, describe: Callable[[list[str]], Iterator[tuple[str, object]]], limit: int = 600_000):
        super().__init__()
        self.describe = describe
        self.limit = limit
        self.long: list[str] = []

    def cut(self, texts: list[bytes | None]) -> list[list[str]]:
        """Words of each text, all of which are then in the table."""
        for word in self.long:
            self.pop(word, None)
        if len(self) > self.limit:
            self.clear()
        found = [SINGLE_SPACE.split(t.decode("utf-8", "replace")) if t else [] for t in texts]
        new = list(set().union(*found).difference(self))
        self.long = [w for w in new if len(w) > WordCache.LONGEST]
        self.update(self.describe(new))
        return found


def add_counts(parts: pd.DataFrame) -> dict:
    """Sum of the count vectors of some tasks."""
    return {"counts": np.sum([np.frombuffer(c, dtype=np.int64) for c in parts["counts"]], axis=0).tobytes()}


def count_links(docs: DataFrame, pairs: PerfectHash, byte_path: str, piece_path: str, text: str = "text") -> np.ndarray:
    """How often each of the ``pairs`` is linked in all texts."""
    shared = docs.sparkSession.sparkContext.broadcast(pairs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines, known = aligner(byte_path, piece_path), shared.value

        def describe(words: list[str]) -> Iterator[tuple[str, bytes]]:
            for lined in lines.line_up(words):
                if isinstance(lined, str):
                    yield lined, CHANGED
                    continue
                places = link_places(known, lined).astype(np.int32).tobytes()
                yield from zip(lined.words, (places[4 * s : 4 * e] for s, e in pairwise(lined.ends.tolist())), strict=True)

        table = WordTable(describe)
        counts = np.zeros(len(known), dtype=np.int64)
        for batch in batches:
            for rows in slices(batch):
                found = (b"".join(map(table.__getitem__, words)) for words in table.cut(utf8(rows.column(0))))
                linked = [x for x in (np.frombuffer(f, dtype=np.int32) for f in found) if len(x) and x.min() >= 0]
                if linked:
                    counts += np.bincount(np.concatenate(linked), minlength=len(counts))
        yield pa.RecordBatch.from_arrays(
            [pa.array([TaskContext.get().partitionId()], pa.int64()), pa.array([counts.tobytes()], pa.binary())],
            names=["part", "counts"],
        )

    total = merge_tree(docs.select(text).mapInArrow(run, "part long, counts binary"), add_counts)
    return np.zeros(len(pairs), dtype=np.int64) if total is None else np.frombuffer(total["counts"], dtype=np.int64)


def align_tokens(
    docs: DataFrame,
    byte_vocabulary: str | None = None,
    piece_vocabulary: str | None = None,
    text: str = "text",
    keep: list[str] | None = None,
) -> DataFrame:
    """Add how two tokenizers' tokens of each whole text line up.

    Both encode a space and the text; strings of special tokens are ordinary
    text.  New columns: ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``,
    ``n_best`` (links whose pair is the most frequent of its B id in all texts,
    ties included), ``count_sum`` (how often the pairs of its links are linked in
    all texts) and ``groups``, written as ``a1,a2|b1;a3|b2,b3``.

    A null or empty text, and one whose bytes a tokenizer changes, has no tokens:
    zeros and an empty string.  Repeated rows count each time.
    """
    byte_path = byte_vocabulary or tokenizer_path(BYTE_VOCABULARY)
    piece_path = piece_vocabulary or tokenizer_path(PIECE_VOCABULARY)
    pieces = piece_bytes(sentencepiece.SentencePieceProcessor(model_file=piece_path))
    pairs = PerfectHash(possible_pairs(byte_tokens(byte_path), pieces))
    counts = count_links(docs, pairs, byte_path, piece_path, text)

    b_ids = (pairs.keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
    highest = np.zeros(len(pieces), dtype=np.int64)
    np.maximum.at(highest, b_ids, counts)
    shared = docs.sparkSession.sparkContext.broadcast((pairs, counts, counts == highest[b_ids]))

    def start() -> Callable[[list[bytes | None]], list[list]]:
        lines, (known, total, best) = aligner(byte_path, piece_path), shared.value

        def describe(words: list[str]) -> Iterator[tuple[str, tuple[bytes, bytes]]]:
            for lined in lines.line_up(words):
                if isinstance(lined, str):
                    yield lined, (UNUSABLE, b"")
                    continue
                places = link_places(known, lined)
                tokens = (np.diff(linked, prepend=-1) for linked in (lined.a_linked, lined.b_linked))
                sums = [*tokens, np.ones_like(places), best[places].astype(np.int64), total[places], np.zeros_like(places)]
                measures = np.column_stack([lined.per_word(v) for v in sums]).tobytes()
                width = 8 * len(sums)
                each = (measures[i : i + width] for i in range(0, len(measures), width))
                yield from zip(lined.words, zip(each, lines.write_groups(lined), strict=True), strict=True)

        table = WordTable(describe)

        def compute(texts: list[bytes | None]) -> list[list]:
            rows = []
            for words in table.cut(texts):
                measures, written = zip(*map(table.__getitem__, words), strict=True) if words else ((), ())
                n_a, n_b, n_groups, n_best, count_sum, changed = (
                    np.frombuffer(b"".join(measures), dtype=np.int64).reshape(-1, 6).sum(axis=0).tolist()
                )
                if changed:
                    rows.append((0, 0, 0, 0, 0, 0, b""))
                else:
                    # Every group ends with one link.
                    rows.append((n_a, n_b, n_groups, n_groups, n_best, count_sum, b"".join(written)[:-1]))
            return list(zip(*rows, strict=True))

        return compute

    numbers = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    fields = [*(StructField(n, LongType()) for n in numbers), StructField("groups", StringType())]
    return annotate(docs, start, fields, text=text, keep=keep)


def aligned_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How two public tokenizers line up on every document, with a checksum of the groups."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    checksum = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return align_tokens(docs, keep=["doc_id"]).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", checksum.alias("groups_sha256")
    )

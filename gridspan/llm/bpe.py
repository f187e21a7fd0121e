"""Exact byte-pair encoding by dynamic programming over a word's prefixes.

For every prefix of a word the encoding has one last token.  An automaton over
the vocabulary reports the tokens that end at each position; the one that may
follow the last token of what stands before it is stored, and following these
tokens back from the word's end gives the encoding.  No merge is ever replayed.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache

import ahocorasick
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField
from tokenizers import Tokenizer

from gridspan.llm.texts import WordCache, annotate
from gridspan.llm.vocabulary import added_tokens, byte_letters, tokenizer_json, tokenizer_path

VOCABULARY = "word_bpe_49k.json"
#: Stands for the end of a word in tokens; no vocabulary letter is a control character.
WORD_END = "\0"
NEVER = 1 << 60
#: A word of Latin letters up to U+00FF and the ASCII punctuation behind it.
SIMPLE_WORD = re.compile(rb"((?:[A-Za-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF])*)([!-/:-@\[-`{-~]*)")


class PrefixEncoder:
    """Encodes split and normalised words under a vocabulary with word ends."""

    def __init__(self, path: str):
        model = tokenizer_json(path)["model"]
        suffix = model["end_of_word_suffix"]

        def plain(token: str) -> str:
            return token.removesuffix(suffix) + WORD_END if token.endswith(suffix) else token

        ids = {plain(t): i for t, i in model["vocab"].items() if t not in added_tokens(path)}
        pairs = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        self.merge_time = {(ids[plain(a)], ids[plain(b)]): n for n, (a, b) in enumerate(pairs)}
        self.left_edge = {i: [(i, NEVER)] for i in ids.values()}
        self.right_edge = {i: [(i, NEVER)] for i in ids.values()}
        unmade = set()
        for n, (a, b) in enumerate(pairs):
            left, right, whole = ids[plain(a)], ids[plain(b)], ids[plain(a + b)]
            if {left, right} & unmade or not self.may_follow(left, right, before=n):
                unmade.add(whole)
            # The tokens at either edge of a token while it grows, and when each is merged away.
            self.left_edge[whole] = [*self.left_edge[left][:-1], (left, n), (whole, NEVER)]
            self.right_edge[whole] = [*self.right_edge[right][:-1], (right, n), (whole, NEVER)]
        self.automaton = ahocorasick.Automaton()
        for token, i in ids.items():
            if i not in unmade:
                self.automaton.add_word(token, (len(token), i))
        self.automaton.make_automaton()
        # Few pairs of tokens make up most borders.
        self.fits = lru_cache(maxsize=1 << 17)(self.may_follow)

    def may_follow(self, first: int, second: int, before: int = NEVER) -> bool:
        """Whether no merge earlier than ``before`` crosses the border between two tokens.

        Both tokens grow merge by merge; at each time one token touches the
        border from either side.  Of equal merges the leftmost comes first.
        """
        left, right = self.right_edge[first], self.left_edge[second]
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = left[i], right[j]
            time = self.merge_time.get((a, b), NEVER)
            if time < a_ends and time <= b_ends and time < before:
                return False
            if a_ends == b_ends == NEVER:
                return True
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def encode(self, word: str) -> list[int]:
        """Ids of one word, given in the vocabulary's letters."""
        text = word + WORD_END
        last: list[tuple[int, int] | None] = [None] * (len(text) + 1)
        for end, (length, token) in self.automaton.iter(text):
            start = end + 1 - length
            if last[end + 1] is None and (not start or (last[start] and self.fits(last[start][1], token))):
                last[end + 1] = (start, token)
        ids, at = [], len(text)
        while at:
            at, token = last[at]
            ids.append(token)
        return ids[::-1]


class TextCodec:
    """Encodes and decodes whole texts as the tokenizers library does with the same file."""

    def __init__(self, path: str):
        self.encoder = PrefixEncoder(path)
        library = Tokenizer.from_file(path)
        self.normalize = library.normalizer.normalize_str
        self.split = library.pre_tokenizer.pre_tokenize_str
        self.added = added_tokens(path)
        self.added_pattern = re.compile("(" + "|".join(map(re.escape, self.added)) + ")")
        self.names = {i: t.encode() for t, i in tokenizer_json(path)["model"]["vocab"].items()}
        self.names |= {i: t.encode() for t, i in self.added.items()}
        self.words = WordCache(self._word_ids, limit=200_000)
        self.cells = WordCache(self._cell_ids, limit=300_000)

    def _word_ids(self, word: bytes) -> bytes:
        return array("I", self.encoder.encode(word.decode())).tobytes()

    @staticmethod
    def _lower(word: bytes) -> bytes:
        """A word of Latin letters in lower case and in the vocabulary's letters."""
        if word.isascii():
            return word.lower()
        return word.decode().lower().encode().decode("latin-1").translate(byte_letters()).encode()

    def _cell_ids(self, cell: bytes) -> bytes:
        """Ids of the text between two white spaces."""
        if simple := SIMPLE_WORD.fullmatch(cell):
            letters, marks = simple.groups()
            return (self.words[self._lower(letters)] if letters else b"") + (self.words[marks] if marks else b"")
        out = []
        for part in self.added_pattern.split(cell.decode("utf-8", "replace")):
            if part in self.added:
                out.append(array("I", [self.added[part]]).tobytes())
            else:
                out += (self.words[w.encode()] for w, _ in self.split(self.normalize(part)))
        return b"".join(out)

    def encode(self, text: bytes | None) -> bytes:
        """Ids as little-endian unsigned 32-bit integers; a null text has none."""
        return self.cells.join(text.split()) if text else b""

    def decode(self, ids: bytes) -> bytes:
        """The names of the tokens with spaces between, as a file without a decoder asks for."""
        return b" ".join(map(self.names.__getitem__, memoryview(ids).cast("I")))


@lru_cache(maxsize=1)
def text_codec(path: str) -> TextCodec:
    return TextCodec(path)


def encode_decode(docs: DataFrame, tokenizer: str | None = None, text: str = "text") -> DataFrame:
    """Add ``ids`` (little-endian unsigned 32-bit) and ``decoded`` (UTF-8) of each whole text.

    A null or empty text has no ids and decodes to an empty text.  Repeated rows
    are kept; input columns with these names are replaced.
    """
    path = tokenizer or tokenizer_path(VOCABULARY)

    def start():
        codec = text_codec(path)

        def compute(texts):
            ids = [codec.encode(t) for t in texts]
            return ids, [codec.decode(i) for i in ids]

        return compute

    fields = [StructField("ids", BinaryType()), StructField("decoded", BinaryType())]
    return annotate(docs, start, fields, text=text, keep=[c for c in docs.columns if c != text])


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and digests of the ids of every document, and of its decoded text."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return encode_decode(docs).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

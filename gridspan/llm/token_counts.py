"""Greedy word-piece lengths of texts in one pass over their bytes.

A trie of the vocabulary has a failure link per node and, beside it, how many
finished pieces following that link gives off.  A word's count is the sum of
those numbers; no piece is ever built.
"""

from __future__ import annotations

from array import array
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField

from gridspan.llm.texts import WordCache, annotate
from gridspan.llm.vocabulary import byte_tokens, tokenizer_path

VOCABULARY = "byte_bpe_50k.json"


class LongestMatchCounter:
    """Counts the pieces that repeated longest match cuts a word into.

    ``vocabulary`` must hold every single byte, so that each word can be cut.
    """

    def __init__(self, vocabulary: set[bytes]):
        self.child: dict[int, int] = {}
        parents, letters, whole = [0], [0], [False]
        for token in vocabulary:
            node = 0
            for byte in token:
                key = node << 8 | byte
                if key not in self.child:
                    self.child[key] = len(parents)
                    parents.append(node)
                    letters.append(byte)
                    whole.append(False)
                node = self.child[key]
            whole[node] = True
        self.fail, self.popped = array("I", bytes(4 * len(parents))), array("I", bytes(4 * len(parents)))
        depth = [0] * len(parents)
        for node in range(1, len(parents)):
            depth[node] = depth[parents[node]] + 1
        for node in sorted(range(1, len(parents)), key=depth.__getitem__):
            if whole[node]:
                self.popped[node] = 1
                continue
            at, popped = self.fail[parents[node]], self.popped[parents[node]]
            at, more = self.step(at, letters[node])
            self.fail[node], self.popped[node] = at, popped + more

    def step(self, node: int, byte: int) -> tuple[int, int]:
        """The node after one more byte, and the pieces finished on the way."""
        popped = 0
        while (after := self.child.get(node << 8 | byte)) is None:
            popped += self.popped[node]
            node = self.fail[node]
        return after, popped

    def count(self, word: bytes) -> int:
        node = total = 0
        for byte in word:
            node, popped = self.step(node, byte)
            total += popped
        while node:
            total += self.popped[node]
            node = self.fail[node]
        return total


@lru_cache(maxsize=1)
def word_counts(path: str) -> WordCache:
    counter = LongestMatchCounter(set(byte_tokens(path)))
    return WordCache(lambda word: counter.count(b" " + word).to_bytes(8, "little"), limit=600_000)


def count_tokens(
    docs: DataFrame, tokenizer: str | None = None, text: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Add n_words and n_tokens, the pieces of all words of each whole text.

    Words are what ASCII white space separates; each is cut with a space before
    it, by longest match from the left.  A null or empty text has 0 of both.
    Repeated rows are kept; input columns with these names are replaced.
    """
    path = tokenizer or tokenizer_path(VOCABULARY)

    def start():
        counts = word_counts(path)

        def compute(texts):
            words = [(t or b"").split() for t in texts]
            return [len(w) for w in words], [sum(memoryview(counts.join(w)).cast("q")) for w in words]

        return compute

    fields = [StructField("n_words", LongType()), StructField("n_tokens", LongType())]
    return annotate(docs, start, fields, text=text, keep=keep)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words and greedy word pieces of every document."""
    return count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), keep=["doc_id"])

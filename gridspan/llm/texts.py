"""Shared plumbing of the text operators: Arrow batches in, computed columns out."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

#: Rows turned into Python objects at a time, so a worker's memory does not depend on the batch size.
ROWS_AT_ONCE = 256


class WordCache(dict):
    """Bytes computed from a word (bytes or a string) at its first use.

    Words repeat, so most look-ups cost one dictionary access.  The cache is
    emptied when it holds ``limit`` words and skips very long ones, which
    bounds a worker's memory whatever the vocabulary.
    """

    LONGEST = 64

    def __init__(self, compute: Callable[[bytes | str], bytes], limit: int = 300_000):
        super().__init__()
        self.compute = compute
        self.limit = limit

    def __missing__(self, word: bytes | str) -> bytes:
        value = self.compute(word)
        if len(word) <= self.LONGEST:
            if len(self) >= self.limit:
                self.clear()
            self[word] = value
        return value

    def join(self, words: Sequence[bytes | str]) -> bytes:
        return b"".join(map(self.__getitem__, words))


def slices(batch: pa.RecordBatch, rows: int = ROWS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def utf8(column: pa.Array) -> list[bytes | None]:
    """The texts of a string column as UTF-8 bytes; null stays None."""
    return column.cast(pa.binary()).to_pylist()


def annotate(
    df: DataFrame,
    start: Callable[[], Callable[[list[bytes | None]], Sequence[Sequence]]],
    fields: Sequence[StructField],
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Append columns computed from each whole text, without a shuffle.

    ``start`` runs once per task and returns a function from texts (UTF-8
    bytes or None) to one sequence of values per field.  ``keep`` names the
    input columns to carry along (all by default).  An input column with the
    name of a computed one is replaced by it.
    """
    names = [f.name for f in fields]
    kept = [c for c in (df.columns if keep is None else keep) if c not in names]
    schema = StructType([df.schema[c] for c in kept] + list(fields))
    types = [to_arrow_type(f.dataType) for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for part in slices(batch):
                values = compute(utf8(part.column(text)))
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in kept]
                    + [pa.array(v, type=t) for v, t in zip(values, types, strict=True)],
                    names=kept + names,
                )

    return df.select(*dict.fromkeys([*kept, text])).mapInArrow(run, schema)

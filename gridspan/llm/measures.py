"""Simple measures of a text that quality rules and labellers share."""

from __future__ import annotations

import numpy as np

SYMBOLS = b"#*$%&|<>"
#: Words in the windows that count as repeated passages.
WINDOW = 8
_STEP = 0x9E3779B97F4A7C15


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a run of ``window`` words found at least twice, the first included.

    ``window`` is a power of two: hashes of runs are joined to runs twice as long.
    """
    if len(words) <= window:
        return 0
    runs = np.fromiter(map(hash, words), dtype=np.int64, count=len(words)).view(np.uint64)
    size = 1
    while size < window:
        runs = runs[:-size] * np.uint64(pow(_STEP, size, 1 << 64)) + runs[size:]
        size *= 2
    ordered = np.sort(runs)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    found = np.isin(runs, again)
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    edges[:-window] += found
    edges[window:] -= found
    return int(np.count_nonzero(np.cumsum(edges)))


def base_measures(text: bytes, words: list[bytes]) -> tuple[int, int, int, int]:
    """Code points in words, symbols, repeated lines and repeated words of a text.

    ``words`` are the text's parts between ASCII white space.  A repeated line
    has a word and equals an earlier line.
    """
    joined = b"".join(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(joined.decode("utf-8", "replace")),
        len(joined) - len(joined.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )

"""Token ids of whole texts under a byte-level vocabulary."""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from gridspan.llm.vocabulary import SPLIT_PATTERN, added_tokens, byte_tokens

#: White space in a row from which the fast encoder's pattern search could run out of room (at ten times as much).
LONG_RUN = 100_000
LONG_SPACE = re.compile(rf"\s{{{LONG_RUN}}}")


class ByteIds:
    """Encodes texts as little-endian unsigned 32-bit ids.

    With ``plain`` the strings of added tokens, such as an end mark, are ordinary
    text; otherwise they become those tokens.
    """

    def __init__(self, path: str, plain: bool = False):
        self.path = path
        self.plain = plain
        known = {} if plain else added_tokens(path)
        self.encoding = tiktoken.Encoding(
            "byte_level", pat_str=SPLIT_PATTERN, mergeable_ranks=byte_tokens(path), special_tokens=known
        )
        self.added = [t.encode() for t in known]
        self._thorough: Tokenizer | None = None

    def ids(self, text: str, added: set[str] = frozenset()) -> np.ndarray:
        """Ids of a text in which the ``added`` tokens occur."""
        if len(text) >= LONG_RUN and LONG_SPACE.search(text):
            return np.array(self.thorough().encode(text, add_special_tokens=False).ids, dtype=np.uint32)
        return self.encoding.encode_to_numpy(text, allowed_special=set(added), disallowed_special=())

    def thorough(self) -> Tokenizer:
        """The slower encoder that copes with white space of any length."""
        if self._thorough is None:
            self._thorough = Tokenizer.from_file(self.path)
            self._thorough.no_truncation()
            self._thorough.no_padding()
            self._thorough.encode_special_tokens = self.plain
        return self._thorough

    def encode(self, text: bytes | None) -> bytes:
        """Ids of a text, added tokens in it included; null counts as empty."""
        if not text:
            return b""
        added = {t.decode() for t in self.added if t in text}
        return self.ids(text.decode("utf-8", "replace"), added).tobytes()


@lru_cache(maxsize=1)
def byte_ids(path: str) -> ByteIds:
    """One encoder per worker process."""
    return ByteIds(path)

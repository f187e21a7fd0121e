"""Public tokenizer files, read once per worker process."""

from __future__ import annotations

import json
import os
from functools import lru_cache

#: How byte-level tokenizers split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=1)
def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others take the code
    points from 256 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in plain)
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


@lru_cache(maxsize=4)
def tokenizer_json(path: str) -> dict:
    with open(path, encoding="utf-8") as f:
        return json.load(f)


@lru_cache(maxsize=4)
def byte_tokens(path: str) -> dict[bytes, int]:
    """Token bytes -> id of a byte-level vocabulary without word ends; added tokens are left out."""
    letters = {c: b for b, c in byte_letters().items()}
    spec = tokenizer_json(path)
    added = {t["content"] for t in spec["added_tokens"]}
    return {
        bytes(letters[c] for c in token): i
        for token, i in spec["model"]["vocab"].items()
        if token not in added
    }


@lru_cache(maxsize=4)
def added_tokens(path: str) -> dict[str, int]:
    return {t["content"]: t["id"] for t in tokenizer_json(path)["added_tokens"]}

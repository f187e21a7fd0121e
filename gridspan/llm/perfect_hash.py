"""Minimal perfect hashing: distinct keys numbered from 0 without gaps."""

from __future__ import annotations

import numpy as np

#: Slots of a level per key that is still without a place.
ROOM = 2


def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """Slot of each key in a level; every level mixes the bits in another way."""
    mixed = keys + np.uint64((0x9E3779B97F4A7C15 * (level + 1)) & 0xFFFFFFFFFFFFFFFF)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((mixed ^ (mixed >> np.uint64(31))) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Places of a fixed set of unsigned 64-bit keys.

    A key alone in its slot of a level is placed there; keys that share a slot go
    on to the next level.  ``keys`` holds each key at its place, so a key outside
    the set is recognised.  Repeated keys count once.
    """

    def __init__(self, keys: np.ndarray):
        left = np.unique(np.asarray(keys, dtype=np.uint64))
        self.keys = np.empty_like(left)
        self.levels: list[np.ndarray] = []
        placed = 0
        while len(left):
            size = ROOM * len(left) + 1
            slots = _slots(left, len(self.levels), size)
            alone = np.bincount(slots, minlength=size) == 1
            places = np.full(size, -1, dtype=np.int32)
            places[alone] = np.arange(placed, placed + np.count_nonzero(alone))
            self.levels.append(places)
            settled = alone[slots]
            self.keys[places[slots[settled]]] = left[settled]
            placed += np.count_nonzero(settled)
            left = left[~settled]

    def __len__(self) -> int:
        return len(self.keys)

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Place of each key; -1 for keys that are not in the set."""
        keys = np.asarray(keys, dtype=np.uint64)
        found = np.full(len(keys), -1, dtype=np.int64)
        open_ = np.arange(len(keys))
        for level, places in enumerate(self.levels):
            found[open_] = places[_slots(keys[open_], level, len(places))]
            open_ = open_[found[open_] < 0]
            if not len(open_):
                break
        known = found >= 0
        known[known] = self.keys[found[known]] == keys[known]
        return np.where(known, found, -1)

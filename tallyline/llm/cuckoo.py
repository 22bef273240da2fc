"""A cuckoo filter held in one numpy array: approximate membership with deletion."""

from __future__ import annotations

import numpy as np

SLOTS = 4
MAX_KICKS = 500


class CuckooFilter:
    """Buckets of four 16-bit fingerprints; keys are 64-bit hashes.

    A lookup may claim a key that was never inserted (about 1 in 8,000) but
    never denies one that was. When an insertion finds no free slot the filter
    gives up and claims every key from then on, which stays correct for a
    screen that is followed by an exact lookup.
    """

    def __init__(self, table: np.ndarray) -> None:
        self.table = table

    @classmethod
    def sized_for(cls, keys: int) -> CuckooFilter:
        buckets = 1 << max(2, int(np.ceil(np.log2(max(keys, 1) / (SLOTS * 0.8)))))
        return cls(np.zeros((buckets, SLOTS), np.uint16))

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    @property
    def full(self) -> bool:
        return len(self.table) == 0

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        mask = np.uint64(len(self.table) - 1)
        prints = ((hashes >> np.uint64(48)) | np.uint64(1)).astype(np.uint16)
        first = hashes & mask
        return prints, first.astype(np.int64), (first ^ self._jump(prints)).astype(np.int64)

    def _jump(self, prints: np.ndarray) -> np.ndarray:
        """The distance between a fingerprint's two buckets, the same from either."""
        return (prints.astype(np.uint64) * np.uint64(0x5BD1E995)) & np.uint64(len(self.table) - 1)

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        if self.full:
            return np.ones(len(hashes), bool)
        prints, first, second = self._places(hashes)
        prints = prints[:, None]
        return (self.table[first] == prints).any(axis=1) | (self.table[second] == prints).any(axis=1)

    def insert(self, hashes: np.ndarray) -> None:
        """Add each hash once; insert a key again only after removing it."""
        if self.full:
            return
        for mark, *places in zip(*(x.tolist() for x in self._places(hashes))):
            if not self._settle(mark, places):
                self.table = np.zeros((0, SLOTS), np.uint16)
                return

    def _settle(self, mark: int, places: list[int]) -> bool:
        for kick in range(MAX_KICKS):
            for place in places:
                free = np.flatnonzero(self.table[place] == 0)
                if len(free):
                    self.table[place, free[0]] = mark
                    return True
            slot = kick % SLOTS
            place = places[-1]
            mark, self.table[place, slot] = int(self.table[place, slot]), mark
            places = [place ^ int(self._jump(np.array([mark], np.uint16))[0])]
        return False

    def remove(self, hashes: np.ndarray) -> None:
        """Take out hashes that were inserted."""
        if self.full:
            return
        for mark, *places in zip(*(x.tolist() for x in self._places(hashes))):
            for place in places:
                held = np.flatnonzero(self.table[place] == mark)
                if len(held):
                    self.table[place, held[0]] = 0
                    break

"""A cuckoo filter over 128-bit keys that takes and drops many keys at once.

A key has two buckets and leaves a 16-bit fingerprint in one of them.  Either
bucket follows from the other and the fingerprint, so a stored fingerprint can
be moved aside, and taken out again, without its key.
"""

from __future__ import annotations

import numpy as np

SLOTS = 4            # per bucket, at first
FULL = 0.8           # share of slots that a new filter is sized to fill
STEPS = 100          # moves after which every bucket gets more slots


class CuckooFilter:
    """Counts the copies of each key that were added and not removed.

    The count is never too low.  It is too high for an absent key that shares
    fingerprint and bucket with another, about one in ten thousand.
    """

    def __init__(self, table: np.ndarray):
        self.table = table   # buckets x slots, 0 where free

    @classmethod
    def for_keys(cls, n: int) -> CuckooFilter:
        buckets = 1 << int(np.ceil(np.log2(max(n, SLOTS) / SLOTS / FULL)))
        return cls(np.zeros((buckets, SLOTS), dtype=np.uint16))

    @classmethod
    def from_bytes(cls, data: bytes, slots: int) -> CuckooFilter:
        return cls(np.frombuffer(data, dtype=np.uint16).reshape(-1, slots).copy())

    def _places(self, keys: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Fingerprint and first bucket of each key."""
        halves = np.frombuffer(b"".join(keys), dtype=np.uint64).reshape(-1, 2)
        marks = (halves[:, 0] % np.uint64(65_535) + np.uint64(1)).astype(np.uint16)
        return marks, (halves[:, 1] % np.uint64(len(self.table))).astype(np.int64)

    def _other(self, marks: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        return buckets ^ (marks.astype(np.int64) * 0x5BD1E995 >> 7) % len(self.table)

    def count(self, keys: list[bytes]) -> np.ndarray:
        marks, one = self._places(keys)
        two = self._other(marks, one)
        found = (self.table[one] == marks[:, None]).sum(axis=1)
        return found + np.where(one == two, 0, (self.table[two] == marks[:, None]).sum(axis=1))

    def add(self, keys: list[bytes]) -> None:
        """Add one copy of each listed key."""
        marks, buckets = self._places(keys)
        step = 0
        while len(marks):
            step += 1
            if step % STEPS == 0:
                self.table = np.pad(self.table, ((0, 0), (0, SLOTS)))
            # One fingerprint enters each bucket; the rest try their other one.
            at, first = np.unique(buckets, return_index=True)
            rest = np.ones(len(marks), dtype=bool)
            rest[first] = False
            free = self.table[at] == 0
            slot = np.where(free.any(axis=1), free.argmax(axis=1), (at + step) % self.table.shape[1])
            evicted = self.table[at, slot]
            self.table[at, slot] = marks[first]
            homeless = evicted != 0
            marks, buckets = (np.concatenate([marks[rest], evicted[homeless]]),
                              np.concatenate([buckets[rest], at[homeless]]))
            buckets = self._other(marks, buckets)

    def remove(self, keys: list[bytes]) -> None:
        """Remove one copy of each listed key; absent ones change nothing."""
        marks, one = self._places(keys)
        two = self._other(marks, one)
        while len(marks):
            # Equal fingerprints in the same two buckets go one after the other.
            _, first = np.unique(np.minimum(one, two) << 16 | marks, return_index=True)
            left = first
            for places in (one, two):
                held = self.table[places[left]] == marks[left, None]
                hit = held.any(axis=1)
                self.table[places[left][hit], held.argmax(axis=1)[hit]] = 0
                left = left[~hit]
            rest = np.ones(len(marks), dtype=bool)
            rest[first] = False
            marks, one, two = marks[rest], one[rest], two[rest]

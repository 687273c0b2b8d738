"""A cuckoo filter over 64-bit hashes: set membership in two bytes a key, with
deletion. It may take an absent key for present, never the reverse."""

from __future__ import annotations

import numpy as np

from eventtally.llm.wordscan import mixed

SLOTS = 4
LOAD = 0.85
MAX_ROUNDS = 500


class CuckooFilter:
    """``table`` has SLOTS tags in each bucket; 0 is a free slot. A filter that
    could not place a key is ``full`` and from then on lets every key pass."""

    def __init__(self, capacity: int):
        buckets = 1 << max(4, int(np.ceil(np.log2(max(capacity, 1) / (SLOTS * LOAD)))))
        self.table = np.zeros((buckets, SLOTS), dtype=np.uint16)
        self.full = False

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        h = mixed(hashes)
        tags = np.maximum(h >> np.uint64(48), 1).astype(np.uint16)
        first = (h & np.uint64(len(self.table) - 1)).astype(np.int64)
        return tags, first, self._other(tags, first)

    def _other(self, tags: np.ndarray, bucket: np.ndarray) -> np.ndarray:
        return bucket ^ (mixed(tags.astype(np.uint64)) & np.uint64(len(self.table) - 1)).astype(np.int64)

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        if self.full:
            return np.ones(len(hashes), dtype=bool)
        tags, a, b = self._places(hashes)
        return ((self.table[a] == tags[:, None]) | (self.table[b] == tags[:, None])).any(axis=1)

    def add(self, hashes: np.ndarray) -> None:
        """Place all keys, round by round: one key a bucket takes a free slot,
        or throws out a tag that then looks for room in its other bucket."""
        random = np.random.default_rng(len(hashes))
        tags, bucket, _ = self._places(hashes)
        for turn in range(MAX_ROUNDS):
            if not len(tags):
                return
            _, now = np.unique(bucket, return_index=True)
            rows = self.table[bucket[now]]
            free = (rows == 0).any(axis=1)
            slot = np.where(free, (rows == 0).argmax(axis=1), random.integers(0, SLOTS, len(now)))
            out = self.table[bucket[now], slot]
            self.table[bucket[now], slot] = tags[now]
            wait = np.ones(len(tags), dtype=bool)
            wait[now] = False
            moved = self._other(out[~free], bucket[now][~free])
            tags, bucket = np.r_[tags[wait], out[~free]], np.r_[bucket[wait], moved]
        self.full = bool(len(tags))

    def remove(self, hashes: np.ndarray) -> None:
        """Take out keys that were added before, one copy of each."""
        for tag, a, b in zip(*self._places(hashes)):
            for bucket in (a, b):
                at = np.flatnonzero(self.table[bucket] == tag)
                if len(at):
                    self.table[bucket, at[0]] = 0
                    break

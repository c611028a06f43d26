"""A minimal perfect hash over 64-bit keys: each of n keys gets its own number below n in constant time.

Each level is a bit array of twice the remaining keys. A key whose bit no other
key hits is placed there; the others go on to the next level. A key's number is
the count of set bits before its own. A stored 32-bit fingerprint per number
rejects almost all keys that are not in the set.
"""

from __future__ import annotations

import numpy as np

from farebox.llm.bytetext import mix, odd_numbers

ABSENT = -1


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys + odd_numbers(level + 1, 6)[level]) % np.uint64(size)).astype(np.int64)


def _prints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys ^ np.uint64(0xA5A5A5A5A5A5A5A5)) >> np.uint64(32)).astype(np.uint32)


class PerfectHash:
    def __init__(self, levels: list[int], bits: np.ndarray, prints: np.ndarray):
        self.levels, self.bits, self.prints = levels, bits, prints
        self.before = np.concatenate([[0], np.cumsum(bits)])

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build over distinct keys."""
        rest, levels, bits = keys.astype(np.int64).view(np.uint64), [], []
        while len(rest):
            places = _places(rest, len(levels), 2 * len(rest))
            alone = np.bincount(places, minlength=2 * len(rest)) == 1
            levels.append(len(alone))
            bits.append(alone)
            rest = rest[~alone[places]]
        made = cls(levels, np.concatenate([np.zeros(0, bool), *bits]), np.zeros(0, np.uint32))
        made.prints = np.empty(len(keys), np.uint32)
        made.prints[made._numbers(keys)] = _prints(keys.astype(np.int64).view(np.uint64))
        return made

    def _numbers(self, keys: np.ndarray) -> np.ndarray:
        keys = keys.astype(np.int64).view(np.uint64)
        number, open_, start = np.full(len(keys), ABSENT), np.arange(len(keys)), 0
        for level, size in enumerate(self.levels):
            places = start + _places(keys[open_], level, size)
            found = self.bits[places]
            number[open_[found]] = self.before[places[found]]
            open_, start = open_[~found], start + size
        return number

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, or ABSENT where no fingerprint agrees."""
        number = self._numbers(keys)
        if not len(self.prints):
            return number
        return np.where((number >= 0) & (self.prints[number] == _prints(keys.astype(np.int64).view(np.uint64))), number, ABSENT)

    def to_bytes(self) -> bytes:
        head = np.array([len(self.levels), *self.levels], np.int64).tobytes()
        return head + np.packbits(self.bits).tobytes() + self.prints.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> PerfectHash:
        count = int(np.frombuffer(data, np.int64, 1)[0])
        levels = np.frombuffer(data, np.int64, count, 8).tolist()
        at, size = 8 * (1 + count), sum(levels)
        bits = np.unpackbits(np.frombuffer(data, np.uint8, (size + 7) // 8, at), count=size).astype(bool)
        return cls(levels, bits, np.frombuffer(data, np.uint32, offset=at + (size + 7) // 8))

"""A minimal perfect hash: n known keys to the numbers 0 to n - 1.

Every level is a bitmap of about twice as many bits as it gets keys.  Keys that
hash alone to a bit stay there, the others go on to the next level.  A key's
number is the number of bits set before its own.
"""

from dataclasses import dataclass

import numpy as np

from adrecon.llm.words import mix

_LEVEL_STEP = np.uint64(0x9E3779B97F4A7C15)


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys ^ mix(np.array([level + 1], dtype=np.uint64))) % np.uint64(size)).astype(np.int64)


def fingerprints(keys: np.ndarray) -> np.ndarray:
    """32 bits of each key, to tell absent keys by."""
    return (mix(keys ^ _LEVEL_STEP) >> np.uint64(32)).astype(np.uint32)


@dataclass
class PerfectHash:
    levels: list[np.ndarray]  # the bits of each level

    def __post_init__(self):
        counts = [0] + [int(bits.sum()) for bits in self.levels]
        self._before = np.cumsum(counts)
        self._ranks = [np.cumsum(bits, dtype=np.uint32) for bits in self.levels]

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """For distinct 64-bit ``keys``."""
        levels = []
        while len(keys):
            places = _places(keys, len(levels), 2 * len(keys))
            alone = np.bincount(places, minlength=2 * len(keys))[places] == 1
            bits = np.zeros(2 * len(keys), dtype=bool)
            bits[places[alone]] = True
            levels.append(bits)
            keys = keys[~alone]
        return cls(levels)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; any number, or -1, for an absent one."""
        found = np.full(len(keys), -1, dtype=np.int64)
        left = np.arange(len(keys))
        for level, bits in enumerate(self.levels):
            places = _places(keys[left], level, len(bits))
            here = bits[places]
            found[left[here]] = self._before[level] + self._ranks[level][places[here]] - 1
            left = left[~here]
        return found

    def to_bytes(self) -> bytes:
        sizes = np.array([len(self.levels), *map(len, self.levels)], dtype="<u8")
        return sizes.tobytes() + b"".join(np.packbits(bits).tobytes() for bits in self.levels)

    @classmethod
    def from_bytes(cls, data: bytes) -> "PerfectHash":
        number = int(np.frombuffer(data, "<u8", 1)[0])
        at, levels = 8 * (number + 1), []
        for size in np.frombuffer(data, "<u8", number, 8).tolist():
            length = -(-size // 8)
            levels.append(np.unpackbits(np.frombuffer(data, np.uint8, length, at), count=size).astype(bool))
            at += length
        return cls(levels)

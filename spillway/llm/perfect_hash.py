"""A minimal perfect hash over 128-bit keys (Limasset et al., 2017), using about 3.3 bits per key.

Each level is a bit array. A key that hashes to a slot without a collision sets that bit, and colliding keys move to
the next level. A key's index is the rank of its bit: the number of set bits before it.
"""

from __future__ import annotations

import numpy as np

from spillway.llm.batches import mix64

_SLOTS_PER_KEY = 2
_WORD_BITS = 64


class PerfectHash:
    """Maps `n` distinct keys, given as rows of two unsigned 64-bit integers, to indices from 0 to `n - 1`."""

    def __init__(self, level_sizes: list[int], bits: bytes):
        self.level_sizes = level_sizes
        self.bits = bits
        self._words = np.frombuffer(bits, "<u8")
        popcounts = np.bitwise_count(self._words).astype(np.int64)
        self._set_before = np.cumsum(popcounts) - popcounts

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        level_sizes, bits = [], b""
        while len(keys):
            size = -(-_SLOTS_PER_KEY * len(keys) // _WORD_BITS) * _WORD_BITS
            slots = _hash_to_slots(keys, len(level_sizes), size)
            has_single_key = np.bincount(slots, minlength=size) == 1
            level_sizes.append(size)
            bits += np.packbits(has_single_key, bitorder="little").tobytes()
            keys = keys[~has_single_key[slots]]
        return cls(level_sizes, bits)

    def index_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each key. A key outside the build set maps to -1 or to another key's index."""
        indices = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level_start = 0
        for level, size in enumerate(self.level_sizes):
            word_index, bit_offset = np.divmod(
                level_start + _hash_to_slots(keys[pending], level, size), _WORD_BITS
            )
            prefix_bits = self._words[word_index] << (
                _WORD_BITS - 1 - bit_offset
            ).astype(np.uint64)
            found = prefix_bits >= 1 << (_WORD_BITS - 1)
            indices[pending[found]] = (
                self._set_before[word_index] + np.bitwise_count(prefix_bits) - 1
            )[found]
            pending = pending[~found]
            level_start = level_start + size
        return indices


def _hash_to_slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (
        mix64(keys[:, 0] ^ mix64(keys[:, 1] + np.uint64(level))) % np.uint64(size)
    ).astype(np.int64)

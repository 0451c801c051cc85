"""A log-frequency Bloom filter that stores approximate counts for far more keys than an exact table could hold.

Based on Talbot and Osborne, "Smoothed Bloom Filter Language Models" (2007). A key with count ``c`` is inserted at
levels 1 to ``1 + floor(log2(c))``, and a lookup probes successive levels until the first miss. False positives can
only overestimate a level. All bits of a probe are in the same 64-bit word, so each probe costs one memory access.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from wattloom.llm.arrays import extend_hashes, concat_ranges
from wattloom.llm.exchange import hash_buckets

_BITS_PER_PROBE = 5
_TOP_LEVEL = 62


def _compute_probes(
    keys: np.ndarray, levels: np.ndarray, num_words: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index (below ``num_words``) and bitmask for each key at its level."""
    hashes = extend_hashes(keys.view(np.uint64), levels)
    masks = np.zeros(len(keys), np.uint64)
    for bit in range(_BITS_PER_PROBE):
        masks |= np.uint64(1) << (hashes >> np.uint64(6 * bit) & np.uint64(63))
    return hash_buckets(hashes, num_words), masks


def build_segment(
    keys: np.ndarray, counts: np.ndarray, bits_per_entry: int
) -> np.ndarray:
    """Build a filter segment, as 64-bit words, from distinct ``keys`` and their positive ``counts``."""
    levels = np.frexp(counts)[1]
    words = np.zeros(int(levels.sum()) * bits_per_entry // 64 + 1, np.uint64)
    np.bitwise_or.at(
        words,
        *_compute_probes(np.repeat(keys, levels), concat_ranges(1, levels), len(words))
    )
    return words


def expected_counts(levels: np.ndarray) -> np.ndarray:
    """Return the midpoint of the count range that each level represents."""
    return np.where(levels > 0, 0.75 * np.exp2(levels) - 0.5, 0.0)


@dataclass(frozen=True)
class LogFrequencyFilter:
    """Concatenated filter segments that partition the key space evenly, each sized to fit its entries."""

    words: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(
        cls, segments: Iterable[tuple[int, bytes]], num_segments: int = 1
    ) -> "LogFrequencyFilter":
        """Build a filter incrementally from (index, segment) pairs. Missing segments share a single zero word."""
        buffer = bytearray(8)
        starts = np.zeros(num_segments, np.int64)
        sizes = np.ones(num_segments, np.int64)
        for index, segment in segments:
            starts[index], sizes[index] = len(buffer) // 8, len(segment) // 8
            buffer += segment
        return cls(np.frombuffer(buffer, np.uint64), starts, sizes)

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Return the number of consecutive levels at which each key is found."""
        segment_indices = hash_buckets(keys, len(self.sizes))
        starts = self.starts[segment_indices]
        sizes = self.sizes[segment_indices]
        levels = np.zeros(len(keys), np.int64)
        active = np.arange(len(keys))
        for level in np.arange(1, _TOP_LEVEL + 1):
            word_indices, masks = _compute_probes(keys[active], level, sizes[active])
            active = active[self.words[starts[active] + word_indices] & masks == masks]
            if not len(active):
                break
            levels[active] = level
        return levels

"""A compressed bit-sliced index recording which documents contain each key and how often.

Each key has one bitmap per bit of its occurrence counts: in *bit plane* ``k``, a document's bit is bit ``k`` of the
key's count in that document (O'Neil and Quass, "Improved Query Performance with Variant Indexes", 1997). The OR of
the planes is the key's document bitmap. Only non-zero words are stored, each packed into a 64-bit *cell* that holds,
from high to low bits, the word index, the plane and the 32-bit word.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from wattloom.llm.arrays import segment_ids, run_starts, segment_sums

WORD_BITS = 32
PLANE_BITS = 5
# Bit width of a document index. Keys may use the remaining bits of a positive long.
DOCUMENT_BITS = 16

_WORD_MASK = 2**WORD_BITS - 1


def _bitwise_or_by_run(
    bits: np.ndarray, *group_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and the bitwise OR of ``bits`` for each run of equal ``group_keys``."""
    starts = np.flatnonzero(run_starts(*group_keys))
    return starts, np.bitwise_or.reduceat(bits, starts)


@dataclass(frozen=True)
class Bitmaps:
    """Bit planes for distinct ``keys``. The sorted cells of key ``i`` are ``cells[bounds[i]:bounds[i + 1]]``."""

    keys: np.ndarray
    cells: np.ndarray
    bounds: np.ndarray

    @classmethod
    def _of_cells(cls, keys: np.ndarray, cells: np.ndarray) -> "Bitmaps":
        """Sort cells by (key, word index, plane) and merge those with the same sort key using bitwise OR."""
        sort_keys = keys << DOCUMENT_BITS | cells >> WORD_BITS
        order = np.argsort(sort_keys, kind="stable")
        starts, merged = _bitwise_or_by_run(cells[order], sort_keys[order])
        keys = keys[order[starts]]
        key_starts = np.flatnonzero(run_starts(keys))
        return cls(keys[key_starts], merged, np.append(key_starts, len(merged)))

    @classmethod
    def of(cls, keys: np.ndarray, doc_indices: np.ndarray) -> "Bitmaps":
        """Build bitmaps from parallel arrays with one key and one document index per occurrence."""
        postings, counts = np.unique(
            keys << DOCUMENT_BITS | doc_indices, return_counts=True
        )
        word_keys = postings // WORD_BITS
        bits = 1 << postings % WORD_BITS
        plane_entries = [np.zeros((2, 0), np.int64)]
        for plane in range(int(counts.max(initial=0)).bit_length()):
            starts, merged = _bitwise_or_by_run(bits * (counts & 1), word_keys)
            cell_keys, word_indices = np.divmod(
                word_keys[starts], 2**DOCUMENT_BITS // WORD_BITS
            )
            plane_entries.append(
                np.array(
                    [
                        cell_keys,
                        (word_indices << PLANE_BITS | plane) << WORD_BITS | merged,
                    ]
                )[:, merged > 0]
            )
            has_higher_bits = counts > 1
            word_keys = word_keys[has_higher_bits]
            bits = bits[has_higher_bits]
            counts = counts[has_higher_bits] >> 1
        return cls._of_cells(*np.concatenate(plane_entries, axis=1))

    @classmethod
    def union(cls, parts: Sequence["Bitmaps"]) -> "Bitmaps":
        """Merge sets of bitmaps with bitwise OR. Each part that contains a document must have its complete counts."""
        keys = np.concatenate(
            [np.repeat(part.keys, np.diff(part.bounds)) for part in parts]
        )
        return cls._of_cells(keys, np.concatenate([part.cells for part in parts]))

    @property
    def _digit_values(self) -> np.ndarray:
        return 1 << (self.cells >> WORD_BITS) % 2**PLANE_BITS

    def document_counts(self) -> np.ndarray:
        """Return each key's document frequency, computed as the popcount of the OR of its planes."""
        starts, merged = _bitwise_or_by_run(
            self.cells & _WORD_MASK,
            segment_ids(self.bounds),
            self.cells >> WORD_BITS + PLANE_BITS,
        )
        return segment_sums(
            np.bitwise_count(merged), np.searchsorted(starts, self.bounds)
        )

    def occurrence_counts(self) -> np.ndarray:
        """Return each key's total occurrence count by summing its planes' popcounts, weighted by place value."""
        return segment_sums(
            np.bitwise_count(self.cells & _WORD_MASK) * self._digit_values, self.bounds
        )

    def document_sums(self, weights: np.ndarray, num_docs: int) -> np.ndarray:
        """Return each document's weighted sum of key occurrences for each row of integer per-key ``weights``."""
        cell_weights = (
            np.repeat(weights, np.diff(self.bounds), axis=1) * self._digit_values
        )
        doc_offsets = (self.cells >> WORD_BITS + PLANE_BITS) * WORD_BITS
        totals = np.zeros((len(weights), num_docs), np.int64)
        words = self.cells.astype(np.uint32)
        for bit in range(WORD_BITS):
            cell_indices = np.flatnonzero((words & np.uint32(1 << bit)) > 0)
            doc_indices = doc_offsets[cell_indices] + bit
            for row_totals, row_weights in zip(totals, cell_weights):
                np.add.at(row_totals, doc_indices, row_weights[cell_indices])
        return totals

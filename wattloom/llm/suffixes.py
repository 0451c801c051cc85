"""Word-level suffix arrays for a single batch of texts."""

import numpy as np

from wattloom.llm.arrays import run_starts


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of an integer sequence, in lexicographic order.

    Uses prefix doubling: each round doubles the ranked prefix length and sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    order = np.arange(size)
    rank = np.zeros(size + 1, np.int64)
    tied = np.arange(size)
    keys = symbols
    prefix_length = 1
    while len(tied):
        key_order = np.argsort(keys)
        order[tied] = suffixes = order[tied][key_order]
        is_run_start = run_starts(keys[key_order])
        rank[suffixes] = np.maximum.accumulate(np.where(is_run_start, tied + 1, 0))
        is_unique = is_run_start & np.append(is_run_start[1:], True)
        tied = tied[~is_unique]
        suffixes = suffixes[~is_unique]
        keys = (
            rank[suffixes] * (size + 1)
            + rank[np.minimum(suffixes + prefix_length, size)]
        )
        prefix_length *= 2
    return order


def _match_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the common prefix length of each pair of distinct suffixes, doubling the comparison stride each round."""
    terminated = np.append(symbols, -1)
    lengths, active, stride = np.zeros(len(left), np.int64), np.arange(len(left)), 1
    while len(active):
        offsets = lengths[active, None] + np.arange(stride)
        is_equal = np.equal(
            *(
                terminated.take(starts[active, None] + offsets, mode="clip")
                for starts in (left, right)
            )
        )
        all_equal = is_equal.all(axis=1)
        lengths[active] += np.where(all_equal, stride, is_equal.argmin(axis=1))
        active, stride = active[all_equal], 2 * stride
    return lengths


def build_lcp_array(symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix in ``order`` and its predecessor.

    ``symbols`` must be non-negative. If two adjacent suffixes are preceded by the same symbol, their LCP is one less
    than that of the suffixes starting at that symbol. Only the remaining pairs are compared directly, which takes
    O(n log n) steps however repetitive the sequence is.
    """
    size = len(symbols)
    positions = np.arange(size)
    predecessor = np.full(size, size)
    predecessor[order[1:]] = order[:-1]
    prev_symbols = np.append(-1, symbols)
    irreducible = (prev_symbols[:size] != prev_symbols[predecessor]) | (
        predecessor == size
    )
    match_ends = np.zeros(size, np.int64)
    match_ends[irreducible] = positions[irreducible] + _match_lengths(
        symbols, positions[irreducible], predecessor[irreducible]
    )
    return (np.maximum.accumulate(match_ends) - positions)[order]

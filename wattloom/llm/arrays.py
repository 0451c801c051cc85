"""NumPy utilities for ragged arrays and 64-bit hashes."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_STEP, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to uniformly distributed 64-bit values with the bijective SplitMix64 mixer."""
    mixed = values.astype(np.uint64) + _STEP
    for shift, multiplier in ((30, _FIRST), (27, _SECOND)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    return mixed ^ (mixed >> np.uint64(31))


def extend_hashes(hashes: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Return each sequence's hash after appending the corresponding element of ``following``."""
    return mix64(hashes * _FIRST + following.astype(np.uint64, copy=False))


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    bounds = offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def segment_reduce(
    ufunc: np.ufunc, values: np.ndarray, bounds: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Reduce each segment along the last axis of ``values``. Empty segments yield 0."""
    result = np.zeros((*values.shape[:-1], len(bounds) - 1), dtype)
    is_nonempty = np.diff(bounds) > 0
    result[..., is_nonempty] = ufunc.reduceat(
        values, bounds[:-1][is_nonempty], axis=-1, dtype=dtype
    )
    return result


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment. For a boolean mask, this counts the true values."""
    return segment_reduce(
        np.add, values, bounds, np.float64 if values.dtype.kind == "f" else np.int64
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any column."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct key, in ascending key order, and the inverse indices as in ``np.unique``."""
    index_bits = len(keys).bit_length()
    if (
        keys.dtype == np.int64
        and int(keys.view(np.uint64).max(initial=0)) >> 63 - index_bits == 0
    ):
        # Sorting keys with their index packed into the low bits is several times faster than an argsort.
        packed = np.sort(keys << index_bits | np.arange(len(keys)))
        order = packed & 2**index_bits - 1
        is_first = run_starts(packed >> index_bits)
    else:
        order = np.argsort(keys)
        is_first = run_starts(keys[order])
    inverse = np.empty(len(keys), np.int64)
    inverse[order] = np.cumsum(is_first) - 1
    return order[is_first], inverse


def span_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any of the half-open spans."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def build_struct_lists(
    row_indices: np.ndarray, num_rows: int, **fields: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build a column of ``num_rows`` struct lists. ``row_indices`` gives each struct's row and must be ascending."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        offsets(np.bincount(row_indices, minlength=num_rows)), structs
    )

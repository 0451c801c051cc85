"""Flat byte and token arrays for vectorized processing of a batch of texts, without a per-document loop."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattloom.llm.arrays import offsets, concat_ranges, run_starts, mix64

CHUNK_BYTES = 2**19


def byte_set(chars: str) -> np.ndarray:
    """Return a boolean lookup table, indexed by byte value, that is true for the given ASCII characters."""
    return np.isin(np.arange(256), list(chars.encode("ascii")))


NOT_SPACE = ~byte_set(" \t\n\v\f\r")
# All non-ASCII characters are treated as word characters.
ALPHANUMERIC = byte_set(ascii_letters + digits) | (np.arange(256) >= 0x80)
# UTF-8 continuation bytes have the form 10xxxxxx.
STARTS_CHARACTER = np.arange(256) >> 6 != 0b10


def iter_chunks(
    texts: pa.Array | pa.ChunkedArray, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield row slices of about ``chunk_bytes`` of text each. A text is never split across chunks."""
    starts = offsets(pc.binary_length(texts).fill_null(0).to_numpy() + 1)[:-1]
    chunk_starts = np.flatnonzero(run_starts(starts // chunk_bytes))
    return (slice(*pair) for pair in pairwise([*chunk_starts, len(texts)]))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes starting at each position as a little-endian integer, zero-padding past the end."""
    return np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )


@dataclass(frozen=True)
class Tokens:
    """Tokens stored as non-empty spans of ``data``. Text ``i`` has the tokens at ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.bounds)

    def strings(self) -> pa.Array:
        """Return the tokens as an Arrow binary array."""
        buffers = map(
            pa.py_buffer,
            (
                offsets(self.lengths),
                self.data[concat_ranges(self.starts, self.lengths)],
            ),
        )
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.starts), [None, *buffers]
        )

    def encode(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the tokens, returning the indices and the dictionary of distinct tokens."""
        encoded = self.strings().dictionary_encode()
        return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token that is stable across batches."""
        n_blocks = (self.lengths + 7) // 8
        byte_offsets = 8 * concat_ranges(0, n_blocks)
        remaining_bytes = np.repeat(self.lengths, n_blocks) - byte_offsets
        excess_bits = (8 * np.maximum(8 - remaining_bytes, 0)).astype(np.uint64)
        blocks = (
            sliding_uint64(self.data)[np.repeat(self.starts, n_blocks) + byte_offsets]
            << excess_bits
        )
        return np.add.reduceat(
            mix64(blocks ^ mix64(remaining_bytes)), offsets(n_blocks)[:-1]
        )


@dataclass(frozen=True)
class Texts:
    """Concatenated UTF-8 texts, each terminated by a line feed. Text ``i`` starts at byte offset ``bounds[i]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Flatten a string or binary column, treating nulls as empty."""
        empty, line_feed = pa.array([b"", b"\n"], pa.large_binary())
        terminated = pc.binary_join_element_wise(
            column.cast(pa.large_binary()).fill_null(empty), line_feed, empty
        )
        if isinstance(terminated, pa.ChunkedArray):
            terminated = terminated.combine_chunks()
        bounds = offsets(pc.binary_length(terminated).to_numpy())
        return cls(
            np.frombuffer(terminated.buffers()[2] or b"", np.uint8, bounds[-1]), bounds
        )

    def tokens(self, is_token_byte: np.ndarray = NOT_SPACE) -> Tokens:
        """Tokenize into maximal runs of bytes in the ``is_token_byte`` lookup table, which must exclude line feed."""
        edges = np.flatnonzero(np.diff(is_token_byte.take(self.data), prepend=False))
        starts = edges[::2]
        return Tokens(
            self.data,
            starts,
            edges[1::2] - starts,
            np.searchsorted(starts, self.bounds),
        )

"""Spherical-cap filters from random product codes.

Based on Becker, Ducas, Gama and Laarhoven, "New Directions in Nearest Neighbor Searching with Applications to Lattice
Sieving" (2016). A filter is a direction, and a unit vector passes it if their inner product is at least the cap height.
A code splits the randomly rotated coordinates into blocks, each with a small set of random codewords. Every combination
of one codeword per block defines a direction. This yields billions of filters, yet those that a vector passes can be
enumerated from a few hundred inner products.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

_MAX_CODEWORDS = 256
_MIN_BLOCK_SIZE = 4
_TRIAL_PAIRS = 4096


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row. Dividing by the largest component first avoids overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


@dataclass(frozen=True)
class ProductCodes:
    """A set of independent product codes. One code alone has correlated directions and leaves many vectors uncovered."""

    dimensions: int
    codes: int
    blocks: int
    words: int
    seed: int = 0

    @classmethod
    def sized(
        cls,
        dimensions: int,
        num_directions: float,
        cosine: float,
        num_codes: int,
        seed: int = 0,
    ) -> "ProductCodes":
        """Create codes with about ``num_directions`` each, or fewer if caps would be too small for a pair at ``cosine``."""
        # Such a pair shares about one in three caps whose angular radius has tangent angle * sqrt(dimensions / 2.5).
        max_log_size = (
            (dimensions - 1)
            / 2
            * math.log1p(2.5 / (math.acos(cosine) ** 2 * dimensions))
        )
        log_size = min(math.log(num_directions), max_log_size)
        num_blocks = min(
            max(2, math.ceil(log_size / math.log(_MAX_CODEWORDS))),
            max(1, dimensions // _MIN_BLOCK_SIZE),
        )
        return cls(
            dimensions,
            num_codes,
            num_blocks,
            min(math.ceil(math.exp(log_size / num_blocks)), _MAX_CODEWORDS),
            seed,
        )

    def __reduce__(self) -> tuple:
        return type(self), (
            self.dimensions,
            self.codes,
            self.blocks,
            self.words,
            self.seed,
        )

    def _random(self, stream_id: int) -> np.random.Generator:
        return np.random.default_rng([self.seed, self.dimensions, stream_id])

    @cached_property
    def _subcodes(self) -> list[list[tuple[np.ndarray, np.ndarray]]]:
        """Coordinate indices and codewords (as columns) per code and block, scaled so directions have unit length."""
        rng = self._random(0)

        def sample_codewords(size: int) -> np.ndarray:
            return np.float32(
                normalize_rows(rng.standard_normal((self.words, size))).T
                / math.sqrt(self.blocks)
            )

        splits = (
            np.array_split(rng.permutation(self.dimensions), self.blocks)
            for _ in range(self.codes)
        )
        return [
            [(block, sample_codewords(len(block))) for block in split]
            for split in splits
        ]

    def rotate(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Spread each row's energy across all coordinates using random sign flips and Hartley transforms."""
        for signs in self._random(1).choice([-1, 1], (2, self.dimensions)):
            spectrum = np.fft.fft(unit_vectors * signs, norm="ortho")
            unit_vectors = spectrum.real - spectrum.imag
        return unit_vectors.astype(np.float32)

    def block_scores(self, rotated: np.ndarray, code: int) -> list[np.ndarray]:
        """Return row-codeword inner products per block. Summing one from each block gives a direction's score."""
        return [
            rotated[:, block] @ codewords for block, codewords in self._subcodes[code]
        ]

    def decode(
        self, unit_vectors: np.ndarray, height: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all (row index, direction ID) pairs whose inner product is at least ``height``.

        A partial codeword combination is pruned unless the best codewords of the remaining blocks can complete it.
        Every surviving combination therefore yields a result, and the cost is proportional to the output size.
        """
        rotated, matches = self.rotate(unit_vectors), []
        for code in range(self.codes):
            scores = self.block_scores(rotated, code)
            max_scores = [block.max(axis=1) for block in scores]
            rows = np.flatnonzero(sum(max_scores) >= height)
            slack = sum(max_scores)[rows] - height
            direction_ids = np.full(len(rows), code)
            for block, block_max in zip(scores, max_scores):
                new_slack = slack[:, None] - (block_max[rows, None] - block[rows])
                parent, codeword = np.nonzero(new_slack >= 0)
                rows = rows[parent]
                slack = new_slack[parent, codeword]
                direction_ids = direction_ids[parent] * self.words + codeword
            matches.append([rows, direction_ids])
        return tuple(np.concatenate(matches, axis=1))

    def cap_height(self, cosine: float, miss_rate: float) -> float:
        """Estimate the height at which a pair at ``cosine`` shares no cap with probability at most about ``miss_rate``.

        The codes are random, so random pairs are representative of any pair. Each is tested only against the directions
        nearest to its midpoint, which makes the estimate conservative.
        """
        first, orthogonal = map(
            normalize_rows,
            self._random(2).standard_normal((2, _TRIAL_PAIRS, self.dimensions)),
        )
        second = cosine * first
        if self.dimensions > 1:
            orthogonal = normalize_rows(
                orthogonal - (orthogonal * first).sum(axis=1, keepdims=True) * first
            )
            second += math.sqrt(1 - cosine**2) * orthogonal
        pairs = np.float32([first, second])
        shared_heights = np.full(_TRIAL_PAIRS, -1.0)
        for code in range(self.codes):
            scores = np.array([self.block_scores(side, code) for side in pairs])
            nearest = scores.sum(axis=0, keepdims=True).argmax(axis=3, keepdims=True)
            shared_heights = np.maximum(
                shared_heights,
                np.take_along_axis(scores, nearest, axis=3)
                .sum(axis=(1, 3))
                .min(axis=0),
            )
        return float(np.quantile(shared_heights, miss_rate))

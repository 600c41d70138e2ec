"""Shingling, b-bit MinHash signatures and Jaccard similarity estimation.

See Li and König, "b-Bit Minwise Hashing" (2010).
"""

from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from spokehouse.llm.arrays import (
    binary_column,
    differs_from_previous,
    flat_bytes,
    list_column,
    sizes_to_offsets,
    concat_ranges,
)
from spokehouse.llm.hashing import Words, combine, mix, window_hashes
from spokehouse.llm.tasks import Columns

SIGNATURE_SCHEMA = "n_shingles bigint, digest binary, bands array<bigint>, bits binary"


@dataclass(frozen=True)
class MinHash:
    """MinHash signature parameters and the similarity threshold for near-duplicates.

    With the defaults, a pair at the threshold shares no LSH band with a probability of 5e-8, and `miss_rate` bounds
    the probability that its estimated similarity is too low to reach exact verification.
    """

    min_percent: int = 80
    shingle_words: int = 5
    n_bands: int = 32
    rows_per_band: int = 4
    n_bits: int = 2
    miss_rate: float = 1e-8

    def __post_init__(self) -> None:
        if self.n_hashes % 64 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "the number of hashes must be a multiple of 64, and min_percent from 1 to 100"
            )

    @property
    def n_hashes(self) -> int:
        return self.n_bands * self.rows_per_band

    def shingle_sets(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
        words = Words.of(*flat_bytes(pc.ascii_lower(texts)))
        # Zero-pad each text so that a short one still produces a single full shingle.
        pad_width = self.shingle_words - 1
        padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], pad_width), 0)
        counts = np.maximum(words.counts - pad_width, np.sign(words.counts))
        starts = words.offsets[:-1] + pad_width * np.arange(len(counts))
        shingles = window_hashes(padded, self.shingle_words)[
            concat_ranges(starts, counts)
        ]
        offsets = sizes_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_first = differs_from_previous(shingles)
        is_first[offsets[:-1][counts > 0]] = True
        return shingles[is_first], sizes_to_offsets(is_first)[offsets]

    def sign(self, texts: pa.Array) -> Columns:
        """Compute each text's shingle count, shingle set digest, LSH band keys and the low bits of its min-hashes."""
        shingles, offsets = self.shingle_sets(texts)
        min_hashes = self._minima(shingles, offsets)
        row_offsets = np.arange(len(offsets))
        by_band = mix(min_hashes.astype(np.uint64)).reshape(
            -1, self.n_bands, self.rows_per_band
        )
        bands = reduce(
            combine,
            np.moveaxis(by_band, 2, 0),
            np.tile(self._seeds[: self.n_bands], (len(texts), 1)),
        )
        planes = np.hstack(
            [np.packbits(min_hashes >> bit & 1, axis=1) for bit in range(self.n_bits)]
        )
        return {
            "n_shingles": np.diff(offsets),
            "digest": [
                xxh3_128_digest(shingles[start:end])
                for start, end in pairwise(offsets.tolist())
            ],
            "bands": list_column(
                bands.ravel().view(np.int64), row_offsets * self.n_bands
            ),
            "bits": binary_column(planes.ravel(), row_offsets * planes.shape[1]),
        }

    def bit_planes(self, bits: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """View packed signatures as 64-bit words, indexed by text and bit plane."""
        return flat_bytes(bits)[0].view(np.uint64).reshape(len(bits), self.n_bits, -1)

    def estimate(self, planes: np.ndarray, other_planes: np.ndarray) -> np.ndarray:
        """Estimate one signature's Jaccard similarity to each of `other_planes`, correcting for random collisions."""
        n_mismatches = np.bitwise_count(
            np.bitwise_or.reduce(planes ^ other_planes, axis=1)
        ).sum(axis=1, dtype=np.int64)
        return self._corrected(self.n_hashes - n_mismatches)

    @cached_property
    def min_estimate(self) -> float:
        """The estimate cutoff whose false negative rate for a pair at the threshold is at most `miss_rate`."""
        n = self.n_hashes
        p = self._chance + (1 - self._chance) * self.min_percent / 100
        cdf = accumulate(comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1))
        return self._corrected(
            sum(probability <= self.miss_rate for probability in cdf)
        )

    @property
    def _chance(self) -> float:
        return 2.0**-self.n_bits

    @property
    def _seeds(self) -> np.ndarray:
        return mix(np.arange(self.n_hashes, dtype=np.uint64))

    def _corrected(self, n_matches: np.ndarray | int) -> np.ndarray | float:
        return (n_matches / self.n_hashes - self._chance) / (1 - self._chance)

    def _minima(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each set's minimum under each permutation of the 32-bit integers, or zeros for an empty set."""
        values = mix(shingles).astype(np.uint32)
        non_empty = np.flatnonzero(np.diff(offsets))
        permuted = np.empty_like(values)
        starts = offsets[non_empty]
        min_hashes = np.zeros((len(offsets) - 1, self.n_hashes), np.uint32)
        for i, (multiplier, increment) in enumerate(
            self._seeds.view(np.uint32).reshape(-1, 2)
        ):
            np.multiply(values, multiplier | 1, out=permuted)
            permuted += increment
            min_hashes[non_empty, i] = np.minimum.reduceat(permuted, starts)
        return min_hashes

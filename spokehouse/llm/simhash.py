"""SimHash fingerprints of sliding windows, and an index that finds all fingerprints within a Hamming radius.

See Charikar, "Similarity estimation techniques from rounding algorithms" (2002), and Norouzi, Punjani and Fleet,
"Fast search in Hamming space with multi-index hashing" (2012).
"""

import numpy as np

from spokehouse.llm.arrays import sizes_to_offsets, concat_ranges

N_BLOCKS = 4
_BLOCK_VALUES = 2**16


class SlidingSimHash:
    """SimHash over sliding windows of weighted features. A window's total weight must not exceed `max_window_weight`.

    Each feature adds or subtracts its weight for each of the 64 bits. Prefix sums are packed into narrow lanes of
    64-bit integers. Lanes overflow into one another, but the difference of two sums is exact if it fits in its lane.
    """

    def __init__(self, hashes: np.ndarray, weights: np.ndarray, max_window_weight: int):
        self._lane = np.min_scalar_type(-max_window_weight - 1)
        ones = np.ones(8 // self._lane.itemsize, self._lane).view(np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8)).astype(self._lane).view(np.uint64)
        signed_weights = (bits + bits - ones).reshape(len(hashes), -1) * weights.astype(
            np.uint64
        )[:, None]
        self._totals = np.zeros(
            (len(signed_weights) + 1, signed_weights.shape[1]), np.uint64
        )
        np.cumsum(signed_weights, axis=0, out=self._totals[1:])
        # Bias each lane by half its range so that its top bit gives the sign of a difference, without a borrow.
        self._middle = ones[0] << np.uint64(8 * self._lane.itemsize - 1)

    def fingerprints(self, starts: np.ndarray, window_size: int) -> np.ndarray:
        """Return the fingerprint of the window of `window_size` features at each start position."""
        sums = self._totals[window_size:].take(starts, axis=0)
        sums -= self._totals.take(starts, axis=0)
        sums += self._middle
        return np.packbits(sums.view(self._lane).ravel() < 0).view(np.uint64)


class HammingIndex:
    """Index for finding every stored fingerprint within Hamming distance `radius` of a query.

    If two fingerprints differ in at most `radius` bits, at least one block differs in at most `radius // N_BLOCKS`.
    Each fingerprint is indexed under all values within that distance of each block, so queries probe once per block.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(_BLOCK_VALUES)) <= radius // N_BLOCKS
        )
        self._tables = []
        for block in _blocks(fingerprints):
            values = (block[:, None] ^ flip_masks).ravel()
            sizes = np.bincount(values, minlength=_BLOCK_VALUES)
            entries = (np.argsort(values) // len(flip_masks)).astype(np.int32)
            self._tables.append(
                (sizes > 0, sizes_to_offsets(sizes).astype(np.int32), entries)
            )

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and stored fingerprint indices of each pair within the radius, once per matching block."""
        query_idx, stored_idx = [], []
        for block, (is_occupied, offsets, entries) in zip(
            _blocks(queries), self._tables
        ):
            hits = is_occupied.take(block).nonzero()[0]
            values = block.take(hits)
            starts = offsets.take(values)
            sizes = offsets.take(values + 1) - starts
            query_idx.append(hits.repeat(sizes))
            stored_idx.append(entries.take(concat_ranges(starts, sizes)))
        query_idx = np.concatenate(query_idx)
        stored_idx = np.concatenate(stored_idx)
        within_radius = (
            np.bitwise_count(
                queries.take(query_idx) ^ self._fingerprints.take(stored_idx)
            )
            <= self._radius
        )
        return query_idx[within_radius], stored_idx[within_radius]


def _blocks(fingerprints: np.ndarray) -> np.ndarray:
    return (
        fingerprints.view(np.uint16).reshape(-1, N_BLOCKS).T.astype(np.intp, order="C")
    )

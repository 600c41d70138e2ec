"""Blockwise suffix sorting, using a difference cover to break ties between suffixes with long common prefixes.

For any two positions, some shift smaller than PERIOD moves both into the difference cover sample. Once the sampled
suffixes are ranked, two suffixes that share their first PERIOD bytes can be ordered with one rank comparison, however
long their common prefix is. Only the text, the sample ranks and one bucket are held in memory at a time.

See Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting" (2007).
"""

from collections.abc import Iterator

import numpy as np

from spokehouse.llm.arrays import differs_from_previous
from spokehouse.llm.hashing import sliding_int64_view

# Every residue modulo PERIOD is the difference of two members of COVER.
PERIOD = 32
COVER = (0, 1, 2, 3, 7, 11, 19)

SUFFIXES_PER_BUCKET = 2**15

_COVER_INDEX = np.searchsorted(COVER, np.arange(PERIOD))
_REACHES_COVER = np.isin(
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD, COVER
)
_COMMON_SHIFT = (_REACHES_COVER[:, None] & _REACHES_COVER[None, :]).argmax(axis=2)


class SuffixSorter:
    """Sorts and compares suffixes of the byte array `text`."""

    def __init__(self, text: np.ndarray):
        self._blocks = sliding_int64_view(text, ">u8", beyond=PERIOD)
        sample = np.add.outer(np.arange(0, len(text), PERIOD), COVER).ravel()
        self._ranks_by_level = list(self._rank_sample(sample[sample < len(text)]))

    def sorted_buckets(
        self, suffixes: np.ndarray, bucket_size: int = SUFFIXES_PER_BUCKET
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of the given positions in consecutive buckets. Equal 8-byte prefixes share a bucket."""
        prefixes = self._blocks[suffixes].astype(np.uint64)
        stride = max(bucket_size // 64, 1)
        splitters = np.unique(
            np.sort(prefixes[::stride])[bucket_size // stride :: bucket_size // stride]
        )
        bucket_ids = np.searchsorted(splitters, prefixes).astype(
            np.min_scalar_type(len(splitters))
        )
        for bucket_id in range(len(splitters) + 1):
            order = suffixes[bucket_ids == bucket_id]
            self._resolve_ties(order, self._sort_by_first_period(order))
            yield order

    def agree(self, left: np.ndarray, right: np.ndarray, length: int) -> np.ndarray:
        """Return the indices of suffix pairs that share their first `length` bytes. Requires `length >= 2 * PERIOD`.

        Two overlapping spans between sample positions are compared by rank. Only the two ends are compared bytewise.
        """
        level = ((length - PERIOD) // PERIOD).bit_length() - 1
        ranks = self._ranks_by_level[min(level, len(self._ranks_by_level) - 1)]
        shift = _shift_to_sample(left, right)
        candidate_idx = np.flatnonzero(
            ranks[_slots(left + shift)] == ranks[_slots(right + shift)]
        )
        left = left[candidate_idx]
        right = right[candidate_idx]
        shift = shift[candidate_idx]
        shift += (length - (PERIOD << level) - shift) // PERIOD * PERIOD
        is_equal = ranks[_slots(left + shift)] == ranks[_slots(right + shift)]
        for offset in (*range(0, PERIOD, 8), *range(length - PERIOD, length, 8)):
            is_equal &= self._blocks[left + offset] == self._blocks[right + offset]
        return candidate_idx[is_equal]

    def _rank_sample(self, sample: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the sampled suffixes' ranks by prefix doubling (1, 2, 4, ... periods) until all ranks are unique."""
        is_group_start = self._sort_by_first_period(sample)
        order, slot_offset = _slots(sample), len(COVER)
        while True:
            ranks = np.empty(len(order), np.int32)
            ranks[order] = np.cumsum(is_group_start, dtype=np.int32)
            yield ranks
            if is_group_start.all():
                return
            tied_idx = np.flatnonzero(_is_tied(is_group_start))
            slots = order[tied_idx]
            start_mask = is_group_start[tied_idx]
            _refine_groups(slots, start_mask, _rank_at(ranks, slots + slot_offset))
            order[tied_idx], is_group_start[tied_idx], slot_offset = (
                slots,
                start_mask,
                2 * slot_offset,
            )

    def _sort_by_first_period(self, order: np.ndarray) -> np.ndarray:
        """Sort suffixes in place by their first PERIOD bytes. Return a mask of where each equal-prefix group starts."""
        is_group_start = np.arange(len(order)) == 0
        for offset in range(0, PERIOD, 8):
            _refine_groups(
                order, is_group_start, self._blocks[order + offset].astype(np.uint64)
            )
        return is_group_start

    def _resolve_ties(self, order: np.ndarray, is_group_start: np.ndarray) -> None:
        """Quicksort all tied groups at once, comparing each suffix with its group's pivot by sample ranks."""
        ranks = self._ranks_by_level[-1]
        rng = np.random.default_rng(0)
        tied_idx = np.flatnonzero(_is_tied(is_group_start))
        while len(tied_idx):
            suffixes = order[tied_idx]
            start_mask = is_group_start[tied_idx]
            group_starts = np.flatnonzero(start_mask)
            group_sizes = np.diff(group_starts, append=len(tied_idx))
            pivots = np.repeat(
                suffixes[group_starts + rng.integers(group_sizes)], group_sizes
            )
            shift = _shift_to_sample(suffixes, pivots)
            comparisons = np.sign(
                _rank_at(ranks, _slots(suffixes + shift))
                - _rank_at(ranks, _slots(pivots + shift))
            )
            keys = 3 * np.cumsum(start_mask) + comparisons
            permutation = np.argsort(keys, kind="stable")
            order[tied_idx], is_group_start[tied_idx] = suffixes[
                permutation
            ], differs_from_previous(keys[permutation])
            tied_idx = tied_idx[_is_tied(is_group_start[tied_idx])]


def _slots(positions: np.ndarray) -> np.ndarray:
    """Map sampled text positions to their indices in the sample."""
    return positions // PERIOD * len(COVER) + _COVER_INDEX[positions & (PERIOD - 1)]


def _shift_to_sample(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return _COMMON_SHIFT[left & (PERIOD - 1), right & (PERIOD - 1)]


def _rank_at(ranks: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Look up ranks, using decreasing values past the end of the text so a suffix sorts before any it is a prefix of."""
    return np.where(slots < len(ranks), ranks.take(slots, mode="clip"), -slots)


def _is_tied(is_group_start: np.ndarray) -> np.ndarray:
    return ~(is_group_start & np.roll(is_group_start, -1))


def _refine_groups(
    order: np.ndarray, is_group_start: np.ndarray, keys: np.ndarray
) -> None:
    """Sort each group in place by `keys` and split it where they differ. Groups with one distinct key are skipped."""
    group_ids = np.cumsum(is_group_start)
    needs_sort = np.zeros(len(order) + 1, bool)
    needs_sort[group_ids[differs_from_previous(keys) & ~is_group_start]] = True
    indices = np.flatnonzero(needs_sort[group_ids])
    key_order = indices[np.argsort(keys[indices])]
    permutation = key_order[
        np.sort(group_ids[key_order] << 32 | np.arange(len(indices))) & 0xFFFFFFFF
    ]
    order[indices] = order[permutation]
    is_group_start[indices] |= differs_from_previous(keys[permutation])

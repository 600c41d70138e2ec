"""Vectorized tokenization and 64-bit hashing of words and sliding windows."""

from dataclasses import dataclass
from typing import Self

import numpy as np
from xxhash import xxh3_64_intdigest

_LOW_BYTES = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)

# SplitMix64 constants.
_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Words longer than this are rare and are hashed individually.
_LONG_WORD_BYTES = 48


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer to unsigned 64-bit integers. Distinct inputs never collide."""
    values = values + _GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of hashes into a single hash."""
    values = left * _GAMMA
    values += right
    values ^= values >> 29
    return values


def window_hashes(hashes: np.ndarray, window_size: int, covered: int = 1) -> np.ndarray:
    """Hash each sliding window of `window_size` items, given the hashes of all windows of `covered` items."""
    while covered < window_size:
        shift = min(covered, window_size - covered)
        hashes = combine(hashes[:-shift], hashes[shift:])
        covered += shift
    return hashes


def sliding_int64_view(
    data: np.ndarray, dtype: str = "<u8", beyond: int = 0
) -> np.ndarray:
    """Return the 64-bit integer at each byte offset, plus `beyond` offsets past the end. The data is zero-padded."""
    padded = np.concatenate([data, np.zeros(beyond + 8, np.uint8)])
    return np.ndarray(len(data) + beyond, dtype, padded, strides=1)


def is_white_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace: space, and the control characters from tab to carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


@dataclass(frozen=True)
class Words:
    """Word boundaries for a batch of texts. `starts` and `ends` index `data`; `offsets` delimits each text's words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls,
        data: np.ndarray,
        byte_offsets: np.ndarray,
        word_mask: np.ndarray | None = None,
    ) -> Self:
        """Tokenize `data` into runs of bytes selected by `word_mask`. Splits on whitespace by default."""
        word_mask = ~is_white_space(data) if word_mask is None else word_mask
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = word_mask[1:] != word_mask[:-1]
        is_boundary[byte_offsets] = True
        starts = np.flatnonzero(word_mask & is_boundary[:-1])
        return cls(
            data,
            starts,
            np.flatnonzero(word_mask & is_boundary[1:]) + 1,
            np.searchsorted(starts, byte_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def lengths(self) -> np.ndarray:
        """The number of bytes in each word."""
        return self.ends - self.starts

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        blocks = sliding_int64_view(self.data)
        lengths = self.lengths
        hashes = mix(
            (blocks[self.starts] & _LOW_BYTES[np.minimum(lengths, 8)])
            + lengths.view(np.uint64) * _GAMMA
        )
        offset = 8
        pending_idx = np.flatnonzero(lengths > 8)
        while len(pending_idx) and offset < _LONG_WORD_BYTES:
            remaining_bytes = lengths[pending_idx] - offset
            block = (
                blocks[self.starts[pending_idx] + offset]
                & _LOW_BYTES[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending_idx] = mix(hashes[pending_idx] ^ block)
            offset = offset + 8
            pending_idx = pending_idx[remaining_bytes > 8]
        for word_idx in pending_idx:
            hashes[word_idx] = xxh3_64_intdigest(
                self.data[self.starts[word_idx] : self.ends[word_idx]]
            )
        return hashes

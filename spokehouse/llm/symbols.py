"""Task-local views of text as fixed-width symbols, so the same suffix sort works on both bytes and words."""

import numpy as np
import pyarrow as pa

from spokehouse.llm.arrays import flat_bytes
from spokehouse.llm.hashing import Words, sliding_int64_view, mix, window_hashes


class ByteSymbols:
    """A batch of texts as a flat array of bytes (`values`) with per-text `offsets`."""

    width = 1

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        self.values, self.offsets = flat_bytes(texts)
        self.byte_offsets = self.offsets

    def window_hashes(self, length: int) -> np.ndarray:
        """Hash every sliding window of `length` bytes. `length` must be at least 8."""
        return window_hashes(mix(sliding_int64_view(self.values)), length, covered=8)

    def in_bytes(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return starts, ends


class WordSymbols:
    """A batch of texts as a flat array of word hashes (`values`) with per-text `offsets`."""

    width = 8

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        data, self.byte_offsets = flat_bytes(texts)
        self._words = Words.of(data, self.byte_offsets)
        self.values, self.offsets = self._words.hashes(), self._words.offsets

    def window_hashes(self, length: int) -> np.ndarray:
        """Hash every sliding window of `length` words."""
        return window_hashes(self.values, length)

    def in_bytes(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert word spans to byte spans, from the start of the first word to the end of the last."""
        return self._words.starts[starts], self._words.ends[ends - 1]


Symbols = ByteSymbols | WordSymbols

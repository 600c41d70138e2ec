"""Tokenization with the `tokenizers` library, caching token ids per word when that gives identical output."""

import json
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from spokehouse.llm.arrays import (
    binary_column,
    flat_bytes,
    sizes_to_offsets,
    concat_ranges,
)

# Per-worker cache capacity in bytes of words. All words in the current batch are held in addition to this.
REMEMBERED_BYTES = 2**23

_WORDS_PER_CALL = 256

# UTF-8 lead bytes of the two-byte and three-byte whitespace characters.
_SHORT_SPACE_LEAD = 0xC2
_LONG_SPACE_LEADS = (0xE1, 0xE2, 0xE3)


class TokenEncoder:
    """Encodes full texts without special tokens, truncation or padding. Holds a copy of the tokenizer definition."""

    def __init__(self, tokenizer_file: str):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._by_word = _supports_per_word_encoding(json.loads(self._definition))
        self.greatest_id = max(
            Tokenizer.from_str(self._definition).get_vocab().values()
        )
        self._words = pa.array([], pa.binary())
        self._ids = np.empty(0, np.uint32)
        self._offsets = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. Null text produces no tokens."""
        if not self._by_word:
            return self._encode_each(texts.fill_null(""))
        data, offsets = flat_bytes(texts)
        boundaries = _word_boundaries(data, offsets)
        words = binary_column(data, boundaries).dictionary_encode()
        cache_indices = self._learn(words.dictionary)
        indices = words.indices.to_numpy()
        starts = self._offsets[cache_indices].take(indices)
        counts = np.diff(self._offsets)[cache_indices].take(indices)
        ids = self._ids.take(concat_ranges(starts, counts))
        self._forget_latest()
        return ids, sizes_to_offsets(counts)[np.searchsorted(boundaries, offsets)]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """The byte length of each token, indexed by id. Byte-level tokens use one character per byte."""
        sizes = np.zeros(self.greatest_id + 1, np.int64)
        for token, id_ in self._tokenizer.get_vocab().items():
            sizes[id_] = len(token)
        for id_, token in self._tokenizer.get_added_tokens_decoder().items():
            sizes[id_] = len(token.content.encode())
        return sizes

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(encoded), np.uint32), sizes_to_offsets(
            [len(ids) for ids in encoded]
        )

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Encode and cache any uncached words, and return each word's cache index. `words` must be distinct."""
        cache_indices = (
            pc.index_in(words, value_set=self._words).fill_null(-1).to_numpy().copy()
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))

        # Concatenate words into one tokenizer call, provided they would be split again at the same boundaries.
        data, offsets = flat_bytes(new_words)
        is_split = ~np.isin(offsets, _word_boundaries(data, offsets[[0, -1]]))
        is_split[::_WORDS_PER_CALL] = is_split[-1] = True
        ids, _ = self._encode_each(
            binary_column(data, offsets[is_split]).cast(pa.string())
        )
        ends = np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets[1:])

        self._words = pa.concat_arrays([self._words, new_words])
        self._ids, self._offsets = np.append(self._ids, ids), np.append(
            self._offsets, len(self._ids) + ends
        )
        return cache_indices

    def _forget_latest(self) -> None:
        """Trim the cache to capacity, evicting the newest entries because frequent words tend to appear early."""
        count = (
            np.searchsorted(flat_bytes(self._words)[1], REMEMBERED_BYTES, side="right")
            - 1
        )
        self._words, self._offsets = self._words[:count], self._offsets[: count + 1]
        self._ids = self._ids[: self._offsets[-1]]


def _supports_per_word_encoding(definition: dict) -> bool:
    """Check for plain byte-level BPE, whose tokens cover every byte and never cross `_word_boundaries`."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    splits_by_regex = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    alters_text = definition.get("normalizer") or pre_tokenizer.get("add_prefix_space")
    is_plain = not any(
        map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix"))
    )
    has_all_bytes = (
        model.get("type") == "BPE"
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
    )
    may_cross_boundary = any(
        token["rstrip"]
        or token["lstrip"]
        or token["single_word"]
        or set(token["content"]) & set(" \n.,")
        for token in definition["added_tokens"]
    )
    return bool(
        splits_by_regex
        and is_plain
        and has_all_bytes
        and not alters_text
        and not may_cross_boundary
    )


def _word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return split offsets: text boundaries, a space or newline after non-whitespace, a period or comma after a-z."""
    spaces = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    prev1, prev2, prev3 = (data.take(spaces - lag, mode="clip") for lag in (1, 2, 3))
    follows_non_space = (
        (prev1 > ord(" "))
        & (prev2 != _SHORT_SPACE_LEAD)
        & ~np.isin(prev3, _LONG_SPACE_LEADS)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_punctuation = (data == ord(".")) | (data == ord(","))
    is_letter = (data >= ord("a")) & (data <= ord("z"))
    is_boundary[1:-1] = is_punctuation[1:] & is_letter[:-1]
    is_boundary[spaces[follows_non_space]] = is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)

"""Detect exact and near-duplicate occurrences of benchmark items in documents.

Each document's shingles are looked up in an inverted index of the items. The fraction of an item's weight that a window
contains is an upper bound on their similarity, so candidate spans with too little overlap are pruned. Exact similarity
is then computed for every window in the remaining spans. The scan does not shuffle the documents: the benchmark is
broadcast in blocks of bounded size.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.arrays import (
    differs_from_previous,
    flat_bytes,
    sizes_to_offsets,
    concat_ranges,
    positions_to_rows,
    run_offsets,
)
from spokehouse.llm.columns import select_inputs, select_outputs
from spokehouse.llm.hashing import Words, combine, mix, window_hashes
from spokehouse.llm.tasks import Columns, checkpoint_reliably, map_chunks
from spokehouse.operators.frames import sum_or_zero, union_all
from spokehouse.sources.scratch import release_materialized

# Bytes of benchmark text to index and broadcast at a time. A larger benchmark takes one pass per block.
BLOCK_BYTES = 2**21

# Prefilter slots per benchmark shingle. At this size, most non-matching shingles are rejected without a binary search.
_SLOTS_PER_SHINGLE = 16

_HITS_AT_ONCE = 2**17
_WINDOWS_AT_ONCE = 2**16
_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_LEAK_SCHEMA = (
    "row_key bigint, item_id bigint, start bigint, end bigint, similarity double"
)


@dataclass(frozen=True)
class LeakCriteria:
    """Criteria for flagging a window as a leak, based on weighted Jaccard similarity to an item's shingles.

    `min_similarity` is inclusive and must be positive. Each shingle is weighted by the byte length of its words.
    Items shorter than `min_item_words` are skipped because they would match common phrases.
    """

    min_similarity: float = 0.5
    shingle_words: int = 3
    min_item_words: int = 5


def find_benchmark_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    carry: Sequence[str] = (),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Search each row of `docs_df` (doc_id, text) for the items in `benchmark_df` (item_id, text).

    Matching ignores case, punctuation and whitespace. An item matches if any window meets the similarity threshold.
    Windows have the same word count as the item, but are truncated at the text boundaries. Returns doc_id, contaminated
    and leaks for each row. The leaks array lists the matched items, sorted by ID, with the start and end byte offsets
    and similarity of each item's best match. Ties are broken by earliest position.

    Rows are evaluated independently with no limit on text length, so IDs may be null or duplicated. Null or empty
    documents and items never match. Items that share an ID, including null, are reported as one item. An empty
    `docs_df` produces no rows, and an empty `benchmark_df` produces no leaks.
    """
    df = select_inputs(docs_df, carry, doc_id="bigint", text="string").withColumn(
        "row_key", F.xxhash64("doc_id", "text")
    )
    scan_dfs = []
    for items in _blocks(
        select_inputs(benchmark_df, item_id="bigint", text="string"), block_bytes
    ):
        index = docs_df.sparkSession.sparkContext.broadcast(_ItemIndex(items, criteria))
        scan_dfs.append(
            checkpoint_reliably(
                map_chunks(
                    df.select("row_key", "text"), partial(_scan, index), _LEAK_SCHEMA
                )
            )
        )
        index.destroy()

    leak = F.struct("item_id", "start", "end", "similarity")
    best_match = F.min_by(leak, F.struct(-F.col("similarity"), "start", "end")).alias(
        "leak"
    )
    matches_df = union_all(scan_dfs).groupBy("row_key", "item_id").agg(best_match)
    leaks_df = checkpoint_reliably(
        matches_df.groupBy("row_key").agg(
            F.sort_array(F.collect_list("leak")).alias("leaks")
        )
    )
    release_materialized(*scan_dfs)
    flagged_df = df.join(leaks_df, "row_key", "left").withColumns(
        {"contaminated": F.isnotnull("leaks"), "leaks": F.coalesce("leaks", F.array())}
    )
    return select_outputs(flagged_df, ["doc_id", "contaminated", "leaks"], carry)


def _blocks(items_df: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Hash-partition the items into blocks of about `block_bytes`. The key includes the text, as IDs may be skewed."""
    items_df = checkpoint_reliably(items_df.filter(F.isnotnull("text")).distinct())
    (n_bytes,) = items_df.agg(sum_or_zero(F.octet_length("text"))).first()
    n_blocks = n_bytes // block_bytes + 1
    for block_id in range(n_blocks):
        yield items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_id
        ).toArrow()
    release_materialized(items_df)


def _scan(index: Broadcast, chunk: pa.RecordBatch) -> Columns:
    rows, leaks = index.value.leaks_in(chunk["text"])
    return {"row_key": chunk["row_key"].take(rows), **leaks}


def _batch_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return index ranges whose total size, excluding each range's last element, is less than `limit`."""
    return pairwise(run_offsets(sizes_to_offsets(sizes)[:-1] // limit))


@dataclass(frozen=True)
class _Features:
    """Features for a batch of texts: the words, and the hash and weight of the shingle starting at each word."""

    words: Words
    byte_offsets: np.ndarray
    shingles: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, shingle_words: int) -> Self:
        data, offsets = flat_bytes(texts)
        lower_data, lower_offsets = flat_bytes(pc.utf8_lower(texts))
        words = lower_words = Words.of(
            lower_data, lower_offsets, _word_byte_mask(lower_data)
        )
        # Lowercasing changes the byte length of some characters. In that case, take offsets from the original text.
        if (
            len(data) != len(lower_data)
            or ((data >= 0x80) != (lower_data >= 0x80)).any()
        ):
            words = Words.of(data, offsets, _word_byte_mask(data))
        cumulative_bytes = sizes_to_offsets(lower_words.lengths)
        weights = cumulative_bytes[shingle_words:] - cumulative_bytes[:-shingle_words]
        return cls(
            words, offsets, window_hashes(lower_words.hashes(), shingle_words), weights
        )

    def shingle_sets(
        self, starts: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Deduplicate the shingles within each range and return (range index, shingle, weight) arrays."""
        range_ids = np.repeat(np.arange(len(starts)), counts)
        positions = concat_ranges(starts, counts)
        _, unique_idx = np.unique(
            _hash_pairs(range_ids, self.shingles[positions]), return_index=True
        )
        return (
            range_ids[unique_idx],
            self.shingles[positions[unique_idx]],
            self.weights[positions[unique_idx]],
        )


def _word_byte_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of word bytes: all but ASCII non-alphanumerics, Latin-1 punctuation and U+2000 to U+203F."""
    word_mask = _IS_WORD_BYTE.take(data)
    latin = np.flatnonzero(data[:-1] == 0xC2)
    general = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x80))
    word_mask[np.concatenate([latin, latin + 1, general, general + 1, general + 2])] = (
        False
    )
    return word_mask


def _hash_pairs(ids: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    return combine(mix(ids.astype(np.uint64)), shingles)


def _isin_sorted(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


class _ItemIndex:
    """Shingle sets for a block of benchmark items, with an inverted index from shingle to items."""

    def __init__(self, items: pa.Table, criteria: LeakCriteria):
        features = _Features.of(items["text"], criteria.shingle_words)
        eligible_idx = np.flatnonzero(
            features.words.counts
            >= max(criteria.min_item_words, criteria.shingle_words)
        )
        starts = features.words.offsets[eligible_idx]
        self._lengths = features.words.counts[eligible_idx]
        self._n_shingles = self._lengths - criteria.shingle_words + 1
        self._criteria = criteria
        self._ids = (
            items["item_id"]
            .combine_chunks()
            .take(eligible_idx)
            .dictionary_encode(null_encoding="encode")
        )

        item_idx, shingles, weights = features.shingle_sets(starts, self._n_shingles)
        self._pairs = np.sort(_hash_pairs(item_idx, shingles))
        self._weights = np.bincount(item_idx, weights)
        order = np.argsort(shingles)
        self._shingles = shingles[order]
        self._owners = item_idx[order]
        self._is_filled = np.zeros(
            2 ** (_SLOTS_PER_SHINGLE * len(shingles)).bit_length(), bool
        )
        self._is_filled[self._slots(shingles)] = True

    def leaks_in(self, texts: pa.Array) -> tuple[np.ndarray, Columns]:
        """Return row indices and leak columns for the best match per text and item ID."""
        features = _Features.of(texts, self._criteria.shingle_words)
        matches = [
            self._verify(features, *spans) for spans in self._stretches(features)
        ]
        empty_columns = [np.empty(0, np.int64)] * 5
        rows, items, starts, ends, similarity = map(
            np.concatenate, zip(empty_columns, *matches)
        )
        id_codes = self._ids.indices.to_numpy()[items]
        order = np.lexsort([ends, starts, -similarity, id_codes, rows])
        best_idx = order[differs_from_previous(rows[order], id_codes[order])]
        text_offsets = features.byte_offsets[rows[best_idx]]
        return rows[best_idx], {
            "item_id": self._ids.dictionary.take(id_codes[best_idx]),
            "start": features.words.starts[starts[best_idx]] - text_offsets,
            "end": features.words.ends[ends[best_idx] - 1] - text_offsets,
            "similarity": similarity[best_idx].astype(float),
        }

    def _slots(self, shingles: np.ndarray) -> np.ndarray:
        return shingles.view(np.int64) & (len(self._is_filled) - 1)

    def _hits(self, features: _Features) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (item, position) shingle hits, sorted by both. An item is never split across batches."""
        positions = np.flatnonzero(self._is_filled.take(self._slots(features.shingles)))
        positions = positions[np.argsort(features.shingles[positions])]
        runs = run_offsets(features.shingles[positions])
        shingles = features.shingles[positions[runs[:-1]]]
        lower, upper = (
            np.searchsorted(self._shingles, shingles, side)
            for side in ("left", "right")
        )
        items = self._owners[concat_ranges(lower, upper - lower)]
        order = np.argsort(items)
        shingle_idx = np.repeat(np.arange(len(shingles)), upper - lower)[order]
        items = items[order]
        starts = runs[shingle_idx]
        counts = np.diff(runs)[shingle_idx]
        item_offsets = run_offsets(items)
        for start, end in _batch_ranges(
            np.diff(sizes_to_offsets(counts)[item_offsets]), _HITS_AT_ONCE
        ):
            batch = slice(item_offsets[start], item_offsets[end])
            hit_items = np.repeat(items[batch], counts[batch])
            hits = positions[concat_ranges(starts[batch], counts[batch])]
            yield hit_items, hits[np.lexsort([hits, hit_items])]

    def _stretches(self, features: _Features) -> Iterator[np.ndarray]:
        """Yield batches of candidate spans as (row, item, start word of the first window, window count).

        Spans are split only between hits too far apart to share a window, so each span has every hit in its windows.
        """
        for items, positions in self._hits(features):
            rows = positions_to_rows(positions, features.words.offsets)
            is_span_start = differs_from_previous(items, rows)
            is_span_start[1:] |= np.diff(positions) >= self._n_shingles[items[1:]]
            matched_weights = np.add.reduceat(
                features.weights[positions], np.flatnonzero(is_span_start)
            )
            rows = rows[is_span_start]
            items = items[is_span_start]
            starts = positions[is_span_start] - self._n_shingles[items] + 1
            candidates = np.stack(
                [
                    rows,
                    items,
                    starts,
                    positions[np.roll(is_span_start, -1)] - starts + 1,
                ]
            )
            candidates = candidates[
                :,
                matched_weights / self._weights[items] >= self._criteria.min_similarity,
            ]
            for start, end in _batch_ranges(candidates[-1], _WINDOWS_AT_ONCE):
                yield candidates[:, start:end]

    def _verify(
        self,
        features: _Features,
        rows: np.ndarray,
        items: np.ndarray,
        starts: np.ndarray,
        counts: np.ndarray,
    ) -> list[np.ndarray]:
        """Return (row, item, start word, end word, similarity) of each span's best window, if it meets the threshold."""
        offsets = features.words.offsets
        span_offsets = sizes_to_offsets(counts)[:-1]
        similarities = self._similarities(features, rows, items, starts, counts)
        max_similarity = np.maximum.reduceat(similarities, span_offsets)
        best_idx = np.flatnonzero(similarities == np.repeat(max_similarity, counts))
        best_starts = (
            starts + best_idx[np.searchsorted(best_idx, span_offsets)] - span_offsets
        )
        best_starts, ends = np.maximum(best_starts, offsets[rows]), np.minimum(
            best_starts + self._lengths[items], offsets[rows + 1]
        )
        is_leak = max_similarity >= self._criteria.min_similarity
        return [
            column[is_leak]
            for column in (rows, items, best_starts, ends, max_similarity)
        ]

    def _similarities(
        self,
        features: _Features,
        rows: np.ndarray,
        items: np.ndarray,
        starts: np.ndarray,
        counts: np.ndarray,
    ) -> np.ndarray:
        """Compute the weighted Jaccard similarity of every window in the candidate spans.

        A shingle adds its weight to the windows that contain it but not its previous occurrence. These windows are
        consecutive, so prefix sums keep the cost per window independent of item length.
        """
        offsets = features.words.offsets
        span_offsets = sizes_to_offsets(counts)
        n_shingles = self._n_shingles[items]
        clipped_starts = np.maximum(starts, offsets[rows])
        ends = np.minimum(
            starts + counts + n_shingles - 1,
            offsets[rows + 1] - self._criteria.shingle_words + 1,
        )
        sizes = np.maximum(ends - clipped_starts, 0)
        span_ids = np.repeat(np.arange(len(rows)), sizes)
        positions = concat_ranges(clipped_starts, sizes)
        shingles = features.shingles[positions]
        weights = features.weights[positions]
        rel_pos = positions - starts[span_ids]

        enter_idx = rel_pos - n_shingles[span_ids] + 1
        order = np.lexsort([shingles, span_ids])
        duplicates = np.flatnonzero(
            ~differs_from_previous(span_ids[order], shingles[order])
        )
        enter_idx[order[duplicates]] = np.maximum(
            enter_idx[order[duplicates]], rel_pos[order[duplicates - 1]] + 1
        )
        enter_idx, exit_idx = (
            span_offsets[span_ids] + np.clip(idx, 0, counts[span_ids])
            for idx in (enter_idx, rel_pos + 1)
        )

        def sum_window_weights(mask: np.ndarray) -> np.ndarray:
            added, removed = (
                np.bincount(idx, weights * mask, span_offsets[-1] + 1)
                for idx in (enter_idx, exit_idx)
            )
            return np.cumsum(added - removed)[:-1]

        in_item = _isin_sorted(self._pairs, _hash_pairs(items[span_ids], shingles))
        return sum_window_weights(in_item) / (
            np.repeat(self._weights[items], counts) + sum_window_weights(~in_item)
        )

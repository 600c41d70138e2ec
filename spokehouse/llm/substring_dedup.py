"""Remove passages that already occur in an earlier document, using prefix doubling.

Documents can only share a window of words if they share both of its halves. The first level therefore hashes all
short windows and keeps those found in multiple documents. Each later level doubles the length and hashes only windows
whose halves were both kept, by combining their hashes, until no candidates remain. Text is read only for the first
level and the final removal; in between, only hashes are shuffled. Texts with no shared passage bypass the final join.

See Karp, Miller and Rosenberg, "Rapid identification of repeated patterns in strings, trees and arrays" (1972).
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.arrays import (
    binary_column,
    flat_bytes,
    merge_spans,
    concat_ranges,
    positions_to_rows,
    run_offsets,
    span_column,
    remove_spans,
)
from spokehouse.llm.columns import select_outputs
from spokehouse.llm.corpus import Corpus
from spokehouse.llm.hashing import Words, combine, mix, window_hashes
from spokehouse.llm.packing import PACKED_SCHEMA, pack, unpack
from spokehouse.llm.sieve import split_by_bloom_filter
from spokehouse.llm.tasks import (
    CHUNK_BYTES,
    Columns,
    checkpoint_reliably,
    iter_chunks,
    map_chunks,
    map_groups,
    replace_columns,
)
from spokehouse.operators.frames import sum_or_zero, union_all
from spokehouse.sources.scratch import release_materialized

# Very short windows repeat by chance, so starting with them would prune nothing.
MAX_INITIAL_WINDOW_WORDS = 8

# Bytes of text or hashes that a task processes at a time.
BUCKET_BYTES = 2**22

# Window states: found in one document only, also in another document, or also in a document with a smaller id.
_UNIQUE, _SHARED, _SEEN_EARLIER = 0, 1, 2

_RUN_SCHEMA = "start int, n_windows int, names binary, states binary"
_REMOVAL_SCHEMA = "text string, n_words bigint, n_removed bigint, removed_words array<struct<start:bigint,end:bigint>>"


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 13,
    max_words: int | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Remove every word covered by a `min_words`-word window that also occurs in a document with a smaller doc_id.

    Words are split on ASCII whitespace and compared exactly. Windows are matched on the original input, by 64-bit
    hash. Returns one row per row of `docs` (doc_id, text):

    - text: the remaining text, with the whitespace around each removed span preserved;
    - n_words, n_removed: the number of input words and of removed words;
    - removed_words: the removed spans, as start and end word offsets;
    - longest_repeat: the largest window length (`min_words`, twice that, and so on) shared with any other document,
      or 0. Levels above `min_words` are computed only for this metric, and those above `max_words` are skipped.

    A null text stays null and, like an empty text, has no words. Texts are never truncated. Rows with the same
    doc_id are not deduplicated against each other, and duplicate rows get the same result. Rows with a null doc_id
    are excluded from matching and keep their text. Empty input gives an empty result.
    """
    if min_words < 1 or (max_words is not None and max_words < min_words):
        raise ValueError(
            "min_words must be at least 1, and max_words at least min_words"
        )
    corpus = Corpus.of(docs, carry)
    runs_by_length = dict(_shared_runs_by_length(corpus, min_words, max_words))
    matches_df = checkpoint_reliably(
        _summarize_matches(runs_by_length, corpus.key, min_words)
    )
    release_materialized(*runs_by_length.values())

    candidates_df, unmatched_df = split_by_bloom_filter(
        corpus.rows, matches_df, "doc_id"
    )
    joined_df = union_all(
        [candidates_df.join(matches_df, corpus.key, "left"), unmatched_df]
    ).fillna({"longest_repeat": 0})
    deduped_df = replace_columns(
        joined_df,
        ["text", "runs"],
        partial(_remove_duplicate_runs, min_words),
        _REMOVAL_SCHEMA,
    )
    return select_outputs(
        deduped_df,
        ["doc_id", "text", "n_words", "n_removed", "removed_words", "longest_repeat"],
        carry,
    )


def window_lengths(min_words: int, max_words: int | None = None) -> Iterator[int]:
    """Yield doubling window lengths that include `min_words`. The halves of an odd-length window overlap by a word."""
    initial_lengths = [min_words]
    while initial_lengths[0] > MAX_INITIAL_WINDOW_WORDS:
        initial_lengths.insert(0, (initial_lengths[0] + 1) // 2)
    yield from initial_lengths
    length = 2 * min_words
    while max_words is None or length <= max_words:
        yield length
        length *= 2


def _shared_runs_by_length(
    corpus: Corpus, min_words: int, max_words: int | None
) -> Iterator[tuple[int, DataFrame]]:
    """Yield checkpointed runs of consecutive shared windows per length, to `min_words` then while candidates remain."""
    lengths = window_lengths(min_words, max_words)
    length = next(lengths)
    n_buckets = corpus.groups_for(corpus.n_bytes, BUCKET_BYTES)
    hash_initial = partial(_hash_initial_windows, corpus.key, length, n_buckets)
    windows_df = map_chunks(
        corpus.texts(), hash_initial, PACKED_SCHEMA, chunk_bytes=BUCKET_BYTES
    )
    # This shuffle is by far the largest, so release it before the next one starts.
    shared_df = checkpoint_reliably(_find_shared_windows(windows_df, corpus, n_buckets))
    runs = _checkpoint_runs(shared_df, corpus)
    release_materialized(shared_df)
    yield length, runs

    for next_length in lengths:
        shift = next_length - length
        extendable_df = runs.filter(F.col("n_windows") > shift).drop("states")
        (n_candidates,) = extendable_df.agg(
            sum_or_zero(F.col("n_windows") - shift)
        ).first()
        if not n_candidates and length >= min_words:
            return
        n_buckets = corpus.groups_for(8 * n_candidates, BUCKET_BYTES)
        hash_longer = partial(_hash_longer_windows, corpus.key, shift, n_buckets)
        windows_df = map_chunks(
            extendable_df,
            hash_longer,
            PACKED_SCHEMA,
            sized_by="names",
            chunk_bytes=BUCKET_BYTES,
        )
        length = next_length
        runs = _checkpoint_runs(
            _find_shared_windows(windows_df, corpus, n_buckets), corpus
        )
        yield length, runs


def _find_shared_windows(
    windows_df: DataFrame, corpus: Corpus, n_buckets: int
) -> DataFrame:
    return map_groups(
        windows_df,
        ["bucket"],
        partial(_filter_shared_windows, corpus.key, n_buckets),
        PACKED_SCHEMA,
    )


def _checkpoint_runs(shared_df: DataFrame, corpus: Corpus) -> DataFrame:
    schema = f"{corpus.key_schema}, {_RUN_SCHEMA}"
    return checkpoint_reliably(
        map_groups(shared_df, ["bucket"], partial(_merge_into_runs, corpus.key), schema)
    )


def _summarize_matches(
    runs_by_length: dict[int, DataFrame], key: list[str], min_words: int
) -> DataFrame:
    """For each document with a match of at least `min_words`, return its `runs` at that length and longest repeat."""
    level_dfs = (
        (
            runs.select(
                *key,
                F.lit(length).alias("length"),
                F.struct("start", "states").alias("run"),
            )
            if length == min_words
            else runs.select(*key, F.lit(length).alias("length"))
        )
        for length, runs in runs_by_length.items()
        if length >= min_words
    )
    longest_repeat = F.max("length").cast("bigint").alias("longest_repeat")
    return (
        union_all(level_dfs)
        .groupBy(*key)
        .agg(F.collect_list("run").alias("runs"), longest_repeat)
    )


def _window_dtype(key: list[str]) -> np.dtype:
    return np.dtype(
        [
            ("name", "<u8"),
            *((field, "<i8") for field in key),
            ("start", "<i4"),
            ("state", "u1"),
        ]
    )


def _hash_initial_windows(
    key: list[str], length: int, n_buckets: int, texts: pa.RecordBatch
) -> Columns:
    hashed_chunks = (
        _hash_windows(chunk["text"], length)
        for chunk in iter_chunks([texts], "text", CHUNK_BYTES)
    )
    counts, hashes = map(np.concatenate, zip(*hashed_chunks))
    return _bucket_by_hash(texts.select(key), counts, 0, hashes, n_buckets)


def _hash_windows(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of windows in each text and the hash of each window."""
    words = Words.of(*flat_bytes(texts))
    counts = np.maximum(words.counts - length + 1, 0)
    return (
        counts,
        window_hashes(words.hashes(), length)[
            concat_ranges(words.offsets[:-1], counts)
        ],
    )


def _hash_longer_windows(
    key: list[str], shift: int, n_buckets: int, runs: pa.RecordBatch
) -> Columns:
    data, offsets = flat_bytes(runs["names"])
    half_hashes = data.view(np.uint64)
    counts = runs["n_windows"].to_numpy() - shift
    left_idx = concat_ranges(offsets[:-1] // 8, counts)
    hashes = mix(combine(half_hashes[left_idx], half_hashes[left_idx + shift]))
    return _bucket_by_hash(
        runs.select(key), counts, runs["start"].to_numpy(), hashes, n_buckets
    )


def _bucket_by_hash(
    doc_keys: pa.RecordBatch,
    counts: np.ndarray,
    starts: np.ndarray | int,
    hashes: np.ndarray,
    n_buckets: int,
) -> Columns:
    """Bucket windows by hash, or by document key if they already occur in an earlier document of this chunk.

    This limits skew: however frequent a window is, its hash bucket receives it from only one document per chunk.
    """
    key = doc_keys.schema.names
    windows = np.zeros(len(hashes), _window_dtype(key))
    windows["name"], windows["start"] = hashes, concat_ranges(starts, counts)
    for field in key:
        windows[field] = np.repeat(doc_keys[field].to_numpy(), counts)
    _update_window_states(windows)
    is_duplicate = windows["state"] == _SEEN_EARLIER
    return pack(
        windows,
        np.where(is_duplicate, _hash_document_keys(windows, key), hashes),
        n_buckets,
    )


def _filter_shared_windows(key: list[str], n_buckets: int, bucket: pa.Table) -> Columns:
    """Keep the bucket's windows that occur in multiple documents, and re-bucket them by document key."""
    windows = unpack(bucket, _window_dtype(key))
    _update_window_states(windows)
    shared = windows.compress(windows["state"] != _UNIQUE)
    return pack(shared, _hash_document_keys(shared, key), n_buckets)


def _hash_document_keys(windows: np.ndarray, key: list[str]) -> np.ndarray:
    return reduce(combine, (mix(windows[field].view(np.uint64)) for field in key))


def _update_window_states(windows: np.ndarray) -> None:
    """Update states in place by comparing the doc_ids of windows with the same hash. States never decrease."""
    hashes = np.ascontiguousarray(windows["name"])
    order = np.argsort(hashes)
    sizes = np.diff(run_offsets(hashes[order]))
    order, sizes = order[np.repeat(sizes > 1, sizes)], sizes[sizes > 1]
    doc_ids = windows["doc_id"][order]
    group_starts = np.cumsum(sizes) - sizes
    min_ids, max_ids = (
        np.repeat(ufunc.reduceat(doc_ids, group_starts), sizes)
        for ufunc in (np.minimum, np.maximum)
    )
    new_states = np.select(
        [doc_ids > min_ids, doc_ids < max_ids], [_SEEN_EARLIER, _SHARED], _UNIQUE
    )
    windows["state"][order] = np.maximum(windows["state"][order], new_states)


def _merge_into_runs(key: list[str], bucket: pa.Table) -> Columns:
    windows = unpack(bucket, _window_dtype(key))
    windows = windows.take(np.lexsort([windows[field] for field in ("start", *key)]))
    offsets = run_offsets(
        windows["start"] - np.arange(len(windows)), *(windows[field] for field in key)
    )
    return {
        **{field: windows[field][offsets[:-1]] for field in (*key, "start")},
        "n_windows": np.diff(offsets),
        "names": binary_column(windows["name"], offsets),
        "states": binary_column(windows["state"], offsets),
    }


def _remove_duplicate_runs(
    min_words: int, texts: pa.Array, runs: pa.ListArray
) -> Columns:
    data, offsets = flat_bytes(texts)
    words = Words.of(data, offsets)
    flat_runs = runs.flatten()
    doc_starts = np.repeat(
        words.offsets[:-1], runs.value_lengths().fill_null(0).to_numpy()
    )
    states, state_offsets = flat_bytes(flat_runs.field("states"))
    duplicate_starts = concat_ranges(
        doc_starts + flat_runs.field("start").to_numpy(), np.diff(state_offsets)
    )[states == _SEEN_EARLIER]
    starts, ends = merge_spans(
        duplicate_starts, duplicate_starts + min_words, words.offsets
    )
    deduped_texts = remove_spans(
        data, offsets, words.starts[starts], words.ends[ends - 1]
    ).view(pa.string())
    return {
        "text": pc.if_else(texts.is_valid(), deduped_texts, None),
        "n_words": words.counts,
        "n_removed": np.bincount(
            positions_to_rows(starts, words.offsets), ends - starts, len(texts)
        ).astype(np.int64),
        "removed_words": span_column(starts, ends, words.offsets),
    }

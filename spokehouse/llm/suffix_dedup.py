"""Exact substring deduplication using a bucketed suffix array.

The corpus does not fit on one machine, so each suffix must be shuffled with its bytes. To keep the shuffle small,
suffixes are partitioned by their *anchor* (minimizer): the minimum hash of the short windows in their first
`min_bytes`. Suffixes that share a prefix of that length have the same anchor, and adjacent suffixes usually do too, so
a *run* of them is shuffled as a single text segment.

Identical runs are counted and deduplicated before sorting. A run whose anchor occurs in no other run, and only once in
its own, cannot have a matching neighbour in the suffix array and skips the sort. All other suffixes are sorted by
`SuffixSorter`. If an anchor has too many runs for one task, they are repartitioned using longer anchors.

Repeated passages are detected with the same algorithm, applied to words instead of bytes.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from spokehouse.llm.arrays import (
    differs_from_previous,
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
from spokehouse.llm.difference_cover import PERIOD, SuffixSorter
from spokehouse.llm.symbols import ByteSymbols, Symbols, WordSymbols
from spokehouse.llm.tasks import (
    Columns,
    checkpoint_reliably,
    map_chunks,
    map_groups,
    replace_columns,
)
from spokehouse.operators.frames import sum_or_zero, union_all
from spokehouse.operators.lookup import lookup
from spokehouse.sources.scratch import release_materialized

# Target size of the text that one task suffix-sorts at a time.
GROUP_BYTES = 2**20

# Repartitioning costs another pass over the corpus, so an anchor only counts as skewed above this many groups' worth.
GROUPS_PER_ANCHOR = 4

# Periodic text has a single anchor throughout. It is split into runs of this many suffixes, most of them identical.
MAX_RUN_LENGTH = 1024

_SCAN_BYTES = {ByteSymbols: 2**16, WordSymbols: 2**18}
_LOCATION_SCHEMA = "start int, size int"
_RUN_SCHEMA = (
    f"{_LOCATION_SCHEMA}, anchor bigint, digest bigint, repeats_anchor boolean"
)
_SPANS_TYPE = "array<struct<start:bigint,end:bigint>>"


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 400,
    passthrough_cols: Sequence[str] = (),
    group_bytes: int = GROUP_BYTES,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove every substring of `min_bytes` bytes that also occurs elsewhere, in the same or another document.

    All occurrences are removed, including overlapping ones. Matches are computed on the original input and never cross
    document boundaries. Returns one row per row of `docs` (doc_id, text) with:

    - kept: the remaining UTF-8 bytes. This is binary because a removal can split a character;
    - n_bytes: the size of the input;
    - removed_bytes: the maximal removed spans, as start and end;
    - passages, only if `passage_words` is set: the maximal input byte spans covered by sequences of that many words
      that also occur elsewhere, ignoring whitespace differences. They do not affect what is removed, but also report
      repeats that are too short to remove or are spaced differently. This requires a second search of the corpus.

    Null text is treated as empty, and texts are never truncated. Rows with the same id and text count as one document
    and get the same result; rows that share only an id are separate documents. Rows with a null id are excluded from
    matching and left intact. Empty input returns an empty result.
    """
    if min_bytes < 2 * PERIOD:
        raise ValueError(f"min_bytes must be at least {2 * PERIOD}")
    if passage_words is not None and passage_words * WordSymbols.width < 2 * PERIOD:
        raise ValueError(
            f"passage_words must be at least {2 * PERIOD // WordSymbols.width}"
        )
    searches = {"removed_bytes": (ByteSymbols, min_bytes)}
    if passage_words is not None:
        searches["passages"] = (WordSymbols, passage_words)

    corpus = Corpus.of(docs, passthrough_cols)
    annotated = corpus.rows
    for name, (kind, length) in searches.items():
        span_dfs = list(_find_repeated_suffixes(corpus, kind, length, group_bytes))
        spans = F.collect_list(F.struct("start", "size")).alias(name)
        annotated = annotated.join(
            corpus.stored(union_all(span_dfs).groupBy(*corpus.key).agg(spans)),
            corpus.key,
            "left",
        )
        release_materialized(*span_dfs)

    schema = ", ".join(
        [
            "kept binary",
            "n_bytes bigint",
            *(f"{name} {_SPANS_TYPE}" for name in searches),
        ]
    )
    deduplicated = replace_columns(
        annotated, ["text", *searches], _remove_repeated_spans, schema
    )
    return select_outputs(
        deduplicated, ["doc_id", "kept", "n_bytes", *searches], passthrough_cols
    )


def _anchor_lengths(length: int) -> Iterator[int]:
    """Yield increasing anchor lengths, giving shorter runs. At the full `length`, only matches share an anchor."""
    slack = 3 * length // 4
    while slack:
        yield length - slack
        slack //= 4
    yield length


def _find_repeated_suffixes(
    corpus: Corpus, kind: type[Symbols], length: int, group_bytes: int
) -> Iterator[DataFrame]:
    """Yield materialized DataFrames of byte spans (start, size) that together cover all repeats of `length` symbols."""
    span_cols = [*corpus.key, "start", "size"]
    pieces = corpus.texts().withColumn("start", F.lit(0))
    for anchor_length in _anchor_lengths(length):
        find_runs = partial(_find_runs, corpus.key, kind, length, anchor_length)
        schema = f"{corpus.key_schema}, {_RUN_SCHEMA}"
        runs = checkpoint_reliably(
            map_chunks(pieces, find_runs, schema, chunk_bytes=_SCAN_BYTES[kind])
        )
        # Identical runs are interchangeable, so any occurrence can be the representative.
        first_values = (
            F.first(name).alias(name) for name in (*span_cols, "repeats_anchor")
        )
        distinct_runs = corpus.stored(
            runs.groupBy("anchor", "digest").agg(
                F.count("*").alias("copies"), *first_values
            )
        )
        yield corpus.stored(
            runs.join(
                distinct_runs.filter("copies > 1"), ["anchor", "digest"], "left_semi"
            ).select(*span_cols)
        )

        size = F.col("size")
        candidates = corpus.stored(_find_candidate_runs(distinct_runs))
        release_materialized(runs, distinct_runs)
        is_skewed = (F.col("anchor_size") > GROUPS_PER_ANCHOR * group_bytes) & F.lit(
            anchor_length < length
        )
        n_bytes, n_skewed = candidates.agg(
            sum_or_zero(F.when(~is_skewed, size)), F.count_if(is_skewed)
        ).first()

        group = F.pmod(
            F.xxhash64("anchor"), F.lit(corpus.groups_for(n_bytes, group_bytes))
        )
        bucketed = (
            _with_text(candidates.filter(~is_skewed), corpus)
            .withColumn("group", group)
            .drop("anchor")
        )
        find_repeats = partial(_find_group_repeats, corpus.key, kind, length)
        yield checkpoint_reliably(
            map_groups(
                bucketed,
                ["group"],
                find_repeats,
                f"{corpus.key_schema}, {_LOCATION_SCHEMA}",
            )
        )
        if not n_skewed:
            return
        pieces = _with_text(candidates.filter(is_skewed), corpus)


def _find_candidate_runs(distinct_runs: DataFrame) -> DataFrame:
    """Return the runs of anchors that may still contain undetected repeats, with the total size per anchor."""
    may_repeat = (F.count("*") > 1) | F.bool_or("repeats_anchor")
    anchors = distinct_runs.groupBy("anchor").agg(
        F.sum("size").alias("anchor_size"),
        (may_repeat & (F.min("copies") == 1)).alias("is_contested"),
    )
    candidate_anchors = anchors.filter("is_contested").drop("is_contested")
    return lookup(
        distinct_runs.drop("digest", "copies", "repeats_anchor"),
        candidate_anchors,
        "anchor",
    )


def _with_text(runs: DataFrame, corpus: Corpus) -> DataFrame:
    """Join runs to the corpus and return the key, start, anchor and text bytes of each run."""
    runs_by_doc = runs.groupBy(*corpus.key).agg(
        F.collect_list(F.struct("start", "size", "anchor")).alias("runs")
    )
    docs = corpus.texts().withColumn("text", F.col("text").cast("binary"))
    joined = docs.join(runs_by_doc, corpus.key).select(
        *corpus.key, "text", F.inline("runs")
    )
    run_text = F.col("text").substr(F.col("start") + 1, F.col("size"))
    return joined.select(*corpus.key, "start", "anchor", run_text.alias("text"))


def _find_runs(
    key: list[str],
    kind: type[Symbols],
    length: int,
    anchor_length: int,
    pieces: pa.RecordBatch,
) -> Columns:
    symbols = kind(pieces["text"])
    data, offsets = symbols.values, symbols.offsets
    n_windows = length - anchor_length + 1
    hashes = symbols.window_hashes(anchor_length)
    anchors = _sliding_minimum(hashes, n_windows)

    # A run ends where the anchor changes or fewer than `length` symbols remain in the segment.
    limits = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    boundaries = np.unique(
        np.concatenate(
            [np.flatnonzero(differs_from_previous(anchors)), offsets, limits]
        )
    )
    is_run = boundaries[:-1] < limits[positions_to_rows(boundaries[:-1], offsets)]
    starts = boundaries[:-1][is_run]
    ends = boundaries[1:][is_run]
    n_splits = -((starts - ends) // MAX_RUN_LENGTH)
    starts = np.repeat(starts, n_splits) + MAX_RUN_LENGTH * concat_ranges(0, n_splits)
    ends = np.minimum(np.repeat(ends, n_splits), starts + MAX_RUN_LENGTH)

    anchors, spans = anchors[starts], list(zip(starts.tolist(), ends.tolist()))
    digests = [
        xxh3_64_intdigest(data[start : end + length - 1]) for start, end in spans
    ]
    anchor_counts = [
        np.count_nonzero(hashes[start : end + n_windows - 1] == anchor)
        for (start, end), anchor in zip(spans, anchors)
    ]
    return {
        **_to_byte_spans(key, pieces, symbols, starts, ends + length - 1),
        "anchor": anchors.view(np.int64),
        "digest": np.array(digests, np.uint64).view(np.int64),
        "repeats_anchor": np.array(anchor_counts) > 1,
    }


def _sliding_minimum(values: np.ndarray, length: int) -> np.ndarray:
    window_size = 1
    while window_size < length:
        shift = min(window_size, length - window_size)
        values = np.minimum(values[:-shift], values[shift:])
        window_size = window_size + shift
    return values


def _find_group_repeats(
    key: list[str], kind: type[Symbols], length: int, runs: pa.Table
) -> Columns:
    """Return the document spans where a suffix shares its first `length` symbols with a suffix array neighbour."""
    symbols = kind(runs["text"])
    offsets, width = symbols.offsets, symbols.width
    sorter = SuffixSorter(symbols.values.view(np.uint8))
    is_repeated = np.zeros(len(symbols.values), bool)
    for suffixes in sorter.sorted_buckets(
        width * concat_ranges(offsets[:-1], np.diff(offsets) - length + 1)
    ):
        matches = sorter.agree(suffixes[:-1], suffixes[1:], width * length)
        is_repeated[suffixes[matches] // width] = is_repeated[
            suffixes[matches + 1] // width
        ] = True
    repeat_positions = np.flatnonzero(is_repeated)
    span_offsets = run_offsets(repeat_positions - np.arange(len(repeat_positions)))
    starts = repeat_positions[span_offsets[:-1]]
    return _to_byte_spans(
        key, runs, symbols, starts, starts + np.diff(span_offsets) + length - 1
    )


def _to_byte_spans(
    key: list[str],
    pieces: pa.RecordBatch | pa.Table,
    symbols: Symbols,
    starts: np.ndarray,
    ends: np.ndarray,
) -> Columns:
    """Convert symbol spans in `pieces` to a document key, a byte offset in that document and a size in bytes."""
    row_indices = positions_to_rows(starts, symbols.offsets)
    starts, ends = symbols.in_bytes(starts, ends)
    return {
        **{field: pieces[field].take(row_indices) for field in key},
        "start": pieces["start"].to_numpy()[row_indices]
        + starts
        - symbols.byte_offsets[row_indices],
        "size": ends - starts,
    }


def _remove_repeated_spans(
    texts: pa.Array, repeats: pa.ListArray, passages: pa.ListArray | None = None
) -> Columns:
    data, offsets = flat_bytes(texts)
    starts, ends = _maximal_spans(repeats, offsets)
    columns = {
        "kept": remove_spans(data, offsets, starts, ends),
        "n_bytes": np.diff(offsets),
        "removed_bytes": span_column(starts, ends, offsets),
    }
    if passages is not None:
        columns["passages"] = span_column(*_maximal_spans(passages, offsets), offsets)
    return columns


def _maximal_spans(
    spans: pa.ListArray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    flat = spans.flatten()
    starts = (
        np.repeat(offsets[:-1], spans.value_lengths().fill_null(0).to_numpy())
        + flat.field("start").to_numpy()
    )
    return merge_spans(starts, starts + flat.field("size").to_numpy(), offsets)

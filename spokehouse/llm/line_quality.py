"""Quality rules: per-document metrics and removal of boilerplate lines shared by many documents of a host.

Everything here is a DataFrame expression. Lines are counted by shuffling only their hashes, and each count is
partially aggregated before its shuffle, so even a host or line covering a third of the documents causes no task skew.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.columns import (
    WORD_PATTERN,
    let,
    select_inputs,
    normalize_whitespace,
    select_outputs,
)
from spokehouse.llm.sieve import bloom_filtered_lookup
from spokehouse.llm.tasks import checkpoint_reliably
from spokehouse.operators.frames import record
from spokehouse.operators.lookup import lookup
from spokehouse.sources.scratch import release_materialized

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
VERDICT_COLUMNS = ("base_failed", "kept", "n_frequent_lines", "n_words_left")

# Enough bits for any array index.
_POSITION_BITS = 31


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for detecting boilerplate lines and rejecting documents.

    A line is *frequent* if it appears in over `max_documents` of its host's documents and over `max_host_percent` of
    them. A document fails the base checks if it has fewer than `min_words` words, or over `max_repeat_percent` of its
    words are in repeated trigrams. It is *too short after cleaning* if removing its frequent lines leaves fewer than
    `min_words` words, or under `min_left_percent` of the original count.
    """

    max_documents: int = 5
    max_host_percent: float = 1.0
    min_words: int = 50
    max_repeat_percent: int = 50
    min_left_percent: int = 50


def evaluate_quality(
    docs: DataFrame,
    host_col: str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Compute metrics, remove frequent lines and run quality checks for each row of `docs` (doc_id, text, `host_col`).

    Words are delimited by ASCII whitespace. Line comparison ignores case, spacing and numeric values. Each output row
    has doc_id and:

    - text: the input with its frequent lines removed;
    - n_words, word_chars, n_symbols: counts of words, characters in words, and characters among `#*$%&|<>`;
    - n_dup_lines: the number of non-blank lines that duplicate an earlier line;
    - n_repeat_words: the number of words covered by a trigram that occurs more than once in the text;
    - base_failed: whether it fails the base checks;
    - kept: whether it passes the base checks and is not too short after cleaning;
    - n_frequent_lines, n_words_left: counts of removed lines and remaining words.

    Rows with the same host and text count as one document, so duplicates do not turn their own lines into boilerplate
    and all get the same result, whether their ids are distinct, duplicated or null. A null host is treated like any
    other. A null text stays null and, like an empty one, has all-zero metrics and fails. Texts are never truncated.
    Empty input returns an empty result.
    """
    rows = select_inputs(
        docs, carry, doc_id="bigint", text="string", **{host_col: "string"}
    )
    rows = rows.withColumn("host_key", F.xxhash64(host_col)).drop(host_col)
    rows = rows.withColumn("document", F.xxhash64("host_key", "text"))
    rows = bloom_filtered_lookup(
        rows, _find_frequent_lines(rows, thresholds), "document", "left"
    )

    text = F.coalesce("text", F.lit(""))
    with_metrics = rows.select(
        "*",
        F.inline(
            F.array(
                let(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), _word_metrics)
            )
        ),
    )
    n_words = F.col("n_words")
    n_words_left = F.col("n_words") - F.coalesce("removed_words", F.lit(0))
    base_failed = (n_words < thresholds.min_words) | (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    is_too_short = (n_words_left < thresholds.min_words) | (
        100 * n_words_left < thresholds.min_left_percent * n_words
    )
    evaluated = with_metrics.withColumns(
        {
            "text": F.when(F.isnull("removed_lines"), F.col("text")).otherwise(
                _remove_lines(F.col("removed_lines"))
            ),
            "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("bigint"),
            "n_dup_lines": _count_duplicate_lines(text).cast("bigint"),
            "base_failed": base_failed,
            "kept": ~base_failed & ~is_too_short,
            "n_frequent_lines": F.coalesce(
                F.array_size("removed_lines"), F.lit(0)
            ).cast("bigint"),
            "n_words_left": n_words_left,
        }
    )
    return select_outputs(
        evaluated, ["doc_id", "text", *METRIC_COLUMNS, *VERDICT_COLUMNS], carry
    )


def normalize_line(line: Column) -> Column:
    """Lowercase a line, collapse its whitespace and replace each run of digits with 0."""
    return F.regexp_replace(normalize_whitespace(F.lower(line)), r"[0-9]+", "0")


def _find_frequent_lines(rows: DataFrame, thresholds: QualityThresholds) -> DataFrame:
    """Return the positions and total word count of the frequent lines in each `document` that has any."""
    exploded = rows.select(
        "host_key",
        "document",
        F.posexplode(F.split("text", "\n")).alias("place", "line"),
    )
    line_stats = let(
        normalize_line(F.col("line")),
        lambda line: record(
            line_key=F.xxhash64("host_key", line),
            n_words=F.when(
                line != "",
                F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "))) + 1,
            ),
        ),
    )
    lines = exploded.select(
        "host_key", "document", "place", F.inline(F.array(line_stats))
    )
    lines = checkpoint_reliably(lines.filter(F.isnotnull("n_words")))

    docs_per_host = lines.groupBy("host_key").agg(
        F.count_distinct("document").alias("in_host")
    )
    docs_per_line = lines.groupBy("host_key", "line_key").agg(
        F.count_distinct("document").alias("with_line")
    )
    candidates = lookup(
        docs_per_line.filter(F.col("with_line") > thresholds.max_documents),
        docs_per_host,
        "host_key",
    )
    frequent = candidates.filter(
        100 * F.col("with_line") > thresholds.max_host_percent * F.col("in_host")
    )
    frequent = checkpoint_reliably(frequent.select("line_key"))

    removed_lines = (
        lookup(lines, frequent, "line_key", "left_semi")
        .select("document", "place", "n_words")
        .distinct()
    )
    aggregations = F.collect_list("place").alias("removed_lines"), F.sum(
        "n_words"
    ).alias("removed_words")
    removals = checkpoint_reliably(removed_lines.groupBy("document").agg(*aggregations))
    release_materialized(lines, frequent)
    return removals


def _remove_lines(positions: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        remaining_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), positions
        )
        return F.array_join(
            F.transform(remaining_positions, lambda pos: lines[pos]), "\n"
        )

    return let(F.split("text", "\n"), join_remaining)


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\v\f\r")) != ""
    )
    return let(
        lines, lambda non_blank: F.size(non_blank) - F.size(F.array_distinct(non_blank))
    )


def _word_metrics(words: Column) -> Column:
    n_repeat_words = F.when(
        F.size(words) > 3, _count_words_in_repeated_windows(words)
    ).otherwise(0)
    return record(
        n_words=F.size(words).cast("bigint"),
        word_chars=F.length(F.array_join(words, "")).cast("bigint"),
        n_repeat_words=n_repeat_words.cast("bigint"),
    )


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by repeated trigrams, in O(n log n) and without a shuffle.

    Sorting makes equal trigrams adjacent. They are first sorted as integers, with a hash in the high bits and the
    position in the low bits. Only those that share a hash are sorted again by their text, so the count is exact.
    """

    def get_trigram(pos: Column) -> list[Column]:
        return [words[pos], words[pos + 1], words[pos + 2]]

    def encode_sort_key(pos: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_trigram(pos)), _POSITION_BITS).bitwiseOR(pos)

    def decode_sort_key(key: Column) -> Column:
        pos = key.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return record(window=F.concat_ws(" ", *get_trigram(pos)), place=pos)

    sort_keys = F.transform(F.sequence(F.lit(0), F.size(words) - 3), encode_sort_key)
    candidates = _find_duplicates_by_key(
        sort_keys, lambda key: F.shiftright(key, _POSITION_BITS)
    )
    repeats = _find_duplicates_by_key(
        F.transform(candidates, decode_sort_key), lambda candidate: candidate["window"]
    )
    covered_positions = F.transform(
        repeats,
        lambda repeat: F.array(*(repeat["place"] + offset for offset in range(3))),
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))


def _find_duplicates_by_key(
    items: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Return the items that share a key with another, once each. `key_fn` must extract the leading sort key."""

    def filter_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return key_fn(item).isin(
                key_fn(F.get(sorted_items, i - 1)), key_fn(F.get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return let(F.sort_array(items), filter_duplicates)

from collections import defaultdict
from hashlib import sha256
from itertools import islice

import numpy as np
import pyarrow as pa
import pytest

from spokehouse.llm.packing import pack, unpack
from spokehouse.llm.queries import repeated_passages
from spokehouse.llm.substring_dedup import remove_repeated_passages, window_lengths
from tests.llm.corpora import (
    assert_rows_equal,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    table,
    words_of,
)


def brute_force_dedup(rows, window_size=13):
    """Deduplicate by brute force, yielding each row's ID, original words and retained words."""
    documents = [(doc_id, words_of(text)) for doc_id, text in rows]
    doc_ids_by_ngram = defaultdict(set)
    for doc_id, words in documents:
        for start in range(len(words) - window_size + 1 if doc_id is not None else 0):
            doc_ids_by_ngram[tuple(words[start : start + window_size])].add(doc_id)
    for doc_id, words in documents:
        starts = range(len(words) - window_size + 1 if doc_id is not None else 0)
        duplicate_starts = [
            start
            for start in starts
            if min(doc_ids_by_ngram[tuple(words[start : start + window_size])]) < doc_id
        ]
        removed_indices = {
            start + offset
            for start in duplicate_starts
            for offset in range(window_size)
        }
        yield doc_id, words, [
            word for i, word in enumerate(words) if i not in removed_indices
        ]


def test_window_lengths_double_and_include_min_length():
    assert list(islice(window_lengths(13), 4)) == [7, 13, 26, 52]
    assert list(window_lengths(50, 100)) == [7, 13, 25, 50, 100]


@pytest.mark.parametrize("count", [0, 1, 1000])
def test_pack_round_trips_and_buckets_records_by_key(count):
    records = np.zeros(count, [("name", "<u8"), ("state", "u1")])
    records["name"] = np.random.default_rng(0).integers(2**63, size=count)
    packed = pa.table(pack(records, records["name"], 7))
    assert sorted(unpack(packed, records.dtype).tolist()) == sorted(records.tolist())
    for i, bucket in enumerate(packed["bucket"].to_pylist()):
        assert set(unpack(packed.slice(i, 1), records.dtype)["name"] % 7) == {bucket}


def test_edge_cases_match_brute_force(spark):
    results = remove_repeated_passages(
        table(spark, make_edge_case_rows()), max_words=13, carry=["runs", "n_words"]
    ).collect()
    expected = [
        (doc_id, len(words), len(words) - len(retained), retained)
        for doc_id, words, retained in brute_force_dedup(make_edge_case_rows())
    ]
    actual = [
        (row.doc_id, row.n_words, row.n_removed, words_of(row.text)) for row in results
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert all(
        (row.doc_id, row.text) in make_edge_case_rows()
        for row in results
        if not row.n_removed
    )
    assert {row.runs for row in results} == {"clash"}


def test_reports_removed_spans_and_longest_repeat(spark):
    shared_words = generate_text(1, 30).split()
    rows = [
        (1, " ".join(shared_words)),
        (2, f"a\n{' '.join(shared_words)}\nb"),
        (3, " ".join(shared_words[:12])),
        (4, generate_text(1, 13)),
    ]
    results = remove_repeated_passages(table(spark, rows)).orderBy("doc_id").collect()
    assert [row.longest_repeat for row in results] == [26, 26, 0, 13]
    assert [row.removed_words for row in results] == [[], [(1, 31)], [], [(0, 13)]]
    assert results[1].text == "a\n\nb"


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(table(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_dir):
    expected = [
        (
            doc_id,
            len(words),
            len(words) - len(retained),
            sha256(" ".join(retained).encode()).hexdigest(),
        )
        for doc_id, words, retained in brute_force_dedup(read_sample_rows(sample_dir))
    ]
    assert_rows_equal(
        repeated_passages(spark, sample_dir).drop("longest_repeat"), expected
    )

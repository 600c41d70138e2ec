import re
from collections import Counter
from hashlib import sha256
from string import ascii_letters

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokehouse.llm.difference_cover import COVER, PERIOD, SuffixSorter
from spokehouse.llm.queries import repeated_bytes
from spokehouse.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import (
    assert_rows_equal,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    table,
)

FRAGMENTS = [b"\0", b"a", b"ab" * 20, b"\xff", b"\0" * 37, bytes(range(70))]


def brute_force(rows, min_bytes=400):
    """Yield each row's ID, retained bytes, original size and removed spans."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    documents = {(doc_id, data) for doc_id, data in texts if doc_id is not None}
    counts = Counter(
        hash(data[i : i + min_bytes])
        for _, data in documents
        for i in range(len(data) - min_bytes + 1)
    )
    for doc_id, data in texts:
        is_removed = bytearray(len(data))
        for i in range(len(data) - min_bytes + 1 if doc_id is not None else 0):
            if counts[hash(data[i : i + min_bytes])] > 1:
                is_removed[i : i + min_bytes] = b"\1" * min_bytes
        retained = bytes(byte for byte, removed in zip(data, is_removed) if not removed)
        yield doc_id, retained, len(data), [
            match.span() for match in re.finditer(b"\1+", is_removed)
        ]


def assert_matches_brute_force(result_df, rows, min_bytes=400):
    actual = [
        (doc_id, bytes(retained), size, list(map(tuple, spans)))
        for doc_id, retained, size, spans in result_df.collect()
    ]
    assert sorted(actual, key=repr) == sorted(brute_force(rows, min_bytes), key=repr)


def brute_force_passages(rows, min_words=51):
    """Yield each row's maximal byte spans covered by repeated n-grams of `min_words` words."""

    def get_ngrams(data):
        words = data.split()
        return [
            tuple(words[i : i + min_words]) for i in range(len(words) - min_words + 1)
        ]

    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        ngram
        for doc_id, data in set(texts)
        if doc_id is not None
        for ngram in get_ngrams(data)
    )
    for doc_id, data in texts:
        words, is_covered = list(re.finditer(rb"[^\x20\x09-\x0D]+", data)), bytearray(
            len(data)
        )
        for i, ngram in enumerate(get_ngrams(data) if doc_id is not None else []):
            if counts[ngram] > 1:
                start = words[i].start()
                end = words[i + min_words - 1].end()
                is_covered[start:end] = b"\1" * (end - start)
        yield [match.span() for match in re.finditer(b"\1+", is_covered)]


def assert_passages_match_brute_force(result_df, rows, min_words=51):
    actual = [
        (row.doc_id, list(map(tuple, row.passages))) for row in result_df.collect()
    ]
    expected = [
        (doc_id, spans)
        for (doc_id, _), spans in zip(rows, brute_force_passages(rows, min_words))
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_difference_cover_generates_all_residues():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS), min_size=1, max_size=30),
    st.integers(2 * PERIOD, 200),
)
def test_sorted_buckets_concatenate_to_suffix_array(fragments, length):
    text = b"".join(fragments)
    sorter = SuffixSorter(np.frombuffer(text, np.uint8))
    suffix_array = np.concatenate(
        list(sorter.sorted_buckets(np.arange(len(text)), bucket_size=100))
    )
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )

    suffix_array = suffix_array[suffix_array + length <= len(text)]
    match_indices = [
        i
        for i, (a, b) in enumerate(zip(suffix_array, suffix_array[1:]))
        if text[a : a + length] == text[b : b + length]
    ]
    assert (
        sorter.agree(suffix_array[:-1], suffix_array[1:], length).tolist()
        == match_indices
    )


def test_edge_cases_match_brute_force(spark):
    line = generate_text(30, 120).encode("ascii", "ignore").decode()
    boundary_rows = [
        (30, line),
        (31, f"<{line[:399]}>"),
        (32, f"<{line[150:550]}>"),
        (33, "q" * 400),
        (34, "r" * 401),
    ]
    cross_document_rows = [(35, line[:200]), (36, line[200:400])]
    rows = make_edge_case_rows() + boundary_rows + cross_document_rows
    assert_matches_brute_force(remove_repeated_bytes(table(spark, rows)), rows)


def test_skewed_byte_anchor_is_repartitioned(spark):
    rows = [
        (
            n,
            f"{generate_text(100 + n, 20)} {generate_text(1, 10 + n % 9)} {generate_text(200 + n % 40, 20)}",
        )
        for n in range(80)
    ]
    assert_matches_brute_force(
        remove_repeated_bytes(table(spark, rows), 100, group_bytes=375), rows, 100
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(table(spark, [])).collect() == []


def test_rejects_min_bytes_below_two_periods(spark):
    with pytest.raises(ValueError):
        remove_repeated_bytes(table(spark, []), min_bytes=10)


def test_query_matches_brute_force(spark, sample_dir):
    rows = read_sample_rows(sample_dir)
    passage_byte_counts = [
        sum(end - start for start, end in spans) for spans in brute_force_passages(rows)
    ]
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            sha256(retained).hexdigest(),
            n_passage_bytes,
        )
        for (doc_id, retained, size, spans), n_passage_bytes in zip(
            brute_force(rows), passage_byte_counts
        )
    ]
    assert_rows_equal(repeated_bytes(spark, sample_dir), expected)


def test_removal_threshold_uses_byte_length_not_word_count(spark, tmp_path):
    rows, expected = [], []
    for seed, size in enumerate([300, 399, 400, 401, 900]):
        passage = " ".join(f"{seed}w{i}" for i in range(60)).ljust(size, "s")
        for doc_id, (separator, middle) in enumerate(
            [("\n", passage), ("\t", passage), (" ", "")], 3 * seed
        ):
            text = separator.join(
                [
                    generate_text(100 + doc_id, 80),
                    middle,
                    generate_text(200 + doc_id, 80),
                ]
            )
            rows.append((doc_id, text))
            expected.append(
                (doc_id, len(text.encode()), len(middle) if size >= 400 else 0)
            )
    table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows_equal(
        repeated_bytes(spark, str(tmp_path)).select("doc_id", "n_bytes", "n_removed"),
        expected,
    )


def test_reports_passages_over_fifty_words_even_if_no_bytes_are_removed(
    spark, tmp_path
):
    fifty_words = " ".join(f"w{i}" for i in range(50))
    shortest_passage = " ".join(ascii_letters[:51])
    long_passage = generate_text(1, 120)
    pairs = [
        (fifty_words, fifty_words),
        (shortest_passage, shortest_passage),
        (long_passage, long_passage.replace(" ", "\r\n")),
        ("", ""),
    ]
    rows, expected = [], []
    for doc_id, passage in enumerate(passage for pair in pairs for passage in pair):
        rows.append(
            (
                doc_id,
                f"{generate_text(100 + doc_id, 80)} {passage} {generate_text(200 + doc_id, 80)}",
            )
        )
        expected.append(
            (doc_id, 0, 0 if passage == fifty_words else len(passage.encode()))
        )
    table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows_equal(
        repeated_bytes(spark, str(tmp_path)).select(
            "doc_id", "n_removed", "n_passage_bytes"
        ),
        expected,
    )


def test_edge_case_passages_match_brute_force_without_affecting_removal(spark):
    words = generate_text(30, 60).split()
    cross_document_rows = [
        (30, " ".join(words)),
        (31, " ".join(words[:30]) + " "),
        (32, " ".join(words[30:])),
    ]
    rows = (
        make_edge_case_rows() + cross_document_rows + [(33, "q " * 51), (34, "r " * 52)]
    )
    result_df = remove_repeated_bytes(table(spark, rows), passage_words=51)
    assert_passages_match_brute_force(result_df, rows)
    assert_matches_brute_force(result_df.drop("passages"), rows)


def test_skewed_word_anchor_is_repartitioned(spark):
    rows = [
        (
            n,
            f"{generate_text(100 + n, 20)} {generate_text(1, 10 + n % 9)} {generate_text(200 + n % 40, 20)}",
        )
        for n in range(80)
    ]
    result_df = remove_repeated_bytes(
        table(spark, rows), 1000, group_bytes=375, passage_words=16
    )
    assert_passages_match_brute_force(result_df, rows, 16)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, " \n")]])
def test_input_without_words_has_no_passages(spark, rows):
    assert_passages_match_brute_force(
        remove_repeated_bytes(table(spark, rows), passage_words=51), rows
    )


def test_rejects_passage_words_below_two_periods(spark):
    with pytest.raises(ValueError):
        remove_repeated_bytes(table(spark, []), passage_words=7)

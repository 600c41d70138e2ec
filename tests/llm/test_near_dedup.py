from itertools import combinations

import numpy as np
import pyarrow as pa

from spokehouse.llm.minhash import MinHash
from spokehouse.llm.near_dedup import near_duplicate_groups
from spokehouse.llm.queries import near_duplicates
from tests.llm.corpora import (
    assert_rows_equal,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    table,
    words_of,
)


def shingles(text):
    words = [word.encode().lower() for word in words_of(text)]
    return (
        {hash(tuple(words[i : i + 5])) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force(rows, threshold_pct):
    shingle_sets = [(doc_id, shingles(text)) for doc_id, text in rows]
    groups = {doc_id: {doc_id} for doc_id, _ in shingle_sets}
    for (id_a, a), (id_b, b) in combinations(
        [row for row in shingle_sets if row[0] is not None and row[1]], 2
    ):
        if 100 * min(len(a), len(b)) >= threshold_pct * max(
            len(a), len(b)
        ) and not a.isdisjoint(b):
            if 100 * len(a & b) >= threshold_pct * len(a | b):
                merged = groups[id_a] | groups[id_b]
                groups.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(doc_shingles), min(groups[doc_id]), min(groups[doc_id]) == doc_id)
        for doc_id, doc_shingles in shingle_sets
    ]


def test_corrected_jaccard_estimate_is_unbiased():
    minhash, errors = MinHash(), []
    for seed in range(200):
        pair = [
            generate_text(seed, 200),
            apply_random_edits(generate_text(seed, 200), seed, seed % 40),
        ]
        planes = minhash.bit_planes(minhash.sign(pa.array(pair))["bits"])
        a, b = map(shingles, pair)
        errors.append(
            minhash.estimate(planes[0], planes[1:])[0] - len(a & b) / len(a | b)
        )
    assert abs(np.mean(errors)) < 0.015 and np.std(errors) < 0.07


def test_edge_cases_match_brute_force(spark):
    # Sharing 80 of 100 shingles meets the similarity threshold exactly; 79 falls below it.
    boundary_rows = [
        (40, generate_text(40, 104)),
        (41, generate_text(40, 84)),
        (42, generate_text(42, 104)),
        (43, generate_text(42, 83)),
    ]
    transitive_rows = [
        (
            50 + step,
            " ".join(generate_text(50, 400).split()[10 * step : 10 * step + 150]),
        )
        for step in range(12)
    ]
    rows = make_edge_case_rows() + boundary_rows + transitive_rows
    assert_rows_equal(near_duplicate_groups(table(spark, rows)), brute_force(rows, 80))


def test_finds_duplicates_across_blocks_of_large_bucket(spark):
    base = generate_text(1, 200)
    near_duplicate_rows = [
        (n, apply_random_edits(base, n, 1 + n % 5)) for n in range(60)
    ]
    shared_prefix_rows = [
        (100 + n, f"{base} {generate_text(100 + n, 70)}") for n in range(40)
    ]
    shared_prefix_pairs = [
        (200 + n, apply_random_edits(f"{base} {generate_text(200 + n // 2, 70)}", n, 1))
        for n in range(20)
    ]
    rows = near_duplicate_rows + shared_prefix_rows + shared_prefix_pairs
    assert_rows_equal(
        near_duplicate_groups(table(spark, rows), block_documents=8),
        brute_force(rows, 80),
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(table(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_dir):
    assert_rows_equal(
        near_duplicates(spark, sample_dir),
        brute_force(read_sample_rows(sample_dir), 85),
    )

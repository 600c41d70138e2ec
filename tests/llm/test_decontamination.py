import random
import re
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from spokehouse.llm.decontamination import (
    LeakCriteria,
    _ItemIndex,
    find_benchmark_leaks,
)
from spokehouse.llm.queries import benchmark_leaks
from spokehouse.llm.simhash import HammingIndex, SlidingSimHash
from tests.llm.corpora import (
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    table,
)

ITEM_COLUMNS = ("item_id", "text")


def leaks(spark, rows, items, **options):
    return find_benchmark_leaks(
        table(spark, rows), table(spark, items, ITEM_COLUMNS), **options
    ).collect()


def brute_force(rows, items, criteria=LeakCriteria()):
    """Yield each item's best match in each text by checking every offset. Texts must be lowercase and single-spaced."""

    def shingles(words):
        return set(zip(*(words[shift:] for shift in range(criteria.shingle_words))))

    def weight(shingle_set):
        return sum(len(word) for shingle in shingle_set for word in shingle)

    def find_matches(words, item):
        for offset in range(1 - len(item), len(words)):
            start_idx = max(offset, 0)
            window = words[start_idx : offset + len(item)]
            start = sum(len(word) + 1 for word in words[:start_idx])
            similarity = weight(shingles(window) & shingles(item)) / weight(
                shingles(window) | shingles(item)
            )
            if similarity >= criteria.min_similarity:
                yield start, start + len(b" ".join(window)), similarity

    for doc_id, text in rows:
        for item_id, item in items:
            if matches := list(
                find_matches(text.encode().split(), item.encode().split())
            ):
                yield doc_id, item_id, *max(matches, key=lambda match: match[-1])


@pytest.mark.parametrize("size", [1, 14, 63, 64, 300])
def test_sliding_simhash_matches_per_window_fingerprints(size):
    rng = np.random.default_rng(size)
    hashes = rng.integers(2**64, size=900, dtype=np.uint64)
    weights = rng.integers(1, 3, size=900)
    hashes[500:], weights[500:] = hashes[500], 2
    votes = (
        2 * np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).astype(int) - 1
    ) * weights[:, None]
    expected = [
        np.packbits(votes[i : i + size].sum(axis=0) >= 0).view(np.uint64)[0]
        for i in range(901 - size)
    ]
    assert (
        SlidingSimHash(hashes, weights, 2 * size)
        .fingerprints(np.arange(901 - size), size)
        .tolist()
        == expected
    )


@pytest.mark.parametrize("radius", [0, 3, 7, 11])
def test_hamming_index_finds_all_matches_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(2**64, size=300, dtype=np.uint64)
    queries = np.tile(fingerprints, 10) ^ np.packbits(
        rng.random(64 * 3000) < radius / 64
    ).view(np.uint64)
    expected = zip(
        *np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    )
    assert set(zip(*HammingIndex(fingerprints, radius).search(queries))) == set(
        expected
    )


def test_finds_items_of_any_length_in_any_block(spark):
    items = [
        (length, generate_text(1000 + length, length))
        for length in (5, 14, 15, 37, 59, 64, 400)
    ]
    rows = [
        (
            length,
            f"{generate_text(length, 30)} {text} {generate_text(length + 1, length % 2 * 9)}",
        )
        for length, text in items
    ]
    for row in leaks(spark, rows, items, block_bytes=3000):
        ((item_id, start, end, similarity),) = row.leaks
        assert (item_id, similarity) == (row.doc_id, 1.0)
        assert dict(rows)[item_id].encode()[start:end].decode() == dict(items)[item_id]


def test_detects_minor_edits_but_not_reordered_words(spark):
    item = generate_text(1000, 60).replace("ß", "s")
    rows = [
        (seed, f"{generate_text(seed, 20)} {apply_random_edits(item, seed, 1)}")
        for seed in range(40)
    ]
    rows += [
        (40, f"İ “{item.upper().replace(' ', ',  ')}”"),
        (41, " ".join(sorted(item.split()))),
    ]
    rows += [(42, " ".join(item.split()[:30])), (43, " ".join(item.split()[30:]))]
    contaminated_ids = {
        row.doc_id for row in leaks(spark, rows, [(1, item)]) if row.contaminated
    }
    assert len(contaminated_ids & set(range(40))) >= 38 and contaminated_ids - set(
        range(40)
    ) == {40}


def test_edited_and_truncated_items_match_brute_force(spark):
    items = [
        (length, generate_text(2000 + length, length))
        for length in (15, 18, 22, 25, 33, 45, 60)
    ]
    texts = []
    for length, item in items:
        words, offset = item.split(), length // 5
        variants = [
            apply_random_edits(item, seed, n_edits)
            for seed in range(3)
            for n_edits in (1, 2, 4)
        ]
        variants += map(
            " ".join,
            (
                words[offset:],
                words[:-offset],
                words[: -2 * offset],
                words[:offset] + words[offset + 2 :],
            ),
        )
        variants.append(" ".join([*words[:offset], "inserted", *words[offset:]]))
        texts += variants + [
            f"{generate_text(n, 7 + n)} {variant} {generate_text(50 + n, 9)}"
            for n, variant in enumerate(variants)
        ]
    rows = list(enumerate(texts))
    expected = sorted(brute_force(rows, items))
    assert len(rows) / 2 < len(expected) < len(rows)
    assert (
        sorted(
            (row.doc_id, *leak)
            for row in leaks(spark, rows, items)
            for leak in row.leaks
        )
        == expected
    )


@pytest.mark.parametrize(
    ("min_similarity", "shingle_words"), [(0.2, 4), (0.5, 3), (0.7, 2), (1.0, 1)]
)
def test_repetitive_texts_match_brute_force_in_small_batches(
    monkeypatch, min_similarity, shingle_words
):
    monkeypatch.setattr("spokehouse.llm.decontamination._HITS_AT_ONCE", 500)
    monkeypatch.setattr("spokehouse.llm.decontamination._WINDOWS_AT_ONCE", 50)
    rng = random.Random(1)
    criteria = LeakCriteria(min_similarity=min_similarity, shingle_words=shingle_words)
    texts, items = (
        [" ".join(rng.choices(["a", "bb", "cccc"], k=length)) for length in lengths]
        for lengths in ([*range(40), 1, 0, 150], range(5, 30, 3))
    )
    index = _ItemIndex(
        pa.table({"item_id": range(len(items)), "text": items}), criteria
    )
    row_indices, matches = index.leaks_in(pa.array(texts))
    expected = list(brute_force(enumerate(texts), list(enumerate(items)), criteria))
    assert (
        expected
        and list(zip(row_indices, *pa.table(matches).to_pydict().values())) == expected
    )


def test_handles_edge_case_rows_and_items(spark):
    passage = generate_text(2, 90)
    items = [
        (1, passage),
        (1, passage),
        (None, generate_text(8, 20)),
        (2, None),
        (3, ""),
        (4, "one"),
        (5, "la " * 20),
    ]
    results = leaks(spark, make_edge_case_rows(), items)
    assert len(results) == len(make_edge_case_rows())
    id_pairs = [(row.doc_id, leak.item_id) for row in results for leak in row.leaks]
    assert sorted(id_pairs, key=lambda pair: pair[0]) == [
        (13, 1),
        (21, 5),
        (24, None),
        (24, None),
        (25, 1),
        (2**62, 1),
    ]
    assert [row.leaks[0].start for row in results if row.doc_id in (21, 2**62)] == [
        0,
        0,
    ]


def test_items_with_same_id_are_split_across_blocks_and_report_best_match(spark):
    items = [(7, generate_text(500 + n, 40)) for n in range(60)]
    n_bytes = sum(len(text.encode()) for _, text in items)
    rows = [
        (
            1,
            " ".join(
                [
                    apply_random_edits(items[0][1], 1, 1),
                    *(text for _, text in items[1:]),
                ]
            ),
        )
    ]
    with patch.object(
        _ItemIndex, "__init__", autospec=True, side_effect=_ItemIndex.__init__
    ) as init_spy:
        (row,) = leaks(spark, rows, items, block_bytes=n_bytes // 3)
    block_sizes = [len(call.args[1]) for call in init_spy.call_args_list]
    assert sum(block_sizes) == 60 and max(block_sizes) < 30
    ((item_id, start, end, similarity),) = row.leaks
    assert (item_id, rows[0][1].encode()[start:end].decode(), similarity) == (
        *items[1],
        1.0,
    )


def test_handles_empty_inputs(spark):
    assert leaks(spark, [], [(1, generate_text(1, 20))]) == []
    assert leaks(spark, [(1, generate_text(1, 20))], []) == [(1, False, [])]


def test_query_finds_all_exact_matches_and_no_dissimilar_text(spark, sample_dir):
    def normalize(rows):
        return {
            key: f" {' '.join(re.findall(r'[^\W_]+', text.lower()))} "
            for key, text in rows
        }

    items = normalize(read_sample_rows(sample_dir, "benchmark", ITEM_COLUMNS))
    texts = normalize(read_sample_rows(sample_dir))
    exact_matches = {
        (doc_id, item_id)
        for doc_id, text in texts.items()
        for item_id, item in items.items()
        if item in text
    }
    actual = {
        (row.doc_id, leak.item_id)
        for row in benchmark_leaks(spark, sample_dir).collect()
        for leak in row.leaks
    }
    assert exact_matches and exact_matches <= actual
    for doc_id, item_id in actual - exact_matches:
        assert (
            np.mean([f" {word} " in texts[doc_id] for word in items[item_id].split()])
            > 0.7
        )

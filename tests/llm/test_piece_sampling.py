import math
import struct
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor

from spokehouse.llm.piece_lattice import PieceVocabulary
from spokehouse.llm.piece_sampling import decode_pieces, sample_segmentations
from spokehouse.llm.queries import sampled_pieces
from spokehouse.llm.tables import PIECE_MODEL, tokenizer_file
from tests.llm.corpora import (
    assert_rows_equal,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    table,
)

UNIGRAM_SCORES = {
    "▁": -2.5,
    "a": -1.75,
    "b": -2.25,
    "ab": -3.125,
    "ba": -4.5,
    "▁a": -2.875,
    "▁ab": -5.25,
}


@pytest.fixture(scope="module")
def model_file():
    return tokenizer_file(PIECE_MODEL)


@pytest.fixture
def unigram_file(tmp_path):
    """Write a synthetic unigram model with byte fallback in SentencePiece's protobuf format and return its path."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(piece, score, piece_type):
        return encode_field(
            1,
            encode_field(1, piece.encode())
            + struct.pack("<BfBB", 2 << 3 | 5, score, 3 << 3, piece_type),
        )

    normal_type = 1
    unknown_type = 2
    byte_type = 6
    byte_fallback_spec = encode_field(2, b"\x98\x02\x01")
    pieces = [
        encode_piece("<unk>", 0, unknown_type),
        *(encode_piece(f"<0x{value:02X}>", 0, byte_type) for value in range(256)),
    ]
    pieces += [
        encode_piece(piece, score, normal_type)
        for piece, score in UNIGRAM_SCORES.items()
    ]
    (tmp_path / "unigram.model").write_bytes(b"".join(pieces) + byte_fallback_spec)
    return str(tmp_path / "unigram.model")


def all_segmentations(model_file, text, alpha):
    """Compute the probability of every segmentation of a short text by brute force."""
    model = SentencePieceProcessor(model_file=model_file)
    scores = PieceVocabulary(model_file).log_probabilities

    def segment(suffix):
        if not suffix:
            yield ()
        for end in range(1, len(suffix) + 1):
            if not model.is_unknown(first_id := model.piece_to_id(suffix[:end])):
                yield from (
                    (first_id, *remaining_ids)
                    for remaining_ids in segment(suffix[end:])
                )

    weights = {
        ids: math.exp(alpha * scores[list(ids)].sum())
        for ids in segment(f" {text}".replace(" ", "▁"))
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def test_large_k_returns_every_segmentation_once(spark, model_file):
    expected = all_segmentations(model_file, "the cat", 0.5)
    samples = sample_segmentations(
        table(spark, [(1, "the cat")]), model_file, k=200, alpha=0.5
    ).collect()
    assert sorted(tuple(row.ids) for row in samples) == sorted(expected)
    assert all(
        math.isclose(
            math.exp(row.log_probability), expected[tuple(row.ids)], rel_tol=1e-6
        )
        for row in samples
    )
    assert {row.log_inclusion for row in samples} == {0.0}


def test_unigram_probabilities_match_nbest_weighted_by_model_scores(
    spark, unigram_file
):
    model = SentencePieceProcessor(model_file=unigram_file)
    text = "abab éba"
    weights = {
        tuple(ids): math.exp(
            sum(UNIGRAM_SCORES.get(piece, 0) for piece in model.id_to_piece(ids))
        )
        for ids in model.nbest_encode_as_ids(text, 100)
    }
    samples = sample_segmentations(
        table(spark, [(1, text)]), unigram_file, k=100, alpha=1.0
    ).collect()
    assert len(samples) == len(weights) > 10 and all(row.lossless for row in samples)
    for row in samples:
        assert math.exp(row.log_probability) == pytest.approx(
            weights[tuple(row.ids)] / sum(weights.values())
        )


def test_samples_without_replacement_with_unbiased_importance_weights(
    spark, model_file
):
    probs = all_segmentations(model_file, "at it", 0.1)
    n_rows = 20_000
    df = table(spark, [(n, "at it") for n in range(n_rows)])
    samples = sample_segmentations(df, model_file, k=3, alpha=0.1).collect()
    counts = Counter((row.sample, tuple(row.ids)) for row in samples)
    weights = Counter()
    for row in samples:
        weights[tuple(row.ids)] += math.exp(row.log_probability - row.log_inclusion)
    for ids, prob in probs.items():
        second_draw_prob = sum(
            first_prob * prob / (1 - first_prob)
            for first_ids, first_prob in probs.items()
            if first_ids != ids
        )
        assert counts[0, ids] / n_rows == pytest.approx(prob, abs=0.012)
        assert counts[1, ids] / n_rows == pytest.approx(second_draw_prob, abs=0.012)
        assert weights[ids] / n_rows == pytest.approx(prob, abs=0.012)


def test_samples_depend_only_on_row_and_seed(spark, model_file):
    def collect_samples(df, seed=0):
        return sorted(
            sample_segmentations(df, model_file, seed=seed)
            .filter("doc_id < 5")
            .collect()
        )

    rows = [(n, generate_text(n % 3, 200)) for n in range(30)]
    full_df = table(spark, rows)
    subset_df = table(spark, rows[:9]).repartition(4)
    assert (
        collect_samples(full_df)
        == collect_samples(subset_df)
        != collect_samples(full_df, seed=1)
    )


def test_edge_cases_round_trip_losslessly(spark, model_file):
    rows = [*make_edge_case_rows(), (30, "  ▁ <s> <0x41> ﬁ 語\U0010ffff ")]
    samples_df = sample_segmentations(table(spark, rows), model_file)
    expected = [
        (doc_id, text or "", True)
        for doc_id, text in rows
        for _ in range(2 if text else 1)
    ]
    assert_rows_equal(
        decode_pieces(samples_df, model_file, carry=["lossless"]), expected
    )


def test_decode_handles_null_empty_and_invalid_ids(spark, model_file):
    rows = [(1, None), (2, []), (3, [1, 264, None, -1, 10**6, 258, 2])]
    df = spark.createDataFrame(rows, "doc_id int, ids array<int>")
    assert_rows_equal(
        decode_pieces(df, model_file), [(1, None), (2, ""), (3, "a\ufffd")]
    )


def test_empty_input_returns_no_rows(spark, model_file):
    assert (
        decode_pieces(
            sample_segmentations(table(spark, []), model_file), model_file
        ).collect()
        == []
    )


def test_query_samples_decode_with_sentencepiece(spark, sample_dir, model_file):
    model = SentencePieceProcessor(model_file=model_file)
    texts = dict(read_sample_rows(sample_dir))
    samples_by_doc = defaultdict(set)
    for row in sampled_pieces(spark, sample_dir).collect():
        assert row.lossless and model.decode(row.ids) == texts[row.doc_id]
        assert (
            -math.inf < row.log_probability <= 0 and -math.inf < row.log_inclusion <= 0
        )
        samples_by_doc[row.doc_id].add(tuple(row.ids))
    assert samples_by_doc.keys() == texts.keys() and {
        len(samples) for samples in samples_by_doc.values()
    } == {2}

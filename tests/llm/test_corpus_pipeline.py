import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from spokehouse.llm.piece_sampling import decode_pieces
from spokehouse.llm.tables import PIECE_MODEL, tokenizer_file
from tests.llm.corpora import (
    assert_rows_equal,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    table,
)

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def documents(spark, rows):
    rows_with_metadata = [(doc_id, text, None, "site") for doc_id, text in rows]
    return table(spark, rows_with_metadata, COLUMNS[:-1]).withColumn(
        "n_chars", F.lit(None).cast("bigint")
    )


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    table(spark, [(1, generate_text(8, 30))], ("item_id", "text")).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, corpus_dir):
    clean_texts = {n: generate_text(100 + n, 200) for n in range(7)}
    passage = generate_text(100, 60)
    rows = [(n, f"{text}\nShare this page") for n, text in clean_texts.items()]
    rows += [
        (10, "too short"),
        (11, apply_random_edits(clean_texts[1], 1, 2)),
        (12, f"{generate_text(12, 90)}\n{passage}"),
    ]
    rows += [(13, f"{generate_text(13, 90)} {generate_text(8, 30)}"), (14, passage)]
    documents(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    decoded_df = decode_pieces(
        run(spark, corpus_dir).filter("sample = 0"), tokenizer_file(PIECE_MODEL)
    )
    assert_rows_equal(
        decoded_df, [*clean_texts.items(), (12, f"{generate_text(12, 90)}\n")]
    )


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("quality_rules", [14, 15, 16, 17, 18, 21, 22, 23, 2**62, None]),
        ("near_dedup", [10, 11, 18, 24]),
        ("substring_dedup", [11, 20]),
        ("decontamination", [24, 24]),
    ],
)
def test_filter_stage_drops_only_expected_edge_case_rows(
    spark, corpus_dir, name, dropped
):
    filtered_df = dict(STAGES)[name](
        spark, documents(spark, make_edge_case_rows()), corpus_dir
    )
    rows = filtered_df.collect()
    assert filtered_df.columns == COLUMNS
    assert sorted([row.doc_id for row in rows] + dropped, key=repr) == sorted(
        (key for key, _ in make_edge_case_rows()), key=repr
    )
    assert all(
        row.n_chars == (None if row.text is None else len(row.text)) for row in rows
    )


def test_final_stage_encodes_all_edge_case_rows_losslessly(spark, corpus_dir):
    encoded_df = STAGES[-1][1](
        spark, documents(spark, make_edge_case_rows()), corpus_dir
    )
    assert encoded_df.filter("sample = 0 AND lossless").count() == len(
        make_edge_case_rows()
    )


def test_every_stage_handles_empty_input(spark, corpus_dir):
    assert all(
        stage(spark, documents(spark, []), corpus_dir).isEmpty() for _, stage in STAGES
    )

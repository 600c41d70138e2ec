"""Five-stage pipeline from raw documents to token ids. Each stage processes the full output of the previous one.

Each stage takes a session, a documents DataFrame and the corpus directory. All but the last return the documents
schema, with n_chars recomputed and extra columns dropped. Every stage returns empty output for empty input, and texts
are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.llm.decontamination import find_benchmark_leaks
from spokehouse.llm.line_quality import evaluate_quality
from spokehouse.llm.near_dedup import drop_near_duplicates
from spokehouse.llm.piece_sampling import sample_segmentations
from spokehouse.llm.substring_dedup import remove_repeated_passages
from spokehouse.llm.tables import (
    PIECE_MODEL,
    read_benchmark,
    read_documents,
    tokenizer_file,
)
from spokehouse.llm.tasks import checkpoint_reliably
from spokehouse.sources.scratch import release_materialized

PASSAGE_WORDS = 13

_PASSTHROUGH_COLUMNS = ("lang", "source")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines, then drop documents that are short, repetitive or lost too much text.

    Null and empty texts are dropped. A null source is treated as its own source. Ids are ignored, so duplicate rows
    are kept.
    """
    return _as_documents(
        evaluate_quality(docs, carry=_PASSTHROUGH_COLUMNS).filter("kept")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and near-duplicates (80% similar on 5-word shingles), keeping the lowest id per cluster.

    Rows with no words or a null id are not clustered and are kept.
    """
    return _as_documents(drop_near_duplicates(docs, carry=_PASSTHROUGH_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in a document with a lower id, and drop documents that lose all their words.

    Rows with no words or a null id are unchanged. Rows that share an id are not deduplicated against each other.
    """
    deduped_df = remove_repeated_passages(
        docs,
        min_words=PASSAGE_WORDS,
        max_words=PASSAGE_WORDS,
        carry=_PASSTHROUGH_COLUMNS,
    )
    return _as_documents(
        deduped_df.filter(
            (F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words"))
        )
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in `sf_dir`. Only text is checked; nulls are kept."""
    flagged_df = find_benchmark_leaks(
        docs, read_benchmark(spark, sf_dir), carry=("text", *_PASSTHROUGH_COLUMNS)
    )
    return _as_documents(flagged_df.filter(~F.col("contaminated")))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample SentencePiece segmentations for each row. A null or empty text yields one segmentation with no ids."""
    return sample_segmentations(docs, tokenizer_file(PIECE_MODEL))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, checkpointing each stage's output to shared storage."""
    docs = read_documents(spark, sf_dir)
    for index, (_, stage) in enumerate(STAGES):
        previous_docs = docs
        docs = checkpoint_reliably(stage(spark, docs, sf_dir))
        if index:
            release_materialized(previous_docs)
    return docs


def _as_documents(df: DataFrame) -> DataFrame:
    return df.select(
        "doc_id",
        "text",
        *_PASSTHROUGH_COLUMNS,
        F.length("text").cast("bigint").alias("n_chars")
    )

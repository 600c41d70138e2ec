"""Queries that run each operator on its full input table in a corpus directory, with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.llm.columns import normalize_whitespace
from spokehouse.llm.decontamination import find_benchmark_leaks
from spokehouse.llm.html_extraction import extract_main_text
from spokehouse.llm.licence_scan import scan_licences
from spokehouse.llm.line_quality import evaluate_quality
from spokehouse.llm.minhash import MinHash
from spokehouse.llm.near_dedup import near_duplicate_groups
from spokehouse.llm.piece_sampling import sample_segmentations
from spokehouse.llm.substring_dedup import remove_repeated_passages
from spokehouse.llm.suffix_dedup import remove_repeated_bytes
from spokehouse.llm.tables import (
    BYTE_LEVEL_TOKENIZER,
    PIECE_MODEL,
    read_benchmark,
    read_documents,
    read_pages,
    tokenizer_file,
)
from spokehouse.llm.token_store import TokenStore, write_token_store
from spokehouse.llm.url_filter import ALLOW, BLOCK, filter_urls, build_rule_table
from spokehouse.sources.scratch import resolve_work_dir

URL_RULES = (
    (ALLOW, "org/"),
    (BLOCK, "example.org/es/"),
    (BLOCK, "example.org/en/1"),
    (ALLOW, "com/fr/"),
    (BLOCK, "com/de/"),
)

END_OF_DOCUMENT_ID = 2


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, with the matched items and their positions."""
    leaks_df = find_benchmark_leaks(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    return leaks_df.select(
        "doc_id",
        "contaminated",
        F.size("leaks").cast("bigint").alias("n_leaks"),
        "leaks",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 13-word windows found in an earlier document, and hash the remaining words."""
    deduped_df = remove_repeated_passages(read_documents(spark, data_dir), min_words=13)
    digest = F.sha2(normalize_whitespace(F.coalesce("text", F.lit(""))), 256)
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256"), "longest_repeat"
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_pages(spark, data_dir))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it is kept after per-source boilerplate removal."""
    return evaluate_quality(read_documents(spark, data_dir)).drop("text")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licence families declared in each document."""
    return scan_licences(read_documents(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using an 85% similarity threshold on 5-word shingles."""
    return near_duplicate_groups(
        read_documents(spark, data_dir), MinHash(min_percent=85)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether URL_RULES allows each page's URL, falling back to the rules that match its aliases."""
    return filter_urls(read_pages(spark, data_dir), build_rule_table(spark, URL_RULES))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicated 400-byte substrings, and hash the remaining bytes.

    A repeated passage of over 50 words can be under 400 bytes. `n_passage_bytes` counts passage bytes, removed or not.
    """
    deduped_df = remove_repeated_bytes(
        read_documents(spark, data_dir), min_bytes=400, passage_words=51
    )
    passage_bytes = F.aggregate(
        "passages",
        F.lit(0).cast("bigint"),
        lambda total, span: total + span.end - span.start,
    )
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed_bytes").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        passage_bytes.alias("n_passage_bytes"),
    )


def sampled_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample distinct segmentations of each document, with their scores and a round-trip decoding check."""
    return sample_segmentations(
        read_documents(spark, data_dir), tokenizer_file(PIECE_MODEL, tokenizer_dir)
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, then read back each one's offset, size and checksum via the index."""
    store_dir = f"{resolve_work_dir(spark, work_dir)}/tokens"
    tokenizer_path = tokenizer_file(BYTE_LEVEL_TOKENIZER, tokenizer_dir)
    written_store = write_token_store(
        read_documents(spark, data_dir), store_dir, tokenizer_path, END_OF_DOCUMENT_ID
    )
    store = TokenStore.open(written_store.folder)
    return store.fetch(store.keys(spark)).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )

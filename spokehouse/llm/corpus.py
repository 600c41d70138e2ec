"""Document table wrapper for operators that compare documents across the whole corpus."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.columns import select_inputs
from spokehouse.llm.sieve import split_by_bloom_filter
from spokehouse.llm.tasks import checkpoint_reliably
from spokehouse.operators.frames import sum_or_zero

# Bytes of input text per output file of derived data.
TEXT_BYTES_PER_FILE = 2**25


@dataclass(frozen=True)
class Corpus:
    """A documents DataFrame with its integer key columns and total text size in bytes.

    The `key` is doc_id when that is unique. Otherwise it is a composite of doc_id and a text hash, so rows count as
    the same document only if both id and text match. Rows with a null id are not treated as documents.
    """

    rows: DataFrame
    key: list[str]
    n_bytes: int

    @classmethod
    def of(cls, docs: DataFrame, carry: Sequence[str] = ()) -> Self:
        """Build a corpus from a DataFrame with doc_id and text columns, determining its key and size."""
        df = select_inputs(docs, carry, doc_id="bigint", text="string")
        is_unique = F.count("doc_id") == F.count_distinct("doc_id")
        n_bytes, has_unique_ids = df.agg(
            sum_or_zero(F.octet_length("text")), is_unique
        ).first()
        if has_unique_ids:
            return cls(df, ["doc_id"], n_bytes)
        return cls(
            df.withColumn("variant", F.xxhash64("text")), ["doc_id", "variant"], n_bytes
        )

    @property
    def has_unique_ids(self) -> bool:
        return self.key == ["doc_id"]

    @property
    def key_schema(self) -> str:
        return ", ".join(f"{name} bigint" for name in self.key)

    def documents(self) -> DataFrame:
        """Return one row per document, dropping null ids and deduplicating by key."""
        non_null_df = self.rows.filter(F.isnotnull("doc_id"))
        return (
            non_null_df if self.has_unique_ids else non_null_df.dropDuplicates(self.key)
        )

    def texts(self) -> DataFrame:
        """Return the key and text of each document."""
        return self.documents().select(*self.key, "text")

    def around(self, ids_df: DataFrame) -> Self:
        """Prefilter the corpus with a Bloom filter on doc_id so that a later join shuffles less text.

        Keeps every doc_id in the materialized `ids_df`, plus a few false positives.
        """
        return replace(self, rows=split_by_bloom_filter(self.rows, ids_df, "doc_id")[0])

    def groups_for(self, total_size: int, partition_size: int) -> int:
        """Return the partition count for a target `partition_size`, but at least enough to use every core."""
        return max(
            -(-total_size // partition_size),
            self.rows.sparkSession.sparkContext.defaultParallelism,
        )

    def stored(self, derived_df: DataFrame) -> DataFrame:
        """Checkpoint a DataFrame of ids and hashes, scaling the file count with the corpus size."""
        return checkpoint_reliably(
            derived_df.coalesce(self.groups_for(self.n_bytes, TEXT_BYTES_PER_FILE))
        )

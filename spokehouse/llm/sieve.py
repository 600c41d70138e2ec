"""Join documents to a table that matches only a few of them, without shuffling the text of the rest.

A Bloom filter on the table's join keys identifies documents that cannot match, and these bypass the join.
"""

from pyspark.sql import DataFrame

from spokehouse.operators.lookup import lookup
from spokehouse.operators.sieve import MAX_WORDS, BloomFilter


def bloom_filtered_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str,
    max_words: int = MAX_WORDS,
) -> DataFrame:
    """Run a "left" or "left_anti" `lookup`. Both inputs are read more than once, so they should be materialized."""
    if how not in ("left", "left_anti"):
        raise ValueError(
            "only a join that keeps the unmatched rows can let them go round"
        )
    candidates_df, unmatched_df = split_by_bloom_filter(rows, lookup_df, key, max_words)
    return lookup(candidates_df, lookup_df, key, how).unionByName(
        unmatched_df, allowMissingColumns=True
    )


def split_by_bloom_filter(
    rows: DataFrame, lookup_df: DataFrame, key: str, max_words: int = MAX_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches in `lookup_df`, without shuffling either part."""
    return BloomFilter(lookup_df, key, max_words).split(rows)

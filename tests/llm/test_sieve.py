import pytest
from pyspark.sql import functions as F

from spokehouse.llm import sieve
from spokehouse.llm.sieve import MAX_WORDS, bloom_filtered_lookup
from tests.llm.corpora import assert_rows_equal


@pytest.mark.parametrize("how", ["left", "left_anti"])
@pytest.mark.parametrize(
    ("n_keys", "max_words"), [(0, MAX_WORDS), (200, MAX_WORDS), (200, 1)]
)
def test_matches_plain_join_regardless_of_bloom_filter_saturation(
    spark, how, n_keys, max_words
):
    df = spark.range(3000).withColumn(
        "key", F.expr("nullif(if(id % 3 = 0, 7, id - 500), 14)")
    )
    lookup_df = spark.range(n_keys).select(
        F.expr("nullif(7 * id, 21)").alias("key"), F.col("id").alias("value")
    )
    expected_df = df.join(lookup_df, "key", how)
    assert_rows_equal(
        bloom_filtered_lookup(df, lookup_df, "key", how, max_words).select(
            expected_df.columns
        ),
        expected_df.collect(),
    )


def test_bloom_filter_passes_few_false_positives_to_join(spark, monkeypatch):
    monkeypatch.setattr(
        sieve, "lookup", lambda df, *_: df.withColumn("joined", F.lit(True))
    )
    result_df = bloom_filtered_lookup(
        spark.range(100_000), spark.range(0, 100_000, 50), "id", "left"
    )
    assert 2000 <= result_df.filter("joined").count() < 3000

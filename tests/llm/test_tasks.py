import mmap
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

from spokehouse.llm import tasks
from spokehouse.session import setting

TEXT_BYTES = 10_000


def get_batch_sizes(spark, n_rows):
    """Return the text size in bytes of each Arrow batch for a single partition of `n_rows` rows."""

    def count_rows(batches):
        return ({"n_rows": [len(batch)]} for batch in batches)

    df = spark.range(n_rows, numPartitions=1).select(
        F.repeat(F.lit("x"), TEXT_BYTES).alias("text")
    )
    return [
        row.n_rows * TEXT_BYTES
        for row in tasks.map_partitions(df, count_rows, "n_rows bigint").collect()
    ]


def get_rss_bytes():
    return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE


def test_large_partition_is_split_into_small_batches_without_data_loss(spark):
    sizes = get_batch_sizes(spark, 2000)
    assert sum(sizes) == 2000 * TEXT_BYTES
    assert max(sizes) <= 2**23 + TEXT_BYTES


def test_respects_session_batch_size_limit(spark):
    with setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", "32m"):
        assert get_batch_sizes(spark, 2000) == [2000 * TEXT_BYTES]


def test_releases_fragmented_free_memory_to_os():
    arrays = [np.ones(2**16, np.uint8) for _ in range(1024)]
    arrays = arrays[15::16]
    rss_before = get_rss_bytes()
    tasks.release_unused_memory()
    assert rss_before - get_rss_bytes() > 2**25
    assert all(array.all() for array in arrays)

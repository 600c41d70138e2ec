from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from spokehouse.session import run_concurrently
from spokehouse.sources.scratch import (
    cached,
    materialize,
    scratch_space,
    get_checkpoint_dir,
)


def get_input_files(df) -> list[Path]:
    return [Path(urlparse(file).path) for file in df.inputFiles()]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = get_input_files(materialize(spark.range(3)))
    assert files and all(
        file.is_relative_to(spark.conf.get("spark.checkpoint.dir")) for file in files
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_scratch_space_deletes_only_files_created_by_its_block_and_threads(spark):
    existing_files = get_input_files(materialize(spark.range(3)))
    with scratch_space(spark):
        (thread_df,) = run_concurrently(spark, [lambda: materialize(spark.range(3))])
        temp_files = get_input_files(thread_df) + get_input_files(
            materialize(spark.range(3))
        )
        assert all(file.exists() for file in temp_files)
    assert not any(file.exists() for file in temp_files)
    assert all(file.exists() for file in existing_files)


def test_cached_unpersists_on_exit_and_preserves_session_config(spark):
    original_conf = spark.conf.getAll
    with cached(spark.range(3)) as df:
        assert df.storageLevel.useDisk
        assert spark.conf.getAll == original_conf
    assert not df.storageLevel.useDisk

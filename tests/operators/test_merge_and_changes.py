import pytest
from spokehouse.operators.merge import DuplicateKeyError, merge, require_unique
from tests.support import assert_rows, make_df

SCHEMA = "id string, b bigint, a string"


def test_merge_inserts_full_rows_and_updates_only_specified_columns(spark):
    target_df = make_df(
        spark, SCHEMA, [("kept", 1, "old"), ("known", 2, "old"), ("cleared", 3, None)]
    )
    source_df = make_df(
        spark,
        SCHEMA,
        [("known", 20, "new"), ("cleared", None, "new"), ("new", 40, "new")],
    )
    expected = [
        ("kept", 1, "old"),
        ("known", 20, "old"),
        ("cleared", None, None),
        ("new", 40, "new"),
    ]

    merged_df = merge(target_df, source_df, "id", update=["b"])
    assert_rows(merged_df, expected)
    assert_rows(merge(merged_df, source_df, "id", update=["b"]), expected)


def test_require_unique_rejects_duplicate_keys(spark):
    with pytest.raises(DuplicateKeyError, match="'x' occurs 2 times"):
        require_unique(
            make_df(spark, SCHEMA, [("x", 1, "a"), ("x", 1, "a"), ("y", 1, "a")]), "id"
        )


@pytest.fixture
def snapshots(spark):
    old_rows = [
        ("same", None, "a"),
        ("gone", None, None),
        ("filled", None, "a"),
        ("both", 1, "a"),
        (None, 1, "a"),
    ]
    new_rows = [
        ("same", None, "a"),
        ("added", 1, "a"),
        ("filled", 1, "a"),
        ("both", 2, "A"),
        (None, 2, "b"),
    ]
    return make_df(spark, SCHEMA, old_rows), make_df(spark, SCHEMA, new_rows)

"""Helpers for avoiding column name collisions between operators and callers, and for building expensive expressions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_PASSTHROUGH_PREFIX = "_carried_"


def select_inputs(
    rows: DataFrame, carry: Sequence[str] = (), **types: str
) -> DataFrame:
    """Select an operator's input columns, cast to `types`, plus the `carry` columns aliased to avoid collisions."""
    passthrough = (
        F.col(f"`{name.replace('`', '``')}`").alias(f"{_PASSTHROUGH_PREFIX}{index}")
        for index, name in enumerate(carry)
    )
    return rows.select(
        *(F.col(name).cast(dtype).alias(name) for name, dtype in types.items()),
        *passthrough,
    )


def select_outputs(
    rows: DataFrame, output_columns: Sequence[str], carry: Sequence[str]
) -> DataFrame:
    """Select `output_columns`, then the `carry` columns under their original names.

    Output columns take precedence on a name collision.
    """
    passthrough = (
        F.col(f"{_PASSTHROUGH_PREFIX}{index}").alias(name)
        for index, name in enumerate(carry)
    )
    return rows.select(
        *output_columns,
        *(
            column
            for column, name in zip(passthrough, carry)
            if name.lower() not in output_columns
        ),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` once per row however often `body` and its lambdas reference it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space and trim the result."""
    return F.trim(
        F.regexp_replace(text, r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))", " ")
    )

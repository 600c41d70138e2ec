"""Building blocks for cleaning and validating records. Null conditions are treated as false."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

OK = "OK"
VALID = "VALID"
INVALID = "INVALID"

# Maps each rule code to its condition, in order of precedence.
Rules = Mapping[str, Column]


def first_match(rules: Rules, default: str | None = None) -> Column:
    """Return the code of the first matching rule, or `default` if none match."""
    return F.coalesce(
        *(F.when(condition, code) for code, condition in rules.items()), F.lit(default)
    )


def all_matches(rules: Rules) -> Column:
    """Return an array of the codes of all matching rules."""
    return F.array_compact(
        F.array(*(F.when(condition, code) for code, condition in rules.items()))
    )


def any_of(conditions: Iterable[Column]) -> Column:
    """Return whether any condition is true; never null."""
    return F.coalesce(reduce(or_, conditions), F.lit(False))


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, else 0."""
    return F.when(condition, 1).otherwise(0)


def verdict(failure_rules: Rules) -> dict[str, Column]:
    """Build the dq_status and dq_reason columns. A record is invalid if any failure rule matches."""
    return {
        "dq_status": F.when(any_of(failure_rules.values()), INVALID).otherwise(VALID),
        "dq_reason": first_match(failure_rules, OK),
    }


def is_valid() -> Column:
    """Return whether a validated record passed its data quality checks."""
    return F.col("dq_status") == VALID


def null_if_out_of_range(
    value: Column, low: float, high: float | None = None
) -> Column:
    """Return the value if it is within the inclusive bounds, otherwise null."""
    return F.when(value >= low if high is None else value.between(low, high), value)


@dataclass(frozen=True)
class LabelMapping:
    """Mapping of canonical labels to their lowercase variants, with a default for unmapped values."""

    spellings: Mapping[str, tuple[str, ...]]
    default: str = "UNKNOWN"
    ignore_spaces: bool = False

    def standardize(self, column: str) -> Column:
        """Map a column's values to their canonical labels; never null."""
        normalized = F.lower(F.trim(column) if self.ignore_spaces else column)
        return first_match(
            {
                label: normalized.isin(*variants)
                for label, variants in self.spellings.items()
            },
            self.default,
        )

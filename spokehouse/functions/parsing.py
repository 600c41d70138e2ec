"""Strict parsers that convert raw strings to typed values.

Spark's casts accept values that the source formats do not allow ("NaN", "1d", "2025-1"), so each parser validates the
format first. Surrounding spaces are ignored; malformed input returns null and never raises. The parsers used in nearly
every plan are SQL expressions, which need one JVM call where Column operators need dozens.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from spokehouse.functions.geo import is_valid_coordinate, position

# Regular expressions for the accepted input formats.
NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
LOCAL_TIMESTAMP_PATTERN = DATE_PATTERN + r"[ T]\d\d:\d\d:\d\d(?:\.\d++)?"
OFFSET_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"

# Accepted boolean strings, matched case-insensitively.
TRUE_VALUES = ("true", "t", "yes", "y", "1")
FALSE_VALUES = ("false", "f", "no", "n", "0")

PHONE_DIGITS = 10

# Suffix that makes a cast parse a timestamp as UTC. Omitted in UTC sessions, as a per-value time zone lookup doubles
# the cost of the cast.
_UTC_SUFFIX = (
    "if(date_format(timestamp_seconds(0), 'VV') IN ('UTC', 'Etc/UTC'), '', 'Z')"
)


def _full_match_sql(column: str, pattern: str) -> str:
    return rf"{column} RLIKE r'\A *+{pattern} *+\z'"


def is_blank(column: str) -> Column:
    """Return whether the string is empty or contains only spaces; null for null input."""
    return F.trim(column) == ""


def read_number(column: str) -> Column:
    """Parse a finite double."""
    value = f"try_cast({column} AS double)"
    return F.expr(
        f"CASE WHEN {_full_match_sql(column, NUMBER_PATTERN)} AND abs({value}) < double('inf') THEN {value} END"
    )


def read_whole(column: str) -> Column:
    """Parse a number as a bigint, rounding half away from zero. Casts via decimal to avoid precision loss."""
    # Check the magnitude as a double first so the decimal cast never expands exponents like 1e-999999999.
    magnitude = f"abs(try_cast({column} AS double))"
    rounded = f"""
        CASE WHEN {magnitude} < 0.25 THEN 0
             WHEN {magnitude} < 1e19 THEN try_cast(try_cast({column} AS decimal(20, 0)) AS bigint) END
    """
    value = f"coalesce(try_cast({column} AS bigint), {rounded})"
    return F.expr(
        f"CASE WHEN {_full_match_sql(column, NUMBER_PATTERN)} THEN {value} END"
    )


def read_date(column: str) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return F.expr(
        f"CASE WHEN {_full_match_sql(column, DATE_PATTERN)} THEN try_cast({column} AS date) END"
    )


def read_time(column: str, zone: str | None = None) -> Column:
    """Parse a timestamp. Values with no offset are local time in `zone` (default UTC); a bare date means midnight."""
    zone_name = F.lit(zone) if zone else F.expr(_UTC_SUFFIX)
    suffix = (
        F.when(F.expr(_full_match_sql(column, LOCAL_TIMESTAMP_PATTERN)), zone_name)
        .when(
            F.expr(_full_match_sql(column, LOCAL_TIMESTAMP_PATTERN + OFFSET_PATTERN)),
            "",
        )
        .when(
            F.expr(_full_match_sql(column, DATE_PATTERN)),
            F.concat(F.lit(" 00:00:00"), zone_name),
        )
    )
    return F.concat(F.trim(column), suffix).try_cast(TimestampType())


def read_truth(column: str) -> Column:
    """Parse a boolean."""
    normalized = F.lower(F.trim(column))
    return F.when(normalized.isin(*TRUE_VALUES), True).when(
        normalized.isin(*FALSE_VALUES), False
    )


def read_position(column: str) -> Column:
    """Parse "latitude,longitude" in degrees into a position struct; null if either coordinate is out of range."""
    latitude = F.substring_index(column, ",", 1).try_cast("double")
    longitude = F.substring_index(column, ",", -1).try_cast("double")
    is_valid = F.expr(
        _full_match_sql(column, f"{NUMBER_PATTERN} *+, *+{NUMBER_PATTERN}")
    ) & is_valid_coordinate(latitude, longitude)
    return F.when(is_valid, position(latitude, longitude))


def read_email(column: str) -> Column:
    """Validate and lowercase an email address. Unlike the other parsers, this rejects surrounding spaces."""
    return F.when(F.col(column).rlike(rf"\A{EMAIL_PATTERN}\z"), F.lower(column))


def read_phone(column: str) -> Column:
    """Extract the subscriber number: the last `PHONE_DIGITS` digits, without the country code or leading zeros."""
    return F.right(read_whole(column).cast("string"), F.lit(PHONE_DIGITS))

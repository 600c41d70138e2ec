"""DuckDB SQL fragments for the reference queries that tests compare job output against.

They share no code or constants with the Spark expressions, so a bug in either implementation shows up as a mismatch.
"""

LATEST_LOAD_FIRST = (
    "_load_timestamp DESC, _metadata_filename DESC, _metadata_file_row_number DESC"
)

_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?"
_OFFSET = "[+-][0-9]{2}:[0-9]{2}"


def utc(column: str) -> str:
    """Convert a stored timestamp to a naive UTC timestamp, regardless of the connection's time zone."""
    return f"make_timestamp(epoch_us({column}))"


def raw(table: str, before: str | None = None) -> str:
    subquery = (
        f"(SELECT * REPLACE ({utc('_load_timestamp')} AS _load_timestamp) FROM {table})"
    )
    return (
        f"(SELECT * FROM {subquery} WHERE _load_timestamp < TIMESTAMP '{before}')"
        if before
        else subquery
    )


def trim(text: str) -> str:
    return f"trim({text}, ' ')"


def number(text: str) -> str:
    value = f"try_cast({trim(text)} AS DOUBLE)"
    return f"(CASE WHEN regexp_full_match({trim(text)}, '{_NUMBER}') AND isfinite({value}) THEN {value} END)"


def whole(text: str) -> str:
    value = f"try_cast(try_cast({trim(text)} AS DECIMAL(38, 0)) AS BIGINT)"
    return f"(CASE WHEN regexp_full_match({trim(text)}, '{_NUMBER}') THEN {value} END)"


def day(text: str) -> str:
    return f"(CASE WHEN regexp_full_match({trim(text)}, '{_DATE}') THEN try_cast({trim(text)} AS DATE) END)"


def time(text: str, default_offset_minutes: int = 0) -> str:
    text = trim(text)
    offset = f"""CASE
        WHEN {text} LIKE '%Z' THEN 0
        WHEN regexp_matches({text}, '{_OFFSET}$') THEN if({text}[-6] = '-', -1, 1)
            * (60 * try_cast({text}[-5:-4] AS INT) + try_cast({text}[-2:] AS INT))
        ELSE {default_offset_minutes} END"""
    local_timestamp = (
        f"try_cast(regexp_extract({text}, '^{_DATE}({_TIME})?') AS TIMESTAMP)"
    )
    is_valid = f"regexp_full_match({text}, '{_DATE}({_TIME}(Z|{_OFFSET})?)?')"
    return f"(CASE WHEN {is_valid} THEN {local_timestamp} - to_minutes({offset}) END)"


def truth(text: str) -> str:
    return f"""(CASE WHEN lower({trim(text)}) IN ('true', 't', 'yes', 'y', '1') THEN true
        WHEN lower({trim(text)}) IN ('false', 'f', 'no', 'n', '0') THEN false END)"""


def position(text: str) -> str:
    """Parse "latitude,longitude" into a struct of lat and lon."""
    lat, lon = (number(f"split_part({text}, ',', {index})") for index in (1, 2))
    is_valid = (
        f"len(string_split({text}, ',')) = 2 AND abs({lat}) <= 90 AND abs({lon}) <= 180"
    )
    return f"(CASE WHEN {is_valid} THEN struct_pack(lat := {lat}, lon := {lon}) END)"


def round_coordinate(degrees: str) -> str:
    return f"round(try_cast({degrees}::VARCHAR AS DECIMAL(38, 18)), 6)::DECIMAL(26, 6)::DOUBLE"


def distance_km(a: str, b: str) -> str:
    return f"""(2 * 6371 * asin(sqrt(pow(sin(radians({b}.lat - {a}.lat) / 2), 2)
        + cos(radians({a}.lat)) * cos(radians({b}.lat)) * pow(sin(radians({b}.lon - {a}.lon) / 2), 2))))"""


def count_where(condition: str) -> str:
    return f"count(*) FILTER (WHERE {condition})"


def flag(condition: str) -> str:
    return f"coalesce({condition}, false)::INT"


def percent(numerator: str, denominator: str) -> str:
    """Compute a percentage, rounded half up to two decimals using integer arithmetic."""
    return f"(((20000 * {numerator} + {denominator}) // nullif(2 * {denominator}, 0)) / 100)"


def money_total(price: str) -> str:
    return f"round(sum({price}::DECIMAL(28, 9)), 2)::DOUBLE"


def money_mean(price: str) -> str:
    scaled_sum = f"sum(({price}::DECIMAL(28, 9) * 1000000000)::HUGEINT)"
    cents_divisor = f"(count({price})::HUGEINT * 10000000)"
    return f"(sign({scaled_sum}) * ((2 * abs({scaled_sum}) + {cents_divisor}) // (2 * {cents_divisor})) / 100)"


def union_all(*statements: str) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT * FROM ({statement})" for statement in statements
    )

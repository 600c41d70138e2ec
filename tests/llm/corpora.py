"""Small test corpora. All texts are synthetic, and some are intentionally malformed."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Row = tuple[int | None, str | None]

# Names that the operators use for output or intermediate columns.
COLLIDING_COLUMN_NAMES = "kept n_words variant row_key document start bucket node rule host ids runs leaks _carried_0".split()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    syllables = "ka lo mi nu pe ra si tu vé wo ßa zy".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def make_edge_case_rows() -> list[Row]:
    """Return duplicates, near-duplicates and shared passages, mixed with null, empty, very long and repeated rows."""
    base_text = generate_text(1, 300)
    passage = generate_text(2, 90)
    long_text = generate_text(3, 30_000)
    return [
        (10, base_text),
        (11, base_text),
        (-5, apply_random_edits(base_text, 4, 2)),
        (12, base_text.upper().replace(" ", " \t")),
        (13, f"{generate_text(5, 80)}\n{passage}\n{generate_text(6, 40)}"),
        (2**62, f"{passage}\r\n\v{generate_text(7, 70)} {passage}"),
        (14, None),
        (15, ""),
        (16, " \n\t "),
        (17, "one"),
        (18, "ONE"),
        (19, long_text),
        (20, long_text[-900:]),
        (21, "la " * 3000),
        (22, "x" * 5000),
        (23, "x" * 4999 + "y\u00a0z \x00 😀"),
        (24, generate_text(8, 100)),
        (24, generate_text(8, 100)),
        (25, generate_text(9, 100)),
        (25, f"{generate_text(9, 70)} {passage}"),
        (None, base_text),
        (None, None),
    ]


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    columns: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Build a DataFrame of ids and strings in up to 3 partitions, adding columns that collide with operator columns."""
    rows = list(rows)
    dtypes = [pa.int64(), *[pa.string()] * (len(columns) - 1)]
    data = pa.table(
        [pa.array([row[i] for row in rows], dtype) for i, dtype in enumerate(dtypes)],
        list(columns),
    )
    return (
        spark.createDataFrame(data)
        .coalesce(3)
        .withColumns({name: F.lit("clash") for name in COLLIDING_COLUMN_NAMES})
    )


def read_sample_rows(
    data_dir: str, name: str = "documents", columns: Sequence[str] = ("doc_id", "text")
) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def assert_rows_equal(actual_df: DataFrame, expected: Iterable[Sequence]) -> None:
    assert sorted(map(tuple, actual_df.collect()), key=repr) == sorted(
        map(tuple, expected), key=repr
    )

"""Versioned Parquet tables with atomic commits.

Plain Parquet has no MERGE, and overwriting a directory deletes the old rows before the new ones are durable. Here each
write is staged in a new subdirectory, then atomically renamed to its version number. A failed write therefore leaves
the table unchanged, and no two writers get the same version. Tables without keys support concurrent appends. All other
writes require a single writer, and fail if they detect a concurrent commit.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokehouse.operators.dedup import first_per_key
from spokehouse.operators.frames import empty_frame
from spokehouse.operators.key_ranges import key_range_predicate
from spokehouse.operators.lookup import lookup
from spokehouse.operators.sieve import BloomFilter
from spokehouse.sources.filesystem import FileSystem
from spokehouse.sources.scratch import PARQUET_OPTIONS, resolve_work_dir

# Upserting a row with this column set to true deletes its key from the table.
TOMBSTONE_COLUMN = "_removed"

_ORIGIN_COLUMN = "_origin"
_CONTENT_NAME_PATTERN = re.compile(r"since-(\d+)(?:-([\w.-]+))?")


class ConcurrentWriteError(RuntimeError):
    """Raised when a write would overwrite a change committed concurrently by another writer."""


@dataclass(frozen=True)
class Commit:
    """A completed write covering versions `since` through `version`.

    `since` is the commit's own version for an incremental write, and 0 for a full overwrite.
    """

    version: int
    since: int
    label: str | None
    folder: str


@dataclass(frozen=True)
class Table:
    """A table with a declared schema, consisting of all commits that have not been superseded.

    If `keys` is set, the row from the latest commit wins for each key. Key columns must never be null.
    A `label` acts as an idempotency key: repeating a labeled write, for example after a restart, is a no-op.
    """

    spark: SparkSession
    folder: str
    schema: str | StructType
    keys: tuple[str, ...] = ()
    compact_after: int = 16
    compression: str | None = None
    _seen: dict[str, Commit] = field(
        default_factory=dict, init=False, compare=False, repr=False
    )
    _removers: dict[int, Callable[[], object]] = field(
        default_factory=dict, init=False, compare=False, repr=False
    )

    @property
    def name(self) -> str:
        return basename(self.folder)

    def read(self, version: int | None = None) -> DataFrame:
        """Return the snapshot as of `version` (default: latest). A table with no commits is empty."""
        commits = self._live_commits(version)
        if not self.keys or len(commits) < 2:
            return self._present(self._scan(commits))
        updates_df = self._scan(commits[1:])
        unchanged_df = self._scan(commits[:1]).join(
            updates_df.select(*self.keys), list(self.keys), "left_anti"
        )
        return self._present(self._latest(updates_df).unionByName(unchanged_df))

    def matching(self, lookup_df: DataFrame, use_bloom: bool = False) -> DataFrame:
        """Return the rows whose first key column matches the column of the same name in `lookup_df`.

        Files are sorted by key and the lookup key ranges are pushed down to the scan, so only overlapping pages are
        read. Row versions are resolved after filtering. Set `use_bloom` for a materialized `lookup_df` that may be too
        large to broadcast: a Bloom filter then drops non-matching rows from those pages before the shuffle.
        """
        commits = self._live_commits()
        if not commits:
            return self.read()
        key = self.keys[0]
        pruned_df = self._scan(commits).filter(key_range_predicate(lookup_df, key))
        keys_df = lookup_df.select(key)
        matched_df = (
            BloomFilter(keys_df, key).matches(pruned_df)
            if use_bloom
            else lookup(pruned_df, keys_df.distinct(), key, "left_semi")
        )
        return self._present(
            self._latest(matched_df) if len(commits) > 1 else matched_df
        )

    def written_by(self, label: str) -> DataFrame:
        """Return the rows written by the commit with `label`."""
        return self._present(
            self._scan([commit for commit in self.commits() if commit.label == label])
        )

    def added(self, after: int, version: int) -> DataFrame:
        """Return the rows appended between versions `after` (exclusive) and `version` (inclusive)."""
        return self._present(
            self._scan(
                [
                    commit
                    for commit in self._live_commits(version)
                    if commit.version > after
                ]
            )
        )

    def replace(self, rows: DataFrame, label: str | None = None) -> None:
        """Overwrite the table with `rows`, which may be derived from its current contents."""
        self._commit(rows, 0, label)

    def append(self, rows: DataFrame, label: str | None = None) -> None:
        """Append `rows` to the table."""
        self._commit(rows, None, label)

    def upsert(self, rows: DataFrame, label: str | None = None) -> None:
        """Upsert `rows` by key, treating tombstones as deletes. Existing data is not rewritten."""
        self._commit(rows, None, label)

    def compact(self) -> None:
        """Merge recent commits once more than `compact_after` are live, and vacuum expired commits.

        Compaction is size-tiered: an older commit is included only once later commits total at least half its size, so
        small batches never rewrite a large table. Only commits written by this instance are vacuumed, `compact_after`
        versions after the last version that referenced them.
        """
        commits = self._live_commits()
        if len(commits) > self.compact_after:
            sizes, start = [
                self._files.size_of(commit.folder) for commit in commits
            ], len(commits) - 2
            start = next(
                (i for i in range(start) if sizes[i] <= 2 * sum(sizes[i + 1 :])), start
            )
            df = self._scan(commits[start:])
            compacted_df = (
                self._latest(df).repartitionByRange(*self.keys) if self.keys else df
            )
            self._commit(
                compacted_df, commits[start].since, None, after=commits[-1].version
            )
        cutoff = self.version() - self.compact_after
        retained = {commit.version for commit in self._live_commits(cutoff)}
        for version in [
            version
            for version in self._removers
            if version <= cutoff and version not in retained
        ]:
            self._removers.pop(version)()
            self._seen.pop(f"{version:010d}", None)

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first."""
        version_dirs = [
            name for name in self._files.names_in(self.folder) if name.isdigit()
        ]
        for version in version_dirs - self._seen.keys():
            for match in filter(
                None,
                map(
                    _CONTENT_NAME_PATTERN.fullmatch,
                    self._files.names_in(f"{self.folder}/{version}"),
                ),
            ):
                self._seen[version] = Commit(
                    int(version),
                    int(match[1]),
                    match[2],
                    f"{self.folder}/{version}/{match[0]}",
                )
        return list(filter(None, map(self._seen.get, version_dirs)))

    def version(self, label: str | None = None) -> int:
        """Return the latest version, or the version committed with `label`; 0 if there is no such commit."""
        return max(
            (
                commit.version
                for commit in self.commits()
                if label in (None, commit.label)
            ),
            default=0,
        )

    @cached_property
    def _files(self) -> FileSystem:
        return FileSystem(self.spark, self.folder)

    @cached_property
    def _struct(self) -> StructType:
        return (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )

    def _live_commits(self, version: int | None = None) -> list[Commit]:
        live = []
        for commit in reversed(self.commits()):
            if (version is None or commit.version <= version) and (
                not live or commit.version < live[-1].since
            ):
                live.append(commit)
        return live[::-1]

    def _scan(self, commits: list[Commit]) -> DataFrame:
        """Read all rows in `commits` and add each row's source file path. The paths sort in version order."""
        schema = (
            StructType([*self._struct]).add(TOMBSTONE_COLUMN, "boolean")
            if self.keys
            else self._struct
        )
        if not commits:
            return empty_frame(self.spark, schema).withColumn(_ORIGIN_COLUMN, F.lit(""))
        df = self.spark.read.schema(schema).parquet(
            *(commit.folder for commit in commits)
        )
        return df.withColumn(_ORIGIN_COLUMN, F.col("_metadata.file_path"))

    def _latest(self, scanned_df: DataFrame) -> DataFrame:
        return first_per_key(scanned_df, self.keys, [F.desc(_ORIGIN_COLUMN)])

    def _present(self, rows: DataFrame) -> DataFrame:
        return (
            rows.filter(f"{TOMBSTONE_COLUMN} IS NOT TRUE") if self.keys else rows
        ).selectExpr(*self._struct.names)

    def _commit(
        self,
        rows: DataFrame,
        since: int | None,
        label: str | None,
        after: int | None = None,
    ) -> None:
        if label and not _CONTENT_NAME_PATTERN.fullmatch(f"since-0-{label}"):
            raise ValueError(
                f"a label may hold only letters, digits, '_', '.' and '-': {label!r}"
            )
        if label and self.version(label):
            return
        version = 1 + (self.version() if after is None else after)
        columns = [
            f"CAST({col.name} AS {col.dataType.simpleString()}) AS {col.name}"
            for col in self._struct
        ]
        if self.keys:
            columns.append(
                TOMBSTONE_COLUMN
                if TOMBSTONE_COLUMN in rows.columns
                else f"false AS {TOMBSTONE_COLUMN}"
            )
        rows = (
            rows.selectExpr(*columns).sortWithinPartitions(*self.keys)
            if self.keys
            else rows.selectExpr(*columns)
        )
        with self._files.temporary_folder(
            self.folder, prefix="_pending"
        ) as staging_dir:
            data_path = f"{staging_dir}/rows"
            rows.write.options(**PARQUET_OPTIONS).parquet(
                data_path, compression=self.compression
            )
            while True:
                name = "-".join(
                    filter(
                        None, (f"since-{version if since is None else since}", label)
                    )
                )
                data_path = self._files.move(data_path, f"{staging_dir}/{name}")
                if cleanup := self._files.claim(
                    staging_dir, f"{self.folder}/{version:010d}"
                ):
                    self._removers[version] = cleanup
                    return
                if self.keys or since is not None:
                    raise ConcurrentWriteError(
                        f"another writer has changed {self.folder}"
                    )
                if label and self.version(label):
                    return
                version += 1


def overwrite_table(
    rows: DataFrame, name: str, work_dir: str | None = None
) -> DataFrame:
    """Overwrite the table `name` in the job's working directory with `rows` and read it back."""
    spark = rows.sparkSession
    table = Table(spark, f"{resolve_work_dir(spark, work_dir)}/{name}", rows.schema)
    table.replace(rows)
    return table.read()

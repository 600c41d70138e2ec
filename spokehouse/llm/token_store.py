"""Storage for token ids in raw binary shards, with an index for constant-time document lookup.

A store is a directory of little-endian files:

- `shard-N.ids`: the concatenated 16-bit or 32-bit token ids of a range of documents, in ascending doc_id order;
- `shard-N.keys`: the 64-bit doc_ids of those documents;
- `index-N.mph`: the pilots of a minimal perfect hash, followed by one SLOT_DTYPE record for each document whose key
  hashes to partition N. The fingerprint is a bijective hash of the key, so lookups never return false positives;
- `manifest.json`: the token id dtype and the shard and index partition sizes. It is written last and commits the store.

Each file is written by a single task to a unique temporary path and then renamed. Its content depends only on the
task's input, so writes are idempotent and safe if a task runs twice or fails midway.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import lru_cache, partial
from itertools import chain, pairwise
from typing import Self
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession

from spokehouse.llm.arrays import binary_column, sizes_to_offsets, run_offsets
from spokehouse.llm.columns import select_inputs
from spokehouse.llm.corpus import Corpus
from spokehouse.llm.hashing import mix
from spokehouse.llm.perfect_hash import (
    PILOT_TYPE,
    bucket_indices,
    count_buckets,
    find_pilots,
    slot_indices,
)
from spokehouse.llm.tasks import (
    Columns,
    checkpoint_reliably,
    iter_chunks,
    map_groups,
    map_partitions,
    split_batch,
)
from spokehouse.llm.token_encoder import TokenEncoder
from spokehouse.operators.dedup import first_per_key
from spokehouse.sources.filesystem import FileSystem
from spokehouse.sources.scratch import release_materialized

SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("shard", "<i4"), ("n_tokens", "<i4")]
)

# Target bytes of input text per shard, and target number of keys per index partition.
SHARD_TEXT_BYTES = 2**28
KEYS_PER_PART = 2**18

_MANIFEST = "manifest.json"
_ENCODE_BATCH_BYTES = 2**23
_READ_BATCH_TOKENS = 2**20
_LOCATION_SCHEMA = "doc_id bigint, shard int, offset bigint, n_tokens bigint"


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> "TokenStore":
    """Tokenize `docs` (doc_id, text), append `end_id` to each, and write a store to a new `folder` on shared storage.

    Null and empty texts are stored as just `end_id`, and texts are never truncated. Rows are deduplicated by doc_id,
    keeping the text that sorts first. Rows with a null doc_id are skipped. Empty input produces an empty store.
    """
    spark = docs.sparkSession
    fs = FileSystem(docs.sparkSession, folder)
    if fs.names_in(folder):
        raise FileExistsError(f"{folder} is not empty")
    folder = fs.uri(folder)
    corpus = Corpus.of(docs)
    encoder = TokenEncoder(tokenizer_file)
    id_type = "<u2" if max(encoder.greatest_id, end_id) < 2**16 else "<u4"
    texts = (
        corpus.texts()
        if corpus.has_unique_ids
        else first_per_key(corpus.texts(), ["doc_id"], ["text"])
    )

    n_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_shards = max(-(-corpus.n_bytes // shard_text_bytes), n_tasks)
    sorted_texts = texts.repartitionByRange(n_shards, "doc_id").sortWithinPartitions(
        "doc_id"
    )
    write_shard = partial(
        _write_shard, folder, spark.sparkContext.broadcast(encoder), id_type, end_id
    )
    locations = checkpoint_reliably(
        map_partitions(sorted_texts, write_shard, _LOCATION_SCHEMA)
    )

    n_parts = max(-(-locations.count() // KEYS_PER_PART), n_tasks)
    part_sizes = map_groups(
        _with_index_partition(locations, n_parts),
        ["part"],
        partial(_write_index_partition, folder),
        "part int, n_keys bigint",
    )
    # Only one count per file is collected to the driver, for the manifest.
    part_keys = dict(part_sizes.collect())
    shard_tokens = dict(locations.groupBy("shard").sum("n_tokens").collect())
    release_materialized(locations)
    store = TokenStore(
        folder,
        id_type,
        shard_tokens=[shard_tokens.get(shard, 0) for shard in range(n_shards)],
        part_keys=[part_keys.get(part, 0) for part in range(n_parts)],
    )
    with _atomic_write(folder, _MANIFEST) as manifest:
        manifest.write(
            json.dumps(
                {
                    name: value
                    for name, value in asdict(store).items()
                    if name != "folder"
                }
            ).encode()
        )
    return store


@dataclass(frozen=True)
class TokenStore:
    """A committed store: its location, token id dtype, token count per shard and key count per index partition."""

    folder: str
    id_type: str
    shard_tokens: list[int]
    part_keys: list[int]

    @classmethod
    def open(cls, folder: str) -> Self:
        """Open the store at a URI or an absolute local path."""
        with _open_input_file(folder, _MANIFEST) as manifest:
            return cls(folder, **json.loads(manifest.read()))

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None if not found. Takes three small reads and does not use Spark."""
        hashes = _hash_keys(np.array([doc_id], np.int64))
        part = int(hashes[0]) % len(self.part_keys)
        if not (n_keys := self.part_keys[part]):
            return None
        with _open_input_file(self.folder, _index_partition_name(part)) as index:
            pilots = _read_array(
                index, PILOT_TYPE, bucket_indices(hashes, n_keys)[0], 1
            )
            slot_index = slot_indices(hashes, pilots, n_keys)[0]
            (slot,) = _read_array(
                index,
                SLOT_DTYPE,
                slot_index,
                1,
                after=count_buckets(n_keys) * PILOT_TYPE.itemsize,
            )
        if slot["fingerprint"] != hashes[0]:
            return None
        with _open_input_file(
            self.folder, _shard_name(slot["shard"], "ids")
        ) as ids_file:
            return _read_array(
                ids_file, np.dtype(self.id_type), slot["offset"], slot["n_tokens"]
            )

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the doc_id of every stored document."""
        return map_partitions(
            spark.range(len(self.shard_tokens)), self._read_keys, "doc_id bigint"
        )

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Look up the distinct doc_ids of `keys` in the index and read their tokens, skipping any not in the store.

        Returns doc_id, start (the global token offset), n_tokens, and ids as 32-bit little-endian integers.
        """
        requested = _with_index_partition(
            select_inputs(keys, doc_id="bigint").dropna().distinct(),
            len(self.part_keys),
        )
        locations = map_partitions(
            requested.repartition("part").sortWithinPartitions("part"),
            self._locate,
            _LOCATION_SCHEMA,
        )
        by_shard = locations.repartition(
            len(self.shard_tokens), "shard"
        ).sortWithinPartitions("shard", "offset")
        return map_partitions(
            by_shard,
            self._read_ids,
            "doc_id bigint, start bigint, n_tokens bigint, ids binary",
        )

    def _read_keys(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard in chain.from_iterable(batch["id"].to_pylist() for batch in batches):
            if self.shard_tokens[shard]:
                with _open_input_file(
                    self.folder, _shard_name(shard, "keys")
                ) as keys_file:
                    yield {"doc_id": np.frombuffer(keys_file.read(), "<i8")}

    def _locate(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        @lru_cache(maxsize=1)
        def load_index_partition(part: int) -> tuple[np.ndarray, np.ndarray]:
            with _open_input_file(self.folder, _index_partition_name(part)) as index:
                pilots = _read_array(
                    index, PILOT_TYPE, 0, count_buckets(self.part_keys[part])
                )
                return pilots, _read_array(
                    index, SLOT_DTYPE, 0, self.part_keys[part], after=pilots.nbytes
                )

        for part, batch in _split_batches_by_value(batches, "part"):
            if n_keys := self.part_keys[part]:
                (pilots, slots), keys = (
                    load_index_partition(part),
                    batch["doc_id"].to_numpy(),
                )
                hashes = _hash_keys(keys)
                entries = slots[
                    slot_indices(hashes, pilots[bucket_indices(hashes, n_keys)], n_keys)
                ]
                is_stored = entries["fingerprint"] == hashes
                yield {
                    "doc_id": keys[is_stored],
                    **{name: entries[name][is_stored] for name in SLOT_DTYPE.names[1:]},
                }

    def _read_ids(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        shard_starts = sizes_to_offsets(self.shard_tokens)
        id_type = np.dtype(self.id_type)
        for shard, batch in _split_batches_by_value(batches, "shard"):
            with _open_input_file(self.folder, _shard_name(shard, "ids")) as ids_file:
                for chunk in split_batch(
                    batch, batch["n_tokens"].to_numpy(), _READ_BATCH_TOKENS
                ):
                    starts, offsets = chunk["offset"].to_numpy(), sizes_to_offsets(
                        chunk["n_tokens"].to_numpy()
                    )
                    # Coalesce contiguous documents into a single read.
                    runs = pairwise(run_offsets(starts - offsets[:-1]))
                    ids = [
                        _read_array(
                            ids_file,
                            id_type,
                            starts[first],
                            offsets[end] - offsets[first],
                        )
                        for first, end in runs
                    ]
                    yield {
                        "doc_id": chunk["doc_id"],
                        "start": shard_starts[shard] + starts,
                        "n_tokens": chunk["n_tokens"],
                        "ids": binary_column(np.concatenate(ids, dtype="<u4"), offsets),
                    }


def _write_shard(
    folder: str,
    encoder: Broadcast,
    id_type: str,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    shard = TaskContext.get().partitionId()
    tokens_written = 0
    with _atomic_write(folder, _shard_name(shard, "ids")) as ids_file, _atomic_write(
        folder, _shard_name(shard, "keys")
    ) as keys_file:
        for chunk in iter_chunks(batches, "text", _ENCODE_BATCH_BYTES):
            ids, offsets = encoder.value.encode(chunk["text"])
            ids_file.write(np.insert(ids.astype(id_type), offsets[1:], end_id))
            keys_file.write(chunk["doc_id"].to_numpy().astype("<i8"))
            offsets = tokens_written + offsets + np.arange(len(offsets))
            tokens_written = offsets[-1]
            shards = np.full(len(chunk), shard)
            yield {
                "doc_id": chunk["doc_id"],
                "shard": shards,
                "offset": offsets[:-1],
                "n_tokens": np.diff(offsets),
            }


def _write_index_partition(folder: str, places: pa.Table) -> Columns:
    part = places["part"][0].as_py()
    hashes = _hash_keys(places["doc_id"].to_numpy())
    pilots = find_pilots(hashes)
    slots = np.empty(len(hashes), SLOT_DTYPE)
    positions = slot_indices(
        hashes, pilots[bucket_indices(hashes, len(slots))], len(slots)
    )
    slots["fingerprint"][positions] = hashes
    for name in SLOT_DTYPE.names[1:]:
        slots[name][positions] = places[name].to_numpy()
    with _atomic_write(folder, _index_partition_name(part)) as index:
        index.write(pilots.tobytes() + slots.tobytes())
    return {"part": [part], "n_keys": [len(slots)]}


def _hash_keys(doc_ids: np.ndarray) -> np.ndarray:
    return mix(doc_ids.view(np.uint64))


def _with_index_partition(df: DataFrame, n_parts: int) -> DataFrame:
    def add_partition_column(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            parts = _hash_keys(batch["doc_id"].to_numpy()) % np.uint64(n_parts)
            yield {
                **dict(zip(batch.schema.names, batch.columns)),
                "part": parts.astype(np.int32),
            }

    return map_partitions(
        df, add_partition_column, ", ".join([*map(" ".join, df.dtypes), "part int"])
    )


def _split_batches_by_value(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        values = batch[column].to_numpy()
        for start, end in pairwise(run_offsets(values)):
            yield int(values[start]), batch.slice(start, end - start)


def _shard_name(shard: int, extension: str) -> str:
    return f"shard-{shard:06d}.{extension}"


def _index_partition_name(part: int) -> str:
    return f"index-{part:06d}.mph"


def _open_input_file(folder: str, name: str) -> pa.NativeFile:
    fs, path = pyarrow.fs.FileSystem.from_uri(folder)
    return fs.open_input_file(f"{path}/{name}")


def _read_array(
    file: pa.NativeFile, dtype: np.dtype, start: int, count: int, after: int = 0
) -> np.ndarray:
    return np.frombuffer(
        file.read_at(int(count) * dtype.itemsize, after + int(start) * dtype.itemsize),
        dtype,
    )


@contextmanager
def _atomic_write(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream to a temporary file, and rename the file to `name` once the write succeeds."""
    fs, path = pyarrow.fs.FileSystem.from_uri(folder)
    temp_path = f"{path}/_pending-{uuid4().hex}"
    fs.create_dir(path)
    with fs.open_output_stream(temp_path) as stream:
        yield stream
    fs.move(temp_path, f"{path}/{name}")

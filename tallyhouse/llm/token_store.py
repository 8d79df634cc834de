"""Store token ids in raw binary shards with constant-time lookup by document key.

A store is a folder on any file system supported by both Spark and PyArrow:

- ``ids/<shard>.bin`` contains only the little-endian token ids of consecutive documents, so it
  can be memory-mapped. Each shard is named after its first ``doc_id``. Concatenating the shards
  in that order gives the whole corpus sorted by ``doc_id``.
- ``index/<part>.hash`` is a minimal perfect hash function over the keys of one index partition,
  and ``index/<part>.slots`` has one ``SLOT_DTYPE`` record per key, indexed by that hash. Each
  slot stores a fingerprint to reject unknown keys that hash to it. A larger corpus gets more
  partitions rather than larger ones.
- ``keys`` is a Parquet table of the stored ``doc_id`` values.
- ``store.json`` is written last and marks the store as complete.
"""

import json
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import groupby
from os.path import abspath
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod

from tallyhouse.errors import InputError
from tallyhouse.llm.arrays import mix64, lengths_to_offsets, run_offsets
from tallyhouse.llm.corpus import ScratchTables, select_texts
from tallyhouse.llm.perfect_hash import PerfectHash
from tallyhouse.llm.tokenizing import Encoder
from tallyhouse.operators.ranking import SortedPartitions
from tallyhouse.sources import storage

SHARD_BYTES = 256 << 20
KEYS_PER_PARTITION = 50_000
# ``offset`` is a document's token offset within its shard; ``start`` is its global token offset.
SLOT_DTYPE = np.dtype(
    [(name, "<i8") for name in ("fingerprint", "shard", "offset", "n_tokens", "start")]
)

_TOKENS_PER_READ = 1 << 20


class TokenStore:
    """Reader for a complete store. ``get`` needs no Spark session, so data loaders can use it."""

    def __init__(self, folder: str):
        self._folder = folder
        if not _exists(f"{folder}/store.json"):
            raise InputError(f"there is no complete token store at {folder}")
        with _open(f"{folder}/store.json") as file:
            metadata = json.load(file)
        self._id_type = np.dtype(metadata["id_type"])
        self._parts = metadata["parts"]
        self._functions: dict[int, PerfectHash] = {}

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids with one slot read and one shard read, or None if absent."""
        fingerprint = _fingerprints(np.array([doc_id], np.int64))
        partition_id = int(fingerprint[0] % self._parts)
        if partition_id not in self._functions:
            self._functions[partition_id] = self._function(partition_id)
        (slot_index,) = self._functions[partition_id].numbers(
            fingerprint.view(np.uint64)
        )
        if slot_index < 0:
            return None
        with _open(f"{self._folder}/index/{partition_id}.slots") as file:
            (slot,) = _read(file, SLOT_DTYPE, slot_index, 1)
        if slot["fingerprint"] != fingerprint[0]:
            return None
        with _open(f"{self._folder}/ids/{slot['shard']}.bin") as file:
            return _read(file, self._id_type, slot["offset"], slot["n_tokens"])

    def keys(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema("doc_id long").parquet(f"{self._folder}/keys")

    def look_up(self, keys: DataFrame, with_ids: bool = True) -> DataFrame:
        """Return ``start``, ``n_tokens``, ``ids_crc32`` and optionally ``ids`` per ``doc_id``.

        The checksum is computed over the ids as little-endian 32-bit integers. Null and unknown
        keys are dropped, and repeated keys are deduplicated.
        """
        distinct_keys = keys.select(col("doc_id").cast("long")).dropna().distinct()
        schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
        return (
            distinct_keys.mapInArrow(
                partial(map, _with_fingerprints), "doc_id long, fingerprint long"
            )
            .groupBy(pmod("fingerprint", lit(self._parts)))
            .applyInArrow(
                lambda partition: self._locate(partition),
                ", ".join(f"{name} long" for name in ("doc_id", *SLOT_DTYPE.names)),
            )
            .repartition("shard", expr(f"offset DIV {_TOKENS_PER_READ}"))
            .sortWithinPartitions("shard", "offset")
            .mapInArrow(
                partial(self._read_documents, with_ids=with_ids),
                schema + ", ids array<int>" * with_ids,
            )
        )

    def _function(self, partition_id: int) -> PerfectHash:
        location = f"{self._folder}/index/{partition_id}.hash"
        if not _exists(location):
            return PerfectHash.build(np.zeros(0, np.uint64))
        with _open(location) as file:
            return PerfectHash.from_bytes(file.read())

    def _locate(self, keys: pa.Table) -> pa.Table:
        fingerprints = keys["fingerprint"].to_numpy()
        partition_id = fingerprints[0] % self._parts
        slot_indices = self._function(partition_id).numbers(
            fingerprints.view(np.uint64)
        )
        rows, slots = np.flatnonzero(slot_indices >= 0), np.zeros(0, SLOT_DTYPE)
        if len(rows):
            with _open(f"{self._folder}/index/{partition_id}.slots") as file:
                slots = np.frombuffer(file.read(), SLOT_DTYPE)[slot_indices[rows]]
        columns = {"doc_id": keys["doc_id"].take(rows)} | {
            name: slots[name] for name in SLOT_DTYPE.names
        }
        return pa.table(columns).filter(slots["fingerprint"] == fingerprints[rows])

    def _read_documents(self, batches, with_ids: bool):
        for batch in batches:
            shard, offset, length = (
                batch[name].to_numpy() for name in SLOT_DTYPE.names[1:4]
            )
            boundaries = run_offsets(shard, offset // _TOKENS_PER_READ)
            for rows in map(slice, boundaries[:-1], boundaries[1:]):
                with _open(f"{self._folder}/ids/{shard[rows.start]}.bin") as file:
                    read = partial(_read, file, self._id_type)
                    documents = [
                        ids.astype("<i4")
                        for ids in map(read, offset[rows], length[rows])
                    ]
                result = batch[rows].select(["doc_id", "start", "n_tokens"])
                result = result.append_column(
                    "ids_crc32", pa.array(map(zlib.crc32, documents))
                )
                if with_ids:
                    ids = pa.ListArray.from_arrays(
                        lengths_to_offsets(length[rows]), np.hstack(documents)
                    )
                    result = result.append_column("ids", ids)
                yield result


def write_token_store(
    docs: DataFrame,
    folder: str,
    encoder: Encoder | None = None,
    shard_bytes: int = SHARD_BYTES,
    part_keys: int = KEYS_PER_PARTITION,
) -> TokenStore:
    """Tokenize documents without truncation into a new store. The folder must not exist yet.

    Each document ends with the EOS id, so a null or empty text is one token. Documents are never
    split, even if they exceed the shard size. The usual corpus input rules apply, and an empty
    DataFrame produces an empty store. Task retries are idempotent.
    """
    spark = docs.sparkSession
    encoder = encoder or Encoder.from_file()
    folder = storage.qualify_path(spark, folder)
    if storage.exists(spark, folder):
        raise InputError(f"{folder} exists already, and a token store replaces nothing")
    with ScratchTables(spark) as scratch:
        write = partial(
            _write_shards, folder=folder, id_type=encoder.id_type, size=shard_bytes
        )
        schema = "doc_id long, fingerprint long, shard long, offset long, n_tokens long"
        doc_locations = scratch.store(
            encoder.map_encoded(select_texts(docs).sort("doc_id"), write, schema)
        )
        num_partitions = doc_locations.count() // part_keys + 1
        shards = doc_locations.groupBy("shard").agg(F.sum("n_tokens").alias("ids"))
        shards = SortedPartitions(
            shards, ["shard"], weights=["ids"]
        ).with_running_totals()
        (
            doc_locations.join(scratch.store(shards), "shard")
            .withColumn("start", col("ids_before") + col("offset"))
            .groupBy(pmod("fingerprint", lit(num_partitions)))
            .applyInArrow(
                lambda partition: _write_index_partition(
                    partition, folder, num_partitions
                ),
                "doc_id long",
            )
            .write.parquet(f"{folder}/keys")
        )
    metadata = {
        "id_type": encoder.id_type,
        "end_id": encoder.end_id,
        "parts": num_partitions,
    }
    with _atomic_write(f"{folder}/store.json") as file:
        file.write(json.dumps(metadata).encode())
    return TokenStore(folder)


def _fingerprints(doc_ids: np.ndarray) -> np.ndarray:
    """Return collision-free fingerprints, so unknown keys are always detected."""
    return mix64(doc_ids.view(np.uint64)).view(np.int64)


def _with_fingerprints(batch: pa.RecordBatch) -> pa.RecordBatch:
    return batch.add_column(
        1, "fingerprint", pa.array(_fingerprints(batch["doc_id"].to_numpy()))
    )


def _write_shards(batches, folder: str, id_type: str, size: int):
    def assign_shards():
        shard, used_bytes = None, size
        for batch in batches:
            for doc_id, ids in zip(
                batch["doc_id"].tolist(), batch["ids"].tolist(), strict=True
            ):
                if used_bytes >= size:
                    shard, used_bytes = doc_id, 0
                yield shard, doc_id, ids
                used_bytes += len(ids)

    for shard, documents in groupby(assign_shards(), lambda document: document[0]):
        lengths = {}
        with _atomic_write(f"{folder}/ids/{shard}.bin") as file:
            for _, doc_id, ids in documents:
                lengths[doc_id] = file.write(ids) // np.dtype(id_type).itemsize
        counts = np.fromiter(lengths.values(), np.int64)
        columns = [
            list(lengths),
            np.full(len(counts), shard),
            lengths_to_offsets(counts)[:-1],
            counts,
        ]
        yield _with_fingerprints(
            pa.record_batch(columns, ["doc_id", "shard", "offset", "n_tokens"])
        )


def _write_index_partition(
    doc_locations: pa.Table, folder: str, num_partitions: int
) -> pa.Table:
    fingerprints = doc_locations["fingerprint"].to_numpy()
    perfect_hash = PerfectHash.build(fingerprints.view(np.uint64))
    slot_indices = perfect_hash.numbers(fingerprints.view(np.uint64))
    slots = np.zeros(len(doc_locations), SLOT_DTYPE)
    for name in SLOT_DTYPE.names:
        slots[name][slot_indices] = doc_locations[name].to_numpy()
    for extension, content in (
        ("hash", perfect_hash.to_bytes()),
        ("slots", slots.tobytes()),
    ):
        with _atomic_write(
            f"{folder}/index/{fingerprints[0] % num_partitions}.{extension}"
        ) as file:
            file.write(content)
    return doc_locations.select(["doc_id"])


def _read(file: pa.NativeFile, item: np.dtype, first: int, count: int) -> np.ndarray:
    data = file.read_at(int(count) * item.itemsize, int(first) * item.itemsize)
    if len(data) < count * item.itemsize:
        raise InputError("a file of the token store is cut off")
    return np.frombuffer(data, item)


def _resolve_file_system(location: str) -> tuple[FileSystem, str]:
    """Return the file system and path. URIs are percent-encoded, as Spark leaves them unescaped."""
    scheme, is_uri, path = location.partition(":/")
    return FileSystem.from_uri(
        f"{scheme}:/{quote(path, '/:@')}" if is_uri else abspath(location)
    )


def _exists(location: str) -> bool:
    file_system, path = _resolve_file_system(location)
    return file_system.get_file_info(path).type != FileType.NotFound


def _open(location: str) -> pa.NativeFile:
    file_system, path = _resolve_file_system(location)
    return file_system.open_input_file(path)


@contextmanager
def _atomic_write(location: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it, so a failed task leaves no partial output."""
    file_system, path = _resolve_file_system(location)
    folder = path.rpartition("/")[0]
    file_system.create_dir(folder)
    temp_path = f"{folder}/_{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path, buffer_size=1 << 20) as file:
        yield file
    file_system.move(temp_path, path)

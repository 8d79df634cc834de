"""Micro-batch upserts on plain Parquet."""

from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallyhouse.operators.columns import literal_table
from tallyhouse.operators.documents import get_latest_versions
from tallyhouse.sources import storage
from tallyhouse.sources.outputs import OutputFolder
from tallyhouse.sources.tables import write_parquet

# ID of the micro-batch that wrote the row.
BATCH_COLUMN = "_batch"


class _FolderInfo(NamedTuple):
    batch_id: int
    path: str
    size: int


class KeyedTable:
    """A merge-on-read table that keeps the row with the highest ``order`` for each ``key``.

    Each batch writes only its own rows to ``<batch>/changes``, and readers deduplicate by key.
    Once the changes reach the size of the base table, a batch instead compacts the table into
    ``<batch>/snapshot``, and earlier folders are no longer read. This bounds write amplification
    by a constant factor.

    Success markers provide exactly-once semantics: folders without one are ignored, and committed
    batches are skipped when replayed after a restart.

    With ``expire``, folders created by this writer are deleted two snapshots later, giving
    in-flight readers time to finish. Folders from earlier runs are never deleted.
    """

    def __init__(
        self,
        output: OutputFolder,
        name: str,
        schema: str,
        key: Sequence[str],
        order: Sequence[str | Column] = (BATCH_COLUMN,),
        min_batches_per_snapshot: int = 20,
        expire: bool = False,
    ):
        self.columns = StructType.fromDDL(schema).names
        # Batch IDs are only meaningful with the stream's checkpoint, so store it with the table.
        self.checkpoint = output.path(f"{name}/_checkpoint")
        self._spark = output.spark
        self._root = output.path(name)
        self._schema = f"{schema}, {BATCH_COLUMN} bigint"
        self._key = key
        self._order = order
        self._min_batches_per_snapshot = min_batches_per_snapshot
        self._expire = expire
        self._superseded, self._current = storage.ScratchScope(
            self._spark
        ), storage.ScratchScope(self._spark)

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self._resolve(self._find_folders()).drop(BATCH_COLUMN)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert rows, which must have unique keys. Can be passed directly to ``foreachBatch``."""
        if self._folders and batch_id <= self._folders[-1].batch_id:
            # A stateful query only commits its state if the replayed batch is fully evaluated.
            df.write.format("noop").mode("append").save()
            return
        df = df.select(*self.columns, lit(batch_id).cast("bigint").alias(BATCH_COLUMN))
        folder_type = "changes"
        active_folders = self._folders
        if self._is_snapshot_due():
            folder_type, active_folders = "snapshot", []
            df = get_latest_versions(
                self._scan(self._folders).union(df), self._key, self._order
            )
        path = f"{self._root}/{batch_id}/{folder_type}"
        scope = (
            storage.ScratchScope(self._spark)
            if folder_type == "snapshot"
            else self._current
        )
        if self._expire:
            scope.claim(f"{self._root}/{batch_id}")
        write_parquet(df, path)
        if scope is not self._current:
            self._superseded.release()
            self._superseded, self._current = self._current, scope
        self._folders = [*active_folders, self._measure(batch_id, path)]

    def add(self, increments: DataFrame, batch_id: int) -> None:
        """Add ``increments`` to the stored values for each key and upsert the new totals."""
        sums = (
            F.sum(name).alias(name) for name in self.columns if name not in self._key
        )
        totals = (
            increments.withColumn("_changed", lit(True))
            .unionByName(self._resolve(self._folders), allowMissingColumns=True)
            .groupBy(*self._key)
            .agg(*sums, F.max("_changed").alias("_changed"))
        )
        self.upsert(totals.filter("_changed"), batch_id)

    @cached_property
    def _folders(self) -> list[_FolderInfo]:
        """Active folders, cached to avoid repeated listings. Assumes a single writer."""
        return self._find_folders()

    def _find_folders(self) -> list[_FolderInfo]:
        """List the latest snapshot and all subsequent committed batches, in batch order."""
        markers = storage.glob_paths(self._spark, f"{self._root}/[0-9]*/*/_SUCCESS")
        committed = sorted(
            (int(m.split("/")[-3]), m.removesuffix("/_SUCCESS")) for m in markers
        )
        snapshot_id = max(
            (batch_id for batch_id, path in committed if path.endswith("/snapshot")),
            default=0,
        )
        return [
            self._measure(batch_id, path)
            for batch_id, path in committed
            if batch_id >= snapshot_id
        ]

    def _measure(self, batch_id: int, path: str) -> _FolderInfo:
        return _FolderInfo(batch_id, path, storage.get_total_bytes(self._spark, path))

    def _is_snapshot_due(self) -> bool:
        if len(self._folders) < self._min_batches_per_snapshot:
            return False
        base, *changes = self._folders
        return sum(folder.size for folder in changes) >= base.size

    def _resolve(self, folders: list[_FolderInfo]) -> DataFrame:
        df = self._scan(folders)
        return (
            get_latest_versions(df, self._key, self._order) if len(folders) > 1 else df
        )

    def _scan(self, folders: list[_FolderInfo]) -> DataFrame:
        if not folders:
            return literal_table(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(
            *(folder.path for folder in folders)
        )

"""Read raw tables as streams and run streaming queries with ``foreachBatch``."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import InputError
from tallyhouse.sources import schemas, storage
from tallyhouse.sources.tables import table_path

# Some queries keep one state row per order, so store state on disk rather than on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamOptions:
    """Trigger, batch size and retention options for a streaming query.

    By default, the query processes all available data and stops. With ``every``, it keeps running
    at that trigger interval. With ``expire``, it deletes superseded table versions that it wrote.
    """

    every: str | None = None
    files_per_batch: int = 1000
    expire: bool = False


DEFAULT_STREAM_OPTIONS = StreamOptions()


def read_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Read ``<name>.parquet`` as a file stream, using the table's declared schema."""
    path = table_path(data_dir, name)
    if not storage.exists(spark, path):
        raise InputError(f"there is nothing to stream at {path}")
    if not storage.is_folder(spark, path):
        # The file stream source requires a folder or a glob, so match a single file with a glob.
        path = table_path(data_dir, f"{{{name}}}")
    reader = spark.readStream.schema(schemas.TABLE_SCHEMAS[name])
    return reader.option("maxFilesPerTrigger", pace.files_per_batch).parquet(path)


def run_stream(
    stream: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> None:
    """Call ``handle_batch`` on each micro-batch in update mode, resuming from ``checkpoint``."""
    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(handle_batch)
        .trigger(**trigger)
    )
    with _apply_default_settings(stream.sparkSession, _STATE_SETTINGS):
        query = writer.option("checkpointLocation", checkpoint).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A query copies them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)

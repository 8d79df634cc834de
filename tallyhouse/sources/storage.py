"""Shared file system utilities for intermediate tables and small sidecar files.

All access goes through the Hadoop FileSystem API, so any path that Spark can read is supported.
"""

import tempfile
import uuid
from collections.abc import Sequence
from fnmatch import fnmatch
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import ConfigurationError, InputError

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the durable folder shared by all executors.

    The folder must be configured, except in local mode, which falls back to a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder is None:
        if not context.master.startswith("local"):
            raise ConfigurationError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tallyhouse-")
        context.setCheckpointDir(folder)
    return folder


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/tallyhouse/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table in the shared folder and read it back.

    The table survives executor loss. Unlike a checkpoint, it is columnar and gives the planner
    accurate size statistics. It is deleted when the application exits.
    """
    return ScratchScope(df.sparkSession).store(df)


class ScratchScope:
    """Context manager that tracks scratch tables and deletes them on exit.

    Only folders that did not exist when they were registered are deleted.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: list[str] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.release()

    def new_folder(self) -> str:
        """Register and return a unique path under the shared folder."""
        self._folders.append(new_folder(self._spark, "scratch"))
        return self._folders[-1]

    def claim(self, folder: str) -> None:
        """Take charge of a folder that is about to be written, unless it exists already."""
        if not exists(self._spark, folder):
            self._folders.append(folder)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a scratch table that stays readable until it is released."""
        folder = self.new_folder()
        df.write.parquet(folder)
        file_system, path = _locate(self._spark, folder)
        file_system.deleteOnExit(path)
        return df.sparkSession.read.schema(df.schema).parquet(folder)

    def release(self, keep_last: int = 0) -> None:
        """Delete all tracked tables except the most recent ``keep_last``."""
        while len(self._folders) > keep_last:
            file_system, path = _locate(self._spark, self._folders.pop(0))
            file_system.cancelDeleteOnExit(path)
            file_system.delete(path, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``. Unlike ``materialize``, this preserves partitions and their row order."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(get_shared_folder(df.sparkSession))
    return df.checkpoint()


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _locate(spark, location)
    return file_system.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified URI that resolves the same in every process."""
    file_system, path = _locate(spark, location)
    return file_system.makeQualified(path).toString()


def is_folder(spark: SparkSession, location: str) -> bool:
    file_system, path = _locate(spark, location)
    return file_system.exists(path) and file_system.getFileStatus(path).isDirectory()


def get_total_bytes(spark: SparkSession, folder: str) -> int:
    file_system, path = _locate(spark, folder)
    return file_system.getContentSummary(path).getLength()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, path = _locate(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )


def check_safe_to_overwrite(
    spark: SparkSession, folder: str, allowed_patterns: Sequence[str]
) -> None:
    """Raise ``InputError`` if ``folder`` is a file or has entries matching no allowed pattern.

    This prevents data loss from a mistyped output path.
    """
    names = (path.rpartition("/")[2] for path in glob_paths(spark, f"{folder}/*"))
    unexpected = [
        name
        for name in names
        if not any(fnmatch(name, pattern) for pattern in allowed_patterns)
    ]
    if unexpected or (exists(spark, folder) and not is_folder(spark, folder)):
        raise InputError(
            f"{folder} is not an earlier output of this kind, so it is not replaced"
        )


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file."""
    file_system, path = _locate(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small UTF-8 file."""
    file_system, path = _locate(spark, location)
    stream = file_system.create(path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def _locate(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path

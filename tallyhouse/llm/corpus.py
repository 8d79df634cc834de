"""Document normalization and intermediate storage shared by all corpus operators.

A corpus is a table with an integer ``doc_id`` and a ``text`` column. The *corpus rules* are:

- Null text is treated as an empty string.
- Rows with a null ``doc_id`` cannot be referenced and are dropped.
- Rows are deduplicated by ``doc_id``, keeping the row whose text sorts last.
- Other columns may have any name. Operators that return documents pass them through.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    max_by,
    octet_length,
    struct,
    to_json,
)

from tallyhouse.functions.columns import named
from tallyhouse.operators.columns import require_columns
from tallyhouse.operators.joins import get_broadcast_threshold, estimate_size_bytes
from tallyhouse.sources.storage import ScratchScope
from tallyhouse.sources.tables import write_parquet

DECISION_BYTES = 16 << 20

_SHUFFLE_CLEANUP_SETTINGS = {
    # By default Spark keeps shuffle files until garbage collection, so a multi-step job would need
    # enough disk space for all of its shuffles at once.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep Arrow batches small: several copies of each are held outside Spark-managed memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name) for name in settings}
    for setting in settings.items():
        spark.conf.set(*setting)
    try:
        yield
    finally:
        for setting in previous_settings.items():
            spark.conf.set(*setting)


class ScratchTables(ScratchScope):
    """Scratch storage that cleans up shuffle files after materializing each table."""

    def store(self, df: DataFrame) -> DataFrame:
        with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
            return super().store(df)


def write_with_shuffle_cleanup(df: DataFrame, path: str) -> DataFrame:
    """Call ``write_parquet`` with shuffle file cleanup enabled."""
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        return write_parquet(df, path)


def stored(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in shared storage for the lifetime of the application."""
    return ScratchTables(df.sparkSession).store(df)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and add a broadcast hint if its files are small enough.

    Broadcasting avoids shuffling the much larger corpus in a join. No hint is added if the table
    is too large or broadcast joins are disabled for the session.
    """
    table = stored(df)
    can_broadcast = (
        get_broadcast_threshold(df.sparkSession) >= 0
        and estimate_size_bytes(table) <= DECISION_BYTES
    )
    return broadcast(table) if can_broadcast else table


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Keep one full row per non-null ``doc_id``. Texts are shuffled only if duplicates exist."""
    require_columns(docs, ["doc_id", "text"], "the corpus")
    docs = docs.filter(col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().filter("count > 1").count() == 0:
        return docs
    row = struct(*map(named, docs.columns))
    selected_row = max_by(row, struct("text", to_json(row)))
    return docs.groupBy("doc_id").agg(selected_row.alias("row")).select("row.*")


def select_texts(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Deduplicate and select ``doc_id``, ``text`` (empty if null) and ``extra_columns``."""
    require_columns(docs, extra_columns, "the corpus")
    return deduplicate_by_doc_id(docs).select(
        col("doc_id").cast("long").alias("doc_id"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
        *map(named, extra_columns),
    )


def count_text_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(octet_length("text"))).first()[0] or 0


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return documents whose ``doc_id`` is not in ``excluded``, preserving the input columns."""
    excluded = broadcast_if_small(excluded.select("doc_id"))
    remaining_docs = deduplicate_by_doc_id(docs).join(excluded, "doc_id", "left_anti")
    return remaining_docs.select(*map(named, docs.columns))

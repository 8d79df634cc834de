"""Exact ranks and running totals over whole tables, or over groups of any size.

A window function sends each group to one task. This module range-partitions and sorts the table
instead, so a large group can span many partitions. A row's position is its position within its
partition plus an offset for the preceding partitions, which requires only one small summary row
per partition and group.
"""

import re
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    desc,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from tallyhouse.functions.columns import named
from tallyhouse.operators.cleaning import nan_to_null
from tallyhouse.operators.columns import literal_table
from tallyhouse.operators.joins import skew_join
from tallyhouse.sources.storage import materialize

_GROUP = "_group"
_PARTITION_ID = "_slice"
_ROW_ID = "_serial"
_FIRST_ROW_ID = "_first_serial"
_ROW_COUNT = "_rows"


class SortedPartitions:
    """A DataFrame sorted by group and ``order``, and materialized as range partitions.

    Materializing keeps the partitions stable: Spark resamples range boundaries on every
    evaluation, and the data is read twice. ``weights`` names the count columns to sum in
    running totals.
    """

    def __init__(
        self,
        df: DataFrame,
        order: Sequence[Column | str],
        by: Sequence[str] = (),
        weights: Sequence[str] = (),
    ):
        self._columns = [named(name) for name in df.columns]
        self._weights = weights
        self._is_grouped = bool(by)
        self._rows = materialize(
            _range_sort(df, [*by, *order]).withColumns(
                {
                    # Wrap the group key in a struct so that the join below is null-safe.
                    _GROUP: struct(*by) if by else lit(0),
                    _PARTITION_ID: spark_partition_id(),
                    _ROW_ID: monotonically_increasing_id(),
                }
            )
        )

    def with_positions(self, position_column: str, group_size_column: str) -> DataFrame:
        """Add each row's one-based position within its group, and the group's row count."""
        span = col(_span_column_name(_ROW_COUNT))
        return self._join_spans(self._spans()).select(
            *self._columns,
            (span.start + col(_ROW_ID) - col(_FIRST_ROW_ID) + 1).alias(position_column),
            span.total.alias(group_size_column),
        )

    def with_running_totals(self, partition_filter: Column | None = None) -> DataFrame:
        """Add ``<weight>_before`` (the sum over preceding rows) and ``<weight>_total`` per group.

        ``partition_filter`` is a predicate on ``span``. Partitions that fail it are pruned before
        the shuffle, but still contribute to the totals.
        """
        spans_df = (
            self._spans()
            if partition_filter is None
            else self._spans().filter(partition_filter)
        )
        partition_window = Window.partitionBy(_PARTITION_ID, _GROUP).orderBy(_ROW_ID)
        totals = []
        for weight in self._weights:
            span = self.span(weight)
            preceding_sum = (
                span.start + F.sum(weight).over(partition_window) - col(weight)
            )
            totals += [
                preceding_sum.alias(f"{weight}_before"),
                span.total.alias(f"{weight}_total"),
            ]
        return self._join_spans(spans_df).select(*self._columns, *totals)

    @staticmethod
    def span(weight: str) -> Column:
        """Return a group's running sum at a partition's ``start`` and ``end``, and its ``total``."""
        return col(_span_column_name(weight))

    def _spans(self) -> DataFrame:
        sums = {_ROW_COUNT: F.count("*")} | {
            weight: F.sum(weight) for weight in self._weights
        }
        partition_totals_df = self._rows.groupBy(_PARTITION_ID, _GROUP).agg(
            F.min(_ROW_ID).alias(_FIRST_ROW_ID),
            *(s.alias(name) for name, s in sums.items()),
        )
        group_window = Window.partitionBy(_GROUP)

        def build_span(name: str) -> Column:
            end = F.sum(name).over(group_window.orderBy(_PARTITION_ID))
            return struct(
                (end - col(name)).alias("start"),
                end.alias("end"),
                F.sum(name).over(group_window).alias("total"),
            ).alias(_span_column_name(name))

        return partition_totals_df.select(
            _PARTITION_ID, _GROUP, _FIRST_ROW_ID, *map(build_span, sums)
        )

    def _join_spans(self, spans_df: DataFrame) -> DataFrame:
        # Ungrouped data has at most one span per shuffle partition, so broadcasting is safe.
        return self._rows.join(
            spans_df if self._is_grouped else broadcast(spans_df),
            [_PARTITION_ID, _GROUP],
        )


def rank_first(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str = "rank",
    by: Sequence[str] = (),
) -> DataFrame:
    """Number the rows 1 to n in the given order. End ``order`` with a key to break ties."""
    return SortedPartitions(df, order, by).with_positions(name, "_size").drop("_size")


def rank_average(
    df: DataFrame, column: str, name: str = "rank", ascending: bool = False
) -> DataFrame:
    """Rank by a column, descending by default. Ties get their average rank; missing values, null.

    Only the distinct values are sorted. Their ranks are joined back, by broadcast if few enough.
    """
    values_df = df.withColumn("_value", nan_to_null(df, column))
    counts_df = (
        values_df.groupBy("_value")
        .agg(F.count("_value").alias("ties"))
        .filter("ties > 0")
    )
    order = asc("_value") if ascending else desc("_value")
    ranks_df = (
        SortedPartitions(counts_df, [order], weights=["ties"])
        .with_running_totals()
        .select("_value", (col("ties_before") + (col("ties") + 1) / 2).alias(name))
    )
    ranked_df = skew_join(values_df, materialize(ranks_df), "_value")
    return ranked_df.select(*map(named, df.columns), name)


def sort_rows(
    df: DataFrame, by: str, ascending: bool = True, key: Sequence[str] = ()
) -> DataFrame:
    """Sort by one column, with nulls last in either direction and ties broken by ``key``."""
    primary_order = (
        named(by).asc_nulls_last() if ascending else named(by).desc_nulls_last()
    )
    return _range_sort(df, [primary_order, *map(named, key)])


def number_rows_in_write_order(
    parquet_df: DataFrame, name: str = "position"
) -> DataFrame:
    """Prepend a one-based row number to a Parquet table, in the order Spark wrote the rows.

    Only the row count of each file is collected to the driver.
    """

    def parse_write_order(file_name: str) -> tuple[int, ...]:
        return tuple(map(int, re.match(r"part-(\d+)-.*c(\d+)\.", file_name).groups()))

    indexed_df = parquet_df.withColumns(
        {"_file": col("_metadata.file_name"), "_index": col("_metadata.row_index")}
    )
    row_counts = dict(indexed_df.groupBy("_file").count().collect())
    files = sorted(row_counts, key=parse_write_order)
    offsets = zip(
        files, accumulate(map(row_counts.get, files), initial=1), strict=False
    )
    offsets_df = literal_table(
        parquet_df.sparkSession, list(offsets), "_file string, _first bigint"
    )
    position = (col("_first") + col("_index")).alias(name)
    return indexed_df.join(offsets_df, "_file", "left").select(
        position, *map(named, parquet_df.columns)
    )


def top_rows(
    df: DataFrame,
    order: Sequence[Column | str],
    count: int,
    position_column: str = "position",
) -> DataFrame:
    """Return the first ``count`` rows in the given order, with a one-based row number prepended.

    Each task keeps only its local top rows, which avoids a global sort.
    """
    top_df = df.orderBy(*order).limit(count).coalesce(1).sortWithinPartitions(*order)
    return top_df.select(
        (monotonically_increasing_id() + 1).cast("int").alias(position_column), "*"
    )


def preview_rows(df: DataFrame, key: str, count: int = 5) -> DataFrame:
    """Return the rows with the smallest keys. Unlike ``limit``, this is deterministic."""
    return top_rows(df, [key], count, "preview_position")


def _range_sort(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort like ``orderBy``, but allow a skewed sort key to span several range partitions.

    Ties are broken by source partition ID, which is stable across task retries.
    """
    salted_df = df.withColumn("_origin", spark_partition_id())
    return salted_df.orderBy(*order, "_origin").drop("_origin")


def _span_column_name(weight: str) -> str:
    return f"_span_{weight}"

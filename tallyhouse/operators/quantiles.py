"""Exact quantiles and quantile bins.

Spark's ``percentile`` collects every distinct value of a column in one task. This module selects
only the rows adjacent to each boundary. Global quantiles use count-based selection. Grouped
quantiles use a distributed sort, since there may be too many groups for count-based selection.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    exists,
    explode,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from tallyhouse.functions.columns import count_true, named
from tallyhouse.functions.numbers import floor_divide
from tallyhouse.operators.cleaning import parse_numbers
from tallyhouse.operators.columns import literal_table, select_columns, stack_columns
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.ranking import SortedPartitions
from tallyhouse.operators.selection import select_rows_by_rank, select_values_by_rank
from tallyhouse.sources.storage import materialize


def exact_quantiles(df: DataFrame, columns: Sequence[str], parts: int) -> DataFrame:
    """Return each ``column_name`` with its ``quantiles`` at 0, 1/parts, ..., 1.

    Quantiles are linearly interpolated over finite values. Columns without any are omitted.
    """
    boundaries = _compute_global_boundaries(
        stack_columns(parse_numbers(df, columns), columns), [], parts
    )
    rows = [
        (name, [quantile for _, quantile in edges])
        for name, edges in boundaries.items()
    ]
    return literal_table(
        df.sparkSession, rows, "column_name string, quantiles array<double>"
    )


def quantile_bins_by_value(
    df: DataFrame, column: str, name: str, parts: int = 5
) -> DataFrame:
    """Add a zero-based quantile bin by value. Ties share a bin and duplicate edges are merged."""
    return quantile_bins(df, by_value={name: named(column)}, parts=parts)


def quantile_bins_by_rank(
    df: DataFrame, column: str, key: Sequence[str], name: str, parts: int = 5
) -> DataFrame:
    """Add a zero-based quantile bin by rank. Bins are nearly equal in size and may split ties."""
    return quantile_bins(df, by_rank={name: named(column)}, key=key, parts=parts)


def quantile_bins(
    df: DataFrame,
    *,
    by_value: Mapping[str, Column] | None = None,
    by_rank: Mapping[str, Column] | None = None,
    key: Sequence[str] = (),
    within: str | None = None,
    parts: int = 5,
) -> DataFrame:
    """Add multiple quantile bin columns without sorting ``df`` itself.

    ``by_value`` and ``by_rank`` map output column names to measures. Ranks are ordered by the
    measure, then by ``key``, ascending. With ``within``, boundaries are computed per non-null
    group. A missing measure gives a null bin. ``df`` is scanned several times, so materialize it
    if it is expensive to compute.
    """
    by_value, by_rank = by_value or {}, by_rank or {}
    names = [*by_value, *by_rank]
    tiebreaker = (struct(*key) if key else lit(0)).alias("key")
    # Each output column holds its measure until the final step replaces it with the bin.
    measures_df = parse_numbers(df.withColumns({**by_value, **by_rank}), names)
    if within:
        group_edges_df = _compute_group_edges(
            measures_df, list(by_value), list(by_rank), tiebreaker, within, parts
        )
        with_edges_df = skew_join(measures_df, materialize(group_edges_df), within)
    else:
        with_edges_df = measures_df.withColumns(
            _compute_global_edges(measures_df, names, list(by_rank), key, parts)
        )

    def get_edge_columns(name: str) -> list[Column]:
        return [named(f"_{name}_{part}") for part in range(parts)]

    bins = {
        name: bin_by_value(named(name), get_edge_columns(name)) for name in by_value
    }
    for name in by_rank:
        sort_key = struct(named(name).alias("value"), tiebreaker)
        bin_index = count_true(sort_key > edge for edge in get_edge_columns(name)[1:])
        bins[name] = when(named(name).isNotNull(), bin_index)
    return select_columns(with_edges_df.withColumns(bins), measures_df.columns)


def bin_by_value(value: Column, edges: Sequence[Column]) -> Column:
    """Return a value's right-closed bin, given ascending ``edges`` that start at the minimum."""
    exceeds_edges = (
        (previous < edge) & (edge < value) for previous, edge in pairwise(edges)
    )
    return when(value.isNotNull(), count_true(exceeds_edges))


def _compute_global_edges(
    measures_df: DataFrame,
    names: list[str],
    by_rank: list[str],
    key: Sequence[str],
    parts: int,
) -> dict[str, Column]:
    """Return the bin edges as literal columns named ``_<name>_<part>``.

    Each edge is a quantile or, for rank bins, the last row at or before that quantile.
    """
    boundaries = _compute_global_boundaries(
        stack_columns(measures_df, names, key), key, parts
    )
    null_boundaries = [((None,) * (1 + len(key)), None)] * parts

    def build_edge(name: str, part: int) -> Column:
        (value, *key_values), quantile = boundaries.get(name, null_boundaries)[part]
        if name not in by_rank:
            return lit(quantile).cast("double")
        fields = zip(key_values, measures_df.select(*key).schema, strict=True)
        fields = [lit(v).cast(field.dataType).alias(field.name) for v, field in fields]
        tiebreaker = struct(*fields) if key else lit(0)
        return struct(lit(value).cast("double").alias("value"), tiebreaker.alias("key"))

    return {
        f"_{name}_{part}": build_edge(name, part)
        for name in names
        for part in range(parts)
    }


def _compute_global_boundaries(
    stacked_df: DataFrame, key: Sequence[str], parts: int
) -> dict[str, list[tuple]]:
    """Return the (last row, quantile) pair of each boundary, keyed by ``column_name``.

    See ``_compute_boundaries`` for the definition of a boundary.
    """

    def locate_boundaries(row_count: int) -> list[tuple[int, int]]:
        return [divmod(part * (row_count - 1), parts) for part in range(parts + 1)]

    def get_adjacent_ranks(row_count: int) -> list[int]:
        return [
            rank
            for index, remainder in locate_boundaries(row_count)
            for rank in (index, index + bool(remainder))
        ]

    def interpolate_boundary(
        rows: Mapping[int, tuple], index: int, remainder: int
    ) -> tuple:
        lower = rows[index][0]
        return rows[index], (
            lower + (rows[index + 1][0] - lower) * (remainder / parts)
            if remainder
            else lower
        )

    non_null_df = stacked_df.filter("value IS NOT NULL")
    selected = (
        select_rows_by_rank(non_null_df, ["value", *key], get_adjacent_ranks)
        if key
        else select_values_by_rank(non_null_df, get_adjacent_ranks)
    )
    return {
        name: [
            interpolate_boundary(rows, *location)
            for location in locate_boundaries(row_count)
        ]
        for name, (row_count, rows) in selected.items()
    }


def _compute_group_edges(
    measures_df: DataFrame,
    by_value: list[str],
    by_rank: list[str],
    tiebreaker: Column,
    within: str,
    parts: int,
) -> DataFrame:
    """Compute the same edge columns as ``_compute_global_edges``, with one row per group."""
    stacked_dfs = [_value_counts(measures_df, by_value, [within])] if by_value else []
    if by_rank:
        rank_values_df = stack_columns(measures_df, by_rank, [within, tiebreaker])
        stacked_dfs.append(
            rank_values_df.filter("value IS NOT NULL").withColumn("rows", lit(1))
        )
    stacked_df = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), stacked_dfs
    )

    def build_edge(name: str, part: int) -> Column:
        value = col("boundaries")[part]["quantile" if name in by_value else "last_row"]
        return F.max(when(col("column_name") == name, value)).alias(f"_{name}_{part}")

    return (
        _compute_boundaries(stacked_df, parts, [within])
        .groupBy(within)
        .agg(
            *(
                build_edge(name, part)
                for name in [*by_value, *by_rank]
                for part in range(parts)
            )
        )
    )


def _value_counts(
    df: DataFrame, columns: Sequence[str], group_columns: list[str]
) -> DataFrame:
    return (
        stack_columns(df, columns, group_columns)
        .filter("value IS NOT NULL")
        .groupBy(*group_columns, "column_name", "value")
        .agg(count("*").alias("rows"))
    )


def _compute_boundaries(
    stacked_df: DataFrame, parts: int, group_columns: list[str]
) -> DataFrame:
    """Compute an array of ``parts + 1`` boundaries for each group and ``column_name``.

    Each input row represents ``rows`` occurrences of ``value`` and may have a ``key`` to break
    ties. Boundary k lies at the zero-based position k(n-1)/parts. It holds the ``last_row`` at
    or before that position and the ``quantile`` interpolated there.
    """
    by = [*group_columns, "column_name"]
    order = [name for name in ("value", "key") if name in stacked_df.columns]

    def is_near_boundary(
        part: Column, start: Column, end: Column, total: Column
    ) -> Column:
        return floor_divide(part * (total - 1), parts).between(start - 1, end - 1)

    part_indices = sequence(lit(0), lit(parts))
    partitions = SortedPartitions(stacked_df, order, by, weights=["rows"])
    span = partitions.span("rows")
    candidates_df = partitions.with_running_totals(
        exists(
            part_indices,
            lambda part: is_near_boundary(part, span.start, span.end, span.total),
        )
    )

    part = col("part")
    start = col("rows_before")
    total = col("rows_total")
    adjacent_df = (
        candidates_df.withColumn("part", explode(part_indices))
        .filter(is_near_boundary(part, start, start + col("rows"), total))
        .groupBy(*by, "part", "rows_total")
        .agg(
            F.min(struct(*order)).alias("last_row"), F.max("value").alias("next_value")
        )
    )
    lower = col("last_row.value")
    fraction = part * (total - 1) % parts / parts
    quantile = when(fraction == 0, lower).otherwise(
        lower + (col("next_value") - lower) * fraction
    )
    boundary = struct("part", "last_row", quantile.alias("quantile"))
    return adjacent_df.groupBy(*by).agg(
        sort_array(collect_list(boundary)).alias("boundaries")
    )

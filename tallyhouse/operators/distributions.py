"""Aggregations for distribution charts: histograms, density curves and scatter grids.

Each scans once for the value range and once for the counts, and returns a DataFrame small enough
to plot. Non-finite values are ignored.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    stddev_samp,
    try_divide,
    when,
)

from tallyhouse.operators.cleaning import drop_unparseable, parse_numbers
from tallyhouse.operators.columns import literal_table, select_columns

# Beyond this many bandwidths, the Gaussian kernel underflows to zero in double precision.
_KERNEL_CUTOFF_BANDWIDTHS = 39
_NEGLIGIBLE_DENSITY = 1e-100


@dataclass(frozen=True)
class _Axis:
    """A numeric range divided into equal-width intervals."""

    low: float
    high: float
    steps: int

    @classmethod
    def over(cls, low: float, high: float, steps: int) -> "_Axis":
        return (
            cls(low, high, steps) if low < high else cls(low - 0.5, high + 0.5, steps)
        )

    def offset(self, value: Column) -> Column:
        return try_divide(self.steps * (value - self.low), lit(self.high - self.low))

    def bin(self, value: Column) -> Column:
        return least(floor(self.offset(value)), lit(self.steps - 1)).cast("int")

    def edge(self, index: Column) -> Column:
        inner_edge = self.low + index * (self.high - self.low) / self.steps
        return when(index == self.steps, self.high).otherwise(inner_edge)


def histogram(df: DataFrame, column: str, bins: int = 50) -> DataFrame:
    """Return ``value_count`` per equal-width bin from min to max, including empty bins.

    Bins include their lower edge. The last bin also includes its upper edge.
    """
    values = _filter_finite_rows(df, x=column)
    low, high = values.agg(F.min("x"), F.max("x")).first()
    if low is None:
        schema = (
            "bin_number int, lower_edge double, upper_edge double, value_count bigint"
        )
        return literal_table(df.sparkSession, [], schema)

    axis = _Axis.over(low, high, bins)
    index = col("number")
    counts = values.groupBy(axis.bin(col("x")).alias("number")).count()
    return _fill_missing_indices(counts, bins).select(
        index.alias("bin_number"),
        axis.edge(index).alias("lower_edge"),
        axis.edge(index + 1).alias("upper_edge"),
        coalesce("count", lit(0)).alias("value_count"),
    )


def kde_curve(df: DataFrame, column: str, num_points: int = 200) -> DataFrame:
    """Evaluate a Gaussian kernel ``density`` on a grid over the values, with Scott's bandwidth.

    The result is exact: each distinct value is weighted by its count and contributes to every grid
    point within the kernel cutoff. It is empty if there are fewer than two distinct values.
    """
    values = _filter_finite_rows(df, x=column)
    low, high, count, stddev = values.agg(
        F.min("x"), F.max("x"), F.count("x"), stddev_samp("x")
    ).first()
    if low == high:
        schema = "point_number int, grid_value double, density double"
        return literal_table(df.sparkSession, [], schema)

    axis = _Axis(low, high, num_points - 1)
    index = col("number")
    x = col("x")
    bandwidth = stddev * count ** (-1 / 5)
    cutoff = _KERNEL_CUTOFF_BANDWIDTHS * bandwidth
    first_index = greatest(floor(axis.offset(x - cutoff)), lit(0)).cast("int")
    last_index = least(ceil(axis.offset(x + cutoff)), lit(num_points - 1)).cast("int")
    distance = (axis.edge(index) - x) / bandwidth
    kernel_sum = F.sum(col("count") * exp(-distance * distance / 2))
    curve = (
        values.groupBy("x")
        .count()
        .withColumn("number", explode(sequence(first_index, last_index)))
        .groupBy("number")
        .agg(
            (kernel_sum / (count * bandwidth * math.sqrt(2 * math.pi))).alias("density")
        )
    )
    density = col("density")
    return _fill_missing_indices(curve, num_points).select(
        index.alias("point_number"),
        axis.edge(index).alias("grid_value"),
        when(density >= _NEGLIGIBLE_DENSITY, density).otherwise(0.0).alias("density"),
    )


def scatter_bins(df: DataFrame, x: str, y: str, bins: int = 50) -> DataFrame:
    """Return ``point_count`` and the lower edges for each non-empty cell of a 2D histogram."""
    points = _filter_finite_rows(df, x=x, y=y)
    x_low, x_high, y_low, y_high = points.agg(
        F.min("x"), F.max("x"), F.min("y"), F.max("y")
    ).first()
    if x_low is None:
        schema = (
            "x_bin int, y_bin int, x_from double, y_from double, point_count bigint"
        )
        return literal_table(df.sparkSession, [], schema)

    x_axis = _Axis.over(x_low, x_high, bins)
    y_axis = _Axis.over(y_low, y_high, bins)
    bin_cols = x_axis.bin(col("x")).alias("x_bin"), y_axis.bin(col("y")).alias("y_bin")
    return (
        points.groupBy(*bin_cols)
        .count()
        .select(
            "x_bin",
            "y_bin",
            x_axis.edge(col("x_bin")).alias("x_from"),
            y_axis.edge(col("y_bin")).alias("y_from"),
            col("count").alias("point_count"),
        )
    )


def _filter_finite_rows(df: DataFrame, **columns: str) -> DataFrame:
    renamed = select_columns(df, list(columns.values())).toDF(*columns)
    return drop_unparseable(parse_numbers(renamed, columns), columns)


def _fill_missing_indices(df: DataFrame, count: int) -> DataFrame:
    """Add a null-filled row for each missing ``number`` in ``range(count)``.

    ``number`` must be unique in ``df``.
    """
    indices_df = literal_table(
        df.sparkSession, [(n,) for n in range(count)], "number int"
    )
    return indices_df.join(broadcast(df), "number", "left")

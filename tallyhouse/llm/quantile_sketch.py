"""Mergeable quantile sketches of non-negative numbers, represented as DataFrames.

A sketch counts values in buckets whose bounds grow geometrically, so any quantile can be estimated
within a fixed relative error (Masson, Rim and Lee, "DDSketch", 2019). Sketches merge by adding
counts. The result is independent of row order and partitioning, and a group of any size is
reduced to a few hundred rows before the shuffle.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, ln, when

RELATIVE_ERROR = 0.01
# Smaller values are treated as 0.
MIN_VALUE = 1e-6

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketch(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Return each bucket's ``midpoint`` and ``weight`` per group, ignoring null values."""
    bucket = ceil(ln(value_col) / math.log(_BUCKET_GROWTH_FACTOR))
    midpoint = when(
        col(value_col) >= MIN_VALUE,
        F.pow(_BUCKET_GROWTH_FACTOR, bucket) * (1 - RELATIVE_ERROR),
    )
    return (
        df.filter(col(value_col).isNotNull())
        .groupBy(*group_cols, midpoint.otherwise(0.0).alias("midpoint"))
        .agg(count("*").alias("weight"))
    )


def merge(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge sketches into coarser groups, or across batches of the same groups."""
    return sketches.groupBy(*group_cols, "midpoint").agg(
        F.sum("weight").alias("weight")
    )


def quantiles(
    sketches: DataFrame, group_cols: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each group's ``size`` and a named column for each requested quantile."""
    window = Window.partitionBy(*group_cols)
    cdf = F.sum("weight").over(window.orderBy("midpoint")) / F.sum("weight").over(
        window
    )
    return (
        sketches.withColumn("reached", cdf)
        .groupBy(*group_cols)
        .agg(
            F.sum("weight").alias("size"),
            *(
                F.min(when(col("reached") >= probability, col("midpoint"))).alias(name)
                for name, probability in probabilities.items()
            ),
        )
    )

"""Joins that handle data skew through salting and broadcasting."""

import math
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    grouping,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import IntegralType, NumericType, StringType

from tallyhouse.errors import InputError
from tallyhouse.functions.columns import named
from tallyhouse.operators.columns import literal_table, rename_columns, select_columns

Skew = Literal["left", "right", "both"]

# Hot keys are detected from a sample. Sampling affects only load balancing, never the result.
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 10
# Each salt bucket targets at most a quarter of an average task's rows.
_SALT_BUCKETS_PER_TASK = 4
# Above this share of the rows, keeping a key out of the shuffle is worth a second scan.
_DOMINANT_SHARE = 0.05

_KEY = "_join_key"
_LEFT_SALT = "_left_salt"
_RIGHT_SALT = "_right_salt"
_MATCHED = "_matched"
_SALT_BUCKETS = "_pieces"


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    how: str = "left",
    skewed: Skew = "left",
    left_keys: DataFrame | None = None,
    broadcast_dominant: bool = False,
) -> DataFrame:
    """Perform a 'left' or 'inner' join, handling hot keys on the side(s) given by ``skewed``.

    The right side is broadcast if it fits the session's broadcast threshold. Otherwise each hot
    key is salted across several tasks, and its rows on the other side are replicated to every
    salt bucket. Adaptive query execution (AQE) is not sufficient here: it never splits the right
    side of a left join, nor a join that directly follows an aggregation.

    Hot key detection requires an extra scan of each skewed side. If ``left`` is expensive to
    compute, pass a cheaper DataFrame with a similar key distribution as ``left_keys``.

    With ``broadcast_dominant``, keys that account for over 5% of the left rows skip the shuffle
    and their right rows are broadcast. If such a key exists, both sides are scanned twice. This
    suits materialized tables with one right row per key, where fewer than 20 rows are broadcast.
    """
    if how not in ("left", "inner"):
        raise InputError(f"how must be 'left' or 'inner', not {how!r}")
    if estimate_size_bytes(right) <= get_broadcast_threshold(right.sparkSession):
        return left.join(broadcast(right), on, how)

    right = right.filter(named(on).isNotNull())
    left_keys = left if left_keys is None else left_keys
    left_hot_keys = (
        hot_keys(left_keys, on, broadcast_dominant) if skewed != "right" else {}
    )
    right_hot_keys = hot_keys(right, on) if skewed != "left" else {}
    dominant_keys = [
        key for key, num_buckets in left_hot_keys.items() if num_buckets == 0
    ]
    if not dominant_keys:
        return _salted_join(left, right, on, how, left_hot_keys, right_hot_keys)

    # Null keys never match, so they can skip the shuffle too.
    skip_shuffle = named(on).isNull() | named(on).isin(
        [k for k in dominant_keys if k is not None]
    )
    broadcast_joined = left.filter(skip_shuffle).join(
        broadcast(right.filter(skip_shuffle)), on, how
    )
    keys_to_salt = {
        key: n for key, n in left_hot_keys.items() if key not in (None, *dominant_keys)
    }
    shuffled = _salted_join(
        left.filter(~skip_shuffle), right, on, how, keys_to_salt, right_hot_keys
    )
    return shuffled.unionByName(broadcast_joined)


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    how: str,
    left_hot_keys: dict[object, int],
    right_hot_keys: dict[object, int],
) -> DataFrame:
    """Perform a shuffle join, salting each side's hot keys to spread them across tasks."""
    salt_cols = []
    if left_hot_keys:
        left = _salt_hot_keys(left, on, left_hot_keys, _LEFT_SALT)
        right = _replicate_hot_keys(right, on, left_hot_keys, _LEFT_SALT).drop(
            _SALT_BUCKETS
        )
        salt_cols.append(_LEFT_SALT)
    if right_hot_keys:
        right = _salt_hot_keys(right, on, right_hot_keys, _RIGHT_SALT)
        left = _replicate_hot_keys(left, on, right_hot_keys, _RIGHT_SALT)
        salt_cols.append(_RIGHT_SALT)

    joined = left.join(right.withColumn(_MATCHED, lit(True)), [on, *salt_cols], how)
    if right_hot_keys:
        # Right-side hot keys always have matches, so drop replicas that hit an empty salt bucket.
        joined = joined.filter(col(_MATCHED).isNotNull() | (col(_SALT_BUCKETS) == 1))
    return joined.drop(_MATCHED, _SALT_BUCKETS, *salt_cols)


def join_with_suffixes(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    skewed: Skew = "left",
    left_keys: DataFrame | None = None,
    broadcast_dominant: bool = False,
) -> DataFrame:
    """Run a left ``skew_join`` that keeps all columns, suffixing overlapping names '_x' and '_y'.

    A join key with the same name on both sides appears once. Keys of incompatible types, such as
    numeric and string, are compared as strings. Null keys never match.
    """
    types = left.schema[left_on].dataType, right.schema[right_on].dataType
    types_compatible = types[0] == types[1] or all(
        isinstance(t, NumericType) for t in types
    )
    shared_key = [left_on] if left_on == right_on else []
    # Joining on the original key column lets a downstream join on it reuse the partitioning.
    on = left_on if shared_key and types_compatible else _KEY

    def add_join_key(df: DataFrame, key: str) -> DataFrame:
        return df.withColumn(
            on, named(key) if types_compatible else named(key).cast("string")
        )

    overlapping_cols = (
        set(left.columns).intersection(right.columns).difference(shared_key)
    )
    left_names = {
        name: f"{name}_x" if name in overlapping_cols else name for name in left.columns
    }
    right_names = {
        name: f"{name}_y" if name in overlapping_cols else name
        for name in right.columns
    }
    right_cols = [name for name in right_names.values() if name not in shared_key]
    joined = skew_join(
        rename_columns(add_join_key(left, left_on), left_names),
        select_columns(
            rename_columns(add_join_key(right, right_on), right_names),
            [on, *right_cols],
        ),
        on,
        skewed=skewed,
        left_keys=None if left_keys is None else add_join_key(left_keys, left_on),
        broadcast_dominant=broadcast_dominant,
    )
    return select_columns(joined, [*left_names.values(), *right_cols])


def attach_global_stats(df: DataFrame, **aggregates: Column) -> DataFrame:
    """Add global aggregates as columns, such as ``latest=F.max("order_date")``."""
    return attach_scalar_row(
        df, df.agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )


def attach_scalar_row(df: DataFrame, row_df: DataFrame) -> DataFrame:
    """Add the columns of ``row_df`` (at most one row) to every row, using one scalar subquery."""
    result = df.withColumn("_row", row_df.select(struct("*")).scalar())
    return result.withColumns(
        {name: col("_row")[name] for name in row_df.columns}
    ).drop("_row")


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The most bytes that may be broadcast: ``spark.sql.autoBroadcastJoinThreshold``."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, derived from its source file sizes."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def hot_keys(
    df: DataFrame, key: str, broadcast_dominant: bool = False
) -> dict[object, int]:
    """Detect hot keys from a sample and return the number of salt buckets for each.

    Every hot key fills more than one bucket, so there are fewer hot keys than total buckets. With
    ``broadcast_dominant``, keys that should skip the shuffle get a bucket count of 0.
    """
    num_buckets = _SALT_BUCKETS_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    top_counts = (
        df.select(named(key).alias("key"))
        .sample(_SAMPLE_FRACTION, seed=0)
        .rollup("key")
        .agg(grouping("key").alias("is_total"), count("*").alias("rows"))
        .orderBy(desc("is_total"), desc("rows"))
        .take(1 + num_buckets)
    )
    if not top_counts:
        return {}
    bucket_size = max(top_counts[0].rows / num_buckets, _MIN_SAMPLED_ROWS)
    salt_limit = (
        _DOMINANT_SHARE * top_counts[0].rows if broadcast_dominant else math.inf
    )
    hot_counts = [r for r in top_counts[1:] if r.rows > bucket_size]
    return {
        r.key: math.ceil(r.rows / bucket_size) if r.rows <= salt_limit else 0
        for r in hot_counts
    }


def _salt_hot_keys(
    df: DataFrame, on: str, buckets: dict[object, int], salt_col: str
) -> DataFrame:
    """Assign each row of a hot key to one of that key's salt buckets.

    The salt must be deterministic across task retries. It hashes the row's integer columns (or
    string columns if there are none) and the partition ID, which spreads out exact duplicates.
    Other columns are not referenced, so column pruning still applies to them.
    """
    int_cols, str_cols = (
        [
            named(f.name)
            for f in df.schema
            if isinstance(f.dataType, type_class) and f.name != on
        ]
        for type_class in (IntegralType, StringType)
    )
    salt = pmod(
        F.hash(*(int_cols or str_cols), spark_partition_id()), col(_SALT_BUCKETS)
    )
    return (
        _with_salt_buckets(df, on, buckets)
        .withColumn(salt_col, salt)
        .drop(_SALT_BUCKETS)
    )


def _replicate_hot_keys(
    df: DataFrame, on: str, buckets: dict[object, int], salt_col: str
) -> DataFrame:
    """Replicate each row of a hot key once per salt bucket."""
    salts = sequence(lit(0), col(_SALT_BUCKETS) - 1)
    return _with_salt_buckets(df, on, buckets).withColumn(salt_col, explode(salts))


def _with_salt_buckets(df: DataFrame, on: str, buckets: dict[object, int]) -> DataFrame:
    """Add the salt bucket count for each row's key. ``hot_keys`` bounds the broadcast size."""
    lookup_rows = [
        (key, num_buckets) for key, num_buckets in buckets.items() if key is not None
    ]
    key_type = df.schema[on].dataType
    key_type = (
        "bigint" if isinstance(key_type, IntegralType) else key_type.simpleString()
    )
    lookup_df = literal_table(
        df.sparkSession, lookup_rows, f"_hot_key {key_type}, {_SALT_BUCKETS} int"
    )
    default_buckets = when(named(on).isNull(), buckets.get(None, 1)).otherwise(1)
    return (
        df.join(broadcast(lookup_df), named(on) == col("_hot_key"), "left")
        .withColumn(_SALT_BUCKETS, coalesce(_SALT_BUCKETS, default_buckets))
        .drop("_hot_key")
    )

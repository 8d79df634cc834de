"""Exact, deterministic train/test splits and balanced class weights.

``randomSplit`` and ``sampleBy`` give approximate sizes and depend on how rows are partitioned.
This module hashes each row's key and assigns the lowest hashes in each class to the test set.
The hash threshold is found by radix selection: hashes are counted by their leading bits, ten more
with each scan, so the input rows are never sorted or shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, shiftright, shiftrightunsigned, xxhash64

from tallyhouse.errors import InputError
from tallyhouse.functions.columns import look_up, named

ClassSizeValidator = Callable[[dict[object, int]], None] | None

SEED = 42
MAX_CLASSES = 100

_HASH_BITS = 60
_BITS_PER_SCAN = 10


def split_random(
    df: DataFrame, key: Sequence[str], test: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Add ``is_test``, true for exactly ceil(n * test) of the n rows if ``key`` is unique."""
    return _split(df, lit(0), key, test, seed, None)


def split_stratified(
    df: DataFrame,
    label: str,
    key: Sequence[str],
    test: float = 0.25,
    seed: int = SEED,
    check: ClassSizeValidator = None,
) -> DataFrame:
    """Split like ``split_random``, allocating test rows in proportion to class size.

    ``check`` is called with the class sizes as soon as they are counted, and may raise.
    """
    return _split(df, named(label), key, test, seed, check)


def count_rows_by_class(df: DataFrame, label: str) -> dict[object, int]:
    """Return the number of rows in each class."""
    class_sizes = dict(df.groupBy(named(label)).count().take(MAX_CLASSES + 1))
    _validate_class_count(class_sizes)
    return class_sizes


def add_balanced_class_weights(df: DataFrame, label: str) -> DataFrame:
    """Add ``class_weight`` so that classes have equal total weight, summing to the row count."""
    class_sizes = count_rows_by_class(df, label)
    weight_per_class = sum(class_sizes.values()) / max(len(class_sizes), 1)
    weights = {value: weight_per_class / size for value, size in class_sizes.items()}
    return df.withColumn("class_weight", look_up(named(label), weights, 0.0))


def _split(
    df: DataFrame,
    label: Column,
    key: Sequence[str],
    test: float,
    seed: int,
    check: ClassSizeValidator,
) -> DataFrame:
    if not 0 < test < 1:
        raise InputError(f"the test share must lie between 0 and 1, not {test}")
    key_hash = shiftrightunsigned(
        xxhash64(lit(seed), *map(named, key)), 64 - _HASH_BITS
    )
    hashes_df = df.select(label.alias("label"), key_hash.alias("ticket"))
    thresholds = _find_hash_thresholds(hashes_df, test, check)
    return df.withColumn("is_test", key_hash < look_up(label, thresholds, 0))


def _find_hash_thresholds(
    hashes_df: DataFrame, test: float, check: ClassSizeValidator
) -> dict[object, int]:
    """Find the exclusive hash threshold that selects each class's exact number of test rows."""
    shift = _HASH_BITS - _BITS_PER_SCAN
    buckets = _count_buckets(hashes_df, shift)
    class_sizes = {label: sum(counts.values()) for label, counts in buckets.items()}
    if check:
        check(class_sizes)
    remaining = _allocate_test_counts(class_sizes, test)
    thresholds = {}
    while buckets:
        buckets_to_refine = {}
        for label, counts in buckets.items():
            for bucket, row_count in sorted(counts.items()):
                if row_count > remaining[label]:
                    if remaining[label] and shift:
                        buckets_to_refine[label] = bucket
                    break
                remaining[label] -= row_count
                thresholds[label] = (bucket + 1) << shift
        in_bucket = shiftright("ticket", shift) == look_up(
            col("label"), buckets_to_refine, -1
        )
        shift -= _BITS_PER_SCAN
        buckets = (
            _count_buckets(hashes_df.filter(in_bucket), shift)
            if buckets_to_refine
            else {}
        )
    return thresholds


def _count_buckets(hashes_df: DataFrame, shift: int) -> dict[object, dict[int, int]]:
    counts_df = hashes_df.groupBy("label", shiftright("ticket", shift)).count()
    buckets = defaultdict(dict)
    for label, bucket, row_count in counts_df.take((MAX_CLASSES << _BITS_PER_SCAN) + 1):
        buckets[label][bucket] = row_count
    _validate_class_count(buckets)
    return buckets


def _allocate_test_counts(
    class_sizes: Mapping[object, int], test: float
) -> dict[object, int]:
    """Allocate test rows by the largest remainder method, breaking ties by ascending label."""
    total_rows = sum(class_sizes.values())
    test_size = math.ceil(total_rows * Fraction(str(test)))
    test_counts = {
        label: test_size * size // total_rows for label, size in class_sizes.items()
    }
    by_remainder = sorted(
        class_sizes,
        key=lambda label: (-(test_size * class_sizes[label] % total_rows), label),
    )
    for label in by_remainder[: test_size - sum(test_counts.values())]:
        test_counts[label] += 1
    return test_counts


def _validate_class_count(classes: Mapping) -> None:
    if None in classes:
        raise InputError("the label must not be null")
    if len(classes) > MAX_CLASSES:
        raise InputError(
            f"the label has over {MAX_CLASSES} values, so they are hardly classes"
        )

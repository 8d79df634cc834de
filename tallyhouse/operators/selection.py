"""Exact selection of rows by rank (order statistics), using counts instead of a sort.

Pivots divide the sort order into buckets: rows equal to a pivot, and rows between two pivots. One
scan counts the rows per bucket, which identifies the bucket of each target rank. Sampling that
bucket gives tighter pivots, until the target is a pivot or its bucket is small enough to collect
(Floyd-Rivest). Each pass shrinks a bucket about twentyfold. Sampling only affects the choice of
pivots, so the result is exact.

Numeric values need no sampling, since their range can be bucketed arithmetically.
"""

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    floor,
    get,
    lit,
    log2,
    rand,
    signum,
    struct,
    when,
)

from tallyhouse.operators.columns import literal_table

SAMPLE_ROWS = 5000
# These limit the number of buckets a numeric scan returns, regardless of cardinality.
_CELLS_PER_DOUBLING, _CELLS_PER_SPAN = 16, 2048


def select_rows_by_rank(
    stacked_df: DataFrame,
    order: Sequence[str],
    get_ranks: Callable[[int], Iterable[int]],
    sample_rows: int = SAMPLE_ROWS,
) -> dict[str, tuple[int, dict[int, tuple]]]:
    """Return the row count n and the ``order`` values at ``get_ranks(n)``, per ``column_name``.

    Ranks are zero-based and ascending, with nulls first. The sort columns must not contain NaN.
    """
    rows_df = stacked_df.select("column_name", struct(*order).alias("row"))
    sizes = dict(rows_df.groupBy("column_name").count().collect())
    searches = {
        name: _RankSearch(size, get_ranks(size)) for name, size in sizes.items()
    }
    while active := {
        name: search for name, search in searches.items() if search.wanted
    }:
        rates = {name: search.rates(sample_rows) for name, search in active.items()}
        sampled_df = _assign_buckets(rows_df, active, rates).filter(
            rand() < col("rates")[col("cell")]
        )
        samples = defaultdict(lambda: defaultdict(list))
        columns = sampled_df.select("column_name", "cell", "row.*").toArrow().columns
        for name, bucket, *row in zip(
            *(column.to_pylist() for column in columns), strict=True
        ):
            samples[name][bucket].append(tuple(row))
        active = {
            name: search
            for name, search in active.items()
            if search.narrow(samples[name])
        }
        if active:
            counts_df = (
                _assign_buckets(rows_df, active, rates)
                .groupBy("column_name", "cell")
                .count()
            )
            for name, bucket, count in counts_df.collect():
                active[name].counts[bucket] = count
    return {name: (sizes[name], search.found) for name, search in searches.items()}


def select_values_by_rank(
    stacked_df: DataFrame, get_ranks: Callable[[int], Iterable[int]]
) -> dict[str, tuple[int, dict[int, tuple]]]:
    """Select like ``select_rows_by_rank``, ordering only by ``value``, a finite double.

    The first scan buckets values by magnitude. Later scans split each bucket containing a target
    rank into equal-width buckets, until the target is its bucket's minimum or maximum.
    """
    value = col("value")
    low = col("low")
    high = col("high")
    magnitude = floor(log2(F.abs(value)) * _CELLS_PER_DOUBLING)
    histograms = _count_buckets(stacked_df, "column_name", signum(value), magnitude)
    sizes = {
        name: sum(count for *_, count in buckets)
        for name, buckets in histograms.items()
    }
    searches = [
        (name, 0, set(get_ranks(sizes[name])), buckets)
        for name, buckets in histograms.items()
    ]
    selected = defaultdict(dict)
    while True:
        spans = defaultdict(list)
        for name, start, target_ranks, buckets in searches:
            starts = list(accumulate((count for *_, count in buckets), initial=start))
            for rank in target_ranks:
                bucket = bisect_right(starts, rank) - 1
                (min_value, max_value, count), offset = (
                    buckets[bucket],
                    rank - starts[bucket],
                )
                if min_value == max_value or offset in (0, count - 1):
                    selected[name][rank] = (max_value if offset else min_value,)
                else:
                    spans[name, starts[bucket], min_value, max_value].append(rank)
        if not spans:
            return {name: (size, selected[name]) for name, size in sizes.items()}
        schema = "span int, column_name string, start long, low double, high double"
        spans_df = literal_table(
            stacked_df.sparkSession, [(i, *s) for i, s in enumerate(spans)], schema
        )
        candidates_df = stacked_df.join(broadcast(spans_df), "column_name").filter(
            value.between(low, high)
        )
        sub_bucket = floor((value - low) / (high - low) * _CELLS_PER_SPAN)
        histograms = _count_buckets(candidates_df, "span", sub_bucket)
        searches = [
            (*span[:2], spans[span], histograms[i]) for i, span in enumerate(spans)
        ]


def _count_buckets(
    df: DataFrame, group_column: str, *bucket_keys: Column
) -> dict[object, list[tuple]]:
    """Return each bucket's (min, max, row count) in ascending order, keyed by ``group_column``."""
    stats_df = df.groupBy(group_column, *bucket_keys).agg(
        F.min("value"), F.max("value"), F.count("*")
    )
    histograms = defaultdict(list)
    for row in stats_df.collect():
        histograms[row[0]].append(row[-3:])
    return {group: sorted(buckets) for group, buckets in histograms.items()}


class _RankSearch:
    """Rank selection state for one column.

    Bucket 2i + 1 holds the rows equal to pivot i. Bucket 2i holds those between it and the
    previous pivot.
    """

    def __init__(self, size: int, target_ranks: Iterable[int]):
        self.wanted, self.found = set(target_ranks), {}
        self.pivots, self.counts = [], [size]

    def rates(self, sample_rows: int) -> list[float]:
        target_buckets = {bucket for _, bucket, _ in self._places() if bucket % 2 == 0}
        return [
            sample_rows / n if bucket in target_buckets else 0.0
            for bucket, n in enumerate(self.counts)
        ]

    def narrow(self, samples: Mapping[int, list[tuple]]) -> bool:
        """Resolve ranks where possible and choose new pivots. Return whether any ranks remain."""
        pivots = set()
        for sample in samples.values():
            sample.sort(key=_nulls_first_key)
        for rank, bucket, offset in self._places():
            sample = samples[bucket]
            if bucket % 2 or len(sample) == self.counts[bucket]:
                self.found[rank] = (
                    self.pivots[bucket // 2] if bucket % 2 else sample[offset]
                )
                continue
            pivots.update(self.pivots[max(bucket // 2 - 1, 0) : bucket // 2 + 1])
            estimate = offset * len(sample) // self.counts[bucket]
            margin = math.isqrt(3 * len(sample))
            candidates = sample[max(estimate - margin, 0) : estimate + margin + 1]
            pivots.update(candidates[:1], candidates[-1:])
        self.wanted -= self.found.keys()
        self.pivots, self.counts = sorted(pivots, key=_nulls_first_key), [0] * (
            2 * len(pivots) + 1
        )
        return bool(self.wanted)

    def _places(self) -> list[tuple[int, int, int]]:
        """Return (rank, bucket, offset within the bucket) for each unresolved rank."""
        starts = list(accumulate(self.counts, initial=0))
        buckets = {rank: bisect_right(starts, rank) - 1 for rank in self.wanted}
        return [
            (rank, bucket, rank - starts[bucket]) for rank, bucket in buckets.items()
        ]


def _assign_buckets(
    df: DataFrame, searches: Mapping[str, _RankSearch], rates: Mapping[str, list[float]]
) -> DataFrame:
    row_type = df.schema["row"].dataType
    row = col("row")
    pivot_lookup = [
        (
            name,
            [dict(zip(row_type.names, p, strict=True)) for p in search.pivots],
            rates[name],
        )
        for name, search in searches.items()
    ]
    schema = f"column_name string, pivots array<{row_type.simpleString()}>, rates array<double>"
    pivot_lookup = literal_table(df.sparkSession, pivot_lookup, schema)
    df = df.join(broadcast(pivot_lookup), "column_name").withColumn("below", lit(0))
    # Unroll the binary search: Spark compiles this, but would interpret a lambda per pivot.
    pivots_below = col("below")
    max_pivots = max(len(search.pivots) for search in searches.values())
    for bit in reversed(range(max_pivots.bit_length())):
        exceeds_pivot = get("pivots", pivots_below + (2**bit - 1)) < row
        df = df.withColumn(
            "below", pivots_below + when(exceeds_pivot, 2**bit).otherwise(0)
        )
    return df.withColumn(
        "cell",
        2 * pivots_below + get("pivots", pivots_below).eqNullSafe(row).cast("int"),
    )


def _nulls_first_key(row: tuple) -> list[tuple]:
    return [(value is not None, value) for value in row]

"""Bin training rows into blocks of one byte per feature value for fast repeated scans."""

import math
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, xxhash64

from tallyhouse.operators.splitting import SEED

BINS = 32
# As in MLlib, bin edges are estimated from about this many rows and then applied to all rows.
_EDGE_SAMPLE_ROWS = 10_000
# Small enough for a block's arrays to fit in the CPU cache.
_ROWS_PER_BLOCK = 2**15
_MAX_ROWS_PER_TASK = 2**21


class Block(NamedTuple):
    """A block of rows: feature-major ``bins``, ``labels`` and sampling seeds (``tickets``)."""

    bins: np.ndarray
    labels: np.ndarray
    tickets: np.ndarray


def compute_bin_edges(
    df: DataFrame,
    num_rows: int,
    feature_cols: Sequence[str] = (),
    arrange_rows: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> list[np.ndarray]:
    """Compute the candidate split thresholds that MLlib would use on ``arrange_rows(df)``.

    Returns one array per column in ``feature_cols``, which defaults to all columns.
    """
    table = (
        _sample_rows(df, arrange_rows, _EDGE_SAMPLE_ROWS / num_rows)
        if num_rows > _EDGE_SAMPLE_ROWS
        else df.toArrow()
    )
    columns = (
        table[name].to_numpy().astype(float) for name in feature_cols or df.columns
    )
    return [_edges(column, min(num_rows, _EDGE_SAMPLE_ROWS)) for column in columns]


def task_count(spark: SparkSession, num_rows: int) -> int:
    """Return the smallest multiple of the default parallelism that meets the task row limit."""
    cores = spark.sparkContext.defaultParallelism
    return cores * math.ceil(num_rows / (cores * _MAX_ROWS_PER_TASK))


def pack_blocks(df: DataFrame, edges: Sequence[np.ndarray]) -> DataFrame:
    """Bin and pack ``df`` into one row per block. Expects features, then ``label``, ``ticket``."""
    schema = ", ".join(f"{name} binary" for name in Block._fields)
    return df.mapInArrow(partial(_pack, edges=edges), schema)


def unpack_blocks(blocks: DataFrame) -> RDD:
    """Convert ``pack_blocks`` output to a ``Block`` RDD, so short jobs skip query planning."""
    return blocks.rdd.map(_unpack)


def _sample_rows(
    df: DataFrame, arrange_rows: Callable[[DataFrame], DataFrame], fraction: float
) -> pa.Table:
    """Sample rows by arranging and sampling their hashes, which avoids shuffling the features."""
    spark = df.sparkSession
    df = df.withColumn("_digest", xxhash64("*"))
    digests = arrange_rows(df).select("_digest")._jdf
    # Only the JVM RDD sampler selects exactly the same rows as MLlib.
    seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(SEED).nextInt()
    sampled_rdd = digests.javaRDD().sample(False, fraction, seed)
    sampled_digests = DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, digests.schema()), spark
    )
    sampled_digests = sampled_digests.toArrow()
    sampled_rdd.rdd().cleanShuffleDependencies(False)

    matched = df.join(
        broadcast(spark.createDataFrame(sampled_digests)), "_digest", "left_semi"
    )
    matched = matched.dropDuplicates(["_digest"]).toArrow()
    return matched.take(pc.index_in(sampled_digests["_digest"], matched["_digest"]))


def _edges(sample: np.ndarray, expected_size: int) -> np.ndarray:
    """Return midpoints between adjacent values, reduced to equal-frequency edges if too many."""
    # MLlib counts only nonzero values and treats the rest of the expected sample size as zeros.
    nonzero = sample[sample != 0]
    zeros = np.zeros(max(expected_size - len(nonzero), 0))
    values, counts = np.unique(np.append(nonzero, zeros), return_counts=True)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < BINS:
        return midpoints
    edges, cumulative_counts = [], counts.cumsum()
    for i, midpoint in enumerate(midpoints):
        target = (len(edges) + 1) * expected_size / BINS
        if abs(cumulative_counts[i] - target) < abs(cumulative_counts[i + 1] - target):
            edges.append(midpoint)
    return np.array(edges)


def _pack(batches, edges: Sequence[np.ndarray]):
    for table in _batches_to_tables(batches):
        *features, labels, row_seeds = (column.to_numpy() for column in table.columns)
        bins = np.array(list(map(np.searchsorted, edges, features)), np.uint8)
        packed_columns = [[values.tobytes()] for values in (bins, labels, row_seeds)]
        yield pa.record_batch(packed_columns, list(Block._fields))


def _batches_to_tables(batches):
    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(map(len, buffer)) >= _ROWS_PER_BLOCK:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _unpack(row) -> Block:
    labels = np.frombuffer(row.labels)
    bins = np.frombuffer(row.bins, np.uint8).reshape(-1, len(labels))
    return Block(bins, labels, np.frombuffer(row.tickets, np.uint64))

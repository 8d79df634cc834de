"""Distributed regression forest training with one histogram shuffle per tree level.

MLlib stores a bag count and a node id per row and tree, and each task sends statistics for every
node. Here both are computed on demand, and each task sends only its non-empty histogram cells.
The histograms are sparse because rows are range-partitioned by label.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from tallyhouse.errors import ModelError
from tallyhouse.models.bins import pack_blocks, task_count, unpack_blocks
from tallyhouse.models.histograms import (
    Tree,
    find_best_splits,
    empty_histogram,
    take_unchecked,
    summable,
)
from tallyhouse.operators.splitting import SEED

# Node limits that bound per-task histogram memory and per-job shuffle size, respectively.
_PATCH_NODES, _JOB_NODES = 2**11, 2**16
# Maps a 16-bit random value to a row's bootstrap sample count, distributed as Poisson(1).
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)


class _NodeGroup(NamedTuple):
    """A range of open nodes in the tree at index ``number``."""

    number: int
    tree: Tree
    nodes: range


def bagged_trees(
    rows: DataFrame,
    count: int,
    edges: Sequence[np.ndarray],
    trees: int,
    depth: int,
    leaf_rows: int,
) -> pa.Table:
    """Fit each tree on a bootstrap sample of ``rows``; return a table in ``flat_trees`` format."""
    partitioned = rows.repartitionByRange(
        task_count(rows.sparkSession, count), "label", "ticket"
    )
    blocks = unpack_blocks(pack_blocks(partitioned, edges)).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        sum_bound = (
            blocks.map(lambda block: np.abs(block.labels).sum()).sum()
            * _POISSON_LOOKUP.max()
        )
        if not math.isfinite(sum_bound):
            raise ModelError("the labels must be finite numbers")
        forest = [Tree()] * trees
        for _ in range(depth):
            splits_by_tree = {}
            for groups in _batch_node_groups(forest):
                splits_by_group = _find_splits(
                    blocks, groups, edges, sum_bound, leaf_rows
                )
                for group_index, group in enumerate(groups):
                    splits_by_tree.setdefault(group.number, []).append(
                        splits_by_group[group_index]
                    )
            for tree_index, splits in splits_by_tree.items():
                forest[tree_index] = forest[tree_index].grown(np.concatenate(splits))
    finally:
        blocks.unpersist()

    flattened = [tree.flat(edges) for tree in forest]
    for tree in flattened:
        tree["importances"] /= tree["importances"].sum() or 1
    return pa.Table.from_pylist(flattened)


def _batch_node_groups(forest: Sequence[Tree]) -> Iterator[tuple[_NodeGroup, ...]]:
    groups = [
        _NodeGroup(tree_index, tree, tree.open_nodes[start : start + _PATCH_NODES])
        for tree_index, tree in enumerate(forest)
        for start in range(0, len(tree.open_nodes), _PATCH_NODES)
    ]
    return batched(
        groups, _JOB_NODES // max((len(group.nodes) for group in groups), default=1)
    )


def _find_splits(
    blocks: RDD,
    groups: Sequence[_NodeGroup],
    edges: Sequence,
    sum_bound: float,
    leaf_rows: int,
) -> dict[int, np.ndarray]:
    """Return the best splits by node group index. Only the splits are collected to the driver."""
    group_sizes = [len(group.nodes) for group in groups]

    def build_histograms(partition):
        local_blocks = [
            (b.bins, 1 + 1j * summable(b.labels, sum_bound), b.tickets)
            for b in partition
        ]
        buffer = empty_histogram(max(group_sizes) + 1, edges)
        for group_index, (tree_index, tree, nodes) in enumerate(groups):
            yield group_index, _flush_histogram(
                tree.histogram(
                    nodes, edges, _bootstrap(local_blocks, tree_index), buffer
                )
            )

    def select_splits(histograms):
        totals = {}
        for group_index, (nonempty, weights, sums) in histograms:
            if group_index not in totals:
                totals[group_index] = empty_histogram(group_sizes[group_index], edges)
            nonempty = np.flatnonzero(np.unpackbits(nonempty).view(bool))
            np.add.at(totals[group_index].ravel(), nonempty, weights + 1j * sums)
        return (
            (group_index, find_best_splits(cells, leaf_rows))
            for group_index, cells in totals.items()
        )

    num_tasks = max(
        sum(group_sizes) // (4 * _PATCH_NODES), blocks.context.defaultParallelism
    )
    histograms = blocks.mapPartitions(build_histograms).partitionBy(
        min(num_tasks, len(groups)), int
    )
    splits_rdd = histograms.mapPartitions(select_splits)
    splits_by_group = splits_rdd.collectAsMap()
    splits_rdd.cleanShuffleDependencies(blocking=True)
    return splits_by_group


def _flush_histogram(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a bitmap of non-empty cells with their weights and sums, and zero them in place."""
    nodes = np.flatnonzero(cells.real[:, 0].any(axis=1))
    nonempty = np.zeros(cells.shape, bool)
    nonempty[nodes] = cells.real[nodes] > 0
    indices = np.flatnonzero(nonempty)
    values = take_unchecked(cells, indices)
    cells.ravel()[indices] = 0
    return np.packbits(nonempty), values.real.astype(np.uint32), values.imag.copy()


def _bootstrap(blocks, number: int):
    """Yield each block's bootstrap sample for tree ``number``, weighting rows by sample count."""
    multiplier = np.random.default_rng([SEED, number]).integers(
        2**64, dtype=np.uint64
    ) | np.uint64(1)
    for bins, row_stats, row_seeds in blocks:
        counts = take_unchecked(
            _POISSON_LOOKUP, (row_seeds * multiplier >> 48).view(np.int64)
        )
        sampled = np.flatnonzero(counts > 0)
        yield take_unchecked(bins, sampled, axis=1), take_unchecked(
            row_stats, sampled
        ) * take_unchecked(counts, sampled)

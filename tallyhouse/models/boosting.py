"""Distributed gradient boosting with one short job over cached blocks per tree level.

Produces the same trees as MLlib's ``GBTClassifier``. A cached row holds one byte per feature, its
class and its margin, whereas MLlib keeps several objects per row and reallocates them each round.
"""

from collections.abc import Sequence
from functools import partial
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from tallyhouse.errors import ModelError
from tallyhouse.models.bins import Block, pack_blocks, task_count, unpack_blocks
from tallyhouse.models.histograms import (
    Tree,
    find_best_splits,
    take_unchecked,
    summable,
)

# Re-evaluating a few shallow trees is cheaper than caching the margins after every tree.
_TREES_PER_CACHE = 8


def boosted_trees(
    rows: DataFrame,
    count: int,
    edges: Sequence[np.ndarray],
    trees: int,
    depth: int,
    rate: float,
) -> pa.Table:
    """Fit gradient-boosted trees and return a table in ``flat_trees`` format.

    The tree predictions sum to half the log odds of class 1.
    """
    packed = pack_blocks(rows, edges).repartition(task_count(rows.sparkSession, count))
    cached = [
        unpack_blocks(packed).map(_init_margins).persist(StorageLevel.MEMORY_AND_DISK)
    ]
    flattened, pending_trees = [], ()
    try:
        for tree_index in range(trees):
            if len(pending_trees) == _TREES_PER_CACHE:
                updated_blocks = cached[-1].map(
                    partial(_update_margins, trees=pending_trees)
                )
                cached.append(updated_blocks.persist(StorageLevel.MEMORY_AND_DISK))
                pending_trees = ()
            tree = _fit_next_tree(cached[-1], pending_trees, count, edges, depth)
            if tree_index:
                tree.nodes["mean"] *= rate
            else:
                # The first tree fits the -1/+1 labels (half the initial residuals), without shrinkage.
                tree.nodes["mean"] /= 2
                tree.nodes["gain"] /= 4
            flattened.append(tree.flat(edges))
            pending_trees += (tree,)
            if len(cached) > 1:
                cached.pop(0).unpersist()
    finally:
        for blocks in cached:
            blocks.unpersist()
    return pa.Table.from_pylist(flattened)


def _fit_next_tree(
    blocks: RDD,
    pending_trees: Sequence[Tree],
    count: int,
    edges: Sequence[np.ndarray],
    depth: int,
) -> Tree:
    """Fit a tree to the residuals after applying ``pending_trees`` to the cached margins.

    Uses histogram subtraction: only the smaller sibling is aggregated. Sums are exact, so the
    larger sibling's histogram is the parent's minus the smaller one's.
    """

    def compute_residuals(block: tuple) -> tuple:
        bins, signed_labels, margins = _update_margins(block, pending_trees)
        return bins, 1 + 1j * summable(
            2 * (signed_labels - np.tanh(margins)), 4 * count
        )

    def aggregate_histogram(tree: Tree, nodes: np.ndarray | None = None) -> np.ndarray:
        def build_histogram(partition) -> list[np.ndarray]:
            if nodes is not None:
                partition = (
                    _select_node_rows(block, tree, nodes) for block in partition
                )
            return [
                tree.histogram(
                    tree.open_nodes, edges, map(compute_residuals, partition)
                )
            ]

        return blocks.mapPartitions(build_histogram).reduce(add)

    tree = Tree()
    histogram = aggregate_histogram(tree)
    while True:
        splits = find_best_splits(histogram, leaf_rows=1)
        tree = tree.grown(splits)
        if not tree.open_nodes or tree.depth >= depth:
            return tree
        parents = histogram[splits["gain"] > 0]
        splits = splits[splits["gain"] > 0]
        smaller = _smaller_children(parents, splits)
        histogram = aggregate_histogram(tree, tree.open_nodes.start + smaller).copy()
        histogram[smaller ^ 1] = parents - histogram[smaller]


def _smaller_children(parents: np.ndarray, splits: np.ndarray) -> np.ndarray:
    """Return the within-level index of the child with fewer rows for each parent histogram."""
    indices = np.arange(len(parents))
    cumulative_counts = parents.real[indices, splits["feature"]].cumsum(axis=1)
    return 2 * indices + (
        2 * cumulative_counts[indices, splits["bin"]] > cumulative_counts[:, -1]
    )


def _select_node_rows(block: tuple, tree: Tree, nodes: np.ndarray) -> tuple:
    node_mask = np.zeros(len(tree.nodes), bool)
    node_mask[nodes] = True
    rows = np.flatnonzero(take_unchecked(node_mask, tree.leaves_of(block[0])))
    return tuple(take_unchecked(values, rows, axis=-1) for values in block)


def _init_margins(block: Block) -> tuple:
    """Return the block's bins, its labels encoded as -1/+1, and zero-initialized margins."""
    if not np.isin(block.labels, (0, 1)).all():
        raise ModelError("the labels must be 0 or 1")
    return (
        block.bins,
        (2 * block.labels - 1).astype(np.int8),
        np.zeros(len(block.labels)),
    )


def _update_margins(block: tuple, trees: Sequence[Tree]) -> tuple:
    bins, signed_labels, margins = block
    for tree in trees:
        margins = margins + take_unchecked(tree.nodes["mean"], tree.leaves_of(bins))
    return bins, signed_labels, margins

"""Distributed connected components for graphs of any size."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tallyhouse.llm.corpus import ScratchTables

MAX_EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, scratch: ScratchTables, max_task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` in edges ``(a, b)`` to its ``component``, the smallest reachable node ID.

    Each pass contracts every node into its first neighbour in a random ordering, which shrinks
    the graph by a constant fraction regardless of its diameter. Once at most ``max_task_edges``
    edges remain, they are resolved in a single task. Self-loops are ignored.
    """
    labels = scratch.store(_label_components(edges, scratch, max_task_edges, depth=0))
    component_ids = scratch.store(
        labels.groupBy("label").agg(F.min("node").alias("component"))
    )
    return labels.join(component_ids, "label").select("node", "component")


def _label_components(
    edges: DataFrame, scratch: ScratchTables, max_task_edges: int, depth: int
) -> DataFrame:
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    edges = scratch.store(edges.filter("a != b").select(*endpoints).distinct())
    if edges.count() <= max_task_edges:
        return edges.coalesce(1).mapInArrow(_label_in_memory, "node long, label long")

    sort_keys = (
        struct(xxhash64(endpoint, lit(depth)), col(endpoint).alias("id"))
        for endpoint in "ab"
    )
    min_sort_key = least(*sort_keys)
    parents = scratch.store(
        edges.select(
            explode(array("a", "b")).alias("node"), min_sort_key.alias("first")
        )
        .groupBy("node")
        .agg(F.min("first")["id"].alias("parent"))
    )
    for endpoint in "ab":
        edges = edges.join(parents.toDF(endpoint, "parent"), endpoint).withColumn(
            endpoint, col("parent")
        )
        edges = edges.drop("parent")
    parent_labels = _label_components(edges, scratch, max_task_edges, depth + 1).toDF(
        "parent", "label"
    )
    return parents.join(parent_labels, "parent", "left").select(
        "node", coalesce("label", "parent").alias("label")
    )


def _label_in_memory(batches):
    edge_arrays = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, edge_index = np.unique(np.hstack(edge_arrays), return_inverse=True)
    edge_index = edge_index.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[edge_index[0]] != root[edge_index[1]]).any():
        np.minimum.at(root, root[edge_index].max(axis=0), root[edge_index].min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    yield pa.record_batch({"node": nodes, "label": nodes[root]})

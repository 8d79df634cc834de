"""A fitted regression forest, stored as a table with one row per tree.

MLlib allocates several objects per node. It saves a forest through a single local table and
serializes all of those objects into every scoring task. A deep forest can have a million nodes,
so its trees are flattened into arrays, which are stored as Parquet and broadcast once.
"""

import re
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector, VectorUDT
from pyspark.ml.param.shared import HasFeaturesCol, HasPredictionCol
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    RandomForestRegressionModel,
)
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, exp

from tallyhouse.models.histograms import take_unchecked

_NODE_COLUMNS = ("feature", "value", "left", "right")
_NODE_PATTERN = re.compile(
    r"^ *(?:If \(feature (\d+) <= |Predict: )([^)\s]+)", re.MULTILINE
)
# The top levels have so few nodes that whole-column comparisons are faster than per-row lookups.
_TOP_LEVELS = 4


def flat_trees(forest: RandomForestRegressionModel) -> pa.Table:
    """Return one row per tree with its ``depth``, feature ``importances`` and node arrays.

    A sample goes ``left`` if its ``feature`` is at most the node's ``value``, otherwise ``right``.
    Both child indices of a leaf point to the leaf itself, and its ``value`` is the prediction.
    """
    return pa.Table.from_pylist([_flatten_tree(tree) for tree in forest.trees])


def _flatten_tree(tree: DecisionTreeRegressionModel) -> dict:
    # PySpark only exposes nodes via the debug string, which lists them in preorder at full precision.
    nodes = _NODE_PATTERN.findall(tree.toDebugString)
    left = list(range(tree.numNodes))
    right, parent_stack = left.copy(), []
    for node_id, (feature, _) in zip(range(len(left)), nodes, strict=True):
        if feature:
            left[node_id] = node_id + 1
            parent_stack.append(node_id)
        elif parent_stack:
            right[parent_stack.pop()] = node_id + 1
    return {
        "depth": tree.depth,
        "importances": tree.featureImportances.toArray(),
        "feature": np.array([int(feature or 0) for feature, _ in nodes], np.int32),
        "value": np.array([float(value) for _, value in nodes]),
        "left": np.array(left, np.int32),
        "right": np.array(right, np.int32),
    }


def _predict_tree(
    inputs: np.ndarray, depth: int, feature, value, left, right
) -> np.ndarray:
    """Return one tree's predictions for ``inputs`` of shape (features, rows)."""
    num_rows = inputs.shape[1]
    children = np.column_stack([right, left]).astype(np.intp)
    level_nodes = np.zeros(1, np.intp)
    position = np.zeros(num_rows, np.uint8)
    for _ in range(min(depth, _TOP_LEVELS)):
        goes_left = np.zeros(num_rows, bool)
        for i, node in enumerate(level_nodes.tolist()):
            goes_left |= (position == i) & (inputs[feature[node]] <= value[node])
        level_nodes = children[level_nodes].ravel()
        position = position + position + goes_left.view(np.uint8)
    node = take_unchecked(level_nodes, position)
    if depth > _TOP_LEVELS:
        offsets = feature.astype(np.intp) * num_rows
        row_idx = np.arange(num_rows)
        for _ in range(_TOP_LEVELS, depth):
            goes_left = take_unchecked(
                inputs, take_unchecked(offsets, node) + row_idx
            ) <= take_unchecked(value, node)
            node = take_unchecked(children, node + node + goes_left)
    return take_unchecked(value, node)


class RegressionForest(
    Transformer, HasFeaturesCol, HasPredictionCol, MLReadable, MLWritable
):
    """A pipeline stage that averages the predictions of all trees in ``flat_trees`` tables.

    The features column can be a vector or an array of doubles.
    """

    def __init__(self, parts: Sequence[pa.Table], **columns: str):
        super().__init__()
        self.trees = pa.concat_tables(parts)
        self._set(**columns)

    @property
    def featureImportances(self) -> DenseVector:
        """Feature importances, summed over all trees and normalized."""
        totals = sum(self.trees["importances"].to_numpy())
        return DenseVector(totals / (totals.sum() or 1))

    def write(self) -> DefaultParamsWriter:
        return _ForestWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _ForestReader(cls)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features = col(self.getFeaturesCol())
        if isinstance(dataset.schema[self.getFeaturesCol()].dataType, VectorUDT):
            features = vector_to_array(features)
        prediction_sum = self._estimate(features)
        return dataset.withColumn(
            self.getPredictionCol(), self._from_total(prediction_sum)
        )

    def _from_total(self, prediction_sum: Column) -> Column:
        return prediction_sum / len(self.trees)

    @cached_property
    def _estimate(self):
        columns = (self.trees[name].to_numpy() for name in ("depth", *_NODE_COLUMNS))
        broadcast_trees = SparkSession.active().sparkContext.broadcast(
            list(zip(*columns, strict=True))
        )

        @arrow_udf("double")
        def sum_predictions(vectors: pa.Array) -> pa.Array:
            prediction_sum = np.zeros(len(vectors))
            if len(vectors):
                inputs = vectors.flatten().to_numpy().reshape(len(vectors), -1).T.copy()
                for tree in broadcast_trees.value:
                    prediction_sum += _predict_tree(inputs, *tree)
            return pa.array(prediction_sum)

        return sum_predictions


class BoostedTrees(RegressionForest):
    """Predicts the probability of class 1 from trees whose outputs sum to half the log-odds."""

    def _from_total(self, prediction_sum: Column) -> Column:
        return 1 / (1 + exp(-2 * prediction_sum))


class _ForestWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        trees = self.instance.trees
        self.saveMetadata(
            self.instance, path, self.sparkSession, {"numTrees": len(trees)}
        )
        indexed_trees = trees.append_column("tree", pa.array(range(len(trees))))
        self.sparkSession.createDataFrame(indexed_trees).write.parquet(f"{path}/data")


class _ForestReader(DefaultParamsReader):
    def load(self, path: str) -> RegressionForest:
        metadata = self.loadMetadata(path, self.sparkSession)
        trees = self.sparkSession.read.parquet(f"{path}/data").toArrow().sort_by("tree")
        if len(trees) != metadata["numTrees"]:
            raise ValueError(
                f"{path} holds {len(trees)} of {metadata['numTrees']} trees"
            )
        return self.cls([trees.drop_columns("tree")], **metadata["paramMap"])

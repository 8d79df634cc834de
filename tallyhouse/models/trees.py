"""Training, scoring and persistence for random forests and gradient-boosted trees."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from operator import mul
from urllib.parse import quote, unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.ml.util import HasTrainingSummary
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, pmod, xxhash64

from tallyhouse.errors import ModelError
from tallyhouse.functions.columns import named, quote_identifier
from tallyhouse.models.bagging import bagged_trees
from tallyhouse.models.bins import BINS, compute_bin_edges
from tallyhouse.models.boosting import boosted_trees
from tallyhouse.models.categories import fit_target_encoding, apply_target_encoding
from tallyhouse.models.forest import BoostedTrees, RegressionForest, flat_trees
from tallyhouse.models.inputs import ModelInput
from tallyhouse.operators.columns import require_columns, select_by_type, select_columns
from tallyhouse.operators.encoding import Codebook
from tallyhouse.operators.splitting import SEED, add_balanced_class_weights
from tallyhouse.session import run_concurrently
from tallyhouse.sources import storage
from tallyhouse.sources.tables import write_parquet

REGRESSION_DEPTH = 12
MIN_LEAF_ROWS = 5

_INPUT_PREFIX = "_input_"
_FEATURES = "_features"
_PREDICTION = "_prediction"
_PROBABILITY = "_probability"
_WEIGHT = "class_weight"
_CATEGORIES = "categories"

# Above these row counts, regression forests and boosting use histogram-based training, not MLlib.
# The boosting threshold is higher because each of its hundreds of jobs must start Python tasks.
_MLLIB_FOREST_ROWS = 2**14
_MLLIB_BOOSTING_ROWS = 2**19
# Memory for split statistics per running task, allocated outside Spark's managed memory.
_STATISTICS_MB_PER_TASK = 48
# Training runs hundreds of short stages, so a task needs this many row-tree visits to amortize
# its overhead.
_MIN_VISITS_PER_TASK = 20_000
_SMALL_FIT_TASKS = 8
# Base memory per row, and extra memory per row and tree for the bootstrap count and node ID.
_ROW_BYTES, _VISIT_BYTES = 200, 8
_TASK_BYTES = 128 * 2**20
# Large forests are trained in groups: max trees and nodes per group, and max concurrent groups.
_GROUP_TREES = 50
_GROUP_NODES = 2**17
_GROUPS_AT_ONCE = 4
# Concurrent groups keep the cores utilized, so their tasks can be larger: this many rows per node.
_GROUP_ROWS_PER_NODE = 12


@dataclass(frozen=True)
class TrainingRows:
    """Training data with its unique ``key``, ``label`` column and input definitions."""

    rows: DataFrame
    key: Sequence[str]
    label: str
    inputs: Sequence[ModelInput]


@dataclass(frozen=True)
class TreeModel:
    """A fitted pipeline (preprocessing, vector assembly, prediction) and its target encodings."""

    stages: PipelineModel
    effects: Codebook | None = None

    @property
    def input_names(self) -> list[str]:
        """The model's input column names, in feature vector order."""
        assembler = self.stages.stages[1]
        return [
            unquote(name.removeprefix(_INPUT_PREFIX))
            for name in assembler.getInputCols()
        ]

    def score(self, df: DataFrame, name: str) -> DataFrame:
        """Add the class 1 probability as ``name``, and ``prediction`` (1 if it exceeds 0.5)."""
        probability = _ensemble_probability(self.stages.stages[2:])
        scored_df = self._transform(df).select(
            *map(named, df.columns), probability.alias(name)
        )
        return scored_df.withColumn("prediction", (col(name) > 0.5).cast("int"))

    def predict(self, df: DataFrame, name: str) -> DataFrame:
        """Add the regression prediction as column ``name``."""
        return self._transform(df).select(
            *map(named, df.columns), col(_PREDICTION).alias(name)
        )

    def feature_importance(self) -> dict[str, float]:
        """Return normalized impurity-based feature importances in descending order."""
        models = [
            stage
            for stage in self.stages.stages
            if hasattr(stage, "featureImportances")
        ]
        importances = _ensemble_importances(models)
        pairs = zip(self.input_names, importances, strict=True)
        return dict(sorted(pairs, key=lambda pair: (-pair[1], pair[0])))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model with its preprocessing and feature order, overwriting any existing model."""
        storage.check_safe_to_overwrite(
            spark, path, ["metadata", "stages", _CATEGORIES]
        )
        self.stages.write().session(spark).overwrite().save(path)
        if self.effects:
            write_parquet(self.effects.codes, f"{path}/{_CATEGORIES}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TreeModel":
        """Load a saved model. The training data is not required."""
        if not storage.exists(spark, path):
            raise ModelError(f"there is no saved model at {path}; train it first")
        has_codebook = storage.exists(spark, f"{path}/{_CATEGORIES}/_SUCCESS")
        try:
            codebook = (
                Codebook(spark.read.parquet(f"{path}/{_CATEGORIES}"))
                if has_codebook
                else None
            )
            return cls(PipelineModel.read().session(spark).load(path), codebook)
        except (
            PySparkException,
            Py4JJavaError,
            LookupError,
            TypeError,
            ValueError,
        ) as error:
            raise ModelError(
                f"the model at {path} is incomplete or unreadable"
            ) from error

    def _transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, self.input_names, "the table to score")
        preprocessor, assembler, *model_stages = self.stages.stages
        prepared_df = preprocessor.transform(df)
        if categorical_cols := _category_columns(prepared_df, assembler):
            if not self.effects:
                raise ModelError(
                    "the model is incomplete: its table of categories is missing"
                )
            prepared_df = apply_target_encoding(
                prepared_df, categorical_cols, self.effects
            )
        if isinstance(model_stages[0], RegressionForest):
            # Flattened trees read arrays, so skip the assembler to avoid a vector round trip.
            features = array(
                *(named(name).cast("double") for name in assembler.getInputCols())
            )
            return PipelineModel(model_stages).transform(
                prepared_df.withColumn(_FEATURES, features)
            )
        return PipelineModel([assembler, *model_stages]).transform(prepared_df)


def train_forest_classifier(
    train: TrainingRows, trees: int = 300, depth: int = 8, max_fit_rows: int = 0
) -> TreeModel:
    """Train a random forest classifier with balanced class weights."""
    weighted_df = add_balanced_class_weights(
        _sample_training_rows(train, max_fit_rows).rows, train.label
    )
    estimator = RandomForestClassifier(
        numTrees=trees, maxDepth=depth, featureSubsetStrategy="sqrt", weightCol=_WEIGHT
    )
    return _fit(estimator, replace(train, rows=weighted_df))


def train_forest_regressor(
    train: TrainingRows,
    trees: int = 200,
    depth: int = REGRESSION_DEPTH,
    leaf_rows: int = MIN_LEAF_ROWS,
) -> TreeModel:
    """Train a random forest regressor with at least ``leaf_rows`` rows per leaf.

    Every split considers all features. Labels are mean-centred, so a tree with an empty bootstrap
    sample, for which Spark predicts 0, effectively predicts the mean.
    """
    label = named(train.label).cast("double")
    min_label, mean, max_label = train.rows.agg(
        F.min(label), avg(label).cast("float"), F.max(label)
    ).first()
    estimator = RandomForestRegressor(
        numTrees=trees,
        maxDepth=depth,
        featureSubsetStrategy="all",
        minInstancesPerNode=leaf_rows,
    )
    centred_train = replace(
        train, rows=train.rows.withColumn(train.label, label - mean)
    )
    prediction_sql = (
        f"least(greatest({_PREDICTION} + {mean!r}D, {min_label!r}D), {max_label!r}D)"
    )
    postprocessor = SQLTransformer(
        statement=f"SELECT * EXCEPT ({_PREDICTION}), {prediction_sql} AS {_PREDICTION} FROM __THIS__"
    )
    build_model = partial(
        RegressionForest, featuresCol=_FEATURES, predictionCol=_PREDICTION
    )
    fit_trees = partial(bagged_trees, trees=trees, depth=depth, leaf_rows=leaf_rows)
    return _fit(
        estimator,
        centred_train,
        keep=flat_trees,
        to_stages=lambda tree_tables: [build_model(tree_tables), postprocessor],
        from_bins=lambda *args: [build_model([fit_trees(*args)]), postprocessor],
        mllib_rows=_MLLIB_FOREST_ROWS,
    )


def train_boosted_classifier(
    train: TrainingRows,
    trees: int = 100,
    depth: int = 3,
    learning_rate: float = 0.1,
    max_fit_rows: int = 0,
) -> TreeModel:
    """Train a gradient-boosted tree classifier with logistic loss."""
    estimator = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=learning_rate)
    build_model = partial(
        BoostedTrees, featuresCol=_FEATURES, predictionCol=_PROBABILITY
    )
    fit_trees = partial(boosted_trees, trees=trees, depth=depth, rate=learning_rate)
    return _fit(
        estimator,
        _sample_training_rows(train, max_fit_rows),
        from_bins=lambda *args: [build_model([fit_trees(*args)])],
        mllib_rows=_MLLIB_BOOSTING_ROWS,
    )


def _sample_training_rows(train: TrainingRows, max_fit_rows: int) -> TrainingRows:
    """Downsample to about ``max_fit_rows`` rows by key hash. A value of 0 disables sampling."""
    if not max_fit_rows:
        return train
    hash_bucket = pmod(
        xxhash64(lit("fit"), *map(named, train.key)), lit(train.rows.count())
    )
    return replace(train, rows=train.rows.filter(hash_bucket < max_fit_rows))


def _fit(
    estimator: Estimator,
    train: TrainingRows,
    keep: Callable[[Model], object] = lambda trees: trees,
    to_stages: Callable[[list], list] = list,
    from_bins: Callable[[DataFrame, int, list], list] | None = None,
    mllib_rows: float = math.inf,
) -> TreeModel:
    """Preprocess the features and fit each group of trees on the full training set.

    ``keep`` converts each group's fitted model, and ``to_stages`` turns the results into pipeline
    stages. Above ``mllib_rows`` rows, ``from_bins`` fits the stages instead, given the DataFrame,
    its row count and the bin edges.
    """
    spark = train.rows.sparkSession
    # Escape dots in column names, which Spark ML would parse as nested field access.
    inputs_by_alias = {
        _INPUT_PREFIX + quote(spec.name).replace(".", "%2E"): spec
        for spec in train.inputs
    }
    expressions = ", ".join(
        f"{spec.sql} AS {quote_identifier(alias)}"
        for alias, spec in inputs_by_alias.items()
    )
    preprocessor = SQLTransformer(statement=f"SELECT *, {expressions} FROM __THIS__")
    assembler = VectorAssembler(inputCols=list(inputs_by_alias), outputCol=_FEATURES)

    prepared_df = preprocessor.transform(train.rows)
    codebook = None
    if categorical_cols := _category_columns(prepared_df, assembler):
        codebook, prepared_df = fit_target_encoding(
            prepared_df, categorical_cols, train.label, train.key
        )
    # Derive the partitioning and sort order from the data, so that sampling, and therefore the
    # model, is reproducible for any input order and on any cluster.
    num_rows = train.rows.count()
    group_sizes = _plan_tree_groups(estimator, num_rows)
    num_partitions = _task_count(num_rows, group_sizes, estimator.getMaxDepth())
    # Rows with similar labels follow similar paths, which improves CPU cache locality in large fits.
    sort_cols = [named(train.label), *train.key] if len(group_sizes) > 1 else train.key

    def repartition_and_sort(df: DataFrame) -> DataFrame:
        return df.repartition(num_partitions, *train.key).sortWithinPartitions(
            *sort_cols
        )

    if num_rows > mllib_rows and estimator.getMaxDepth() > 0:
        features = [named(name).cast("double") for name in inputs_by_alias]
        label = named(train.label).cast("double").alias("label")
        bootstrap_hash = xxhash64(lit("bag"), *map(named, train.key)).alias("ticket")
        with storage.ScratchScope(spark) as scratch:
            prepared_df = scratch.store(
                select_columns(prepared_df, [*train.key, *inputs_by_alias, train.label])
            )
            edges = compute_bin_edges(
                prepared_df, num_rows, list(inputs_by_alias), repartition_and_sort
            )
            stages = from_bins(
                prepared_df.select(*features, label, bootstrap_hash), num_rows, edges
            )
        return TreeModel(PipelineModel([preprocessor, assembler, *stages]), codebook)

    assembled_df = assembler.transform(repartition_and_sort(prepared_df))
    assembled_df = select_columns(
        assembled_df, [_FEATURES, train.label, _WEIGHT], strict=False
    )
    assembled_df = storage.checkpoint(assembled_df)

    def fit_group(group_idx: int):
        # MLlib adds the partition index to the seed, so space the group seeds to avoid overlap.
        group_estimator = estimator.copy().setSeed(SEED + group_idx * num_partitions)
        _configure(group_estimator, train.label, suffix=str(group_idx or ""))
        model = (
            group_estimator.setNumTrees(group_sizes[group_idx])
            if len(group_sizes) > 1
            else group_estimator
        ).fit(assembled_df)
        if isinstance(model, HasTrainingSummary):
            # Drop the summary: it would be sent to every scoring task, and its session is not
            # serializable.
            model._java_obj.setSummary(spark._jvm.scala.Option.empty())
        return keep(model)

    concurrency = min(
        math.ceil(2 * spark.sparkContext.defaultParallelism / num_partitions),
        _GROUPS_AT_ONCE,
    )
    fit_jobs = (partial(fit_group, group_idx) for group_idx in range(len(group_sizes)))
    stages = to_stages(run_concurrently(spark, *fit_jobs, at_once=concurrency))
    return TreeModel(PipelineModel([preprocessor, assembler, *stages]), codebook)


def _ensemble_probability(models: Sequence[Model]) -> Column:
    """Return the probability of class 1, weighting each model by its number of trees."""
    if isinstance(models[0], BoostedTrees):
        return col(models[0].getPredictionCol())
    probabilities = [
        vector_to_array(col(model.getProbabilityCol()))[1] for model in models
    ]
    if len(models) == 1:
        return probabilities[0]
    tree_counts = [model.getNumTrees for model in models]
    return sum(map(mul, probabilities, tree_counts)) / sum(tree_counts)


def _ensemble_importances(models: Sequence[Model]) -> list[float]:
    if len(models) == 1:
        return models[0].featureImportances.toArray().tolist()
    totals = sum(
        model.featureImportances.toArray() * model.getNumTrees for model in models
    )
    return (totals / (totals.sum() or 1)).tolist()


def _category_columns(prepared_df: DataFrame, assembler: VectorAssembler) -> list[str]:
    return select_by_type(
        select_columns(prepared_df, assembler.getInputCols()), "string"
    ).columns


def _configure(estimator: Estimator, label: str, suffix: str) -> None:
    estimator.setParams(
        featuresCol=_FEATURES,
        labelCol=label,
        predictionCol=_PREDICTION + suffix,
        maxBins=BINS,
        maxMemoryInMB=_STATISTICS_MB_PER_TASK,
        seed=SEED,
    )
    if estimator.hasParam("bootstrap"):
        estimator.setParams(cacheNodeIds=True)
    if estimator.hasParam("probabilityCol"):
        estimator.setProbabilityCol(_PROBABILITY + suffix)
        estimator.setRawPredictionCol(f"_raw_prediction{suffix}")


def _plan_tree_groups(estimator: Estimator, rows: int) -> list[int]:
    """Return the number of trees trained together in each fit, or ``[1]`` for sequential boosting.

    A forest's trees are independent, so they are split into groups when the bootstrap counts and
    node IDs for all rows and trees would exceed a task's memory budget. Each tree is still trained
    on a bootstrap sample of the full dataset.
    """
    if not estimator.hasParam("numTrees"):
        return [1]
    num_trees = estimator.getNumTrees()
    if _fit_bytes(rows, num_trees) <= _TASK_BYTES:
        return [num_trees]
    max_group_size = max(
        min(_GROUP_TREES, _GROUP_NODES >> (estimator.getMaxDepth() + 1)), 1
    )
    num_groups = math.ceil(num_trees / max_group_size)
    return [
        len(range(group_idx, num_trees, num_groups)) for group_idx in range(num_groups)
    ]


def _task_count(rows: int, group_sizes: Sequence[int], depth: int) -> int:
    """Return the number of partitions to train on.

    Every task shuffles statistics for every node, so it should have more rows than a tree has nodes.
    """
    rows_per_node = _GROUP_ROWS_PER_NODE if len(group_sizes) > 1 else 1
    min_rows_per_task = max(
        _MIN_VISITS_PER_TASK / max(group_sizes), rows_per_node * 2 ** (depth + 1)
    )
    tasks_for_parallelism = min(math.ceil(rows / min_rows_per_task), _SMALL_FIT_TASKS)
    tasks_for_memory = math.ceil(_fit_bytes(rows, max(group_sizes)) / _TASK_BYTES)
    return max(tasks_for_parallelism, tasks_for_memory, 1)


def _fit_bytes(rows: int, trees: int) -> int:
    return rows * (_ROW_BYTES + trees * _VISIT_BYTES)

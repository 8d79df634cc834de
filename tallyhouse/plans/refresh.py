"""Resumable customer analytics pipeline whose stages exchange data through persisted outputs."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from tallyhouse.errors import InputError
from tallyhouse.operators.customer_features import summarize_segments
from tallyhouse.plans import loyalty, repurchase, training_set
from tallyhouse.sources import storage
from tallyhouse.sources.outputs import OutputFolder

log = logging.getLogger(__name__)

STAGES = ("load", "features", "train", "score")

# Checkpoint file listing the completed stages of the current run, one per line.
_CHECKPOINT = "_finished_stages"


def refresh_customer_analytics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stage: str | None = None,
    restart: bool = False,
) -> DataFrame:
    """Run the load, features, train and score stages, then summarise scores by loyalty segment.

    An interrupted run resumes after its last completed stage, unless ``restart`` is set.
    After a complete run, the next run starts over and overwrites all outputs. If ``stage`` is
    given, run only that stage on the persisted upstream outputs and return its table.
    """
    output = OutputFolder(spark, output_dir)
    if stage is not None:
        return _run_stage(data_dir, output, stage)

    completed = get_completed_stages(output)
    if restart or completed == STAGES:
        completed = ()
    for name in STAGES[len(completed) :]:
        _run_stage(data_dir, output, name)

    summary = summarize_segments(
        output.read_table(repurchase.SCORES),
        active_count=F.sum("is_active"),
        target_count=F.sum("target"),
        mean_propensity=avg("propensity"),
    )
    return summary.drop("segment_order").fillna(0, ["active_count", "target_count"])


def get_completed_stages(output: OutputFolder) -> tuple[str, ...]:
    """Return the prefix of ``STAGES`` whose outputs are complete and mutually consistent."""
    path = output.path(_CHECKPOINT)
    if not storage.exists(output.spark, path):
        return ()
    checkpointed = tuple(storage.read_text(output.spark, path).split())
    return checkpointed if checkpointed == STAGES[: len(checkpointed)] else ()


def _run_stage(data_dir: str, output: OutputFolder, name: str) -> DataFrame:
    stage_jobs = {
        "load": partial(training_set.build_training_set, data_dir=data_dir),
        "features": loyalty.store_customer_features,
        "train": repurchase.store_repurchase_model,
        "score": repurchase.store_repurchase_scores,
    }
    if name not in stage_jobs:
        raise InputError(f"the stage must be one of {', '.join(STAGES)}, not {name!r}")

    # Invalidate this stage and all downstream stages before overwriting any files.
    completed_upstream = get_completed_stages(output)[: STAGES.index(name)]
    _record(output, completed_upstream)
    log.info("running stage %s", name)
    result = stage_jobs[name](output.spark, output_dir=output.root)
    if len(completed_upstream) == STAGES.index(name):
        _record(output, (*completed_upstream, name))
    return result


def _record(output: OutputFolder, stages: tuple[str, ...]) -> None:
    storage.write_text(output.spark, output.path(_CHECKPOINT), "\n".join(stages))

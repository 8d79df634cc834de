"""Update a training set incrementally from order batches, without reprocessing earlier orders."""

import json

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import InputError
from tallyhouse.operators.order_facts import (
    merge_customer_totals,
    aggregate_customer_totals,
    metrics_from_totals,
)
from tallyhouse.operators.training_set import assemble_training_set
from tallyhouse.sources import storage
from tallyhouse.sources.tables import write_parquet


class IncrementalTrainingSet:
    """A versioned training set stored under ``root``, with one version per merged batch.

    Each version contains the running totals per customer, the IDs of all merged batches, and the
    training set. The training set is written last, and its success marker commits the version.
    After an interrupted merge, the previous version stays current and the next merge overwrites
    the partial output.

    A nonzero ``keep_versions`` limits how many versions written by this instance are retained.
    Versions from earlier runs are never deleted.
    """

    def __init__(self, spark: SparkSession, root: str, keep_versions: int = 0):
        self._spark = spark
        self._root = root
        self._keep_versions = keep_versions
        self._own_versions = storage.ScratchScope(spark)

    def read(self) -> DataFrame:
        """Read the latest committed training set."""
        version = self._current_version()
        if not version:
            raise InputError(f"no batch has been merged into {self._root} yet")
        return self._spark.read.parquet(self._path(version, "training_set"))

    def merged_batches(self) -> list[str]:
        version = self._current_version()
        if not version:
            return []
        return json.loads(
            storage.read_text(self._spark, self._path(version, "batches.json"))
        )

    def merge(
        self,
        batch_id: str,
        orders: DataFrame,
        customers: DataFrame,
        extra: DataFrame | None = None,
    ) -> bool:
        """Merge a batch of cleaned orders. If it was already merged, do nothing and return False.

        Totals are also tracked for unknown customers. Their orders affect the target cutoff, and
        are included in the training set once the customer record arrives.
        """
        previous_version = self._current_version()
        merged_ids = self.merged_batches()
        if batch_id in merged_ids:
            return False
        totals = aggregate_customer_totals(orders)
        if previous_version:
            previous_totals = self._spark.read.schema(totals.schema).parquet(
                self._path(previous_version, "totals")
            )
            totals = merge_customer_totals(previous_totals, totals)

        version = previous_version + 1
        self._own_versions.claim(f"{self._root}/{version}")
        totals = write_parquet(totals, self._path(version, "totals"))
        batches_json = json.dumps([*merged_ids, batch_id])
        storage.write_text(
            self._spark, self._path(version, "batches.json"), batches_json
        )
        training_set = assemble_training_set(
            metrics_from_totals(totals), customers, extra
        )
        write_parquet(training_set, self._path(version, "training_set"))
        if self._keep_versions > 0:
            self._own_versions.release(keep_last=self._keep_versions)
        return True

    def _current_version(self) -> int:
        markers = storage.glob_paths(
            self._spark, self._path("*", "training_set/_SUCCESS")
        )
        return max((int(marker.split("/")[-3]) for marker in markers), default=0)

    def _path(self, version: int | str, name: str) -> str:
        return f"{self._root}/{version}/{name}"

"""Output storage for a job's tables, models and reports."""

import json
import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import InputError
from tallyhouse.session import run_concurrently
from tallyhouse.sources import storage
from tallyhouse.sources.rejects import ReadResult
from tallyhouse.sources.tables import read_parquet, write_parquet

log = logging.getLogger(__name__)


class OutputFolder:
    """A job's output location. Defaults to a new folder inside the shared folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else storage.new_folder(spark, "output")
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table ``name``, report its shape, and return the written table."""
        written_df = write_parquet(df, self.path(name))
        self.report(
            f"{name}_shape", {"rows": written_df.count(), "columns": len(df.columns)}
        )
        return written_df

    def read_table(self, name: str) -> DataFrame:
        """Read an earlier job's table. Raise ``InputError`` if it has no ``_SUCCESS`` marker."""
        if not storage.exists(self.spark, self.path(f"{name}/_SUCCESS")):
            raise InputError(f"there is no finished {name} table in {self.root}")
        return read_parquet(self.spark, self.path(name))

    def set_aside(self, name: str, result: ReadResult) -> DataFrame:
        """Quarantine the rejects in ``rejected_<name>`` and return the accepted rows."""
        self.write_table(f"rejected_{name}", result.rejects)
        return result.rows

    def report(self, name: str, metrics: Mapping | list[Mapping]) -> None:
        """Log a small set of metrics and write them to ``reports/<name>.json``."""
        text = json.dumps(metrics, default=str, ensure_ascii=False)
        log.info("%s: %s", name, text)
        storage.write_text(self.spark, self.path(f"reports/{name}.json"), text + "\n")

    def report_rows(self, name: str, summary: DataFrame) -> None:
        """Collect a summary to the driver and report it. Its size must not grow with the data."""
        self.report(name, [row.asDict() for row in summary.collect()])

    def report_all(self, summaries: Mapping[str, Callable[[], DataFrame]]) -> None:
        """Compute and report several independent summaries concurrently."""

        def report_summary(name: str) -> None:
            self.report_rows(name, summaries[name]())

        run_concurrently(
            self.spark, *(partial(report_summary, name) for name in summaries)
        )

    def read_report(self, name: str) -> dict | list[dict]:
        return json.loads(
            storage.read_text(self.spark, self.path(f"reports/{name}.json"))
        )

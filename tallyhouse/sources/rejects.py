"""Capture invalid input with a rejection reason instead of failing the job."""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class ReadResult:
    """A reader's accepted rows, and its rejected files or records, each with a ``reason``."""

    rows: DataFrame
    rejects: DataFrame

"""Save and load a small model's weights as a Parquet table on any Spark-supported file system."""

import io
from collections.abc import Sequence

import numpy as np
from pyspark.sql import SparkSession

from tallyhouse.operators.columns import literal_table
from tallyhouse.sources.tables import read_parquet, write_parquet


def save_weights(spark: SparkSession, path: str, arrays: Sequence[np.ndarray]) -> None:
    archive = io.BytesIO()
    np.savez(archive, *arrays)
    write_parquet(literal_table(spark, [(archive.getvalue(),)], "npz binary"), path)


def load_weights(spark: SparkSession, path: str) -> list[np.ndarray]:
    return list(np.load(io.BytesIO(read_parquet(spark, path).first().npz)).values())

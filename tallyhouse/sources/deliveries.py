"""Read input files as DataFrames of ``(file_name, content)``.

A data folder stores them either as rows of the ``export_files`` and ``workbook_files`` tables,
or as raw files in one subfolder per dataset: orders, customers, listings, order_json and workbooks.
A raw file's name is its path relative to the data folder.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from tallyhouse.errors import InputError
from tallyhouse.functions.delimited import strip_byte_order_mark
from tallyhouse.operators.columns import literal_table
from tallyhouse.sources import storage
from tallyhouse.sources.files import scan_binary_files, scan_csv_pieces, scan_text_files
from tallyhouse.sources.tables import has_table, read_table


def read_csv_deliveries(
    spark: SparkSession, data_dir: str, *datasets: str
) -> DataFrame:
    """Read the CSV files of the given datasets."""
    return _read_text_files(spark, data_dir, datasets, scan_csv_pieces)


def read_json_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bulk JSON order exports."""
    return _read_text_files(spark, data_dir, ("order_json",), scan_text_files)


def workbook_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the enrichment workbooks, or return an empty DataFrame if there are none."""
    if has_table(spark, data_dir, "workbook_files"):
        return read_table(spark, data_dir, "workbook_files")
    folder = f"{data_dir}/workbooks"
    if storage.exists(spark, folder):
        return _prefix_file_names(
            scan_binary_files(spark, folder, "*.xlsx"), "workbooks"
        )
    return literal_table(spark, [], "file_name string, content binary")


def read_document_deliveries(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read the table ``name``, falling back to a folder of that name.

    Each .json file holds one document and uses its path relative to the folder as ``delivery_id``.
    """
    folder = f"{data_dir}/{name}"
    if has_table(spark, data_dir, name) or not storage.is_folder(spark, folder):
        return read_table(spark, data_dir, name)
    return scan_text_files(spark, folder, "*.json").select(
        col("file_name").alias("delivery_id"),
        lit(None).cast("timestamp_ntz").alias("received_at"),
        strip_byte_order_mark(col("content")).alias("body"),
    )


def find_available_datasets(
    spark: SparkSession, data_dir: str, *datasets: str
) -> list[str]:
    """Return the datasets that may have files in ``data_dir``, or raise ``InputError`` if none."""
    has_export_table = has_table(spark, data_dir, "export_files")
    available = [
        name
        for name in datasets
        if has_export_table or storage.exists(spark, f"{data_dir}/{name}")
    ]
    if not available:
        raise InputError(
            f"{data_dir} holds no export_files table and no {datasets[0]} folder"
        )
    return available


def _prefix_file_names(files: DataFrame, prefix: str) -> DataFrame:
    return files.withColumn("file_name", concat(lit(f"{prefix}/"), "file_name"))


def _read_text_files(
    spark: SparkSession,
    data_dir: str,
    datasets: tuple[str, ...],
    scan_folder: Callable[[SparkSession, str], DataFrame],
) -> DataFrame:
    if has_table(spark, data_dir, "export_files"):
        export_files = read_table(spark, data_dir, "export_files")
        return export_files.filter(col("dataset").isin(*datasets)).select(
            "file_name", "content"
        )
    dataset_dfs = (
        _prefix_file_names(scan_folder(spark, f"{data_dir}/{name}"), name)
        for name in find_available_datasets(spark, data_dir, *datasets)
    )
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dataset_dfs)

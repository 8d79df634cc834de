"""Reading and writing tables: Parquet, CSV and JSON."""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit, when
from pyspark.sql.types import StructField, StructType

from tallyhouse.errors import InputError
from tallyhouse.functions.columns import evaluate_once
from tallyhouse.functions.delimited import plain_name, snake_case_name
from tallyhouse.operators.columns import normalize_headers
from tallyhouse.sources import schemas, storage
from tallyhouse.sources.csv_files import (
    HeaderNormalizer,
    collect_column_names,
    read_csv_table,
)
from tallyhouse.sources.files import scan_csv_pieces, scan_text_files
from tallyhouse.sources.json_documents import split_json_arrays
from tallyhouse.sources.rejects import ReadResult

log = logging.getLogger(__name__)

MALFORMED = "malformed_text"


def read_table(
    spark: SparkSession, data_dir: str, name: str, output_dir: str | None = None
) -> DataFrame:
    """Read a raw table from ``<name>.parquet`` in ``data_dir``, falling back to ``<name>.csv``.

    Either path may be a file or a folder. CSV columns are cast to the table's declared types.
    Unreadable CSV files and records are written to ``rejected_<name>`` under ``output_dir``,
    which defaults to a new subfolder of the shared folder.
    """
    parquet_path = table_path(data_dir, name)
    csv_path = table_path(data_dir, name, "csv")
    if storage.exists(spark, parquet_path):
        return read_parquet(spark, parquet_path)
    if name in schemas.TABLE_SCHEMAS and storage.exists(spark, csv_path):
        result = read_csv_sniffed(
            spark, csv_path, schemas.TABLE_SCHEMAS[name], snake_case_name
        )
        rejects_path = (
            f"{output_dir or storage.new_folder(spark, 'output')}/rejected_{name}"
        )
        if reject_count := write_parquet(result.rejects, rejects_path).count():
            log.warning(
                "%d files or records of %s are set aside in %s",
                reject_count,
                csv_path,
                rejects_path,
            )
        return result.rows
    raise InputError(f"{data_dir} holds neither {name}.parquet nor {name}.csv")


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return any(
        storage.exists(spark, table_path(data_dir, name, ext))
        for ext in ("parquet", "csv")
    )


def table_path(data_dir: str, name: str, extension: str = "parquet") -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.{extension}"


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table, trimming and lowercasing its column names."""
    try:
        return normalize_headers(spark.read.parquet(path))
    except (AnalysisException, Py4JJavaError) as error:
        raise InputError(f"there is no readable Parquet table at {path}") from error


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    storage.check_safe_to_overwrite(df.sparkSession, path, ["part-*", "_*"])
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_csv(
    spark: SparkSession, path: str, sep: str = ",", schema: str | None = None
) -> DataFrame:
    """Read CSV files with a known delimiter, failing on any unreadable file or record.

    Large files are split even if they have quoted newlines. Columns are as in ``read_csv_sniffed``.
    """
    files = scan_csv_pieces(spark, path).withColumn("separator", lit(sep))
    result = _read_present_columns(files, schema, plain_name)
    if first_reject := result.rejects.first():
        raise InputError(f"{first_reject.file_name}: {first_reject.reason}")
    return result.rows


def read_csv_sniffed(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    header_rule: HeaderNormalizer = plain_name,
) -> ReadResult:
    """Read CSV files, detecting the delimiter (';' or ',') and columns of each file.

    The rows contain the union of all accepted files' columns, with declared or inferred types.
    """
    return _read_present_columns(scan_csv_pieces(spark, path), schema, header_rule)


def read_json_records(
    spark: SparkSession, path: str, schema: str | None = None, lines: bool = False
) -> DataFrame:
    """Read JSON exports like ``read_json_nested``, but without the ``file_name`` column."""
    return _read_json(spark, path, schema, lines).select("record.*")


def read_json_nested(
    spark: SparkSession, path: str, schema: str, lines: bool = False
) -> DataFrame:
    """Read JSON documents as rows of structs and arrays, with a ``file_name`` column.

    Each file (or each line, if ``lines`` is set) must be a single object or an array of objects.
    Any other input produces a row with the raw text in ``malformed_text``. A record with a type
    mismatch keeps its other values and also has its raw text in that column.
    """
    return _read_json(spark, path, schema, lines).select("record.*", "file_name")


def _read_present_columns(
    files: DataFrame, schema: str | None, header_rule: HeaderNormalizer
) -> ReadResult:
    if schema:
        present_columns = collect_column_names(files, header_rule)
        fields = (
            StructField(f.name.lower(), f.dataType) for f in StructType.fromDDL(schema)
        )
        schema = StructType(
            [field for field in fields if field.name in present_columns]
        ).toDDL()
    result = read_csv_table(files, schema, header_rule=header_rule, identifiers=())
    return ReadResult(result.rows.drop("file_name"), result.rejects)


def _read_json(
    spark: SparkSession, path: str, schema: str | None, lines: bool
) -> DataFrame:
    options = {"columnNameOfCorruptRecord": MALFORMED}
    reader = spark.read.options(
        multiLine=not lines, recursiveFileLookup=True, **options
    )
    record_schema = (
        StructType.fromDDL(schema)
        if schema
        else reader.json(path).drop(MALFORMED).schema
    )
    record_schema = record_schema.add(MALFORMED, "string")
    texts = scan_text_files(spark, path, lines=lines)
    objects = split_json_arrays(
        texts.filter(col("content").rlike(r"\S")) if lines else texts
    )
    malformed = from_json(lit("{}"), record_schema).withField(MALFORMED, col("text"))
    record = when(
        col("is_object"), from_json("text", record_schema, options)
    ).otherwise(malformed)
    return objects.select("file_name", evaluate_once(record).alias("record"))

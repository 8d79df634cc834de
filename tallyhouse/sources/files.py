"""Read raw files as DataFrames of ``(file_name, content)``.

A file's name is its path relative to the scanned folder, so files with the same name in different
subfolders do not collide.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    row_number,
    sort_array,
    struct,
    url_decode,
    when,
)

from tallyhouse.functions import delimited
from tallyhouse.functions.numbers import floor_divide
from tallyhouse.operators.joins import skew_join
from tallyhouse.sources import storage

# Larger CSV files are split into chunks, so that no single task has to hold or parse a whole file.
MAX_WHOLE_FILE_BYTES = 32 * 2**20
# Sort key column for the chunks of a file.
CHUNK = "_piece"

_LINES_PER_CHUNK = 10_000
# A compressed file's size is a poor estimate of its uncompressed size.
_COMPRESSED_FILE_PATTERN = r"(?i)\.(bz2|deflate|gz|lz4|snappy|zst|zstd)$"


def scan_binary_files(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Recursively read the bytes of each file in ``path`` whose name matches the glob pattern."""
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return files.select(_file_name(spark, path), "content")


def scan_text_files(
    spark: SparkSession, path: str, pattern: str = "*", lines: bool = False
) -> DataFrame:
    """Recursively read UTF-8 files in ``path``, as one row per file or, with ``lines``, per line."""
    files = spark.read.text(
        path, not lines, pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return files.select(_file_name(spark, path), col("value").alias("content"))


def scan_csv_pieces(
    spark: SparkSession, path: str, whole_file_bytes: int = MAX_WHOLE_FILE_BYTES
) -> DataFrame:
    """Read small CSV files whole, and large or compressed ones as chunks that repeat the header.

    Either way, a file yields the same records in the same order.
    """
    is_uncompressed = ~col("_metadata.file_name").rlike(_COMPRESSED_FILE_PATTERN)
    is_small = is_uncompressed & (col("_metadata.file_size") <= whole_file_bytes)
    file_name = _file_name(spark, path)
    small_files = (
        spark.read.text(path, wholetext=True, recursiveFileLookup=True)
        .filter(is_small)
        .select(file_name, col("value").alias("content"))
    )
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).filter(
        ~is_small
    )
    if lines.isEmpty():
        return small_files
    chunks = _prepend_headers(storage.materialize(_pieces(lines, file_name)))
    return small_files.unionByName(chunks, allowMissingColumns=True)


def _file_name(spark: SparkSession, path: str) -> Column:
    literal_prefix = re.split(r"[*?\[{]", storage.qualify_path(spark, path))[0]
    folder = (
        literal_prefix
        if storage.is_folder(spark, path)
        else literal_prefix.rpartition("/")[0]
    )
    depth = len(re.findall("[^/]+", folder))
    relative_path = regexp_replace(
        "_metadata.file_path", f"^(?:[^/]+/+){{{depth}}}", ""
    )
    return url_decode(replace(relative_path, lit("+"), lit("%2B"))).alias("file_name")


def _pieces(text_lines: DataFrame, file_name: Column) -> DataFrame:
    """Regroup the lines of splittable file blocks into chunks aligned to record boundaries.

    Spark reads a multiline CSV file in a single task, since it cannot tell whether a block starts
    inside a quoted field. Only a line with an odd number of quotes toggles the quote state, so
    counting those lines per block determines the starting state of all blocks at once.
    """
    quote_count = length("value") - length(replace("value", lit('"')))
    lines = text_lines.select(
        file_name,
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("serial"),
        (quote_count % 2).alias("toggles"),
        "value",
    )
    block_key = ["file_name", "block"]
    file_window = Window.partitionBy("file_name")
    blocks = (
        lines.groupBy(block_key)
        .agg(F.sum("toggles").alias("toggles"))
        .select(
            *block_key,
            (
                F.sum("toggles").over(file_window.orderBy("block")) - col("toggles")
            ).alias("earlier"),
            floor_divide(F.sum("toggles").over(file_window), 2).alias("long_records"),
        )
    )

    block_window = Window.partitionBy(block_key).orderBy("serial")
    prior_toggles = (
        col("earlier") + F.sum("toggles").over(block_window) - col("toggles")
    )
    prior_multiline_count = floor_divide(prior_toggles, 2)
    line_number = row_number().over(block_window)
    # Each multiline record gets its own chunk, and the lines between such records are batched.
    # An unclosed quote does not start a multiline record.
    is_multiline = (prior_toggles % 2 + col("toggles") > 0) & (
        prior_multiline_count < col("long_records")
    )
    batch_key = array(
        2 * prior_multiline_count, "block", floor_divide(line_number, _LINES_PER_CHUNK)
    )
    sorted_lines = sort_array(collect_list(struct("block", "serial", "value"))).value
    return (
        lines.join(blocks, block_key)
        .withColumn(
            CHUNK,
            when(is_multiline, array(2 * prior_multiline_count + 1)).otherwise(
                batch_key
            ),
        )
        .groupBy("file_name", CHUNK)
        .agg(array_join(sorted_lines, "\n").alias("content"))
    )


def _prepend_headers(chunks: DataFrame) -> DataFrame:
    """Start every chunk with its file's leading blank line, if any, followed by the header."""
    chunk_key = col(CHUNK)
    content = col("content")
    header = col("head")
    text = delimited.strip_byte_order_mark(content)
    record = delimited.first_record(text)
    leading_newline = when(text.rlike(r"^\r?(\n|\z)"), "\n").otherwise("")
    file_headers = chunks.groupBy("file_name").agg(
        min_by(leading_newline, chunk_key).alias("lead"),
        F.min(when(record != "", struct(chunk_key, record.alias("record")))).alias(
            "head"
        ),
    )
    with_header = concat(header.record, lit("\r\n"), content)
    chunk_text = when(chunk_key > header[CHUNK], with_header).otherwise(text)
    return (
        skew_join(chunks, storage.materialize(file_headers), "file_name")
        .filter(header.isNull() | (chunk_key >= header[CHUNK]))
        .select("file_name", concat("lead", chunk_text).alias("content"), CHUNK)
    )

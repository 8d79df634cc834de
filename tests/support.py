"""Helpers for building small test tables and comparing results."""

import math
import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources import schemas

TABLES = {
    **schemas.TABLE_SCHEMAS,
    "export_files": "file_name string, dataset string, content string",
    "workbook_files": "file_name string, content binary",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def write_table(folder, name, rows, part="part"):
    """Write a Parquet part file to the raw table ``name``, filling missing columns with nulls."""
    schema = to_arrow_schema(StructType.fromDDL(TABLES[name]))
    path = Path(folder, f"{name}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path / f"{part}.parquet")


def write_tables(folder, **tables):
    for name, rows in tables.items():
        write_table(folder, name, rows)
    return str(folder)


def read_rows(folder, name):
    """Read a raw table as a list of dictionaries."""
    return pq.read_table(Path(folder, f"{name}.parquet")).to_pylist()


def run_sql(sql, data_dir):
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(path.stem)
        return pa.table(conn.sql(sql))


def submit_selected_jobs(request, spark, data_dir):
    """Submit the ``job`` of each selected test that uses the calling fixture to a thread pool."""
    dependent_tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        job: pool.submit(
            lambda job=job: assert_scalable_plan(job(spark, data_dir)).toArrow()
        )
        for job in (item.callspec.params["job"] for item in dependent_tests)
    }
    pool.shutdown(cancel_futures=True)


def collect_rows(table):
    """Collect a Spark DataFrame or Arrow table as a list of tuples."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def collect_column(df, name, order_by):
    return [value for (value,) in collect_rows(df.orderBy(order_by).select(name))]


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that rows match in any order, comparing floats within ``tolerance``."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else list(actual)
    expected = list(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_order), sorted(expected, key=_order), strict=True
    ):
        rows_match = all(
            _values_equal(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row} instead of {expected_row}"


def auc(labels, scores):
    """Compute the area under the ROC curve from mean ranks."""
    labels = pd.Series(list(labels))
    ranks = pd.Series(list(scores)).rank()
    n_positives = labels.sum()
    return (ranks[labels == 1].mean() - (n_positives + 1) / 2) / (
        len(labels) - n_positives
    )


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    partition_sizes = Counter(collect_rows(df.select(spark_partition_id())))
    return max(partition_sizes.values()) / partition_sizes.total()


def get_physical_plan(df):
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable_plan(df):
    """Assert the plan has no cross join, row-wise Python UDF or unpartitioned window; return ``df``."""
    unpartitioned_window = (
        r"windowspecdefinition\((?:specifiedwindowframe|[^,]* (?:ASC|DESC))"
    )
    forbidden_pattern = (
        f"CartesianProduct|NestedLoopJoin|BatchEvalPython|{unpartitioned_window}"
    )
    assert not re.findall(forbidden_pattern, get_physical_plan(df))
    return df


def _order(row):
    floats = [
        value for value in row if isinstance(value, float) and not math.isnan(value)
    ]
    non_float_key = [
        "fraction" if isinstance(value, float) else repr(value) for value in row
    ]
    return non_float_key, [float(f"{value:.6g}") for value in floats]


def _values_equal(a, b, tolerance):
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(
            a, b, rel_tol=tolerance, abs_tol=tolerance * 1e-3
        )
    return type(a) is type(b) and a == b

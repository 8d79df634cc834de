"""Jobs that read and profile input files. Invalid files are quarantined and never fail a job."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from tallyhouse.functions.delimited import snake_case_name
from tallyhouse.operators.columns import rename_columns
from tallyhouse.operators.listings import clean_listings
from tallyhouse.operators.order_facts import FACT_COLUMN_NAMES, clean_orders
from tallyhouse.operators.profiling import profile_table
from tallyhouse.operators.training_set import join_enrichment, with_customer_key
from tallyhouse.session import run_concurrently
from tallyhouse.sources import schemas, workbooks
from tallyhouse.sources.csv_files import (
    unpivot_fields,
    profile_csv_files,
    read_csv_files,
    read_csv_table,
)
from tallyhouse.sources.deliveries import (
    read_csv_deliveries,
    find_available_datasets,
    read_json_exports,
    workbook_files,
)
from tallyhouse.sources.json_documents import (
    document_field,
    parse_exports,
    select_fields,
)
from tallyhouse.sources.outputs import OutputFolder
from tallyhouse.sources.storage import materialize
from tallyhouse.sources.tables import read_table

_CSV_DATASETS = ("orders", "customers", "listings")


def scan_order_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read typed order facts from CSV files with varying delimiters and header layouts."""
    files = read_csv_deliveries(spark, data_dir, "orders")
    scan = read_csv_files(
        files, schemas.ORDER_FILE_SCHEMA, required=list(FACT_COLUMN_NAMES)
    )
    valid_df = OutputFolder(spark, output_dir).set_aside("orders", scan)
    return clean_orders(valid_df, keep=["file_name"]).select(
        "file_name", *FACT_COLUMN_NAMES.values()
    )


def scan_customer_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read customer CSV files with varying delimiters and columns into a common schema."""
    files = read_csv_deliveries(spark, data_dir, "customers")
    scan = read_csv_files(files, schemas.CUSTOMER_FILE_SCHEMA, required=["id"])
    valid_df = OutputFolder(spark, output_dir).set_aside("customers", scan)
    return rename_columns(
        valid_df, {"id": "customer_id", "dateofbirth": "date_of_birth"}
    )


def scan_listing_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read typed listings from CSV files, normalizing headers and parsing currency strings."""
    files = read_csv_deliveries(spark, data_dir, "listings")
    scan = read_csv_files(
        files, schemas.TABLE_SCHEMAS["listings"], header_rule=snake_case_name
    )
    return clean_listings(OutputFolder(spark, output_dir).set_aside("listings", scan))


def scan_json_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read orders from bulk JSON exports, emitting one flagged row per malformed file."""
    record = document_field(schemas.ORDER_EXPORT_RECORD_SCHEMA)
    fields = {
        "order_id": record["id"],
        "customer_id": record["customer"],
        "order_date": record["createdAt"],
        "channel": record["salesChannel"],
        "status": record["status"],
        "order_amount": record["totalAmount"],
    }
    parsed_df = parse_exports(read_json_exports(spark, data_dir))
    orders = materialize(
        select_fields(parsed_df, parsed_df.drop("document").columns, fields)
    )
    reason = lit("not one JSON array of objects").alias("reason")
    malformed_df = orders.filter("is_malformed").select("file_name", reason)
    OutputFolder(spark, output_dir).write_table("rejected_order_json", malformed_df)
    return orders


def scan_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the first sheet of each enrichment workbook into one typed table."""
    scan = workbooks.read_workbooks(
        workbook_files(spark, data_dir), schemas.ENRICHMENT_SHEET_SCHEMA
    )
    valid_df = OutputFolder(spark, output_dir).set_aside("workbooks", scan)
    return rename_columns(
        valid_df, {"id": "customer_id", "lastcontact": "last_contact"}
    )


def enrich_from_open_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich customers with all workbook columns, using an inferred schema.

    Cells that cannot be cast to their column's type are written to ``unfit_cells``.
    """
    output = OutputFolder(spark, output_dir)
    customers = scan_customer_csv(spark, data_dir, output.root).drop("file_name")
    decoded_df = output.set_aside(
        "workbooks", workbooks.decode_sheets(workbook_files(spark, data_dir))
    )
    schema = workbooks.infer_schema(decoded_df)
    sheets = workbooks.cast_cells(decoded_df, schema)
    output.write_table("unfit_cells", workbooks.unfit_cells(decoded_df, schema))
    output.report("workbook_columns", dict(sheets.dtypes))
    return join_enrichment(customers, with_customer_key(sheets))


def rejected_input_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate all input files and count rejected files and records by dataset and reason."""
    output = OutputFolder(spark, output_dir)
    scan_jobs = {
        "orders": scan_order_csv,
        "customers": scan_customer_csv,
        "listings": scan_listing_csv,
        "order_json": scan_json_exports,
        "workbooks": scan_workbooks,
    }

    def scan_for_rejects(dataset: str) -> DataFrame:
        scan_jobs[dataset](spark, data_dir, output.root)
        rejected_df = output.read_table(f"rejected_{dataset}")
        return rejected_df.select(lit(dataset).alias("dataset"), "reason", "file_name")

    rejected_dfs = run_concurrently(
        spark, *(partial(scan_for_rejects, dataset) for dataset in scan_jobs)
    )
    return (
        reduce(DataFrame.union, rejected_dfs)
        .groupBy("dataset", "reason")
        .agg(
            count_distinct("file_name").alias("file_count"),
            count("*").alias("reject_count"),
        )
    )


def profile_csv_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each CSV file's delimiter and each column's name, inferred type and completeness."""
    return profile_csv_files(read_csv_deliveries(spark, data_dir, *_CSV_DATASETS))


def infer_csv_types(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all CSV columns with schema inference and return the typed fields in long format.

    Each dataset is written to ``typed_<dataset>``, with one column per header name.
    """
    output = OutputFolder(spark, output_dir)

    def load_dataset(dataset: str) -> DataFrame:
        scan = read_csv_table(
            read_csv_deliveries(spark, data_dir, dataset), numbered=True
        )
        typed_df = output.write_table(
            f"typed_{dataset}", output.set_aside(dataset, scan)
        )
        return unpivot_fields(typed_df).select(lit(dataset).alias("dataset"), "*")

    datasets = find_available_datasets(spark, data_dir, *_CSV_DATASETS)
    return reduce(
        DataFrame.union,
        run_concurrently(spark, *(partial(load_dataset, name) for name in datasets)),
    )


def profile_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw flat tables: row and column counts, data types and null counts."""

    def build_profile(name: str) -> DataFrame:
        profile_df = profile_table(read_table(spark, data_dir, name))
        return profile_df.select(lit(name).alias("table_name"), "*")

    table_names = ["order_rows", "customer_rows", "sheet_rows", "listings"]
    return reduce(DataFrame.union, map(build_profile, table_names))

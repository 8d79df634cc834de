"""End-to-end pipeline from raw input files to a ranked customer list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.operators.columns import rename_columns
from tallyhouse.operators.customer_features import FILE_ROW_KEY
from tallyhouse.operators.training_set import build_training_set
from tallyhouse.plans import exports, loyalty, repurchase
from tallyhouse.plans.training_set import TRAINING_SET
from tallyhouse.session import run_concurrently
from tallyhouse.sources import schemas, workbooks
from tallyhouse.sources.csv_files import read_csv_table
from tallyhouse.sources.deliveries import read_csv_deliveries, workbook_files
from tallyhouse.sources.outputs import OutputFolder

_FEATURES = ("recency_days", "frequency", "monetary_value", "rfm_score")
_SCORES = ("propensity", "prediction", "propensity_rank")


def rank_customers_from_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank every customer by repurchase propensity, starting from CSV files and workbooks.

    Customer ids may be duplicated or null, so rows are keyed by the source file and position of
    their customer record and sheet row. Undeclared numeric columns are also used as model inputs.
    Writes the rejected records, training set, features, model, scores and top ten contacts.
    """
    output = OutputFolder(spark, output_dir)
    join_keys = list(FILE_ROW_KEY)
    orders, customers, sheets = run_concurrently(
        spark,
        lambda: exports.scan_order_csv(spark, data_dir, output.root),
        lambda: _read_customers(data_dir, output),
        lambda: _read_sheets(data_dir, output),
    )
    output.write_table(TRAINING_SET, build_training_set(orders, customers, sheets))
    features = loyalty.store_customer_features(spark, output.root)
    split_df = repurchase.store_repurchase_model(spark, output.root)
    scores = repurchase.store_repurchase_scores(spark, output.root)
    contacts = repurchase.top_repurchase_contacts(spark, data_dir, output.root)
    output.write_table("top_contacts", contacts)

    ranked_df = features.select(
        *join_keys, "customer_id", *_FEATURES, "loyalty_segment", "is_active"
    )
    for right_df in (
        split_df.select(*join_keys, "is_test"),
        scores.select(*join_keys, *_SCORES),
    ):
        join_condition = [
            ranked_df[name].eqNullSafe(right_df[name]) for name in join_keys
        ]
        ranked_df = ranked_df.join(right_df, join_condition).drop(
            *(right_df[name] for name in join_keys)
        )
    return ranked_df


def _read_customers(data_dir: str, output: OutputFolder) -> DataFrame:
    files = read_csv_deliveries(output.spark, data_dir, "customers")
    scan = read_csv_table(
        files, schemas.CUSTOMER_FILE_SCHEMA, required=["id"], numbered=True
    )
    renames = {"file_name": "customer_file", "record_number": "customer_record"}
    renames["dateofbirth"] = "date_of_birth"
    return _rename_columns(
        output.set_aside("customers", scan),
        schemas.CUSTOMER_FILE_SCHEMA,
        renames,
        "customer",
    )


def _read_sheets(data_dir: str, output: OutputFolder) -> DataFrame:
    scan = workbooks.decode_sheets(workbook_files(output.spark, data_dir))
    decoded_df = output.set_aside("workbooks", scan)
    schema = StructType.fromDDL(schemas.ENRICHMENT_SHEET_SCHEMA)
    inferred_schema = workbooks.infer_schema(decoded_df, unanimous=True)
    schema = StructType(
        [
            *schema,
            *(field for field in inferred_schema if field.name not in schema.names),
        ]
    )
    renames = {
        "file_name": "sheet_file",
        "sheet_row": "sheet_row",
        "lastcontact": "last_contact",
    }
    return _rename_columns(
        workbooks.cast_cells(decoded_df, schema),
        schemas.ENRICHMENT_SHEET_SCHEMA,
        renames,
        "sheet",
    )


def _rename_columns(
    df: DataFrame, schema: str, renames: dict[str, str], source: str
) -> DataFrame:
    """Apply ``renames`` and prefix other undeclared columns to avoid key or feature collisions."""
    declared_columns = StructType.fromDDL(schema).names
    extra_renames = {
        name: f"extra_{source}_{name}"
        for name in df.columns
        if name not in declared_columns
    }
    return rename_columns(df, extra_renames | renames)

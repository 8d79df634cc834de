"""Order-level jobs: cleaning, joining, ranking and exporting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.numbers import parse_number
from tallyhouse.operators import order_facts
from tallyhouse.operators.cleaning import parse_currency
from tallyhouse.operators.joins import join_with_suffixes
from tallyhouse.operators.quantiles import quantile_bins_by_value
from tallyhouse.operators.ranking import (
    number_rows_in_write_order,
    preview_rows,
    rank_average,
    sort_rows,
)
from tallyhouse.sources.outputs import OutputFolder
from tallyhouse.sources.storage import materialize
from tallyhouse.sources.tables import read_table


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw order export into the typed order facts used by customer and sales jobs."""
    return order_facts.clean_orders(read_table(spark, data_dir, "order_rows"))


def preview_orders(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the first ``count`` raw orders by id, without parsing them."""
    columns = ["id", "customer", "createdat", "saleschannel", "totalamount", "status"]
    return preview_rows(
        read_table(spark, data_dir, "order_rows").select(columns), "id", count
    )


def recover_comma_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover amounts that fail numeric parsing by reading them as decimal-comma currency."""
    amount = col("totalamount")
    unparsed_orders = read_table(spark, data_dir, "order_rows").filter(
        amount.isNotNull() & parse_number(amount).isNull()
    )
    return (
        order_facts.deduplicate_orders(unparsed_orders, amount.alias("raw_amount"))
        .withColumn("recovered_amount", col("raw_amount"))
        .transform(parse_currency, ["recovered_amount"], decimal=",")
    )


def join_orders_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join raw orders to customers, suffixing overlapping columns with '_x' and '_y'."""
    orders = read_table(spark, data_dir, "order_rows")
    customers = read_table(spark, data_dir, "customer_rows")
    return join_with_suffixes(
        orders, customers, "customer", "id", broadcast_dominant=True
    )


def order_amount_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank orders by descending amount, assigning the average rank to ties."""
    amounts = clean_orders(spark, data_dir).select("order_id", "order_amount")
    return rank_average(amounts, "order_amount", "amount_rank")


def order_amount_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin orders into exact quintiles by amount, merging bins with duplicate edges."""
    amounts = materialize(
        clean_orders(spark, data_dir).select("order_id", "order_amount")
    )
    return quantile_bins_by_value(amounts, "order_amount", "amount_bin")


def sorted_order_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned orders sorted by descending amount, nulls last, and read them back."""
    orders = clean_orders(spark, data_dir)
    sorted_orders = sort_rows(orders, "order_amount", ascending=False, key=["order_id"])
    export = OutputFolder(spark, output_dir).write_table("sorted_orders", sorted_orders)
    return number_rows_in_write_order(export, "sort_position")

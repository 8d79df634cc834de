"""Sales reporting: KPIs, monthly trends with alerts, and channel and store breakdowns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit

from tallyhouse.operators import order_facts, sales
from tallyhouse.operators.additive_effects import fit_additive_effects
from tallyhouse.operators.cleaning import drop_null_keys, parse_numbers
from tallyhouse.operators.columns import rename_columns
from tallyhouse.operators.joins import attach_scalar_row
from tallyhouse.plans.orders import clean_orders
from tallyhouse.sources.outputs import OutputFolder
from tallyhouse.sources.storage import materialize
from tallyhouse.sources.tables import read_table


def sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline figures: number of orders, total revenue and mean ticket."""
    return sales.sales_kpis(clean_orders(spark, data_dir))


def sales_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return monthly revenue, with an alert when it changes by more than 10% month over month.

    The KPIs and the latest month's alert are reported from the same scan.
    """
    group_cols = ["scope"]
    orders = clean_orders(spark, data_dir).withColumn("scope", lit("all stores"))
    totals = materialize(sales.monthly_totals(orders, group_cols))
    trend = (
        drop_null_keys(totals, ["sales_month"])
        .transform(sales.fill_month_gaps, group_cols)
        .transform(sales.with_mean_ticket)
        .transform(sales.sales_trend_alert, group_cols)
        .drop(*group_cols)
    )
    reports = {
        "sales_kpis": lambda: sales.with_mean_ticket(sales.grand_totals(totals)),
        "latest_month": lambda: trend.orderBy(desc("sales_month")).limit(1),
    }
    OutputFolder(spark, output_dir).report_all(reports)
    return trend


def store_sales_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue and alerts per store, including months after its last sale."""
    group_cols = ["containerid"]
    orders = order_facts.clean_store_orders(read_table(spark, data_dir, "order_rows"))
    monthly = sales.monthly_revenue(orders, group_cols).drop("priced_orders")
    return (
        materialize(monthly.withColumn("revenue", F.round("revenue", 6)))
        .transform(sales.fill_month_gaps, group_cols)
        .transform(sales.sales_trend_alert, group_cols)
    )


def channel_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per sales channel and attach the name of the channel with the most orders."""
    counts = order_facts.channel_counts(clean_orders(spark, data_dir))
    return attach_scalar_row(counts, order_facts.get_top_channel(counts))


def store_channel_least_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value for each store and channel using an additive effects model."""
    raw = parse_numbers(read_table(spark, data_dir, "order_rows"), ["totalamount"])
    orders = order_facts.deduplicate_orders(
        raw, "containerid", "saleschannel", "totalamount"
    )
    fit = fit_additive_effects(orders, "containerid", "saleschannel", "totalamount")
    return rename_columns(
        fit,
        {
            "row_count": "order_count",
            "mean_value": "mean_amount",
            "fitted_value": "fitted_amount",
        },
    )

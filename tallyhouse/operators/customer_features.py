"""Recency, frequency and monetary (RFM) scores, engagement measures and loyalty segments."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    lit,
    log1p,
    try_divide,
    when,
)

from tallyhouse.functions.times import whole_days_between
from tallyhouse.operators.approximate_quantiles import approximate_quantile_bins
from tallyhouse.operators.columns import (
    existing_columns,
    literal_table,
    require_columns,
)
from tallyhouse.operators.joins import attach_scalar_row, skew_join
from tallyhouse.operators.order_facts import (
    ACTIVE_DAYS,
    get_top_channel,
    channel_counts,
)
from tallyhouse.operators.quantiles import quantile_bins
from tallyhouse.sources.storage import materialize

NEVER_ORDERED_DAYS = 9999
INACTIVE_DAYS = 90
SCORE_BINS = 5
UNKNOWN_CHANNEL = "unknown"

# Loyalty segments in ascending order, each mapped to its maximum RFM score (inclusive).
SEGMENTS = {"churned": 4, "neutral": 7, "loyal": 10, "vip": 12}

# Composite key of a training set: a customer has one row per sheet row.
ROW_KEY = ("customer_id", "sheet_row")
# IDs in delivered files may be duplicated or null, so those rows are keyed by source position.
FILE_ROW_KEY = ("customer_file", "customer_record", "sheet_file", "sheet_row")

# Means are rounded to this precision before ranking, so summation order cannot affect their rank.
RANKING_DECIMALS = 6


def row_key(df: DataFrame) -> list[str]:
    """Return the key columns that identify a row in a customer table."""
    return existing_columns(
        df, FILE_ROW_KEY if set(FILE_ROW_KEY) <= set(df.columns) else ROW_KEY
    )


def build_customer_features(training_set: DataFrame) -> DataFrame:
    """Add the 14 customer features. The input is scanned repeatedly, so materialize it first."""
    required_cols = [
        "customer_id",
        "total_orders",
        "avg_order_value",
        "last_order_date",
    ]
    require_columns(training_set, required_cols, "the training set")
    stats = _compute_global_stats(training_set)
    scored = add_rfm_scores(
        _with_measures(training_set, stats["latest"]), row_key(training_set)
    )
    return (
        scored.transform(top_channel, training_set)
        .transform(activity_flags)
        .transform(engagement_score)
        .transform(spending_trends, stats)
        .withColumn("loyalty_segment", loyalty_segment(col("rfm_score")))
    )


def add_rfm_measures(metrics: DataFrame, within: str | None = None) -> DataFrame:
    """Add ``recency_days``, ``frequency`` and ``monetary_value`` (the average order value).

    Recency is measured from the latest order in the table, or in the row's ``within`` group,
    rather than from the current date, so results are reproducible.
    """
    if not within:
        return _with_measures(
            metrics, _compute_global_stats(metrics.select("last_order_date"))["latest"]
        )
    latest_df = materialize(
        metrics.groupBy(within).agg(F.max("last_order_date").alias("_latest"))
    )
    joined_df = skew_join(metrics, latest_df, within, skewed="left")
    return _with_measures(joined_df, col("_latest")).drop("_latest")


def add_rfm_scores(
    measures: DataFrame,
    key: Sequence[str] = ("customer_id",),
    within: str | None = None,
    invert_recency: bool = False,
) -> DataFrame:
    """Add the three exact quintile scores, each from 0 to 4, and their sum ``rfm_score``."""
    scored = quantile_bins(
        measures, **_score_rules(), key=key, within=within, parts=SCORE_BINS
    )
    return scored.withColumn("rfm_score", rfm_score(invert_recency))


def add_approx_rfm_scores(
    measures: DataFrame, key: Sequence[str] = ("customer_id",)
) -> DataFrame:
    """Approximate ``add_rfm_scores`` with sketches to avoid a sort. ``key`` must hold integers."""
    scored = approximate_quantile_bins(
        measures, **_score_rules(), key=key, parts=SCORE_BINS
    )
    return scored.withColumn("rfm_score", rfm_score())


def rfm_score(invert_recency: bool = False) -> Column:
    """Return the sum of the recency, frequency and monetary scores, from 0 to 12.

    ``recency_score`` increases with the days since the last order, so by default less recent
    customers score higher. ``invert_recency`` favours recent customers instead.
    """
    recency = col("recency_score")
    if invert_recency:
        recency = SCORE_BINS - 1 - recency
    return recency + col("frequency_score") + col("monetary_score")


def loyalty_segment(score: Column, segments: Mapping[str, int] = SEGMENTS) -> Column:
    """Return the first segment whose upper bound is at least ``score``; null if out of range."""
    return coalesce(
        *(when(score.between(0, upper), name) for name, upper in segments.items())
    )


def top_channel(df: DataFrame, population: DataFrame | None = None) -> DataFrame:
    """Add ``top_channel``: the most used channel in ``population``, which defaults to ``df``."""
    population = df if population is None else population
    if "channel" not in population.columns:
        return df.withColumn("top_channel", lit(UNKNOWN_CHANNEL))
    joined_df = attach_scalar_row(df, get_top_channel(channel_counts(population)))
    channel = coalesce(col("top_channel").cast("string"), lit(UNKNOWN_CHANNEL))
    return joined_df.withColumn("top_channel", channel)


def activity_flags(
    df: DataFrame, active: int = ACTIVE_DAYS, inactive: int = INACTIVE_DAYS
) -> DataFrame:
    """Add ``is_active`` and ``is_inactive``. Both are 0 between the two recency thresholds."""
    recency = col("recency_days")
    return df.withColumns(
        {
            "is_active": (recency <= active).cast("int"),
            "is_inactive": (recency > inactive).cast("int"),
        }
    )


def engagement_score(df: DataFrame) -> DataFrame:
    """Add ``engagement_score``, from 1 to 13: higher for recent, frequent, high-spend buyers."""
    return df.withColumn(
        "engagement_score", (rfm_score(invert_recency=True) + 1).cast("double")
    )


def spending_trends(
    df: DataFrame, population: Mapping[str, Column] | None = None
) -> DataFrame:
    """Add two measures normalized by global statistics, optionally precomputed in ``population``.

    ``order_growth_est`` is ln(1 + orders) divided by the maximum order count. ``spending_index``
    is ``avg_order_value`` divided by its global mean. Both are null without order metrics.
    """
    if not {"total_orders", "avg_order_value"} <= set(df.columns):
        null_double = lit(None).cast("double")
        return df.withColumns(
            {"order_growth_est": null_double, "spending_index": null_double}
        )
    population = population or _compute_global_stats(df)
    return df.withColumns(
        {
            "order_growth_est": try_divide(
                log1p("total_orders"), population["most_orders"]
            ),
            "spending_index": try_divide("avg_order_value", population["mean_ticket"]),
        }
    )


def summarize_segments(features: DataFrame, **aggregates: Column) -> DataFrame:
    """Return one row per loyalty segment with its ``customer_count`` and the given ``aggregates``.

    Each segment gets a null placeholder row, which aggregates skip, so empty segments appear too.
    """
    segment_rows = [(name, order) for order, name in enumerate(SEGMENTS, start=1)]
    schema = "loyalty_segment string, segment_order int"
    placeholder_df = literal_table(features.sparkSession, segment_rows, schema)
    return (
        features.unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy("loyalty_segment")
        .agg(
            F.max("segment_order").alias("segment_order"),
            count_if(col("segment_order").isNull()).alias("customer_count"),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
        .coalesce(1)
        .sortWithinPartitions("segment_order")
    )


def _compute_global_stats(metrics: DataFrame) -> dict[str, Column]:
    """Compute global statistics for the available columns in one scan, returned as literals."""
    agg_specs = {
        "latest": (F.max, "last_order_date"),
        "most_orders": (F.max, "total_orders"),
        "mean_ticket": (avg, "avg_order_value"),
    }
    agg_exprs = (
        fn(c).alias(name) for name, (fn, c) in agg_specs.items() if c in metrics.columns
    )
    stats_df = metrics.agg(*agg_exprs)
    # Collect as strings to avoid time zone conversion when timestamps pass through Python.
    row = stats_df.select(
        *(col(name).cast("string") for name in stats_df.columns)
    ).first()
    return {name: lit(row[name]).cast(sql_type) for name, sql_type in stats_df.dtypes}


def _with_measures(metrics: DataFrame, as_of: Column) -> DataFrame:
    recency_days = whole_days_between(col("last_order_date"), as_of)
    return metrics.withColumns(
        {
            "recency_days": coalesce(recency_days, lit(NEVER_ORDERED_DAYS)),
            "frequency": coalesce("total_orders", lit(0)),
            "monetary_value": coalesce("avg_order_value", lit(0.0)),
        }
    )


def _score_rules() -> dict[str, dict[str, Column]]:
    """Return the binning rules: recency by value, the other two by rank as they have many ties."""
    return {
        "by_value": {"recency_score": col("recency_days")},
        "by_rank": {
            "frequency_score": col("frequency"),
            "monetary_score": F.round("monetary_value", RANKING_DECIMALS),
        },
    }

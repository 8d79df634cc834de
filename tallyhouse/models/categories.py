"""Target encoding for categorical features of any cardinality.

Each category is encoded as the difference between its mean training label and the global mean,
shrunk towards 0 for rare categories. The encodings are saved with the model as a lookup table and
applied with a join, so categories are never pooled or collected to the driver. Unseen and null
categories are encoded as 0.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    lit,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from tallyhouse.functions.columns import named
from tallyhouse.operators.columns import stack_columns
from tallyhouse.operators.encoding import Codebook
from tallyhouse.sources.storage import materialize

FOLDS = 5
# Smoothing strength: the number of pseudo-rows at the global mean added to each category.
SHRINKAGE_ROWS = 20


def fit_target_encoding(
    df: DataFrame, columns: Sequence[str], label: str, key: Sequence[str]
) -> tuple[Codebook, DataFrame]:
    """Return a codebook fitted on all rows, and the input with out-of-fold encodings applied.

    Encoding each row from the other folds prevents target leakage, which would make rare
    categories look predictive.
    """
    fold = pmod(xxhash64(*map(named, key)), lit(FOLDS))
    fold_masks = [col("fold") == i for i in range(FOLDS)]
    fold_aggs = (
        array(*map(count_if, fold_masks)).alias("rows"),
        array(
            *(F.sum(col("label") * mask.cast("double")) for mask in fold_masks)
        ).alias("sums"),
    )
    fold_and_label = [fold.alias("fold"), named(label).alias("label")]
    global_stats = df.select(*fold_and_label).agg(*fold_aggs).first()
    stacked_df = stack_columns(df, columns, fold_and_label, "string").filter(
        "value IS NOT NULL"
    )
    stats_df = materialize(stacked_df.groupBy("column_name", "value").agg(*fold_aggs))

    def compute_encoding(excluded_fold: int | None) -> Column:
        folds = [i for i in range(FOLDS) if i != excluded_fold]
        count, label_sum = (
            sum(col(name)[i] for i in folds) for name in ("rows", "sums")
        )
        global_count, global_sum = (
            sum(global_stats[name][i] for i in folds) for name in ("rows", "sums")
        )
        smoothed = (label_sum - count * (global_sum / max(global_count, 1))) / (
            count + SHRINKAGE_ROWS
        )
        # Casting to float masks summation-order noise. A column's only category encodes to exactly 0.
        return (
            when(count < global_count, smoothed)
            .otherwise(0)
            .cast("float")
            .alias("code")
        )

    fold_codes_df = stats_df.select(
        "*", posexplode(array(*map(compute_encoding, range(FOLDS))))
    )
    fold_codes_df = fold_codes_df.selectExpr(
        "column_name", "concat(pos, value) AS value", "col AS code"
    )
    prefixed_df = df.withColumns({name: concat(fold, named(name)) for name in columns})
    encoded_df = apply_target_encoding(prefixed_df, columns, Codebook(fold_codes_df))
    return (
        Codebook(stats_df.select("column_name", "value", compute_encoding(None))),
        encoded_df,
    )


def apply_target_encoding(
    df: DataFrame, columns: Sequence[str], codebook: Codebook
) -> DataFrame:
    """Replace the categories in ``columns`` with their target encodings."""
    code_cols = {name: f"{name}_code" for name in columns}
    encoded_cols = {
        name: coalesce(named(code), lit(0.0)) for name, code in code_cols.items()
    }
    return (
        codebook.label_encode(df, columns)
        .withColumns(encoded_cols)
        .drop(*code_cols.values())
    )

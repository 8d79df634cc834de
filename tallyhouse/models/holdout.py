"""Train/test splitting, applied before any fitting to prevent data leakage."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhouse.errors import ModelError
from tallyhouse.models.trees import TreeModel
from tallyhouse.operators.splitting import split_stratified


@dataclass(frozen=True)
class FitResult:
    """A fitted model and its full dataset, with held-out rows flagged by ``is_test``."""

    model: TreeModel
    rows: DataFrame


def hold_out_quarter(df: DataFrame, label: str, key: Sequence[str]) -> DataFrame:
    """Flag a stratified 25% of rows as ``is_test``. Both classes must have at least two rows."""

    def validate_class_counts(counts: dict[object, int]) -> None:
        if set(counts) != {0, 1} or min(counts.values()) < 2:
            raise ModelError(
                f"{label} needs at least two rows each of 0 and of 1, but has {counts}"
            )

    return split_stratified(df, label, key, test=0.25, check=validate_class_counts)

"""Compute the Gram matrix X^T X of a tall matrix stored as one DataFrame row per matrix row.

Each task multiplies its own rows with BLAS and emits one partial matrix, so the shuffle does not
grow with the number of rows. Results have one ``cell_value`` per ``(row_index, col_index)``.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import named


def gram_matrix(df: DataFrame, column: str, intercept: bool = True) -> DataFrame:
    """Compute X^T X from a numeric array column. ``intercept`` prepends a column of ones to X.

    Null rows are skipped. Missing and non-finite elements are treated as 0.
    """
    offset = int(intercept)

    def to_block(batch: pa.RecordBatch) -> np.ndarray:
        rows = batch.column(0)
        lengths = rows.value_lengths().to_numpy()
        elements = rows.flatten().to_numpy(zero_copy_only=False)
        mask = np.arange(lengths.max(initial=0)) < lengths[:, None]
        block = np.zeros((len(rows), offset + mask.shape[1]))
        block[:, :offset] = 1
        block[:, offset:][mask] = np.where(np.isfinite(elements), elements, 0)
        return block

    return _sum_products(df.select(named(column)).dropna(), to_block)


def sparse_gram_matrix(
    df: DataFrame, entries_col: str, weight_col: str, width: int
) -> DataFrame:
    """Compute X^T W X from arrays of ``(index, value)`` entries, with one weight per row."""

    def to_block(batch: pa.RecordBatch) -> np.ndarray:
        rows, weights = batch.columns
        indices, values = (field.to_numpy() for field in rows.flatten().flatten())
        block = np.zeros((len(rows), width))
        block[rows.value_parent_indices().to_numpy(), indices] = values
        return block * np.sqrt(weights.to_numpy())[:, None]

    return _sum_products(df.select(named(entries_col), named(weight_col)), to_block)


def _sum_products(
    df: DataFrame, to_block: Callable[[pa.RecordBatch], np.ndarray]
) -> DataFrame:
    def compute_partial_gram(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((0, 0))
        for block in map(to_block, batches):
            width = block.shape[1]
            gram = np.pad(gram, (0, max(width - len(gram), 0)))
            gram[:width, :width] += block.T @ block
        row_indices, col_indices = np.indices(gram.shape, dtype=np.int32).reshape(
            2, gram.size
        )
        yield pa.record_batch(
            {
                "row_index": row_indices,
                "col_index": col_indices,
                "cell_value": gram.ravel(),
            }
        )

    return (
        df.mapInArrow(
            compute_partial_gram, "row_index int, col_index int, cell_value double"
        )
        .groupBy("row_index", "col_index")
        .agg(F.sum("cell_value").alias("cell_value"))
    )

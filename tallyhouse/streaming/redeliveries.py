"""Deduplicate redelivered rows in a stream, regardless of how late or how often they arrive."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Emit one row per key, in the micro-batch where it first appears. Null counts as a key.

    Streaming ``dropDuplicates`` shuffles all rows for a key to one task. To limit skew, each Arrow
    batch is first deduplicated map-side, which requires no shuffle or state.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch[key]
            yield batch.take(pc.index_in(keys.unique(), value_set=keys))

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])

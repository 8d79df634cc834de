"""Corpus-wide frequency counts for text fingerprints.

Documents are hash-partitioned into blocks. Each block pre-aggregates its fingerprints, sends each
distinct fingerprint and its count to the corresponding bucket, and receives the totals in the same
order. A hot fingerprint therefore costs only one entry per block, and no document IDs are shuffled
with the counts. The number of blocks and buckets scales with the corpus, so their size does not.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tallyhouse.llm.arrays import pack_binary_column, run_offsets, unpack_binary_column
from tallyhouse.llm.corpus import count_text_bytes

BLOCK_BYTES = 2 << 20
BLOCKS_PER_BUCKET = 4


def map_with_frequencies(
    texts: DataFrame,
    extract: Callable[[pa.ChunkedArray], tuple[np.ndarray, ...]],
    transform: Callable[..., pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``transform(doc_ids, frequencies, *extract(texts))`` to every block of documents.

    ``extract`` returns 64-bit fingerprints followed by any other arrays ``transform`` needs. Equal
    fingerprints get equal frequencies, which are never undercounted. About one in 3,000 is
    overcounted due to hash collisions, since a bucket compares only 32 bits of each fingerprint.
    """
    num_blocks = count_text_bytes(texts) // BLOCK_BYTES + 1
    num_buckets = num_blocks // BLOCKS_PER_BUCKET + 1

    def count_block_fingerprints(block: pa.Table) -> pa.Table:
        fingerprints = np.sort(extract(block["text"])[0])
        runs = run_offsets(fingerprints)
        fingerprints = fingerprints[runs[:-1]]
        buckets = ((fingerprints >> 32) * np.uint64(num_buckets) >> 32).astype(np.int64)
        bucket_offsets = run_offsets(buckets)
        return pa.table(
            {
                "bucket": buckets[bucket_offsets[:-1]],
                "asker": np.full(len(bucket_offsets) - 1, block["block"][0].as_py()),
                "keys": pack_binary_column(
                    fingerprints.astype(np.uint32), bucket_offsets
                ),
                "counts": _pack_counts(np.diff(runs), bucket_offsets),
            }
        )

    def transform_block(block: pa.Table, bucket_totals: pa.Table) -> pa.Table:
        extracted = extract(block["text"])
        bucket_totals = bucket_totals.sort_by("bucket")
        totals = _unpack_counts(
            bucket_totals["totals"], bucket_totals["size"].to_numpy()
        )
        _, inverse_idx = np.unique(extracted[0], return_inverse=True)
        return transform(block["doc_id"].to_numpy(), totals[inverse_idx], *extracted)

    def group_by_block():
        block_id = pmod(xxhash64("doc_id"), lit(num_blocks))
        # Renaming gives each call distinct column references. Both calls still share one shuffle.
        renamed = texts.select(block_id, "doc_id", "text").toDF(
            "block", "doc_id", "text"
        )
        return renamed.groupBy("block")

    partial_counts = group_by_block().applyInArrow(
        count_block_fingerprints, "bucket long, asker long, keys binary, counts binary"
    )
    global_counts = partial_counts.groupBy("bucket").applyInArrow(
        _count_bucket_frequencies, "bucket long, asker long, size long, totals binary"
    )
    return (
        group_by_block()
        .cogroup(global_counts.groupBy("asker"))
        .applyInArrow(transform_block, schema)
    )


def _count_bucket_frequencies(questions: pa.Table) -> pa.Table:
    keys, offsets = unpack_binary_column(questions["keys"], np.uint32)
    counts = _unpack_counts(questions["counts"], np.diff(offsets))
    sorted_pairs = np.sort(
        keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    )
    order = sorted_pairs.astype(np.uint32)
    runs = run_offsets(sorted_pairs >> 32)
    counts[order] = np.repeat(np.add.reduceat(counts[order], runs[:-1]), np.diff(runs))
    return pa.table(
        {
            "bucket": questions["bucket"],
            "asker": questions["asker"],
            "size": np.diff(offsets),
            "totals": _pack_counts(counts, offsets),
        }
    )


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each row as sparse (position, count) pairs. Most counts are 1 and are omitted."""
    sparse_idx = np.flatnonzero(counts != 1)
    pair_offsets = np.searchsorted(sparse_idx, offsets)
    positions = sparse_idx - np.repeat(offsets[:-1], np.diff(pair_offsets))
    return pack_binary_column(
        np.column_stack([positions, counts[sparse_idx]]).ravel(), 2 * pair_offsets
    )


def _unpack_counts(column: pa.ChunkedArray, sizes: np.ndarray) -> np.ndarray:
    pairs, offsets = unpack_binary_column(column, np.int64)
    counts = np.ones(sizes.sum(), np.int64)
    counts[pairs[0::2] + np.repeat(np.cumsum(sizes) - sizes, np.diff(offsets) // 2)] = (
        pairs[1::2]
    )
    return counts

"""Best-fit packing of documents into training sequences, planned from a length histogram.

In best-fit decreasing, pieces of equal length are interchangeable, as are sequences with the same
packing pattern. The plan therefore needs only the count of each length, and its size depends on
the capacity, not on the corpus (Krell et al., "Efficient sequence packing", 2021). Pieces are then
joined to their planned slots on length and rank within that length.
"""

import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    flatten,
    sort_array,
    struct,
)

from tallyhouse.errors import InputError
from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    unpack_binary_column,
)
from tallyhouse.llm.corpus import ScratchTables, stored, select_texts
from tallyhouse.llm.tokenizing import Encoder
from tallyhouse.operators.columns import literal_table
from tallyhouse.operators.ranking import rank_first

MAX_SEQUENCE_LENGTH = 4096

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
_SLOT_SCHEMA = """length long, first_rank long, last_rank long,
    first_sequence long, per_sequence long, first_offset long"""


class PackingPattern(NamedTuple):
    """A layout of (length, count) pairs, ``contents``, and the number of ``sequences`` using it."""

    sequences: int
    contents: tuple[tuple[int, int], ...]


def pack_documents(
    docs: DataFrame, encoder: Encoder | None = None, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per document piece, with its ``sequence_id`` and ``offset`` in that sequence.

    Every document gets an end token, so a null or empty text is one token long. Only documents
    over the capacity are split, into full pieces and a remainder. ``piece`` is zero-based,
    ``start`` is its token offset in the document, and ``ids_crc32`` is the checksum of its
    ``length`` token ids as little-endian 32-bit integers. Pieces of equal length are assigned slots
    in ``doc_id``, ``piece`` order. The corpus rules apply, and empty input returns no rows.
    """
    with ScratchTables(docs.sparkSession) as scratch:
        pieces = scratch.store(_pieces(docs, encoder, capacity, with_ids=False))
        return stored(assign_slots(pieces, ["doc_id", "piece"], capacity))


def build_packed_sequences(
    docs: DataFrame, encoder: Encoder | None = None, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Build the ``pack_documents`` sequences, with token ``ids``, ``doc_ids`` and ``lengths``."""
    with ScratchTables(docs.sparkSession) as scratch:
        pieces = scratch.store(_pieces(docs, encoder, capacity, with_ids=True))
        key = ["doc_id", "piece"]
        slots = assign_slots(pieces.select(*key, "length"), key, capacity).drop(
            "length"
        )
        sorted_pieces = sort_array(
            collect_list(struct("offset", "doc_id", "length", "ids"))
        )
        return stored(
            pieces.join(slots, key)
            .groupBy("sequence_id")
            .agg(sorted_pieces.alias("pieces"))
            .select(
                "sequence_id",
                flatten("pieces.ids").alias("ids"),
                col("pieces.doc_id").alias("doc_ids"),
                col("pieces.length").alias("lengths"),
            )
        )


def assign_slots(
    pieces: DataFrame, key: list[str], capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` columns. Each ``length`` must be from 1 to ``capacity``."""
    histogram = dict(pieces.groupBy("length").count().limit(capacity + 1).collect())
    # There are at most two patterns per length, each with fewer than sqrt(2 * capacity) lengths.
    slots = literal_table(
        pieces.sparkSession, _slots(plan_patterns(histogram, capacity)), _SLOT_SCHEMA
    )
    return (
        rank_first(pieces, key, "rank", by=["length"])
        .join(broadcast(slots), "length")
        .filter("rank BETWEEN first_rank AND last_rank")
        .select(
            *pieces.columns,
            expr("first_sequence + (rank - first_rank) DIV per_sequence").alias(
                "sequence_id"
            ),
            expr("first_offset + (rank - first_rank) % per_sequence * length").alias(
                "offset"
            ),
        )
    )


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Run best-fit decreasing on a histogram: longest first, into the fullest sequence that fits."""
    if not all(length is not None and 0 < length <= capacity for length in histogram):
        raise InputError(f"every length must be from 1 to {capacity}")
    patterns_by_space: dict[int, list[PackingPattern]] = defaultdict(list)
    free_spaces: list[int] = []

    def add_pattern(space: int, n_sequences: int, contents: tuple) -> None:
        if n_sequences:
            if not patterns_by_space[space]:
                insort(free_spaces, space)
            patterns_by_space[space].append(PackingPattern(n_sequences, contents))

    add_pattern(capacity, sum(histogram.values()), ())
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            best_fit = bisect_left(free_spaces, length)
            space = free_spaces[best_fit]
            n_sequences, contents = patterns_by_space[space].pop()
            if not patterns_by_space[space]:
                del free_spaces[best_fit]
            # Adding a piece reduces free space, so a sequence stays the best fit until no more fit.
            per_sequence = min(space // length, remaining)
            n_filled = min(n_sequences, remaining // per_sequence)
            add_pattern(space, n_sequences - n_filled, contents)
            add_pattern(
                space - per_sequence * length,
                n_filled,
                (*contents, (length, per_sequence)),
            )
            remaining -= per_sequence * n_filled
    return [
        pattern
        for space in free_spaces
        for pattern in patterns_by_space[space]
        if pattern.contents
    ]


def _slots(patterns: list[PackingPattern]) -> list[tuple[int, ...]]:
    slots = []
    assigned_counts = Counter()
    first_sequence = 0
    for n_sequences, contents in patterns:
        offset = 0
        for length, per_sequence in contents:
            rank_range = (
                assigned_counts[length] + 1,
                assigned_counts[length] + n_sequences * per_sequence,
            )
            slots.append((length, *rank_range, first_sequence, per_sequence, offset))
            assigned_counts[length] = rank_range[1]
            offset += length * per_sequence
        first_sequence += n_sequences
    return slots


def _pieces(
    docs: DataFrame, encoder: Encoder | None, capacity: int, with_ids: bool
) -> DataFrame:
    if capacity < 1:
        raise InputError("the capacity must be positive")
    encoder = encoder or Encoder.from_file()
    split = partial(
        _split_documents, id_type=encoder.id_type, capacity=capacity, with_ids=with_ids
    )
    return encoder.map_encoded(
        select_texts(docs), split, _PIECE_SCHEMA + ", ids array<int>" * with_ids
    )


def _split_documents(batches, id_type: str, capacity: int, with_ids: bool):
    for batch in batches:
        ids, offsets = unpack_binary_column(batch["ids"], id_type)
        ids, counts = ids.astype("<i4"), -(-np.diff(offsets) // capacity)
        rows = offsets_to_row_indices(lengths_to_offsets(counts))
        piece_indices = concat_ranges(0, counts)
        piece_offsets = np.append(offsets[rows] + piece_indices * capacity, len(ids))
        pieces = {
            "doc_id": batch["doc_id"].take(rows),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": np.diff(piece_offsets),
            "ids_crc32": [
                zlib.crc32(token_ids)
                for token_ids in np.split(ids, piece_offsets[1:-1])
            ],
        }
        if with_ids:
            pieces["ids"] = pa.ListArray.from_arrays(piece_offsets, ids)
        yield pa.record_batch(pieces)

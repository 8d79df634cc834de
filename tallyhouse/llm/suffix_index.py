"""Incremental corpus index built from a logarithmic number of sparse suffix arrays.

Each new batch of documents gets a suffix array, which is merge-joined with the existing levels
to find long matches. Levels with the same batch count are merged, as in a binary counter, so n
batches occupy about log n levels and each suffix is rewritten about log n times (Bentley and Saxe).

A full suffix array would be many times larger than its text. Instead, every *window* of
``min_bytes`` samples one suffix near its start, based only on content (Grabowski and Raniszewski,
"Sampling the suffix array with minimizers", 2015). Identical windows sample identical suffixes,
so no match of that length is missed. Adjacent windows usually sample the same suffix, and the
bytes covered by all those windows are its *context*.

Each array is a table sorted by ``PREFIX_KEY``: the first eight bytes of the suffix, followed by
a hash of its first ``min_bytes // 3`` bytes. The text itself is not stored.
"""

import re
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when

from tallyhouse.errors import InputError
from tallyhouse.llm.arrays import (
    HASH_MULTIPLIER,
    split_batches,
    sliding_uint64,
    concat_ranges,
    run_offsets,
    unpack_binary_column,
)
from tallyhouse.llm.corpus import (
    ScratchTables,
    write_with_shuffle_cleanup,
    select_texts,
)
from tallyhouse.llm.words import window_minima
from tallyhouse.sources import storage

PREFIX_KEY = ["head", "digest"]
MIN_MATCH_BYTES = 24

# The context spans ``length`` bytes from ``start``, and the suffix begins ``lead`` bytes into it.
# In periodic text, consecutive repeats of a context collapse into one entry ending at ``stop``.
_ENTRY_SCHEMA = """head long, digest long, context long,
    doc_id long, start int, length int, lead int, stop int"""


def occurrence_count():
    """Return a column counting an entry's context occurrences, capped at 2 for periodic text."""
    return when(expr("stop > start + length"), 2).otherwise(1)


class SuffixIndex:
    """Suffix index in ``folder``, reused if it exists and otherwise created by the first batch.

    Each level is a subfolder named after its batch range and is visible only once fully written,
    so a failed ``add`` is safe to retry. Superseded levels stay on disk but are no longer read.
    """

    def __init__(self, spark: SparkSession, folder: str, min_bytes: int = 400):
        if min_bytes < MIN_MATCH_BYTES:
            raise InputError(f"matches must be at least {MIN_MATCH_BYTES} bytes long")
        self._spark, self.min_bytes = spark, min_bytes
        self._folder = f"{folder}/windows-of-{min_bytes}"

    def levels(self) -> list[range]:
        """Return the batch range of each level, oldest and largest first."""
        stop_by_start: dict[int, int] = {}
        for path in storage.glob_paths(
            self._spark, f"{self._folder}/batches-*/_SUCCESS"
        ):
            start, stop = map(int, re.search(r"(\d+)-(\d+)/_SUCCESS$", path).groups())
            stop_by_start[start] = max(stop, stop_by_start.get(start, 0))
        levels, start = [], 0
        while start in stop_by_start:
            levels.append(range(start, stop_by_start[start]))
            start = stop_by_start[start]
        return levels

    def add(self, docs: DataFrame, scratch: ScratchTables) -> DataFrame:
        """Index a batch of documents with new ids and return its matches, stored in ``scratch``.

        A match is a new or existing entry that shares its prefix with another entry in this batch.
        """
        levels = self._merge_equal_levels()
        batch_id = levels[-1].stop if levels else 0
        with ScratchTables(self._spark) as local_scratch:
            sample = partial(_sample_suffixes, min_bytes=self.min_bytes)
            entries = local_scratch.store(
                select_texts(docs).mapInArrow(sample, _ENTRY_SCHEMA)
            )
            matches = scratch.store(self._merge_scan(entries, levels, local_scratch))
            self._write(entries, range(batch_id, batch_id + 1))
        return matches

    def _merge_scan(
        self, batch: DataFrame, levels: list[range], scratch: ScratchTables
    ) -> DataFrame:
        prefix_counts = scratch.store(
            batch.groupBy(PREFIX_KEY).agg(F.sum(occurrence_count()).alias("count"))
        )
        existing = reduce(DataFrame.union, map(self._read, levels), batch.limit(0))
        existing_matches = scratch.store(
            existing.join(prefix_counts.hint("merge"), PREFIX_KEY, "left_semi")
        )
        matched_keys = (
            prefix_counts.filter("count > 1")
            .select(PREFIX_KEY)
            .union(existing_matches.select(PREFIX_KEY))
        )
        return batch.join(
            scratch.store(matched_keys.distinct()), PREFIX_KEY, "left_semi"
        ).union(existing_matches)

    def _merge_equal_levels(self) -> list[range]:
        """Compact equal-sized levels. Runs before a scan to avoid merges that are never read."""
        levels = self.levels()
        while len(levels) > 1 and len(levels[-2]) == len(levels[-1]):
            newer, older = levels.pop(), levels.pop()
            levels.append(range(older.start, newer.stop))
            self._write(self._read(older).union(self._read(newer)), levels[-1])
        return levels

    def _read(self, level: range) -> DataFrame:
        return self._spark.read.schema(_ENTRY_SCHEMA).parquet(self._path(level))

    def _write(self, entries: DataFrame, level: range) -> None:
        # Including the position in the sort key spreads a skewed prefix across range partitions.
        write_with_shuffle_cleanup(
            entries.orderBy(*PREFIX_KEY, "doc_id", "start"), self._path(level)
        )

    def _path(self, level: range) -> str:
        return f"{self._folder}/batches-{level.start}-{level.stop}"


def _sample_suffixes(batches, min_bytes: int):
    prefix_bytes = min_bytes // 3
    for chunk in split_batches(batches, "text", 1 << 16):
        data, offsets = unpack_binary_column(chunk["text"])
        window_starts = concat_ranges(
            offsets[:-1], np.maximum(np.diff(offsets) - min_bytes + 1, 0)
        )
        minimizers = window_minima(
            sliding_uint64(data) * HASH_MULTIPLIER, min_bytes - prefix_bytes + 1
        )[window_starts]
        runs = run_offsets(minimizers)
        suffix_start = minimizers[runs[:-1]]
        start = window_starts[runs[:-1]]
        stop = window_starts[runs[1:] - 1] + min_bytes
        row = np.searchsorted(offsets, start, "right") - 1
        raw = data.tobytes()
        context_hashes = _digests(raw, start, stop)

        # Consecutive identical contexts overlap or are adjacent, so they merge into one span.
        context_runs = run_offsets(row, context_hashes)
        first = context_runs[:-1]
        last = context_runs[1:] - 1
        suffix_start = suffix_start[first]
        doc_start = offsets[row[first]]
        head = sliding_uint64(data, ">")[suffix_start].astype(np.uint64) ^ np.uint64(
            1 << 63
        )
        yield pa.record_batch(
            {
                "head": head.view(np.int64),
                "digest": _digests(raw, suffix_start, suffix_start + prefix_bytes),
                "context": context_hashes[first],
                "doc_id": chunk["doc_id"].to_numpy()[row[first]],
                "start": (start[first] - doc_start).astype(np.int32),
                "length": (stop - start)[first].astype(np.int32),
                "lead": (suffix_start - start[first]).astype(np.int32),
                "stop": (stop[last] - doc_start).astype(np.int32),
            }
        )


def _digests(raw: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    spans = zip(starts.tolist(), stops.tolist(), strict=True)
    digests = [xxhash.xxh3_64_intdigest(raw[start:stop]) for start, stop in spans]
    return np.array(digests, np.uint64).view(np.int64)

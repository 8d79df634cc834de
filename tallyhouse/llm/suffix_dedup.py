"""Exact substring deduplication: remove every long substring that occurs more than once.

The suffix index finds suffixes that share a prefix. If their full contexts also match, every
window in them is a duplicate and the text need not be read. Contexts differ only at the boundaries
of a repeat, where one copy of each context is fetched and compared byte by byte.
"""

from functools import partial, reduce

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    transform,
    xxhash64,
)

from tallyhouse.functions.columns import let
from tallyhouse.llm.arrays import unpack_binary_column, rebatch_by_group
from tallyhouse.llm.corpus import ScratchTables, stored, select_texts
from tallyhouse.llm.shared_passages import find_shared_passages
from tallyhouse.llm.spans import remove_text_spans, merge_spans
from tallyhouse.llm.suffix_index import PREFIX_KEY, SuffixIndex, occurrence_count

MAX_CONTEXTS_PER_TASK = 20_000

_CONTEXT_KEY = [*PREFIX_KEY, "context"]
_COVERAGE_SCHEMA = "head long, digest long, context long, first int, last int"


def find_repeated_spans(
    docs: DataFrame, min_bytes: int = 400, batches: int = 4
) -> DataFrame:
    """Find maximal byte spans covered by repeated substrings of at least ``min_bytes`` bytes.

    Returns ``doc_id``, ``start`` and ``stop`` for every occurrence, including the first. Repeats
    may be in different documents, in the same one, or self-overlapping. Matches never cross
    document boundaries, so null, empty and shorter texts have no spans. Texts are never truncated,
    the corpus rules apply, and empty input returns no rows. ``batches`` sets the number of indexing
    batches and does not affect the result.
    """
    spark = docs.sparkSession
    batch_id = pmod(xxhash64("doc_id"), lit(batches))
    with ScratchTables(spark) as scratch:
        with ScratchTables(spark) as index_scratch:
            index = SuffixIndex(spark, index_scratch.new_folder(), min_bytes)
            batch_matches = [
                index.add(docs.filter(batch_id == i), index_scratch)
                for i in range(batches)
            ]
            matches = scratch.store(reduce(DataFrame.union, batch_matches).distinct())
        return extend_matches_to_spans(matches, docs, min_bytes)


def remove_repeats(
    docs: DataFrame, min_bytes: int = 400, min_words: int = 0
) -> DataFrame:
    """Remove the spans from ``find_repeated_spans``, dropping documents that this leaves blank.

    If ``min_words`` is nonzero, also remove spans from ``find_shared_passages`` of any byte length.
    """
    spans = find_repeated_spans(docs, min_bytes)
    return remove_text_spans(
        docs, spans.union(find_shared_passages(docs, min_words)) if min_words else spans
    )


def extend_matches_to_spans(
    matches: DataFrame,
    docs: DataFrame,
    min_bytes: int = 400,
    max_contexts: int = MAX_CONTEXTS_PER_TASK,
) -> DataFrame:
    """Extend distinct ``SuffixIndex.add`` matches to repeated spans, using the texts in ``docs``.

    Contexts that share a prefix are compared in one task if there are at most ``max_contexts``.
    Larger groups are exploded into windows and distributed across the cluster, with the same result.
    """
    with ScratchTables(docs.sparkSession) as scratch:
        contexts = scratch.store(
            matches.groupBy(_CONTEXT_KEY).agg(
                F.sum(occurrence_count()).alias("count"),
                F.min(struct("doc_id", "start", "length", "lead")).alias("place"),
            )
        )
        unresolved_prefixes = scratch.store(
            contexts.groupBy(PREFIX_KEY)
            .agg(count("*").alias("rivals"), F.min("count").alias("rarest"))
            .filter("rivals > 1 AND rarest = 1")
        )
        candidates = contexts.join(unresolved_prefixes, PREFIX_KEY).select(
            *_CONTEXT_KEY, "rivals", "place.*"
        )
        fetched = scratch.store(_with_context_bytes(candidates, select_texts(docs)))
        fits_in_task = col("rivals") <= max_contexts
        coverage = scratch.store(
            fetched.filter(fits_in_task)
            .repartition(*PREFIX_KEY)
            .sortWithinPartitions(*PREFIX_KEY)
            .mapInArrow(
                partial(_compare_contexts, min_bytes=min_bytes), _COVERAGE_SCHEMA
            )
            .union(_compare_windows(fetched.filter(~fits_in_task), min_bytes, scratch))
        )
        start = col("place.start")
        partial_matches = (
            contexts.filter("count = 1")
            .join(coverage, _CONTEXT_KEY)
            .select(
                "place.doc_id", start + col("first"), start + col("last") + min_bytes
            )
        )
        full_matches = matches.join(
            contexts.filter("count > 1"), _CONTEXT_KEY, "left_semi"
        )
        return stored(
            merge_spans(
                full_matches.select("doc_id", "start", "stop").union(partial_matches)
            )
        )


def _with_context_bytes(contexts: DataFrame, texts: DataFrame) -> DataFrame:
    fields = [name for name in contexts.columns if name != "doc_id"]
    doc_contexts = contexts.groupBy("doc_id").agg(
        collect_list(struct(*fields)).alias("wanted")
    )

    def extract_bytes(data):
        return transform(
            "wanted",
            lambda c: c.withField("bytes", substring(data, c.start + 1, c.length)),
        )

    return texts.join(doc_contexts, "doc_id").select(
        inline(let(col("text").cast("binary"), extract_bytes))
    )


def _compare_windows(
    contexts: DataFrame, min_bytes: int, scratch: ScratchTables
) -> DataFrame:
    """Find the first and last repeated window of each context by counting window hashes."""
    windows = contexts.withColumn(
        "at", explode(sequence(lit(0), col("length") - min_bytes))
    ).select(
        *_CONTEXT_KEY,
        "at",
        xxhash64(substring("bytes", col("at") + 1, lit(min_bytes))).alias("window"),
    )
    key = [*PREFIX_KEY, "window"]
    repeated = scratch.store(windows.groupBy(key).count().filter("count > 1"))
    return (
        windows.join(repeated, key, "left_semi")
        .groupBy(_CONTEXT_KEY)
        .agg(F.min("at").alias("first"), F.max("at").alias("last"))
    )


def _compare_contexts(batches, min_bytes: int):
    """Find the first and last repeated window of each context using longest common prefixes.

    Contexts are sorted twice: by the bytes from the chosen suffix's start onwards, and by the
    reversed bytes before it. A window starting ``lead`` bytes before the suffix repeats if another
    context matches that many bytes backwards and the remaining bytes forwards.
    """
    for table in rebatch_by_group(batches, PREFIX_KEY):
        data, offsets = unpack_binary_column(table["bytes"])
        lead = table["lead"].to_numpy()
        starts = offsets[:-1] + lead
        min_lead = min_bytes - (offsets[1:] - starts)
        rows = sliding_window_view(np.pad(data, min_bytes), min_bytes)
        forward = _SortedByteRows(rows[starts + min_bytes])
        backward = _SortedByteRows(rows[starts][:, ::-1])

        first, last = np.full((2, len(table)), -1, np.int32)
        for lookback in range(lead.max() + 1):
            eligible = np.flatnonzero((min_lead <= lookback) & (lookback <= lead))
            window_ids = forward.classes(min_bytes - lookback, eligible) * (
                len(table) + 1
            )
            window_ids += backward.classes(lookback, eligible)
            _, inverse, counts = np.unique(
                window_ids, return_inverse=True, return_counts=True
            )
            repeated = eligible[counts[inverse] > 1]
            first[repeated] = lead[repeated] - lookback
            last[repeated] = np.maximum(last[repeated], first[repeated])
        coverage = table.select(_CONTEXT_KEY).append_column("first", [first])
        yield from coverage.append_column("last", [last]).filter(last >= 0).to_batches()


class _SortedByteRows:
    """Lexicographic ranks and longest common prefix (LCP) array for rows of bytes."""

    def __init__(self, rows: np.ndarray):
        rows = np.ascontiguousarray(rows)
        order = np.argsort(rows.view(f"S{rows.shape[1]}").ravel())
        differs = rows[order[1:]] != rows[order[:-1]]
        lcp = np.where(differs.any(axis=1), differs.argmax(axis=1), rows.shape[1])
        self._common = np.append(-1, lcp)
        self._rank = np.argsort(order)

    def classes(self, depth: int, rows: np.ndarray) -> np.ndarray:
        """Return equivalence class ids that group ``rows`` by their first ``depth`` bytes."""
        return np.cumsum(self._common < depth)[self._rank[rows]]

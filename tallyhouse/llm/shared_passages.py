"""Detect passages that appear verbatim in more than one document.

The minimizer of a ``min_words``-word window is its half-length n-gram with the smallest hash, so
equal windows have equal minimizers. Consecutive windows that share a minimizer form a *piece*.
Only pieces whose minimizer repeats are kept. Pieces are deduplicated by digest, and their windows
are then grouped by hash, which avoids generating document pairs.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, explode, first, inline

from tallyhouse.errors import InputError
from tallyhouse.llm.arrays import mix64, lengths_to_offsets, concat_ranges, run_offsets
from tallyhouse.llm.corpus import ScratchTables, stored, select_texts
from tallyhouse.llm.frequencies import map_with_frequencies
from tallyhouse.llm.spans import merge_spans
from tallyhouse.llm.words import Words, pattern_hashes, window_minima
from tallyhouse.operators.joins import skew_join

_SPAN_COLUMNS = ["doc_id", "start", "stop"]
_PIECE_SCHEMA = """piece long, doc_id long, start int, stop int,
    windows array<long>, starts array<int>, stops array<int>"""


def find_shared_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Find maximal byte spans covered by ``min_words``-word windows shared with another document.

    Returns ``doc_id``, ``start`` and ``stop`` for every occurrence, including the first. Words are
    compared by case-sensitive 64-bit hashes, ignoring the whitespace between them. Repeats within
    a single document do not count, and null, empty and short texts have no passages. Texts are
    never truncated, the corpus rules apply, and empty input returns no rows.
    """
    if min_words < 1:
        raise InputError(f"a passage needs at least one word, not {min_words}")
    split = partial(_split_into_pieces, min_words=min_words)
    find_repeated = partial(_find_repeated_pieces, min_words=min_words)
    with ScratchTables(docs.sparkSession) as scratch:
        pieces = scratch.store(
            map_with_frequencies(
                select_texts(docs), split, find_repeated, _PIECE_SCHEMA
            )
        )
        distinct_pieces = scratch.store(
            pieces.groupBy("piece").agg(
                F.min("doc_id").alias("first"),
                F.max("doc_id").alias("last"),
                first("windows").alias("windows"),
            )
        )
        shared_windows = scratch.store(
            distinct_pieces.select(explode("windows").alias("window"), "first", "last")
            .groupBy("window")
            .agg((F.min("first") < F.max("last")).alias("is_shared"))
            .filter("is_shared")
        )

        def filter_pieces(condition: str) -> DataFrame:
            return skew_join(
                pieces,
                distinct_pieces.filter(condition).select("piece"),
                "piece",
                "inner",
            )

        candidate_windows = scratch.store(
            filter_pieces("first = last")
            .select("doc_id", inline(arrays_zip("starts", "stops", "windows")))
            .toDF(*_SPAN_COLUMNS, "window")
        )
        partial_matches = skew_join(
            candidate_windows, shared_windows, "window", "inner"
        ).select(_SPAN_COLUMNS)
        return stored(
            merge_spans(
                filter_pieces("first < last")
                .select(_SPAN_COLUMNS)
                .union(partial_matches)
            )
        )


def _split_into_pieces(texts: pa.ChunkedArray, min_words: int):
    """Return piece minimizers and offsets, window hashes and first-word indices, and the words."""
    words = Words(texts, keep_case=True)
    ngram_size = (min_words + 1) // 2
    ngram_hashes = mix64(pattern_hashes(words.hashes(), range(ngram_size)))
    firsts = words.window_starts(min_words)[0]
    minimizer_indices = window_minima(ngram_hashes, min_words - ngram_size + 1)[firsts]
    offsets = run_offsets(minimizer_indices)
    windows = mix64(
        mix64(ngram_hashes[firsts]) + ngram_hashes[firsts + min_words - ngram_size]
    )
    # Minimizer hashes are skewed towards small values, so rehash them for a uniform distribution.
    return (
        mix64(ngram_hashes[minimizer_indices[offsets[:-1]]]),
        offsets,
        windows,
        firsts,
        words,
    )


def _find_repeated_pieces(
    doc_ids, frequencies, _, offsets, windows, firsts, words, min_words: int
):
    repeated = np.flatnonzero(frequencies > 1)
    lengths = np.diff(offsets)[repeated]
    window_indices = concat_ranges(offsets[repeated], lengths)
    piece_offsets = lengths_to_offsets(lengths)
    windows = windows[window_indices]
    firsts = firsts[window_indices]
    starts = words.byte_spans(firsts)[0].astype(np.int32)
    stops = words.byte_spans(firsts + min_words - 1)[1].astype(np.int32)
    return pa.table(
        {
            "piece": np.add.reduceat(windows, piece_offsets[:-1]).view(np.int64),
            "doc_id": doc_ids[words.text_of(firsts[piece_offsets[:-1]])],
            "start": starts[piece_offsets[:-1]],
            "stop": stops[piece_offsets[1:] - 1],
            "windows": pa.ListArray.from_arrays(piece_offsets, windows.view(np.int64)),
            "starts": pa.ListArray.from_arrays(piece_offsets, starts),
            "stops": pa.ListArray.from_arrays(piece_offsets, stops),
        }
    )

"""Benchmark decontamination using spaced seeds, which tolerate word substitutions.

A document overlaps a benchmark item if a window of its tokens matches one of the item's windows
with at most a few substitutions. A *mask* selects which positions of a token sequence are hashed.
The masks are chosen so that, for any placement of substitutions, at least one mask fits in the
window and skips all of them. Joining on the masked hashes therefore has no false negatives, and
each candidate hit is then verified against the surrounding tokens.

The benchmark is split into blocks of bounded size. Each block is broadcast and joined to the
corpus in one scan, so the corpus is never shuffled.
"""

from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from tallyhouse.errors import InputError
from tallyhouse.llm.arrays import split_batches, concat_ranges, run_offsets
from tallyhouse.llm.corpus import (
    stored,
    count_text_bytes,
    select_texts,
    exclude_documents,
)
from tallyhouse.llm.spans import merge_spans
from tallyhouse.llm.words import UnspacedWords, Words, letter_or_digit, pattern_hashes
from tallyhouse.operators.columns import require_columns

BLOCK_BYTES = 4 << 20
_OVERLAP_SCHEMA = "doc_id long, item_id long, start long, stop long"
_FILTER_BITS = 24
_HITS_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` tokens with at most ``substitutions`` mismatches.

    In a mask, 1 marks a hashed position. An item shorter than the window must match exactly and
    in full. An item shorter than every mask is too short to indicate leakage and never matches.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "1110010111", "10101110011")

    def __post_init__(self):
        placements = [
            {shift + pos for pos in positions}
            for positions in self.places()
            for shift in range(self.window - positions[-1])
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise InputError(
                    f"the masks would miss substitutions at positions {substituted}"
                )

    def places(self) -> list[list[int]]:
        return [
            [pos for pos, bit in enumerate(mask) if bit == "1"] for mask in self.masks
        ]


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each overlap's ``doc_id``, ``item_id`` and document byte span (``start``, ``stop``).

    Tokens are lowercased runs of letters and digits, so matching ignores case, ASCII punctuation
    and whitespace. Null and empty texts never match. Every benchmark row is searched, even if its
    ``item_id`` is null or duplicated. Texts are never truncated, the corpus input rules apply, and
    the result is empty if either input is empty.

    Items in scripts without spaces, such as Chinese or Thai, are also searched with one token per
    character of those scripts. This applies if such characters make up most of the item's tokens,
    or if there are enough to fill a mask in an item that is otherwise shorter than the window.
    """
    require_columns(benchmark, ["item_id", "text"], "the benchmark")
    valid_text = make_valid_utf8("text").alias("text")
    items = (
        benchmark.select(col("item_id").cast("long"), valid_text)
        .filter("text != ''")
        .distinct()
    )
    texts = select_texts(docs).select("doc_id", valid_text)
    num_blocks = count_text_bytes(items) // block_bytes + 1
    block_overlaps = []
    for block_id in range(num_blocks):
        block = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
        )
        index = docs.sparkSession.sparkContext.broadcast(
            _index_block(block.toArrow(), rule)
        )
        search = partial(_search, index=index, rule=rule)
        block_overlaps.append(
            stored(texts.mapInArrow(search, _OVERLAP_SCHEMA).distinct())
        )
        index.destroy()
    return reduce(DataFrame.union, block_overlaps)


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return each document's ``contaminated`` flag, matched item count and overlap in bytes."""
    overlaps = find_overlaps(docs, benchmark, rule)
    item_counts = (
        overlaps.select("doc_id", "item_id").distinct().groupBy("doc_id").count()
    )
    byte_counts = (
        merge_spans(overlaps).groupBy("doc_id").agg(expr("sum(stop - start) AS bytes"))
    )
    return (
        select_texts(docs)
        .join(item_counts.join(byte_counts, "doc_id"), "doc_id", "left")
        .select(
            "doc_id",
            col("count").isNotNull().alias("contaminated"),
            coalesce("count", lit(0)).alias("n_items"),
            coalesce("bytes", lit(0)).alias("overlap_bytes"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop documents that overlap any benchmark item, preserving all columns."""
    return exclude_documents(
        docs, find_overlaps(docs, benchmark, rule).select("doc_id").distinct()
    )


def _tokenize(texts, words_cls: type[Words]) -> Words:
    return words_cls(pc.utf8_lower(texts), letter_or_digit)


def _index_block(items: pa.Table, rule: OverlapRule) -> dict[type[Words], dict]:
    """Build one index for each tokenization that the items require."""
    words, unspaced_words = (
        _tokenize(items["text"], words_cls) for words_cls in (Words, UnspacedWords)
    )
    is_short = np.diff(words.offsets) < rule.window
    fills_mask = unspaced_words.unspaced_counts > min(
        positions[-1] for positions in rule.places()
    )
    is_unspaced = (
        2 * unspaced_words.unspaced_counts > np.diff(unspaced_words.offsets)
    ) | (is_short & fills_mask)
    subsets = {Words: items, UnspacedWords: items.filter(is_unspaced)}
    return {
        words_cls: _index_items(subset, words_cls, rule)
        for words_cls, subset in subsets.items()
        if len(subset)
    }


def _index_items(items: pa.Table, words_cls: type[Words], rule: OverlapRule) -> dict:
    """Index the items' tokens and sorted seeds per mask, with a prefilter for most non-matches."""
    words = _tokenize(items["text"], words_cls)
    tokens = words.hashes()
    seeds = []
    prefilter = np.zeros(1 << _FILTER_BITS, bool)
    for positions in rule.places():
        starts, _ = words.window_starts(positions[-1] + 1)
        hashes = pattern_hashes(tokens, positions)[starts]
        prefilter[hashes >> (64 - _FILTER_BITS)] = True
        seeds.append((np.sort(hashes), starts[np.argsort(hashes)]))
    ids = items["item_id"].combine_chunks()
    return {
        "ids": ids,
        "tokens": tokens,
        "offsets": words.offsets,
        "seeds": seeds,
        "maybe": prefilter,
    }


def _search(batches, index, rule: OverlapRule):
    for chunk in split_batches(batches, "text"):
        yield from _search_chunk(chunk, index.value, rule)


def _search_chunk(
    chunk: pa.RecordBatch, indexes: dict[type[Words], dict], rule: OverlapRule
):
    for words_cls, index in indexes.items():
        words = _tokenize(chunk["text"], words_cls)
        tokens = words.hashes()
        hit_batches = _join_seeds(tokens, index, rule)
        verified = [
            _verify_hits(words, tokens, *hits, index, rule) for hits in hit_batches
        ]
        if not verified:
            continue
        item_idx, first, last = _merge_overlaps(*np.unique(np.hstack(verified), axis=1))
        # Lowercasing preserves token indices but can shift byte offsets, so use the original text.
        original_words = words_cls(chunk["text"], letter_or_digit)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(words.text_of(first)),
                "item_id": index["ids"].take(item_idx),
                "start": original_words.byte_spans(first)[0],
                "stop": original_words.byte_spans(last)[1],
            }
        )


def _join_seeds(tokens: np.ndarray, index: dict, rule: OverlapRule):
    """Yield the document and item positions of matching seeds, in batches of bounded size."""
    for positions, (item_hashes, item_starts) in zip(
        rule.places(), index["seeds"], strict=True
    ):
        hashes = pattern_hashes(tokens, positions)
        starts = np.flatnonzero(
            index["maybe"][(hashes >> (64 - _FILTER_BITS)).view(np.int64)]
        )
        first = np.searchsorted(item_hashes, hashes[starts])
        counts = np.searchsorted(item_hashes, hashes[starts], "right") - first
        batch_offsets = run_offsets(np.cumsum(counts) // _HITS_PER_BATCH)
        for batch in map(slice, batch_offsets[:-1], batch_offsets[1:]):
            yield starts[batch].repeat(counts[batch]), item_starts[
                concat_ranges(first[batch], counts[batch])
            ]


def _verify_hits(
    words: Words, tokens, doc_pos, item_pos, index: dict, rule: OverlapRule
) -> np.ndarray:
    """Return each verified hit's item index and the first and last token of its matched windows."""
    doc_idx = words.text_of(doc_pos)
    item_idx = np.searchsorted(index["offsets"], item_pos, "right") - 1
    item_start = index["offsets"][item_idx]
    item_stop = index["offsets"][item_idx + 1]
    window = np.minimum(item_stop - item_start, rule.window)[:, None]
    max_mismatches = np.where(window == rule.window, rule.substitutions, 0)
    max_left = np.minimum(doc_pos - words.offsets[doc_idx], item_pos - item_start)[
        :, None
    ]
    max_right = np.minimum(words.offsets[doc_idx + 1] - doc_pos, item_stop - item_pos)[
        :, None
    ]

    context_offsets = np.arange(1 - rule.window, rule.window)
    doc_context = tokens.take(doc_pos[:, None] + context_offsets, mode="clip")
    is_mismatch = doc_context != index["tokens"].take(
        item_pos[:, None] + context_offsets, mode="clip"
    )
    prefix_sums = np.pad(np.cumsum(is_mismatch, axis=1), ((0, 0), (1, 0)))
    shift = context_offsets[: rule.window]
    mismatches = np.take_along_axis(
        prefix_sums, np.arange(rule.window) + window, axis=1
    )
    mismatches -= prefix_sums[:, : rule.window]
    is_match = (
        (mismatches <= max_mismatches)
        & (-shift <= max_left)
        & (shift + window <= max_right)
    )
    first = doc_pos + shift[is_match.argmax(axis=1)]
    last = doc_pos - is_match[:, ::-1].argmax(axis=1) + window[:, 0] - 1
    return np.stack([item_idx, first, last])[:, is_match.any(axis=1)]


def _merge_overlaps(item_idx: np.ndarray, first: np.ndarray, last: np.ndarray):
    """Merge each item's spans that share a token. The input must be sorted by item and start."""
    item_offset = item_idx * (last.max(initial=0) + 1)
    max_end = np.maximum.accumulate(last + item_offset)
    runs = run_offsets(np.cumsum(first + item_offset > np.append(-1, max_end)[:-1]))
    return item_idx[runs[:-1]], first[runs[:-1]], (max_end - item_offset)[runs[1:] - 1]

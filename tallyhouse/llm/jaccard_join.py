"""Near-duplicate detection by an exact Jaccard join on word shingles with grouped prefix filtering.

With shingles sorted by ascending frequency, two similar sets must share one of their first few
shingles, called the *prefix*. Documents with the same prefix and set size form a group. Filters
are applied to pairs of groups, and only the pairs that pass are expanded to members and verified
(Bouros, Ge and Mamoulis, "Spatio-textual similarity joins", 2012).

A cluster of n near duplicates has O(n^2) edges, but n are enough to connect it. Each group is
therefore first compared with one central group per prefix shingle. A second pass checks only the
candidate pairs still in different components. It checks all of them, so the components are exact.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    expr,
    first,
    least,
    max_by,
    posexplode,
    size,
    struct,
)

from tallyhouse.errors import InputError
from tallyhouse.llm.arrays import (
    mix64,
    lengths_to_offsets,
    concat_ranges,
    sum_per_row,
    offsets_to_row_indices,
    run_offsets,
)
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.corpus import ScratchTables, stored, select_texts, exclude_documents
from tallyhouse.llm.frequencies import map_with_frequencies
from tallyhouse.llm.words import Words, pattern_hashes

_SIGNATURE_SCHEMA = """doc_id long, n_shingles long, set_key binary, group_key binary,
    prefix array<long>, shared array<long>, n_shared long"""


def near_duplicate_components(
    docs: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Return each document's ``n_shingles`` and ``component_id`` (its component's smallest ID).

    A document's shingle set holds its distinct n-grams of ``width`` words, with A-Z lowercased; a
    shorter text is a single shingle. Two documents are connected if their Jaccard similarity is at
    least ``percent`` percent. A null text or one with no words has an empty set and matches
    nothing, not even exact duplicates. Texts are never truncated, the corpus input rules apply,
    and empty input produces no rows. Shingles are compared by 64-bit hashes.
    """
    if width < 1 or not 0 < percent <= 100:
        raise InputError(
            "the shingle width must be positive and the percentage from 1 to 100"
        )
    with ScratchTables(docs.sparkSession) as scratch:
        extract = partial(_shingle_sets, width=width)
        build_signatures = partial(_build_signatures, percent=percent)
        signatures = scratch.store(
            map_with_frequencies(
                select_texts(docs), extract, build_signatures, _SIGNATURE_SCHEMA
            )
        )
        join = _GroupedJoin(signatures.filter("set_key IS NOT NULL"), percent, scratch)
        edges = join.verify(join.pairs_with_centres())
        edges = edges.union(
            join.verify(join.pairs_across(join.members_in_components(edges)))
        )
        components = join.members_in_components(edges).select("set_key", "component")
        doc_components = join.candidates.select("doc_id", "set_key").join(
            components, "set_key"
        )
        return stored(
            signatures.select("doc_id", "n_shingles")
            .join(doc_components, "doc_id", "left")
            .select(
                "doc_id",
                "n_shingles",
                coalesce("component", "doc_id").alias("component_id"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Keep the document with the smallest ID in each component, preserving all columns."""
    components = near_duplicate_components(docs, width, percent)
    return exclude_documents(docs, components.filter("component_id != doc_id"))


class _GroupedJoin:
    """Candidate generation and verification for the grouped prefix join.

    A *member* is the smallest-ID document with a given shingle set, and represents all documents
    with that set. A group is identified by its smallest member, the *leader*. A *posting* holds
    one of a group's prefix shingles, the group's set size, and ``rest``, the number of shingles
    from that position onward.
    """

    def __init__(self, candidates: DataFrame, percent: int, steps: ScratchTables):
        self.candidates = candidates
        self._percent = percent
        self._steps = steps
        groups = steps.store(
            candidates.groupBy("group_key", "n_shingles", "n_shared").agg(
                F.min("doc_id").alias("leader"), first("prefix").alias("prefix")
            )
        )
        self._members = steps.store(
            candidates.groupBy("set_key", "group_key")
            .agg(F.min("doc_id").alias("member"))
            .join(groups.select("group_key", "leader"), "group_key")
            .drop("group_key")
        )
        self._postings = groups.select(
            "*", posexplode("prefix").alias("at", "shingle")
        ).select(
            "shingle",
            "leader",
            col("n_shingles").alias("size"),
            (col("n_shared") - col("at")).alias("rest"),
        )

    def pairs_with_centres(self) -> DataFrame:
        """Pair each member with its leader and the most central leader of each prefix shingle."""
        centre_sort_key = struct(col("size") - col("rest"), "size", "leader", "rest")
        centres = self._steps.store(
            self._postings.groupBy("shingle")
            .agg(F.min(centre_sort_key).alias("centre"), count("*").alias("groups"))
            .filter("groups > 1")
        )
        group_pairs = (
            self._postings.join(centres, "shingle")
            .filter(self._may_link(struct("size", "rest"), col("centre")))
            .select("leader", col("centre.leader").alias("centre"))
            .distinct()
        )
        member_pairs = self._members.join(group_pairs, "leader").select(
            "member", "centre"
        )
        return member_pairs.union(self._members.select("member", "leader"))

    def pairs_across(self, members: DataFrame) -> DataFrame:
        """Return all pairs of members in different components whose groups pass the filters."""
        group_components = self._steps.store(
            members.select("leader", "component").distinct()
        )
        postings = self._postings.join(group_components, "leader")
        cross_component_shingles = self._steps.store(
            postings.groupBy("shingle", "component")
            .agg(count("*").alias("groups"), F.min("size").alias("size"))
            .groupBy("shingle")
            .agg(
                count("*").alias("components"),
                max_by("component", "groups").alias("largest"),
                F.min("size").alias("least_size"),
            )
            .filter("components > 1")
        )
        posting = struct("leader", "component", "size", "rest")
        best_case_match = struct(col("least_size").alias("size"), "rest")
        postings = self._steps.store(
            postings.join(cross_component_shingles, "shingle")
            .filter(self._may_link(posting, best_case_match))
            .select(
                "shingle",
                posting.alias("x"),
                expr("component = largest").alias("in_largest"),
            )
        )
        x, y = col("x"), col("y")
        outside_largest = postings.filter("NOT in_largest").select(
            "shingle", x.alias("y")
        )
        group_pairs = (
            postings.join(outside_largest, "shingle")
            .filter(
                (col("in_largest") | (x.component < y.component)) & self._may_link(x, y)
            )
            .select(
                *(
                    struct(f"{side}.leader", f"{side}.component").alias(side)
                    for side in "xy"
                )
            )
            .distinct()
        )
        members = members.select(struct("leader", "component"), "member")
        member_pairs = group_pairs.join(members.toDF("x", "a"), "x").join(
            members.toDF("y", "b"), "y"
        )
        return member_pairs.select("a", "b")

    def verify(self, pairs: DataFrame) -> DataFrame:
        """Return the member pairs that meet the Jaccard similarity threshold.

        The skewed side of the pair is joined second. By then the rows include their shingle sets,
        so adaptive query execution splits a skewed partition based on its true size.
        """
        shingle_sets = self.candidates.select("doc_id", struct("n_shingles", "shared"))
        x, y = col("x"), col("y")
        overlap = size(array_intersect(x.shared, y.shared))
        return self._steps.store(
            pairs.toDF("a", "b")
            .filter("a != b")
            .distinct()
            .join(shingle_sets.toDF("a", "x"), "a")
            .join(shingle_sets.toDF("b", "y"), "b")
            .filter(self._suffices(overlap, x.n_shingles + y.n_shingles))
            .select("a", "b")
        )

    def members_in_components(self, edges: DataFrame) -> DataFrame:
        components = connected_components(edges, self._steps).toDF(
            "member", "component"
        )
        members = self._members.join(components, "member", "left")
        return self._steps.store(
            members.withColumn("component", coalesce("component", "member"))
        )

    def _may_link(self, x: Column, y: Column) -> Column:
        """Apply the size and positional filters. A match passes at its first shared shingle."""
        return self._suffices(least(x["rest"], y["rest"]), x["size"] + y["size"])

    def _suffices(self, overlap: Column, total_size: Column) -> Column:
        return (
            overlap.cast("long") * (100 + self._percent) >= total_size * self._percent
        )


def _shingle_sets(texts: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text, and their offsets."""
    words = Words(texts)
    lengths = np.diff(words.offsets)
    padded_offsets = lengths_to_offsets(np.maximum(lengths, width))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], lengths)] = words.hashes()
    counts = np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
    shingles = mix64(
        pattern_hashes(padded, range(width))[concat_ranges(padded_offsets[:-1], counts)]
    )
    offsets = lengths_to_offsets(counts)
    for doc_shingles in np.split(shingles, offsets[1:-1]):
        doc_shingles.sort()
    unique_idx = run_offsets(shingles, offsets_to_row_indices(offsets))[:-1]
    return shingles[unique_idx], np.searchsorted(unique_idx, offsets)


def _build_signatures(
    doc_ids, frequencies, shingles, offsets, percent: int
) -> pa.Table:
    """Sort each shingle set by frequency and extract its prefix.

    Shingles unique to one document sort first and cannot match, so only their count is kept. A
    document whose prefix contains only such shingles has no near duplicates and gets null keys.
    """
    sizes = np.diff(offsets)
    n_shared = sum_per_row(frequencies > 1, offsets)
    prefix_lengths = n_shared - -(-sizes * percent // 100) + 1
    signatures = {
        name: [None] * len(sizes) for name in ("set", "group", "prefix", "shared")
    }
    for row in np.flatnonzero((prefix_lengths > 0) & (sizes > 0)):
        doc_slice = slice(offsets[row], offsets[row + 1])
        order = np.argsort(frequencies[doc_slice], kind="stable")
        shared = shingles[doc_slice][order[-n_shared[row] :]].view(np.int64)
        prefix = shared[: prefix_lengths[row]]
        signatures["set"][row] = xxhash.xxh3_128_digest(shingles[doc_slice])
        signatures["group"][row] = xxhash.xxh3_128_digest(np.append(prefix, sizes[row]))
        signatures["prefix"][row], signatures["shared"][row] = prefix, shared
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_shingles": sizes,
            "set_key": pa.array(signatures["set"], pa.binary()),
            "group_key": pa.array(signatures["group"], pa.binary()),
            "prefix": pa.array(signatures["prefix"], pa.list_(pa.int64())),
            "shared": pa.array(signatures["shared"], pa.list_(pa.int64())),
            "n_shared": n_shared,
        }
    )

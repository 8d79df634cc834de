"""Remove UTF-8 byte spans from documents.

Spans are rows of ``doc_id``, ``start`` and ``stop``, with zero-based offsets and an exclusive
stop. Overlapping, adjacent and duplicate spans are allowed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    substring,
    when,
    zip_with,
)

from tallyhouse.functions.columns import let, named
from tallyhouse.llm.corpus import (
    broadcast_if_small,
    deduplicate_by_doc_id,
    select_texts,
)


def remove_byte_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove spans and return ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` per document.

    ``n_spans`` is counted after merging. A span may end inside a character, so the ``kept`` bytes
    may not be valid UTF-8.
    """
    runs = coalesce("runs", array())
    n_removed = aggregate(
        runs, lit(0).cast("long"), lambda acc, run: acc + run.stop - run.start
    )
    return (
        select_texts(docs)
        .join(_collect_runs(spans), "doc_id", "left")
        .select(
            "doc_id",
            octet_length("text").cast("long").alias("n_bytes"),
            n_removed.alias("n_removed"),
            size(runs).cast("long").alias("n_spans"),
            _remaining_text(col("text"), whole_characters=False)
            .cast("binary")
            .alias("kept"),
        )
    )


def remove_text_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove every character that overlaps a span, preserving all document columns.

    Documents left empty or whitespace-only are dropped. Documents without spans are unchanged, even
    if null or empty. If present, ``n_chars`` is recomputed where the text changes.
    """
    row = col("row")
    has_no_spans = col("runs").isNull()
    cleaned = (
        deduplicate_by_doc_id(docs)
        .select("doc_id", struct(*map(named, docs.columns)).alias("row"))
        .join(_collect_runs(spans), "doc_id", "left")
        .withColumn("kept", _remaining_text(row["text"], whole_characters=True))
        .filter(has_no_spans | col("kept").rlike(r"\S"))
    )
    updated_cols = {"text": col("kept")}
    if "n_chars" in docs.columns:
        length = F.length("kept").cast(docs.schema["n_chars"].dataType)
        updated_cols["n_chars"] = when(has_no_spans, row["n_chars"]).otherwise(length)
    return cleaned.select(
        *(updated_cols.get(name, row[name]).alias(name) for name in docs.columns)
    )


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping and adjacent spans into maximal runs."""
    window = Window.partitionBy("doc_id").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.select(
            "doc_id", "start", "stop", (col("start") > prev_max_stop).alias("after_gap")
        )
        .withColumn("run", count_if("after_gap").over(window))
        .groupBy("doc_id", "run")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .drop("run")
    )


def _collect_runs(spans: DataFrame) -> DataFrame:
    run = struct(*(col(name).cast("int").alias(name) for name in ("start", "stop")))
    per_document = merge_spans(spans).groupBy("doc_id")
    return broadcast_if_small(
        per_document.agg(sort_array(collect_list(run)).alias("runs"))
    )


def _remaining_text(text: Column, whole_characters: bool) -> Column:
    """Return ``text`` with the byte ranges in the ``runs`` column removed."""

    def concat_segments(data: Column) -> Column:
        def extract_segment(start: Column, stop: Column) -> Column:
            if whole_characters:
                start = _find_char_boundary(data, start, 1)
                stop = _find_char_boundary(data, stop, -1)
            return substring(data, start + 1, stop - start).cast("string")

        starts = array_prepend(col("runs.stop"), 0)
        stops = array_append(col("runs.start"), F.length(data))
        return array_join(zip_with(starts, stops, extract_segment), "")

    return when(col("runs").isNull(), text).otherwise(
        let(text.cast("binary"), concat_segments)
    )


def _find_char_boundary(data: Column, offset: Column, step: int) -> Column:
    """Find the nearest UTF-8 character boundary from ``offset`` in the direction of ``step``."""
    boundary = offset + 3 * step
    for distance in (2, 1, 0):
        candidate = offset + distance * step
        is_continuation_byte = substring(data, candidate + 1, lit(1)).between(
            b"\x80", b"\xbf"
        )
        boundary = when(is_continuation_byte, boundary).otherwise(candidate)
    return boundary

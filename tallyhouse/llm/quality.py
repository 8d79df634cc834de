"""Quality rules whose thresholds adapt to each language and source. No Python runs on executors.

Typical values vary by group: German words are long, and programming forums contain many symbols.
Each document is therefore compared with the quartiles of its language and source, and rejected if
any signal is an extreme outlier. Unlike a percentile cutoff, this leaves a clean source intact.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat_ws,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tallyhouse.functions.columns import let, look_up
from tallyhouse.llm import quantile_sketch
from tallyhouse.llm.corpus import ScratchTables, stored, select_texts, exclude_documents

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
MIN_GROUP_SIZE = 50
# Ratios are noisy below this word count, so margins widen in proportion to the standard error.
STEADY_WORDS = 50

_GROUP_COLUMNS = ["lang", "source"]


@dataclass(frozen=True)
class Signal:
    """A ratio of two text metrics and its allowed margin beyond the quartiles.

    The margin is ``spreads`` times the interquartile range (IQR). Many signals are 0 for most
    texts, so the margin is at least ``least_margin``. Low values fail only if ``two_sided``.
    """

    numerator: str
    denominator: str
    least_margin: float
    two_sided: bool = False
    spreads: float = 4.0


SIGNALS = {
    "word_length": Signal("word_chars", "n_words", least_margin=2.5, two_sided=True),
    "symbols": Signal("n_symbols", "word_chars", least_margin=0.03),
    "non_letters": Signal("n_non_letters", "word_chars", least_margin=0.25),
    "capitals": Signal("n_capitals", "word_chars", least_margin=0.25),
    "echoes": Signal("n_echo_words", "n_words", least_margin=0.15),
    "duplicate_lines": Signal("n_dup_lines", "n_lines", least_margin=0.45),
}


def evaluate_quality(
    docs: DataFrame,
    signals: Mapping[str, Signal] = SIGNALS,
    min_group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Return each document's text metrics, ``base_failed``, ``failed_signals`` and ``kept``.

    The base rules reject texts with fewer than 10 words, including null and empty ones, and texts
    with over 20% of their words in repeated n-grams. Thresholds are computed from and applied to
    the remaining documents; a value equal to a threshold passes. A null language or source forms
    its own group. Texts are never truncated, the corpus rules apply, and empty input returns no
    rows.
    """
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    with ScratchTables(docs.sparkSession) as scratch:
        metrics = scratch.store(compute_text_metrics(docs)).withColumn(
            "base_failed", (col("n_words") < MIN_WORDS) | too_repetitive
        )
        values = compute_signal_values(metrics.filter("NOT base_failed"), signals)
        sketches = scratch.store(
            quantile_sketch.build_sketch(values, [*_GROUP_COLUMNS, "signal"], "value")
        )
        thresholds = scratch.store(
            compute_thresholds(sketches, signals, min_group_size)
        )

        margin = col("margin") * sqrt(greatest(STEADY_WORDS / col("n_words"), lit(1.0)))
        value = col("value")
        failures = (
            _null_safe_join(values, thresholds, [*_GROUP_COLUMNS, "signal"])
            .filter((value > col("high") + margin) | (value < col("low") - margin))
            .groupBy("doc_id")
            .agg(sort_array(collect_list("signal")).alias("failed_signals"))
        )
        return stored(
            metrics.join(failures, "doc_id", "left")
            .withColumn("kept", ~col("base_failed") & col("failed_signals").isNull())
            .withColumn("failed_signals", coalesce("failed_signals", array()))
        )


def filter_by_quality(
    docs: DataFrame,
    signals: Mapping[str, Signal] = SIGNALS,
    min_group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Return the documents that pass ``evaluate_quality``, preserving all columns."""
    return exclude_documents(
        docs, evaluate_quality(docs, signals, min_group_size).filter("NOT kept")
    )


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source`` and word, character, line and repetition counts.

    ``word_chars`` counts code points in words, and ``n_symbols`` counts those in ``#*$%&|<>``.
    Blank lines are ignored; ``n_dup_lines`` counts lines that duplicate an earlier one.
    ``n_repeat_words`` counts words covered by a 5-gram that occurs more than once in the text, and
    ``n_echo_words`` counts words equal to the previous word.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")

    def count_code_points(pattern: str) -> Column:
        return length(text) - length(regexp_replace(text, pattern, ""))

    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": count_code_points("[#*$%&|<>]"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": let(words, _words_in_repeated_windows),
        "n_lines": size(lines),
        "n_echo_words": size(
            F.filter(words, lambda word, i: word == get(words, i - 1))
        ),
        "n_non_letters": count_code_points(r"[^\p{L}\p{M}\s]"),
        "n_capitals": count_code_points(r"\p{Lu}"),
    }
    return (
        select_texts(docs, *_GROUP_COLUMNS)
        .withColumn("words", array_remove(split(text, r"\s+"), ""))
        .withColumn(
            "lines", F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
        )
        .select(
            "doc_id",
            *_GROUP_COLUMNS,
            *(n.cast("long").alias(name) for name, n in counts.items()),
        )
    )


def compute_signal_values(
    metrics: DataFrame, signals: Mapping[str, Signal] = SIGNALS
) -> DataFrame:
    """Return one row per document and ``signal``, with its ``value``."""
    ratios = [
        struct(lit(name), try_divide(signal.numerator, signal.denominator))
        for name, signal in signals.items()
    ]
    return metrics.select(
        "doc_id",
        *_GROUP_COLUMNS,
        "n_words",
        inline(array(*ratios)).alias("signal", "value"),
    )


def compute_thresholds(
    sketches: DataFrame,
    signals: Mapping[str, Signal] = SIGNALS,
    min_group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Compute the ``low`` and ``high`` quartiles and ``margin`` per language, source and signal.

    A group with fewer than ``min_group_size`` documents falls back to its language's merged
    sketches, or to the whole corpus if the language is also too small.
    """
    levels = {
        "own": [*_GROUP_COLUMNS, "signal"],
        "language": ["lang", "signal"],
        "corpus": ["signal"],
    }
    joined = None
    for name, group_cols in levels.items():
        merged = quantile_sketch.merge(sketches, group_cols)
        level_df = quantile_sketch.quantiles(
            merged, group_cols, {"low": 0.25, "high": 0.75}
        )
        has_enough_docs = lit(name == "corpus") | (col("size") >= min_group_size)
        level_df = level_df.select(
            *group_cols, when(has_enough_docs, struct("low", "high")).alias(name)
        )
        joined = (
            level_df
            if joined is None
            else _null_safe_join(joined, level_df, group_cols)
        )

    def get_setting(name: str) -> Column:
        return look_up(
            col("signal"), {k: getattr(s, name) for k, s in signals.items()}, None
        )

    quartiles = coalesce(*levels)
    iqr_margin = get_setting("spreads") * (quartiles.high - quartiles.low)
    return joined.select(
        *levels["own"],
        when(get_setting("two_sided"), quartiles.low).alias("low"),
        quartiles.high.alias("high"),
        greatest(iqr_margin, get_setting("least_margin")).alias("margin"),
    )


def _null_safe_join(
    left: DataFrame, right: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Inner join on ``join_keys``, treating nulls as equal."""
    keyed = right.withColumn("key", struct(*join_keys)).drop(*join_keys)
    return left.withColumn("key", struct(*join_keys)).join(keyed, "key").drop("key")


def _words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Most texts have no repeats, which distinct hashes prove. Only the rest need string comparison.
    """
    ngram_count = size(words) - REPEAT_WINDOW + 1
    starts = sequence(lit(0), ngram_count - 1)

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram.text.isin(
                get(sorted_ngrams, i - 1).text, get(sorted_ngrams, i + 1).text
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(repeated_starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return least(start - get(repeated_starts, i - 1), lit(REPEAT_WINDOW))

        return aggregate(
            transform(repeated_starts, count_new_words), lit(0), lambda acc, x: acc + x
        )

    hashes = transform(starts, lambda start: xxhash64(*get_ngram(start)))
    ngrams = transform(
        starts,
        lambda i: struct(concat_ws(" ", *get_ngram(i)).alias("text"), i.alias("start")),
    )
    return (
        when(ngram_count < 2, 0)
        .when(size(array_distinct(hashes)) == ngram_count, 0)
        .otherwise(
            let(let(sort_array(ngrams), find_repeated_starts), count_covered_words)
        )
    )

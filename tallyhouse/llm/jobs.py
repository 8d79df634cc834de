"""Jobs that run the corpus operators on tables in a data directory, returning one row per item."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    crc32,
    sha2,
    sort_array,
)

from tallyhouse.llm.chat import format_conversations
from tallyhouse.llm.decontamination import contamination_report
from tallyhouse.llm.fuzzy_passages import fuzzy_passages
from tallyhouse.llm.hmm import HiddenMarkovModel
from tallyhouse.llm.jaccard_join import near_duplicate_components
from tallyhouse.llm.language_id import LanguageIdentifier
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.quality import evaluate_quality
from tallyhouse.llm.shared_passages import find_shared_passages
from tallyhouse.llm.spans import remove_byte_spans
from tallyhouse.llm.suffix_dedup import find_repeated_spans
from tallyhouse.llm.token_store import write_token_store
from tallyhouse.llm.tokenizing import Encoder
from tallyhouse.sources.outputs import OutputFolder
from tallyhouse.sources.tables import read_table


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a hidden Markov model trained on 6/7 of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=7)
    scores = HiddenMarkovModel.fit(docs.filter(~held_out)).score(docs)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def cut_fuzzy_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages that are fuzzy duplicates of passages in earlier documents."""
    docs = read_table(spark, data_dir, "documents")
    passages = fuzzy_passages(docs)
    sources = passages.groupBy("doc_id").agg(
        collect_set("source_doc_id").alias("sources")
    )
    return (
        _hash_kept_text(remove_byte_spans(docs, passages))
        .join(sources, "doc_id", "left")
        .withColumn("source_doc_ids", sort_array(coalesce("sources", array())))
        .drop("sources")
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a neural network trained on 4/5 of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    predictions = LanguageIdentifier.fit(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near duplicates into components at Jaccard similarity >= 0.75 on 5-word shingles."""
    return near_duplicate_components(read_table(spark, data_dir, "documents"))


def cut_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 400-byte substrings that occur more than once in the corpus.

    A 50-word passage is often under 400 bytes and is then retained. ``n_passage_bytes`` counts the
    bytes, removed or not, in 50-word passages that also occur in another document.
    """
    docs = read_table(spark, data_dir, "documents")
    deduplicated = _hash_kept_text(remove_byte_spans(docs, find_repeated_spans(docs)))
    passage_bytes = F.sum(col("stop") - col("start")).alias("n_passage_bytes")
    passage_stats = find_shared_passages(docs).groupBy("doc_id").agg(passage_bytes)
    return deduplicated.join(passage_stats, "doc_id", "left").fillna(
        0, "n_passage_bytes"
    )


def flag_contaminated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that share a 13-gram with a benchmark item, allowing two substitutions."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return contamination_report(docs, benchmark)


def pack_sequences(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the position of each document chunk."""
    return pack_documents(
        read_table(spark, data_dir, "documents"), Encoder.from_file(tokenizer)
    )


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the adaptive filters."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    quality_results = evaluate_quality(read_table(spark, data_dir, "documents"))
    return quality_results.select(
        "doc_id", *metric_cols, "base_failed", "kept", "failed_signals"
    )


def format_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as a single training text with its loss mask spans."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def store_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer: str | None = None,
) -> DataFrame:
    """Write all token IDs to a token store and read every document back through its index."""
    store_path = OutputFolder(spark, output_dir).path("token_store")
    docs = read_table(spark, data_dir, "documents")
    store = write_token_store(docs, store_path, Encoder.from_file(tokenizer))
    return store.look_up(store.keys(spark), with_ids=False)


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold


def _hash_kept_text(df: DataFrame) -> DataFrame:
    return df.withColumn("kept_sha256", sha2("kept", 256)).drop("kept")

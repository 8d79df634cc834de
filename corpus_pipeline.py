"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All but the last return documents with
their input columns. The corpus rules in ``tallyhouse.llm.corpus`` apply to every stage: rows with
a null ``doc_id`` are dropped, rows are deduplicated by ``doc_id``, extra columns pass through
regardless of name, and empty input yields empty output. Long texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.corpus import ScratchTables
from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.jaccard_join import drop_near_duplicates
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.quality import filter_by_quality
from tallyhouse.llm.suffix_dedup import remove_repeats
from tallyhouse.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers within each language and source."""
    return filter_by_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID per near-duplicate cluster. Null texts and texts with no words are kept."""
    return drop_near_duplicates(docs)


def repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings and 50-word passages shared between documents.

    Both are detected on the original input. Documents whose text is removed entirely are dropped;
    those that were already null or empty are kept.
    """
    return remove_repeats(docs, min_words=50)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a sequence. A null or empty text counts as one token."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("repeated_strings", repeated_strings),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output to shared storage as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    scratch = ScratchTables(spark)
    for _, stage in STAGES:
        docs = scratch.store(stage(spark, docs, sf_dir))
        scratch.release(keep_last=1)
    return docs

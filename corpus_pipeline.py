"""Pipeline from raw documents to training sequences: filter, deduplicate, decontaminate and pack.

`sf_dir` is a directory containing the Parquet tables `documents`, `labels` and `benchmark`. Every stage except the
last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.llm.decontamination import drop_contaminated
from milepost.llm.near_duplicates import drop_near_duplicates
from milepost.llm.quality_rules import drop_low_quality, fit_quality_rules
from milepost.llm.queries import build_training_sequences
from milepost.llm.repeated_spans import remove_repeated_spans
from milepost.llm.tables import read_table, unique_column_name
from milepost.llm.words import NON_SPACE
from milepost.sources.scratch import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed or learned quality rules, including those with null or empty text."""
    return drop_low_quality(
        docs, fit_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts without words are never clustered."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages and update `n_chars`. Documents that lose all their words are dropped.

    Rows with nothing to remove, such as those with null or empty text, pass through unchanged.
    """
    removed_col = unique_column_name(docs, "removed_chars")
    is_unchanged = F.col(removed_col) == 0
    deduped = remove_repeated_spans(docs, removed_column=removed_col).filter(
        is_unchanged | F.col("text").rlike(NON_SPACE)
    )
    return deduped.withColumn(
        "n_chars", F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    ).drop(removed_col)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word n-gram with the benchmark. Texts without words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row of token ids per training sequence. A null or empty text yields only the end-of-text token."""
    return build_training_sequences(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result to shared storage for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs

"""Queries that run the operators with production settings, given a Spark session and a directory of Parquet tables.

The directory contains `documents` (doc_id, text, lang), `labels` (doc_id, quality, toxic), `benchmark` (item_id, text)
and `pages` (page_id, url).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.llm.decontamination import find_contamination
from milepost.llm.katz import fit_katz, score_texts
from milepost.llm.kneser_ney import (
    fit_kneser_ney,
    flag_by_quantile,
    compute_perplexities,
    select_trusted_texts,
)
from milepost.llm.license_templates import FAMILY_NAME_TEMPLATES, TEMPLATES
from milepost.llm.licenses import scan_licenses
from milepost.llm.near_duplicates import find_near_duplicates
from milepost.llm.packing import pack_sequences
from milepost.llm.quality_rules import fit_quality_rules, evaluate_quality
from milepost.llm.repeated_spans import remove_repeated_spans
from milepost.llm.tables import read_table
from milepost.llm.url_filter import UrlRule, filter_urls, url_path
from milepost.operators.joins import skew_join
from milepost.sources.scratch import temporary_table

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
FOLDS, HELD_OUT_FOLD = 7, 2
URL_RULES = (
    UrlRule("net", "/", allow=False),
    UrlRule("example.net", "/en/", allow=True),
    UrlRule("example.com", "/de/", allow=False),
    UrlRule("org", "/fr/", allow=True),
)


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's perplexity under a model of trusted text and check it against its language's cutoff."""
    docs_df = read_table(spark, data_dir, "documents")
    with temporary_table(
        select_trusted_texts(docs_df, read_table(spark, data_dir, "labels")), "trusted"
    ) as trusted_df:
        model = fit_kneser_ney(trusted_df)
    return flag_by_quantile(compute_perplexities(docs_df, model))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an allow or block verdict for each page's URL.

    The last number in a page's path is its `doc_id`, which is the join key to the labels. A page is labelled bad if
    its document is low quality or toxic.
    """
    pages_df = read_table(spark, data_dir, "pages")
    doc_id = F.regexp_extract(url_path(F.col("url")), "/([0-9]+)[^0-9]*$", 1).try_cast(
        "long"
    )
    is_bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    labels_df = (
        read_table(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(F.max(is_bad).alias("bad"))
    )
    labelled_df = skew_join(
        pages_df.select("url", doc_id.alias("doc_id")), labels_df, ["doc_id"]
    )
    return filter_urls(pages_df, labelled_df, URL_RULES)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the representative to keep."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate passages removed, keeping their first occurrence in the corpus."""
    return remove_repeated_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on the corpus, holding out one of seven folds."""
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(
        HELD_OUT_FOLD
    )
    model = fit_katz(docs_df.filter(~is_held_out))
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    return score_texts(docs_df, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses. The `base` columns and word positions cover only family-name matches."""
    family_indices = [TEMPLATES.index(template) for template in FAMILY_NAME_TEMPLATES]
    family_matches = F.filter(
        "matches", lambda match: match["template"].isin(family_indices)
    )
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(family_matches).cast("long").alias("n_base"),
        F.array_min(family_matches["start"]).alias("first_word"),
        F.array_max(family_matches["start"]).alias("last_word"),
        _join_sorted_distinct(family_matches["label"]).alias("base_labels"),
        _join_sorted_distinct(F.col("labels")).alias("labels"),
        "score",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences, with a checksum of its token ids."""
    return build_training_sequences(read_table(spark, data_dir, "documents")).drop(
        "ids"
    )


def build_training_sequences(
    docs_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack `docs_df` into training sequences, returning the `packed_pieces` columns plus the token `ids`.

    `tokenizer_dir` defaults to the `TOKENIZER_DIR` environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return pack_sequences(docs_df, tokenizer_file, EOS_TOKEN_ID, by_word=True).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        F.lit(0).cast("long").alias("offset"),
        "ids",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and the result of the fixed and learned quality rules."""
    docs_df = read_table(spark, data_dir, "documents")
    evaluated_df = evaluate_quality(
        docs_df, fit_quality_rules(docs_df, read_table(spark, data_dir, "labels"))
    )
    return evaluated_df.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rule",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark, with a digest of the matching item ids."""
    contamination_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(_join_sorted_distinct(F.col("item_ids")), 256).alias("items_sha256"),
        "contaminated",
    )


def _join_sorted_distinct(values: Column) -> Column:
    """Return the distinct values as a comma-separated string, sorted lexicographically."""
    return F.array_join(
        F.sort_array(F.array_distinct(values.cast("array<string>"))), ","
    )

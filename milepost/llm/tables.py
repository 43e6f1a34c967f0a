"""DataFrame helpers shared by several operators."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.llm.columns import text_digest
from milepost.operators.joins import broadcast_if_small


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def sample_labelled_docs(
    docs_df: DataFrame, labels_df: DataFrame, max_docs: int
) -> DataFrame:
    """Return `doc_id`, `text` and the label columns for a sample of at most `max_docs` labelled ids.

    `labels_df` must have one row per `doc_id`. Ids are sampled by hash, so the sample is deterministic.
    """
    sampled_labels_df = labels_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_docs
    )
    return docs_df.select("doc_id", "text").join(
        F.broadcast(sampled_labels_df), "doc_id"
    )


def join_texts_by_digest(docs_df: DataFrame, digests_df: DataFrame) -> DataFrame:
    """Join `text` onto the materialized `digests_df` by `digest`, deduplicating the texts first."""
    texts_df = docs_df.select(text_digest(F.col("text")).alias("digest"), "text")
    matched_df = texts_df.join(
        broadcast_if_small(digests_df.select("digest")), "digest", "left_semi"
    )
    return matched_df.dropDuplicates(["digest"]).join(digests_df, "digest")


def with_lookup(
    docs_df: DataFrame, name: str, key: Column, lookup_df: DataFrame
) -> DataFrame:
    """Add column `name` by left joining the two-column (key, value) `lookup_df` on `key`. Unmatched rows get null."""
    key_name = unique_column_name(docs_df, "lookup_key")
    return docs_df.join(
        lookup_df.toDF(key_name, name), key == F.col(key_name), "left"
    ).drop(key_name)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes shuffle files after each action instead of at garbage collection."""
    return _temporary_conf(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)

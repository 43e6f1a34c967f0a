"""Helpers for creating a SparkSession, sizing tasks and running actions concurrently."""

import math
import re
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Outcome = TypeVar("Outcome")

# Reports take roughly ten times as much space during a sort as they do in Parquet.
BYTES_PER_TASK = 16 * 2**20
ROWS_PER_TASK = 500_000


def start_session(app_name: str) -> SparkSession:
    """Get or create a session with the Spark UI disabled. The master and resource settings come from `spark-submit`."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session config, restoring the previous values on exit."""
    previous = {
        key: old_value
        for key, value in settings.items()
        if (old_value := spark.conf.get(key, None)) != value
    }
    for key in previous:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key, old_value in previous.items():
            if old_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, old_value)


def small_input_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the input split size and the advisory shuffle partition size at `BYTES_PER_TASK`."""
    size_keys = [
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    ]
    keys_to_cap = [
        key
        for key in size_keys
        if _parse_byte_size(spark.conf.get(key)) > BYTES_PER_TASK
    ]
    return session_settings(spark, dict.fromkeys(keys_to_cap, str(BYTES_PER_TASK)))


@contextmanager
def bounded_tasks(rows: DataFrame) -> Iterator[None]:
    """Count the rows and temporarily tune scans and shuffles so that task size stays bounded as the input grows."""
    spark = rows.sparkSession
    num_partitions = math.ceil(rows.count() / ROWS_PER_TASK)
    overrides = (
        {"spark.sql.shuffle.partitions": str(num_partitions)}
        if num_partitions > shuffle_partitions(spark)
        else {}
    )
    with small_input_splits(spark), session_settings(spark, overrides):
        yield


def _parse_byte_size(size: str) -> int:
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame and unpersist it on exit. Lineage is preserved, so lost partitions can be recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Outcome]
) -> list[Outcome]:
    """Run independent actions concurrently so that straggler tasks do not leave the cluster idle.

    Waits for all actions, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]

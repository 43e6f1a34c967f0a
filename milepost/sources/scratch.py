"""Scratch space for intermediate results, kept on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from milepost.session import is_local
from milepost.sources.filesystem import StoragePath

# Dictionary encoding is not worth the cost for files that are read only once or twice. Small row groups
# allow highly parallel reads even when only a few tasks wrote the data.
SCRATCH_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(4 * 2**20),
}


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """A new, empty folder under `spark.checkpoint.dir` that lasts until the application ends."""
    folder = f"{_shared_folder(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    StoragePath(spark, folder).make_temporary_folder()
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Like `create_scratch_folder`, but delete the folder when the context exits."""
    folder = create_scratch_folder(spark, label)
    try:
        yield folder
    finally:
        StoragePath(spark, folder).remove()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write the DataFrame to a scratch table and read it back, so that it is computed only once.

    This truncates the lineage and gives Spark accurate size statistics for choosing a join strategy.
    """
    return _write_and_reload(create_scratch_folder(rows.sparkSession, label), rows)


@contextmanager
def temporary_table(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the scratch table when the context exits."""
    with temporary_folder(rows.sparkSession, label) as folder:
        yield _write_and_reload(folder, rows)


def _write_and_reload(folder: str, rows: DataFrame) -> DataFrame:
    rows.write.options(**SCRATCH_OPTIONS).mode("append").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="milepost-"))
    return sc.getCheckpointDir()

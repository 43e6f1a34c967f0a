"""Helpers for publishing each job result atomically."""

import posixpath
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from milepost.sources.filesystem import StoragePath

SUPERSEDED_FOLDER = "_superseded"

_CLAIMS_FOLDER = "_results"


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a staging path hidden from readers of `parent`. It is deleted on exit, so move finished output first."""
    folder = StoragePath(spark, f"{parent}/_staging-{uuid.uuid4().hex}")
    try:
        yield str(folder)
    finally:
        folder.remove()


@contextmanager
def replacing_results(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> Iterator[str]:
    """Yield a staging folder for the named results. On success, they replace the results in `folder`.

    Previous results, whether files or folders, are archived in `_superseded` for the folder's owner to prune. Each
    name gets an ownership marker in `_results` before it is published. If a name holds data but has no marker,
    `FileExistsError` is raised before the block runs, so a mistyped output path cannot replace unrelated data.
    """

    def output_path(*parts: str) -> StoragePath:
        return StoragePath(spark, posixpath.join(folder, *parts))

    unclaimed_names = sorted(set(names) - set(output_path(_CLAIMS_FOLDER).names()))
    if conflicts := [name for name in unclaimed_names if output_path(name).names()]:
        raise FileExistsError(
            f"{folder} holds {', '.join(conflicts)}, which no earlier run has written"
        )
    with staging_folder(spark, folder) as staging_dir:
        yield staging_dir
        for name in unclaimed_names:
            output_path(_CLAIMS_FOLDER, name).publish_text("")
        timestamp = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%fZ}"
        for name in names:
            if output_path(name).exists():
                output_path(name).move_to(
                    str(output_path(SUPERSEDED_FOLDER, timestamp, name))
                )
            StoragePath(spark, f"{staging_dir}/{name}").move_to(str(output_path(name)))


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write the DataFrame to a new path as headerless CSV, either as a folder of part files or as a single file.

    Rows are always computed in parallel, but a single file is written by one task, so use `single_file`
    only for small results.
    """
    if not single_file:
        df.write.csv(path)
        return
    spark = df.sparkSession
    with staging_folder(spark, posixpath.dirname(path)) as staging_dir:
        df.repartition(1).write.option("maxRecordsPerFile", 0).csv(staging_dir)
        (part_file,) = (
            name
            for name in StoragePath(spark, staging_dir).names()
            if name.startswith("part-")
        )
        StoragePath(spark, f"{staging_dir}/{part_file}").move_to(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV result from a single file, a folder of part files or a streaming job's output."""
    return (
        spark.read.schema(schema)
        .options(mode="FAILFAST", recursiveFileLookup=True)
        .csv(path)
    )

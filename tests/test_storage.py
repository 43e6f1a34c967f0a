"""Tests for versioned tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from milepost.sources.filesystem import StoragePath
from milepost.sources.scratch import (
    materialize,
    create_scratch_folder,
    temporary_folder,
)
from milepost.sources.stored_table import VersionedTable
from tests.support import assert_rows, make_df

SCHEMA = "day int, value int"


def test_replace_overwrites_only_given_partitions_and_keeps_history(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, partition_by="day")
    assert_rows(table.read(), [])
    table.append(make_df(spark, [(-1, 10), (1, 20), (2, 30)], SCHEMA))
    table.replace(
        table.read([1]).withColumn("value", F.col("value") + 1), partitions=[1, 2]
    )
    assert_rows(table.read(), [(-1, 10), (1, 21)])
    assert_rows(table.read([1, 2], before=1), [(1, 20), (2, 30)])


def test_versioned_append_is_idempotent_and_rejects_older_versions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    for value in (1, 2):
        table.append(make_df(spark, [(0, value)], SCHEMA), version=5)
    assert_rows(table.read(), [(0, 1)])
    with pytest.raises(ValueError, match="older version 4"):
        table.append(table.read(), version=4)


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    table.append(make_df(spark, [(0, 1)], SCHEMA))
    with pytest.raises(Exception, match="lost"):
        table.replace(
            table.read().withColumn(
                "value", F.when(F.col("day") > 0, 1).otherwise(F.raise_error("lost"))
            )
        )
    assert_rows(table.read(), [(0, 1)])
    table.replace(make_df(spark, [(0, 2)], SCHEMA))
    assert_rows(table.read(), [(0, 2)])


def test_writer_without_history_deletes_only_its_own_stale_commits(spark, tmp_path):
    VersionedTable(spark, str(tmp_path), SCHEMA, keep_history=False).replace(
        make_df(spark, [(0, 0)], SCHEMA)
    )
    table = VersionedTable(spark, str(tmp_path), SCHEMA, keep_history=False)
    for value in (1, 2, 3):
        table.replace(make_df(spark, [(0, value)], SCHEMA))
    assert sorted(path.name.split("-")[0] for path in tmp_path.glob("commit=*")) == [
        f"commit=v{n}" for n in (0, 2, 3)
    ]
    assert sorted(path.stem for path in tmp_path.glob("_versions/*.json")) == [
        "0",
        "2",
        "3",
    ]
    assert_rows(table.read(before=3), [(0, 2)])


def test_appends_are_compacted_without_rewriting_untouched_partitions(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), SCHEMA, partition_by="day", keep_history=False
    )
    table.append(
        make_df(spark, [(0, value) for value in range(99)], SCHEMA).repartition(5)
    )
    (first_file,) = table.read().inputFiles()
    for value in range(15):
        table.append(make_df(spark, [(1, value)], SCHEMA))
        assert len(table.read([1]).inputFiles()) <= 6
    assert table.read([0]).inputFiles() == [first_file]
    assert len(table.read([1]).inputFiles()) == 1
    assert_rows(table.read([1]), [(1, value) for value in range(15)])


def test_compaction_drops_superseded_rows(spark, tmp_path):
    def get_max_per_day(df):
        return df.groupBy("day").agg(F.max("value").alias("value"))

    table = VersionedTable(spark, str(tmp_path), SCHEMA, resolve=get_max_per_day)
    for rows in [(0, 5), (1, 1)], [(0, 7)], [(0, 6)], [(1, 2)]:
        table.append(make_df(spark, rows, SCHEMA))
    assert_rows(table.read(before=3), [(0, 7), (1, 1)])
    assert_rows(spark.read.parquet(*table.read().inputFiles()), [(0, 7), (1, 2)])


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert_rows(materialized_df, [(0,), (1,), (2,)])
    assert all(
        file.startswith(Path(spark.conf.get("spark.checkpoint.dir")).as_uri())
        for file in materialized_df.inputFiles()
    )


def test_temporary_folder_is_deleted_on_exception(spark):
    with pytest.raises(ZeroDivisionError), temporary_folder(spark, "numbers") as folder:
        assert Path(folder).is_dir()
        raise ZeroDivisionError
    assert not Path(folder).exists()
    assert Path(folder).parent.exists()


def test_move_to_new_folder_renames_instead_of_copying(spark, tmp_path):
    source = tmp_path / "file"
    target = tmp_path / "new" / "file"
    source.write_text("content")
    inode = source.stat().st_ino
    StoragePath(spark, str(source)).move_to(str(target))
    assert target.stat().st_ino == inode


def test_local_mode_falls_back_to_default_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    checkpoint_dirs = []
    monkeypatch.setattr(spark.sparkContext, "setCheckpointDir", checkpoint_dirs.append)
    monkeypatch.setattr(
        spark.sparkContext,
        "getCheckpointDir",
        lambda: checkpoint_dirs[0] if checkpoint_dirs else None,
    )
    assert Path(create_scratch_folder(spark, "numbers")).parent == Path(
        *checkpoint_dirs
    )


def test_cluster_mode_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(sparkContext=spark_context, conf={}), "numbers"
        )

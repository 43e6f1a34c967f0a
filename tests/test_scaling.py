"""Scalability tests covering query plan efficiency, data skew and recovery from executor loss."""

import re

import pytest
from pyspark.sql import functions as F

from milepost.analytics.traffic import vehicle_trips
from milepost.operators.joins import skew_join
from milepost.operators.ordered import split_and_deduplicate
from milepost.plans import detection, enforcement, quality, safety
from milepost.sources.tables import read_reports
from tests.support import (
    assert_rows,
    get_executed_plan,
    make_report,
    create_session_with_settings,
    count_tasks_per_stage,
    write_tables,
)


@pytest.mark.parametrize(
    ("query", "shuffles", "pushed", "unread"),
    [
        (detection.speed_fines, 0, "GreaterThan(spd,90)", ["lane", "pos"]),
        (detection.restricted_speed_fines, 0, "GreaterThan(spd,", ["lane", "pos"]),
        (detection.avg_speed_fines, 2, "GreaterThanOrEqual(seg,52)", ["lane", "spd"]),
        (detection.accidents, 2, "EqualTo(spd,0)", ["lane"]),
    ],
)
def test_detectors_push_down_filters_prune_columns_and_avoid_python_udfs(
    spark, data_root, query, shuffles, pushed, unread
):
    session = create_session_with_settings(
        spark, {"spark.sql.maxMetadataStringLength": "1000"}
    )
    plan = get_executed_plan(query(session, str(data_root / "sf0.001")))
    (scan,) = (line for line in plan.splitlines() if "position_reports" in line)
    assert pushed in scan
    assert not {"report_id", "arrived_s", *unread} & set(
        re.findall(r"(\w+):", scan.split("ReadSchema")[1])
    )
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop|SinglePartition", plan
    )


@pytest.mark.parametrize(
    "query", [detection.avg_speed_fines, detection.accidents, enforcement.top_speeders]
)
def test_reports_are_partially_aggregated_before_first_shuffle(spark, data_root, query):
    pre_shuffle_plan = get_executed_plan(
        query(spark, str(data_root / "sf0.001"))
    ).split("Exchange")[-1]
    assert "HashAggregate" in pre_shuffle_plan
    assert "Window" not in pre_shuffle_plan


def test_position_jumps_use_one_scan_and_one_shuffle(spark, data_root):
    plan = get_executed_plan(quality.position_jumps(spark, str(data_root / "sf0.001")))
    assert (plan.count("position_reports"), plan.count("Exchange")) == (1, 1)


@pytest.mark.parametrize(
    "hot",
    [{"key": 0}, {"key": 0, "time_s": 0}, {"key": 0, "time_s": 0, "report_id": 0}],
    ids=["one key", "one key with a stuck clock", "copies of one row"],
)
def test_split_size_is_bounded_for_hot_key(spark, hot):
    default_columns = {
        "key": 1 + F.col("id") % 5000,
        "time_s": F.col("id") % 86_400,
        "report_id": F.col("id"),
    }
    is_hot = F.col("id") % 3 == 0
    columns = [
        F.when(is_hot, hot.get(name, value)).otherwise(value).alias(name)
        for name, value in default_columns.items()
    ]
    split_df = split_and_deduplicate(
        spark.range(90_000).select(*columns), ["key"], ["time_s", "report_id"]
    )
    (max_split_size,) = (
        split_df.groupBy("key", "piece").count().agg(F.max("count")).first()
    )
    assert max_split_size < 7000


def test_skew_join_splits_partitions_between_aggregations_on_join_key(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    key = F.when(F.col("id") % 10 > 0, 0).otherwise(F.col("id"))
    df = (
        create_session_with_settings(spark, settings)
        .range(0, 20_000, 1, 4)
        .withColumn("key", key)
    )
    joined_df = skew_join(
        df, df.groupBy("key").agg(F.min("id").alias("least")), ["key"]
    )
    assert "skew=true" in get_executed_plan(
        joined_df.groupBy("key").agg(F.max(F.col("id") - F.col("least")))
    )


@pytest.mark.parametrize("query", [quality.position_jumps, safety.accident_clusters])
def test_result_is_recomputed_after_losing_shuffle_output_and_cache(
    spark, data_root, query
):
    result = query(spark, str(data_root / "sf0.001"))
    expected = result.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in spark._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)
    assert expected
    assert_rows(result, expected)


def test_trip_sessionization_task_count_scales_with_input_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("milepost.session.BYTES_PER_TASK", 1000)
    monkeypatch.setattr("milepost.session.ROWS_PER_TASK", 200)
    conf_overrides = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "100",
    }
    session = create_session_with_settings(spark, conf_overrides)
    data_dir = write_tables(
        tmp_path, position_reports=[make_report(0, vid) for vid in range(2000)]
    )
    original_conf = session.conf.getAll
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "trips")
    try:
        trips = vehicle_trips(read_reports(session, data_dir))
        assert_rows(trips.select("vid", "n_reports"), [(vid, 1) for vid in range(2000)])
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    scan_tasks, time_bucket_tasks, session_tasks = count_tasks_per_stage(
        spark, "trips"
    )[-4:-1]
    assert min(scan_tasks, time_bucket_tasks, session_tasks) >= 10
    assert session.conf.getAll == original_conf

"""Tests that a replay bounds its memory use while splitting recorded input into deliveries."""

import time

import pyarrow as pa
from pyspark.sql import functions as F

from milepost.streaming.replay import replay_deliveries
from tests.support import assert_rows


def test_task_writes_deliveries_before_consuming_all_input(
    spark, tmp_path, monkeypatch
):
    def generate_batches(_):
        for _ in range(100):
            has_files = any(tmp_path.rglob("part-*"))
            yield pa.record_batch(
                {"delivery": [2, 0, 1] * 5000, "has_files": [has_files] * 15_000}
            )
            if has_files:
                return
            time.sleep(0.1)

    monkeypatch.setattr(
        "milepost.sources.scratch._shared_folder", lambda _: str(tmp_path)
    )
    input_df = spark.range(1, numPartitions=1).mapInArrow(
        generate_batches, "delivery long, has_files boolean"
    )
    with replay_deliveries(input_df) as feed:
        assert list(feed.deliveries()) == [False, False, True]
        assert not spark.read.parquet(feed.path).filter("has_files").isEmpty()


def test_no_rows_are_lost_when_deliveries_exceed_open_file_limit(spark):
    input_df = spark.range(100, numPartitions=1).withColumn("delivery", F.col("id") % 4)
    with replay_deliveries(input_df, open_files=2) as feed:
        for delivery_no, _ in zip(range(4), feed.deliveries(), strict=True):
            assert_rows(
                spark.read.parquet(feed.path),
                [(row_id,) for row_id in range(100) if row_id % 4 <= delivery_no],
            )

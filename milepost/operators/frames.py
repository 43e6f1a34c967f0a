"""Row-based sliding window frames, ordered by time, in which duplicate rows count towards the frame length.

Rows are pre-aggregated to counts per key and second before sorting. A frame that covers two different seconds
holds at most `length - 1` rows from either, so each second is expanded to at most that many copies for the sort.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.functions.clock import HOUR_S
from milepost.functions.columns import bucket, buckets_between, wide
from milepost.operators.ordered import lag_column, split_by_hour, with_previous

_COPIES_PER_CHUNK = 10_000


def count_per_second(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key and `time_s`, with the row count in `copies`."""
    return df.groupBy(*keys, "time_s").agg(F.count("*").alias("copies"))


def frames_spanning(
    counts_df: DataFrame, keys: Sequence[str], length: int, span_s: int
) -> DataFrame:
    """Return the keys, `time1` and `time2` of each frame of `length` rows that spans exactly `span_s` > 0 seconds.

    Rows are partitioned by key and hour, and each partition also includes the preceding `span_s` seconds.
    """
    time_s = wide("time_s")
    expanded_df = with_leading_copies(counts_df, length).withColumn(
        "hour", F.explode(buckets_between(time_s, time_s + span_s, HOUR_S))
    )
    frame_start = F.lag("time_s", length - 1).over(
        Window.partitionBy(*keys, "hour").orderBy("time_s")
    )
    return (
        expanded_df.withColumn("time1", frame_start)
        .filter(
            (time_s - F.col("time1") == span_s)
            & (bucket("time_s", HOUR_S) == F.col("hour"))
        )
        .select(*keys, "time1", F.col("time_s").alias("time2"))
    )


def trailing_frames(
    counts_df: DataFrame, keys: Sequence[str], length: int
) -> DataFrame:
    """Return the `size`, `time1` and `time2` of the frame ending at each row. A key's first frames are partial."""
    pieces = split_by_hour(with_leading_copies(counts_df, length), "time_s")
    frame_times = [
        *(lag_column("time_s", offset) for offset in range(length - 1, 0, -1)),
        F.col("time_s"),
    ]
    leading_frames = with_previous(
        pieces, keys, ["time_s", "copy_no"], ["time_s"], length - 1
    ).select(
        *keys,
        sum(time_s.isNotNull().cast("int") for time_s in frame_times).alias("size"),
        F.coalesce(*frame_times).alias("time1"),
        F.col("time_s").alias("time2"),
    )
    same_second_frames = _replicate_rows(
        counts_df.filter(F.col("copies") >= length), F.col("copies") - (length - 1)
    ).select(
        *keys,
        F.lit(length).alias("size"),
        F.col("time_s").alias("time1"),
        F.col("time_s").alias("time2"),
    )
    return leading_frames.unionByName(same_second_frames)


def with_leading_copies(counts_df: DataFrame, length: int) -> DataFrame:
    """Explode each row into its `copies`, numbered by `copy_no`, up to the `length - 1` that can share a frame with another row."""
    return counts_df.withColumn(
        "copy_no", F.explode(F.sequence(F.lit(1), F.least("copies", F.lit(length - 1))))
    )


def _replicate_rows(df: DataFrame, num_copies: Column) -> DataFrame:
    """Each row `times` >= 1 times over, with the copies of one row spread over many tasks."""
    chunks = df.withColumn(
        "done",
        F.explode(F.sequence(F.lit(0), num_copies - 1, F.lit(_COPIES_PER_CHUNK))),
    )
    chunk_size = F.least(num_copies - F.col("done"), F.lit(_COPIES_PER_CHUNK)).cast(
        "int"
    )
    repartitioned_df = chunks.repartition(*chunks.columns)
    return repartitioned_df.withColumn(
        "done", F.explode(F.array_repeat("done", chunk_size))
    ).drop("done")

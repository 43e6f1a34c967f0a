"""Replay historical data through a streaming job, to backfill its output or to test different rules."""

import math
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from milepost.functions.columns import wide
from milepost.operators.joins import skew_join
from milepost.operators.ordered import (
    sorted_sample,
    split_large_groups,
    with_running_aggregates,
)
from milepost.operators.search import with_rank
from milepost.session import session_settings, shuffle_partitions, small_input_splits
from milepost.sources.filesystem import StoragePath
from milepost.sources.scratch import SCRATCH_OPTIONS, materialize, temporary_folder
from milepost.streaming.run import StreamJob, StreamRun

_MIN_DELIVERIES = 3
_SAMPLES_PER_DELIVERY = 100
_ROWS_PER_SHUFFLE_PARTITION = 2_000_000
_MAX_OPEN_FILES = 32


class ReplayFeed:
    """Moves numbered batches of files (deliveries) from `<folder>/waiting` to a watched folder, one at a time."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType, file_format: str
    ) -> None:
        self._spark = spark
        self._reader = spark.readStream.schema(schema).format(file_format)
        self._waiting = f"{folder}/waiting"
        self._inbox = f"{folder}/inbox"

    @property
    def path(self) -> str:
        """The glob that matches the delivered files."""
        return f"{self._inbox}/*"

    def stream(self) -> DataFrame:
        return self._reader.load(self.path)

    def deliveries(self) -> Iterator[bool]:
        """Publish the deliveries in order, and yield after each whether it was the last. Yields at least once."""
        names = StoragePath(self._spark, self._waiting).names()
        delivery_nos = sorted(
            int(name.removeprefix("delivery="))
            for name in names
            if name.startswith("delivery=")
        )
        for delivery_no in delivery_nos:
            StoragePath(self._spark, f"{self._waiting}/delivery={delivery_no}").move_to(
                f"{self._inbox}/{delivery_no}"
            )
            if delivery_no != delivery_nos[-1]:
                yield False
        yield True

    def play(self, start_job: StreamJob, run: StreamRun) -> None:
        """Run the job after each delivery, resuming from its checkpoint. The last run is marked as final."""
        for is_last in self.deliveries():
            run.execute(start_job, self.stream(), final=is_last)


def replay(
    df: DataFrame,
    order_by: Column | str,
    deliveries: int | None = None,
    file_format: str = "parquet",
) -> AbstractContextManager[ReplayFeed]:
    """Split the rows, unchanged, into a `ReplayFeed` of deliveries of roughly equal size.

    Args:
        order_by: Integer column that sets the replay order. Equal values share a delivery, and nulls come first.
        deliveries: Target number of deliveries; by default enough to keep each batch within executor memory.
    """
    with_sort_key = df.withColumn("replay_clock", wide(order_by))
    boundaries = _delivery_boundaries(with_sort_key, deliveries)
    numbered = with_rank(
        with_sort_key,
        "delivery",
        F.lit(boundaries).cast("array<long>"),
        F.col("replay_clock"),
        len(boundaries),
    )
    return replay_deliveries(numbered.drop("replay_clock"), file_format)


def replay_files(
    lines: DataFrame, deliveries: int = _MIN_DELIVERIES
) -> AbstractContextManager[ReplayFeed]:
    """Replay archived lines as text files, splitting `file_id`s evenly across deliveries in file and line order."""
    files = lines.select("file_id").distinct()
    chunked_files = split_large_groups(
        files.withColumn("rank", F.lit(1)), [], ["file_id"]
    )
    delivery = F.floor(deliveries * (F.col("rank") - 1) / max(files.count(), 1)).alias(
        "delivery"
    )
    file_deliveries = with_running_aggregates(
        chunked_files, [], ["file_id"], {"rank": F.sum}
    ).select("file_id", delivery)
    sort_columns = ["delivery", "file_id", "line_id"]
    numbered = skew_join(lines, materialize(file_deliveries, "deliveries"), ["file_id"])
    sorted_lines = numbered.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    return replay_deliveries(
        sorted_lines.select("delivery", "line"), "text", open_files=0
    )


@contextmanager
def replay_deliveries(
    numbered: DataFrame, file_format: str = "parquet", open_files: int = _MAX_OPEN_FILES
) -> Iterator[ReplayFeed]:
    """Write the rows partitioned by their `delivery` column and yield a `ReplayFeed` over them.

    Args:
        open_files: Maximum number of concurrent file writers per task. A task that encounters more deliveries falls
            back to sorting its remaining rows. Pass 0 if the rows are already sorted by delivery.
    """
    spark = numbered.sparkSession
    writer_settings = {"spark.sql.maxConcurrentOutputFileWriters": str(open_files)}
    with temporary_folder(spark, "replay") as folder:
        with small_input_splits(spark), session_settings(spark, writer_settings):
            numbered.write.options(**SCRATCH_OPTIONS).partitionBy("delivery").save(
                f"{folder}/waiting", file_format
            )
        yield ReplayFeed(spark, folder, numbered.drop("delivery").schema, file_format)


def _delivery_boundaries(df: DataFrame, deliveries: int | None) -> list[int]:
    """Return the `replay_clock` values at which the second and later deliveries begin."""
    row_count = df.count()
    rows_per_batch = shuffle_partitions(df.sparkSession) * _ROWS_PER_SHUFFLE_PARTITION
    deliveries = deliveries or max(
        _MIN_DELIVERIES, math.ceil(row_count / rows_per_batch)
    )
    sample = sorted_sample(
        df.select("replay_clock").dropna(),
        deliveries * _SAMPLES_PER_DELIVERY,
        row_count,
    )
    return sorted(
        {
            sample[len(sample) * delivery_no // deliveries][0]
            for delivery_no in range(1, deliveries)
            if sample
        }
    )

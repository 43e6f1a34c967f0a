"""Outputs, checkpoints, triggers and end-of-input handling for the queries of one streaming job."""

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from milepost.functions.clock import to_event_time
from milepost.functions.columns import wide
from milepost.session import is_local, small_input_splits
from milepost.sources.filesystem import StoragePath
from milepost.sources.results import staging_folder
from milepost.sources.stored_table import VersionedTable

_log = logging.getLogger(__name__)

# Event time of the end-of-input sentinel row: greater than any 32-bit time plus any gap or delay.
END_OF_TIME_S = 2**35

LATE_FOLDER = "late_reports"

_QUERY_SETTINGS = {
    # Merge sessions within each partition before the shuffle, so a hot key reaches its state store as a few rows.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # RocksDB lets the state exceed the heap, and changelog checkpointing writes only what has changed.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the number of state rows would cost a read for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Without an isolated class loader, a restarted query reuses the code that the executors have compiled.
    "spark.sql.artifact.isolation.enabled": "false",
}

StreamJob = Callable[[DataFrame, "StreamRun"], Sequence[StreamingQuery]]


class StreamRun:
    """Starts queries that write under one output folder and resume from their checkpoints.

    Args:
        checkpoint_folder: Shared storage for offsets and state; by default `<output_folder>/_checkpoints`.
        interval: Processing-time trigger interval, such as "10 seconds". By default the queries process
            the available input and then stop.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_folder: str,
        checkpoint_folder: str | None = None,
        interval: str | None = None,
    ) -> None:
        self.spark = spark
        self._output_folder = output_folder
        self._checkpoint_folder = checkpoint_folder or f"{output_folder}/_checkpoints"
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )
        self._readers: dict[str, DataFrameReader] = {}
        self._state_tables: dict[str, VersionedTable] = {}
        self._end_folder = self._state("end_of_input")
        self._end_marker = StoragePath(spark, f"{self._end_folder}/marker")

    def execute(
        self,
        start_job: StreamJob,
        stream: DataFrame,
        final: bool = False,
        throttled: bool = False,
    ) -> None:
        """Start a job on the stream, resuming from its checkpoint, and wait for it to terminate.

        Args:
            final: No more input will arrive, so flush all open windows and sessions.
            throttled: The source limits the batch size, so the backlog must be drained before marking end of input.
        """
        if final and "availableNow" not in self._trigger:
            raise ValueError("a final run has to stop, so it takes no interval")
        has_ended = self._end_marker.exists()
        if has_ended and not final:
            raise ValueError(
                f"the input of {self._output_folder} has ended; further reports would be dropped as late"
            )
        # A task that merges sessions sorts its entire input. File sources compute split sizes for each batch from this
        # session, not from the query's clone of it, so the limit must stay set for the whole run.
        with small_input_splits(self.spark):
            if final and not has_ended:
                if throttled:
                    _await_all(start_job(stream, self))
                self._end_marker.publish_text(str(END_OF_TIME_S))
            _await_all(start_job(stream, self))

    def output_table(
        self, name: str, schema: str, **table_options: object
    ) -> VersionedTable:
        """Return an output table for a `for_each_batch` job, versioned by batch number."""
        return VersionedTable(
            self.spark, self._output(name), schema, keep_history=False, **table_options
        )

    def state_table(
        self, name: str, schema: str, **table_options: object
    ) -> VersionedTable:
        """Like `output_table`, but for state kept between batches. Each name must have a single writer."""
        if name not in self._state_tables:
            self._state_tables[name] = VersionedTable(
                self.spark,
                self._state(name),
                schema,
                keep_history=False,
                **table_options,
            )
        return self._state_tables[name]

    def append(
        self, df: DataFrame, name: str, file_format: str = "parquet"
    ) -> StreamingQuery:
        """Append the rows to `<output_folder>/<name>` with exactly-once semantics.

        Read the folder with Spark, which skips any uncommitted files left by a failed batch.
        """
        self.declare(name, df.schema, file_format)
        return self._start(
            df.writeStream.format(file_format).option("path", self._output(name)), name
        )

    def append_batch(
        self, df: DataFrame, name: str, batch_no: int, file_format: str = "parquet"
    ) -> None:
        """Like `append`, for a `for_each_batch` job. Each batch's subfolder is written atomically; a retry skips it."""
        target = f"{self._output(name)}/batch-{batch_no:010d}"
        if not StoragePath(self.spark, target).exists():
            with staging_folder(self.spark, self._output(name)) as staging:
                df.write.save(f"{staging}/rows", file_format)
                StoragePath(self.spark, f"{staging}/rows").move_to(target)

    def set_aside(self, late_reports: DataFrame, batch_no: int) -> None:
        """Append a batch's late reports to the `late_reports` output and log their count."""
        if count := late_reports.count():
            self.append_batch(late_reports, LATE_FOLDER, batch_no)
            _log.warning(
                "batch %d: %d late reports were set aside in %s",
                batch_no,
                count,
                self._output(LATE_FOLDER),
            )

    def declare(
        self, name: str, schema: StructType | str, file_format: str = "parquet"
    ) -> None:
        """Register an output so that `read` can load it, even before its first batch."""
        StoragePath(self.spark, self._output(name)).make_folder()
        self._readers[name] = (
            self.spark.read.format(file_format)
            .schema(schema)
            .option("recursiveFileLookup", True)
        )

    def read(self, name: str) -> DataFrame:
        """Return all rows committed so far to an output that this run appends to."""
        return self._readers[name].load(self._output(name))

    def for_each_batch(
        self, df: DataFrame, name: str, handler: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Call `handler` with each micro-batch and its number. The last batch may be reprocessed after a failure."""
        return self._start(df.writeStream.foreachBatch(handler), name)

    def until_end(
        self, reports: DataFrame, clock: Column | str = "time_s"
    ) -> DataFrame:
        """Add `clock_s` as a copy of `clock` and, in a final run, one end-of-input sentinel row.

        The sentinel's `clock_s` is `END_OF_TIME_S` and its other columns are null, so apply filters before this step.
        """
        StoragePath(self.spark, self._end_folder).make_folder()
        sentinel = self.spark.readStream.text(self._end_folder).select(
            F.col("value").cast("long").alias("clock_s")
        )
        return reports.withColumn("clock_s", wide(clock)).unionByName(
            sentinel, allowMissingColumns=True
        )

    def watermarked(self, reports: DataFrame, delay_s: int) -> DataFrame:
        """Add `event_time`, with a watermark that accepts reports up to `delay_s` older than the latest one."""
        with_event_time = (
            self.until_end(reports)
            .withColumn("event_time", to_event_time("clock_s"))
            .drop("clock_s")
        )
        # Add a second: Spark closes a window when the watermark reaches its end, but that second may have more reports.
        with_watermark = with_event_time.withWatermark(
            "event_time", f"{delay_s + 1} seconds"
        )
        # Besides adding a progress metric, `observe` blocks predicate pushdown, which would drop the sentinel row.
        return with_watermark.observe("feed", F.max("time_s").alias("newest_s"))

    def _output(self, name: str) -> str:
        return f"{self._output_folder}/{name}"

    def _state(self, name: str) -> str:
        return f"{self._checkpoint_folder}/{name}"

    def _start(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        with _default_query_settings(self.spark):
            return (
                writer.option("checkpointLocation", self._state(name))
                .trigger(**self._trigger)
                .start()
            )


def _await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all the queries to terminate. If one fails, stop the others and raise its error."""
    last_logged = dict.fromkeys(queries, -1)
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
            last_logged = {
                query: _log_watermark_drops(query, batch_no)
                for query, batch_no in last_logged.items()
            }
    finally:
        for query in queries:
            query.stop()


def _log_watermark_drops(query: StreamingQuery, last_batch_no: int) -> int:
    """Log the rows dropped by the watermark in each batch after `last_batch_no`, and return the last batch number seen.

    Spark counts rows after partial aggregation, so the count is a lower bound on the dropped reports.
    """
    progress = query.lastProgress
    if (
        progress is None
        or progress.batchId <= last_batch_no
        or not progress.stateOperators
    ):
        return last_batch_no
    batches = [
        batch
        for batch in query.recentProgress
        if batch.batchId > last_batch_no and "addBatch" in batch.durationMs
    ]
    for batch in batches:
        if dropped := sum(
            state.numRowsDroppedByWatermark for state in batch.stateOperators
        ):
            _log.warning(
                "batch %d: at least %d reports behind the watermark were dropped",
                batch.batchId,
                dropped,
            )
    return max((batch.batchId for batch in batches), default=last_batch_no)


@contextmanager
def _default_query_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for any unset session configs, so that a query inherits them when it starts."""
    settings = dict(_QUERY_SETTINGS)
    if is_local(spark):
        # Stateful queries never coalesce partitions, and the default of 200 state stores would overload one machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset:
            spark.conf.unset(name)

"""Accident detection with a count window that emits each alert in the same batch as its last report.

The state holds the last few report times per vehicle and spot. It has no TTL or watermark, so one vehicle cannot
cause another's alert to be delayed or dropped. Each batch prepends the stored times for its keys to its reports, runs
the batch detector on the union, and appends the updated times for those keys to the state.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.detectors.stops import (
    detect_ordered_alerts_from_stops,
    filter_stopped_reports,
)
from milepost.operators.frames import with_leading_copies
from milepost.operators.joins import skew_join
from milepost.rules import RunRule
from milepost.schema import VEHICLE_AT_SPOT
from milepost.session import cached, run_concurrently
from milepost.streaming.run import StreamRun

# Times of the most recent stopped reports per vehicle and spot, oldest first, as of `batch_no`.
_STATE_SCHEMA = "vid bigint, xway bigint, dir int, seg int, pos int, batch_no bigint, times array<int>"


def _get_latest_states(states: DataFrame) -> DataFrame:
    latest = F.max(F.struct("batch_no", "times")).alias("latest")
    return (
        states.groupBy(*VEHICLE_AT_SPOT)
        .agg(latest)
        .select(*VEHICLE_AT_SPOT, "latest.*")
    )


class StopWindowBatch:
    """Applies one micro-batch of reports to the count-window state."""

    def __init__(self, run: StreamRun, reports: DataFrame, batch_no: int) -> None:
        self._table = run.state_table(
            "recent_stops", _STATE_SCHEMA, resolve=_get_latest_states
        )
        self._batch_no = batch_no
        self._stopped = filter_stopped_reports(reports)
        keys = self._stopped.select(*VEHICLE_AT_SPOT).distinct()
        matching_state = self._table.read(
            before=batch_no, only=lambda df: df.join(keys, keys.columns, "left_semi")
        )
        self._recent = matching_state.select(*VEHICLE_AT_SPOT, "times")

    def take_out_overtaken(self) -> DataFrame:
        """Remove and return late reports: those older than an earlier batch's report for the same vehicle and spot."""
        columns = self._stopped.columns
        joined = skew_join(self._stopped, self._recent, VEHICLE_AT_SPOT, "left")
        is_late = (F.col("time_s") < F.array_max("times")).eqNullSafe(True)
        self._stopped = joined.filter(~is_late).select(*columns)
        return joined.filter(is_late).select(*columns)

    def advance(
        self,
        order: Sequence[str],
        rule: RunRule,
        write_alerts: Callable[[DataFrame], None],
    ) -> None:
        """Process the reports sorted by `order`, pass new alerts to `write_alerts`, and update the state per key.

        Reports for the same vehicle and spot that tie on `order` must be duplicates.
        """
        sort_columns = ["is_new", *(f"place_{name}" for name in order), "copy_no"]
        spark = self._stopped.sparkSession
        with cached(
            self._sequence(order, rule).toDF(*VEHICLE_AT_SPOT, *sort_columns, "time_s")
        ) as sequence:
            run_concurrently(
                spark,
                lambda: write_alerts(
                    detect_ordered_alerts_from_stops(sequence, sort_columns, rule)
                ),
                lambda: self._table.append(
                    self._last_times(sequence, sort_columns, rule), self._batch_no
                ),
            )

    def _sequence(self, order: Sequence[str], rule: RunRule) -> DataFrame:
        """Union the stored times with the new reports, adding the sort keys for each row."""

        def make_placeholder(name: str) -> Column:
            return F.lit(0).cast(self._stopped.schema[name].dataType)

        grouped = self._stopped.groupBy(
            *dict.fromkeys([*VEHICLE_AT_SPOT, *order, "time_s"])
        )
        new_rows = with_leading_copies(
            grouped.agg(F.count("*").alias("copies")), rule.run_length
        )
        stored_rows = self._recent.select(
            *VEHICLE_AT_SPOT,
            F.lit(0),
            *map(make_placeholder, order),
            F.posexplode("times"),
        )
        return new_rows.select(
            *VEHICLE_AT_SPOT, F.lit(1), *order, "copy_no", "time_s"
        ).union(stored_rows)

    def _last_times(
        self, sequence: DataFrame, sort_columns: Sequence[str], rule: RunRule
    ) -> DataFrame:
        """Return the last `run_length - 1` times per key. Spark applies the limit in each task before the shuffle."""
        recency_rank = F.row_number().over(
            Window.partitionBy(*VEHICLE_AT_SPOT).orderBy(*map(F.desc, sort_columns))
        )
        latest_rows = sequence.withColumn("age", recency_rank).filter(
            F.col("age") < rule.run_length
        )
        times = F.sort_array(F.collect_list(F.struct("age", "time_s")), asc=False)[
            "time_s"
        ]
        return latest_rows.groupBy(*VEHICLE_AT_SPOT).agg(
            times.alias("times"), F.lit(self._batch_no).alias("batch_no")
        )

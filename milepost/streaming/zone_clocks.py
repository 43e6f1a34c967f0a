"""Streaming average-speed enforcement that tolerates devices with incorrect clocks.

Spark's watermark tracks the maximum event time, so a single device that counts from 1970 would make all other reports
late. Instead, each range of consecutive days with zone reports has its own event-time clock, which advances to the
median event time of the range's busiest day in the batch. A few devices with incorrect clocks do not affect it, and
their own zone crossings are still fined.
"""

from collections.abc import Callable
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.detectors.zone import (
    AVG_FINE_COLUMNS,
    SESSION_SCHEMA,
    extend_sessions,
    filter_fined_passes,
    filter_zone_reports,
)
from milepost.functions.clock import DAY_S, day_no
from milepost.rules import ZoneRule
from milepost.session import cached, run_concurrently
from milepost.streaming.run import END_OF_TIME_S, StreamRun


class ZoneControlBatch:
    """Process one micro-batch against the stored open sessions and event-time clocks.

    A report is late if its day's clock, as of the previous batch, is ahead of it by more than the zone's gap plus
    `delay_s`. Clocks are stored per day, and 32-bit timestamps span fewer than 50,000 days, so the clock table is small
    enough to collect and broadcast.
    """

    def __init__(
        self,
        run: StreamRun,
        reports: DataFrame,
        batch_no: int,
        zone: ZoneRule,
        delay_s: int = 0,
    ) -> None:
        self._heard = filter_zone_reports(reports, zone)
        self._batch_no = batch_no
        self._zone = zone
        self._wait_s = zone.gap_s + delay_s
        self._session_table = run.state_table("open_sessions", SESSION_SCHEMA)
        self._clock_table = run.state_table("clocks", "day_no int, clock_s bigint")
        previous_clocks_df = self._clock_table.read(before=batch_no)
        self._clocks = dict(previous_clocks_df.collect())
        self._judged = _with_expired_flag(
            self._heard, "time_s", self._wait_s, previous_clocks_df
        )

    def late_reports(self) -> DataFrame:
        """Return the zone reports that `advance` drops as late."""
        return self._judged.filter("expired").drop("expired")

    def advance(self, is_final: bool, write_fines: Callable[[DataFrame], None]) -> None:
        """Update the state and write fines for sessions that no on-time report can extend, or for all if `is_final`."""
        spark = self._heard.sparkSession
        updated_clocks = self._advanced_clocks()
        columns = [
            pa.array(values, pa.int64())
            for values in (updated_clocks.keys(), updated_clocks.values())
        ]
        clocks_df = spark.createDataFrame(pa.table(columns, ["day_no", "clock_s"]))
        on_time_df = self._judged.filter(~F.col("expired"))
        extended_df = extend_sessions(
            self._session_table.read(before=self._batch_no), on_time_df, self._zone
        )
        is_closed = F.col("expired") | is_final
        with cached(
            _with_expired_flag(
                extended_df, "time2", self._wait_s + self._zone.gap_s, clocks_df
            )
        ) as sessions_df:
            run_concurrently(
                spark,
                lambda: write_fines(
                    filter_fined_passes(
                        sessions_df.filter(is_closed), self._zone
                    ).select(*AVG_FINE_COLUMNS)
                ),
                lambda: self._session_table.replace(
                    sessions_df.filter(~is_closed), self._batch_no
                ),
                lambda: self._clock_table.replace(
                    clocks_df.coalesce(1), self._batch_no
                ),
            )

    def _advanced_clocks(self) -> dict[int, int]:
        median_s = F.floor(F.percentile("time_s", 0.5, F.col("count")))
        grouped_by_day = self._heard.groupBy("time_s").count().groupBy(day_no("time_s"))
        daily_stats = grouped_by_day.agg(
            F.min("time_s"), F.max("time_s"), F.sum("count"), median_s
        ).collect()
        clocks, count_and_median_by_day = dict(self._clocks), {}
        for day, first_s, last_s, n_reports, median in daily_stats:
            count_and_median_by_day[day] = (n_reports, median)
            # Include days within one session gap, because their reports could extend a session that this clock closes.
            for nearby_day in range(
                (first_s - self._zone.gap_s) // DAY_S,
                (last_s + self._zone.gap_s) // DAY_S + 1,
            ):
                clocks.setdefault(nearby_day, -END_OF_TIME_S)

        for _, indexed_days in groupby(
            enumerate(sorted(clocks)), key=lambda pair: pair[1] - pair[0]
        ):
            consecutive_days = [day for _, day in indexed_days]
            _, busiest_day_median_s = max(
                count_and_median_by_day.get(day, (0, -END_OF_TIME_S))
                for day in consecutive_days
            )
            clocks |= {
                day: max(clocks[day], busiest_day_median_s) for day in consecutive_days
            }
        return clocks


def _with_expired_flag(
    df: DataFrame, time_col: str, allowed_lateness_s: int, clocks_df: DataFrame
) -> DataFrame:
    """Add an `expired` column that is true for rows more than `allowed_lateness_s` behind their day's clock."""
    is_expired = (F.col("clock_s") - F.col(time_col) > allowed_lateness_s).eqNullSafe(
        True
    )
    joined_df = df.withColumn("day_no", day_no(time_col)).join(
        F.broadcast(clocks_df), "day_no", "left"
    )
    return joined_df.select(*df.columns, is_expired.alias("expired"))

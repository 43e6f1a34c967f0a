"""Average-speed enforcement that drops late reports deterministically, regardless of batch boundaries.

Spark's watermark advances only between batches, so the rows it drops depend on timing. That is unacceptable
for a fine that may be contested. Here a zone report is *late* if another zone report that arrived in an
earlier second has an event time at least one session gap ahead of it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from milepost.detectors.zone import (
    AVG_FINE_SCHEMA,
    SESSION_SCHEMA,
    extend_sessions,
    filter_fined_passes,
    filter_zone_reports,
)
from milepost.functions.columns import wide
from milepost.operators.joins import skew_join, broadcast_if_small
from milepost.operators.ordered import split_by_hour, with_running_aggregates
from milepost.rules import ZoneRule
from milepost.schema import TABLE_SCHEMAS
from milepost.session import cached, run_concurrently
from milepost.sources.stored_table import VersionedTable
from milepost.streaming.run import END_OF_TIME_S, StreamRun


def on_time_fines_table(run: StreamRun) -> VersionedTable:
    return run.output_table("punctual_fines", AVG_FINE_SCHEMA)


def late_reports_table(run: StreamRun) -> VersionedTable:
    return run.output_table("late_reports", TABLE_SCHEMAS["position_reports"])


def start_punctual_fines(
    reports: DataFrame, run: StreamRun, zone: ZoneRule = ZoneRule()
) -> list[StreamingQuery]:
    """Append fines to `on_time_fines_table` as sessions close, and all dropped rows to `late_reports_table`.

    The state holds the open sessions and the maximum event time seen. Batches must be ordered by `arrived_s`.
    """
    fines = on_time_fines_table(run)
    late_reports = late_reports_table(run)
    open_sessions = run.state_table("open_sessions", SESSION_SCHEMA)
    max_times_table = run.state_table("clock", "arrived_s bigint, clock_s bigint")

    def update_sessions(
        on_time_reports: DataFrame, max_time_s: int, batch_no: int
    ) -> None:
        # Future on-time reports are less than one gap behind `max_time_s`, and can extend a session one gap before that.
        is_closed = wide("time2") + 2 * zone.gap_s <= max_time_s
        with cached(
            extend_sessions(open_sessions.read(before=batch_no), on_time_reports, zone)
        ) as sessions:
            fines.append(
                filter_fined_passes(sessions.filter(is_closed), zone), batch_no
            )
            open_sessions.replace(sessions.filter(~is_closed), batch_no)

    def process_batch(batch: DataFrame, batch_no: int) -> None:
        with cached(
            _event_time_by_arrival(batch, max_times_table.read(before=batch_no))
        ) as max_times:
            last_arrival = max_times.orderBy(F.desc("arrived_s")).first()
            if last_arrival is None:
                return
            # The next batch may have more rows for the last arrival second, so track it separately from earlier ones.
            max_time_s = (
                END_OF_TIME_S
                if last_arrival.clock_s == END_OF_TIME_S
                else last_arrival.shown_s
            )
            arrival_groups = max_times.groupBy(
                F.greatest("arrived_s", F.lit(last_arrival.arrived_s - 1)).alias(
                    "arrived_s"
                )
            )

            joined = skew_join(
                batch, broadcast_if_small(max_times.drop("clock_s")), ["arrived_s"]
            )
            is_late = F.col("shown_s") - F.col("time_s") >= zone.gap_s
            run_concurrently(
                run.spark,
                lambda: update_sessions(joined.filter(~is_late), max_time_s, batch_no),
                lambda: late_reports.append(joined.filter(is_late), batch_no),
                lambda: max_times_table.replace(
                    arrival_groups.agg(F.max("clock_s").alias("clock_s")), batch_no
                ),
            )

    return [
        run.for_each_batch(
            run.until_end(filter_zone_reports(reports, zone)),
            "punctual_fines",
            process_batch,
        )
    ]


def _event_time_by_arrival(batch: DataFrame, prev_max_times: DataFrame) -> DataFrame:
    """Return, per `arrived_s`, the maximum event time received in that second (`clock_s`) and before it (`shown_s`)."""
    arrival_sentinel_last = F.coalesce("arrived_s", F.lit(END_OF_TIME_S)).alias(
        "arrived_s"
    )
    times = batch.select(arrival_sentinel_last, "clock_s").unionByName(prev_max_times)
    max_times = times.groupBy("arrived_s").agg(
        F.max("clock_s").alias("clock_s"), F.max("clock_s").alias("shown_s")
    )
    running_max = with_running_aggregates(
        split_by_hour(max_times, "arrived_s"),
        [],
        ["arrived_s"],
        {"shown_s": F.max},
        include_row=False,
    )
    return running_max.select(
        "arrived_s",
        "clock_s",
        F.coalesce("shown_s", F.lit(-END_OF_TIME_S)).alias("shown_s"),
    )

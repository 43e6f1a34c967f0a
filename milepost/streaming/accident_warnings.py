"""Streaming job that warns moving vehicles of recent accident alerts detected in the same report stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from milepost.analytics.hazards import (
    generate_accident_warnings,
    build_hazard_intervals,
)
from milepost.detectors.stops import accident_alerts, is_stopped
from milepost.functions.columns import all_not_null
from milepost.rules import RunRule, WarningRule
from milepost.schema import REPORT_VALUES_SCHEMA, ROAD
from milepost.session import cached, run_concurrently
from milepost.sources.stored_table import VersionedTable
from milepost.streaming.run import StreamRun

_WARNING_SCHEMA = "report_id bigint, time_s int, vid bigint, xway bigint, dir int, pos int, distance_m int"


def warnings_table(run: StreamRun) -> VersionedTable:
    return run.output_table("warnings", _WARNING_SCHEMA)


def start_accident_warnings(
    reports: DataFrame,
    run: StreamRun,
    stop: RunRule = RunRule(),
    warning: WarningRule = WarningRule(),
    delay_s: int = 0,
) -> list[StreamingQuery]:
    """Append warnings to `warnings_table`. Reports more than `delay_s` out of order go to `late_reports`.

    A stream-stream join would keep every moving report in state and pair it with every alert in range.
    Instead, each batch runs a nearest-neighbour search on the reports behind the watermark. The state keeps
    only the unprocessed reports and the stopped reports that can still contribute to an active alert.
    """
    warnings = warnings_table(run)
    pending_schema = f"report_id bigint, {REPORT_VALUES_SCHEMA}, clock_s bigint"
    pending_table = run.state_table("pending_reports", pending_schema)

    def process_batch(batch: DataFrame, batch_no: int) -> None:
        pending = pending_table.read(before=batch_no).withColumn("held", F.lit(True))
        combined = (
            batch.withColumn("held", F.lit(False))
            .select(*pending.columns)
            .unionByName(pending)
        )
        event_time = F.col("clock_s")
        prev_max_time_s, max_time_s = combined.agg(
            F.max(F.when(F.col("held"), event_time)), F.max(event_time)
        ).first()
        if max_time_s is None:
            return
        is_open = (
            F.lit(True)
            if prev_max_time_s is None
            else event_time >= prev_max_time_s - delay_s
        )
        is_complete = event_time < max_time_s - delay_s
        is_recent_stop = is_stopped() & (
            event_time >= max_time_s - delay_s - warning.live_s - stop.span_s
        )

        accepted = combined.filter(F.col("held") | is_open)
        ready = accepted.filter(is_open & is_complete)
        with cached(
            build_hazard_intervals(accident_alerts(accepted, stop), warning)
        ) as hazards:
            run_concurrently(
                run.spark,
                lambda: warnings.append(
                    generate_accident_warnings(ready, hazards, warning), batch_no
                ),
                lambda: run.set_aside(batch.filter(~is_open).drop("clock_s"), batch_no),
                lambda: pending_table.replace(
                    accepted.filter(~is_complete | is_recent_stop), batch_no
                ),
            )

    valid_reports = reports.filter((F.col("spd") >= 0) & all_not_null(*ROAD, "pos"))
    return [run.for_each_batch(run.until_end(valid_reports), "warnings", process_batch)]

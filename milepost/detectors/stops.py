"""Accident detection from stopped-vehicle reports.

A run of stopped reports from one vehicle at one location raises an *alert*. Runs overlap, so a long
stop raises multiple alerts, which together form one *accident*. Lane changes and intervening moving
reports do not break a run, but duplicate reports count toward its length.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.columns import all_not_null, wide
from milepost.operators.frames import count_per_second, frames_spanning, trailing_frames
from milepost.operators.ordered import lag_column, split_large_groups, with_previous
from milepost.operators.sessions import as_span, sessionize
from milepost.rules import RunRule
from milepost.schema import SPOT, VEHICLE_AT_SPOT

ALERT_COLUMNS = ("time1", "time2", "vid", "xway", "seg", "dir", "pos")
ALERT_SCHEMA = (
    "time1 int, time2 int, vid bigint, xway bigint, seg int, dir int, pos int"
)
ACCIDENT_COLUMNS = (*VEHICLE_AT_SPOT, "start_s", "end_s")


def is_stopped() -> Column:
    return F.col("spd") == 0


def is_moving() -> Column:
    return F.col("spd") > 0


def filter_stopped_reports(reports: DataFrame) -> DataFrame:
    """Return reports with zero speed and a non-null location. Supports batch and streaming."""
    return reports.filter(is_stopped() & all_not_null(*SPOT))


def count_stopped_reports_per_second(reports: DataFrame) -> DataFrame:
    """Count stopped reports per vehicle, location and second."""
    return count_per_second(filter_stopped_reports(reports), VEHICLE_AT_SPOT)


def accident_alerts(reports: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Return one alert per time-ordered run of stopped reports that satisfies the rule."""
    runs = frames_spanning(
        count_stopped_reports_per_second(reports),
        VEHICLE_AT_SPOT,
        rule.run_length,
        rule.span_s,
    )
    return runs.select(*ALERT_COLUMNS)


def detect_ordered_accident_alerts(
    reports: DataFrame, order: Sequence[str], rule: RunRule = RunRule()
) -> DataFrame:
    """Return the alerts raised by processing reports sequentially by `order` instead of by event time.

    The `order` columns must uniquely identify each row. For time-ordered reports the result equals `accident_alerts`.
    """
    return detect_ordered_alerts_from_stops(
        filter_stopped_reports(reports).select(*VEHICLE_AT_SPOT, *order, "time_s"),
        order,
        rule,
    )


def detect_ordered_alerts_from_stops(
    stopped_reports: DataFrame, order: Sequence[str], rule: RunRule
) -> DataFrame:
    """Same as `detect_ordered_accident_alerts`, for input already filtered to stopped reports."""
    max_lag = rule.run_length - 1
    runs = with_previous(
        split_large_groups(stopped_reports, VEHICLE_AT_SPOT, order),
        VEHICLE_AT_SPOT,
        order,
        ["time_s"],
        max_lag,
    )
    times = [
        F.col("time_s"),
        *(lag_column("time_s", offset) for offset in range(1, max_lag + 1)),
    ]
    return (
        runs.withColumns({"time1": F.least(*times), "time2": F.greatest(*times)})
        .filter(times[-1].isNotNull() & (wide("time2") - F.col("time1") == rule.span_s))
        .select(*ALERT_COLUMNS)
    )


def compute_stop_frames(reports: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Return the trailing window frame for each stopped report, with a flag for whether it raised an alert."""
    is_alert = (F.col("size") == rule.run_length) & (
        wide("time2") - F.col("time1") == rule.span_s
    )
    return trailing_frames(
        count_stopped_reports_per_second(reports), VEHICLE_AT_SPOT, rule.run_length
    ).select(
        *VEHICLE_AT_SPOT,
        F.col("size").alias("n_reports"),
        "time1",
        "time2",
        is_alert.alias("alert"),
    )


def detect_accident_episodes(
    reports: DataFrame, rule: RunRule = RunRule()
) -> DataFrame:
    """Return one row per accident by merging alerts that overlap or share an endpoint, per vehicle and location."""
    # All alerts have the same duration, so two overlap when their start times are at most `span_s` apart.
    alert_starts = accident_alerts(reports, rule).select(
        *VEHICLE_AT_SPOT, *as_span("time1"), F.lit(1).alias("n_alerts")
    )
    end_s = F.col("time2") + rule.span_s
    return sessionize(
        alert_starts, VEHICLE_AT_SPOT, rule.span_s, {"n_alerts": F.sum}
    ).select(
        *VEHICLE_AT_SPOT,
        F.col("time1").alias("start_s"),
        end_s.alias("end_s"),
        (wide(end_s) - F.col("time1")).alias("duration_s"),
        "n_alerts",
    )

"""Detectors on event-time windows.

Each takes a stream from `StreamRun.watermarked` and emits a row once, when the watermark passes its window.
Reports behind the watermark are dropped, and Spark counts them as `numRowsDroppedByWatermark`. All
state consists of aggregates that are combined on the map side and evicted when their window closes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from milepost.detectors.multi_zone import VEHICLE_IN_ZONE, select_fines_per_zone
from milepost.detectors.stops import ALERT_COLUMNS
from milepost.detectors.zone import (
    AVG_FINE_COLUMNS,
    EXTENT_AGGREGATES,
    filter_fined_passes,
    in_zone,
    with_extents,
)
from milepost.functions.clock import event_window, to_feed_time
from milepost.functions.columns import build_aggregates, wide
from milepost.rules import RunRule, ZoneRule
from milepost.schema import VEHICLE_AT_SPOT, VEHICLE_ON_ROAD


def avg_speed_fines(zone_reports: DataFrame, zone: ZoneRule = ZoneRule()) -> DataFrame:
    """Emit one fine per zone pass above the speed limit, as soon as its session window closes."""
    return filter_fined_passes(
        _zone_sessions(zone_reports, VEHICLE_ON_ROAD, zone.gap_s), zone
    ).select(*AVG_FINE_COLUMNS)


def multi_zone_fines(reports_with_zones: DataFrame) -> DataFrame:
    """Like `avg_speed_fines`, for reports already joined to their zone's settings."""
    # The end-of-input sentinel row has no zone, and Spark would discard it for having a null session gap.
    gap_s = F.coalesce("gap_s", F.lit(1))
    return select_fines_per_zone(
        _zone_sessions(reports_with_zones, VEHICLE_IN_ZONE, gap_s)
    )


def silent_in_zone(reports: DataFrame, zone: ZoneRule = ZoneRule()) -> DataFrame:
    """Emit the last zone report of each vehicle that then sends no report for longer than the zone's gap.

    That report ends a session window over all of the vehicle's reports, so it is emitted as the watermark
    advances, without another report from the vehicle.
    """
    location_columns = ["xway", "lane", "dir", "seg", "pos"]
    last_report = F.max(
        F.struct(
            "time_s", in_zone(zone).alias("in_zone"), "report_id", *location_columns
        )
    )
    session_ends = (
        _sessions(reports, ["vid"], zone.gap_s)
        .agg(last_report.alias("last"))
        .select("vid", "last.*")
    )
    return session_ends.filter("in_zone").select("vid", "time_s", *location_columns)


def accident_alerts(stopped_reports: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Detect alerts from stopped reports in event-time order, regardless of arrival order within the watermark.

    Sliding windows are two spans long and slide by one span, so an alert fits entirely in the window whose first
    half contains its start. Pre-aggregating per second bounds a window's state by its length, not its row count.
    """
    end_offset = rule.run_length - 1
    window = event_window("event_time", 2 * rule.span_s, rule.span_s)
    counts_per_second = stopped_reports.groupBy(
        window, *VEHICLE_AT_SPOT, "time_s"
    ).count()
    capped_duplicates = F.array_repeat(
        "time_s", F.least("count", F.lit(end_offset)).cast("int")
    )
    windows = counts_per_second.groupBy("window", *VEHICLE_AT_SPOT).agg(
        F.sort_array(F.flatten(F.collect_list(capped_duplicates))).alias("times")
    )
    return (
        windows.select("*", F.posexplode("times").alias("index", "time1"))
        .withColumn("time2", F.get("times", F.col("index") + end_offset))
        .filter(wide("time2") - F.col("time1") == rule.span_s)
        .filter(F.col("time1") < to_feed_time(F.col("window.start")) + rule.span_s)
        .select(*ALERT_COLUMNS)
    )


def _zone_sessions(
    reports: DataFrame, keys: Sequence[str], gap_s: Column | int
) -> DataFrame:
    return _sessions(with_extents(reports), keys, gap_s).agg(
        *build_aggregates({"time1": F.min, "time2": F.max, **EXTENT_AGGREGATES})
    )


def _sessions(
    reports: DataFrame, keys: Sequence[str], gap_s: Column | int
) -> GroupedData:
    return reports.groupBy(
        *keys, F.session_window("event_time", F.make_interval(secs=F.lit(gap_s)))
    )

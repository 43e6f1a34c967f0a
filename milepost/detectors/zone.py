"""Average-speed enforcement.

Reports inside the zone are grouped into *sessions* per vehicle and road, split when inactivity exceeds the
session gap. A session that includes both end segments and lasts at least one second is a *pass*. Its speed
is its position range divided by its time range; the speeds reported by the vehicle are not used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.detectors.radar import is_speeding
from milepost.functions.columns import AggregateSpec, all_not_null, indicator, wide
from milepost.functions.speed import round_fine_speed, enforced_mph
from milepost.operators.sessions import as_span, sessionize
from milepost.rules import Rules, ZoneRule
from milepost.schema import SPOT, VEHICLE_ON_ROAD

AVG_FINE_COLUMNS = ("time1", "time2", "vid", "xway", "dir", "avg_spd")

# Position and segment bounds of a session. Each min and max is aggregated independently.
EXTENT_AGGREGATES: AggregateSpec = {
    "pos_min": F.min,
    "pos_max": F.max,
    "seg_min": F.min,
    "seg_max": F.max,
}

AVG_FINE_SCHEMA = (
    "time1 int, time2 int, vid bigint, xway bigint, dir int, avg_spd double"
)
SESSION_SCHEMA = "vid bigint, xway bigint, dir int, time1 int, time2 int, pos_min int, pos_max int, seg_min int, seg_max int"


def in_zone(zone: ZoneRule) -> Column:
    return F.col("seg").between(zone.first_seg, zone.last_seg)


def filter_zone_reports(reports: DataFrame, zone: ZoneRule = ZoneRule()) -> DataFrame:
    """Return reports with a non-null location inside the zone. Supports batch and streaming."""
    return reports.filter(in_zone(zone) & all_not_null(*SPOT))


def with_extents(reports: DataFrame) -> DataFrame:
    """Add time span and extent columns so that each report can be merged as a single-report session."""
    extents = [
        F.col(name).alias(f"{name}_{bound}")
        for name in ("pos", "seg")
        for bound in ("min", "max")
    ]
    return reports.select("*", *as_span(), *extents)


def build_zone_sessions(reports: DataFrame, zone: ZoneRule = ZoneRule()) -> DataFrame:
    """Return all zone sessions, including incomplete ones, with their extents and report counts."""
    spans = with_extents(filter_zone_reports(reports, zone)).withColumn(
        "n_reports", F.lit(1)
    )
    return sessionize(
        spans, VEHICLE_ON_ROAD, zone.gap_s, {**EXTENT_AGGREGATES, "n_reports": F.sum}
    )


def extend_sessions(
    sessions: DataFrame, new_zone_reports: DataFrame, zone: ZoneRule = ZoneRule()
) -> DataFrame:
    """Apply new reports, however late, by extending, merging or creating sessions."""
    spans = with_extents(new_zone_reports).unionByName(
        sessions, allowMissingColumns=True
    )
    return sessionize(spans, VEHICLE_ON_ROAD, zone.gap_s, EXTENT_AGGREGATES)


def filter_complete_passes(
    sessions: DataFrame, first_seg: Column | int, last_seg: Column | int
) -> DataFrame:
    """Return the sessions that are passes, adding the unrounded speed as `mph` and the rounded speed as `avg_spd`."""
    speed = enforced_mph(
        wide("pos_max") - F.col("pos_min"), wide("time2") - F.col("time1")
    )
    is_complete = (
        (F.col("seg_min") == first_seg)
        & (F.col("seg_max") == last_seg)
        & (F.col("time1") < F.col("time2"))
    )
    return sessions.filter(is_complete).withColumns(
        {"mph": speed, "avg_spd": round_fine_speed(speed)}
    )


def exceeds_avg_limit(avg_limit: Column | float) -> Column:
    """Check whether a pass exceeds the limit. Uses the unrounded speed, so a fine's `avg_spd` can equal the limit."""
    return F.col("mph") > avg_limit


def filter_fined_passes(sessions: DataFrame, zone: ZoneRule = ZoneRule()) -> DataFrame:
    """Return the sessions that incur a fine, keeping all columns. Supports batch and streaming."""
    return filter_complete_passes(sessions, zone.first_seg, zone.last_seg).filter(
        exceeds_avg_limit(zone.avg_limit)
    )


def detect_zone_passes(reports: DataFrame, zone: ZoneRule = ZoneRule()) -> DataFrame:
    """Return every complete pass through the zone, whether or not it is fined."""
    return filter_complete_passes(
        build_zone_sessions(reports, zone), zone.first_seg, zone.last_seg
    )


def avg_speed_fines(reports: DataFrame, zone: ZoneRule = ZoneRule()) -> DataFrame:
    """Return one fine per pass that exceeds the zone's average-speed limit."""
    return filter_fined_passes(build_zone_sessions(reports, zone), zone).select(
        *AVG_FINE_COLUMNS
    )


def compare_zone_pass_speeds(reports: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Return every pass with its `fined` flag, maximum reported speed and number of radar fines."""
    zone = rules.zone
    spans = with_extents(filter_zone_reports(reports, zone)).withColumns(
        {
            "max_spd": F.col("spd"),
            "radar_fines": indicator(is_speeding(rules.speed_limit)),
        }
    )
    sessions = sessionize(
        spans,
        VEHICLE_ON_ROAD,
        zone.gap_s,
        {**EXTENT_AGGREGATES, "max_spd": F.max, "radar_fines": F.sum},
    )
    return filter_complete_passes(sessions, zone.first_seg, zone.last_seg).select(
        *AVG_FINE_COLUMNS,
        exceeds_avg_limit(zone.avg_limit).alias("fined"),
        "max_spd",
        "radar_fines",
    )

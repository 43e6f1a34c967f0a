"""Average-speed enforcement for a table of zones, each with its own segment range, limit and session gap.

Overlapping zones are evaluated independently. Zones without a positive gap produce no passes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.detectors.zone import (
    AVG_FINE_COLUMNS,
    EXTENT_AGGREGATES,
    filter_complete_passes,
    exceeds_avg_limit,
    with_extents,
)
from milepost.functions.columns import all_not_null
from milepost.operators.joins import MAX_BROADCAST_ROWS
from milepost.operators.sessions import sessionize
from milepost.operators.stretches import covers, build_stretch_index
from milepost.schema import SPOT, VEHICLE_ON_ROAD

_ZONE_CONFIG_COLUMNS = ("zone_id", "first_seg", "last_seg", "avg_limit", "gap_s")
VEHICLE_IN_ZONE = (*VEHICLE_ON_ROAD, *_ZONE_CONFIG_COLUMNS)


def multi_zone_fines(
    reports: DataFrame, zones: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Compute the fines for all zones in a single scan of the reports."""
    zone_reports = join_reports_to_zones(reports, zones, max_broadcast_rows)
    return select_fines_per_zone(
        sessionize(
            with_extents(zone_reports),
            VEHICLE_IN_ZONE,
            F.col("gap_s"),
            EXTENT_AGGREGATES,
        )
    )


def join_reports_to_zones(
    reports: DataFrame, zones: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Return one row per report and matching zone, with the zone's config columns. Supports batch and streaming."""
    zone_index = build_stretch_index(
        zones.filter(F.col("gap_s") > 0), max_broadcast_rows
    )
    located_reports = reports.filter(all_not_null(*SPOT)).alias("report")
    return located_reports.join(
        zone_index.alias("zone"), covers("zone", "report")
    ).select("report.*", *_ZONE_CONFIG_COLUMNS)


def select_fines_per_zone(sessions: DataFrame) -> DataFrame:
    """Return the fines for sessions that include their zone's config columns. Supports batch and streaming."""
    passes = filter_complete_passes(sessions, F.col("first_seg"), F.col("last_seg"))
    return passes.filter(exceeds_avg_limit(F.col("avg_limit"))).select(
        "zone_id", *AVG_FINE_COLUMNS
    )

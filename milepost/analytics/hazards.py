"""Hazard warnings for vehicles approaching an active accident alert."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.detectors.stops import is_moving
from milepost.functions.clock import MINUTE_S
from milepost.functions.columns import bucket, buckets_between, all_not_null, wide
from milepost.operators.joins import skew_join, broadcast_if_small
from milepost.operators.proximity import neighbour_ahead, with_neighbours
from milepost.operators.sessions import as_span, sessionize
from milepost.rules import WarningRule
from milepost.schema import EAST, ROAD, WEST


def build_hazard_intervals(
    alerts: DataFrame, rule: WarningRule = WarningRule()
) -> DataFrame:
    """Return the intervals (`first_s` to `last_s`, inclusive) during which a road position has an active alert."""
    location_cols = [*ROAD, "pos"]
    return sessionize(
        alerts.select(*location_cols, *as_span("time2")), location_cols, rule.live_s, {}
    ).select(
        *location_cols,
        F.col("time1").alias("first_s"),
        (wide("time2") + rule.live_s).alias("last_s")
    )


def generate_accident_warnings(
    reports: DataFrame, hazards: DataFrame, rule: WarningRule = WarningRule()
) -> DataFrame:
    """Return one warning per moving report with an active hazard ahead, including the distance to the nearest one."""
    columns = ["report_id", "time_s", "vid", *ROAD, "pos"]
    moving_reports = reports.filter(
        is_moving() & F.col("dir").isin(EAST, WEST) & all_not_null("xway", "pos")
    ).select(*columns)
    candidates = _prefilter_near_hazards(moving_reports, hazards, rule.reach_m)
    return (
        with_neighbours(
            candidates, hazards.withColumn("label", F.lit(0)), ROAD, rule.reach_m
        )
        .select(*columns, neighbour_ahead()["distance_m"].alias("distance_m"))
        .filter(all_not_null("distance_m"))
        .distinct()
    )


def _prefilter_near_hazards(
    moving_reports: DataFrame, hazards: DataFrame, reach_m: int
) -> DataFrame:
    """Semi-join on a coarse position/time grid before the exact search, since most reports are far from any hazard."""
    range_start_m = wide("pos") - F.when(F.col("dir") == EAST, reach_m).otherwise(0)
    hazard_cells = (
        hazards.withColumn(
            "stretch",
            F.explode(buckets_between(range_start_m, range_start_m + reach_m, reach_m)),
        )
        .withColumn(
            "minute",
            F.explode(buckets_between(F.col("first_s"), F.col("last_s"), MINUTE_S)),
        )
        .select(*ROAD, "stretch", "minute")
    )
    bucketed_reports = moving_reports.withColumns(
        {"stretch": bucket("pos", reach_m), "minute": bucket("time_s", MINUTE_S)}
    )
    return skew_join(
        bucketed_reports,
        broadcast_if_small(hazard_cells),
        hazard_cells.columns,
        "left_semi",
    )

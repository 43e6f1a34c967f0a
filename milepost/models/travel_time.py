"""Predict a vehicle's travel time through the controlled zone at the moment it enters.

The baseline is the time needed to cover the rest of the zone at the entry speed. A regression tree groups
passes by entry speed, time of day and recent traffic, and the baseline is scaled by the median correction
factor of each leaf. A mean would be skewed by the few passes that end in a standstill.
"""

from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.detectors.zone import (
    EXTENT_AGGREGATES,
    filter_complete_passes,
    with_extents,
    filter_zone_reports,
)
from milepost.functions.clock import DAY_S
from milepost.functions.columns import bucket, wide
from milepost.functions.speed import MPH_PER_M_PER_S, plausible_moving_speed
from milepost.models.features import feature_vector, sort_deterministically
from milepost.operators.joins import skew_join
from milepost.operators.percentiles import summarize_distribution
from milepost.operators.sessions import sessionize
from milepost.rules import JAM_MPH, TRAFFIC_WINDOW_S, ZoneRule
from milepost.schema import (
    ROAD,
    SEGMENT_M,
    TIME_ORDER,
    UNCONFIGURED_VID,
    VEHICLE_ON_ROAD,
)
from milepost.sources.scratch import materialize

_TREE_DEPTH = 5
_PASSES_PER_SITUATION = 60
_RECENT_WINDOWS = 2
# Lower bound on the baseline speed: a vehicle that enters very slowly does not stay that slow for the whole zone.
_MIN_CROSSING_MPH = 30


def predict_travel_times(
    reports: DataFrame, train_before_s: int, zone: ZoneRule = ZoneRule()
) -> DataFrame:
    """Train on passes that end before `train_before_s` and predict those that start at or after it."""
    features = [
        *map(F.col, ["entry_spd", "ahead_m", "recent_spd", "recent_jam_share"]),
        F.pmod("time1", F.lit(DAY_S)),
        F.col("vid") == UNCONFIGURED_VID,
    ]
    baseline_spd = F.greatest(
        F.coalesce("entry_spd", "recent_spd", F.lit(zone.avg_limit)),
        F.lit(_MIN_CROSSING_MPH),
    )
    baseline_s = F.col("ahead_m") * MPH_PER_M_PER_S / baseline_spd
    passes = materialize(pass_features(reports, zone), "passes").withColumn(
        "features", feature_vector(features)
    )
    train_df = passes.filter(F.col("time2") < train_before_s).withColumn(
        "label", F.log(F.col("actual_s") / baseline_s)
    )
    test_df = _with_median_correction(
        passes.filter(F.col("time1") >= train_before_s), train_df
    )
    return test_df.select(
        *VEHICLE_ON_ROAD,
        "time1",
        "actual_s",
        (baseline_s * F.exp("correction")).alias("predicted_s"),
    )


def pass_features(reports: DataFrame, zone: ZoneRule = ZoneRule()) -> DataFrame:
    """Return each complete pass with its `time2`, its `actual_s` and the features available at entry time."""
    zone_reports = filter_zone_reports(reports, zone)
    spans = with_extents(zone_reports).withColumn(
        "entry", F.struct(*TIME_ORDER, "pos", plausible_moving_speed().alias("spd"))
    )
    sessions = sessionize(
        spans, VEHICLE_ON_ROAD, zone.gap_s, {**EXTENT_AGGREGATES, "entry": F.min}
    )
    passes = filter_complete_passes(sessions, zone.first_seg, zone.last_seg)
    passes = passes.withColumn("window", bucket("time1", TRAFFIC_WINDOW_S))

    west_end = zone.first_seg * SEGMENT_M
    east_end = (zone.last_seg + 1) * SEGMENT_M
    remaining_m = F.greatest(wide("entry.pos") - west_end, east_end - wide("entry.pos"))
    return skew_join(
        passes, _recent_traffic(zone_reports), [*ROAD, "window"], "left"
    ).select(
        *VEHICLE_ON_ROAD,
        "time1",
        "time2",
        (wide("time2") - F.col("time1")).alias("actual_s"),
        F.col("entry.spd").alias("entry_spd"),
        F.least(remaining_m, F.lit(east_end - west_end)).alias("ahead_m"),
        "recent_spd",
        "recent_jam_share",
    )


def _recent_traffic(zone_reports: DataFrame) -> DataFrame:
    """For each road and window, aggregate the traffic of the preceding `_RECENT_WINDOWS` completed windows."""
    window_stats = zone_reports.groupBy(
        *ROAD, bucket("time_s", TRAFFIC_WINDOW_S).alias("window")
    ).agg(
        F.count("*").alias("n"),
        F.count_if(F.col("spd").between(0, JAM_MPH - 1)).alias("n_jammed"),
        F.count(plausible_moving_speed()).alias("n_moving"),
        F.sum(plausible_moving_speed()).alias("total_spd"),
    )
    return (
        window_stats.withColumn(
            "window",
            F.explode(
                F.sequence(F.col("window") + 1, F.col("window") + _RECENT_WINDOWS)
            ),
        )
        .groupBy(*ROAD, "window")
        .agg(
            F.try_divide(F.sum("total_spd"), F.sum("n_moving")).alias("recent_spd"),
            (F.sum("n_jammed") / F.sum("n")).alias("recent_jam_share"),
        )
    )


def _with_median_correction(passes: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add `correction`: the median `label` of the training passes in the same leaf, or 0 without training data."""
    if train_df.isEmpty():
        return passes.withColumn("correction", F.lit(0.0))
    tree = DecisionTreeRegressor(
        maxDepth=_TREE_DEPTH, minInstancesPerNode=_PASSES_PER_SITUATION, seed=0
    )
    model = tree.setLeafCol("situation").fit(
        sort_deterministically(train_df, [*VEHICLE_ON_ROAD, "time1"])
    )
    leaf_stats = summarize_distribution(
        model.transform(train_df),
        ["situation"],
        F.round(1000 * F.col("label")),
        {"median": 0.5},
    )
    # Safe to broadcast: one row per leaf, so at most 2 ** _TREE_DEPTH rows.
    corrections = F.broadcast(
        leaf_stats.select("situation", (F.col("median") / 1000).alias("correction"))
    )
    return model.transform(passes).join(corrections, "situation")

"""Anomaly scoring for unusually slow segments, to detect incidents that involve no stopped vehicles."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.detectors.stops import is_stopped
from milepost.functions.clock import day_no, hour_of_day, window_start
from milepost.functions.columns import all_not_null
from milepost.functions.speed import plausible_moving_speed
from milepost.rules import TRAFFIC_WINDOW_S
from milepost.schema import SEGMENT
from milepost.sources.scratch import materialize

# Weight of the network-wide prior for the same hour, measured in windows of the segment's own history.
_PRIOR_WINDOWS = 3
# Floor on the standard deviation: differences of a few mph are noise, even on a low-variance segment.
_MIN_SD_MPH = 3.0


def traffic_anomaly_scores(
    reports_df: DataFrame,
    window_s: int = TRAFFIC_WINDOW_S,
    threshold: float = 2.5,
    min_reports: int = 4,
) -> DataFrame:
    """Score each segment and window with moving traffic against the segment's baseline speed for that hour of day.

    `usual_spd` and `usual_sd` are estimated from the other days, so a long incident cannot skew its own baseline.
    Segments with little history are shrunk toward the network-wide prior for that hour. `score` is the number of
    standard deviations by which `mean_spd` is below the baseline. A window is `anomalous` if its score reaches
    `threshold` and it has at least `min_reports` moving reports. If `n_stopped` is also 0, the accident reporter
    cannot have detected the incident.
    """
    window_stats_df = (
        reports_df.filter(all_not_null(*SEGMENT))
        .groupBy(*SEGMENT, window_start("time_s", window_s).alias("window_s"))
        .agg(
            F.count(plausible_moving_speed()).alias("n_moving"),
            F.count_if(is_stopped()).alias("n_stopped"),
            F.avg(plausible_moving_speed()).alias("mean_spd"),
        )
        .filter(all_not_null("mean_spd"))
    )
    with_hour_df = materialize(window_stats_df, "cells").withColumn(
        "hour_no", hour_of_day("window_s")
    )
    # One row per hour of the day, so it is small enough to broadcast.
    priors_df = with_hour_df.groupBy("hour_no").agg(
        F.avg("mean_spd").alias("prior"), F.var_pop("mean_spd").alias("prior_var")
    )

    hour_window = Window.partitionBy(*SEGMENT, "hour_no")
    day_hour_window = Window.partitionBy(*SEGMENT, "hour_no", day_no("window_s"))

    def sum_over_other_days(value: Column) -> Column:
        return F.sum(value).over(hour_window) - F.sum(value).over(day_hour_window)

    residual = F.col("mean_spd") - F.col("prior")
    total_weight = sum_over_other_days(F.lit(1)) + _PRIOR_WINDOWS
    mean_residual = sum_over_other_days(residual) / total_weight
    variance = (
        sum_over_other_days(residual * residual) + _PRIOR_WINDOWS * F.col("prior_var")
    ) / total_weight - mean_residual * mean_residual
    return (
        with_hour_df.join(F.broadcast(priors_df), "hour_no")
        .select(
            *window_stats_df.columns,
            (F.col("prior") + mean_residual).alias("usual_spd"),
            F.sqrt(F.greatest(variance, F.lit(_MIN_SD_MPH**2))).alias("usual_sd"),
        )
        .withColumn(
            "score", (F.col("usual_spd") - F.col("mean_spd")) / F.col("usual_sd")
        )
        .withColumn(
            "anomalous",
            (F.col("score") >= threshold) & (F.col("n_moving") >= min_reports),
        )
    )

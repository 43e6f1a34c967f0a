"""Classify stops as crashes, breakdowns or queues, which the accident rule does not distinguish.

A crash is an abrupt stop from high speed in a travel lane, a breakdown is a gradual stop on the shoulder, and a
queue is a short stop in slow traffic. A random forest is trained on the causes recorded in the patrol log.
"""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.detectors.stops import is_stopped
from milepost.functions.columns import build_aggregates, indicator, wide
from milepost.functions.speed import plausible_moving_speed
from milepost.models.features import feature_vector, sort_deterministically
from milepost.operators.timeline import aggregate_within_periods
from milepost.schema import SEGMENT, SHOULDER_LANE
from milepost.sources.scratch import materialize

# The first cause is the default prediction when there is no training data.
CAUSES = ["queue", "crash", "breakdown"]

_VEHICLE_HORIZON_S = 600
_TRAFFIC_HORIZON_S = 300


def classify_stops(
    patrol_log: DataFrame, reports: DataFrame, train_before_s: int
) -> DataFrame:
    """Train on the labelled entries before `train_before_s` and return a `predicted` cause for all other entries."""
    features_df = stop_features(patrol_log, reports)
    entries = materialize(
        patrol_log.select("log_id", "time_s", "cause").join(features_df, "log_id"),
        "stops",
    )
    entries = entries.withColumn(
        "features", feature_vector(map(F.col, features_df.drop("log_id").columns))
    )
    train_df = entries.filter(
        (F.col("time_s") < train_before_s) & F.col("cause").isin(CAUSES)
    )
    test_df = entries.filter(F.col("time_s") >= train_before_s)

    if train_df.isEmpty():
        return test_df.select("log_id", "cause", F.lit(CAUSES[0]).alias("predicted"))
    classifier = RandomForestClassifier(
        numTrees=40, maxDepth=6, minInstancesPerNode=2, seed=0
    )
    labelled_df = train_df.withColumn(
        "label", F.array_position(F.lit(CAUSES), F.col("cause")) - 1
    )
    model = classifier.fit(sort_deterministically(labelled_df, ["log_id"]))
    predicted_cause = F.get(F.lit(CAUSES), F.col("prediction").cast("int"))
    return model.transform(test_df).select(
        "log_id", "cause", predicted_cause.alias("predicted")
    )


def stop_features(patrol_log: DataFrame, reports: DataFrame) -> DataFrame:
    """Compute vehicle and surrounding traffic features per `log_id`. Features with no supporting reports are null."""
    return _vehicle_features(patrol_log, reports).join(
        _traffic_features(patrol_log, reports), "log_id"
    )


def _vehicle_features(patrol_log: DataFrame, reports: DataFrame) -> DataFrame:
    is_before = F.col("before")
    periods = patrol_log.select(
        "log_id",
        "vid",
        "xway",
        "time_s",
        F.explode(F.lit([True, False])).alias("before"),
    )
    periods = periods.withColumns(
        {
            "first_s": wide("time_s")
            + F.when(is_before, -_VEHICLE_HORIZON_S).otherwise(1),
            "last_s": wide("time_s")
            + F.when(is_before, 0).otherwise(_VEHICLE_HORIZON_S),
        }
    )
    stopped_at = F.when(is_stopped(), wide("time_s"))
    movement = F.when(plausible_moving_speed().isNotNull(), F.struct("time_s", "spd"))
    events = reports.withColumns(
        {
            "n_stopped": indicator(is_stopped()),
            "n_shoulder": indicator(is_stopped() & (F.col("lane") == SHOULDER_LANE)),
            "stop_began_s": stopped_at,
            "stop_ended_s": stopped_at,
            "first_move": movement,
            "last_move": movement,
        }
    )
    stop_aggs = {
        "n_stopped": F.sum,
        "n_shoulder": F.sum,
        "stop_began_s": F.min,
        "stop_ended_s": F.max,
    }
    return (
        aggregate_within_periods(
            periods,
            events,
            ["vid", "xway"],
            {**stop_aggs, "first_move": F.min, "last_move": F.max},
        )
        .groupBy("log_id")
        .agg(
            *build_aggregates(stop_aggs),
            F.max(F.when(is_before, F.col("last_move.spd"))).alias("spd_before"),
            F.max(F.when(~is_before, F.col("first_move.spd"))).alias("spd_after"),
        )
        .select(
            "log_id",
            "spd_before",
            "spd_after",
            (F.col("stop_ended_s") - F.col("stop_began_s")).alias("stopped_s"),
            F.try_divide("n_shoulder", "n_stopped").alias("shoulder_share"),
        )
    )


def _traffic_features(patrol_log: DataFrame, reports: DataFrame) -> DataFrame:
    periods = patrol_log.select(
        "log_id",
        *SEGMENT,
        (wide("time_s") - _TRAFFIC_HORIZON_S).alias("first_s"),
        (wide("time_s") + _TRAFFIC_HORIZON_S).alias("last_s"),
    )
    metrics = {
        "n_stopped": indicator(is_stopped()),
        "n_shoulder": indicator(is_stopped() & (F.col("lane") == SHOULDER_LANE)),
        "n_moving": indicator(plausible_moving_speed().isNotNull()),
        "total_spd": plausible_moving_speed(),
    }
    return aggregate_within_periods(
        periods, reports.withColumns(metrics), SEGMENT, dict.fromkeys(metrics, F.sum)
    ).select(
        "log_id",
        F.try_divide("total_spd", "n_moving").alias("traffic_spd"),
        F.try_divide("n_stopped", F.col("n_stopped") + F.col("n_moving")).alias(
            "traffic_stopped_share"
        ),
        F.try_divide("n_shoulder", "n_stopped").alias("traffic_shoulder_share"),
    )

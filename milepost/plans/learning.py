"""Machine learning queries. Predictive models are trained on the first two days and applied to the rest."""

from pyspark.sql import DataFrame, SparkSession

from milepost.functions.clock import DAY_S
from milepost.models import anomalies
from milepost.models.driving_styles import cluster_driving_styles, speed_profiles
from milepost.models.stop_causes import classify_stops
from milepost.models.tracks import avg_speed_fines_per_car, with_tracks
from milepost.models.travel_time import predict_travel_times
from milepost.sources.tables import read_reports, read_table

TRAIN_BEFORE_S = 2 * DAY_S


def stop_cause_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each patrol log entry after the training period as a crash, breakdown or queue."""
    return classify_stops(
        read_table(spark, data_dir, "patrol_log"),
        read_reports(spark, data_dir),
        TRAIN_BEFORE_S,
    )


def zone_travel_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict, at zone entry, the travel time of each crossing after the training period."""
    return predict_travel_times(read_reports(spark, data_dir), TRAIN_BEFORE_S)


def driver_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vehicles into four driving styles by speed profile."""
    return cluster_driving_styles(speed_profiles(read_reports(spark, data_dir)))


def traffic_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each segment's slowdown per five-minute window against its baseline speed for that hour."""
    return anomalies.traffic_anomaly_scores(read_reports(spark, data_dir))


def shared_id_track_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each report to a per-car track to distinguish cars that share a vehicle id."""
    return with_tracks(read_reports(spark, data_dir))


def untangled_avg_speed_fines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average-speed fines per car rather than per vehicle id, after splitting shared ids into tracks."""
    return avg_speed_fines_per_car(with_tracks(read_reports(spark, data_dir)))

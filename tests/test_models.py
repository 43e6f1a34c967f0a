"""Tests for model quality on held-out data and for data leakage."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from milepost.detectors import avg_speed_fines
from milepost.detectors.zone import detect_zone_passes
from milepost.functions.speed import MPH_PER_M_PER_S
from milepost.models.anomalies import traffic_anomaly_scores
from milepost.models.driving_styles import cluster_driving_styles, speed_profiles
from milepost.models.stop_causes import CAUSES, classify_stops
from milepost.models.tracks import avg_speed_fines_per_car, with_tracks
from milepost.models.travel_time import pass_features, predict_travel_times
from milepost.plans import learning
from milepost.plans.learning import TRAIN_BEFORE_S
from milepost.sources.tables import read_reports, read_table
from tests.support import (
    assert_rows,
    connect_duckdb,
    make_speeding_crossing,
    make_report,
    make_standstill,
    table,
)


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.1")


def make_trip_reports(start_s, start_pos, spd, num_reports, **overrides):
    step_m = 30 * spd / MPH_PER_M_PER_S
    return [
        make_report(
            start_s + 30 * step,
            spd=spd,
            pos=int(start_pos + step_m * step),
            **overrides,
        )
        for step in range(num_reports)
    ]


def test_stop_classifier_beats_majority_baseline_without_label_leakage(spark, data_dir):
    log = read_table(spark, data_dir, "patrol_log")
    mislabeled_log = log.withColumn(
        "cause", F.when(log.time_s < TRAIN_BEFORE_S, log.cause).otherwise("crash")
    )
    predictions = (
        classify_stops(mislabeled_log, read_reports(spark, data_dir), TRAIN_BEFORE_S)
        .toPandas()
        .set_index("log_id")
    )
    reference_predictions = learning.stop_cause_classifier(spark, data_dir)
    assert_rows(
        reference_predictions.select("log_id", "predicted"),
        predictions.predicted.items(),
    )

    entries = log.toPandas().set_index("log_id")
    train = entries[entries.time_s < TRAIN_BEFORE_S]
    holdout = entries[entries.time_s >= TRAIN_BEFORE_S]
    assert sorted(predictions.index) == sorted(holdout.index)
    assert set(predictions.predicted) == set(CAUSES)
    labels = holdout.cause.dropna()
    assert (predictions.predicted[labels.index] == labels).mean() >= (
        labels == train.cause.mode()[0]
    ).mean() + 0.25


def test_stop_classifier_handles_separable_stops_and_entries_without_reports(spark):
    profiles_by_cause = {
        "crash": (80, 1, 12),
        "breakdown": (30, 4, 12),
        "queue": (15, 1, 3),
    }
    reports, log = [], []
    for vid in range(45):
        cause, start_s = CAUSES[vid % 3], 5000 * vid
        spd, lane, num_reports = profiles_by_cause[cause]
        stop = make_standstill(
            range(start_s, start_s + 30 * num_reports, 30), vid, lane=lane
        )
        reports += [
            make_report(start_s - 30, vid, spd=spd),
            make_report(start_s - 5, vid, spd=255),
            *stop,
            stop[0],
        ]
        log.append((vid, start_s + 30, vid, 0, 0, 0, cause, None))
    log += [
        (100, 0, None, 0, None, None, "Crash", None),
        (101, 10**6, None, 77, None, None, None, None),
    ]

    predictions = classify_stops(
        table(spark, log, "patrol_log"), table(spark, reports), train_before_s=5000 * 39
    )
    predicted = {row.log_id: row.predicted for row in predictions.collect()}
    assert predicted.pop(101) in CAUSES
    assert predicted == {vid: CAUSES[vid % 3] for vid in range(39, 45)}


@pytest.mark.parametrize(
    ("earlier_passes", "expected_s"), [(0, 21_960 * MPH_PER_M_PER_S / 50), (5, 100)]
)
def test_constant_speed_baseline_is_corrected_only_by_passes_before_cutoff(
    spark, earlier_passes, expected_s
):
    train_reports = [
        row for vid in range(earlier_passes) for row in make_speeding_crossing(0, vid)
    ]
    unfinished_pass = make_speeding_crossing(990, vid=7, seconds=10)
    reports = table(
        spark,
        train_reports * 2
        + unfinished_pass
        + make_speeding_crossing(1000, vid=8)
        + [make_report(1000, vid=8, pos=None)],
    )
    (prediction,) = predict_travel_times(reports, train_before_s=1000).collect()
    assert (prediction.vid, prediction.predicted_s) == (
        8,
        pytest.approx(expected_s, rel=1e-3),
    )


def test_travel_time_model_beats_median_baseline(spark, data_dir):
    predictions = learning.zone_travel_time_model(spark, data_dir).toPandas()
    passes = detect_zone_passes(read_reports(spark, data_dir)).toPandas()
    baseline_s = (passes.time2 - passes.time1)[passes.time2 < TRAIN_BEFORE_S].median()
    assert len(predictions) == (passes.time1 >= TRAIN_BEFORE_S).sum()
    assert (np.isfinite(predictions.predicted_s) & (predictions.predicted_s > 0)).all()
    median_abs_error = (predictions.predicted_s - predictions.actual_s).abs().median()
    assert median_abs_error <= 0.4 * (baseline_s - predictions.actual_s).abs().median()


def test_travel_time_features_ignore_reports_after_zone_entry(spark):
    def compute_features(later_spd):
        crossing = make_trip_reports(1000, 275_000, 60, 30)
        lead_vehicle = make_trip_reports(0, 275_000, 20, 60, vid=2)
        reports = [
            row | {"spd": later_spd} if row["time_s"] > 1000 else row
            for row in crossing + lead_vehicle
        ]
        return pass_features(table(spark, reports)).collect()

    (features,) = compute_features(later_spd=5)
    assert (features.entry_spd, features.recent_spd) == (60, 20)
    assert compute_features(later_spd=140) == [features]


def test_driving_style_clusters_explain_most_of_the_variance(spark, data_dir):
    styles = (
        learning.driver_style_clusters(spark, data_dir)
        .toPandas()
        .set_index("vid")
        .sort_index()
    )
    profiles = styles.drop(columns="cluster_no")
    expected = connect_duckdb(data_dir).execute("""
        SELECT vid, avg(spd), stddev_pop(spd), avg((spd > 90)::INT) FROM position_reports
        WHERE spd BETWEEN 1 AND 150 GROUP BY vid HAVING count(*) >= 20 ORDER BY vid
        """)
    np.testing.assert_allclose(profiles.reset_index(), expected.df(), rtol=1e-9)

    scaled = (profiles - profiles.mean()) / profiles.std(ddof=0)
    residuals = scaled - scaled.groupby(styles.cluster_no).transform("mean")
    assert (residuals**2).to_numpy().sum() <= 0.3 * scaled.size
    assert list(styles.groupby("cluster_no").mean_spd.mean().sort_values().index) == [
        0,
        1,
        2,
        3,
    ]


@pytest.mark.parametrize(
    ("speeds", "styles"), [([60, 60], [0, 0]), ([50, 80, 50], [0, 1, 0])]
)
def test_cluster_count_is_capped_by_distinct_profiles(spark, speeds, styles):
    reports = [
        row
        for vid, spd in enumerate(speeds)
        for row in make_trip_reports(0, 0, spd, 20, vid=vid)
    ]
    assert_rows(
        cluster_driving_styles(speed_profiles(table(spark, reports))).select(
            "vid", "cluster_no"
        ),
        enumerate(styles),
    )


def test_anomaly_scores_flag_incident_but_not_daily_rush_hour(spark):
    rng = random.Random(3)
    incident_cells = {(3, 2 * 86_400 + 3600 + 300 * window) for window in range(6)}
    reports = []
    for day in range(3):
        for window_s in range(day * 86_400, day * 86_400 + 7200, 300):
            for seg in range(8):
                is_slow = (seg, window_s) in incident_cells or (
                    seg == 0 and window_s % 86_400 < 3600
                )
                spd = (25 if is_slow else 65) + rng.randint(-4, 4)
                reports += [
                    make_report(window_s + vid, vid, spd=spd, seg=seg)
                    for vid in range(4)
                ]
    reports += [
        make_report(0, spd=255, seg=1),
        make_report(0, spd=None, seg=1),
        make_report(0, seg=None),
        make_report(0, spd=0, seg=50),
    ]
    scores = traffic_anomaly_scores(table(spark, reports))
    assert scores.dropna().count() == 3 * 24 * 8
    assert_rows(scores.where("anomalous").select("seg", "window_s"), incident_cells)


def test_baseline_speed_is_weighted_mean_of_other_days_and_network_prior(spark):
    speeds = np.random.default_rng(5).integers(10, 100, size=(4, 3))
    reports = [
        make_report(86_400 * (day - 1), spd=int(spd), seg=seg)
        for (seg, day), spd in np.ndenumerate(speeds)
    ]
    scores = traffic_anomaly_scores(table(spark, reports * 2)).collect()
    assert len(scores) == speeds.size
    for cell in scores:
        other_days = np.delete(speeds[cell.seg], cell.window_s // 86_400 + 1)
        samples = np.concatenate([other_days, speeds.ravel()])
        weights = [1] * len(other_days) + [3 / speeds.size] * speeds.size
        baseline_spd = np.average(samples, weights=weights)
        stddev = np.sqrt(np.average((samples - baseline_spd) ** 2, weights=weights))
        assert (cell.usual_spd, cell.score) == pytest.approx(
            (baseline_spd, (baseline_spd - cell.mean_spd) / stddev)
        )


def test_tracking_recovers_vehicles_when_ids_are_masked(spark, data_root):
    original_df = read_reports(spark, str(data_root / "sf0.01")).where("vid <> 0")
    masked_df = original_df.withColumn("car", original_df.vid).withColumn(
        "vid", F.lit(0).cast("long")
    )
    tracked = with_tracks(masked_df).toPandas()
    assert len(tracked) == original_df.count()

    tracked = tracked.dropna(subset=["xway", "dir", "pos"]).sort_values(
        ["car", "xway", "dir", "time_s"]
    )
    tracked["trip"] = (
        ~(tracked.groupby(["car", "xway", "dir"]).time_s.diff() <= 120)
    ).cumsum()
    overlaps = tracked.groupby(["trip", "track_id"]).size()
    assert overlaps.groupby("track_id").max().sum() >= 0.98 * len(tracked)
    assert overlaps.groupby("trip").max().sum() >= 0.97 * len(tracked)


def test_tracking_fixes_false_positive_and_missed_fine_for_shared_vid(spark):
    two_slow_cars = make_trip_reports(0, 275_000, 30, 5, vid=0) + make_trip_reports(
        7, 296_000, 30, 5, vid=0
    )
    overtaken_car = make_trip_reports(5000, 275_000, 30, 60, vid=0)
    fast_car = make_trip_reports(5310, 275_000, 100, 19, vid=0)
    fast_car[4]["spd"], fast_car[7]["time_s"] = None, fast_car[7]["time_s"] + 1
    del fast_car[10:12]
    reports = table(
        spark,
        two_slow_cars
        + overtaken_car
        + fast_car * 2
        + make_trip_reports(0, 275_000, 100, 19, vid=7),
    )

    assert_rows(avg_speed_fines(reports).select("vid", "time1"), [(0, 0), (7, 0)])
    per_car_fines = avg_speed_fines_per_car(with_tracks(reports)).select(
        "vid", "time1", "track_id"
    )
    assert_rows(per_car_fines, [(0, 5310, fast_car[0]["report_id"]), (7, 0, None)])

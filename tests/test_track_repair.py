"""Boundary tests for the track repair job, using synthetic reports."""

from milepost.cli import main
from milepost.jobs.track_repair import repair_tracks
from tests.support import assert_rows, to_multiset, make_report, table, write_tables


def make_track_reports(vid, *points):
    return [make_report(time_s, vid, pos=pos) for time_s, pos in points]


def test_interpolates_only_short_gaps_with_plausible_speed(spark, tmp_path):
    too_short = make_track_reports(1, (0, 0), (44, 440))
    just_long_enough = make_track_reports(2, (0, 0), (45, -100))
    spans_hour_boundary = make_track_reports(3, (3599, 0), (3719, 12_000))
    too_long = make_track_reports(4, (0, 0), (121, 100))
    too_fast = make_track_reports(5, (0, 0), (60, 6001))
    reports = too_short + just_long_enough + spans_hour_boundary + too_long + too_fast
    tracks_df = repair_tracks(table(spark, reports), str(tmp_path))
    interpolated_df = tracks_df.filter("report_id IS NULL").select(
        "vid", "time_s", "pos"
    )
    assert_rows(
        interpolated_df,
        [(2, 30, -67), (3, 3629, 3000), (3, 3659, 6000), (3, 3689, 9000)],
    )
    assert tracks_df.count() == 14


def test_isolated_position_spike_is_quarantined_unchanged_and_interpolated(
    spark, tmp_path
):
    spike_track = make_track_reports(1, (3570, 0), (3600, 90_000), (3630, 1000))
    endpoint_outlier_track = make_track_reports(
        2, (0, 90_000), (30, 0), (60, 500), (90, 90_000)
    )
    tracks_df = repair_tracks(
        table(spark, spike_track + spike_track + endpoint_outlier_track), str(tmp_path)
    )
    assert_rows(
        tracks_df.filter("vid = 1").select("time_s", "pos"),
        [(3570, 0), (3600, 500), (3630, 1000)],
    )
    assert tracks_df.filter("vid = 2").count() == 4
    assert to_multiset(spark.read.parquet(str(tmp_path / "spikes"))) == to_multiset(
        table(spark, spike_track[1:2])
    )


def test_keeps_first_arrival_per_timestamp_and_overwrites_tracks_on_rerun(
    spark, tmp_path
):
    output_dir = str(tmp_path / "out")
    repair_tracks(table(spark, make_track_reports(9, (0, 0))), output_dir)
    delayed_report = make_report(0, pos=10, arrived_s=5)
    on_time_report = make_report(0, pos=20)
    data_dir = write_tables(
        tmp_path,
        position_reports=[
            make_report(0, pos=None),
            delayed_report,
            on_time_report,
            make_report(0, pos=30),
        ],
    )
    main(["repair-tracks", f"{data_dir}/position_reports.parquet", output_dir])
    assert_rows(
        spark.read.parquet(f"{output_dir}/tracks"),
        [(1, 0, 0, 0, 20, on_time_report["report_id"])],
    )

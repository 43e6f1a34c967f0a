"""Tests for analytics cases not covered by the SQL comparison: non-default parameters and approximate results."""

import pytest
from pyspark.sql import functions as F

from milepost.analytics.enforcement import sweep_zone_parameters
from milepost.analytics.racing import (
    group_into_convoys,
    match_convoys,
    detect_racing_groups,
)
from milepost.plans.traffic import approx_distinct_vehicles
from tests.support import (
    assert_rows,
    connect_duckdb,
    make_speeding_crossing,
    make_report,
    table,
    write_tables,
)


@pytest.mark.parametrize("pair_cost", [0, 4, 10**6])
def test_both_matching_strategies_find_same_racing_groups(spark, pair_cost):
    start_times_by_vid = {
        1: [0, 1000],
        2: [20, 1020, 2000, 3000],
        3: [2000, 3000],
        4: [2000, 3000],
        5: [0, 1041],
        6: [5000, 6000],
        7: [5000, 6000],
        8: [5000],
    }
    reports_df = table(
        spark,
        [
            row
            for vid, times in start_times_by_vid.items()
            for start_s in times
            for row in make_speeding_crossing(start_s, vid)
        ],
    )
    expected = [
        (1, 1, 1, 4),
        (2, 3, 1, 4),
        (3, 2, 1, 4),
        (4, 2, 1, 4),
        (6, 1, 6, 2),
        (7, 1, 6, 2),
    ]
    assert_rows(detect_racing_groups(reports_df, pair_cost=pair_cost), expected)


def test_match_count_scales_linearly_with_repeat_speeders(spark):
    def count_matches(n_vehicles):
        """Count matches by `joint_runs` when each vehicle has 13 fines in the same daily rush hour and races one other."""
        vid = F.col("id") % n_vehicles
        day = F.floor(F.col("id") / n_vehicles)
        time1 = (
            86_400 * day
            + F.pmod(F.xxhash64(F.floor(vid / 2), day), F.lit(7200))
            + vid % 2
        )
        duration = 400 + F.pmod(F.xxhash64(day, F.floor(vid / 2)), F.lit(400))
        columns = {
            "vid": vid,
            "xway": F.lit(0),
            "dir": F.lit(0),
            "time1": time1,
            "time2": time1 + duration,
        }
        _, runs_df = group_into_convoys(
            spark.range(13 * n_vehicles).withColumns(columns)
        )
        return dict(
            match_convoys(runs_df, within_s=20).groupBy("joint_runs").count().collect()
        )

    baseline_counts = count_matches(2000)
    doubled_counts = count_matches(4000)
    assert sum(doubled_counts.values()) == pytest.approx(
        2 * sum(baseline_counts.values()), rel=0.1
    )
    assert doubled_counts.keys() == {2}


def test_parameter_sweep_includes_settings_with_no_fines(spark):
    sweep_df = sweep_zone_parameters(
        table(spark, make_speeding_crossing(0)), gaps_s=[100, 99], avg_limits=[380, 381]
    )
    assert_rows(
        sweep_df,
        [
            (99, 380, 0, 0, 0),
            (99, 381, 0, 0, 0),
            (100, 380, 1, 1, 1),
            (100, 381, 1, 0, 0),
        ],
    )


def test_vehicle_estimates_are_within_five_percent(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    exact_counts = connect_duckdb(data_dir).execute("""
        SELECT xway, floor(time_s / 86400)::INT AS day_no, count(DISTINCT vid), count(DISTINCT vid) FILTER (spd > 90)
        FROM position_reports WHERE xway IS NOT NULL GROUP BY ROLLUP (xway, day_no)
        """)
    expected = {
        row[:2]: pytest.approx(row[2:], rel=0.05, abs=2)
        for row in exact_counts.fetchall()
    }
    assert {
        row[:2]: row[2:] for row in approx_distinct_vehicles(spark, data_dir).collect()
    } == expected


def test_rollup_counts_vehicles_once_and_defaults_speeders_to_zero(spark, tmp_path):
    reports = [
        make_report(0, spd=None),
        make_report(86_400, spd=91),
        make_report(0, vid=2, xway=None, spd=91),
    ]
    estimates_df = approx_distinct_vehicles(
        spark, write_tables(tmp_path, position_reports=reports * 2)
    )
    assert_rows(
        estimates_df, [(0, 0, 1, 0), (0, 1, 1, 1), (0, None, 1, 1), (None, None, 1, 1)]
    )

"""Boundary-condition tests for the detectors on parsed reports."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from milepost.detectors import accident_alerts, avg_speed_fines, speed_fines
from milepost.detectors.multi_zone import multi_zone_fines
from milepost.detectors.radar import detect_restricted_speed_fines
from milepost.detectors.stops import detect_accident_episodes
from milepost.detectors.wrong_way import detect_wrong_way_alerts
from milepost.functions.speed import round_fine_speed, enforced_mph
from milepost.rules import RunRule, WarningRule, ZoneRule
from tests.support import (
    INT_MAX,
    INT_MIN,
    assert_rows,
    make_speeding_crossing,
    get_executed_plan,
    make_report,
    create_session_with_settings,
    make_standstill,
    table,
)


def test_speed_fines_apply_strictly_above_limit_regardless_of_location(spark):
    reports = [
        make_report(0, spd=90),
        make_report(1, spd=None),
        make_report(2, spd=91, xway=None, pos=None),
        make_report(3, spd=255),
    ]
    assert_rows(
        speed_fines(table(spark, reports)),
        [(2, 1, None, None, 0, 91), (3, 1, 0, 0, 0, 255)],
    )


@pytest.mark.parametrize(
    "least_m",
    [15_841, 2**31],
    ids=["usual distances", "distances that a float cannot hold"],
)
def test_enforced_speed_uses_float32_division(spark, least_m):
    input_df = spark.range(200_000).selectExpr(
        f"{least_m} + id * 7 % 10560 AS m", "1 + id % 997 AS s"
    )
    result = input_df.withColumn(
        "spd", round_fine_speed(enforced_mph(F.col("m"), F.col("s")))
    ).toPandas()
    m_per_s = (result.m.astype(np.float32) / result.s.astype(np.float32)).astype(
        np.float64
    )
    assert np.array_equal(result.spd, np.floor(2.23694 * m_per_s * 1e4 + 0.5) / 1e4)
    assert not np.array_equal(
        result.spd, np.floor(2.23694 * (result.m / result.s) * 1e4 + 0.5) / 1e4
    )


def test_avg_speed_is_compared_to_limit_before_rounding(spark):
    # 17,000 m in 120 s is 316.89984... mph, which exceeds the limit but rounds down to it.
    fines = avg_speed_fines(
        table(spark, make_speeding_crossing(0, seconds=120)),
        ZoneRule(avg_limit=316.8998),
    )
    assert_rows(fines, [(0, 120, 1, 0, 0, 316.8998)])


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_extreme_values_do_not_overflow_or_divide_by_zero(spark, ansi):
    extreme_reports = [
        make_report(INT_MAX - 64, pos=INT_MIN, seg=52),
        make_report(INT_MAX, pos=INT_MAX, seg=56),
    ]
    reports = table(
        create_session_with_settings(spark, {"spark.sql.ansi.enabled": ansi}),
        extreme_reports + make_speeding_crossing(INT_MIN, seconds=0),
    )
    assert_rows(
        avg_speed_fines(reports), [(INT_MAX - 64, INT_MAX, 1, 0, 0, 150_118_502.2362)]
    )


def test_duplicate_reports_count_toward_run_length(spark):
    times_by_vid = {
        1: [0, 20, 20, 90],
        2: [0, 30, 60, 60, 90],
        3: [0, 0, 0, 0, 90, 90, 90, 90],
        4: range(3540, 3691, 30),
    }
    reports = [
        row
        for vid, times in times_by_vid.items()
        for row in make_standstill(times, vid)
    ]
    alerts = accident_alerts(table(spark, reports)).select("vid", "time1")
    assert_rows(
        alerts, [(1, 0), (3, 0), (3, 0), (3, 0), (4, 3540), (4, 3570), (4, 3600)]
    )


def test_alerts_merge_only_when_intervals_overlap(spark):
    overlapping = make_standstill([0, 10, 20, 90, 130, 140, 180], 1)
    disjoint = make_standstill([0, 10, 20, 90, 91, 130, 140, 181], 2)
    episodes = detect_accident_episodes(table(spark, overlapping + disjoint)).select(
        "vid", "start_s", "end_s", "n_alerts"
    )
    assert_rows(episodes, [(1, 0, 180, 2), (2, 0, 90, 1), (2, 91, 181, 1)])


def test_wrong_way_alert_requires_every_step_to_move_backwards(spark):
    tracks = {
        (1, 0): [900, 600, 300],
        (2, 1): [300, 600, 900],
        (3, 0): [900, 900, 300],
        (4, 1): [900, 600, 300],
    }
    reports = [
        make_report(30 * step, vid, dir=direction, pos=pos)
        for (vid, direction), positions in tracks.items()
        for step, pos in enumerate(positions)
    ]
    alerts = detect_wrong_way_alerts(
        table(spark, reports * 2), RunRule(run_length=3, span_s=60)
    )
    assert_rows(alerts.select("vid", "pos1", "pos2"), [(1, 900, 300), (2, 300, 900)])


@pytest.mark.parametrize(
    ("max_broadcast_rows", "join"), [(1000, "BroadcastHashJoin"), (0, "SortMergeJoin")]
)
class TestSegmentRangeJoins:
    def test_only_lowest_matching_limit_applies(self, spark, max_broadcast_rows, join):
        restrictions = [
            (7, 0, None, 0, 5, 0, 100, 50),
            (5, 0, 0, 0, 0, 0, 100, 50),
            (1, 0, None, INT_MIN, INT_MAX, 0, 200, 100),
        ]
        reports = [
            make_report(0, spd=51),
            make_report(0, spd=51, dir=None),
            make_report(100, spd=95),
            make_report(200, spd=95),
        ]
        fines = detect_restricted_speed_fines(
            table(spark, reports),
            table(spark, restrictions, "speed_restrictions"),
            90,
            max_broadcast_rows,
        ).select("time_s", "speed_limit", "restriction_id")
        assert_rows(fines, [(0, 50, 5), (0, 50, 7), (200, 90, None)])
        assert join in get_executed_plan(fines)

    def test_each_zone_applies_its_own_rule(self, spark, max_broadcast_rows, join):
        zones = [
            (1, 0, None, 52, 56, 60, 100),
            (2, 0, 0, 52, 56, 60, 100),
            (3, 0, 1, 52, 56, 60, 100),
            (4, 0, None, 52, 56, 60, 99),
            (5, 0, None, 52, 56, 400, 100),
            (6, 0, None, 56, 52, 60, 100),
        ]
        fines = multi_zone_fines(
            table(spark, make_speeding_crossing(0)),
            table(spark, zones, "control_zones"),
            max_broadcast_rows,
        )
        assert_rows(fines.select("zone_id"), [(1,), (2,)])
        assert join in get_executed_plan(fines)


@pytest.mark.parametrize(
    ("rule", "setting"),
    [
        (ZoneRule, {"first_seg": 57}),
        (ZoneRule, {"gap_s": 0}),
        (RunRule, {"run_length": 1}),
        (RunRule, {"span_s": 0}),
        (WarningRule, {"live_s": -1}),
        (WarningRule, {"reach_m": 0}),
    ],
)
def test_invalid_rule_settings_raise_value_error(rule, setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        rule(**setting)

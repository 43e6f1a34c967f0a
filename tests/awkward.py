"""Small synthetic tables that exercise the boundary conditions of every rule.

Times and positions are drawn from coarse grids, so ties and values exactly at a limit are common. Reports cluster
around time zero, midnights and both ends of the 32-bit range, and contain many nulls, duplicates and outliers.
"""

import random

from milepost.schema import REPORT_FIELDS, SEGMENT_M
from tests.support import (
    INT_MAX,
    INT_MIN,
    make_speeding_crossing,
    make_report,
    make_standstill,
)

_BASE_TIMES = [-900, -900, 85_500, 171_900, 200_000, INT_MIN + 100, INT_MAX - 9000]
_ROADS = [(0, 0), (0, 0), (0, 1), (0, 1), (1, 0), (2**40, 2)]
_VIDS = [0, 0, 0, *range(1, 12), -(2**63), 2**63 - 1]
_DELAYS = [0] * 12 + [1, 30, 119, 120, 121, 240, -1, -120, -121, 86_400]
_STRETCHES = [
    (52, 56),
    (52, 56),
    (53, 55),
    (54, 54),
    (56, 52),
    (INT_MIN, INT_MAX),
    (99, 10**6),
]
_CAUSES = ["crash", "breakdown", "queue", "Crash", None]

# Deliberately malformed lines, plus unusual ones that are still valid.
_EDGE_CASE_LINES = [
    "",
    " ",
    "time_s,vid,spd,xway,lane,dir,seg,pos",
    "1,2,95,4,5,6,7",
    "1,2,95,4,5,6,7,",
    "1,2,95,4,5,6,7,8 ",
    "1,2,95,4,5,6,7,8 ",
    "1,2,95,4,5,6,7,8\x85",
    '1,2,95,4,"5",6,7,8',
    "1,2,95,4,5.0,6,7,8",
    "1,2,95,4,+-5,6,7,8",
    "1,2,95,4,５,6,7,8",
    "1,2,95,4,2147483648,6,7,8",
    "1,2,95,-2147483649,x,6,7,8",
    "1,2,95," + "9" * 5000 + ",5,6,7,8",
    "1;2;95;4;5;6;7;8",
    "+1,-0,0095,-2147483648,2147483647,6,7,8,",
    "0" * 300 + '1,2,95,4,5,6,7,8,"free, text',
]


def make_edge_case_tables(seed):
    rng = random.Random(seed)
    reports = _inject_feed_faults(
        rng,
        _make_crossings(rng)
        + _make_races(rng)
        + _make_standstills(rng)
        + _make_short_drives(rng)
        + _make_near_limit_drives(),
    )
    return {
        "position_reports": reports,
        "report_lines": _make_report_lines(reports),
        "report_revisions": _revisions(rng, reports),
        "vehicle_keepers": _make_keepers(rng),
        "patrol_log": _make_patrol_log(rng),
        "control_zones": _make_zones(rng),
        "speed_restrictions": _make_restrictions(rng),
    }


def _random_time(rng):
    return rng.choice(_BASE_TIMES) + 30 * rng.randrange(50) + rng.choice([0, 0, 0, 1])


def _random_road(rng):
    return dict(zip(("xway", "dir"), rng.choice(_ROADS)))


def _make_crossings(rng):
    reports = []
    for _ in range(150):
        time_s = _random_time(rng)
        vid = rng.choice(_VIDS)
        road = _random_road(rng)
        positions = range(272_000, 303_000, rng.choice([1500, 2500, 5000]))
        for pos in reversed(positions) if road["dir"] == 1 else positions:
            reports.append(
                make_report(
                    time_s,
                    vid,
                    spd=rng.choice([10, 39, 40, 60, 90, 91, 150, 151]),
                    pos=pos,
                    **road,
                )
            )
            time_s += rng.choice([30] * 25 + [0, 60, 61, 90, 120, 120, 121, 300])
    return reports + make_speeding_crossing(INT_MAX - 100, vid=50)


def _make_races(rng):
    """Generate convoys with identical fines, borderline racing pairs, and two vehicles with many fines."""
    reports = []
    for race in range(30):
        start_s = 10_000 + 3000 * race
        road = _random_road(rng)
        for vid in [200, 201, *rng.sample(range(100, 130), 5)]:
            reports += make_speeding_crossing(
                start_s + rng.choice([0, 20, 21, 41]),
                vid,
                rng.choice([80, 100, 100]),
                **road,
            )
        for vid in range(300 + race // 3 * 10, 303 + race // 3 * 10):
            reports += make_speeding_crossing(
                start_s + rng.choice([0] * 9 + [1]) + 500 * (race >= 24), vid, **road
            )
    return reports


def _make_near_limit_drives():
    """Generate drives just under and well over the average speed limit, near the zone and past both highway ends."""
    return [
        make_report(
            50_000 + 500 * first_seg + 120 * step,
            vid,
            xway=vid % 3,
            pos=first_seg * SEGMENT_M + step_m * step,
        )
        for vid, step_m in enumerate([3218, 3219, 4000, 5280, 5280, 7000], start=500)
        for first_seg in [(-2, 44, 94), (56, 1)][vid % 2]
        for step in range(9)
    ]


def _random_stop_position(rng):
    return 283_000 + 250 * rng.randrange(24) + rng.choice([0, 0, 0, 1])


def _make_standstills(rng):
    reports = []
    for _ in range(260):
        times = [_random_time(rng)]
        for _ in range(rng.choice([2, 3, 3, 6, 14])):
            times.append(times[-1] + rng.choice([30] * 20 + [0, 10, 60, 90]))
        pos = rng.choice(
            [_random_stop_position(rng)] * 14 + [283_000] * 4 + [INT_MIN, INT_MAX]
        )
        reports += make_standstill(
            times,
            rng.choice(_VIDS),
            pos=pos,
            lane=rng.choice([1, 4]),
            **_random_road(rng),
        )
    return (
        reports
        + make_standstill(range(INT_MAX - 120, INT_MAX + 1, 30))
        + make_standstill(range(INT_MIN, INT_MIN + 121, 30))
    )


def _make_short_drives(rng):
    """Generate short drives near the standstills, including wrong-way drives."""
    reports = []
    for _ in range(150):
        time_s, vid, road = (
            _random_time(rng),
            rng.choice([*_VIDS, *range(20, 40)]),
            _random_road(rng),
        )
        pos, step_m = _random_stop_position(rng) + rng.choice(
            [-5280, 0, 5280]
        ), rng.choice([-3001, -3000, -250, 0, 250, 3000])
        spd = rng.choice([-1, 1, 20, 95, 255, INT_MIN, INT_MAX])
        reports += [
            make_report(
                time_s + 30 * step, vid, spd=spd, pos=pos + step_m * step, **road
            )
            for step in range(5)
        ]
    return reports


def _inject_feed_faults(rng, reports):
    """Return the reports with resends, corrupt fields, arrival delays, out-of-order IDs and duplicate rows."""
    reports = reports + [dict(row) for row in rng.sample(reports, 150)]
    ids = [
        -(2**63),
        2**63 - 1,
        *rng.sample(range(-len(reports), len(reports)), len(reports)),
    ]
    for row, report_id in zip(reports, ids):
        row["report_id"] = report_id
        row["arrived_s"] = max(
            INT_MIN, min(INT_MAX, row["time_s"] + rng.choice(_DELAYS))
        )
        if rng.random() < 0.04:
            row[rng.choice(REPORT_FIELDS[2:])] = rng.choice(
                [None, None, None, INT_MIN, INT_MAX, 53]
            )
    hot_key_report = rng.choice(
        [row for row in reports if row["spd"] == 0 and None not in row.values()]
    )
    reports += rng.sample(reports, 150) + [hot_key_report] * (len(reports) // 2)
    rng.shuffle(reports)
    return reports


def _make_report_lines(reports):
    lines = [
        ",".join(str(row[field]) for field in REPORT_FIELDS) for row in reports
    ] + _EDGE_CASE_LINES
    lines.sort(key=lambda line: line.split(",")[::-1])
    return [
        (line_id, line_id // 20 * 7 % 1009, line) for line_id, line in enumerate(lines)
    ]


def _revisions(rng, reports):
    revisions = []
    for revision_id in rng.sample(range(1000), 400):
        row = dict(
            rng.choice(reports[:500]),
            revision_id=revision_id,
            withdrawn=rng.random() < 0.3,
        )
        row["arrived_s"] = rng.choice([-5, 0, 21_600])
        row.update(
            rng.choice(
                [
                    {},
                    {"pos": 290_000},
                    {"time_s": _random_time(rng)},
                    {"dir": None},
                    {"spd": None},
                ]
            )
        )
        if rng.random() < 0.15:
            row["report_id"] = 10**9 + rng.randrange(30)
        revisions.append(row)
    return revisions + revisions[:20]


def _make_keepers(rng):
    return [
        (
            registration_id,
            rng.choice([*_VIDS[3:], 200]),
            rng.choice([None, 7, 7, 8, 9]),
            rng.choice([None, " qa-1 ", "QB‑2"]),
            rng.choice([INT_MIN, 0, 0, 10_000, _random_time(rng)]),
        )
        for registration_id in rng.sample(range(1000), 60)
    ]


def _make_patrol_log(rng):
    return [
        {
            "log_id": log_id,
            "time_s": _random_time(rng),
            "vid": rng.choice([*_VIDS, None]),
            **_random_road(rng),
            **rng.choice([{}] * 9 + [{"dir": None}]),
            "seg": rng.choice(
                [51, 52, 53, 54, 55, 56, None, INT_MAX, INT_MAX // SEGMENT_M]
            ),
            "cause": rng.choice(_CAUSES),
        }
        for log_id in range(300)
    ]


def _random_stretch(rng):
    first_seg, last_seg = rng.choice(_STRETCHES)
    return {
        "xway": _random_road(rng)["xway"],
        "dir": rng.choice([None, 0, 1]),
        "first_seg": first_seg,
        "last_seg": last_seg,
    }


def _make_zones(rng):
    gaps = [60, 120, 120, 300, 0, -1, INT_MAX]
    return [
        {
            "zone_id": zone_id,
            **_random_stretch(rng),
            "avg_limit": rng.choice([-1, 60, 120]),
            "gap_s": rng.choice(gaps),
        }
        for zone_id in range(40)
    ]


def _make_restrictions(rng):
    restrictions = []
    for restriction_id in rng.sample(range(1000), 60):
        from_s = _random_time(rng)
        period = {
            "from_s": from_s,
            "to_s": rng.choice(
                [None, from_s, from_s + 300, from_s + 300, from_s + 900]
            ),
        }
        limit = rng.choice([39, 40, 40, 60, 100])
        restrictions.append(
            {
                "restriction_id": restriction_id,
                **_random_stretch(rng),
                **period,
                "speed_limit": limit,
            }
        )
    return restrictions

"""Synthetic input tables covering each analytics query's boundary cases, with hand-computed expected rows."""

from tests.support import make_speeding_crossing, make_report, make_standstill

DAY = 86_400
MPH = 2.23694
# Average speed reported for a default `make_speeding_crossing`: 17,000 m in 100 s.
DASH_MPH = 380.2798


def make_accident_reports(start_s, vid=1, seconds=90, **overrides):
    return make_standstill(range(start_s, start_s + seconds + 1, 30), vid, **overrides)


def make_trip_reports(start_s, vid, start_m, step_m, steps, **overrides):
    return [
        make_report(start_s + 30 * step, vid, pos=start_m + step_m * step, **overrides)
        for step in range(steps + 1)
    ]


def report_quality_summary():
    boundary_report = make_report(0, spd=150, lane=4, dir=1, pos=527_999, arrived_s=120)
    invalid_reports = [
        make_report(DAY - 1, spd=151, lane=None, arrived_s=DAY + 120),
        make_report(5, seg=1, pos=5279),
    ]
    reports = [
        boundary_report,
        boundary_report,
        *invalid_reports,
        make_report(-1, xway=None, pos=-1),
    ]
    return {"position_reports": reports}, [
        (0, 0, 4, 1, 1, 1, 1, 1),
        (-1, None, 1, 0, 1, 1, 0, 0),
    ]


def approx_feed_delay():
    reports = [make_report(0, arrived_s=delay) for delay in range(1, 101)] + [
        make_report(10, xway=None, arrived_s=3)
    ]
    return {"position_reports": reports}, [
        (0, 100, 100, 95, 99, 100),
        (None, 1, -7, -7, -7, -7),
    ]


def out_of_order_audit():
    first_arrival = make_report(500, xway=1, arrived_s=3599)
    later_arrivals = [
        make_report(time_s, arrived_s=3600) for time_s in (500, 381, 380, 600)
    ]
    return {"position_reports": [*later_arrivals, *later_arrivals, first_arrival]}, [
        (0, 1, 1, 0, 0, 0),
        (1, 0, 4, 2, 1, 120),
    ]


def conflicting_reports():
    first_arrival = make_report(0, dir=1, report_id=-1, arrived_s=-5)
    conflicts = [
        make_report(0),
        make_report(0),
        make_report(0, pos=1001),
        first_arrival,
        first_arrival,
        make_report(0, xway=None, arrived_s=-9),
    ]
    return {
        "position_reports": [
            *conflicts,
            make_report(30),
            make_report(30, spd=9, lane=2),
        ]
    }, [(1, 0, 4, 3, 2, -1)]


def alerts_changed_by_repeats():
    false_negative = make_standstill([0, 30, 30, 60, 90])
    false_positive = make_standstill([0, 0, 45, 90], 2)
    unaffected = make_accident_reports(0, 3)
    expected = [(0, 90, 1, 0, 0, 0, 1000, 0, 1), (0, 90, 2, 0, 0, 0, 1000, 1, 0)]
    return {
        "position_reports": false_negative
        + false_positive
        + unaffected
        + unaffected[:1]
    }, expected


def position_jumps():
    track = [(0, 0), (30, 3000), (60, 6001), (60, 6000)]
    reports = [
        make_report(time_s, pos=pos, dir=n % 2, report_id=n - 9)
        for n, (time_s, pos) in enumerate(track)
    ]
    ignored_reports = [make_report(61, xway=1, pos=99_999), make_report(62, pos=None)]
    return {"position_reports": reports * 2 + ignored_reports}, [
        (-7, -8, 1, 0, 60, 3001, 30),
        (-6, -7, 1, 0, 60, 1, 0),
    ]


def speed_sensor_check():
    track = [
        (0, 0, 150),
        (120, 1200, 30),
        (150, 4200, 50),
        (271, 4300, 151),
        (301, 4400, 50),
        (331, 7401, 50),
    ]
    reports = [
        make_report(time_s, pos=pos, spd=spd) for time_s, pos, spd in track
    ] * 2 + make_standstill([0, 30], 2)
    return {"position_reports": reports}, [
        (1, 2, 126.0, 28 * MPH, 126 / (28 * MPH)),
        (2, 1, 0.0, 0.0, None),
    ]


def multi_vehicle_accidents():
    reports = (
        make_accident_reports(0, 5)
        + make_accident_reports(0, 4)
        + make_accident_reports(90, 1, 120)
        + make_accident_reports(211, 2)
        + make_accident_reports(0, 3, pos=1001)
    )
    return {"position_reports": reports}, [(0, 0, 0, 1000, 0, 210, 3, 4, 4)]


def speeding_before_accidents():
    approach_reports = [
        make_report(time_s, spd=spd, pos=0)
        for time_s, spd in [(399, 140), (400, 91), (999, 90), (1000, 130)]
    ]
    reports = [
        *make_accident_reports(1000),
        *approach_reports,
        make_report(500, spd=None),
        make_report(500, spd=120, dir=1),
        *make_accident_reports(0, 2),
    ]
    expected = [
        (1, 0, 0, 0, 1000, 1000, 1090, 2, 1, 91),
        (2, 0, 0, 0, 1000, 0, 90, 0, 0, None),
    ]
    return {"position_reports": reports}, expected


def accident_hotspots():
    two_accident_segment = [
        *make_accident_reports(0),
        *make_accident_reports(1000, 1, 120),
        make_report(0, 2, pos=None, seg=0),
    ]
    reports = [
        *two_accident_segment,
        *make_accident_reports(0, 3, pos=6000),
        *make_accident_reports(0, 4, pos=11_000),
        make_report(0, 5, pos=11_500),
    ]
    expected = [
        (0, 0, 0, 2, 210, 2, 1000.0, 1),
        (0, 0, 1, 1, 90, 1, 1000.0, 1),
        (0, 0, 2, 1, 90, 2, 500.0, 3),
    ]
    return {"position_reports": reports}, expected


def accident_slowdown():
    traffic_reports = [
        make_report(time_s, 9, spd=spd)
        for time_s, spd in [(-1, 70), (0, 10), (90, 21), (91, 60), (50, -1)]
    ]
    expected = [
        (1, 0, 0, 0, 1000, 0, 90, 2, 15.5, 65.0),
        (2, 0, 1, 0, 1000, 0, 90, 0, None, None),
    ]
    return {
        "position_reports": make_accident_reports(0)
        + traffic_reports
        + make_accident_reports(0, 2, dir=1)
    }, expected


def patrol_log_match():
    entries = [
        (700, 0, 1),
        (699, 0, 0),
        (1390, 0, 0),
        (1391, 0, 0),
        (1000, 0, 2),
        (1000, None, 0),
    ]
    patrol_log = [
        (n, time_s, 77, 0, direction, seg, "crash", None)
        for n, (time_s, direction, seg) in enumerate(entries)
    ]
    expected_matches = [(1, -390), (0, None), (2, 300), (1, 201), (0, None), (0, None)]
    tables = {
        "position_reports": make_accident_reports(1000)
        + make_accident_reports(1100, 2),
        "patrol_log": patrol_log,
    }
    return tables, [(n, "crash", *match) for n, match in enumerate(expected_matches)]


def accident_clusters():
    clustered_reports = (
        make_accident_reports(0, 1, pos=1500)
        + make_accident_reports(390, 2, pos=1000)
        + make_accident_reports(780, 1, pos=500)
    )
    reports = (
        clustered_reports
        + make_accident_reports(1171, 3, pos=500)
        + make_accident_reports(0, 4, pos=2001)
    )
    singleton_clusters = [
        (0, 0, 1171, 500, 1261, 500, 500, 1, 1),
        (0, 0, 0, 2001, 90, 2001, 2001, 1, 1),
    ]
    return {"position_reports": reports}, [
        (0, 0, 0, 1500, 870, 500, 1500, 3, 2),
        *singleton_clusters,
    ]


def secondary_accident_chains():
    stops = {1: (0, 5000), 2: (90, 3000), 3: (100, 2999), 4: (110, 998), 5: (0, 4999)}
    depth_and_root_by_vid = {1: (0, 1), 2: (1, 5), 3: (2, 5), 4: (0, 4), 5: (0, 5)}
    reports = [
        row
        for vid, (start_s, pos) in stops.items()
        for row in make_accident_reports(start_s, vid, pos=pos)
    ]
    expected = [
        (
            vid,
            0,
            0,
            0,
            stops[vid][1],
            stops[vid][0],
            stops[vid][0] + 90,
            depth,
            root_vid,
            *stops[root_vid][::-1],
        )
        for vid, (depth, root_vid) in depth_and_root_by_vid.items()
    ]
    return {"position_reports": reports}, expected


def speeding_episodes():
    speeds = [(0, 91), (60, 90), (120, 99), (120, 99), (240, 99), (300, 50), (361, 95)]
    reports = [make_report(time_s, spd=spd, pos=50 * time_s) for time_s, spd in speeds]
    return {"position_reports": reports}, [
        (1, 0, 0, 0, 240, 4, 99, 120, 1),
        (1, 0, 0, 361, 361, 1, 95, 361, 3),
    ]


def top_speeders():
    reports = [make_report(0, vid, spd=91) for vid in range(1, 12)] + [
        make_report(DAY - 1, 11, spd=91),
        make_report(0, 12, spd=92),
    ]
    reports += [
        make_report(DAY, 1, spd=91),
        make_report(0, 13, spd=90),
        make_report(0, 14, spd=99, xway=None),
    ]
    lower_ranked_rows = [(0, 0, vid + 2, vid, 1, 91) for vid in range(1, 9)]
    return {"position_reports": reports}, [
        (0, 0, 1, 11, 2, 91),
        (0, 0, 2, 12, 1, 92),
        *lower_ranked_rows,
        (1, 0, 1, 1, 1, 91),
    ]


def fine_evidence():
    (entry_report, exit_report), mid_zone_report = make_speeding_crossing(
        0
    ), make_report(100, spd=None, pos=290_000, report_id=-1)
    expected = [
        (
            row["report_id"],
            0,
            100,
            1,
            0,
            0,
            DASH_MPH,
            step_no,
            row["time_s"],
            row["seg"],
            row["pos"],
            row["spd"],
        )
        for step_no, row in enumerate(
            [entry_report, mid_zone_report, exit_report], start=1
        )
    ]
    return {
        "position_reports": [
            entry_report,
            exit_report,
            exit_report,
            mid_zone_report,
            make_report(50),
            make_report(221, pos=296_000),
        ]
    }, expected


def doubtful_fines():
    spurious_crossing = [
        *make_trip_reports(0, 1, 275_000, 871, 1),
        make_report(60, 1, pos=296_000),
    ]
    real_crossing = make_trip_reports(0, 2, 275_000, 1200, 20)
    real_crossing[5] = make_report(150, 2, pos=295_000)
    shared_vid_trips = make_trip_reports(0, 3, 275_000, 600, 4) + make_trip_reports(
        150, 3, 296_000, 600, 4
    )
    expected = [
        (0, 60, 1, 0, 0, 782.929, 1, 871 / 30 * MPH, False),
        (0, 600, 2, 0, 0, 89.4776, 2, 40 * MPH, True),
        (0, 270, 3, 0, 0, 193.8681, 1, 20 * MPH, False),
    ]
    clean_crossing = make_trip_reports(0, 4, 275_000, 1200, 20)
    return {
        "position_reports": spurious_crossing
        + real_crossing
        + shared_vid_trips
        + clean_crossing
    }, expected


def untangled_avg_speed_fines():
    # Two vehicles sharing a vid are on the road at once, but the second enters the zone just after the first exits.
    first_trip = make_trip_reports(0, 7, 263_000, 1200, 40, spd=89)
    second_trip = make_trip_reports(675, 7, 263_000, 1200, 40, spd=89)
    expected = [
        (300, 930, 7, 0, 0, 89.4776, first_trip[0]["report_id"]),
        (975, 1605, 7, 0, 0, 89.4776, second_trip[0]["report_id"]),
    ]
    return {"position_reports": first_trip + second_trip}, expected


def fine_notices():
    keepers = [(1, 1, 10, "OLD", -5), (3, 1, None, " new ", 0), (2, 1, 20, "TIE", 0)]
    keepers += [(4, 1, 40, "LATER", 1), (5, 2, 50, "LATER", 1)]
    expected = [
        (0, 100, 1, 0, 0, DASH_MPH, 3, None, " new "),
        (0, 100, 2, 0, 0, DASH_MPH, None, None, None),
    ]
    return {
        "position_reports": make_speeding_crossing(0) + make_speeding_crossing(0, 2),
        "vehicle_keepers": keepers,
    }, expected


def keeper_offence_summary():
    reports = [
        *make_speeding_crossing(0),
        *make_speeding_crossing(0, 2),
        make_report(999, spd=91),
        make_report(1000, spd=91),
        make_report(2000, spd=91),
        *make_speeding_crossing(0, 3),
    ]
    keepers = [(1, 1, 10, "A", 0), (2, 1, 20, "A", 1000), (3, 2, 10, "B", 0)]
    return {"position_reports": reports, "vehicle_keepers": keepers}, [
        (10, 2, 1, 2),
        (20, 1, 1, 0),
        (None, 1, 0, 1),
    ]


def repeat_offenders():
    reports = (
        make_speeding_crossing(0)
        + make_speeding_crossing(0, xway=1)
        + make_speeding_crossing(DAY)
        + make_speeding_crossing(2 * DAY + 1)
    )
    repeat_offence_rows = [
        (1, 0, 0, DAY, DAY + 100, 2, DAY),
        (1, 0, 0, 2 * DAY + 1, 2 * DAY + 101, 0, DAY + 1),
    ]
    return {"position_reports": reports}, [
        (1, 0, 0, 0, 100, 0, None),
        (1, 1, 0, 0, 100, 0, None),
        *repeat_offence_rows,
    ]


def vehicle_offence_summary():
    reports = [
        *make_speeding_crossing(0, spd=91),
        *make_accident_reports(500, seconds=120),
        make_report(0, 2, spd=None),
        make_report(0, 3, spd=99, pos=None),
    ]
    return {"position_reports": reports}, [(1, 7, 2, 1, 2, 91), (2, 1, 0, 0, 0, None)]


def highway_daily_summary():
    reports = [
        *make_speeding_crossing(DAY - 1, spd=91),
        *make_accident_reports(DAY - 30, xway=1),
        make_report(DAY, 2),
        make_report(0, 3, dir=None),
    ]
    first_day_rows = [
        (0, 0, 1, 1, 1, 1, 0),
        (0, 1, 1, 1, 0, 0, 1),
        (0, None, 2, 1, 1, 1, 1),
    ]
    second_day_rows = [
        (1, 0, 2, 2, 1, 0, 0),
        (1, 1, 3, 1, 0, 0, 0),
        (1, None, 5, 2, 1, 0, 0),
    ]
    return {"position_reports": reports}, [
        *first_day_rows,
        *second_day_rows,
        (None, None, 7, 2, 2, 1, 1),
    ]


def vehicle_trips():
    reports = [
        make_report(0, pos=6000, spd=0),
        make_report(120, pos=12_000),
        make_report(240, pos=0),
        make_report(361, pos=0),
    ]
    expected = [
        (1, 0, 0, 0, 240, 1, 0, 12_000, 50 * MPH, 4, 2),
        (1, 0, 0, 361, 361, 0, 0, 0, None, 1, 0),
    ]
    return {"position_reports": reports + reports[:1]}, expected


def zone_travel_times():
    reports = (
        make_speeding_crossing(3599, 1, 60)
        + make_speeding_crossing(DAY, 2, 100)
        + make_speeding_crossing(-1, 3, 120)
        + make_speeding_crossing(0, 4, 121)
        + make_speeding_crossing(0, 5, 0)
    )
    return {"position_reports": reports}, [
        (0, 0, 0, 2, 80.0, 60, 100),
        (0, 0, 23, 1, 120.0, 120, 120),
    ]


def zone_peak_occupancy():
    reports = [
        *make_speeding_crossing(0, 1),
        *make_speeding_crossing(100, 2),
        make_report(150, 3, pos=285_000),
        *make_speeding_crossing(201, 4),
        make_report(100, 5),
    ]
    return {"position_reports": reports}, [(0, 0, 4, 2, 100)]


def jam_regions():
    cells = [
        (299, 5, 39, 4),
        (300, 4, 9, 4),
        (600, 4, 40, 4),
        (600, 3, 0, 3),
        (900, 4, 0, 5),
    ]
    reports = [
        row
        for time_s, seg, spd, count in cells
        for row in [make_report(time_s, seg=seg, spd=spd)] * count
    ]
    return {"position_reports": reports}, [
        (0, 0, 0, 5, 600, 4, 5, 2, 24.0),
        (0, 0, 900, 4, 1200, 4, 4, 1, 0.0),
    ]


def approx_speed_percentiles():
    reports = [make_report(0, spd=spd) for spd in [None, -1, *range(21)]]
    return {"position_reports": reports}, [(0, 0, 0, 20, 10, 17, 20)]


def zone_pass_speeds():
    reports = (
        make_speeding_crossing(0, spd=91) * 2
        + [make_report(50, spd=90, pos=285_000)]
        + make_trip_reports(0, 2, 275_000, 600, 36, spd=None)
    )
    expected = [
        (0, 100, 1, 0, 0, DASH_MPH, True, 91, 4),
        (0, 1080, 2, 0, 0, 44.7388, False, None, 0),
    ]
    return {"position_reports": reports}, expected


def revised_avg_speed_fines():
    cancelled, amended, issued, restored = (
        make_speeding_crossing(0, vid) for vid in (1, 2, 3, 4)
    )
    changes = [
        (cancelled[1], True),
        (amended[1] | {"time_s": 50}, False),
        (issued[1], False),
    ]
    changes += [(restored[1], True), (restored[1], False)]
    revisions = [
        row | {"revision_id": n, "withdrawn": withdrawn}
        for n, (row, withdrawn) in enumerate(changes)
    ]
    expected = [
        (1, 0, 0, 0, "cancel", 100, None, DASH_MPH, None),
        (2, 0, 0, 0, "amend", 100, 50, DASH_MPH, 760.5596),
        (3, 0, 0, 0, "issue", None, 100, None, DASH_MPH),
    ]
    return {
        "position_reports": cancelled + amended + issued[:1] + restored,
        "report_revisions": revisions,
    }, expected


def wrong_way_alerts():
    wrong_way_trip = make_trip_reports(0, 1, 900, 1, 3, dir=1)
    interrupted_trip = [
        *make_trip_reports(0, 3, 900, -1, 2),
        make_report(90, 3, pos=898),
    ]
    reports = (
        wrong_way_trip * 2
        + make_trip_reports(0, 2, 900, 1, 3)
        + interrupted_trip
        + make_trip_reports(0, 4, 900, -1, 3, dir=2)
    )
    return {"position_reports": reports}, [
        (wrong_way_trip[3]["report_id"], 1, 0, 1, 0, 90, 900, 903)
    ]


def new_zone_sites():
    def make_speeding_reports(vid, xway, first_seg):
        start_s = 1000 * first_seg
        return [
            make_report(
                start_s + 25 * seg_offset,
                vid,
                xway=xway,
                pos=5280 * (first_seg + seg_offset),
            )
            for seg_offset in (0, 4)
        ]

    # Vehicle 1 is already fined. The site at segment 14 overlaps the first selected site, and 48 overlaps the existing zone.
    speeders_by_site = {
        (0, 52): [1],
        (1, 10): [1, 2, 3],
        (1, 14): [4, 5],
        (1, 15): [3, 6],
        (0, 95): [7],
        (0, 48): [8, 9, 10],
    }
    reports = [
        row
        for site, vids in speeders_by_site.items()
        for vid in vids
        for row in make_speeding_reports(vid, *site)
    ]
    return {"position_reports": reports}, [
        (1, 1, 10, 3, 2),
        (2, 0, 95, 1, 1),
        (3, 1, 15, 2, 1),
    ]

"""Column groups, road geometry and table schemas. Times are in seconds, speeds in mph and positions in metres."""

# Position report fields, in the order they appear in a report line.
REPORT_FIELDS = ("time_s", "vid", "spd", "xway", "lane", "dir", "seg", "pos")

ROAD = ("xway", "dir")
SEGMENT = (*ROAD, "seg")
SPOT = (*SEGMENT, "pos")
VEHICLE_ON_ROAD = ("vid", *ROAD)
VEHICLE_AT_SPOT = ("vid", *SPOT)

TIME_ORDER = ("time_s", "report_id")
ARRIVAL_ORDER = ("arrived_s", "report_id")

SEGMENT_M = 5280
SEGMENTS_PER_HIGHWAY = 100
REPORT_INTERVAL_S = 30
EAST, WEST = 0, 1
SHOULDER_LANE = 4

# Default vehicle ID sent by all unconfigured devices.
UNCONFIGURED_VID = 0

# Speeds above these thresholds are treated as sensor errors.
MAX_PLAUSIBLE_MPH = 150
MAX_PLAUSIBLE_M_PER_S = 100

PARSED_REPORT_SCHEMA = ", ".join(f"{field} int" for field in REPORT_FIELDS)
REPORT_VALUES_SCHEMA = (
    "time_s int, vid bigint, spd int, xway bigint, lane int, dir int, seg int, pos int"
)

TABLE_SCHEMAS = {
    "position_reports": f"report_id bigint, {REPORT_VALUES_SCHEMA}, arrived_s int",
    "report_lines": "line_id bigint, file_id bigint, line string",
    "report_revisions": (
        f"revision_id bigint, report_id bigint, withdrawn boolean, {REPORT_VALUES_SCHEMA}, arrived_s int"
    ),
    "vehicle_keepers": "registration_id bigint, vid bigint, keeper_id bigint, plate string, from_s int",
    "patrol_log": "log_id bigint, time_s int, vid bigint, xway bigint, dir int, seg int, cause string, note string",
    "control_zones": "zone_id bigint, xway bigint, dir int, first_seg int, last_seg int, avg_limit int, gap_s int",
    "speed_restrictions": (
        "restriction_id bigint, xway bigint, dir int, first_seg int, last_seg int, "
        "from_s int, to_s int, speed_limit int"
    ),
}

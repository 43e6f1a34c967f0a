"""Queries that run the detectors on the `position_reports` table."""

from pyspark.sql import DataFrame, SparkSession

from milepost.detectors import multi_zone, radar, stops, wrong_way, zone
from milepost.plans.common_sql import (
    ACCIDENTS_CTE,
    ALERTS_CTE,
    FINES_CTE,
    HAS_SPOT,
    PASS_COLUMNS,
    REPORTS_CTE,
    numbered_sessions_sql,
)
from milepost.sources.tables import read_reports, read_table


def speed_fines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a fine for every report above 90 mph."""
    return radar.speed_fines(read_reports(spark, data_dir))


SPEED_FINES_SQL = (
    "SELECT time_s, vid, xway, seg, dir, spd FROM position_reports WHERE spd > 90"
)


def restricted_speed_fines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a fine for every report above the speed limit in effect at its location and time."""
    restrictions = read_table(spark, data_dir, "speed_restrictions")
    return radar.detect_restricted_speed_fines(
        read_reports(spark, data_dir), restrictions
    )


RESTRICTED_SPEED_FINES_SQL = """
WITH posted AS (
  SELECT r.time_s, r.vid, r.xway, r.seg, r.dir, r.spd, coalesce(s.speed_limit, 90) AS speed_limit, s.restriction_id
  FROM (SELECT *, row_number() OVER () AS row_no FROM position_reports) r
  LEFT JOIN speed_restrictions s
    ON s.xway = r.xway AND (s.dir IS NULL OR s.dir = r.dir) AND r.seg BETWEEN s.first_seg AND s.last_seg
   AND r.time_s >= s.from_s AND (s.to_s IS NULL OR r.time_s < s.to_s)
  QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY s.speed_limit, s.restriction_id) = 1
)
SELECT * FROM posted WHERE spd > speed_limit
"""


def avg_speed_fines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a fine for every crossing of segments 52 to 56 at an average speed above 60 mph."""
    return zone.avg_speed_fines(read_reports(spark, data_dir))


AVG_SPEED_FINES_SQL = f"WITH {REPORTS_CTE}, {FINES_CTE} SELECT time1, time2, vid, xway, dir, avg_spd FROM fines"


def zone_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every session in the control zone, complete or not, with its time and position ranges."""
    return zone.build_zone_sessions(read_reports(spark, data_dir))


ZONE_SESSIONS_SQL = f"""
WITH {REPORTS_CTE}, {FINES_CTE}
SELECT vid, xway, dir, min(time_s) AS time1, max(time_s) AS time2, min(pos) AS pos_min, max(pos) AS pos_max,
       min(seg) AS seg_min, max(seg) AS seg_max, count(*) AS n_reports
FROM zone_reports GROUP BY vid, xway, dir, session_no
"""


def zone_pass_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average speed, maximum reported speed and radar fine count of every complete crossing."""
    return zone.compare_zone_pass_speeds(read_reports(spark, data_dir))


ZONE_PASS_SPEEDS_SQL = f"""
WITH {REPORTS_CTE}, {FINES_CTE}
SELECT time1, time2, vid, xway, dir, avg_spd, mph > 60 AS fined, max_spd, radar_fines FROM passes
"""


def multi_zone_fines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average-speed fines for all configured zones, each with its own segments, limit and session gap."""
    return multi_zone.multi_zone_fines(
        read_reports(spark, data_dir), read_table(spark, data_dir, "control_zones")
    )


MULTI_ZONE_FINES_SQL = f"""
WITH matched AS (
  SELECT r.*, zone_id, first_seg, last_seg, avg_limit, gap_s
  FROM (SELECT * FROM position_reports WHERE {HAS_SPOT}) r
  JOIN control_zones z ON z.xway = r.xway AND coalesce(z.dir, r.dir) = r.dir AND seg BETWEEN first_seg AND last_seg
), passes AS (
  SELECT zone_id, vid, xway, dir, avg_limit, {PASS_COLUMNS}
  FROM {numbered_sessions_sql("matched", "zone_id, vid, dir", "gap_s")}
  GROUP BY zone_id, vid, xway, dir, first_seg, last_seg, avg_limit, session_no
  HAVING min(seg) = first_seg AND max(seg) = last_seg AND min(time_s) < max(time_s)
)
SELECT zone_id, time1, time2, vid, xway, dir, avg_spd FROM passes WHERE mph > avg_limit
"""


def accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for every four consecutive stopped reports at one location that span 90 seconds."""
    return stops.accident_alerts(read_reports(spark, data_dir))


ACCIDENTS_SQL = f"WITH {REPORTS_CTE}, {ALERTS_CTE} SELECT * FROM alerts"


def stop_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every window frame of up to four stopped reports, flagging those that trigger an alert."""
    return stops.compute_stop_frames(read_reports(spark, data_dir))


STOP_FRAMES_SQL = f"""
WITH {REPORTS_CTE}, {ALERTS_CTE}
SELECT *, n_reports = 4 AND time2::BIGINT - time1 = 90 AS alert FROM frames
"""


def accident_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the overlapping alerts of each stop into one accident with a start and end time."""
    return stops.detect_accident_episodes(read_reports(spark, data_dir))


ACCIDENT_EPISODES_SQL = f"""
WITH {REPORTS_CTE}, {ACCIDENTS_CTE}
SELECT vid, xway, dir, seg, pos, start_s, end_s, end_s::BIGINT - start_s AS duration_s, n_alerts FROM accidents
"""


def wrong_way_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for every four consecutive reports that span 90 seconds and move against traffic."""
    return wrong_way.detect_wrong_way_alerts(read_reports(spark, data_dir))


WRONG_WAY_ALERTS_SQL = """
WITH runs AS (
  SELECT report_id, vid, xway, dir, lag(time_s, 3) OVER w AS time1, time_s AS time2,
         lag(pos, 3) OVER w AS pos1, lag(pos, 2) OVER w AS b, lag(pos, 1) OVER w AS c, pos AS pos2
  FROM (SELECT DISTINCT * FROM position_reports WHERE xway IS NOT NULL AND pos IS NOT NULL)
  WINDOW w AS (PARTITION BY vid, xway, dir ORDER BY time_s, report_id)
)
SELECT report_id, vid, xway, dir, time1, time2, pos1, pos2 FROM runs
WHERE time2::BIGINT - time1 = 90
  AND (dir = 0 AND pos1 > b AND b > c AND c > pos2 OR dir = 1 AND pos1 < b AND b < c AND c < pos2)
"""

"""Accident analysis queries on the `position_reports` table."""

from pyspark.sql import DataFrame, SparkSession

from milepost.analytics import incidents, safety
from milepost.detectors.stops import accident_alerts, detect_accident_episodes
from milepost.plans.common_sql import (
    ACCIDENTS_CTE,
    ALERTS_CTE,
    COMPONENTS_CTE,
    REPORTS_CTE,
    chained_alerts_sql,
)
from milepost.sources.tables import read_reports, read_table


def multi_vehicle_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely collisions, where multiple vehicles raise overlapping alerts at the same location."""
    return incidents.detect_multi_vehicle_accidents(
        accident_alerts(read_reports(spark, data_dir))
    )


MULTI_VEHICLE_ACCIDENTS_SQL = f"""
WITH {REPORTS_CTE}, {ALERTS_CTE}
SELECT xway, dir, seg, pos, min(time1) AS start_s, max(time2) AS end_s, count(DISTINCT vid) AS n_vehicles,
       count(*) AS n_alerts, first(vid ORDER BY time1, vid) AS first_vid
FROM {chained_alerts_sql("xway, dir, seg, pos")}
GROUP BY xway, dir, seg, pos, chain_no HAVING n_vehicles >= 2
"""


def speeding_before_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each accident, summarize the vehicle's speeding in the ten minutes before it stopped."""
    reports = read_reports(spark, data_dir)
    return safety.summarize_pre_accident_speeding(
        detect_accident_episodes(reports), reports
    )


SPEEDING_BEFORE_ACCIDENTS_SQL = f"""
WITH {REPORTS_CTE}, {ACCIDENTS_CTE}
SELECT a.vid, a.xway, a.dir, a.seg, a.pos, start_s, end_s,
       count(spd) AS n_reports, count(*) FILTER (spd > 90) AS n_speed_fines, max(spd) AS max_spd
FROM accidents a LEFT JOIN reports r
  ON r.vid = a.vid AND r.xway = a.xway AND r.dir = a.dir AND time_s >= start_s::BIGINT - 600 AND time_s < start_s
GROUP BY ALL
"""


def accident_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each highway's segments by accidents per 1,000 vehicles."""
    reports = read_reports(spark, data_dir)
    return safety.rank_accident_hotspots(detect_accident_episodes(reports), reports)


ACCIDENT_HOTSPOTS_SQL = f"""
WITH {REPORTS_CTE}, {ACCIDENTS_CTE}, stops AS (
  SELECT xway, dir, seg, count(*) AS n_accidents, sum(end_s::BIGINT - start_s)::BIGINT AS stopped_s
  FROM accidents GROUP BY ALL
), traffic AS (SELECT xway, dir, seg, count(DISTINCT vid) AS n_vehicles FROM reports GROUP BY ALL)
SELECT *, 1000 * n_accidents / n_vehicles AS per_1000,
       (rank() OVER (PARTITION BY xway ORDER BY n_accidents / n_vehicles DESC))::INT AS rank_no
FROM stops JOIN traffic USING (xway, dir, seg)
"""


def accident_slowdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the average traffic speed during each accident with its segment's baseline speed."""
    reports = read_reports(spark, data_dir)
    return safety.compute_accident_slowdown(detect_accident_episodes(reports), reports)


ACCIDENT_SLOWDOWN_SQL = f"""
WITH {REPORTS_CTE}, {ACCIDENTS_CTE}
SELECT a.vid, a.xway, a.dir, a.seg, a.pos, start_s, end_s,
       count(*) FILTER (time_s BETWEEN start_s AND end_s) AS n_during,
       sum(spd) FILTER (time_s BETWEEN start_s AND end_s) / n_during AS during_spd,
       sum(spd) FILTER (time_s NOT BETWEEN start_s AND end_s) / (count(spd) - n_during) AS usual_spd
FROM accidents a LEFT JOIN reports r ON r.xway = a.xway AND r.dir = a.dir AND r.seg = a.seg AND spd > 0
GROUP BY ALL
"""


def patrol_log_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match patrol log entries to detected accidents and compute the detection lead time."""
    patrol_log = read_table(spark, data_dir, "patrol_log")
    return safety.match_patrol_log(
        detect_accident_episodes(read_reports(spark, data_dir)), patrol_log
    )


PATROL_LOG_MATCH_SQL = f"""
WITH {REPORTS_CTE}, {ACCIDENTS_CTE}
SELECT log_id, cause, count(id) AS n_accidents, max(time_s::BIGINT - start_s - 90) AS lead_s
FROM patrol_log l LEFT JOIN accidents a
  ON a.xway = l.xway AND a.dir = l.dir AND a.seg BETWEEN l.seg::BIGINT - 1 AND l.seg::BIGINT + 1
 AND time_s BETWEEN start_s::BIGINT - 300 AND end_s::BIGINT + 300
GROUP BY ALL
"""


def accident_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accidents that are close in location and time into incidents for dispatch."""
    return incidents.cluster_accidents(
        detect_accident_episodes(read_reports(spark, data_dir))
    )


ACCIDENT_CLUSTERS_SQL = f"""
WITH RECURSIVE {REPORTS_CTE}, {ACCIDENTS_CTE}, nodes AS (SELECT id FROM accidents), edges AS (
  SELECT x.id AS a, y.id AS b FROM accidents x JOIN accidents y ON x.xway = y.xway AND x.dir = y.dir
  WHERE abs(x.pos::BIGINT - y.pos) <= 500 AND x.start_s::BIGINT - y.end_s <= 300 AND y.start_s::BIGINT - x.end_s <= 300
), {COMPONENTS_CTE}
SELECT xway, dir, min(start_s) AS start_s, first(pos ORDER BY start_s, pos) AS first_pos, max(end_s) AS end_s,
       min(pos) AS pos_min, max(pos) AS pos_max, count(*) AS n_accidents, count(DISTINCT vid) AS n_vehicles
FROM accidents JOIN components USING (id) GROUP BY xway, dir, component
"""


def secondary_accident_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each accident downstream along its traffic queue to the root accident that caused it."""
    return incidents.find_secondary_accident_chains(
        detect_accident_episodes(read_reports(spark, data_dir))
    )


SECONDARY_ACCIDENT_CHAINS_SQL = f"""
WITH RECURSIVE {REPORTS_CTE}, {ACCIDENTS_CTE}, parents AS (
  SELECT c.id AS child, first(p.id ORDER BY abs(p.pos::BIGINT - c.pos), p.start_s, p.vid, p.seg) AS parent
  FROM accidents c JOIN accidents p
    ON p.xway = c.xway AND p.dir = c.dir AND p.start_s < c.start_s AND p.end_s >= c.start_s
  WHERE (p.pos::BIGINT - c.pos) * CASE c.dir WHEN 0 THEN 1 WHEN 1 THEN -1 END BETWEEN 1 AND 2000
  GROUP BY c.id
), chains(id, root, depth) AS (
  SELECT id, id, 0 FROM accidents WHERE id NOT IN (SELECT child FROM parents)
  UNION ALL
  SELECT child, root, depth + 1 FROM chains JOIN parents ON parent = id
)
SELECT a.vid, a.xway, a.dir, a.seg, a.pos, a.start_s, a.end_s, depth,
       r.vid AS root_vid, r.pos AS root_pos, r.start_s AS root_start_s
FROM chains c JOIN accidents a ON a.id = c.id JOIN accidents r ON r.id = c.root
"""

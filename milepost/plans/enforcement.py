"""Enforcement queries on fines, and summaries across all detectors."""

from pyspark.sql import DataFrame, SparkSession

from milepost.analytics import enforcement, racing, summaries, zone_sites
from milepost.detectors import avg_speed_fines, speed_fines
from milepost.plans.common_sql import (
    ALERTS_CTE,
    COMPONENTS_CTE,
    DAY_NO,
    FINES_CTE,
    HAS_SPOT,
    PASS_COLUMNS,
    REPORTS_CTE,
    numbered_sessions_sql,
    zone_control_sql,
)
from milepost.sources.tables import read_reports, read_table

_FINDINGS = f"""{REPORTS_CTE}, {FINES_CTE}, {ALERTS_CTE}, findings AS (
  SELECT 'report' AS kind, vid, xway, time_s, spd FROM reports WHERE {HAS_SPOT}
  UNION ALL SELECT 'fine', vid, xway, time1, NULL FROM fines
  UNION ALL SELECT 'alert', vid, xway, time1, NULL FROM alerts
)"""


def speeding_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each vehicle's radar fines into one offence per speeding episode."""
    return enforcement.detect_speeding_episodes(read_reports(spark, data_dir))


SPEEDING_EPISODES_SQL = f"""
SELECT vid, xway, dir, min(time_s) AS time1, max(time_s) AS time2, count(*) AS n_fines, max(spd) AS max_spd,
       first(time_s ORDER BY spd DESC, time_s, report_id) AS peak_s,
       first(seg ORDER BY spd DESC, time_s, report_id) AS peak_seg
FROM {numbered_sessions_sql(f"position_reports WHERE spd > 90 AND {HAS_SPOT}")}
GROUP BY vid, xway, dir, session_no
"""


def top_speeders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten vehicles with the most radar fines per highway and day."""
    return enforcement.rank_top_speeders(speed_fines(read_reports(spark, data_dir)))


TOP_SPEEDERS_SQL = f"""
SELECT day_no, xway,
       (row_number() OVER (PARTITION BY day_no, xway ORDER BY n_fines DESC, max_spd DESC, vid))::INT AS rank_no,
       vid, n_fines, max_spd
FROM (SELECT {DAY_NO} AS day_no, xway, vid, count(*) AS n_fines, max(spd) AS max_spd
      FROM position_reports WHERE spd > 90 AND xway IS NOT NULL GROUP BY ALL)
QUALIFY rank_no <= 10
"""


def fine_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reports behind every average-speed fine, in order, as evidence for appeals."""
    return enforcement.get_fine_evidence(read_reports(spark, data_dir))


FINE_EVIDENCE_SQL = f"""
WITH reports AS (SELECT DISTINCT * FROM position_reports), {FINES_CTE}
SELECT report_id, time1, time2, vid, xway, dir, avg_spd,
       (row_number() OVER (PARTITION BY vid, xway, dir, time1 ORDER BY time_s, report_id))::INT AS step_no,
       time_s, seg, pos, spd
FROM zone_reports JOIN fines USING (vid, xway, dir, session_no)
"""


def doubtful_fines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The average-speed fines that rest on an impossible move, and whether the rest of the evidence upholds them."""
    return enforcement.find_suspect_fines(read_reports(spark, data_dir))


DOUBTFUL_FINES_SQL = f"""
WITH steps AS (
  SELECT *, pos::BIGINT - lag(pos) OVER w AS progress_m, time_s::BIGINT - lag(time_s) OVER w AS elapsed_s,
         lag(seg) OVER w AS from_seg, abs(progress_m) > 100 * elapsed_s AS is_jump,
         NOT is_jump AND elapsed_s > 0 AS plausible
  FROM ({FINE_EVIDENCE_SQL}) WINDOW w AS (PARTITION BY vid, xway, dir, time1 ORDER BY step_no)
)
SELECT time1, time2, vid, xway, dir, avg_spd, count(*) FILTER (is_jump) AS n_jumps,
       2.23694e0 * abs(sum(progress_m) FILTER (plausible)) / sum(elapsed_s) FILTER (plausible) AS plausible_spd,
       coalesce(min(least(seg, from_seg)) FILTER (plausible) = 52
                AND max(greatest(seg, from_seg)) FILTER (plausible) = 56
                AND 2 * sum(elapsed_s) FILTER (plausible) >= time2::BIGINT - time1
                AND plausible_spd > 60, false) AS upheld
FROM steps GROUP BY time1, time2, vid, xway, dir, avg_spd HAVING n_jumps > 0
"""


def fine_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each average-speed fine addressed to whoever kept the vehicle when the crossing began."""
    keepers = read_table(spark, data_dir, "vehicle_keepers")
    return enforcement.build_fine_notices(
        avg_speed_fines(read_reports(spark, data_dir)), keepers
    )


FINE_NOTICES_SQL = f"""
WITH {REPORTS_CTE}, {FINES_CTE}
SELECT time1, time2, f.vid, xway, dir, avg_spd, registration_id, keeper_id, plate
FROM fines f LEFT JOIN vehicle_keepers k ON k.vid = f.vid AND from_s <= time1
QUALIFY row_number() OVER (PARTITION BY f.vid, xway, dir, time1 ORDER BY from_s DESC, registration_id DESC) = 1
"""


def keeper_offence_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speeding episodes and average-speed fines per keeper, to single out fleets."""
    reports = read_reports(spark, data_dir)
    keepers = read_table(spark, data_dir, "vehicle_keepers")
    return enforcement.summarize_offences_by_keeper(
        enforcement.detect_speeding_episodes(reports), avg_speed_fines(reports), keepers
    )


KEEPER_OFFENCE_SUMMARY_SQL = f"""
WITH {REPORTS_CTE}, {FINES_CTE}, offences AS (
  SELECT vid, xway, dir, time1, true AS by_radar FROM ({SPEEDING_EPISODES_SQL})
  UNION ALL SELECT vid, xway, dir, time1, false FROM fines
), addressed AS (
  SELECT o.*, keeper_id FROM offences o LEFT JOIN vehicle_keepers k ON k.vid = o.vid AND from_s <= time1
  QUALIFY 1 = row_number() OVER (PARTITION BY o.vid, xway, dir, time1, by_radar
                                 ORDER BY from_s DESC, registration_id DESC)
)
SELECT keeper_id, count(DISTINCT vid) AS n_vehicles, count(*) FILTER (by_radar) AS n_episodes,
       count(*) FILTER (NOT by_radar) AS n_avg_fines
FROM addressed GROUP BY keeper_id
"""


def repeat_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each average-speed fine, the vehicle's earlier fines within a day."""
    return enforcement.compute_repeat_offence_stats(
        avg_speed_fines(read_reports(spark, data_dir))
    )


REPEAT_OFFENDERS_SQL = f"""
WITH {REPORTS_CTE}, {FINES_CTE}
SELECT f.vid, f.xway, f.dir, f.time1, f.time2, count(*) FILTER (f.time1::BIGINT - e.time1 <= 86400) AS n_recent,
       min(f.time1::BIGINT - e.time1) AS since_last_s
FROM fines f LEFT JOIN fines e ON e.vid = f.vid AND e.time1 < f.time1 GROUP BY ALL
"""


def racing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of vehicles that repeatedly speed through the zone together."""
    return racing.detect_racing_groups(read_reports(spark, data_dir))


RACING_GROUPS_SQL = f"""
WITH RECURSIVE {REPORTS_CTE}, {FINES_CTE}, edges AS (
  SELECT x.vid AS a, y.vid AS b
  FROM fines x JOIN fines y ON x.vid <> y.vid AND x.xway = y.xway AND x.dir = y.dir
  WHERE abs(x.time1::BIGINT - y.time1) <= 20 AND abs(x.time2::BIGINT - y.time2) <= 20
  GROUP BY ALL HAVING count(*) >= 2
), nodes AS (SELECT a AS id, count(*) AS n_partners FROM edges GROUP BY a), {COMPONENTS_CTE}
SELECT id AS vid, n_partners, component AS group_id, count(*) OVER (PARTITION BY component) AS group_size
FROM nodes JOIN components USING (id)
"""


def zone_rule_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the crossings and vehicles that would be fined for each combination of speed limit and session gap."""
    return enforcement.sweep_zone_parameters(read_reports(spark, data_dir))


ZONE_RULE_SWEEP_SQL = f"""
WITH gaps AS (SELECT unnest([60, 120, 300]) AS gap_s),
settings AS (SELECT gap_s, unnest([50, 60, 70, 80, 90]) AS avg_limit FROM gaps),
reports AS (SELECT * FROM position_reports, gaps), {zone_control_sql("gap_s, vid, xway, dir", "gap_s")}
SELECT gap_s, avg_limit, count(vid) AS n_passes, count(*) FILTER (mph > avg_limit) AS n_fines,
       count(DISTINCT vid) FILTER (mph > avg_limit) AS n_vehicles
FROM settings LEFT JOIN passes USING (gap_s) GROUP BY ALL
"""


def new_zone_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten places for further average-speed zones, each catching the most speeders whom the zones so far miss."""
    return zone_sites.select_new_zone_sites(read_reports(spark, data_dir))


_NEXT_ZONE = """
, zones_{pick_no} AS MATERIALIZED (
  SELECT * FROM zones_{before} UNION ALL (
    SELECT {pick_no}, xway, first_seg, count(*), count(*) - count(caught.vid) AS n_new
    FROM catches c LEFT JOIN (SELECT DISTINCT vid FROM catches JOIN zones_{before} USING (xway, first_seg)) caught
      ON caught.vid = c.vid
    WHERE NOT EXISTS (FROM zones_{before} z WHERE z.xway = c.xway AND abs(z.first_seg - c.first_seg) <= 4)
    GROUP BY xway, first_seg HAVING n_new > 0 ORDER BY n_new DESC, xway, first_seg LIMIT 1)
)"""

NEW_ZONE_SITES_SQL = f"""
WITH site_reports AS (
  SELECT *, unnest(range(greatest(seg::BIGINT - 4, 0), least(seg, 95) + 1))::INT AS first_seg
  FROM position_reports WHERE {HAS_SPOT}
), passes AS (
  SELECT vid, xway, first_seg, {PASS_COLUMNS}
  FROM {numbered_sessions_sql("site_reports", "vid, xway, dir, first_seg")}
  GROUP BY vid, xway, dir, first_seg, session_no
  HAVING min(seg) = first_seg AND max(seg) = first_seg + 4 AND min(time_s) < max(time_s)
), catches AS MATERIALIZED (SELECT DISTINCT vid, xway, first_seg FROM passes WHERE mph > 60),
zones_0 AS (SELECT DISTINCT 0 AS pick_no, xway, 52 AS first_seg, 0 AS n_caught, 0 AS n_new FROM catches)
{"".join(_NEXT_ZONE.format(pick_no=i + 1, before=i) for i in range(10))}
SELECT * FROM zones_10 WHERE pick_no > 0
"""


def vehicle_offence_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the results of all three detectors per vehicle."""
    return summaries.summarize_offences_by_vehicle(read_reports(spark, data_dir))


VEHICLE_OFFENCE_SUMMARY_SQL = f"""
WITH {_FINDINGS}
SELECT vid, count(*) FILTER (kind = 'report') AS n_reports, count(*) FILTER (spd > 90) AS n_speed_fines,
       count(*) FILTER (kind = 'fine') AS n_avg_fines, count(*) FILTER (kind = 'alert') AS n_alerts, max(spd) AS max_spd
FROM findings GROUP BY vid
"""


def highway_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the results of all three detectors by day and highway, with daily subtotals and a grand total."""
    return summaries.summarize_highways_by_day(read_reports(spark, data_dir))


HIGHWAY_DAILY_SUMMARY_SQL = f"""
WITH {_FINDINGS}
SELECT day_no, xway, count(*) FILTER (kind = 'report') AS n_reports,
       count(DISTINCT vid) FILTER (kind = 'report') AS n_vehicles, count(*) FILTER (spd > 90) AS n_speed_fines,
       count(*) FILTER (kind = 'fine') AS n_avg_fines, count(*) FILTER (kind = 'alert') AS n_alerts
FROM (SELECT *, {DAY_NO} AS day_no FROM findings) GROUP BY ROLLUP (day_no, xway)
"""

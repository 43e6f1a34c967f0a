"""Maintenance queries that update stored reports, tracks and fines as revisions and late reports arrive."""

from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.clock import DAY_S
from milepost.jobs.fine_ledger import FineLedger
from milepost.jobs.revisions import ReportStore, compute_fine_changes
from milepost.jobs.track_repair import repair_tracks
from milepost.plans.common_sql import zone_control_sql
from milepost.sources.scratch import create_scratch_folder
from milepost.sources.tables import read_reports, read_table

_MERGED = """
latest AS (
  SELECT * FROM report_revisions
  QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY arrived_s DESC, revision_id DESC) = 1
), merged AS (
  SELECT DISTINCT report_id, time_s, vid, spd, xway, lane, dir, seg, pos, false AS revised
  FROM position_reports WHERE report_id NOT IN (SELECT report_id FROM latest)
  UNION ALL
  SELECT report_id, time_s, vid, spd, xway, lane, dir, seg, pos, true FROM latest WHERE NOT withdrawn
)"""


def merge_report_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored reports after upserting corrected and recovered reports and deleting withdrawn ones."""
    store = ReportStore(spark, create_scratch_folder(spark, "report-store"))
    store.add_reports(read_reports(spark, data_dir))
    store.apply_revisions(read_table(spark, data_dir, "report_revisions"))
    return store.reports()


MERGE_REPORT_REVISIONS_SQL = f"WITH {_MERGED} SELECT * FROM merged"


def revised_avg_speed_fines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The average-speed fines to issue, cancel or amend because reports were revised."""
    return compute_fine_changes(
        read_reports(spark, data_dir), read_table(spark, data_dir, "report_revisions")
    )


REVISED_AVG_SPEED_FINES_SQL = f"""
WITH {_MERGED}, reports AS (
  SELECT 'old' AS side, * FROM position_reports UNION ALL BY NAME SELECT 'new' AS side, * FROM merged
), {zone_control_sql("side, vid, xway, dir")}
SELECT vid, xway, dir, time1,
       CASE WHEN o.time2 IS NULL THEN 'issue' WHEN n.time2 IS NULL THEN 'cancel' ELSE 'amend' END AS action,
       o.time2 AS old_time2, n.time2 AS new_time2, o.avg_spd AS old_spd, n.avg_spd AS new_spd
FROM (SELECT * FROM fines WHERE side = 'old') o
FULL JOIN (SELECT * FROM fines WHERE side = 'new') n USING (vid, xway, dir, time1)
WHERE o.time2 IS DISTINCT FROM n.time2 OR o.avg_spd IS DISTINCT FROM n.avg_spd
"""


def incremental_avg_speed_fines(
    spark: SparkSession, data_dir: str, runs: int = 3
) -> DataFrame:
    """The table of average-speed fines after each daily run; the last run takes all remaining arrivals."""
    reports = read_reports(spark, data_dir)
    ledger = FineLedger(spark, create_scratch_folder(spark, "fine-ledger"))
    run_boundaries = [-(2**31), *range(DAY_S, runs * DAY_S, DAY_S), 2**31]
    snapshots = []
    for run_no, (start_s, end_s) in enumerate(pairwise(run_boundaries), start=1):
        ledger.run(
            run_no, reports.filter(F.col("arrived_s").between(start_s, end_s - 1))
        )
        snapshots.append(ledger.fines().select(F.lit(run_no).alias("run_no"), "*"))
    return reduce(lambda acc, snapshot: acc.unionByName(snapshot), snapshots)


INCREMENTAL_AVG_SPEED_FINES_SQL = f"""
WITH reports AS (
  SELECT 1 AS run_no, * FROM position_reports WHERE arrived_s < 86400
  UNION ALL SELECT 2, * FROM position_reports WHERE arrived_s < 172800
  UNION ALL SELECT 3, * FROM position_reports
), {zone_control_sql("run_no, vid, xway, dir")}
SELECT run_no, time1, time2, vid, xway, dir, avg_spd FROM fines
"""


def track_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean vehicle tracks: deduplicate, quarantine isolated position outliers and interpolate missing reports."""
    return repair_tracks(
        read_reports(spark, data_dir), create_scratch_folder(spark, "track-repair")
    )


TRACK_REPAIR_JOB_SQL = """
WITH seconds AS (
  SELECT vid, xway, dir, time_s::BIGINT AS t, pos::BIGINT AS p, report_id FROM position_reports
  WHERE xway IS NOT NULL AND dir IS NOT NULL AND pos IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY vid, xway, dir, time_s ORDER BY arrived_s, report_id) = 1
), sound AS (
  SELECT * FROM seconds WINDOW track AS (PARTITION BY vid, xway, dir ORDER BY t)
  QUALIFY (abs(p - lag(p) OVER track) > 100 * (t - lag(t) OVER track)
       AND abs(lead(p) OVER track - p) > 100 * (lead(t) OVER track - t)
       AND abs(lead(p) OVER track - lag(p) OVER track) <= 100 * (lead(t) OVER track - lag(t) OVER track)) IS NOT TRUE
), moves AS (
  SELECT *, lead(t) OVER track - t AS duration_s, lead(p) OVER track - p AS distance_m
  FROM sound WINDOW track AS (PARTITION BY vid, xway, dir ORDER BY t)
)
SELECT vid, xway, dir, t::INT AS time_s, p::INT AS pos, report_id FROM sound
UNION ALL
SELECT vid, xway, dir, (t + elapsed_s)::INT, (p + floor(distance_m * elapsed_s / duration_s))::INT, NULL
FROM moves, range(30, 120, 30) AS beats(elapsed_s)
WHERE duration_s BETWEEN elapsed_s + 15 AND 120 AND abs(distance_m) <= 100 * duration_s
"""

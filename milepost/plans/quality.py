"""Data quality checks on the `position_reports` table."""

from pyspark.sql import DataFrame, SparkSession

from milepost.analytics import quality
from milepost.plans.common_sql import ALERTS_CTE, DAY_NO, HAS_SPOT, REPORTS_CTE
from milepost.sources.tables import read_reports


def report_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, incomplete, invalid and late reports per day and highway."""
    return quality.summarize_report_quality(read_reports(spark, data_dir))


REPORT_QUALITY_SUMMARY_SQL = f"""
SELECT {DAY_NO} AS day_no, xway, count(*) AS n_rows, count(*) - count(DISTINCT report_id) AS n_repeats,
       count(*) FILTER (spd IS NULL OR lane IS NULL OR NOT ({HAS_SPOT})) AS n_incomplete,
       count(*) FILTER (spd NOT BETWEEN 0 AND 150 OR lane NOT BETWEEN 0 AND 4 OR dir NOT BETWEEN 0 AND 1
                        OR seg NOT BETWEEN 0 AND 99 OR pos NOT BETWEEN 0 AND 527999) AS n_out_of_range,
       count(*) FILTER (seg <> floor(pos / 5280)) AS n_seg_mismatch,
       count(*) FILTER (arrived_s::BIGINT - time_s > 120) AS n_late
FROM position_reports GROUP BY ALL
"""


def approx_feed_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the p95, p99, p99.9 and maximum report delay per highway."""
    return quality.compute_feed_delay_stats(read_reports(spark, data_dir))


APPROX_FEED_DELAY_SQL = """
WITH ranked AS (
  SELECT xway, arrived_s::BIGINT - time_s AS delay_s, count(*) OVER (PARTITION BY xway) AS n,
         row_number() OVER (PARTITION BY xway ORDER BY arrived_s::BIGINT - time_s) AS place
  FROM position_reports
)
SELECT xway, count(*) AS n_reports, max(delay_s) AS max_delay_s, min(delay_s) FILTER (100 * place >= 95 * n) AS p95_s,
       min(delay_s) FILTER (100 * place >= 99 * n) AS p99_s, min(delay_s) FILTER (1000 * place >= 999 * n) AS p999_s
FROM ranked GROUP BY xway
"""


def out_of_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-order reports and measure their maximum event-time lag per arrival hour and highway."""
    return quality.audit_out_of_order_reports(read_reports(spark, data_dir))


OUT_OF_ORDER_AUDIT_SQL = """
WITH lags AS (
  SELECT *, max(time_s::BIGINT) OVER (ORDER BY arrived_s, report_id) - time_s AS lag_s
  FROM (SELECT DISTINCT * FROM position_reports)
)
SELECT floor(arrived_s / 3600)::INT AS arrival_hour, xway, count(*) AS n_reports,
       count(*) FILTER (lag_s > 0) AS n_out_of_order, count(*) FILTER (lag_s >= 120) AS n_expired,
       max(lag_s) AS max_lag_s
FROM lags GROUP BY ALL
"""


def conflicting_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the timestamps at which a vehicle is reported at more than one location."""
    return quality.find_conflicting_reports(read_reports(spark, data_dir))


CONFLICTING_REPORTS_SQL = f"""
SELECT vid, time_s, count(DISTINCT report_id) AS n_reports, count(DISTINCT (xway, dir, seg, pos)) AS n_places,
       count(DISTINCT (xway, dir)) AS n_roads, first(report_id ORDER BY arrived_s, report_id) AS first_report_id
FROM position_reports WHERE {HAS_SPOT} GROUP BY vid, time_s HAVING n_places >= 2
"""


def alerts_changed_by_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accident alerts that are suppressed, falsely raised or repeated because of duplicate reports."""
    return quality.find_alerts_affected_by_duplicates(read_reports(spark, data_dir))


ALERTS_CHANGED_BY_REPEATS_SQL = f"""
WITH with_repeats AS (
  WITH {REPORTS_CTE}, {ALERTS_CTE} SELECT *, true AS raw FROM alerts
), without_repeats AS (
  WITH reports AS (SELECT DISTINCT time_s, vid, spd, xway, dir, seg, pos FROM position_reports), {ALERTS_CTE}
  SELECT *, false AS raw FROM alerts
)
SELECT time1, time2, vid, xway, seg, dir, pos, count(*) FILTER (raw) AS n_raw, count(*) FILTER (NOT raw) AS n_clean
FROM (SELECT * FROM with_repeats UNION ALL SELECT * FROM without_repeats) GROUP BY ALL HAVING n_raw <> n_clean
"""


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect impossible position jumps between consecutive reports, which indicate cloned ids or position errors."""
    return quality.detect_position_jumps(read_reports(spark, data_dir))


POSITION_JUMPS_SQL = """
SELECT report_id, lag(report_id) OVER w AS previous_id, vid, xway, time_s,
       abs(pos::BIGINT - lag(pos) OVER w) AS distance_m, time_s::BIGINT - lag(time_s) OVER w AS elapsed_s
FROM (SELECT DISTINCT * FROM position_reports WHERE xway IS NOT NULL AND pos IS NOT NULL)
WINDOW w AS (PARTITION BY vid, xway ORDER BY time_s, report_id)
QUALIFY distance_m > 100 * elapsed_s
"""


def speed_sensor_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each vehicle's reported speed with the speed derived from its positions."""
    return quality.check_speed_sensors(read_reports(spark, data_dir))


SPEED_SENSOR_CHECK_SQL = """
WITH steps AS (
  SELECT vid, lag(spd) OVER w AS spd, abs(pos::BIGINT - lag(pos) OVER w) AS distance_m,
         time_s::BIGINT - lag(time_s) OVER w AS elapsed_s
  FROM (SELECT DISTINCT * FROM position_reports WHERE xway IS NOT NULL AND dir IS NOT NULL AND pos IS NOT NULL)
  WINDOW w AS (PARTITION BY vid, xway, dir ORDER BY time_s, report_id)
)
SELECT vid, count(*) AS n_steps, sum(spd * elapsed_s) / sum(elapsed_s) AS reported_spd,
       2.23694e0 * sum(distance_m) / sum(elapsed_s) AS track_spd, reported_spd / nullif(track_spd, 0) AS ratio
FROM steps WHERE elapsed_s BETWEEN 1 AND 120 AND distance_m <= 100 * elapsed_s AND spd BETWEEN 0 AND 150
GROUP BY vid
"""

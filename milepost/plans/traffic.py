"""Traffic statistics over `position_reports`."""

from pyspark.sql import DataFrame, SparkSession

from milepost.analytics import traffic
from milepost.analytics.vehicle_counts import (
    estimate_distinct_vehicles,
    build_vehicle_sketches,
)
from milepost.detectors.zone import detect_zone_passes, build_zone_sessions
from milepost.plans.common_sql import (
    COMPONENTS_CTE,
    FINES_CTE,
    HAS_SPOT,
    REPORTS_CTE,
    numbered_sessions_sql,
)
from milepost.sources.scratch import materialize
from milepost.sources.tables import read_reports


def vehicle_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize reports into trips across the whole highway, with entry segment, exit segment and average speed."""
    return traffic.vehicle_trips(read_reports(spark, data_dir))


VEHICLE_TRIPS_SQL = f"""
SELECT vid, xway, dir, min(time_s) AS time1, max(time_s) AS time2,
       first(seg ORDER BY time_s, report_id) AS entry_seg, last(seg ORDER BY time_s, report_id) AS exit_seg,
       max(pos)::BIGINT - min(pos) AS distance_m, 2.23694e0 * distance_m / nullif(time2::BIGINT - time1, 0) AS trip_spd,
       count(*) AS n_reports, count(*) FILTER (spd = 0) AS n_stopped
FROM {numbered_sessions_sql(f"position_reports WHERE {HAS_SPOT}")}
GROUP BY vid, xway, dir, session_no
"""


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean, median and 95th percentile travel times through the control zone, per road and hour of day."""
    return traffic.compute_zone_travel_times(
        detect_zone_passes(read_reports(spark, data_dir))
    )


ZONE_TRAVEL_TIMES_SQL = f"""
WITH {REPORTS_CTE}, {FINES_CTE}, timed AS (
  SELECT xway, dir, (floor(time1 / 3600)::INT % 24 + 24) % 24 AS hour_no, time2::BIGINT - time1 AS took_s FROM passes
), ranked AS (
  SELECT *, count(*) OVER (PARTITION BY xway, dir, hour_no) AS n,
         row_number() OVER (PARTITION BY xway, dir, hour_no ORDER BY took_s) AS place
  FROM timed
)
SELECT xway, dir, hour_no, count(*) AS n_passes, sum(took_s) / count(*) AS mean_s,
       min(took_s) FILTER (100 * place >= 50 * n) AS p50_s, min(took_s) FILTER (100 * place >= 95 * n) AS p95_s
FROM ranked GROUP BY ALL
"""


def zone_peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent vehicles in the control zone per road, and when it was first reached."""
    return traffic.compute_zone_peak_occupancy(
        build_zone_sessions(read_reports(spark, data_dir))
    )


ZONE_PEAK_OCCUPANCY_SQL = f"""
WITH {REPORTS_CTE}, {FINES_CTE}, visits AS (
  SELECT vid, xway, dir, min(time_s) AS time1, max(time_s) AS time2
  FROM zone_reports GROUP BY vid, xway, dir, session_no
), entries AS (
  SELECT v.vid, v.xway, v.dir, v.time1, count(*) AS inside
  FROM visits v JOIN visits o ON o.xway = v.xway AND o.dir = v.dir AND v.time1 BETWEEN o.time1 AND o.time2 GROUP BY ALL
)
SELECT xway, dir, count(*) AS n_sessions, max(inside) AS peak_vehicles,
       first(time1 ORDER BY inside DESC, time1) AS peak_s
FROM entries GROUP BY ALL
"""


def jam_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extent of each traffic jam across adjacent segments and time windows."""
    return traffic.detect_jam_regions(read_reports(spark, data_dir))


JAM_REGIONS_SQL = f"""
WITH RECURSIVE cells AS (
  SELECT xway, dir, seg, floor(time_s / 300)::BIGINT * 300 AS window_s, count(*) AS n, sum(spd) AS total_spd
  FROM position_reports WHERE xway IS NOT NULL AND dir IS NOT NULL AND seg IS NOT NULL AND spd IS NOT NULL
  GROUP BY ALL HAVING count(*) >= 4 AND avg(spd) < 40
), nodes AS (SELECT *, row_number() OVER (ORDER BY xway, dir, window_s, seg) AS id FROM cells), edges AS (
  SELECT x.id AS a, y.id AS b FROM nodes x JOIN nodes y ON x.xway = y.xway AND x.dir = y.dir
  WHERE abs(x.seg::BIGINT - y.seg) <= 1 AND abs(x.window_s - y.window_s) <= 300
), {COMPONENTS_CTE}
SELECT xway, dir, min(window_s) AS start_s, first(seg ORDER BY window_s, seg) AS first_seg,
       max(window_s) + 300 AS end_s, min(seg) AS seg_min, max(seg) AS seg_max, count(*) AS n_cells,
       sum(total_spd) / sum(n) AS mean_spd
FROM nodes JOIN components USING (id) GROUP BY xway, dir, component
"""


def approx_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median, 85th and 99th percentile speed per segment."""
    return traffic.compute_speed_percentiles(read_reports(spark, data_dir))


APPROX_SPEED_PERCENTILES_SQL = """
WITH ranked AS (
  SELECT xway, dir, seg, spd, count(*) OVER (PARTITION BY xway, dir, seg) AS n,
         row_number() OVER (PARTITION BY xway, dir, seg ORDER BY spd) AS place
  FROM position_reports WHERE spd > 0 AND xway IS NOT NULL AND dir IS NOT NULL AND seg IS NOT NULL
)
SELECT xway, dir, seg, count(*) AS n_reports, min(spd) FILTER (100 * place >= 50 * n) AS p50_spd,
       min(spd) FILTER (100 * place >= 85 * n) AS p85_spd, min(spd) FILTER (100 * place >= 99 * n) AS p99_spd
FROM ranked GROUP BY ALL
"""


def approx_distinct_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vehicles and speeders per highway and day, rolling up totals from the stored daily sketches."""
    return estimate_distinct_vehicles(
        materialize(
            build_vehicle_sketches(read_reports(spark, data_dir)), "vehicle-sketches"
        )
    )

"""Queries that run the streaming jobs against a replay of the recorded tables.

The job is stopped after each delivery and resumed from its checkpoint for the next one, simulating
scheduled incremental runs. Each query returns the job's final output.
"""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.jobs.traffic_control import (
    ACCIDENTS,
    ACCIDENTS_IN_FILE_ORDER,
    read_results,
)
from milepost.plans.common_sql import (
    ALERTS_CTE,
    FINES_CTE,
    HAS_SPOT,
    PARSED_REPORTS_CTE,
    REPORTS_CTE,
    accident_reporter_sql,
)
from milepost.plans.detection import (
    AVG_SPEED_FINES_SQL,
    MULTI_ZONE_FINES_SQL,
    SPEED_FINES_SQL,
)
from milepost.plans.files import TRAFFIC_CONTROL_JOB_SQL
from milepost.sources.filesystem import StoragePath
from milepost.sources.results import read_csv
from milepost.sources.scratch import create_scratch_folder
from milepost.sources.tables import read_reports, read_table
from milepost.streaming import jobs, tables
from milepost.streaming.accident_warnings import start_accident_warnings, warnings_table
from milepost.streaming.late_reports import (
    late_reports_table,
    on_time_fines_table,
    start_punctual_fines,
)
from milepost.streaming.replay import replay, replay_files
from milepost.streaming.run import StreamJob, StreamRun
from milepost.streaming.traffic_control import run_stream_traffic_control

_log = logging.getLogger(__name__)

_PUNCTUAL = "abs(arrived_s::BIGINT - time_s) <= 120"


def stream_traffic_control_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three detectors on a stream of report files and read their CSV outputs back as one DataFrame."""
    lines = read_table(spark, data_dir, "report_lines").select("line")
    output_dir = create_scratch_folder(spark, "traffic-control")
    with replay(
        lines, F.substring_index("line", ",", 1).try_cast("int"), file_format="text"
    ) as feed:
        for is_last in feed.deliveries():
            run_stream_traffic_control(spark, feed.path, output_dir, final=is_last)
    return read_results(spark, output_dir)


STREAM_TRAFFIC_CONTROL_JOB_SQL = TRAFFIC_CONTROL_JOB_SQL


def stream_accident_reporter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect accidents in file order, without sorting by time, and tag each alert with the delivery that raised it."""
    output_dir = create_scratch_folder(spark, "accident-reporter")
    alerts_dir, delivery_by_batch = f"{output_dir}/{ACCIDENTS.file_name}", {}
    with replay_files(read_table(spark, data_dir, "report_lines")) as feed:
        for delivery_no, is_last in enumerate(feed.deliveries(), start=1):
            run_stream_traffic_control(
                spark, feed.path, output_dir, [ACCIDENTS_IN_FILE_ORDER], final=is_last
            )
            delivery_by_batch = (
                dict.fromkeys(StoragePath(spark, alerts_dir).names(), delivery_no)
                | delivery_by_batch
            )
    batches = [
        read_csv(spark, f"{alerts_dir}/{batch}", ACCIDENTS.schema).select(
            F.lit(delivery_no).alias("delivery_no"), "*"
        )
        for batch, delivery_no in delivery_by_batch.items()
    ]
    return reduce(DataFrame.union, batches)


STREAM_ACCIDENT_REPORTER_JOB_SQL = f"""
WITH {PARSED_REPORTS_CTE}, deliveries AS (
  SELECT file_id, (1 + 3 * (row_number() OVER (ORDER BY file_id) - 1) // count(*) OVER ())::INT AS delivery_no
  FROM (SELECT DISTINCT file_id FROM report_lines)
)
SELECT delivery_no, min(time_s) OVER w AS time1, max(time_s) OVER w AS time2, vid, xway, seg, dir, pos
FROM reports JOIN deliveries USING (file_id) WHERE spd = 0
WINDOW w AS (PARTITION BY vid, xway, dir, seg, pos ORDER BY file_id, line_id ROWS 3 PRECEDING)
QUALIFY count(*) OVER w = 4 AND time2::BIGINT - time1 = 90
"""


def stream_report_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stream of report lines in strict mode and return the resulting typed table."""
    run = _run_replay(
        read_table(spark, data_dir, "report_lines"), "line_id", jobs.start_ingest
    )
    return run.read("reports")


STREAM_REPORT_INGEST_SQL = f"WITH {PARSED_REPORTS_CTE} SELECT * FROM reports"


def stream_speed_fines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issue speed radar fines as reports arrive."""
    return _run_replay(
        read_reports(spark, data_dir), "arrived_s", jobs.start_speed_fines
    ).read("speed_fines")


STREAM_SPEED_FINES_SQL = SPEED_FINES_SQL


def stream_avg_speed_fines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issue average-speed fines as sessions close, replaying reports in event-time order."""
    return _run_replay(
        read_reports(spark, data_dir), "time_s", jobs.start_avg_speed_fines
    ).read("avg_speed_fines")


STREAM_AVG_SPEED_FINES_SQL = AVG_SPEED_FINES_SQL


def stream_multi_zone_fines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issue average-speed fines for all configured zones, using each zone's own session gap."""
    start = partial(
        jobs.start_multi_zone_fines, zones=read_table(spark, data_dir, "control_zones")
    )
    return _run_replay(read_reports(spark, data_dir), "time_s", start).read(
        "multi_zone_fines"
    )


STREAM_MULTI_ZONE_FINES_SQL = MULTI_ZONE_FINES_SQL


def stream_avg_speed_late_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issue average-speed fines in arrival order, dropping late reports whose session window has expired."""
    run = _run_replay(read_reports(spark, data_dir), "arrived_s", start_punctual_fines)
    _log.warning(
        "average-speed control dropped %d reports as late",
        late_reports_table(run).read().count(),
    )
    return on_time_fines_table(run).read()


STREAM_AVG_SPEED_LATE_DROP_SQL = f"""
WITH reports AS (
  SELECT * FROM position_reports WHERE seg BETWEEN 52 AND 56 AND {HAS_SPOT}
  QUALIFY (max(time_s::BIGINT) OVER (ORDER BY arrived_s::BIGINT RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - time_s >= 120) IS NOT TRUE
), {FINES_CTE}
SELECT time1, time2, vid, xway, dir, avg_spd FROM fines
"""


def stream_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise accident alerts immediately, based on the last four stopped reports to arrive per vehicle and location."""
    return _run_replay(
        read_reports(spark, data_dir), "arrived_s", jobs.start_accidents
    ).read("accidents")


STREAM_ACCIDENTS_SQL = f"WITH {REPORTS_CTE}, {accident_reporter_sql('arrived_s, report_id')} SELECT * FROM alerts"


def stream_accidents_reordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise accident alerts in event-time order, buffering reports that arrive up to two minutes early or late."""
    run = _run_replay(
        read_reports(spark, data_dir), "arrived_s", jobs.start_reordered_accidents
    )
    return run.read("reordered_accidents")


STREAM_ACCIDENTS_REORDERED_SQL = f"""
WITH reports AS (SELECT * FROM position_reports WHERE {_PUNCTUAL}), {ALERTS_CTE}
SELECT * FROM alerts
"""


def stream_report_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reports, including resends, as they arrive and return the resulting table."""
    run = _run_replay(
        read_reports(spark, data_dir), "arrived_s", tables.start_report_dedup
    )
    return tables.unique_reports_table(run).read().drop("hour_no")


STREAM_REPORT_DEDUP_SQL = """
SELECT report_id, time_s, vid, spd, xway, lane, dir, seg, pos, arrived_s FROM position_reports
QUALIFY row_number() OVER (PARTITION BY time_s, vid, spd, xway, lane, dir, seg, pos ORDER BY arrived_s, report_id) = 1
"""


def stream_vehicle_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each vehicle's latest known position from the report stream."""
    run = _run_replay(
        read_reports(spark, data_dir), "arrived_s", tables.start_vehicle_positions
    )
    return tables.positions_table(run).read()


STREAM_VEHICLE_POSITIONS_SQL = f"""
SELECT vid, report_id, time_s, spd, xway, lane, dir, seg, pos FROM position_reports WHERE {HAS_SPOT}
QUALIFY row_number() OVER (PARTITION BY vid ORDER BY time_s DESC, report_id DESC) = 1
"""


def stream_segment_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate vehicle counts, mean speed, and speeding and stopped reports per segment and five-minute window."""
    return _run_replay(
        read_reports(spark, data_dir), "arrived_s", jobs.start_segment_traffic
    ).read("segment_traffic")


STREAM_SEGMENT_TRAFFIC_SQL = f"""
SELECT xway, dir, seg, floor(time_s / 300)::BIGINT * 300 AS window_s, count(*) AS n_reports,
       count(DISTINCT vid) AS n_vehicles, count(*) FILTER (spd > 90) AS n_speeding,
       count(*) FILTER (spd = 0) AS n_stopped, sum(spd) / count(spd) AS mean_spd
FROM position_reports WHERE {_PUNCTUAL} AND {HAS_SPOT} GROUP BY ALL
"""


def stream_accident_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate warnings for moving vehicles with an active accident alert at most one segment length ahead."""
    return warnings_table(
        _run_replay(read_reports(spark, data_dir), "time_s", start_accident_warnings)
    ).read()


STREAM_ACCIDENT_WARNINGS_SQL = f"""
WITH {REPORTS_CTE}, {ALERTS_CTE}
SELECT r.report_id, r.time_s, r.vid, r.xway, r.dir, r.pos, min(abs(a.pos - r.pos)) AS distance_m
FROM reports r JOIN alerts a ON a.xway = r.xway AND a.dir = r.dir AND r.time_s BETWEEN a.time2 AND a.time2::BIGINT + 60
WHERE r.spd > 0 AND (a.pos::BIGINT - r.pos) * CASE r.dir WHEN 0 THEN 1 WHEN 1 THEN -1 END BETWEEN 1 AND 5280
GROUP BY ALL
"""


def stream_silent_in_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles whose reports cease inside the controlled zone, which voids their average-speed check."""
    return _run_replay(
        read_reports(spark, data_dir), "time_s", jobs.start_silent_in_zone
    ).read("silent_in_zone")


STREAM_SILENT_IN_ZONE_SQL = """
WITH silences AS (
  SELECT vid, time_s FROM (SELECT DISTINCT vid, time_s FROM position_reports)
  QUALIFY (lead(time_s::BIGINT) OVER (PARTITION BY vid ORDER BY time_s) - time_s <= 120) IS NOT TRUE
)
SELECT vid, time_s, xway, lane, dir, seg, pos FROM position_reports JOIN silences USING (vid, time_s)
WHERE seg BETWEEN 52 AND 56
QUALIFY row_number() OVER (PARTITION BY vid, time_s ORDER BY report_id DESC) = 1
"""


def _run_replay(source_df: DataFrame, clock: str, start: StreamJob) -> StreamRun:
    spark = source_df.sparkSession
    run = StreamRun(spark, create_scratch_folder(spark, "stream"))
    with replay(source_df, clock) as feed:
        feed.play(start, run)
    return run

"""File-based jobs on `report_lines`, the archive of raw report files. Each writes to a new scratch directory."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from milepost.detectors.stops import (
    detect_ordered_accident_alerts,
    filter_stopped_reports,
)
from milepost.jobs import ingest
from milepost.jobs.traffic_control import (
    ACCIDENTS,
    AVG_SPEED_FINES,
    SPEED_FINES,
    ResultSpec,
    read_results,
    run_traffic_control,
)
from milepost.plans.common_sql import (
    ALERTS_CTE,
    DAY_NO,
    FINES_CTE,
    PARSED_REPORTS_CTE,
    accident_reporter_sql,
)
from milepost.sources.report_lines import parse_reports
from milepost.sources.scratch import (
    materialize,
    create_scratch_folder,
    temporary_folder,
)
from milepost.sources.tables import read_table


def traffic_control_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three detectors on the report files, write one CSV file each and read them back as one table."""
    output_dir = create_scratch_folder(spark, "traffic-control")
    with _restore_report_files(spark, data_dir) as input_dir:
        run_traffic_control(spark, input_dir, output_dir, single_file=True)
    return read_results(spark, output_dir)


TRAFFIC_CONTROL_JOB_SQL = f"""
WITH {PARSED_REPORTS_CTE}, {FINES_CTE}, {ALERTS_CTE}
SELECT 'speedfines' AS kind, time_s AS time1, NULL::INT AS time2, vid, xway, seg, dir, spd,
       NULL::INT AS pos, NULL::DOUBLE AS avg_spd
FROM reports WHERE spd > 90
UNION ALL SELECT 'avgspeedfines', time1, time2, vid, xway, NULL, dir, NULL, NULL, avg_spd FROM fines
UNION ALL SELECT 'accidents', time1, time2, vid, xway, seg, dir, NULL, pos, NULL FROM alerts
"""


def speed_radar_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The speed radar from report files to `speedfines.csv`, read back."""
    return _run_single_detector(spark, data_dir, SPEED_FINES)


SPEED_RADAR_JOB_SQL = f"WITH {PARSED_REPORTS_CTE} SELECT time_s, vid, xway, seg, dir, spd FROM reports WHERE spd > 90"


def average_speed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average-speed control from report files to `avgspeedfines.csv`, read back."""
    return _run_single_detector(spark, data_dir, AVG_SPEED_FINES)


AVERAGE_SPEED_JOB_SQL = f"WITH {PARSED_REPORTS_CTE}, {FINES_CTE} SELECT time1, time2, vid, xway, dir, avg_spd FROM fines"


def accident_reporter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accident reporter from report files to `accidents.csv`, read back."""
    return _run_single_detector(spark, data_dir, ACCIDENTS)


ACCIDENT_REPORTER_JOB_SQL = (
    f"WITH {PARSED_REPORTS_CTE}, {ALERTS_CTE} SELECT * FROM alerts"
)


def accidents_in_file_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect accident alerts with reports ordered by file and line instead of event time."""
    stopped_reports = materialize(
        filter_stopped_reports(
            parse_reports(read_table(spark, data_dir, "report_lines"))
        ),
        "stopped",
    )
    return detect_ordered_accident_alerts(stopped_reports, ["file_id", "line_id"])


ACCIDENTS_IN_FILE_ORDER_SQL = f"WITH {PARSED_REPORTS_CTE}, {accident_reporter_sql('file_id, line_id')} SELECT * FROM alerts"


def report_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the report files with strict parsing into a typed table partitioned by day."""
    with _restore_report_files(spark, data_dir) as input_dir:
        return ingest.ingest_reports(
            spark, input_dir, create_scratch_folder(spark, "ingest")
        )


REPORT_INGEST_SQL = f"WITH {PARSED_REPORTS_CTE} SELECT {DAY_NO} AS day_no, * EXCLUDE (line_id, file_id) FROM reports"


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed lines, each with its first invalid field and the rejection reason."""
    return ingest.quarantine_lines(
        read_table(spark, data_dir, "report_lines"),
        create_scratch_folder(spark, "rejected"),
    )


REJECTED_LINES_SQL = f"""
WITH {PARSED_REPORTS_CTE}
SELECT line_id, file_id, line, min(field_no) AS field_no, arg_min(reason, field_no) AS reason
FROM report_lines JOIN faults USING (line_id) GROUP BY ALL
"""


def strict_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the report files with no invalid lines and return the load status of every file."""
    return ingest.load_valid_files(
        read_table(spark, data_dir, "report_lines"),
        create_scratch_folder(spark, "whole-files"),
    )


STRICT_FILE_LOAD_SQL = f"""
WITH {PARSED_REPORTS_CTE}
SELECT file_id, count(*) AS n_lines, count(f.line_id) AS n_invalid, min(f.line_id) AS first_invalid_id,
       if(n_invalid = 0, 'loaded', 'failed') AS status, if(n_invalid = 0, n_lines, 0) AS n_loaded
FROM report_lines l LEFT JOIN (SELECT DISTINCT line_id FROM faults) f ON f.line_id = l.line_id
GROUP BY file_id
"""


@contextmanager
def _restore_report_files(spark: SparkSession, data_dir: str) -> Iterator[str]:
    """Write the archived lines unchanged to text files in a temporary directory and yield its path."""
    with temporary_folder(spark, "report-files") as temp_dir:
        read_table(spark, data_dir, "report_lines").select("line").write.mode(
            "append"
        ).text(temp_dir)
        yield temp_dir


def _run_single_detector(
    spark: SparkSession, data_dir: str, result: ResultSpec
) -> DataFrame:
    output_dir = create_scratch_folder(spark, result.kind)
    with _restore_report_files(spark, data_dir) as input_dir:
        run_traffic_control(spark, input_dir, output_dir, [result])
    return result.read(spark, output_dir)

"""Ingest raw report lines into typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.clock import day_no
from milepost.functions.lines import is_valid
from milepost.jobs.traffic_control import REJECTED_FOLDER, require_paths
from milepost.operators.joins import skew_join
from milepost.schema import PARSED_REPORT_SCHEMA, REPORT_FIELDS
from milepost.session import run_concurrently
from milepost.sources.report_lines import (
    diagnose_invalid_lines,
    invalid_lines,
    parse_reports,
    read_lines,
)
from milepost.sources.results import replacing_results
from milepost.sources.scratch import materialize
from milepost.sources.stored_table import VersionedTable

REPORTS_FOLDER = "reports"
QUARANTINE_FOLDER = "quarantine"


def ingest_reports(
    spark: SparkSession, input_path: str, output_folder: str
) -> DataFrame:
    """Overwrite `<output_folder>/reports`, a Parquet table partitioned by `day_no`, and return it.

    Invalid lines are written unchanged to `<output_folder>/rejected`. No shuffle is required.
    """
    require_paths(input_path, output_folder)
    table_path = f"{output_folder}/{REPORTS_FOLDER}"
    lines = read_lines(spark, input_path)
    reports = parse_reports(lines).withColumn("day_no", day_no("time_s"))
    with replacing_results(
        spark, output_folder, [REPORTS_FOLDER, REJECTED_FOLDER]
    ) as staging_path:
        run_concurrently(
            spark,
            lambda: reports.write.parquet(
                f"{staging_path}/{REPORTS_FOLDER}", partitionBy="day_no"
            ),
            lambda: invalid_lines(lines).write.text(
                f"{staging_path}/{REJECTED_FOLDER}"
            ),
        )
    return (
        spark.read.schema(reports.schema)
        .parquet(table_path)
        .select("day_no", *REPORT_FIELDS)
    )


def quarantine_lines(lines: DataFrame, output_folder: str) -> DataFrame:
    """Overwrite `<output_folder>/quarantine` with each invalid line and its first error, and return the table."""
    table_path = f"{output_folder}/{QUARANTINE_FOLDER}"
    rejected = diagnose_invalid_lines(lines)
    with replacing_results(
        lines.sparkSession, output_folder, [QUARANTINE_FOLDER]
    ) as staging_path:
        rejected.write.parquet(f"{staging_path}/{QUARANTINE_FOLDER}")
    return lines.sparkSession.read.schema(rejected.schema).parquet(table_path)


def get_loaded_files_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of typed reports, including `file_id`, that `load_valid_files` maintains at `path`."""
    return VersionedTable(spark, path, f"file_id bigint, {PARSED_REPORT_SCHEMA}")


def load_valid_files(lines: DataFrame, path: str) -> DataFrame:
    """Load each file that has no invalid lines and is not already in the table. Return one status row per file.

    `lines` must contain `line_id`, `file_id` and `line`. `n_loaded` is counted from the target table after the load.
    """
    table = get_loaded_files_table(lines.sparkSession, path)
    flagged_lines = lines.select(
        "file_id",
        F.when(~is_valid(F.col("line")), F.col("line_id")).alias("invalid_id"),
    )
    file_stats = flagged_lines.groupBy("file_id").agg(
        F.count("*").alias("n_lines"),
        F.count("invalid_id").alias("n_invalid"),
        F.min("invalid_id").alias("first_invalid_id"),
    )
    file_stats = materialize(file_stats, "verdicts")

    is_valid_file = F.col("n_invalid") == 0
    new_files = file_stats.filter(is_valid_file).join(
        table.read().select("file_id").distinct(), "file_id", "left_anti"
    )
    table.append(parse_reports(skew_join(lines, new_files, ["file_id"], "left_semi")))

    loaded_counts = table.read().groupBy("file_id").agg(F.count("*").alias("n_loaded"))
    status = F.when(is_valid_file, "loaded").otherwise("failed")
    return (
        file_stats.withColumn("status", status)
        .join(loaded_counts, "file_id", "left")
        .fillna(0, "n_loaded")
    )

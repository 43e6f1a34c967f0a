"""Read text lines and parse them into typed reports. Supports both batch and streaming DataFrames."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.lines import (
    first_field_error,
    is_valid,
    split_fields,
    cast_fields,
)

LINE_ORDER = ("file_ms", "file_key", "block_start", "line_no")
STREAM_LINE_ORDER = ("file", "block_start", "line_no")


def read_lines(spark: SparkSession, path: str, numbered: bool = False) -> DataFrame:
    """Read a text file, folder or glob as one row per `line`.

    If `numbered`, add the `LINE_ORDER` columns. Sorting by them reproduces the sequential read order,
    oldest file first, even though the files are still read in parallel splits.
    """
    order_exprs = [
        F.unix_millis("_metadata.file_modification_time"),
        F.xxhash64("_metadata.file_path"),
        F.col("_metadata.file_block_start"),
        F.monotonically_increasing_id(),
    ]
    order_cols = (
        [column.alias(name) for name, column in zip(LINE_ORDER, order_exprs)]
        if numbered
        else []
    )
    return spark.read.text(path).select(F.col("value").alias("line"), *order_cols)


def stream_lines(
    spark: SparkSession, folder: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream the text files arriving in a folder as one row per `line`, oldest file first.

    Each row includes `file` and `block_start`. Add `line_no` per micro-batch to complete `STREAM_LINE_ORDER`.
    """
    options = {"maxFilesPerTrigger": max_files_per_batch} if max_files_per_batch else {}
    lines = spark.readStream.options(**options).text(folder)
    lines_with_metadata = lines.select(
        "value", "_metadata.file_path", "_metadata.file_block_start"
    )
    return lines_with_metadata.toDF("line", "file", "block_start")


def validate_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Add a `report` struct column with the eight numeric fields parsed from each `line`.

    The struct is null for invalid lines. If `strict`, the query fails instead, reporting the line and its file.
    """
    line = F.col("line")
    report = F.when(is_valid(line), F.struct(*cast_fields(F.col("fields"))))
    if strict:
        error_message = F.format_string(
            "invalid report line '%s' %s", line, F.input_file_name()
        )
        report = report.otherwise(F.raise_error(error_message))
    # The generator blocks predicate pushdown, so each line is validated and parsed once regardless of later operations.
    exploded_report = F.explode(F.array(report))
    return (
        lines.withColumn("fields", split_fields(line))
        .withColumn("report", exploded_report)
        .drop("fields")
    )


def parse_reports(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Return the valid rows, replacing `line` with the eight parsed report fields."""
    valid_lines = validate_lines(lines, strict).filter(F.col("report").isNotNull())
    return valid_lines.select(*lines.drop("line").columns, "report.*")


def invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the rows whose `line` is not a valid report, unchanged."""
    return lines.filter(~is_valid(F.col("line")))


def diagnose_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid lines, each with the `field_no` and `reason` of its first validation error."""
    split_lines = invalid_lines(lines).withColumn("fields", split_fields(F.col("line")))
    return split_lines.withColumn("fault", first_field_error(F.col("fields"))).select(
        *lines.columns, "fault.*"
    )

"""Readers that load the Parquet input tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from milepost.schema import TABLE_SCHEMAS


def read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet file, folder or glob using the named table's schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at `<data_dir>/<name>.parquet`."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet", name)


def read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "position_reports")


def stream_reports(
    spark: SparkSession, folder: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream position reports from the Parquet files arriving in a folder, oldest file first."""
    options = {"maxFilesPerTrigger": max_files_per_batch} if max_files_per_batch else {}
    return (
        spark.readStream.options(**options)
        .schema(TABLE_SCHEMAS["position_reports"])
        .parquet(folder)
    )

"""Streaming jobs that keep a table up to date. The table itself is their state, so no report is dropped as late."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from milepost.functions.clock import HOUR_S
from milepost.functions.columns import bucket, all_not_null
from milepost.operators.joins import skew_join, broadcast_if_small
from milepost.schema import (
    ARRIVAL_ORDER,
    REPORT_FIELDS,
    SPOT,
    TABLE_SCHEMAS,
    TIME_ORDER,
)
from milepost.session import cached, run_concurrently
from milepost.sources.stored_table import VersionedTable
from milepost.streaming.run import StreamRun

_POSITION_SCHEMA = "vid bigint, report_id bigint, time_s int, spd int, xway bigint, lane int, dir int, seg int, pos int"
_POSITION_COLUMNS = ("report_id", "time_s", "spd", "xway", "lane", "dir", "seg", "pos")


def positions_table(run: StreamRun) -> VersionedTable:
    def get_latest_per_vehicle(reports: DataFrame) -> DataFrame:
        latest = F.max(F.struct(*TIME_ORDER, "spd", "lane", *SPOT)).alias("newest")
        return (
            reports.groupBy("vid")
            .agg(latest)
            .select("vid", *[f"newest.{name}" for name in _POSITION_COLUMNS])
        )

    return run.output_table(
        "positions", _POSITION_SCHEMA, resolve=get_latest_per_vehicle
    )


def start_vehicle_positions(reports: DataFrame, run: StreamRun) -> list[StreamingQuery]:
    """Upsert each vehicle's latest report with a non-null location into `positions_table`.

    A batch only appends one row per vehicle it contains. Reads and compaction keep the latest row.
    """
    return [
        run.for_each_batch(
            reports.filter(all_not_null(*SPOT)),
            "positions",
            positions_table(run).append,
        )
    ]


def unique_reports_table(run: StreamRun) -> VersionedTable:
    schema = f"{TABLE_SCHEMAS['position_reports']}, hour_no int"
    return run.output_table("unique_reports", schema, partition_by="hour_no")


def start_report_dedup(reports: DataFrame, run: StreamRun) -> list[StreamingQuery]:
    """Deduplicate reports into `unique_reports_table`, keeping the first to arrive however late its duplicates are.

    Duplicates match on all eight report fields, nulls included, regardless of `report_id`. They share an event time,
    so the job tracks a high-water mark per hour and looks up only the few reports at or below it, reading just their
    hourly partitions. Batches must be in arrival order.
    """

    def get_max_time_per_hour(df: DataFrame) -> DataFrame:
        return df.groupBy("hour_no").agg(F.max("newest_s").alias("newest_s"))

    table = unique_reports_table(run)
    high_water_marks = run.state_table(
        "newest_times", "hour_no int, newest_s int", resolve=get_max_time_per_hour
    )

    def insert_new_reports(batch: DataFrame, batch_no: int) -> None:
        with_hour = batch.withColumn("hour_no", bucket("time_s", HOUR_S).cast("int"))
        # 32-bit times span just over a million hours, which bounds this broadcast and the set collected below.
        joined = with_hour.join(
            F.broadcast(high_water_marks.read(before=batch_no)), "hour_no"
        )
        may_be_duplicate = F.col("time_s") <= F.col("newest_s")
        with cached(
            joined.filter(may_be_duplicate).select("hour_no", "time_s", "vid")
        ) as candidate_keys:
            stored = table.read(
                {
                    row.hour_no
                    for row in candidate_keys.select("hour_no").distinct().collect()
                },
                batch_no,
            )
            stored_matches = skew_join(
                stored,
                broadcast_if_small(candidate_keys.distinct()),
                candidate_keys.columns,
                "left_semi",
            )

            combined = with_hour.withColumn("is_new", F.lit(True)).unionByName(
                stored_matches.withColumn("is_new", F.lit(False))
            )
            first_arrival = F.min(F.struct("is_new", *ARRIVAL_ORDER)).alias("first")
            deduplicated = (
                combined.groupBy(*REPORT_FIELDS, "hour_no")
                .agg(first_arrival)
                .select(*REPORT_FIELDS, "hour_no", "first.*")
            )
            run_concurrently(
                run.spark,
                lambda: table.append(deduplicated.filter("is_new"), batch_no),
                lambda: high_water_marks.append(
                    with_hour.withColumnRenamed("time_s", "newest_s"), batch_no
                ),
            )

    return [run.for_each_batch(reports, "unique_reports", insert_new_reports)]

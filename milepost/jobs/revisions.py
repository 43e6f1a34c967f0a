"""Late-arriving revisions that correct, recover or withdraw reports."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.detectors.zone import (
    EXTENT_AGGREGATES,
    filter_fined_passes,
    with_extents,
    filter_zone_reports,
)
from milepost.functions.clock import day_no
from milepost.operators.joins import skew_join, broadcast_if_small, bloom_anti_join
from milepost.operators.sessions import sessionize
from milepost.rules import ZoneRule
from milepost.schema import (
    REPORT_FIELDS,
    REPORT_VALUES_SCHEMA,
    TABLE_SCHEMAS,
    VEHICLE_ON_ROAD,
)
from milepost.session import bounded_tasks
from milepost.sources.scratch import materialize, temporary_table
from milepost.sources.stored_table import VersionedTable

# For loads of up to this many days, writing one file per task and day is cheaper than shuffling all reports again.
_MAX_UNCOMPACTED_DAYS = 8


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision per `report_id` by arrival time, breaking ties by highest `revision_id`."""
    latest = F.max(F.struct("arrived_s", "revision_id", "withdrawn", *REPORT_FIELDS))
    return (
        revisions.groupBy("report_id")
        .agg(latest.alias("latest"))
        .select("report_id", "latest.*")
    )


class ReportStore:
    """A merge-on-read table keyed by `report_id` that accepts reports and revisions in any order.

    Original reports are stored unchanged and partitioned by day. A much smaller table holds the latest revision of
    each revised report, and the two are merged on read. A load therefore scans only its own day partitions, revisions
    never rewrite reports, and duplicate or stale revisions have no effect.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"report_id bigint, {REPORT_VALUES_SCHEMA}, day_no int"
        self._originals = VersionedTable(
            spark, f"{path}/originals", schema, partition_by="day_no"
        )
        self._revisions = VersionedTable(
            spark,
            f"{path}/revisions",
            TABLE_SCHEMAS["report_revisions"],
            resolve=latest_revisions,
        )

    def reports(self, days: Collection[int] | None = None) -> DataFrame:
        """Return the current reports, optionally limited to `days`. `revised` flags rows that come from a revision."""
        revisions = self._revisions.read()
        unrevised = bloom_anti_join(
            self._originals.read(days), revisions.select("report_id")
        )
        day_filter = F.lit(True) if days is None else day_no("time_s").isin(list(days))
        revised = revisions.filter(~F.col("withdrawn") & day_filter).select(
            "report_id", *REPORT_FIELDS, F.lit(True)
        )
        return unrevised.select(
            "report_id", *REPORT_FIELDS, F.lit(False).alias("revised")
        ).union(revised)

    def add_reports(self, reports: DataFrame) -> None:
        """Deduplicate reports and insert the new ones. Assumes a duplicate falls on the same day as its original."""
        reports_with_day = reports.select(
            "report_id", *REPORT_FIELDS, day_no("time_s").alias("day_no")
        )
        days = {
            row.day_no for row in reports_with_day.select("day_no").distinct().collect()
        }
        new_reports = reports_with_day.dropDuplicates(["report_id"]).join(
            self._originals.read(days), "report_id", "left_anti"
        )
        with bounded_tasks(reports_with_day):
            self._originals.append(
                new_reports, gather=len(days) > _MAX_UNCOMPACTED_DAYS
            )

    def apply_revisions(self, revisions: DataFrame) -> None:
        """Upsert or delete reports according to the revisions."""
        version = F.struct("arrived_s", "revision_id")
        revised_ids = broadcast_if_small(revisions.select("report_id").distinct())
        stored_revisions = self._revisions.read(
            only=lambda df: df.join(revised_ids, "report_id", "left_semi")
        )
        stored_versions = stored_revisions.select("report_id", version.alias("stored"))
        candidates = latest_revisions(revisions).join(
            stored_versions, "report_id", "left"
        )
        is_newer = F.col("stored").isNull() | (version > F.col("stored"))
        with temporary_table(candidates.filter(is_newer), "changes") as changes:
            if not changes.isEmpty():
                self._revisions.append(changes)


def compute_fine_changes(
    reports: DataFrame, revisions: DataFrame, zone: ZoneRule = ZoneRule()
) -> DataFrame:
    """The average-speed fines to `issue`, `cancel` or `amend` once the revisions are applied.

    Both states of the data go through one sessionization, told apart by a key.
    """
    latest = materialize(latest_revisions(revisions), "revisions")
    superseded = latest.select("report_id", F.lit(True).alias("superseded"))
    snapshot_flags = F.when(F.col("superseded"), F.lit([False])).otherwise(
        F.lit([False, True])
    )
    originals = skew_join(
        filter_zone_reports(reports, zone), superseded, ["report_id"], "left"
    )
    replacements = filter_zone_reports(latest.filter(~F.col("withdrawn")), zone)
    snapshots = originals.select(
        *REPORT_FIELDS, F.explode(snapshot_flags).alias("is_new")
    ).unionByName(replacements.select(*REPORT_FIELDS, F.lit(True).alias("is_new")))
    fines = filter_fined_passes(
        sessionize(
            with_extents(snapshots),
            [*VEHICLE_ON_ROAD, "is_new"],
            zone.gap_s,
            EXTENT_AGGREGATES,
        ),
        zone,
    )

    details = F.struct("time2", "avg_spd")
    old = F.col("old")
    new = F.col("new")
    return (
        fines.groupBy(*VEHICLE_ON_ROAD, "time1")
        .agg(
            F.max(F.when(~F.col("is_new"), details)).alias("old"),
            F.max(F.when(F.col("is_new"), details)).alias("new"),
        )
        .filter(~old.eqNullSafe(new))
        .select(
            *VEHICLE_ON_ROAD,
            "time1",
            F.when(old.isNull(), "issue")
            .when(new.isNull(), "cancel")
            .otherwise("amend")
            .alias("action"),
            old["time2"].alias("old_time2"),
            new["time2"].alias("new_time2"),
            old["avg_spd"].alias("old_spd"),
            new["avg_spd"].alias("new_spd"),
        )
    )

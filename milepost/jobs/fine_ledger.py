"""A table of average-speed fines, kept current by runs that each see only their new reports."""

from bisect import bisect_left, bisect_right

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.detectors.zone import (
    AVG_FINE_COLUMNS,
    AVG_FINE_SCHEMA,
    SESSION_SCHEMA,
    extend_sessions,
    filter_fined_passes,
    filter_zone_reports,
)
from milepost.functions.clock import DAY_S, day_no
from milepost.rules import ZoneRule
from milepost.sources.stored_table import VersionedTable

_DAY_UPPER_BOUND = 2**31


class FineLedger:
    """Maintains a fines table that, after each run, matches a full recompute over all reports received so far.

    A late report can extend a session or merge two, and therefore insert, update or delete a fine. Its effect
    depends only on the extents of the adjacent sessions, so the ledger stores sessions instead of reports.
    Sessions and fines are both partitioned by end day. A run overwrites only the partitions for days within
    the session gap of its reports and for the end days of sessions that overlap those days.
    """

    def __init__(
        self, spark: SparkSession, folder: str, zone: ZoneRule = ZoneRule()
    ) -> None:
        self._zone = zone
        self._sessions = VersionedTable(
            spark, f"{folder}/sessions", f"{SESSION_SCHEMA}, end_day int", "end_day"
        )
        self._fines = VersionedTable(
            spark, f"{folder}/fines", f"{AVG_FINE_SCHEMA}, end_day int", "end_day"
        )

    def fines(self, after_run: int | None = None) -> DataFrame:
        """Return the current fines, or the snapshot as of run `after_run` if given."""
        return self._fines.read(
            before=None if after_run is None else after_run + 1
        ).select(*AVG_FINE_COLUMNS)

    def run(self, run_no: int, new_reports: DataFrame) -> None:
        """Process new reports. Run numbers must increase; retrying a run completes it or is a no-op."""
        zone_reports = filter_zone_reports(new_reports, self._zone)
        days = self._affected_days(zone_reports, run_no)
        sessions = extend_sessions(
            self._sessions.read(days, before=run_no), zone_reports, self._zone
        )
        self._sessions.replace(
            sessions.withColumn("end_day", day_no("time2")), run_no, days
        )
        self._fines.replace(
            filter_fined_passes(self._sessions.read(days), self._zone), run_no, days
        )

    def _affected_days(self, zone_reports: DataFrame, run_no: int) -> set[int]:
        """Return the day partitions the reports can affect. Safe to collect: 32-bit times span under 50,000 days."""
        gap_s = self._zone.gap_s
        daily_bounds = (
            zone_reports.groupBy(day_no("time_s"))
            .agg(F.min("time_s"), F.max("time_s"))
            .collect()
        )
        day_ranges = (
            range((first_s - gap_s) // DAY_S, (last_s + gap_s) // DAY_S + 1)
            for _, first_s, last_s in daily_bounds
        )
        nearby_days = sorted(set().union(*day_ranges))
        if not nearby_days:
            return set()
        candidate_sessions = self._sessions.read(
            range(nearby_days[0], _DAY_UPPER_BOUND), before=run_no
        )
        partition_bounds = (
            candidate_sessions.groupBy("end_day").agg(F.min(day_no("time1"))).collect()
        )
        return {
            *nearby_days,
            *(
                end
                for end, start in partition_bounds
                if bisect_left(nearby_days, start) < bisect_right(nearby_days, end)
            ),
        }

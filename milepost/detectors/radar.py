"""Speed radar: fines for individual reports that exceed the speed limit."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.operators.joins import MAX_BROADCAST_ROWS
from milepost.operators.stretches import covers, build_stretch_index
from milepost.rules import SPEED_LIMIT

SPEED_FINE_COLUMNS = ("time_s", "vid", "xway", "seg", "dir", "spd")


def is_speeding(speed_limit: Column | int = SPEED_LIMIT) -> Column:
    return F.col("spd") > speed_limit


def speed_fines(reports: DataFrame, speed_limit: int = SPEED_LIMIT) -> DataFrame:
    """Return one fine per report strictly above the limit, including duplicates. Supports batch and streaming."""
    return reports.filter(is_speeding(speed_limit)).select(*SPEED_FINE_COLUMNS)


def detect_restricted_speed_fines(
    reports: DataFrame,
    restrictions: DataFrame,
    speed_limit: int = SPEED_LIMIT,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Return fines based on the posted limit at each report's location and time, defaulting to `speed_limit`.

    When restrictions overlap, the lowest limit applies, with ties broken by lowest `restriction_id`. An anti
    join drops matches that have a higher-precedence restriction, which avoids grouping or shuffling the reports.
    """

    def restriction_applies(alias: str) -> Column:
        time_s = F.col("report.time_s")
        to_s = F.col(f"{alias}.to_s")
        return (
            covers(alias, "report")
            & (time_s >= F.col(f"{alias}.from_s"))
            & (to_s.isNull() | (time_s < to_s))
        )

    def precedence(alias: str) -> Column:
        return F.struct(f"{alias}.speed_limit", f"{alias}.restriction_id")

    restriction_index = build_stretch_index(restrictions, max_broadcast_rows)
    effective_limit = F.coalesce("posted.speed_limit", F.lit(speed_limit))
    (lowest_limit,) = restrictions.agg(
        F.least(F.min("speed_limit"), F.lit(speed_limit))
    ).first()
    return (
        reports.filter(is_speeding(lowest_limit))
        .alias("report")
        .join(restriction_index.alias("posted"), restriction_applies("posted"), "left")
        .filter(is_speeding(effective_limit))
        .join(
            restriction_index.alias("rival"),
            restriction_applies("rival") & (precedence("rival") < precedence("posted")),
            "left_anti",
        )
        .select(
            *[f"report.{name}" for name in SPEED_FINE_COLUMNS],
            effective_limit.alias("speed_limit"),
            "posted.restriction_id",
        )
    )

"""Where further average-speed zones would catch the most speeders whom the present ones miss.

A *site* is a stretch of one highway, as long as the present zone. Every site is tried as a zone in one pass over
the reports, and the best are then picked one by one: the greedy answer to a maximum-coverage problem.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from milepost.detectors.zone import (
    EXTENT_AGGREGATES,
    filter_complete_passes,
    exceeds_avg_limit,
    with_extents,
)
from milepost.functions.columns import any_of, all_not_null
from milepost.operators.sessions import merge_spans, sessionize
from milepost.rules import ZoneRule
from milepost.schema import SEGMENTS_PER_HIGHWAY, SPOT, VEHICLE_ON_ROAD
from milepost.sources.scratch import temporary_table

_SELECTED_SITES_SCHEMA = (
    "pick_no int, xway bigint, first_seg int, n_caught bigint, n_new bigint"
)


def select_new_zone_sites(
    reports: DataFrame, n_sites: int = 10, zone: ZoneRule = ZoneRule()
) -> DataFrame:
    """Return up to `n_sites` sites, best first, with the total and newly caught vehicle counts for each.

    `zone` is assumed to exist on every highway, and a site cannot overlap an existing or selected zone. Ties are
    broken by lowest highway, then lowest segment. Selection stops early when no site catches a new vehicle.
    """
    # The road network bounds the size of each site set. Vehicles with the same set collapse into one weighted row.
    sites = F.sort_array(F.collect_set(F.struct("xway", "first_seg"))).alias("sites")
    sites_per_vehicle = (
        find_speeding_passes_by_site(reports, zone).groupBy("vid").agg(sites)
    )
    selected: list[Row] = []
    with temporary_table(
        sites_per_vehicle.groupBy("sites").count(), "speeders"
    ) as speeders:
        while len(selected) < n_sites and (
            best_site := _find_best_site(speeders, zone, selected)
        ):
            selected.append(best_site)
    ranked_rows = [(pick_no, *row) for pick_no, row in enumerate(selected, start=1)]
    return reports.sparkSession.createDataFrame(ranked_rows, _SELECTED_SITES_SCHEMA)


def find_speeding_passes_by_site(
    reports: DataFrame, zone: ZoneRule = ZoneRule()
) -> DataFrame:
    """Return the passes that `zone` would fine if it started at `first_seg`, for every possible start segment.

    Reports are sessionized per segment before being exploded to the sites that contain that segment.
    """
    seg = F.col("seg")
    first_seg = F.col("first_seg")
    max_offset = zone.last_seg - zone.first_seg
    valid_reports = reports.filter(
        all_not_null(*SPOT) & seg.between(0, SEGMENTS_PER_HIGHWAY - 1)
    )
    visits = sessionize(
        with_extents(valid_reports),
        [*VEHICLE_ON_ROAD, "seg"],
        zone.gap_s,
        EXTENT_AGGREGATES,
    )
    exploded = visits.withColumn(
        "first_seg", F.explode(F.sequence(seg - max_offset, seg))
    )
    site_visits = exploded.filter(
        first_seg.between(0, SEGMENTS_PER_HIGHWAY - 1 - max_offset)
    )
    sessions = merge_spans(
        site_visits, [*VEHICLE_ON_ROAD, "first_seg"], zone.gap_s, EXTENT_AGGREGATES
    )
    return filter_complete_passes(sessions, first_seg, first_seg + max_offset).filter(
        exceeds_avg_limit(zone.avg_limit)
    )


def _find_best_site(
    speeders: DataFrame, zone: ZoneRule, selected: Sequence[Row]
) -> Row | None:
    def has_zone_within(max_segments: int, site: Column) -> Column:
        def is_near(first_seg: int) -> Column:
            return F.abs(site["first_seg"] - first_seg) <= max_segments

        return any_of(
            [
                is_near(zone.first_seg),
                *(
                    (site["xway"] == row.xway) & is_near(row.first_seg)
                    for row in selected
                ),
            ]
        )

    n_new = F.when(
        F.exists("sites", lambda site: has_zone_within(0, site)), 0
    ).otherwise(F.col("count"))
    exploded = speeders.withColumn("n_new", n_new).withColumn(
        "site", F.explode("sites")
    )
    candidates = exploded.filter(
        ~has_zone_within(zone.last_seg - zone.first_seg, F.col("site"))
    )
    totals = candidates.groupBy("site.xway", "site.first_seg").agg(
        F.sum("count"), F.sum("n_new").alias("n_new")
    )
    return (
        totals.filter(F.col("n_new") > 0)
        .orderBy(F.desc("n_new"), "xway", "first_seg")
        .first()
    )

"""Reconstruct per-car tracks for vehicle ids that are shared or cloned.

Cars report at a fixed interval, so the next position can be extrapolated from the speed. An id is *shared* if
it reports two positions within one interval. Each sighting of a shared id is linked to the later sighting on
the same road that best matches its forecast, and each chain of links is one car's track. Sightings one interval
apart are linked first; only those left unmatched are searched over longer gaps, to allow for lost reports.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milepost.detectors.zone import (
    AVG_FINE_COLUMNS,
    EXTENT_AGGREGATES,
    filter_fined_passes,
    with_extents,
    filter_zone_reports,
)
from milepost.functions.columns import bucket, all_not_null, wide
from milepost.functions.speed import MPH_PER_M_PER_S
from milepost.operators.graphs import with_roots
from milepost.operators.joins import skew_join
from milepost.operators.proximity import with_neighbours
from milepost.operators.sessions import sessionize
from milepost.rules import MAX_SILENCE_S, ZoneRule
from milepost.schema import (
    MAX_PLAUSIBLE_MPH,
    REPORT_INTERVAL_S,
    ROAD,
    VEHICLE_ON_ROAD,
    WEST,
)
from milepost.sources.scratch import materialize

_SIGHTING_COLUMNS = (*VEHICLE_ON_ROAD, "time_s", "pos")

# Maximum deviation of a car's next report from its expected time and forecast position.
_JITTER_S = 2
_MAX_LINK_DISTANCE_M = 400
# Link penalties, in metres of forecast error: per lost report, per second of jitter and per mph of speed change.
_LOST_REPORT_COST = 150
_OFF_INTERVAL_COST = 60
_SPEED_CHANGE_COST = 2


def with_tracks(reports: DataFrame) -> DataFrame:
    """Add a `shared` flag to every report and, for shared ids, a `track_id` that identifies the car and trip.

    The track id is the `report_id` of the track's first sighting. It is null for ids that are not shared and
    for reports with no road or position, so use `vid` and `track_id` together to identify a car.
    """
    shared_ids = materialize(_find_shared_ids(reports), "shared-ids")
    unshared_df = skew_join(reports, shared_ids, ["vid"], "left_anti").withColumn(
        "shared", F.lit(False)
    )
    shared_df = skew_join(reports, shared_ids, ["vid"], "left_semi").withColumn(
        "shared", F.lit(True)
    )
    tracked_df = skew_join(
        shared_df, _build_tracks(shared_df), _SIGHTING_COLUMNS, "left"
    )
    return unshared_df.unionByName(tracked_df, allowMissingColumns=True).select(
        *reports.columns, "shared", "track_id"
    )


def avg_speed_fines_per_car(
    tracked_reports: DataFrame, zone: ZoneRule = ZoneRule()
) -> DataFrame:
    """Compute average-speed fines from the output of `with_tracks`, so no fine mixes reports from different cars."""
    spans = with_extents(filter_zone_reports(tracked_reports, zone))
    sessions = sessionize(
        spans, [*VEHICLE_ON_ROAD, "track_id"], zone.gap_s, EXTENT_AGGREGATES
    )
    return filter_fined_passes(sessions, zone).select(*AVG_FINE_COLUMNS, "track_id")


def _find_shared_ids(reports: DataFrame) -> DataFrame:
    """Return ids with two positions in one interval. A report picked up on two roads has one position and is not flagged."""
    return (
        reports.groupBy("vid", bucket("time_s", REPORT_INTERVAL_S - _JITTER_S))
        .agg((F.min("pos") != F.max("pos")).alias("in_two_places"))
        .filter("in_two_places")
        .select("vid")
        .distinct()
    )


def _build_tracks(reports: DataFrame) -> DataFrame:
    plausible_spd = F.when(F.col("spd").between(0, MAX_PLAUSIBLE_MPH), F.col("spd"))
    sightings = materialize(
        reports.filter(all_not_null(*ROAD, "pos"))
        .groupBy(*_SIGHTING_COLUMNS)
        .agg(F.min("report_id").alias("node"), F.max(plausible_spd).alias("spd")),
        "sightings",
    )
    direct_links = materialize(
        _link_sightings(sightings, sightings, beats=[1]), "steps"
    )
    unmatched_ends = sightings.join(
        direct_links.select(F.col("parent").alias("node")), "node", "left_anti"
    )
    unmatched_starts = sightings.join(direct_links, "node", "left_anti")
    gap_links = _link_sightings(
        unmatched_ends,
        unmatched_starts,
        beats=range(1, MAX_SILENCE_S // REPORT_INTERVAL_S + 1),
        hindsight=True,
    )
    return with_roots(sightings, direct_links.unionByName(gap_links)).select(
        *_SIGHTING_COLUMNS, F.col("root").alias("track_id")
    )


def _link_sightings(
    earlier: DataFrame, later: DataFrame, beats: Sequence[int], hindsight: bool = False
) -> DataFrame:
    """Return one-to-one links from an earlier `parent` to a later `node`, `beats` reporting intervals apart.

    Keeps the lowest-cost link per earlier sighting, then the lowest-cost remaining link per later sighting. With
    `hindsight`, later sightings are also extrapolated backwards, to match earlier ones that have no usable speed.
    """
    forecasts = _extrapolate_positions(earlier, list(beats))
    targets = later.withColumn("forwards", F.lit(True))
    if hindsight:
        forecasts = forecasts.unionByName(
            _extrapolate_positions(later, [-offset for offset in beats])
        )
        targets = targets.unionByName(earlier.withColumn("forwards", F.lit(False)))
    targets = targets.withColumns(
        {
            "first_s": wide("time_s") - _JITTER_S,
            "last_s": wide("time_s") + _JITTER_S,
            "label": F.struct("node", "time_s", "spd"),
        }
    )

    candidate = F.col("found.label")
    is_forward = F.col("forwards")
    cost = (
        F.col("found.distance_m")
        + _LOST_REPORT_COST * (F.abs("beats") - 1)
        + _OFF_INTERVAL_COST * F.abs(candidate["time_s"] - F.col("time_s"))
        + _SPEED_CHANGE_COST * F.zeroifnull(F.abs(candidate["spd"] - F.col("spd")))
    )
    links = (
        with_neighbours(
            forecasts, targets, [*VEHICLE_ON_ROAD, "forwards"], _MAX_LINK_DISTANCE_M
        )
        .withColumn("found", F.explode(F.array("below", "level", "above")))
        .filter(all_not_null("found"))
        .select(
            F.when(is_forward, F.col("node"))
            .otherwise(candidate["node"])
            .alias("parent"),
            F.when(is_forward, candidate["node"])
            .otherwise(F.col("node"))
            .alias("node"),
            cost.alias("cost"),
        )
    )
    for endpoint in ("parent", "node"):
        cost_window = Window.partitionBy(endpoint).orderBy("cost", "parent", "node")
        links = links.withColumn("choice", F.row_number().over(cost_window)).filter(
            F.col("choice") == 1
        )
    return links.select("parent", "node")


def _extrapolate_positions(sightings: DataFrame, beats: list[int]) -> DataFrame:
    """Extrapolate each sighting at its reported speed by each signed number of reporting intervals in `beats`."""
    elapsed_s = F.col("beats") * REPORT_INTERVAL_S
    direction_sign = F.when(F.col("dir") == WEST, -1).otherwise(1)
    return (
        sightings.filter(all_not_null("spd"))
        .withColumn("beats", F.explode(F.lit(beats)))
        .withColumns(
            {
                "forwards": F.col("beats") > 0,
                "time_s": wide("time_s") + elapsed_s,
                "pos": F.col("pos")
                + wide(direction_sign * elapsed_s * F.col("spd") / MPH_PER_M_PER_S),
            }
        )
    )

"""Nearest-neighbour search along a road at a given second, without enumerating all pairs in range."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.columns import bucket, buckets_between, wide
from milepost.operators.joins import skew_join
from milepost.operators.search import with_rank
from milepost.operators.timeline import join_seconds
from milepost.schema import EAST, WEST


def with_neighbours(
    points: DataFrame, candidates: DataFrame, keys: Sequence[str], reach_m: int
) -> DataFrame:
    """Add to each point (keys, `time_s`, `pos`) the nearest candidates active in that second.

    A candidate has a `label` and is at `pos` from `first_s` to `last_s` inclusive; ties at one position are
    broken by the smallest label. The new columns `below`, `level` and `above` are structs of
    `distance_m` and `label` for the nearest candidate at a lower, equal and higher position, or
    null if there is none within `reach_m`.

    For each second and road cell that contains a point, candidate positions are collected into a sorted
    array, with at most one entry per metre, and binary searched. `points` is read twice.
    """
    cell_m = 2 * reach_m
    snapshot_keys = [*keys, "cell", "time_s"]
    points = points.withColumn("cell", bucket("pos", cell_m))
    cells_in_range = buckets_between(
        wide("pos") - reach_m, wide("pos") + reach_m, cell_m
    )
    active_candidates = join_seconds(
        candidates.select(
            *keys,
            "pos",
            "first_s",
            "last_s",
            "label",
            F.explode(cells_in_range).alias("cell")
        ),
        points.select(*snapshot_keys).distinct(),
        [*keys, "cell"],
    )
    snapshots = (
        active_candidates.groupBy(*snapshot_keys, "pos")
        .agg(F.min("label").alias("label"))
        .groupBy(*snapshot_keys)
        .agg(F.sort_array(F.collect_list(F.struct("pos", "label"))).alias("present"))
        .select(
            *snapshot_keys,
            F.col("present.pos").alias("positions"),
            F.col("present.label").alias("labels")
        )
    )
    joined_df = skew_join(points, snapshots, snapshot_keys, "left")
    ranked_df = with_rank(
        joined_df, "rank", F.col("positions"), F.col("pos"), 2 * cell_m
    )

    def neighbour_at(index: Column, max_distance_m: int) -> Column:
        distance_m = F.abs(wide(F.get("positions", index)) - F.col("pos"))
        neighbour = F.struct(
            distance_m.cast("int").alias("distance_m"),
            F.get("labels", index).alias("label"),
        )
        return F.when(distance_m <= max_distance_m, neighbour)

    floor_idx = F.col("rank") - 1
    below_idx = F.when(
        F.get("positions", floor_idx) == F.col("pos"), floor_idx - 1
    ).otherwise(floor_idx)
    return ranked_df.withColumns(
        {
            "below": neighbour_at(below_idx, reach_m),
            "level": neighbour_at(floor_idx, 0),
            "above": neighbour_at(floor_idx + 1, reach_m),
        }
    ).drop("cell", "positions", "labels", "rank")


def neighbour_ahead() -> Column:
    """Select the `with_neighbours` result in the point's direction of travel, or null for an unknown `dir`."""
    return F.when(F.col("dir") == EAST, F.col("above")).when(
        F.col("dir") == WEST, F.col("below")
    )

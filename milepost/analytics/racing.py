"""Detect groups of vehicles that repeatedly speed through the zone together.

Two fines form a *joint run* when they are on the same road and both their start and end times are close. Two
vehicles are linked if they have at least two joint runs. In dense traffic nearly all joint runs are coincidental,
and their number grows quadratically with traffic volume, so the algorithm avoids enumerating them:

* vehicles with a single fine cannot be linked and are filtered out;
* vehicles with identical fines are grouped into a *convoy*, which is matched once for all its members;
* a convoy is joined on pairs of its fines, so the join only produces likely links;
* it falls back to joining on single fines only when counts of nearby fines show the pairwise join to be more
  expensive, e.g. for an id shared by thousands of cars.

The cost per convoy is therefore bounded by the number of pairs of its own fines, regardless of traffic density.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.detectors import avg_speed_fines
from milepost.functions.columns import all_of, buckets_between, wide
from milepost.operators.graphs import with_components
from milepost.operators.joins import skew_join, never_broadcast
from milepost.rules import ZoneRule
from milepost.schema import ROAD
from milepost.sources.scratch import materialize

_TIME_COLUMNS = ("time1", "time2")


def detect_racing_groups(
    reports: DataFrame,
    zone: ZoneRule = ZoneRule(),
    within_s: int = 20,
    pair_cost: float = 1.0,
) -> DataFrame:
    """Return each linked vehicle with its partner count, group id (the group's minimum `vid`) and group size.

    `pair_cost` is the cost of one pair of a convoy's own fines relative to one candidate match in the single-fine
    join. It only selects the join strategy and does not affect the result.
    """
    if not 0 <= 2 * within_s <= zone.gap_s:
        raise ValueError(
            "within_s must lie between 0 and half the gap, so that a fine joins a vehicle only once"
        )
    members, runs = group_into_convoys(avg_speed_fines(reports, zone))
    joint_run_counts = (
        match_convoys(runs, within_s, pair_cost)
        .groupBy("a", "b")
        .agg(F.sum("joint_runs").alias("joint_runs"))
    )
    edges = materialize(joint_run_counts.filter(F.col("joint_runs") >= 2), "links")

    convoy_sizes = members.filter(F.col("vid") == F.col("node")).select("node", "size")
    partner_counts = (
        convoy_sizes.withColumn("n_partners", F.col("size") - 1)
        .unionByName(
            edges.select("a.node", F.col("b.size").alias("n_partners")),
            allowMissingColumns=True,
        )
        .unionByName(
            edges.select("b.node", F.col("a.size").alias("n_partners")),
            allowMissingColumns=True,
        )
        .groupBy("node")
        .agg(F.max("size").alias("size"), F.sum("n_partners").alias("n_partners"))
        .filter(F.col("n_partners") > 0)
    )
    components = with_components(
        partner_counts,
        edges.select(F.col("a.node").alias("src"), F.col("b.node").alias("dst")),
    )
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), F.sum("size").alias("group_size")
    )
    return skew_join(
        members, skew_join(components, groups, ["component"]), ["node"]
    ).select("vid", "n_partners", "group_id", "group_size")


def group_into_convoys(avg_fines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Group vehicles with identical sets of two or more fines into convoys, returning `(members, runs)`.

    `members` lists each vehicle with its convoy's minimum `vid` (`node`) and `size`; `runs` lists each convoy's runs.
    Sets of fines are compared by a 128-bit hash, so a vehicle's fines are never collected into a single row.
    """
    fines = materialize(
        avg_fines.select("vid", F.struct(*ROAD, *_TIME_COLUMNS).alias("run")), "fines"
    )
    signature = F.array(
        *[F.bit_xor(F.xxhash64(F.lit(seed), "run")) for seed in range(2)]
    )
    vehicles = fines.groupBy("vid").agg(
        F.count("*").alias("n_runs"), signature.alias("signature")
    )
    repeat_offenders = vehicles.filter(F.col("n_runs") >= 2)
    convoys = repeat_offenders.groupBy("signature").agg(
        F.min("vid").alias("node"), F.count("*").alias("size")
    )
    members = materialize(
        skew_join(repeat_offenders, convoys, ["signature"]).select(
            "vid", "node", "size"
        ),
        "speeders",
    )
    runs = skew_join(fines, members.filter(F.col("vid") == F.col("node")), ["vid"])
    return members, runs.select(F.struct("node", "size").alias("convoy"), "run")


def match_convoys(runs: DataFrame, within_s: int, pair_cost: float = 1.0) -> DataFrame:
    """Return one row per match between convoys `a` and `b`, with the number of `joint_runs` in that match."""
    runs = materialize(_with_join_strategy(runs, within_s, pair_cost), "runs")
    pairwise_runs = runs.filter("by_pairs")
    later_runs = pairwise_runs.select("convoy", F.col("run").alias("later"))
    run_pairs = skew_join(pairwise_runs, later_runs, ["convoy"]).filter(
        F.col("run") < F.col("later")
    )
    pair_matches = _join_on_time_proximity(
        run_pairs, run_pairs, ["run", "later"], within_s
    ).filter(F.col("a") < F.col("b"))
    single_matches = _join_on_time_proximity(
        runs.filter(~F.col("by_pairs")), runs, ["run"], within_s
    )
    return pair_matches.union(
        single_matches.filter(F.col("by_pairs") | (F.col("a") < F.col("b")))
    ).drop("by_pairs")


def _with_join_strategy(runs: DataFrame, within_s: int, pair_cost: float) -> DataFrame:
    """Add a `by_pairs` flag choosing each convoy's join strategy from the run counts of the cells it would probe."""
    cell_sizes = _explode_to_grid_cells(runs, ["run"], within_s).groupBy("cell").count()
    probed_cells = skew_join(
        never_broadcast(_explode_to_grid_cells(runs, ["run"], within_s, within_s)),
        cell_sizes,
        ["cell"],
    )
    n_runs = F.count_distinct("run")
    by_pairs = pair_cost * n_runs * (n_runs - 1) / 2 <= F.sum("count")
    return skew_join(
        runs, probed_cells.groupBy("convoy").agg(by_pairs.alias("by_pairs")), ["convoy"]
    )


def _join_on_time_proximity(
    left: DataFrame, right: DataFrame, run_cols: Sequence[str], within_s: int
) -> DataFrame:
    """Join rows whose `run_cols` all form joint runs, returning convoys `a` and `b` and the `by_pairs` flag of `b`."""
    left_cells = (
        _explode_to_grid_cells(left, run_cols, within_s, within_s)
        .select("cell", "convoy", "times")
        .toDF("cell", "a", "a_times")
    )
    right_cells = _explode_to_grid_cells(right, run_cols, within_s).withColumnRenamed(
        "convoy", "b"
    )
    axes = range(len(run_cols) * len(_TIME_COLUMNS))
    within_tolerance = all_of(
        F.abs(F.col("a_times")[axis] - F.col("times")[axis]) <= within_s
        for axis in axes
    )
    matched = skew_join(never_broadcast(left_cells), right_cells, ["cell"]).filter(
        within_tolerance
    )
    return matched.select(
        "a", "b", "by_pairs", F.lit(len(run_cols)).alias("joint_runs")
    )


def _explode_to_grid_cells(
    df: DataFrame, run_cols: Sequence[str], within_s: int, radius_s: int = 0
) -> DataFrame:
    """Add the `times` of `run_cols` and explode each row to every grid `cell` within `radius_s` of those times."""
    times = [
        wide(f"{run_col}.{name}") for run_col in run_cols for name in _TIME_COLUMNS
    ]
    axes = [f"axis_{i}" for i in range(len(times))]
    for axis, time_s in zip(axes, times):
        df = df.withColumn(
            axis,
            F.explode(
                buckets_between(time_s - radius_s, time_s + radius_s, 3 * within_s + 1)
            ),
        )
    cell = F.array(
        *[wide(f"{run_col}.{name}") for run_col in run_cols for name in ROAD], *axes
    )
    return df.withColumns({"cell": cell, "times": F.array(*times)}).drop(*axes)

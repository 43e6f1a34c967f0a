"""Relationships between accidents: multi-vehicle collisions, incident clusters and secondary accidents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.detectors.stops import ACCIDENT_COLUMNS
from milepost.functions.columns import all_not_null, wide
from milepost.operators.graphs import with_components, with_node_ids, with_roots
from milepost.operators.joins import skew_join
from milepost.operators.proximity import neighbour_ahead, with_neighbours
from milepost.operators.sessions import as_span, session_slots, time_slot
from milepost.rules import RunRule
from milepost.schema import ROAD, SPOT
from milepost.sources.scratch import materialize


def detect_multi_vehicle_accidents(
    alerts: DataFrame, rule: RunRule = RunRule()
) -> DataFrame:
    """Detect likely collisions: sessions of overlapping alerts at one location involving at least two vehicles."""
    alert_starts = materialize(
        alerts.select(*SPOT, "vid", F.col("time1").alias("time_s")), "alerts"
    )
    # All alerts have the same duration, so two overlap when their start times are at most `span_s` apart.
    slots = session_slots(alert_starts.select(*SPOT, *as_span()), SPOT, rule.span_s, {})
    return (
        skew_join(
            alert_starts.withColumn("slot", time_slot("time_s", rule.span_s)),
            slots,
            [*SPOT, "slot"],
        )
        .groupBy(
            *SPOT,
            F.col("time1").alias("start_s"),
            (F.col("time2") + rule.span_s).alias("end_s"),
        )
        .agg(
            F.count_distinct("vid").alias("n_vehicles"),
            F.count("*").alias("n_alerts"),
            F.min(F.when(F.col("time_s") == F.col("time1"), F.col("vid"))).alias(
                "first_vid"
            ),
        )
        .filter(F.col("n_vehicles") >= 2)
    )


def cluster_accidents(
    accidents: DataFrame, within_m: int = 500, within_s: int = 300
) -> DataFrame:
    """Cluster accidents into incidents for dispatch: connected components by position and time proximity on a road.

    Each accident is linked, at its start time, to the nearest accident on either side and to the oldest at its own
    position. This yields the same components as linking every nearby pair, with at most three edges per accident.
    """
    nodes = _to_accident_nodes(accidents)
    active_intervals = nodes.withColumns(
        {
            "first_s": F.col("start_s"),
            "last_s": wide("end_s") + within_s,
            "label": F.struct("start_s", "node"),
        }
    )
    neighbours = F.array("below.label.node", "level.label.node", "above.label.node")
    edges = with_neighbours(
        _select_start_events(nodes), active_intervals, ROAD, within_m
    ).select(F.col("node").alias("src"), F.explode(neighbours).alias("dst"))
    return (
        with_components(nodes, edges)
        .groupBy(*ROAD, "component")
        .agg(
            F.min("start_s").alias("start_s"),
            F.min(F.struct("start_s", "pos"))["pos"].alias("first_pos"),
            F.max("end_s").alias("end_s"),
            F.min("pos").alias("pos_min"),
            F.max("pos").alias("pos_max"),
            F.count("*").alias("n_accidents"),
            F.count_distinct("vid").alias("n_vehicles"),
        )
        .drop("component")
    )


def find_secondary_accident_chains(
    accidents: DataFrame, within_m: int = 2000
) -> DataFrame:
    """Return each accident with the root accident of its chain and its depth in that chain.

    An accident's parent is the nearest one ahead that started earlier and was still active. Ties are broken by
    the lowest `start_s`, `vid` and `seg`.
    """
    nodes = _to_accident_nodes(accidents)
    active_intervals = nodes.withColumns(
        {
            "first_s": wide("start_s") + 1,
            "last_s": F.col("end_s"),
            "label": F.struct("start_s", "vid", "seg", "node"),
        }
    )
    parent_edges = (
        with_neighbours(_select_start_events(nodes), active_intervals, ROAD, within_m)
        .select("node", neighbour_ahead()["label"]["node"].alias("parent"))
        .filter(all_not_null("parent"))
    )
    root_aliases = {name: f"root_{name}" for name in ("vid", "pos", "start_s")}
    roots = nodes.select("node", *root_aliases).toDF("root", *root_aliases.values())
    return skew_join(with_roots(nodes, parent_edges), roots, ["root"]).select(
        *ACCIDENT_COLUMNS, F.col("depth").cast("int"), *root_aliases.values()
    )


def _to_accident_nodes(accidents: DataFrame) -> DataFrame:
    return with_node_ids(
        accidents.select(*ACCIDENT_COLUMNS), [*ROAD, "start_s", "pos", "vid"]
    )


def _select_start_events(nodes: DataFrame) -> DataFrame:
    return nodes.select("node", *ROAD, "pos", F.col("start_s").alias("time_s"))

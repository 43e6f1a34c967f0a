"""Traffic statistics: trips, travel times, occupancy, speeds and jams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.detectors.stops import is_moving, is_stopped
from milepost.functions.clock import hour_of_day, window_start
from milepost.functions.columns import all_not_null, indicator, wide
from milepost.functions.speed import mph
from milepost.operators.graphs import with_components, with_node_ids
from milepost.operators.joins import never_broadcast
from milepost.operators.ordered import split_by_hour, with_running_aggregates
from milepost.operators.percentiles import summarize_distribution
from milepost.operators.sessions import as_span, sessionize
from milepost.rules import JAM_MPH, MAX_SILENCE_S, TRAFFIC_WINDOW_S
from milepost.schema import ROAD, SEGMENT, SPOT, TIME_ORDER, VEHICLE_ON_ROAD
from milepost.session import bounded_tasks
from milepost.sources.scratch import materialize

# (segment, window) offsets to four of a cell's eight neighbours. Edges are undirected, so symmetry covers the rest.
_NEIGHBOUR_OFFSETS = [[1, 0], [-1, 1], [0, 1], [1, 1]]


def vehicle_trips(reports: DataFrame, gap_s: int = MAX_SILENCE_S) -> DataFrame:
    """Sessionize each vehicle's reports on a road into trips, with entry, exit, distance and average speed.

    Finding entries and exits forces each task to sort all its rows. The trips, which are comparatively few, are
    therefore computed eagerly with a bounded task size and materialized to a scratch table.
    """
    waypoint = F.struct(*TIME_ORDER, "seg")
    agg_specs = {
        "entry": (waypoint, F.min),
        "exit": (waypoint, F.max),
        "pos_min": (F.col("pos"), F.min),
        "pos_max": (F.col("pos"), F.max),
        "n_reports": (F.lit(1), F.sum),
        "n_stopped": (indicator(is_stopped()), F.sum),
    }
    spans = reports.filter(all_not_null(*SPOT)).select(
        *VEHICLE_ON_ROAD,
        *as_span(),
        *[expr.alias(name) for name, (expr, _) in agg_specs.items()],
    )
    aggregates = {name: agg_func for name, (_, agg_func) in agg_specs.items()}
    with bounded_tasks(reports):
        trips = materialize(
            sessionize(spans, VEHICLE_ON_ROAD, gap_s, aggregates), "trips"
        )
    distance_m = wide("pos_max") - F.col("pos_min")
    return trips.select(
        *VEHICLE_ON_ROAD,
        "time1",
        "time2",
        F.col("entry.seg").alias("entry_seg"),
        F.col("exit.seg").alias("exit_seg"),
        distance_m.alias("distance_m"),
        mph(distance_m, wide("time2") - F.col("time1")).alias("trip_spd"),
        "n_reports",
        "n_stopped",
    )


def compute_zone_travel_times(passes: DataFrame) -> DataFrame:
    """Compute the mean, median and 95th percentile of zone travel time per road and hour of day."""
    passes_with_hour = passes.withColumn("hour_no", hour_of_day("time1"))
    percentiles = {"p50_s": 0.5, "p95_s": 0.95}
    return summarize_distribution(
        passes_with_hour,
        [*ROAD, "hour_no"],
        wide("time2") - F.col("time1"),
        percentiles,
    ).select(
        *ROAD,
        "hour_no",
        F.col("count").alias("n_passes"),
        F.col("mean").alias("mean_s"),
        *percentiles,
    )


def compute_zone_peak_occupancy(sessions: DataFrame) -> DataFrame:
    """Compute each road's peak number of concurrent vehicles in the zone, and the first second it was reached."""
    entry_event = F.struct(wide("time1").alias("second"), F.lit(1).alias("change"))
    exit_event = F.struct(
        (wide("time2") + 1).alias("second"), F.lit(-1).alias("change")
    )
    occupancy_deltas = (
        sessions.select(*ROAD, F.inline(F.array(entry_event, exit_event)))
        .groupBy(*ROAD, "second")
        .agg(
            F.sum("change").alias("inside"),
            F.count_if(F.col("change") > 0).alias("entered"),
        )
    )
    peak = F.max(F.struct("inside", (-F.col("second")).alias("earliness")))
    return (
        with_running_aggregates(
            split_by_hour(occupancy_deltas, "second"),
            ROAD,
            ["second"],
            {"inside": F.sum},
        )
        .groupBy(*ROAD)
        .agg(
            F.sum("entered").alias("n_sessions"),
            peak["inside"].alias("peak_vehicles"),
            (-peak["earliness"]).cast("int").alias("peak_s"),
        )
    )


def compute_speed_percentiles(reports: DataFrame) -> DataFrame:
    """Compute the median, 85th and 99th percentile speed of moving traffic per segment, as used to set speed limits."""
    percentiles = {"p50_spd": 0.5, "p85_spd": 0.85, "p99_spd": 0.99}
    return summarize_distribution(
        reports.filter(is_moving() & all_not_null(*SEGMENT)),
        SEGMENT,
        F.col("spd"),
        percentiles,
    ).select(*SEGMENT, F.col("count").alias("n_reports"), *percentiles)


def detect_jam_regions(
    reports: DataFrame,
    window_s: int = TRAFFIC_WINDOW_S,
    slow_mph: int = JAM_MPH,
    min_reports: int = 4,
) -> DataFrame:
    """Return the bounding box of each jam, a connected component of adjacent slow (segment, time window) cells."""
    slow_cells = (
        reports.filter(all_not_null(*SEGMENT, "spd"))
        .groupBy(*SEGMENT, window_start("time_s", window_s).alias("window_s"))
        .agg(F.count("*").alias("n"), F.sum("spd").alias("spd"))
        .filter((F.col("n") >= min_reports) & (F.col("spd") < slow_mph * F.col("n")))
    )
    cell_key = [*ROAD, "window_s", "seg"]
    nodes = with_node_ids(slow_cells, cell_key)
    adjacent_cells = nodes.withColumn(
        "step", F.explode(F.lit(_NEIGHBOUR_OFFSETS))
    ).select(
        *ROAD,
        (wide("seg") + F.col("step")[0]).alias("seg"),
        (F.col("window_s") + F.col("step")[1] * window_s).alias("window_s"),
        F.col("node").alias("src"),
    )
    edges = never_broadcast(adjacent_cells).join(
        nodes.select(*cell_key, F.col("node").alias("dst")), cell_key
    )
    return (
        with_components(nodes, edges)
        .groupBy(*ROAD, "component")
        .agg(
            F.min("window_s").alias("start_s"),
            F.min(F.struct("window_s", "seg"))["seg"].alias("first_seg"),
            (F.max("window_s") + window_s).alias("end_s"),
            F.min("seg").alias("seg_min"),
            F.max("seg").alias("seg_max"),
            F.count("*").alias("n_cells"),
            (F.sum("spd") / F.sum("n")).alias("mean_spd"),
        )
        .drop("component")
    )

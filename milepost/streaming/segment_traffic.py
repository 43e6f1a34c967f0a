"""Traffic aggregates per segment and window, with an exact distinct count of vehicles.

That count needs a row per vehicle, segment and window, each of which a state store would write, read and evict.
Instead, each batch computes the windows it closes with plain aggregations, and keeps only open windows as state.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.detectors.radar import is_speeding
from milepost.detectors.stops import is_stopped
from milepost.functions.clock import window_start
from milepost.functions.columns import (
    AggregateSpec,
    all_not_null,
    build_aggregates,
    indicator,
    wide,
)
from milepost.rules import SPEED_LIMIT
from milepost.schema import SEGMENT
from milepost.session import run_concurrently
from milepost.streaming.run import END_OF_TIME_S, StreamRun

_WINDOW_KEYS = (*SEGMENT, "window_s")
_WINDOW_SCHEMA = "xway bigint, dir int, seg int, window_s bigint"
_SUM_MEASURES: AggregateSpec = dict.fromkeys(
    ["n_reports", "n_speeding", "n_stopped", "n_speeds", "spd"], F.sum
)
_STATE_SCHEMA = ", ".join(
    [_WINDOW_SCHEMA, *(f"{name} bigint" for name in ["vid", "clock_s", *_SUM_MEASURES])]
)

TRAFFIC_SCHEMA = f"{_WINDOW_SCHEMA}, n_reports bigint, n_vehicles bigint, n_speeding bigint, n_stopped bigint, mean_spd double"


def advance_segment_traffic(
    run: StreamRun,
    batch: DataFrame,
    batch_no: int,
    window_s: int,
    delay_s: int,
    speed_limit: int = SPEED_LIMIT,
) -> None:
    """Append the windows closed by a batch from `StreamRun.until_end` to `segment_traffic`.

    A window closes once the maximum event time is more than `delay_s` past its end. Reports for an already closed
    window go to `late_reports`.
    """

    def is_closed(max_time_s: int) -> Column:
        return window_start("clock_s", window_s) + window_s + delay_s < max_time_s

    open_windows = run.state_table("open_windows", _STATE_SCHEMA)
    state = open_windows.read(before=batch_no)
    # The latest report's window is always open, so the state also holds the maximum event time so far.
    (prev_max_time_s,) = state.agg(
        F.coalesce(F.max("clock_s"), F.lit(-END_OF_TIME_S))
    ).first()
    max_time_s, has_late_reports = batch.agg(
        F.max("clock_s"), F.bool_or(is_closed(prev_max_time_s))
    ).first()
    if max_time_s is None:
        return
    if has_late_reports:
        run.set_aside(
            batch.filter(is_closed(prev_max_time_s)).drop("clock_s"), batch_no
        )

    measures = _project_measures(
        batch.filter(~is_closed(prev_max_time_s)), window_s, speed_limit
    ).unionByName(state)
    should_emit = is_closed(max(max_time_s, prev_max_time_s))
    run_concurrently(
        run.spark,
        lambda: run.append_batch(
            _aggregate_per_segment(
                _aggregate_per_vehicle(measures.filter(should_emit))
            ),
            "segment_traffic",
            batch_no,
        ),
        lambda: open_windows.replace(
            _aggregate_per_vehicle(measures.filter(~should_emit)), batch_no
        ),
    )


def _project_measures(reports: DataFrame, window_s: int, speed_limit: int) -> DataFrame:
    return reports.select(
        *SEGMENT,
        window_start("clock_s", window_s).alias("window_s"),
        "vid",
        "clock_s",
        wide(F.lit(1)).alias("n_reports"),
        indicator(is_speeding(speed_limit)).alias("n_speeding"),
        indicator(is_stopped()).alias("n_stopped"),
        indicator(all_not_null("spd")).alias("n_speeds"),
        wide("spd").alias("spd"),
    )


def _aggregate_per_vehicle(measures: DataFrame) -> DataFrame:
    return measures.groupBy(*_WINDOW_KEYS, "vid").agg(
        *build_aggregates({"clock_s": F.max, **_SUM_MEASURES})
    )


def _aggregate_per_segment(per_vehicle: DataFrame) -> DataFrame:
    totals = per_vehicle.groupBy(*_WINDOW_KEYS).agg(
        *build_aggregates(_SUM_MEASURES), F.count("*").alias("n_vehicles")
    )
    mean_spd = F.try_divide("spd", "n_speeds").alias("mean_spd")
    return totals.select(
        *_WINDOW_KEYS, "n_reports", "n_vehicles", "n_speeding", "n_stopped", mean_spd
    )

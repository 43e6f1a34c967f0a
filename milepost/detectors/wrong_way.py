"""Detection of vehicles driving against the direction of traffic."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.columns import all_of, all_not_null, wide
from milepost.operators.ordered import distinct_with_previous, lag_column
from milepost.rules import RunRule
from milepost.schema import EAST, TIME_ORDER, VEHICLE_ON_ROAD, WEST


def detect_wrong_way_alerts(reports: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Return one alert per run of distinct reports that satisfies the rule and moves the wrong way at every step."""
    max_lag = rule.run_length - 1
    valid_reports = reports.filter(
        F.col("dir").isin(EAST, WEST) & all_not_null("xway", "pos")
    )
    track_points = valid_reports.select(*VEHICLE_ON_ROAD, *TIME_ORDER, "pos")
    runs = distinct_with_previous(
        track_points, VEHICLE_ON_ROAD, TIME_ORDER, ["time_s", "pos"], max_lag
    )

    positions = [
        *(lag_column("pos", offset) for offset in range(max_lag, 0, -1)),
        F.col("pos"),
    ]
    is_wrong_way = all_of(
        F.when(F.col("dir") == EAST, curr_pos < prev_pos).otherwise(curr_pos > prev_pos)
        for prev_pos, curr_pos in pairwise(positions)
    )
    return runs.filter(
        (wide("time_s") - lag_column("time_s", max_lag) == rule.span_s) & is_wrong_way
    ).select(
        "report_id",
        *VEHICLE_ON_ROAD,
        lag_column("time_s", max_lag).alias("time1"),
        F.col("time_s").alias("time2"),
        lag_column("pos", max_lag).alias("pos1"),
        F.col("pos").alias("pos2"),
    )

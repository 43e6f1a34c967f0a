"""Aggregate counts from all three detectors, per vehicle and per highway and day."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.detectors import accident_alerts, avg_speed_fines
from milepost.detectors.radar import is_speeding
from milepost.functions.clock import day_no
from milepost.functions.columns import all_not_null, indicator
from milepost.rules import Rules
from milepost.schema import SPOT

_COUNT_COLUMNS = ("n_reports", "n_speed_fines", "n_avg_fines", "n_alerts")


def summarize_offences_by_vehicle(
    reports: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """Return one summary row per vehicle reported at a known location, including vehicles with no offences."""
    return (
        _union_event_counts(reports, rules)
        .groupBy("vid")
        .agg(*_count_aggregates(), F.max("spd").alias("max_spd"))
    )


def summarize_highways_by_day(reports: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Roll up counts per day and highway, per day (null `xway`) and overall (both null).

    Fines and alerts are attributed to the day on which they started.
    """
    per_vehicle = (
        _union_event_counts(reports, rules)
        .groupBy(day_no("time_s").alias("day_no"), "xway", "vid")
        .agg(*_count_aggregates())
    )
    rolled_up = per_vehicle.rollup("day_no", "xway").agg(
        *_count_aggregates(), F.count_distinct("vid").alias("n_vehicles")
    )
    # A rollup over empty input returns no rows, so add a placeholder to guarantee the grand total row.
    total_placeholder = reports.sparkSession.range(1, numPartitions=1).select(
        F.lit(0).alias("n_vehicles")
    )
    return (
        rolled_up.unionByName(total_placeholder, allowMissingColumns=True)
        .groupBy("day_no", "xway")
        .agg(*_count_aggregates(), F.sum("n_vehicles").alias("n_vehicles"))
        .select("day_no", "xway", "n_reports", "n_vehicles", *_COUNT_COLUMNS[1:])
    )


def _union_event_counts(reports: DataFrame, rules: Rules) -> DataFrame:
    """Union reports, fines and alerts into rows of summable counts, avoiding a join between detector outputs."""
    event_cols = ["vid", "xway", F.col("time1").alias("time_s")]
    speeding_flag = indicator(is_speeding(rules.speed_limit))
    event_dfs = [
        reports.filter(all_not_null(*SPOT)).select(
            "vid",
            "xway",
            "time_s",
            "spd",
            F.lit(1).alias("n_reports"),
            speeding_flag.alias("n_speed_fines"),
        ),
        avg_speed_fines(reports, rules.zone).select(
            *event_cols, F.lit(1).alias("n_avg_fines")
        ),
        accident_alerts(reports, rules.stop).select(
            *event_cols, F.lit(1).alias("n_alerts")
        ),
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), event_dfs
    )


def _count_aggregates() -> list[Column]:
    return [F.zeroifnull(F.sum(name)).alias(name) for name in _COUNT_COLUMNS]

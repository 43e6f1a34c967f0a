"""As-of and time-range joins that avoid a Cartesian product within each key."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.columns import (
    AggregateSpec,
    bucket,
    buckets_between,
    build_aggregates,
    wide,
)
from milepost.operators.joins import skew_join, broadcast_if_small, never_broadcast
from milepost.operators.ordered import split_by_hour, with_running_aggregates

_BLOCK_S = 300


def aggregate_as_of(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    as_of_times: Mapping[str, Column],
    measures: AggregateSpec,
) -> DataFrame:
    """For each named as-of time, add a struct of the measures aggregated over the key's events up to that second.

    `events` must contain the keys, `time_s` and the measures. Events and as-of times are unioned into a
    timeline with at most one row per key and second, so the cost is the sum of the input sizes, not their
    product. A measure is null before its key's first event, and null keys never match. `df` is read more
    than once.
    """
    lookup_times = df.select(
        *keys,
        F.explode(F.array(*map(wide, as_of_times.values()))).alias("second"),
        F.lit(True).alias("asked")
    )
    timeline = (
        events.select(*keys, wide("time_s").alias("second"), *measures)
        .unionByName(lookup_times, allowMissingColumns=True)
        .groupBy(*keys, "second")
        .agg(*build_aggregates({**measures, "asked": F.max}))
    )
    running_aggs = with_running_aggregates(
        split_by_hour(timeline, "second"), keys, ["second"], measures
    ).filter("asked")
    for name, as_of_time in as_of_times.items():
        as_of_aggs = running_aggs.select(
            *keys, "second", F.struct(*measures).alias(name)
        )
        df = skew_join(
            df.withColumn("second", wide(as_of_time)),
            as_of_aggs,
            [*keys, "second"],
            "left",
        ).drop("second")
    return df


def join_seconds(
    periods: DataFrame, per_second_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Range-join each period to the rows of `per_second_df` between `first_s` and `last_s` inclusive.

    `per_second_df` must have at most one row per key and `time_s`. This limits a period to one match per
    second of its duration, regardless of traffic volume.
    """
    bucketed_df = per_second_df.withColumn("block", bucket("time_s", _BLOCK_S))
    in_period = F.col("time_s").between(F.col("first_s"), F.col("last_s"))
    return (
        skew_join(
            never_broadcast(_explode_to_blocks(periods)), bucketed_df, [*keys, "block"]
        )
        .filter(in_period)
        .drop("block")
    )


def aggregate_within_periods(
    periods: DataFrame, events: DataFrame, keys: Sequence[str], measures: AggregateSpec
) -> DataFrame:
    """Add the measures aggregated over the key's events from `first_s` to `last_s` inclusive, or null if there are none.

    `events` must contain the keys, `time_s` and the measures. Before the range join, events in time blocks that
    overlap no period are dropped and the rest are pre-aggregated per second. `periods` is read more than once.
    """
    period_keys = [*keys, "first_s", "last_s"]
    period_bounds = periods.select(*period_keys)
    blocks = broadcast_if_small(
        _explode_to_blocks(period_bounds).select(*keys, "block").distinct()
    )
    candidate_events = skew_join(
        events.withColumn("block", bucket("time_s", _BLOCK_S)),
        blocks,
        blocks.columns,
        "left_semi",
    )
    per_second_df = candidate_events.groupBy(*keys, "time_s").agg(
        *build_aggregates(measures)
    )
    period_aggs = (
        join_seconds(period_bounds.distinct(), per_second_df, keys)
        .groupBy(*period_keys)
        .agg(*build_aggregates(measures))
    )
    return skew_join(periods, period_aggs, period_keys, "left")


def _explode_to_blocks(periods: DataFrame) -> DataFrame:
    return periods.withColumn(
        "block", F.explode(buckets_between(F.col("first_s"), F.col("last_s"), _BLOCK_S))
    )

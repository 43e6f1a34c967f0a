"""Sessionization: group each key's rows into sessions, split wherever inactivity exceeds a gap.

Input rows are spans from `time1` to `time2`; a single report is a one-second span. Spans that
start in the same slot of `gap_s + 1` seconds always belong to the same session, so they are pre-aggregated
on the map side. The per-key sort then sees one row per slot, about 700 a day for a two-minute gap,
regardless of how many reports the key has. Sessions are also spans, so stored sessions can be
merged with new reports.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.functions.columns import AggregateSpec, bucket, build_aggregates, wide

_SPAN_MEASURES: AggregateSpec = {"time1": F.min, "time2": F.max}


def as_span(time_col: str = "time_s") -> list[Column]:
    """Return the `time1` and `time2` columns for a row that covers a single second."""
    return [F.col(time_col).alias("time1"), F.col(time_col).alias("time2")]


def time_slot(time_col: str, gap_s: Column | int) -> Column:
    return bucket(time_col, wide(F.lit(gap_s)) + 1)


def sessionize(
    spans: DataFrame, keys: Sequence[str], gap_s: Column | int, measures: AggregateSpec
) -> DataFrame:
    """Return one row per session with the keys, `time1`, `time2` and the aggregated measures.

    A gap of exactly `gap_s` does not start a new session. `gap_s` may be an expression over the keys.
    """
    return merge_spans(
        _aggregate_by_slot(spans, keys, gap_s, measures), keys, gap_s, measures
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], gap_s: Column | int, measures: AggregateSpec
) -> DataFrame:
    """Sessionize without pre-aggregation, for inputs with few spans per key, such as sessions built with a shorter gap."""
    labelled_df = _with_session_start(spans, keys, gap_s)
    return (
        labelled_df.groupBy(*keys, "session_s")
        .agg(*build_aggregates({**_SPAN_MEASURES, **measures}))
        .drop("session_s")
    )


def session_slots(
    spans: DataFrame, keys: Sequence[str], gap_s: Column | int, measures: AggregateSpec
) -> DataFrame:
    """Return one row per key and `slot`, with the `time1`, `time2` and measures of its whole session.

    Equi-join on the keys and `time_slot` to map each original row to its session.
    """
    labelled_df = _with_session_start(
        _aggregate_by_slot(spans, keys, gap_s, measures), keys, gap_s
    )
    session_window = Window.partitionBy(*keys, "session_s")
    session_aggs = {
        name: agg_func(name).over(session_window)
        for name, agg_func in {**_SPAN_MEASURES, **measures}.items()
    }
    return labelled_df.withColumns(session_aggs).drop("session_s")


def _aggregate_by_slot(
    spans: DataFrame, keys: Sequence[str], gap_s: Column | int, measures: AggregateSpec
) -> DataFrame:
    return spans.groupBy(*keys, time_slot("time1", gap_s).alias("slot")).agg(
        *build_aggregates({**_SPAN_MEASURES, **measures})
    )


def _with_session_start(
    spans: DataFrame, keys: Sequence[str], gap_s: Column | int
) -> DataFrame:
    time_window = Window.partitionBy(*keys).orderBy("time1", "time2")
    previous_end = F.max("time2").over(
        time_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_session_start = F.when(wide("time1") - previous_end <= gap_s, None).otherwise(
        F.col("time1")
    )
    session_start = F.max("session_s").over(
        time_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return spans.withColumn("session_s", new_session_start).withColumn(
        "session_s", session_start
    )

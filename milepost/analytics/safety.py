"""Analyses of individual accidents: prior speeding, hotspots and traffic impact."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milepost.detectors.radar import is_speeding
from milepost.detectors.stops import ACCIDENT_COLUMNS, is_moving
from milepost.functions.columns import all_not_null, build_aggregates, indicator, wide
from milepost.operators.joins import skew_join
from milepost.operators.ordered import split_by_hour, with_running_aggregates
from milepost.operators.timeline import aggregate_as_of, aggregate_within_periods
from milepost.rules import SPEED_LIMIT, RunRule
from milepost.schema import ROAD, SEGMENT, VEHICLE_ON_ROAD
from milepost.sources.scratch import materialize


def summarize_pre_accident_speeding(
    accidents: DataFrame,
    reports: DataFrame,
    lookback_s: int = 600,
    speed_limit: int = SPEED_LIMIT,
) -> DataFrame:
    """Add each accident vehicle's report count, radar fine count and top speed on that road in the lookback window."""
    lookback_windows = materialize(
        accidents.select(*ACCIDENT_COLUMNS), "accidents"
    ).withColumns(
        {"first_s": wide("start_s") - lookback_s, "last_s": wide("start_s") - 1}
    )
    speed_reports = reports.filter(all_not_null("spd")).withColumns(
        {
            "n_reports": F.lit(1),
            "n_speed_fines": indicator(is_speeding(speed_limit)),
            "max_spd": F.col("spd"),
        }
    )
    aggregates = {"n_reports": F.sum, "n_speed_fines": F.sum, "max_spd": F.max}
    totals = aggregate_within_periods(
        lookback_windows, speed_reports, VEHICLE_ON_ROAD, aggregates
    )
    return totals.select(*ACCIDENT_COLUMNS, *aggregates).fillna(
        0, ["n_reports", "n_speed_fines"]
    )


def compute_accident_slowdown(accidents: DataFrame, reports: DataFrame) -> DataFrame:
    """Compute the mean speed of moving traffic in each accident's segment, during the accident and at all other times."""
    periods = materialize(accidents.select(*ACCIDENT_COLUMNS), "accidents").withColumns(
        {"first_s": F.col("start_s"), "last_s": F.col("end_s")}
    )
    moving_reports = reports.filter(is_moving()).select(
        *SEGMENT, "time_s", "spd", F.lit(1).alias("n")
    )
    aggregates = {"n": F.sum, "spd": F.sum}
    accident_totals = aggregate_within_periods(
        periods, moving_reports, SEGMENT, aggregates
    ).fillna(0, list(aggregates))
    segment_totals = moving_reports.groupBy(*SEGMENT).agg(
        F.struct(*build_aggregates(aggregates)).alias("overall")
    )
    return skew_join(accident_totals, segment_totals, SEGMENT, "left").select(
        *ACCIDENT_COLUMNS,
        F.col("n").alias("n_during"),
        F.try_divide("spd", "n").alias("during_spd"),
        F.try_divide(
            F.col("overall.spd") - F.col("spd"), F.col("overall.n") - F.col("n")
        ).alias("usual_spd"),
    )


def rank_accident_hotspots(accidents: DataFrame, reports: DataFrame) -> DataFrame:
    """Rank the segments with accidents within each highway by accidents per thousand vehicles."""
    accident_counts = accidents.groupBy(*SEGMENT).agg(
        F.count("*").alias("n_accidents"), F.sum("duration_s").alias("stopped_s")
    )
    vehicle_counts = reports.groupBy(*SEGMENT).agg(
        F.count_distinct("vid").alias("n_vehicles")
    )
    return (
        accident_counts.join(vehicle_counts, list(SEGMENT))
        .withColumn("per_1000", 1000 * F.col("n_accidents") / F.col("n_vehicles"))
        .withColumn(
            "rank_no",
            F.rank().over(Window.partitionBy("xway").orderBy(F.desc("per_1000"))),
        )
    )


def match_patrol_log(
    accidents: DataFrame,
    patrol_log: DataFrame,
    slack_s: int = 300,
    rule: RunRule = RunRule(),
) -> DataFrame:
    """For each log entry, count accidents within one segment and `slack_s`, and compute the first alert's lead time.

    Avoids a range join between entries and accidents. Instead, each segment gets a timeline of the number of open
    accidents and the start of the oldest one, and each entry does an as-of lookup at its own timestamp.
    """
    nearby_segments = F.explode(F.sequence(wide("seg") - 1, wide("seg") + 1))
    intervals = materialize(
        accidents.select(
            *ROAD,
            nearby_segments.alias("seg"),
            "start_s",
            (wide("end_s") + slack_s + 1).alias("closes_s"),
        ),
        "accidents",
    )
    opens_s = wide("start_s") - slack_s
    open_events = intervals.select(
        *SEGMENT, opens_s.alias("time_s"), F.lit(1).alias("n_open")
    )
    close_events = intervals.select(
        *SEGMENT, F.col("closes_s").alias("time_s"), F.lit(-1).alias("n_open")
    )

    # An accident becomes the oldest open one once all accidents that started before it have closed.
    intervals_by_start = intervals.groupBy(*SEGMENT, "start_s").agg(
        F.max("closes_s").alias("closes_s")
    )
    bucketed_intervals = split_by_hour(
        intervals_by_start.withColumn("elders_close_s", F.col("closes_s")), "start_s"
    )
    oldest_open_changes = (
        with_running_aggregates(
            bucketed_intervals,
            SEGMENT,
            ["start_s"],
            {"elders_close_s": F.max},
            include_row=False,
        )
        .withColumn("time_s", F.greatest(opens_s, "elders_close_s"))
        .filter(F.col("time_s") < F.col("closes_s"))
        .select(*SEGMENT, "time_s", F.col("start_s").alias("oldest_s"))
    )

    events = open_events.unionByName(close_events).unionByName(
        oldest_open_changes, allowMissingColumns=True
    )
    entries = patrol_log.select(
        "log_id", "cause", *ROAD, wide("seg").alias("seg"), "time_s"
    )
    matched = aggregate_as_of(
        entries,
        events,
        SEGMENT,
        {"then": F.col("time_s")},
        {"n_open": F.sum, "oldest_s": F.max},
    )
    lead_s = wide("time_s") - F.col("then.oldest_s") - rule.span_s
    return matched.select(
        "log_id",
        "cause",
        F.zeroifnull("then.n_open").alias("n_accidents"),
        F.when(F.col("then.n_open") > 0, lead_s).alias("lead_s"),
    )

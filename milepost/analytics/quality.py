"""Data quality checks for the report feed. The detectors trust their input; these checks show where it is wrong."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.detectors.stops import ALERT_COLUMNS, count_stopped_reports_per_second
from milepost.functions.clock import HOUR_S, day_no, delay
from milepost.functions.columns import (
    any_of,
    bucket,
    all_not_null,
    build_aggregates,
    wide,
)
from milepost.functions.speed import mph
from milepost.operators.frames import frames_spanning
from milepost.operators.joins import skew_join
from milepost.operators.ordered import (
    split_and_deduplicate,
    distinct_with_previous,
    lag_column,
    with_running_aggregates,
)
from milepost.operators.percentiles import summarize_distribution
from milepost.rules import MAX_DELAY_S, MAX_SILENCE_S, RunRule
from milepost.schema import (
    ARRIVAL_ORDER,
    EAST,
    MAX_PLAUSIBLE_M_PER_S,
    MAX_PLAUSIBLE_MPH,
    ROAD,
    SEGMENT_M,
    SEGMENTS_PER_HIGHWAY,
    SHOULDER_LANE,
    SPOT,
    TIME_ORDER,
    VEHICLE_AT_SPOT,
    VEHICLE_ON_ROAD,
    WEST,
)
from milepost.sources.scratch import materialize

# Valid range (inclusive) of each field, as reported by a working device.
PLAUSIBLE_RANGES = {
    "spd": (0, MAX_PLAUSIBLE_MPH),
    "lane": (0, SHOULDER_LANE),
    "dir": (EAST, WEST),
    "seg": (0, SEGMENTS_PER_HIGHWAY - 1),
    "pos": (0, SEGMENTS_PER_HIGHWAY * SEGMENT_M - 1),
}


def summarize_report_quality(
    reports: DataFrame, max_delay_s: int = MAX_DELAY_S
) -> DataFrame:
    """Count duplicate, incomplete, out-of-range, segment-mismatched and late rows per day and highway."""
    error_conditions = {
        "n_incomplete": ~all_not_null("spd", "lane", *SPOT),
        "n_out_of_range": any_of(
            ~F.col(name).between(*bounds) for name, bounds in PLAUSIBLE_RANGES.items()
        ),
        "n_seg_mismatch": F.col("seg") != bucket("pos", SEGMENT_M),
        "n_late": delay() > max_delay_s,
    }
    # Count distinct ids with 64-bit bitmaps, so each block of consecutive ids is shuffled as a single row.
    id_bitmaps = reports.groupBy(
        day_no("time_s").alias("day_no"), "xway", F.shiftright("report_id", 6)
    ).agg(
        F.count("*").alias("n_rows"),
        F.bit_or(F.expr("shiftleft(1L, int(report_id & 63))")).alias("ids"),
        *[
            F.count_if(condition).alias(name)
            for name, condition in error_conditions.items()
        ],
    )
    return id_bitmaps.groupBy("day_no", "xway").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum(F.col("n_rows") - F.bit_count("ids")).alias("n_repeats"),
        *build_aggregates(dict.fromkeys(error_conditions, F.sum)),
    )


def compute_feed_delay_stats(reports: DataFrame) -> DataFrame:
    """Compute tail percentiles of report delay per highway, for choosing a stream's allowed lateness."""
    percentiles = {"p95_s": 0.95, "p99_s": 0.99, "p999_s": 0.999}
    return summarize_distribution(reports, ["xway"], delay(), percentiles).select(
        "xway",
        F.col("count").alias("n_reports"),
        F.col("max").alias("max_delay_s"),
        *percentiles,
    )


def audit_out_of_order_reports(
    reports: DataFrame, expiry_s: int = MAX_SILENCE_S
) -> DataFrame:
    """Measure, per arrival hour and highway, how far reports lag behind the feed's maximum event time so far."""
    arrivals = reports.select(
        *ARRIVAL_ORDER, "xway", "time_s", F.col("time_s").alias("newest_s")
    )
    with_max_event_time = split_and_deduplicate(
        arrivals,
        [],
        ARRIVAL_ORDER,
        first=lambda df: with_running_aggregates(
            df, [], ARRIVAL_ORDER, {"newest_s": F.max}
        ),
    )
    lag_s = wide("newest_s") - F.col("time_s")
    return with_max_event_time.groupBy(
        bucket("arrived_s", HOUR_S).cast("int").alias("arrival_hour"), "xway"
    ).agg(
        F.count("*").alias("n_reports"),
        F.count_if(lag_s > 0).alias("n_out_of_order"),
        F.count_if(lag_s >= expiry_s).alias("n_expired"),
        F.max(lag_s).alias("max_lag_s"),
    )


def find_conflicting_reports(reports: DataFrame) -> DataFrame:
    """Find timestamps at which a vehicle is reported at multiple locations, with the id of the first report to arrive."""
    keys = ["vid", "time_s"]
    located_reports = reports.filter(all_not_null(*SPOT)).select(
        *keys, *SPOT, *ARRIVAL_ORDER
    )
    # Comparing min and max finds the few conflicting keys, so distinct counts only need to run on their rows.
    has_conflict = any_of(F.min(name) != F.max(name) for name in SPOT)
    conflicts = materialize(
        located_reports.groupBy(*keys)
        .agg(has_conflict.alias("differs"))
        .filter("differs"),
        "conflicts",
    )
    return (
        skew_join(located_reports, conflicts, keys, "left_semi")
        .distinct()
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_reports"),
            F.count_distinct(*SPOT).alias("n_places"),
            F.count_distinct(*ROAD).alias("n_roads"),
            F.min(F.struct(*ARRIVAL_ORDER))["report_id"].alias("first_report_id"),
        )
    )


def find_alerts_affected_by_duplicates(
    reports: DataFrame, rule: RunRule = RunRule()
) -> DataFrame:
    """Find alerts that duplicate reports suppress, create or multiply, with counts before and after deduplication."""
    raw_and_deduped = (
        count_stopped_reports_per_second(reports)
        .withColumn("raw", F.explode(F.array(F.lit(True), F.lit(False))))
        .withColumn("copies", F.when(F.col("raw"), F.col("copies")).otherwise(1))
    )
    return (
        frames_spanning(
            raw_and_deduped, [*VEHICLE_AT_SPOT, "raw"], rule.run_length, rule.span_s
        )
        .groupBy(*ALERT_COLUMNS)
        .agg(
            F.count_if("raw").alias("n_raw"), F.count_if(~F.col("raw")).alias("n_clean")
        )
        .filter(F.col("n_raw") != F.col("n_clean"))
    )


def detect_position_jumps(
    reports: DataFrame, max_m_per_s: int = MAX_PLAUSIBLE_M_PER_S
) -> DataFrame:
    """Find consecutive reports of a vehicle on one highway that imply a speed above `max_m_per_s`."""
    deltas = _compute_report_deltas(reports, ["vid", "xway"], "report_id")
    return deltas.filter(F.col("distance_m") > max_m_per_s * F.col("elapsed_s")).select(
        "report_id",
        lag_column("report_id").alias("previous_id"),
        "vid",
        "xway",
        "time_s",
        "distance_m",
        "elapsed_s",
    )


def check_speed_sensors(
    reports: DataFrame, max_step_s: int = MAX_SILENCE_S
) -> DataFrame:
    """Compute each vehicle's ratio of reported speed to position-derived speed.

    A ratio below 1 means the sensor under-reports, which lets the vehicle evade radar fines.
    """
    is_valid_step = (
        F.col("elapsed_s").between(1, max_step_s)
        & (F.col("distance_m") <= MAX_PLAUSIBLE_M_PER_S * F.col("elapsed_s"))
        & lag_column("spd").between(*PLAUSIBLE_RANGES["spd"])
    )
    return (
        _compute_report_deltas(reports, list(VEHICLE_ON_ROAD), "spd")
        .filter(is_valid_step)
        .groupBy("vid")
        .agg(
            F.count("*").alias("n_steps"),
            (F.sum(lag_column("spd") * F.col("elapsed_s")) / F.sum("elapsed_s")).alias(
                "reported_spd"
            ),
            mph(F.sum("distance_m"), F.sum("elapsed_s")).alias("track_spd"),
        )
        .withColumn("ratio", F.try_divide("reported_spd", "track_spd"))
    )


def _compute_report_deltas(
    reports: DataFrame, keys: list[str], extra_lag_col: str
) -> DataFrame:
    """Deduplicate reports and add the distance and time since the key's previous report, plus its `extra_lag_col`."""
    columns = dict.fromkeys([*keys, *TIME_ORDER, "pos", extra_lag_col])
    located_reports = reports.filter(all_not_null(*keys, "pos")).select(*columns)
    return distinct_with_previous(
        located_reports, keys, TIME_ORDER, ["time_s", "pos", extra_lag_col]
    ).withColumns(
        {
            "distance_m": F.abs(wide("pos") - lag_column("pos")),
            "elapsed_s": wide("time_s") - lag_column("time_s"),
        }
    )

"""Enforcement analytics on detected fines: offences, evidence, notice recipients and repeat offenders."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.detectors.radar import is_speeding
from milepost.detectors.zone import (
    AVG_FINE_COLUMNS,
    EXTENT_AGGREGATES,
    filter_complete_passes,
    filter_fined_passes,
    exceeds_avg_limit,
    with_extents,
    filter_zone_reports,
    build_zone_sessions,
)
from milepost.functions.clock import DAY_S, day_no
from milepost.functions.columns import all_not_null, wide
from milepost.functions.speed import mph
from milepost.operators.joins import skew_join
from milepost.operators.ordered import (
    split_and_deduplicate,
    distinct_with_previous,
    lag_column,
    with_running_aggregates,
)
from milepost.operators.sessions import (
    as_span,
    merge_spans,
    session_slots,
    sessionize,
    time_slot,
)
from milepost.operators.timeline import aggregate_as_of
from milepost.rules import MAX_SILENCE_S, SPEED_LIMIT, ZoneRule
from milepost.schema import MAX_PLAUSIBLE_M_PER_S, SPOT, TIME_ORDER, VEHICLE_ON_ROAD
from milepost.sources.scratch import materialize

_FINE_KEY = (*VEHICLE_ON_ROAD, "time1")


def detect_speeding_episodes(
    reports: DataFrame, speed_limit: int = SPEED_LIMIT, gap_s: int = MAX_SILENCE_S
) -> DataFrame:
    """Sessionize each vehicle's radar fines into episodes, with the time and segment where it first hit top speed."""
    peak_sort_key = F.struct(
        (-wide("spd")).alias("slowness"), *TIME_ORDER, "spd", "seg"
    )
    fines = reports.filter(is_speeding(speed_limit) & all_not_null(*SPOT)).select(
        *VEHICLE_ON_ROAD,
        *as_span(),
        F.lit(1).alias("n_fines"),
        peak_sort_key.alias("peak"),
    )
    return sessionize(
        fines, VEHICLE_ON_ROAD, gap_s, {"n_fines": F.sum, "peak": F.min}
    ).select(
        *VEHICLE_ON_ROAD,
        "time1",
        "time2",
        "n_fines",
        F.col("peak.spd").alias("max_spd"),
        F.col("peak.time_s").alias("peak_s"),
        F.col("peak.seg").alias("peak_seg"),
    )


def rank_top_speeders(speed_fines: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` vehicles by radar fine count per day and highway.

    Spark pushes the rank limit down to each task, so rows are pruned before the final sort.
    """
    rank_window = Window.partitionBy("day_no", "xway").orderBy(
        F.desc("n_fines"), F.desc("max_spd"), "vid"
    )
    return (
        speed_fines.filter(all_not_null("xway"))
        .groupBy(day_no("time_s").alias("day_no"), "xway", "vid")
        .agg(F.count("*").alias("n_fines"), F.max("spd").alias("max_spd"))
        .select(
            "day_no",
            "xway",
            F.row_number().over(rank_window).alias("rank_no"),
            "vid",
            "n_fines",
            "max_spd",
        )
        .filter(F.col("rank_no") <= top_n)
    )


def get_fine_evidence(reports: DataFrame, zone: ZoneRule = ZoneRule()) -> DataFrame:
    """The distinct reports behind every average-speed fine, numbered in time order, for answering appeals."""
    evidence = split_and_deduplicate(
        _join_reports_to_fines(reports, zone), _FINE_KEY, TIME_ORDER
    ).withColumn("step_no", F.lit(1))
    return with_running_aggregates(
        evidence, _FINE_KEY, TIME_ORDER, {"step_no": F.sum}
    ).select(
        "report_id",
        *AVG_FINE_COLUMNS,
        F.col("step_no").cast("int"),
        "time_s",
        "seg",
        "pos",
        "spd",
    )


def find_suspect_fines(reports: DataFrame, zone: ZoneRule = ZoneRule()) -> DataFrame:
    """The average-speed fines whose evidence holds an impossible move, as a shared id or a position fault causes.

    `plausible_spd` is the net progress of the other steps over their time, null if they take none. The fine is `upheld`
    if those steps alone show a crossing: they touch both end segments, take at least half of the fine's time, and are
    above the limit.
    """
    displacement_m = wide("pos") - lag_column("pos")
    elapsed_s = wide("time_s") - lag_column("time_s")
    is_jump = F.abs(displacement_m) > MAX_PLAUSIBLE_M_PER_S * elapsed_s

    def when_plausible(value: Column) -> Column:
        return F.when(~is_jump & (elapsed_s > 0), value)

    plausible_s = F.sum(when_plausible(elapsed_s))
    plausible_spd = mph(F.abs(F.sum(when_plausible(displacement_m))), plausible_s)
    is_upheld = (
        (F.min(when_plausible(F.least("seg", lag_column("seg")))) == zone.first_seg)
        & (F.max(when_plausible(F.greatest("seg", lag_column("seg")))) == zone.last_seg)
        & (2 * plausible_s >= wide("time2") - F.col("time1"))
        & (plausible_spd > zone.avg_limit)
    )
    return (
        distinct_with_previous(
            _join_reports_to_fines(reports, zone),
            _FINE_KEY,
            TIME_ORDER,
            ["time_s", "seg", "pos"],
        )
        .groupBy(*AVG_FINE_COLUMNS)
        .agg(
            F.count_if(is_jump).alias("n_jumps"),
            plausible_spd.alias("plausible_spd"),
            is_upheld.eqNullSafe(True).alias("upheld"),
        )
        .filter(F.col("n_jumps") > 0)
    )


def _join_reports_to_fines(reports: DataFrame, zone: ZoneRule) -> DataFrame:
    """Join each report of a fined pass to its fine. Keys can be skewed: a shared id's pass can last for days."""
    zone_reports = filter_zone_reports(reports, zone).select(
        *VEHICLE_ON_ROAD, *TIME_ORDER, "seg", "pos", "spd"
    )
    slots = session_slots(
        with_extents(zone_reports), VEHICLE_ON_ROAD, zone.gap_s, EXTENT_AGGREGATES
    )
    fined_slots = materialize(
        filter_fined_passes(slots, zone).select(*AVG_FINE_COLUMNS, "slot"),
        "fined-slots",
    )
    slotted_reports = zone_reports.withColumn("slot", time_slot("time_s", zone.gap_s))
    return materialize(
        skew_join(slotted_reports, fined_slots, [*VEHICLE_ON_ROAD, "slot"]).drop(
            "slot"
        ),
        "evidence",
    )


def build_fine_notices(offences: DataFrame, keepers: DataFrame) -> DataFrame:
    """As-of join each offence to the registration in effect for its `vid` at `time1`, with nulls if there is none."""
    registration = F.struct("from_s", "registration_id", "keeper_id", "plate")
    registration_changes = keepers.select(
        "vid", F.col("from_s").alias("time_s"), registration.alias("latest")
    )
    materialized_offences = materialize(offences, "offences")
    return aggregate_as_of(
        materialized_offences,
        registration_changes,
        ["vid"],
        {"then": F.col("time1")},
        {"latest": F.max},
    ).select(
        *offences.columns,
        "then.latest.registration_id",
        "then.latest.keeper_id",
        "then.latest.plate",
    )


def summarize_offences_by_keeper(
    episodes: DataFrame, avg_fines: DataFrame, keepers: DataFrame
) -> DataFrame:
    """Per keeper at the time, the speeding episodes and average-speed fines; null for those nobody answers for."""
    offences = episodes.select(
        "vid", "time1", F.lit(True).alias("by_radar")
    ).unionByName(avg_fines.select("vid", "time1", F.lit(False).alias("by_radar")))
    return (
        build_fine_notices(offences, keepers)
        .groupBy("keeper_id")
        .agg(
            F.count_distinct("vid").alias("n_vehicles"),
            F.count_if("by_radar").alias("n_episodes"),
            F.count_if(~F.col("by_radar")).alias("n_avg_fines"),
        )
    )


def compute_repeat_offence_stats(
    avg_fines: DataFrame, within_s: int = DAY_S
) -> DataFrame:
    """For each fine, compute the vehicle's fine count in the prior `within_s` seconds and time since its last fine."""
    fines = materialize(avg_fines.select(*VEHICLE_ON_ROAD, "time1", "time2"), "fines")
    start_s = wide("time1")
    history = fines.select(
        "vid",
        start_s.alias("time_s"),
        F.lit(1).alias("n_fines"),
        start_s.alias("last_s"),
    )
    as_of_times = {"earlier": start_s - 1, "expired": start_s - within_s - 1}
    return aggregate_as_of(
        fines, history, ["vid"], as_of_times, {"n_fines": F.sum, "last_s": F.max}
    ).select(
        *fines.columns,
        (F.zeroifnull("earlier.n_fines") - F.zeroifnull("expired.n_fines")).alias(
            "n_recent"
        ),
        (start_s - F.col("earlier.last_s")).alias("since_last_s"),
    )


def sweep_zone_parameters(
    reports: DataFrame,
    gaps_s: Sequence[int] = (60, 120, 300),
    avg_limits: Sequence[int] = (50, 60, 70, 80, 90),
    zone: ZoneRule = ZoneRule(),
) -> DataFrame:
    """Count passes, fines and fined vehicles for every combination of session gap and average-speed limit.

    The reports are scanned only once: sessions for longer gaps are built by merging those for the shortest gap.
    """
    exploded_gaps, exploded_limits = (
        F.explode(F.lit(sorted(set(values)))) for values in (gaps_s, avg_limits)
    )
    base_sessions = build_zone_sessions(
        reports, replace(zone, gap_s=min(gaps_s))
    ).withColumn("gap_s", exploded_gaps)
    sessions = merge_spans(
        base_sessions, [*VEHICLE_ON_ROAD, "gap_s"], F.col("gap_s"), EXTENT_AGGREGATES
    )
    passes = filter_complete_passes(sessions, zone.first_seg, zone.last_seg).select(
        "gap_s", "vid", "mph"
    )
    gap_placeholders = reports.sparkSession.range(1, numPartitions=1).select(
        exploded_gaps.alias("gap_s")
    )
    is_fined = exceeds_avg_limit(F.col("avg_limit"))
    return (
        passes.unionByName(gap_placeholders, allowMissingColumns=True)
        .withColumn("avg_limit", exploded_limits)
        .groupBy("gap_s", "avg_limit")
        .agg(
            F.count("vid").alias("n_passes"),
            F.count_if(is_fined).alias("n_fines"),
            F.count_distinct(F.when(is_fined, F.col("vid"))).alias("n_vehicles"),
        )
    )

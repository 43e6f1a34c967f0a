"""Clean raw vehicle tracks: deduplicate by second, remove position spikes and interpolate short gaps.

A track is a vehicle's reports on one road. Each track is deduplicated with a map-side aggregation and then sorted
in hourly partitions, so an id shared by many vehicles does not cause task skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.functions.clock import HOUR_S
from milepost.functions.columns import bucket, buckets_between, all_not_null, wide
from milepost.operators.joins import broadcast_if_small
from milepost.operators.ordered import lag_column, split_by_hour, with_previous
from milepost.rules import MAX_SILENCE_S
from milepost.schema import (
    ARRIVAL_ORDER,
    MAX_PLAUSIBLE_M_PER_S,
    REPORT_INTERVAL_S,
    ROAD,
    VEHICLE_ON_ROAD,
)
from milepost.sources.results import replacing_results
from milepost.sources.scratch import temporary_table

TRACKS_FOLDER = "tracks"
SPIKES_FOLDER = "spikes"


def repair_tracks(
    reports: DataFrame, output_folder: str, max_gap_s: int = MAX_SILENCE_S
) -> DataFrame:
    """Overwrite the Parquet table `<output_folder>/tracks` and return it. Interpolated points have a null `report_id`.

    Reports with a position spike are written unchanged to `<output_folder>/spikes`. Spikes are detected in a single
    pass, so removing one never causes another report to be flagged.
    """
    spark = reports.sparkSession
    with (
        replacing_results(
            spark, output_folder, [TRACKS_FOLDER, SPIKES_FOLDER]
        ) as staging,
        temporary_table(deduplicate_track_points(reports), "seconds") as track_points,
    ):
        detect_position_spikes(track_points).write.parquet(f"{staging}/{SPIKES_FOLDER}")
        spikes = spark.read.schema("report_id bigint").parquet(
            f"{staging}/{SPIKES_FOLDER}"
        )
        tracks = interpolate_gaps(
            track_points.join(broadcast_if_small(spikes), "report_id", "left_anti"),
            max_gap_s,
        )
        tracks.write.parquet(f"{staging}/{TRACKS_FOLDER}")
    return spark.read.schema(tracks.schema).parquet(f"{output_folder}/{TRACKS_FOLDER}")


def deduplicate_track_points(reports: DataFrame) -> DataFrame:
    """Keep the first report to arrive per track and second. Reports without a road or position are dropped."""
    key_cols = [*VEHICLE_ON_ROAD, "time_s"]
    value_cols = [
        name for name in reports.columns if name not in (*key_cols, *ARRIVAL_ORDER)
    ]
    first_arrival = F.min(F.struct(*ARRIVAL_ORDER, *value_cols)).alias("first")
    deduplicated = (
        reports.filter(all_not_null(*ROAD, "pos")).groupBy(*key_cols).agg(first_arrival)
    )
    return deduplicated.select(*key_cols, "first.*").select(*reports.columns)


def detect_position_spikes(track_points: DataFrame) -> DataFrame:
    """Return reports that imply an implausible speed to both neighbours, when the speed between those is plausible."""
    points = track_points.select(
        *VEHICLE_ON_ROAD, "time_s", F.struct(*track_points.columns).alias("report")
    )
    triples = with_previous(
        split_by_hour(points, "time_s"),
        VEHICLE_ON_ROAD,
        ["time_s"],
        ["report"],
        depth=2,
    )
    before = lag_column("report", 2)
    middle = lag_column("report")
    after = F.col("report")
    spikes = triples.filter(
        _is_jump(before, middle) & _is_jump(middle, after) & ~_is_jump(before, after)
    )
    return spikes.select(middle.alias("spike")).select("spike.*")


def interpolate_gaps(
    track_points: DataFrame, max_gap_s: int = MAX_SILENCE_S
) -> DataFrame:
    """Return the track points, linearly interpolating missing reports in short gaps with a plausible speed.

    No point is added within half an interval of the next report, which is assumed to be late due to clock jitter.
    """
    # Replicate reports near the end of an hour into the next hour's partition, where they may start a gap.
    hours = F.explode(
        buckets_between(F.col("time_s"), wide("time_s") + max_gap_s, HOUR_S)
    )
    replicated = track_points.select(
        *VEHICLE_ON_ROAD, hours.alias("hour"), "time_s", "pos", "report_id"
    )
    start = F.col("start")
    end = F.struct("time_s", "pos", "report_id")
    hour_window = Window.partitionBy(*VEHICLE_ON_ROAD, "hour").orderBy("time_s")
    moves = replicated.withColumn("start", F.lag(end).over(hour_window)).filter(
        F.col("hour") == bucket("time_s", HOUR_S)
    )
    duration_s = _delta("time_s", start, end)

    def interpolate_point(step: Column) -> Column:
        elapsed_s = step * REPORT_INTERVAL_S
        return F.struct(
            (start["time_s"] + elapsed_s).cast("int").alias("time_s"),
            (start["pos"] + F.floor(_delta("pos", start, end) * elapsed_s / duration_s))
            .cast("int")
            .alias("pos"),
            F.lit(None).cast("long").alias("report_id"),
        )

    n_missing = bucket(duration_s - REPORT_INTERVAL_S // 2, REPORT_INTERVAL_S)
    has_gap = (n_missing > 0) & (duration_s <= max_gap_s) & ~_is_jump(start, end)
    filled_points = F.array_append(
        F.transform(F.sequence(F.lit(1), n_missing), interpolate_point), end
    )
    return moves.select(
        *VEHICLE_ON_ROAD,
        F.inline(F.when(has_gap, filled_points).otherwise(F.array(end))),
    )


def _delta(name: str, start: Column, end: Column) -> Column:
    return wide(end[name]) - start[name]


def _is_jump(start: Column, end: Column) -> Column:
    return F.abs(_delta("pos", start, end)) > MAX_PLAUSIBLE_M_PER_S * _delta(
        "time_s", start, end
    )

"""Approximate distinct vehicle counts using HyperLogLog sketches, which can be stored and merged across days and highways."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.detectors.radar import is_speeding
from milepost.functions.clock import day_no
from milepost.functions.columns import all_not_null
from milepost.rules import SPEED_LIMIT

# 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8 percent.
_SKETCH_BITS = 14


def build_vehicle_sketches(
    reports: DataFrame, speed_limit: int = SPEED_LIMIT
) -> DataFrame:
    """Build HLL sketches of all `vehicles` and of `speeders`, per highway and day."""
    return (
        reports.filter(all_not_null("xway"))
        .groupBy("xway", day_no("time_s").alias("day_no"))
        .agg(
            F.hll_sketch_agg("vid", _SKETCH_BITS).alias("vehicles"),
            F.hll_sketch_agg(
                F.when(is_speeding(speed_limit), F.col("vid")), _SKETCH_BITS
            ).alias("speeders"),
        )
    )


def estimate_distinct_vehicles(sketches: DataFrame) -> DataFrame:
    """Estimate distinct vehicles and speeders per highway and day, per highway (null `day_no`) and overall (both null)."""

    def build_estimate_columns() -> list[Column]:
        return [
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"n_{name}")
            for name in ("vehicles", "speeders")
        ]

    per_highway = sketches.groupingSets(
        [["xway", "day_no"], ["xway"]], "xway", "day_no"
    ).agg(*build_estimate_columns())
    return per_highway.unionByName(
        sketches.agg(*build_estimate_columns()), allowMissingColumns=True
    )

"""Range join of reports to road stretches, defined by `xway`, `dir` (null for both), `first_seg` and `last_seg`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.columns import wide
from milepost.operators.joins import MAX_BROADCAST_ROWS, broadcast_if_small
from milepost.schema import SEGMENTS_PER_HIGHWAY


def build_stretch_index(
    stretches: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Explode stretches to one row per segment, so a report is compared only with stretches covering its segment.

    Alias the index and join it using the `covers` condition.
    """
    index = (
        stretches.filter(F.col("first_seg") <= F.col("last_seg"))
        .withColumn(
            "cell",
            F.explode(
                F.sequence(
                    _clamp_segment(F.col("first_seg")),
                    _clamp_segment(F.col("last_seg")),
                )
            ),
        )
        .withColumn("cell", _segment_join_key(F.col("xway"), F.col("cell")))
    )
    return broadcast_if_small(index, max_broadcast_rows)


def covers(stretch_alias: str, report_alias: str) -> Column:
    """Return the join condition between the output of `build_stretch_index` and reports, given their aliases."""
    xway = F.col(f"{report_alias}.xway")
    seg = F.col(f"{report_alias}.seg")
    direction = F.col(f"{stretch_alias}.dir")
    return (
        (F.col(f"{stretch_alias}.cell") == _segment_join_key(xway, seg))
        # Guard against hash collisions. A range predicate keeps Spark from treating it as a second join key.
        & xway.between(F.col(f"{stretch_alias}.xway"), F.col(f"{stretch_alias}.xway"))
        & seg.between(
            F.col(f"{stretch_alias}.first_seg"), F.col(f"{stretch_alias}.last_seg")
        )
        & (direction.isNull() | (direction == F.col(f"{report_alias}.dir")))
    )


def _segment_join_key(xway: Column, seg: Column) -> Column:
    """Hash highway and segment into one join key, since Spark probes a single 64-bit key much faster than two."""
    return F.xxhash64(wide(xway), wide(_clamp_segment(seg)))


def _clamp_segment(seg: Column) -> Column:
    """Clamp the segment number so that out-of-range values map to one sentinel at each end of the highway."""
    return F.greatest(F.lit(-1), F.least(seg, F.lit(SEGMENTS_PER_HIGHWAY)))

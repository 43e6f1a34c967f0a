"""Exact percentiles of integer measurements, such as mph or seconds."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def summarize_distribution(
    df: DataFrame, keys: Sequence[str], value: Column, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute `count`, `mean`, `max` and each named quantile per group, using the nearest-rank method.

    Rows are aggregated into a histogram on the map side, so each group has one row per distinct value.
    For integers this is smaller and faster than a quantile sketch, and the result is exact.
    """
    histogram = df.groupBy(*keys, value.alias("value")).agg(F.count("*").alias("n"))
    value_window = Window.partitionBy(*keys).orderBy("value")
    cumulative_df = histogram.withColumns(
        {
            "covered": F.sum("n").over(
                value_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "total": F.sum("n").over(
                value_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )

    def value_at_quantile(quantile: Fraction) -> Column:
        return F.min(
            F.when(
                F.col("covered") * quantile.denominator
                >= F.col("total") * quantile.numerator,
                F.col("value"),
            )
        )

    return cumulative_df.groupBy(*keys).agg(
        F.sum("n").alias("count"),
        (F.sum(F.col("value").cast("double") * F.col("n")) / F.sum("n")).alias("mean"),
        F.max("value").alias("max"),
        *[
            value_at_quantile(Fraction(str(quantile))).alias(name)
            for name, quantile in quantiles.items()
        ],
    )

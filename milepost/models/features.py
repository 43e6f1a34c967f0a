"""Feature preparation helpers shared by the Spark ML models."""

from collections.abc import Iterable, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROWS_PER_TASK = 50_000
# Sentinel below every valid feature value, so a decision tree can isolate missing values with one split.
_MISSING_VALUE = -1.0


def feature_vector(columns: Iterable[Column]) -> Column:
    """Assemble the columns into a feature vector, replacing nulls with a sentinel value."""
    return array_to_vector(
        F.array(
            *[
                F.coalesce(column.cast("double"), F.lit(_MISSING_VALUE))
                for column in columns
            ]
        )
    )


def sort_deterministically(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Repartition by `key_cols` and sort within partitions.

    Spark ML samples rows by position, so a seeded model is only reproducible with a fixed row order.
    """
    return df.repartition(
        1 + df.count() // _ROWS_PER_TASK, *key_cols
    ).sortWithinPartitions(*key_cols)

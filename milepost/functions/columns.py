"""General-purpose column helpers."""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps a column name to an aggregate function that can also merge its own partial results: F.min, F.max or F.sum.
AggregateSpec = Mapping[str, Callable[[str], Column]]


def wide(column: Column | str) -> Column:
    """Cast the column to a 64-bit integer so that arithmetic on extreme 32-bit values cannot overflow."""
    return (F.col(column) if isinstance(column, str) else column).cast("long")


def bucket(column: Column | str, width: Column | int) -> Column:
    """Return the index of the fixed-width bucket that contains the value, rounding toward negative infinity."""
    return F.floor(wide(column) / width)


def buckets_between(low: Column, high: Column, width: int) -> Column:
    """Return an array of the bucket indices that overlap the non-empty range from `low` to `high`, inclusive."""
    return F.sequence(bucket(low, width), bucket(high, width))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def all_not_null(*names: str) -> Column:
    """Check that all of the named columns are non-null."""
    return all_of(F.col(name).isNotNull() for name in names)


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true and 0 if it is false or null, so counts can be merged as partial sums."""
    return F.when(condition, 1).otherwise(0).cast("long")


def build_aggregates(agg_spec: AggregateSpec) -> list[Column]:
    """Build one aggregate expression per entry, aliased to its input column name."""
    return [agg_func(name).alias(name) for name, agg_func in agg_spec.items()]

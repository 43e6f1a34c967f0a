"""Window functions over groups that may be too large for one task.

`Window.partitionBy(key)` sends all rows of a key to a single task. Here each group is first split into
contiguous ranges of its sort order, called pieces (`split_large_groups` or `split_by_hour`), which adds the
columns `is_split` and `piece`. The window is evaluated per piece, and only a few boundary rows per piece
are processed again per group.
"""

import json
from collections.abc import Callable, Sequence
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F

from milepost.functions.clock import HOUR_S
from milepost.functions.columns import (
    AggregateSpec,
    all_of,
    bucket,
    build_aggregates,
    wide,
)
from milepost.operators.search import with_rank
from milepost.session import shuffle_partitions
from milepost.sources.scratch import materialize

_IS_SPLIT_COL = "is_split"
_PIECE_COL = "piece"

_PIECES_PER_PARTITION = 4
_MAX_PIECES = 20_000
_SAMPLES_PER_PIECE = 20


def split_large_groups(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Split every group that is large enough to skew a shuffle into pieces of roughly equal size.

    Split points come from a sample whose size depends on the number of shuffle partitions, not on the input size.
    They only affect load balancing. Sampling evaluates `rows`, so call this close to the scan.

    The `order` columns must be non-null integers or strings, and rows of a group that tie on them must be exact
    duplicates. All rows are kept, and duplicates land in the same piece because no split point can separate them.
    """
    return _split_groups(rows, keys, order, keep_copies=True)


def split_and_deduplicate(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    first: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Split groups like `split_large_groups` and drop duplicate rows.

    `first` is an optional transform that runs before deduplication and shares its shuffle. Duplicates must not affect it.
    """
    pieces = _split_groups(rows, keys, order, keep_copies=False)
    is_duplicate = all_of(
        F.lag(name).over(_piece_window(keys, order)).eqNullSafe(F.col(name))
        for name in order
    )
    return (
        (first(pieces) if first else pieces)
        .withColumn("is_copy", is_duplicate)
        .filter(~F.col("is_copy"))
        .drop("is_copy")
    )


def _split_groups(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], keep_copies: bool
) -> DataFrame:
    group_hash = F.xxhash64(*keys) if keys else wide(F.lit(0))
    sort_key = F.struct(group_hash.alias("group"), *order)
    sort_keys_df = rows.select(sort_key.alias("place")).select("place.*")
    sampled_points = _sample_split_points(sort_keys_df)
    split_points = [point.asDict() for point in dict.fromkeys(sampled_points)]
    if not keep_copies and len(split_points) < len(sampled_points):
        # Enough duplicates to fill a piece justify an extra shuffle, which deduplicates them on the map side.
        rows = rows.distinct()
    is_split = (
        group_hash.isin(sorted({point["group"] for point in split_points}))
        if split_points
        else F.lit(False)
    )
    split_array = F.from_json(
        F.lit(json.dumps(split_points)), f"array<{sort_keys_df.schema.simpleString()}>"
    )
    keyed_df = rows.withColumns(
        {_IS_SPLIT_COL: is_split, "place": F.when(is_split, sort_key)}
    )
    return with_rank(
        keyed_df, _PIECE_COL, split_array, F.col("place"), len(split_points)
    ).drop("place")


def _sample_split_points(sort_keys_df: DataFrame) -> list[Row]:
    """Return sampled split points, in ascending order, for the groups that need more than one piece."""
    pieces = min(
        shuffle_partitions(sort_keys_df.sparkSession) * _PIECES_PER_PARTITION,
        _MAX_PIECES,
    )
    groups = groupby(
        sorted_sample(sort_keys_df, pieces * _SAMPLES_PER_PIECE, sort_keys_df.count()),
        key=itemgetter(0),
    )
    return [
        point
        for _, samples in groups
        for point in list(samples)[_SAMPLES_PER_PIECE::_SAMPLES_PER_PIECE]
    ]


def sorted_sample(rows: DataFrame, sample_size: int, row_count: int) -> list[Row]:
    """Collect a sorted sample of about `sample_size` out of `row_count` rows. The rows must not contain nulls."""
    return sorted(
        rows.sample(sample_size / max(row_count, sample_size), seed=0).collect()
    )


def split_by_hour(df: DataFrame, time_col: str) -> DataFrame:
    """Split groups into hourly pieces. Intended for groups with only one or two rows per second."""
    return df.withColumns(
        {_IS_SPLIT_COL: F.lit(True), _PIECE_COL: bucket(time_col, HOUR_S)}
    )


def lag_column(name: str, offset: int = 1) -> Column:
    """Return the column added by `with_previous` that holds `name` lagged by `offset` rows."""
    return F.col(_lag_column_name(name, offset))


def with_previous(
    pieces: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    names: Sequence[str],
    depth: int = 1,
) -> DataFrame:
    """Add the named columns lagged by 1 to `depth` rows. Access the results with `lag_column`.

    Rows just after a piece boundary are recomputed in a second pass, so the plan reads `pieces` twice.
    """
    piece_window = _piece_window(keys, order)
    lagged_df = pieces.withColumns(
        {
            "after_cut": F.col(_IS_SPLIT_COL)
            & F.lag(_PIECE_COL, depth).over(piece_window).isNull(),
            "before_cut": F.lead(_PIECE_COL, depth).over(piece_window).isNull(),
            **_lag_expressions(names, depth, piece_window),
        }
    )
    boundary_df = lagged_df.filter(
        F.col(_IS_SPLIT_COL) & (F.col("after_cut") | F.col("before_cut"))
    )
    group_window = Window.partitionBy(*keys).orderBy(*order, F.desc("after_cut"))
    corrected_df = boundary_df.withColumns(
        _lag_expressions(names, depth, group_window)
    ).filter("after_cut")
    return (
        lagged_df.filter(~F.col("after_cut"))
        .unionByName(corrected_df)
        .drop("after_cut", "before_cut")
    )


def distinct_with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    names: Sequence[str],
    depth: int = 1,
) -> DataFrame:
    """Deduplicate a large table with `split_and_deduplicate` and add the same lag columns as `with_previous`.

    The few rows before each piece boundary are materialized eagerly, so the result scans and shuffles the table only once.
    """

    def add_overlap_rows(pieces: DataFrame) -> DataFrame:
        overlap_df = materialize(
            _boundary_overlap_rows(pieces, keys, order, depth), "carried"
        )
        return pieces.withColumn("is_own", F.lit(True)).unionByName(
            overlap_df.withColumn("is_own", F.lit(False))
        )

    combined_df = split_and_deduplicate(rows, keys, order, first=add_overlap_rows)
    return (
        combined_df.withColumns(
            _lag_expressions(names, depth, _piece_window(keys, order))
        )
        .filter("is_own")
        .drop("is_own")
    )


def _boundary_overlap_rows(
    pieces: DataFrame, keys: Sequence[str], order: Sequence[str], depth: int
) -> DataFrame:
    """Return the last `depth` distinct rows before each piece, reassigned to it. Spark applies the rank limit map-side first."""
    rank_from_end = F.dense_rank().over(
        Window.partitionBy(*keys, _PIECE_COL).orderBy(*map(F.desc, order))
    )
    tail_df = (
        pieces.filter(_IS_SPLIT_COL)
        .withColumn("from_end", rank_from_end)
        .filter(F.col("from_end") <= depth)
        .distinct()
    )
    group_window = Window.partitionBy(*keys).orderBy(*order)
    next_pieces = F.array(
        *[
            F.lead(_PIECE_COL, offset).over(group_window)
            for offset in range(1, depth + 1)
        ]
    )
    target_piece = F.explode(
        F.array_except(F.array_compact("reached"), F.array(_PIECE_COL))
    )
    return (
        tail_df.withColumn("reached", next_pieces)
        .withColumn(_PIECE_COL, target_piece)
        .select(*pieces.columns)
    )


def _lag_expressions(
    names: Sequence[str], depth: int, window: WindowSpec
) -> dict[str, Column]:
    return {
        _lag_column_name(name, offset): F.lag(name, offset).over(window)
        for name in names
        for offset in range(1, depth + 1)
    }


def with_running_aggregates(
    pieces: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: AggregateSpec,
    include_row: bool = True,
) -> DataFrame:
    """Replace each measure with its running aggregate within the group, including the current row by default."""
    preceding_pieces = (
        Window.partitionBy(*keys, _IS_SPLIT_COL)
        .orderBy(_PIECE_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_over_df = (
        pieces.filter(_IS_SPLIT_COL)
        .groupBy(*keys, _IS_SPLIT_COL, _PIECE_COL)
        .agg(*build_aggregates(measures))
        .withColumns(
            {
                name: agg_func(name).over(preceding_pieces)
                for name, agg_func in measures.items()
            }
        )
    )
    # Carry-over rows have null `order` values, so they sort first within their piece.
    running_window = _piece_window(keys, order).rowsBetween(
        Window.unboundedPreceding, 0 if include_row else -1
    )
    return (
        pieces.unionByName(carry_over_df, allowMissingColumns=True)
        .withColumns(
            {
                name: agg_func(name).over(running_window)
                for name, agg_func in measures.items()
            }
        )
        .filter(F.col(order[0]).isNotNull())
    )


def _piece_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys, _IS_SPLIT_COL, _PIECE_COL).orderBy(*order)


def _lag_column_name(name: str, offset: int) -> str:
    return f"{name}_back_{offset}"

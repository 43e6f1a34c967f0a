"""Join helpers for skewed keys and for tables that may be too large to broadcast."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Roughly 100 MB for rows with a few numeric columns.
MAX_BROADCAST_ROWS = 1_000_000

_BITS_PER_KEY = 4


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Count the rows and hint a broadcast join if there are at most `max_rows`, or a shuffle join otherwise."""
    return F.broadcast(df) if df.count() <= max_rows else never_broadcast(df)


def never_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join. Needed after `explode`, because Spark estimates the size from the unexploded input."""
    return df.hint("merge")


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run `left.join(right, keys, how)` so that adaptive query execution can always split skewed partitions.

    Spark skips skew join optimization when an input is already partitioned by the join keys, as it is after a
    `groupBy`, or when a downstream step would reuse the join's partitioning. Adding a hash of the keys as an
    extra join key prevents both cases. A side that turns out to be small is still broadcast.
    """
    key_hash = F.hash(*[F.col(key).try_cast(left.schema[key].dataType) for key in keys])
    hashed_left, hashed_right = (
        side.withColumn("key_hash", key_hash) for side in (left, right)
    )
    return hashed_left.join(hashed_right, [*keys, "key_hash"], how).drop("key_hash")


def bloom_anti_join(df: DataFrame, exclude_df: DataFrame) -> DataFrame:
    """Anti join `df` on all columns of the much smaller `exclude_df`, avoiding a shuffle for most rows.

    If there are too many keys to broadcast, they go into a Bloom filter of `MAX_BROADCAST_ROWS` 64-bit words. Rows
    that miss the filter skip the shuffle and possible matches are joined exactly, so that plan scans `df` twice.
    """
    keys = exclude_df.columns
    if exclude_df.count() <= MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(exclude_df), keys, "left_anti").select(*df.columns)

    def hash_keys(salt: int, num_buckets: int) -> Column:
        typed_keys = [F.col(key).try_cast(df.schema[key].dataType) for key in keys]
        return F.pmod(F.xxhash64(*typed_keys, F.lit(salt)), F.lit(num_buckets)).cast(
            "int"
        )

    bit_masks = [
        F.call_function("shiftleft", F.lit(1).cast("long"), hash_keys(salt, 64))
        for salt in range(_BITS_PER_KEY)
    ]
    word_index = hash_keys(_BITS_PER_KEY, MAX_BROADCAST_ROWS)
    key_mask = reduce(Column.bitwiseOR, bit_masks)
    bloom_filter = exclude_df.groupBy(word_index.alias("bloom_word")).agg(
        F.bit_or(key_mask).alias("bloom_bits")
    )
    probed_df = df.withColumn("bloom_word", word_index).join(
        F.broadcast(bloom_filter), "bloom_word", "left"
    )
    may_match = F.coalesce("bloom_bits", F.lit(0)).bitwiseAND(key_mask) == key_mask
    false_positives = (
        probed_df.filter(may_match)
        .select(*df.columns)
        .join(never_broadcast(exclude_df), keys, "left_anti")
    )
    return probed_df.filter(~may_match).select(*df.columns).unionByName(false_positives)

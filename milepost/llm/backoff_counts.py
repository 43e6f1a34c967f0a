"""Compute the n-gram counts of a backoff model and write them directly to its `NgramTable`.

N-grams with their contexts and suffixes are many times larger than the corpus, so the texts are rescanned instead of
materializing them. The first stage counts keys only. It produces the statistics for estimating discounts, and the
*leaves*: n-grams that are never a context because they have the highest order or end their text. One further stage per
order then groups the n-grams by suffix, summing their counts to get the suffix count, and aggregates them by context.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.llm.arrays import (
    argsort_hashes,
    lengths_to_offsets,
    offsets_to_list_indices,
    find_run_offsets,
)
from milepost.llm.ngram_table import (
    RUN_WRITE_OPTIONS,
    NgramTable,
    build_run_schema,
    serialize_run,
    compute_token_keys,
)
from milepost.llm.ngrams import (
    BLOCK_BYTES,
    KEYS_PER_SHARD,
    ColumnArrays,
    partition_by_shard,
    find_keys,
    lag_token_values,
    build_packed_schema,
    unpack_columns,
    assign_shards,
    take_rows,
)
from milepost.llm.words import chunk_text_batches
from milepost.sources.scratch import temporary_folder

# A suffix with at least this count is a hot key that could overload a shard. Its n-grams are salted across shards, and
# its total count is sent to every task. There are at most sixteen such suffixes per order and shard.
FREQUENT_COUNT = KEYS_PER_SHARD // 16

# Keys alone and bigrams produce less shuffle data than longer n-grams, so they need only these fractions of the passes.
_KEYS_SHARE, _BIGRAMS_SHARE = 2 / 3, 1 / 3

# `freed` is the part of a context's count released by discounting and pruning. `lower_kept` is the sum, over the
# unpruned words that follow the context, of their discounted counts in the next lower-order context.
LEAF_VALUES = {"count": np.int64}
CONTEXT_VALUES = LEAF_VALUES | {"freed": np.float64, "lower_kept": np.float64}

_KEY_COUNTS = {"key": np.uint64, "count": np.uint32}
_PAIR_COUNTS = {"context": np.uint64, "suffix": np.uint64, "count": np.uint32}
_CONTEXTS = {"key": np.uint64} | CONTEXT_VALUES
_RUNS_SCHEMA = build_run_schema(CONTEXT_VALUES)
_TALLIED_SCHEMA = (
    f"{_RUNS_SCHEMA}, tokens long, tallies array<long>, frequent map<long, long>"
)
_LOW_HALF = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class CountStats:
    """Corpus-level n-gram statistics.

    `frequencies[n - 1, r]` is the number of n-grams with count `r`. `frequent` holds the `key` and `count` of each
    frequent suffix.
    """

    frequencies: np.ndarray
    frequent: ColumnArrays
    tokens: int
    vocabulary: int


def count_leaf_ngrams(
    texts: DataFrame,
    table: NgramTable,
    order: int,
    min_count: int,
    max_count: int,
    passes: int,
) -> CountStats:
    """Count the n-grams in `text`, append the leaves to the table, and compute counts of counts up to `max_count`."""
    spark = texts.sparkSession
    frequent_count = FREQUENT_COUNT
    passes = math.ceil(passes * _KEYS_SHARE)

    def aggregate_shard(
        group_key: tuple[pa.Scalar, ...], partial_counts: pa.Table
    ) -> pa.Table:
        n, shard, are_leaves = (value.as_py() for value in group_key)
        totals = _sort_and_sum_by_key(unpack_columns(partial_counts, _KEY_COUNTS))
        counts = totals["count"]
        retained = take_rows(
            totals,
            np.flatnonzero(bool(are_leaves) & _meets_min_count(n, counts, min_count)),
        )
        frequent = take_rows(
            totals, np.flatnonzero((n < order) & (counts >= frequent_count))
        )
        stats = {
            "tokens": [counts.sum()],
            "tallies": [np.bincount(np.minimum(counts, max_count + 1))],
            "frequent": pa.MapArray.from_arrays(
                [0, len(frequent["key"])],
                frequent["key"].view(np.int64),
                frequent["count"],
            ),
        }
        return pa.table(serialize_run(n, shard, retained, CONTEXT_VALUES) | stats)

    with temporary_folder(spark, "counts") as folder:
        for pass_index in range(passes):
            count_fn = partial(
                _count_keys,
                order=order,
                shards=table.shards,
                turn=pass_index,
                passes=passes,
            )
            partial_counts = texts.select("text").mapInArrow(
                count_fn, build_packed_schema("shard", _KEY_COUNTS, "n", "are_leaves")
            )
            runs = partial_counts.groupBy("n", "shard", "are_leaves").applyInArrow(
                aggregate_shard, _TALLIED_SCHEMA
            )
            runs.write.options(**RUN_WRITE_OPTIONS).mode("append").parquet(folder)
        runs = spark.read.schema(_TALLIED_SCHEMA).parquet(folder)
        table.append(
            runs.select("shard", *_CONTEXTS, "n").filter(F.octet_length("key") > 0)
        )
        return _compute_count_stats(runs, order, max_count)


def aggregate_contexts(
    texts: DataFrame,
    table: NgramTable,
    discounts: np.ndarray,
    frequent: ColumnArrays,
    min_count: int,
    passes: int,
) -> None:
    """Append the contexts of the n-grams in `text` to the table, given the `discounts` for orders 1 to `n`."""
    n, shards = len(discounts), table.shards
    passes = math.ceil(passes * _BIGRAMS_SHARE) if n == 2 else passes

    def aggregate_by_suffix(partial_counts: pa.Table) -> pa.Table:
        contexts = _compute_context_sums(
            unpack_columns(partial_counts, _PAIR_COUNTS), discounts, frequent, min_count
        )
        return pa.table(partition_by_shard(contexts["key"], contexts, shards))

    def aggregate_by_context(
        group_key: tuple[pa.Scalar, ...], partial_sums: pa.Table
    ) -> pa.Table:
        contexts = _sort_and_sum_by_key(unpack_columns(partial_sums, _CONTEXTS))
        retained = take_rows(
            contexts,
            np.flatnonzero(_meets_min_count(n - 1, contexts["count"], min_count)),
        )
        return pa.table(
            serialize_run(n - 1, group_key[0].as_py(), retained, CONTEXT_VALUES)
        )

    count_pairs = partial(
        _count_pairs,
        n=n,
        frequent=frequent,
        shards=math.ceil(shards / passes),
        passes=passes,
    )
    for pass_index in range(passes):
        count_fn = partial(count_pairs, turn=pass_index)
        partial_counts = texts.select("text").mapInArrow(
            count_fn, build_packed_schema("shard", _PAIR_COUNTS)
        )
        partial_sums = partial_counts.groupBy("shard").applyInArrow(
            aggregate_by_suffix, build_packed_schema("shard", _CONTEXTS)
        )
        table.append(
            partial_sums.groupBy("shard").applyInArrow(
                aggregate_by_context, _RUNS_SCHEMA
            )
        )


def _meets_min_count(n: int, counts: np.ndarray, min_count: int) -> np.ndarray:
    return counts >= (min_count if n > 1 else 1)


def _compute_count_stats(runs: DataFrame, order: int, max_count: int) -> CountStats:
    frequencies = np.zeros((order, max_count + 2), np.int64)
    for n, count, n_ngrams in (
        runs.select("n", F.posexplode("tallies"))
        .groupBy("n", "pos")
        .sum("col")
        .collect()
    ):
        frequencies[n - 1, count] = n_ngrams
    keys, counts = (
        np.array(runs.select(F.explode("frequent")).collect(), np.int64)
        .reshape(-1, 2)
        .T.copy()
    )
    n_tokens = runs.filter(F.col("n") == 1).agg(F.sum("tokens")).first()[0] or 0
    frequent = {"key": keys.view(np.uint64), "count": counts}
    return CountStats(
        frequencies[:, :-1], frequent, n_tokens, int(frequencies[0].sum())
    )


def _count_keys(
    batches: Iterator[pa.RecordBatch], order: int, shards: int, turn: int, passes: int
) -> Iterator[pa.RecordBatch]:
    for block in chunk_text_batches(batches, BLOCK_BYTES):
        keys_by_order, text_offsets = compute_token_keys(block["text"], order)
        for n, all_keys in enumerate(keys_by_order, 1):
            in_pass = _is_complete_ngram(text_offsets, n) & (
                assign_shards(all_keys, passes) == turn
            )
            is_leaf = np.full(len(in_pass), n == order)
            # The end-of-text unigram is not a leaf: it is also the context of a text's first word.
            is_leaf[text_offsets[1:] - 1] |= n > 1
            for are_leaves in (False, True):
                keys = np.sort(
                    all_keys.take(np.flatnonzero(in_pass & (is_leaf == are_leaves)))
                )
                offsets = find_run_offsets(keys)
                key_counts = {
                    "key": keys.take(offsets[:-1]),
                    "count": np.diff(offsets).astype(np.uint32),
                }
                yield partition_by_shard(
                    key_counts["key"],
                    key_counts,
                    shards,
                    n=n,
                    are_leaves=int(are_leaves),
                )


def _count_pairs(
    batches: Iterator[pa.RecordBatch],
    n: int,
    frequent: ColumnArrays,
    shards: int,
    turn: int,
    passes: int,
) -> Iterator[pa.RecordBatch]:
    """Count the (context, suffix) pairs assigned to pass number `turn`.

    N-grams are assigned to passes by one word of their suffix. For `n >= 3`, that word is also part of the context.
    """
    for block in chunk_text_batches(batches, BLOCK_BYTES):
        keys_by_order, text_offsets = compute_token_keys(block["text"], n - 1)
        in_pass = assign_shards(keys_by_order[0] << np.uint64(32), passes) == turn
        pass_rows = np.flatnonzero(
            _is_complete_ngram(text_offsets, n)
            & (in_pass if n == 2 else np.roll(in_pass, 1))
        )
        pairs = take_rows(
            {
                "context": lag_token_values(keys_by_order[-1], text_offsets, n - 1, 0),
                "suffix": keys_by_order[-1],
            },
            pass_rows,
        )

        # The high 32 bits of a shuffle key select the shard, and the low 32 bits make equal n-grams sort together.
        shuffle_keys = pairs["suffix"] ^ (pairs["context"] & _LOW_HALF)
        salted_rows = find_keys(pairs["suffix"], frequent["key"])[0]
        shuffle_keys[salted_rows] ^= pairs["context"].take(salted_rows) << np.uint64(32)
        sort_order = argsort_hashes(shuffle_keys)
        offsets = _find_pair_offsets(take_rows(pairs, sort_order))
        first_rows = sort_order.take(offsets[:-1])
        pair_counts = take_rows(pairs, first_rows) | {
            "count": np.diff(offsets).astype(np.uint32)
        }
        yield partition_by_shard(shuffle_keys.take(first_rows), pair_counts, shards)


def _is_complete_ngram(text_offsets: np.ndarray, n: int) -> np.ndarray:
    """Return a mask of the tokens whose n-gram does not extend past the boundary marker before their text."""
    is_complete = np.ones(text_offsets[-1], bool)
    for lower_order in range(2, n):
        is_complete = lag_token_values(is_complete, text_offsets, lower_order, False)
    return is_complete


def _find_pair_offsets(pairs: ColumnArrays) -> np.ndarray:
    """Return the offsets of the runs with the same `context` and `suffix`."""
    contexts = pairs["context"]
    suffixes = pairs["suffix"]
    is_boundary = np.ones(len(contexts) + 1, bool)
    is_boundary[1:-1] = (contexts[1:] != contexts[:-1]) | (
        suffixes[1:] != suffixes[:-1]
    )
    return np.flatnonzero(is_boundary)


def _compute_context_sums(
    pairs: ColumnArrays, discounts: np.ndarray, frequent: ColumnArrays, min_count: int
) -> ColumnArrays:
    """Aggregate the per-block n-gram counts of one shard into partial sums per context."""
    pairs = take_rows(pairs, argsort_hashes(pairs["suffix"]))
    offsets = find_run_offsets(pairs["suffix"])
    suffix_counts = _sum_counts_per_run(pairs["count"], offsets)
    salted_runs, frequent_indices = find_keys(
        pairs["suffix"].take(offsets[:-1]), frequent["key"]
    )
    suffix_counts[salted_runs] = frequent["count"].take(frequent_indices)

    # The sort is stable, so equal n-grams end up adjacent.
    pairs = take_rows(
        pairs | {"suffix": offsets_to_list_indices(offsets)},
        argsort_hashes(pairs["context"]),
    )
    offsets = _find_pair_offsets(pairs)
    counts = _sum_counts_per_run(pairs["count"], offsets)
    suffix_counts = suffix_counts.take(pairs["suffix"].take(offsets[:-1]))
    is_retained = counts >= min_count
    contributions = {
        "key": pairs["context"].take(offsets[:-1]),
        "count": counts,
        "freed": np.where(is_retained, discounts[-1].take(counts, mode="clip"), counts),
        "lower_kept": np.where(
            is_retained,
            suffix_counts - discounts[-2].take(suffix_counts, mode="clip"),
            0,
        ),
    }
    return _sum_by_sorted_key(contributions)


def _sort_and_sum_by_key(entries: ColumnArrays) -> ColumnArrays:
    return _sum_by_sorted_key(take_rows(entries, argsort_hashes(entries["key"])))


def _sum_by_sorted_key(entries: ColumnArrays) -> ColumnArrays:
    """Sum the value columns per `key`. The entries must already be sorted by `key`."""
    offsets = find_run_offsets(entries["key"])
    sums = {
        "key": entries["key"].take(offsets[:-1]),
        "count": _sum_counts_per_run(entries["count"], offsets),
    }
    return sums | {
        name: np.add.reduceat(values, offsets[:-1])
        for name, values in entries.items()
        if name not in sums
    }


def _sum_counts_per_run(counts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(counts).take(offsets))

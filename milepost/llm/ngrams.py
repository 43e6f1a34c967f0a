"""Count the n-grams of a corpus, and join documents with an n-gram table of any size.

An n-gram is identified by a 64-bit `key`, the hash of the keys of its `context` (all but its last word) and its
`suffix` (all but its first). Keys are range-partitioned into shards, and each block of text deduplicates its keys
before the shuffle, so frequent words cause no skew. Each block's data for a shard is packed into one row of binary
columns.

The n-grams of a corpus are several times larger than the corpus itself. Both jobs therefore run in passes, and clean
up the shuffle files of one pass before starting the next. The number of passes does not affect the result.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from milepost.llm.arrays import (
    argsort_hashes,
    lengths_to_offsets,
    hash_pairs,
    pack_binary,
    concat_ranges,
    find_run_offsets,
    unpack_binary,
)
from milepost.llm.tables import eager_shuffle_cleanup
from milepost.llm.words import split_words, chunk_text_batches
from milepost.sources.scratch import SCRATCH_OPTIONS, materialize, temporary_table

EMPTY_CONTEXT = 0
BLOCK_BYTES = 2 * 2**20
KEYS_PER_SHARD = 2**20
BYTES_PER_TOKEN = 6

# A model's entry for an n-gram: its count and, for use as a context, the denominator for the counts of its
# continuations (`total`) and the backoff weight of the next lower order (`weight`).
_ENTRY = {"key": np.uint64, "count": np.int64, "total": np.int64, "weight": np.float64}
_UNSEEN = {"count": 0, "total": 1, "weight": 1.0}

_COUNTED = {"context": np.uint64, "suffix": np.uint64, "count": np.uint32}
_COUNTS_SCHEMA = "n long, key long, context long, suffix long, count long, ngrams long"
_END_MARK, _BEFORE_THE_START = 0, 1
_FREE, _SHARED = -1, -2

ColumnArrays = dict[str, np.ndarray]


@dataclass(frozen=True)
class NgramStats:
    """Per-token statistics for one order: the n-gram's `count`, and its context's `total` and `weight`."""

    count: np.ndarray
    total: np.ndarray
    weight: np.ndarray


# Maps the statistics of each order, lowest first, to per-token values that are then summed per text.
TokenScorer = Callable[[list[NgramStats]], dict[str, np.ndarray]]


@dataclass(frozen=True)
class Ngrams:
    """The n-grams of one order, one ending at each token.

    `whole` is false if the n-gram would begin before the start marker. For unigrams, `suffixes` holds the word's hash.
    """

    keys: np.ndarray
    contexts: np.ndarray
    suffixes: np.ndarray
    whole: np.ndarray


def extract_token_ngrams(
    texts: pa.Array | pa.ChunkedArray, order: int
) -> tuple[list[Ngrams], np.ndarray]:
    """Return the n-grams of orders 1 to `order`, and the text offsets.

    The tokens of a text are its words, with A-Z lowercased, followed by an end marker. The same token serves as the
    start marker, the context of the first word. A null text is treated as empty.
    """
    words = split_words(texts)
    suffixes = np.insert(words.hashes(), words.bounds[1:], _END_MARK)
    offsets = words.bounds + np.arange(len(words.bounds))
    positions = concat_ranges(0, np.diff(offsets))
    contexts = np.full_like(suffixes, EMPTY_CONTEXT)
    ngrams_by_order = []
    for n in range(1, order + 1):
        keys = hash_pairs(contexts, suffixes)
        ngrams_by_order.append(Ngrams(keys, contexts, suffixes, positions >= n - 2))
        contexts = lag_token_values(keys, offsets, n, _BEFORE_THE_START)
        suffixes = keys
    return ngrams_by_order, offsets


def count_ngrams(
    texts: DataFrame, folder: str, order: int, min_count: int = 1, max_passes: int = 1
) -> DataFrame:
    """Count the n-grams of every `text` and write the counts to `folder`, which must be empty.

    Returns `n`, `key`, `context`, `suffix`, `count` and `ngrams`. N-grams of order 2 or higher with a count below
    `min_count` are aggregated into rows with a null key, where `ngrams` is the number of n-grams with that count.
    `ngrams` is 1 in all other rows.
    """
    size = estimate_text_bytes(texts)
    passes = pass_count(texts, size, max_passes)
    shards = compute_shard_count(size / BYTES_PER_TOKEN / passes)

    def merge_counts(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        n, totals = group_key[0].as_py(), {}
        for batch in batches:
            columns = unpack_columns(batch, _COUNTED)
            columns |= {
                name: np.append(previous, columns[name])
                for name, previous in totals.items()
            }
            keys, totals = _sum_counts_by_key(
                hash_pairs(columns["context"], columns["suffix"]), columns
            )
        yield from _emit_count_rows(
            n, {"key": keys, **totals}, min_count if n > 1 else 1
        )

    with eager_shuffle_cleanup(texts.sparkSession):
        for pass_index in range(passes):
            count_blocks = partial(
                _count_block_ngrams,
                order=order,
                shards=shards,
                turn=pass_index,
                passes=passes,
            )
            partial_counts = texts.select("text").mapInArrow(
                count_blocks, build_packed_schema("shard", _COUNTED, "n")
            )
            counts = partial_counts.groupBy("n", "shard").applyInArrow(
                merge_counts, _COUNTS_SCHEMA
            )
            counts.write.options(**SCRATCH_OPTIONS).mode("append").parquet(folder)
    return texts.sparkSession.read.schema(_COUNTS_SCHEMA).parquet(folder)


def compute_counts_of_counts(
    counts: DataFrame, order: int, max_count: int
) -> np.ndarray:
    """Return a matrix whose `[n - 1, r]` entry is the number of n-grams with count `r`, for `r` up to `max_count`."""
    frequencies = np.zeros((order, max_count + 1))
    for n, count, ngrams in (
        counts.filter(F.col("count") <= max_count)
        .groupBy("n", "count")
        .sum("ngrams")
        .collect()
    ):
        frequencies[n - 1, count] = ngrams
    return frequencies


def sum_over_tokens(
    docs: DataFrame,
    entries: DataFrame,
    order: int,
    scorer: TokenScorer,
    sums_schema: str,
    max_passes: int,
) -> DataFrame:
    """Return each row of `docs` with `text` replaced by the sums of the per-token values from `scorer`.

    `entries` is a materialized table of `key`, `count`, `total` and `weight`. Documents are partitioned into blocks
    by row hash. Each block sends its distinct keys to their shards and receives the matching entries.
    """
    size = estimate_text_bytes(docs)
    n_entries = entries.count()
    passes = pass_count(docs, size, max_passes)
    shards = compute_shard_count(n_entries + order * size / BYTES_PER_TOKEN / passes)

    def build_requests(block: pa.Table) -> pa.Table:
        keys = np.sort(np.concatenate(_compute_keys_by_order(block["text"], order)[0]))
        keys = keys[find_run_offsets(keys)[:-1]]
        return pa.table(
            partition_by_shard(
                keys, {"key": keys}, shards, block=block["block"][0].as_py()
            )
        )

    def lookup_blocks(blocks: GroupedData) -> DataFrame:
        requests = blocks.applyInArrow(
            build_requests, build_packed_schema("shard", ["key"], "block")
        ).groupBy("shard")
        return requests.cogroup(stored_entries.groupBy("shard")).applyInArrow(
            _serve_shard_lookups, build_packed_schema("block", _ENTRY)
        )

    def score_tokens(
        texts: pa.ChunkedArray, responses: pa.Table
    ) -> tuple[ColumnArrays, np.ndarray]:
        stats, offsets = _lookup_ngram_stats(
            texts, unpack_columns(responses, _ENTRY), order
        )
        return scorer(stats), offsets

    sharded_entries = entries.select(*_ENTRY).mapInArrow(
        partial(_partition_entries, shards=shards), build_packed_schema("shard", _ENTRY)
    )
    with eager_shuffle_cleanup(docs.sparkSession), temporary_table(
        sharded_entries, "shards"
    ) as stored_entries:
        return sum_token_values_by_block(
            docs, size, passes, lookup_blocks, score_tokens, sums_schema
        )


def sum_token_values_by_block(
    docs: DataFrame,
    size: int,
    passes: int,
    lookup_blocks: Callable[[GroupedData], DataFrame],
    score_tokens: Callable[
        [pa.ChunkedArray, pa.Table], tuple[ColumnArrays, np.ndarray]
    ],
    sums_schema: str,
) -> DataFrame:
    """Partition `size` bytes of documents into blocks, look up each block's n-grams, and sum token values per text.

    `score_tokens` takes a block's texts and lookup responses, and returns the per-token values and the text offsets.
    """
    n_blocks = passes * max(1, math.ceil(size / BLOCK_BYTES / passes))
    passthrough_schema = docs.drop("text").schema
    passthrough_columns = passthrough_schema.names
    schema = StructType(
        passthrough_schema.fields + StructType.fromDDL(sums_schema).fields
    )

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        columns, offsets = score_tokens(block["text"], responses)
        sums = {
            name: np.add.reduceat(values, offsets[:-1])
            for name, values in columns.items()
        }
        return pa.table({name: block[name] for name in passthrough_columns} | sums)

    docs_with_block = docs.withColumn(
        "block", F.pmod(F.xxhash64(*docs.columns), F.lit(n_blocks))
    )
    results = []
    for pass_index in range(passes):
        blocks = docs_with_block.filter(F.col("block") % passes == pass_index).groupBy(
            "block"
        )
        results.append(
            materialize(
                blocks.cogroup(lookup_blocks(blocks).groupBy("block")).applyInArrow(
                    score_block, schema
                ),
                "scores",
            )
        )
    return reduce(DataFrame.union, results)


def estimate_text_bytes(docs: DataFrame) -> int:
    """Return the total size of all texts in bytes, adding `BYTES_PER_TOKEN` for each end marker."""
    return (
        docs.agg(
            F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + BYTES_PER_TOKEN)
        ).first()[0]
        or 0
    )


def pass_count(docs: DataFrame, size: int, max_passes: int) -> int:
    """Return the largest number of passes, up to `max_passes`, that gives each pass about one block per core or more."""
    cores = docs.sparkSession.sparkContext.defaultParallelism
    return max(1, min(max_passes, math.ceil(size / BLOCK_BYTES / cores)))


def compute_shard_count(n_keys: float) -> int:
    return max(1, math.ceil(n_keys / KEYS_PER_SHARD))


def assign_shards(keys: np.ndarray, shards: int) -> np.ndarray:
    """Assign each key to one of `shards` equal-width ranges, using only its high 32 bits."""
    return (keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)


def lag_token_values(
    values: np.ndarray, offsets: np.ndarray, n: int, fill_value: int
) -> np.ndarray:
    """Lag n-gram values by one token. A text's first token gets the end marker's value, or `fill_value` if `n > 1`."""
    shifted = np.roll(values, 1)
    if n > 1:
        shifted[offsets[:-1]] = fill_value
    return shifted


def build_packed_schema(
    partition_column: str, columns: Iterable[str], *constants: str
) -> str:
    fields = [
        f"{partition_column} long",
        *(f"{name} binary" for name in columns),
        *(f"{name} long" for name in constants),
    ]
    return ", ".join(fields)


def partition_by_shard(
    keys: np.ndarray, columns: ColumnArrays, shards: int, **constants: int
) -> pa.RecordBatch:
    """Pack `columns` into one row per `shard`, range-partitioned by `keys`, which must be sorted."""
    shard_ids = assign_shards(keys, shards)
    offsets = find_run_offsets(shard_ids)
    constant_columns = {
        name: np.full(len(offsets) - 1, value) for name, value in constants.items()
    }
    return pa.record_batch(
        {
            "shard": shard_ids[offsets[:-1]].view(np.int64),
            **pack_columns(columns, offsets),
            **constant_columns,
        }
    )


def pack_columns(columns: ColumnArrays, offsets: np.ndarray) -> dict[str, pa.Array]:
    return {name: pack_binary(values, offsets) for name, values in columns.items()}


def unpack_columns(
    rows: pa.RecordBatch | pa.Table, dtypes: dict[str, type]
) -> ColumnArrays:
    return {name: unpack_binary(rows[name], dtype)[0] for name, dtype in dtypes.items()}


def take_rows(columns: ColumnArrays, indices: np.ndarray) -> ColumnArrays:
    return {name: values.take(indices) for name, values in columns.items()}


def _count_block_ngrams(
    batches: Iterator[pa.RecordBatch], order: int, shards: int, turn: int, passes: int
) -> Iterator[pa.RecordBatch]:
    for block in chunk_text_batches(batches, BLOCK_BYTES):
        for n, ngrams in enumerate(extract_token_ngrams(block["text"], order)[0], 1):
            pass_rows = np.flatnonzero(
                ngrams.whole & (ngrams.keys.astype(np.uint32) % passes == turn)
            )
            columns = take_rows(
                {"context": ngrams.contexts, "suffix": ngrams.suffixes}, pass_rows
            )
            keys, totals = _sum_counts_by_key(ngrams.keys.take(pass_rows), columns)
            yield partition_by_shard(
                keys,
                totals | {"count": totals["count"].astype(_COUNTED["count"])},
                shards,
                n=n,
            )


def _sum_counts_by_key(
    keys: np.ndarray, columns: ColumnArrays
) -> tuple[np.ndarray, ColumnArrays]:
    """Return the sorted distinct keys with their context, suffix and summed count. Input counts default to 1."""
    sort_indices = argsort_hashes(keys)
    keys = keys.take(sort_indices)
    offsets = find_run_offsets(keys)
    cumulative_counts = (
        lengths_to_offsets(columns["count"].take(sort_indices)).take(offsets)
        if "count" in columns
        else offsets
    )
    key_parts = take_rows(
        {name: columns[name] for name in ("context", "suffix")},
        sort_indices.take(offsets[:-1]),
    )
    return keys.take(offsets[:-1]), key_parts | {"count": np.diff(cumulative_counts)}


def _emit_count_rows(
    n: int, totals: ColumnArrays, min_count: int
) -> Iterator[pa.RecordBatch]:
    is_rare = totals["count"] < min_count
    frequent = {
        name: values.view(np.int64)
        for name, values in take_rows(totals, np.flatnonzero(~is_rare)).items()
    }
    if n == 1:
        frequent["suffix"] = np.full_like(frequent["key"], EMPTY_CONTEXT)
    yield pa.record_batch(
        {
            "n": np.full_like(frequent["key"], n),
            **frequent,
            "ngrams": np.ones_like(frequent["key"]),
        }
    )

    histogram = np.bincount(totals["count"][is_rare])
    counts = np.flatnonzero(histogram)
    null_columns = dict.fromkeys(
        ["key", "context", "suffix"], pa.nulls(len(counts), pa.int64())
    )
    yield pa.record_batch(
        {
            "n": np.full_like(counts, n),
            **null_columns,
            "count": counts,
            "ngrams": histogram[counts],
        }
    )


def _compute_keys_by_order(
    texts: pa.ChunkedArray, order: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the empty context key followed by the per-token keys of each order, and the text offsets."""
    ngrams_by_order, offsets = extract_token_ngrams(texts, order)
    return [
        np.array([EMPTY_CONTEXT], np.uint64),
        *(ngrams.keys for ngrams in ngrams_by_order),
    ], offsets


def _partition_entries(
    batches: Iterator[pa.RecordBatch], shards: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entries = {
            name: batch[name].to_numpy().view(dtype) for name, dtype in _ENTRY.items()
        }
        entries = take_rows(entries, argsort_hashes(entries["key"]))
        yield partition_by_shard(entries["key"], entries, shards)


def _serve_shard_lookups(asked: pa.Table, held: pa.Table) -> pa.Table:
    """Return, for each requesting block, the entries of this shard that match its keys."""
    keys, offsets = unpack_binary(asked["key"], np.uint64)
    entries = unpack_columns(held, _ENTRY)
    key_indices, rows = find_keys(keys, entries["key"])
    return pa.table(
        {
            "block": asked["block"],
            **pack_columns(
                take_rows(entries, rows), np.searchsorted(key_indices, offsets)
            ),
        }
    )


def _lookup_ngram_stats(
    texts: pa.ChunkedArray, entries: ColumnArrays, order: int
) -> tuple[list[NgramStats], np.ndarray]:
    """Return the per-token statistics of each order, and the text offsets."""
    keys, offsets = _compute_keys_by_order(texts, order)
    keys = np.concatenate(keys)
    unseen_row = len(entries["key"])
    rows = np.full(len(keys), unseen_row)
    np.put(rows, *find_keys(keys, entries["key"]))

    counts, totals, weights = (
        np.append(entries[name], default) for name, default in _UNSEEN.items()
    )
    stats, context_rows = [], rows[0]
    for n, ngram_rows in enumerate(np.split(rows[1:], order), 1):
        stats.append(
            NgramStats(
                counts.take(ngram_rows),
                totals.take(context_rows),
                weights.take(context_rows),
            )
        )
        context_rows = lag_token_values(ngram_rows, offsets, n, unseen_row)
    return stats, offsets


def find_keys(keys: np.ndarray, held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the `keys` that occur in `held`, and their indices in `held`.

    Keys are already hashes, so their low bits index a sparse hash table. Only the few that collide need binary search.
    """
    slot_mask = 4 * 2 ** len(held).bit_length() - 1
    slots = held.view(np.int64) & slot_mask
    row_ids = np.arange(len(held), dtype=np.int32)
    table = np.full(slot_mask + 1, _FREE, np.int32)
    table[slots] = row_ids
    table[slots[table.take(slots) != row_ids]] = _SHARED

    rows = table.take(keys.view(np.int64) & slot_mask)
    colliding_rows = np.flatnonzero(table.take(slots) == _SHARED)
    unresolved = np.flatnonzero(rows == _SHARED)
    colliding_rows = colliding_rows.take(argsort_hashes(held.take(colliding_rows)))
    rows[unresolved] = colliding_rows.take(
        np.searchsorted(held.take(colliding_rows), keys.take(unresolved)), mode="clip"
    )

    candidates = np.flatnonzero(rows != _FREE)
    rows = rows.take(candidates)
    is_match = held.take(rows) == keys.take(candidates)
    return candidates[is_match], rows[is_match]

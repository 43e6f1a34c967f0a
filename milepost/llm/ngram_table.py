"""Compact storage of values for all n-grams of a corpus, joinable with documents without shuffling the table.

The table is Parquet, bucketed by the order `n` and the `shard` of the keys, so Spark shuffles only the lookups.
Each row holds a run of sorted keys and their values as compressed binary columns. Keys are delta-encoded, and
integers are split into byte planes, so that leading zero bytes take no space.
"""

import math
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from milepost.llm.arrays import (
    argsort_hashes,
    lengths_to_offsets,
    find_run_offsets,
    unpack_binary,
)
from milepost.llm.ngrams import (
    BYTES_PER_TOKEN,
    ColumnArrays,
    partition_by_shard,
    lag_token_values,
    pack_columns,
    build_packed_schema,
    pass_count,
    unpack_columns,
    compute_shard_count,
    sum_token_values_by_block,
    take_rows,
    estimate_text_bytes,
)
from milepost.llm.tables import eager_shuffle_cleanup
from milepost.llm.words import split_words
from milepost.sources.filesystem import StoragePath
from milepost.sources.scratch import SCRATCH_OPTIONS

# A single run can be megabytes in size, so Parquet must check its page and row group sizes after every row.
RUN_WRITE_OPTIONS = SCRATCH_OPTIONS | {
    "compression": "none",
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}

_SHARD_KEY_COLUMNS = ("n", "shard")
_SHARDS_PER_BUCKET = 4
_MAX_BUCKETS = 100_000
_SHAPE_HEADER_BYTES = 16
# Arbitrary odd numbers.
_END_MARK, _BEFORE_THE_START, _FACTOR = map(
    np.uint64, (0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0xD6E8FEB86659FD93)
)

ColumnDtypes = dict[str, type]


@dataclass(frozen=True)
class NgramTable:
    """A folder of `serialize_run` rows. A shard may have several runs, across which a key's values are summed."""

    spark: SparkSession
    folder: str
    values: ColumnDtypes
    shards: int

    @property
    def buckets(self) -> int:
        return min(math.ceil(self.shards / _SHARDS_PER_BUCKET), _MAX_BUCKETS)

    def append(self, runs: DataFrame) -> None:
        writer = (
            runs.write.format("parquet")
            .options(**RUN_WRITE_OPTIONS)
            .bucketBy(self.buckets, *_SHARD_KEY_COLUMNS)
        )
        with self._in_catalog() as table_name:
            writer.mode("append").saveAsTable(table_name)

    def read(self) -> DataFrame:
        with self._in_catalog() as table_name:
            return self.spark.table(table_name)

    def sum_over_tokens(
        self,
        docs: DataFrame,
        dtypes_by_order: list[ColumnDtypes],
        scorer: Callable[[list[ColumnArrays], np.ndarray], ColumnArrays],
        sums_schema: str,
        max_passes: int,
    ) -> DataFrame:
        """Return each row of `docs` with `text` replaced by the sums of the per-token values from `scorer`.

        The scorer receives the columns `dtypes_by_order[n - 1]` for each token's n-gram (0 if the n-gram is not in
        the table), and the text offsets.
        """
        size = estimate_text_bytes(docs)
        passes = pass_count(docs, size, max_passes)
        value_columns = list(self.values)
        shards = self.shards

        def build_requests(block: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                list(_build_lookup_requests(block, len(dtypes_by_order), shards))
            )

        def serve_requests(
            group_key: tuple[pa.Scalar, ...], requests: pa.Table, runs: pa.Table
        ) -> pa.Table:
            responses = _build_lookup_responses(
                requests, runs, dtypes_by_order[group_key[0].as_py() - 1]
            )
            values = (
                dict.fromkeys(value_columns, pa.nulls(len(requests), pa.binary()))
                | responses
            )
            return pa.table(
                {
                    "block": requests["block"],
                    **values,
                    "n": requests["n"],
                    "shard": requests["shard"],
                }
            )

        def lookup_blocks(blocks: GroupedData) -> DataFrame:
            requests = blocks.applyInArrow(
                build_requests, build_packed_schema("shard", ["key"], "n", "block")
            )
            requests = requests.withColumn(
                "copy", F.pmod(F.hash("block"), F.lit(n_replicas))
            ).groupBy(*group_columns)
            return requests.cogroup(stored_runs.groupBy(*group_columns)).applyInArrow(
                serve_requests,
                build_packed_schema("block", value_columns, *_SHARD_KEY_COLUMNS),
            )

        def score_tokens(
            texts: pa.ChunkedArray, responses: pa.Table
        ) -> tuple[ColumnArrays, np.ndarray]:
            keys_by_order, offsets = compute_token_keys(texts, len(dtypes_by_order))
            entries = [
                _align_responses_to_tokens(keys, responses, n, dtypes_by_order[n - 1])
                for n, keys in enumerate(keys_by_order, 1)
            ]
            return scorer(entries, offsets), offsets

        # If the table is small relative to the documents, replicate it and salt the requests to avoid hot shards.
        stored_runs, group_columns = self.read(), _SHARD_KEY_COLUMNS
        n_replicas = math.ceil(
            compute_shard_count(size / BYTES_PER_TOKEN / passes) / shards
        )
        if n_replicas > 1:
            stored_runs = stored_runs.withColumn(
                "copy", F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
            )
            group_columns = (*_SHARD_KEY_COLUMNS, "copy")
        with eager_shuffle_cleanup(docs.sparkSession):
            return sum_token_values_by_block(
                docs, size, passes, lookup_blocks, score_tokens, sums_schema
            )

    @contextmanager
    def _in_catalog(self) -> Iterator[str]:
        """Temporarily register the folder as a table, since Spark only tracks bucketing through its catalog.

        The table is external, so dropping it leaves the files in place.
        """
        table_name = f"ngrams_{uuid.uuid4().hex}"
        options = ", ".join(
            f"'{option}' = '{value}'" for option, value in RUN_WRITE_OPTIONS.items()
        )
        location = (
            StoragePath(self.spark, self.folder)
            .qualified()
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        self.spark.sql(
            f"CREATE TABLE {table_name} ({build_run_schema(self.values)}) USING parquet OPTIONS ({options}) "
            f"CLUSTERED BY ({', '.join(_SHARD_KEY_COLUMNS)}) INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")


def compute_token_keys(
    texts: pa.Array | pa.ChunkedArray, order: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the key of the n-gram ending at each token for orders 1 to `order`, and the text offsets.

    Tokenization matches `extract_token_ngrams`. Word hashes are already well mixed, so one multiplication is enough
    to combine two keys.
    """
    words = split_words(texts)
    keys_by_order = [np.insert(words.hashes(), words.bounds[1:], _END_MARK)]
    offsets = words.bounds + np.arange(len(words.bounds))
    for n in range(1, order):
        keys = lag_token_values(keys_by_order[-1], offsets, n, _BEFORE_THE_START)
        keys ^= keys >> np.uint64(32)
        keys *= _FACTOR
        keys += keys_by_order[-1]
        keys_by_order.append(keys)
    return keys_by_order, offsets


def build_run_schema(dtypes: ColumnDtypes) -> str:
    return build_packed_schema("shard", ["key", *dtypes], "n")


def serialize_run(
    n: int, shard: int, entries: ColumnArrays, dtypes: ColumnDtypes
) -> dict[str, pa.Array]:
    """Serialize `entries`, which must be sorted by `key`, into one row. Missing value columns are read back as 0."""
    columns = {
        name: _encode_array(values)
        for name, values in entries.items()
        if name in dtypes
    }
    keys = _encode_array(np.diff(entries["key"], prepend=np.uint64(0)))
    null_columns = dict.fromkeys(dtypes, pa.nulls(1, pa.binary()))
    return {
        "shard": pa.array([shard]),
        "key": keys,
        **null_columns,
        **columns,
        "n": pa.array([n]),
    }


def _encode_array(values: np.ndarray) -> pa.Array:
    """Encode `values` as a byte matrix: a shape header followed by the compressed bytes."""
    byte_matrix = values.view(np.uint8).reshape(-1, values.itemsize)
    if values.dtype.kind != "f":
        byte_matrix = byte_matrix.T[
            : math.ceil(int(values.max(initial=0)).bit_length() / 8)
        ]
    header = np.array(byte_matrix.shape, np.int64).tobytes()
    return pa.array([header + pa.compress(byte_matrix.tobytes(), "zstd", asbytes=True)])


def _decode_array(
    encoded: pa.Scalar, dtype: type, indices: np.ndarray | None = None
) -> np.ndarray:
    """Decode the values at `indices`, or all values if `indices` is None."""
    shape = np.frombuffer(encoded.as_buffer()[:_SHAPE_HEADER_BYTES], np.int64)
    decompressed = pa.decompress(
        encoded.as_buffer()[_SHAPE_HEADER_BYTES:], shape.prod(), "zstd"
    )
    byte_matrix = np.frombuffer(decompressed, np.uint8).reshape(shape)
    is_float = np.dtype(dtype).kind == "f"
    if indices is not None:
        byte_matrix = byte_matrix.take(indices, axis=0 if is_float else 1)
    if is_float:
        return byte_matrix.ravel().view(dtype)
    values = np.zeros(byte_matrix.shape[1], dtype)
    for byte_plane in byte_matrix[::-1]:
        values <<= dtype(8)
        values |= byte_plane
    return values


def _build_lookup_requests(
    block: pa.Table, order: int, shards: int
) -> Iterator[pa.RecordBatch]:
    for n, keys in enumerate(compute_token_keys(block["text"], order)[0], 1):
        keys.sort()
        distinct_keys = keys.take(find_run_offsets(keys)[:-1])
        yield partition_by_shard(
            distinct_keys,
            {"key": distinct_keys},
            shards,
            n=n,
            block=block["block"][0].as_py(),
        )


def _build_lookup_responses(
    requests: pa.Table, runs: pa.Table, dtypes: ColumnDtypes
) -> dict[str, pa.Array]:
    """Return the values in request order, so that the keys do not have to be shuffled back."""
    keys, offsets = unpack_binary(requests["key"], np.uint64)
    keys, inverse = _unique_with_inverse(keys)
    values = {name: np.zeros(len(keys), dtype) for name, dtype in dtypes.items()}
    for run, key_deltas in enumerate(runs["key"]):
        key_indices, entry_indices = _intersect_sorted_keys(
            keys, _decode_array(key_deltas, np.uint64).cumsum()
        )
        for name, dtype in dtypes.items():
            if runs[name][run].is_valid:
                values[name][key_indices] += _decode_array(
                    runs[name][run], dtype, entry_indices
                )
    return pack_columns(take_rows(values, inverse), offsets)


def _align_responses_to_tokens(
    keys: np.ndarray, responses: pa.Table, n: int, dtypes: ColumnDtypes
) -> ColumnArrays:
    """Return each token's values for order `n`.

    Once sorted by shard, the responses for one order line up with the block's sorted distinct keys.
    """
    rows = np.flatnonzero(responses["n"].to_numpy() == n)
    rows = rows.take(np.argsort(responses["shard"].to_numpy().take(rows)))
    return take_rows(
        unpack_columns(responses.take(rows), dtypes), _unique_with_inverse(keys)[1]
    )


def _unique_with_inverse(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys, and the index of each input key among them."""
    sort_indices = argsort_hashes(keys)
    inverse = np.empty(len(keys), np.int64)
    keys = keys.take(sort_indices)
    inverse[sort_indices] = lengths_to_offsets(keys[1:] != keys[:-1])
    return keys.take(find_run_offsets(keys)[:-1]), inverse


def _intersect_sorted_keys(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the common keys in each of two sorted arrays of distinct keys."""
    if len(left) > len(right):
        return _intersect_sorted_keys(right, left)[::-1]
    insertion_points = np.searchsorted(right, left)
    left_indices = np.flatnonzero(right.take(insertion_points, mode="clip") == left)
    return left_indices, insertion_points.take(left_indices)

"""Near-duplicate detection with HyperMinHash.

Exact duplicates are merged first. Texts that share an LSH band of registers are candidate pairs. Pairs whose estimated
similarity is near or above the threshold form candidate groups, within which links are verified on the full shingle
sets. Only the texts in candidate groups are ever shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.llm import hyperminhash
from milepost.llm.arrays import (
    lengths_to_offsets,
    hash_pairs,
    pack_binary,
    concat_ranges,
    unpack_binary,
)
from milepost.llm.columns import text_digest
from milepost.llm.linking import LinkPredicate, link_within_groups
from milepost.llm.tables import (
    eager_shuffle_cleanup,
    join_texts_by_digest,
    unique_column_name,
)
from milepost.llm.words import split_words, chunk_text_batches
from milepost.operators.graphs import with_components
from milepost.operators.joins import skew_join, broadcast_if_small, never_broadcast
from milepost.sources.scratch import materialize, temporary_table

SHINGLES_PER_WEIGHT = 1000


@dataclass(frozen=True)
class SimilarityConfig:
    """Thresholds and tuning parameters for near-duplicate detection.

    Texts are linked if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least `percent`.
    A pair exactly at the threshold shares no band with probability at most `miss_chance`, and its estimate must be
    `margin` standard deviations too low to be filtered out. A task compares up to twice `block_size` typical texts.
    """

    shingle_words: int = 5
    percent: int = 75
    miss_chance: float = 1e-5
    margin: float = 5.5
    block_size: int = 1000

    def lowest_estimate(self) -> float:
        threshold = self.percent / 100
        std_dev = math.sqrt(threshold * (1 - threshold) / hyperminhash.BUCKETS)
        return threshold - self.margin * std_dev - 1 / hyperminhash.BUCKETS


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `docs`.

    `component_id` is the smallest id in the row's connected component. Words are split on ASCII whitespace, with A-Z
    lowercased. A text shorter than a shingle counts as one shingle. A null text, or one without words, has no
    shingles and is never linked. Each row is assigned by its own text, so duplicate rows get the same result, and
    `component_id` is null only if the component has no non-null id. Other columns are ignored.
    """
    return _find_components(docs, similarity).drop("digest")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `find_near_duplicates` keeps, with all their columns, deduplicated by id and text."""
    key = unique_column_name(docs, "row_key")
    key_counts = (
        _find_components(docs, similarity)
        .groupBy(F.struct("doc_id", "digest").alias(key), "kept")
        .count()
    )
    duplicate_keys = materialize(
        key_counts.filter(~F.col("kept") | (F.col("count") > 1)), "duplicates"
    )
    keyed_docs = docs.withColumn(
        key, F.struct(F.col("doc_id").cast("long").alias("doc_id"), _digest_column())
    )
    unique_docs = keyed_docs.join(
        broadcast_if_small(duplicate_keys.select(key)), key, "left_anti"
    )
    repeated_docs = keyed_docs.join(
        broadcast_if_small(duplicate_keys.filter("kept").select(key)), key, "left_semi"
    )
    return unique_docs.union(repeated_docs.dropDuplicates([key])).drop(key)


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text, and the text offsets."""
    words = split_words(texts)
    n_words = np.diff(words.bounds)
    counts = np.maximum(n_words - width + 1, n_words > 0)
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], width - 1), 0)
    starts = concat_ranges(lengths_to_offsets(n_words + width - 1)[:-1], counts)
    shingles = reduce(hash_pairs, (padded[starts + step] for step in range(width)))
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return shingles[is_first[:-1]], lengths_to_offsets(is_first[:-1])[offsets]


def _digest_column() -> Column:
    return text_digest(F.col("text")).alias("digest")


def _find_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    with (
        eager_shuffle_cleanup(docs.sparkSession),
        temporary_table(
            _sketch_texts(docs, similarity.shingle_words), "sketches"
        ) as sketches,
        temporary_table(_deduplicate_texts(sketches), "texts") as texts,
    ):
        candidates = _find_candidate_groups(texts, similarity)
        with temporary_table(
            join_texts_by_digest(docs, candidates.select("digest", "node")).drop(
                "digest"
            ),
            "texts",
        ) as contents:
            members = candidates.select("group", "node", "weight")
            links = link_within_groups(
                members,
                contents,
                partial(_make_exact_predicate, similarity),
                similarity.block_size,
            )

        components = with_components(candidates, links)
        min_ids = components.groupBy("component").agg(F.min("first_id").alias("leader"))
        candidate_labels = skew_join(components, min_ids, ["component"]).select(
            "digest", "leader"
        )
        text_labels = texts.join(candidate_labels, "digest", "left").select(
            "digest", F.coalesce("leader", "first_id").alias("leader")
        )
        component_id = F.coalesce("leader", "doc_id")
        result = skew_join(sketches, text_labels, ["digest"], "left").select(
            "doc_id",
            "digest",
            "n_shingles",
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        )
        return materialize(result, "duplicates")


def _sketch_texts(docs: DataFrame, shingle_words: int) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches):
            shingles, offsets = build_shingle_sets(chunk["text"], shingle_words)
            registers = hyperminhash.build_sketches(shingles, offsets).ravel()
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "digest": chunk["digest"],
                    "n_shingles": np.diff(offsets),
                    "registers": pack_binary(
                        registers, np.arange(len(offsets)) * hyperminhash.BUCKETS
                    ),
                }
            )

    texts = docs.select(F.col("doc_id").cast("long"), _digest_column(), "text")
    return texts.mapInArrow(
        sketch_batches, "doc_id long, digest binary, n_shingles long, registers binary"
    )


def _deduplicate_texts(sketches: DataFrame) -> DataFrame:
    """Return one `node` per distinct text that has words, with the smallest id among its exact duplicates."""
    texts = sketches.filter(F.col("n_shingles") > 0).groupBy(
        "digest", "n_shingles", "registers"
    )
    return texts.agg(F.min("doc_id").alias("first_id")).withColumn(
        "node", F.monotonically_increasing_id()
    )


def _find_candidate_groups(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the texts whose sketch is similar to another, with one `group` per connected component of likely links."""
    with temporary_table(
        _group_by_shared_bands(texts, similarity), "bands"
    ) as candidates:
        contents = texts.select("node", "n_shingles", "registers")
        links = link_within_groups(
            candidates,
            contents,
            partial(_make_sketch_predicate, similarity),
            similarity.block_size,
        )
    linked_nodes = links.select(
        F.explode(F.array("src", "dst")).alias("node")
    ).distinct()
    members = with_components(texts.join(linked_nodes, "node"), links)
    weight = F.least(
        F.ceil(F.col("n_shingles") / SHINGLES_PER_WEIGHT), F.lit(similarity.block_size)
    )
    return materialize(
        members.select(
            F.col("component").alias("group"),
            "node",
            weight.alias("weight"),
            "digest",
            "first_id",
        ),
        "families",
    )


def _group_by_shared_bands(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the nodes that share an LSH band, with one `group` per distinct set of members."""
    band_width = hyperminhash.choose_band_width(
        similarity.percent / 100, similarity.miss_chance
    )

    def emit_band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = hyperminhash.compute_band_keys(
                _registers(batch["registers"]), band_width
            )
            nodes = np.repeat(batch["node"].to_numpy(), keys.shape[1])
            yield pa.record_batch({"group": keys.ravel().view(np.int64), "node": nodes})

    bands = texts.select("node", "registers").mapInArrow(
        emit_band_keys, "group long, node long"
    )
    groups = bands.groupBy("group").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("members")
    )
    distinct_groups = (
        groups.filter(F.col("size") > 1)
        .groupBy("size", "members")
        .agg(F.min("group").alias("group"))
    )
    group_keys = broadcast_if_small(
        materialize(distinct_groups.select("group"), "bands")
    )
    return (
        never_broadcast(bands)
        .join(group_keys, "group", "left_semi")
        .withColumn("weight", F.lit(1))
    )


def _registers(column: pa.Array) -> np.ndarray:
    return unpack_binary(column, hyperminhash.REGISTER_DTYPE)[0].reshape(
        -1, hyperminhash.BUCKETS
    )


def _make_sketch_predicate(
    similarity: SimilarityConfig, members: pa.StructArray
) -> LinkPredicate:
    sizes = members.field("n_shingles").to_numpy()
    min_estimate = similarity.lowest_estimate()
    estimator = hyperminhash.JaccardEstimator(
        _registers(members.field("registers")), sizes
    )
    return (
        lambda query, candidates: estimator.estimate(query, candidates) >= min_estimate
    )


def _make_exact_predicate(
    similarity: SimilarityConfig, members: pa.StructArray
) -> LinkPredicate:
    shingles, offsets = build_shingle_sets(
        members.field("text"), similarity.shingle_words
    )
    distinct_shingles, codes = np.unique(shingles, return_inverse=True)
    sizes = np.diff(offsets)

    def is_linked(query: int, candidates: np.ndarray) -> np.ndarray:
        in_query = np.zeros(len(distinct_shingles), bool)
        in_query[codes[offsets[query] : offsets[query + 1]]] = True
        is_shared = in_query[
            codes[concat_ranges(offsets[candidates], sizes[candidates])]
        ]
        n_shared = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        return 100 * n_shared >= similarity.percent * (
            sizes[query] + sizes[candidates] - n_shared
        )

    return is_linked

"""Compute connected components and tree roots by iterative graph contraction.

Each iteration range-partitions the graph by node id with a bounded number of edges per partition, solves each
partition locally, and passes only the cross-partition edges to the next iteration. Ids that preserve spatial
locality (`with_node_ids`) keep those edges few. Every iteration is materialized to scratch storage, so query
plans stay short and a lost executor costs at most one iteration.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.operators.joins import skew_join
from milepost.sources.scratch import materialize

EDGES_PER_TASK = 250_000


def with_node_ids(df: DataFrame, locality_cols: Sequence[str]) -> DataFrame:
    """Add a unique, stable `node` id. Rows that are close when sorted by `locality_cols` get close ids."""
    sorted_df = df.repartitionByRange(*locality_cols).sortWithinPartitions(
        *locality_cols
    )
    return materialize(
        sorted_df.withColumn("node", F.monotonically_increasing_id()), "nodes"
    )


def with_components(
    nodes: DataFrame, edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Add the connected `component` id of each `node`, given undirected edges (`src`, `dst`)."""
    levels = [nodes.withColumn("component", F.col("node"))]
    edges = edges.filter(F.col("src") != F.col("dst")).select("src", "dst")
    while True:
        edges = materialize(edges, "edges")
        num_partitions = math.ceil(edges.count() / edges_per_task)
        if num_partitions == 0:
            break
        find_components = partial(_local_components, seed=len(levels))
        local_labels = _apply_per_partition(
            _range_partition(edges, num_partitions, "src", "dst"),
            find_components,
            ["node", "component"],
        )
        local_labels = materialize(local_labels, "components")
        if num_partitions == 1:
            levels.append(local_labels)
            break
        # A node in several partitions takes its smallest component id; new edges link its other components to that one.
        min_labels = local_labels.groupBy("node").agg(
            F.min("component").alias("component")
        )
        levels.append(min_labels)
        component_edges = skew_join(
            local_labels.toDF("node", "src"), min_labels.toDF("node", "dst"), ["node"]
        )
        edges = (
            component_edges.filter(F.col("src") != F.col("dst"))
            .select("src", "dst")
            .distinct()
        )

    # Propagate labels from the last, smallest graph back to the input nodes, so each level is joined only once.
    return reduce(lambda acc, level: _relabel_components(level, acc), reversed(levels))


def _relabel_components(level: DataFrame, next_level: DataFrame) -> DataFrame:
    """Replace each `component` in `level` with the component it is assigned, as a `node`, in `next_level`, if any."""
    mapping_df = next_level.select("node", "component").toDF("component", "merged_into")
    joined_df = skew_join(level, mapping_df, ["component"], "left")
    return joined_df.withColumn(
        "component", F.coalesce("merged_into", "component")
    ).drop("merged_into")


def with_roots(
    nodes: DataFrame, links: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Add the `root` and `depth` of each `node` in the forest defined by `links` (`node`, `parent`).

    Each node must have at most one parent and the links must be acyclic. Every iteration at least doubles the distance covered.
    """
    paths = links.select(
        "node", F.col("parent").alias("root"), F.lit(1).cast("long").alias("depth")
    )
    paths = materialize(paths, "links")
    num_partitions = max(1, math.ceil(paths.count() / edges_per_task))
    paths = materialize(
        _apply_per_partition(
            _range_partition(paths, num_partitions, "node"), _local_roots, paths.columns
        ),
        "paths",
    )
    while num_partitions > 1:
        next_hops = paths.toDF("root", "next_root", "next_depth")
        if skew_join(paths, next_hops, ["root"], "left_semi").isEmpty():
            break
        extended_paths = skew_join(paths, next_hops, ["root"], "left").select(
            "node",
            F.coalesce("next_root", "root").alias("root"),
            (F.col("depth") + F.coalesce("next_depth", F.lit(0))).alias("depth"),
        )
        paths = materialize(extended_paths, "paths")
    return nodes.join(paths, "node", "left").withColumns(
        {"root": F.coalesce("root", "node"), "depth": F.coalesce("depth", F.lit(0))}
    )


def _range_partition(df: DataFrame, num_partitions: int, *keys: str) -> DataFrame:
    """Range-partition a materialized DataFrame by `keys`. A single partition uses `coalesce` to avoid a shuffle."""
    return (
        df.coalesce(1)
        if num_partitions == 1
        else df.repartitionByRange(num_partitions, *keys)
    )


def _apply_per_partition(
    df: DataFrame, func: Callable[..., Sequence[np.ndarray]], output_cols: Sequence[str]
) -> DataFrame:
    """Apply `func` to the 64-bit integer columns of each partition."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batch_list = list(batches)
        if batch_list:
            columns = [
                column.to_numpy()
                for column in pa.Table.from_batches(batch_list).columns
            ]
            yield pa.record_batch(list(func(*columns)), names=list(output_cols))

    return df.mapInArrow(
        process_partition, ", ".join(f"{name} long" for name in output_cols)
    )


def _local_components(
    src: np.ndarray, dst: np.ndarray, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes in the edge list and the representative of each node's component.

    Representatives are chosen by a hash that is reseeded every iteration, so that no node numbering
    can cause slow convergence.
    """
    nodes, endpoint_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    hash_order = np.argsort(_hash_ids(nodes, seed))
    nodes = nodes[hash_order]
    left, right = np.split(np.argsort(hash_order)[endpoint_indices], 2)
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent[parent], parent):
            parent = parent[parent]
        is_unmerged = parent[left] != parent[right]
        left = parent[left[is_unmerged]]
        right = parent[right[is_unmerged]]
    return nodes, nodes[parent]


def _hash_ids(ids: np.ndarray, seed: int) -> np.ndarray:
    hashes = ids.astype(np.uint64)
    for multiplier in np.random.default_rng(seed).integers(
        2**64, size=2, dtype=np.uint64
    ) | np.uint64(1):
        hashes = (hashes ^ (hashes >> np.uint64(32))) * multiplier
    return hashes


def _local_roots(
    node: np.ndarray, root: np.ndarray, depth: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Extend each path by pointer jumping until its root is no longer among the given nodes."""
    order = np.argsort(node)
    node = node[order]
    root = root[order]
    depth = depth[order]
    while True:
        root_idx = np.minimum(np.searchsorted(node, root), len(node) - 1)
        can_extend = node[root_idx] == root
        if not can_extend.any():
            return node, root, depth
        root = np.where(can_extend, root[root_idx], root)
        depth = np.where(can_extend, depth + depth[root_idx], depth)

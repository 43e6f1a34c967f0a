"""Find the spanning edges of a similarity graph within candidate groups, without materializing all pairs.

Groups are partitioned into blocks of bounded weight. Each task compares only members that are not yet known to be
connected, and emits at most one edge per member.

1. Each block is processed together with a pivot member that is replicated to every block in its group. This resolves
   small groups, and very large groups of similar members, in linear time.
2. If a multi-block group still has several components, the members outside the largest component are compared with
   all others, one pair of blocks at a time. This is quadratic in the remaining members, and no connection is missed.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.llm.arrays import lengths_to_offsets
from milepost.operators.graphs import with_components
from milepost.operators.joins import skew_join, never_broadcast
from milepost.sources.scratch import materialize, temporary_table

# Takes a member index and candidate indices within a block, and returns which candidates are linked to the member.
LinkPredicate = Callable[[int, np.ndarray], np.ndarray]
Matcher = Callable[[pa.StructArray], LinkPredicate]


def link_within_groups(
    members: DataFrame, node_data: DataFrame, matcher: Matcher, block_weight: int
) -> DataFrame:
    """Return materialized edges (`src`, `dst`) that connect all linked nodes in `members` (`group`, `node`, `weight`).

    `members` must already be materialized, and `node_data` must have one row per `node`. `matcher` receives the
    `node_data` rows for a task's members and returns their link predicate.
    """
    node, num_blocks = F.col("node"), F.col("blocks")
    group_stats = members.groupBy("group").agg(
        F.ceil(F.sum("weight") / block_weight).alias("blocks"),
        F.min(node).alias("shared"),
    )
    assigned_block = F.array(F.pmod(F.xxhash64("group", node), num_blocks))
    tile = F.explode(
        F.when(node == F.col("shared"), F.sequence(F.lit(0), num_blocks - 1)).otherwise(
            assigned_block
        )
    )
    with temporary_table(
        skew_join(members, group_stats, ["group"]), "members"
    ) as members_with_stats:
        tiles = members_with_stats.select(
            "group", tile.alias("tile"), node, node.alias("component")
        )
        edges = materialize(_find_tile_edges(tiles, node_data, matcher), "links")
        multi_block_members = members_with_stats.filter(num_blocks > 1)
        if multi_block_members.isEmpty():
            return edges
        with temporary_table(
            with_components(multi_block_members, edges), "members"
        ) as members_with_components:
            tiles = _build_remaining_tiles(members_with_components, block_weight)
            return edges.union(
                materialize(_find_tile_edges(tiles, node_data, matcher), "links")
            )


def _build_remaining_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Replicate members to each tile (pair of blocks) that is not entirely within the group's largest component."""
    component_weights = members.groupBy("group", "component").agg(
        F.sum("weight").alias("weight")
    )
    group_stats = component_weights.groupBy("group").agg(
        F.max_by("component", F.struct("weight", "component")).alias("largest"),
        F.ceil(F.max("weight") / block_weight).alias("inner_blocks"),
        F.ceil((F.sum("weight") - F.max("weight")) / block_weight).alias(
            "outer_blocks"
        ),
    )
    n_inner = F.col("inner_blocks")
    n_outer = F.col("outer_blocks")
    node_hash = F.xxhash64("node")
    in_largest = F.col("component") == F.col("largest")
    replicated = skew_join(members, group_stats.filter(n_outer > 0), ["group"]).select(
        "group",
        "node",
        "component",
        F.when(in_largest, n_outer + F.pmod(node_hash, n_inner))
        .otherwise(F.pmod(node_hash, n_outer))
        .alias("block"),
        F.explode(
            F.sequence(
                F.lit(0), F.when(in_largest, n_outer).otherwise(n_outer + n_inner) - 1
            )
        ).alias("partner"),
    )
    tile = F.sort_array(F.array("block", "partner"))
    return replicated.filter(F.col("block") != F.col("partner")).select(
        "group", tile.alias("tile"), "node", "component"
    )


def _find_tile_edges(
    tiles: DataFrame, node_data: DataFrame, matcher: Matcher
) -> DataFrame:
    """Return spanning edges (`src`, `dst`) between the components that are linked within each tile."""

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch["members"].flatten()
            old_labels = members.field("component").to_numpy()
            new_labels = old_labels.copy()
            for start, end in pairwise(
                lengths_to_offsets(batch["members"].value_lengths().to_numpy())
            ):
                _merge_components(new_labels[start:end], matcher(members[start:end]))
            yield pa.record_batch(
                {
                    "src": old_labels[old_labels != new_labels],
                    "dst": new_labels[old_labels != new_labels],
                }
            )

    tiles_with_data = skew_join(
        never_broadcast(tiles), node_data, ["node"]
    ).repartition("group", "tile")
    members_by_tile = tiles_with_data.groupBy("group", "tile").agg(
        F.collect_list(F.struct("component", *node_data.columns)).alias("members")
    )
    return (
        members_by_tile.select("members")
        .mapInArrow(find_partition_edges, "src long, dst long")
        .distinct()
    )


def _merge_components(components: np.ndarray, is_linked: LinkPredicate) -> None:
    """Merge linked components in place, relabelling their members with the smallest component id."""
    for member in range(len(components) - 1):
        candidates = (
            member + 1 + np.flatnonzero(components[member + 1 :] != components[member])
        )
        neighbors = (
            candidates[is_linked(member, candidates)] if len(candidates) else candidates
        )
        if len(neighbors):
            ids_to_merge = np.append(components[neighbors], components[member])
            components[np.isin(components, ids_to_merge)] = ids_to_merge.min()

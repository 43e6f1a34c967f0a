"""Tests for HyperMinHash sketches, blocked linking, and near-duplicate components against an all-pairs baseline."""

import random
from itertools import combinations

import numpy as np
import pytest

from milepost.llm import hyperminhash
from milepost.llm.arrays import lengths_to_offsets
from milepost.llm.linking import link_within_groups
from milepost.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from milepost.operators.graphs import with_components
from tests.llm.support import (
    assert_extra_columns_unchanged,
    make_documents_df,
    lower,
    edge_case_rows,
    random_prose,
    words,
)
from tests.support import assert_rows, make_df


def shingles(text):
    tokens = words(lower(text))
    return (
        {tuple(tokens[start : start + 5]) for start in range(max(1, len(tokens) - 4))}
        if tokens
        else set()
    )


def reachable_sets(num_nodes, is_linked):
    """Return the connected component of each node as a set of node indices."""
    components = [{node} for node in range(num_nodes)]
    for i, j in combinations(range(num_nodes), 2):
        if j not in components[i] and is_linked(i, j):
            merged = components[i] | components[j]
            for node in merged:
                components[node] = merged
    return components


def brute_force(rows):
    shingle_sets = [shingles(text) for _, text in rows]

    def is_linked(i, j):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        return overlap and 100 * overlap >= 75 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        )

    for (doc_id, _), doc_shingles, component in zip(
        rows, shingle_sets, reachable_sets(len(rows), is_linked)
    ):
        canonical_id = min({rows[node][0] for node in component} - {None}, default=None)
        yield doc_id, len(doc_shingles), canonical_id, canonical_id == doc_id


def apply_random_edits(text, seed, num_edits):
    rng, tokens = random.Random(seed), text.split()
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"edit{rng.randrange(3)}"
    return " ".join(tokens)


def sketches(*hash_sets):
    return hyperminhash.build_sketches(
        np.concatenate([np.sort(hashes) for hashes in hash_sets]),
        lengths_to_offsets(list(map(len, hash_sets))),
    )


@pytest.mark.parametrize("union", [4, 40, 400, 4000])
def test_sets_at_threshold_share_lsh_band_and_pass_jaccard_estimate(union):
    rng = np.random.default_rng(union)
    config = SimilarityConfig()
    estimates = []
    for _ in range(200):
        hashes = rng.integers(2**64, size=union, dtype=np.uint64)
        registers = sketches(hashes, hashes[: union * 3 // 4])
        left_keys, right_keys = hyperminhash.compute_band_keys(
            registers, hyperminhash.choose_band_width(0.75, config.miss_chance)
        )
        assert (left_keys == right_keys).any()
        estimator = hyperminhash.JaccardEstimator(
            registers, np.array([union, union * 3 // 4])
        )
        estimates += estimator.estimate(0, np.array([1])).tolist()
    assert min(estimates) >= config.lowest_estimate()
    assert np.mean(estimates) == pytest.approx(0.75, abs=0.01)


def test_register_encodes_leading_zeros_and_mantissa_of_min_hash():
    min_hash = 3 << 56 | 0b001_1000000001 << 43
    (registers,) = sketches(np.array([min_hash, 3 << 56 | 1 << 55], np.uint64))
    assert {bucket: value for bucket, value in enumerate(registers) if value} == {
        3: 3 << 10 | 0b1000000001
    }


def test_expected_collisions_match_observed_collisions():
    hash_sets = np.random.default_rng(0).integers(
        2**64, size=(300, 500), dtype=np.uint64
    )
    registers = sketches(*hash_sets)
    estimator = hyperminhash.JaccardEstimator(registers, np.full(300, 500))
    observed = np.mean(
        [
            ((left == right) & (left > 0)).sum()
            for left, right in combinations(registers, 2)
        ]
    )
    assert estimator.collisions(0, np.array([1])) == pytest.approx([observed], rel=0.15)


def test_splitting_groups_into_blocks_preserves_components(spark):
    values = random.Random(0).sample(range(1000), 150) + [2000] * 50

    def build_matcher(block):
        block_values = block.field("value").to_numpy()
        assert len(block_values) < 70
        return (
            lambda index, candidates: abs(
                block_values[candidates] - block_values[index]
            )
            <= 8
        )

    members_df = make_df(
        spark,
        [(0, node, 1) for node in range(200)],
        "group bigint, node bigint, weight int",
    )
    contents_df = make_df(spark, list(enumerate(values)), "node bigint, value bigint")
    edges_df = link_within_groups(members_df, contents_df, build_matcher, 20)
    components = dict(
        with_components(members_df, edges_df).select("node", "component").collect()
    )
    actual = [
        {other for other in components if components[other] == components[node]}
        for node in range(200)
    ]
    assert actual == reachable_sets(200, lambda i, j: abs(values[i] - values[j]) <= 8)


def test_components_match_brute_force(spark):
    base_text = random_prose(0, 150)
    threshold_words = random_prose(1, 104).split()
    rows = [(n, apply_random_edits(base_text, n, n % 7)) for n in range(60)]
    rows += [
        (100 + n, " ".join(random_prose(2, 400).split()[10 * n : 10 * n + 100]))
        for n in range(12)
    ]
    rows += [
        (200, " ".join(threshold_words)),
        (201, " ".join(threshold_words[:79])),
        (202, " ".join(threshold_words[-78:])),
    ]
    rows += [
        (300, "a b"),
        (301, "A\n B "),
        (302, "a b c"),
        (303, "É"),
        (304, "é"),
        (305, ""),
    ]
    rows += [(306, "x " * 9), (307, "x " * 5)]
    rows += [
        *edge_case_rows(),
        (308, random_prose("no id", 60)),
        (309, apply_random_edits(random_prose("long", 30_000), 0, 500)),
    ]
    assert_rows(find_near_duplicates(make_documents_df(spark, rows)), brute_force(rows))


def test_keeps_one_row_per_duplicate_group(spark):
    rows = [
        (1, random_prose(1, 99)),
        (2, random_prose(1, 99)),
        (3, random_prose(1, 98)),
        *edge_case_rows(99),
    ]
    docs_df = make_documents_df(spark, rows)
    assert_rows(
        assert_extra_columns_unchanged(drop_near_duplicates(docs_df), docs_df),
        set(rows) - set(rows[1:3]),
    )


def test_empty_input(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).isEmpty()

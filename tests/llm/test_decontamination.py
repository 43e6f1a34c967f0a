"""Tests that compare winnowing-based benchmark contamination detection with a brute-force search."""

import random

import pytest
from pyspark.sql import functions as F

from milepost.llm.columns import let
from milepost.llm.decontamination import drop_contaminated, find_contamination, winnow
from tests.llm.support import (
    alphanumeric_words,
    assert_extra_columns_unchanged,
    make_documents_df,
    edge_case_rows,
    random_prose,
)
from tests.support import assert_rows

ITEMS_SCHEMA = "item_id bigint, text string"


def brute_force(rows, items, window_words=10):
    item_ids_by_window = {}
    for item_id, text in items:
        tokens = alphanumeric_words(text)
        length = min(len(tokens), window_words)
        for start in range(len(tokens) - length + 1 if tokens else 0):
            item_ids_by_window.setdefault(
                tuple(tokens[start : start + length]), set()
            ).add(item_id)
    lengths = set(map(len, item_ids_by_window))
    for doc_id, text in rows:
        tokens = alphanumeric_words(text)
        positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(tokens) - length + 1):
                if ids := item_ids_by_window.get(tuple(tokens[start : start + length])):
                    positions.update(range(start, start + length))
                    matched_ids.update(ids - {None})
        yield doc_id, len(tokens), len(positions), tuple(sorted(positions)), tuple(
            sorted(matched_ids)
        ), bool(positions)


def flatten_result(result_df):
    for (
        doc_id,
        n_words,
        n_matched,
        spans,
        item_ids,
        contaminated,
    ) in result_df.collect():
        positions = tuple(position for span in spans for position in range(*span))
        yield doc_id, n_words, n_matched, positions, tuple(item_ids), contaminated


@pytest.mark.parametrize(
    "item_lengths",
    [(10, 11, 25), (1, 2, 3, 5, 7, 9, 12)],
    ids=["long items", "short items"],
)
def test_finds_all_matching_windows_despite_hash_ties(spark, item_lengths):
    rng = random.Random(1)
    items = [
        (n, " ".join(rng.choices("ab" if n > 3 else "cd", k=n))) for n in item_lengths
    ]
    rows = [
        (n, ", ".join(rng.choices("aAbBcd", [20, 20, 20, 20, 1, 1], k=3 * n)))
        for n in range(60)
    ]
    expected = list(brute_force(rows, items))
    assert 5 < sum(row[-1] for row in expected) < len(rows)
    assert_rows(
        flatten_result(
            find_contamination(
                make_documents_df(spark, rows),
                make_documents_df(spark, items, ITEMS_SCHEMA),
            )
        ),
        expected,
    )


def test_handles_edge_case_documents_and_items(spark):
    passage = random_prose("item", 30).split()
    items = [(1, " ".join(passage))] * 2 + [
        (2, None),
        (3, "?!"),
        (None, random_prose("no id", 12)),
    ]
    items += [
        (10, " ".join(passage[5:])),
        (4, random_prose("long", 40)),
        (5, random_prose("repeated", 11)),
    ]
    rows = [(n, " ".join(passage[n : n + 10]).upper()) for n in (0, 7, 20)] + [
        (30, "x " + " ".join(passage[3:12]))
    ]
    rows += edge_case_rows()
    docs_df = make_documents_df(spark, rows)
    benchmark_df = make_documents_df(spark, items, ITEMS_SCHEMA)
    expected = list(brute_force(rows, items))
    assert_rows(flatten_result(find_contamination(docs_df, benchmark_df)), expected)
    clean_rows = [row for row, result in zip(rows, expected) if not result[-1]]
    assert_rows(
        assert_extra_columns_unchanged(
            drop_contaminated(docs_df, benchmark_df), docs_df
        ),
        clean_rows,
    )


def test_winnowing_has_expected_density_and_covers_every_window(spark):
    positions_col = let(F.split("text", " "), lambda tokens: winnow(tokens, 10, 5))[
        "at"
    ]
    (positions,) = (
        make_documents_df(spark, [(1, random_prose(1, 3000))])
        .select(positions_col)
        .first()
    )
    assert len(positions) == pytest.approx(3000 * 2 / 7, rel=0.1)
    assert (
        max(current - previous for previous, current in zip(positions, positions[1:]))
        <= 6
    )


def test_handles_empty_inputs(spark):
    rows, items = [(1, "one two")], [(1, "one")]
    assert find_contamination(
        make_documents_df(spark, []), make_documents_df(spark, items, ITEMS_SCHEMA)
    ).isEmpty()
    result_df = find_contamination(
        make_documents_df(spark, rows), make_documents_df(spark, [], ITEMS_SCHEMA)
    )
    assert_rows(flatten_result(result_df), brute_force(rows, []))

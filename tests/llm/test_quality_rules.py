"""Tests for text statistics against a brute-force baseline, and for learned rules on held-out examples."""

import random
from collections import Counter

import numpy as np

from milepost.llm.decision_lists import (
    Condition,
    DecisionList,
    Rule,
    learn_decision_list,
)
from milepost.llm.quality_rules import (
    drop_low_quality,
    fit_quality_rules,
    evaluate_quality,
)
from tests.llm.support import (
    assert_extra_columns_unchanged,
    make_documents_df,
    edge_case_rows,
    random_prose,
    words,
)
from tests.support import assert_rows, get_executed_plan, make_df

LABELS_SCHEMA = "doc_id bigint, quality int"
COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def brute_force(doc_id, text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(tokens) < 50 or 100 * n_repeat_words > 50 * len(tokens)
    return (
        doc_id,
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def predict_keep(rules, features):
    match_masks = [rule.covers(features) for rule in rules.rules]
    return np.select(
        match_masks, [rule.keep for rule in rules.rules], rules.keep_by_default
    )


def test_statistics_match_brute_force(spark):
    rng = random.Random(0)
    rows = [
        (
            n,
            "".join(
                rng.choices(["a", "A", "b#", " ", " ", "\n", "\r\n", "<é>"], k=8 * n)
            ),
        )
        for n in range(40)
    ]
    half_repeated = f"{random_prose(1, 15)} {random_prose(2, 30)} {random_prose(1, 15)}"
    rows += [
        (50, half_repeated),
        (51, half_repeated.replace(random_prose(2, 30), random_prose(2, 29))),
        (52, random_prose(3, 49)),
        (53, random_prose(3, 50)),
    ]
    rows += [*edge_case_rows(), (54, "x " * 30_000)]
    result_df = evaluate_quality(make_documents_df(spark, rows), DecisionList())
    assert_rows(result_df.select(*COUNT_COLUMNS), [brute_force(*row) for row in rows])


def test_learns_conjunctions_despite_label_noise():
    rng = np.random.default_rng(0)
    train, held_out = ({name: rng.random(4000) for name in "abcd"} for _ in range(2))

    def get_true_labels(features):
        return ~((features["a"] > 0.7) & (features["b"] <= 0.4) | (features["c"] > 0.9))

    rules = learn_decision_list(
        train, get_true_labels(train) ^ (rng.random(4000) < 0.04)
    )
    assert (predict_keep(rules, held_out) == get_true_labels(held_out)).mean() > 0.98
    assert len(rules.rules) <= 6


def test_learns_no_rules_from_ties_single_class_or_empty_input():
    assert (
        learn_decision_list({"a": np.zeros(20)}, np.arange(20) % 2 == 0)
        == DecisionList()
    )
    assert learn_decision_list(
        {"a": np.arange(9.0)}, np.zeros(9, bool)
    ) == DecisionList(keep_by_default=False)
    assert learn_decision_list({"a": np.zeros(0)}, np.zeros(0, bool)) == DecisionList()


def test_first_matching_rule_takes_precedence(spark):
    keep_rule = Rule((Condition("n_words", True, 70),), keep=True)
    drop_rule = Rule(
        (Condition("n_words", True, 55), Condition("symbols_per_word", False, 0.5)),
        keep=False,
    )
    docs_df = make_documents_df(
        spark, [(n, random_prose(n, n)) for n in (40, 50, 60, 80)]
    )
    assert_rows(
        evaluate_quality(docs_df, DecisionList((keep_rule, drop_rule))).select(
            "doc_id", "kept", "rule"
        ),
        [
            (40, False, "too short or repetitive"),
            (50, True, None),
            (60, False, "n_words > 55 and symbols_per_word <= 0.5"),
            (80, True, "n_words > 70"),
        ],
    )


def test_fitted_rules_drop_unlabelled_low_quality_docs_without_python_udfs(spark):
    # Every fourth text is deliberately corrupted.
    rows = [
        (n, random_prose(n, 60 + n).replace(" ", "### " if n % 4 == 0 else " "))
        for n in range(80)
    ] + edge_case_rows(2000)
    labels = [(n, int(n % 4 > 0)) for n in range(50)] + [
        (0, 1),
        (1, 1),
        (2, None),
        (None, 0),
        (900, 1),
        (904, 1),
    ]
    docs_df = make_documents_df(spark, rows)
    rules = fit_quality_rules(
        docs_df, make_documents_df(spark, labels, LABELS_SCHEMA), max_docs=45
    )
    expected = [
        (doc_id, text)
        for doc_id, text in rows
        if len(words(text)) >= 50 and "#" not in text
    ]
    assert_rows(
        assert_extra_columns_unchanged(drop_low_quality(docs_df, rules), docs_df),
        expected,
    )
    assert "Python" not in get_executed_plan(evaluate_quality(docs_df, rules))


def test_empty_input(spark):
    empty_df = make_documents_df(spark, [])
    rules = fit_quality_rules(empty_df, make_df(spark, [], LABELS_SCHEMA))
    assert rules == DecisionList()
    assert evaluate_quality(empty_df, rules).isEmpty()

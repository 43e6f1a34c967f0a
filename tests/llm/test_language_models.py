"""Tests that compare the Katz and Kneser-Ney models with pure-Python implementations of their textbook definitions."""

import math
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from milepost.llm import ngrams
from milepost.llm.katz import fit_katz, good_turing_discounts, load_katz, score_texts
from milepost.llm.kneser_ney import (
    fit_kneser_ney,
    flag_by_quantile,
    modified_discounts,
    compute_perplexities,
    select_trusted_texts,
)
from tests.llm.support import (
    markov_text,
    make_documents_df,
    lower,
    edge_case_rows,
    words,
)
from tests.support import assert_rows, make_df

START, END, UNKNOWN = "<S>", "</S>", "<UNK>"
TRAINING = (
    [(n, markov_text(n, 5 * n)) for n in range(50)]
    + [(99, "always the Same words")] * 9
    + edge_case_rows(20)
)
HELD_OUT = [(n, markov_text(n, 200)) for n in range(100, 110)]
SCORED = [*TRAINING, *HELD_OUT, (110, "always the w1"), (111, markov_text(0, 30_000))]


def trigram_events(text):
    """Return a (history, token) pair for each token, where the history is up to two preceding tokens."""
    tokens = [START, *words(lower(text)), END]
    return [
        (tuple(tokens[max(0, i - 2) : i]), tokens[i]) for i in range(1, len(tokens))
    ]


def count_next_tokens(rows):
    counts = defaultdict(Counter)
    for _, text in rows:
        for history, word in trigram_events(text):
            for start in range(len(history) + 1):
                counts[history[start:]][word] += 1
    return counts


def frequencies(counts, n, max_count):
    count_of_counts = Counter(
        count
        for history, next_counts in counts.items()
        if len(history) == n - 1
        for count in next_counts.values()
    )
    return np.array([count_of_counts[count] for count in range(max_count + 1)], float)


def katz(rows, min_count):
    counts = count_next_tokens(rows)
    discounts = [good_turing_discounts(frequencies(counts, n, 6)) for n in (1, 2, 3)]

    @cache
    def get_backoff_params(history):
        next_counts = counts.get(history, Counter())
        cutoff = min_count if history else 1
        discounted = {
            word: count - discounts[len(history)][min(count, 6)]
            for word, count in next_counts.items()
            if count >= cutoff
        }
        total = next_counts.total() + (sum(discounted.values()) >= next_counts.total())
        probs = {word: count / total for word, count in discounted.items()}
        lower_order_mass = (
            sum(probability(history[1:], word) for word in probs) if history else 0
        )
        return probs, (1 - sum(probs.values())) / (1 - lower_order_mass)

    def probability(history, word):
        probs, backoff_weight = get_backoff_params(history)
        return probs.get(word) or backoff_weight * (
            probability(history[1:], word) if history else 1
        )

    return probability


def kneser_ney(rows):
    raw_counts = count_next_tokens(rows)
    counts = defaultdict(
        Counter,
        {
            h: next_counts
            for h, next_counts in raw_counts.items()
            if len(h) == 2 or h == (START,)
        },
    )
    for history, next_counts in raw_counts.items():
        if history:
            counts[history[1:]].update(next_counts.keys())
    discounts = [modified_discounts(frequencies(counts, n, 4)) for n in (1, 2, 3)]
    discount_mass = {
        h: sum(discounts[len(h)][min(count, 3)] for count in next_counts.values())
        for h, next_counts in counts.items()
    }
    totals = {history: next_counts.total() for history, next_counts in counts.items()}

    def probability(history, word):
        lower_order_prob = (
            probability(history[1:], word) if history else 1 / (len(raw_counts[()]) + 1)
        )
        if history not in totals:
            return lower_order_prob
        count = counts[history][word]
        return (
            count
            - discounts[len(history)][min(count, 3)]
            + discount_mass[history] * lower_order_prob
        ) / totals[history]

    return probability


def log_probability(probability, text):
    return sum(math.log10(probability(*event)) for event in trigram_events(text))


def assert_close(actual_df, expected_rows):
    def sort_rows(rows):
        return sorted(map(tuple, rows), key=lambda row: (str(row[0]), row[-1]))

    def approx_row(row):
        return tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in row
        )

    assert sort_rows(actual_df.collect()) == list(
        map(approx_row, sort_rows(expected_rows))
    )


@pytest.mark.parametrize(
    "model", [lambda rows: katz(rows, 1), lambda rows: katz(rows, 2), kneser_ney]
)
def test_reference_probabilities_sum_to_one_for_any_history(model):
    probability = model(TRAINING)
    counts = count_next_tokens(TRAINING)
    for history in [
        *list(counts)[:60],
        ("always", "the"),
        ("never", "seen"),
        ("never", "w1"),
    ]:
        assert sum(
            probability(history, word) for word in [*counts[()], UNKNOWN]
        ) == pytest.approx(1, abs=1e-9)


def test_discounts_match_hand_computed_values():
    assert good_turing_discounts(np.array([0, 100, 30, 10.0])) == pytest.approx(
        [0, 4 / 7, 10 / 7, 0]
    )
    assert good_turing_discounts(np.array([0, 5, 0, 0.0])) == [0, 0, 0, 0]
    assert modified_discounts(np.array([0, 100, 50, 20, 10.0])) == pytest.approx(
        [0, 0.5, 1.4, 2]
    )


@pytest.mark.parametrize(("min_count", "passes"), [(1, 1), (2, 2)])
def test_katz_scores_match_reference_across_blocks_and_shards(
    spark, tmp_path, monkeypatch, min_count, passes
):
    monkeypatch.setattr(ngrams, "BLOCK_BYTES", 1000)
    monkeypatch.setattr(ngrams, "KEYS_PER_SHARD", 2000)
    fit_katz(
        make_documents_df(spark, TRAINING),
        str(tmp_path),
        min_count=min_count,
        max_passes=passes,
    )
    model = load_katz(spark, str(tmp_path))
    probability = katz(TRAINING, min_count)
    counts = count_next_tokens(TRAINING)[()]
    assert (model.train_tokens, model.vocabulary) == (counts.total(), len(counts))

    def expected_row(doc_id, text):
        token_counts = [counts[word] for _, word in trigram_events(text)]
        baseline_score = sum(
            math.log10((count + 1) / (model.train_tokens + len(counts) + 1))
            for count in token_counts
        )
        return (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            baseline_score,
            log_probability(probability, text),
        )

    assert_close(
        score_texts(make_documents_df(spark, SCORED), model, passes),
        [expected_row(*row) for row in SCORED],
    )
    assert all(expected_row(*row)[-1] > expected_row(*row)[-2] for row in HELD_OUT)


def test_perplexities_match_reference(spark):
    probability = kneser_ney(TRAINING)
    docs_df = make_documents_df(spark, SCORED).withColumn(
        "lang", F.lit(None).cast("string")
    )
    expected = [
        (
            doc_id,
            None,
            len(words(text)),
            10 ** (-log_probability(probability, text) / len(trigram_events(text))),
        )
        for doc_id, text in SCORED
    ]
    assert_close(
        compute_perplexities(
            docs_df, fit_kneser_ney(make_documents_df(spark, TRAINING))
        ),
        expected,
    )


def test_quantile_threshold_is_per_language_and_treats_ties_equally(spark):
    perplexities_by_lang = {
        "a": [10, 20, 30, 40],
        "b": [500, 600, 600, 600],
        None: [7, 8, 9, 900],
    }
    rows = [
        (lang, 5, value)
        for lang, values in perplexities_by_lang.items()
        for value in values
    ] + [("a", 0, 1), ("c", 0, 1)]
    flagged_rows = flag_by_quantile(
        make_df(spark, rows, "lang string, n_words int, perplexity int"), 0.75
    ).collect()
    assert_rows(
        [row[:3] for row in flagged_rows if not row.kept],
        [("a", 5, 40), (None, 5, 900), ("a", 0, 1), ("c", 0, 1)],
    )
    thresholds = {row.lang: row.threshold for row in flagged_rows}
    assert thresholds.pop("c") is None
    assert thresholds == pytest.approx({"a": 30, "b": 600, None: 9}, rel=0.003)


def test_trusted_texts_exclude_conflicting_labels_and_respect_max_docs(spark):
    docs_df = make_documents_df(spark, [(n, f"text {n}") for n in range(7)])
    rows = [
        (0, 1, 0),
        (0, 1, 0),
        (1, 1, None),
        (2, 1, 1),
        (3, 0, 0),
        (4, None, 0),
        (5, 1, 0),
        (5, 0, 0),
        (None, 1, 0),
    ]
    labels_df = make_documents_df(spark, rows, "doc_id bigint, quality int, toxic int")
    assert_rows(select_trusted_texts(docs_df, labels_df), [("text 0",), ("text 1",)])
    assert select_trusted_texts(docs_df, labels_df, max_docs=1).count() == 1


def test_handles_empty_inputs(spark):
    empty_df, docs_df = (
        make_documents_df(spark, rows).withColumn("lang", F.lit("en"))
        for rows in ([], [(1, "one")])
    )
    katz_model = fit_katz(empty_df)
    kneser_ney_model = fit_kneser_ney(empty_df)
    assert_rows(score_texts(docs_df, katz_model), [(1, 2, 0, 0.0, 0.0)])
    assert_rows(compute_perplexities(docs_df, kneser_ney_model), [(1, "en", 1, 1.0)])
    assert score_texts(empty_df, katz_model).isEmpty()
    assert flag_by_quantile(compute_perplexities(empty_df, kneser_ney_model)).isEmpty()

"""Tests for Katz model storage size and score correctness across sharding settings. All texts are synthetic."""

import math
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from milepost.llm import backoff_counts, ngrams
from milepost.llm.katz import fit_katz, good_turing_discounts, load_katz, score_texts
from milepost.llm.ngram_table import compute_token_keys
from milepost.sources.filesystem import StoragePath
from tests.llm.support import markov_text, make_documents_df, lower, random_prose, words
from tests.llm.test_language_models import (
    END,
    HELD_OUT,
    START,
    TRAINING,
    assert_close,
    count_next_tokens,
    frequencies,
)
from tests.support import assert_rows, get_executed_plan


def ngram_events(text, order):
    tokens = [START, *words(lower(text)), END]
    return [
        (tuple(tokens[max(0, i - order + 1) : i]), tokens[i])
        for i in range(1, len(tokens))
    ]


def reference_scores(training_rows, rows_to_score, order, min_count):
    counts = defaultdict(Counter)
    for _, text in training_rows:
        for history, word in ngram_events(text, order):
            for start in range(len(history) + 1):
                counts[history[start:]][word] += 1
    discounts = [
        good_turing_discounts(frequencies(counts, n + 1, 6)) for n in range(order)
    ]

    @cache
    def get_backoff_params(history):
        next_counts = counts[history]
        cutoff = min_count if history else 1
        discounted = {
            word: count - discounts[len(history)][min(count, 6)]
            for word, count in next_counts.items()
            if count >= cutoff
        }
        total = next_counts.total() + (sum(discounted.values()) >= next_counts.total())
        lower_order_mass = (
            sum(probability(history[1:], word) for word in discounted) if history else 0
        )
        return (
            discounted,
            total,
            (1 - sum(discounted.values()) / total) / (1 - lower_order_mass),
        )

    def probability(history, word):
        discounted, total, backoff_weight = get_backoff_params(history)
        return (
            discounted[word] / total
            if word in discounted
            else backoff_weight * (probability(history[1:], word) if history else 1)
        )

    return [
        (
            doc_id,
            sum(math.log10(probability(*event)) for event in ngram_events(text, order)),
        )
        for doc_id, text in rows_to_score
    ]


def test_fitting_and_scoring_store_few_bytes_per_ngram(spark, tmp_path, monkeypatch):
    sizes, original_remove = [], StoragePath.remove

    def get_stored_bytes():
        return sum(file.stat().st_size for file in tmp_path.rglob("part-*"))

    def spy_remove(path):
        sizes.append(get_stored_bytes())
        original_remove(path)

    monkeypatch.setattr(
        "milepost.sources.scratch._shared_folder", lambda _: str(tmp_path)
    )
    monkeypatch.setattr(StoragePath, "remove", spy_remove)
    rows = [(n, random_prose(n, 1000, vocabulary=2000)) for n in range(100)]
    docs_df = make_documents_df(spark, rows)
    assert_rows(
        score_texts(docs_df, fit_katz(docs_df)).select("n_tokens", "n_known"),
        [(1001, 1001)] * 100,
    )
    assert max(*sizes, get_stored_bytes()) < 10 * sum(
        map(len, count_next_tokens(rows).values())
    )


def test_scoring_uses_bucketed_scan_and_leaves_catalog_unchanged(spark, monkeypatch):
    plans = []
    tables_before = spark.catalog.listTables()
    monkeypatch.setattr(ngrams, "KEYS_PER_SHARD", 2000)
    monkeypatch.setattr(
        ngrams, "materialize", lambda df, _: plans.append(get_executed_plan(df))
    )
    docs_df = make_documents_df(spark, TRAINING)
    score_texts(docs_df, fit_katz(docs_df))
    (plan,) = plans
    assert "Bucketed: true" in plan
    assert plan.count("Exchange hashpartitioning(n#") == 1
    assert spark.catalog.listTables() == tables_before


@pytest.mark.parametrize(
    ("order", "min_count", "passes"), [(1, 1, 1), (2, 1, 4), (3, 10_000, 1), (4, 2, 2)]
)
def test_scores_match_reference_for_any_order_with_frequent_suffixes(
    spark, monkeypatch, order, min_count, passes
):
    monkeypatch.setattr(ngrams, "KEYS_PER_SHARD", 1000)
    monkeypatch.setattr(backoff_counts, "FREQUENT_COUNT", 8)
    monkeypatch.setattr("milepost.llm.katz.pass_count", lambda *_: passes)
    model = fit_katz(
        make_documents_df(spark, TRAINING), order=order, min_count=min_count
    )
    scores_df = score_texts(
        make_documents_df(spark, TRAINING + HELD_OUT), model
    ).select("doc_id", "score")
    assert_close(
        scores_df, reference_scores(TRAINING, TRAINING + HELD_OUT, order, min_count)
    )


def test_bigrams_with_frequent_suffix_are_balanced_across_shards():
    batch = pa.record_batch({"text": [" ".join(f"w{n} the" for n in range(4000))]})
    frequent = {
        "key": compute_token_keys(pa.array(["the"]), 1)[0][0][:1],
        "count": np.array([4000]),
    }
    (sharded_batch,) = backoff_counts._count_pairs(
        [batch], n=2, frequent=frequent, shards=8, turn=0, passes=1
    )
    shard_sizes = [len(counts.as_py()) for counts in sharded_batch["count"]]
    assert len(shard_sizes) == 8
    assert max(shard_sizes) < 1.3 * min(shard_sizes)


def test_fit_refuses_to_append_to_existing_model(spark, tmp_path):
    model_dir = str(tmp_path / "it's a model 100%")
    docs_df = make_documents_df(spark, [(1, markov_text(1, 50))])
    scores = score_texts(docs_df, fit_katz(docs_df, model_dir)).collect()
    assert [row.n_known for row in scores] == [51]
    assert StoragePath(spark, model_dir).names() == ["entries", "summary"]
    with pytest.raises(FileExistsError):
        fit_katz(docs_df, model_dir)
    assert_rows(score_texts(docs_df, load_katz(spark, model_dir)), scores)

"""Tests for the built-in queries on recorded datasets, against brute-force baselines and labels."""

import hashlib
import zlib

import pyarrow.parquet as pq
import pytest

from milepost.llm import queries
from tests.llm import (
    test_decontamination,
    test_language_models,
    test_licenses,
    test_near_duplicates,
    test_packing,
    test_quality_rules,
)
from tests.llm.support import words
from tests.support import assert_rows


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.001")


def read_table_rows(data_dir, name, *columns):
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


@pytest.fixture(scope="module")
def docs(data_dir):
    return read_table_rows(data_dir, "documents", "doc_id", "text")


def test_perplexity_filter_mostly_rejects_corrupted_docs(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    kept_by_id = dict(
        queries.perplexity_verdicts(spark, data_dir).select("doc_id", "kept").collect()
    )
    text_by_id = dict(read_table_rows(data_dir, "documents", "doc_id", "text"))
    label_rows = read_table_rows(data_dir, "labels", "doc_id")
    held_out_ids = text_by_id.keys() - {doc_id for (doc_id,) in label_rows}
    corrupted_ids = {
        doc_id
        for doc_id in held_out_ids
        if any(marker in text_by_id[doc_id] for marker in ("###", "!!", " | "))
    }
    assert kept_by_id.keys() == text_by_id.keys()
    assert sum(kept_by_id[doc_id] for doc_id in corrupted_ids) < 0.25 * len(
        corrupted_ids
    )
    assert sum(
        kept_by_id[doc_id] for doc_id in held_out_ids - corrupted_ids
    ) > 0.95 * len(held_out_ids - corrupted_ids)


def test_every_url_is_classified(spark, data_dir):
    rows_by_id = {
        row.page_id: row for row in queries.url_verdicts(spark, data_dir).collect()
    }
    for page_id, url in read_table_rows(data_dir, "pages", "page_id", "url"):
        assert f"://{rows_by_id[page_id].host}{rows_by_id[page_id].path}" in url
        assert (rows_by_id[page_id].rule == "net/") == (
            ".net/" in url and "/en/" not in url
        )


def test_near_duplicate_components_match_brute_force(spark, data_dir, docs):
    assert_rows(
        queries.near_duplicate_components(spark, data_dir),
        test_near_duplicates.brute_force(docs),
    )


def test_deduplication_empties_text_of_later_duplicates(spark, data_dir, docs):
    deduplicated = dict(
        queries.deduplicated_texts(spark, data_dir).select("doc_id", "text").collect()
    )
    seen = set()
    for doc_id, text in sorted(docs):
        assert deduplicated[doc_id] == "" or text not in seen or len(words(text)) < 30
        seen.add(text)
    assert sum(deduplicated[doc_id] == text for doc_id, text in docs) > 0.6 * len(docs)


def test_language_model_beats_unigram_baseline_on_held_out_docs(spark, data_dir, docs):
    scored_rows = queries.language_model_scores(spark, data_dir).collect()
    expected = [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 7 == 2, len(words(text)) + 1)
        for doc_id, text in docs
    ]
    assert_rows([row[:3] for row in scored_rows], expected)
    assert {row.train_tokens for row in scored_rows} == {
        sum(n_tokens for _, held_out, n_tokens in expected if not held_out)
    }
    assert sum(row.score - row.base_score for row in scored_rows if row.held_out) > 0


def test_language_model_keeps_singleton_ngrams(spark, data_dir, docs):
    train_docs = [
        (doc_id, text) for doc_id, text in docs if zlib.crc32(b"%d" % doc_id) % 7 != 2
    ]
    reference_model = test_language_models.katz(train_docs, min_count=1)
    expected = [
        (doc_id, test_language_models.log_probability(reference_model, text))
        for doc_id, text in docs
    ]
    scored_df = queries.language_model_scores(spark, data_dir)
    test_language_models.assert_close(scored_df.select("doc_id", "score"), expected)


def test_license_mention_counts_positions_and_labels(spark, data_dir, docs):
    rows_by_id = {
        row.doc_id: row for row in queries.license_labels(spark, data_dir).collect()
    }
    for doc_id, text in docs:
        family_by_position = dict(test_licenses.find_license_families(text))
        labels = sorted(set(family_by_position.values()))
        assert rows_by_id[doc_id][2:5] == (
            len(family_by_position),
            min(family_by_position, default=None),
            max(family_by_position, default=None),
        )
        assert rows_by_id[doc_id].base_labels == ",".join(labels)
        assert set(labels) <= set(rows_by_id[doc_id].labels.split(","))


def test_packed_sequence_checksums_match_token_ids(spark, data_dir, docs):
    sequences = test_packing.brute_force(docs, queries.TOKENIZER_FILE, 2048)
    expected = [
        (doc_id, start, length, zlib.crc32(token_ids), doc_tokens, 0)
        for doc_id, doc_tokens, start, length, token_ids in sequences
    ]
    assert_rows(queries.packed_pieces(spark, data_dir).drop("sequence_id"), expected)


def test_quality_verdicts_match_labels(spark, data_dir, docs):
    rows_by_id = {
        row.doc_id: row for row in queries.quality_verdicts(spark, data_dir).collect()
    }
    assert_rows(
        [row[:7] for row in rows_by_id.values()],
        [test_quality_rules.brute_force(*row) for row in docs],
    )
    for doc_id, quality in read_table_rows(data_dir, "labels", "doc_id", "quality"):
        assert rows_by_id[doc_id].kept == (
            quality == 1 and not rows_by_id[doc_id].base_failed
        )


def test_contamination_matches_brute_force(spark, data_dir, docs):
    reference_rows = test_decontamination.brute_force(
        docs, read_table_rows(data_dir, "benchmark", "item_id", "text")
    )
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest(),
            is_hit,
        )
        for doc_id, n_words, n_hit, _, item_ids, is_hit in reference_rows
    ]
    assert_rows(queries.benchmark_contamination(spark, data_dir), expected)

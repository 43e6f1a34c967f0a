"""Tests for the corpus pipeline, using a synthetic corpus with one case per stage."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from milepost.llm.queries import TOKENIZER_FILE
from milepost.sources.scratch import materialize
from tests.llm import test_packing
from tests.llm.support import (
    assert_extra_columns_unchanged,
    make_documents_df,
    edge_case_rows,
    random_prose,
    words,
)
from tests.support import make_arrow_table, assert_rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LEAK = random_prose("leak", 16)
PASSAGE = random_prose("passage", 56)


def with_metadata(rows):
    return [
        (doc_id, text, None, None, text and len(text) or None) for doc_id, text in rows
    ]


@pytest.fixture
def data_dir(tmp_path):
    tables = {
        "documents": ([], DOCUMENTS_SCHEMA),
        "labels": ([(n, int(n >= 6)) for n in range(18)], "doc_id bigint, quality int"),
        "benchmark": ([(1, LEAK)], "item_id bigint, text string"),
    }
    for name, (rows, schema) in tables.items():
        pq.write_table(make_arrow_table(rows, schema), tmp_path / f"{name}.parquet")
    return str(tmp_path)


def test_each_stage_removes_only_its_target_case(spark, data_dir):
    low_quality = [
        (n, random_prose(n, 80).replace(" ", " | ")) for n in (*range(6), 50)
    ]
    clean = [(n, random_prose(n, 80)) for n in range(6, 18)] + [
        (20, f"{random_prose(20, 80)} {PASSAGE}")
    ]
    duplicates = [(30, random_prose(6, 80)), (31, random_prose(7, 78))]
    partly_repeated = (40, f"{PASSAGE} {random_prose(40, 80)}")
    fully_repeated = (41, f"{random_prose(8, 80)} {random_prose(9, 80)}")
    contaminated = (60, f"{random_prose(60, 80)} {LEAK}")
    edge_cases = edge_case_rows(5000)
    long_edge_cases = [row for row in edge_cases if len(words(row[1])) >= 50]
    final_rows = [*clean, (40, random_prose(40, 80)), *set(long_edge_cases)]
    expected_by_stage = [
        [
            *clean,
            *duplicates,
            partly_repeated,
            fully_repeated,
            contaminated,
            *long_edge_cases,
        ],
        [*clean, partly_repeated, fully_repeated, contaminated, *set(long_edge_cases)],
        [*final_rows, contaminated],
        final_rows,
    ]

    corpus = [
        *low_quality,
        *clean,
        *duplicates,
        partly_repeated,
        fully_repeated,
        contaminated,
        *edge_cases,
    ]
    docs_df = original_df = make_documents_df(
        spark, with_metadata(corpus), DOCUMENTS_SCHEMA
    )
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for (name, stage), expected in zip(filter_stages, expected_by_stage, strict=True):
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        assert_rows(assert_extra_columns_unchanged(docs_df, original_df), expected)
    assert docs_df.filter("n_chars != length(text)").isEmpty()

    sequences = pack_stage(spark, docs_df, data_dir).collect()
    actual = [
        (row.doc_id, row.doc_tokens, row.start, row.length, bytes(row.ids))
        for row in sequences
    ]
    assert_rows(actual, test_packing.brute_force(final_rows, TOKENIZER_FILE, 2048))


def test_passage_removal_keeps_documents_that_were_already_blank(spark, data_dir):
    rows = edge_case_rows(50)
    docs_df = make_documents_df(spark, with_metadata(rows), DOCUMENTS_SCHEMA)
    assert_rows(
        assert_extra_columns_unchanged(
            corpus_pipeline.remove_repeated_passages(spark, docs_df, data_dir), docs_df
        ),
        rows,
    )


def test_empty_corpus(spark, data_dir):
    assert corpus_pipeline.run(spark, data_dir).isEmpty()

"""Tests for repeated-span removal against a sequential baseline that tracks every sentence run and word window."""

import random
import re
from itertools import accumulate

import pytest

from milepost.llm.repeated_spans import SpanRule, remove_repeated_spans
from tests.llm.support import (
    assert_extra_columns_unchanged,
    make_documents_df,
    lower,
    edge_case_rows,
    random_prose,
    words,
)
from tests.support import assert_rows


def split_sentences(text):
    """Return the text's leading whitespace and its list of sentences."""
    sentences, in_sentence = [], False
    for word, whitespace in re.findall(r"(\S+)(\s*)", text, re.ASCII):
        sentences.append((sentences.pop() if in_sentence else "") + word + whitespace)
        in_sentence = not ("\n" in whitespace or re.search(r"""[.!?]["')\]]?$""", word))
    return text.removesuffix("".join(sentences)), sentences


def brute_force(rows, rule):
    seen = set()
    for doc_id, text in sorted(rows):
        leading_whitespace, sentences = split_sentences(text)
        normalized, repeated_indices = [
            tuple(words(lower(sentence))) for sentence in sentences
        ], set()
        offsets = [0, *accumulate(map(len, normalized))]
        for start in range(len(sentences)):
            for end in range(start + 1, len(sentences) + 1):
                span = tuple(normalized[start:end])
                n_words = sum(map(len, span))
                if n_words >= rule.long_words or (
                    len(span) >= rule.sentences and n_words >= rule.min_words
                ):
                    repeated_indices.update(
                        range(offsets[start], offsets[end]) if span in seen else ()
                    )
                    seen.add(span)
        all_words = words(lower(text))
        for start in range(len(all_words) - rule.window_words + 1):
            window = tuple(all_words[start : start + rule.window_words])
            repeated_indices.update(
                range(start, start + rule.window_words) if window in seen else ()
            )
            seen.add(window)
        words_with_whitespace = re.findall(r"\S+\s*", text, re.ASCII)
        cleaned_text = leading_whitespace + "".join(
            word
            for index, word in enumerate(words_with_whitespace)
            if index not in repeated_indices
        )
        yield doc_id, cleaned_text, len(text) - len(cleaned_text)


@pytest.mark.parametrize("rule", [SpanRule(), SpanRule(2, 1, 1000)])
def test_matches_brute_force(spark, rule):
    rng = random.Random(0)
    sentence_pool = [
        random_prose(n, length, sentence_words=99)
        for n, length in enumerate([1, 2, 5, 8, 9, 12, 19, 25, 31])
    ]
    sentence_pool = [
        sentence + suffix
        for sentence, suffix in zip(
            sentence_pool, [".", "é!", '?"', ".", "", ".)", ".", "😀.", "."]
        )
    ]

    def make_text(n_sentences):
        mixed_case = (
            rng.choice([str, lambda text: text.replace("w", "W")])(sentence)
            for sentence in rng.choices(sentence_pool, k=n_sentences)
        )
        return (
            rng.choice(["", " "])
            + "".join(
                sentence + rng.choice([" ", "\n", "  \r\n"]) for sentence in mixed_case
            )[:-1]
        )

    rows = [
        (doc_id, make_text(rng.randrange(12)))
        for doc_id in rng.sample(range(-99, 99), 80)
    ]
    result_df = remove_repeated_spans(make_documents_df(spark, rows), rule).select(
        "doc_id", "text", "removed_chars"
    )
    assert_rows(result_df, brute_force(rows, rule))


def test_removes_passages_that_start_and_end_mid_sentence(spark):
    rows, expected = [], []
    for n_words, sentence_words in [
        (49, 99),
        (50, 99),
        (51, 26),
        (53, 18),
        (92, 47),
        (120, 35),
        (400, 999),
    ]:
        passage = random_prose(n_words, n_words, sentence_words=sentence_words)
        for occurrence in range(3):
            doc_id = len(rows)
            prefix, suffix = (
                random_prose(f"{side} {doc_id}", 5 + doc_id, sentence_words=99)
                for side in ("before", "after")
            )
            rows.append((doc_id, f"{prefix} {passage} {suffix}"))
            expected.append(
                (doc_id, f"{prefix} {suffix}")
                if occurrence and n_words >= 50
                else rows[-1]
            )
    passage = random_prose("twice", 55, sentence_words=99)
    rows.append((99, f"é {passage} between {passage.upper()} end"))
    expected.append((99, f"é {passage} between end"))
    assert_rows(
        remove_repeated_spans(make_documents_df(spark, rows)).select("doc_id", "text"),
        expected,
    )


@pytest.mark.parametrize("rule", [SpanRule(), SpanRule(window_words=19)])
def test_overlapping_and_periodic_passages_match_brute_force(spark, rule):
    rng = random.Random(1)
    sources = [
        words(random_prose(n, 200, sentence_words=length))
        for n, length in enumerate([7, 28, 45, 999])
    ]
    sources += [
        words(random_prose(period, period, sentence_words=99)) * (200 // period)
        for period in (1, 3, 20, 40)
    ]

    def sample_excerpt():
        start = rng.randrange(150)
        return " ".join(rng.choice(sources)[start : start + rng.randrange(1, 110)])

    rows = [
        (doc_id, " ".join(sample_excerpt() for _ in range(rng.randrange(4))))
        for doc_id in rng.sample(range(999), 80)
    ]
    result_df = remove_repeated_spans(make_documents_df(spark, rows), rule).select(
        "doc_id", "text", "removed_chars"
    )
    assert_rows(result_df, brute_force(rows, rule))


def test_handles_edge_cases_and_preserves_extra_columns(spark):
    passage = random_prose("passage", 56)
    short_text = random_prose("own", 16)
    unchanged_rows = [
        *edge_case_rows(),
        (1, f"{short_text} {passage}"),
        (1, f"{passage}\n"),
        (5, "No. Yes. No."),
        (6, "No. Yes. No."),
    ]
    cleaned_text_by_row = {
        (2, f"{passage} {short_text}"): short_text,
        (None, passage): "",
        (3, f"{random_prose(3, 32)} " * 2000): f"{random_prose(3, 32)} ",
    }
    docs_df = make_documents_df(spark, [*unchanged_rows, *cleaned_text_by_row])
    result_df = remove_repeated_spans(docs_df, removed_column="gone").drop("gone")
    assert_rows(
        assert_extra_columns_unchanged(result_df, docs_df),
        [
            *unchanged_rows,
            *(
                (doc_id, cleaned_text)
                for (doc_id, _), cleaned_text in cleaned_text_by_row.items()
            ),
        ],
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_empty_or_blank_input(spark, rows):
    result_df = remove_repeated_spans(make_documents_df(spark, rows))
    assert_rows(
        result_df.select("doc_id", "text", "removed_chars"), [(*row, 0) for row in rows]
    )

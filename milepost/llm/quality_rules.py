"""Document quality filtering: two fixed rules, followed by a decision list learned from labelled documents.

Evaluation is a projection of built-in functions, so it needs no shuffle and runs no Python on the executors.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.llm.columns import let, map_sliding_windows, extract_words
from milepost.llm.decision_lists import DecisionList, learn_decision_list
from milepost.llm.tables import sample_labelled_docs
from milepost.llm.words import NON_SPACE

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_NGRAM_SIZE = 3
MAX_LABELLED_DOCS = 20_000


def fit_quality_rules(
    docs_df: DataFrame, labels_df: DataFrame, max_docs: int = MAX_LABELLED_DOCS
) -> DecisionList:
    """Fit the decision list applied after the fixed rules, using `labels_df` (`doc_id`, `quality` 0 or 1).

    Spark computes features for at most `max_docs` labelled documents, and only those features are collected for
    fitting. Null labels are ignored, and conflicting labels resolve to the minimum. With no labels, the decision
    list keeps every document.
    """
    doc_labels_df = (
        labels_df.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg((F.min("quality") > 0).alias("keep"))
    )
    sample_df = sample_labelled_docs(docs_df, doc_labels_df, max_docs)
    stats_df = sample_df.select(
        "doc_id",
        "keep",
        F.explode(F.array(compute_text_statistics(F.col("text")))).alias("statistics"),
    )
    features = _build_features(F.col("statistics"))
    training_df = (
        stats_df.filter(~_fails_fixed_rules(F.col("statistics")))
        .withColumns(features)
        .drop("statistics")
    )
    rows = (
        training_df.orderBy(F.xxhash64("doc_id"), *features).limit(max_docs).collect()
    )
    feature_values = {
        name: np.array([row[name] for row in rows], float) for name in features
    }
    return learn_decision_list(
        feature_values, np.array([row.keep for row in rows], bool)
    )


def evaluate_quality(docs_df: DataFrame, rules: DecisionList) -> DataFrame:
    """Return `doc_id`, the `compute_text_statistics` fields, `base_failed`, `kept` and the deciding `rule` per row.

    A text fails the fixed rules if it has fewer than 50 words (including null and empty texts) or if more than half
    of its words are in repeated trigrams. Rows are evaluated independently, so null ids and duplicate rows pass
    through. Other columns are ignored.
    """
    stats_df = docs_df.select(
        "doc_id",
        F.explode(F.array(compute_text_statistics(F.col("text")))).alias("statistics"),
    )
    evaluated_df = stats_df.withColumn(
        "verdict", _quality_decision(F.col("statistics"), rules)
    )
    base_failed = _fails_fixed_rules(F.col("statistics")).alias("base_failed")
    return evaluated_df.select("doc_id", "statistics.*", base_failed, "verdict.*")


def drop_low_quality(docs_df: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows that `evaluate_quality` marks as `kept`, preserving all input columns."""
    return docs_df.filter(
        let(
            compute_text_statistics(F.col("text")),
            lambda stats: _quality_decision(stats, rules)["kept"],
        )
    )


def compute_text_statistics(text: Column) -> Column:
    """Return a struct of counts over the whole text, all 0 for null text. Words are split on ASCII whitespace.

    `n_dup_lines` counts non-blank lines that duplicate an earlier line. `n_repeat_words` counts the words covered by
    any occurrence of a trigram that appears more than once.
    """
    text = F.coalesce(text, F.lit(""))

    def build_counts_struct(words: Column, lines: Column) -> Column:
        columns = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeat_words(words),
            "n_lines": F.size(lines),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_digits": F.regexp_count(text, F.lit("[0-9]")),
            "n_sentence_marks": F.regexp_count(text, F.lit("[.!?]")),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in columns.items())
        )

    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NON_SPACE))
    return let(
        extract_words(text, NON_SPACE),
        lambda words: let(
            non_blank_lines, lambda lines: build_counts_struct(words, lines)
        ),
    )


def _count_repeat_words(words: Column) -> Column:
    """Count the words in repeated n-grams. Sort by 32 hash bits to find candidates, then verify by the full hash."""

    def find_repeated_starts(hashes: Column) -> Column:
        # Pack 32 hash bits and the position into one long, which sorts much faster than a struct.
        packed = F.transform(
            hashes, lambda value, start: F.shiftleft(value, 32).bitwiseOR(start)
        )
        candidates = _filter_duplicates_by_key(
            packed, lambda value: F.shiftright(value, 32)
        )
        candidate_starts = F.transform(
            candidates, lambda value: value.bitwiseAND(2**32 - 1).cast("int")
        )
        ngrams = F.transform(
            candidate_starts,
            lambda start: F.struct(hashes[start].alias("hash"), start.alias("start")),
        )
        return _filter_duplicates_by_key(ngrams, lambda ngram: ngram["hash"])["start"]

    starts = let(
        map_sliding_windows(
            words, REPEAT_NGRAM_SIZE, lambda _, ngram: F.xxhash64(*ngram)
        ),
        find_repeated_starts,
    )
    positions = F.transform(
        starts,
        lambda start: F.array(*(start + offset for offset in range(REPEAT_NGRAM_SIZE))),
    )
    return F.size(F.array_distinct(F.flatten(positions)))


def _filter_duplicates_by_key(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Sort the array and keep the elements that have the same key as an adjacent element."""

    def keep_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, index: Column) -> Column:
            return (key(value) == key(F.get(sorted_values, index - 1))) | (
                key(value) == key(F.get(sorted_values, index + 1))
            )

        return F.filter(sorted_values, is_duplicate)

    return let(F.sort_array(values), keep_duplicates)


def _build_features(stats: Column) -> dict[str, Column]:
    def ratio(numerator: str, denominator: str) -> Column:
        return stats[numerator] / F.greatest(stats[denominator], F.lit(1))

    return {
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "repeat_word_share": ratio("n_repeat_words", "n_words"),
        "dup_line_share": ratio("n_dup_lines", "n_lines"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        "sentence_marks_per_word": ratio("n_sentence_marks", "n_words"),
        "chars_per_word": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "n_words": stats["n_words"],
    }


def _fails_fixed_rules(stats: Column) -> Column:
    n_words = stats["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )


def _quality_decision(stats: Column, rules: DecisionList) -> Column:
    rejected = F.struct(
        F.lit(False).alias("kept"), F.lit("too short or repetitive").alias("rule")
    )
    return F.when(_fails_fixed_rules(stats), rejected).otherwise(
        rules.decide(_build_features(stats))
    )

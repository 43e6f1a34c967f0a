"""Substring deduplication using sliding sentence spans, plus word windows for repeats that start or end mid-sentence.

Every span is hashed, a single aggregation finds the first document for each hash, and all other occurrences are
removed.

Windows are deduplicated the same way, but because one starts at every word, they are grouped into regions before the
shuffle. A window's seed is its minimizer (its smallest n-gram hash), and a region consists of all windows whose seed
is at the same position. A duplicate region is removed in full. Identical windows have identical seeds, so any
remaining duplicates are in regions that differ but share a seed. Only those regions are compared window by window.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.llm.arrays import (
    lengths_to_offsets,
    hash_pairs,
    hash_ranges,
    offsets_to_list_indices,
    concat_ranges,
)
from milepost.llm.columns import let
from milepost.llm.tables import eager_shuffle_cleanup, unique_column_name, with_lookup
from milepost.llm.words import Words, split_words, chunk_text_batches
from milepost.operators.joins import skew_join
from milepost.sources.scratch import materialize, temporary_table

_SENTENCE_MARKS = np.frombuffer(b".!?", np.uint8)
_CLOSING_MARKS = np.frombuffer(b"\"')]", np.uint8)
_MAX_RANK = 2**63 - 1
_SEED_WORDS = 16
_HASHED_SCHEMA = (
    "rank long, text_hash long, hash long, start int, end int, earlier boolean"
)


@dataclass(frozen=True)
class SpanRule:
    """Span and window sizes for substring deduplication.

    A span is `sentences` consecutive sentences, extended until it has `min_words` words, or ended early once it has
    `long_words` words. The lower bound avoids coincidental matches between short sentences, and the upper bound
    catches passages of one or two long sentences. Any repeated sequence of sentences at least one span long is fully
    covered, as is any repeated passage of at least `window_words` words, regardless of sentence boundaries.
    """

    sentences: int = 3
    min_words: int = 20
    long_words: int = 30
    window_words: int = 50


def remove_repeated_spans(
    docs_df: DataFrame,
    rule: SpanRule = SpanRule(),
    removed_column: str = "removed_chars",
) -> DataFrame:
    """Remove duplicate spans and windows from `text`, and store the number of removed characters in `removed_column`.

    A sentence ends at a line break or at a word ending in `.`, `!` or `?`. Sentences and windows are removed together
    with their trailing whitespace. They are compared by the 64-bit hashes of their words, ignoring spacing and ASCII
    case. The occurrence that is kept is the earliest one in the document with the smallest id. Null ids sort last, and
    rows with the same id are not deduplicated against each other. Null and empty texts are unchanged, and a fully
    duplicated text becomes empty. Other columns are preserved, but an existing `removed_column` is overwritten.
    """
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_RANK))
    key_cols = (rank.alias("rank"), F.xxhash64("text").alias("text_hash"))
    with eager_shuffle_cleanup(docs_df.sparkSession):
        ranges_df = _find_ranges_to_remove(docs_df.select(*key_cols, "text"), rule)

    ranges_col = unique_column_name(docs_df, "span_cuts")
    deduped_col = unique_column_name(docs_df, "span_rest")
    deduped_text = F.when(F.col(ranges_col).isNull(), F.col("text")).otherwise(
        _remove_byte_ranges(F.col("text"), F.col(ranges_col))
    )
    deduped_df = with_lookup(
        docs_df, ranges_col, F.struct(*key_cols), ranges_df
    ).withColumn(deduped_col, deduped_text)
    n_removed = F.coalesce(F.length("text") - F.length(deduped_col), F.lit(0)).cast(
        "long"
    )
    return deduped_df.withColumns(
        {"text": F.col(deduped_col), removed_column: n_removed}
    ).drop(ranges_col, deduped_col)


def _find_ranges_to_remove(texts_df: DataFrame, rule: SpanRule) -> DataFrame:
    """Return the key of each text that contains duplicates and the byte ranges to remove, sorted by start offset."""
    with temporary_table(_hash_text_spans(texts_df, rule), "spans") as spans_df:
        range_dfs = [_find_repeated_ranges(spans_df)]
    with temporary_table(
        _hash_seed_regions(texts_df, rule.window_words), "stretches"
    ) as regions_df:
        range_dfs.append(_find_repeated_ranges(regions_df))
        candidates_df = texts_df.join(
            _find_partial_matches(regions_df), ["rank", "text_hash"]
        )
    with temporary_table(
        _hash_text_windows(candidates_df, rule.window_words), "windows"
    ) as windows_df:
        range_dfs.append(_find_repeated_ranges(windows_df))
    by_text = reduce(DataFrame.union, range_dfs).groupBy(
        F.struct("rank", "text_hash").alias("identity")
    )
    return materialize(
        by_text.agg(F.sort_array(F.flatten(F.collect_list("ranges"))).alias("cuts")),
        "cuts",
    )


def _hash_text_spans(texts_df: DataFrame, rule: SpanRule) -> DataFrame:
    def hash_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches):
            words = split_words(chunk["text"])
            sentence_bounds = _sentence_bounds(words)
            starts, ends = _find_shortest_spans(
                sentence_bounds, np.searchsorted(sentence_bounds, words.bounds), rule
            )
            hashes = hash_ranges(
                hash_ranges(
                    words.hashes(), sentence_bounds[:-1], np.diff(sentence_bounds)
                ),
                starts,
                ends - starts,
            )
            yield pa.record_batch(
                _hash_word_ranges(
                    chunk, words, sentence_bounds[starts], sentence_bounds[ends], hashes
                )
            )

    return texts_df.mapInArrow(hash_spans, _HASHED_SCHEMA)


def _hash_seed_regions(texts_df: DataFrame, window_words: int) -> DataFrame:
    """Return each region's hash and `seed`. Seed ties go to the leftmost, so no region contains duplicate windows."""
    seed_words = min(_SEED_WORDS, window_words)

    def hash_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches):
            words = split_words(chunk["text"])
            word_hashes = words.hashes()
            window_starts = concat_ranges(
                words.bounds[:-1],
                np.maximum(np.diff(words.bounds) - window_words + 1, 0),
            )
            ngram_hashes = _sliding_reduce(hash_pairs, word_hashes, seed_words)
            seeds = _sliding_reduce(
                np.minimum, ngram_hashes, window_words - seed_words + 1
            )[window_starts]
            is_boundary = np.ones(len(window_starts) + 1, bool)
            is_boundary[1:-1] = (
                (np.diff(window_starts) > 1)
                | (seeds[1:] != seeds[:-1])
                | (ngram_hashes[window_starts] == seeds)[:-1]
            )
            bounds = np.flatnonzero(is_boundary)
            starts = window_starts[bounds[:-1]]
            ends = window_starts[bounds[1:] - 1] + window_words
            columns = _hash_word_ranges(
                chunk,
                words,
                starts,
                ends,
                hash_ranges(word_hashes, starts, ends - starts),
            )
            yield pa.record_batch(columns | {"seed": seeds[bounds[:-1]].view(np.int64)})

    return texts_df.mapInArrow(hash_regions, f"{_HASHED_SCHEMA}, seed long")


def _hash_text_windows(texts_df: DataFrame, window_words: int) -> DataFrame:
    """Hash every window that falls within one of its text's `ranges`."""

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches):
            words = split_words(chunk["text"])
            text_starts = words.text_starts[
                offsets_to_list_indices(
                    lengths_to_offsets(chunk["ranges"].value_lengths().to_numpy())
                )
            ]
            starts, ends = (
                np.searchsorted(words.starts, text_starts + offsets.to_numpy())
                for offsets in chunk["ranges"].flatten().flatten()
            )
            window_starts = concat_ranges(starts, ends - starts - window_words + 1)
            hashes = _sliding_reduce(hash_pairs, words.hashes(), window_words)[
                window_starts
            ]
            yield pa.record_batch(
                _hash_word_ranges(
                    chunk, words, window_starts, window_starts + window_words, hashes
                )
            )

    return texts_df.mapInArrow(hash_windows, _HASHED_SCHEMA)


def _sliding_reduce(
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
    values: np.ndarray,
    window_size: int,
) -> np.ndarray:
    """Reduce each sliding window of `window_size` values by repeatedly combining two sub-windows, which may overlap."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = combine(values[:-step], values[step:])
        current_size = current_size + step
    return values


def _hash_word_ranges(
    chunk: pa.RecordBatch,
    words: Words,
    starts: np.ndarray,
    ends: np.ndarray,
    hashes: np.ndarray,
) -> dict:
    """Build the `_HASHED_SCHEMA` columns for sorted word ranges.

    `start` and `end` are byte offsets, and `earlier` flags hashes that already occurred in the same text.
    """
    text_indices = np.searchsorted(words.bounds, starts, "right") - 1
    seen_earlier = np.ones(len(hashes), bool)
    seen_earlier[
        np.unique(hash_pairs(text_indices.view(np.uint64), hashes), return_index=True)[
            1
        ]
    ] = False
    offsets = np.append(words.starts, len(words.content))
    text_starts = words.text_starts[text_indices]
    text_ends = words.text_starts[text_indices + 1] - 1
    return {
        "rank": chunk["rank"].take(text_indices),
        "text_hash": chunk["text_hash"].take(text_indices),
        "hash": hashes.view(np.int64),
        "start": (offsets[starts] - text_starts).astype(np.int32),
        "end": (np.minimum(offsets[ends], text_ends) - text_starts).astype(np.int32),
        "earlier": seen_earlier,
    }


def _sentence_bounds(words: Words) -> np.ndarray:
    """Return the index of each sentence's first word, followed by the total word count."""
    last_byte = words.content[words.ends - 1]
    second_last_byte = words.content[words.ends - 2]
    is_boundary = np.zeros(len(last_byte) + 1, bool)
    is_boundary[1:] = np.isin(
        np.where(np.isin(last_byte, _CLOSING_MARKS), second_last_byte, last_byte),
        _SENTENCE_MARKS,
    )
    is_boundary[
        np.searchsorted(words.starts, np.flatnonzero(words.content == ord("\n")))
    ] = True
    return np.flatnonzero(is_boundary)


def _find_shortest_spans(
    sentence_bounds: np.ndarray, text_bounds: np.ndarray, rule: SpanRule
) -> tuple[np.ndarray, ...]:
    """Find the shortest span starting at each sentence and the shortest span ending at it.

    Returns the start (inclusive) and end (exclusive) sentence indices, sorted by start and then by end.
    """
    text_indices = offsets_to_list_indices(text_bounds)
    sentence_indices = np.arange(len(text_indices))

    def search_forward(n_words: int) -> np.ndarray:
        return np.searchsorted(sentence_bounds, sentence_bounds[:-1] + n_words)

    def search_backward(n_words: int) -> np.ndarray:
        return (
            np.searchsorted(sentence_bounds, sentence_bounds[1:] - n_words, "right") - 1
        )

    ends = np.minimum(
        np.maximum(sentence_indices + rule.sentences, search_forward(rule.min_words)),
        search_forward(rule.long_words),
    )
    starts = np.maximum(
        np.minimum(
            sentence_indices + 1 - rule.sentences, search_backward(rule.min_words)
        ),
        search_backward(rule.long_words),
    )
    forward_mask = ends <= text_bounds[text_indices + 1]
    backward_mask = (starts >= text_bounds[text_indices]) & (
        ends.take(starts, mode="clip") != sentence_indices + 1
    )
    span_starts = np.append(sentence_indices[forward_mask], starts[backward_mask])
    span_ends = np.append(ends[forward_mask], sentence_indices[backward_mask] + 1)
    order = np.lexsort((span_ends, span_starts))
    return span_starts[order], span_ends[order]


def _find_repeated_ranges(hashed_df: DataFrame) -> DataFrame:
    """Return, per text, the `ranges` whose hash already occurred in the same text or in one with a smaller `rank`."""
    hash_stats_df = hashed_df.groupBy("hash").agg(
        F.min("rank").alias("first_rank"), F.count("*").alias("count")
    )
    duplicates_df = skew_join(
        hashed_df, hash_stats_df.filter(F.col("count") > 1).drop("count"), ["hash"]
    )
    return _collect_ranges_by_text(
        duplicates_df.filter(F.col("earlier") | (F.col("rank") > F.col("first_rank")))
    )


def _find_partial_matches(regions_df: DataFrame) -> DataFrame:
    """Return, per text, the `ranges` of first-occurrence regions that share a seed with a different region."""
    shared_seeds_df = (
        regions_df.groupBy("seed")
        .agg((F.min("hash") != F.max("hash")).alias("shared"))
        .filter("shared")
    )
    with temporary_table(
        skew_join(regions_df.filter(~F.col("earlier")), shared_seeds_df, ["seed"]),
        "matches",
    ) as matches_df:
        first_ranks_df = matches_df.groupBy("hash").agg(F.min("rank").alias("rank"))
        return _collect_ranges_by_text(
            skew_join(matches_df, first_ranks_df, ["hash", "rank"])
        )


def _collect_ranges_by_text(hashed_df: DataFrame) -> DataFrame:
    sorted_ranges = F.sort_array(F.collect_set(F.struct("start", "end")))
    return materialize(
        hashed_df.groupBy("rank", "text_hash").agg(sorted_ranges.alias("ranges")),
        "ranges",
    )


def _remove_byte_ranges(text: Column, ranges: Column) -> Column:
    """Remove the byte ranges from `text`. Sorting the ends independently of the starts covers the same bytes."""

    def concat_gaps(content: Column) -> Column:
        starts = F.array_prepend(F.sort_array(ranges["end"]), 0)
        ends = F.array_append(ranges["start"], F.length(content))
        gaps = F.zip_with(
            starts,
            ends,
            lambda start, end: F.when(
                end > start, content.substr(start + 1, end - start)
            ),
        )
        return F.array_join(gaps.cast("array<string>"), "")

    return let(text.cast("binary"), concat_gaps)

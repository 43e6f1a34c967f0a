"""Benchmark decontamination by winnowing (Schleimer, Wilkerson and Aiken 2003), using only built-in functions.

Winnowing selects the minimum k-gram hash in each sliding window of words. Two texts that share a window therefore
select the same fingerprint at the same offset within it, so the join on fingerprints has no false negatives. Each
fingerprint match is then expanded to its candidate benchmark windows, which are verified by exact comparison.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.llm.columns import (
    index_range,
    let,
    lower_ascii,
    map_sliding_windows,
    text_digest,
    extract_words,
)
from milepost.llm.tables import join_texts_by_digest, unique_column_name
from milepost.llm.words import ALPHANUMERIC
from milepost.operators.joins import skew_join, broadcast_if_small, never_broadcast
from milepost.sources.scratch import materialize, temporary_table

WINDOW_WORDS = 10
GRAM_WORDS = 5


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """Find the word overlap between each row of `docs` and `benchmark` (`item_id`, `text`).

    A window is `window_words` consecutive words of an item, or the entire item if it is shorter. Words are runs of
    letters and digits, with A-Z lowercased. Returns `doc_id`, `n_words`, `n_hit` (words covered by a matching
    window), `spans` (their `start` and exclusive `end`, as word offsets), sorted `item_ids` and `contaminated`.

    Null text is treated as empty in both inputs. Items with a null id still match but are omitted from `item_ids`,
    and duplicate items are listed once. The result depends only on the text, so null ids and duplicate rows are
    preserved. Other columns are ignored.
    """
    matches = _find_benchmark_matches(docs, benchmark, window_words, gram_words)
    # The pattern includes uppercase letters, so words can be counted without lowercasing.
    n_words = F.size(extract_words(F.col("text"), f"[A-Z{ALPHANUMERIC}]")).cast("long")
    word_counts = docs.select(
        "doc_id", n_words.alias("n_words"), text_digest(F.col("text")).alias("digest")
    )
    positions = F.coalesce("places", F.array())
    return skew_join(word_counts, matches, ["digest"], "left").select(
        "doc_id",
        "n_words",
        F.size(positions).cast("long").alias("n_hit"),
        let(positions, _positions_to_spans).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        (F.size(positions) > 0).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag, preserving all columns."""
    digest_col = unique_column_name(docs, "digest")
    contaminated = _find_benchmark_matches(
        docs, benchmark, window_words, gram_words
    ).select(F.col("digest").alias(digest_col))
    return docs.join(
        broadcast_if_small(contaminated),
        text_digest(F.col("text")) == F.col(digest_col),
        "left_anti",
    )


def winnow(words: Column, window_size: int, gram_words: int) -> Column:
    """Return the minimum k-gram hash (`fingerprint`) and its position (`at`) for each window of `window_size` words.

    Ties resolve to the leftmost k-gram. Bind `words` with `let` before calling.
    """
    gram_words = min(gram_words, window_size)

    def hash_gram(position: Column, tokens: list[Column]) -> Column:
        return F.struct(F.xxhash64(*tokens).alias("fingerprint"), position.alias("at"))

    def select_window_minima(grams: Column) -> Column:
        positions = map_sliding_windows(
            grams,
            window_size - gram_words + 1,
            lambda _, window: F.least(*window)["at"],
        )
        return F.transform(
            F.array_distinct(positions), lambda position: grams[position]
        )

    all_grams = map_sliding_windows(words, gram_words, hash_gram)
    return (
        all_grams if gram_words == window_size else let(all_grams, select_window_minima)
    )


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window_words: int, gram_words: int
) -> DataFrame:
    """Return each contaminated text's `digest`, sorted matched word positions (`places`) and `item_ids`."""
    with temporary_table(
        _build_benchmark_windows(benchmark, window_words), "windows"
    ) as windows:
        window_sizes = sorted(
            row.stretch for row in windows.select("stretch").distinct().collect()
        ) or [window_words]
        with (
            temporary_table(
                _fingerprint_windows(windows, window_sizes, gram_words), "anchors"
            ) as anchors,
            temporary_table(
                _find_candidate_texts(docs, anchors, window_sizes, gram_words),
                "suspects",
            ) as candidates,
        ):
            passage_items = windows.groupBy("passage").agg(
                F.collect_set("item_id").alias("item_ids")
            )
            verified = skew_join(
                never_broadcast(
                    _extract_candidate_passages(join_texts_by_digest(docs, candidates))
                ),
                passage_items,
                ["passage"],
            )
            matches = verified.groupBy("digest").agg(
                *(_sorted_union(name) for name in ("places", "item_ids"))
            )
            return materialize(matches, "hits")


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each benchmark window (`passage`) with the winnowing window size (`stretch`) that guarantees a match.

    Short items need smaller window sizes, which are rounded down to powers of two to limit the number of distinct sizes.
    """

    def split_into_windows(words: Column) -> Column:
        length = F.least(F.size(words), F.lit(window_words))
        return F.transform(
            index_range(F.size(words) - length + 1),
            lambda start: _slice_words(words, start, length),
        )

    windows = benchmark.select(
        "item_id",
        F.explode(let(_normalized_words(), split_into_windows)).alias("words"),
    )
    length = F.size("words")
    power_of_two = F.pow(F.lit(2), F.length(F.bin(length)) - 1).cast("int")
    window_size = F.when(length == window_words, length).otherwise(power_of_two)
    return windows.filter(length > 0).select(
        "item_id",
        F.array_join("words", " ").alias("passage"),
        window_size.alias("stretch"),
    )


def _fingerprint_windows(
    windows: DataFrame, window_sizes: list[int], gram_words: int
) -> DataFrame:
    """Return each window's first `fingerprint`, that fingerprint's word offset (`lead`) and the window's `length`."""

    def first_fingerprint(words: Column) -> Column:
        cases = (
            F.when(F.col("stretch") == size, winnow(words, size, gram_words))
            for size in window_sizes
        )
        return F.get(F.coalesce(*cases), 0).withField("length", F.size(words))

    fingerprints = windows.select(
        F.inline(F.array(let(F.split("passage", " "), first_fingerprint)))
    )
    return fingerprints.withColumnRenamed("at", "lead").distinct()


def _find_candidate_texts(
    docs: DataFrame, anchors: DataFrame, window_sizes: list[int], gram_words: int
) -> DataFrame:
    """Return the `digest` of each text that matches a benchmark fingerprint, with its windows to verify (`candidates`)."""
    winnowed = let(
        _normalized_words(),
        lambda words: F.concat(
            *(winnow(words, size, gram_words) for size in window_sizes)
        ),
    )
    texts = docs.select(text_digest(F.col("text")).alias("digest"), "text")
    fingerprints = texts.select("digest", F.inline(winnowed))
    matches = fingerprints.join(broadcast_if_small(anchors), "fingerprint").filter(
        F.col("at") >= F.col("lead")
    )
    candidate = F.struct((F.col("at") - F.col("lead")).alias("start"), "length")
    return matches.groupBy("digest").agg(F.collect_set(candidate).alias("candidates"))


def _extract_candidate_passages(candidate_texts: DataFrame) -> DataFrame:
    """Extract the text (`passage`) and word positions (`places`) of each in-bounds candidate window."""

    def extract_passages(words: Column) -> Column:
        def to_passage(candidate: Column) -> Column:
            start = candidate["start"]
            length = candidate["length"]
            passage = F.array_join(_slice_words(words, start, length), " ")
            return F.struct(
                passage.alias("passage"),
                F.sequence(start, start + length - 1).alias("places"),
            )

        in_bounds = F.filter(
            "candidates",
            lambda candidate: candidate["start"] + candidate["length"] <= F.size(words),
        )
        return F.transform(in_bounds, to_passage)

    return candidate_texts.select(
        "digest", F.inline(let(_normalized_words(), extract_passages))
    )


def _normalized_words() -> Column:
    return extract_words(lower_ascii(F.col("text")), ALPHANUMERIC)


def _slice_words(words: Column, start: Column, length: Column) -> Column:
    # Avoid `slice`: inside a lambda, it would copy the whole array on every call.
    return F.transform(index_range(length), lambda offset: words[start + offset])


def _sorted_union(name: str) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set(name)))).alias(name)


def _positions_to_spans(places: Column) -> Column:
    starts = F.filter(
        places, lambda position, i: ~F.get(places, i - 1).eqNullSafe(position - 1)
    )
    inclusive_ends = F.filter(
        places, lambda position, i: ~F.get(places, i + 1).eqNullSafe(position + 1)
    )
    return F.zip_with(
        starts,
        inclusive_ends,
        lambda start, last: F.struct(start.alias("start"), (last + 1).alias("end")),
    )

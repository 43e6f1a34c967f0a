"""Language-model scoring with Katz backoff (Katz 1987).

The model is an `NgramTable` that grows with the corpus and is never broadcast. An n-gram in the table has probability
`discounted count / context total`. Any other n-gram gets its context's backoff weight times the lower-order
probability. The backoff weights normalize each context's probabilities to sum to exactly 1 over the vocabulary plus
one unknown word.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.llm.backoff_counts import (
    CONTEXT_VALUES,
    LEAF_VALUES,
    count_leaf_ngrams,
    aggregate_contexts,
)
from milepost.llm.ngram_table import NgramTable
from milepost.llm.ngrams import (
    BYTES_PER_TOKEN,
    ColumnArrays,
    lag_token_values,
    pass_count,
    compute_shard_count,
    estimate_text_bytes,
)
from milepost.llm.tables import eager_shuffle_cleanup
from milepost.sources.filesystem import StoragePath
from milepost.sources.scratch import create_scratch_folder

MAX_DISCOUNTED_COUNT = 5
MAX_COUNTING_PASSES = 3
MAX_SCORING_PASSES = 5

_SUMMARY_SCHEMA = "shards long, discounts array<array<double>>, train_tokens long, vocabulary long, freed double"


@dataclass(frozen=True)
class KatzModel:
    """A fitted Katz backoff model.

    `discounts[n - 1][r]` is the Good-Turing discount subtracted from an n-gram count of `r`; the last entry also
    applies to all higher counts. `freed` is the total discount over all unigrams, reserved for the unknown word.
    """

    entries: NgramTable
    discounts: list[list[float]]
    train_tokens: int
    vocabulary: int
    freed: float


def fit_katz(
    docs: DataFrame,
    folder: str | None = None,
    order: int = 3,
    min_count: int = 1,
    max_passes: int = MAX_COUNTING_PASSES,
) -> KatzModel:
    """Fit a model on the n-grams in the `text` column and save it to a new `folder` (a scratch folder by default).

    By default no n-grams are pruned, including singletons. A higher `min_count` trades accuracy for a smaller model
    by pruning rare higher-order n-grams and reassigning their probability mass to backoff. Null text contributes
    only the end-of-sequence token, and duplicate rows are counted each time. A model fitted on no documents assigns
    probability 1 to every token.
    """
    spark = docs.sparkSession
    folder = folder or create_scratch_folder(spark, "katz")
    if any(
        StoragePath(spark, f"{folder}/{subfolder}").exists()
        for subfolder in ("entries", "summary")
    ):
        raise FileExistsError(f"{folder} holds a model already")
    text_bytes = estimate_text_bytes(docs)
    num_passes = pass_count(docs, text_bytes, max_passes)
    entries = NgramTable(
        spark,
        f"{folder}/entries",
        CONTEXT_VALUES,
        compute_shard_count(text_bytes / BYTES_PER_TOKEN),
    )
    with eager_shuffle_cleanup(spark):
        count_stats = count_leaf_ngrams(
            docs, entries, order, min_count, MAX_DISCOUNTED_COUNT + 1, num_passes
        )
        discounts = list(map(good_turing_discounts, count_stats.frequencies))
        for n in range(2, order + 1):
            aggregate_contexts(
                docs,
                entries,
                np.array(discounts[:n]),
                count_stats.frequent,
                min_count,
                num_passes,
            )
    reserved_mass = float(count_stats.frequencies[0] @ discounts[0])
    summary = [
        entries.shards,
        discounts,
        count_stats.tokens,
        count_stats.vocabulary,
        reserved_mass,
    ]
    _create_single_row_df(spark, summary, _SUMMARY_SCHEMA).write.parquet(
        f"{folder}/summary"
    )
    return load_katz(spark, folder)


def load_katz(spark: SparkSession, folder: str) -> KatzModel:
    """Load a model saved to `folder` by `fit_katz`."""
    num_shards, *summary = (
        spark.read.schema(_SUMMARY_SCHEMA).parquet(f"{folder}/summary").first()
    )
    if num_shards is None:
        raise ValueError(f"the model in {folder} has an earlier layout; fit it again")
    return KatzModel(
        NgramTable(spark, f"{folder}/entries", CONTEXT_VALUES, num_shards), *summary
    )


def score_texts(
    docs: DataFrame, model: KatzModel, max_passes: int = MAX_SCORING_PASSES
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known` and the text's log10 probability (`score`) for each row of `docs`.

    `base_score` is a baseline log10 probability under an add-one smoothed unigram model. Null or empty text is scored
    as just the end-of-sequence token. Null ids and duplicate rows are preserved, and other columns are ignored.
    """
    empty_context = {
        "count": model.train_tokens,
        "freed": model.freed,
        "lower_kept": 0.0,
    }
    scorer = partial(
        _score_tokens,
        np.array(model.discounts),
        empty_context,
        model.train_tokens + model.vocabulary + 1,
    )
    columns_by_order = [CONTEXT_VALUES] * (len(model.discounts) - 1) + [LEAF_VALUES]
    score_schema = "n_tokens long, n_known long, base_score double, score double"
    return model.entries.sum_over_tokens(
        docs.select("doc_id", "text"),
        columns_by_order,
        scorer,
        score_schema,
        max_passes,
    )


def good_turing_discounts(frequencies: np.ndarray) -> list[float]:
    """Compute the Good-Turing discount for each count from the counts of counts in `frequencies`.

    The highest count is not discounted, nor is any count whose data is too sparse for a valid estimate.
    """
    counts = np.arange(1, len(frequencies) - 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        cutoff_correction = (len(frequencies) - 1) * frequencies[-1] / frequencies[1]
        adjusted_counts = (counts + 1) * frequencies[2:] / frequencies[1:-1]
        ratios = (adjusted_counts / counts - cutoff_correction) / (
            1 - cutoff_correction
        )
    return [
        0.0,
        *np.where((ratios > 0) & (ratios < 1), counts * (1 - ratios), 0).tolist(),
        0.0,
    ]


def _create_single_row_df(spark: SparkSession, values: list, schema: str) -> DataFrame:
    row = F.struct(*map(F.lit, values)).cast(f"struct<{schema}>")
    return spark.range(1, numPartitions=1).select(row.alias("row")).select("row.*")


def _score_tokens(
    discounts: np.ndarray,
    empty_context: dict,
    smoothed_total: int,
    entries: list[ColumnArrays],
    bounds: np.ndarray,
) -> ColumnArrays:
    """Score each token. Contexts with no discounted mass get a pseudocount of 1 to avoid zero probabilities."""
    probability = 1.0
    lower_order_total = 1
    context = empty_context
    for n, entry in enumerate(entries, 1):
        pseudocount = context["freed"] == 0
        total = context["count"] + pseudocount
        backoff_weight = (
            (context["freed"] + pseudocount)
            / total
            / (1 - context["lower_kept"] / lower_order_total)
        )
        discounted_count = entry["count"] - discounts[n - 1].take(
            entry["count"], mode="clip"
        )
        probability = np.where(
            entry["count"] > 0, discounted_count / total, backoff_weight * probability
        )
        lower_order_total = total
        context = {
            name: lag_token_values(values, bounds, n, 0)
            for name, values in entry.items()
        }

    unigram_counts = entries[0]["count"]
    return {
        "n_tokens": np.ones_like(unigram_counts),
        "n_known": np.sign(unigram_counts),
        "base_score": np.log10((unigram_counts + 1) / smoothed_total),
        "score": np.log10(probability),
    }

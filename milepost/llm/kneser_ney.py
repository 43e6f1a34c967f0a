"""Quality classification by perplexity under an interpolated modified Kneser-Ney model (Chen and Goodman 1998).

The model is trained on trusted text. Documents are joined with its n-gram counts shard by shard, and rejected if
their perplexity exceeds a per-language quantile threshold.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milepost.llm.ngrams import (
    NgramStats,
    count_ngrams,
    compute_counts_of_counts,
    sum_over_tokens,
)
from milepost.llm.tables import sample_labelled_docs, eager_shuffle_cleanup
from milepost.operators.joins import broadcast_if_small
from milepost.sources.scratch import materialize, temporary_folder, temporary_table

MAX_TRUSTED_DOCS = 5000
MAX_PASSES = 10
STEPS_PER_DECADE = 1000
FALLBACK_DISCOUNTS = [0.0, 0.5, 1.0, 1.5]


@dataclass(frozen=True)
class KneserNeyModel:
    """A fitted Kneser-Ney model. `discounts[n - 1]` holds the discounts for n-gram counts of 0, 1, 2, and 3 or more."""

    entries: DataFrame
    discounts: list[list[float]]
    vocabulary: int


def select_trusted_texts(
    docs: DataFrame, labels: DataFrame, max_docs: int = MAX_TRUSTED_DOCS
) -> DataFrame:
    """Return the distinct texts of up to `max_docs` trusted documents, based on `labels` (`doc_id`, `quality`, `toxic`).

    A document is trusted if it has a quality of 1 and none of its labels mark it as low quality or toxic.
    """
    labels_by_doc = labels.dropna(subset=["doc_id"]).groupBy("doc_id")
    trust_flags = labels_by_doc.agg(
        ((F.min("quality") > 0) & (F.count_if(F.col("toxic") > 0) == 0)).alias(
            "trusted"
        )
    )
    return (
        sample_labelled_docs(docs, trust_flags.filter("trusted"), max_docs)
        .select("text")
        .distinct()
    )


def fit_kneser_ney(texts: DataFrame, order: int = 3) -> KneserNeyModel:
    """Fit a model on the `text` column.

    Null text contributes only the end-of-sequence token, and duplicate rows are counted each time.
    """
    spark = texts.sparkSession
    with (
        eager_shuffle_cleanup(spark),
        temporary_folder(spark, "counts") as scratch_folder,
        temporary_table(
            _apply_continuation_counts(count_ngrams(texts, scratch_folder, order)),
            "counts",
        ) as counts,
    ):
        discounts = list(
            map(modified_discounts, compute_counts_of_counts(counts, order, 4))
        )
        discount = F.lit(discounts)[F.col("n") - 1][F.least(F.col("count"), F.lit(3))]
        contexts = counts.groupBy(F.col("context").alias("key")).agg(
            F.sum("count").alias("total"),
            (F.sum(discount) / F.sum("count")).alias("weight"),
        )
        entries = counts.select("key", "count").join(contexts, "key", "full")
        entries = materialize(
            entries.fillna({"count": 0, "total": 1, "weight": 1.0}), "kneser-ney"
        )
        return KneserNeyModel(
            entries, discounts, counts.filter(F.col("n") == 1).count()
        )


def compute_perplexities(
    docs: DataFrame, model: KneserNeyModel, max_passes: int = MAX_PASSES
) -> DataFrame:
    """Return `doc_id`, `lang`, `n_words` and `perplexity` for each row of `docs`.

    Perplexity covers the words and the end-of-sequence token; null or empty text is scored as just that token. A model
    fitted on no text always gives a perplexity of 1. Null ids and duplicate rows are preserved, and other columns are
    ignored.
    """
    scorer = partial(_score_tokens, np.array(model.discounts), model.vocabulary)
    texts = docs.select("doc_id", "lang", "text")
    order = len(model.discounts)
    scored = sum_over_tokens(
        texts, model.entries, order, scorer, "n_tokens long, score double", max_passes
    )
    perplexity = F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))
    return scored.select(
        "doc_id",
        "lang",
        (F.col("n_tokens") - 1).alias("n_words"),
        perplexity.alias("perplexity"),
    )


def flag_by_quantile(scored: DataFrame, quantile: float = 0.9) -> DataFrame:
    """Add a per-language `threshold` to the output of `compute_perplexities` and flag rows at or below it as `kept`.

    The threshold is the exact quantile over all texts in the language, rounded up to a log-scale bin edge (0.23%
    apart), so ties get the same flag. A null language forms its own group. Texts with no words are never kept and do
    not affect the thresholds.
    """
    perplexity_bin = F.ceil(F.log10("perplexity") * STEPS_PER_DECADE)
    binned = scored.withColumns({"language": F.struct("lang"), "step": perplexity_bin})
    histogram = binned.filter(F.col("n_words") > 0).groupBy("language", "step").count()
    language_window = Window.partitionBy("language")
    cdf = F.sum("count").over(language_window.orderBy("step")) / F.sum("count").over(
        language_window
    )
    tail_bins = histogram.withColumn("share", cdf).filter(F.col("share") >= quantile)
    thresholds = materialize(
        tail_bins.groupBy("language").agg(F.min("step").alias("limit")), "thresholds"
    )
    return binned.join(broadcast_if_small(thresholds), "language", "left").select(
        *scored.columns,
        F.pow(F.lit(10.0), F.col("limit") / STEPS_PER_DECADE).alias("threshold"),
        ((F.col("n_words") > 0) & (F.col("step") <= F.col("limit"))).alias("kept"),
    )


def modified_discounts(frequencies: np.ndarray) -> list[float]:
    """Compute the discounts for counts 0 to 3 from the counts of counts for 0 to 4.

    Returns `FALLBACK_DISCOUNTS` if the data is too sparse for a valid estimate.
    """
    if not frequencies[1:].all():
        return FALLBACK_DISCOUNTS
    counts = np.arange(1, 4)
    scale = frequencies[1] / (frequencies[1] + 2 * frequencies[2])
    discounts = counts - (counts + 1) * scale * frequencies[2:] / frequencies[1:-1]
    return [0.0, *discounts.tolist()] if (discounts > 0).all() else FALLBACK_DISCOUNTS


def _apply_continuation_counts(counts: DataFrame) -> DataFrame:
    """Replace raw counts with continuation counts (distinct preceding words) for suffixes of longer n-grams."""
    continuations = (
        counts.filter(F.col("n") > 1)
        .groupBy(F.col("suffix").alias("key"))
        .agg(F.count("*").alias("before"))
    )
    adjusted_count = F.coalesce("before", "count").alias("count")
    return counts.join(continuations, "key", "left").select(
        "n", "key", "context", adjusted_count, "ngrams"
    )


def _score_tokens(
    discounts: np.ndarray, vocabulary: int, evidence: list[NgramStats]
) -> dict[str, np.ndarray]:
    probability = 1 / (vocabulary + 1)
    for discount, stats in zip(discounts, evidence):
        probability = (
            stats.count - discount.take(stats.count, mode="clip")
        ) / stats.total + stats.weight * probability
    return {
        "n_tokens": np.ones(len(probability), np.int64),
        "score": np.log10(probability),
    }

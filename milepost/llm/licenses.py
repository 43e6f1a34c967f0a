"""License detection using a positional inverted index of rare words.

The index stores the positions of each template's highest-IDF words. Each occurrence of an indexed word in a document
votes for the template start position it implies. Positions with enough votes are verified against the key phrases.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from milepost.llm.arrays import (
    lengths_to_offsets,
    offsets_to_list_indices,
    concat_ranges,
)
from milepost.llm.license_templates import TEMPLATES, LicenseTemplate
from milepost.llm.words import ALPHANUMERIC, split_words, chunk_text_batches

MIN_INDEXED_WORDS = 3
INDEXED_WORD_FRACTION = 1 / 3
MIN_VOTES = 0.3
OOV_WORD_ID = -1

_MATCH_TYPE = pa.struct(
    {
        "template": pa.int32(),
        "label": pa.string(),
        "start": pa.int64(),
        "score": pa.float64(),
    }
)
_SCAN_RESULT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "n_words": pa.int64(), "matches": pa.list_(_MATCH_TYPE)}
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = 0.6,
) -> DataFrame:
    """Return `doc_id`, `n_words`, license `matches`, sorted distinct `labels` and best `score` for each row of `docs`.

    Each match holds the `template` index, the `label`, the word offset of its first key phrase (`start`), and the
    IDF-weighted fraction of template words that matched (`score`). Words are runs of letters and digits, with A-Z
    lowercased. One pass over the documents computes the IDF and a second finds matches; no text is shuffled.

    Null text is treated as empty, and a text with no matches scores 0. Null ids and duplicate rows are preserved, and
    other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    template_texts = pa.array([template.text for template in templates], pa.string())
    vocabulary = split_words(template_texts, ALPHANUMERIC).spellings().unique()
    index = _LicenseIndex(
        templates, vocabulary, _compute_idf(texts, vocabulary), min_score
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches):
            word_ids, offsets = _encode_words(chunk["text"], vocabulary)
            yield pa.record_batch(
                [chunk["doc_id"], np.diff(offsets), index.matches(word_ids, offsets)],
                _SCAN_RESULT_SCHEMA,
            )

    return texts.mapInArrow(
        scan_partition, from_arrow_schema(_SCAN_RESULT_SCHEMA)
    ).withColumns(
        {
            "labels": F.sort_array(F.array_distinct("matches.label")),
            "score": F.coalesce(F.array_max("matches.score"), F.lit(0.0)),
        }
    )


def _encode_words(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's vocabulary id (`OOV_WORD_ID` if unknown) and the offsets that delimit the texts."""
    words = split_words(texts, ALPHANUMERIC)
    return (
        pc.index_in(words.spellings(), vocabulary).fill_null(OOV_WORD_ID).to_numpy(),
        words.bounds,
    )


def _compute_idf(texts: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute the smoothed inverse document frequency of each vocabulary word. Values are always positive."""
    vocab_size = len(vocabulary)

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(vocab_size, np.int64)
        for chunk in chunk_text_batches(batches):
            word_ids, offsets = _encode_words(chunk["text"], vocabulary)
            doc_word_pairs = np.unique(
                (offsets_to_list_indices(offsets) * vocab_size + word_ids)[
                    word_ids != OOV_WORD_ID
                ]
            )
            doc_counts += np.bincount(doc_word_pairs % vocab_size, minlength=vocab_size)
        yield pa.record_batch({"code": np.arange(vocab_size), "holders": doc_counts})

    totals = (
        texts.select("text")
        .mapInArrow(count_doc_frequencies, "code long, holders long")
        .groupBy("code")
        .sum("holders")
    )
    doc_frequencies = np.zeros(vocab_size)
    for word_id, total in totals.collect():
        doc_frequencies[word_id] = total
    return np.log((texts.count() + 1) / (doc_frequencies + 1)) + 1


class _EncodedTemplate:
    """A license template encoded as vocabulary ids."""

    def __init__(
        self, template: LicenseTemplate, vocabulary: pa.Array, idf: np.ndarray
    ) -> None:
        word_ids, offsets = _encode_words(
            pa.array([template.text, *template.key_phrases]), vocabulary
        )
        self.label = template.label
        self.slack = template.slack
        self.codes, *phrases = np.split(word_ids, offsets[1:-1])
        self.weights = idf[self.codes]
        occurrences = [
            _find_phrase_occurrences(phrase, self.codes) for phrase in phrases
        ]
        if not occurrences or not all(map(len, occurrences)):
            raise ValueError(
                f"the template for {template.label} needs key phrases that are parts of its text"
            )
        self.phrases = [
            (positions[0], phrase) for positions, phrase in zip(occurrences, phrases)
        ]

    def rare_places(self) -> np.ndarray:
        count = max(
            MIN_INDEXED_WORDS, math.ceil(len(self.codes) * INDEXED_WORD_FRACTION)
        )
        return np.argsort(-self.weights, kind="stable")[:count]

    def verify(self, word_ids: np.ndarray, origin: int) -> tuple[int, float] | None:
        """Return the first key phrase's start and the score if the template matches near `origin`, otherwise None."""
        positions = np.arange(
            origin - self.slack, origin + len(self.codes) + self.slack
        )
        region = np.where(
            (positions >= 0) & (positions < len(word_ids)),
            word_ids.take(positions, mode="clip"),
            OOV_WORD_ID,
        )
        starts = []
        for offset, phrase in self.phrases:
            shifts = (
                _find_phrase_occurrences(
                    phrase, region[offset : offset + len(phrase) + 2 * self.slack]
                )
                - self.slack
            )
            if len(shifts) == 0:
                return None
            starts.append(origin + offset + shifts[np.abs(shifts).argmin()])
        is_matched = (sliding_window_view(region, len(self.codes)) == self.codes).any(
            axis=0
        )
        return int(starts[0]), float(
            1 - self.weights[~is_matched].sum() / self.weights.sum()
        )


class _LicenseIndex:
    """An inverted index from rare words to templates. Each template's vote weights sum to 1."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        vocabulary: pa.Array,
        idf: np.ndarray,
        min_score: float,
    ) -> None:
        self._templates = [
            _EncodedTemplate(template, vocabulary, idf) for template in templates
        ]
        self._slacks = np.array([template.slack for template in templates], np.int64)
        self._min_score = min_score
        postings = []
        for template_idx, template in enumerate(self._templates):
            rare_positions = template.rare_places()
            votes = (
                template.weights[rare_positions]
                / template.weights[rare_positions].sum()
            )
            postings += [
                (template.codes[pos], template_idx, pos, vote)
                for pos, vote in zip(rare_positions, votes)
            ]
        self._postings = np.array(
            sorted(postings),
            [("code", int), ("template", int), ("place", int), ("vote", float)],
        )
        self._bounds = lengths_to_offsets(
            np.bincount(self._postings["code"], minlength=len(vocabulary))
        )

    def matches(
        self, word_ids: np.ndarray, offsets: np.ndarray
    ) -> list[list[tuple[int, str, int, float]]]:
        """Return the matches for each text, sorted by start position."""
        best_scores: dict[tuple[int, int, int], float] = {}
        for text_idx, template_idx, origin in self._candidates(word_ids, offsets):
            verified = self._templates[template_idx].verify(
                word_ids[offsets[text_idx] : offsets[text_idx + 1]], origin
            )
            if verified:
                start, score = verified
                best_scores[text_idx, start, template_idx] = max(
                    score, best_scores.get((text_idx, start, template_idx), 0.0)
                )
        matches_by_text = [[] for _ in offsets[1:]]
        for (text_idx, start, template_idx), score in sorted(best_scores.items()):
            if score >= self._min_score:
                matches_by_text[text_idx].append(
                    (template_idx, self._templates[template_idx].label, start, score)
                )
        return matches_by_text

    def _candidates(self, word_ids: np.ndarray, offsets: np.ndarray) -> list[list[int]]:
        """Return each (text index, template index, origin) that reaches `MIN_VOTES` within the template's slack."""
        positions = np.flatnonzero(word_ids != OOV_WORD_ID)
        counts = np.diff(self._bounds)[word_ids[positions]]
        postings = self._postings[
            concat_ranges(self._bounds[word_ids[positions]], counts)
        ]
        positions = np.repeat(positions, counts)
        if len(positions) == 0:
            return []
        text_indices = np.searchsorted(offsets, positions, "right") - 1
        origins = positions - offsets[text_indices] - postings["place"]

        # Pack (text, template, origin) into one sort key. The stride keeps slack ranges within one text and template.
        stride = np.ptp(origins) + self._slacks.max() + 1
        vote_keys = (
            text_indices * len(self._templates) + postings["template"]
        ) * stride + origins
        keys, first_indices, inverse = np.unique(
            vote_keys, return_index=True, return_inverse=True
        )
        prefix_sums = np.concatenate(
            [[0], np.cumsum(np.bincount(inverse, postings["vote"]))]
        )
        slack = self._slacks[postings["template"][first_indices]]
        votes = (
            prefix_sums[np.searchsorted(keys, keys + slack, "right")]
            - prefix_sums[np.searchsorted(keys, keys - slack)]
        )
        return np.column_stack([text_indices, postings["template"], origins])[
            first_indices[votes >= MIN_VOTES]
        ].tolist()


def _find_phrase_occurrences(phrase: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
    if not 0 < len(phrase) <= len(word_ids):
        return np.empty(0, np.int64)
    return np.flatnonzero(
        (sliding_window_view(word_ids, len(phrase)) == phrase).all(axis=1)
    )

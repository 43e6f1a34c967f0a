"""Property-based tests for vectorized word splitting and hashing, using regular expressions as the baseline."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from milepost.llm.arrays import argsort_hashes
from milepost.llm.words import ALPHANUMERIC, NON_SPACE, split_words, chunk_text_batches
from tests.llm.support import alphanumeric_words, lower, words

PARTS = st.sampled_from(
    ["a", "A", "\0", " ", "\n", "é", "-", "abcdefgh", "abcdefgh" * 4]
)
TEXTS = st.lists(st.none() | st.text() | st.lists(PARTS).map("".join))


@settings(deadline=None)
@given(TEXTS)
def test_split_words_matches_regex_tokenization(texts):
    column = pa.array(["sliced off", *texts], pa.string())[1:]
    for char_class, reference_split in (NON_SPACE, lambda text: words(lower(text))), (
        ALPHANUMERIC,
        alphanumeric_words,
    ):
        tokenized = split_words(column, char_class)
        tokens = [word.decode() for word in tokenized.spellings().to_pylist()]
        assert [tokens[start:end] for start, end in pairwise(tokenized.bounds)] == list(
            map(reference_split, texts)
        )


@settings(deadline=None)
@given(TEXTS)
def test_words_map_one_to_one_to_hashes(texts):
    tokenized = split_words(pa.array(texts, pa.string()))
    tokens = tokenized.spellings().to_pylist()
    hashes = tokenized.hashes().tolist()
    assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))


@settings(deadline=None)
@given(TEXTS)
def test_chunking_preserves_all_rows_in_order(texts):
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    assert [
        text
        for chunk in chunk_text_batches([batch], 10)
        for text in chunk["text"].to_pylist()
    ] == texts


@settings(deadline=None)
@given(st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1)))
def test_argsort_hashes_is_stable_even_when_only_low_bits_differ(values):
    hashes = np.array(values, np.uint64)
    assert argsort_hashes(hashes).tolist() == np.argsort(hashes, kind="stable").tolist()

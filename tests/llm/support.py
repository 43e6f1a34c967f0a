"""Synthetic test texts and pure-Python reference implementations of the tokenization rules."""

import random
import re
import string

from pyspark.sql import functions as F

from tests.support import make_df

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators use internally.
CLASHING_NAMES = (
    "block chunk count digest group key key_hash kept lookup_key n_words node place rank removed_chars row_key rule "
    "score shape span_cuts span_rest statistics verdict words"
).split()


def lower(text):
    return (text or "").translate(_LOWER)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def alphanumeric_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def random_prose(seed, n_words, vocabulary=50_000, sentence_words=8):
    """Generate sentences of random words."""
    rng = random.Random(seed)
    suffixes = ("." if (i + 1) % sentence_words == 0 else "" for i in range(n_words))
    return " ".join(f"w{rng.randrange(vocabulary)}{suffix}" for suffix in suffixes)


def markov_text(seed, n_words):
    """Generate text from a long-tailed first-order Markov chain, so a language model has structure to learn."""
    rng, word_id, tokens = random.Random(seed), 0, []
    for _ in range(n_words):
        word_id = (
            (word_id * 7 + int(rng.paretovariate(0.8))) % 61
            if rng.random() < 0.9
            else int(rng.paretovariate(0.3))
        )
        tokens.append(f"w{word_id}")
    return " ".join(tokens)


def edge_case_rows(long_text_words=30_000):
    """Return null, empty, blank, non-ASCII and very long texts, with null and duplicate IDs and a duplicate row."""
    duplicate_row = (904, random_prose("repeated", 60))
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c"),
        (903, "ÉCOLE école İstanbul   𝒳😀 ΟΔΟΣ\x00a \x1c\x85 é"),
        duplicate_row,
        duplicate_row,
        (904, random_prose("same id", 60)),
        (None, random_prose("no id", 60)),
        (None, None),
        (-(2**63), "One"),
        (2**63 - 1, random_prose("long", long_text_words)),
    ]


def make_documents_df(spark, rows, schema="doc_id bigint, text string"):
    """Create a DataFrame with extra columns whose names collide with the operators' internal columns."""
    return make_df(spark, rows, schema).withColumns(
        dict.fromkeys(CLASHING_NAMES, F.lit("extra"))
    )


def assert_extra_columns_unchanged(result_df, input_df):
    assert result_df.dtypes == input_df.dtypes
    rows = result_df.collect()
    assert all(row[name] == "extra" for row in rows for name in CLASHING_NAMES)
    return [(row.doc_id, row.text) for row in rows]

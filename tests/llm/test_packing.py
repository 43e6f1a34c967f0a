"""Tests for sequence packing: reassembled sequences must exactly match the tokenizer's token IDs."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from milepost.llm.packing import split_into_powers_of_two, pack_sequences, write_buckets
from tests.llm.support import make_documents_df, edge_case_rows, random_prose
from tests.support import assert_rows


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def brute_force(rows, name, max_length):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        start = 0
        while start < len(token_ids):
            length = min(max_length, 2 ** ((len(token_ids) - start).bit_length() - 1))
            yield doc_id, len(token_ids), start, length, np.array(
                token_ids[start : start + length], "<u4"
            ).tobytes()
            start += length


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_round_trip(spark, name, by_word):
    rows = [(n, random_prose(n, 7 * n)) for n in range(20)] + edge_case_rows(5000)
    rows += [(30, "It's  <|endoftext|>x <|ENDOFTEXT|> 's ' s ́a 1,234!!\n\n... ΣΑΣ Σ")]
    rows += [
        (
            31,
            " ".join(
                f"{letter} a{letter}B. {letter}s,! ß{letter}"
                for letter in map(chr, range(0x180))
            ),
        )
    ]
    sequences = pack_sequences(
        make_documents_df(spark, rows), tokenizer_file(name), 1, 256, by_word
    ).collect()
    assert_rows(
        [(*row[:4], bytes(row.ids)) for row in sequences], brute_force(rows, name, 256)
    )
    assert len({row.sequence_id for row in sequences}) == len(sequences)


@settings(deadline=None)
@given(st.lists(st.integers(1, 10_000)))
def test_only_max_length_repeats_within_document(token_counts):
    doc_indices, lengths = split_into_powers_of_two(np.array(token_counts, int), 2048)
    for doc_index, token_count in enumerate(token_counts):
        doc_lengths = lengths[doc_indices == doc_index].tolist()
        assert doc_lengths == [2048] * (token_count // 2048) + [
            2**bit for bit in range(10, -1, -1) if token_count >> bit & 1
        ]


def test_write_buckets_partitions_by_sequence_length(spark, tmp_path):
    docs_df = make_documents_df(spark, [(1, "a b c d"), (2, "a b"), (3, None)])
    write_buckets(
        pack_sequences(docs_df, tokenizer_file("word_bpe_49k.json"), 1),
        str(tmp_path / "out"),
    )
    assert sorted(path.name for path in (tmp_path / "out").glob("length=*")) == [
        "length=1",
        "length=2",
        "length=4",
    ]
    single_token_df = spark.read.parquet(str(tmp_path / "out" / "length=1"))
    assert_rows(single_token_df.select("doc_id", "start"), [(1, 4), (2, 2), (3, 0)])


def test_empty_input_and_invalid_max_length(spark):
    empty_df = make_documents_df(spark, [])
    tokenizer_path = tokenizer_file("word_bpe_49k.json")
    assert pack_sequences(empty_df, tokenizer_path, 1).isEmpty()
    with pytest.raises(ValueError, match="power of two"):
        pack_sequences(empty_df, tokenizer_path, 1, max_length=1000)

"""Sequence packing by power-of-two decomposition (Pouransari et al. 2024, "Dataset Decomposition").

Each document is split according to the binary representation of its length, and each piece becomes a training
sequence. A batch is sampled from one bucket of equal-length sequences, so no padding is needed and no sequence
crosses a document boundary.
"""

import re
import struct
from collections.abc import Iterator, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from milepost.llm.arrays import lengths_to_offsets, pack_binary, unpack_binary
from milepost.llm.words import split_words, chunk_text_batches

TOKEN_ID_DTYPE = np.dtype("<u4")
MAX_CACHED_WORDS = 750_000

_LATIN_WORD_PATTERN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")


def pack_sequences(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    max_length: int = 2048,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split it into power-of-two sequences up to `max_length`, longest first.

    Returns one row per sequence with `doc_id`, `doc_tokens`, `start` (offset in the document), `length` (its bucket),
    `ids` (little-endian uint32) and a unique `sequence_id`. No shuffle is required.

    `tokenizer_file` is a `tokenizers` JSON file readable by the driver. `by_word` is faster, as it encodes each
    distinct word only once. It requires a tokenizer that drops whitespace and splits letters from punctuation.

    A null or empty text yields only `end_id`. Rows with a null or duplicate id are packed like any other, and other
    columns are ignored.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    # Python workers reuse broadcast values across tasks, so the encoder's word cache persists between tasks too.
    worker_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if "encoder" not in worker_state.value:
            worker_state.value["encoder"] = _Encoder(worker_state.value["definition"])
        encode = (
            worker_state.value["encoder"].by_word
            if by_word
            else worker_state.value["encoder"].by_text
        )
        for chunk in chunk_text_batches(batches):
            ids, offsets = encode(chunk["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            doc_tokens = np.diff(offsets) + 1
            doc_indices, lengths = split_into_powers_of_two(doc_tokens, max_length)
            sequence_offsets = lengths_to_offsets(lengths)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_indices),
                    "doc_tokens": doc_tokens[doc_indices],
                    "start": sequence_offsets[:-1]
                    - lengths_to_offsets(doc_tokens)[doc_indices],
                    "length": lengths,
                    "ids": pack_binary(ids, sequence_offsets),
                }
            )

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sequences = texts.mapInArrow(
        tokenize_and_split,
        "doc_id long, doc_tokens long, start long, length long, ids binary",
    )
    return sequences.withColumn("sequence_id", F.monotonically_increasing_id())


def write_buckets(sequences: DataFrame, folder: str) -> None:
    """Write the sequences to a new Parquet folder, partitioned by length so a data loader can batch by bucket."""
    sequences.write.partitionBy("length").option("compression", "zstd").parquet(folder)


def split_into_powers_of_two(
    totals: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split each total into powers of two up to `max_length`. Return each piece's index in `totals` and its length."""
    sizes = max_length >> np.arange(max_length.bit_length())
    counts = totals[:, None] // sizes
    counts[:, 1:] &= 1
    return np.repeat(np.arange(len(totals)), counts.sum(axis=1)), np.repeat(
        np.tile(sizes, len(totals)), counts.ravel()
    )


def _ids_to_bytes(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _encode(text: bytes, tokenizer: Tokenizer) -> bytes:
    return _ids_to_bytes(
        tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False).ids
    )


class _WordTokenCache(dict):
    """Cache of token ids for up to `MAX_CACHED_WORDS` words, computed on first access.

    A tokenizer spends most of its time on normalization and pre-tokenization. A run of Latin letters needs no
    splitting and can be normalized per character, so it is passed directly to the tokenizer's model.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        pre_tokenized_chars = (
            tokenizer.pre_tokenizer.pre_tokenize_str(normalize(chr(code)))
            for code in range(256)
        )
        self._letters = [
            "".join(piece for piece, _ in pieces) for pieces in pre_tokenized_chars
        ]

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= MAX_CACHED_WORDS:
            # Evict the most recently added words, which tend to be the rarest.
            for _ in range(MAX_CACHED_WORDS // 4):
                self.popitem()
        latin_match = _LATIN_WORD_PATTERN.fullmatch(word.decode(errors="replace"))
        if not latin_match:
            ids = _encode(word, self._tokenizer)
        elif latin_match[2]:
            ids = self[latin_match[1].encode()] + self[latin_match[2].encode()]
        else:
            ids = _ids_to_bytes(
                [
                    token.id
                    for token in self._model.tokenize(
                        latin_match[1].translate(self._letters)
                    )
                ]
            )
        self[word] = ids
        return ids


class _Encoder:
    """Encodes texts, either whole or word by word, into a flat array of token ids and the text offsets."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    @cached_property
    def _known(self) -> _WordTokenCache:
        return _WordTokenCache(self._tokenizer)

    def by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        raw_texts = texts.cast(pa.binary()).fill_null(b"").to_pylist()
        return unpack_binary(
            pa.array(
                [_encode(text, self._tokenizer) for text in raw_texts],
                pa.large_binary(),
            ),
            TOKEN_ID_DTYPE,
        )

    def by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts, keep_case=True)
        dict_encoded = words.spellings().dictionary_encode()
        ids_per_word = list(
            map(
                self._known.__getitem__,
                dict_encoded.dictionary.to_numpy(zero_copy_only=False),
            )
        )
        ids, word_offsets = unpack_binary(
            pa.array(ids_per_word, pa.large_binary()).take(dict_encoded.indices),
            TOKEN_ID_DTYPE,
        )
        return ids, word_offsets[words.bounds]

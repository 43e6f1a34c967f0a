"""Vectorized word tokenization and hashing of Arrow text batches, for use in Python workers."""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from milepost.llm.arrays import (
    lengths_to_offsets,
    hash_pairs,
    pack_binary,
    find_run_offsets,
    unpack_binary,
)

# Word character classes: anything except ASCII whitespace, or lowercase letters, digits and non-ASCII characters.
NON_SPACE = r"[^\x20\x09-\x0D]"
ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"

CHUNK_BYTES = 2**20

_SHORT_WORD_BYTES = 32
_BYTE_PREFIX_MASKS = np.array(
    [2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts. The words of text `i` are at indices `bounds[i]:bounds[i + 1]`.

    `starts` and `ends` are byte offsets into `content`, which concatenates all texts. Text `i` begins at
    `text_starts[i]`.
    """

    content: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    in_word: np.ndarray

    def spellings(self) -> pa.Array:
        return pack_binary(
            self.content[self.in_word], lengths_to_offsets(self.ends - self.starts)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Short words use a vectorized path that reads eight bytes at a time."""
        uint64_view = np.ndarray(
            len(self.content) - 7, "<u8", self.content, strides=(1,)
        )
        lengths = self.ends - self.starts

        def read_block(offset: int, indices: np.ndarray | slice) -> np.ndarray:
            return uint64_view[self.starts[indices] + offset] & _BYTE_PREFIX_MASKS.take(
                lengths[indices] - offset, mode="clip"
            )

        hashes = hash_pairs(lengths.view(np.uint64), read_block(0, slice(None)))
        pending_indices = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            hashes[pending_indices] = hash_pairs(
                hashes[pending_indices], read_block(offset, pending_indices)
            )
            pending_indices = pending_indices[lengths[pending_indices] > offset + 8]
        for index in pending_indices:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.content[self.starts[index] : self.ends[index]]
            )
        return hashes


def split_words(
    texts: pa.Array | pa.ChunkedArray,
    char_class: str = NON_SPACE,
    keep_case: bool = False,
) -> Words:
    """Split each text into runs of `char_class`, lowercasing A-Z unless `keep_case`. Null texts yield no words."""
    # Newlines stop words from spanning adjacent texts, and pad the buffer for eight-byte reads of the last word.
    prefixed_texts = pc.binary_replace_slice(
        texts.cast(pa.binary()).fill_null(b""), 0, 0, b"\n"
    )
    text_bytes, text_offsets = unpack_binary(prefixed_texts, np.uint8)
    content = text_bytes.tobytes() + 8 * b"\n"
    content = content if keep_case else content.lower()
    text_starts = text_offsets + 1

    word_char_table = bytes(
        bool(match) for match in map(re.compile(char_class).match, map(chr, range(256)))
    )
    in_word = np.frombuffer(content.translate(word_char_table), bool)
    transitions = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = transitions[::2] + 1
    ends = transitions[1::2] + 1
    return Words(
        np.frombuffer(content, np.uint8),
        text_starts,
        starts,
        ends,
        np.searchsorted(starts, text_starts),
        in_word,
    )


def chunk_text_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about `chunk_bytes` of `text` to limit memory usage during processing."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, end in pairwise(
            find_run_offsets(lengths_to_offsets(sizes)[:-1] // chunk_bytes)
        ):
            yield batch.slice(start, end - start)

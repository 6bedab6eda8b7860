"""Utilities for batching a task's texts into small blocks and tokenizing each block into hashed words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from skyledger.llm.ragged import RaggedArray, mix64, lengths_to_offsets, run_start_mask

# Arrays built from a block of this size fit in the CPU cache.
_BLOCK_BYTES = 1 << 17
_BYTES_PER_ROW = 64


class Words(NamedTuple):
    """Hashes of each text's lowercased words, with their code point offsets in the block."""

    hashes: RaggedArray
    starts: np.ndarray
    ends: np.ndarray


def text_or_empty(column: Column | str) -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    column = col(column) if isinstance(column, str) else column
    return make_valid_utf8(coalesce(column.cast("string"), lit("")))


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = _BLOCK_BYTES
) -> Iterator[list[str]]:
    """Yield consecutive texts in blocks of about ``block_bytes`` bytes. Individual texts are never split."""
    for start, end in _block_bounds(texts, block_bytes):
        yield texts[start:end].to_pylist()


def iter_row_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Yield ``(rows, texts)`` pairs, splitting the ``text`` column into blocks as ``iter_text_blocks`` does."""
    for batch in batches:
        for start, end in _block_bounds(batch["text"], _BLOCK_BYTES):
            yield batch[start:end], batch["text"][start:end].to_pylist()


def to_code_points(texts: list[str], end: str = "\n") -> RaggedArray:
    """Convert texts to code points, appending ``end`` to each. The default keeps words from spanning texts."""
    encoded = end.join([*texts, ""]).encode("utf-32-le")
    return RaggedArray(
        np.frombuffer(encoded, np.uint32),
        lengths_to_offsets([len(text) + len(end) for text in texts]),
    )


def lower_ascii(codes: np.ndarray) -> np.ndarray:
    return codes | (codes - ord("A") < 26).view(np.uint8) << 5


def tokenize_whitespace(texts: RaggedArray) -> Words:
    """Split on spaces and the control characters U+0009 to U+000D. Only A to Z are lowercased."""
    codes = texts.values
    return _words(
        RaggedArray(lower_ascii(codes), texts.offsets),
        (codes != ord(" ")) & (codes - ord("\t") > 4),
    )


def tokenize_alphanumeric(texts: RaggedArray) -> Words:
    """Split into runs of letters and digits in any script, ignoring case and punctuation."""
    codes = texts.values
    lowered = lower_ascii(codes)
    in_word = (lowered - ord("a") < 26) | (codes - ord("0") < 10)
    non_ascii = np.flatnonzero(codes > 127)
    unique_codes, inverse = np.unique(codes[non_ascii], return_inverse=True)
    characters = [chr(code) for code in unique_codes.tolist()]
    in_word[non_ascii] = np.array(
        [character.isalnum() for character in characters], bool
    )[inverse]
    lowered[non_ascii] = np.array(
        [ord(character.lower()[0]) for character in characters], np.uint32
    )[inverse]
    return _words(RaggedArray(lowered, texts.offsets), in_word)


def _words(texts: RaggedArray, in_word: np.ndarray) -> Words:
    """Extract words and hash each one by summing the hashes of its (position, character) pairs."""
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    word_codes = RaggedArray(texts.values[in_word], lengths_to_offsets(ends - starts))
    positions = np.arange(len(word_codes.values)) - np.repeat(
        word_codes.offsets[:-1], ends - starts
    )
    hashes = np.add.reduceat(
        mix64(positions.view(np.uint64) << 32 | word_codes.values),
        word_codes.offsets[:-1],
    )
    return Words(
        RaggedArray(hashes, np.searchsorted(starts, texts.offsets)), starts, ends
    )


def _block_bounds(texts: pa.Array, block_bytes: int) -> Iterator[tuple[int, int]]:
    row_bytes = pc.binary_length(texts).to_numpy() + _BYTES_PER_ROW
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(row_bytes)[:-1] // block_bytes)
    )
    return pairwise([*starts.tolist(), len(texts)])

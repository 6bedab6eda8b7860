"""Byte-level BPE token counting, using vectorized rank-ordered merges over ragged arrays."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers.pre_tokenizers import ByteLevel

from skyledger.llm.ragged import RaggedArray, find, lengths_to_offsets, run_start_mask
from skyledger.llm.texts import to_code_points, iter_text_blocks, text_or_empty

# Merges run only on distinct pre-tokens, and larger blocks have fewer of those per byte.
_BLOCK_BYTES = 2 << 20

_NO_MERGE = np.iinfo(np.int32).max
_UNKNOWN, _LETTER, _NUMBER, _OTHER, _SPACE = range(5)
_CONTRACTIONS = ("s", "t", "m", "d", "re", "ve", "ll")


class Vocabulary(NamedTuple):
    """BPE merge tables. ``pairs`` holds sorted, packed symbol pairs, aligned with their merge ``ranks``.

    ``merged`` is indexed by rank. ``joinable[a, b]`` is true if any merge joins a symbol ending in byte a
    to one starting with byte b.
    """

    byte_symbols: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    joinable: np.ndarray
    special_tokens: tuple[str, ...]


def read_vocabulary(path: str | Path) -> Vocabulary:
    """Read a plain byte-level BPE ``tokenizers`` JSON file. Other tokenizers are rejected to avoid wrong counts."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex", True))
        != ("BPE", "ByteLevel", True)
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or any(model.get(option) for option in unsupported_options)
        or any(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        )
    ):
        raise ValueError(f"{path} is not plain byte-level BPE")

    # Byte-level BPE maps visible Latin-1 bytes to themselves and all other bytes to U+0100 and up.
    symbols = model["vocab"]
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    byte_chars = [
        chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte)
        for byte in range(256)
    ]
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    pairs = np.array(
        [symbols[left] << 32 | symbols[right] for left, right in merges], np.int64
    )
    ranks = np.argsort(pairs).astype(np.int32)
    boundary_pairs = {(left[-1], right[0]) for left, right in merges}
    return Vocabulary(
        byte_symbols=np.array(
            [symbols[character] for character in byte_chars], np.int64
        ),
        pairs=pairs[ranks],
        ranks=ranks,
        merged=np.array([symbols[left + right] for left, right in merges], np.int64),
        joinable=np.array(
            [
                [(left, right) in boundary_pairs for right in byte_chars]
                for left in byte_chars
            ]
        ),
        special_tokens=tuple(
            sorted((token["content"] for token in added_tokens), key=len, reverse=True)
        ),
    )


def token_count(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Count the tokens in the full text without adding special tokens. Null and empty texts count as 0.

    A special token that appears in the text counts as a single token.
    """

    @arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(vocabulary)
        for texts in batches:
            counts = [
                counter.count(block) for block in iter_text_blocks(texts, _BLOCK_BYTES)
            ]
            yield pa.array(np.concatenate([np.zeros(0, np.int64), *counts]))

    return count_tokens(text_or_empty(text))


def with_token_counts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add an ``n_tokens`` column with the ``token_count`` of ``text``. Duplicate rows are preserved."""
    return docs.withColumn("n_tokens", token_count("text", vocabulary))


class TokenCounter:
    """Counts tokens in blocks of texts within a single task."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._special = re.compile(
            "|".join(map(re.escape, vocabulary.special_tokens)) or "(?!)"
        )
        self._kinds = np.full(0x110000, _UNKNOWN, np.uint8)

    def count(self, texts: list[str]) -> np.ndarray:
        split_texts = [self._special.split(text) for text in texts]
        segments = [segment for text in split_texts for segment in text]
        codes = to_code_points(segments, end="")
        starts = self._pre_token_starts(codes)

        data = np.frombuffer("".join(segments).encode(), np.uint8)
        offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80)[starts], len(data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        pre_tokens = pa.Array.from_buffers(
            pa.large_binary(), len(starts), buffers
        ).dictionary_encode()
        counts = self._tokens_in(_to_ragged_bytes(pre_tokens.dictionary))[
            pre_tokens.indices.to_numpy()
        ]

        segment_offsets = lengths_to_offsets([len(text) for text in split_texts])
        cumulative_counts = lengths_to_offsets(counts)[
            np.searchsorted(starts, codes.offsets[segment_offsets])
        ]
        return np.diff(cumulative_counts) + np.diff(segment_offsets) - 1

    def _tokens_in(self, pre_tokens: RaggedArray) -> np.ndarray:
        """Count tokens per pre-token, splitting at unmergeable byte pairs so long words don't take a step per rank."""
        data, offsets = pre_tokens
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._vocabulary.joinable[data[:-1], data[1:]]
        is_boundary[offsets] = True
        pieces = RaggedArray(data, np.flatnonzero(is_boundary))
        return np.diff(
            lengths_to_offsets(self._surviving_symbols(pieces))[
                np.searchsorted(pieces.offsets, offsets)
            ]
        )

    def _surviving_symbols(self, pre_tokens: RaggedArray) -> np.ndarray:
        """Count the symbols left after BPE. Each step merges all occurrences of each sequence's lowest-ranked pair."""
        counts = pre_tokens.lengths()
        active_rows = np.arange(len(counts))
        offsets = pre_tokens.offsets
        symbols = self._vocabulary.byte_symbols[pre_tokens.values]
        ranks = np.empty(len(symbols), np.int32)
        stale_indices = np.arange(len(symbols))
        while len(active_rows):
            ranks[stale_indices] = self._ranks(
                symbols[stale_indices], symbols.take(stale_indices + 1, mode="clip")
            )
            ranks[offsets[1:] - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            target_ranks = np.repeat(min_ranks, counts[active_rows])
            keep_mask = target_ranks != _NO_MERGE
            merge_indices = _select_non_overlapping_pairs(
                np.flatnonzero((ranks == target_ranks) & keep_mask)
            )

            symbols[merge_indices] = self._vocabulary.merged[ranks[merge_indices]]
            keep_mask[merge_indices + 1] = False
            counts[active_rows] -= np.diff(np.searchsorted(merge_indices, offsets))
            active_rows = active_rows[min_ranks != _NO_MERGE]
            keep_indices = np.flatnonzero(keep_mask)
            symbols = symbols[keep_indices]
            ranks = ranks[keep_indices]
            offsets = lengths_to_offsets(counts[active_rows])
            new_indices = np.searchsorted(keep_indices, merge_indices)
            stale_indices = np.concatenate(
                (new_indices, np.maximum(new_indices - 1, 0))
            )
        return counts

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        indices = find(self._vocabulary.pairs, left << 32 | right)
        return np.where(indices >= 0, self._vocabulary.ranks[indices], _NO_MERGE)

    def _pre_token_starts(self, texts: RaggedArray) -> np.ndarray:
        """Return the start offset of each pre-token: a run of one character class or an English contraction.

        The last whitespace character before other text is split from its run. If it is a plain space,
        it becomes the prefix of the next pre-token.
        """
        codes = texts.values
        kinds = self._kinds_of(texts.values)
        is_boundary = np.zeros(len(codes) + 3, bool)
        is_boundary[texts.offsets] = True
        is_start = is_boundary.copy()
        is_start[: len(codes)] |= run_start_mask(kinds)

        last_spaces = np.flatnonzero(
            (kinds[:-1] == _SPACE)
            & (kinds[1:] != _SPACE)
            & ~is_boundary[1 : len(codes)]
        )
        is_start[last_spaces] = True
        is_start[last_spaces[codes[last_spaces] == ord(" ")] + 1] = False

        apostrophes = np.flatnonzero((codes == ord("'")) & is_start[: len(codes)])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for step, letter in enumerate(suffix, 1):
                matches = matches[
                    (codes.take(matches + step, mode="clip") == ord(letter))
                    & ~is_boundary[matches + step]
                ]
            is_start[matches + 1] = False
            is_start[matches + 1 + len(suffix)] = True
        return np.flatnonzero(is_start[: len(codes)])

    def _kinds_of(self, codes: np.ndarray) -> np.ndarray:
        """Classify code points by probing the tokenizer library once per character.

        The library is the source of truth because Unicode versions disagree on which characters are letters.
        """
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        samples = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}
        for code in np.unique(codes[self._kinds[codes] == _UNKNOWN]).tolist():
            matching_kinds = (
                kind
                for kind, sample in samples.items()
                if len(pre_tokenize(sample + chr(code))) == 1
            )
            self._kinds[code] = next(matching_kinds, _SPACE)
        return self._kinds[codes]


def _select_non_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Select every other pair in each run of overlapping pairs, as in ``aaaa``."""
    indices = np.arange(len(positions))
    run_starts = np.maximum.accumulate(
        np.where(run_start_mask(positions - indices), indices, 0)
    )
    return positions[(indices - run_starts) % 2 == 0]


def _to_ragged_bytes(blobs: pa.LargeBinaryArray) -> RaggedArray:
    _, offsets, data = blobs.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(blobs) + 1)
    return RaggedArray(np.frombuffer(data or b"", np.uint8, offsets[-1]), offsets)

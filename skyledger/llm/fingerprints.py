"""Document fingerprinting using content-defined chunking with a normalised gear hash (Xia et al., ATC 2016)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_size,
    arrow_udf,
    coalesce,
    lit,
    try_divide,
)

from skyledger.llm.ragged import RaggedArray, mix64, lengths_to_offsets
from skyledger.llm.texts import iter_text_blocks, text_or_empty

_LENGTH_BITS = 10
_LENGTH_MASK = (1 << _LENGTH_BITS) - 1
_GEAR_BITS = 16
_GEAR_TABLE = mix64(np.arange(256, dtype=np.uint64)).astype(np.uint16)


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk sizes in UTF-8 bytes. Only a text's last chunk can be shorter than ``shortest``.

    Compared with plain chunking, a boundary is ``2 ** level`` times less likely before the ``normal`` size
    and that much more likely after it, which concentrates chunk sizes around ``normal``.
    """

    shortest: int = 16
    normal: int = 32
    longest: int = 256
    level: int = 1

    def __post_init__(self) -> None:
        if (
            not _GEAR_BITS
            <= self.shortest
            <= self.normal
            <= self.longest
            <= _LENGTH_MASK
        ):
            raise ValueError(
                f"chunk lengths must rise and lie between {_GEAR_BITS} and {_LENGTH_MASK}"
            )
        if not 1 <= 1 << self.level < self.normal:
            raise ValueError("2 ** level must be less than the normal length")


def fingerprint(
    text: Column | str, config: ChunkingConfig = ChunkingConfig()
) -> Column:
    """Return the sorted, distinct chunk hashes of the full text as ``array<bigint>``.

    Each value packs a 54-bit digest and a 10-bit length. Chunk boundaries depend only on the bytes just
    before them, so an insertion changes only nearby chunks. Identical texts have identical fingerprints;
    null or empty text has an empty fingerprint.
    """

    @arrow_udf("array<long>")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _hash_chunks(block, config).as_sets().to_arrow()
            for block in iter_text_blocks(texts)
        ]
        return pa.chunked_array(fingerprints, pa.list_(pa.int64())).combine_chunks()

    return compute_fingerprints(text_or_empty(text))


def with_fingerprints(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Add a ``fingerprint`` column computed from ``text``. All rows are kept, including duplicates."""
    return docs.withColumn("fingerprint", fingerprint("text", config))


def containment(query: Column | str, reference: Column | str) -> Column:
    """Return the fraction (0 to 1) of the ``query`` fingerprint's bytes in chunks shared with ``reference``.

    An empty fingerprint scores 1 against another empty one and 0 against any other.
    """
    overlap_ratio = try_divide(
        _total_chunk_bytes(array_intersect(query, reference)), _total_chunk_bytes(query)
    )
    return coalesce(overlap_ratio, (array_size(reference) == 0).cast("double"))


def find_chunk_boundaries(
    data: bytes, offsets: np.ndarray, config: ChunkingConfig
) -> RaggedArray:
    """Return the chunk end offsets for each text in ``data``, where ``offsets`` delimits the texts."""
    # The gear hash is h = (h << 1) + gear[byte]. Each byte is shifted out after as many steps as the hash has bits,
    # so it can be vectorised over all positions by doubling the window.
    rolling_hashes = _GEAR_TABLE[np.frombuffer(data, np.uint8)]
    for window in (1, 2, 4, 8):
        rolling_hashes[window:] += rolling_hashes[:-window] << window
    threshold = (1 << _GEAR_BITS) // config.normal
    find_strict_boundary = (rolling_hashes < threshold >> config.level).tobytes().find
    find_loose_boundary = (rolling_hashes < threshold << config.level).tobytes().find

    min_size = config.shortest
    target_size = config.normal
    max_size = config.longest
    ends, start = [], 0
    for text_end in offsets[1:].tolist():
        while start < text_end:
            boundary = (
                find_strict_boundary(1, start + min_size - 1, start + target_size) + 1
            )
            boundary = (
                boundary
                or find_loose_boundary(1, start + target_size, start + max_size) + 1
                or start + max_size
            )
            start = boundary if boundary < text_end else text_end
            ends.append(start)
    ends = np.array(ends, np.int64)
    return RaggedArray(ends, np.searchsorted(ends, offsets, side="right"))


def _hash_chunks(texts: list[str], config: ChunkingConfig) -> RaggedArray:
    encoded = [text.encode() for text in texts]
    data = b"".join(encoded)
    ends = find_chunk_boundaries(
        data, lengths_to_offsets([len(text) for text in encoded]), config
    )
    boundaries = [0, *ends.values.tolist()]
    digests = np.array(
        [
            xxhash.xxh3_64_intdigest(data[start:end])
            for start, end in zip(boundaries, boundaries[1:])
        ],
        np.uint64,
    )
    return RaggedArray(
        (digests << _LENGTH_BITS).view(np.int64) | np.diff(ends.values, prepend=0),
        ends.offsets,
    )


def _total_chunk_bytes(chunks: Column | str) -> Column:
    return aggregate(
        chunks,
        lit(0).cast("long"),
        lambda acc, chunk: acc + chunk.bitwiseAND(_LENGTH_MASK),
    )

"""Benchmark decontamination that also detects questions whose numbers, names or units were changed.

Benchmark items and documents are split into sliding windows (n-grams) of template tokens and joined on the
window hash. Matches at the same item-to-document offset form an alignment, which is valid if its slot
values map one-to-one. Plain-word windows are joined too, so a copy is still detected when its
capitalisation is lost and names can no longer be recognised.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    flatten,
    size,
    struct,
    xxhash64,
)

from skyledger.llm.ragged import RaggedArray, mix64, lengths_to_offsets, window_hashes
from skyledger.llm.steps import materialize_numeric_lookup, unique_column_name
from skyledger.llm.templates import NAME, WORD, Canonicaliser, Tokens
from skyledger.llm.texts import to_code_points, iter_row_blocks, text_or_empty
from skyledger.operators.frames import broadcast_if_few_rows
from skyledger.storage.scratch import materialize

_WINDOW_SCHEMA = """
    id long, template boolean, key long, width long, place long, tokens long, start long, end long, slots array<long>
"""

# The Bloom filter uses up to eight 64-bit words per benchmark window, capped at 32 MB.
_MAX_FILTER_WORDS = 1 << 22

_WINDOW_KEY = ["template", "key", "width"]
_ITEM_TOKENIZATION_KEY = ["item_id", "template", "tokens"]
_ITEM_POSITIONS_SQL = "sequence(item_place, item_place + width - 1)"


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching documents against benchmark items.

    A document leaks an item if matching windows cover at least ``min_coverage`` of the item's tokens, or
    ``min_tokens`` at a single offset. An item shorter than ``window`` must match in full. Windows and items
    with fewer than ``min_words`` non-slot words are too generic and are ignored. A window that occurs more
    than ``stock_uses`` times in the benchmark is treated as a hot join key. That threshold affects
    performance only, never the results.
    """

    window: int = 8
    min_words: int = 4
    min_coverage: float = 0.5
    min_tokens: int = 13
    stock_uses: int = 16

    def is_leak(self, coverage: Column, aligned_tokens: Column) -> Column:
        return (coverage >= self.min_coverage) | (aligned_tokens >= self.min_tokens)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per ``doc_id`` and leaked ``item_id``. ``benchmark`` needs ``item_id`` and ``text`` columns.

    ``coverage`` is the fraction of the item's tokens matched, and ``start`` and ``end`` give the match span in
    code points. ``reparameterised`` is true if template coverage exceeds plain-word coverage. Texts are
    not truncated; null and empty texts match nothing. Rows with the same id, including null, are treated as one.
    """
    item_windows = materialize(
        _build_item_windows(_select_texts(benchmark, "item_id"), config)
    )
    window_count, widths = item_windows.agg(count("*"), collect_set("width")).first()
    doc_windows = _build_document_windows(
        _select_texts(docs, "doc_id"),
        sorted(widths),
        _build_bloom_filter(item_windows, window_count),
    )
    items = item_windows.selectExpr(
        "template",
        "key",
        "width",
        "id AS item_id",
        "place AS item_place",
        "tokens",
        "slots AS item_slots",
    )
    matches = _match_windows(doc_windows.drop("tokens"), items, config)

    offset = (col("place") - col("item_place")).alias("offset")
    alignments = matches.groupBy("id", "item_id", "template", "tokens", offset).agg(
        _union_arrays(_ITEM_POSITIONS_SQL).alias("covered"),
        _union_arrays(
            "filter(arrays_zip(item_slots, slots), pair -> pair.slots != 0)"
        ).alias("bindings"),
        *_span_bounds(),
    )
    is_one_to_one = " AND ".join(
        f"size(bindings) = size(array_distinct(bindings.{side}))"
        for side in ("item_slots", "slots")
    )
    tokenization_scores = (
        alignments.filter(is_one_to_one)
        .groupBy("id", "item_id", "template", "tokens")
        .agg(
            (size(_union_arrays("covered")) / col("tokens")).alias("coverage"),
            F.max(size("covered")).alias("aligned"),
            *_span_bounds(),
        )
    )
    pair_scores = tokenization_scores.groupBy(col("id").alias("doc_id"), "item_id").agg(
        F.max(config.is_leak(col("coverage"), col("aligned"))).alias("leaked"),
        F.max("coverage").alias("coverage"),
        expr("max(coverage) > max(if(template, 0, coverage)) AS reparameterised"),
        *_span_bounds(),
    )
    return pair_scores.filter("leaked").drop("leaked")


def with_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add a ``leaks`` column containing each row's ``find_leaks`` results, sorted by ``item_id``.

    Each row is checked on its own ``text``, even if its id is null or duplicated. Clean rows get an empty array.
    """
    key_col = unique_column_name(docs, "key")
    leaks_col = unique_column_name(docs, "found")
    leak_struct = struct("item_id", "coverage", "reparameterised", "start", "end")
    leaks = find_leaks(
        docs.select(_row_key().alias("doc_id"), "text"), benchmark, config
    )
    leaks_by_row = materialize(
        leaks.groupBy("doc_id")
        .agg(array_sort(collect_list(leak_struct)))
        .toDF(key_col, leaks_col)
    )
    joined = docs.join(
        broadcast_if_few_rows(leaks_by_row), _row_key() == col(key_col), "left"
    )
    return joined.withColumn("leaks", coalesce(leaks_col, array())).drop(
        key_col, leaks_col
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows that leak an item. Each row is checked on its own ``text``, even if its id is null or duplicated."""
    key_col = unique_column_name(docs, "key")
    leaks = find_leaks(
        docs.select(_row_key().alias("doc_id"), "text"), benchmark, config
    )
    return docs.join(
        materialize_numeric_lookup(leaks.select("doc_id").distinct().toDF(key_col)),
        _row_key() == col(key_col),
        "left_anti",
    )


def _row_key() -> Column:
    return xxhash64("doc_id", "text")


def _match_windows(
    doc_windows: DataFrame, item_windows: DataFrame, config: MatchConfig
) -> DataFrame:
    """Join document windows to the matching windows of every item that the document may leak.

    A hot key would pair every document containing it with every item containing it. If an item's hot
    windows cannot reach the leak threshold alone, they are joined only to documents that already
    matched another of the item's windows.
    """
    hot_keys = (
        item_windows.groupBy(_WINDOW_KEY)
        .count()
        .filter(col("count") > config.stock_uses)
    )
    if hot_keys.isEmpty():
        return doc_windows.join(broadcast_if_few_rows(item_windows), _WINDOW_KEY)
    hot_windows = item_windows.join(hot_keys, _WINDOW_KEY, "left_semi")
    hot_token_counts = hot_windows.groupBy(_ITEM_TOKENIZATION_KEY).agg(
        size(_union_arrays(_ITEM_POSITIONS_SQL)).alias("reach")
    )
    below_threshold = hot_token_counts.filter(
        ~config.is_leak(col("reach") / col("tokens"), col("reach"))
    )
    deferred_windows = materialize(
        hot_windows.join(below_threshold, _ITEM_TOKENIZATION_KEY, "left_semi")
    )
    seed_windows = materialize(
        item_windows.join(
            deferred_windows, [*_ITEM_TOKENIZATION_KEY, "key", "width"], "left_anti"
        )
    )

    # Wrap the id in a struct to make the join null-safe.
    doc_windows = materialize(doc_windows).withColumn("document", struct("id"))
    seed_matches = doc_windows.join(broadcast_if_few_rows(seed_windows), _WINDOW_KEY)
    candidates = (
        seed_matches.select("document", "item_id")
        .distinct()
        .join(broadcast_if_few_rows(deferred_windows), "item_id")
    )
    return seed_matches.unionByName(
        doc_windows.join(candidates, ["document", *_WINDOW_KEY])
    ).drop("document")


def _select_texts(df: DataFrame, id_col: str) -> DataFrame:
    return df.select(
        col(id_col).cast("long").alias("id"), text_or_empty("text").alias("text")
    )


def _union_arrays(array_expr: str) -> Column:
    """Aggregate arrays into their distinct union. The result size is bounded by the length of one item."""
    return array_distinct(flatten(collect_set(expr(array_expr))))


def _span_bounds() -> tuple[Column, Column]:
    return F.min("start").alias("start"), F.max("end").alias("end")


def _build_item_windows(items: DataFrame, config: MatchConfig) -> DataFrame:
    def generate_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, code_points, is_template, tokens in _tokenize_batches(batches):
            row_indices = tokens.symbols.owners()
            lengths = tokens.symbols.lengths()
            widths = np.minimum(lengths, config.window)[row_indices]
            starts = np.flatnonzero(
                np.arange(len(row_indices)) + widths
                <= tokens.symbols.offsets[1:][row_indices]
            )
            word_cumsum = lengths_to_offsets(tokens.kinds == WORD)
            starts = starts[
                word_cumsum[starts + widths[starts]] - word_cumsum[starts]
                >= config.min_words
            ]
            for width in np.unique(widths[starts]).tolist():
                batch_starts = starts[widths[starts] == width]
                yield _build_window_batch(
                    ids,
                    code_points,
                    is_template,
                    tokens,
                    width,
                    batch_starts,
                    _compute_window_keys(tokens, width)[batch_starts],
                )

    return items.distinct().mapInArrow(generate_windows, _WINDOW_SCHEMA)


def _build_document_windows(
    docs: DataFrame, widths: Sequence[int], bloom: np.ndarray
) -> DataFrame:
    """Build document windows, pre-filtered map-side with the benchmark's Bloom filter."""

    def generate_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, code_points, is_template, tokens in _tokenize_batches(batches):
            for width in widths:
                keys = _compute_window_keys(tokens, width)
                bloom_words = bloom[keys & len(bloom) - 1]
                starts = np.flatnonzero(
                    bloom_words >> (keys >> 32 & 63)
                    & bloom_words >> (keys >> 40 & 63)
                    & 1
                )
                offsets = tokens.symbols.offsets
                starts = starts[
                    starts + width
                    <= offsets[np.searchsorted(offsets, starts, side="right")]
                ]
                if len(starts):
                    yield _build_window_batch(
                        ids,
                        code_points,
                        is_template,
                        tokens,
                        width,
                        starts,
                        keys[starts],
                    )

    return docs.mapInArrow(generate_windows, _WINDOW_SCHEMA)


def _build_bloom_filter(windows: DataFrame, window_count: int) -> np.ndarray:
    """Build a blocked Bloom filter in which each key sets two bits of one 64-bit word."""
    bloom = np.zeros(min(4 << window_count.bit_length(), _MAX_FILTER_WORDS), np.int64)
    mask_sql = "shiftleft(1L, int(shiftright(key, 32) & 63)) | shiftleft(1L, int(shiftright(key, 40) & 63))"
    bloom_words = (
        windows.groupBy(expr(f"key & {len(bloom) - 1} AS word"))
        .agg(expr(f"bit_or({mask_sql}) AS bits"))
        .toArrow()
    )
    bloom[bloom_words["word"].to_numpy()] = bloom_words["bits"].to_numpy()
    return bloom


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, RaggedArray, bool, Tokens]]:
    canonicaliser = Canonicaliser()
    for rows, texts in iter_row_blocks(batches):
        code_points = to_code_points(texts)
        plain_tokens, template_tokens = canonicaliser.read(code_points)
        yield rows["id"], code_points, False, plain_tokens
        yield rows["id"], code_points, True, template_tokens


def _compute_window_keys(tokens: Tokens, width: int) -> np.ndarray:
    return mix64(window_hashes(tokens.symbols.values, width)).view(np.int64)


def _build_window_batch(
    ids: pa.Array,
    code_points: RaggedArray,
    is_template: bool,
    tokens: Tokens,
    width: int,
    starts: np.ndarray,
    keys: np.ndarray,
) -> pa.RecordBatch:
    """Build one row per window. ``slots`` holds name and unit values and 0 elsewhere, so numbers are unconstrained."""
    row_indices = np.searchsorted(tokens.symbols.offsets, starts, side="right") - 1
    token_indices = (starts[:, None] + np.arange(width)).ravel()
    slots = np.where(
        tokens.kinds[token_indices] >= NAME, tokens.fillers[token_indices], 0
    )
    return pa.record_batch(
        {
            "id": ids.take(row_indices),
            "template": np.full(len(starts), is_template),
            "key": keys,
            "width": np.full(len(starts), width),
            "place": starts - tokens.symbols.offsets[row_indices],
            "tokens": tokens.symbols.lengths()[row_indices],
            "start": tokens.starts[starts] - code_points.offsets[row_indices],
            "end": tokens.ends[starts + width - 1] - code_points.offsets[row_indices],
            "slots": RaggedArray(slots, np.arange(len(starts) + 1) * width).to_arrow(),
        }
    )

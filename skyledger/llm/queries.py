"""Queries that run each operator with its production settings over a full corpus directory."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, monotonically_increasing_id

from skyledger.errors import ConfigurationError
from skyledger.llm import mixing, sharding, toxicity, url_filter
from skyledger.llm.decontamination import with_leaks
from skyledger.llm.html_extraction import train_extractor, with_main_text
from skyledger.llm.line_dedup import drop_duplicate_lines
from skyledger.llm.near_duplicates import find_near_duplicate_groups
from skyledger.llm.tables import read_table
from skyledger.llm.token_counts import read_vocabulary, with_token_counts
from skyledger.storage.scratch import materialize, create_scratch_folder

SHARDS = 8
TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SCALE = 1.5
MAX_REPEATS = 2

LISTED_RULES = (
    url_filter.UrlListRule("block", "net"),
    url_filter.UrlListRule("allow", "example.net", "/en/"),
    url_filter.UrlListRule("block", "example.com", "/de/"),
    url_filter.UrlListRule("allow", "org", "/fr/"),
)


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write shards balanced by byte size and return their manifest. ``slot`` is a document's position in its shard."""
    return write_balanced_shards(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        sharding.record_size().alias("size"),
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, either verbatim or with different numbers, names or units."""
    return with_leaks(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "array_size(leaks) > 0 AS contaminated",
        "bigint(array_size(leaks)) AS n_items",
        "coalesce(array_max(leaks.coverage), 0) AS coverage",
        "leaks",
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether the document is kept."""
    return find_near_duplicate_groups(read_table(spark, sf_dir, "documents"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify page URLs using the allow/block list, falling back to rules mined from weakly labelled URLs."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    mined_rules = url_filter.mine_association_rules(
        url_filter.derive_weak_labels(pages, LISTED_RULES)
    )
    return url_filter.classify_urls(pages, mined_rules, LISTED_RULES).drop("url")


def document_token_counts(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag context overflows. ``tokenizer_dir`` defaults to $TOKENIZER_DIR."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ConfigurationError(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    vocabulary = read_vocabulary(Path(tokenizer_dir) / TOKENIZER_FILE)
    return with_token_counts(
        read_table(spark, sf_dir, "documents"), vocabulary
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the sampled word count per input row, regardless of ``doc_id``, with its source's size and target."""
    docs = read_table(spark, sf_dir, "documents").withColumn(
        "size", mixing.word_count()
    )
    doc_sizes = materialize(
        docs.select(
            monotonically_increasing_id().alias("row"), "doc_id", "source", "size"
        )
    )
    plan = plan_source_mix(doc_sizes, col("size"))
    sampled_sizes = (
        mixing.resample_sources(doc_sizes, plan)
        .groupBy("row")
        .agg(F.sum("size").alias("taken"))
    )
    report = (
        mixing.with_plan(doc_sizes, plan, "plan")
        .join(sampled_sizes, "row", "left")
        .fillna({"taken": 0})
    )
    return report.select(
        "doc_id",
        "size",
        "plan.source_size",
        "plan.target",
        "taken",
        "source",
        "plan.rate",
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 25% ``held_out`` split."""
    docs = read_table(spark, sf_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
    model = toxicity.train_toxicity(
        docs, read_table(spark, sf_dir, "labels").filter(~is_held_out)
    )
    scores = docs.select(
        "doc_id",
        is_held_out.alias("held_out"),
        toxicity.toxicity("text", model).alias("score"),
    )
    return scores.withColumn(
        "predicted", (col("score") >= toxicity.THRESHOLD).cast("int")
    )


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines in the corpus removed."""
    return drop_duplicate_lines(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, sf_dir, "pages")
    extracted = with_main_text(pages, train_extractor(pages))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def plan_source_mix(docs: DataFrame, size: Column) -> DataFrame:
    weighted_sources = mixing.assign_weights_round_robin(
        mixing.compute_source_sizes(docs, size), SOURCE_WEIGHTS
    )
    return mixing.plan_mix(weighted_sources, MIX_SCALE, MAX_REPEATS)


def write_balanced_shards(docs: DataFrame, slot_maps: str | None = None) -> DataFrame:
    """Write shards to scratch space and read them back. Update the slot map in ``slot_maps``, or create one if unset."""
    scratch_dir = create_scratch_folder(docs.sparkSession, "shards")
    store = sharding.SlotMapStore(
        docs.sparkSession, slot_maps or f"{scratch_dir}/slot_maps"
    )
    return sharding.write_shards(
        docs, sharding.update_slot_map(store, docs, SHARDS), f"{scratch_dir}/shards"
    )

"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

    python corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER [--work WORK_FOLDER]

The corpus folder contains the ``documents``, ``labels`` and ``benchmark`` Parquet tables. Every stage
except the last preserves its input columns, and all stages accept an empty DataFrame.
"""

from __future__ import annotations

import argparse
import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm import mixing, toxicity
from skyledger.llm.decontamination import drop_contaminated
from skyledger.llm.near_duplicates import drop_near_duplicates
from skyledger.llm.queries import plan_source_mix, write_balanced_shards
from skyledger.llm.stages import fingerprint_files, resume_stages
from skyledger.llm.tables import read_table
from skyledger.session import build_session
from skyledger.storage.scratch import materialize

INPUT_TABLES = ("documents", "labels", "benchmark")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on ``labels`` and drop the documents it flags.

    Null and empty texts are also scored. If there are no labels, no rows are dropped.
    """
    return toxicity.drop_toxic(
        docs, toxicity.train_toxicity(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each near-duplicate cluster.

    Rows with no words or no id are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of any length that are contaminated by a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target share of the word count.

    Upsampled rows keep their original id.
    """
    return mixing.resample_sources(docs, plan_source_mix(docs, mixing.word_count()))


def shard(
    spark: SparkSession, docs: DataFrame, sf_dir: str, slot_maps: str | None = None
) -> DataFrame:
    """Add or overwrite ``virtual_slot``, ``shard`` and ``position`` for every row, including duplicates."""
    return write_balanced_shards(docs, slot_maps)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output to shared storage for the next stage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, checkpoint_dir: str
) -> DataFrame:
    """Like ``run``, but persist stage outputs and the slot map in ``checkpoint_dir`` for later runs.

    If the input files are unchanged, a rerun resumes after the last completed stage. Otherwise it reruns
    all stages but only rebalances the existing slot map, so most documents stay in the same shard.
    """
    fingerprint = fingerprint_files(
        spark, [f"{sf_dir}/{table}.parquet" for table in INPUT_TABLES]
    )
    stages = dict(STAGES) | {
        "sharding": partial(shard, slot_maps=f"{checkpoint_dir}/slot_maps")
    }
    bound_stages = [
        (name, partial(stage, spark, sf_dir=sf_dir)) for name, stage in stages.items()
    ]
    return resume_stages(
        spark.read.parquet(f"{sf_dir}/documents.parquet"),
        bound_stages,
        f"{checkpoint_dir}/edition-{fingerprint}",
    )


def main() -> None:
    parser = argparse.ArgumentParser(description="Turn a corpus into training shards.")
    parser.add_argument(
        "corpus",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder that gets one subfolder per shard")
    parser.add_argument(
        "--work",
        help="shared folder that keeps finished stages and the slot map for later runs",
    )
    args = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    spark = build_session()
    shards = (
        run_with_checkpoints(spark, args.corpus, args.work)
        if args.work
        else run(spark, args.corpus)
    )
    shards.write.partitionBy("shard").parquet(args.output)


if __name__ == "__main__":
    main()

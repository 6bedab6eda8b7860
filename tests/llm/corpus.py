"""Synthetic test texts and DataFrames, and pure-Python reference implementations of the operators."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction
from importlib import resources
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Ünïcödé 文字 😀 ß\u00a0x\u2028y",
    "a\x00b",
    "\n\nx\n",
    "aaa " * 3000,
]

# Column names that collide with the operators' internal columns or require quoting.
CLASHING_COLUMNS = "id key row count hash plan rate copy stripe start lines numbers hit component size a.b c`d".split()


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(spark, enumerate(texts), "doc_id long, text string")


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.select("*", *(lit(name).alias(name) for name in CLASHING_COLUMNS))


def assert_clashing_columns_preserved(rows: DataFrame) -> None:
    collected_rows = rows.collect()
    assert collected_rows
    assert len(set(rows.columns)) == len(rows.columns)
    assert all(row[name] == name for row in collected_rows for name in CLASHING_COLUMNS)


def generate_words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices("bdfgkmnprstvaeiou", k=rng.randint(4, 8)))
        for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(generate_words(rng, num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for index, word in zip(
        rng.sample(range(len(words)), num_edits), generate_words(rng, num_edits)
    ):
        words[index] = word
    return " ".join(words)


def statement(name: str) -> str:
    return (resources.files("skyledger.llm") / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def get_shingles(tokens: Sequence, size: int) -> set:
    return (
        {tuple(tokens[i : i + size]) for i in range(max(len(tokens) - size + 1, 1))}
        if tokens
        else set()
    )


def least_reachable(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def cluster_by_brute_force(sets: Mapping[object, set], threshold: str) -> dict:
    def meets_jaccard_threshold(a: set, b: set) -> bool:
        return not a.isdisjoint(b) and Fraction(len(a & b), len(a | b)) >= Fraction(
            threshold
        )

    return least_reachable(
        sets,
        (
            (a, b)
            for a, b in combinations(sets, 2)
            if meets_jaccard_threshold(sets[a], sets[b])
        ),
    )


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()

"""Tests for URL filtering. All URLs are synthetic."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit

from skyledger.llm.queries import LISTED_RULES
from skyledger.llm.url_filter import (
    UrlListRule,
    RuleMiningConfig,
    classify_urls,
    mine_association_rules,
    derive_weak_labels,
    url_tokens,
)
from tests.llm import corpus
from tests.llm.corpus import make_df

LABELLED_URLS_SCHEMA = "url string, blocked boolean"


def urls(spark, *addresses):
    return make_df(spark, [(address,) for address in addresses], "url string")


@pytest.fixture(scope="module")
def labelled() -> list[tuple[str, bool, set[str]]]:
    rng, rows = random.Random(15), []
    for i in range(900):
        a, b, path = map(
            rng.choice,
            (["free", "city", "old"], ["chips", "news", "maps"], ["win", "read"]),
        )
        blocked = (
            (a, b) == ("free", "chips")
            or (a, b, path) == ("old", "maps", "win")
            or rng.random() < 0.05
        )
        tokens = {f"host:{a}", f"host:{b}", "host:test", f"path:{path}"}
        rows.append((f"http://{a}-{b}.test/{path}/{i}", blocked, tokens))
    return rows


@pytest.fixture(scope="module")
def mined(spark, labelled):
    ignored_rows = [("http://rare.example/", True)] * 9 + [
        (None, True),
        ("http://x.example", None),
    ]
    return mine_association_rules(
        make_df(
            spark, [row[:2] for row in labelled] + ignored_rows, LABELLED_URLS_SCHEMA
        )
    )


def mine_reference_rules(labelled) -> dict[tuple[str, ...], tuple[int, float]]:
    candidates = {}
    baskets = [sorted(tokens) for _, _, tokens in labelled]
    for antecedent in {
        itemset
        for basket in baskets
        for size in (1, 2, 3)
        for itemset in combinations(basket, size)
    }:
        matched_labels = [
            blocked for _, blocked, tokens in labelled if tokens.issuperset(antecedent)
        ]
        if (
            sum(matched_labels) >= 3
            and sum(matched_labels) / len(matched_labels) >= 0.95
        ):
            candidates[antecedent] = (
                sum(matched_labels),
                sum(matched_labels) / len(matched_labels),
            )
    return {
        rule: candidates[rule]
        for rule in candidates
        if not any(set(other) < set(rule) for other in candidates)
    }


def test_mined_rules_match_brute_force_reference(mined, labelled):
    expected_rules = mine_reference_rules(labelled)
    assert set(expected_rules) == {
        ("host:chips", "host:free"),
        ("host:maps", "host:old", "path:win"),
    }
    assert {
        tuple(row.antecedent): (row.support, row.confidence) for row in mined.collect()
    } == expected_rules


def test_mined_rules_block_unseen_urls_unless_list_rule_overrides(spark, mined):
    addresses = [
        "CHIPS.for.free.test/x",
        "free.test/chips",
        "chips.test",
        "free-chips.org/fr/",
    ]
    urls_df = urls(spark, *(f"http://{address}" for address in addresses))
    classified_df = classify_urls(urls_df, mined, LISTED_RULES)
    assert [row.verdict for row in classified_df.collect()] == [
        "block",
        "allow",
        "allow",
        "allow",
    ]
    assert classified_df.first().mined_rule == "host:chips & host:free"
    assert "Python" not in corpus.get_physical_plan(classified_df)


def test_classifies_edge_case_urls(spark, mined):
    cases = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("free-chips.net/a", "", "", None, "allow"),
        ("http://example.net", "example.net", "", None, "allow"),
        (
            "http://É.Example.NET/en/A?q=/x#y",
            "É.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("x://net/\n://org/fr/", "net", "/\n://org/fr/", "net/", "block"),
        ("http://internet?a://b.net/", "internet", "", None, "allow"),
        (
            "http://example.com/de/" + "ab/" * 30_000,
            "example.com",
            "/de/" + "ab/" * 30_000,
            "example.com/de/",
            "block",
        ),
    ] * 2
    urls_df = corpus.with_clashing_columns(
        urls(spark, *(case[0] for case in cases)).withColumn("host", lit(1))
    )
    classified_df = classify_urls(urls_df, mined, LISTED_RULES)
    assert (
        list(
            map(
                tuple,
                classified_df.select(
                    "url", "host", "path", "rule", "verdict"
                ).collect(),
            )
        )
        == cases
    )
    corpus.assert_clashing_columns_preserved(classified_df)


def test_block_takes_precedence_for_equal_length_list_rules(spark, mined):
    rules = [UrlListRule("allow", "a.test", "/"), UrlListRule("block", "test", "/b/")]
    assert (
        classify_urls(urls(spark, "http://a.test/b/"), mined, rules).first().verdict
        == "block"
    )


def test_tokens_are_prefixed_with_url_component(spark):
    tokens = (
        urls(spark, "http://a-b.a9/Día/7?x=1&a#z")
        .select(url_tokens(col("url")))
        .first()[0]
    )
    assert tokens == ["host:a", "host:b", "path:día", "query:x", "query:a"]


def test_frequent_long_url_does_not_cause_combinatorial_explosion(spark):
    path = corpus.generate_text(random.Random(16), 60).replace(" ", "/")
    rules_df = mine_association_rules(
        make_df(
            spark,
            [(f"http://a.test/{path}/{i}", True) for i in range(50)],
            LABELLED_URLS_SCHEMA,
        )
    )
    tokens = {"host:a", "host:test", *(f"path:{word}" for word in path.split("/"))}
    assert sorted(row.antecedent for row in rules_df.collect()) == sorted(
        [token] for token in tokens
    )


def test_shared_long_path_does_not_cause_combinatorial_explosion(spark):
    path = corpus.generate_text(random.Random(17), 2000).replace(" ", "/")
    hosts = ["a.x", "a.y", "b.x", "b.y"] * 4
    rows = [
        (f"http://{host}/{path}/{i}", host == "a.x") for i, host in enumerate(hosts)
    ]
    assert [
        row.antecedent
        for row in mine_association_rules(
            make_df(spark, rows, LABELLED_URLS_SCHEMA)
        ).collect()
    ] == [["host:a", "host:x"]]


@pytest.mark.parametrize("basket_size", [3, 6, 12])
def test_mines_all_rules_from_urls_with_many_tokens(spark, basket_size):
    rng = random.Random(18)
    paths = {
        tuple(sorted(rng.sample("abcdefghijklmnopqrst", rng.randint(1, 11))))
        for _ in range(60)
    }
    rows = [
        (
            f"x:///{'/'.join(path)}",
            rng.random() < 0.5,
            {f"path:{word}" for word in path},
        )
        for path in sorted(paths)
    ]
    rules_df = mine_association_rules(
        make_df(spark, [row[:2] for row in rows], LABELLED_URLS_SCHEMA),
        RuleMiningConfig(basket_size=basket_size),
    )
    assert {
        tuple(row.antecedent): (row.support, row.confidence)
        for row in rules_df.collect()
    } == mine_reference_rules(rows)


def test_weak_labels_use_list_rules_before_host_keywords(spark):
    addresses = ["casino.org/fr/", "my-casino.test/", "alphabet.test/casino", "a.net/"]
    urls_df = urls(spark, *(f"http://{address}" for address in addresses), None)
    assert [
        row.blocked for row in derive_weak_labels(urls_df, LISTED_RULES).collect()
    ] == [False, True, False, True, False]

"""URL filtering with allow/block lists and association rules mined with FP-growth. Uses no Python UDFs."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_repeat,
    array_sort,
    arrays_overlap,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from skyledger.llm.steps import unique_column_name
from skyledger.operators.frames import broadcast_if_few_rows, empty_frame
from skyledger.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that indicate gambling, drug, adult, advertising and spam sites.
UNWANTED_HOST_WORDS = (
    "casino",
    "poker",
    "bet",
    "bets",
    "betting",
    "slots",
    "pills",
    "viagra",
    "adult",
    "porn",
    "xxx",
    "escort",
    "ads",
    "adserver",
    "tracker",
    "spam",
    "warez",
    "phishing",
)

_RULE_COLUMNS = {
    "anchor": "string",
    "antecedent": "array<string>",
    "support": "bigint",
    "confidence": "double",
}


class UrlListRule(NamedTuple):
    """Allow/block rule that matches a host and its subdomains when the URL path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class RuleMiningConfig:
    """Settings for mining rules, each of which blocks URLs containing a set of up to ``max_length`` tokens.

    A rule must match at least ``min_count`` blocked URLs and a ``min_support`` fraction of all blocked URLs,
    and at least a ``min_confidence`` fraction of the labelled URLs it matches must be blocked. FP-growth
    enumerates every subset of a frequent basket, so a URL with more than ``basket_size`` tokens is split into
    baskets that together cover its token combinations. ``basket_size`` affects cost but not the mined rules.
    """

    min_support: float = 0.002
    min_count: int = 3
    min_confidence: float = 0.95
    max_length: int = 3
    basket_size: int = 6

    def __post_init__(self) -> None:
        if not 1 <= self.max_length <= self.basket_size:
            raise ValueError(
                "max_length must be positive and no greater than basket_size"
            )


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host (first ``://`` up to ``/``, ``?``, ``#`` or the end); empty if absent."""
    return _ascii_lower(regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """Extract the path (end of the host up to ``?``, ``#`` or the end); empty if the URL has no ``://``."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def url_tokens(url: Column) -> Column:
    """Tokenize the host, path and query into distinct words prefixed by URL part, e.g. ``host:casino``."""
    query = regexp_extract(coalesce(url, lit("")), r"://[^?#]*\??([^#]*)", 1)
    parts = {
        "host": url_host(url),
        "path": _ascii_lower(url_path(url)),
        "query": _ascii_lower(query),
    }
    prefixed_parts = (
        regexp_replace(text, r"\P{L}*+(\p{L}*+)", f"{part}:$1 ")
        for part, text in parts.items()
    )
    return array_distinct(
        regexp_extract_all(concat(*prefixed_parts), lit(r"\w+:\p{L}+"), 0)
    )


def match_listed_rule(url: Column, rules: Sequence[UrlListRule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule, or null. Block rules win ties."""
    host = concat(lit("."), url_host(url))
    path = url_path(url)
    matched_rule = when(
        lit(False), lit(None).cast("struct<name: string, verdict: string>")
    )
    for rule in sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
    ):
        if rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"{rule.verdict!r} is not a verdict")
        is_match = host.endswith(f".{rule.host.lower()}") & path.startswith(rule.path)
        name = lit(rule.host + rule.path).alias("name")
        matched_rule = matched_rule.when(
            is_match, struct(name, lit(rule.verdict).alias("verdict"))
        )
    return matched_rule


def derive_weak_labels(
    pages: DataFrame,
    rules: Sequence[UrlListRule],
    blocked_keywords: Sequence[str] = UNWANTED_HOST_WORDS,
) -> DataFrame:
    """Derive weak labels for an unlabelled crawl from the allow/block list, falling back to host keywords."""
    url = col("url")
    keywords = array(*(lit(word) for word in blocked_keywords)).cast("array<string>")
    has_keyword = arrays_overlap(split(url_host(url), r"\P{L}+"), keywords)
    return pages.select(
        "url",
        coalesce(match_listed_rule(url, rules)["verdict"] == BLOCK, has_keyword).alias(
            "blocked"
        ),
    )


def mine_association_rules(
    labelled_urls: DataFrame, config: RuleMiningConfig = RuleMiningConfig()
) -> DataFrame:
    """Mine association rules from rows of ``url`` and ``blocked``.

    Each rule has an ``antecedent``, ``support``, ``confidence`` and ``anchor``. The anchor is the antecedent's
    rarest token and serves as the rule's index key. Rules whose antecedent is a superset of another's are
    pruned. Among tokens that occur in exactly the same URLs, only the lexicographically first is used in
    combinations. Rows containing nulls are ignored. URLs are deduplicated and count as blocked if any of
    their labels is blocked. The result is empty if there are no blocked URLs.
    """
    valid_labels = labelled_urls.selectExpr(
        "url", "boolean(blocked) AS blocked"
    ).dropna()
    url_labels = valid_labels.groupBy("url").agg(F.max("blocked").alias("blocked"))
    baskets = materialize(
        url_labels.groupBy(array_sort(url_tokens(col("url"))).alias("tokens")).agg(
            count("*").alias("urls"), count_if("blocked").alias("blocked")
        )
    )
    n_blocked = baskets.agg(F.sum("blocked")).first()[0] or 0
    min_support_count = max(
        config.min_count, math.ceil(config.min_support * n_blocked), 1
    )

    keyed_baskets = baskets.withColumn("basket", xxhash64("tokens"))
    occurrences = keyed_baskets.select(
        "basket", "urls", "blocked", explode("tokens").alias("token")
    )
    token_counts = occurrences.groupBy("token").agg(
        F.sum("urls").alias("seen"),
        F.sum("blocked").alias("seen_blocked"),
        bit_xor("basket").alias("seen_in"),
    )
    frequent_tokens = materialize(
        token_counts.filter(col("seen_blocked") >= min_support_count)
    )
    if frequent_tokens.isEmpty():
        return empty_frame(labelled_urls.sparkSession, _RULE_COLUMNS)

    itemsets = _mine_frequent_itemsets(
        _build_pruned_baskets(occurrences, frequent_tokens, config),
        min_support_count,
        config,
    )
    itemset_tokens = itemsets.withColumn("token", explode("antecedent")).join(
        broadcast_if_few_rows(frequent_tokens), "token"
    )
    candidates = itemset_tokens.groupBy("antecedent").agg(
        F.min(struct("seen", "token"))["token"].alias("anchor")
    )
    scored_rules = (
        _join_matching_rules(baskets, materialize(candidates))
        .groupBy("anchor", "antecedent")
        .agg(
            F.sum("blocked").alias("support"),
            (F.sum("blocked") / F.sum("urls")).alias("confidence"),
        )
    )
    frequent_rules = scored_rules.filter(col("support") >= min_support_count)
    strong_rules = materialize(
        frequent_rules.filter(col("confidence") >= config.min_confidence)
    )
    redundant_rules = _join_matching_rules(
        strong_rules.selectExpr("antecedent AS tokens"), strong_rules
    ).filter("tokens != antecedent")
    minimal_rules = strong_rules.join(
        redundant_rules.selectExpr("tokens AS antecedent"), "antecedent", "left_anti"
    )
    return materialize(minimal_rules.select(*_RULE_COLUMNS))


def classify_urls(
    pages: DataFrame, mined_rules: DataFrame, listed_rules: Sequence[UrlListRule] = ()
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``mined_rule`` and ``confidence`` to every input row.

    An allow/block list ``rule`` takes precedence. Otherwise, a ``url`` is blocked if any mined rule matches.
    The highest-confidence match is reported, with ties broken by highest support and then by name. A null,
    empty or schemeless URL has no host, path or tokens and is allowed. Duplicate rows get the same verdict.
    """
    url = col("url")
    key_col = unique_column_name(pages, "key")
    match_col = unique_column_name(pages, "hit")
    name = array_join("antecedent", " & ").alias("name")
    best_rule = min_by(
        struct(name, "confidence"), struct(-col("confidence"), -col("support"), name)
    )
    matches = _join_matching_rules(
        pages.select(url.alias("key"), url_tokens(url).alias("tokens")), mined_rules
    )
    best_matches = materialize(matches.groupBy("key").agg(best_rule.alias("hit"))).toDF(
        key_col, match_col
    )

    listed_match = match_listed_rule(url, listed_rules)
    mined_match = col(match_col)
    output_columns = {
        "host": url_host(url),
        "path": url_path(url),
        "rule": listed_match["name"],
        "verdict": coalesce(
            listed_match["verdict"], when(mined_match.isNotNull(), BLOCK), lit(ALLOW)
        ),
        "mined_rule": mined_match["name"],
        "confidence": mined_match["confidence"],
    }
    return (
        pages.join(broadcast_if_few_rows(best_matches), url == col(key_col), "left")
        .withColumns(output_columns)
        .drop(key_col, match_col)
    )


def _build_pruned_baskets(
    occurrences: DataFrame, frequent_tokens: DataFrame, config: RuleMiningConfig
) -> DataFrame:
    """Build baskets of ``items`` with ``blocked`` URL counts, covering every candidate rule of each URL.

    A token that is a rule on its own becomes a singleton basket. A URL's other tokens are split into chunks,
    and each combination of ``max_length`` chunks is a basket. Baskets overlap, so support may be
    overestimated but is never underestimated.
    """
    meets_confidence = col("seen_blocked") / col("seen") >= config.min_confidence
    singleton_baskets = frequent_tokens.filter(meets_confidence).selectExpr(
        "array(token) AS items", "seen_blocked AS blocked"
    )
    candidate_tokens = (
        frequent_tokens.filter(~meets_confidence)
        .groupBy("seen_in", "seen")
        .agg(F.min("token").alias("token"))
    )
    by_basket = (
        occurrences.filter("blocked > 0")
        .join(broadcast_if_few_rows(candidate_tokens), "token")
        .groupBy("basket", "blocked")
    )
    full_baskets = by_basket.agg(array_sort(collect_list("token")).alias("tokens"))

    chunk_size = config.basket_size // config.max_length
    baskets = full_baskets.groupBy("tokens").agg(F.sum("blocked").alias("blocked"))
    baskets = baskets.withColumns(
        {"items": array().cast("array<string>"), "piece": lit(-1)}
    )
    for remaining_chunks in range(config.max_length, 0, -1):
        first_chunk = col("piece") + 1
        last_chunk = ceil(size("tokens") / chunk_size).cast("int") - remaining_chunks
        baskets = baskets.withColumn(
            "piece", explode(sequence(first_chunk, greatest(first_chunk, last_chunk)))
        )
        baskets = baskets.withColumn(
            "items",
            concat(
                "items", F.slice("tokens", col("piece") * chunk_size + 1, chunk_size)
            ),
        )
    return baskets.select("items", "blocked").unionByName(singleton_baskets)


def _mine_frequent_itemsets(
    baskets: DataFrame, min_support_count: int, config: RuleMiningConfig
) -> DataFrame:
    # Cap each basket at ``min_support_count`` copies: it is already frequent, so more would not change the result.
    basket_counts = baskets.groupBy("items").agg(
        least(F.sum("blocked"), lit(min_support_count)).cast("int").alias("times")
    )
    transactions = materialize(
        basket_counts.select(
            explode(array_repeat("items", col("times"))).alias("items")
        )
    )
    n_partitions = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fp_growth = FPGrowth(
        minSupport=min(1.0, (min_support_count - 0.5) / transactions.count()),
        numPartitions=n_partitions,
    )
    itemsets = fp_growth.fit(transactions).freqItemsets.filter(
        size("items") <= config.max_length
    )
    return itemsets.select(array_sort("items").alias("antecedent"))


def _join_matching_rules(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to the rules whose antecedent is a subset of its ``tokens``, using ``anchor`` as the join key."""
    exploded = baskets.withColumn("anchor", explode("tokens"))
    return exploded.join(broadcast_if_few_rows(rules), "anchor").filter(
        "size(array_except(antecedent, tokens)) = 0"
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)

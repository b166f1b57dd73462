"""URL classification using only DataFrame operations: curated site rules first, then rules mined from labelled URLs.

FP-growth finds frequent itemsets of URL tokens among blocked pages. Itemsets that predict blocking with enough
confidence become rules, which are matched against all URLs using an inverted index from token to rule.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quintrel.functions.text import ascii_lower
from quintrel.operators.joins import lookup_join, union_all
from quintrel.runtime.sizing import create_local_dataframe, num_shuffle_partitions
from quintrel.runtime.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_aggregates,
    release,
)

# Tokens are always prefixed with their URL component, so none can collide with this label item.
_BLOCKED = "blocked"
_EPSILON = 1e-9


class SiteRule(NamedTuple):
    """A `verdict` ('allow' or 'block') for URLs on a host or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class RuleMiningConfig:
    """Thresholds for mining token rules.

    A rule must correctly block at least `min_urls` URLs and a `min_support` fraction of all labelled URLs, with a
    confidence of at least `min_confidence`.

    FP-growth enumerates every subset of a frequent itemset, which is exponential in the length of a common URL. URLs
    with more than `basket_tokens` frequent tokens are therefore mined separately, level by level. This affects only
    the cost, not the resulting rules, which may have any length.
    """

    min_support: float = 0.002
    min_urls: int = 8
    min_confidence: float = 0.8
    basket_tokens: int = 12


def split_url(url: Column) -> tuple[Column, Column, Column]:
    """Split a URL into host (ASCII-lowercased), path and query. All are empty if the URL is null or has no '://'."""
    host, path, query = (
        F.regexp_extract(
            F.coalesce(url, F.lit("")), r"://([^/?#]*)([^?#]*)([^#]*)", group
        )
        for group in (1, 2, 3)
    )
    return ascii_lower(host), path, query


def tokenize_url(url: Column) -> Column:
    """Return the distinct tokens of a URL, such as 'host:casino', 'path:en' and 'query:ref'."""

    def tokenize_component(prefix: str, component: Column) -> Column:
        words = F.regexp_extract_all(F.lower(component), F.lit(r"\p{L}+|\p{N}+"), 0)
        return F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word))

    return F.array_distinct(
        F.concat(*map(tokenize_component, ("host", "path", "query"), split_url(url)))
    )


def match_site_rule(url: Column, rules: Sequence[SiteRule]) -> Column:
    """Return `(rule, verdict)` for the longest matching rule, or null. Ties go to the rule listed first."""
    host, path, _ = split_url(url)
    matches = [
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def mine_token_rules(
    labelled_urls: DataFrame, config: RuleMiningConfig = RuleMiningConfig()
) -> DataFrame:
    """Mine minimal rules `(tokens, anchor, confidence, support)` from `(url, blocked)` rows.

    Supersets of a shorter rule are dropped. `anchor` is the rule's rarest token, used as its index key. Confidence and
    support are computed over all tokens of all labelled URLs. URLs are deduplicated and count as blocked if any of
    their rows is blocked. Null labels are ignored, and the result is empty if no URL is blocked.
    """
    urls = (
        labelled_urls.dropna(subset="blocked")
        .groupBy("url")
        .agg(F.max("blocked").alias("blocked"))
    )
    urls, num_urls = materialize_with_count(
        urls.withColumn("held", tokenize_url(F.col("url")))
    )
    min_hits = max(math.ceil(config.min_support * num_urls), config.min_urls, 1)
    candidates = _generate_candidates(urls, min_hits, config)

    scored = _find_frequent_keys(
        _match_token_rules(urls, candidates), ["tokens", "anchor"], min_hits
    )
    scored = scored.select(
        "tokens",
        "anchor",
        "confidence",
        F.try_divide("hits", F.lit(num_urls)).alias("support"),
    )
    confident = materialize(scored.filter(F.col("confidence") >= config.min_confidence))
    supersets = _match_token_rules(
        confident.selectExpr("tokens AS held"), confident
    ).filter(F.col("held") != F.col("tokens"))
    rules = materialize(
        confident.join(supersets.selectExpr("held AS tokens"), "tokens", "left_anti")
    )
    release(urls, candidates, confident)
    return rules


def _find_frequent_keys(
    occurrences: DataFrame, keys: list[str], min_hits: int
) -> DataFrame:
    """Return keys found in at least `min_hits` blocked URLs, with `hits` (blocked), `urls` (total) and `confidence`."""
    counts = occurrences.groupBy(keys).agg(
        F.count("*").alias("urls"), F.count_if("blocked").alias("hits")
    )
    return counts.filter(F.col("hits") >= min_hits).withColumn(
        "confidence", F.col("hits") / F.col("urls")
    )


def _generate_candidates(
    urls: DataFrame, min_hits: int, config: RuleMiningConfig
) -> DataFrame:
    """Return `(tokens, anchor)` candidates, including every minimal confident itemset with at least `min_hits` hits."""
    url_tokens = urls.select("url", "blocked", F.explode("held").alias("token"))
    frequent = materialize(_find_frequent_keys(url_tokens, ["token"], min_hits))
    is_confident = F.col("confidence") >= config.min_confidence
    low_confidence_tokens = F.sort_array(
        F.collect_list(F.when(~is_confident, F.col("token")))
    ).alias("unsure")
    baskets = lookup_join(url_tokens, frequent, "token", "inner").groupBy(
        "url", "blocked"
    )
    baskets = baskets.agg(
        F.collect_list("token").alias("items"), low_confidence_tokens
    ).drop("url")
    is_short = F.size("items") <= config.basket_tokens
    is_long_blocked = ~is_short & F.col("blocked")
    baskets, counts = materialize_with_aggregates(
        baskets, short=F.count_if(is_short), long=F.count_if(is_long_blocked)
    )

    # A rule with at most `slack` hits from long URLs still meets these relaxed thresholds on the short URLs alone.
    # Any other rule is frequent among the long URLs.
    slack = min(counts["long"], min_hits // 2)
    relaxed_confidence = (
        config.min_confidence
        * (min_hits - slack)
        / (min_hits - config.min_confidence * slack)
        * (1 - _EPSILON)
    )
    candidate_dfs = [
        _mine_association_rules(
            baskets.filter(is_short),
            counts["short"],
            min_hits - slack,
            relaxed_confidence,
        )
    ]
    if counts["long"] > slack:
        candidate_dfs.append(
            frequent.filter(is_confident).select(F.array("token").alias("tokens"))
        )
        candidate_dfs += _mine_rules_levelwise(
            baskets.withColumn("long", is_long_blocked),
            min_hits,
            slack,
            config.min_confidence,
        )

    exploded = materialize(
        union_all(candidate_dfs).withColumn("token", F.explode("tokens"))
    )
    anchor = F.min(F.struct("urls", "token"))["token"].alias("anchor")
    anchored = (
        lookup_join(exploded, frequent, "token")
        .groupBy("tokens")
        .agg(anchor, F.max(is_confident).alias("holds_rule"))
    )
    candidates = materialize(
        anchored.filter((F.size("tokens") == 1) | ~F.col("holds_rule")).drop(
            "holds_rule"
        )
    )
    release(frequent, baskets, exploded, *candidate_dfs)
    return candidates


def _mine_association_rules(
    baskets: DataFrame, num_rows: int, min_hits: int, confidence: float
) -> DataFrame:
    """Run FP-growth on `num_rows` `(items, blocked)` rows and return the sorted `tokens` of rules predicting 'blocked'."""
    spark = baskets.sparkSession
    if num_rows < min_hits:
        return create_local_dataframe(spark, [], "tokens array<string>")
    items = F.when(F.col("blocked"), F.array_append("items", _BLOCKED)).otherwise(
        F.col("items")
    )
    miner = FPGrowth(
        minSupport=(min_hits - 0.5) / num_rows,
        minConfidence=confidence,
        numPartitions=num_shuffle_partitions(spark),
    )
    rules = miner.fit(baskets.select(items.alias("items"))).associationRules
    return rules.filter(F.col("consequent")[0] == _BLOCKED).select(
        F.sort_array("antecedent").alias("tokens")
    )


def _mine_rules_levelwise(
    baskets: DataFrame, min_hits: int, slack: int, confidence: float
) -> list[DataFrame]:
    """Mine the minimal rules with more than `slack` hits among long URLs.

    Returns one materialized DataFrame of `tokens` per rule length.

    Each frequent itemset is extended with every token that follows it in a basket, until it reaches `confidence`.
    Identical suffixes are aggregated first, so a very common URL is expanded only once. Every token of a minimal rule
    excludes an unblocked URL that the other tokens match, so itemsets with a redundant token are pruned, as are those
    whose tokens always co-occur.
    """
    flags = {
        "hits": F.col("blocked"),
        "misses": ~F.col("blocked"),
        "long": F.col("long"),
    }
    sums = [F.sum(name).alias(name) for name in flags]
    is_confident = F.col("hits") / (F.col("hits") + F.col("misses")) >= confidence
    projected = baskets.select(
        F.array().cast("array<string>").alias("tokens"),
        F.col("unsure").alias("rest"),
        *[flag.cast("long").alias(name) for name, flag in flags.items()],
    )
    rules, intermediates, frontier = [], [], None
    while frontier is None or not frontier.isEmpty():
        merged = materialize(projected.groupBy("tokens", "rest").agg(*sums))
        repartitioned = merged.repartition(
            num_shuffle_partitions(baskets.sparkSession), "tokens", "rest"
        )
        projected = repartitioned.select(
            "*", F.posexplode("rest").alias("place", "token")
        ).select(
            F.array_append("tokens", F.col("token")).alias("tokens"),
            F.slice("rest", F.col("place") + 2, F.size("rest")).alias("rest"),
            *flags,
        )
        itemsets = (
            projected.groupBy("tokens")
            .agg(*sums)
            .filter((F.col("hits") >= min_hits) & (F.col("long") > slack))
        )
        itemsets = materialize(
            itemsets
            if frontier is None
            else _prune_redundant_itemsets(itemsets, frontier)
        )
        release(*intermediates)
        rules.append(materialize(itemsets.filter(is_confident).select("tokens")))
        intermediates = [merged, itemsets]
        frontier = itemsets.filter(~is_confident).select("tokens", "misses")
        projected = lookup_join(
            projected, frontier.select("tokens"), "tokens", "left_semi"
        )
    release(*intermediates)
    return rules


def _prune_redundant_itemsets(itemsets: DataFrame, prev_level: DataFrame) -> DataFrame:
    """Keep the itemsets for which removing any one token gives an itemset in `prev_level` with more `misses`."""
    subsets = F.transform(
        "tokens", lambda token: F.array_except("tokens", F.array(token))
    )
    pairs = lookup_join(
        itemsets.withColumn("part", F.explode(subsets)),
        prev_level.toDF("part", "before"),
        "part",
        "inner",
    )
    required_token_counts = (
        pairs.filter(F.col("misses") < F.col("before"))
        .groupBy(itemsets.columns)
        .count()
    )
    return required_token_counts.filter(F.col("count") == F.size("tokens")).drop(
        "count"
    )


def classify_urls(
    pages: DataFrame, site_rules: Sequence[SiteRule], token_rules: DataFrame
) -> DataFrame:
    """Return `(page_id, host, path, rule, verdict, token_rule, confidence)` for every row of `pages`.

    `rule` is the longest matching site rule and takes precedence. If none matches, a page is blocked when its URL
    contains all tokens of a mined rule, and allowed otherwise. `token_rule` is the matching mined rule with the
    highest confidence, and is reported even when a site rule determines the verdict.

    A null or malformed URL has no tokens and is allowed. Duplicate rows and null `page_id` values are preserved, and
    other columns are ignored.
    """
    urls = pages.select("url").distinct().withColumn("held", tokenize_url(F.col("url")))
    best_rules = (
        _match_token_rules(urls, token_rules)
        .groupBy("url")
        .agg(F.max(F.struct("confidence", "tokens")).alias("mined"))
    )
    host, path, _ = split_url(F.col("url"))
    joined = lookup_join(pages.select("page_id", "url"), best_rules, "url")
    return joined.withColumn("site", match_site_rule(F.col("url"), site_rules)).select(
        "page_id",
        host.alias("host"),
        path.alias("path"),
        "site.rule",
        F.coalesce(
            "site.verdict",
            F.when(F.col("mined").isNotNull(), "block").otherwise("allow"),
        ).alias("verdict"),
        F.array_join("mined.tokens", " ").alias("token_rule"),
        "mined.confidence",
    )


def _match_token_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to the rules whose tokens are all in its `held` array. Joining on `anchor` limits the candidates."""
    candidates = lookup_join(
        df.withColumn("anchor", F.explode("held")), rules, "anchor", "inner"
    )
    return candidates.filter(F.size(F.array_except("tokens", "held")) == 0)

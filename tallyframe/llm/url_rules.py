"""Allow or block URLs using explicit host rules, falling back to association rules mined from labelled URLs.

FP-growth finds sets of URL tokens that frequently co-occur with the "blocked" label. Non-redundant rules that meet the
support and confidence thresholds are stored in an inverted index keyed by their rarest token. URLs are matched by
looking up their tokens in that index. Only built-in Spark functions run on the executors.
"""

import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_position,
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    forall,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    translate,
    try_element_at,
    when,
    zeroifnull,
)

from tallyframe.llm.numbering import get_shuffle_partitions
from tallyframe.llm.text import null_to_empty
from tallyframe.operators.joins import join_lookup
from tallyframe.operators.reshape import union_by_name
from tallyframe.runtime import materialize_to_parquet

ALLOW, BLOCK = "allow", "block"
_URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"


class HostRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def split_url(url: Column | str) -> tuple[Column, Column, Column]:
    """Split a URL into ASCII-lowercased host, path and query. All are empty if the URL is null or has no "://"."""
    host, path, query = (
        regexp_extract(null_to_empty(url), _URL_PATTERN, group) for group in (1, 2, 3)
    )
    return translate(host, string.ascii_uppercase, string.ascii_lowercase), path, query


def tokenize_url(url: Column | str) -> Column:
    """Return a URL's distinct alphanumeric tokens, each prefixed with its component, such as "host:example"."""

    def tokenize_component(prefix: str, component: Column) -> Column:
        tokens = regexp_extract_all(lower(component), lit(r"[\p{L}\p{N}]+"), 0)
        return transform(tokens, lambda token: concat(lit(f"{prefix}:"), token))

    return array_distinct(
        concat(*map(tokenize_component, ("host", "path", "query"), split_url(url)))
    )


def _with_row_id(df: DataFrame) -> DataFrame:
    return materialize_to_parquet(df.withColumn("row", monotonically_increasing_id()))


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each (row, tokens) record to its matching rules, using ``index_token`` to look up candidates."""
    url_tokens = urls.select("row", explode("tokens").alias("index_token"))
    is_match = forall("antecedent", lambda token: array_contains("tokens", token))
    return urls.join(
        join_lookup(url_tokens, rules, ["index_token"], "inner"), "row"
    ).filter(is_match)


def _blocked_and_total_counts() -> tuple[Column, Column]:
    return count_if("blocked").alias("hits"), count("*").alias("uses")


def _build_baskets(examples: DataFrame, min_hits: float, tree_tokens: int) -> DataFrame:
    """Collect each URL's frequent tokens into ``items``, rarest first, and flag baskets too large for the FP-tree."""
    tokens = examples.select("row", "blocked", explode("tokens").alias("token"))
    frequent_tokens = materialize_to_parquet(
        tokens.groupBy("token")
        .agg(*_blocked_and_total_counts())
        .filter(col("hits") >= min_hits)
    )
    return materialize_to_parquet(
        join_lookup(tokens, frequent_tokens, ["token"], "inner")
        .groupBy("row", "blocked")
        .agg(sort_array(collect_list(struct("uses", "token"))).alias("items"))
        .withColumn("crowded", size("items") > tree_tokens)
    )


def _mine_frequent_itemsets(
    baskets: DataFrame, num_examples: int, min_hits: float
) -> DataFrame:
    """Run FP-growth with the label as an extra item and return (antecedent, hits, uses), rarest token first."""
    label = struct(lit(0).cast("long").alias("uses"), lit("blocked").alias("token"))
    items = when(col("blocked"), array_append("items", label)).otherwise(col("items"))
    fp_growth = FPGrowth(
        minSupport=min(1.0, (min_hits - 0.5) / max(num_examples, 1)),
        numPartitions=get_shuffle_partitions(baskets),
    )
    hits = F.max(when(array_contains("items", label), col("freq")))
    return (
        fp_growth.fit(baskets.select(items.alias("items")))
        .freqItemsets.groupBy(
            sort_array(array_remove("items", label)).alias("by_rarity")
        )
        .agg(hits.alias("hits"), F.max("freq").alias("uses"))
        .filter(size("by_rarity") > 0)
        .selectExpr("by_rarity.token AS antecedent", "hits", "uses")
    )


def _mine_large_basket_itemsets(
    baskets: DataFrame, min_hits: float, is_strong: Column
) -> Iterator[DataFrame]:
    """Yield (antecedent, hits, uses) for frequent itemsets found in large baskets, adding one token per pass.

    An itemset is not extended once it is a strong rule, and is pruned if its last token excluded no allowed URL. No
    rules are lost, because in both cases every extension is redundant with a shorter rule.
    """
    if baskets.filter("crowded").isEmpty():
        return
    urls = baskets.selectExpr("row", "blocked", "crowded", "items.token AS tokens")
    matches = urls.withColumns(
        {"antecedent": array().cast("array<string>"), "misses": lit(-1)}
    )
    last_token_pos = zeroifnull(
        array_position("tokens", try_element_at("antecedent", lit(-1)))
    )
    while True:
        itemset_counts = materialize_to_parquet(
            matches.withColumn(
                "token", explode(F.slice("tokens", last_token_pos + 1, size("tokens")))
            )
            .groupBy(
                array_append("antecedent", col("token")).alias("antecedent"), "misses"
            )
            .agg(*_blocked_and_total_counts(), bool_or("crowded").alias("crowded"))
            .filter(
                expr("crowded AND uses - hits != misses") & (col("hits") >= min_hits)
            )
            .select("antecedent", "hits", "uses")
        )
        yield itemset_counts
        weak_rules = itemset_counts.filter(~is_strong)
        if weak_rules.isEmpty():
            return
        matches = _match_rules(
            urls,
            weak_rules.selectExpr(
                "antecedent", "antecedent[0] AS index_token", "uses - hits AS misses"
            ),
        )


def mine_block_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.0005,
    min_count: int = 5,
    min_confidence: float = 0.8,
    tree_tokens: int = 12,
) -> DataFrame:
    """Mine (antecedent, index_token, support, confidence) rules from all (url, blocked) rows.

    A rule must match at least ``min_count`` blocked URLs that make up at least ``min_support`` of all URLs, and at
    least ``min_confidence`` of its matches must be blocked. A rule whose antecedent is a superset of another's is
    dropped. Rows with a null URL or label are ignored, and the rest are deduplicated.

    FP-growth enumerates every frequent itemset, and the number per URL doubles with each token. URLs with more than
    ``tree_tokens`` frequent tokens therefore use a level-wise search instead. This setting does not affect the result.
    """
    valid_urls = labelled_urls.select("url", "blocked").dropna().distinct()
    examples = _with_row_id(
        valid_urls.select(tokenize_url("url").alias("tokens"), "blocked")
    )
    num_examples = examples.count()
    min_hits = max(min_count, min_support * num_examples, 1)
    support = col("hits") / max(num_examples, 1)
    confidence = col("hits") / col("uses")
    is_strong = (col("hits") >= min_hits) & (confidence >= min_confidence)

    baskets = _build_baskets(examples, min_hits, tree_tokens)
    small_basket_itemsets = _mine_frequent_itemsets(
        baskets.filter("NOT crowded"), num_examples, min_hits
    )
    candidate_rules = materialize_to_parquet(
        union_by_name(
            small_basket_itemsets,
            *_mine_large_basket_itemsets(baskets, min_hits, is_strong),
        )
        .filter(is_strong)
        .selectExpr(
            "sort_array(antecedent) AS antecedent", "antecedent[0] AS index_token"
        )
        .distinct()
    )
    strong_rules = materialize_to_parquet(
        _match_rules(examples, candidate_rules)
        .groupBy("antecedent", "index_token")
        .agg(*_blocked_and_total_counts())
        .filter(is_strong)
        .select(
            "antecedent",
            "index_token",
            support.alias("support"),
            confidence.alias("confidence"),
        )
    )
    redundant_rules = _match_rules(
        _with_row_id(strong_rules.selectExpr("antecedent AS tokens")), strong_rules
    ).filter("tokens != antecedent")
    return materialize_to_parquet(
        strong_rules.join(
            redundant_rules.select(col("tokens").alias("antecedent")).distinct(),
            "antecedent",
            "anti",
        )
    )


def _longest_host_rule(host_rules: Sequence[HostRule]) -> Column:
    dot_prefixed_host = concat(lit("."), col("host"))
    sorted_rules = sorted(
        host_rules,
        key=lambda rule: (len(rule.host + rule.path), rule.verdict),
        reverse=True,
    )
    match_exprs = [
        when(
            dot_prefixed_host.endswith(f".{rule.host}")
            & col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted_rules
    ]
    return coalesce(
        *match_exprs, lit(None).cast("struct<name: string, verdict: string>")
    )


def apply_url_rules(
    pages: DataFrame, mined_rules: DataFrame, host_rules: Sequence[HostRule] = ()
) -> DataFrame:
    """Return (page_id, host, path, rule, verdict, matched_tokens, confidence) for each (page_id, url) row.

    The longest matching host rule takes precedence and is reported in ``rule``; ties resolve to block. If no host rule
    matches, the URL is blocked if it matches a mined rule, and the highest-confidence match is reported. A URL that is
    null or has no "://" has an empty host and path and is allowed. Rows with null or duplicate IDs are evaluated
    independently, and long URLs are not truncated.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in host_rules):
        raise ValueError(f"A verdict is {ALLOW!r} or {BLOCK!r}.")
    host, path, _ = split_url("url")
    parsed_urls = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    urls_with_host_rule = _with_row_id(
        parsed_urls.withColumn("listed", _longest_host_rule(host_rules))
    )
    unmatched_urls = urls_with_host_rule.filter(col("listed").isNull()).select(
        "row", tokenize_url("url").alias("tokens")
    )
    best_matches = (
        _match_rules(unmatched_urls, mined_rules)
        .groupBy("row")
        .agg(F.max(struct("confidence", "antecedent")).alias("best"))
    )
    return urls_with_host_rule.join(best_matches, "row", "left").select(
        "page_id",
        "host",
        "path",
        col("listed.name").alias("rule"),
        coalesce(
            "listed.verdict", when(col("best").isNull(), ALLOW).otherwise(BLOCK)
        ).alias("verdict"),
        col("best.antecedent").alias("matched_tokens"),
        "best.confidence",
    )

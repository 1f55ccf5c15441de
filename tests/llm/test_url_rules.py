"""Tests for URL rule mining and filtering. All URLs are synthetic."""

import itertools
import random

import pytest

from tallyframe.llm.jobs import HOST_RULES
from tallyframe.llm.url_rules import HostRule, apply_url_rules, mine_block_rules
from tallyframe.runtime import create_local_df
from tests.llm.corpus import sort_rows, with_conflicting_columns


def make_labelled_urls_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "url string, blocked boolean")
    )


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "page_id long, url string")
    )


@pytest.fixture(scope="module")
def no_rules(spark):
    return mine_block_rules(make_labelled_urls_df(spark, []))


def generate_spam_urls_and_rules():
    """Generate URLs with noisy labels from three ground-truth rules and mine the expected rules by brute force."""
    rng = random.Random(7)
    terms = ["free", "prize", "casino", "news", "win", "now", "cheap"]
    baskets = [set(rng.sample(terms, rng.randint(1, 4))) for _ in range(600)]
    spam_rules = [{"casino"}, {"free", "prize"}, {"win", "now", "cheap"}]
    blocked = [
        any(rule <= basket for rule in spam_rules) != (rng.random() < 0.03)
        for basket in baskets
    ]
    rows = [
        (f"http://site{i}/{'-'.join(basket)}", label)
        for i, (basket, label) in enumerate(zip(baskets, blocked))
    ]

    expected = {}
    for rule in (
        frozenset(itemset)
        for size in range(1, 5)
        for itemset in itertools.combinations(terms, size)
    ):
        labels = [label for basket, label in zip(baskets, blocked) if rule <= basket]
        if sum(labels) >= max(5, 0.8 * len(labels)) and not any(
            existing_rule < rule for existing_rule in expected
        ):
            expected[rule] = (sum(labels) / 600, sum(labels) / len(labels))
    return rows, expected


def index_rules_by_terms(rules_df):
    return {
        frozenset(token.removeprefix("path:") for token in row.antecedent): row[2:]
        for row in rules_df.collect()
    }


def test_mined_rules_match_brute_force_and_block_unseen_urls(spark, either_size):
    rows, expected = generate_spam_urls_and_rules()
    rules_df = mine_block_rules(
        make_labelled_urls_df(
            spark, [*rows, *rows[:50], (None, True), ("http://a/casino", None)]
        )
    )
    assert index_rules_by_terms(rules_df) == expected

    unseen_cases = {
        "http://x.org/Prize/a/FREE": "block",
        "http://x.org/free/news": "allow",
        "http://casino.org/?casino": "allow",
        "http://x.com/casino": "allow",
        f"http://x.org/{'/'.join(map(str, range(20_000)))}/casino": "block",
    }
    verdicts = (
        apply_url_rules(
            make_pages_df(spark, enumerate(unseen_cases)), rules_df, HOST_RULES
        )
        .orderBy("page_id")
        .collect()
    )
    assert [row.verdict for row in verdicts] == list(unseen_cases.values())
    assert verdicts[0].matched_tokens == ["path:free", "path:prize"]


def test_many_shared_tokens_do_not_cause_combinatorial_explosion(spark):
    path = "/".join(f"part{i}" for i in range(200))
    rules_df = mine_block_rules(
        make_labelled_urls_df(spark, [(f"http://s{i}/{path}", True) for i in range(6)])
    )
    assert [len(row.antecedent) for row in rules_df.collect()] == [1] * 200


def test_rules_are_unchanged_when_urls_exceed_tree_token_limit(spark):
    rows, expected = generate_spam_urls_and_rules()
    assert (
        index_rules_by_terms(
            mine_block_rules(make_labelled_urls_df(spark, rows), tree_tokens=3)
        )
        == expected
    )


def test_mines_pair_of_low_confidence_tokens_among_higher_confidence_tokens(spark):
    path = "/".join(f"part{i}" for i in range(60))
    rows = [(f"http://s{i}/{path}/free/prize", True) for i in range(6)]
    rows += [(f"http://t{i}/{path}", False) for i in range(3)]
    rows += [
        (f"http://u{i}/{term}", False) for i in range(20) for term in ("free", "prize")
    ]
    assert index_rules_by_terms(
        mine_block_rules(make_labelled_urls_df(spark, rows))
    ).keys() == {
        frozenset({term, other})
        for term in ("free", "prize")
        for other in ("free", "prize", *path.split("/"))
        if other != term
    }


def test_longest_matching_host_rule_takes_precedence(spark, no_rules):
    cases = {
        "https://A.Example.COM/en/x?u=http://b.net/es/#f": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "http://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "://net/fr/\nx": ("net", "/fr/\nx", "net/fr/", "block"),
        "http://É.net:80/es/": ("É.net:80", "/es/", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [*enumerate(cases), *((None, url) for url in cases), (0, "")]
    actual = apply_url_rules(make_pages_df(spark, rows), no_rules, HOST_RULES).collect()
    assert sort_rows(row[:5] for row in actual) == sort_rows(
        (page_id, *cases[url]) for page_id, url in rows
    )


def test_block_rule_wins_ties_and_empty_input_returns_no_rows(spark, no_rules):
    tied_rules = [HostRule("allow", "a.org"), HostRule("block", "org", "/ab")]
    assert (
        apply_url_rules(
            make_pages_df(spark, [(1, "http://a.org/abc")]), no_rules, tied_rules
        )
        .first()
        .verdict
        == "block"
    )
    assert apply_url_rules(make_pages_df(spark, []), no_rules).count() == 0

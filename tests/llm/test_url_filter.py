"""Tests for URL lists and mined rules against reference implementations and held-out labels. All URLs are synthetic."""

import random
import re
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from riskloom.llm.queries import URL_LIST
from riskloom.llm.url_filter import classify_urls, build_url_list
from riskloom.llm.url_rules import RuleThresholds, mine_rules
from tests.helpers import make_df, to_sorted_tuples
from tests.llm.corpus import CONFLICTING_COLUMNS

LABELLED_URL_SCHEMA = "url string, blocked boolean"
RULE_SCHEMA = "tokens array<string>, confidence double, support double"


def make_pages_df(spark, rows):
    extra_columns = dict.fromkeys(
        [*CONFLICTING_COLUMNS, "host", "path", "tokens", "rule", "entry", "verdict"],
        F.lit("extra"),
    )
    return (
        make_df(spark, "page_id long, url string", rows)
        .repartition(3)
        .withColumns(extra_columns)
    )


def make_labelled_urls(
    rng: random.Random, count: int, noise: float
) -> list[tuple[str, bool]]:
    """Generate URLs labelled as blocked for casino, cheap + pills, or free + films + key. No other token blocks alone."""
    rows = []
    for i in range(count):
        site = rng.choice(["cheap", "free", "daily", "casino"])
        topic = rng.choice(["pills", "films", "news"])
        query = rng.choice(["", "?key=x"])
        is_blocked = f"{site} {topic}{query}".startswith(
            ("casino", "cheap pills", "free films?key")
        )
        url = f"https://{site}.example.{rng.choice(['org', 'net'])}/{topic}/{i}{query}"
        rows.append((url, is_blocked != (rng.random() < noise)))
    return rows


def reference_mine_rules(
    rows: list[tuple[str, bool]], thresholds: RuleThresholds
) -> dict[frozenset, tuple]:
    urls_by_token = defaultdict(set)
    tokens_by_url_set = defaultdict(set)
    blocked_urls = {url for url, is_blocked in rows if is_blocked}
    for url, _ in rows:
        for part_name, part in zip(
            ("host", "path", "query"), re.search("://([^/]*)([^?]*)(.*)", url).groups()
        ):
            for word in re.findall("[a-z0-9]+", part):
                urls_by_token[f"{part_name}:{word}"].add(url)
    min_count = max(thresholds.count, thresholds.support * len(rows))
    for token, urls in urls_by_token.items():
        if len(urls) >= min_count:
            tokens_by_url_set[frozenset(urls)].add(token)

    rules = {}
    for url_sets in (
        url_sets
        for size in range(1, len(tokens_by_url_set) + 1)
        for url_sets in combinations(tokens_by_url_set, size)
    ):
        urls = frozenset.intersection(*url_sets)
        if (hits := len(urls & blocked_urls)) >= min_count and hits / len(
            urls
        ) >= thresholds.confidence:
            rules[frozenset().union(*map(tokens_by_url_set.get, url_sets))] = (
                hits / len(urls),
                hits / len(rows),
            )
    return {
        tokens: metrics
        for tokens, metrics in rules.items()
        if not any(other < tokens for other in rules)
    }


@pytest.mark.parametrize(
    "evidence",
    [RuleThresholds(), RuleThresholds(confidence=0.6, support=0.05)],
    ids=["strict", "loose"],
)
def test_mined_rules_match_brute_force(spark, evidence):
    rows = make_labelled_urls(random.Random(3), 900, noise=0.03)
    ignored_rows = [
        (None, True),
        ("no scheme", True),
        ("https://daily.example.org/", None),
        *rows[:1] * 300,
    ]
    rules = mine_rules(
        make_df(spark, LABELLED_URL_SCHEMA, rows + ignored_rows), evidence=evidence
    ).collect()
    assert {
        frozenset(rule.tokens): (rule.confidence, rule.support) for rule in rules
    } == reference_mine_rules(rows, evidence)
    assert len(rules) > 1


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, -1], ids=["broadcast", "joined"])
def test_mined_rules_classify_unseen_urls_unless_url_list_overrides(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("riskloom.llm.shuffles.MAX_BROADCAST_BYTES", broadcast_bytes)
    rules_df = mine_rules(
        make_df(
            spark,
            LABELLED_URL_SCHEMA,
            make_labelled_urls(random.Random(4), 2000, noise=0.02),
        )
    )
    held_out_rows = make_labelled_urls(random.Random(5), 300, noise=0)
    url_list_df = build_url_list(spark, {"casino.example.org/news/": "allow"})
    classified_rows = (
        classify_urls(
            make_pages_df(spark, enumerate(url for url, _ in held_out_rows)),
            url_list_df,
            rules_df,
        )
        .orderBy("page_id")
        .collect()
    )
    for row, (url, is_blocked) in zip(classified_rows, held_out_rows, strict=True):
        should_block = is_blocked and "casino.example.org/news/" not in url
        assert (row.verdict == "block") == (row.rule_tokens is not None) == should_block


def test_long_common_url_prefix_is_mined_as_one_item(spark):
    prefix = "https://example.org/" + "/".join(f"part{i}" for i in range(300))
    rows = [
        (f"{prefix}/{'bad' if i % 2 else 'good'}/{i}", bool(i % 2)) for i in range(100)
    ]
    assert to_sorted_tuples(mine_rules(make_df(spark, LABELLED_URL_SCHEMA, rows))) == [
        (["path:bad"], 1.0, 0.5)
    ]


def test_longest_matching_entry_takes_precedence(spark):
    long_host = "a." * 100_000 + "net"
    cases = [
        (
            "https://Blog.EXAMPLE.com/en/1?a=/b#c",
            "blog.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "http://www.example.com/en/",
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://m.www.example.com/en/\n#x",
            "m.www.example.com",
            "/en/\n",
            "www.example.com/en/",
            "allow",
        ),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com/en", "example.com", "/en", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("http://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
        ("http://example.com./en/", "example.com.", "/en/", None, "allow"),
        ("x/y?z://NET/es/://com/", "net", "/es/://com/", "net/es/", "block"),
        ("://É.net/fr/", "É.net", "/fr/", "net/fr/", "block"),
        (f"http://{long_host}/fr/", long_host, "/fr/", "net/fr/", "block"),
        ("file:///es/", "", "/es/", None, "allow"),
        *((url, "", "", None, "allow") for url in (None, "", "example.net/es/")),
    ]
    cases_with_ids = [(None, cases[-1]), (0, cases[0]), *enumerate(cases)]
    rows = [(page_id, case[0]) for page_id, case in cases_with_ids]
    classified_df = classify_urls(
        make_pages_df(spark, rows),
        build_url_list(spark, URL_LIST),
        make_df(spark, RULE_SCHEMA, []),
    )
    assert to_sorted_tuples(classified_df) == [
        (page_id, *case[1:], None, None) for page_id, case in cases_with_ids
    ]


def test_handles_tied_and_incomplete_entries(spark):
    entries = [
        ("a.org", "/", "allow"),
        ("org", "/b/", "block"),
        ("B.org", None, "allow"),
        ("b.org", "", "block"),
    ]
    entries += [(None, "/", "block"), ("c.org", "/", None)]
    urls = enumerate(["http://a.org/b/", "http://b.org", "file:///", "http://c.org/"])
    url_list_df = make_df(spark, "host string, path string, verdict string", entries)
    classified_df = classify_urls(
        make_pages_df(spark, urls), url_list_df, make_df(spark, RULE_SCHEMA, [])
    )
    expected = [
        (0, "a.org/", "allow"),
        (1, "b.org", "block"),
        (2, None, "allow"),
        (3, None, "allow"),
    ]
    assert to_sorted_tuples(classified_df, "page_id", "entry", "verdict") == expected


def test_handles_empty_inputs_and_plan_has_no_python_udfs(spark, capsys):
    rules_df = mine_rules(make_df(spark, LABELLED_URL_SCHEMA, []))
    url_list_df = build_url_list(spark, {})
    assert (
        rules_df.isEmpty()
        and classify_urls(make_pages_df(spark, []), url_list_df, rules_df).isEmpty()
    )
    classified_df = classify_urls(
        spark.range(1).selectExpr("id AS page_id", "'http://a.org/' || id AS url"),
        url_list_df,
        rules_df,
    )
    classified_df.explain()
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", capsys.readouterr().out
    )
    assert to_sorted_tuples(classified_df, "verdict") == [("allow",)]

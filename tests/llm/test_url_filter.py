"""Tests for URL filtering and the Bloom filter cascade. All URLs are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from leanseason.llm import bloom_cascade
from leanseason.llm.settings import URL_RULES
from leanseason.llm.url_filter import classify_urls
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import get_executed_plan, table


def apply_url_rules(spark, urls, rules):
    pages_df = table(spark, [(url,) for url in urls], url=pa.string())
    rules_df = table(
        spark, rules, verdict=pa.string(), name=pa.string(), path=pa.string()
    )
    return classify_urls(pages_df, rules_df.withColumn("host", col("name")))


def test_applies_longest_matching_rule_with_keyword_fallback(spark):
    expected = [
        (
            "https://A.Example.ORG/es/1?x#y",
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "https://example.org/en/15",
            "example.org",
            "/en/15",
            "example.org/en/1",
            "block",
        ),
        ("https://example.org/EN/15", "example.org", "/EN/15", "org/", "allow"),
        ("https://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
        ("https://example.org/es", "example.org", "/es", "org/", "allow"),
        ("https://example.org?/es/", "example.org", "", None, "allow"),
        ("https://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
        ("ftp://com/de/a://b\nc", "com", "/de/a://b\nc", "com/de/", "block"),
        (
            "http://casino.example.com/fr/",
            "casino.example.com",
            "/fr/",
            "com/fr/",
            "allow",
        ),
        (
            "http://top-casino7.example.net/",
            "top-casino7.example.net",
            "/",
            None,
            "block",
        ),
        (
            "http://roads.example.net/casino",
            "roads.example.net",
            "/casino",
            None,
            "allow",
        ),
        ("http://É.example.net#/x", "É.example.net", "", None, "allow"),
        (
            f"http://example.com/de/{'x' * 100_000}",
            "example.com",
            f"/de/{'x' * 100_000}",
            "com/de/",
            "block",
        ),
        ("file:///es/", "", "/es/", None, "allow"),
        *((url, "", "", None, "allow") for url in ("example.org/es/", "", None, None)),
    ]
    verdicts_df = apply_url_rules(spark, [row[0] for row in expected], URL_RULES)
    assert_same_rows(
        collect_rows(verdicts_df, "url", "host", "path", "rule", "verdict"), expected
    )
    assert not any(
        operator in get_executed_plan(verdicts_df)
        for operator in ("Join", "Exchange", "Python", "Arrow")
    )


def test_matches_linear_search_with_tied_and_invalid_rules(spark):
    rng = random.Random(1)

    def generate_host_and_path(max_labels):
        host = ".".join(rng.choices("abc", k=rng.randint(1, max_labels)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 5)))

    rules = [
        (rng.choice(("allow", "block")), *generate_host_and_path(3)) for _ in range(300)
    ] + [("block", "c.c", "")]
    invalid_rules = [
        (None, "a", "/"),
        ("maybe", "a", "/"),
        ("block", None, "/"),
        ("block", "a/x", "/"),
        ("block", "a.", "b"),
    ]
    expected = []
    for host, path in (generate_host_and_path(4) for _ in range(1500)):
        host_rules = [rule for rule in rules if f".{host}".endswith(f".{rule[1]}")]
        matches = [
            (len(h + p), len(h), verdict, h + p)
            for verdict, h, p in host_rules
            if path.startswith(p)
        ]
        *_, verdict, rule = max(matches, default=("allow", None))
        expected.append((f"http://{host}{path}", rule, verdict))
    verdicts_df = apply_url_rules(
        spark,
        [row[0] for row in expected],
        [*rules[:-1], ("block", "C.c", None), *invalid_rules],
    )
    assert_same_rows(collect_rows(verdicts_df, "url", "rule", "verdict"), expected)


def test_handles_empty_pages_and_empty_rules(spark):
    assert apply_url_rules(spark, [], URL_RULES).count() == 0
    assert collect_rows(
        apply_url_rules(spark, ["http://example.org/"], []), "rule", "verdict"
    ) == [(None, "allow")]


def test_cascade_corrects_all_first_level_false_positives(spark):
    universe_df = spark.range(20_000).selectExpr(
        "string(id) AS key", "id % 7 = 0 AS listed"
    )
    cascade = bloom_cascade.build_cascade(
        universe_df.filter("listed"), universe_df, error_rate=1 / 16
    )
    assert len(cascade.levels) >= 4
    assert (
        universe_df.filter(
            cascade.levels[0].contains(col("key")) != col("listed")
        ).count()
        > 100
    )
    assert (
        universe_df.filter(cascade.contains(col("key")) != col("listed")).count() == 0
    )


def test_million_key_cascade_is_exact_and_uses_under_two_bytes_per_key(spark):
    universe_df = spark.range(3_000_000).selectExpr(
        "concat('host', id, '.example.org') AS key", "id % 3 = 0 AS listed"
    )
    cascade = bloom_cascade.build_cascade(universe_df.filter("listed"), universe_df)
    assert (
        len(cascade.levels) >= 4
        and 8 * sum(len(level.words) for level in cascade.levels) < 2_000_000
    )
    assert (
        universe_df.filter(cascade.contains(col("key")) != col("listed")).count() == 0
    )


def test_rejects_cascade_too_large_to_send_to_every_task(spark, monkeypatch):
    monkeypatch.setattr(bloom_cascade, "MOST_BITS", 1000)
    keys_df = spark.range(500).selectExpr("string(id) AS key")
    with pytest.raises(ValueError, match="several parts"):
        bloom_cascade.build_cascade(keys_df, keys_df)

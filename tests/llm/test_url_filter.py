"""Tests for URL rule matching against a brute-force reference. All hosts are synthetic."""

from __future__ import annotations

import random
import re

import pytest

from tests.llm.support import collect, documents
from tests.support import assert_same_rows, physical_plan
from treadline.llm.url_filter import apply_url_rules, build_rule_table

ALLOWED = ["com/", "www.example.com/en/"]
BLOCKED = ["example.com/en/", "net/es/"]


def collect_url_verdicts(
    spark, urls, allow=ALLOWED, block=BLOCKED, **options
) -> list[tuple]:
    pages_df = documents(spark, [(1, url) for url in urls])
    result = apply_url_rules(
        pages_df, build_rule_table(spark, allow, block), "text", **options
    )
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop|Cartesian", physical_plan(result)
    )
    return collect(result, "text", "host", "path", "rule", "verdict")


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = [
        (
            "https://WWW.Example.com/en/a?x=/#y",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://a.b.c.d.e.example.com/en/",
            "a.b.c.d.e.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com/en", "example.com", "/en", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        (
            "http://É.net/es/http://x.com/",
            "É.net",
            "/es/http://x.com/",
            "net/es/",
            "block",
        ),
        ("http://x.net:80/es/", "x.net:80", "/es/", None, "allow"),
        (
            "://net/es/" + "a/" * 100_000,
            "net",
            "/es/" + "a/" * 100_000,
            "net/es/",
            "block",
        ),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        *[(None, "", "", None, "allow")] * 2,
    ]
    assert_same_rows(
        collect_url_verdicts(spark, [row[0] for row in expected]), expected
    )


@pytest.mark.parametrize("prefix_bytes", [1, 4])
def test_random_rules_match_brute_force_even_if_hash_prefixes_collide(
    spark, prefix_bytes
):
    rng = random.Random(0)

    def random_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, 4)))
        return host, ("/" + "".join(rng.choices("xy/", k=5)))[: rng.randrange(7)]

    rules = [
        (*random_host_and_path(), rng.choice(["allow", "block"])) for _ in range(300)
    ]
    expected = []
    for host, path in (random_host_and_path() for _ in range(1500)):
        matches = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best = max(
            matches,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2] == "block"),
            default=None,
        )
        decision = (best[0] + best[1], best[2]) if best else (None, "block")
        expected.append((f"http://{host}{path}", host, path, *decision))
    allow, block = (
        [host + path for host, path, verdict in rules if verdict == kind]
        for kind in ("allow", "block")
    )
    urls = [row[0] for row in expected]
    assert_same_rows(
        collect_url_verdicts(
            spark, urls, allow, block, default="block", prefix_bytes=prefix_bytes
        ),
        expected,
    )


def test_empty_input_and_empty_rules(spark):
    assert collect_url_verdicts(spark, []) == []
    assert collect_url_verdicts(spark, ["http://a.com/"], [], []) == [
        ("http://a.com/", "a.com", "/", None, "allow")
    ]


def test_output_columns_overwrite_input_columns_with_same_name(spark):
    pages_df = spark.sql("SELECT 'old' AS Verdict, 'http://x.net/es/' AS url")
    result = apply_url_rules(pages_df, build_rule_table(spark, block=BLOCKED))
    assert (
        result.columns == ["url", "host", "path", "rule", "verdict"]
        and result.first().verdict == "block"
    )


def test_rejects_unknown_verdict(spark):
    with pytest.raises(ValueError, match="1 rules"):
        apply_url_rules(
            documents(spark),
            spark.sql("SELECT 'com/' AS rule, 'maybe' AS verdict"),
            "text",
        )

"""Tests for site rules and the URL term blocklist. All URLs here are made up."""

import re

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from footcast.llm.queries import SITE_RULES
from footcast.llm.url_filter import (
    DEFAULT_BLOCKLIST,
    SiteRule,
    TermBlocklist,
    classify_urls,
)
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "url, strict, soft, verdict",
    [
        ("http://best-CASINO.test/", 1, 0, "block"),
        ("http://casino24.test/", 1, 0, "block"),
        ("http://a.test/%63asino", 1, 0, "block"),
        ("http://specialist.essex.test/alphabet", 0, 0, "allow"),
        ("http://a.test/écasino", 0, 0, "allow"),
        ("http://adult.test/adult/adult-education", 0, 1, "allow"),
        ("http://cheap-pills.test/", 0, 2, "block"),
        ("http://farm.test/free-range", 0, 2, "allow"),
        ("", 0, 0, "allow"),
    ],
)
def test_default_blocklist_hits_and_verdicts(url, strict, soft, verdict):
    actual = pa.table(DEFAULT_BLOCKLIST.judge(pa.array([url]))).to_pylist()[0]
    assert (actual["strict_hits"], actual["soft_hits"], actual["verdict"]) == (
        strict,
        soft,
        verdict,
    )


@given(st.text("ab-1", max_size=30))
def test_overlapping_terms_match_regex_reference(url):
    weights = {"a": 1.0, "ab": 2.0, "bab": 4.0, "a-b": 8.0}
    expected = sum(
        w for term, w in weights.items() if re.search(f"(?<![ab]){term}(?![ab])", url)
    )
    assert TermBlocklist((), weights).judge(pa.array([url]))["soft_weight"] == [
        expected
    ]


def test_empty_blocklist_allows_all_urls():
    assert TermBlocklist((), {}).judge(pa.array(["http://casino.test"]))["verdict"] == [
        "allow"
    ]


def test_longest_matching_rule_overrides_shorter_rules_and_blocklist(spark):
    long_path = "/" + "p" * 200_000 + "/xxx"
    expected = [
        ("https://Casino.COM/x?y#z", "casino.com", "/x", "com/", "allow"),
        (
            "http://m.example.com/en/1",
            "m.example.com",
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
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://a.net/ES/", "a.net", "/ES/", None, "allow"),
        ("ftp://net/fr/a://b", "net", "/fr/a://b", "net/fr/", "block"),
        ("http://casino.com?/", "casino.com", "", None, "block"),
        ("http://É.org#/\n", "É.org", "", None, "allow"),
        (f"http://a.org{long_path}", "a.org", long_path, None, "block"),
        ("casino.com/en/", "", "", None, "block"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = spark.createDataFrame([row[:1] for row in expected], "url string")
    pages = pages.withColumns({"verdict": lit(1), "HOST": lit(1), "a.b": lit(1)})
    classified_df = classify_urls(pages, SITE_RULES)
    assert_same_rows(
        classified_df.select("url", "host", "path", "rule", "verdict"), expected
    )
    assert "a.b" in classified_df.columns
    assert classify_urls(pages.limit(0)).collect() == []


def test_rejects_rule_with_unknown_verdict(spark):
    with pytest.raises(ValueError, match="verdict"):
        classify_urls(spark.range(1), [SiteRule("deny", "com", "/")])

"""Tests for URL rules, canonicalization and the Bloom filter. All URLs are synthetic."""

import pytest
from pyspark.sql.functions import col, lit

from barloom.llm.urls import BlockedBloomFilter, UrlRule, canonical_url, classify_urls
from tests.llm.corpus import assert_rows

RULES = [
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("allow", "tie.test", "/"),
    UrlRule("block", "tie.test", "/"),
]

VERDICT_CASES = [
    (
        "http://A.Example.ORG/es/1?x#y",
        "a.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    ("http://example.org/ES/1", "example.org", "/ES/1", "org/", "allow"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://example.org?/es/", "example.org", "", None, "allow"),
    ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
    ("http://example.org/listed", "example.org", "/listed", "org/", "allow"),
    ("x://É.test/a\n://b", "É.test", "/a\n://b", None, "allow"),
    ("http://tie.test/", "tie.test", "/", "tie.test/", "block"),
    ("https://WWW.bad.test/a/?utm_source=x", "www.bad.test", "/a/", None, "block"),
    ("https://WWW.bad.test/a/?utm_source=x", "www.bad.test", "/a/", None, "block"),
    ("http://bad.test/a?page=2", "bad.test", "/a", None, "allow"),
    (
        "http://long.test/" + "a/" * 100_000,
        "long.test",
        "/" + "a/" * 100_000,
        None,
        "allow",
    ),
    ("bad.test/a", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def make_urls_df(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


def make_numbered_urls_df(spark, end, step=1):
    return spark.range(0, end, step, 3).selectExpr(
        "id", "'http://site.test/' || id AS url"
    )


def test_applies_longest_matching_rule_before_blocklist(spark):
    conflicting_columns = {
        name: lit("mine") for name in ("host", "block", "words", "page", "fit")
    }
    pages_df = make_urls_df(spark, [row[0] for row in VERDICT_CASES]).withColumns(
        conflicting_columns
    )
    blocklist_df = make_urls_df(
        spark, ["http://bad.test/a"] * 2 + ["http://example.org/listed", "", None]
    )
    classified_df = classify_urls(pages_df, blocklist_df, RULES)
    columns = ["url", "host", "path", "rule", "verdict", "block", "page"]
    assert_rows(
        classified_df.select(*columns),
        [(*row, "mine", "mine") for row in VERDICT_CASES],
    )


def test_equivalent_urls_have_same_canonical_form(spark):
    url_variants = [
        "http://site.test/a/b?x=1&y=2",
        "HTTPS://user@WWW.Site.Test:443//a/b/?y=2&gclid=9&&x=1#part",
        "http://site.test./a/b?utm_medium=mail&x=1&y=2",
    ]
    canonical_df = make_urls_df(spark, url_variants).select(canonical_url(col("url")))
    assert_rows(canonical_df, [("site.test/a/b?x=1&y=2",)] * 3)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BlockedBloomFilter.of(
        make_numbered_urls_df(spark, 50_000, 10).select("url"), 16, 1 << 20
    )
    candidates_df = bloom.probe(make_numbered_urls_df(spark, 50_000), "url").filter(
        "possible"
    )
    true_positives, false_positives = candidates_df.selectExpr(
        "count_if(id % 10 = 0)", "count_if(id % 10 > 0)"
    ).first()
    assert true_positives == 5_000 and 0 < false_positives < 200


def test_join_removes_false_positives_from_saturated_bloom_filter(spark):
    classified_df = classify_urls(
        make_numbered_urls_df(spark, 3_000),
        make_numbered_urls_df(spark, 3_000, 3),
        max_blocks=1,
    )
    assert_rows(
        classified_df.filter("verdict = 'block'").select("id"),
        [(n,) for n in range(0, 3_000, 3)],
    )


@pytest.mark.parametrize(("pages", "listed"), [(0, 2), (2, 0)])
def test_handles_empty_pages_or_blocklist(spark, pages, listed):
    classified_df = classify_urls(
        make_numbered_urls_df(spark, pages), make_numbered_urls_df(spark, listed)
    )
    assert_rows(classified_df.select("verdict"), [("allow",)] * pages)

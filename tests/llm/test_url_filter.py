"""Tests for URL filter rules and alias resolution. All URLs and pages are synthetic."""

import re
from urllib.parse import urljoin

import pytest
from pyspark.sql.functions import col, lit

from hopstrata.llm import url_filter
from hopstrata.llm.queries import URL_RULES, url_verdicts
from hopstrata.llm.tables import PAGES
from hopstrata.llm.url_filter import classify_urls, build_rule_table
from hopstrata.llm.urls import extract_declared_targets, resolve_url
from hopstrata.session import create_local_dataframe
from tests.llm.support import (
    PYTHON_UDF_PATTERN,
    load_sample_rows,
    with_clashing_columns,
    write_corpus,
)
from tests.support import assert_same_rows, physical_plan, capture_plans, collect_tuples

EDGE_CASE_URLS = [
    *(None, "", "example.net/x", "://", "x://NET/", "http://a.net?/", "http://planet/"),
    *(
        "http://WWW.Example.NET/en/",
        "http://example.net/EN/",
        "http://notexample.net/en/x",
    ),
    *(
        "http://example.net:80/",
        "http://É.org/fr/a#b?c",
        "a?u=http://b.org/fr/://c.net/",
    ),
    *(
        "http://example.com/de",
        "http://.example.com/de/\n",
        f"http://{'a.' * 20_000}net/",
    ),
]


def expected_filter_result(page):
    match = re.search(r"://([^/?#]*)([^?#]*)", page["url"] or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        (domain + prefix, action)
        for action, domain, prefix in URL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return (
        page["page_id"],
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")),
    )


def make_canonical_link(url):
    return f'<link rel="canonical" href="{url}">'


@pytest.mark.parametrize("kind", ["sample", "odd", "empty"])
def test_applies_longest_matching_rule_without_python_udfs(spark, tmp_path, kind):
    edge_case_pages = [
        {"page_id": i or None, "url": url} for i, url in enumerate(EDGE_CASE_URLS)
    ] * 2
    pages = {
        "sample": load_sample_rows(PAGES, "sf0.01"),
        "odd": edge_case_pages,
        "empty": [],
    }[kind]
    with capture_plans() as plans:
        result_df = url_verdicts(spark, write_corpus(tmp_path, {PAGES: pages}))
    assert not re.search(
        PYTHON_UDF_PATTERN, "".join([*plans, physical_plan(result_df)])
    )
    assert_same_rows(
        result_df.drop("alias_rule"), list(map(expected_filter_result, pages))
    )


def test_resolve_url_matches_urljoin(spark):
    base_urls = [
        "http://a.example/b/c/d?q#f",
        "https://a.example",
        "http://a.example/b/",
    ]
    references = [
        "g",
        "./g/",
        "../g?x/../y",
        "../../../g",
        "..",
        ".",
        "/g",
        "//h.example/i",
        "?y",
        "#s",
        "ftp://z/",
    ]
    pairs = [
        (base_url, reference) for base_url in base_urls for reference in references
    ]
    resolved_df = create_local_dataframe(spark, pairs, "a string, b string").select(
        resolve_url(col("a"), col("b"))
    )
    assert collect_tuples(resolved_df) == [(urljoin(*pair),) for pair in pairs]


def test_extracts_targets_only_from_active_canonical_and_refresh_tags(spark):
    html = (
        f"<!-- {make_canonical_link('/commented')} --><script>'{make_canonical_link('/scripted')}'</script>"
        '<link rel="stylesheet" href="/style"><meta name="x" content="0; url=/named">'
        "<LINK HREF='/a?x=1&amp;y=2' REL=canonical /><meta http-equiv=refresh content='30'>"
        """<meta content="0; URL='b'" http-equiv="Refresh"><!-- never closed"""
        + make_canonical_link("/late")
    )
    targets_df = spark.range(1).select(
        extract_declared_targets(lit("http://h.example/d/"), lit(html))
    )
    assert collect_tuples(targets_df) == [
        (["http://h.example/a?x=1&y=2", "http://h.example/d/b"],)
    ]


def test_block_rules_propagate_to_aliases_unless_one_is_allowed(
    spark, any_size, request, monkeypatch
):
    if "large" in request.node.name:
        monkeypatch.setattr(url_filter, "MAX_BROADCAST_RULE_BYTES", 0)
    blocked_by_alias = {
        "http://a.example/1": make_canonical_link("2"),
        "http://a.example/2": '<meta http-equiv="refresh" content="0;url=//uncrawled.net/x">',
        "https://A.example/1?utm_source=feed#top": None,
        "http://target.example/": None,
        "http://short.example/z": None,
        **{
            f"http://mirror.example/{n}": make_canonical_link("http://a.example/1")
            for n in range(30)
        },
    }
    allowed = {
        "http://a.example/1?page=2": None,
        "http://both.example/": make_canonical_link("http://b.net/")
        + make_canonical_link("http://b.org/fr/"),
        "http://loop.example/": make_canonical_link("/"),
        "no address": make_canonical_link("http://b.net/"),
    }
    blocked_by_rule = {
        "http://c.net/": make_canonical_link("http://target.example"),
        "http://b.net/": None,
    }
    pages_df = create_local_dataframe(
        spark,
        (blocked_by_alias | allowed | blocked_by_rule).items(),
        "url string, html string",
    )
    redirects = [
        ("http://short.example/z", "http://hop.example/"),
        ("http://hop.example/", "http://d.net/"),
    ]
    redirects_df = create_local_dataframe(
        spark, [*redirects, (None, "http://d.net/")], "url string, target string"
    )
    input_df = with_clashing_columns(pages_df.withColumn("page_id", col("url")))
    assert_same_rows(
        classify_urls(input_df, build_rule_table(spark, URL_RULES), redirects_df).drop(
            "host", "path"
        ),
        [(url, None, "block", "net/") for url in blocked_by_alias]
        + [(url, None, "allow", None) for url in allowed]
        + [(url, "net/", "block", None) for url in blocked_by_rule],
    )

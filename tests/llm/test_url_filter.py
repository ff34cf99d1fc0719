"""Tests for URL filtering. All URLs in this module are synthetic."""

from urllib.parse import urljoin

import pytest
from pyspark.sql.functions import col, lit

from shelfwise.llm import queries
from shelfwise.llm.url_filter import normalize_url, filter_urls, resolve_url
from tests.llm.corpus import sample_rows, write_table
from tests.support import assert_same_rows, create_df, ordered_rows, rows

PAGES = "page_id long, url string, html string"
RULES = "action string, host string, path string"


def html_with_canonical_link(target: str) -> str:
    return f'<html><head><link href="{target}" rel="canonical"></head></html>'


def reference_verdict(url: str | None) -> tuple:
    host_and_path = (url or "").partition("://")[2].split("?")[0].split("#")[0]
    host, slash, path = host_and_path.partition("/")
    host, path = host.encode().lower().decode(), slash + path
    matching_rules = [
        (suffix + prefix, action)
        for action, suffix, prefix in queries.URL_RULES
        if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")),
    )


def test_longest_matching_rule_takes_precedence(spark, tmp_path):
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "http://org",
        "x://ORG/",
        "http://É.com/de/",
    ]
    urls += ["http://A.Example.ORG/es/?a#b"]
    urls += [
        "http://notexample.org/es/",
        "http://example.org/en/1x",
        "http://example.org/ES/",
        "http://a.com?/de/",
    ]
    urls += [
        "http://a.com:8/de/",
        "a?b://com/fr/c://d",
        "http://.com/de/\n/",
        "http://" + "a." * 20_000 + "com/de/",
    ]
    pages = [
        *sample_rows("pages", "page_id", "url", "html"),
        *((None, url, None) for url in urls * 2),
    ]
    report_df = queries.url_report(spark, write_table(tmp_path, "pages", PAGES, pages))
    assert_same_rows(
        (row[:5] for row in rows(report_df)),
        ((page_id, *reference_verdict(url)) for page_id, url, _ in pages),
    )


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark):
    rules = [
        ("block", "Bad.test", "/"),
        ("allow", "good.test", "/"),
        ("block", "good.test", "/"),
        ("block", None, "/"),
    ]
    ignored_html = f"<!-- {html_with_canonical_link('//bad.test/x')} --><script>'{html_with_canonical_link('//bad.test/x')}'</script>"
    expected = {
        (
            "http://bad.test/a",
            html_with_canonical_link("http://mirror.test/a"),
        ): "block",
        ("https://www.mirror.test/a/?utm_source=x#top", None): "block",
        (
            "http://mirror.test/b/c",
            "x" * 300_000 + html_with_canonical_link("../a"),
        ): "block",
        (
            "http://jump.test/",
            "<META HTTP-EQUIV=Refresh CONTENT=\"0; URL='//bad.test/uncrawled'\">",
        ): "block",
        ("http://hop.test/40", ""): "block",
        ("http://good.test/a", html_with_canonical_link("http://bad.test/a")): "allow",
        ("http://mirror.test/a?page=2", None): "allow",
        ("http://loop.test/1", html_with_canonical_link("/2")): "allow",
        ("http://loop.test/2", html_with_canonical_link("1")): "allow",
        (
            "http://quiet.test/",
            ignored_html
            + '<link rel="icon" href="//bad.test/x"><a href="//bad.test/x">',
        ): "allow",
        (None, html_with_canonical_link("http://bad.test/a")): "allow",
    }
    redirect_chain = [(f"http://hop.test/{n + 1}", f"/{n}") for n in range(40)]
    redirects_df = create_df(
        spark,
        "url string, target string",
        [*redirect_chain, ("http://hop.test/0", "//bad.test/"), (None, None)],
    )
    pages_df = create_df(spark, PAGES, [(n, *page) for n, page in enumerate(expected)])
    conflicting_columns_df = pages_df.withColumns(
        dict.fromkeys(["host", "path", "rule", "verdict", "address", "targets"], lit(0))
    )
    actual = rows(
        filter_urls(
            conflicting_columns_df, create_df(spark, RULES, rules * 2), redirects_df
        )
    )
    assert [row[4] for row in actual] == list(expected.values())
    assert actual[2][3:] == (None, "block", "bad.test/a", "http://bad.test/a")


def test_resolve_url_matches_urljoin(spark):
    base_urls = ["https://a.test/b/c/d?q#f", "http://a.test"]
    links = [
        "x",
        "./x/",
        "../x?y#z",
        "../../../../x",
        "/x/../y",
        "//o.test/p",
        "?r",
        "http://o.test/",
        "/",
    ]
    pairs = [(base, link) for base in base_urls for link in links]
    resolved_df = create_df(spark, "base string, link string", pairs).select(
        resolve_url(col("link"), col("base"))
    )
    assert ordered_rows(resolved_df) == [(urljoin(base, link),) for base, link in pairs]


def test_equivalent_urls_normalize_to_same_value(spark):
    urls = [
        "HTTP://WWW.A.test:80/p/?utm_medium=m&id=1#x",
        "https://a.test/p?id=1&gclid=2",
        "mailto:x",
        None,
    ]
    normalized_df = create_df(spark, "url string", zip(urls)).select(
        normalize_url(col("url"))
    )
    assert ordered_rows(normalized_df) == [("a.test/p?id=1",)] * 2 + [(None,)] * 2


def test_accepts_empty_input_and_rejects_unknown_actions(spark):
    assert (
        rows(filter_urls(create_df(spark, PAGES, []), create_df(spark, RULES, [])))
        == []
    )
    with pytest.raises(Exception, match="must allow or block"):
        filter_urls(
            create_df(spark, PAGES, []),
            create_df(spark, RULES, [("deny", "a.test", "/")]),
        )

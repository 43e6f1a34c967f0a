"""Tests for URL rules against hand-computed results, and for the template tree on held-out URLs. All URLs are synthetic."""

import pytest

from milepost.llm.queries import URL_RULES
from milepost.llm.url_filter import TreeSettings, UrlRule, filter_urls
from tests.llm.support import make_documents_df
from tests.support import assert_rows

PAGES = "page_id bigint, url string"
LABELLED = "url string, bad boolean"


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "http://a.NET/x?y#z": ("a.net", "/x", "net/", "block"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://a.net?/x": ("a.net", "", None, "allow"),
        "http://planet/x": ("planet", "/x", None, "allow"),
        "http://a.net:80/x": ("a.net:80", "/x", None, "allow"),
        "https://m.Example.net/en/1#/de/": (
            "m.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "https://myexample.net/en/1": ("myexample.net", "/en/1", "net/", "block"),
        "https://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
        "://É.example.com/de/\nhttp://b.org": (
            "É.example.com",
            "/de/\nhttp://b.org",
            "example.com/de/",
            "block",
        ),
        "http://x.org/fr/": ("x.org", "/fr/", "x.org/f", "block"),
        "http://y.org/fr/": ("y.org", "/fr/", "org/fr/", "allow"),
        "http://deep" + "/a1" * 5000: ("deep", "/a1" * 5000, None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [*enumerate(cases), (0, "http://a.NET/x?y#z"), (None, None)]
    rules = [*URL_RULES, UrlRule("x.org", "/f", allow=False)]
    pages_df = make_documents_df(spark, rows, PAGES)
    labelled_df = make_documents_df(spark, [], LABELLED)
    result_df = filter_urls(pages_df, labelled_df, rules, TreeSettings(max_depth=2))
    assert_rows(
        result_df.drop("template", "purity"),
        [(page_id, *cases[url]) for page_id, url in rows],
    )


def test_templates_generalise_to_unlabelled_urls(spark):
    labelled_rows = [
        (f"http://site/{lang}/news/{n}.html", n % 10 == 0)
        for lang in ("en", "fr", "de")
        for n in range(30)
    ]
    labelled_rows += [
        (f"http://site/{lang}/ads/{n:012x}a", n % 10 > 0)
        for lang in ("en", "fr", "de")
        for n in range(10)
    ]
    labelled_rows += [(f"http://farm/{'x' * n}", True) for n in range(1, 20)]
    labelled_rows += [
        ("http://once/a/b/c", True),
        ("http://site/en/news/1.html", None),
        (None, False),
    ]
    expected = {
        "http://site/es/news/777.html": ("allow", "/*/news/{n}.html"),
        "http://site/es/ads/0123456789abcdef": ("block", "/*/ads/{id}"),
        "http://farm/new": ("block", "/*"),
        "http://once/a/b/c": ("allow", "/a/b/c"),
        "http://other/en/ads/7": ("allow", "/en/ads/{n}"),
    }
    pages_df = make_documents_df(spark, list(enumerate(expected)), PAGES)
    actual = sorted(
        filter_urls(
            pages_df, make_documents_df(spark, labelled_rows, LABELLED)
        ).collect()
    )
    assert [(row.verdict, row.template) for row in actual] == list(expected.values())
    prior_bad_rate = (9 + 27 + 19 + 1) / (141 + 5)
    smoothed_rates = [
        (19 + 5 * prior_bad_rate) / 24,
        (1 + 5 * prior_bad_rate) / 6,
        prior_bad_rate,
    ]
    assert [row.purity for row in actual[2:]] == pytest.approx(smoothed_rates)


@pytest.mark.parametrize("depth", [8, 1000])
def test_blocks_bad_subtree_at_any_depth(spark, depth):
    prefix = "/a" * depth
    labelled_rows = [
        (f"http://site{prefix}/{segment}/{n}", segment == "ads")
        for segment in ("ads", "news")
        for n in range(20)
    ]
    expected = {
        f"http://site{prefix}/ads/77": ("block", f"{prefix}/ads/{{n}}"),
        f"http://site{prefix}/news/77": ("allow", f"{prefix}/news/{{n}}"),
        f"http://site{prefix}": ("allow", prefix),
        f"http://other{prefix}/x/end": ("allow", f"{prefix}/*/end"),
        f"http://other{prefix}/y/end": ("allow", f"{prefix}/*/end"),
    }
    pages_df = make_documents_df(spark, list(enumerate(expected)), PAGES)
    actual = sorted(
        filter_urls(
            pages_df, make_documents_df(spark, labelled_rows, LABELLED)
        ).collect()
    )
    assert [(row.verdict, row.template) for row in actual] == list(expected.values())


def test_empty_input(spark):
    assert filter_urls(
        make_documents_df(spark, [], PAGES),
        make_documents_df(spark, [], LABELLED),
        URL_RULES,
    ).isEmpty()

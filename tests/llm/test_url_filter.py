"""Tests for URL filtering. All sites are fictional."""

from __future__ import annotations

import pytest

from dockwatch.llm.reports import URL_RULES, url_verdicts
from dockwatch.llm.url_filter import (
    TreeOptions,
    fit_template_tree,
    classify_urls,
    label_by_content,
)
from tests.llm.support import with_conflicting_columns
from tests.support import create_df, sort_rows, rows_of


def labelled(spark, rows):
    return create_df(spark, rows, "url string, bad boolean")


def create_urls_df(spark, urls):
    return create_df(spark, [(url,) for url in urls], "url string")


def make_slug(number):
    return "".join(chr(ord("g") + int(digit)) for digit in str(number))


def test_parses_urls_and_applies_longest_rule_without_training_data(spark):
    cases = [
        (
            "http://A.Example.NET/en/x?q=/de/",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/x", "example.net", "/EN/x", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("://net/#/en/", "net", "/", "net/", "block"),
        ("http://example.net?/", "example.net", "", None, "allow"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        ("http://Éthernet/a\nb://c", "Éthernet", "/a\nb://c", None, "allow"),
        ("x/y://example.com/de/", "example.com", "/de/", "example.com/de/", "block"),
        ("http://example.com/de", "example.com", "/de", None, "allow"),
        (
            "http://a.org/fr" + "/a" * 9999,
            "a.org",
            "/fr" + "/a" * 9999,
            "org/fr/",
            "allow",
        ),
        *[(url, "", "", None, "allow") for url in (None, None, "", "example.net/")],
    ]
    pages = with_conflicting_columns(
        create_urls_df(spark, [case[0] for case in cases]), "host", "shape", "page"
    )
    classified_df = classify_urls(
        pages, fit_template_tree(labelled(spark, [])), URL_RULES
    )
    assert rows_of(
        classified_df["url", "host", "path", "rule", "verdict"]
    ) == sort_rows(cases)
    assert classified_df.columns[:4] == ["url", "shape", "page", "odd.`name"]


def test_templates_generalise_to_unseen_urls(like_a_cluster):
    rows = [
        (f"http://a.org/{make_slug(n % 9)}/{make_slug(n)}", n % 20 == 0)
        for n in range(400)
    ]
    rows += [(f"http://a.org/tag/{make_slug(n)}/{n}", True) for n in range(30)]
    rows += [(f"http://a.org/fr/{n}", True) for n in range(20)]
    # No single user has enough pages to classify, but pooling users identifies cart pages as bad.
    rows += [(f"http://b.org/{make_slug(n)}/cart", True) for n in range(40)]
    rows += [(f"http://b.org/{make_slug(n)}/bio", False) for n in range(40)]
    rows += [("http://c.org/once", True), ("http://c.org/x", None), (None, True)]
    tree = fit_template_tree(labelled(like_a_cluster, rows), TreeOptions(max_depth=3))
    expected = [
        ("http://a.org/tag/new/77", "/tag/*/*", "block"),
        ("http://a.org/tag/new/1/and/more", "/tag/*/*", "block"),
        ("http://a.org/g/new", "/*/*", "allow"),
        ("http://a.org/new/new/deeper", "/*/*", "allow"),
        ("http://a.org/fr/999", "/fr/*", "allow"),
        ("http://b.org/newcomer/cart", "/*/cart", "block"),
        ("http://b.org/newcomer/bio", "/*/bio", "allow"),
        ("http://b.org/tag/new/77", "/*", "allow"),
        ("http://c.org/once", "/*", "allow"),
        ("http://d.org/tag/new/77", None, "allow"),
    ]
    classified_df = classify_urls(
        create_urls_df(like_a_cluster, [case[0] for case in expected]), tree, URL_RULES
    )
    assert rows_of(classified_df["url", "template", "verdict"]) == sort_rows(expected)
    [root] = tree.nodes().filter("host = 'c.org' AND template = ''").collect()
    assert root.purity == pytest.approx((1 + 4 * 111 / 531) / (1 + 4))


def test_labels_pages_by_visible_text(spark):
    pages = [
        ("a", "<script>a && b || c</script><p class='#'>Plain words &amp; more</p>"),
        ("b", "<p>buy### now$$$ today</p>"),
        ("c", "<p>" + "spam " * 20),
        ("d", "<br>"),
        ("e", None),
    ]
    actual = rows_of(
        label_by_content(create_df(spark, pages, "url string, html string"))
    )
    assert [is_bad for _, is_bad in actual] == [False, True, True, None, None]


def test_classifies_every_sample_page(spark, sample_dir):
    verdicts = url_verdicts(spark, sample_dir).collect()
    assert len(verdicts) == spark.read.parquet(f"{sample_dir}/pages.parquet").count()
    assert all(row.template and row.verdict in ("allow", "block") for row in verdicts)

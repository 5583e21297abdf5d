"""Tests for URL rule matching and block propagation to aliases. All URLs are synthetic."""

import re
from itertools import product
from unittest.mock import patch

import pytest

from starloom.llm.queries import URL_ALLOWLIST, URL_BLOCKLIST, url_verdicts
from starloom.llm.url_filter import classify_urls, build_url_rules
from tests.llm.corpora import read_table_rows, with_conflicting_columns
from tests.support import create_df, collect_sorted_rows


def get_expected_verdict(url):
    host, path = re.search(r"://([^/?#]*)([^?#]*)|\Z()", url or "").group(1, 2)
    host, path = re.sub("[A-Z]", lambda match: match[0].lower(), host or ""), path or ""
    matching_rules = [
        rule
        for rule in (*URL_BLOCKLIST, *URL_ALLOWLIST)
        if f".{host}".endswith("." + rule.split("/")[0])
        and path.startswith(rule[rule.index("/") :])
    ]
    rule = max(matching_rules, key=len, default=None)
    return host, path, rule, "block" if rule in URL_BLOCKLIST else "allow"


def run_url_filter(spark, rows, redirects=(), rules=None):
    pages_df = with_conflicting_columns(
        create_df(spark, rows, page_id="bigint", url="string", html="string")
    )
    rules = (
        build_url_rules(spark, URL_BLOCKLIST, URL_ALLOWLIST) if rules is None else rules
    )
    return classify_urls(
        pages_df, rules, create_df(spark, redirects, url="string", target="string")
    )


def make_canonical_link_html(target):
    return f'<head><link rel="canonical" href="{target}"></head>'


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_longest_matching_rule_takes_precedence(spark, broadcast_bytes):
    urls = [
        None,
        "",
        "example.net/x",
        "://",
        "http://",
        "a#b://c.net/d",
        "http://" + "a." * 50_000,
    ]
    hosts = (
        "net",
        "WWW.Example.NET",
        "notexample.net",
        "É.org",
        "example.com:80",
        "planet",
    )
    suffixes = (
        "",
        "/",
        "/en",
        "/en/1?q=/x#y",
        "/EN/",
        "/fr/\n",
        "?/fr/",
        "#/fr/",
        "/x://a.net/",
    )
    urls += map("".join, product(("https://", "://"), hosts, suffixes))
    rows = [(i // 2 or None, url, None) for i, url in enumerate(urls + urls[-3:])]
    with patch("starloom.llm.url_filter.BROADCAST_RULE_BYTES", broadcast_bytes):
        actual = collect_sorted_rows(run_url_filter(spark, rows).drop("alias_of"))
    assert sorted(actual, key=repr) == sorted(
        ((n, *get_expected_verdict(u)) for n, u, _ in rows), key=repr
    )


def test_blocks_propagate_to_aliases_except_allowlisted_urls(spark):
    rows = [
        (
            1,
            "http://mirror.test/a",
            make_canonical_link_html("https://BAD.net/page#top"),
        ),
        (
            2,
            "http://mirror.test/dir/b",
            "<META content='0; URL=../a' HTTP-EQUIV=refresh>",
        ),
        (
            3,
            "http://example.net/en/1",
            "x" * 500_000 + "<link href=//bad.net/page rel=canonical>",
        ),
        (4, "http://beyond.test/", make_canonical_link_html("http://example.net/en/1")),
        (5, "http://hop0.test/", None),
        (6, "http://good.test/", make_canonical_link_html("http://good.org/fr/")),
        (
            7,
            "http://quiet.test/",
            f"<!-- {make_canonical_link_html('http://bad.net/')} --><link href=//bad.net/>",
        ),
        (8, "http://broken.test/", make_canonical_link_html("http://[")),
        (9, "http://target.test/?a=1&b=2", None),
        (
            10,
            "http://other.net/",
            make_canonical_link_html("http://target.test/?a=1&amp;b=2"),
        ),
        (11, None, make_canonical_link_html("http://bad.net/page")),
    ]
    redirects = [
        (f"http://hop{n}.test/", f"http://hop{n + 1}.test/") for n in range(20)
    ]
    redirects += [
        ("http://hop20.test/", "http://mirror.test/a"),
        redirects[0],
        redirects[3][::-1],
        (None, None),
    ]
    assert collect_sorted_rows(
        run_url_filter(spark, rows, redirects).select("page_id", "verdict", "alias_of")
    ) == [
        (1, "block", "bad.net/page"),
        (2, "block", "bad.net/page"),
        (3, "allow", None),
        (4, "block", "bad.net/page"),
        (5, "block", "bad.net/page"),
        (6, "allow", None),
        (7, "allow", None),
        (8, "allow", None),
        (9, "block", "other.net/"),
        (10, "block", None),
        (11, "allow", None),
    ]


def test_handles_conflicting_rules_nulls_and_empty_inputs(spark):
    rows = [(1, "http://a.test/", "")]
    conflicting_rules = build_url_rules(
        spark, block=["a.test/", "a.test/", None], allow=["a.test/"]
    )
    assert run_url_filter(spark, rows, rules=conflicting_rules).first() == (
        1,
        "a.test",
        "/",
        "a.test/",
        "allow",
        None,
    )
    assert (
        run_url_filter(spark, rows, rules=build_url_rules(spark)).first().verdict
        == "allow"
    )
    assert collect_sorted_rows(run_url_filter(spark, [])) == []


def test_job_returns_expected_verdicts_on_sample(spark, larger_sample_dir):
    pages = read_table_rows(spark, larger_sample_dir, "pages", "page_id", "url")
    expected = sorted(
        (page_id, *get_expected_verdict(url), None) for page_id, url in pages
    )
    assert collect_sorted_rows(url_verdicts(spark, larger_sample_dir)) == expected

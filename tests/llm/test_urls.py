"""Tests that hash-prefix matching gives the same verdicts as checking every rule against every URL."""

import posixpath
import re
from itertools import product
from urllib.parse import unquote

import pytest

from orderlake.llm import queries
from orderlake.llm.corpus import read_corpus
from orderlake.llm.urls import apply_url_rules, create_rule_table
from orderlake.schemas import STRING, columns
from tests.helpers import assert_same_rows, create_df, collect_tuples
from tests.llm.texts import PAGES_SCHEMA

RULES_SCHEMA = columns(verdict=STRING, host=STRING, path=STRING)


def canonicalize_url(host, path):
    path = f"/{unquote(path).lstrip('/')}"
    suffix = "/" if path.endswith(("/", "/.", "/..")) else ""
    return (
        re.sub(r":\d*$", "", host.rpartition("@")[2]).rstrip("."),
        posixpath.normpath(path).rstrip("/") + suffix,
    )


def find_best_rule(host, path, rules):
    matches = [
        (len(rule_host + path_prefix), len(rule_host), verdict, rule_host + path_prefix)
        for verdict, rule_host, path_prefix in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
    ]
    return max(matches, default=("allow", None))[-2:]


def judged(page_id, url, rules):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    verdict, rule = find_best_rule(host, path, rules)
    return (
        page_id,
        host,
        path,
        rule,
        *(
            (verdict, None)
            if rule
            else find_best_rule(*canonicalize_url(host, path), rules)
        ),
    )


def test_known_urls_match_expected_rules(spark):
    expected_rules = {
        "https://A.b.Example.NET/en/1?x=/de/": "example.net/en/",
        "http://example.net/EN/1": "net/",
        "http://myexample.net/en/": "net/",
        "http://example.net": None,
        "http://example.net?/en/": None,
        "http://example.net:80/en/": None,
        "http://example.com/de": None,
        "http://example.com/de/#top": "example.com/de/",
        "http://org/fr/http://example.com/de/": "org/fr/",
        "example.net/en/": None,
    }
    pages = create_df(
        spark,
        PAGES_SCHEMA,
        [(page_id, url, None) for page_id, url in enumerate(expected_rules)],
    )
    actual = sorted(
        collect_tuples(
            apply_url_rules(pages, create_rule_table(spark, queries.URL_RULES))
        )
    )
    assert [row[3] for row in actual] == list(expected_rules.values())
    assert actual == [
        judged(page_id, url, queries.URL_RULES)
        for page_id, url in enumerate(expected_rules)
    ]


def test_non_canonical_urls_do_not_bypass_rules(spark):
    # The username is synthetic test data.
    expected = {
        "http://a.net": (None, "block", "net/"),
        "http://a.net.:8080/x": (None, "block", "net/"),
        "http://guest@example.com/de/": (None, "block", "example.com/de/"),
        "http://example.com/%64e/100%+%ff": (None, "block", "example.com/de/"),
        "http://example.com//en/a/../.././de/x": (None, "block", "example.com/de/"),
        "http://example.com/../de/x/..": (None, "block", "example.com/de/"),
        "http://example.net:80/en/": (None, "allow", "example.net/en/"),
        "http://example.com:80/de": (None, "allow", None),
        "http://a.net@example.org/": (None, "allow", None),
        "http://example.net/./en/": ("net/", "block", None),
    }
    pages = create_df(
        spark,
        PAGES_SCHEMA,
        [(page_id, url, None) for page_id, url in enumerate(expected)],
    )
    actual = sorted(
        collect_tuples(
            apply_url_rules(pages, create_rule_table(spark, queries.URL_RULES))
        )
    )
    assert [row[3:] for row in actual] == list(expected.values())
    assert actual == [
        judged(page_id, url, queries.URL_RULES) for page_id, url in enumerate(expected)
    ]


@pytest.mark.usefixtures("as_if_large")
def test_many_rules_with_hash_collisions_ties_and_host_skew(spark):
    hosts = [
        ".".join(labels)
        for length in (1, 2, 3)
        for labels in product("abc", repeat=length)
    ]
    paths = [
        "",
        "/",
        *(
            "/" + "".join(chars)
            for length in (1, 2, 3)
            for chars in product("x/", repeat=length)
        ),
    ]
    host_paths = list(product(hosts, paths))
    rules = [("allow", *pair) for pair in host_paths[5::7]] + [
        ("block", *pair) for pair in host_paths[5::11]
    ]
    urls = [
        f"x://{host}{path}" for host, path in host_paths + host_paths[100:101] * 300
    ]
    pages = create_df(
        spark, PAGES_SCHEMA, [(page_id, url, None) for page_id, url in enumerate(urls)]
    )
    actual = apply_url_rules(
        pages, create_df(spark, RULES_SCHEMA, rules), prefix_bytes=1
    )
    assert_same_rows(
        collect_tuples(actual),
        [judged(page_id, url, rules) for page_id, url in enumerate(urls)],
    )


def test_corpus_pages_match_brute_force(spark, medium_dir):
    pages = collect_tuples(read_corpus(spark, medium_dir, "pages"), "page_id", "url")
    actual = collect_tuples(queries.url_verdicts(spark, medium_dir))
    assert_same_rows(actual, [judged(*page, queries.URL_RULES) for page in pages])


def test_edge_case_rows(spark, with_clashes):
    long_url = "x://" + "a." * 100_000 + "net" + "/a" * 100_000
    urls = [(1, None), (2, ""), (3, "://"), (None, "x://net/\n"), (4, long_url)]
    urls += [(5, "x://a.net/"), (5, "x://a.net/"), (5, "x://b/")]
    pages = with_clashes(
        create_df(spark, PAGES_SCHEMA, [(*page, None) for page in urls])
    )
    rules = [("block", "NET", "/"), ("block", "NET", "/"), ("block", "b", None)]
    rules += [("block", None, "/"), (None, "net", "/a")]
    actual = apply_url_rules(pages, with_clashes(create_df(spark, RULES_SCHEMA, rules)))
    assert_same_rows(
        collect_tuples(actual),
        [judged(*page, [("block", "net", "/"), ("block", "b", "")]) for page in urls],
    )


def test_empty_tables(spark):
    assert (
        apply_url_rules(
            create_df(spark, PAGES_SCHEMA, []),
            create_rule_table(spark, queries.URL_RULES),
        ).collect()
        == []
    )
    without_rules = apply_url_rules(
        create_df(spark, PAGES_SCHEMA, [(1, "x://a/", None)]),
        create_rule_table(spark, []),
        default="block",
    )
    assert collect_tuples(without_rules) == [(1, "a", "/", None, "block", None)]

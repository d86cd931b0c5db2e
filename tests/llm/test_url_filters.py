"""Test URL rules against a pure Python reference, and trust propagation against its exact linear system solution."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import assert_columns_preserved, create_test_df
from variantry.llm import queries
from variantry.llm.url_filters import filter_urls, propagate_trust

PAGES_SCHEMA = "page_id long, url string, html string"
RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}


def plain_rule(url):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    domains = [
        host.split(".", n_dropped)[-1] for n_dropped in range(host.count(".") + 1)
    ]
    matching_rules = [
        rule
        for rule in RULES
        if any((domain + path).startswith(rule) for domain in domains)
    ]
    return host, path, max(matching_rules, key=len, default=None)


def test_sample_pages_match_reference(spark, sample):
    rows = queries.url_filters(spark, sample.folder).collect()
    assert Counter(tuple(row)[:4] for row in rows) == Counter(
        (page["page_id"], *plain_rule(page["url"])) for page in sample.rows("pages")
    )
    assert all(row.verdict == RULES[row.rule] for row in rows if row.rule)
    assert {row.verdict for row in rows if not row.rule} == {"allow", "block"}


def test_edge_case_urls_match_reference(spark):
    urls = [
        None,
        "",
        "example.net/en/",
        "://",
        "http://a.net",
        "http://a.net?x=/",
        "http://net/",
        "http://planet/",
        "HTTP://Ä.Example.NET/en/1#a?b",
        "http://example.net/EN/",
        "http://badexample.net/en/",
        "http://a.net:80/",
        "x://a.org/fr/\n?u=http://b.net/",
        "http://a.org/fr",
        "http://example.com/de/" + "x" * 100_000,
        None,
    ]
    rows = filter_urls(
        create_test_df(spark, [(None, url, None) for url in urls], PAGES_SCHEMA),
        queries.URL_RULES,
    ).collect()
    assert_columns_preserved(rows)
    assert Counter((row.host, row.path, row.rule) for row in rows) == Counter(
        map(plain_rule, urls)
    )
    assert all(
        row.verdict == RULES.get(row.rule, "allow")
        for row in rows
        if row.rule or not row.host
    )


def test_hosts_are_classified_by_link_graph(spark, tiny_limits):
    outlinks = {
        "good.org/fr/": ["cited.io"],
        "cited.io/": ["bad.net"],
        "bad.net/": ["victim.io"],
        "victim.io/": [],
        "shill.io/": ["BAD.net", "bad.net", "shill.io"],
        "feeder.io/": ["shill.io"],
        "casino-1.io/": [],
        "lone.io/": [],
    }
    pages = [
        (
            0,
            f"http://{url}",
            "".join(
                f"<A class=x HREF='//{host}/p'>x</a><a href=/own>" for host in targets
            ),
        )
        for url, targets in outlinks.items()
    ]
    rows = filter_urls(
        create_test_df(spark, pages, PAGES_SCHEMA), queries.URL_RULES
    ).collect()
    assert {row.host for row in rows if row.verdict == "block"} == {
        "bad.net",
        "shill.io",
        "feeder.io",
        "casino-1.io",
    }


def test_unrelated_seeds_do_not_affect_verdicts(spark):
    linked_pages = [
        (1, "http://feeder.io/", "<a href='//shill.io/'>"),
        (2, "http://shill.io/", "<a href='//bad.net/'>"),
    ]
    blocked_pages = [(3, f"http://{name}.net/", None) for name in ["bad", *range(500)]]
    rows = (
        filter_urls(
            create_test_df(spark, linked_pages + blocked_pages, PAGES_SCHEMA),
            queries.URL_RULES,
        )
        .filter("rule IS NULL")
        .collect()
    )
    assert {row.host: (row.distrust, row.verdict) for row in rows} == {
        "shill.io": (0.85, "block"),
        "feeder.io": (0.7225, "block"),
    }


def test_scores_match_exact_pagerank_solution(spark):
    rng, n_hosts, damping = random.Random(0), 30, 0.3
    edges = {tuple(rng.sample(range(n_hosts), 2)) for _ in range(90)}
    adjacency = np.zeros((n_hosts, n_hosts))
    adjacency[tuple(zip(*edges))] = 1
    scores = propagate_trust(
        spark.createDataFrame(sorted(edges), "source long, target long"),
        spark.createDataFrame(
            [(0, True), (1, True), (2, False)], "host long, trusted boolean"
        ),
        damping,
        tolerance=1e-3,
    ).collect()
    for column, link_matrix, seeds in (
        ("trust", adjacency, [0, 1]),
        ("distrust", adjacency.T, [2]),
    ):
        transition_matrix = link_matrix / np.maximum(
            link_matrix.sum(axis=1, keepdims=True), 1
        )
        expected = np.linalg.solve(
            np.eye(n_hosts) - damping * transition_matrix.T,
            np.isin(range(n_hosts), seeds),
        )
        actual = {row.host: row[column] for row in scores}
        assert [actual.get(host, 0) for host in range(n_hosts)] == pytest.approx(
            expected, abs=1e-3
        )

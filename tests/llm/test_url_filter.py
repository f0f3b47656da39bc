"""Tests URL rules against hand-written cases and reputation against exact PageRank. All hosts are fictitious."""

import math

import numpy as np
import pytest

from kerbwatch.llm import queries, queries_sql
from kerbwatch.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls, propagate_trust
from tests.builders import make_df
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpora import table

PAGES_SCHEMA = "page_id bigint, url string, html string"
LINKS_SCHEMA = "source string, target string"
SEEDS_SCHEMA = "host string, trust double, distrust double"


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "https://A.Example.NET/en/Page?x=/de/#top",
            "a.example.net",
            "/en/Page",
            "example.net/en/",
            ALLOW,
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", BLOCK),
        ("http://internet/", "internet", "/", None, ALLOW),
        ("http://bare.net?u=http://example.com/de/", "bare.net", "", None, ALLOW),
        ("http://example.com:80/de/", "example.com:80", "/de/", None, ALLOW),
        ("ftp://ÄB.org/fr/a\nb", "Äb.org", "/fr/a\nb", "org/fr/", ALLOW),
        (
            "http://example.com/de/" + "x" * 500_000,
            "example.com",
            "/de/" + "x" * 500_000,
            "example.com/de/",
            BLOCK,
        ),
        *((url, "", "", None, ALLOW) for url in (None, "", "example.net/de/", "://")),
    ]
    pages = table(spark, [(None, url) for url, *_ in cases] * 2, PAGES_SCHEMA)
    result = filter_urls(pages, queries.URL_RULES).select(
        "host", "path", "rule", "verdict"
    )
    assert_same_rows(result, [case[1:] for case in cases] * 2)


def test_blocks_hosts_linking_to_distrusted_hosts_unless_trusted(spark):
    def make_page(host, *targets):
        return f"http://{host}/", "".join(
            f'<A class=x HREF="https://{target.upper()}/p">' for target in targets
        )

    sites = [
        make_page("spam.test", "victim.test"),
        make_page("farm.test", "spam.test", "spam.test", "farm.test"),
        make_page("feeder.test", "farm.test"),
        make_page("victim.test"),
        make_page("library.test", "watchdog.test"),
        make_page("watchdog.test", "spam.test"),
        make_page("fan.test", "listed.test"),
        ("http://quiet.test/", "<a " * 100_000 + 'href="/spam.test">'),
    ]
    pages = table(
        spark, [(page_id, *site) for page_id, site in enumerate(sites)], PAGES_SCHEMA
    )
    rules = [UrlRule(BLOCK, "spam.test"), UrlRule(ALLOW, "library.test")]
    seeds = make_df(spark, SEEDS_SCHEMA, [("listed.test", None, 1.0)])
    result = {row.host: row for row in filter_urls(pages, rules, seeds).collect()}
    blocked = {host for host, row in result.items() if row.verdict == BLOCK}
    assert blocked == {"spam.test", "farm.test", "feeder.test", "fan.test"}
    assert result["feeder.test"].distrust == pytest.approx(0.85**2 / 2)
    assert (
        result["watchdog.test"].trust,
        result["watchdog.test"].distrust,
    ) == pytest.approx((0.85, 0.425))


def test_scores_match_exact_pagerank_solution(spark, no_broadcast):
    rng = np.random.default_rng(3)
    adjacency = (rng.random((30, 30)) < 0.08) | (np.arange(30) == 0)
    np.fill_diagonal(adjacency, False)
    seed_weights = rng.random((30, 2)) * (rng.random((30, 2)) < 0.2)
    links = make_df(
        spark, LINKS_SCHEMA, [(str(a), str(b)) for a, b in np.argwhere(adjacency)]
    )
    scores = np.zeros((30, 2))
    seeds = make_df(
        spark,
        SEEDS_SCHEMA,
        [(str(host), *weights) for host, weights in enumerate(seed_weights)],
    )
    for host, *host_scores in propagate_trust(
        links, seeds, damping=0.4, lane_links=4
    ).collect():
        scores[int(host)] = host_scores
    for score_index, edges in enumerate((adjacency, adjacency.T)):
        transitions = edges / np.maximum(edges.sum(axis=1, keepdims=True), 1)
        assert scores[:, score_index] == pytest.approx(
            np.linalg.solve(
                np.eye(30) - 0.4 * transitions.T, seed_weights[:, score_index]
            ),
            abs=1e-3,
        )


def test_link_farm_does_not_dilute_distrust(spark):
    farm_hosts = [f"farm{i}" for i in range(2000)]
    edges = [
        *((host, "spam") for host in farm_hosts),
        *(("owner", host) for host in farm_hosts),
    ]
    scores = propagate_trust(
        make_df(spark, LINKS_SCHEMA, edges),
        make_df(spark, SEEDS_SCHEMA, [("spam", 0.0, 1.0)]),
    )
    assert_same_rows(scores.filter("host = 'owner'"), [("owner", 0.0, 0.85**2)])


def test_ignores_seeds_with_invalid_weights(spark):
    cyclic_links = make_df(spark, LINKS_SCHEMA, [("a", "b"), ("b", "a")])
    seeds = make_df(
        spark,
        SEEDS_SCHEMA,
        [("a", math.nan, math.inf), ("b", -1.0, None), ("c", 0.5, 0.0)],
    )
    assert_same_rows(propagate_trust(cyclic_links, seeds), [("c", 0.5, 0.0)])


def test_matches_sql_on_typical_dataset(spark, typical_dir):
    result = queries.url_filter_decisions(spark, typical_dir).select(
        "page_id", "host", "path", "rule"
    )
    assert_matches_sql(result, queries_sql.URL_RULE_MATCHES, typical_dir)


def test_empty_input_without_rules(spark):
    assert filter_urls(table(spark, [], PAGES_SCHEMA), []).isEmpty()

"""Tests for URL rules and link-graph host reputation. All hosts are fictitious."""

from __future__ import annotations

import random

import numpy as np
import pytest

from ebbwatch.llm.plans import URL_RULES
from ebbwatch.llm.url_filter import (
    PropagationConfig,
    apply_rules,
    extract_host_links,
    compute_host_reputation,
    classify_urls,
)
from ebbwatch.runtime import create_local_df
from tests.compare import assert_rows_equal
from tests.llm.corpus import add_clashing_columns


def make_pages_df(spark, rows):
    rows_with_ids = [(page_id, *row) for page_id, row in enumerate(rows)]
    return add_clashing_columns(
        create_local_df(spark, rows_with_ids, "page_id long, url string, html string")
    )


def make_links_html(*hosts: str) -> str:
    return "".join(
        f'<a class="x" href="https://{host}/page">more</a>' for host in hosts
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://a.com/x?y=/z": ("a.com", "/x", "com/", "allow"),
        "https://M.Example.COM/en/1#top": (
            "m.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "x://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://a.net/ES/": ("a.net", "/ES/", None, None),
        "http://net/fr/http://b": ("net", "/fr/http://b", "net/fr/", "block"),
        "http://a.com?x=/": ("a.com", "", None, None),
        "http://Ä.com:80/": ("Ä.com:80", "/", None, None),
        "a.com/": ("", "", None, None),
        None: ("", "", None, None),
    }
    result_df = apply_rules(
        make_pages_df(spark, [(url, None) for url in cases]), URL_RULES
    )
    assert_rows_equal(
        result_df, [(page_id, *fields) for page_id, fields in enumerate(cases.values())]
    )


def test_edges_include_only_followable_links_to_other_hosts(spark):
    html = (
        make_links_html("B.test", "b.test", "a.test")
        + "<A HREF=//c.test>.</A><a href='/go?to=http://d.test'>.</a><img src='http://e.test/'>"
        + '<a rel="external nofollow" href="http://f.test">.</a>'
        + "<a " * 50_000
    )
    edges = extract_host_links(
        make_pages_df(spark, [("http://a.test/", html), (None, html)])
    )
    assert_rows_equal(edges, [("a.test", "b.test"), ("a.test", "c.test")])


def test_scores_solve_the_pagerank_equations(spark):
    rng = random.Random(4)
    edges = {tuple(rng.sample(range(12), 2)) for _ in range(30)}
    links = create_local_df(
        spark, [(str(a), str(b)) for a, b in edges], "source string, target string"
    )
    seeds = create_local_df(
        spark, [("0", "allow"), ("1", "block")], "host string, verdict string"
    )
    reputation_rows = compute_host_reputation(
        links, seeds, PropagationConfig(damping=0.4, tolerance=1e-3)
    ).collect()

    adjacency = np.array(
        [[(a, b) in edges for b in range(12)] for a in range(12)], float
    )
    for seed, (score_col, graph) in enumerate(
        {"trust": adjacency, "distrust": adjacency.T}.items()
    ):
        transition_matrix = graph / np.maximum(graph.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(12) - 0.4 * transition_matrix.T, np.eye(12)[seed]
        )
        scores = {int(row.host): row[score_col] for row in reputation_rows}
        assert [scores.get(n, 0) for n in range(12)] == pytest.approx(
            expected, abs=2e-3
        )


def test_distrust_propagates_backward_and_trust_forward(spark, either_join):
    verdicts = {
        ("http://casino.test/", make_links_html("victim.test")): "block",
        ("http://farm.test/", make_links_html("casino.test")): "block",
        ("http://feeder.test/", make_links_html("farm.test")): "block",
        ("http://other.test/", make_links_html("uncrawled-poker.test")): "block",
        ("http://victim.test/", None): "allow",
        ("http://roads.test/", ""): "allow",
        ("http://good.com/", make_links_html("press.test")): "allow",
        ("http://press.test/", make_links_html("casino.test")): "allow",
        ("http://casino.com/", None): "allow",
        ("http://listed.test/", None): "block",
        (None, make_links_html("casino.test")): "allow",
    }
    pages_df = make_pages_df(spark, verdicts)
    seeds = create_local_df(
        spark, [("listed.test", "block")], "host string, verdict string"
    )
    classified_df = classify_urls(pages_df.union(pages_df), URL_RULES, seeds=seeds)
    assert_rows_equal(
        classified_df.select("page_id", "verdict"),
        list(enumerate(verdicts.values())) * 2,
    )


def test_unlinked_seeds_do_not_affect_scores_or_verdicts(spark):
    chain = [
        ("http://feeder.test/", make_links_html("farm.test")),
        ("http://farm.test/", make_links_html("casino.test")),
    ]
    for unlinked in ([], [(f"http://site{n}.com/", None) for n in range(300)]):
        classified_df = classify_urls(
            make_pages_df(spark, chain + unlinked), URL_RULES
        ).filter("page_id < 2")
        expected = [
            ("feeder.test", 0.0, 0.7225, "block"),
            ("farm.test", 0.0, 0.85, "block"),
        ]
        assert_rows_equal(
            classified_df.select("host", "trust", "distrust", "verdict"), expected
        )


def test_distrust_from_many_seeds_propagates_through_long_chain(spark):
    blocked_hosts = [f"seed{n}" for n in range(100)]
    edges = [
        *(("0", host) for host in blocked_hosts),
        *((str(n + 1), str(n)) for n in range(30)),
    ]
    links = create_local_df(spark, edges, "source string, target string")
    seeds = create_local_df(
        spark,
        [(host, "block") for host in blocked_hosts],
        "host string, verdict string",
    )
    distrust = {
        row.host: row.distrust
        for row in compute_host_reputation(links, seeds).collect()
    }
    expected = [100 * 0.85 ** (n + 1) for n in range(31)]
    assert expected[-1] > PropagationConfig().min_distrust
    assert [distrust.get(str(n), 0) for n in range(31)] == pytest.approx(expected)


def test_empty_table_and_no_rules(spark):
    assert classify_urls(make_pages_df(spark, []), [], blocked_words=[]).isEmpty()

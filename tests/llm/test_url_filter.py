"""Tests for URL rules and host reputation. All hosts and pages are synthetic."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from shelfcast.functions import sizes
from shelfcast.llm import queries
from shelfcast.llm.link_graph import TOLERANCE, propagate_trust
from shelfcast.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    apply_rules,
    filter_urls,
    extract_host_links,
)
from tests.llm.support import LONG_TEXT, collect_sorted, add_extra_columns
from tests.support import data_folder, rows_of, make_df

PAGE_SCHEMA = "page_id long, url string, html string"
LINK_SCHEMA = "source string, target string"
SEED_SCHEMA = "host string, trust double, distrust double"


def make_anchor_tags(*hosts: str) -> str:
    return "".join(f'<a href="https://{host}/">link</a>' for host in hosts)


def solve_pagerank(
    adjacency: np.ndarray, seeds: np.ndarray, damping: float
) -> np.ndarray:
    degree = adjacency.sum(axis=1, keepdims=True)
    transitions = np.where(
        degree > 0, adjacency / np.maximum(degree, 1), seeds / seeds.sum()
    )
    return np.linalg.solve(
        np.eye(len(seeds)) - damping * transitions.T, (1 - damping) * seeds
    )


def test_rules_match_hosts_subdomains_and_path_prefixes(spark):
    cases = [
        (
            "https://WWW.Example.COM/en/A?x=/",
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
        ),
        ("http://m.example.com/en/1#top", "m.example.com", "/en/1", "example.com/en/"),
        ("http://myexample.com/en/", "myexample.com", "/en/", "com/"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/"),
        ("http://example.com?to=a://b.net/es/", "example.com", "", None),
        ("ftp://É.net/es/\nx", "É.net", "/es/\nx", "net/es/"),
        ("http://a.net:80/es/", "a.net:80", "/es/", None),
        ("example.com/en/", "", "", None),
        (None, "", "", None),
    ]
    pages = make_df(
        spark, [(n, case[0], None) for n, case in enumerate(cases)], PAGE_SCHEMA
    )
    actual = collect_sorted(apply_rules(pages, queries.URL_RULES), "page_id")
    assert [
        (row["url"], row["host"], row["path"], row["rule"]) for row in actual
    ] == cases


def test_rule_length_ties_prefer_longer_host_then_block(spark):
    rules = [
        Rule(BLOCK, "test", "/ab"),
        Rule(ALLOW, "a.test"),
        Rule(ALLOW, "b"),
        Rule(BLOCK, "b"),
    ]
    pages = make_df(
        spark, [(0, "x://a.test/ab", None), (1, "x://b/", None)], PAGE_SCHEMA
    )
    assert rows_of(apply_rules(pages, rules), "page_id", "verdict") == [
        (0, ALLOW),
        (1, BLOCK),
    ]


def test_extracts_hosts_from_absolute_anchor_links_only(spark):
    html = """<A class=x HREF='HTTP://One.test/a'> <a href=//two.test> <a href="/own">
        <img src="http://image.test/"> <a data-href="http://data.test/"> <a href="mailto:a@b">"""
    links = extract_host_links(
        make_df(spark, [("own.test", html), ("b", None)], "host string, html string")
    )
    assert rows_of(links) == [("own.test", "one.test"), ("own.test", "two.test")]


@pytest.mark.parametrize("density, damping", [(0.06, 0.5), (0.2, 0.85)])
def test_trust_and_distrust_match_exact_pagerank(spark, density, damping):
    rng = np.random.default_rng(0)
    adjacency = rng.random((30, 30)) < density
    adjacency[1:20, 0] = True
    np.fill_diagonal(adjacency, False)
    trust, distrust = rng.random((2, 30)) * (rng.random((2, 30)) < 0.2)
    links = [(f"h{a}", f"h{b}") for a, b in zip(*adjacency.nonzero())]
    seeds = [(f"h{n}", trust[n], distrust[n]) for n in range(30)]
    scores_df = propagate_trust(
        make_df(spark, [*links, *links[:9], ("h1", "h1"), (None, "h2")], LINK_SCHEMA),
        make_df(
            spark,
            [*seeds, (None, 1.0, 1.0), ("h3", None, -1.0), ("h4", np.nan, 0.0)],
            SEED_SCHEMA,
        ),
        damping=damping,
        tolerance=1e-4,
    )
    scores = {host: pair for host, *pair in scores_df.collect()}
    pagerank_inputs = ((adjacency, trust), (adjacency.T, distrust))
    expected = [solve_pagerank(*inputs, damping) for inputs in pagerank_inputs]
    actual = [scores.get(f"h{n}", [0, 0]) for n in range(30)]
    np.testing.assert_allclose(np.transpose(actual), expected, atol=1e-3)


def test_propagation_converges_on_two_host_cycle(spark):
    links = make_df(spark, [("a", "b"), ("b", "a")], LINK_SCHEMA)
    seeds = [("a", 3.0, 0.0)]
    scores_df = propagate_trust(links, make_df(spark, seeds, SEED_SCHEMA), damping=0.5)
    assert dict(rows_of(scores_df, "host", "trust")) == pytest.approx(
        {"a": 2, "b": 1}, abs=0.01
    )


def test_distrust_propagates_through_chain_despite_many_isolated_seeds(spark):
    spam = [f"{n}.spam.test" for n in range(10_010)]
    chain = {
        "a.test": make_anchor_tags(*spam[:10]),
        "b.test": make_anchor_tags("a.test"),
        "c": make_anchor_tags("b.test"),
    }
    sites = chain | dict.fromkeys(spam, "")
    rows = [
        (n, f"http://{host}/", html) for n, (host, html) in enumerate(sites.items())
    ]
    verdicts_df = filter_urls(
        make_df(spark, rows, PAGE_SCHEMA), [Rule(BLOCK, "spam.test")]
    )
    unmatched = collect_sorted(verdicts_df.filter("rule IS NULL"), "page_id")
    propagated = 10 * 0.85 ** np.arange(1, 4)
    expected = propagated * len(spam) / (len(spam) + propagated.sum())
    assert [row["distrust"] for row in unmatched] == pytest.approx(
        expected.tolist(), abs=TOLERANCE
    )
    assert [row["verdict"] for row in unmatched] == [BLOCK] * 3


def test_residual_trust_at_dangling_node_is_not_amplified(spark):
    seeds = make_df(spark, [("unlinked", 1.0, 0.0), ("faint", 1e-4, 0.0)], SEED_SCHEMA)
    scores_df = propagate_trust(make_df(spark, [("faint", "end")], LINK_SCHEMA), seeds)
    assert dict(rows_of(scores_df, "host", "trust"))["end"] == pytest.approx(
        0.85e-4, rel=1e-3
    )


def test_stricter_threshold_propagates_smaller_distrust_scores(spark):
    rows = [
        (0, "http://a/", make_anchor_tags("faint")),
        (1, "http://b/", make_anchor_tags("a")),
    ]
    seeds = make_df(spark, [("unlinked", 0.0, 1.0), ("faint", 0.0, 1e-5)], SEED_SCHEMA)
    verdicts_df = filter_urls(
        make_df(spark, rows, PAGE_SCHEMA), [], seeds, max_net_distrust=1e-6
    )
    assert rows_of(verdicts_df, "host", "verdict") == [("a", BLOCK), ("b", BLOCK)]


def test_rejects_infinite_seed_that_cannot_converge(spark):
    links = make_df(spark, [("a", "b"), ("b", "a")], LINK_SCHEMA)
    with pytest.raises(ValueError, match="finite"):
        propagate_trust(links, make_df(spark, [("a", np.inf, 0.0)], SEED_SCHEMA))


@pytest.mark.parametrize("broadcast_bytes", [sizes.MAX_BROADCAST_BYTES, -1])
def test_host_linking_to_blocked_hosts_is_blocked_unless_trusted(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(sizes, "MAX_BROADCAST_BYTES", broadcast_bytes)
    spam = [f"{n}.spam.test" for n in range(6)]
    sites = {
        "farm.test": LONG_TEXT + make_anchor_tags(*spam),
        "watchdog.test": make_anchor_tags(*spam),
        "victim.test": "",
        **dict.fromkeys(spam, make_anchor_tags("victim.test")),
        **{f"{n}.good.test": make_anchor_tags("watchdog.test") for n in range(6)},
    }
    rows = [
        (n, f"http://{host}/", html) for n, (host, html) in enumerate(sites.items())
    ]
    rules = [Rule(BLOCK, "spam.test"), Rule(ALLOW, "good.test")]
    verdicts_df = filter_urls(make_df(spark, rows, PAGE_SCHEMA), rules)
    assert rows_of(verdicts_df.filter("rule IS NULL"), "host", "verdict") == [
        ("farm.test", BLOCK),
        ("victim.test", ALLOW),
        ("watchdog.test", ALLOW),
    ]


def test_handles_edge_case_rows_and_explicit_seeds(spark):
    listed = (2, "http://listed.test/a", None)
    rows = [
        (0, None, make_anchor_tags("listed.test")),
        (1, "", ""),
        listed,
        listed,
        (None, "x://b/", "<a"),
    ]
    pages = add_extra_columns(
        make_df(spark, rows, PAGE_SCHEMA), "host", "verdict", "trust", "page"
    )
    verdicts_df = filter_urls(
        pages, [], make_df(spark, [("listed.test", 0.0, 1.0)], SEED_SCHEMA)
    )
    assert rows_of(verdicts_df, "page_id", "host", "rule", "verdict", "distrust") == [
        (None, "b", None, ALLOW, 0),
        (0, "", None, ALLOW, 0),
        (1, "", None, ALLOW, 0),
        *[(2, "listed.test", None, BLOCK, 1)] * 2,
    ]
    assert filter_urls(make_df(spark, [], PAGE_SCHEMA), queries.URL_RULES).count() == 0


def test_corpus_verdicts_follow_matching_rule_or_reputation(spark):
    folder = data_folder("sf0.01")
    urls = (
        pq.read_table(f"{folder}/pages.parquet").sort_by("page_id")["url"].to_pylist()
    )
    verdicts = {rule.name: rule.verdict for rule in queries.URL_RULES}
    actual = collect_sorted(queries.page_verdicts(spark, folder), "page_id")
    for url, row in zip(urls, actual, strict=True):
        rule = max(
            (name for name in verdicts if f".{name}" in url), key=len, default=None
        )
        reputation_verdict = BLOCK if row["distrust"] - row["trust"] > 0.5 else ALLOW
        assert (row["rule"], row["verdict"]) == (
            rule,
            verdicts.get(rule, reputation_verdict),
        )

"""Test URL rule matching, and check trust propagation against an exact linear-system solution."""

import random

import numpy as np
import pytest

from shipstop.llm import queries
from shipstop.llm.link_graph import propagate_trust
from shipstop.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from tests.llm.support import PAGES_SCHEMA, with_clashing_columns
from tests.support import assert_rows, make_df, rows


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "http://A.Example.COM/en/x?q=/",
            "a.example.com",
            "/en/x",
            "example.com/en/",
            BLOCK,
        ),
        (
            "a://x.www.example.com/en/#",
            "x.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", ALLOW),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
        ("http://plain.com?next=http://net/es/", "plain.com", "", None, ALLOW),
        ("a\n://net/es/\nb", "net", "/es/\nb", "net/es/", BLOCK),
        *[("http://É.net:80/fr/", "É.net:80", "/fr/", None, ALLOW)] * 2,
        ("http://big-casino.org/", "big-casino.org", "/", None, BLOCK),
        ("http://alphabets.org/", "alphabets.org", "/", None, ALLOW),
        ("example.com/en/", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    pages_df = with_clashing_columns(
        make_df(spark, PAGES_SCHEMA, [(None, url, None) for url, *_ in cases])
    )
    result_df = filter_urls(pages_df, queries.URL_RULES)
    assert_rows(
        result_df.select("host", "path", "rule", "verdict"),
        [case[1:] for case in cases],
    )


def test_unmatched_hosts_are_classified_by_link_graph(spark):
    sites = {
        "good": ('<a href="http://Paper.test/a">', ALLOW),
        "paper": ('<a href="//bad.test"><a href="/home">', ALLOW),
        "farm": ("x" * 2_000_000 + "<A class=x\nHREF='https://bad.test/'>", BLOCK),
        "feeder": ("<a href=http://farm.test>", BLOCK),
        "forum": ('<a href="http://bad.test/" rel="ugc nofollow">', ALLOW),
        "victim": ("", ALLOW),
        "bad": ('<a href="http://victim.test/">', BLOCK),
    }
    pages_df = make_df(
        spark,
        PAGES_SCHEMA,
        [(1, f"http://{name}.test/", sites[name][0]) for name in sites],
    )
    rules = [
        UrlRule(ALLOW, "good.test", "/"),
        *(UrlRule(action, "bad.test", "/") for action in (ALLOW, BLOCK)),
    ]
    expected = [(f"{name}.test", verdict) for name, (_, verdict) in sites.items()]
    assert_rows(filter_urls(pages_df, rules).select("host", "verdict"), expected)


def test_propagation_converges_to_personalized_pagerank(spark):
    rng = random.Random(1)
    num_hosts = 30
    damping = 0.4
    targets = [0] * num_hosts + list(range(num_hosts))
    links = [(rng.randrange(num_hosts), rng.choice(targets)) for _ in range(120)]
    seeds = {"trust": [1, 2], "distrust": [0]}
    adjacency = np.zeros((num_hosts, num_hosts))
    adjacency[tuple(zip(*links))] = 1
    np.fill_diagonal(adjacency, 0)

    result_df = propagate_trust(
        make_df(spark, "source bigint, target bigint", [*links, (None, 1)]),
        make_df(
            spark,
            "score string, host bigint",
            [(k, host) for k in seeds for host in seeds[k]],
        ),
        damping,
    )
    for score_col, edges in (("trust", adjacency), ("distrust", adjacency.T)):
        transition_matrix = edges / np.maximum(edges.sum(axis=1, keepdims=True), 1)
        restart = (1 - damping) * np.bincount(seeds[score_col], minlength=num_hosts)
        expected = np.linalg.solve(
            np.eye(num_hosts) - damping * transition_matrix.T, restart
        )
        scores = dict(rows(result_df.select("host", score_col)))
        assert [scores.get(host, 0) for host in range(num_hosts)] == pytest.approx(
            expected, abs=1e-3
        )


def test_disconnected_seeds_do_not_affect_scores(spark):
    links_df = make_df(spark, "source bigint, target bigint", [(1, 0), (2, 1), (3, 2)])
    seeds = [("distrust", 0), *(("trust", host) for host in range(10, 5000))]
    result_df = propagate_trust(
        links_df, make_df(spark, "score string, host bigint", seeds), damping=0.5
    )
    expected = [(host, 0.5 ** (host + 1)) for host in range(4)]
    assert_rows(result_df.where("host < 10").select("host", "distrust"), expected)


@pytest.mark.parametrize("options", [{"damping": 1.0}, {"tolerance": 0.0}])
def test_propagation_rejects_non_convergent_settings(spark, options):
    links_df = make_df(spark, "source bigint, target bigint", [])
    with pytest.raises(ValueError, match="between 0 and 1"):
        propagate_trust(
            links_df, make_df(spark, "score string, host bigint", []), **options
        )


def test_classifies_every_page_and_handles_empty_input(spark, sample_dir):
    verdict_counts = dict(
        rows(queries.url_verdicts(spark, sample_dir).groupBy("verdict").count())
    )
    assert set(verdict_counts) == {ALLOW, BLOCK}
    assert (
        sum(verdict_counts.values())
        == spark.read.parquet(f"{sample_dir}/pages.parquet").count()
    )
    assert filter_urls(make_df(spark, PAGES_SCHEMA, []), []).isEmpty()

import random
import re

import numpy as np
import pytest

from formlens.llm import url_filter
from formlens.llm.url_filter import URL_RULES
from formlens.operators import joins
from formlens.runtime import cached, create_small_dataframe
from tests.llm.support import collect_by_id, get_physical_plan, with_conflicting_columns

# All hosts and pages in this module are synthetic test data.
URL_RULE_CASES = {
    "https://WWW.Example.com/en/a?x=/b#c": (
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "ftp://net/es/x": ("net", "/es/x", "net/es/", "block"),
    "http://a.com": ("a.com", "", None, "allow"),
    "http://b.net?u=http://c.net/fr/": ("b.net", "", None, "allow"),
    "http://É.net:80/fr/\nx": ("É.net:80", "/fr/\nx", None, "allow"),
    "http://best-casino.org/": ("best-casino.org", "/", None, "block"),
    "example.com/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def pages(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(
            spark, rows, "page_id long, url string, html string"
        ).repartition(3)
    )


def test_applies_longest_matching_rule_to_every_row(spark):
    rows = [(index, url, None) for index, url in enumerate(URL_RULE_CASES)]
    rows += [rows[0], (None, rows[1][1], "<p>long " * 100_000)]
    verdicts_df = url_filter.filter_urls(pages(spark, rows), URL_RULES)
    expected = [(page_id, *URL_RULE_CASES[url]) for page_id, url, _ in rows]
    assert sorted(
        (tuple(row[:5]) for row in verdicts_df.collect()), key=repr
    ) == sorted(expected, key=repr)
    assert not any(
        keyword in get_physical_plan(verdicts_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_empty_input_and_no_rules(spark):
    assert url_filter.filter_urls(pages(spark, []), []).count() == 0


def test_extracts_links_from_visible_anchors(spark):
    html = """<A class=x HREF='//B.org/x'>b</A><a href=https://c.org>c</a><a href="http://c.org/2"></a><a href="/local">
        <a href="http://a.org/self"><!-- <a href="http://d.org"> --><script>"<a href='http://e.org'>"</script>
        <a data-href="http://f.org"><link href="http://g.org">"""
    links_df = url_filter.extract_host_links(
        pages(spark, [(1, "http://a.org/", html), (2, None, html)])
    )
    assert sorted(map(tuple, links_df.collect())) == [
        ("a.org", "b.org"),
        ("a.org", "c.org"),
    ]


def test_distrust_propagates_to_linking_hosts_unless_outweighed_by_trust(spark):
    outlinks = {
        "good": ["news"],
        "news": ["bad"],
        "farm": ["bad"],
        "feeder": ["farm"],
        "bad": ["victim"],
        "victim": [],
    }
    rows = [
        (
            index,
            f"http://{host}/",
            "".join(f'<a href="http://{target}/">x</a>' for target in targets),
        )
        for index, (host, targets) in enumerate(outlinks.items())
    ]
    seeds_df = create_small_dataframe(
        spark,
        [("good", "allow"), ("bad", "block"), ("bad", "allow")],
        "host string, verdict string",
    )
    verdicts_df = url_filter.filter_urls(pages(spark, rows), [], seeds_df)
    assert {row.host for row in verdicts_df.collect() if row.verdict == "block"} == {
        "bad",
        "farm",
        "feeder",
    }


def test_isolated_seeds_do_not_affect_scores_or_verdicts(spark):
    edges = [
        ("good", "blog"),
        ("blog", "news"),
        ("news", "bad"),
        ("farm", "bad"),
        ("feeder", "farm"),
    ]
    links_df = create_small_dataframe(spark, edges, "source string, target string")
    isolated_seeds = [
        (f"unlinked-{verdict}-{index}", verdict)
        for verdict in ("allow", "block")
        for index in range(3_000)
    ]

    def classify_with_seeds(extra_seeds):
        seeds_df = create_small_dataframe(
            spark,
            [("good", "allow"), ("bad", "block"), *extra_seeds],
            "host string, verdict string",
        )
        hosts = url_filter.classify_hosts(links_df, seeds_df).collect()
        return {row.host: row for row in hosts if not row.host.startswith("unlinked")}

    actual = classify_with_seeds(isolated_seeds)
    assert {host for host, row in actual.items() if row.verdict == "block"} == {
        "bad",
        "farm",
        "feeder",
    }
    assert actual["feeder"].distrust == pytest.approx(url_filter.DAMPING**2 / 2)
    assert actual == classify_with_seeds([])


@pytest.mark.parametrize(
    "broadcast_bytes, damping", [(joins.BROADCAST_BYTES, 0.3), (-1, url_filter.DAMPING)]
)
def test_pagerank_matches_linear_system_solution(
    spark, monkeypatch, broadcast_bytes, damping
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(url_filter, "TARGETS_PER_PART", 4)
    rng, n = random.Random(0), 30
    edges = {
        (rng.choice([0, rng.randrange(n - 3)]), rng.randrange(n)) for _ in range(120)
    }
    transition_matrix = np.zeros((n, n))
    transition_matrix[tuple(zip(*edges))] = 1
    transition_matrix /= np.maximum(transition_matrix.sum(axis=1, keepdims=True), 1)
    expected = np.linalg.solve(
        np.eye(n) - damping * transition_matrix.T, np.arange(n) < 2
    )

    links_df = create_small_dataframe(
        spark, [(str(a), str(b)) for a, b in edges], "source string, target string"
    )
    seeds_df = create_small_dataframe(spark, [("0",), ("1",)], "host string")
    scores = collect_by_id(
        url_filter.personalised_pagerank(links_df, seeds_df, damping, tolerance=0.005)
    )
    assert (
        sum(abs(scores.get(str(host), (0,))[0] - expected[host]) for host in range(n))
        < 0.005
    )


def test_hub_adjacency_list_is_split_and_propagation_shuffles_only_scores(spark):
    links_df = create_small_dataframe(
        spark, [("hub", str(n)) for n in range(300)], "host string, target string"
    )
    hubs_df = create_small_dataframe(
        spark, [("hub", 300, 10)], "host string, n_targets long, n_parts long"
    )
    initial_scores_df = create_small_dataframe(
        spark, [("hub", 1.0, 10)], "host string, score double, n_parts long"
    )
    with cached(
        url_filter._build_adjacency_lists(links_df, hubs_df, 0.6)
    ) as adjacency_df:
        assert max(len(row.targets) for row in adjacency_df.collect()) < 60
        scores_df = url_filter._propagate_scores(
            initial_scores_df, initial_scores_df, adjacency_df
        )
        shuffle_keys = re.findall(
            r"Exchange hashpartitioning\((.*?), \d+\), ENSURE_REQUIREMENTS",
            get_physical_plan(scores_df),
        )
        assert [re.sub(r"#\w+", "", keys) for keys in shuffle_keys] == [
            "host",
            "host, part",
        ]
        assert sorted(row.score for row in scores_df.collect()) == pytest.approx(
            [0.002] * 300 + [1.0]
        )

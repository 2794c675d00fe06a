"""The rank update and its semantics, against values derived by hand."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from conftest import corpus
from pyspark.sql import functions as F

from linkrank.operators.pagerank import rank_lines
from linkrank.operators.rank import link_edges, rank_graph

TOL = 1e-11

# A fork that joins again, a page nothing links to, and an empty line, which N leaves out.
FORK = [
    "<title>Inn</title> <text>[[Mill]][[Quay]]</text>",
    "<title>Mill</title> <text>[[Quay]]</text>",
    "<title>Quay</title> <text>[[Inn]]</text>",
    "<title>Shed</title> <text>[[Quay]][[Mill]][[Inn]][[Inn]]</text>",
    "",
]
FORK_AFTER_1 = {
    "Inn": 0.46875,
    "Mill": 0.309375,
    "Quay": 0.521875,
    "Shed": 0.15,
}
FORK_AFTER_10 = {
    "Inn": 1.270736029837,
    "Mill": 0.703961487675,
    "Quay": 1.284679269466,
    "Shed": 0.15,
}

# A hub with spokes, one of which also links to itself; no link leaves the graph.
WHEEL = [
    "<title>Hub</title> <text>[[a]][[b]][[c]]</text>",
    "<title>a</title> <text>[[Hub]]</text>",
    "<title>b</title> <text>[[Hub]][[a]]</text>",
    "<title>c</title> <text>[[c]][[Hub]]</text>",
    "<title>d</title> <text>[[b]]</text>",
]
WHEEL_AFTER_10 = {
    "Hub": 1.539968035177,
    "a": 0.859413996572,
    "b": 0.698144468916,
    "c": 0.964975881973,
    "d": 0.15,
}

# Edge cases: repeated and missing targets, a dangling page, a repeated
# title, links outside the text element, an untitled line and blank lines.
EDGE_CASES = [
    "<title>A</title><text>[[B]][[B]][[Ghost]][[Sink]]</text>",
    "<title>B</title><comment>[[C]]</comment><text xml:space=\"preserve\">[[A]]</text>",
    "<title>B</title><text>[[B]]</text>",
    "<title>C</title><text>[[A|alias]][[A]]</text>",
    "<title>Sink</title><text>no links</text>",
    "<title>Lost é</title><text>[[Ghost]]</text>",
    "<title>Bare</title>",
    "<text>[[A]]</text>",
    " ",
    "",
]
EDGE_AFTER_1 = {"B": 0.244444444444, "A": 0.244444444444, "C": 0.15, "Lost é": 0.15}
EDGE_AFTER_10 = {"B": 0.598064740129, "A": 0.465489014853, "C": 0.15, "Lost é": 0.15}


def ranks_of(df):
    return {r["title"]: r["rank"] for r in df.collect()}


def assert_ranks(got, expected, tol=TOL):
    assert set(got) == set(expected)
    for title, value in expected.items():
        assert got[title] == pytest.approx(value, abs=tol), title


@pytest.mark.parametrize(
    "lines,after_1,after_10",
    [(FORK, FORK_AFTER_1, FORK_AFTER_10), (WHEEL, None, WHEEL_AFTER_10),
     (EDGE_CASES, EDGE_AFTER_1, EDGE_AFTER_10)],
)
def test_ranks_match_hand_derived_values(spark, lines, after_1, after_10):
    df = corpus(spark, lines)
    if after_1:
        assert_ranks(ranks_of(rank_lines(df, updates=1).result()), after_1)
    assert_ranks(ranks_of(rank_lines(df).result()), after_10)


def test_page_nothing_reaches_scores_exactly_one_minus_damping(spark):
    got = ranks_of(rank_lines(corpus(spark, EDGE_CASES)).result())
    assert got["C"] == 0.15000000000000002


def test_n_counts_lines_not_pages(spark):
    ranking = rank_lines(corpus(spark, EDGE_CASES), updates=0)
    assert ranking.n_docs == 9
    assert all(v == pytest.approx(1 / 9) for v in ranks_of(ranking.result()).values())


def test_empty_corpus_gives_empty_ranking(spark):
    ranking = rank_lines(corpus(spark, []))
    assert ranking.n_docs == 0
    assert ranking.result().count() == 0


def test_salted_layout_gives_the_same_ranks(spark):
    df = corpus(spark, WHEEL + EDGE_CASES)
    plain = ranks_of(rank_lines(df).result())
    salted = ranks_of(rank_lines(df, edges_per_bucket=1).result())
    assert set(plain) == set(salted)
    for title in plain:
        assert salted[title] == pytest.approx(plain[title], rel=1e-12)


def brute_force(lines_titles_links, n_docs, updates=10, d=0.85):
    out = defaultdict(list)
    for title, links in lines_titles_links:
        out[title].extend(links)
    active = {t for t, links in out.items() if links}
    ranks = {t: 1.0 / n_docs for t in active}
    for _ in range(updates):
        inbound = defaultdict(float)
        for u in active:
            for v, k in Counter(out[u]).items():
                inbound[v] += k * ranks[u] / len(out[u])
        ranks = {v: (1 - d) + d * inbound[v] for v in active}
    return ranks


def test_random_graphs_match_a_brute_force_ranking(spark):
    rng = random.Random(7)
    names = [f"P{i}" for i in range(40)] + ["Missing"]
    pages, lines = [], []
    for i in range(80):
        title = rng.choice(names[:40])
        links = [rng.choice(names) for _ in range(rng.randint(0, 6))]
        pages.append((title, links))
        lines.append(f"<title>{title}</title><text>" + "".join(f"[[{x}]]" for x in links) + "</text>")
    lines += ["", "junk line"]
    expected = brute_force(pages, n_docs=81)
    got = ranks_of(rank_lines(corpus(spark, lines), edges_per_bucket=2).result())
    assert set(got) == set(expected)
    for t in expected:
        assert got[t] == pytest.approx(expected[t], rel=1e-12)


def test_stopping_and_resuming_equals_running_through(spark):
    df = corpus(spark, WHEEL)
    through = ranks_of(rank_lines(df).result())
    first = rank_lines(df, updates=4).result()
    edges = link_edges(
        df.select(F.regexp_extract("line", "<title>(.+?)</title>", 1).alias("title"),
                  F.regexp_extract_all("line", F.lit(r"\[\[(.+?)\]\]"), 1).alias("links"))
    )
    resumed = rank_graph(edges, first, updates=6)
    got = ranks_of(resumed)
    for t in through:
        assert got[t] == pytest.approx(through[t], rel=1e-12)


def test_total_rank_follows_the_mass_identity_when_no_mass_is_lost(spark):
    # Every page links only to pages with links, so no mass is lost:
    # the total after k updates is N' - (N' - N' * r0) * 0.85^k with N' pages.
    df = corpus(spark, WHEEL)
    total = sum(ranks_of(rank_lines(df).result()).values())
    n = len(WHEEL)
    assert total == pytest.approx(n - (n - n * (1 / n)) * 0.85 ** 10, rel=1e-12)


def brute_force_fixed_point(lines_titles_links, n_docs, tolerance, max_updates, d=0.85):
    out = defaultdict(list)
    for title, links in lines_titles_links:
        out[title].extend(links)
    active = {t for t, links in out.items() if links}
    ranks = {t: 1.0 / n_docs for t in active}
    for step in range(1, max_updates + 1):
        inbound = defaultdict(float)
        for u in active:
            for v, k in Counter(out[u]).items():
                inbound[v] += k * ranks[u] / len(out[u])
        new = {v: (1 - d) + d * inbound[v] for v in active}
        change = max(abs(new[v] - ranks[v]) for v in active)
        ranks = new
        if change < tolerance:
            return ranks, step
    return ranks, max_updates


@pytest.mark.parametrize("block,max_updates", [(5, 1000), (3, 1000), (7, 12)])
def test_fixed_point_stops_at_the_first_settled_update(spark, block, max_updates):
    from linkrank.operators.pagerank import initial_rank
    from linkrank.operators.rank import initial_ranks, prepare_graph, run_to_fixed_point

    pages = [("Hub", ["a", "b", "c"]), ("a", ["Hub"]), ("b", ["Hub", "a", "Gone"]), ("c", ["c", "Hub"]),
             ("d", ["b", "b", "Bare"]), ("Bare", [])]
    lines = [f"<title>{t}</title><text>" + "".join(f"[[{x}]]" for x in links) + ".</text>"
             for t, links in pages] + ["", " "]
    want, steps = brute_force_fixed_point(pages, n_docs=7, tolerance=1e-10, max_updates=max_updates)
    graph = prepare_graph(link_edges(
        corpus(spark, lines).select(
            F.regexp_extract("line", "<title>(.+?)</title>", 1).alias("title"),
            F.regexp_extract_all("line", F.lit(r"\[\[(.+?)\]\]"), 1).alias("links"),
        )
    ))
    try:
        start = initial_ranks(graph, initial_rank(7))
        got_df, applied = run_to_fixed_point(graph, start, 1e-10, max_updates, block)
        got = ranks_of(got_df)
    finally:
        graph.release()
    assert applied == steps
    assert set(got) == set(want)
    for t in want:
        assert got[t] == pytest.approx(want[t], rel=1e-12)


def test_a_long_run_frees_what_earlier_updates_left_on_disk(spark):
    from linkrank.operators.rank import initial_ranks, prepare_graph, run_to_fixed_point

    files = lambda: spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().getAllFiles().size()
    graph = prepare_graph(spark.createDataFrame([("a", "a", 1), ("a", "b", 1), ("b", "b", 1)], "src string, dst string, multiplicity long"))
    before = files()
    try:
        run_to_fixed_point(graph, initial_ranks(graph, F.lit(1.0)), 1e-10, 60)
        # Every update writes at least one file for each partition.
        assert files() - before < 60 * graph.partitions
    finally:
        graph.release()


def test_links_to_pages_without_links_are_not_sent_with_every_update(spark):
    from linkrank.operators.rank import initial_ranks, prepare_graph, update

    graph = prepare_graph(spark.createDataFrame([("a", "b", 1), ("b", "Gone", 3), ("b", "a", 1)], "src string, dst string, multiplicity long"))
    try:
        rows = {r["title"]: r["rank"] for r in update(graph, initial_ranks(graph, F.lit(1.0))).collect()}
    finally:
        graph.release()
    assert rows == pytest.approx({"a": 0.15 + 0.85 / 4, "b": 1.0})


def test_all_damping_factors_share_one_layout_of_the_links(spark, monkeypatch):
    from linkrank.operators import rank
    from linkrank.plans import ranking_jobs

    made, plain = [], rank.prepare_graph
    for module in (rank, ranking_jobs):
        monkeypatch.setattr(module, "prepare_graph", lambda *a, **k: made.append(1) or plain(*a, **k))
    lines = corpus(spark, ["<title>a</title><text>[[a]] [[b]] x</text>", "<title>b</title><text>[[a]] x</text>"])
    got = {(r["damping"], r["title"]) for r in ranking_jobs.rank_by_damping(lines, (0.0, 0.5, 1.0)).collect()}
    assert got == {(d, t) for d in (0.0, 0.5, 1.0) for t in "ab"} and len(made) == 1

"""Triangles, cores and centrality against plain Python on a small wiki with hubs."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from linkrank.operators.centrality import page_centrality
from linkrank.operators.neighbours import link_triangles, page_cores

EDGES = "src string, dst string, multiplicity bigint"


@pytest.fixture(scope="module")
def wiki(spark):
    """(edges, their table): a hub, a dense group, a chain, a page alone, links to pages without links."""
    rng = np.random.default_rng(6)
    edges = {(f"P{a}", f"P{b}") for a, b in rng.integers(0, 60, (150, 2))}
    edges |= {(f"P{i}", "Hub") for i in range(60)} | {("Hub", "P1")} | {(f"D{a}", f"D{b}") for a, b in combinations(range(7), 2)} | {("D6", "D0")}
    edges |= {(f"C{i}", f"C{i + 1}") for i in range(9)} | {("Alone", "Alone"), ("Alone", "Nowhere"), ("D1", "C9")}
    return edges, spark.createDataFrame([(a, b, 1 + len(a) % 2) for a, b in sorted(edges)], EDGES).repartition(5)


def neighbours(edges):
    active = {a for a, _ in edges}
    out = {a: set() for a in active}
    for a, b in edges:
        if a != b and b in active:
            out[a].add(b)
            out[b].add(a)
    return out


def test_triangles_equal_brute_force(wiki):
    near = neighbours(wiki[0])
    want = {}
    for page, around in near.items():
        closed = sum(b in near[a] for a, b in combinations(around, 2))
        want[page] = (len(around), closed, closed / (len(around) * (len(around) - 1) / 2) if len(around) > 1 else None)
    got = {r["title"]: tuple(r)[1:] for r in link_triangles(wiki[1]).collect()}
    assert got == want and want["Hub"][1] > 50
    assert link_triangles(wiki[1].limit(0)).count() == 0


def test_cores_equal_plain_peeling(wiki):
    near = neighbours(wiki[0])
    left, core, k = {p: set(n) for p, n in near.items()}, {}, 0
    while left:
        page = min(left, key=lambda p: len(left[p]))
        k = max(k, len(left[page]))
        core[page] = k
        for other in left.pop(page):
            left[other].discard(page)
    got = {r["title"]: (r["neighbours"], r["core"]) for r in page_cores(wiki[1]).collect()}
    assert got == {p: (len(near[p]), core[p]) for p in near} and core["D3"] == 6
    assert page_cores(wiki[1].limit(0)).count() == 0


def test_centrality_equals_a_search_from_every_page(spark, wiki):
    titles = {a for a, _ in wiki[0]} | {"C9", "Unlinked"}
    clicks = {t: {} for t in titles}
    for start in titles:
        reached, frontier, far = {start}, {start}, 0
        while frontier:
            far += 1
            frontier = {b for a, b in wiki[0] if a in frontier and b in titles} - reached
            reached |= frontier
            for page in frontier:
                clicks[page][start] = far
    table = spark.createDataFrame([(t,) for t in titles], "title string")
    got = {r["title"]: (r["reached_from"], r["centrality"]) for r in page_centrality(table, wiki[1]).collect()}
    assert got.keys() == titles and got["Unlinked"] == (0, 0.0) and len(clicks["C9"]) > 9
    for page, near in clicks.items():
        # Sets of this size are exact in a sketch.
        assert got[page] == (len(near), pytest.approx(sum(1 / n for n in near.values()), rel=1e-9))


def test_cores_are_found_over_numbers_instead_of_titles(spark, monkeypatch):
    from linkrank.operators import neighbours

    seen, plain = [], neighbours.both_ways
    monkeypatch.setattr(neighbours, "both_ways", lambda pairs: seen.append(dict(pairs.dtypes)) or plain(pairs))
    edges = spark.createDataFrame([("a", "b", 1), ("b", "c", 2), ("c", "a", 1), ("d", "a", 1), ("e", "e", 1)],
                                  "src string, dst string, multiplicity bigint")
    got = {r["title"]: (r["neighbours"], r["core"]) for r in neighbours.page_cores(edges).collect()}
    assert got == {"a": (3, 2), "b": (2, 2), "c": (2, 2), "d": (1, 1), "e": (0, 0)}
    assert seen == [{"a": "bigint", "b": "bigint"}]

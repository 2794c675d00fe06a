"""Communities: planted groups, and modularity against its plain formula."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from linkrank.operators import communities
from linkrank.operators.neighbours import neighbour_pairs
from linkrank.sources.storage import written

EDGES = "src string, dst string, multiplicity bigint"


def plain_modularity(pairs, group):
    m = len(pairs)
    degree = {}
    for page in (p for pair in pairs for p in pair):
        degree[page] = degree.get(page, 0) + 1
    inside = sum(group[a] == group[b] for a, b in pairs) / m
    return inside - sum((sum(d for p, d in degree.items() if group[p] == g) / (2 * m)) ** 2 for g in set(group.values()))


@pytest.fixture(scope="module")
def planted(spark):
    """(pairs, edge table): four groups of twelve pages with few links between them, and a page alone."""
    rng = random.Random(11)
    names = [f"{g}{i:02}" for i in range(12) for g in "ABCD"]
    pairs = sorted({(a, b) for a, b in combinations(sorted(names), 2) if rng.random() < (0.6 if a[0] == b[0] else 0.03)})
    edges = pairs + [(b, a) for a, b in pairs[::3]] + [(n, "Nowhere") for n in names] + [("Alone", "Alone")]
    return pairs, spark.createDataFrame([(a, b, 1) for a, b in edges], EDGES).repartition(4)


def test_planted_groups_are_found(planted):
    pairs, edges = planted
    rows = {r["title"]: r for r in communities.page_communities(edges).collect()}
    assert {t: r["community"] for t, r in rows.items()} == {t: "Alone" if t == "Alone" else t[0] + "00" for t in rows}
    assert tuple(rows["Alone"])[2:] == (1, 0, 0)
    around = [b if a == "A00" else a for a, b in pairs if "A00" in (a, b)]
    assert tuple(rows["A00"])[2:] == (12, len(around), sum(p[0] == "A" for p in around))


def test_rounds_never_lower_modularity(spark, planted, monkeypatch):
    pairs, edges = planted
    seen, plain = [], communities.modularity
    monkeypatch.setattr(communities, "modularity", lambda *a: seen.append(plain(*a)) or seen[-1])
    got = {r["title"]: r["community"] for r in communities.page_communities(edges).collect()}
    # What was kept is the best of all that was tried, and beats every page on its own.
    assert plain_modularity(pairs, got) == pytest.approx(max(seen)) and max(seen) > seen[0] + 0.5
    both = neighbour_pairs(edges).select("a", "b").union(neighbour_pairs(edges).select("b", "a")).toDF("src", "dst")
    groups = {t: t[1:] for pair in pairs for t in pair}
    table = spark.createDataFrame(list(groups.items()), "node string, community string")
    assert plain(both.withColumn("weight", F.lit(1)), table) == pytest.approx(plain_modularity(pairs, groups))


def test_a_wiki_without_links_has_no_communities(planted):
    assert communities.page_communities(planted[1].limit(0)).count() == 0


def test_a_community_is_connected(spark, planted, monkeypatch):
    # A search that puts all nodes into one group, though the two halves don't touch.
    monkeypatch.setattr(communities, "_settle", lambda links, total: links.groupBy(F.col("src").alias("node")).agg(
        F.sum("weight").alias("strength")).withColumn("community", F.lit(0).cast("bigint")))
    monkeypatch.setattr(communities, "modularity", lambda links, groups, seen=[0.0, 0.5, 0.5]: seen.pop(0))
    edges = spark.createDataFrame([("a", "b", 1), ("b", "a", 1), ("c", "d", 1), ("d", "c", 1)], EDGES)
    got = {r["title"]: (r["community"], r["pages"]) for r in communities.page_communities(edges).collect()}
    assert got == {"a": ("a", 2), "b": ("a", 2), "c": ("c", 2), "d": ("c", 2)}


def test_planning_does_not_slow_down_with_the_rounds(spark, planted):
    def guess(df):
        return len(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))

    links = spark.createDataFrame([(a, a ^ b, 1) for a in range(8) for b in (1, 2, 4)], "src long, dst long, weight long")
    groups = links.groupBy(F.col("src").alias("node")).agg(F.sum("weight").alias("strength")).withColumn("community", F.col("node"))
    digits = []
    for turn in range(4):
        groups = written(communities.moved(links, groups, 24, turn, True), "test")
        digits.append(guess(groups))
    assert max(digits) < 6

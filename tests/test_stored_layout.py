"""A link graph stored by page: ranks go on from it, and its edges stay where they are."""

from __future__ import annotations

import pytest

from linkrank.operators.rank import initial_ranks, prepare_graph, rank_graph, run_updates, update
from linkrank.sources.stored_layout import open_rank_graph, write_rank_graph

EDGES = [("a" if i % 3 else "b", f"P{i % 23}", f"P{(i * i + 3) % 29}", 1 + i % 2) for i in range(150)]


@pytest.mark.parametrize("per_bucket", [1000, 3])
def test_updates_go_on_over_stored_edges(spark, tmp_path, per_bucket):
    edges = spark.createDataFrame(sorted({e[:3]: e for e in EDGES}.values()), "run string, src string, dst string, multiplicity bigint")
    start = edges.selectExpr("run", "src AS title", "0.5D AS rank").distinct()
    graph = prepare_graph(edges, ["run"], edges_per_bucket=per_bucket)
    write_rank_graph(graph, str(tmp_path / "graph"))
    graph.release()
    opened = open_rank_graph(spark, str(tmp_path / "graph"))
    assert opened.salted == (per_bucket == 3)
    ranks = run_updates(opened, initial_ranks(opened, start), 4)
    want = rank_graph(edges, start, ["run"], updates=4)
    key = lambda df: {(r["run"], r["title"]): r["rank"] for r in df.collect()}
    assert key(ranks) == pytest.approx(key(want), rel=1e-12)
    # Whatever the session's number of partitions, only ranks and contributions are exchanged.
    for parts in ("8", "5"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        following = update(opened, update(opened, initial_ranks(opened, start)))
        plan = following._jdf.queryExecution().executedPlan().toString().split("\n")
        scans = [i for i, line in enumerate(plan) if "Bucketed: true" in line]
        # Between a scan of the edges and the join above it lie only a filter and a projection.
        assert len(scans) == 2 and not any("Exchange" in line for i in scans for line in plan[i - 4:i])
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    opened.release()
    with pytest.raises(Exception, match="non-empty"):
        write_rank_graph(prepare_graph(edges, ["run"]), str(tmp_path / "graph"))

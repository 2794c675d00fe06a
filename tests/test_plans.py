"""Physical plans: pruned scans, no Python in the ranking, one exchange per update."""

from __future__ import annotations

from conftest import corpus

from linkrank.operators.corpus import page_lines
from linkrank.operators.pagerank import initial_rank
from linkrank.operators.rank import checkpoint, initial_ranks, link_edges, prepare_graph, update
from linkrank.operators.reach import arrivals, in_place
from linkrank.plans.common import load_corpus


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_parsing_reads_only_the_line_column(spark, data_dir):
    lines = load_corpus(spark, f"{data_dir}/sf0.001")
    plan = plan_text(link_edges(page_lines(lines)))
    assert "ReadSchema: struct<line:string>" in plan or "struct<line:string>" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_an_update_shuffles_only_the_contributions(spark):
    lines = corpus(spark, [f"<title>P{i}</title><text>[[P{(i * 7) % 50}]][[P{(i * 3) % 50}]]</text>"
                           for i in range(50)])
    graph = prepare_graph(link_edges(page_lines(lines)))
    try:
        start = initial_ranks(graph, initial_rank(50))
        plan = plan_text(update(graph, start))
        # The cached edges are joined where they lie; the only exchange in the
        # update itself is the one that sums contributions per target.
        assert plan.count("Exchange hashpartitioning(title") == 1
        # The next update joins the ranks where that sum left them.
        plan = plan_text(update(graph, update(graph, start)))
        assert plan.count("Exchange hashpartitioning(title") == 2
        assert "InMemoryTableScan" in plan
        # The edges stay cached after an update has run, and the next one reads them there.
        first = checkpoint(update(graph, start))
        assert graph.edges.storageLevel.useMemory
        plan = plan_text(update(graph, first))
        assert plan.count("Exchange hashpartitioning(title") <= 2
        assert "marker" in plan.partition("InMemoryTableScan")[2]
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    finally:
        graph.release()


def test_hub_sources_are_split_over_buckets(spark):
    lines = corpus(spark, ["<title>Hub</title><text>" + "".join(f"[[T{i}]]" for i in range(40)) + "</text>"]
                   + [f"<title>T{i}</title><text>[[Hub]]</text>" for i in range(40)])
    graph = prepare_graph(link_edges(page_lines(lines)), edges_per_bucket=8)
    try:
        assert graph.salted
        buckets = graph.edges.where("src = 'Hub' AND NOT marker").select("bucket").distinct().count()
        assert buckets > 1
    finally:
        graph.release()


def test_top_pages_take_the_first_k_without_a_full_sort(spark):
    from linkrank.plans.ranking_jobs import top_pages

    ranks = spark.createDataFrame([(f"P{i}", float(i % 7)) for i in range(500)], "title string, rank double")
    plan = plan_text(top_pages(ranks, 10))
    # Each task keeps its own first k; only those k rows per task are merged.
    assert "TakeOrderedAndProject" in plan


def test_links_stay_in_place_while_values_spread(spark):
    links = in_place(spark.createDataFrame([("A", "B"), ("B", "C")], "src string, dst string"))
    state = spark.createDataFrame([("A", 1, True)], "title string, value int, changed boolean")
    plan = plan_text(arrivals(state, links, lambda value: value))
    links.unpersist()
    # Only the sent values are partitioned by src, and the arrived ones by dst.
    own = plan[:plan.index("InMemoryRelation")]
    assert "Exchange hashpartitioning(dst" in own and "Exchange hashpartitioning(src" not in own

"""Jobs that rank the pages of the dump and report on the ranking."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.namespaces import CATEGORY_NAMESPACE, with_namespace
from linkrank.functions.ordering import ranking_order
from linkrank.operators import graph as G
from linkrank.operators.corpus import merge_parsed_keys
from linkrank.operators.order import number_rows, top_k, with_ties
from linkrank.operators.pagerank import (
    counted_profile,
    initial_rank,
    page_graph_table,
    rank_edges,
    rank_lines,
    stored_edges,
)
from linkrank.operators.rank import (
    DAMPING,
    UPDATES,
    checkpoint,
    initial_ranks,
    prepare_graph,
    run_to_fixed_point,
    run_updates,
)
from linkrank.plans.common import load_corpus, load_namespaces, output_dir, store
from linkrank.sources.sinks import ranking_lines, write_ranking_text

TOP = 100
DAMPINGS = (0.5, 0.7, 0.85, 0.95)
QUANTILES = [0.5, 0.9, 0.99, 0.999]


def rank_corpus(lines: DataFrame, out_dir: str, updates: int = UPDATES,
                damping: float = DAMPING) -> DataFrame:
    """Ranks a dump and writes its ranking as text; returns title, rank.

    The steps are those of a batch ranking run: count N and parse the links in
    one pass over the dump, store the link graph (title rows with the initial
    rank 1/N and edge rows; see `page_graph_table`) under `out_dir/graph`,
    run the updates on the stored edges and write `title<TAB>rank` lines, rank
    descending then title, to `out_dir/ranking`.
    Nothing outside `out_dir` is written, and an existing path is never
    replaced, so a failed run leaves no partial ranking behind.
    """
    return _rank_profile(*counted_profile(lines), out_dir, updates, damping)


def rank_pages(pages: DataFrame, n_docs: int, out_dir: str, updates: int = UPDATES,
               damping: float = DAMPING) -> DataFrame:
    """The steps of `rank_corpus` after N is known, from page lines (title, links)."""
    return _rank_profile(G.link_profile(pages), n_docs, out_dir, updates, damping)


def _rank_profile(profile: DataFrame, n_docs: int, out_dir: str, updates: int, damping: float) -> DataFrame:
    graph = store(page_graph_table(profile, n_docs), f"{out_dir}/graph", partition_by=["kind"])
    ranking = rank_edges(stored_edges(graph), n_docs, updates=updates, damping=damping,
                         edges_stored=True).result()
    write_ranking_text(with_ties(ranking), f"{out_dir}/ranking")
    return ranking


def rank_corpus_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return rank_corpus(load_corpus(spark, tables_dir), output_dir(spark, "rank-corpus", out_dir))


def rank_by_damping(lines: DataFrame, dampings: Sequence[float] = DAMPINGS) -> DataFrame:
    """damping, title, rank: the dump ranked once under each factor, from one parse and one layout of its links.

    A factor below 0 or above 1 raises a ValueError.
    """
    if not dampings or any(not 0 <= d <= 1 for d in dampings):
        raise ValueError("damping factors must lie in [0, 1]")
    profile, n_docs = counted_profile(lines)
    graph = prepare_graph(G.profile_edges(profile), edges_stored=True)
    try:
        start = initial_ranks(graph, initial_rank(n_docs))
        ranked = [run_updates(replace(graph, damping=float(d)), start)
                  .select(F.lit(float(d)).alias("damping"), "title", "rank") for d in dampings]
        return reduce(DataFrame.unionByName, ranked)
    finally:
        graph.release()


def rank_by_damping_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rank_by_damping(load_corpus(spark, tables_dir))


def rank_clean_corpus_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ranking after merging re-delivered files by (source_file, line_no).

    The merge comes first and keeps one parsed row per key (see
    `merge_parsed_keys`); it is checkpointed, so counting N and building the
    graph read it without merging or parsing again.
    """
    merged = checkpoint(merge_parsed_keys(load_corpus(spark, tables_dir)))
    n_docs = int(merged.agg(F.count_if("is_doc").alias("n")).first()["n"])
    pages = merged.where(F.col("title").isNotNull()).select("source_file", "line_no", "title", "links")
    return rank_pages(pages, n_docs, output_dir(spark, "rank-clean-corpus", out_dir))


def _ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rank_lines(load_corpus(spark, tables_dir)).ranks


def top_pages(ranks: DataFrame, k: int = TOP) -> DataFrame:
    """position, title, rank of the k highest-ranked pages."""
    top = top_k(with_ties(ranks.select("title", "rank")), k, ranking_order())
    return top.select("position", "title", "rank")


def top_pages_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The 100 highest-ranked pages, also written as title<TAB>rank lines."""
    top = top_pages(_ranks(spark, tables_dir))
    path = output_dir(spark, "top-pages", out_dir)
    top.coalesce(1).sortWithinPartitions("position").select(ranking_lines(top)).write.mode(
        "errorifexists"
    ).text(path)
    return top


def page_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ranked page: rank, out_degree, in_links and the lines titled with it."""
    lines = load_corpus(spark, tables_dir)
    # One parse: the materialised profile feeds both the ranking and the report.
    profile, n_docs = counted_profile(lines)
    titles, edges = G.profile_titles(profile), G.profile_edges(profile)
    ranks = rank_edges(edges, n_docs, edges_stored=True).ranks
    arriving = G.target_table(edges).select(F.col("target").alias("title"), "in_links")
    counts = titles.select("title", "n_lines")
    report = ranks.select("title", "rank", "out_degree").join(arriving, "title", "left").join(
        counts, "title"
    )
    return report.select(
        "title", "rank", F.col("out_degree").cast("bigint").alias("out_degree"),
        F.coalesce("in_links", F.lit(0)).cast("bigint").alias("in_links"), "n_lines",
    )


def rank_steps(lines: DataFrame) -> DataFrame:
    """title, iteration, rank, prev_rank: each page after each update, unnested from one stored table."""
    ranks = rank_lines(lines, keep_history=True).ranks
    steps = F.zip_with(F.slice("hist", 2, UPDATES), F.slice("hist", 1, UPDATES),
                       lambda new, old: F.struct(new.alias("rank"), old.alias("prev_rank")))
    return ranks.select("title", F.posexplode(steps).alias("step", "ranks")).select(
        "title", (F.col("step") + 1).alias("iteration"), "ranks.*")


def rank_trajectory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's rank after each of the ten updates."""
    return rank_steps(load_corpus(spark, tables_dir)).select("title", "iteration", "rank")


def rank_convergence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per update: total rank, summed and largest absolute change since the last."""
    change = F.abs(F.col("rank") - F.col("prev_rank"))
    found = rank_steps(load_corpus(spark, tables_dir)).groupBy("iteration").agg(
        F.sum("rank").alias("total"), F.sum(change).alias("l1_change"), F.max(change).alias("max_change"))
    # A dump without ranked pages still has its ten updates.
    every = spark.range(1, UPDATES + 1).select(F.col("id").cast("int").alias("iteration"))
    return every.join(F.broadcast(found), "iteration", "left").fillna(0.0)


def rank_fixed_point_job(spark: SparkSession, tables_dir: str, tolerance: float = 1e-10,
                         max_updates: int = 1000) -> DataFrame:
    """Ranks at the fixed point of the update, with the number of updates applied."""
    lines = load_corpus(spark, tables_dir)
    profile, n_docs = counted_profile(lines)
    graph = prepare_graph(G.profile_edges(profile), edges_stored=True)
    try:
        start = initial_ranks(graph, initial_rank(n_docs))
        ranks, applied = run_to_fixed_point(graph, start, tolerance, max_updates)
        ranks = ranks.select("title", "rank", F.lit(applied).cast("int").alias("updates"))
        return store(ranks, output_dir(spark, "fixed-point", None))
    finally:
        graph.release()


def namespace_summary(ranks: DataFrame, namespaces: DataFrame) -> DataFrame:
    """Per namespace with ranked pages: ns_id, canonical, pages, rank_sum, top_title."""
    placed = with_ties(with_namespace(ranks.select("title", "rank"), namespaces), ["ns_id"])
    best = F.min(F.struct((-F.col("tie_rank")).alias("k"), F.col("title").alias("t")))
    summary = placed.groupBy("ns_id").agg(
        F.first("canonical").alias("canonical"),
        F.count(F.lit(1)).cast("bigint").alias("pages"),
        F.sum("rank").alias("rank_sum"),
        best.alias("best"),
    )
    return summary.select(
        F.col("ns_id").cast("int").alias("ns_id"), "canonical", "pages", "rank_sum",
        F.col("best.t").alias("top_title"),
    )


def namespace_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return namespace_summary(_ranks(spark, tables_dir), load_namespaces(spark, tables_dir))


def article_top_pages_job(spark: SparkSession, tables_dir: str, k: int = TOP) -> DataFrame:
    """The k highest-ranked pages of content namespaces."""
    placed = with_namespace(_ranks(spark, tables_dir).select("title", "rank"),
                            load_namespaces(spark, tables_dir))
    return top_pages(placed.where("content"), k)


def category_ranking_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All category pages, numbered by their rank in the whole graph."""
    placed = with_namespace(_ranks(spark, tables_dir).select("title", "rank"),
                            load_namespaces(spark, tables_dir))
    categories = placed.where(F.col("ns_id") == CATEGORY_NAMESPACE).select("title", "rank")
    return number_rows(with_ties(categories), ranking_order()).select("position", "title", "rank")


def approx_rank_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles (0.5, 0.9, 0.99, 0.999) of the final ranks."""
    ranks = _ranks(spark, tables_dir)
    return quantile_rows(ranks, "rank", "rank")


def quantile_rows(df: DataFrame, column: str, name: str, accuracy: int = 10000) -> DataFrame:
    """One row per quantile q: quantile, and `name` = approximate q-quantile of `column`.

    percentile_approx keeps a bounded summary per task and merges them, so the
    rank error is at most 1/accuracy of the rows at any size.
    """
    values = df.agg(F.percentile_approx(column, QUANTILES, accuracy).alias("v"))
    return values.select(
        F.posexplode("v").alias("i", name)
    ).select(
        F.element_at(F.array(*[F.lit(q) for q in QUANTILES]), F.col("i") + 1).alias("quantile"),
        name,
    )

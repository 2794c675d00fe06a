"""Jobs that build and profile the link graph of the dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.markup import REDIRECT_MARK, is_document, links_of, redirect_of, title_of
from linkrank.operators import graph as G
from linkrank.operators.corpus import document_count, page_lines
from linkrank.operators.pagerank import initial_rank
from linkrank.plans.common import load_corpus, output_dir, store


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_lines(load_corpus(spark, tables_dir))


def build_link_graph_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.build_link_graph(_pages(spark, tables_dir))


def generate_link_graph_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every title with all its links and the initial rank 1/N, stored as a table."""
    lines = load_corpus(spark, tables_dir)
    n_docs = document_count(lines)
    graph = G.build_link_graph(page_lines(lines)).select(
        "title", "links", initial_rank(n_docs).alias("rank")
    )
    return store(graph, output_dir(spark, "link-graph", out_dir))


def out_degrees_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.out_degrees(_pages(spark, tables_dir))


def drop_dangling_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.drop_dangling(_pages(spark, tables_dir))


def in_degrees_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.in_degrees(_pages(spark, tables_dir))


def missing_targets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.missing_targets(_pages(spark, tables_dir))


def dangling_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.dangling_pages(_pages(spark, tables_dir))


def reciprocal_links_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.reciprocal_links(_pages(spark, tables_dir))


def redirect_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Redirect pages with their targets and arriving links.

    The redirect lines come from a cheap substring filter on the line before
    any regex runs; the titles and links come from the one shared profile.
    """
    lines = load_corpus(spark, tables_dir)
    marked = lines.where(F.col("line").contains(REDIRECT_MARK))
    redirects = marked.select(
        title_of("line").alias("title"), redirect_of("line").alias("redirect_to")
    ).where(F.col("title").isNotNull() & F.col("redirect_to").isNotNull())
    return G.redirect_report(page_lines(lines), redirects)


def duplicate_titles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = load_corpus(spark, tables_dir)
    titled = lines.select(
        title_of("line").alias("title"), links_of("line").alias("links"), "line"
    ).where(F.col("title").isNotNull())
    return G.duplicate_titles(titled)


def self_links_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.self_links(_pages(spark, tables_dir))


def edge_list_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The weighted edge list, stored as a table."""
    edges = G.edge_list(_pages(spark, tables_dir))
    return store(edges, output_dir(spark, "edge-list", out_dir))


def decorated_links_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.decorated_links(_pages(spark, tables_dir))


def title_case_collisions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.title_case_collisions(_pages(spark, tables_dir))


def top_linked_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.top_linked_pages(_pages(spark, tables_dir), 100)


def corpus_stats(lines: DataFrame) -> DataFrame:
    """One-row profile of a dump and its link graph.

    Each figure comes from a map-side combined aggregate; the one-row results
    are stacked and folded into one row, so no step joins on a constant key.
    The regex parse runs once: row counts need only the line length, and
    every figure about titles and links comes from the shared link profile.
    """
    rows = lines.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_if(is_document("line")).cast("bigint").alias("n_docs"),
    )
    pages = page_lines(lines)
    titles, edges = G.graph_tables(pages)
    title_figures = titles.agg(
        F.coalesce(F.sum("n_lines"), F.lit(0)).cast("bigint").alias("titled_rows"),
        F.coalesce(F.sum("out_degree"), F.lit(0)).cast("bigint").alias("links"),
        F.count(F.lit(1)).cast("bigint").alias("titles"),
        F.count_if(F.col("out_degree") > 0).cast("bigint").alias("active"),
    )
    targets = G.target_table(edges)
    is_title = titles.select(F.col("title").alias("target"))
    missing = targets.join(is_title, "target", "left_anti").agg(
        F.coalesce(F.sum("in_links"), F.lit(0)).cast("bigint").alias("missing_links")
    )
    loops = edges.where(F.col("src") == F.col("dst")).agg(
        F.coalesce(F.sum("multiplicity"), F.lit(0)).cast("bigint").alias("self_links")
    )
    unreached = (
        titles.where(F.col("out_degree") > 0)
        .join(targets.select(F.col("target").alias("title")), "title", "left_anti")
        .agg(F.count(F.lit(1)).cast("bigint").alias("no_inlinks"))
    )
    stacked = rows
    for part in (title_figures, missing, loops, unreached):
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    names = ["n_rows", "n_docs", "titled_rows", "titles", "active", "links",
             "missing_links", "self_links", "no_inlinks"]
    return stacked.agg(*[F.max(n).cast("bigint").alias(n) for n in names])


def corpus_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus_stats(load_corpus(spark, tables_dir))

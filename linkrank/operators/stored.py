"""Operators over stored graph runs (run_id, title, links, rank, iteration).

Stored runs can be damaged by interrupted or foreign writes. `validate_graph`
decides, per run and title, whether the stored rows form one clean page, and
every other operator here starts from the clean graph it keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.operators.rank import DAMPING, damped, link_edges

GRAPH_COLUMNS = ["run_id", "title", "links", "rank", "iteration"]


def _bad_rank() -> F.Column:
    r = F.col("rank")
    return (
        r.isNull()
        | F.isnan(r)
        | (r == F.lit(float("inf")))
        | (r == F.lit(float("-inf")))
        | (r < 0)
    )


def graph_groups(saved: DataFrame) -> DataFrame:
    """Per run and title: n_rows, valid, reason and the row kept when valid.

    reason is the first that applies of 'null_links' (some row has null links),
    'bad_rank' (some rank is null, NaN, infinite or negative) and 'conflict'
    (the rows are not all equal); it is null for a clean page. Rows are equal
    when the smallest and the largest hash of their values agree, so one
    map-side combined aggregation does it all and the link lists move once.
    """
    stored_values = F.xxhash64("links", F.size("links"), "rank", "iteration", F.col("iteration").isNull())
    groups = saved.withColumn("variant", stored_values).groupBy("run_id", "title").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max(F.col("links").isNull()).alias("null_links"),
        F.max(_bad_rank()).alias("bad_rank"),
        (F.min("variant") != F.max("variant")).alias("conflict"),
        F.first("links").alias("links"),
        F.first("rank").alias("rank"),
        F.first("iteration").alias("iteration"),
    )
    reason = (
        F.when(F.col("null_links"), "null_links")
        .when(F.col("bad_rank"), "bad_rank")
        .when(F.col("conflict"), "conflict")
    )
    return groups.select(
        "run_id", "title", "n_rows", reason.isNull().alias("valid"), reason.alias("reason"),
        "links", "rank", "iteration",
    )


def validate_graph(saved: DataFrame) -> DataFrame:
    """run_id, title, n_rows, valid, reason for every stored (run, title)."""
    return graph_groups(saved).select("run_id", "title", "n_rows", "valid", "reason")


def clean_graph(saved: DataFrame) -> DataFrame:
    """The valid pages, one row per run and title, with the stored values."""
    return graph_groups(saved).where("valid").select(*GRAPH_COLUMNS)


def quarantined_rows(saved: DataFrame) -> DataFrame:
    """Every stored row of an invalid (run, title), with the group's reason."""
    invalid = graph_groups(saved).where(~F.col("valid")).select("run_id", "title", "reason")
    return saved.join(invalid, ["run_id", "title"])


def active_pages(graph: DataFrame) -> DataFrame:
    """Pages with a non-empty list: the pages that take part in an update."""
    return graph.where(F.size("links") > 0)


def contributions(graph: DataFrame) -> DataFrame:
    """One row per link occurrence: run_id, src, dst, contribution = rank / out-degree."""
    active = active_pages(graph)
    return active.select(
        "run_id",
        F.col("title").alias("src"),
        F.explode("links").alias("dst"),
        (F.col("rank") / F.size("links")).alias("contribution"),
    )


def sum_contributions(graph: DataFrame) -> DataFrame:
    """Mass arriving at every target of every run: run_id, title, inbound.

    Summed per distinct edge first (multiplicity times share), then per target,
    both combined on the map side, so hubs do not funnel raw occurrences.
    """
    edges = link_edges(active_pages(graph), ["run_id"])
    shares = active_pages(graph).select(
        "run_id", F.col("title").alias("src"), (F.col("rank") / F.size("links")).alias("share")
    )
    flows = edges.join(shares, ["run_id", "src"]).select(
        "run_id", F.col("dst").alias("title"), (F.col("multiplicity") * F.col("share")).alias("mass")
    )
    return flows.groupBy("run_id", "title").agg(F.sum("mass").alias("inbound"))


def drop_missing_targets(graph: DataFrame) -> DataFrame:
    """The arriving mass of targets that are pages with links in the same run."""
    active = active_pages(graph).select("run_id", "title")
    return sum_contributions(graph).join(active, ["run_id", "title"], "left_semi")


def attach_inbound(graph: DataFrame) -> DataFrame:
    """Every page with links, its links and the mass arriving at it (0.0 if none)."""
    active = active_pages(graph).select("run_id", "title", "links")
    joined = active.join(sum_contributions(graph), ["run_id", "title"], "left")
    return joined.select(
        "run_id", "title", "links", F.coalesce("inbound", F.lit(0.0)).alias("inbound")
    )


def apply_damping(graph: DataFrame, damping: float = DAMPING) -> DataFrame:
    """run_id, title, inbound and the next rank (1 - d) + d * inbound."""
    attached = attach_inbound(graph)
    return attached.select(
        "run_id", "title", "inbound", damped(F.col("inbound"), damping).alias("rank")
    )


def project_ranks(graph: DataFrame) -> DataFrame:
    """run_id, title, rank of every page."""
    return graph.select("run_id", "title", "rank")


def rank_changes(graph: DataFrame) -> DataFrame:
    """Each page's rank, and how far it moved since the run before.

    The run before is the one with the highest iteration strictly below this
    row's that holds the title (of several, the one with the highest run_id).
    Without one, the prev_ columns and change are null.
    """
    earlier = Window.partitionBy("title").orderBy("iteration").rangeBetween(Window.unboundedPreceding, -1)
    before = F.max(F.struct("iteration", "run_id", "rank")).over(earlier)
    return graph.select("run_id", "title", "iteration", "rank", before.alias("before")).select(
        "run_id", "title", "iteration", "rank",
        F.col("before.run_id").alias("prev_run_id"), F.col("before.iteration").alias("prev_iteration"),
        F.col("before.rank").alias("prev_rank"), (F.col("rank") - F.col("before.rank")).alias("change"))


def graph_stats(graph: DataFrame) -> DataFrame:
    """Per run: pages, active, dangling, links, links_to_pages, self_links,
    max_out_degree and rank_sum."""
    per_page = graph.select(
        "run_id",
        "title",
        "rank",
        F.size("links").alias("degree"),
        F.size(F.filter("links", lambda x: x == F.col("title"))).alias("loops"),
    )
    base = per_page.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("pages"),
        F.count_if(F.col("degree") > 0).cast("bigint").alias("active"),
        F.count_if(F.col("degree") == 0).cast("bigint").alias("dangling"),
        F.sum("degree").cast("bigint").alias("links"),
        F.sum("loops").cast("bigint").alias("self_links"),
        F.coalesce(F.max("degree"), F.lit(0)).cast("bigint").alias("max_out_degree"),
        F.sum("rank").alias("rank_sum"),
    )
    titles = graph.select("run_id", F.col("title").alias("dst"))
    to_pages = (
        link_edges(active_pages(graph), ["run_id"])
        .join(titles, ["run_id", "dst"], "left_semi")
        .groupBy("run_id")
        .agg(F.sum("multiplicity").cast("bigint").alias("links_to_pages"))
    )
    joined = base.join(to_pages, "run_id", "left")
    return joined.select(
        "run_id", "pages", "active", "dangling", "links",
        F.coalesce("links_to_pages", F.lit(0)).cast("bigint").alias("links_to_pages"),
        "self_links", "max_out_degree", "rank_sum",
    )

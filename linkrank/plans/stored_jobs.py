"""Jobs over stored graph runs: validation, storage, update steps and rankings.

Every job except `read_graph_job` starts from the clean graph that
`operators.stored.clean_graph` keeps: one row per run and title.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.ordering import ranking_order
from linkrank.operators import stored as S
from linkrank.operators.order import number_rows, top_k, with_ties
from linkrank.operators.rank import (
    DAMPING,
    UPDATES,
    checkpoint,
    initial_ranks,
    link_edges,
    prepare_graph,
    rank_graph,
    run_updates,
)
from linkrank.operators.small import broadcast_if_small
from linkrank.plans.common import load_saved_graph, output_dir, store
from linkrank.sources.sinks import append_partitions, write_run_rankings_text
from linkrank.sources.stored_layout import open_rank_graph, ranks_so_far, write_rank_graph
from linkrank.sources.tables import GRAPH_SCHEMA

TOP = 100
# Per-run tables (one row per run) up to this size are broadcast.
BROADCAST_RUNS = 1_000_000


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.clean_graph(load_saved_graph(spark, tables_dir))


def write_graph(graph: DataFrame, path: str) -> DataFrame:
    """Stores graph runs at `path`, one folder per run, and reads them back.

    Runs are added as new partitions: every run already stored at `path`
    stays untouched, and writing a run that is already stored there raises
    instead of replacing it. Rows keep the partitioning they arrive with (by
    run and title), so a large run is written by many tasks, not one.
    """
    append_partitions(graph.select(*S.GRAPH_COLUMNS), path, "run_id")
    return graph.sparkSession.read.schema(GRAPH_SCHEMA).parquet(path).select(*S.GRAPH_COLUMNS)


def validate_graph_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per run and title: n_rows, valid, reason.

    Also writes the valid graph (`out_dir/graph`) and every row of an invalid
    group with its reason (`out_dir/quarantine`).
    """
    saved = load_saved_graph(spark, tables_dir)
    base = output_dir(spark, "validated-graph", out_dir)
    groups = S.graph_groups(saved)
    report = store(groups.select("run_id", "title", "n_rows", "valid", "reason"), f"{base}/report")
    write_graph(S.clean_graph(saved), f"{base}/graph")
    store(S.quarantined_rows(saved), f"{base}/quarantine")
    return report


def read_graph_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored row as stored, with the declared graph schema."""
    return load_saved_graph(spark, tables_dir)


def write_graph_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return write_graph(_clean(spark, tables_dir), output_dir(spark, "graph", out_dir))


def contributions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.contributions(_clean(spark, tables_dir))


def sum_contributions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.sum_contributions(_clean(spark, tables_dir))


def drop_missing_targets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.drop_missing_targets(_clean(spark, tables_dir))


def attach_inbound_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.attach_inbound(_clean(spark, tables_dir))


def apply_damping_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.apply_damping(_clean(spark, tables_dir))


def project_ranks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.project_ranks(_clean(spark, tables_dir))


def graph_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.graph_stats(_clean(spark, tables_dir))


def top_k_job(spark: SparkSession, tables_dir: str, k: int = TOP) -> DataFrame:
    """The k highest-ranked titles of every run."""
    ranks = _clean(spark, tables_dir).select("run_id", "title", "rank")
    top = top_k(with_ties(ranks, ["run_id"]), k, ranking_order(), groups=["run_id"])
    return top.select("run_id", "position", "title", "rank")


def sort_ranking_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every run as a numbered ranking, also written as text, one folder per run."""
    ranks = _clean(spark, tables_dir).select("run_id", "title", "rank")
    numbered = number_rows(with_ties(ranks, ["run_id"]), ranking_order(), groups=["run_id"]).select(
        "run_id", "position", "title", "rank"
    )
    write_run_rankings_text(numbered, output_dir(spark, "run-rankings", out_dir))
    return numbered


def update_runs(graph: DataFrame, updates: int | None = None,
                budget: DataFrame | None = None, damping: float = DAMPING) -> DataFrame:
    """Applies rank updates to stored runs.

    With `updates`, every run gets that many; with `budget` (run_id, budget),
    each run gets its own number and as many rounds run as the largest needs. Returns run_id, title, links, rank and
    iteration (stored iteration plus the updates applied) for the pages that
    take part in the updates.
    """
    active = S.active_pages(graph)
    if budget is not None:
        active = active.join(budget.where(F.col("budget") > 0), "run_id", "left_semi")
    edges = link_edges(active, ["run_id"])
    start = active.select("run_id", "title", "rank")
    if budget is not None:
        count = budget.agg(F.max("budget").alias("most")).first()["most"] or 0
    else:
        count = UPDATES if updates is None else updates
    ranks = rank_graph(edges, start, keys=["run_id"], updates=count, budget=budget, damping=damping)
    applied = F.lit(count) if budget is None else F.col("budget")
    joined = ranks.select("run_id", "title", "rank").join(
        graph.select("run_id", "title", "links", "iteration"), ["run_id", "title"]
    )
    if budget is not None:
        joined = joined.join(budget, "run_id")
    return joined.select(
        "run_id", "title", "links", "rank", (F.col("iteration") + applied).cast("int").alias("iteration")
    )


def run_rank_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored page's rank next to that of the previous run that holds the page."""
    return S.rank_changes(_clean(spark, tables_dir))


def rank_update_step_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One update of every stored run, stored as a new graph table."""
    stepped = update_runs(_clean(spark, tables_dir), updates=1)
    return write_graph(stepped, output_dir(spark, "graph-step", out_dir))


def ten_rank_updates_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ten updates of every stored run, stored as a new graph table."""
    updated = update_runs(_clean(spark, tables_dir), updates=UPDATES)
    return write_graph(updated, output_dir(spark, "graph-ten-updates", out_dir))


def resume_ranking(graph: DataFrame, target: int = UPDATES) -> DataFrame:
    """Finishes every run to `target` updates in total.

    A run stored after i updates gets max(0, target - i) more; runs already at
    or beyond `target` are returned unchanged, so resuming a finished result
    changes nothing.
    """
    progress = graph.groupBy("run_id").agg(F.max("iteration").alias("done"))
    budget = progress.select(
        "run_id", F.greatest(F.lit(0), F.lit(target) - F.col("done")).cast("int").alias("budget")
    )
    # One row per run, joined to every page of its run: materialised once and
    # broadcast, so no join on run_id gathers a whole run in one task.
    budget = broadcast_if_small(checkpoint(budget), BROADCAST_RUNS)
    finished = graph.join(budget.where(F.col("budget") == 0), "run_id", "left_semi")
    resumed = update_runs(graph, budget=budget)
    return finished.select(*S.GRAPH_COLUMNS).unionByName(resumed.select(*S.GRAPH_COLUMNS))


def resume_ranking_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stopped runs finished to ten updates, stored as a new graph table."""
    finished = resume_ranking(_clean(spark, tables_dir))
    return write_graph(finished, output_dir(spark, "graph-resumed", out_dir))


def rank_in_stages(graph: DataFrame, out_dir: str, stages: tuple[int, ...] = (UPDATES // 2, UPDATES - UPDATES // 2)) -> DataFrame:
    """run_id, title, rank of stored runs after the updates of all `stages`.

    The link graph is laid out once and stored below `out_dir`. Every stage
    opens it, goes on from the ranks that the stage before left there, and
    stores its own, so each may run in a session of its own, at any later time.
    """
    active = S.active_pages(graph)
    laid_out = prepare_graph(link_edges(active, ["run_id"]), ["run_id"])
    write_rank_graph(laid_out, f"{out_dir}/graph")
    laid_out.release()
    ranks = active.select("run_id", "title", "rank")
    for number, updates in enumerate(stages, 1):
        opened = open_rank_graph(graph.sparkSession, f"{out_dir}/graph")
        start = initial_ranks(opened, ranks, updates=updates)
        ranks = ranks_so_far(opened, run_updates(opened, start, updates), f"{out_dir}/ranks-{number}")
        opened.release()
    return ranks


def rank_in_stages_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ten updates of every stored run in two stages, over edges that are stored by page."""
    return rank_in_stages(_clean(spark, tables_dir), output_dir(spark, "rank-stages", out_dir))

"""Ranks that are kept up to date while pages are edited."""

from __future__ import annotations

import datetime
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.rank import checkpoint
from linkrank.operators.settle import TOLERANCE, edit_residuals, fixed_point, link_shares, settle
from linkrank.plans.common import load_corpus, load_revisions, output_dir, store
from linkrank.plans.revision_jobs import dated_lines

SEASON = datetime.datetime(2026, 1, 1, tzinfo=datetime.timezone.utc)

log = logging.getLogger(__name__)


def page_versions(lines: DataFrame, revisions: DataFrame, since: datetime.datetime) -> DataFrame:
    """title, old, new: each page's links before `since` (null if it is younger) and in its latest version."""
    dated = dated_lines(lines, revisions).where("title is not null and version.revised_at is not null")
    state = F.struct("version", "links")
    before = F.col("version.revised_at") < F.lit(since)
    pages = dated.groupBy("title").agg(F.max(F.when(before, state)).alias("old"), F.max(state).alias("new"))
    return pages.select("title", F.col("old.links").alias("old"), F.col("new.links").alias("new"))


def follow_edits(ranks: DataFrame, old: DataFrame, new: DataFrame, edited: DataFrame,
                 tolerance: float = TOLERANCE) -> tuple[DataFrame, int]:
    """Fixed-point ranks of the graph `new`, continued from the stored `ranks` of `old`.

    Graphs are stored tables (src, dst, share); see `edit_residuals`. Returns
    (title, rank) and how many ranks were computed anew.
    """
    change = settle(new, edit_residuals(old, new, edited, ranks), tolerance)
    moved = change.count()
    pages = new.select(F.col("src").alias("title")).distinct()
    return pages.join(ranks, "title", "left").join(change, "title", "left").select(
        "title", (F.coalesce("rank", F.lit(0.0)) + F.coalesce("change", F.lit(0.0))).alias("rank")), moved


def rerank_after_edits(lines: DataFrame, revisions: DataFrame, out_dir: str,
                       since: datetime.datetime = SEASON) -> DataFrame:
    """title, old_rank, new_rank: fixed-point ranks before the edits since `since`, and after them.

    Below `out_dir` it stores the old ranks (`ranks`), both link graphs, and a
    `report` with the number of pages, edited pages and pages computed anew.
    """
    pages = checkpoint(page_versions(lines, revisions, since))
    old = store(link_shares(pages, "old"), f"{out_dir}/old-graph")
    new = store(link_shares(pages, "new"), f"{out_dir}/new-graph")
    edited = checkpoint(pages.where("NOT (old <=> new)").select("title"))
    ranks = store(fixed_point(old), f"{out_dir}/ranks")
    after, moved = follow_edits(ranks, old, new, edited)
    report = pages.agg(F.count("*").alias("pages"), F.count_if(~F.col("old").eqNullSafe(F.col("new"))).alias("edited"),
                       F.lit(moved).alias("recomputed"))
    counts = store(report, f"{out_dir}/report").first()
    log.info("%d pages, %d edited, %d ranks computed anew", *counts)
    return ranks.withColumnRenamed("rank", "old_rank").join(after.withColumnRenamed("rank", "new_rank"), "title", "full")


def rerank_after_edits_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return rerank_after_edits(load_corpus(spark, tables_dir), load_revisions(spark, tables_dir),
                              output_dir(spark, "rerank-edits", out_dir))

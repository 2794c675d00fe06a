"""Ranking a whole dump: from lines to the ranks of its pages.

N is the number of non-empty lines. Every page with links starts at 1/N and
goes through the damped updates of `operators.rank`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions.markup import is_document
from linkrank.operators.corpus import parse_lines
from linkrank.operators.graph import link_profile, profile_edges
from linkrank.operators.rank import (
    CHECKPOINT_EVERY,
    DAMPING,
    EDGES_PER_BUCKET,
    UPDATES,
    checkpoint,
    rank_graph,
)


@dataclass
class Ranking:
    """Ranks of the active pages after the updates."""

    ranks: DataFrame
    n_docs: int

    def result(self) -> DataFrame:
        """title, rank of every active page."""
        return self.ranks.select("title", "rank")


def initial_rank(n_docs: int) -> Column:
    """1/N in doubles; an empty dump has no pages, so any value serves."""
    if n_docs <= 0:
        return F.lit(0.0)
    return F.lit(1.0) / F.lit(float(n_docs))


def rank_edges(
    edges: DataFrame,
    n_docs: int,
    updates: int = UPDATES,
    damping: float = DAMPING,
    keep_history: bool = False,
    edges_per_bucket: int = EDGES_PER_BUCKET,
    checkpoint_every: int = CHECKPOINT_EVERY,
    edges_stored: bool = False,
) -> Ranking:
    """Ranks a dump's edge table (src, dst, multiplicity) from 1/N."""
    final = rank_graph(
        edges,
        initial_rank(n_docs),
        updates=updates,
        damping=damping,
        edges_per_bucket=edges_per_bucket,
        checkpoint_every=checkpoint_every,
        keep_history=keep_history,
        edges_stored=edges_stored,
    )
    return Ranking(final, n_docs)


def rank_lines(
    lines: DataFrame,
    updates: int = UPDATES,
    damping: float = DAMPING,
    keep_history: bool = False,
    edges_per_bucket: int = EDGES_PER_BUCKET,
    checkpoint_every: int = CHECKPOINT_EVERY,
) -> Ranking:
    """Ranks the pages of dump lines (source_file, line_no, line)."""
    profile, n_docs = counted_profile(lines)
    return rank_edges(profile_edges(profile), n_docs, updates, damping, keep_history, edges_per_bucket,
                      checkpoint_every, edges_stored=True)


def counted_profile(lines: DataFrame) -> tuple[DataFrame, int]:
    """The stored link profile of a dump and N, from one pass over its text.

    Untitled documents take part as lines without a title or links, so that
    the profile's line counts add up to N, and are then left out.
    """
    parsed = parse_lines(lines.where(is_document("line"))).select(
        "title", F.when(F.col("title").isNotNull(), F.col("links")).otherwise(F.array().cast("array<string>")).alias("links"))
    profile = checkpoint(link_profile(parsed))
    n_docs = profile.agg(F.coalesce(F.sum("n_lines"), F.lit(0)).alias("n")).first()["n"]
    return profile.where("title is not null"), n_docs


def page_graph_table(profile: DataFrame, n_docs: int) -> DataFrame:
    """The stored form of a dump's link graph, from its link profile.

    One table of two kinds of rows: kind 'title' holds every distinct title
    with n_lines, links (its out-degree) and rank = 1/N; kind 'edge' holds
    every distinct (title, dst) link with links = its multiplicity. Written
    partitioned by kind, each half reads back without touching the other.
    """
    is_title = F.col("n_lines") > 0
    return profile.select(
        "title", "dst", "n_lines", "links",
        F.when(is_title, initial_rank(n_docs)).alias("rank"),
        F.when(is_title, F.lit("title")).otherwise(F.lit("edge")).alias("kind"),
    )


def stored_titles(graph: DataFrame) -> DataFrame:
    """title, n_lines, out_degree, rank of a stored link graph."""
    return graph.where(F.col("kind") == "title").select(
        "title", "n_lines", F.col("links").alias("out_degree"), "rank"
    )


def stored_edges(graph: DataFrame) -> DataFrame:
    """src, dst, multiplicity of a stored link graph."""
    return profile_edges(graph.where(F.col("kind") == "edge"))

"""Ranks from the viewpoint of topics: only a topic's members start with rank and are topped up."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.rank import CHECKPOINT_EVERY, DAMPING, UPDATES, checkpoint, prepare_graph, shares

CATEGORY_PREFIX = "Category:"


def largest_categories(edges: DataFrame, k: int) -> list[str]:
    """The k link targets named as categories that most pages link to, ties by name."""
    return [r["dst"] for r in edges.where(F.startswith("dst", F.lit(CATEGORY_PREFIX))).groupBy("dst").count()
            .orderBy(F.desc("count"), "dst").limit(k).collect()]


def topic_ranks(edges: DataFrame, n_docs: int, topics: Sequence[str], updates: int = UPDATES,
                damping: float = DAMPING) -> DataFrame:
    """topic, title, rank of every page with links, for each of `topics` (link targets).

    The pages that link to a topic are its members. `edges` (src, dst,
    multiplicity) must be a stored table. All topics share each pass over the
    edges: a page carries one rank for each.
    """
    if not topics:
        return edges.select(F.col("dst").alias("topic"), F.col("src").alias("title"), F.lit(0.0).alias("rank")).limit(0)
    ranks, members = ([f"{name}{i}" for i in range(len(topics))] for name in ("rank", "member"))
    graph = prepare_graph(edges, damping=damping, edges_stored=True)
    try:
        joined = edges.where(F.col("dst").isin(*topics)).groupBy(F.col("src").alias("title")).agg(
            *[F.max((F.col("dst") == t).cast("double")).alias(m) for t, m in zip(topics, members, strict=True)])
        pages = graph.pages.join(joined, "title", "left").fillna(0.0, members).repartition(
            graph.partitions, "title").persist(StorageLevel.MEMORY_AND_DISK)
        graph.cached.append(pages)
        state = pages.select("*", *[(F.col(m) / max(n_docs, 1)).alias(r) for m, r in zip(members, ranks, strict=True)])
        for step in range(1, updates + 1):
            # Every page has a marker among the edges, so it arrives even if nothing links to it.
            sent = shares(graph, state.select("title", "out_degree", "fanout", *ranks))
            arrived = graph.edges.join(sent, ["src", "bucket"] if graph.salted else "src").groupBy(F.col("dst").alias("title")).agg(
                *[F.sum(F.col("multiplicity") * (F.col(r) / F.col("out_degree"))).alias(r) for r in ranks])
            state = pages.join(arrived, "title").select(*pages.columns, *[
                ((1 - damping) * F.col(m) + damping * F.col(r)).alias(r) for m, r in zip(members, ranks, strict=True)])
            if step == updates or step % CHECKPOINT_EVERY == 0:
                state = checkpoint(state)
    finally:
        graph.release()
    return state.select("title", F.inline(F.array(*[
        F.struct(F.lit(t).alias("topic"), F.col(r).alias("rank")) for t, r in zip(topics, ranks, strict=True)
    ]))).select("topic", "title", "rank")

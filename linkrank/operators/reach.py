"""Which pages lead to which: values spread along links, click distances, components.

Everything here builds on `spread`, which passes values along links until they
settle. Links are dealt over partitions by the page they leave once and stay
there. In each round only pages whose value changed send it on. The number of
rounds is the length of the longest shortest path.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.operators.rank import checkpoint
from linkrank.sources.storage import written

# Rounds after which values are written as a table, see `written`.
ROUNDS = 6


def in_place(links: DataFrame) -> DataFrame:
    """`links` partitioned by src and cached, so that joins on src don't move them; unpersist it after use."""
    parts = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = links.repartition(parts, "src").persist(StorageLevel.MEMORY_AND_DISK)
    placed.count()  # only a filled cache tells the planner how it is partitioned
    return placed


def arrivals(state: DataFrame, links: DataFrame, passed: Callable[[Column], Column]) -> DataFrame:
    """(title, arrived): the smallest value that changed pages of `state` send to each title."""
    # Senders are few, so they are hashed and the links are neither sorted nor moved.
    senders = state.where("changed").select(F.col("title").alias("src"), "value").hint("shuffle_hash")
    return links.join(senders, "src").groupBy(F.col("dst").alias("title")).agg(
        F.min(passed(F.col("value"))).alias("arrived"))


def spread(values: DataFrame, links: DataFrame, passed: Callable[[Column], Column] = lambda v: v) -> DataFrame:
    """(title, value) with the smallest value that reaches each page along `links` (src, dst).

    `values` holds every page once, with its own value or null. A page sends
    `passed(value)` over its links; links to other titles lead nowhere.
    """
    links = in_place(links.select("src", "dst"))
    state = checkpoint(values.select("title", "value", F.col("value").isNotNull().alias("changed")))
    turn = 0
    while not state.where("changed").isEmpty():
        turn += 1
        keep = checkpoint if turn % ROUNDS else lambda df: written(df, "reach")
        lower = F.col("arrived").isNotNull() & (F.col("value").isNull() | (F.col("arrived") < F.col("value")))
        state = keep(state.join(arrivals(state, links, passed), "title", "left").select(
            "title", F.when(lower, F.col("arrived")).otherwise(F.col("value")).alias("value"), lower.alias("changed")))
    links.unpersist()
    return state.select("title", "value")


def click_distances(titles: DataFrame, edges: DataFrame) -> DataFrame:
    """title, clicks: the fewest links from the most linked page with links to each title.

    Takes a dump's title and edge tables. Ties for the start go to the first
    title; clicks are null where the start doesn't lead.
    """
    arriving = edges.groupBy(F.col("dst").alias("title")).agg(F.sum("multiplicity").alias("in_links"))
    start = titles.where("out_degree > 0").join(arriving, "title", "left").orderBy(
        F.coalesce("in_links", F.lit(0)).desc(), "title").select("title").first()
    at_start = F.col("title") == F.lit(start["title"]) if start else F.lit(False)
    clicks = spread(titles.select("title", F.when(at_start, 0).alias("value")), edges, lambda n: n + 1)
    return clicks.select("title", F.col("value").cast("int").alias("clicks"))


def _between(links: DataFrame, pages: DataFrame) -> DataFrame:
    """The links whose two ends are both in `pages` (title)."""
    return (links.join(pages.select(F.col("title").alias("src")), "src", "left_semi")
            .join(pages.select(F.col("title").alias("dst")), "dst", "left_semi").select("src", "dst"))


def _on_the_way(links: DataFrame) -> DataFrame:
    """`links` without those of pages that nothing enters or nothing leaves, which lie on no cycle."""
    left = links.count()
    while left:
        ends = links.select(F.inline(F.array(
            F.struct(F.col("src").alias("title"), F.lit(1).alias("leaves")),
            F.struct(F.col("dst").alias("title"), F.lit(0).alias("leaves")))))
        through = ends.groupBy("title").agg(F.min("leaves").alias("a"), F.max("leaves").alias("b")).where("a < b")
        links = checkpoint(_between(links, through))
        before, left = left, links.count()
        if left == before:
            break
    return links


def strong_components(edges: DataFrame) -> DataFrame:
    """title, component, pages, closed for every source of `edges` (src, dst).

    Pages share a component when each leads to the other. It is named after its
    first title and closed if no link leaves it for a page of another one.

    Each round spreads the smallest title forwards. A page that keeps its own
    title heads a component: the pages of its colour that lead back to it.
    These are set aside and the rest goes on. Pages on no cycle drop out early,
    so rounds follow the nesting of components and not their number.
    """
    pages = checkpoint(edges.select(F.col("src").alias("title")).distinct())
    links = checkpoint(_between(edges.where("src != dst"), pages))
    named, rest = None, _on_the_way(links)
    while not rest.isEmpty():
        colours = spread(rest.select(F.col("src").alias("title")).distinct().withColumn("value", F.col("title")), rest)
        ends = [colours.select(F.col("title").alias(end), F.col("value").alias(f"{end}_colour")) for end in ("src", "dst")]
        back = checkpoint(rest.join(ends[0], "src").join(ends[1], "dst").where("src_colour = dst_colour")
                          .select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        heads = colours.select("title", F.when(F.col("title") == F.col("value"), F.col("title")).alias("value"))
        found = spread(heads, back)
        named = checkpoint(found.where("value is not null") if named is None
                           else named.unionByName(found.where("value is not null")))
        rest = _on_the_way(checkpoint(_between(rest, found.where("value is null"))))
    if named is None:
        named = pages.select("title", F.col("title").alias("value")).limit(0)
    placed = checkpoint(pages.join(named, "title", "left").select(
        "title", F.coalesce("value", "title").alias("component")))
    ends = [placed.select(F.col("title").alias(end), F.col("component").alias(name))
            for end, name in (("src", "component"), ("dst", "other"))]
    left = (links.join(ends[0], "src").join(ends[1], "dst").where("component != other")
            .select("component").distinct().withColumn("left", F.lit(True)))
    sizes = placed.groupBy("component").agg(F.count("*").alias("pages")).join(left, "component", "left")
    return placed.join(sizes, "component").select("title", "component", "pages", F.col("left").isNull().alias("closed"))

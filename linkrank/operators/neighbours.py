"""Pages as neighbours: link triangles and the cores of the wiki.

Two different pages that have links are neighbours if either links to the
other. Directions and repeats of links don't matter here.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.operators.rank import checkpoint

# Rounds between two looks at whether the cores still change.
ROUNDS = 4


def neighbour_pairs(edges: DataFrame) -> DataFrame:
    """(a, b), a < b: every pair of neighbours once, from a dump's edge table."""
    active = edges.select(F.col("src").alias("dst")).distinct()
    linked = edges.where("src != dst").join(active, "dst", "left_semi")
    return linked.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()


def numbered_pairs(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(title, node) of every page with links, and the stored pairs of neighbours (a, b), a < b, by these numbers.

    Searches that pass over the pairs many times move numbers instead of titles.
    """
    pages = checkpoint(edges.select(F.col("src").alias("title")).distinct().withColumn("node", F.monotonically_increasing_id()))
    ends = [pages.select(F.col("title").alias(end), F.col("node").alias(f"{end}_node")) for end in ("src", "dst")]
    linked = edges.where("src != dst").join(ends[1], "dst").join(ends[0], "src")
    return pages, checkpoint(linked.select(
        F.least("src_node", "dst_node").alias("a"), F.greatest("src_node", "dst_node").alias("b")).distinct())


def both_ways(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.inline(F.array(
        F.struct(F.col("a").alias("src"), F.col("b").alias("dst")), F.struct(F.col("b").alias("src"), F.col("a").alias("dst")))))


def _with_degrees(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """(title, neighbours) of every page with links."""
    counts = both_ways(pairs).groupBy(F.col("src").alias("title")).agg(F.count("*").alias("neighbours"))
    pages = edges.select(F.col("src").alias("title")).distinct()
    return pages.join(counts, "title", "left").fillna(0, "neighbours")


def link_triangles(edges: DataFrame) -> DataFrame:
    """title, neighbours, triangles, clustering of every page with links.

    Each pair of neighbours points from the page with fewer neighbours to the
    one with more. No page then points to more than the square root of twice
    the number of pairs, so hubs don't multiply the pairs that are looked up.
    """
    pairs = checkpoint(neighbour_pairs(edges))
    pages = checkpoint(_with_degrees(edges, pairs))
    ends = [pages.select(F.col("title").alias(c), F.struct("neighbours", "title").alias(f"{c}_order")) for c in "ab"]
    ordered = pairs.join(ends[0], "a").join(ends[1], "b").select(
        F.least("a_order", "b_order").alias("low"), F.greatest("a_order", "b_order").alias("high"))
    pointed = checkpoint(ordered.select(F.col("low.title").alias("low"), F.col("high.title").alias("high"), F.col("high").alias("order")))
    one, other = (pointed.select("low", F.col("high").alias(name), F.col("order").alias(f"{name}_order")) for name in ("mid", "top"))
    corners = one.join(other, "low").where("mid_order < top_order").select("low", "mid", "top")
    closed = corners.join(pointed.select(F.col("low").alias("mid"), F.col("high").alias("top")), ["mid", "top"])
    found = closed.select(F.explode(F.array("low", "mid", "top")).alias("title")).groupBy("title").agg(F.count("*").alias("triangles"))
    n = F.col("neighbours")
    return pages.join(found, "title", "left").fillna(0, "triangles").select(
        "title", "neighbours", "triangles", F.when(n > 1, F.col("triangles") / (n * (n - 1) / 2)).alias("clustering"))


def page_cores(edges: DataFrame) -> DataFrame:
    """title, neighbours, core of every page with links.

    A page's core is at most k unless k of its neighbours have a core of k or
    more. Beginning with the number of neighbours, every page takes the largest
    k that its neighbours' last values allow, until no value falls any more.
    Neighbours are counted by value before they travel, so a hub is no large
    row; the pairs are cached by the page that sends and stay in place.
    """
    titles, pairs = numbered_pairs(edges)
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links = both_ways(pairs).repartition(parts, "src").persist(StorageLevel.MEMORY_AND_DISK)
    degrees = checkpoint(links.groupBy(F.col("src").alias("node")).agg(F.count("*").alias("neighbours")))
    cores = degrees.select("node", F.col("neighbours").alias("core"))
    from_above = Window.partitionBy("node").orderBy(F.desc("value"))
    total, before = cores.agg(F.sum("core")).first()[0], None
    while total != before:
        for _ in range(ROUNDS):
            values = links.join(cores.withColumnRenamed("node", "src"), "src").groupBy(
                F.col("dst").alias("node"), F.col("core").alias("value")).agg(F.count("*").alias("n"))
            cores = values.withColumn("n", F.sum("n").over(from_above)).groupBy("node").agg(
                F.max(F.least("value", "n")).alias("core"))
        cores = checkpoint(cores)
        total, before = cores.agg(F.sum("core")).first()[0], total
    links.unpersist()
    return titles.join(degrees, "node", "left").join(cores, "node", "left").select(
        "title", F.coalesce("neighbours", F.lit(0)).alias("neighbours"), F.coalesce("core", F.lit(0)).cast("int").alias("core"))

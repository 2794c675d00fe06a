"""How many pages lead to each page, and in how few clicks, from sketches of page sets."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.rank import checkpoint

# Sketches of 2^11 registers estimate a set's size with a standard error of 2.3%; sets of up to some hundred are exact.
SKETCH_BITS = 11


def page_centrality(titles: DataFrame, edges: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """title, reached_from, centrality, from a dump's title and edge tables.

    `reached_from` estimates how many other pages lead to a page over any
    number of clicks, `centrality` the sum of 1 / clicks over them. Each page
    keeps a distinct-count sketch of the pages that reach it. In round k it takes
    in the sketches of the pages that link to it, so what it gains lies k clicks
    away. Only pages whose sketch grew send it on; the links are cached by the
    page that sends and stay in place.
    """
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pages = titles.select("title")
    links = (edges.where("src != dst").join(pages.withColumnRenamed("title", "dst"), "dst", "left_semi")
             .select("src", "dst").repartition(parts, "src").persist(StorageLevel.MEMORY_AND_DISK))
    state = checkpoint(pages.groupBy("title").agg(F.hll_sketch_agg("title", sketch_bits).alias("sketch")).select(
        "title", "sketch", F.lit(1).cast("bigint").alias("size"), F.lit(0.0).alias("centrality"), F.lit(True).alias("grew")))
    clicks = 0
    while not state.where("grew").isEmpty():
        clicks += 1
        sent = state.where("grew").select(F.col("title").alias("src"), "sketch")
        arrived = links.join(sent, "src").groupBy(F.col("dst").alias("title")).agg(F.hll_union_agg("sketch").alias("arrived"))
        joined = state.join(arrived, "title", "left").withColumn(
            "both", F.when(F.col("arrived").isNotNull(), F.hll_union("sketch", "arrived")))
        now = joined.withColumn("now", F.greatest("size", F.coalesce(F.hll_sketch_estimate("both"), F.lit(0))))
        state = checkpoint(now.select(
            "title", F.coalesce("both", "sketch").alias("sketch"), F.col("now").alias("size"),
            (F.col("centrality") + (F.col("now") - F.col("size")) / clicks).alias("centrality"),
            (F.col("now") > F.col("size")).alias("grew")))
    links.unpersist()
    return state.select("title", (F.col("size") - 1).alias("reached_from"), "centrality")

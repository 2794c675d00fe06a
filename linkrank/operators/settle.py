"""Fixed-point ranks that follow edits: only what changed is passed on.

The fixed point of the rank update is

    r(v) = (1 - d) + d * sum over active pages u of r(u) * share(u, v)

where share(u, v) is the part of u's links that lead to v. For any ranks, the
residual of a page is by how much one more update would change it. Adding a
page's residual to its rank and passing d times its shares on to the pages it
links to keeps the sum of both right, so ranks may start anywhere: at nothing,
or at the stored ranks of an earlier graph, whose residuals are zero except
around the edited pages. What a page would send to itself is added up at once,
so pages that mostly link to themselves don't hold up the rest.

A page passes its residual on only while it exceeds `tolerance * (1 - d)`.
Every rank is the sum, over all pages, of (1 - d) times what one unit there
contributes to it, so all that is left out together changes no rank by more
than the factor `tolerance`.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.rank import DAMPING, EDGES_PER_BUCKET, checkpoint

TOLERANCE = 1e-9
# Rounds between two looks at what is still moving.
ROUNDS = 8


def link_shares(pages: DataFrame, links: str = "links") -> DataFrame:
    """(src, dst, share) of pages with one row a title: the part of its links that leads to each target."""
    return (pages.select(F.col("title").alias("src"), F.size(links).alias("degree"), F.explode(links).alias("dst"))
            .groupBy("src", "dst", "degree").agg(F.count(F.lit(1)).alias("n"))
            .select("src", "dst", (F.col("n") / F.col("degree")).alias("share")))


def settle(shares: DataFrame, residuals: DataFrame, tolerance: float = TOLERANCE, damping: float = DAMPING,
           edges_per_bucket: int = EDGES_PER_BUCKET) -> DataFrame:
    """(title, change): by how much each page's rank moves until `residuals` (title, residual) are used up.

    `shares` is a stored table (src, dst, share). Pages that nothing reaches
    have no row, and neither have titles without links. The edges are cached
    by source and stay in place; each round moves only the rows of pages that
    were reached so far. A page with more than `edges_per_bucket` targets is
    dealt over several buckets, each of which then sees every moving page.
    """
    spark = shares.sparkSession
    widest = shares.groupBy("src").count().agg(F.max("count")).first()[0] or 0
    buckets = max(1, -(-widest // edges_per_bucket))
    # What a page sends to itself comes back in ever smaller parts, whose sum is known: `gain` times what it had.
    own_share = F.coalesce(F.sum(F.when(F.col("src") == F.col("dst"), F.col("share"))), F.lit(0.0))
    pages = checkpoint(shares.groupBy("src").agg((1 / (1 - damping * own_share)).alias("gain"))
                       .select(F.col("src").alias("title"), F.monotonically_increasing_id().alias("node"), "gain"))
    senders = pages.select(F.col("title").alias("src"), F.col("node").alias("from"), "gain")
    # Links to titles without links of their own lead nowhere.
    receivers = pages.select(F.col("title").alias("dst"), F.col("node").alias("to"))
    edges = shares.where("src != dst").join(receivers, "dst").join(senders, "src").select(
        "from", F.pmod(F.xxhash64("to"), F.lit(buckets)).cast("int").alias("bucket"), "to",
        (damping * F.col("share") * F.col("gain")).alias("share"), F.lit(False).alias("own"))
    # One more row a page carries its state through the sum.
    own = pages.select(F.col("node").alias("from"), F.lit(0).alias("bucket"), F.col("node").alias("to"),
                       F.col("gain").alias("share"), F.lit(True).alias("own"))
    layout = ["from", "bucket"] if buckets > 1 else ["from"]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid_out = edges.unionByName(own).repartition(parts, *layout).persist(StorageLevel.MEMORY_AND_DISK)
    view = f"shares_{uuid.uuid4().hex}"
    laid_out.createTempView(view)
    least = tolerance * (1 - damping)
    moves = f"abs(s.residual) > {least!r}D"
    in_bucket = " AND e.bucket = s.bucket" if buckets > 1 else ""
    push = f"""
        SELECT node, sum(change) AS change, sum(residual) AS residual, max(own) AS active FROM (
          SELECT /*+ SHUFFLE_HASH(s) */ e.to AS node, e.own,
                 CASE WHEN NOT e.own THEN 0D WHEN {moves} THEN s.change + e.share * s.residual ELSE s.change END AS change,
                 CASE WHEN NOT e.own THEN e.share * s.residual WHEN {moves} THEN 0D ELSE s.residual END AS residual
          FROM {view} e JOIN {{state}} s ON e.from = s.node{in_bucket} WHERE e.own OR {moves})
        GROUP BY node"""
    try:
        state = residuals.join(pages, "title").select("node", F.lit(0.0).alias("change"), "residual")
        while True:
            for _ in range(ROUNDS):
                if buckets > 1:
                    state = state.withColumn("bucket", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
                state = spark.sql(push, state=state)
            state = checkpoint(state)
            if state.where(F.abs("residual") > least).isEmpty():
                return state.join(pages, "node").select("title", (F.col("change") + F.col("residual")).alias("change"))
    finally:
        spark.catalog.dropTempView(view)
        laid_out.unpersist()


def fixed_point(shares: DataFrame, tolerance: float = TOLERANCE, damping: float = DAMPING) -> DataFrame:
    """(title, rank) of every page with links, from nothing."""
    pages = shares.select(F.col("src").alias("title")).distinct()
    return settle(shares, pages.withColumn("residual", F.lit(1 - damping)), tolerance, damping).withColumnRenamed("change", "rank")


def edit_residuals(old: DataFrame, new: DataFrame, edited: DataFrame, ranks: DataFrame, damping: float = DAMPING) -> DataFrame:
    """(title, residual) of stored fixed-point `ranks` of the graph `old`, seen in the graph `new`.

    Both graphs are (src, dst, share); `edited` (title) names the pages whose
    links differ between them. Only links of edited pages and links to pages
    that begin to have any are read with their ranks.
    """
    edited = edited.select(F.col("title").alias("src"))
    sent = ranks.select(F.col("title").alias("src"), "rank")
    changed = (new.join(edited, "src", "left_semi").unionByName(
        old.join(edited, "src", "left_semi").withColumn("share", -F.col("share"))))
    begun = new.select(F.col("src").alias("title")).distinct().join(ranks, "title", "left_anti")
    reaching = old.join(begun.select(F.col("title").alias("dst")), "dst", "left_semi").select("src", "dst", "share")
    arriving = changed.unionByName(reaching).join(sent, "src").select(
        F.col("dst").alias("title"), (damping * F.col("share") * F.col("rank")).alias("residual"))
    return (arriving.unionByName(begun.withColumn("residual", F.lit(1 - damping)))
            .groupBy("title").agg(F.sum("residual").alias("residual")).where("residual != 0"))

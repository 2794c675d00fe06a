"""Communities: groups of pages that link to each other more than chance would have it.

Modularity compares the share of links inside groups with the share expected if
links fell at random between pages of the same degrees. The search raises it in
levels. On a level, every node looks at the groups of its neighbours and moves
to the one that gains most. When moves gain no more, each group becomes a node
of the next level and its links are summed.

All nodes look at once, so moves that are good one by one can be bad together.
In each round therefore only half of the nodes, drawn anew, may move. A level
ends when few nodes still want to. At the end, a community whose pages are not
all connected inside it is divided into its connected parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.neighbours import both_ways, numbered_pairs
from linkrank.operators.rank import checkpoint
from linkrank.operators.reach import in_place, spread
from linkrank.operators.small import broadcast_if_small
from linkrank.sources.storage import written

# A level must raise modularity by this much, or it is the last one.
MIN_GAIN = 1e-3
# A level ends when at most one node in this many wants to move, or after so many rounds.
SETTLED = 32
ROUNDS = 40
# Nodes up to which their groups are broadcast to the links.
BROADCAST_NODES = 1_000_000


def modularity(links: DataFrame, groups: DataFrame) -> float:
    """The modularity of `groups` (node, community) over `links` (src, dst, weight), which hold both directions."""
    groups = broadcast_if_small(groups, BROADCAST_NODES)
    named = [groups.select(F.col("node").alias(end), F.col("community").alias(f"{end}_in")) for end in ("src", "dst")]
    ends = links.join(named[0], "src").join(named[1], "dst")
    by_group = ends.groupBy("src_in").agg(
        F.sum("weight").alias("strength"), F.sum(F.when(F.col("src_in") == F.col("dst_in"), F.col("weight"))).alias("inside"))
    row = by_group.agg(F.sum("strength"), F.sum("inside"), F.sum(F.col("strength").cast("double") ** 2)).first()
    return (row[1] or 0) / row[0] - row[2] / row[0] ** 2 if row[0] else 0.0


def moved(links: DataFrame, groups: DataFrame, total: int, turn: int, small: bool) -> DataFrame:
    """`groups` (node, strength, community) after one round of moves to better neighbouring groups.

    `restless` marks nodes that gain by moving, whether or not it was their turn.
    """
    sent = F.broadcast if small else lambda df: df
    sizes = groups.groupBy("community").agg(F.sum("strength").alias("size"))
    # Links are stored in both directions, so each node's group travels over the links that leave it.
    senders = sent(groups.select(F.col("node").alias("src"), "community"))
    arriving = links.where("src != dst").join(senders, "src").select(F.col("dst").alias("node"), "community", "weight")
    # A node without a neighbour in its own group still compares with staying there.
    near = arriving.unionByName(groups.select("node", "community", F.lit(0).cast("bigint").alias("weight"))).groupBy(
        "node", "community").agg(F.sum("weight").alias("shared"))
    own = groups.select("node", "strength", F.col("community").alias("now"))
    options = near.join(sent(sizes), "community").join(sent(own), "node")
    stays = F.col("community") == F.col("now")
    others = F.col("size") - F.when(stays, F.col("strength")).otherwise(0)
    gain = F.col("shared") - F.col("strength") * others / F.lit(float(total))
    best = options.groupBy("node").agg(
        F.first("strength").alias("strength"), F.first("now").alias("now"), F.max(F.when(stays, gain)).alias("stay"),
        F.max(F.struct(gain.alias("gain"), "community")).alias("best"))
    better = F.col("best.gain") > F.col("stay") + 1e-9
    drawn = F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(2)) == 0
    return best.select("node", "strength", F.when(better & drawn, F.col("best.community")).otherwise(F.col("now")).alias("community"),
                       better.alias("restless"))


def _settle(links: DataFrame, total: int) -> DataFrame:
    """The groups of one level, which begins with every node on its own."""
    groups = written(links.groupBy(F.col("src").alias("node")).agg(F.sum("weight").alias("strength"))
                     .withColumn("community", F.col("node")), "communities")
    nodes = groups.count()
    for turn in range(ROUNDS):
        groups = written(moved(links, groups, total, turn, nodes <= BROADCAST_NODES), "communities")
        if groups.where("restless").count() * SETTLED <= nodes:
            break
    return groups


def _named(groups: DataFrame, node: str, community: str) -> list[DataFrame]:
    """The groups of both ends of a link, to be joined by src and by dst."""
    groups = broadcast_if_small(groups, BROADCAST_NODES)
    return [groups.select(F.col(node).alias(end), F.col(community).alias(f"{end}_in")) for end in ("src", "dst")]


def page_communities(edges: DataFrame) -> DataFrame:
    """title, community, pages, neighbours, inside of every page with links.

    Takes a dump's edge table. Communities are named after their first title;
    `pages` is their size, `neighbours` counts the page's neighbours and
    `inside` those in its own community. A page without neighbours is a
    community of its own.
    """
    pages, pairs = numbered_pairs(edges)
    first = both_ways(pairs).withColumn("weight", F.lit(1).cast("bigint"))
    placed = checkpoint(pages.select("node", F.col("node").alias("community")))
    links, total = in_place(first), 2 * pairs.count()
    score, gain = modularity(links, placed), 1.0
    while total and gain >= MIN_GAIN:
        groups = _settle(links, total)
        found = modularity(links, groups)
        score, gain = max(score, found), found - score
        if gain <= 0:
            break
        names = groups.select(F.col("node").alias("community"), F.col("community").alias("next"))
        placed = checkpoint(placed.join(names, "community", "left").select("node", F.coalesce("next", "community").alias("community")))
        ends = _named(groups, "node", "community")
        merged = written(links.join(ends[0], "src").join(ends[1], "dst").groupBy(
            F.col("src_in").alias("src"), F.col("dst_in").alias("dst")).agg(F.sum("weight").alias("weight")), "communities")
        links.unpersist()
        links = in_place(merged)
    links.unpersist()
    ends = _named(placed, "node", "community")
    within = checkpoint(first.join(ends[0], "src").join(ends[1], "dst").where("src_in = dst_in").select("src", "dst"))
    parts = spread(placed.select(F.col("node").alias("title"), F.col("node").alias("value")), within)
    placed = checkpoint(pages.join(parts.select(F.col("title").alias("node"), F.col("value").alias("part")), "node"))
    ends = _named(placed, "node", "part")
    near = first.join(ends[0], "src").join(ends[1], "dst").groupBy(F.col("src").alias("node")).agg(
        F.count("*").alias("neighbours"), F.count_if(F.col("src_in") == F.col("dst_in")).alias("inside"))
    sizes = placed.groupBy("part").agg(F.min("title").alias("community"), F.count("*").alias("pages"))
    return placed.join(sizes, "part").join(near, "node", "left").select(
        "title", "community", "pages",
        F.coalesce("neighbours", F.lit(0)).alias("neighbours"), F.coalesce("inside", F.lit(0)).alias("inside"))

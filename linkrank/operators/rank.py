"""Damped link-rank updates over a link graph, as Spark jobs.

The update rule, for every page v that has links (the active pages V):

    r(k+1)(v) = (1 - d) + d * sum over u in V, once per occurrence of v in out(u),
                of r(k)(u) / |out(u)|

with d = 0.85. Pages without links vanish at the first update even when they
are linked to, links to them or to pages that do not exist still count in the
out-degree of their source, and their mass is lost. The teleport term is 1 - d,
not (1 - d) / N, so ranks do not sum to one.

How it runs:

* The graph is an edge table (src, dst, multiplicity), never an adjacency array
  per page, so a page with a huge number of links does not become one huge row.
* The edge table is checkpointed once, then partitioned by source and cached;
  the edges never move again. Each update joins them with the current ranks,
  which the previous update's aggregation left partitioned by title, so the
  join is co-partitioned and an update costs one exchange: the contributions,
  summed per target with map-side partial aggregation, which absorbs pages
  that receive a large share of all links.
* A source with more than `edges_per_bucket` distinct targets would make one
  task hold all of its edges. When the graph has such pages, each page's
  targets are spread over `fanout` hash buckets and the edges are partitioned
  by (source, bucket) instead; every update then also sends each page's share
  to each of its buckets (one extra exchange of one row per page and bucket).
* One marker edge per active page carries its previous rank, out-degree and
  update budget through the same aggregation. This way each update reads the
  previous state exactly once and the query plan grows linearly, not
  exponentially, with the number of updates.
* Every `checkpoint_every` updates the ranks are checkpointed to the session's
  reliable checkpoint directory, which cuts the lineage and survives the loss
  of executors.

Several graphs (stored runs) can be ranked at once: `keys` names the columns
that identify a graph, and every join and aggregation includes them.
"""

from __future__ import annotations

import gc
import uuid
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.sources.storage import checkpoint_dir

DAMPING = 0.85
UPDATES = 10
# Distinct targets of one page that one task handles in an update.
EDGES_PER_BUCKET = 1 << 20
CHECKPOINT_EVERY = 5


def damped(inbound: Column, damping: float = DAMPING) -> Column:
    """(1 - d) + d * inbound, in doubles: a page nothing reaches scores 1 - d."""
    return F.lit(1.0 - damping) + F.lit(damping) * inbound


def link_edges(pages: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Distinct edges with their multiplicity from rows of (keys, title, links).

    Rows of the same title are merged, so repeated titles concatenate their
    links. The aggregation is keyed by (src, dst) and partial on the map side,
    so a title that holds many rows is spread over the targets it links to.
    """
    keys = list(keys or [])
    # explode_outer plus a filter on the generated column keeps Spark from
    # inferring a size(links) > 0 filter below the projection, which would
    # evaluate the (expensive) link extraction twice per line.
    occurrences = pages.select(
        *keys, F.col("title").alias("src"), F.explode_outer("links").alias("dst")
    ).where(F.col("dst").isNotNull() & F.col("src").isNotNull())
    return occurrences.groupBy(*keys, "src", "dst").agg(
        F.count(F.lit(1)).cast("bigint").alias("multiplicity")
    )


@dataclass
class RankGraph:
    """A link graph laid out for repeated rank updates.

    `view` is the temporary view of the cached edges that updates read. It
    lives as long as the graph: dropping a view of a cached table also drops
    the cache, so the edges are not passed to each statement anew.
    """

    keys: list[str]
    edges: DataFrame
    view: str
    pages: DataFrame
    partitions: int
    salted: bool
    damping: float = DAMPING
    cached: list[DataFrame] = field(default_factory=list)

    def release(self) -> None:
        """Drops the cached tables once results are materialised."""
        self.edges.sparkSession.catalog.dropTempView(self.view)
        for df in self.cached:
            df.unpersist()
        self.cached.clear()


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def prepare_graph(
    edges: DataFrame,
    keys: list[str] | None = None,
    partitions: int | None = None,
    edges_per_bucket: int = EDGES_PER_BUCKET,
    damping: float = DAMPING,
    edges_stored: bool = False,
) -> RankGraph:
    """Lays out distinct edges (keys, src, dst, multiplicity) for rank updates.

    The active pages are the sources: every page with at least one link.
    Edges are checkpointed first unless `edges_stored` says they already are
    a stored table.
    """
    keys = list(keys or [])
    if edges_per_bucket < 1:
        raise ValueError("edges_per_bucket must be positive")
    if not 0.0 <= damping <= 1.0:
        raise ValueError("damping must lie in [0, 1]")
    n_parts = _partitions(edges, partitions)
    edges = edges.select(*keys, "src", "dst", "multiplicity")
    if not edges_stored:
        edges = checkpoint(edges)
    pages = edges.groupBy(*keys, "src").agg(
        F.sum("multiplicity").cast("bigint").alias("out_degree"),
        F.count(F.lit(1)).alias("n_targets"),
    )
    pages = pages.select(
        *keys,
        F.col("src").alias("title"),
        "out_degree",
        F.greatest(F.lit(1), F.ceil(F.col("n_targets") / F.lit(edges_per_bucket)))
        .cast("int")
        .alias("fanout"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    widest = pages.agg(F.max("fanout").alias("m")).first()["m"]
    salted = bool(widest and widest > 1)
    # Links to titles without links of their own count in the out-degree, but what they carry is lost.
    edges = edges.join(pages.select(*keys, F.col("title").alias("dst")), [*keys, "dst"], "left_semi")
    if salted:
        fanouts = pages.select(*keys, F.col("title").alias("src"), "fanout")
        bucket = F.pmod(F.xxhash64("dst"), F.col("fanout")).cast("int")
        plain = edges.join(fanouts, [*keys, "src"]).withColumn("bucket", bucket)
    else:
        plain = edges.withColumn("bucket", F.lit(0))
    plain = plain.select(
        *keys, "src", "bucket", "dst", "multiplicity", F.lit(False).alias("marker")
    )
    markers = pages.select(
        *keys,
        F.col("title").alias("src"),
        F.lit(0).alias("bucket"),
        F.col("title").alias("dst"),
        F.lit(0).cast("bigint").alias("multiplicity"),
        F.lit(True).alias("marker"),
    )
    layout = [*keys, "src", "bucket"] if salted else [*keys, "src"]
    laid_out = (
        plain.unionByName(markers)
        .repartition(n_parts, *layout)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    view = f"rank_edges_{uuid.uuid4().hex}"
    laid_out.createTempView(view)
    return RankGraph(keys, laid_out, view, pages, n_parts, salted, damping, [laid_out, pages])


def initial_ranks(graph: RankGraph, rank: Column | DataFrame, budget: DataFrame | None = None,
                  updates: int = UPDATES) -> DataFrame:
    """Ranks before the first update: keys, title, rank, out_degree, fanout, budget.

    `rank` is either one value for every page (such as 1/N) or a DataFrame of
    (keys, title, rank). `budget` optionally gives the number of updates per
    graph (keys, budget); otherwise every graph gets `updates`.
    """
    keys = graph.keys
    pages = graph.pages
    if isinstance(rank, DataFrame):
        pages = pages.join(rank.select(*keys, "title", "rank"), [*keys, "title"])
    else:
        pages = pages.withColumn("rank", rank.cast("double"))
    if budget is not None:
        pages = pages.join(budget.select(*keys, F.col("budget").cast("int")), keys)
    else:
        pages = pages.withColumn("budget", F.lit(updates))
    return pages.select(
        *keys, "title", "rank", F.lit(None).cast("double").alias("prev_rank"),
        "out_degree", "fanout", F.col("budget").alias("remaining"), F.lit(True).alias("active"),
    )


def shares(graph: RankGraph, ranks: DataFrame) -> DataFrame:
    """The ranks as they join the edges: by src, and by bucket in a salted graph.

    In a salted graph every page's row is repeated for each of its buckets and
    sent to the partition of that (page, bucket). Otherwise the ranks are
    already partitioned by title and stay where they are.
    """
    if not graph.salted:
        return ranks.withColumnRenamed("title", "src")
    spread = ranks.withColumn("bucket", F.explode(F.sequence(F.lit(0), F.col("fanout") - 1)))
    return spread.withColumnRenamed("title", "src").repartition(graph.partitions, *graph.keys, "src", "bucket")


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _update_sql(graph: RankGraph, tracked: bool) -> str:
    """One update as a single SQL statement over the edge view and {shares}.

    Spark analyses a statement once, whereas every DataFrame operation is
    analysed on its own against the whole (growing) plan; a statement keeps
    the cost of building an update small and constant. The steps: each edge
    sends its source's share to its target and each marker carries its page's
    state; the sum per target is the only exchange.
    """
    keys = [_ident(k) for k in graph.keys]
    src = "src" if graph.salted else "title"
    on = [f"e.{k} = s.{k}" for k in keys] + [f"e.src = s.{src}"]
    if graph.salted:
        on.append("e.bucket = s.bucket")
    carried = ["out_degree", "fanout", "remaining"] + (["hist"] if tracked else [])
    flows = [f"e.{k} AS {k}" for k in keys] + [
        "CASE WHEN e.marker THEN e.src ELSE e.dst END AS title",
        "CASE WHEN e.marker THEN 0.0D WHEN s.remaining > 0 "
        "THEN e.multiplicity * (s.rank / s.out_degree) END AS mass",
        "e.marker AS active",
        "CASE WHEN e.marker THEN s.rank END AS prev_rank",
    ] + [f"CASE WHEN e.marker THEN s.{c} END AS {c}" for c in carried]
    summed = [*keys, "title", "sum(mass) AS inbound", "max(active) AS active",
              "max(prev_rank) AS prev_rank"] + [f"max({c}) AS {c}" for c in carried]
    new_rank = (
        f"CASE WHEN remaining > 0 THEN {1.0 - graph.damping!r}D + {graph.damping!r}D"
        " * coalesce(inbound, 0.0D) ELSE prev_rank END"
    )
    result = [*keys, "title", f"{new_rank} AS rank", "prev_rank", "out_degree", "fanout",
              "CASE WHEN remaining > 0 THEN remaining - 1 ELSE remaining END AS remaining",
              "active"]
    if tracked:
        result.append(f"concat(hist, array({new_rank})) AS hist")
    return (
        f"SELECT {', '.join(result)} FROM ("
        f"SELECT {', '.join(summed)} FROM ("
        f"SELECT /*+ SHUFFLE_HASH(s) */ {', '.join(flows)} "
        f"FROM {graph.view} e JOIN {{shares}} s ON {' AND '.join(on)}"
        f") GROUP BY {', '.join([*keys, 'title'])})"
    )


def update(graph: RankGraph, ranks: DataFrame) -> DataFrame:
    """Applies one update to every page whose graph has updates remaining.

    Pages of graphs with no remaining updates keep their ranks unchanged. The plan holds no per-update constants, so every update
    reuses the code Spark generated for the first one.
    """
    tracked = "hist" in ranks.columns
    sent = shares(graph, ranks) if graph.salted else ranks
    return ranks.sparkSession.sql(_update_sql(graph, tracked), shares=sent)


def active_ranks(ranks: DataFrame) -> DataFrame:
    """The rows of active pages only (pages with links)."""
    if "active" not in ranks.columns:
        return ranks
    return ranks.where("active").drop("active")


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialises `df` in the reliable checkpoint directory and cuts its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def free_passed(spark: SparkSession) -> None:
    """Lets Spark delete the shuffle files and checkpoints of results that nothing refers to any more.

    Spark deletes them once the JVM has collected the results (checkpoints if
    `spark.cleaner.referenceTracking.cleanCheckpoints` is set). A driver with
    memory to spare rarely collects, and a long run fills the disks.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def run_updates(
    graph: RankGraph,
    ranks: DataFrame,
    updates: int = UPDATES,
    checkpoint_every: int = CHECKPOINT_EVERY,
    keep_history: bool = False,
) -> DataFrame:
    """Runs `updates` synchronous updates from `ranks`.

    With `keep_history` the final ranks have a column `hist`: each page's first
    rank and those after every update. It rides along, so it costs no extra
    checkpoints.
    """
    if updates < 0:
        raise ValueError("updates must not be negative")
    current = ranks.withColumn("hist", F.array(F.col("rank"))) if keep_history else ranks
    for step in range(1, updates + 1):
        current = update(graph, current)
        if step == updates or step % checkpoint_every == 0:
            current = checkpoint(current)
    return active_ranks(current)


def rank_graph(
    edges: DataFrame,
    rank: Column | DataFrame,
    keys: list[str] | None = None,
    updates: int = UPDATES,
    budget: DataFrame | None = None,
    damping: float = DAMPING,
    edges_per_bucket: int = EDGES_PER_BUCKET,
    checkpoint_every: int = CHECKPOINT_EVERY,
    keep_history: bool = False,
    edges_stored: bool = False,
) -> DataFrame:
    """Prepares `edges`, runs the updates and releases the cached edges.

    Returns keys, title, rank, prev_rank, out_degree, fanout and remaining (and
    `hist`, see `run_updates`) of the active pages.
    """
    graph = prepare_graph(edges, keys, edges_per_bucket=edges_per_bucket, damping=damping,
                          edges_stored=edges_stored)
    try:
        start = initial_ranks(graph, rank, budget, updates)
        if updates == 0:
            return active_ranks(checkpoint(start))
        return run_updates(graph, start, updates, checkpoint_every, keep_history)
    finally:
        graph.release()


def run_to_fixed_point(
    graph: RankGraph,
    ranks: DataFrame,
    tolerance: float = 1e-10,
    max_updates: int = 1000,
    block: int = CHECKPOINT_EVERY,
) -> tuple[DataFrame, int]:
    """Updates until the largest change of any rank falls below `tolerance`.

    Returns the ranks after the first update whose largest absolute change is
    below `tolerance` (or after `max_updates`) and the number of updates
    applied. Updates run in blocks: every page carries its ranks over the
    block, so one small aggregation per block finds the exact update at which
    the ranks settled, and the block's end is checkpointed. What earlier blocks
    left on disk is freed.
    """
    if tolerance <= 0 or max_updates < 1 or block < 1:
        raise ValueError("tolerance, max_updates and block must be positive")
    keys = graph.keys
    current = ranks.withColumn("remaining", F.lit(max_updates))
    done = 0
    while done < max_updates:
        size = min(block, max_updates - done)
        state = current.withColumn("hist", F.array(F.col("rank")))
        for _ in range(size):
            state = update(graph, state)
        state = checkpoint(state)
        steps = active_ranks(state).select(
            F.posexplode(
                F.zip_with(
                    F.slice("hist", 2, size),
                    F.slice("hist", 1, size),
                    lambda new, old: F.abs(new - old),
                )
            ).alias("pos", "change")
        )
        widest = {
            row["pos"]: row["m"]
            for row in steps.groupBy("pos").agg(F.max("change").alias("m")).collect()
        }
        settled = [i for i in range(size) if widest.get(i) is None or widest[i] < tolerance]
        if settled:
            first = settled[0]
            chosen = state.select(
                *keys, "title", F.element_at("hist", first + 2).alias("rank"), "active",
            )
            return active_ranks(chosen), done + first + 1
        done += size
        current = state.drop("hist")
        del state, steps
        free_passed(current.sparkSession)
    return active_ranks(current).select(*keys, "title", "rank"), done

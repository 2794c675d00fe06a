"""Rankings: top-k lists and full position numbering, without single-task sorts.

* `top_k` keeps the first k rows per group. With groups it is a row_number
  window with a filter, which Spark plans with a partial per-task group limit
  before the shuffle, so a large group never travels whole. Without groups it
  is `orderBy().limit(k)` (a per-task top-k merged on one task).
* `number_rows` gives positions 1..n over a full ordering. It range-partitions
  and sorts the rows, checkpoints them, counts rows per partition and adds the
  running count of earlier partitions to each row's place in its partition.
  No task ever holds more than one range partition.
* `with_ties` finds ranks that differ by rounding noise only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.operators.rank import checkpoint
from linkrank.operators.small import broadcast_if_small

# Relative difference up to which neighbouring ranks tie.
TIE = 1e-9

# Ranks with a higher tie up to which their table is broadcast (a few numbers a row).
BROADCAST_TIES = 1_000_000

# monotonically_increasing_id keeps the row number within a partition in its
# lower 33 bits and the partition number above them.
_ROW_BITS = 33


def with_ties(df: DataFrame, groups: list[str] | None = None) -> DataFrame:
    """Adds `tie_rank`: the highest rank that ties with the row's own `rank` in its group.

    Going down the distinct ranks of a group, a rank ties with the one above
    it unless it is smaller by more than `TIE`. The distinct ranks are sorted
    over range partitions. Each partition learns from a small table where the
    ranks before it ended, so no task needs more than its own range.
    """
    groups = list(groups or [])
    keys = [*groups, "_part"]
    ranks = df.where(F.col("rank").isNotNull()).select(*groups, "rank").distinct()
    placed = checkpoint(ranks.orderBy(*groups, F.desc("rank")).withColumn("_part", F.spark_partition_id()))
    inside = Window.partitionBy(*keys).orderBy(F.desc("rank"))
    parts = Window.partitionBy(*groups).orderBy("_part")

    # One row for each partition and group in it, here and in `carried`.
    ends = placed.groupBy(*keys).agg(F.min("rank").alias("_end")).select(
        *keys, F.lag("_end").over(parts).alias("_before"))
    above = F.coalesce(F.lag("rank").over(inside), "_before")
    opens = above.isNull() | (F.col("rank") < above * (1 - TIE))
    opened = placed.join(ends, keys).withColumn("_first", F.when(opens, F.col("rank")))
    # Ranks fall, so the smallest first rank so far is the latest.
    carried = opened.groupBy(*keys).agg(F.min("_first").alias("_low")).select(
        *keys, F.min("_low").over(parts.rowsBetween(Window.unboundedPreceding, -1)).alias("_carried"))
    ties = opened.withColumn("_own", F.min("_first").over(inside)).join(carried, keys).select(
        *groups, "rank", F.coalesce("_own", "_carried").alias("tie_rank")).where("tie_rank != rank")
    ties = broadcast_if_small(checkpoint(ties), BROADCAST_TIES)
    return df.join(ties, [*groups, "rank"], "left").select(
        *df.columns, F.coalesce("tie_rank", "rank").alias("tie_rank"))


def top_k(df: DataFrame, k: int, order: list[Column], groups: list[str] | None = None) -> DataFrame:
    """The first k rows of every group in `order`, numbered by `position` (1..k)."""
    if k < 0:
        raise ValueError("k must not be negative")
    groups = list(groups or [])
    if groups:
        window = Window.partitionBy(*groups).orderBy(*order)
        numbered = df.withColumn("position", F.row_number().over(window).cast("int"))
        return numbered.where(F.col("position") <= k)
    top = df.orderBy(*order).limit(k)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def number_rows(df: DataFrame, order: list[Column], groups: list[str] | None = None) -> DataFrame:
    """Adds `position`, 1..n within each group, following `order`.

    Rows must be totally ordered by (groups, order) for the numbering to be
    reproducible; rankings order by rank and then title, which is unique.
    """
    groups = list(groups or [])
    sort_cols = [F.asc(g) for g in groups] + list(order)
    placed = checkpoint(df.orderBy(*sort_cols).withColumn("_rid", F.monotonically_increasing_id()))
    placed = placed.withColumn("_part", F.shiftright("_rid", _ROW_BITS)).withColumn(
        "_idx", F.col("_rid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    )
    spans = placed.groupBy(*groups, "_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_idx").alias("_first")
    )
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    spans = spans.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    joined = placed.join(spans.select(*groups, "_part", "_first", "_offset"), [*groups, "_part"])
    position = (F.col("_offset") + F.col("_idx") - F.col("_first") + 1).cast("int")
    return joined.withColumn("position", position).drop("_rid", "_part", "_idx", "_first", "_offset")

"""Assignment of records to weighted shards by rendezvous hashing.

Every record scores each shard with a hash of its key and the shard's number,
and goes to the shard with the highest score. The placement depends on the
key and the shards alone: adding a shard moves only the records that now
score highest there, and nothing moves between the old shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.llm.common import load

SHARDS = 40


def shard_score(key: Column, shard: Column, weight: Column | None = None) -> Column:
    """The key's score for a shard; a shard of weight w wins w shares of the keys.

    Equal weights compare the hash itself, which orders shards like the
    weighted form does, without a logarithm.
    """
    score = F.xxhash64(key, shard)
    if weight is None:
        return score
    uniform = (F.shiftrightunsigned(score, 11) + F.lit(0.5)) / F.lit(float(2**53))
    return -weight / F.log(uniform)


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Number (from 0) of the shard that `key` belongs to; equal scores go to the lowest.

    `weights` has one positive number a shard. A null key is a key like any
    other, so all rows without one share a shard.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    even = len(set(weights)) == 1
    shards = F.array(*[F.struct(F.lit(i).alias("shard"), F.lit(float(w)).alias("weight"))
                       for i, w in enumerate(weights)])
    best = F.array_max(F.transform(shards, lambda s: F.struct(
        shard_score(key, s["shard"], None if even else s["weight"]).alias("score"),
        (-s["shard"]).alias("lowest"))))
    return -best["lowest"]


def number_in_shards(rows: DataFrame, shard_col: str, slot_col: str = "slot") -> DataFrame:
    """`rows` (narrow, hashable columns) numbered from 0 without gaps within each shard.

    A shard may be too large for one task, so its rows are dealt over buckets
    by the hash of all their columns, numbered there, and moved up by the
    sizes of the buckets before. Equal rows are counted first and expanded
    last, so any number of repeats costs one row in the sort.
    """
    buckets = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    columns = [F.col(f"`{c}`") for c in rows.columns]
    counted = (
        rows.select(F.struct(*columns).alias("row"), F.col(shard_col).alias("at"),
                    F.pmod(F.xxhash64(*columns), F.lit(buckets)).alias("bucket"))
        .groupBy("at", "bucket", "row").agg(F.count("*").alias("copies"))
    )
    before = Window.partitionBy("at").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    # One row a shard and bucket: bounded by two settings, whatever the input.
    starts = (counted.groupBy("at", "bucket").agg(F.sum("copies").alias("n"))
              .select("at", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    inside = Window.partitionBy("at", "bucket").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    placed = counted.withColumn("rank", F.coalesce(F.sum("copies").over(inside), F.lit(0)))
    return (
        placed.join(F.broadcast(starts), ["at", "bucket"])
        .select("row", (F.col("start") + F.col("rank")).alias("low"), "copies")
        .select("row", F.explode(F.sequence("low", F.col("low") + F.col("copies") - 1)).alias("slot"))
        .select("row.*", F.col("slot").alias(slot_col))
    )


def sharded_documents(spark: SparkSession, tables_dir: str, shards: int = SHARDS) -> DataFrame:
    """Every document's shard and slot, and its shard if one more were added.

    A null text has no bytes. Placement is by `doc_id` alone, so all rows of one
    id share a shard.
    """
    text = F.coalesce("text", F.lit(""))
    rows = load(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(F.col("doc_id"), [1.0] * shards).alias("shard"),
        rendezvous_shard(F.col("doc_id"), [1.0] * (shards + 1)).alias("grown_shard"),
    )
    return number_in_shards(rows, "shard").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")

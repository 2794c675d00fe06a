"""Cheap estimates over the dump's titles and links.

Distinct counts use HyperLogLog++ (`approx_count_distinct`) with a 1% target
error, so the sketch per task is a few kilobytes at any size. Quantiles use
`percentile_approx`. Heavy targets are counted exactly with a map-side
combined aggregation, which is as cheap as a sketch on Spark and has no error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.corpus import page_lines
from linkrank.operators.graph import edge_table, target_table
from linkrank.operators.rank import checkpoint
from linkrank.plans.common import load_corpus
from linkrank.plans.ranking_jobs import quantile_rows

# Relative standard deviation asked of the distinct-count sketches.
DISTINCT_RSD = 0.01
# Share of all link occurrences above which a target is reported as heavy.
HEAVY_SHARE = 0.001


def approx_distinct_titles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages = page_lines(load_corpus(spark, tables_dir))
    return pages.agg(F.approx_count_distinct("title", DISTINCT_RSD).cast("bigint").alias("titles"))


def approx_distinct_targets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages = page_lines(load_corpus(spark, tables_dir))
    targets = pages.select(F.explode_outer("links").alias("target")).where(
        F.col("target").isNotNull()
    )
    return targets.agg(
        F.approx_count_distinct("target", DISTINCT_RSD).cast("bigint").alias("targets")
    )


def approx_in_degree_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    targets = target_table(edge_table(page_lines(load_corpus(spark, tables_dir))))
    quantiles = quantile_rows(targets, "in_links", "in_links")
    return quantiles.select("quantile", F.col("in_links").cast("bigint").alias("in_links"))


def heavy_targets(pages: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Targets with at least `share` of all link occurrences: target, est_links.

    The per-target counts are checkpointed once (they are far smaller than the
    dump), so the total and the filter read them without parsing twice.
    """
    counted = checkpoint(target_table(edge_table(pages)))
    total = counted.agg(F.sum("in_links").alias("m")).first()["m"] or 0
    return counted.where(F.col("in_links") >= F.lit(share * total)).select(
        "target", F.col("in_links").alias("est_links")
    )


def approx_heavy_targets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heavy_targets(page_lines(load_corpus(spark, tables_dir)))

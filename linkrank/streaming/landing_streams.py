"""Streaming jobs over the listing of landed dump files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.plans.common import output_dir
from linkrank.sources.tables import LISTING_SCHEMA, LISTING_TABLE
from linkrank.streaming.common import sum_batches, table_stream

FILE_COLUMNS = "window_start timestamp, source_file string, listings bigint, declared_lines bigint"
HOURLY_COLUMNS = "window_start timestamp, listings bigint, files bigint, declared_lines bigint"
# How late a listing may arrive and still count in its hour.
LATENESS = "6 hours"


def listing_stream(spark: SparkSession, landing_dir: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Listings of landed files in `landing_dir`, as a stream."""
    return table_stream(spark, landing_dir, LISTING_TABLE, LISTING_SCHEMA, max_files_per_trigger)


def _by_file(listings: DataFrame) -> DataFrame:
    """Listings and declared lines per UTC hour of landed_at and file."""
    return listings.groupBy(F.window("landed_at", "1 hour"), "source_file").agg(
        F.count("*").alias("listings"), F.sum("line_count").cast("bigint").alias("declared_lines"),
    ).select(F.col("window.start").alias("window_start"), "source_file", "listings", "declared_lines")


def _by_hour(files: DataFrame) -> DataFrame:
    """Hourly totals of rows that `_by_file` gives, each file of an hour counted once."""
    return (
        files.groupBy("window_start", "source_file")
        .agg(F.sum("listings").alias("listings"), F.sum("declared_lines").alias("declared_lines"))
        .groupBy("window_start").agg(
            F.sum("listings").alias("listings"), F.count("source_file").alias("files"),
            F.coalesce(F.sum("declared_lines"), F.lit(0)).cast("bigint").alias("declared_lines"))
    )


def stream_files_per_hour(listings: DataFrame, out_dir: str) -> DataFrame:
    """Hourly landing volume that late listings keep revising.

    There is no lateness limit: every listing counts in its hour. Each batch
    stores its own counts by hour and file, so an hour with a bulk delivery
    spreads over many rows.
    """
    return _by_hour(sum_batches(listings, out_dir, FILE_COLUMNS, _by_file))


def stream_landings_watermarked(listings: DataFrame, out_dir: str,
                                lateness: str = LATENESS) -> DataFrame:
    """Hourly landing counts, each hour emitted once when final.

    An hour is final once the stream has seen a listing `lateness` past its
    end; listings that arrive later than that are dropped. As everywhere in
    Spark, a micro-batch drops rows behind the watermark of the batch before
    it, so a listing counts if it was in time when its batch began. The state
    is kept by hour and file. All files of an hour become final in the same
    batch, which stores the hour's totals.
    """
    return sum_batches(_by_file(listings.withWatermark("landed_at", lateness)), out_dir, HOURLY_COLUMNS, _by_hour)


def stream_files_per_hour_job(spark: SparkSession, tables_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    return stream_files_per_hour(
        listing_stream(spark, tables_dir), output_dir(spark, "stream-hours", out_dir)
    )


def stream_landings_watermarked_job(spark: SparkSession, tables_dir: str,
                                    out_dir: str | None = None) -> DataFrame:
    return stream_landings_watermarked(
        listing_stream(spark, tables_dir), output_dir(spark, "stream-final-hours", out_dir)
    )

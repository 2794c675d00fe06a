"""Reconciling the dump's file listing with the lines that actually landed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def manifest_check(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per file named in the listing or the lines.

    Columns: source_file, listings, first_landed_at, declared_lines, rows,
    distinct_lines, status. status is the first that applies of 'missing'
    (listed, no lines), 'unlisted' (lines, not listed), 'short' and 'long'
    (fewer or more distinct line numbers than declared), 'repeated' (more rows
    than distinct line numbers) and 'ok'. Line counts aggregate per
    (file, line number) first, so a file delivered many times is combined on
    the map side.
    """
    listed = listing.groupBy("source_file").agg(
        F.count(F.lit(1)).cast("bigint").alias("listings"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("line_count").cast("bigint").alias("declared_lines"),
    )
    per_line = lines.groupBy("source_file", "line_no").agg(F.count(F.lit(1)).alias("copies"))
    landed = per_line.groupBy("source_file").agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count("line_no").cast("bigint").alias("distinct_lines"),
    )
    joined = listed.join(landed, "source_file", "full_outer")
    listings = F.coalesce("listings", F.lit(0)).cast("bigint")
    rows = F.coalesce("rows", F.lit(0)).cast("bigint")
    distinct_lines = F.coalesce("distinct_lines", F.lit(0)).cast("bigint")
    status = (
        F.when((listings > 0) & (rows == 0), "missing")
        .when((listings == 0) & (rows > 0), "unlisted")
        .when(distinct_lines < F.col("declared_lines"), "short")
        .when(distinct_lines > F.col("declared_lines"), "long")
        .when(rows > distinct_lines, "repeated")
        .otherwise("ok")
    )
    return joined.select(
        "source_file",
        listings.alias("listings"),
        "first_landed_at",
        "declared_lines",
        rows.alias("rows"),
        distinct_lines.alias("distinct_lines"),
        status.alias("status"),
    )

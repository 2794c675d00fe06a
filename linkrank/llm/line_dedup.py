"""Removal of lines that many documents share.

Navigation, licences and other boilerplate repeat line by line across a
corpus. Lines are compared by a key: white space stripped at both ends and
A-Z lower-cased. A line whose key occurs in at least `min_docs` documents
leaves every document; the other lines stay, in order.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.common import BROADCAST_ROWS, free_name, load, row_key, stored
from linkrank.operators.small import broadcast_if_small

WHITE_SPACE = " \t\n\x0b\f\r"
MIN_DOCS = 10
MIN_CHARS = 1


def line_key(line: Column) -> Column:
    """The line as it is compared with others."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), string.ascii_uppercase, string.ascii_lowercase)


def drop_common_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS) -> DataFrame:
    """`docs` with shared lines removed, plus `n_lines` (before) and `n_dropped`.

    A null text counts as one empty line and comes back empty. Documents are
    told apart by id; rows that repeat one id count once, and rows without an
    id count once for each distinct text. Every row stays, even when all its
    lines go. If `docs` already has a column of a new name, the new one gets a
    trailing underscore.

    Lines are counted by hash with map-side sums. Only lines over the
    threshold are then looked up again, so neither texts nor rare lines take
    part in a join on the line; one co-partitioned join brings each document
    the positions it loses.
    """
    lines = (
        docs.select(*row_key(id_col, text_col),
                    F.posexplode(F.split(F.coalesce(text_col, F.lit("")), "\n", -1)).alias("pos", "line"))
        .select("row_id", "row_text", "pos", line_key(F.col("line")).alias("key"))
        .where(F.length("key") >= min_chars)
        .select("row_id", "row_text", "pos", F.xxhash64("key").alias("h1"),
                F.xxhash64("key", F.lit(1)).alias("h2"))
    )
    # At least as many lines as documents: a superset of the keys to drop.
    repeated = stored(lines.groupBy("h1", "h2").count().where(F.col("count") >= min_docs)
                      .select("h1", "h2"), "repeated-lines")
    hits = stored(lines.join(broadcast_if_small(repeated, BROADCAST_ROWS), ["h1", "h2"]), "line-hits")
    document = F.struct("row_id", F.when(F.col("row_id").isNull(), F.col("row_text")))
    common = stored(
        hits.select("h1", "h2", document.alias("document")).distinct()
        .groupBy("h1", "h2").count().where(F.col("count") >= min_docs).select("h1", "h2"),
        "common-lines",
    )
    dropped = (
        hits.join(broadcast_if_small(common, BROADCAST_ROWS), ["h1", "h2"])
        .groupBy("row_id", "row_text").agg(F.array_sort(F.collect_set("pos")).alias("gone"))
    )

    n_lines, n_dropped = free_name(docs, "n_lines"), free_name(docs, "n_dropped")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col]).alias("rest"),
                       F.split(F.coalesce(text_col, F.lit("")), "\n", -1).alias("lines"),
                       *row_key(id_col, text_col))
    joined = rows.alias("r").join(
        dropped.alias("d"),
        F.col("r.row_id").eqNullSafe(F.col("d.row_id")) & (F.col("r.row_text") == F.col("d.row_text")),
        "left",
    ).select("r.rest", "r.lines", "d.gone")
    # The runs of kept lines between dropped positions, so the cost stays linear.
    first = lambda i: F.when(i == 0, F.lit(0)).otherwise(F.get("gone", i - 1) + 1)
    until = lambda i: F.coalesce(F.get("gone", i), F.size("lines"))
    kept = F.flatten(F.transform(F.sequence(F.lit(0), F.size("gone")),
                                 lambda i: F.slice("lines", first(i) + 1, until(i) - first(i))))
    text = F.array_join(F.when(F.col("gone").isNull(), F.col("lines")).otherwise(kept), "\n")
    return joined.select(
        *[text.alias(c) if c == text_col else F.col("rest").getField(c).alias(c) for c in docs.columns],
        F.size("lines").cast("bigint").alias(n_lines),
        F.coalesce(F.size("gone"), F.lit(0)).cast("bigint").alias(n_dropped),
    )


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: lines before, lines dropped, and the digest of what stays."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_common_lines(docs).select("doc_id", "n_lines", "n_dropped",
                                          F.sha2("text", 256).alias("kept_sha256"))

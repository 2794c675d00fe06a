"""Wiki namespaces of page titles.

A title belongs to a namespace when the text before its first ':' equals one of
the wiki's namespace prefixes exactly (case-sensitive). Any other title is in
the main namespace, number 0, which holds content pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.operators.small import broadcast_if_small

MAIN_NAMESPACE = 0
CATEGORY_NAMESPACE = 14
# Namespace lists up to this many prefixes are broadcast to every task.
BROADCAST_PREFIXES = 100_000


def title_prefix(title: str | Column = "title") -> Column:
    """The text before the first ':' of a title, or null when it has no ':'."""
    t = F.col(title) if isinstance(title, str) else title
    return F.when(F.instr(t, ":") > 0, F.substring_index(t, ":", 1))


def with_namespace(pages: DataFrame, namespaces: DataFrame, title: str = "title") -> DataFrame:
    """Adds ns_id, canonical and content to every row of `pages`.

    A wiki has a few dozen namespace prefixes, so the list is broadcast once
    its row count is checked to be at most `BROADCAST_PREFIXES`. A longer list
    is joined by shuffle instead, and then only titles that have a prefix take
    part: titles without one (most of a wiki) would otherwise all share the
    null key and meet in one task.
    """
    ns = namespaces.select(
        F.col("prefix").alias("_ns_prefix"),
        F.col("ns_id").cast("int").alias("_ns_id"),
        F.col("canonical").alias("_ns_canonical"),
        F.col("content").alias("_ns_content"),
    )
    keyed = pages.withColumn("_ns_key", title_prefix(title))
    on = F.col("_ns_key") == F.col("_ns_prefix")
    small = broadcast_if_small(ns, BROADCAST_PREFIXES)
    if small is not ns:
        joined = keyed.join(small, on, "left")
    else:
        prefixed = keyed.where(F.col("_ns_key").isNotNull()).join(ns, on, "left")
        joined = prefixed.unionByName(
            keyed.where(F.col("_ns_key").isNull()), allowMissingColumns=True
        )
    return joined.select(
        *[F.col(c) for c in pages.columns],
        F.coalesce("_ns_id", F.lit(MAIN_NAMESPACE)).alias("ns_id"),
        F.coalesce("_ns_canonical", F.lit("")).alias("canonical"),
        F.coalesce("_ns_content", F.lit(True)).alias("content"),
    )

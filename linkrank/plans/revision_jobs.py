"""Rankings of a wiki as it stood at some time, from the times of its revisions.

A dump holds one line per saved revision, so a page that was edited often
counts with the links of all its versions. These jobs pick one version first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.operators.corpus import merge_parsed_keys
from linkrank.operators.rank import checkpoint, rank_graph
from linkrank.operators.small import broadcast_if_small
from linkrank.plans.common import load_corpus, load_revisions, output_dir
from linkrank.plans.ranking_jobs import rank_pages

# Rows of a table with one row a year that may be broadcast.
YEARS = 10_000


def dated_lines(lines: DataFrame, revisions: DataFrame) -> DataFrame:
    """Parsed lines, one per (source_file, line_no), each with its `version`.

    Versions order the lines of a title: by time, then revision number, file and
    line number. Lines without a revision come before all others.
    """
    keys = ["source_file", "line_no"]
    times = revisions.groupBy(*keys).agg(F.max(F.struct("revised_at", "revision_id")).alias("saved"))
    return merge_parsed_keys(lines).join(times, keys, "left").select(
        "is_doc", "title", "links",
        F.struct("saved.revised_at", "saved.revision_id", *keys).alias("version"))


def newest(lines: DataFrame, *keys: str) -> DataFrame:
    """The links of the latest version for each value of `keys`; a hot title shrinks before the shuffle."""
    last = lines.groupBy(*keys).agg(F.max(F.struct("version", "links")).alias("last"))
    return last.select(*keys, "last.links")


def rank_latest_revisions(lines: DataFrame, revisions: DataFrame, out_dir: str) -> DataFrame:
    """title, rank over the latest version of each page, also written as text below `out_dir`.

    Lines without a title stay and count towards N.
    """
    dated = checkpoint(dated_lines(lines, revisions))
    pages = checkpoint(newest(dated.where("title is not null"), "title"))
    others = dated.where("title is null").agg(F.count_if("is_doc").alias("n")).first()["n"]
    return rank_pages(pages, others + pages.count(), out_dir)


def rank_latest_revisions_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return rank_latest_revisions(load_corpus(spark, tables_dir), load_revisions(spark, tables_dir),
                                 output_dir(spark, "rank-latest", out_dir))


def numbered_links(versions: DataFrame, pages: DataFrame) -> DataFrame:
    """(src, since, until, dst, multiplicity): the links of `versions` (title, since, until, links) between numbered `pages`.

    Links of a version to titles that are no page have no rank to pass on to
    and become one row without a `dst`.
    """
    links = versions.select("title", "since", "until", F.explode("links").alias("to"))
    source, target = (pages.select(F.col("title").alias(t), F.col("page").alias(p)) for t, p in (("title", "src"), ("to", "dst")))
    return (links.groupBy("title", "since", "until", "to").agg(F.count("*").alias("n")).join(target, "to", "left")
            .groupBy("title", "since", "until", "dst").agg(F.sum("n").alias("multiplicity"))
            .join(source, "title").select("src", "since", "until", "dst", "multiplicity"))


def yearly_rankings(lines: DataFrame, revisions: DataFrame) -> DataFrame:
    """year, title, rank: the wiki ranked as it stood at the end of each UTC year with a revision.

    A page keeps its version until a year brings a newer one. All years are
    ranked together, as separate graphs. Pages are numbered and the links of a
    version counted once, before they are repeated for each year it stands.
    """
    utc = F.to_utc_timestamp("version.revised_at", F.current_timezone())
    dated = dated_lines(lines, revisions).where("title is not null and version.revised_at is not null")
    versions = checkpoint(newest(dated.withColumn("since", F.year(utc)), "title", "since").withColumn(
        "until", F.lead("since").over(Window.partitionBy("title").orderBy("since"))))
    years = broadcast_if_small(checkpoint(versions.select(F.col("since").alias("year")).distinct()), YEARS)
    standing = (F.col("year") >= F.col("since")) & (F.col("until").isNull() | (F.col("year") < F.col("until")))
    sizes = broadcast_if_small(checkpoint(versions.select("since", "until").join(years, standing).groupBy("year").agg(
        F.count("*").alias("n"))), YEARS)
    pages = checkpoint(versions.where(F.size("links") > 0).select("title").distinct().withColumn(
        "page", F.monotonically_increasing_id()))
    edges = checkpoint(numbered_links(versions, pages).join(years, standing).select("year", "src", "dst", "multiplicity"))
    start = edges.select("year", F.col("src").alias("title")).distinct().join(sizes, "year").select(
        "year", "title", (F.lit(1.0) / F.col("n")).alias("rank"))
    ranks = rank_graph(edges, start, keys=["year"], edges_stored=True)
    return ranks.select("year", F.col("title").alias("page"), "rank").join(pages, "page").select("year", "title", "rank")


def yearly_rankings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return yearly_rankings(load_corpus(spark, tables_dir), load_revisions(spark, tables_dir))

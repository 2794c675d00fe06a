"""Streaming jobs over dump lines as their files land.

Each job reads the landed files of the dump as a stream, keeps its result as a
versioned table (see `streaming.common`) and, when called as a job, processes
everything that has landed and returns the current table. Calling it again
with the same output folder continues from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkrank.functions.markup import is_document, links_of, title_of
from linkrank.operators.corpus import document_count, page_lines
from linkrank.operators.pagerank import initial_rank, rank_lines
from linkrank.operators.rank import UPDATES, link_edges, rank_graph
from linkrank.plans.common import output_dir
from linkrank.sources.tables import CORPUS_SCHEMA, CORPUS_TABLE
from linkrank.streaming.common import (
    read_latest,
    read_versions,
    run_until_caught_up,
    sum_batches,
    table_stream,
    write_version,
)

COUNT_SCHEMA = T.StructType([T.StructField("n_docs", T.LongType())])
EDGE_COLUMNS = "title string, dst string, lines bigint, multiplicity bigint"
PAIR_COLUMNS = "target string, src string, occurrences bigint"
RANKING_SCHEMA = T.StructType(
    [T.StructField("title", T.StringType()), T.StructField("rank", T.DoubleType())]
)


def corpus_stream(spark: SparkSession, landing_dir: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """The dump lines of files landing in `landing_dir`, as a stream."""
    return table_stream(spark, landing_dir, CORPUS_TABLE, CORPUS_SCHEMA, max_files_per_trigger)


def stream_count_documents(lines: DataFrame, out_dir: str) -> DataFrame:
    """Keeps N (non-empty lines) current; returns the stored one-row count."""
    spark = lines.sparkSession
    counted = lines.agg(F.count_if(is_document("line")).cast("bigint").alias("n_docs"))
    table = f"{out_dir}/count"

    def store_count(batch: DataFrame, batch_id: int) -> None:
        write_version(batch.select("n_docs"), table, batch_id)

    run_until_caught_up(counted, f"{out_dir}/checkpoint", "complete", store_count)
    stored = read_latest(spark, table, COUNT_SCHEMA)
    return stored.unionByName(spark.createDataFrame([(0,)], COUNT_SCHEMA)).agg(
        F.max("n_docs").alias("n_docs")
    )


def _edge_counts(lines: DataFrame) -> DataFrame:
    """Per title and target the link occurrences, and per title a row without target that counts its lines."""
    targets = F.concat(F.array(F.lit(None).cast("string")), F.coalesce(links_of("line"), F.array().cast("array<string>")))
    rows = lines.select(title_of("line").alias("title"), F.explode(targets).alias("dst")).where("title is not null")
    return rows.groupBy("title", "dst").agg(
        F.count_if(F.col("dst").isNull()).alias("lines"), F.count("dst").alias("multiplicity"))


def stream_build_link_graph(lines: DataFrame, out_dir: str) -> DataFrame:
    """Keeps the merged link graph current; returns title, links, n_lines.

    Each batch stores its own (title, target) counts, so a title with very many
    lines or links spreads over many rows. The adjacency arrays are assembled
    on read.
    """
    return assemble_graph(sum_batches(lines, out_dir, EDGE_COLUMNS, _edge_counts))


def assemble_graph(edge_counts: DataFrame) -> DataFrame:
    """title, links (sorted, repeats kept), n_lines from (title, target) counts, which may repeat."""
    repeated = F.when(
        F.col("dst").isNotNull(), F.array_repeat("dst", F.col("multiplicity").cast("int"))
    ).otherwise(F.array().cast("array<string>"))
    return edge_counts.groupBy("title").agg(
        F.array_sort(F.flatten(F.collect_list(repeated))).alias("links"),
        F.sum("lines").cast("bigint").alias("n_lines"),
    )


def _link_pairs(lines: DataFrame) -> DataFrame:
    """Link occurrences per target and linking page."""
    rows = lines.select(title_of("line").alias("src"), F.explode(links_of("line")).alias("target"))
    return rows.where("src is not null").groupBy("target", "src").agg(F.count("*").alias("occurrences"))


def stream_in_degrees(lines: DataFrame, out_dir: str) -> DataFrame:
    """Keeps per-target link counts current; returns target, in_links, linking_pages.

    Each batch stores its own counts per (target, source page). They are summed
    by pair first, so a page that links again in a later batch counts once.
    """
    pairs = sum_batches(lines, out_dir, PAIR_COLUMNS, _link_pairs)
    return pairs.groupBy("target", "src").agg(F.sum("occurrences").alias("occurrences")).groupBy("target").agg(
        F.sum("occurrences").alias("in_links"), F.count("*").alias("linking_pages"))


def _landed_lines(spark: SparkSession, corpus_table: str, upto: int) -> DataFrame:
    """All lines stored by batches up to `upto`."""
    return read_versions(spark, corpus_table, CORPUS_SCHEMA, upto).select(
        "source_file", "line_no", "line"
    )


def stream_rank_corpus(lines: DataFrame, out_dir: str) -> DataFrame:
    """Keeps the ranking of everything landed so far current; returns title, rank.

    Each batch's lines are stored once (replays write the same version), then
    the whole received corpus is ranked from 1/N and the ranking replaces the
    stored one.
    """
    spark = lines.sparkSession
    corpus_table = f"{out_dir}/corpus"
    ranking_table = f"{out_dir}/ranking"

    def rerank(batch: DataFrame, batch_id: int) -> None:
        write_version(batch.select("source_file", "line_no", "line"), corpus_table, batch_id)
        received = _landed_lines(spark, corpus_table, batch_id)
        write_version(rank_lines(received).result(), ranking_table, batch_id)

    run_until_caught_up(lines, f"{out_dir}/checkpoint", "append", rerank)
    return read_latest(spark, ranking_table, RANKING_SCHEMA)


def incremental_rerank(lines: DataFrame, out_dir: str, updates: int = UPDATES) -> DataFrame:
    """Keeps the ranking current by continuing from the previous ranks.

    After each batch, pages ranked before start from their previous rank and
    new pages from 1/N of the corpus received so far; then `updates` updates
    run. Every batch thus moves the ranking further towards the fixed point
    instead of restarting. Returns title, rank and the total number of
    updates behind the stored ranks.
    """
    spark = lines.sparkSession
    corpus_table = f"{out_dir}/corpus"
    ranking_table = f"{out_dir}/ranking"
    schema = T.StructType(RANKING_SCHEMA.fields + [T.StructField("updates", T.IntegerType())])

    def continue_ranking(batch: DataFrame, batch_id: int) -> None:
        write_version(batch.select("source_file", "line_no", "line"), corpus_table, batch_id)
        received = _landed_lines(spark, corpus_table, batch_id)
        n_docs = document_count(received)
        previous = read_latest(spark, ranking_table, schema) if batch_id > 0 else None
        if previous is None:
            ranking = rank_lines(received, updates=updates)
            result = ranking.result().withColumn("updates", F.lit(updates))
        else:
            edges = link_edges(page_lines(received))
            fresh = initial_rank(n_docs)
            warm = previous.select("title", F.col("rank").alias("_previous"), "updates")
            graph_pages = edges.select(F.col("src").alias("title")).distinct()
            start = graph_pages.join(warm, "title", "left").select(
                "title", F.coalesce("_previous", fresh).alias("rank")
            )
            done = previous.agg(F.max("updates")).first()[0] or 0
            ranks = rank_graph(edges, start, updates=updates)
            result = ranks.select("title", "rank").withColumn("updates", F.lit(done + updates))
        write_version(result.withColumn("updates", F.col("updates").cast("int")),
                      ranking_table, batch_id)

    run_until_caught_up(lines, f"{out_dir}/checkpoint", "append", continue_ranking)
    return read_latest(spark, ranking_table, schema)


def stream_count_documents_job(spark: SparkSession, tables_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    return stream_count_documents(
        corpus_stream(spark, tables_dir), output_dir(spark, "stream-count", out_dir)
    )


def stream_build_link_graph_job(spark: SparkSession, tables_dir: str,
                                out_dir: str | None = None) -> DataFrame:
    return stream_build_link_graph(
        corpus_stream(spark, tables_dir), output_dir(spark, "stream-graph", out_dir)
    )


def stream_in_degrees_job(spark: SparkSession, tables_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    return stream_in_degrees(
        corpus_stream(spark, tables_dir), output_dir(spark, "stream-in-degrees", out_dir)
    )


def stream_rank_corpus_job(spark: SparkSession, tables_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    return stream_rank_corpus(
        corpus_stream(spark, tables_dir), output_dir(spark, "stream-ranking", out_dir)
    )


def incremental_rerank_job(spark: SparkSession, tables_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    return incremental_rerank(
        corpus_stream(spark, tables_dir), output_dir(spark, "incremental-ranking", out_dir)
    )

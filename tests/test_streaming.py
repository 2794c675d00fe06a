"""Streaming jobs: several batches, restarts and late listings."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import functions as F

from conftest import corpus
from linkrank.operators.corpus import count_documents, page_lines
from linkrank.operators.graph import build_link_graph, in_degrees
from linkrank.operators.pagerank import rank_lines
from linkrank.sources.tables import CORPUS_SCHEMA, LISTING_SCHEMA
from linkrank.streaming.common import complete_versions
from linkrank.streaming.corpus_streams import (
    corpus_stream,
    incremental_rerank,
    stream_build_link_graph,
    stream_count_documents,
    stream_in_degrees,
    stream_rank_corpus,
)
from linkrank.streaming.landing_streams import (
    listing_stream,
    stream_files_per_hour,
    stream_landings_watermarked,
)


def land(df, folder, name, part):
    """Lands one more file of table `name` in `folder`, as a delivery would."""
    stage = f"{folder}/_stage-{name}-{part}"
    df.coalesce(1).write.mode("errorifexists").parquet(stage)
    target = f"{folder}/{name}.parquet"
    os.makedirs(target, exist_ok=True)
    written = [f for f in os.listdir(stage) if f.endswith(".parquet")]
    os.rename(os.path.join(stage, written[0]), os.path.join(target, f"part-{part:05d}.parquet"))


def source_lines(spark, data_dir):
    return spark.read.schema(CORPUS_SCHEMA).parquet(f"{data_dir}/sf0.001/wiki_lines.parquet")


def test_batches_and_restarts_count_every_row_once(spark, data_dir, tmp_path):
    lines = source_lines(spark, data_dir)
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    parts = lines.randomSplit([0.3, 0.3, 0.4], seed=1)
    land(parts[0], landing, "wiki_lines", 0)
    land(parts[1], landing, "wiki_lines", 1)
    first = stream_count_documents(corpus_stream(spark, landing, 1), out).first()["n_docs"]
    assert first == count_documents(parts[0].unionByName(parts[1])).first()["n_docs"]
    land(parts[2], landing, "wiki_lines", 2)
    second = stream_count_documents(corpus_stream(spark, landing, 1), out).first()["n_docs"]
    assert second == count_documents(lines).first()["n_docs"]
    again = stream_count_documents(corpus_stream(spark, landing, 1), out).first()["n_docs"]
    assert again == second


def test_graph_and_in_degrees_equal_the_batch_results(spark, data_dir, tmp_path):
    lines = source_lines(spark, data_dir)
    landing = str(tmp_path / "landing")
    for i, part in enumerate(lines.randomSplit([0.3, 0.3, 0.4], seed=2)):
        land(part, landing, "wiki_lines", i)
    graph = stream_build_link_graph(corpus_stream(spark, landing, 1), str(tmp_path / "g"))
    want = {r["title"]: (r["links"], r["n_lines"]) for r in build_link_graph(page_lines(lines)).collect()}
    got = {r["title"]: (r["links"], r["n_lines"]) for r in graph.collect()}
    assert got == want
    degrees = stream_in_degrees(corpus_stream(spark, landing, 1), str(tmp_path / "d"))
    want_d = {r["target"]: (r["in_links"], r["linking_pages"])
              for r in in_degrees(page_lines(lines)).collect()}
    assert {r["target"]: (r["in_links"], r["linking_pages"]) for r in degrees.collect()} == want_d


def test_a_batch_stores_only_its_own_counts_and_restarts_add_nothing(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    page = "<title>{}</title><text>{}</text>"
    land(corpus(spark, [page.format("A", "[[B]] [[B]] [[C]]"), page.format("D", "[[B]]")]), landing, "wiki_lines", 0)
    stream_in_degrees(corpus_stream(spark, landing, 1), out)
    land(corpus(spark, [page.format("A", "[[B]]"), page.format("A", ""), "[[B]]", None]), landing, "wiki_lines", 1)
    for _ in range(2):
        got = stream_in_degrees(corpus_stream(spark, landing, 1), out)
        assert {tuple(r) for r in got.collect()} == {("B", 4, 2), ("C", 1, 1)}
    versions = complete_versions(spark, f"{out}/batches")
    assert len(versions) == 2
    assert [tuple(r) for r in spark.read.parquet(versions[1]).collect()] == [("B", "A", 1)]


def test_streamed_ranking_equals_ranking_everything_received(spark, data_dir, tmp_path):
    lines = source_lines(spark, data_dir)
    landing = str(tmp_path / "landing")
    for i, part in enumerate(lines.randomSplit([0.5, 0.5], seed=3)):
        land(part, landing, "wiki_lines", i)
    got = {r["title"]: r["rank"]
           for r in stream_rank_corpus(corpus_stream(spark, landing, 1), str(tmp_path / "r")).collect()}
    want = {r["title"]: r["rank"] for r in rank_lines(lines).result().collect()}
    assert set(got) == set(want)
    assert all(abs(got[t] - want[t]) <= 1e-9 * max(1, want[t]) for t in want)
    warm = incremental_rerank(corpus_stream(spark, landing, 1), str(tmp_path / "w"))
    assert {r["title"] for r in warm.collect()} == set(want)
    assert warm.agg(F.max("updates")).first()[0] == 20


def test_late_listings_revise_hours_or_are_dropped_after_the_allowance(spark, tmp_path):
    def listing(name, ts):
        return (name, "dump", datetime.datetime.fromisoformat(ts), 10, None)

    landing = str(tmp_path / "landing")
    batches = [
        [listing("a", "2026-03-01 10:05:00"), listing("b", "2026-03-01 10:50:00")],
        [listing("c", "2026-03-01 20:00:00")],
        [listing("e", "2026-03-01 21:00:00")],
        # Ten hours late: revises 10:00 without a limit, dropped with six hours.
        [listing("d", "2026-03-01 10:30:00"), listing("a", "2026-03-01 10:05:00")],
    ]
    for i, rows in enumerate(batches):
        land(spark.createDataFrame(rows, LISTING_SCHEMA), landing, "dump_files", i)
    hours = {r["window_start"].hour: (r["listings"], r["files"], r["declared_lines"])
             for r in stream_files_per_hour(listing_stream(spark, landing, 1), str(tmp_path / "h")).collect()}
    assert hours == {10: (4, 3, 40), 20: (1, 1, 10), 21: (1, 1, 10)}
    final = {r["window_start"].hour: r["listings"] for r in
             stream_landings_watermarked(listing_stream(spark, landing, 1), str(tmp_path / "f")).collect()}
    assert final == {10: 2}
    assert os.path.isdir(str(tmp_path / "f" / "checkpoint"))


def test_versions_are_written_once_and_half_written_attempts_are_never_read(spark, tmp_path):
    from linkrank.streaming.common import latest_version, read_versions, write_version

    table = str(tmp_path / "table")
    first = spark.createDataFrame([("f", 1, "a")], CORPUS_SCHEMA)
    kept = write_version(first, table, 0)
    # A replayed batch keeps what it completed before.
    assert write_version(spark.createDataFrame([("f", 9, "z")], CORPUS_SCHEMA), table, 0) == kept
    # An attempt that never completed: its files are there but it has no success marker.
    spark.createDataFrame([("g", 1, "b")], CORPUS_SCHEMA).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(f"{table}/v=000000000001-halfwritten")
    assert not os.path.exists(f"{table}/v=000000000001-halfwritten/_SUCCESS")
    assert latest_version(spark, table) == kept
    assert [tuple(r) for r in read_versions(spark, table, CORPUS_SCHEMA, 5).collect()] == [("f", 1, "a")]
    second = write_version(spark.createDataFrame([("g", 2, "c")], CORPUS_SCHEMA), table, 1)
    assert second != f"{table}/v=000000000001-halfwritten" and latest_version(spark, table) == second
    rows = sorted(tuple(r) for r in read_versions(spark, table, CORPUS_SCHEMA, 1).collect())
    assert rows == [("f", 1, "a"), ("g", 2, "c")]

"""Rankings by revision time against ranking the lines picked by hand, and the text that jobs write."""

from __future__ import annotations

import datetime
import math

import pytest

from conftest import corpus
from linkrank.operators.pagerank import rank_lines
from linkrank.plans.ranking_jobs import rank_clean_corpus_job, rank_corpus_job, top_pages_job
from linkrank.plans.revision_jobs import numbered_links, rank_latest_revisions, yearly_rankings
from linkrank.plans.stored_jobs import sort_ranking_job
from linkrank.sources.tables import GRAPH_SCHEMA, REVISION_SCHEMA


def page(title, *links):
    return f"<title>{title}</title> <text>{' '.join(f'[[{t}]]' for t in links)} end</text>"


LINES = [
    page("A", "B", "C"),  # 1: 2019
    page("A", "C"),  # 2: 2021, the latest of A
    page("B", "A", "A", "D"),  # 3: 2019
    page("C", "A"),  # 4: 2021
    page("D", "A"),  # 5: 2019
    page("D"),  # 6: 2021, same time as line 7 but a lower number
    page("D", "B", "C"),  # 7: 2021, the latest of D
    page("E", "A"),  # 8: no revision
    "untitled",  # 9
    None,  # 10
]
SAVED = [(1, 10, 2019), (2, 11, 2021), (3, 12, 2019), (4, 13, 2021), (5, 14, 2019), (6, 15, 2021), (7, 16, 2021),
         (7, 16, 2021), (99, 17, 2020)]


def revisions(spark):
    # The last second of the year in UTC.
    at = lambda year: datetime.datetime(year, 12, 31, 23, 59, 59, tzinfo=datetime.timezone.utc)
    return spark.createDataFrame([("f", line, number, at(year)) for line, number, year in SAVED], REVISION_SCHEMA)


def ranks_of(spark, numbers):
    ranked = rank_lines(corpus(spark, [LINES[n - 1] for n in numbers])).result().collect()
    return {r["title"]: r["rank"] for r in ranked}


def test_only_the_latest_revision_of_a_page_counts(spark, tmp_path):
    lines = corpus(spark, LINES)
    got = rank_latest_revisions(lines.union(lines), revisions(spark), str(tmp_path / "out"))
    assert {r["title"]: r["rank"] for r in got.collect()} == pytest.approx(ranks_of(spark, [2, 3, 4, 7, 8, 9, 10]), rel=1e-12)


def test_each_year_is_ranked_as_it_ended(spark):
    got = yearly_rankings(corpus(spark, LINES), revisions(spark)).collect()
    assert {r["year"] for r in got} == {2019, 2021}
    for year, numbers in [(2019, [1, 3, 5]), (2021, [2, 3, 4, 7])]:
        ranks = {r["title"]: r["rank"] for r in got if r["year"] == year}
        assert ranks == pytest.approx(ranks_of(spark, numbers), rel=1e-12)


def test_links_of_a_version_are_counted_once_for_all_its_years(spark):
    versions = spark.createDataFrame([("A", 2001, 2009, ["B", "B", "A", "x", "y"]), ("A", 2009, None, ["x"]), ("B", 2003, None, ["A"])],
                                     "title string, since int, until int, links array<string>")
    pages = spark.createDataFrame([("A", 0), ("B", 1)], "title string, page bigint")
    assert set(map(tuple, numbered_links(versions, pages).collect())) == {
        (0, 2001, 2009, 1, 2), (0, 2001, 2009, 0, 1), (0, 2001, 2009, None, 2), (0, 2009, None, None, 1), (1, 2003, None, 0, 1)}


def written(path):
    return [line for part in sorted(path.glob("part-*")) for line in part.read_text().splitlines()]


@pytest.mark.parametrize("job, folder", [(rank_corpus_job, "ranking"), (rank_clean_corpus_job, "ranking"), (top_pages_job, ".")])
def test_rankings_are_written_in_order(spark, tmp_path, job, folder):
    corpus(spark, LINES).write.parquet(str(tmp_path / "wiki_lines.parquet"))
    got = job(spark, str(tmp_path), str(tmp_path / "out")).collect()
    want = sorted(got, key=lambda r: (-round(r["rank"], 9), r["title"]))
    lines = [line.split("\t") for line in written(tmp_path / "out" / folder)]
    assert [(t, float(r)) for t, r in lines] == [(r["title"], r["rank"]) for r in want]
    assert len(lines) == 5


def test_stored_runs_are_written_one_text_each(spark, tmp_path):
    half = 0.15099609375
    rows = [(1, "b", ["a"], math.nextafter(half, 1), 0), (1, "a", [], math.nextafter(half, 0), 0), (1, "c", [], 2e23, 0),
            (2, "c", ["a"], 0.5, 3)]
    spark.createDataFrame(rows, GRAPH_SCHEMA).write.parquet(str(tmp_path / "saved_graph.parquet"))
    sort_ranking_job(spark, str(tmp_path), str(tmp_path / "out"))
    assert written(tmp_path / "out" / "run_id=1") == [
        "c\t2.0E23", f"a\t{math.nextafter(half, 0)!r}", f"b\t{math.nextafter(half, 1)!r}"]
    assert written(tmp_path / "out" / "run_id=2") == ["c\t0.5"]

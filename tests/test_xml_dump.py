"""Published XML dumps: pages over many lines rank like the same pages one per line."""

from __future__ import annotations

import bz2

import pytest

from conftest import corpus
from linkrank.operators.pagerank import rank_lines
from linkrank.sources.tables import read_corpus_xml

HEAD = '<mediawiki xml:lang="en">\n<siteinfo> [[Nowhere]] <title>Not a page</title>\n</siteinfo>\n'


def page(i: int, breaks: str) -> str:
    links = breaks.join(f"see [[P{(i * k) % 40}]] &amp; more <b>" for k in (1, 3, 7, 7))
    return f"{breaks}<title>P{i}</title>{breaks}<ns>0</ns><text xml:space='preserve'>{links}</text>{breaks}"


@pytest.fixture
def small_splits(spark):
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "97")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_pages_are_read_whole_across_splits(spark, tmp_path, small_splits):
    breaks = ["\n", "\r\n", "\r", " "]
    pages = [page(i, breaks[i % 4]) for i in range(60)]
    text = [f"<page>{p}</page>\nbetween [[P1]]\n" for p in pages]
    dump = tmp_path / "dump"
    dump.mkdir()
    (dump / "a.xml").write_bytes((HEAD + "".join(text[:40]) + "</mediawiki>\n").encode())
    (dump / "b.xml.bz2").write_bytes(bz2.compress("".join(text[40:]).encode()))
    (dump / "cut.xml").write_text("<page><title>P1</title> <text>[[P2]]</te")
    (dump / "empty.xml").write_text("")
    read = read_corpus_xml(spark, str(dump))
    assert read.rdd.getNumPartitions() > 20
    as_lines = [f"<page>{p}</page>".replace("\r\n", " ").replace("\n", " ").replace("\r", " ") for p in pages]
    assert sorted(r["line"] for r in read.collect()) == sorted(as_lines)
    ranks = lambda lines: {r["title"]: r["rank"] for r in rank_lines(lines).result().collect()}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    assert ranks(read_corpus_xml(spark, str(dump))) == pytest.approx(ranks(corpus(spark, as_lines)), rel=1e-12)


def test_a_page_without_text_still_counts(spark, tmp_path):
    (tmp_path / "x.xml").write_text("<page></page><page>\n</page>")
    assert [r["line"] for r in read_corpus_xml(spark, str(tmp_path)).orderBy("line").collect()] == ["<page> </page>", "<page></page>"]

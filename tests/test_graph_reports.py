"""Mutual links and redirect pages on small hand-built dumps."""

from __future__ import annotations

from conftest import corpus

from linkrank.operators.corpus import page_lines
from linkrank.operators.graph import reciprocal_links
from linkrank.plans.graph_jobs import redirect_report_job


def test_reciprocal_links_pairs_each_mutual_link_once(spark):
    lines = corpus(spark, [
        "<title>A</title><text>[[B]][[B]][[C]][[A]]</text>",
        "<title>B</title><text>[[A]]</text>",
        "<title>C</title><text>[[D]]</text>",
        "<title>D</title><text>[[C]][[D]]</text>",
        None,
        "",
        "<title>E</title>",
        "<title>B</title><text>[[A]][[E]]</text>",
        "<text>[[A]] without a title</text>",
    ])
    rows = {tuple(r) for r in reciprocal_links(page_lines(lines)).collect()}
    # A<->B counts both lines of B; A->A and D->D are self-links, C has no link back from E.
    assert rows == {("A", "B", 2, 2), ("C", "D", 1, 1)}


def test_redirect_report(spark, tmp_path):
    lines = corpus(spark, [
        '<title>R</title> <redirect title="A" /><text>#REDIRECT [[A]]</text>',
        '<title>S</title> <redirect title="Missing" /><text>#REDIRECT [[Missing]]</text>',
        '<title>A</title><text>[[R]] and [[R]]</text>',
        '<title>Z</title> <redirect title="" /><text>[[A]]</text>',
        ' <redirect title="A" /> untitled',
        None,
    ])
    path = tmp_path / "tables"
    lines.write.parquet(str(path / "wiki_lines.parquet"))
    got = {r["title"]: r.asDict() for r in redirect_report_job(spark, str(path)).collect()}
    assert set(got) == {"R", "S"}
    assert got["R"] == {"title": "R", "redirect_to": "A", "n_lines": 1, "out_degree": 1,
                        "in_links": 2, "linking_pages": 1, "target_is_page": True,
                        "target_is_active": True}
    assert got["S"]["in_links"] == 0 and got["S"]["linking_pages"] == 0
    assert got["S"]["target_is_page"] is False and got["S"]["target_is_active"] is False

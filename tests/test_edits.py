"""Ranks continued after edits against solving the rank equations anew."""

from __future__ import annotations

import datetime

import numpy as np
import pytest

from conftest import corpus
from linkrank.operators import settle
from linkrank.operators.settle import fixed_point, link_shares
from linkrank.plans.edit_jobs import SEASON, follow_edits, rerank_after_edits
from linkrank.sources.tables import REVISION_SCHEMA


def exact_ranks(pages: dict[str, list[str]]) -> dict[str, float]:
    active = sorted(t for t, links in pages.items() if links)
    place = {t: i for i, t in enumerate(active)}
    flow = np.zeros((len(active), len(active)))
    for title in active:
        for target in pages[title]:
            if target in place:
                flow[place[target], place[title]] += 0.85 / len(pages[title])
    return dict(zip(active, np.linalg.solve(np.eye(len(active)) - flow, np.full(len(active), 0.15)))) if active else {}


def random_links(rng, title: int) -> list[str]:
    # A hub, repeated links, links to missing pages and to pages that may have no links.
    return [f"P{i}" for i in (*rng.integers(0, 110, rng.integers(0, 5)), *[0] * (title % 2))]


def test_old_and_new_ranks_equal_the_solution(spark, tmp_path):
    rng, lines, saved, old, new = np.random.default_rng(8), [], [], {}, {}
    for title in range(100):
        for version in range(rng.integers(1, 4)):
            links = random_links(rng, title)
            lines.append(f"<title>P{title}</title> <text>x {' '.join(f'[[{t}]]' for t in links)}</text>")
            late = version == 2 or title > 95
            saved.append(("f", len(lines), len(lines), SEASON + datetime.timedelta(days=version if late else version - 9)))
            new[f"P{title}"] = links
            if not late:
                old[f"P{title}"] = links
    lines += ["<title>P1</title> <text>[[P2]]</text>", "untitled", None]  # without a revision
    revisions = spark.createDataFrame([*saved, saved[0]], REVISION_SCHEMA)
    rows = {r["title"]: r for r in rerank_after_edits(corpus(spark, lines), revisions, str(tmp_path / "out")).collect()}
    for column, pages in (("old_rank", old), ("new_rank", new)):
        assert {t: r[column] for t, r in rows.items() if r[column] is not None} == pytest.approx(exact_ranks(pages), rel=1e-8)
    report = spark.read.parquet(str(tmp_path / "out/report")).first()
    assert report["pages"] == 100 and 0 < report["edited"] < 100


def test_an_edit_moves_only_the_pages_behind_it(spark):
    # Ten separate rings of ten pages; one link in one ring changes.
    ring = {f"R{i}.{j}": [f"R{i}.{(j + 1) % 10}"] for i in range(10) for j in range(10)}
    edited = {**ring, "R3.4": ["R3.5", "R3.9", "R3.9"]}
    table = lambda pages: link_shares(spark.createDataFrame([*pages.items()], "title string, links array<string>"))
    old, new = table(ring), table(edited)
    ranks = fixed_point(old)
    after, moved = follow_edits(ranks, old, new, spark.createDataFrame([("R3.4",)], "title string"))
    assert {r["title"]: r["rank"] for r in after.collect()} == pytest.approx(exact_ranks(edited), rel=1e-8)
    assert moved == 10
    same, moved = follow_edits(ranks, old, old, spark.createDataFrame([], "title string"))
    assert moved == 0 and sorted(same.collect()) == sorted(ranks.collect())


def test_links_to_oneself_do_not_hold_up_the_rest(spark, monkeypatch):
    # A page that only links to itself settles by itself as 0.85 to the power of the rounds.
    looks, plain = [], settle.checkpoint
    monkeypatch.setattr(settle, "checkpoint", lambda df: looks.append(df.columns) or plain(df))
    pages = {"Self": ["Self"], "Half": ["Half", "Self"], "A": ["Self", "Gone"]}
    shares = link_shares(spark.createDataFrame([*pages.items()], "title string, links array<string>"))
    assert {r["title"]: r["rank"] for r in fixed_point(shares).collect()} == pytest.approx(exact_ranks(pages), rel=1e-8)
    assert sum("residual" in columns for columns in looks) == 1


def test_no_pages_have_no_ranks(spark, tmp_path):
    revisions = spark.createDataFrame([], REVISION_SCHEMA)
    assert rerank_after_edits(corpus(spark, ["", None, "x"]), revisions, str(tmp_path / "out")).count() == 0

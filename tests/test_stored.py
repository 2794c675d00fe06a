"""Stored graph runs: validation, update steps, resuming and storage."""

from __future__ import annotations

import pytest
from conftest import graph_rows

from linkrank.operators.stored import (
    apply_damping,
    attach_inbound,
    clean_graph,
    contributions,
    drop_missing_targets,
    graph_stats,
    rank_changes,
    sum_contributions,
    validate_graph,
)
from linkrank.plans.stored_jobs import resume_ranking, update_runs, write_graph

NAN = float("nan")

# A damaged run 1: X is written twice identically, Y once with null links,
# Z with a NaN rank next to a clean copy, W twice with different ranks,
# V with a negative rank. Run 2 is clean and stored after 10 updates.
DAMAGED = [
    (1, "X", ["Y", "X"], 0.5, 3), (1, "X", ["Y", "X"], 0.5, 3),
    (1, "Y", None, 0.2, 3), (1, "Y", ["X"], 0.2, 3),
    (1, "Z", ["X"], NAN, 3), (1, "Z", ["X"], 0.3, 3),
    (1, "W", ["X"], 0.3, 3), (1, "W", ["X"], 0.4, 3),
    (1, "V", ["X"], -1.0, 3),
    (1, "E", [], 0.1, 3),
    (2, "X", ["Y"], 0.9, 10), (2, "Y", [], 0.15, 10),
]


def test_validation_gives_the_first_reason_that_applies(spark):
    got = {(r["run_id"], r["title"]): (r["n_rows"], r["valid"], r["reason"])
           for r in validate_graph(graph_rows(spark, DAMAGED)).collect()}
    assert got[(1, "X")] == (2, True, None)
    assert got[(1, "Y")] == (2, False, "null_links")
    assert got[(1, "Z")] == (2, False, "bad_rank")
    assert got[(1, "W")] == (2, False, "conflict")
    assert got[(1, "V")] == (1, False, "bad_rank")
    assert got[(1, "E")] == (1, True, None)
    clean = {(r["run_id"], r["title"]) for r in clean_graph(graph_rows(spark, DAMAGED)).collect()}
    assert clean == {(1, "X"), (1, "E"), (2, "X"), (2, "Y")}


# Two runs: A -> B, B, Gone; B -> A; C -> (nothing); D -> A.
RUNS = [
    (1, "A", ["B", "B", "Gone"], 0.3, 0), (1, "B", ["A"], 0.6, 0),
    (1, "C", [], 0.9, 0), (1, "D", ["A", "C"], 0.2, 0),
    (2, "A", ["A"], 1.0, 4),
]


def test_step_operators_split_and_sum_the_mass(spark):
    g = graph_rows(spark, RUNS)
    shares = sorted((r["src"], r["dst"], r["contribution"]) for r in contributions(g).collect()
                    if r["run_id"] == 1)
    expected = sorted([("A", "B", 0.3 / 3), ("A", "B", 0.3 / 3), ("A", "Gone", 0.3 / 3),
                       ("B", "A", 0.6), ("D", "A", 0.1), ("D", "C", 0.1)])
    assert [(s, d) for s, d, _ in shares] == [(s, d) for s, d, _ in expected]
    assert [c for _, _, c in shares] == pytest.approx([c for _, _, c in expected])
    summed = {(r["run_id"], r["title"]): r["inbound"] for r in sum_contributions(g).collect()}
    assert summed[(1, "A")] == pytest.approx(0.7)
    assert summed[(1, "Gone")] == pytest.approx(0.1)
    kept = {(r["run_id"], r["title"]) for r in drop_missing_targets(g).collect()}
    assert kept == {(1, "A"), (1, "B"), (2, "A")}
    attached = {(r["run_id"], r["title"]): r["inbound"] for r in attach_inbound(g).collect()}
    assert attached[(1, "D")] == 0.0
    damped = {(r["run_id"], r["title"]): r["rank"] for r in apply_damping(g).collect()}
    assert damped[(1, "D")] == 0.15000000000000002
    assert damped[(1, "A")] == pytest.approx(0.15 + 0.85 * 0.7)


def test_one_update_drops_pages_without_links_and_counts_lost_links(spark):
    g = graph_rows(spark, RUNS)
    got = {(r["run_id"], r["title"]): (r["rank"], r["iteration"])
           for r in update_runs(g, updates=1).collect()}
    assert set(got) == {(1, "A"), (1, "B"), (1, "D"), (2, "A")}
    assert got[(1, "B")][0] == pytest.approx(0.15 + 0.85 * 0.2)
    assert got[(1, "A")] == (pytest.approx(0.15 + 0.85 * 0.7), 1)
    assert got[(2, "A")] == (pytest.approx(0.15 + 0.85 * 1.0), 5)


def test_resuming_finishes_each_run_to_ten_updates(spark):
    g = graph_rows(spark, RUNS)
    resumed = {(r["run_id"], r["title"]): (r["rank"], r["iteration"])
               for r in resume_ranking(g).collect()}
    straight = {(r["run_id"], r["title"]): r["rank"]
                for r in update_runs(g.where("run_id = 1"), updates=10).collect()}
    six = {(r["run_id"], r["title"]): r["rank"]
           for r in update_runs(g.where("run_id = 2"), updates=6).collect()}
    for key, rank in {**straight, **six}.items():
        assert resumed[key][0] == pytest.approx(rank, rel=1e-12)
        assert resumed[key][1] == 10
    # A second restart after completion changes nothing.
    again = {(r["run_id"], r["title"]): (r["rank"], r["iteration"])
             for r in resume_ranking(resume_ranking(g)).collect()}
    assert again == resumed


def test_resume_after_stopping_equals_running_through(spark):
    g = graph_rows(spark, RUNS[:4])
    through = {r["title"]: r["rank"] for r in update_runs(g, updates=10).collect()}
    stopped = update_runs(g, updates=3)
    finished = {r["title"]: r["rank"] for r in resume_ranking(stopped).collect()}
    assert set(finished) == set(through)
    for t in through:
        assert finished[t] == pytest.approx(through[t], rel=1e-12)


def test_writing_a_run_leaves_other_runs_untouched(spark, tmp_path):
    path = str(tmp_path / "graph")
    g = graph_rows(spark, RUNS)
    write_graph(g.where("run_id = 1"), path)
    back = write_graph(g.where("run_id = 2"), path)
    got = sorted((r["run_id"], r["title"], r["rank"]) for r in back.collect())
    want = sorted((r[0], r[1], r[3]) for r in RUNS)
    assert got == want
    first = [r for r in back.collect() if r["title"] == "A" and r["run_id"] == 1][0]
    assert first["links"] == ["B", "B", "Gone"]
    # A run that is already stored is never replaced: the write fails and nothing changes.
    with pytest.raises(ValueError):
        write_graph(graph_rows(spark, [(2, "A", ["A"], 2.0, 5)]), path)
    again = sorted((r["run_id"], r["title"], r["rank"]) for r in spark.read.parquet(path).collect())
    assert again == want


def test_graph_stats_profile_each_run(spark):
    stats = {r["run_id"]: r.asDict() for r in graph_stats(graph_rows(spark, RUNS)).collect()}
    assert stats[1] == {"run_id": 1, "pages": 4, "active": 3, "dangling": 1, "links": 6,
                        "links_to_pages": 5, "self_links": 0, "max_out_degree": 3,
                        "rank_sum": pytest.approx(2.0)}
    assert stats[2]["self_links"] == 1


def test_resuming_beyond_ten_updates_runs_them_all(spark):
    g = graph_rows(spark, [(1, "A", ["B", "B", "C"], 0.5, 0), (1, "B", ["A"], 0.25, 0), (1, "C", ["B", "A"], 0.25, 0),
                           (2, "A", ["A"], 0.5, 17)])
    resumed = {(r["run_id"], r["title"]): r for r in resume_ranking(g, target=20).collect()}
    straight = {r["title"]: r["rank"] for r in update_runs(g.where("run_id = 1"), updates=20).collect()}
    assert {t: resumed[1, t]["rank"] for t in "ABC"} == pytest.approx(straight, rel=1e-12)
    rank = 0.5
    for _ in range(3):
        rank = 0.15 + 0.85 * rank
    assert resumed[2, "A"]["rank"] == pytest.approx(rank, rel=1e-12)
    assert {r["iteration"] for r in resumed.values()} == {20}


def test_cleaning_moves_the_link_lists_once_and_keeps_negative_zero(spark):
    g = graph_rows(spark, [(1, "A", ["B"], -0.0, 1), (1, "A", ["B"], -0.0, 1), (1, "B", ["A"], 1.0, 1), (1, "B", ["A", "A"], 1.0, 1)])
    clean = clean_graph(g)
    plan = clean._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    (row,) = clean.collect()
    assert row["title"] == "A" and str(row["rank"]) == "-0.0"


def test_rank_changes_skip_runs_without_the_page(spark):
    g = graph_rows(spark, [(1, "A", ["B"], 0.5, 0), (2, "A", [], 0.75, 3), (3, "A", ["B"], 1.0, 3), (4, "A", ["B"], 2.0, 5),
                           (2, "B", ["A"], 1.0, 3), (4, "B", ["A"], 0.5, 5)])
    got = {(r["run_id"], r["title"]): (r["prev_run_id"], r["change"]) for r in rank_changes(g).collect()}
    assert got == {(1, "A"): (None, None), (2, "A"): (1, 0.25), (3, "A"): (1, 0.5), (4, "A"): (3, 1.0),
                   (2, "B"): (None, None), (4, "B"): (2, -0.5)}

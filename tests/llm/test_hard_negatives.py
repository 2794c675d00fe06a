"""Mined negatives against a comparison of every anchor with every row."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from linkrank.llm import hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, score double, key string"


def brute_force(rows: list[tuple], every: int) -> list[tuple]:
    ok = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, *_ in rows
          if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, v, label in ok:
        if i % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w, strict=True)), j, other) for j, w, other in ok if len(w) == len(v))
        positives = [(s, j) for s, j, other in scored if other == label and j != i][:5]
        for s, j in positives:
            inside = [(-n, k) for n, k, other in scored if other != label and -30 * s <= -100 * n <= -90 * s][:10]
            out += [(i, j, rank, k, -s, n) for rank, (n, k) in enumerate(inside, 1)]
    return sorted(out)


def test_negatives_equal_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_BLOCK", 16)
    monkeypatch.setattr(hard_negatives, "ROWS_PER_BLOCK", 100)
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 0.15, (6, 8))
    rows = [(i, [float(np.float32(x)) for x in centres[i % 6] + rng.normal(0, 0.08, 8)], int(rng.integers(0, 4)), 0.5, "k") for i in range(700)]
    rows += [(700 + i, rows[i % 3][1], i % 2, None, None) for i in range(30)]  # ties
    rows += [(None, rows[0][1], 1, 0.0, ""), (800, None, 1, 0.0, ""), (810, rows[0][1], None, 0.0, ""), (820, [math.nan] * 8, 1, 0.0, ""),
             (830, [None] + rows[0][1][1:], 1, 0.0, ""), (840, [math.inf] * 8, 1, 0.0, ""), (850, [], 1, 0.0, ""), (860, [0.5, 0.5], 2, 0.0, ""),
             (870, [0.5, 0.4], 2, 0.0, ""), (880, [0.3, 0.3], 1, 0.0, ""), (890, [0.0] * 8, 3, 0.0, "")]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    out = hard_negatives.mine_negatives(df, F.col("vec_id") % 10 == 0)
    assert out.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, out.collect())) == brute_force(rows, 10)
    assert hard_negatives.mine_negatives(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_bounds_save_scores_and_repeated_rows_count_each(spark):
    rng = np.random.default_rng(4)
    anchors = np.round(rng.normal(0, 1, (40, 16)) + 60)
    order, parent, edge = hard_negatives.spanning_tree(anchors)
    assert sorted(order) == list(range(40)) and (parent[1:] < np.arange(1, 40)).all()
    rows = hard_negatives.Rows(np.arange(3000), np.zeros(3000), np.round(rng.normal(0, 30, (3000, 16))))
    exact, computed = rows.vectors @ anchors[order].T, 0
    wanted = np.sort(exact, axis=0)[-20]
    for i, score in rows.visit(anchors[order], parent, edge, lambda i, low, high: high >= wanted[i]):
        known = ~np.isnan(score)
        computed += known.sum()
        assert (score[known] == exact[known, i]).all() and known[exact[:, i] >= wanted[i]].all()
    assert computed < exact.size / 3

    copies = spark.createDataFrame([(0, [1.0], 1), (1, [1.0], 1), (1, [1.0], 1), (2, [0.5], 2), (2, [0.5], 2)],
                                   "vec_id bigint, embedding array<float>, label int")
    out = hard_negatives.mine_negatives(copies, F.col("vec_id") == 0).collect()
    assert sorted((r["positive_id"], r["rank"], r["negative_id"]) for r in out) == [(1, 1, 2), (1, 1, 2), (1, 2, 2), (1, 2, 2)]

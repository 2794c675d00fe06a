"""Top-k lists and full position numbering against sorting in Python."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from linkrank.functions.ordering import ranking_order, shortest_text
from linkrank.operators.order import number_rows, top_k, with_ties


def expected_order(rows):
    return sorted(rows, key=lambda r: (r[0], -round(r[2], 9), r[1]))


def test_numbering_spans_partitions_and_groups(spark):
    rng = random.Random(3)
    rows = [(rng.randint(1, 3), f"t{i:04d}", rng.choice([0.15000000000000002, 0.5, rng.random()]))
            for i in range(2000)]
    df = spark.createDataFrame(rows, "run_id long, title string, rank double").repartition(7)
    got = number_rows(with_ties(df, ["run_id"]), ranking_order(), groups=["run_id"]).collect()
    by_run = {}
    for r in expected_order(rows):
        by_run.setdefault(r[0], []).append(r[1])
    for run, titles in by_run.items():
        numbered = sorted((r["position"], r["title"]) for r in got if r["run_id"] == run)
        assert [t for _, t in numbered] == titles
        assert [p for p, _ in numbered] == list(range(1, len(titles) + 1))


def test_near_ties_fall_back_to_title_order(spark):
    rows = [("b", 0.3), ("a", 0.30000000000000004), ("c", 0.2)]
    df = spark.createDataFrame(rows, "title string, rank double")
    got = [r["title"] for r in top_k(with_ties(df), 2, ranking_order()).orderBy("position").collect()]
    assert got == ["a", "b"]


def test_near_ties_beside_a_rounding_boundary(spark):
    rank = 0.15099609375  # half way between two numbers of ten digits
    rows = [("b", math.nextafter(rank, 1)), ("a", math.nextafter(rank, 0)), ("c", 0.1), ("d", None)]
    df = with_ties(spark.createDataFrame(rows, "title string, rank double"))
    assert [r["title"] for r in number_rows(df, ranking_order()).orderBy("position").collect()] == ["a", "b", "c", "d"]


def test_ties_reach_over_partitions_and_stay_within_groups(spark):
    # Steps of half the tie distance from 1 down, then a gap; the second group has every third rank only.
    chain = [1 - i * 5e-10 for i in range(300)] + [0.5]
    rows = [(1, r) for r in chain] + [(2, r) for r in chain[::3]]
    df = spark.createDataFrame(rows, "run_id long, rank double").repartition(5)
    got = {(r["run_id"], r["rank"]): r["tie_rank"] for r in with_ties(df, ["run_id"]).collect()}
    assert got == {(run, r): r if run == 2 or r == 0.5 else 1.0 for run, r in rows}


def test_ranks_print_as_the_shortest_decimal(spark):
    rng = random.Random(5)
    values = [2e23, 0.15000000000000002, 0.0, 1e-5, 123456789.125, 2.0**-44, *[rng.random() * 10**rng.randint(-9, 9) for _ in range(300)]]
    df = spark.createDataFrame([(v,) for v in values], "v double").select("v", shortest_text(F.col("v")).alias("t"))
    digits = lambda text: text.split("E")[0].split("e")[0].replace(".", "").strip("0")
    for v, text in df.collect():
        assert float(text) == v and len(digits(text)) <= len(digits(repr(v))), (v, text)


def test_top_k_per_group_keeps_k_rows_each(spark):
    rows = [(g, f"t{i}", float(i)) for g in (1, 2) for i in range(150)]
    df = spark.createDataFrame(rows, "run_id long, title string, rank double")
    top = top_k(with_ties(df, ["run_id"]), 100, ranking_order(), groups=["run_id"])
    counts = {r["run_id"]: r["n"] for r in top.groupBy("run_id").agg(F.count("*").alias("n")).collect()}
    assert counts == {1: 100, 2: 100}
    first = top.where("position = 1").select("title").collect()
    assert {r["title"] for r in first} == {"t149"}

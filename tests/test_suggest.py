"""Suggested pages against the edit distance of every pair of strings."""

from __future__ import annotations

import numpy as np

from linkrank.operators.suggest import near_some_title, suggest_pages


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def mistyped(rng, text: str, times: int) -> str:
    for _ in range(times):
        i = int(rng.integers(0, len(text) + 1))
        text = [text[:i] + text[i + 1:], text[:i] + rng.choice(list("abé")) + text[i:], text[:i] + "北" + text[i + 1:]][rng.integers(0, 3)]
    return text


def test_suggestions_equal_a_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(2)
    lengths = [1, 2, 3, 4, 5, 6, 7, 9, 14, 20, 46, 47, 48, 49, 50, 51, 52, 90, 150]
    titles = {"".join(rng.choice(list("abé "), n)) for n in lengths for _ in range(4)} | {"x" * 60, "x" * 61, "Same start " * 9 + "1"}
    targets = {mistyped(rng, t, k) for t in sorted(titles) for k in (1, 2, 3)} - titles - {""}
    targets |= {"nothing alike", "y" * 20_000}
    titles = {t: int(rng.integers(0, 3)) for t in sorted(titles)}
    want = []
    for target in targets:
        fits = sorted((d, -used, t) for t, used in titles.items() if abs(len(t) - len(target)) < 3
                      for d in [edits(target, t)] if d <= (2 if len(target) >= 6 else 1))
        if fits:
            want.append((target, 7, fits[0][2], fits[0][0], len(fits)))
    out = suggest_pages(spark.createDataFrame([(t, 7) for t in targets], "target string, occurrences bigint"),
                        spark.createDataFrame([*titles.items()], "title string, occurrences bigint"))
    assert len(want) > 60
    assert sorted(map(tuple, out.collect())) == sorted(want)


def test_only_targets_that_share_a_part_with_a_title_are_looked_up(spark):
    titles = spark.createDataFrame([("Harbor of Tulm",), ("Category:Short entries",)], "title string")
    near = ["arbor of Tulm", "xyHarbor of Tulm", "Harbor of Tul", "HarXbor of TYulm", "Category:Shirt entry", "Category:other things"]
    far = ["Lake near Kelmara", "Harbor of Tulm and its long history", "Harbor"]
    targets = spark.createDataFrame([(t,) for t in near + far], "target string")
    assert {r["target"] for r in near_some_title(targets, titles).collect()} == set(near)

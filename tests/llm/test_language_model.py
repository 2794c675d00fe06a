"""The backoff automaton against a plain recursive n-gram model."""

from __future__ import annotations

import math
import re
import string
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkrank.llm import language_model
from linkrank.llm.blocks import packed, packed_sorted, unpacked, unpacked_sorted

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SCHEMA = "doc_id bigint, text string, learned boolean, score double, block bigint"


def tokens(text: str | None) -> list[str]:
    return [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER)), "</end>"]


def plain_scores(rows: list[tuple], strengths: tuple[float, ...]) -> list[tuple]:
    grams = Counter()
    for _, text, learned in rows:
        words = tokens(text)
        if learned:
            grams.update(tuple(words[i:i + n]) for n in range(1, len(strengths) + 2) for i in range(len(words) - n + 1))
    total = sum(c for g, c in grams.items() if len(g) == 1)
    vocabulary = sum(len(g) == 1 for g in grams)

    def chance(context: tuple, word: str) -> float:
        if not context:
            return (grams[word,] + 0.5) / (total + 0.5 * (vocabulary + 1))
        s = strengths[len(context) - 1]
        return (grams[*context, word] + s * chance(context[1:], word)) / (grams[context] + s)

    out = []
    for doc_id, text, _ in rows:
        words = tokens(text)
        base = sum(math.log10(chance((), w)) for w in words)
        score = sum(math.log10(chance(tuple(words[max(0, i - len(strengths)):i]), w)) for i, w in enumerate(words))
        out.append((doc_id, len(words), sum(grams[w,] > 0 for w in words), total, base, score))
    return sorted(out, key=str)


def made_up_rows() -> list[tuple]:
    rng = np.random.default_rng(5)
    texts = [" ".join(rng.choice(list("abcdeFG"), rng.integers(1, 40))) for _ in range(60)]
    texts += [None, "", " \n\t", "new words only", "A\x0bb\x1fc", "a b " * 900, texts[0], texts[0]]
    rows = [(i, t, i % 4 != 1) for i, t in enumerate(texts)]
    return [*rows, rows[2], (None, "a b c", True)]


@pytest.mark.parametrize("strengths", [(), (3.0,), (5.0, 0.7), (5.0, 0.7, 2.0)])
def test_scores_equal_a_plain_recursive_model(spark, strengths):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, -1.0, 7) for r in rows], SCHEMA).repartition(3)
    # Small blocks and parts, and one text longer than a lane, so that every seam is crossed.
    out = language_model.score_texts(docs, F.col("learned"), strengths=strengths, block_bytes=600, range_keys=500).drop("learned").collect()
    for got, want in zip(sorted(map(tuple, out), key=str), plain_scores(rows, strengths), strict=True):
        assert got[:4] == want[:4]
        assert got[4:] == pytest.approx(want[4:], rel=1e-9)


def test_nothing_to_learn_from_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b", None, 0.0, 0), (2, None, False, 0.0, 0)], SCHEMA)
    scores = {r["doc_id"]: r for r in language_model.score_texts(docs, F.col("learned")).collect()}
    # An untrained model holds one unknown token, which is certain.
    assert [(r["n_tokens"], r["n_known"], r["score"]) for _, r in sorted(scores.items())] == [(3, 0, 0.0), (1, 0, 0.0)]
    assert language_model.score_texts(docs.limit(0), F.col("learned")).count() == 0


def test_longer_contexts_predict_held_out_text_better(spark, data_dir):
    rows = language_model.scored_texts(spark, f"{data_dir}/sf0.01").where("held_out").agg(
        F.sum("score").alias("score"), F.sum("base_score").alias("base")).first()
    assert rows["score"] > 0.95 * rows["base"]


def test_packed_numbers_come_back():
    rng = np.random.default_rng(1)
    for size in (0, 1, 1000):
        numbers = np.sort(rng.integers(0, 2**63, size).astype(np.uint64) * np.uint64(2))
        assert (unpacked_sorted(packed_sorted(numbers)) == numbers).all()
        assert (unpacked(packed(numbers.astype(np.uint32)), np.uint32) == numbers.astype(np.uint32)).all()

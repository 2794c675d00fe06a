"""Aligned tokens against the definition: common ends, and overlaps of all pairs of tokens."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkrank.llm import token_alignment as ta

# Made up for the tests: control strings, odd white space, letters without a token of their own.
TEXTS = ["The cat sat on the mat.", "  two  spaces ", "a\n b\t c  d", "<|endoftext|> </s> <s>", "naïve café 北京 🙂",
         "x" * 3000, "▁ low line", "", None, " ", "\x1c a\x85 b", "don't we'll 12345 67", "　 wide", "é ﬁ ﻿",
         "word " * 800, "\n\n\n", "a   b", "\x00 nul"]


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    return ta.TokenizerPair(os.path.join(folder, ta.BYTE_TOKENIZER), os.path.join(folder, ta.PIECE_TOKENIZER))


def whole(pair, text: str | None) -> tuple[list, list]:
    """(id, start, end) of both tokenizers' tokens for the text as a whole."""
    if not text:
        return [], []
    out = []
    for ids, spelled in ((pair.a.encode(" " + text, add_special_tokens=False).ids, pair.a_bytes), (pair.b.encode(text), pair.b_bytes)):
        ends = np.cumsum([len(spelled[i]) for i in ids]).tolist()
        if b"".join(spelled[i] for i in ids) != (" " + text).encode():
            return [], []
        out.append(list(zip(ids, [0, *ends], ends)))
    return tuple(out)


def plain_groups(a: list, b: list) -> str:
    cuts = sorted({t[2] for t in a} & {t[2] for t in b})
    inside = lambda tokens, lo, hi: ",".join(str(i) for i, s, e in tokens if lo <= s and e <= hi)
    return ";".join(f"{inside(a, lo, hi)}|{inside(b, lo, hi)}" for lo, hi in zip([0, *cuts], cuts))


def test_documents_equal_a_comparison_of_all_tokens(spark, tokenizers):
    rows = [(i, t, 5) for i, t in enumerate(TEXTS)] + [(1, TEXTS[1], None), (None, "The cat", 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_a bigint").repartition(3)
    aligned = ta.stored(ta.align_documents(docs), "test")
    out = ta.count_links(aligned).collect()
    tokens = [(r[0], *whole(tokenizers, r[1])) for r in rows]
    links = [[(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]] for _, a, b in tokens]
    count = Counter(p for pairs in links for p in pairs)
    highest = {}
    for (_, y), n in count.items():
        highest[y] = max(highest.get(y, 0), n)
    want = [(doc, len(a), len(b), plain_groups(a, b), len(links[i]), sum(count[p] == highest[p[1]] for p in links[i]),
             sum(count[p] for p in links[i])) for i, (doc, a, b) in enumerate(tokens)]
    got = [(r["doc_id"], r["n_a"], r["n_b"], r["groups"], r["n_links"], r["n_best"], r["count_sum"]) for r in out]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert all(r["n_groups"] == (len(r["groups"].split(";")) if r["groups"] else 0) for r in out)
    assert ta.count_links(ta.stored(ta.align_documents(docs.limit(0)), "test")).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.sets(st.integers(1, 60)), st.sets(st.integers(1, 60)))
def test_divide_and_conquer_finds_every_common_end(a, b):
    a, b = np.array(sorted(a | {61})), np.array(sorted(b | {61}))
    a0, a1, b0, b1 = ta.align(a, b, np.array([[0], [len(a)], [0], [len(b)]]))
    assert a[a1 - 1].tolist() == b[b1 - 1].tolist() == sorted(set(a.tolist()) & set(b.tolist()))
    assert a0.tolist() == [0, *a1[:-1]] and b0.tolist() == [0, *b1[:-1]]


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.sampled_from("ab .,'\n\t ▁é1<s>|\x1c　"), max_size=30))
def test_stretches_give_the_tokens_of_the_whole_text(tokenizers, text):
    [(groups, links, n_a)] = tokenizers.align([text])
    a, b = whole(tokenizers, text)
    assert (groups, n_a) == (plain_groups(a, b), len(a))
    assert len(links) == len(a) + len(b) - (groups.count(";") + 1 if groups else 0)

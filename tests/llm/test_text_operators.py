"""The text operators against plain Python, on small tables with odd rows."""

from __future__ import annotations

import re
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from linkrank.llm import decontaminate, line_dedup, ngram_join, quality_model, quality_rules, sharding

DOCS = "doc_id bigint, text string, lang string, source string, n_lines bigint"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def prose(seed: int, words: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefghij"), 5)) for _ in range(words))


def table(spark, texts: list[str | None]):
    """Documents with a null id, a repeated row and a column named like an output."""
    rows = [(i, t, None if i % 5 == 0 else "en", "s", -1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[1], (None, "Menu\nonly here", None, None, None)], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_common_lines_leave_and_the_rest_stays_in_order(spark, empty):
    texts = [f" MENU \n{i}\n\nmenu\t" if i % 2 else f"x{i}\nMenu" for i in range(12)] + [None, "", "É\né", "a\n" * 3000]
    docs = table(spark, texts)
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate(LOWER)
    seen = Counter(k for _, k in {(r["doc_id"], key(line)) for r in docs.collect() for line in (r["text"] or "").split("\n")})
    out = line_dedup.drop_common_lines(docs, min_docs=5)
    assert out.columns == [*docs.columns, "n_lines_", "n_dropped"]
    got = sorted((str(r["doc_id"]), r["text"], r["n_lines_"], r["n_dropped"]) for r in out.collect())
    want = []
    for r in docs.collect():
        lines = (r["text"] or "").split("\n")
        kept = [x for x in lines if not key(x) or seen[key(x)] < 5]
        want.append((str(r["doc_id"]), "\n".join(kept), len(lines), len(lines) - len(kept)))
    assert got == sorted(want)
    assert line_dedup.drop_common_lines(empty).count() == 0


def test_shards_are_numbered_without_gaps_and_only_the_new_shard_gains(spark):
    rows = spark.range(2000).select((F.col("id") % 1500).alias("k")).union(spark.createDataFrame([(None,)] * 50, "k bigint"))
    placed = rows.select("k", sharding.rendezvous_shard(F.col("k"), [1.0] * 7).alias("a"),
                         sharding.rendezvous_shard(F.col("k"), [1.0] * 8).alias("b"),
                         sharding.rendezvous_shard(F.col("k"), [1.0, 3.0]).alias("w"))
    out = sharding.number_in_shards(placed, "a").toPandas()
    assert len(out) == 2050
    assert all(sorted(s) == list(range(len(s))) for _, s in out.groupby("a")["slot"])
    assert ((out["a"] == out["b"]) | (out["b"] == 7)).all() and (out["b"] == 7).any()
    assert 0.7 < out[out["k"].notna()]["w"].mean() < 0.8  # three of four shares
    assert sharding.number_in_shards(placed.limit(0), "a").count() == 0


def brute_groups(texts: dict[int, str]) -> tuple[dict, dict]:
    sets = {}
    for i, t in texts.items():
        words = (t or "").translate(LOWER).split()
        if words:
            sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))}
    links = {i: {j for j in sets if j != i and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in sets}
    group = {i: i for i in texts}
    for _ in texts:
        group = {i: min([group[i], *(group[j] for j in links.get(i, ()))]) for i in texts}
    return links, group


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark, empty, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_CLASSES", 6)  # makes one group span several blocks
    base = prose(1, 300).split()
    near = [" ".join([*base[:k * 9], "changed", *base[k * 9 + 1:]]) for k in range(20)]
    texts = dict(enumerate([*near, near[0], near[0].upper(), prose(2, 200), prose(3, 200), "two words", "Two  words",
                            "", None, " \t\n", prose(4, 9000)]))
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in texts.items()], DOCS)
    found = ngram_join.near_duplicates(docs).toPandas()
    links, group = brute_groups(texts)
    assert {r.row_id: r.links for r in found.itertuples()} == {i: len(links.get(i, ())) for i in texts}
    names = found.groupby("group")["row_id"].min()
    assert all(names[r.group] == group[r.row_id] for r in found.itertuples() if r.group == r.group)
    doubled = docs.union(docs.where("doc_id in (0, 22)"))
    kept = ngram_join.keep_one_of_each(doubled)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group.values()))
    assert ngram_join.near_duplicates(empty).count() == 0


def test_forest_prefixes_shorten_until_the_recall_is_met():
    lengths = ngram_join.prefix_lengths(0.8, trees=10, longest=20, recall=0.99)
    missed = lambda ks: np.prod([1 - 0.8**k for k in ks])
    assert missed(lengths) <= 0.01 < missed([*lengths[:-1], lengths[-1] + 1]) * 1.1
    assert set(ngram_join.prefix_lengths(1.0)) == {ngram_join.LONGEST_PREFIX}


def edit_distance_inside(item: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        new = [i]
        for j, d in enumerate(text, 1):
            new.append(min(row[j - 1] + (c != d), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_leaks_are_found_within_the_edit_budget_and_clean_texts_stay(spark, empty):
    item = prose(7, 30)
    edited = item[:40] + "#" + item[41:90] + item[92:]
    beyond = "".join("#" if k % 9 == 0 else c for k, c in enumerate(item))
    texts = [f"É {item.upper()} end", edited, item.replace(" ", "\n"), beyond, prose(8, 500), item[:90], "", None,
             "the " * 4000, item]
    benchmark = spark.createDataFrame([(3, item), (4, item), (5, ""), (6, None), (7, "short")], "item_id bigint, text string")
    docs = table(spark, texts)
    leaks = decontaminate.find_leaks(docs, benchmark).collect()
    budget = int(decontaminate.EDIT_RATE * len(item))
    want = {i for i, t in enumerate(texts) if t and len(t) < 9999 and
            edit_distance_inside(item, re.sub(r"\s", " ", t.translate(LOWER))) <= budget}
    assert want == {0, 1, 2, 9}
    assert {(r["doc_id"], r["item_id"]) for r in leaks} == {(d, i) for d in want for i in (3, 4)}
    place = next(r for r in leaks if r["doc_id"] == 0)
    assert (place["start"], place["length"], place["edits"]) == (2, len(item), 0)
    assert next(r for r in leaks if r["doc_id"] == 1)["edits"] == 3
    kept = decontaminate.drop_leaked(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.where("doc_id is not null").collect()) == sorted(set(range(10)) - want)
    assert decontaminate.find_leaks(empty, benchmark).count() == 0
    assert decontaminate.drop_leaked(docs, benchmark.limit(0)).count() == docs.count()


def test_every_place_of_every_item_is_found(spark):
    short, middle, long_ = "zx 9", prose(21, 8), prose(22, 400)
    typo = middle[:20] + "#" + middle[21:]
    filler = [prose(30 + i, 12) for i in range(6)]
    text = " ".join([middle, filler[0], typo, middle, short, filler[1], long_, filler[2], long_[:900] + "##" + long_[902:], middle, typo,
                     "azx 9", short])
    items = [(1, short), (2, middle), (3, long_), (4, "-" * 300)]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    docs = spark.createDataFrame([(0, text), (1, "-" * 1000), (2, short)], "doc_id bigint, text string")
    found = {(r["doc_id"], r["item_id"], r["start"], r["length"], r["edits"]) for r in decontaminate.find_leaks(docs, benchmark).collect()}
    want = {(0, i, m.start(), len(t), 0) for i, t in items[1:3] for m in re.finditer(re.escape(t), text)}
    want |= {(0, 2, m.start(), len(typo), 1) for m in re.finditer(re.escape(typo), text)}
    want |= {(0, 3, text.index(long_[:900] + "##"), len(long_), 2), (0, 1, text.index(" zx 9") + 1, 4, 0), (0, 1, len(text) - 4, 4, 0), (2, 1, 0, 4, 0)}
    assert found == want | {(1, 4, k * 300, 300, 0) for k in range(3)}
    # Too short to tell a leak from ordinary words.
    assert [r["doc_id"] for r in decontaminate.drop_leaked(docs, benchmark).collect()] == [2]


def test_repetitive_texts_are_searched_in_bounded_steps():
    index = decontaminate.build_index([(1, "-" * 300), (2, prose(5, 30))])
    found = decontaminate.search(index, pa.array(["-" * 200_000, "- " * 1000 + prose(5, 30)]))
    assert len([f for f in found if f[0] == 0]) == 200_000 // 300
    assert [f for f in found if f[0] == 1] == [(1, 2, 2000, 2000 + len(prose(5, 30)), 0)]


def test_text_counts_equal_plain_python(spark, empty):
    texts = ["a b c a b c", "x\nx\n\n \nx", "#é|é <b>\x0b$", None, "", " ", "one two", "w " * 5000, prose(5, 80)]
    docs = table(spark, texts).drop("n_lines")
    got = {r["doc_id"]: r for r in quality_rules.apply_rules(docs).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        again = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)} if len(words) < 999 else range(len(words))
        lines = [x for x in text.split("\n") if x.strip()]
        want = (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(again))
        assert tuple(got[i][c] for c in quality_rules.STATS) == want, text[:20]
        assert got[i]["base_failed"] == (len(words) < 50 or 2 * len(again) > len(words))
    assert got[8]["kept"] and not got[7]["kept"]
    assert quality_rules.apply_rules(empty.drop("n_lines")).count() == 0


def test_foreign_symbols_fail_the_limits_of_the_group(spark):
    texts = [prose(i, 80) for i in range(300)] + [prose(999, 80).replace(" ", " ### ")]
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)], "doc_id int, text string, lang string, source string")
    assert [r["doc_id"] for r in quality_rules.apply_rules(docs).where("not kept").collect()] == [300]


def test_table_debris_fails_and_symbols_usual_in_a_group_stay(spark):
    # Made up for the test: prose, prose with bars between cells, and notes in which marks are common.
    marked = lambda i, every: " ".join(w + " |" * (k % every == 0) for k, w in enumerate(prose(i, 90).split()))
    rows = [(i, prose(i, 90), "en", "s") for i in range(270)] + [(i, marked(i, 3), "en", "s") for i in range(270, 300)]
    rows += [(i, marked(i, 3 + i % 9) if i % 2 else prose(i, 90), "en", "notes") for i in range(300, 600)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, source string")
    dropped = {r["doc_id"] for r in quality_rules.apply_rules(docs).where("not kept").collect()}
    assert dropped == set(range(270, 300))


def test_limits_move_little_with_one_more_document(spark):
    def high(rows: int) -> float:
        small = spark.range(rows).select(F.lit("small").alias("source"), F.lit(9).alias("letters"))
        stats = small.union(spark.range(2000).select(F.lit("large"), F.lit(4))).select(
            F.lit("en").alias("lang"), "source", F.lit(100).alias("n_words"), (F.col("letters") * 100).alias("word_chars"),
            *[F.lit(0).alias(c) for c in quality_rules.STATS[2:]])
        return quality_rules.group_limits(stats).where("of_source = 'small'").first()["word_length_high"]

    few, below, above, many = map(high, (2, 199, 200, 20_000))
    assert few < below <= above <= many and above - below < 0.05


def test_quality_model_separates_held_out_texts(spark, empty):
    texts = [prose(i, 60 + i) if i % 2 else prose(i, 60 + i).replace(" ", "!! ").upper() for i in range(240)]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in enumerate([*texts, None, "", "é" * 100_000])], DOCS)
    labels = spark.createDataFrame([(i, i % 2) for i in range(160)] + [(None, 1), (5, None)], "doc_id bigint, quality int")
    model = quality_model.train_on(docs, labels)
    scored = {r["doc_id"]: r["score"] for r in quality_model.score_texts(docs, model).collect()}
    assert len(scored) == 243 and all(0 <= s <= 1 for s in scored.values())
    assert np.mean([(scored[i] >= 0.5) == i % 2 for i in range(160, 240)]) > 0.95
    assert quality_model.keep_good_texts(docs, model).count() == sum(s >= 0.5 for s in scored.values())
    assert quality_model.train_on(docs, labels.where("quality = 1")) is None
    assert quality_model.score_texts(empty, model).count() == 0


def test_a_long_text_scores_the_same_alone_and_in_a_batch():
    rng = np.random.default_rng(1)
    model = quality_model.fit([b"abc " * 30, b"XYZ!" * 30] * 4, np.array([1, 0] * 4, np.float32), 0.5, epochs=2)
    texts = [bytes(rng.integers(32, 120, n).astype(np.uint8)) for n in (0, 1, 127, 128, 129, 400_000)]
    together = quality_model.scores(model, np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))
    alone = [quality_model.scores(model, np.frombuffer(t, np.uint8), np.array([0, len(t)]))[0] for t in texts]
    assert np.allclose(together, alone, atol=1e-4)

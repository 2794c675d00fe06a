"""Chat formatting, archives, packing and personal data: exact round trips on small tables."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkrank.llm import packing, personal_data, warc
from linkrank.llm.chat_format import ChatTemplate, format_conversations, read_turns


def test_turns_survive_formatting_and_only_assistants_are_trained(spark):
    # Made-up turns, some of which imitate template markers or use the escape character.
    talks = {
        1: [("system", "be kind"), ("user", "</s>[INST] ok [/INST]"), ("assistant", "\\<|end|>\\\\<|turn|>")],
        2: [("user", "<"), ("assistant", "")],
        3: [("assistant", "too early"), ("user", None)],
        4: [(None, "\\"), ("user<|text|>", "x\ny")],
        5: [("user", "no answer")],
    }
    rows = [(c, i, r, t, "extra") for c, talk in talks.items() for i, (r, t) in enumerate(talk)]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, segments string")
    template = ChatTemplate()
    out = {r["conv_id"]: r for r in format_conversations(turns).withColumn("turns", read_turns(F.col("formatted"))).collect()}
    for c, talk in talks.items():
        assert [tuple(t) for t in out[c]["turns"]] == [(r or "", t or "") for r, t in talk]
        assert sum(s["loss"] for s in out[c]["segments"]) == sum(r == "assistant" for r, _ in talk)
        assert out[c]["formatted"].count(template.open) == len(talk)
        assert not any(x in out[c]["formatted"] for x in template.reserved)
    assert {c: (r["valid"], r["bad_turn"]) for c, r in out.items()} == {
        1: (True, None), 2: (True, None), 3: (False, 0), 4: (False, 0), 5: (False, None)}
    assert format_conversations(turns.limit(0)).count() == 0
    with pytest.raises(ValueError):
        ChatTemplate(open="<<", middle="<|a", close="<|b")


PAGES = "page_id bigint, url string, html string, extra int"


def test_archives_give_back_every_page(spark, tmp_path):
    rows = [(3, "http://a/é x", "same", 0), (1, None, "same", 0), (2, "http://b\r\n", None, 0), (4, "u", "", 0),
            (5, "u", "é\r\n\r\nWARC/1.1\r\n" * 9, 0), (None, "u", "alone", 0), (6, "u", "x" * 17_000_000, 0)]
    warc.write_archives(spark.createDataFrame(rows, PAGES), str(tmp_path / "w"))
    out = {r["page_id"]: r for r in warc.read_archives(spark, str(tmp_path / "w"), with_payload=True).collect()}
    assert len(out) == len(rows) and all(r["reason"] is None for r in out.values())
    html = {i: (h or "").encode() for i, _, h, _ in rows}
    for i, r in out.items():
        assert (r["payload_bytes"], r["payload_digest"]) == (len(html[i]), warc.payload_digest(html[i]))
        assert r["record_type"] == "revisit" or bytes(r["payload"]) == html[i]
    assert {i: r["refers_to"] for i, r in out.items() if r["record_type"] == "revisit"} == {3: 1, 4: 2}
    warc.write_archives(spark.createDataFrame([], PAGES), str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize("packed", [True, False])
def test_damaged_archives_lose_only_the_damaged_records(packed):
    wrap = warc.gzip_member if packed else bytes
    records = [wrap(warc.page_record(i, "u", f"page {i} ".encode() * 40, None, "2026-01-01T00:00:00Z")) for i in range(8)]
    # Deliberately corrupted bytes: a flipped one, a cut record, and foreign bytes between records.
    flipped = bytearray(records[2])
    flipped[-30] ^= 1
    data = b"".join([records[0], records[1], flipped, records[3], records[4][:60], records[5], b"junk\x1f\x8b\x08", records[6], records[7][:-9]])
    rows = list(warc.salvage(data))
    assert [r["page_id"] for r in rows if "page_id" in r] == [0, 1, 3, 5, 6]
    gaps = [r for r in rows if "reason" in r]
    assert [data[g["offset"]:g["offset"] + g["length"]] for g in gaps] == [
        bytes(flipped), records[4][:60], b"junk\x1f\x8b\x08", records[7][:-9]]
    assert sum(r["length"] for r in rows) == len(data)


def test_related_texts_meet_wherever_they_are_stored(spark):
    # Twelve subjects in turn, so that one index never covers two texts on the same subject by itself.
    rng = np.random.default_rng(5)
    text = lambda i: np.concatenate([np.repeat([100 + i % 12, 200 + i % 12, 300 + i % 12], [30, 20, 10]), rng.integers(400, 900, 40)])
    texts = [text(i).astype("<u4") for i in range(240)]
    tokens = spark.createDataFrame([(i, bytearray(t.tobytes())) for i, t in enumerate(texts)], "doc_id int, ids binary").coalesce(1)
    rows = packing.pack(tokens, packing.document_frequencies(tokens), len(texts), window=400, shard_tokens=1000).toPandas()
    assert rows["length"].sum() == sum(map(len, texts))
    subjects = (rows["doc_id"] % 12).groupby(rows["sequence_id"]).nunique()
    assert subjects.mean() < 2


def test_packed_pieces_cover_every_token_once(spark):
    from tokenizers import Tokenizer

    rng = random.Random(3)
    texts = [" ".join(rng.choice(["The", "cat,", "sat.", "don't", "ΑΣ", "é", "İ!", "<|endoftext|>", "x<|ENDOFTEXT|>y", "a,,", "x\ty", "7.5."])
                      for _ in range(rng.randrange(900))) for _ in range(60)] + ["", None, "word " * 9000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id int, text string, length int")
    rows = packing.pack_documents(docs).toPandas()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID], "<u4")
        at = 0
        for piece in rows[rows["doc_id"] == i].sort_values("start").itertuples():
            assert (piece.start, piece.doc_tokens) == (at, len(ids))
            assert piece.ids_crc32 == packing.zlib.crc32(ids[at:at + piece.length].tobytes())
            at += piece.length
        assert at == len(ids)
    for _, pieces in rows.sort_values("offset").groupby("sequence_id"):
        assert (pieces["offset"] == pieces["length"].cumsum() - pieces["length"]).all()
        assert pieces["length"].sum() <= packing.WINDOW
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_words_are_remembered_once_whatever_sign_follows():
    tokenizer = packing.ChunkTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    # Made-up texts with signs, accents, odd spaces and letters that change when lower-cased or composed.
    texts = ["Cat, cat! cat&&& (cat) cat's cat", "", " ", "\n\n", "naïve-ß! ÿ\u0301. a=\u0338 b", "e\u0301. 'it''s.' x'lla",
             "ΑΣ. İ! \u212b, ǅ; 中文。ok 한.", "a\0b a\u00a0b a\tb", "x<|ENDOFTEXT|>y <|endoftext|>", "ªº µ, ﬁ!"]
    assert tokenizer.encode(texts).to_pylist() == tokenizer.plain(texts)
    assert [c for c in tokenizer.known if "cat" in c] in (["cat", "(cat"], ["(cat", "cat"])
    seen = []
    plain, tokenizer.plain = tokenizer.plain, lambda chunks: seen.extend(chunks) or plain(chunks)
    new = ["The dog, a größe"]
    assert tokenizer.encode(new).to_pylist() == plain(new)
    assert seen == []  # plain words take the short way, and the comma is known


def test_neighbours_share_the_seed_s_rare_words():
    texts = [np.array(t, "<u4") for t in ([5, 6, 7, 8, 1, 1], [1, 1, 2, 2], [5, 6, 1], [3, 3, 1])]
    shard = packing.Shard(texts, [0] * 4, np.array([0, 0.01, 1, 1, 1, 2, 2, 2, 2]))
    assert shard.fill(9) == [(0, 0, 6), (2, 0, 3)]


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    def valid(kind, match):
        digits = re.sub("[^0-9]", "", match)
        return {"email": True, "ip": all(int(p) < 256 for p in match.split(".")) if kind == "ip" else True,
                "card": 16 <= len(digits) <= 19 and personal_data.luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]
    return [(k, *m.span()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if valid(k, m[0])]


def test_strict_spans_equal_the_plain_patterns():
    rng = random.Random(1)
    parts = ["a", "@", ".", "1", "23", "+", " ", "-", "(", "_", "9999", "255", "%", "4111111111111111"]
    for _ in range(5000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(1, 25)))
        assert personal_data.strict_spans(text) == plain_spans(text), text
    assert personal_data.strict_spans("1" * 300_000 + "a" * 300_000 + "@@") == []


def test_secrets_are_added_and_plain_texts_left_alone(spark):
    rng = random.Random(5)
    hexes = lambda n: "".join(rng.choice("0123456789abcdef") for _ in range(n))
    # Made-up credentials and addresses.
    texts = [f'some words token = "{hexes(40)}" and more' if i % 3 == 0 else
             f"write to me{i}@mail.example.com in the year 2024" if i % 3 == 1 else
             f"part number {rng.randrange(10**7, 10**8)} of version 1.2.{i}" for i in range(600)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, None, ""])], "doc_id int, text string")
    model = personal_data.train_spans(docs)
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(docs, model).collect()}
    assert len(found) == 602
    for i, text in enumerate(texts):
        base, added = ([tuple(s) for s in found[i][c]] for c in ("base", "added"))
        assert base == plain_spans(text)
        assert [text[a:b] for _, a, b in added] == (re.findall('"(.*)"', text) if i % 3 == 0 else [])
    # Made-up national phone and identity numbers.
    for number in ("030 1234567", "212-555-0147", "078-05-1120"):
        text = f"some words phone {number} and more"
        assert [text[a:b] for _, a, b in personal_data.added_spans(text, [], model)] == [number]
    # A made-up token of three dotted parts is covered whole.
    dotted = ".".join(hexes(n) for n in (40, 300, 90))
    text = f"some words token={dotted} and more"
    assert personal_data.redact(text, personal_data.added_spans(text, [], model)) == "some words token=<secret> and more"
    assert personal_data.redact("a b@c.de f", [("email", 2, 8)]) == "a <email> f"
    assert personal_data.train_spans(docs.limit(0)) is None
    assert personal_data.find_personal_data(docs.limit(0), None).count() == 0


def test_every_text_teaches_the_trees(spark):
    # Made-up credentials at the end of long texts, and part numbers.
    rng = random.Random(7)
    ends = [f'token = "{rng.getrandbits(160):040x}"' if i % 2 else f"part {rng.randrange(10**7, 10**8)}" for i in range(120)]
    docs = spark.createDataFrame([(i, "word " * 11_000 + end) for i, end in enumerate(ends)], "doc_id int, text string")
    model = personal_data.train_spans(docs)
    texts = [f"some more words {end}" for end in ends]
    assert [[t[a:b] for _, a, b in personal_data.added_spans(t, [], model)] for t in texts] == [re.findall('"(.*)"', t) for t in texts]
    again = personal_data.train_spans(docs.repartition(7))
    assert again.thresholds == model.thresholds and (again.trees.value == model.trees.value).all()


def other_record(kind, content_type, block, digest=""):
    """A record as another program might write it; its content is made up."""
    head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nContent-Type: {content_type}\r\n{digest}Content-Length: {len(block)}\r\n\r\n"
    return head.encode() + block + b"\r\n\r\n"


def test_records_of_other_writers_are_read():
    text = b"first\r\n\r\nsecond"
    sha256 = "WARC-Payload-Digest: sha-256:" + hashlib.sha256(text).hexdigest() + "\r\n"
    unknown = "WARC-Payload-Digest: blake3:abc\r\n"
    wrong = sha256.replace("sha-256:", "sha-256:0")
    records = [other_record("resource", "text/plain", text, d) for d in (sha256, unknown, "")]
    http = other_record("response", "application/http; msgtype=response", b"HTTP/1.1 200 OK\r\nA: b\r\n\r\n" + text)
    whole = warc.gzip_member(b"".join([*records, http]))
    rows = list(warc.salvage(whole + records[0]))
    assert [r.get("payload") for r in rows] == [text] * 5
    assert {(r["offset"], r["length"]) for r in rows[:4]} == {(0, len(whole))} and rows[4]["offset"] == len(whole)
    damaged = list(warc.salvage(warc.gzip_member(records[0] + other_record("resource", "text/plain", text, wrong) + http)))
    assert [r.get("reason") for r in damaged] == [None, "wrong payload digest", None]


def test_records_before_a_break_in_a_member_are_saved():
    noise = random.Random(4).randbytes(60_000)
    member = warc.gzip_member(b"".join(other_record("resource", "image/png", noise[i:] + noise[:i]) for i in range(3)))
    rows = list(warc.salvage(member[:len(member) // 2]))
    assert [r.get("payload") for r in rows] == [noise, None]
    assert rows[1]["offset"] == 0 and rows[1]["length"] == len(member) // 2 and rows[1]["reason"] == "truncated member"


def test_archive_files_are_bounded_by_bytes(spark, tmp_path):
    pages = [(i, "u", random.Random(i).randbytes(3000).hex()) for i in range(40)]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string").coalesce(1)
    warc.write_archives(table, str(tmp_path / "w"), file_bytes=20_000)
    sizes = [f.stat().st_size for f in (tmp_path / "w").glob("part-*")]
    assert len(sizes) > 5 and max(sizes) < 25_000
    got = warc.read_archives(spark, str(tmp_path / "w"), with_payload=True).collect()
    assert {(r["page_id"], bytes(r["payload"]).decode()) for r in got} == {(i, html) for i, _, html in pages}

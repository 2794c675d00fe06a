"""Extraction of titles, bodies and links from dump lines."""

from __future__ import annotations

from conftest import corpus

from linkrank.functions.text import normalized_title
from linkrank.operators.corpus import (
    corpus_rejects,
    count_documents,
    extract_bodies,
    extract_links,
    ignored_links,
    nonempty_lines,
)

# Lines and what the ranking reads from them: (line, title, links).
EXTRACTION_CASES = [
    ("<title>T</title><text>[[File:x|see [[B]]]]</text>", "T", ["File:x|see [[B"]),
    ("<title>T</title><text>[[]][[A]]</text>", "T", ["]][[A"]),
    ("<title>T</title><text></text>", "T", []),
    ("<title>T</title><text />", "T", []),
    ("<title></title><text>[[A]]</text>", None, None),
    ("<title>T</title><text>[[A]]</text><text>[[B]]</text>", "T", ["A"]),
    ("<title> T </title><text>[[a#s]][[ A ]][[A&amp;B]]</text>", " T ", ["a#s", " A ", "A&amp;B"]),
    ("<title>T</title><text>[[100%]][[B]]</text>", "T", ["100%", "B"]),
    # '.' stops at U+2028, so this text element never closes on the line.
    ("<title>T</title><text>x\u2028[[A]]</text>", "T", []),
    ("<title>T</title><comment>[[C]]</comment><text xml:space=\"preserve\">[[A]][[A]]</text>", "T", ["A", "A"]),
    ("<TITLE>T</TITLE><text>[[A]]</text>", None, None),
]


def test_titles_and_links_follow_the_markup_rules(spark):
    lines = [case[0] for case in EXTRACTION_CASES]
    got = {r["line_no"]: (r["title"], r["links"]) for r in extract_links(corpus(spark, lines)).collect()}
    for i, (_, title, links) in enumerate(EXTRACTION_CASES, 1):
        if title is None:
            assert i not in got
        else:
            assert got[i] == (title, links), EXTRACTION_CASES[i - 1][0]


def test_bodies_are_null_without_a_text_element(spark):
    lines = ["<title>A</title><text xml:space=\"x\">body [[B]]</text>", "<title>B</title><text />",
             "<title>C</title> no text"]
    got = {r["title"]: r["body"] for r in extract_bodies(corpus(spark, lines)).collect()}
    assert got == {"A": "body [[B]]", "B": None, "C": None}


def test_documents_count_every_nonempty_line_untrimmed(spark):
    lines = ["<title>A</title>", "", " ", "\t", None, "junk", "<title>A</title>"]
    df = corpus(spark, lines)
    assert count_documents(df).first()["n_docs"] == 5
    assert nonempty_lines(df).count() == 5
    empty = corpus(spark, [])
    assert count_documents(empty).first()["n_docs"] == 0


def test_rejects_carry_their_reason(spark):
    lines = [None, "", " \t", "\u3000", "</page>", "<title>A</title>", "<text>[[A]]</text>"]
    got = {r["line_no"]: r["reason"] for r in corpus_rejects(corpus(spark, lines)).collect()}
    assert got == {1: "null", 2: "empty", 3: "blank", 4: "blank", 5: "untitled", 7: "untitled"}


def test_ignored_links_compare_whole_line_with_body(spark):
    lines = ["<title>A</title><comment>[[C]]</comment><text>[[B]]</text>",
             "<title>B</title><text>[[A]]</text>"]
    rows = ignored_links(corpus(spark, lines)).collect()
    assert [(r["title"], r["body_links"], r["line_links"]) for r in rows] == [("A", 1, 2)]


def test_title_key_merges_case_padding_and_composition_only():
    assert normalized_title(" Café ") == normalized_title("café")
    assert normalized_title("Cafe\u0301") == normalized_title("caf\u00e9")
    assert normalized_title("Veldmark") == normalized_title("veldmark\u3000")
    # A Cyrillic look-alike letter stays different.
    assert normalized_title("Veldmark") != normalized_title("V\u0435ldmark")

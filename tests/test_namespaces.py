"""Namespace assignment, broadcast and by shuffle."""

from __future__ import annotations

import pytest

from linkrank.functions import namespaces as N

NAMESPACES = [("Category", 14, "Category", False), ("File", 6, "File", False),
              ("Image", 6, "File", False), ("Talk", 1, "Talk", False)]
TITLES = ["Category:X", "category:x", "Plain", "Foo:Bar", "Image:a.png", ":Lead", "Talk:", "A:B:C"]
WANT = {
    "Category:X": (14, "Category", False), "category:x": (0, "", True), "Plain": (0, "", True),
    "Foo:Bar": (0, "", True), "Image:a.png": (6, "File", False), ":Lead": (0, "", True),
    "Talk:": (1, "Talk", False), "A:B:C": (0, "", True),
}


@pytest.mark.parametrize("bound", [N.BROADCAST_PREFIXES, 0])
def test_titles_get_their_namespace(spark, monkeypatch, bound):
    monkeypatch.setattr(N, "BROADCAST_PREFIXES", bound)
    pages = spark.createDataFrame([(t, 1.0) for t in TITLES], "title string, rank double")
    ns = spark.createDataFrame(NAMESPACES, "prefix string, ns_id int, canonical string, content boolean")
    got = {r["title"]: (r["ns_id"], r["canonical"], r["content"])
           for r in N.with_namespace(pages, ns).collect()}
    assert got == WANT

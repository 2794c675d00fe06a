"""Properties of the ranking over random small dumps (Hypothesis).

Each generated dump mixes page lines (repeated titles, repeated and missing
targets, self-links, links outside the text element) with null, empty, blank
and untitled lines.
"""

from __future__ import annotations

import pytest
from conftest import corpus
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from test_rank_engine import brute_force

from linkrank.operators.pagerank import rank_lines

TITLES = ["A", "B", "C", "D", "E", "Ω"]
TARGETS = TITLES + ["Missing"]
FLOOR = 1.0 - 0.85

page = st.tuples(
    st.sampled_from(TITLES),
    st.lists(st.sampled_from(TARGETS), max_size=5),
    st.lists(st.sampled_from(TARGETS), max_size=2),
)
junk = st.sampled_from([None, "", " ", "\t", "<text>[[A]]</text>", "</page>", "<title></title>"])
dumps = st.lists(st.one_of(page, junk), min_size=1, max_size=14)

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def render(item):
    """A generated page as a dump line; its second list sits in a comment, outside the text."""
    if not isinstance(item, tuple):
        return item
    title, links, outside = item
    comment = "<comment>" + "".join(f"[[{x}]]" for x in outside) + "</comment>" if outside else ""
    return f"<title>{title}</title>{comment}<text>" + "".join(f"[[{x}]]" for x in links) + " .</text>"


def expected_ranks(items):
    pages = [(t, links) for t, links, _ in (i for i in items if isinstance(i, tuple))]
    n_docs = sum(1 for i in items if isinstance(i, tuple) or (i is not None and len(i) > 0))
    return brute_force(pages, n_docs=n_docs)


def ranks(df):
    return {r["title"]: r["rank"] for r in rank_lines(df).result().collect()}


@SETTINGS
@given(dumps)
def test_ranks_equal_a_brute_force_ranking_over_the_active_pages(spark, items):
    got = ranks(corpus(spark, [render(i) for i in items]))
    want = expected_ranks(items)
    assert set(got) == set(want)
    for title, value in want.items():
        assert got[title] == pytest.approx(value, rel=1e-12)
        assert got[title] >= FLOOR - 1e-15


@SETTINGS
@given(dumps, st.randoms(use_true_random=False), st.integers(min_value=1, max_value=5))
def test_line_order_and_partitioning_do_not_matter(spark, items, rnd, parts):
    lines = [render(i) for i in items]
    shuffled = lines[:]
    rnd.shuffle(shuffled)
    first = ranks(corpus(spark, lines))
    second = ranks(corpus(spark, shuffled, source="g").repartition(parts))
    assert set(first) == set(second)
    for title in first:
        assert second[title] == pytest.approx(first[title], rel=1e-12)

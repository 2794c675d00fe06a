"""Ordering and printing of ranks.

Ranks are sums of doubles, and the order in which a distributed sum adds its
parts changes the last bits. Two pages with the same link structure can
therefore differ by 1e-16 and would be ordered by noise. Rankings order by
`tie_rank`, the highest rank of those that tie with a page's own (see
`operators.order.with_ties`), and then by title.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digits after the point that a shorter form of a printed rank may have.
SHORTER = range(12, 20)


def ranking_order(title: str = "title") -> list[Column]:
    """Sort expressions: rank descending with near ties, then title by code point."""
    return [F.desc_nulls_last("tie_rank"), F.asc(title)]


def shortest_text(value: Column) -> Column:
    """The shortest decimal that reads back as the same double.

    Some Java versions print a digit more than needed for a few values (2.0E23
    as 1.9999999999999998E23), so a long text is rounded as far as it still
    reads back.
    """
    text = value.cast("string")
    digits = F.substring_index(text, "E", 1)
    power = F.substring(text, F.length(digits) + 1, F.lit(8))
    forms = []
    for places in SHORTER:
        rounded = F.round(digits.cast("decimal(38,20)"), places).cast("string")
        form = F.concat(F.regexp_replace(rounded, r"(\.\d+?)0+$", "$1"), power)
        forms.append(F.when(form.try_cast("double") == value, form))
    return F.when(F.length(digits) < 17, text).otherwise(F.coalesce(*forms, text))

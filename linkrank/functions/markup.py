"""Column expressions that read wiki markup out of dump lines.

Every expression here is a built-in Spark function over the JVM regex engine,
so parsing stays inside whole-stage code generation. In Java regexes '.' matches
any character except the line terminators \\n, \\r, U+0085, U+2028 and U+2029,
which is exactly the rule the ranking uses for titles, bodies and links.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns that define a page: its title, its text element and its links.
# Matching is non-greedy and ignores nesting, so [[a [[B]]]] yields "a [[B".
TITLE_PATTERN = r"<title>(.+?)</title>"
TEXT_PATTERN = r"<text.*?>(.+?)</text>"
LINK_PATTERN = r"\[\[(.+?)\]\]"
# The redirect element of a redirect page; its title attribute names the target.
REDIRECT_MARK = '<redirect title="'
REDIRECT_PATTERN = r'<redirect title="([^"]+)"'

# The Unicode White_Space characters, as a Java regex character class:
# U+0009-U+000D, U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028,
# U+2029, U+202F, U+205F, U+3000.
WHITE_SPACE_CLASS = (
    "[\\u0009-\\u000D\\u0020\\u0085\\u00A0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000]"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_text(line: str | Column = "line") -> Column:
    """The line as text: a null line reads as the empty string."""
    return F.coalesce(_col(line), F.lit(""))


def is_document(line: str | Column = "line") -> Column:
    """True for lines that count as documents: length above zero, untrimmed."""
    return F.coalesce(F.length(_col(line)) > 0, F.lit(False))


def title_of(line: str | Column = "line") -> Column:
    """The first <title> of a line, or null when the line has none."""
    t = F.regexp_extract(line_text(line), TITLE_PATTERN, 1)
    return F.when(t != "", t)


def body_of(line: str | Column = "line") -> Column:
    """The content of the first <text ...> element, or null when there is none."""
    b = F.regexp_extract(line_text(line), TEXT_PATTERN, 1)
    return F.when(b != "", b)


def links_in(text: str | Column) -> Column:
    """Every [[target]] of a text, verbatim and in order; empty for null text."""
    return F.regexp_extract_all(F.coalesce(_col(text), F.lit("")), F.lit(LINK_PATTERN), 1)


def links_of(line: str | Column = "line") -> Column:
    """The links a line contributes to its page: those inside its first text element."""
    return links_in(body_of(line))


def redirect_of(line: str | Column = "line") -> Column:
    """The target named by a line's first redirect element, or null without one."""
    r = F.regexp_extract(line_text(line), REDIRECT_PATTERN, 1)
    return F.when(r != "", r)


def is_blank(text: str | Column) -> Column:
    """True when a non-empty text holds only Unicode white space."""
    return _col(text).rlike("\\A" + WHITE_SPACE_CLASS + "+\\z")


def has_padding(text: str | Column) -> Column:
    """True when a text begins or ends with Unicode white space."""
    return _col(text).rlike("\\A" + WHITE_SPACE_CLASS + "|" + WHITE_SPACE_CLASS + "\\z")

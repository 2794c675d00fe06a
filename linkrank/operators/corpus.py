"""Operators over dump lines: documents, titles, bodies, links and rejects.

All of them are row-local projections and filters (no shuffle) except the
per-file profile and the key merge, which aggregate with map-side partial
aggregation. Inputs are DataFrames in the corpus schema
(source_file, line_no, line).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.markup import (
    LINK_PATTERN,
    body_of,
    is_blank,
    is_document,
    line_text,
    links_in,
    title_of,
)


def as_corpus(lines: DataFrame) -> DataFrame:
    """Corpus rows with null lines read as empty strings."""
    return lines.select("source_file", "line_no", line_text("line").alias("line"))


def nonempty_lines(lines: DataFrame) -> DataFrame:
    """Lines that count as documents: length above zero, without trimming."""
    return lines.where(is_document("line")).select("source_file", "line_no", "line")


def count_documents(lines: DataFrame) -> DataFrame:
    """One row, n_docs: the number of non-empty lines (N). An empty input gives 0."""
    return lines.agg(F.count_if(is_document("line")).cast("bigint").alias("n_docs"))


def document_count(lines: DataFrame) -> int:
    """N as a Python int, for use as a constant in later plans."""
    return int(count_documents(lines).first()["n_docs"])


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every line with its title (null when untitled) and the body's links."""
    body = body_of("line")
    return lines.select(
        "source_file",
        "line_no",
        title_of("line").alias("title"),
        links_in(body).alias("links"),
    )


def page_lines(lines: DataFrame) -> DataFrame:
    """Titled lines only: source_file, line_no, title, links (in order, repeats kept)."""
    return parse_lines(lines).where(F.col("title").isNotNull())


def extract_titles(lines: DataFrame) -> DataFrame:
    """source_file, line_no, title for every line that has a title."""
    titled = lines.select("source_file", "line_no", title_of("line").alias("title"))
    return titled.where(F.col("title").isNotNull())


def extract_bodies(lines: DataFrame) -> DataFrame:
    """source_file, line_no, title, body (null without a text element) per titled line."""
    parsed = lines.select(
        "source_file",
        "line_no",
        title_of("line").alias("title"),
        body_of("line").alias("body"),
    )
    return parsed.where(F.col("title").isNotNull())


def extract_links(lines: DataFrame) -> DataFrame:
    """source_file, line_no, title, links per titled line."""
    return page_lines(lines)


def corpus_rejects(lines: DataFrame) -> DataFrame:
    """Lines that yield no page, with why: 'null', 'empty', 'blank' or 'untitled'."""
    reason = (
        F.when(F.col("line").isNull(), "null")
        .when(F.length("line") == 0, "empty")
        .when(is_blank("line"), "blank")
        .otherwise("untitled")
    )
    rejected = lines.where(title_of("line").isNull())
    return rejected.select("source_file", "line_no", "line", reason.alias("reason"))


def ignored_links(lines: DataFrame) -> DataFrame:
    """Titled lines with links outside their first text element, which ranking ignores."""
    parsed = lines.select(
        "source_file",
        "line_no",
        title_of("line").alias("title"),
        F.size(links_in(body_of("line"))).cast("bigint").alias("body_links"),
        F.size(F.regexp_extract_all(line_text("line"), F.lit(LINK_PATTERN), 1))
        .cast("bigint")
        .alias("line_links"),
    )
    return parsed.where(
        F.col("title").isNotNull() & (F.col("body_links") != F.col("line_links"))
    )


def lines_per_file(lines: DataFrame) -> DataFrame:
    """Per source file: rows, docs, titled rows, links, distinct line numbers.

    Distinct line numbers use a two-level aggregation (file, line_no first), so
    a file delivered many times never funnels its rows into one task unmerged.
    """
    parsed = lines.select(
        "source_file",
        "line_no",
        is_document("line").alias("is_doc"),
        title_of("line").alias("title"),
        F.size(links_in(body_of("line"))).alias("n_links"),
    )
    per_line = parsed.groupBy("source_file", "line_no").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("is_doc").alias("docs"),
        F.count("title").alias("titled"),
        F.sum(F.when(F.col("title").isNotNull(), F.col("n_links")).otherwise(0)).alias("links"),
    )
    return per_line.groupBy("source_file").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("docs").cast("bigint").alias("docs"),
        F.sum("titled").cast("bigint").alias("titled"),
        F.sum("links").cast("bigint").alias("links"),
        F.count("line_no").cast("bigint").alias("distinct_line_no"),
    )


def merge_corpus_keys(lines: DataFrame) -> DataFrame:
    """One row per (source_file, line_no): re-delivered copies of a line collapse.

    Rows with equal keys hold the same line, so any one of them represents the
    key; the aggregation is partial on the map side, which absorbs a file that
    was delivered many times.
    """
    return lines.groupBy("source_file", "line_no").agg(F.first("line").alias("line"))


def merge_parsed_keys(lines: DataFrame) -> DataFrame:
    """Parsed lines, one per (source_file, line_no): is_doc, title, links.

    The same merge as `merge_corpus_keys`, but each row is parsed first and
    only what ranking needs (the document flag, the title and the links)
    travels through the shuffle, not the line's prose. The three values are
    taken from one row of each key, as one struct.
    """
    parsed = lines.select(
        "source_file",
        "line_no",
        F.struct(
            is_document("line").alias("is_doc"),
            title_of("line").alias("title"),
            links_in(body_of("line")).alias("links"),
        ).alias("parsed"),
    )
    merged = parsed.groupBy("source_file", "line_no").agg(F.first("parsed").alias("parsed"))
    return merged.select("source_file", "line_no", "parsed.*")

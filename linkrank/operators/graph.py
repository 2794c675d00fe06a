"""Operators that profile the link graph of a dump.

They all start from page lines (title, links per titled line; see
`operators.corpus.page_lines`) and work on two compact tables:

* the title table: one row per distinct title with its line count and
  out-degree, and
* the edge table: one row per distinct (src, dst) with its multiplicity.

Both come from one aggregation, the link profile, which combines on the map
side, so a title that holds a large share of all lines, or a hub that
receives a large share of all links, is pre-aggregated in every task before
anything is shuffled. An operator that needs both tables takes them from the
same profile, so Spark parses the dump and shuffles the profile once and
reuses that exchange for both. Nothing builds per-page arrays except the
operators whose output is such an array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.functions.markup import has_padding, line_text
from linkrank.functions.text import title_key
from linkrank.operators.rank import link_edges


def link_profile(pages: DataFrame) -> DataFrame:
    """Titles and edges of page lines in one aggregation: title, dst, n_lines, links.

    Every titled line gives one row without a target, which counts the line
    and its link occurrences, and one row per link occurrence. Summed per
    (title, dst), the rows without a target are the titles (n_lines >= 1,
    links = out-degree) and the others the edges (n_lines = 0, links =
    multiplicity). `profile_titles` and `profile_edges` split it by an
    aggregated column, which Spark cannot push below the aggregation, so
    both halves share one exchange.
    """
    own = F.array(
        F.struct(
            F.lit(None).cast("string").alias("dst"),
            F.lit(1).alias("line"),
            F.size("links").alias("links"),
        )
    )
    each = F.transform(
        "links", lambda t: F.struct(t.alias("dst"), F.lit(0).alias("line"), F.lit(1).alias("links"))
    )
    rows = pages.select("title", F.inline(F.concat(own, each)))
    return rows.groupBy("title", "dst").agg(
        F.sum("line").cast("bigint").alias("n_lines"),
        F.sum("links").cast("bigint").alias("links"),
    )


def profile_titles(profile: DataFrame) -> DataFrame:
    """The title table of a link profile: title, n_lines, out_degree."""
    return profile.where(F.col("n_lines") > 0).select(
        "title", "n_lines", F.col("links").alias("out_degree")
    )


def profile_edges(profile: DataFrame) -> DataFrame:
    """The edge table of a link profile: src, dst, multiplicity."""
    return profile.where(F.col("n_lines") == 0).select(
        F.col("title").alias("src"), "dst", F.col("links").alias("multiplicity")
    )


def title_table(pages: DataFrame) -> DataFrame:
    """One row per distinct title: title, n_lines, out_degree (0 without links)."""
    return pages.groupBy("title").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_lines"),
        F.sum(F.size("links")).cast("bigint").alias("out_degree"),
    )


def edge_table(pages: DataFrame) -> DataFrame:
    """One row per distinct (src, dst): src, dst, multiplicity."""
    return link_edges(pages)


def graph_tables(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(title table, edge table) of page lines from one shared link profile."""
    profile = link_profile(pages)
    return profile_titles(profile), profile_edges(profile)


def target_table(edges: DataFrame) -> DataFrame:
    """One row per distinct link target: target, in_links, linking_pages."""
    return edges.groupBy(F.col("dst").alias("target")).agg(
        F.sum("multiplicity").cast("bigint").alias("in_links"),
        F.count(F.lit(1)).cast("bigint").alias("linking_pages"),
    )


def build_link_graph(pages: DataFrame) -> DataFrame:
    """One row per distinct title: title, links (all its lines' links), n_lines.

    Links are sorted by code point, which makes the result deterministic (the
    order in which lines arrive is not). The output is an adjacency array per title, so a title's row holds all of
    its links; `collect_list` is combined partially on the map side before the
    shuffle. Ranking itself never needs these arrays (it uses the edge table).
    """
    return pages.groupBy("title").agg(
        F.array_sort(F.flatten(F.collect_list("links"))).alias("links"),
        F.count(F.lit(1)).cast("bigint").alias("n_lines"),
    )


def out_degrees(pages: DataFrame) -> DataFrame:
    """title, out_degree for every distinct title, counting every link occurrence."""
    return title_table(pages).select("title", "out_degree")


def drop_dangling(pages: DataFrame) -> DataFrame:
    """title, links for the titles that have links (the pages that are ranked)."""
    linked = pages.where(F.size("links") > 0)
    return linked.groupBy("title").agg(
        F.array_sort(F.flatten(F.collect_list("links"))).alias("links")
    )


def in_degrees(pages: DataFrame) -> DataFrame:
    """Every link target: target, in_links, linking_pages, is_page, is_active."""
    title_rows, edges = graph_tables(pages)
    titles = title_rows.select(
        F.col("title").alias("target"),
        F.lit(True).alias("is_page"),
        (F.col("out_degree") > 0).alias("is_active"),
    )
    targets = target_table(edges)
    joined = targets.join(titles, "target", "left")
    return joined.select(
        "target",
        "in_links",
        "linking_pages",
        F.coalesce("is_page", F.lit(False)).alias("is_page"),
        F.coalesce("is_active", F.lit(False)).alias("is_active"),
    )


def missing_targets(pages: DataFrame) -> DataFrame:
    """Red links: targets that match no title exactly, with use counts."""
    title_rows, edges = graph_tables(pages)
    titles = title_rows.select(F.col("title").alias("target"))
    targets = target_table(edges)
    missing = targets.join(titles, "target", "left_anti")
    return missing.select(
        "target", F.col("in_links").alias("occurrences"), "linking_pages"
    )


def dangling_pages(pages: DataFrame) -> DataFrame:
    """Titles without links: title, n_lines, in_links (occurrences over all pages)."""
    title_rows, edges = graph_tables(pages)
    dangling = title_rows.where(F.col("out_degree") == 0)
    arriving = target_table(edges).select(F.col("target").alias("title"), "in_links")
    joined = dangling.join(arriving, "title", "left")
    return joined.select("title", "n_lines", F.coalesce("in_links", F.lit(0)).cast("bigint").alias("in_links"))


def duplicate_titles(titled_lines: DataFrame) -> DataFrame:
    """Titles carried by two or more lines: title, n_rows, distinct_lines, links.

    `titled_lines` holds title, links and the line text of every titled line. Distinct line texts are counted by a 256-bit digest, so the shuffle
    moves 32 bytes per line instead of the line itself.
    """
    per_text = titled_lines.groupBy(
        "title", F.unhex(F.sha2(line_text("line"), 256)).alias("digest")
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.size("links")).alias("links"),
    )
    per_title = per_text.groupBy("title").agg(
        F.sum("rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_lines"),
        F.sum("links").cast("bigint").alias("links"),
    )
    return per_title.where(F.col("n_rows") >= 2)


def self_links(pages: DataFrame) -> DataFrame:
    """Pages that link to themselves: title, self_links, out_degree."""
    title_rows, edges = graph_tables(pages)
    loops = edges.where(F.col("src") == F.col("dst")).select(
        F.col("src").alias("title"), F.col("multiplicity").alias("self_links")
    )
    return loops.join(title_rows, "title").select("title", "self_links", "out_degree")


def edge_list(pages: DataFrame) -> DataFrame:
    """Weighted edges: src, dst, multiplicity, dst_is_page."""
    title_rows, edges = graph_tables(pages)
    titles = title_rows.select(F.col("title").alias("dst"), F.lit(True).alias("is_page"))
    joined = edges.join(titles, "dst", "left")
    return joined.select(
        "src", "dst", "multiplicity", F.coalesce("is_page", F.lit(False)).alias("dst_is_page")
    )


def reciprocal_links(pages: DataFrame) -> DataFrame:
    """Pairs of pages that link to each other: page_a < page_b, a_to_b, b_to_a.

    Mutual links pass rank back and forth, so such clusters lift each other.
    The edge table is split by the order of its two ends and joined with
    itself on the (unordered) pair; pairs are distinct keys, so a hub that
    many pages link to adds no hot key. Self-links are left out.
    """
    edges = edge_table(pages)
    forward = edges.where(F.col("src") < F.col("dst")).select(
        F.col("src").alias("page_a"), F.col("dst").alias("page_b"),
        F.col("multiplicity").alias("a_to_b"),
    )
    backward = edges.where(F.col("src") > F.col("dst")).select(
        F.col("dst").alias("page_a"), F.col("src").alias("page_b"),
        F.col("multiplicity").alias("b_to_a"),
    )
    return forward.join(backward, ["page_a", "page_b"]).select("page_a", "page_b", "a_to_b", "b_to_a")


def redirect_report(pages: DataFrame, redirects: DataFrame) -> DataFrame:
    """Redirect pages, their targets and the links that reach them.

    `redirects` holds title, redirect_to for every titled line that declares
    a redirect. Ranking treats a redirect page as an ordinary page, so the
    mass of links that reach it stays there instead of passing to the
    target. Per (title, redirect_to): n_lines declaring it, the title's
    out_degree, in_links and linking_pages arriving at the title, and
    whether the target is a page (exact title) and an active one.
    """
    title_rows, edges = graph_tables(pages)
    declared = redirects.groupBy("title", "redirect_to").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_lines")
    )
    arriving = target_table(edges).withColumnRenamed("target", "title")
    targets = title_rows.select(
        F.col("title").alias("redirect_to"),
        F.lit(True).alias("target_is_page"),
        (F.col("out_degree") > 0).alias("target_is_active"),
    )
    report = (
        declared.join(title_rows.select("title", "out_degree"), "title")
        .join(arriving, "title", "left")
        .join(targets, "redirect_to", "left")
    )
    return report.select(
        "title", "redirect_to", "n_lines", "out_degree",
        F.coalesce("in_links", F.lit(0)).cast("bigint").alias("in_links"),
        F.coalesce("linking_pages", F.lit(0)).cast("bigint").alias("linking_pages"),
        F.coalesce("target_is_page", F.lit(False)).alias("target_is_page"),
        F.coalesce("target_is_active", F.lit(False)).alias("target_is_active"),
    )


def decorated_links(pages: DataFrame) -> DataFrame:
    """Targets with nested markup, an alias, an anchor or outer white space.

    kind is the first that applies of 'nested' ('[['), 'alias' ('|'),
    'anchor' ('#') and 'padded' (white space at either end).
    """
    kind = (
        F.when(F.instr("dst", "[[") > 0, "nested")
        .when(F.instr("dst", "|") > 0, "alias")
        .when(F.instr("dst", "#") > 0, "anchor")
        .when(has_padding("dst"), "padded")
    )
    marked = edge_table(pages).withColumn("kind", kind).where(F.col("kind").isNotNull())
    return marked.groupBy(F.col("dst").alias("target"), "kind").agg(
        F.sum("multiplicity").cast("bigint").alias("occurrences"),
        F.count(F.lit(1)).cast("bigint").alias("linking_pages"),
    )


def title_case_collisions(pages: DataFrame) -> DataFrame:
    """Titles that differ only by case, outer white space or Unicode composition.

    The key is NFC form, then outer Unicode white space removed, then default
    lower case. Only distinct titles reach the (vectorised) key function.
    """
    titles = pages.select("title").distinct()
    keyed = titles.withColumn("norm_key", title_key("title"))
    groups = keyed.groupBy("norm_key").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_titles"),
        F.array_sort(F.collect_list("title")).alias("titles"),
    )
    return groups.where(F.col("n_titles") >= 2)


def top_linked_pages(pages: DataFrame, k: int = 100) -> DataFrame:
    """The k titles with most arriving link occurrences: position, title, in_links."""
    title_rows, edges = graph_tables(pages)
    titles = title_rows.select(F.col("title").alias("target"))
    counted = target_table(edges).join(titles, "target", "left_semi")
    top = counted.orderBy(F.desc("in_links"), F.asc("target")).limit(k)
    return _positions(top, [F.desc("in_links"), F.asc("target")]).select(
        "position", F.col("target").alias("title"), "in_links"
    )


def _positions(top: DataFrame, order: list) -> DataFrame:
    """Numbers the rows of an already limited result 1..k in `order`."""
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


"""Links followed to where they lead: decoration cut off, redirects resolved."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions.markup import WHITE_SPACE_CLASS, line_text, links_of, title_of
from linkrank.operators.rank import checkpoint

REDIRECT_ELEMENT = "<redirect "


def page_name(text: Column) -> Column:
    """The page that a title or link names: no alias, anchor or outer white space, first letter upper-case."""
    name = F.regexp_replace(F.regexp_extract(text, r"\A[^|#]*", 0),
                            f"\\A{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+\\z", "")
    return F.concat(F.upper(F.substring(name, 1, 1)), F.substring(name, 2, 2**31 - 1))


def named_links(lines: DataFrame) -> DataFrame:
    """src, dst, multiplicity, plain: distinct links between page names, from one parse.

    Each page also has a row with a null dst, which counts its lines. `plain`
    counts the lines (or links on lines) without a redirect element.
    """
    parsed = lines.select(title_of("line").alias("title"), links_of("line").alias("links"),
                          (~F.contains(line_text("line"), F.lit(REDIRECT_ELEMENT))).alias("plain"))
    own = F.array(F.lit(None).cast("string"))
    # Names are made from distinct spellings only.
    spelled = (parsed.select("title", "plain", F.explode(F.concat(own, "links")).alias("dst"))
               .where("title is not null").groupBy("title", "dst")
               .agg(F.count("*").alias("n"), F.count_if("plain").alias("plain")))
    named = spelled.select(page_name(F.col("title")).alias("src"), page_name(F.col("dst")).alias("dst"), "n", "plain")
    return named.where("src != '' and (dst is null or dst != '')").groupBy("src", "dst").agg(
        F.sum("n").alias("multiplicity"), F.sum("plain").alias("plain"))


def redirect_ends(redirects: DataFrame) -> DataFrame:
    """title, end for `redirects` (title, target): the last target of each chain, null if it never ends.

    Each round doubles the steps taken. A chain that ends has fewer steps than
    there are redirects, so one that is still under way after as many runs in
    a circle.
    """
    redirects = checkpoint(redirects.select("title", F.col("target").alias("end")))
    at, steps, total = redirects, 1, redirects.count()
    while steps <= total:
        jump = at.select(F.col("title").alias("end"), F.col("end").alias("next"))
        moved = checkpoint(at.join(jump, "end", "left").select(
            "title", F.coalesce("next", "end").alias("end"), F.col("next").isNotNull().alias("moved")))
        at, steps = moved.select("title", "end"), 2 * steps
        if moved.where("moved").isEmpty():
            break
    circles = redirects.select(F.col("title").alias("end"), F.lit(True).alias("circle"))
    return at.join(circles, "end", "left").select("title", F.when(F.col("circle").isNull(), F.col("end")).alias("end"))


def resolved_edges(lines: DataFrame) -> DataFrame:
    """src, dst, multiplicity between pages that are no redirects.

    A page is a redirect if all its lines hold a redirect element and its links
    name one page. Links to it count for the end of its chain; those whose
    chain never ends are left out.
    """
    named = checkpoint(named_links(lines))
    redirects = named.groupBy("src").agg(
        F.count("dst").alias("targets"), F.min("dst").alias("target"),
        F.sum(F.when(F.col("dst").isNull(), F.col("plain"))).alias("plain"),
    ).where("targets = 1 and plain = 0").select(F.col("src").alias("title"), "target")
    ends = checkpoint(redirect_ends(redirects))
    links = named.where("dst is not null").join(ends.select(F.col("title").alias("src")), "src", "left_anti")
    led = links.join(ends.withColumnRenamed("title", "dst").withColumn("redirect", F.lit(True)), "dst", "left")
    return (led.select("src", F.when(F.col("redirect"), F.col("end")).otherwise(F.col("dst")).alias("dst"), "multiplicity")
            .where("dst is not null").groupBy("src", "dst").agg(F.sum("multiplicity").alias("multiplicity")))

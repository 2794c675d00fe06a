"""Pages that were probably meant by mistyped links.

Two strings within k edits of each other have a string in common that each of
them becomes when at most k of its characters are deleted. So missing targets
and titles meet where such shortened forms are equal, and only these pairs are
compared. The number of forms grows with the square of the length, so targets
that can't be near any title are left out before: two edits leave one of a
target's three parts as it is, at most two places off. Long targets meet titles
by such parts alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Targets up to this length are found by deletions, longer ones by their parts.
BY_DELETIONS = 48
# From this length on, two edits are allowed; below, one.
TWO_EDITS = 6


def _without(text: Column, place: Column) -> Column:
    """`text` without the character at `place` (from 1)."""
    return F.concat(F.substring(text, 1, place - 1), F.substring(text, place + 1, F.length(text)))


def _shortened(text: Column, twice: Column) -> Column:
    """Hashes of `text` with up to one, or `twice` up to two, characters deleted."""
    places = F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(text)))
    once = F.transform(places, lambda i: _without(text, i))
    # The second character lies before the first, whose number from 0 is `i`.
    pairs = F.flatten(F.transform(once, lambda form, i: F.transform(F.slice(places, 1, i), lambda j: _without(form, j))))
    forms = F.concat(F.array(text), once, F.when(twice, pairs).otherwise(F.array().cast("array<string>")))
    return F.array_distinct(F.transform(forms, lambda form: F.xxhash64(form)))


def _part(text: Column, length: Column, number: Column, shift: Column) -> Column:
    """A hash of where part `number` (0 to 2) of a target of `length` would lie in `text`, `shift` places off."""
    size = F.floor(length / 3).cast("int")
    start = number * size + 1 + shift
    return F.xxhash64(length, number, F.when(start > 0, F.substring(text, start, size)))


def _parts(text: Column, lengths: Column, shifts: Column) -> Column:
    numbers = F.array(*map(F.lit, range(3)))
    # Edits before a part move it, and those after it make up for the rest of the difference in length.
    within = lambda n: F.filter(shifts, lambda s: F.abs(s) + F.abs(F.length(text) - n - s) <= 2)
    return F.flatten(F.flatten(F.transform(lengths, lambda n: F.transform(numbers, lambda p: F.transform(
        within(n), lambda s: _part(text, n, p, s))))))


def near_some_title(targets: DataFrame, titles: DataFrame) -> DataFrame:
    """The targets that share a part with a title of about their length; all within two edits of a title are among them."""
    lengths = F.transform(F.sequence(F.lit(-2), F.lit(2)), lambda d: F.length("title") + d)
    offered = titles.select(F.explode(_parts(F.col("title"), lengths, F.sequence(F.lit(-2), F.lit(2)))).alias("part")).distinct()
    own = _parts(F.col("target"), F.array(F.length("target")), F.array(F.lit(0)))
    return targets.select("target", F.explode(own).alias("part")).join(offered, "part", "left_semi").select("target").distinct()


def suggest_pages(targets: DataFrame, titles: DataFrame) -> DataFrame:
    """The closest title for each missing target that has one within reach.

    Takes (target, occurrences) and (title, occurrences), each string once.
    Returns target, occurrences, suggestion, distance and candidates, the
    number of titles within reach: one edit, or two from `TWO_EDITS` characters
    on. The suggestion is the title of fewest edits, then most occurrences,
    then first by code point.
    """
    none = F.array().cast("array<bigint>")
    target, title = F.col("target"), F.col("title")
    size, width = F.length("target"), F.length("title")
    wanted = near_some_title(targets, titles).select("target", F.explode(
        F.when(size <= BY_DELETIONS, _shortened(target, size >= TWO_EDITS))
        .otherwise(_parts(target, F.array(size), F.array(F.lit(0))))).alias("form"))
    near = F.filter(F.transform(F.sequence(F.lit(-2), F.lit(2)), lambda d: width + d), lambda n: n > BY_DELETIONS)
    offered = titles.select("title", F.explode(F.concat(
        F.when(width <= BY_DELETIONS + 2, _shortened(title, F.lit(True))).otherwise(none),
        _parts(title, near, F.sequence(F.lit(-2), F.lit(2))))).alias("form"))
    pairs = wanted.join(offered, "form").select("target", "title").distinct()
    reach = F.when(size >= TWO_EDITS, 2).otherwise(1)
    fits = pairs.withColumn("distance", F.levenshtein("target", "title")).where(F.col("distance") <= reach)
    known = titles.select("title", F.col("occurrences").alias("used"))
    best = fits.join(known, "title").groupBy("target").agg(
        F.min(F.struct("distance", (-F.col("used")).alias("rarity"), "title")).alias("best"), F.count("*").alias("candidates"))
    return targets.join(best, "target").select(
        "target", "occurrences", F.col("best.title").alias("suggestion"), F.col("best.distance").alias("distance"), "candidates")

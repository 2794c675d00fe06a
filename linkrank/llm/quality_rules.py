"""Quality rules whose limits follow the corpus.

Each document gets a few measures of its words and lines. For every language
and source, quantile sketches summarise how these measures are spread there,
and a document is kept when none of its measures lies far outside the spread
of its own group. Sketches merge, so the limits of a small group lean on those
of its language, and a rare language's on those of the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkrank.llm.common import BROADCAST_ROWS, load, small_steps, stored, text_column
from linkrank.llm.words import BASE, SpanHash, find_words, mixed, raw_bytes
from linkrank.operators.small import broadcast_if_small

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Measures and the least spread assumed for each, so that a group in which
# nearly all values agree does not reject small differences. Most prose has no
# symbols at all, while table debris begins at a few in a hundred letters.
MEASURES = {"word_length": 1.0, "symbol_share": 0.005, "repeated_share": 0.05, "duplicate_share": 0.1}
# Quantiles between which a group's usual values lie; up to a fifth of it may be junk.
USUAL = (0.2, 0.8)
# Distance from the usual values, in spreads, at which a value counts as foreign.
REACH = 4.0
# Groups with fewer documents lean on wider limits, the more the smaller they are.
MIN_GROUP = 200

STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def count_by(owner: np.ndarray, texts: int, weight: np.ndarray | None = None) -> np.ndarray:
    return np.bincount(owner, weight, texts).astype(np.int64)


def text_stats(texts: pa.Array) -> list[np.ndarray]:
    """The columns STATS for each text, in a few passes over all bytes."""
    data, offsets = raw_bytes(texts)
    n = len(texts)
    hashes = SpanHash(data)
    words = find_words(data, offsets, hashes)
    owner = np.repeat(np.arange(n), np.diff(words.first))

    # Code points: bytes that don't continue a character.
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    symbols = np.concatenate([[0], np.cumsum(SYMBOLS[data])])
    chars = count_by(owner, n, points[words.end] - points[words.start])

    # Lines end at a newline or with the text; only those with a word count.
    cut = np.union1d(np.flatnonzero(data == 10) + 1, offsets)
    start, end = cut[:-1], cut[1:]
    end = np.where((end > start) & (data[np.maximum(end, 1) - 1] == 10), end - 1, end) if len(data) else end
    line_owner = np.searchsorted(offsets, start, side="right") - 1
    filled = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    key, line_owner = hashes.of(start[filled], end[filled]), line_owner[filled]
    duplicate = ~first_of_each(line_owner, key)

    # Words in a window of three that occurs again in the same text.
    repeated = np.zeros(len(owner) + 2, bool)
    if len(owner) >= 3:
        window = mixed((words.key[:-2] * BASE + words.key[1:-1]) * BASE + words.key[2:])
        whole = np.flatnonzero(owner[:-2] == owner[2:])
        again = whole[occurs_again(owner[whole], window[whole])]
        for i in range(3):
            repeated[again + i] = True
    return [
        np.diff(words.first), chars, symbols[offsets[1:]] - symbols[offsets[:-1]],
        count_by(line_owner[duplicate], n), count_by(owner[repeated[:len(owner)]], n),
    ]


def first_of_each(owner: np.ndarray, key: np.ndarray) -> np.ndarray:
    """True for the first occurrence of a key within its owner."""
    order = np.lexsort((key, owner))
    new = np.ones(len(key), bool)
    new[1:] = (owner[order][1:] != owner[order][:-1]) | (key[order][1:] != key[order][:-1])
    out = np.zeros(len(key), bool)
    out[order[new]] = True
    return out


def occurs_again(owner: np.ndarray, key: np.ndarray) -> np.ndarray:
    """True for every key that its owner has more than once."""
    order = np.lexsort((key, owner))
    same = (owner[order][1:] == owner[order][:-1]) & (key[order][1:] == key[order][:-1])
    out = np.zeros(len(key), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def document_stats(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The columns of `docs` but the text, and STATS; a null text has no words."""
    others = [c for c in docs.columns if c != text_col]
    clash = set(others) & set(STATS)
    if clash:
        raise ValueError(f"columns already present: {sorted(clash)}")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_steps(batches, text_col):
            found = text_stats(text_column(batch, text_col))
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(batch.schema.get_field_index(c)) for c in others], *map(pa.array, found)],
                [*others, *STATS])

    schema = docs.select(*others).schema
    for name in STATS:
        schema = schema.add(name, T.LongType())
    return docs.mapInArrow(measure, schema)


def measures() -> dict[str, Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "word_length": F.col("word_chars") / words,
        "symbol_share": F.col("n_symbols") / F.greatest("word_chars", F.lit(1)),
        "repeated_share": F.col("n_repeat_words") / words,
        "duplicate_share": F.col("n_dup_lines") / words * 10,
    }


def group_limits(stats: DataFrame) -> DataFrame:
    """Limits (lang, source, <measure>_low, <measure>_high) for every group in `stats`.

    One sketch a measure and group, built next to the data and merged upwards.
    The weight of a group's own limits grows steadily with its rows, so that no
    single document more or less changes the verdict on the others by itself.
    """
    sketched = stats.groupBy("lang", "source").agg(
        F.count("*").alias("rows"),
        *[F.kll_sketch_agg_double(value.cast("double")).alias(name) for name, value in measures().items()])
    sketched = stored(sketched, "quality-sketches")
    merged = [F.kll_merge_agg_double(name).alias(name) for name in MEASURES]

    def limits(name: str, spread: float) -> list[Column]:
        low, high = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in USUAL)
        reach = F.greatest(high - low, F.lit(spread)) * REACH
        return [(low - reach).alias(f"{name}_low"), (high + reach).alias(f"{name}_high")]

    bounds = F.struct(*[c for name, spread in MEASURES.items() for c in limits(name, spread)])
    own = sketched.select("lang", "source", "rows", bounds.alias("own"))
    by_lang = (sketched.groupBy("lang").agg(F.sum("rows").alias("lang_rows"), *merged)
               .select(F.col("lang").alias("of_lang"), "lang_rows", bounds.alias("wider")))
    # One row, or none for an empty corpus, whose sketches have no quantiles.
    overall = (sketched.agg(F.sum("rows").alias("all_rows"), *merged).where("all_rows > 0")
               .select(bounds.alias("widest")))

    def blended(name: str) -> Column:
        weight = lambda rows: F.least(F.col(rows) / MIN_GROUP, F.lit(1.0))
        mix = lambda rows, near, far: near * weight(rows) + far * (1 - weight(rows))
        return mix("rows", F.col(f"own.{name}"), mix("lang_rows", F.col(f"wider.{name}"), F.col(f"widest.{name}"))).alias(name)

    return (
        own.join(by_lang, F.col("lang").eqNullSafe(F.col("of_lang")))
        .join(F.broadcast(overall))
        .select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"),
                *[blended(f"{name}_{side}") for name in MEASURES for side in ("low", "high")])
    )


def apply_rules(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """`docs` without text, with STATS, `base_failed` and `kept`.

    Needs the columns `lang` and `source`; null is a group like any other. A
    document fails the fixed rules with under MIN_WORDS words, or when more
    than MAX_REPEATED_PERCENT of its words lie in repeated windows; it is kept
    if it passes those and every measure lies within its group's limits.
    """
    stats = stored(document_stats(docs, text_col), "document-stats")
    limits = broadcast_if_small(stored(group_limits(stats), "quality-limits"), BROADCAST_ROWS)
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    usual = F.lit(True)
    for name, value in measures().items():
        usual = usual & value.between(F.col(f"{name}_low"), F.col(f"{name}_high"))
    same = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    return stats.join(limits, same).select(
        *stats.columns, failed.alias("base_failed"), (~failed & usual).alias("kept"))


def rated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word and line counts of every document, and whether the rules keep it."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    return apply_rules(docs).select("doc_id", *STATS, "base_failed", "kept")

"""Near duplicates by word shingles: a MinHash LSH forest with exact verification.

Documents are similar when the Jaccard similarity of their sets of five-word
shingles is at least 0.8. The join runs in these steps:

1. Every text becomes a set of shingle hashes. Texts with equal sets form a
   class, so copies take part once, whatever their number.
2. Each class gets a MinHash signature for each tree of the forest. A tree is
   a trie over signatures: classes that share a prefix meet in one node.
   `prefix_lengths` starts with the longest prefixes and shortens them, tree
   by tree, until a pair at the threshold meets with the wanted probability.
3. Classes that meet, directly or through others, form a candidate group.
4. Within each group all pairs are compared exactly. Large groups are cut into
   blocks, and each pair of blocks is a task of its own. A task reports the
   number of links of each class and one link to its local component, so the
   output grows with the classes and not with their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.common import BROADCAST_ROWS, load, row_key, small_steps, stored, text_column
from linkrank.llm.components import connected_components
from linkrank.llm.words import mixed, shingles
from linkrank.operators.small import broadcast_if_small

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TREES = 16
LONGEST_PREFIX = 12
RECALL = 0.995

# Size of one side of a comparison: classes, and shingles over all of them.
BLOCK_CLASSES = 1000
BLOCK_SHINGLES = 2_000_000
# Shingles that one step of a comparison turns into matrix columns.
COLUMNS = 4096


def prefix_lengths(similarity: float, trees: int = TREES, longest: int = LONGEST_PREFIX,
                   recall: float = RECALL) -> list[int]:
    """The matched prefix of each tree: as long as the recall at `similarity` allows.

    Two sets agree in one MinHash value with a probability equal to their
    similarity, so they share a prefix of k values with its k-th power.
    """
    lengths = [longest] * trees
    missed = lambda: float(np.prod([1 - similarity**k for k in lengths]))
    while missed() > 1 - recall and lengths[-1] > 1:
        lengths[lengths.index(max(lengths))] -= 1
    return lengths


def forest_labels(keys: np.ndarray, first: np.ndarray, lengths: list[int]) -> np.ndarray:
    """Each set's node (a hash of its signature prefix) in every tree: sets x trees."""
    low = (keys >> np.uint64(32)).astype(np.uint32)
    rng = np.random.default_rng(5)
    out = np.zeros((len(first) - 1, len(lengths)), np.uint64)
    filled = np.flatnonzero(np.diff(first))
    for tree, length in enumerate(lengths):
        label = np.full(len(filled), tree + 1, np.uint64)
        for factor, shift in rng.integers(0, 2**32, (length, 2), dtype=np.uint32):
            value = low * (factor | np.uint32(1)) + shift
            value ^= value >> np.uint32(15)
            value *= np.uint32(0x2C1B3C6D)
            label = mixed(label + np.minimum.reduceat(value, first[:-1][filled]).astype(np.uint64))
        out[filled, tree] = label
    return out


def set_hash(keys: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One number for each set of shingles, equal for equal sets; 0 for empty ones."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(keys ^ np.uint64(0xA5A5A5A5A5A5A5A5)))])
    sizes = np.diff(first).astype(np.uint64)
    return np.where(sizes > 0, mixed(sums[first[1:]] - sums[first[:-1]] + sizes), np.uint64(0))


def compare_blocks(left: list[np.ndarray], right: list[np.ndarray] | None, similarity: float) -> np.ndarray:
    """Which sets of `left` and `right` (or `left` again) are similar: a boolean matrix.

    Intersections are products of 0/1 matrices, a few thousand shingles at a
    time; shingles that only one set holds can't be shared and are left out.
    """
    sets = left + (right or [])
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    keys = np.concatenate(sets)
    order = np.argsort(keys, kind="stable")
    keys, owner = keys[order], owner[order]
    column = np.cumsum(np.concatenate([[0], keys[1:] != keys[:-1]])) if len(keys) else keys.astype(int)
    shared = np.bincount(column)[column] > 1 if len(keys) else np.zeros(0, bool)
    column, owner = column[shared], owner[shared]
    column = np.unique(column, return_inverse=True)[1] if len(column) else column
    n = len(left)
    common = np.zeros((n, len(right) if right else n), np.float32)
    edges = np.searchsorted(column, np.arange(0, (column[-1] + 1 if len(column) else 0) + COLUMNS, COLUMNS))
    for k, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
        dense = np.zeros((len(sets), COLUMNS), np.float32)
        dense[owner[a:b], column[a:b] - k * COLUMNS] = 1
        common += dense[:n] @ (dense[n:] if right else dense).T
    union = sizes[:n, None] + (sizes[n:] if right else sizes)[None, :] - common
    return common >= similarity * union - 1e-6


def link_block(table: pa.Table, similarity: float) -> pa.Table:
    """Links in one pair of blocks: (class, links, root) for each class with any.

    `links` counts documents, so a class of copies counts with all of them.
    `root` is the smallest class that is reached within this pair of blocks.
    """
    table = table.sort_by([("class", "ascending"), ("side", "ascending")])
    names, sides = table["class"].to_numpy(), table["side"].to_numpy()
    new = np.ones(len(names), bool)  # rows that repeat a document's id and text
    new[1:] = names[1:] != names[:-1]
    names, sides = names[new], sides[new]
    copies = table["copies"].to_numpy()[new]
    sets = [np.frombuffer(s.as_py(), np.uint64) for s, n in zip(table["shingles"].combine_chunks(), new, strict=True) if n]
    left, right = np.flatnonzero(sides == 0), np.flatnonzero(sides == 1)
    one_block = table["block_a"][0].as_py() == table["block_b"][0].as_py()
    if one_block:
        right = left
    elif not len(left) or not len(right):
        left = right = left[:0]
    links, root = np.zeros(len(names), np.int64), np.arange(len(names))
    if len(left):
        similar = compare_blocks([sets[i] for i in left], None if one_block else [sets[i] for i in right], similarity)
        if one_block:
            np.fill_diagonal(similar, False)
        links[left] = similar @ copies[right]
        if not one_block:
            links[right] = similar.T @ copies[left]
        a, b = np.nonzero(similar)
        a, b = left[a], right[b]
        while True:  # classes are sorted, so the smallest index is the smallest class
            before = root.copy()
            np.minimum.at(root, a, before[b])
            np.minimum.at(root, b, before[a])
            root = root[root]
            if (root == before).all():
                break
    found = links > 0
    return pa.table({"class": names[found], "links": links[found], "root": names[root[found]]})


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    similarity: float = SIMILARITY, size: int = SHINGLE_WORDS) -> DataFrame:
    """(row_id, row_text, class, group, links) for every row of `docs`.

    `row_text` is a hash of the text, as in `common.row_key`. `class` stands for the text's set of shingles, `group` for all documents
    that links connect, and `links` counts the other documents that are
    similar to this one, copies included. Texts with fewer than `size` words
    are compared as a whole; null texts and texts without words are similar to
    nothing and have a null class. Rows without an id are compared like all
    others. Groups are named after their smallest class.
    """
    lengths = prefix_lengths(similarity)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_steps(batches, "text"):
            keys, first = shingles(text_column(batch, "text"), size)
            name = set_hash(keys, first).view(np.int64)
            labels = forest_labels(keys, first, lengths).view(np.int64)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), pa.array(name, mask=np.diff(first) == 0), pa.array(np.diff(first)),
                pa.ListArray.from_arrays(np.arange(len(name) + 1, dtype=np.int32) * len(lengths), labels.reshape(-1)),
            ], ["row_id", "row_text", "class", "shingles", "labels"])

    texts = docs.select(*row_key(id_col, text_col), F.col(text_col).alias("text"))
    id_type = texts.schema["row_id"].dataType.simpleString()
    sketches = stored(texts.mapInArrow(
        sketch, f"row_id {id_type}, row_text bigint, class bigint, shingles bigint, labels array<bigint>"), "sketches")
    classes = stored(
        sketches.where("class is not null").groupBy("class")
        .agg(F.min("row_id").alias("sample"), F.count("*").alias("copies"), F.first("shingles").alias("shingles"),
             F.first("labels").alias("labels")), "classes")

    # Nodes of the forest that hold several classes, as links to the node's smallest class.
    nodes = classes.select("class", F.posexplode("labels").alias("tree", "node"))
    smallest = nodes.groupBy("tree", "node").agg(F.min("class").alias("head"), F.count("*").alias("n")).where("n > 1")
    met = nodes.join(smallest, ["tree", "node"]).where("class != head").select(
        F.col("class").alias("a"), F.col("head").alias("b")).distinct()
    members = connected_components(met).select(F.col("node").alias("class"), F.col("component").alias("candidates"))
    members = stored(members.join(classes, "class")
                     .select("class", "candidates", "sample", "copies", "shingles"), "members")
    blocks = members.groupBy("candidates").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_CLASSES), F.ceil(F.sum("shingles") / BLOCK_SHINGLES)).alias("blocks"))
    members = stored(members.join(blocks, "candidates").select(
        "class", "candidates", "sample", "copies", "blocks",
        F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int").alias("block")), "blocks")

    def reshingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_steps(batches, "text"):
            keys, first = shingles(text_column(batch, "text"), size)
            # Another text under the same id is not the class's own text.
            own = set_hash(keys, first).view(np.int64) == batch.column(0).to_numpy()
            sets = [keys[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sets, pa.binary())],
                ["class", "candidates", "copies", "blocks", "block", "shingles"]).filter(pa.array(own))

    wanted = broadcast_if_small(members, BROADCAST_ROWS)
    sets = (texts.join(wanted, F.col("row_id").eqNullSafe(F.col("sample")))
            .select("class", "candidates", "copies", "blocks", "block", "text")
            .mapInArrow(reshingle, "class bigint, candidates bigint, copies bigint, blocks bigint, block int, shingles binary"))
    # Every pair of blocks once: a block meets itself and all others.
    pairs = sets.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks").cast("int") - 1)).alias("other")).select(
        "candidates", F.least("block", "other").alias("block_a"), F.greatest("block", "other").alias("block_b"),
        F.when(F.col("block") <= F.col("other"), 0).otherwise(1).alias("side"), "class", "copies", "shingles")
    links = stored(pairs.groupBy("candidates", "block_a", "block_b").applyInArrow(
        lambda table: link_block(table, similarity), "class bigint, links bigint, root bigint"), "links")

    linked = links.groupBy("class").agg(F.sum("links").alias("links"))
    groups = connected_components(links.select(F.col("class").alias("a"), F.col("root").alias("b")))
    linked = stored(linked.join(groups, linked["class"] == groups["node"]).select(
        F.col("class").alias("of"), "links", "component"), "linked-classes")
    return (
        sketches.select("row_id", "row_text", "class")
        .join(classes.select(F.col("class").alias("own"), "copies"), F.col("class") == F.col("own"), "left")
        .join(broadcast_if_small(linked, BROADCAST_ROWS), F.col("class") == F.col("of"), "left")
        .select("row_id", "row_text", "class", F.coalesce("component", "class").alias("group"),
                (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).alias("links"))
    )


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` with one row of every group of near duplicates: the one with the smallest id.

    Rows without words stay. Equal ids in a group are settled by the hash of
    the text, and of rows that repeat both id and text one stays.
    """
    found = stored(near_duplicates(docs, id_col, text_col).where("class is not null"), "near-duplicates")
    row = F.struct("row_id", "row_text")
    first = stored(found.groupBy("group").agg(F.min(row).alias("kept"), F.count("*").alias("rows")).where("rows > 1"),
                   "group-heads")
    grouped = stored(found.join(broadcast_if_small(first, BROADCAST_ROWS), "group").groupBy("row_id", "row_text").agg(
        F.max(row == F.col("kept")).alias("stays"), F.count("*").alias("rows")), "duplicates")
    same_row = F.col("key.row_id").eqNullSafe(F.col("d.row_id")) & (F.col("key.row_text") == F.col("d.row_text"))
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                        F.struct(*row_key(id_col, text_col)).alias("key"))
    unlike = lambda rows: keyed.join(broadcast_if_small(rows, BROADCAST_ROWS).alias("d"), same_row, "left_anti")
    repeats = grouped.where("stays and rows > 1").select("row_id", "row_text")
    if repeats.isEmpty():
        return unlike(stored(grouped.where("not stays").select("row_id", "row_text"), "dropped")).select("doc.*")
    once = keyed.join(repeats.alias("d"), same_row, "left_semi").groupBy("key").agg(F.first("doc").alias("doc"))
    others = unlike(stored(grouped.where("not stays or rows > 1").select("row_id", "row_text"), "dropped"))
    return others.select("doc.*").unionByName(once.select("doc.*"))


def joined_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's near-duplicate group (by smallest doc_id) and number of links."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    found = stored(near_duplicates(docs), "near-duplicates")
    # Stored on its own, so that a very large group doesn't have to meet in one task of the join.
    names = stored(found.where("class is not null").groupBy("group")
                   .agg(F.min("row_id").alias("class_id"), F.count("*").alias("rows")).where("rows > 1")
                   .select("group", "class_id"), "group-names")
    return (found.join(broadcast_if_small(names, BROADCAST_ROWS), "group", "left")
            .select(F.col("row_id").alias("doc_id"), F.coalesce("class_id", "row_id").alias("class_id"), "links"))

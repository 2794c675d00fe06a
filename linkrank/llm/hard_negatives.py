"""Hard negatives: rows of another label that score almost as high as an anchor's positives.

Scores are inner products of whole-number vectors. Anchors are searched in
blocks against blocks of rows, each block of anchors as a spanning tree of
short edges. The score of a row x changes by at most |a - b| * |x| from an anchor
a to its neighbour b, so the scores at a parent bound those at its children,
and a child computes only the scores whose bounds reach into a range that it
looks for: that of its best positives, then those around each positive's score.
The search is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.common import stored

ANCHORS_PER_BLOCK = 1024
ROWS_PER_BLOCK = 16_384


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(order, parent, edge): anchors from the first outwards, each joined to the nearest one before it."""
    n = len(vectors)
    square = (vectors ** 2).sum(1)
    order, parent, edge = np.zeros(n, np.int64), np.full(n, -1), np.zeros(n)
    nearest, near = np.full(n, np.inf), np.zeros(n, np.int64)
    nearest[0], last = -np.inf, 0
    for i in range(1, n):
        distance = square + square[last] - 2 * (vectors @ vectors[last])
        closer = distance < nearest
        nearest[closer], near[closer] = distance[closer], i - 1
        last = int(np.argmin(np.where(nearest == -np.inf, np.inf, nearest)))
        order[i], parent[i] = last, near[last]
        nearest[last] = -np.inf
    joined = vectors[order]
    edge[1:] = np.sqrt(((joined[1:] - joined[parent[1:]]) ** 2).sum(1))
    return order, parent, edge


def at_least(low: np.ndarray, wanted: int) -> float:
    """What the `wanted`-th highest score cannot fall below, given lower bounds."""
    return np.partition(low, -wanted)[-wanted] if len(low) >= wanted else -np.inf


def first_by_score(score: np.ndarray, ids: np.ndarray, wanted: int) -> np.ndarray:
    """Positions of the highest scores, ties by smaller id."""
    return np.lexsort((ids, -score))[:wanted]


class Rows:
    """One block of rows and the bounds of their scores along the tree."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.norms = np.sqrt((vectors ** 2).sum(1))

    def visit(self, anchors: np.ndarray, parent: np.ndarray, edge: np.ndarray,
              reaches: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
        """(anchor, scores) in tree order; scores outside of what `reaches` asks for may be NaN."""
        bounds = {}
        children = np.bincount(parent[1:], minlength=len(parent))
        for i, anchor in enumerate(anchors):
            if i == 0:
                low = high = score = self.vectors @ anchor
            else:
                low, high = bounds[parent[i]]
                # One more than the bound, for the rounding of the edge and the norms.
                reach = edge[i] * self.norms * (1 + 1e-12) + 1
                low, high = low - reach, high + reach
                asked = np.flatnonzero(reaches(i, low, high))
                score = np.full(len(low), np.nan)
                score[asked] = self.vectors[asked] @ anchor
                low[asked] = high[asked] = score[asked]
                children[parent[i]] -= 1
                if not children[parent[i]]:
                    del bounds[parent[i]]
            if children[i]:
                bounds[i] = low, high
            yield i, score


def positives_in(rows: Rows, anchors: dict, wanted: int) -> Iterator[tuple]:
    """(anchor key, None, row id, score) of each anchor's best rows with its label."""

    def alike(i: int) -> np.ndarray:
        return (rows.labels == anchors["label"][i]) & (rows.ids != anchors["id"][i])

    def reaches(i: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        same = alike(i)
        return same & (high >= at_least(low[same], wanted))

    for i, score in rows.visit(anchors["vector"], anchors["parent"], anchors["edge"], reaches):
        open_ = np.flatnonzero(alike(i) & ~np.isnan(score))
        for j in open_[first_by_score(score[open_], rows.ids[open_], wanted)]:
            yield anchors["key"][i], None, rows.ids[j], score[j]


def negatives_in(rows: Rows, anchors: dict, wanted: int, window: tuple[int, int]) -> Iterator[tuple]:
    """(anchor key, positive's place, row id, score) of the best rows of other labels in each positive's window."""
    lowest, highest = window

    def reaches(i: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        other, asked = rows.labels != anchors["label"][i], np.zeros(len(low), bool)
        for positive in anchors["scores"][i]:
            least, most = lowest * positive, highest * positive
            inside = other & (100 * low >= least) & (100 * high <= most)
            asked |= other & (100 * high >= max(least, 100 * at_least(low[inside], wanted))) & (100 * low <= most)
        return asked

    for i, score in rows.visit(anchors["vector"], anchors["parent"], anchors["edge"], reaches):
        other = rows.labels != anchors["label"][i]
        for place, positive in enumerate(anchors["scores"][i]):
            open_ = np.flatnonzero(other & (100 * score >= lowest * positive) & (100 * score <= highest * positive))
            for j in open_[first_by_score(score[open_], rows.ids[open_], wanted)]:
                yield anchors["key"][i], place, rows.ids[j], score[j]


def matrix(column: pa.Array, scale: int) -> np.ndarray:
    """Vectors of equal length, times `scale` and rounded down."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.floor(scale * flat).reshape(len(column), -1)


def row_blocks(rows: DataFrame) -> DataFrame:
    """Rows (id, label, vector) in blocks of neighbours with vectors of one length: each column as one array."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[pa.RecordBatch]] = {}

        def block(size: int) -> pa.RecordBatch:
            table = pa.Table.from_batches(held.pop(size)).combine_chunks()
            columns = [c.combine_chunks() for c in table.columns]
            lists = [pa.ListArray.from_arrays(pa.array([0, table.num_rows], pa.int32()), c) for c in columns]
            return pa.RecordBatch.from_arrays([pa.array([size]), *lists], ["size", "ids", "labels", "vectors"])

        for batch in batches:
            sizes = batch.column(3).to_numpy()
            for size in np.unique(sizes).tolist():
                held.setdefault(size, []).append(batch.filter(pa.array(sizes == size)).select([0, 1, 2]))
                if sum(b.num_rows for b in held[size]) >= ROWS_PER_BLOCK:
                    yield block(size)
        for size in list(held):
            yield block(size)

    kind = rows.schema["vector"].dataType.simpleString()
    return rows.select("id", "label", "vector", F.size("vector").cast("long").alias("size")).mapInArrow(
        gather, f"size bigint, ids array<bigint>, labels array<bigint>, vectors array<{kind}>")


def anchor_blocks(anchors: DataFrame, blocks: int, scale: int) -> DataFrame:
    """Anchors (key, id, label, vector, scores) in numbered blocks, as spanning trees."""

    def plant(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        order, parent, edge = spanning_tree(matrix(group["vector"].combine_chunks(), scale))
        group = group.take(pa.array(order))
        one = lambda c: pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c)
        return pa.table({"size": group["size"][:1], "number": group["number"][:1],
                         **{name: one(group[name].combine_chunks()) for name in ("key", "id", "label", "vector", "scores")},
                         "parent": one(pa.array(parent)), "edge": one(pa.array(edge))})

    kind = anchors.schema["vector"].dataType.simpleString()
    dealt = anchors.select("*", F.size("vector").cast("long").alias("size"), F.pmod(F.xxhash64("key"), F.lit(blocks)).alias("number"))
    return dealt.groupBy("size", "number").applyInArrow(
        plant, f"size bigint, number bigint, key array<bigint>, id array<bigint>, label array<bigint>, "
               f"vector array<{kind}>, scores array<array<double>>, parent array<bigint>, edge array<double>")


def search(rows: DataFrame, anchors: DataFrame, blocks: int, scale: int,
           find: Callable[[Rows, dict], Iterator[tuple]]) -> DataFrame:
    """What `find` yields for every block of rows and every block of anchors."""
    # Each block of rows meets each block of anchors once; the planner broadcasts the anchors while they are few.
    numbered = rows.withColumn("number", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<bigint>")))
    pairs = numbered.join(anchors, ["size", "number"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                column = {name: batch.column(name)[i].values for name in batch.schema.names if name not in ("size", "number")}
                block = Rows(column["ids"].to_numpy(), column["labels"].to_numpy(), matrix(column["vectors"], scale))
                tree = {name: column[name].to_numpy() for name in ("key", "id", "label", "parent", "edge")}
                tree |= {"vector": matrix(column["vector"], scale), "scores": column["scores"].to_pylist()}
                found = list(find(block, tree))
                if found:
                    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.float64()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found, strict=True), kinds, strict=True)],
                                                     ["key", "place", "row_id", "score"])

    return pairs.mapInArrow(run, "key bigint, place bigint, row_id bigint, score double")


def mine_negatives(df: DataFrame, anchor: Column, id_col: str = "vec_id", label_col: str = "label",
                   vector_col: str = "embedding", scale: int = 256, positives: int = 5, negatives: int = 10,
                   window: tuple[int, int] = (30, 90)) -> DataFrame:
    """The hardest admissible negatives for every anchor and positive.

    Anchors are the rows for which `anchor` is true. An anchor's positives are
    its `positives` highest-scoring other rows of the same label. For each of
    them, the `negatives` highest-scoring rows of other labels are returned
    whose score lies within `window` percent of the positive's. Ties go to the
    smaller id. Vector components count as floor(scale * x).

    Returns (anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score); other columns of `df` are dropped. Rows with a null id,
    label or vector, or a component that is null or not finite, take no part.
    Vectors of different lengths have no score. Repeated rows count each; a
    copy of the anchor's id is no positive of it. Scores are exact below 2**53.
    An empty table gives an empty result.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = df.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("id"), F.xxhash64(label_col).alias("label"),
        F.col(vector_col).alias("vector"), anchor.alias("chosen"))
    anchors = stored(rows.where("chosen").select(F.monotonically_increasing_id().alias("key"), "id", "label", "vector"), "anchors")
    blocks = max(1, -(-anchors.count() // ANCHORS_PER_BLOCK))
    all_rows = row_blocks(rows)

    def best(found: DataFrame, by: list[str], wanted: int) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(*by).orderBy(F.desc("score"), "row_id"))
        return found.withColumn("rank", place).where(F.col("rank") <= wanted)

    no_scores = F.array().cast("array<double>").alias("scores")
    found = search(all_rows, anchor_blocks(anchors.select("*", no_scores), blocks, scale), blocks, scale,
                   lambda block, tree: positives_in(block, tree, positives))
    by_anchor = best(found, ["key"], positives).groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("rank", "score", "row_id"))).alias("positives"))
    chosen = stored(anchors.join(by_anchor, "key"), "positives")
    found = search(all_rows, anchor_blocks(chosen.select("key", "id", "label", "vector", F.col("positives.score").alias("scores")), blocks, scale),
                   blocks, scale, lambda block, tree: negatives_in(block, tree, negatives, window))
    positive = F.element_at("positives", F.col("place").cast("int") + 1)
    return best(found, ["key", "place"], negatives).join(chosen.select("key", "id", "positives"), "key").select(
        F.col("id").alias("anchor_id"), positive["row_id"].alias("positive_id"), "rank",
        F.col("row_id").alias("negative_id"), positive["score"].cast("long").alias("positive_score"),
        F.col("score").cast("long").alias("negative_score"))

"""Gradient-boosted decision trees for yes-or-no questions, fitted on all rows of a DataFrame.

Rows stay where they are. For each level of a tree, every task adds up how far
its rows are off, by node, feature and bin, and only these sums reach the
driver, which chooses the splits. The sums are whole numbers, so the trees
don't depend on how the rows are partitioned.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 32
# What 1 counts for in sums of whole numbers.
UNIT = 1 << 20


@dataclasses.dataclass
class Trees:
    """Complete trees of one depth: a feature and threshold for each node, a value for each leaf."""

    base: float
    feature: np.ndarray  # trees x (2**depth - 1)
    threshold: np.ndarray
    value: np.ndarray  # trees x 2**depth

    def node(self, tree: int, x: np.ndarray, level: int) -> np.ndarray:
        """Where the rows of `x` are in a tree after `level` questions."""
        node, rows = np.zeros(len(x), int), np.arange(len(x))
        for _ in range(level):
            node = 2 * node + 1 + (x[rows, self.feature[tree][node]] > self.threshold[tree][node])
        return node

    def probability(self, x: np.ndarray, trees: int | None = None) -> np.ndarray:
        """By the first `trees` trees, or all."""
        total, inner = np.full(len(x), self.base), self.feature.shape[1]
        for t in range(len(self.value) if trees is None else trees):
            total += self.value[t][self.node(t, x, inner.bit_length()) - inner]
        return 1 / (1 + np.exp(-total))


def packed(x: np.ndarray) -> list[bytes]:
    """Rows of features as half-precision numbers, so that a feature has few different values."""
    return [row.tobytes() for row in rounded(x)]


def rounded(x: np.ndarray) -> np.ndarray:
    return np.clip(x, -60_000, 60_000).astype(np.float16)


def unpacked(column: pa.Array, kind: type = np.float16) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def feature_cuts(rows: DataFrame) -> list[np.ndarray]:
    """Up to `BINS` quantiles of each feature over all `rows` (x, weight)."""

    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weight = batch["weight"].to_numpy()
            for f, column in enumerate(unpacked(batch["x"]).T if batch.num_rows else []):
                found, at = np.unique(column, return_inverse=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found), f, np.int32)), pa.array(found.astype(float)),
                     pa.array(np.bincount(at, weight).astype(np.int64))], ["feature", "value", "weight"])

    counts = (rows.select("x", "weight").mapInArrow(values, "feature int, value double, weight bigint")
              .groupBy("feature", "value").agg(F.sum("weight").alias("weight")).toArrow().sort_by([("feature", "ascending"), ("value", "ascending")]))
    feature, value, weight = (counts[c].to_numpy() for c in ("feature", "value", "weight"))
    cuts = []
    for f in range(int(feature.max(initial=-1)) + 1):
        below = np.cumsum(weight[feature == f])
        cuts.append(np.unique(value[feature == f][np.searchsorted(below, np.arange(BINS) * below[-1] / BINS, side="right")]))
    return cuts


def binned(rows: DataFrame, cuts: list[np.ndarray]) -> DataFrame:
    """`rows` with the number of cuts below each feature as `x`, one byte each; rows that become equal are counted together."""
    names = [c for c in rows.columns if c not in ("x", "weight")]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                bins = np.stack([np.searchsorted(c, v) for c, v in zip(cuts, unpacked(batch["x"]).T, strict=True)], axis=1)
                x = pa.array([b.tobytes() for b in bins.astype(np.uint8)], pa.binary())
                yield pa.RecordBatch.from_arrays([x, *(batch[c] for c in [*names, "weight"])], ["x", *names, "weight"])

    out = rows.select("x", *names, "weight")
    return out.mapInArrow(place, out.schema).groupBy("x", *names).agg(F.sum("weight").alias("weight"))


def fit_trees(rows: DataFrame, trees: int = 40, depth: int = 3, rate: float = 0.3, smallest: int = 5,
              ridge: float = 1.0) -> Trees | None:
    """Fits the logistic loss over `rows` (x, label, weight) as `binned` leaves them; None if there is only one label.

    Thresholds are numbers of bins, see `with_cuts`. The rows are read once for each level of each tree.
    """
    sizes = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.sum("weight").alias("n")).collect()}
    if len(sizes) < 2:
        return None
    share = np.clip(sizes[True] / sum(sizes.values()), 1e-4, 1 - 1e-4)
    inner = 2**depth - 1
    model = Trees(float(np.log(share / (1 - share))), np.zeros((trees, inner), int), np.full((trees, inner), np.inf),
                  np.zeros((trees, inner + 1)))
    for t in range(trees):
        for level in range(depth):
            first = 2**level - 1
            for k, sums in enumerate(_sums(rows, model, t, level), first):
                found = _best_split(sums, smallest, ridge)
                if found:
                    model.feature[t, k], model.threshold[t, k] = found
                if level == depth - 1:
                    f, cut = found or (0, BINS)
                    left = sums[:, f, :cut + 1].sum(axis=1)
                    for leaf, (_, slope, curve) in enumerate((left, sums[:, f].sum(axis=1) - left), 2 * (k - first)):
                        model.value[t, leaf] = rate * slope / (curve + ridge)
    return model


def with_cuts(model: Trees, cuts: list[np.ndarray]) -> Trees:
    """`model` for features themselves instead of their bins."""
    threshold = [[cuts[f][int(c)] if np.isfinite(c) else c for f, c in zip(*tree, strict=True)]
                 for tree in zip(model.feature, model.threshold, strict=True)]
    return dataclasses.replace(model, threshold=np.array(threshold))


def _sums(rows: DataFrame, model: Trees, tree: int, level: int) -> np.ndarray:
    """Rows, slopes and curvatures of the loss: level's nodes x 3 x features x (BINS + 1)."""
    nodes = 2**level

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            x, weight = unpacked(batch["x"], np.uint8), batch["weight"].to_numpy()
            p = model.probability(x, tree)
            slope = np.rint((batch["label"].to_numpy(zero_copy_only=False) - p) * UNIT)
            curve = np.rint(p * (1 - p) * UNIT)
            node = model.node(tree, x, level) - (nodes - 1)
            cell = ((node[:, None] * x.shape[1] + np.arange(x.shape[1])) * (BINS + 1) + x).ravel()
            size = nodes * x.shape[1] * (BINS + 1)
            # Doubles hold the sums of a batch exactly.
            total += np.stack([np.bincount(cell, np.repeat(weight * v, x.shape[1]), size).astype(np.int64)
                               for v in (np.ones(len(x)), slope, curve)])
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    parts = rows.select("x", "label", "weight").mapInArrow(add, "sums binary").toArrow()["sums"].to_pylist()
    total = sum(np.frombuffer(part, np.int64) for part in parts).reshape(3, nodes, -1, BINS + 1)
    return total.transpose(1, 0, 2, 3) / np.array([1, UNIT, UNIT])[:, None, None]


def _best_split(sums: np.ndarray, smallest: int, ridge: float) -> tuple[int, int] | None:
    """(feature, cut) with the largest gain; rows in bins up to the cut go left."""
    gain_of = lambda g, h: g * g / (h + ridge)
    count, g, h = np.cumsum(sums, axis=2)
    gains = gain_of(g, h) + gain_of(g[:, -1:] - g, h[:, -1:] - h) - gain_of(g[:, -1:], h[:, -1:])
    gains[(count < smallest) | (count[:, -1:] - count < smallest)] = 0
    f, cut = np.unravel_index(int(gains.argmax()), gains.shape)
    return (int(f), int(cut)) if gains[f, cut] > 1e-6 else None

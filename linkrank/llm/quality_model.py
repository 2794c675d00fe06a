"""Text quality from a small convolutional network over bytes, in numpy.

The network reads a document's UTF-8 bytes without a tokenizer or a language
setting. Learned filters four bytes wide run over the whole text. Their
activations are averaged over chunks of 256 bytes that overlap by half, a
second layer looks at each chunk, the strongest response over all chunks is
kept, and one logistic unit combines these into the probability that the text
is good. Only the text's bytes are an input.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkrank.llm.common import free_name, load, small_steps, text_column
from linkrank.llm.words import raw_bytes

WIDTH, FILTERS, UNITS = 4, 16, 16
CELL = 128  # half a chunk
BLOCK_CELLS = 2048  # cells that one numpy step works on

# Bounds of the training sample: rows of each label, and bytes of one text.
TRAIN_ROWS = 1500
TRAIN_BYTES = 20_000


@dataclasses.dataclass
class Model:
    """Filter responses by offset and byte, chunk units, and the logistic unit."""

    table: np.ndarray  # WIDTH x 256 x FILTERS
    bias: np.ndarray
    chunk: np.ndarray  # FILTERS x UNITS
    chunk_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def parameters(self) -> list[np.ndarray]:
        return [self.table, self.bias, self.chunk, self.chunk_bias, self.out, self.out_bias]


def cells_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes dealt into cells: (n x (CELL + WIDTH - 1) bytes, bytes used in each, first cell by text).

    Each row also holds the next bytes, which filters at its end look at; past
    the text they are 0. An empty text has one cell without bytes.
    """
    sizes = np.diff(offsets)
    counts = np.maximum(1, -(-sizes // CELL))
    first = np.concatenate([[0], np.cumsum(counts)])
    owner = np.repeat(np.arange(len(sizes)), counts)
    begin = (np.arange(first[-1]) - first[owner]) * CELL
    at = begin[:, None] + np.arange(CELL + WIDTH - 1)
    inside = at < sizes[owner][:, None]
    source = np.where(inside, at + offsets[owner][:, None], 0)
    rows = np.where(inside, data[source], 0).astype(np.uint8) if len(data) else np.zeros(at.shape, np.uint8)
    return rows, np.clip(sizes[owner] - begin, 0, CELL), first


def responses(model: Model, rows: np.ndarray, used: np.ndarray) -> np.ndarray:
    """Rectified filter responses (cells x CELL x FILTERS), 0 past the text's end."""
    out = model.table[0][rows[:, :CELL]] + model.bias
    for i in range(1, WIDTH):
        out += model.table[i][rows[:, i:i + CELL]]
    np.maximum(out, 0, out=out)
    for i in np.flatnonzero(used < CELL):
        out[i, used[i]:] = 0
    return out


def chunk_means(sums: np.ndarray, used: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean responses of each cell together with the next one of its text, and the bytes in both."""
    after = np.arange(1, len(sums) + 1)
    inner = np.ones(len(sums), bool)
    inner[first[1:] - 1] = False
    total, size = sums.copy(), used.astype(np.float32)
    total[inner] += sums[after[inner]]
    size[inner] += used[after[inner]]
    return total / np.maximum(size, 1)[:, None], size


def scores(model: Model, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The probability of good quality of each text, whatever its length."""
    rows, used, first = cells_of(data, offsets)
    sums = np.concatenate([
        responses(model, rows[i:i + BLOCK_CELLS], used[i:i + BLOCK_CELLS]).sum(axis=1)
        for i in range(0, len(rows), BLOCK_CELLS)
    ])
    means, _ = chunk_means(sums, used, first)
    units = np.maximum(means @ model.chunk + model.chunk_bias, 0)
    pooled = np.maximum.reduceat(units, first[:-1], axis=0)
    return 1 / (1 + np.exp(-np.clip(pooled @ model.out + model.out_bias, -50, 50))[:, 0].astype(np.float64))


def fit(texts: list[bytes], labels: np.ndarray, prior: float, epochs: int = 12, batch: int = 32,
        rate: float = 0.01, seed: int = 7) -> Model:
    """Trains by gradient descent (Adam) on a balanced loss, then shifts the odds to `prior`.

    The gradient of the maximum reaches one chunk a text and unit, so the
    backward pass only visits those.
    """
    rng = np.random.default_rng(seed)
    normal = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
    model = Model(normal(WIDTH, 256, FILTERS, scale=0.3), np.zeros(FILTERS, np.float32),
                  normal(FILTERS, UNITS, scale=0.5), np.full(UNITS, 0.1, np.float32),
                  normal(UNITS, 1, scale=0.3), np.zeros(1, np.float32))
    weight = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9))
    state = [(np.zeros_like(p), np.zeros_like(p)) for p in model.parameters()]
    step, total = 0, epochs * -(-len(texts) // batch)
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), batch):
            picked = order[at:at + batch]
            step += 1
            grads = _gradients(model, [texts[i] for i in picked], labels[picked], weight[picked])
            pace = rate * (1 - step / (total + 1))
            for p, g, (m, v) in zip(model.parameters(), grads, state, strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= pace * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
    model.out_bias += np.float32(np.log(prior / (1 - prior)))
    return model


def _gradients(model: Model, texts: list[bytes], labels: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
    rows, used, first = cells_of(data, offsets)
    act = responses(model, rows, used)
    means, size = chunk_means(act.sum(axis=1), used, first)
    units = np.maximum(means @ model.chunk + model.chunk_bias, 0)
    best = np.stack([a + units[a:b].argmax(axis=0) for a, b in zip(first[:-1], first[1:], strict=True)])
    pooled = units[best, np.arange(UNITS)]
    p = 1 / (1 + np.exp(-(pooled @ model.out + model.out_bias)[:, 0]))
    d_out = ((p - labels) * weight / len(texts)).astype(np.float32)[:, None]
    d_units = (d_out @ model.out.T) * (pooled > 0)
    d_hidden = np.zeros_like(units)
    np.add.at(d_hidden, (best, np.arange(UNITS)[None, :]), d_units)
    d_means = d_hidden @ model.chunk.T / np.maximum(size, 1)[:, None]
    d_cells = d_means.copy()
    d_cells[1:] += d_means[:-1] * ~np.isin(np.arange(1, len(rows)), first)[:, None]
    live = np.flatnonzero(np.abs(d_cells).sum(axis=1) > 0)
    d_act = (d_cells[live][:, None, :] * (act[live] > 0)).reshape(-1, FILTERS)
    d_table = np.zeros_like(model.table)
    for i in range(WIDTH):
        seen = rows[live, i:i + CELL].reshape(-1)
        for f in range(FILTERS):
            d_table[i, :, f] = np.bincount(seen, d_act[:, f], 256)
    return [d_table, d_act.sum(axis=0), means.T @ d_hidden, d_hidden.sum(axis=0), pooled.T @ d_out, d_out.sum(axis=0)]


def train_on(docs: DataFrame, labels: DataFrame, train_rows: int = TRAIN_ROWS,
             train_bytes: int = TRAIN_BYTES) -> Model | None:
    """A model fitted on labelled rows (doc_id, quality) of documents.

    Takes the `train_rows` rows of either label whose hashed ids come first,
    so at most twice as many texts of `train_bytes` bytes each reach the
    driver; longer texts are no training examples but are scored like all
    others. Null labels and ids don't count. Without rows of both labels
    there is nothing to learn and the result is None.
    """
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "quality")
    counts = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    if len(counts) < 2:
        return None
    order = F.xxhash64("doc_id")
    ids = known.where("quality = 0").orderBy(order, "doc_id").limit(train_rows).unionByName(
        known.where("quality = 1").orderBy(order, "doc_id").limit(train_rows))
    rows = (docs.where(F.coalesce(F.octet_length("text"), F.lit(0)) <= train_bytes)
            .join(F.broadcast(ids), "doc_id")
            .select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "quality")
            .orderBy("doc_id", "text", "quality").limit(2 * train_rows).collect())
    quality = np.array([r["quality"] for r in rows], np.float32)
    if len(set(quality.tolist())) < 2:
        return None
    return fit([r["text"].encode() for r in rows], quality, counts[1] / (counts[0] + counts[1]))


def held_out_fold(id_col: str = "doc_id"):
    """True for the third of all ids that no label is learned from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def score_texts(docs: DataFrame, model: Model | None, text_col: str = "text",
                score_col: str = "score") -> DataFrame:
    """`docs` with a score column from 0 to 1; null and empty texts are scored as empty.

    Without a model every score is 1, as nothing speaks against a text. A
    column that already has the new name keeps it, and the new one gets a
    trailing underscore.
    """
    name = free_name(docs, score_col)
    if model is None:
        return docs.withColumn(name, F.lit(1.0))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_steps(batches, text_col):
            found = scores(model, *raw_bytes(text_column(batch, text_col)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], [*batch.schema.names, name])

    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, T.StructField(name, T.DoubleType())]))


def keep_good_texts(docs: DataFrame, model: Model | None, text_col: str = "text") -> DataFrame:
    """The rows of `docs` that the model scores 0.5 or more; a text that is null or empty goes by the same score."""
    if model is None:
        return docs

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_steps(batches, text_col):
            found = scores(model, *raw_bytes(text_column(batch, text_col)))
            yield batch.filter(pc.greater_equal(pa.array(found), 0.5))

    return docs.mapInArrow(keep, docs.schema)


def trained_model(spark: SparkSession, tables_dir: str, docs: DataFrame) -> Model | None:
    """The model of `labels.quality`, learned without the held-out third."""
    labels = load(spark, tables_dir, "labels").where(~held_out_fold())
    return train_on(docs, labels)


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, and whether its label was kept from training."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score_texts(docs, trained_model(spark, tables_dir, docs))
    return scored.select("doc_id", held_out_fold().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))

"""Search for benchmark items in a corpus, with a few edits allowed.

An item of m bytes counts as leaked when some stretch of a document can be
turned into it with at most `edit_rate` * m insertions, deletions and
replacements. Every edit destroys at most q of an item's overlapping q-grams,
so a match with k edits keeps at least m + 1 - q * (k + 1) of them, and they
all lie within k diagonals (position in the document minus position in the
item). The search therefore

1. finds the document's q-grams that occur in any item,
2. counts them by item in diagonal bands that overlap by the edit budget,
3. keeps the bands that reach the bound, and
4. aligns item and document there, in the band only.

Items shorter than a q-gram allow no edits; they are found where they stand as
words of their own.

Texts are compared with A-Z lower-cased and each white-space byte as a space.
"""

from __future__ import annotations

import dataclasses
import re
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from linkrank.llm.common import load, small_steps, text_column
from linkrank.llm.words import LOWER, SPACE, raw_bytes

GRAM = 10
EDIT_RATE = 0.08
BAND = 64
TABLE_BITS = 21
# Shared grams that are counted at a time.
STEP_GRAMS = 5_000_000

# Bytes of items that one pass over the documents looks for; more items take more passes.
ITEM_BYTES = 16_000_000

FOLDED = np.where(SPACE, ord(" "), LOWER).astype(np.uint8)


def grams(data: np.ndarray) -> np.ndarray:
    """The GRAM bytes from each position on, as one number (the last positions run into zeros)."""
    padded = np.concatenate([data, np.zeros(GRAM, np.uint8)])
    # Overlapping views of the same bytes: eight and then two from each position on.
    eight = np.ndarray(len(data), "<u8", padded, 0, (1,))
    two = np.ndarray(len(data), "<u2", padded, 8, (1,))
    return eight * np.uint64(0x9E3779B97F4A7C15) + two * np.uint64(0xC2B2AE3D27D4EB4F)


@dataclasses.dataclass
class ItemIndex:
    """Items (folded bytes) with the places of each of their q-grams."""

    ids: list
    texts: list[bytes]
    budget: np.ndarray
    bound: np.ndarray
    seen: np.ndarray  # by hash: may the gram occur at all
    keys: np.ndarray
    first: np.ndarray
    item: np.ndarray
    at: np.ndarray
    short: dict[bytes, list]  # ids of items that are shorter than a gram


def build_index(items: list[tuple], edit_rate: float = EDIT_RATE) -> ItemIndex | None:
    """An index of (id, text) items, or None without any.

    The edit budget of a short item is lowered until the bound asks for a q-gram at least.
    """
    folded = [(i, FOLDED[np.frombuffer((t or "").encode(), np.uint8)].tobytes()) for i, t in items]
    short = {}
    for i, t in folded:
        if t.strip() and len(t) < GRAM:
            short.setdefault(t, []).append(i)
    folded = [(i, t) for i, t in folded if len(t) >= GRAM]
    if not folded:
        none = np.zeros(0, np.int64)
        return ItemIndex([], [], none, none, none, none, none, none, none, short) if short else None
    size = np.array([len(t) for _, t in folded])
    budget = np.minimum((edit_rate * size).astype(int), size // GRAM - 1)
    parts = [grams(np.frombuffer(t, np.uint8))[:len(t) - GRAM + 1] for _, t in folded]
    key = np.concatenate(parts)
    item = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    at = np.concatenate([np.arange(len(p)) for p in parts])
    order = np.argsort(key, kind="stable")
    keys, first = np.unique(key[order], return_index=True)
    seen = np.zeros(1 << TABLE_BITS, bool)
    seen[keys >> np.uint64(64 - TABLE_BITS)] = True
    return ItemIndex([i for i, _ in folded], [t for _, t in folded], budget,
                     size + 1 - GRAM * (budget + 1), seen, keys, np.append(first, len(key)), item[order], at[order], short)


def candidates(index: ItemIndex, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(item, band) pairs whose shared q-grams reach the item's bound; band b starts at b * BAND."""
    key = grams(data)
    spot = np.flatnonzero(index.seen[key >> np.uint64(64 - TABLE_BITS)])
    entry = np.minimum(np.searchsorted(index.keys, key[spot]), len(index.keys) - 1)
    real = index.keys[entry] == key[spot]
    spot, entry = spot[real], entry[real]
    counts = index.first[entry + 1] - index.first[entry]
    width = BAND * (1 + int(index.budget.max()) // BAND)
    # Near the start of the data diagonals are negative, down to an item's length.
    before = 1 + max(map(len, index.texts)) // width + 1
    bands, longest = len(data) // width + before + 2, int(index.at.max()) + 1
    shared = [np.zeros(0, np.int64)]
    # Repetitive text hits one place of an item many times, which a match does once.
    for part in np.split(np.arange(len(spot)), np.flatnonzero(np.diff(np.cumsum(counts) // STEP_GRAMS)) + 1):
        times = counts[part]
        place = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times - index.first[entry[part]], times)
        item, at = index.item[place], index.at[place]
        diagonal = np.repeat(spot[part], times) - at
        cell = item * bands + diagonal // width + before
        overlap = diagonal % width <= index.budget[item]
        shared.append(np.unique(np.concatenate([cell * longest + at, (cell[overlap] - 1) * longest + at[overlap]])))
    found, count = np.unique(np.unique(np.concatenate(shared)) // longest, return_counts=True)
    found = found[count >= index.bound[found // bands]]
    return found // bands, (found % bands - before) * width


def align(item: bytes, text: bytes, budget: int) -> tuple[int, int, int] | None:
    """(edits, start, end) of the stretch of `text` closest to `item`, or None beyond the budget.

    Of equally close stretches the leftmost end wins, then the latest start.
    Only diagonals that a match within the budget can touch are filled.
    """
    n, m = len(text), len(item)
    outside = np.full(budget, 256, np.int64)
    target = np.concatenate([outside, np.frombuffer(text, np.uint8), np.full(3 * budget + m + 1, 256)])
    diagonal = np.arange(-budget, max(0, n - m) + 2 * budget + 1)
    # Cost and start in one number: the smallest cost, then the latest start.
    scale = n + 1
    steps = scale * np.arange(len(diagonal))
    row = np.where((diagonal >= 0) & (diagonal <= n), n - diagonal, scale * (m + n))
    for i, byte in enumerate(item):
        new = row + scale * (target[i:i + len(row)] != byte)
        new[:-1] = np.minimum(new[:-1], row[1:] + scale)
        row = np.minimum.accumulate(new - steps) + steps
    row = np.where((diagonal + m >= 0) & (diagonal + m <= n), row, scale * (m + n))
    best = int(np.argmin(row // scale))
    cost, start = int(row[best] // scale), int(n - row[best] % scale)
    return (cost, start, int(diagonal[best]) + m) if cost <= budget else None


def places(text: bytes, whole: bytes, first: int, last: int) -> Iterator[int]:
    """Where `text` stands in whole[first:last], from left to right without overlaps."""
    at = whole.find(text, first, last)
    while at >= 0:
        yield at
        at = whole.find(text, at + len(text), last)


def short_places(short: dict[bytes, list], whole: bytes) -> Iterator[tuple[int, bytes]]:
    """(start, item) of short items between bytes that are no letters or digits."""
    for item in short:
        for match in re.finditer(rb"(?<![0-9a-z\x80-\xff])" + re.escape(item) + rb"(?![0-9a-z\x80-\xff])", whole):
            yield match.start(), item


def search(index: ItemIndex, texts: pa.Array, short: bool = True) -> list[tuple[int, object, int, int, int]]:
    """(text, item id, start, end, edits) of all leaks, in bytes.

    Where finds of one item overlap, that with the fewest edits counts, then the first.
    """
    data, offsets = raw_bytes(texts)
    data = FOLDED[data]
    whole = data.tobytes()
    out = []
    for at, item in short_places(index.short, whole) if short else ():
        doc = int(np.searchsorted(offsets, at, side="right")) - 1
        if at + len(item) <= offsets[doc + 1]:
            first = int(offsets[doc])
            out += [(doc, i, at - first, at - first + len(item), 0) for i in index.short[item]]
    if not index.texts:
        return out
    width = BAND * (1 + int(index.budget.max()) // BAND)
    exact: dict[tuple[int, int], list[int]] = {}
    edited: dict[tuple[int, int], set[tuple[int, int, int]]] = {}
    for item, low in zip(*candidates(index, data), strict=True):
        text, budget = index.texts[item], int(index.budget[item])
        a, b = max(0, low - budget), min(len(data), low + width + len(text) + 2 * budget)
        # The region may span several texts; each is aligned on its own.
        doc = int(np.searchsorted(offsets, a, side="right")) - 1
        while doc < len(offsets) - 1 and offsets[doc] < b:
            first, last = int(offsets[doc]), int(offsets[doc + 1])
            start, end = max(a, first), min(b, last)
            if (doc, item) not in exact:
                exact[doc, item] = list(places(text, whole, first, last))
            # What exact matches leave of the region may hold further ones with edits.
            starts, parts = exact[doc, item], []
            for at in starts[bisect_right(starts, start - len(text)):]:
                if at >= end:
                    break
                parts.append((start, at))
                start = at + len(text)
            parts.append((start, end))
            while parts:
                start, end = parts.pop()
                if end - start >= len(text) - budget and (hit := align(text, whole[start:end], budget)):
                    edited.setdefault((doc, item), set()).add((hit[0], start + hit[1], start + hit[2]))
                    parts += [(start, start + hit[1]), (start + hit[2], end)]
            doc += 1
    for (doc, item), starts in exact.items():
        first, size = int(offsets[doc]), len(index.texts[item])
        spans = [(0, at, at + size) for at in starts]
        for hit in sorted(edited.get((doc, item), ())):
            if all(hit[2] <= a or b <= hit[1] for cost, a, b in spans if cost):
                spans.append(hit)
        out += [(doc, index.ids[item], start - first, end - first, cost) for cost, start, end in spans]
    return sorted(out, key=lambda h: (h[0], h[2], h[3], str(h[1])))


def item_blocks(benchmark: DataFrame, item_bytes: int = ITEM_BYTES) -> Iterator[list[tuple]]:
    """The items (item_id, text) in blocks of bounded size, one block at a time."""
    block, size = [], 0
    for item, text in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        if block and size + len(text) > item_bytes:
            yield block
            block, size = [], 0
        block.append((item, text))
        size += len(text)
    if block:
        yield block


def find_leaks(docs: DataFrame, benchmark: DataFrame, edit_rate: float = EDIT_RATE) -> DataFrame:
    """(doc_id, item_id, start, length, edits): where `docs` (doc_id, text) hold items of `benchmark`.

    `start` and `length` are in code points. Null and empty texts and items
    match nothing; items of equal text are all reported.
    """
    spark = docs.sparkSession
    types = [f"{n} {d.schema[n].dataType.simpleString()}" for n, d in (("doc_id", docs), ("item_id", benchmark))]
    schema = ", ".join([*types, "start bigint", "length bigint", "edits bigint"])
    out = None
    for block in item_blocks(benchmark):
        index = spark.sparkContext.broadcast(build_index(block, edit_rate))

        def leaks(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in small_steps(batches, "text") if index.value else ():
                texts = text_column(batch, "text")
                hits = search(index.value, texts)
                if hits:
                    points = [texts[t].as_py().encode() for t, *_ in hits]
                    count = lambda raw: len(raw.decode(errors="ignore"))
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0).take(pa.array([h[0] for h in hits])).cast(batch.schema.types[0]),
                        pa.array([h[1] for h in hits]),
                        pa.array([count(p[:h[2]]) for p, h in zip(points, hits, strict=True)]),
                        pa.array([count(p[h[2]:h[3]]) for p, h in zip(points, hits, strict=True)]),
                        pa.array([h[4] for h in hits]),
                    ], ["doc_id", "item_id", "start", "length", "edits"])

        part = docs.select("doc_id", "text").mapInArrow(leaks, schema)
        out = part if out is None else out.unionByName(part)
    return out if out is not None else spark.createDataFrame([], schema)


def drop_leaked(docs: DataFrame, benchmark: DataFrame, edit_rate: float = EDIT_RATE) -> DataFrame:
    """The rows of `docs` whose text holds no item of `benchmark`, unchanged.

    Items shorter than a q-gram don't count here: any clean text may hold them.
    """
    for block in item_blocks(benchmark):
        index = docs.sparkSession.sparkContext.broadcast(build_index(block, edit_rate))

        def clean(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in small_steps(batches, "text"):
                leaked = {h[0] for h in search(index.value, text_column(batch, "text"), short=False)} if index.value else ()
                yield batch.filter(pa.array([i not in leaked for i in range(batch.num_rows)]))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def leaked_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its place and number of edits."""
    return find_leaks(load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark"))

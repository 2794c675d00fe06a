"""Blocks: neighbouring documents that share one dictionary.

Corpus-wide statistics of a text's smallest parts (n-grams, token pairs) would
cost a shuffled row for every occurrence. A block of documents names each
distinct part once, so only distinct parts travel, packed into a few rows, and
the answer for a block comes back in the order in which it asked.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext

from linkrank.llm.common import STEP_BYTES, small_steps

# Bytes of text in one block; a longer single text is a block of its own.
BLOCK_BYTES = 12_000_000


def text_blocks(batches: Iterable[pa.RecordBatch], text_col: str,
                block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """(block number, its rows in small steps); numbers are unique over all tasks.

    The steps of a block must be read before the next block is asked for.
    """
    steps = small_steps(batches, text_col, min(STEP_BYTES, block_bytes))
    number = TaskContext.get().partitionId() << 32
    step = next(steps, None)

    def rows() -> Iterator[pa.RecordBatch]:
        nonlocal step
        size = 0
        while step is not None and size < block_bytes:
            size += step.column(step.schema.get_field_index(text_col)).nbytes
            yield step
            step = next(steps, None)

    while step is not None:
        yield number, rows()
        number += 1


def packed(values: np.ndarray) -> bytes:
    """Whole numbers, compressed: equal bytes of all values lie together."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes, dtype: type) -> np.ndarray:
    """What `packed` was given."""
    count, width = int.from_bytes(data[:8], "little"), np.dtype(dtype).itemsize
    planes = pa.decompress(data[8:], count * width, "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(width, count).T).view(dtype).reshape(count)


def packed_sorted(values: np.ndarray) -> bytes:
    """Ascending unsigned 64-bit numbers, stored as their steps."""
    return packed(np.diff(values, prepend=np.uint64(0)))


def unpacked_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data, np.uint64), dtype=np.uint64)

"""Steps that the corpus operators share: tables, stored results, batches."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterable, Iterator
from itertools import filterfalse

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.sources.storage import new_output_dir
from linkrank.sources.tables import table_path

# Bytes of text that one numpy step works on; a longer single text is still taken whole.
STEP_BYTES = 2_000_000

# Rows up to which a narrow side table (a few numbers a row) is broadcast.
BROADCAST_ROWS = 1_000_000


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """`df` written once below the shared work folder and read back.

    Later steps read the stored rows, so they neither repeat the work nor
    depend on the executors that did it.
    """
    path = new_output_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, base: str) -> str:
    """`base`, lengthened until no column of `df` has that name in any case."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def row_key(id_col: str, text_col: str) -> list:
    """Columns (row_id, row_text) that tell rows apart by id and text.

    Rows that agree in both are repeats of each other: whatever an operator
    decides from the text holds for all of them.
    """
    return [F.col(id_col).alias("row_id"), F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("row_text")]


def text_column(batch: pa.RecordBatch, name: str) -> pa.Array:
    """The column as plain strings, null read as empty."""
    column = batch.column(batch.schema.get_field_index(name))
    return pc.fill_null(column.cast(pa.string()), "")


def small_steps(batches: Iterable[pa.RecordBatch], text_col: str,
                step_bytes: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of at most `step_bytes` of text (or one row)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(batch.schema.get_field_index(text_col))), 0)
        first, total = 0, 0
        for i, size in enumerate(sizes.to_pylist()):
            if total and total + size > step_bytes:
                yield batch.slice(first, i - first)
                first, total = i, 0
            total += size
        if batch.num_rows > first:
            yield batch.slice(first)


def worker_cache(name: str, build: Callable[[], object]) -> object:
    """An object that a Python worker keeps from task to task.

    It lives in `sys.modules` because functions sent to a worker get fresh
    module globals with every task.
    """
    kept = sys.modules.setdefault("linkrank_worker_cache", types.ModuleType("linkrank_worker_cache"))
    if not hasattr(kept, name):
        setattr(kept, name, build())
    return getattr(kept, name)


class RecentlyUsed(dict):
    """Values by key, of which a worker keeps those asked for lately.

    `prepare` makes sure that all of some keys are there. Once more than
    `limit` keys are held, it sets them aside; those asked for again return,
    and the others go the next time.
    """

    def __init__(self, limit: int):
        super().__init__()
        self.limit, self.aside = limit, {}

    def prepare(self, keys: Iterable, build: Callable[[list], Iterable]) -> None:
        if len(self) > self.limit:
            self.aside = dict(self)
            self.clear()
        missing = []
        for key in set(filterfalse(self.__contains__, keys)):
            if key in self.aside:
                self[key] = self.aside[key]
            else:
                missing.append(key)
        if missing:
            self.update(zip(missing, build(missing), strict=True))

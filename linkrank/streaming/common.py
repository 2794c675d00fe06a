"""Shared pieces of the streaming jobs: sources, versioned tables and runs.

Stored results are versioned: after micro-batch b a job writes its table to
`<table>/v=<b>-<attempt>` (b zero-padded) and the newest complete version (one
with Spark's success marker) is the current table. Jobs whose results add up
store only what each batch adds, and sum the versions when they are read, so a
batch costs as much as its own rows. A batch that is replayed
after a failure keeps the version it completed before, or writes a fresh
attempt when none completed, so results are exactly-once together with the
stream's checkpoint. Nothing is ever deleted or overwritten: an attempt that
failed half-way stays where it is and is never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

VERSION_DIGITS = 12


def table_stream(spark: SparkSession, folder: str, name: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streams Parquet files of table `name` landing in `folder`.

    Files named `<name>.parquet` (or any file inside a `<name>.parquet` folder)
    are picked up as they land; each file is read once.
    """
    reader: DataStreamReader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = f"{folder.rstrip('/')}/{name}.parquet"
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark._jsc.hadoopConfiguration())


def _is_dir(spark: SparkSession, path: str) -> bool:
    jpath, fs = _fs(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def complete_versions(spark: SparkSession, table: str) -> dict[int, str]:
    """Batch id -> folder of every complete version of `table`."""
    jpath, fs = _fs(spark, table)
    if not fs.exists(jpath):
        return {}
    found: dict[int, str] = {}
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        batch = name[2:].split("-", 1)[0]
        if name.startswith("v=") and batch.isdigit() and fs.exists(
            spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        ):
            found.setdefault(int(batch), f"{table}/{name}")
    return found


def write_version(df: DataFrame, table: str, batch_id: int) -> str:
    """Writes `df` as version `batch_id` of `table`, once.

    A version that completed before is kept as it is; otherwise the batch is
    written to a new attempt folder.
    """
    spark = df.sparkSession
    done = complete_versions(spark, table).get(batch_id)
    if done is not None:
        return done
    path = f"{table}/v={batch_id:0{VERSION_DIGITS}d}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path)
    return path


def latest_version(spark: SparkSession, table: str) -> str | None:
    """The newest complete version of `table`, or None before the first one."""
    versions = complete_versions(spark, table)
    return versions[max(versions)] if versions else None


def read_versions(spark: SparkSession, table: str, schema: StructType, upto: int | None = None) -> DataFrame:
    """The rows of every complete version of `table` (up to batch `upto`), together.

    For tables that hold one batch's rows per version (appended input).
    """
    paths = [p for b, p in sorted(complete_versions(spark, table).items()) if upto is None or b <= upto]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def read_latest(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The current version of `table`, or an empty table with `schema`."""
    path = latest_version(spark, table)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def sum_batches(stream: DataFrame, out_dir: str, schema: str,
                summary: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """`summary` of every batch of `stream`, together; each batch is stored once, on its own.

    No state is kept between batches: whoever reads the rows adds up those of
    equal keys. `schema` describes what `summary` returns.
    """
    table = f"{out_dir}/batches"
    run_until_caught_up(stream, f"{out_dir}/checkpoint", "append",
                        lambda batch, batch_id: write_version(summary(batch), table, batch_id))
    return read_versions(stream.sparkSession, table, StructType.fromDDL(schema))


def run_until_caught_up(stream: DataFrame, checkpoint: str, output_mode: str,
                        on_batch: Callable[[DataFrame, int], None]) -> None:
    """Processes everything that has landed, in micro-batches, then stops.

    The checkpoint records which files and state each finished batch covered,
    so a later run (or a restart after a failure) continues exactly where the
    last one stopped.
    """
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(on_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming job failed: {query.exception()}")


"""Writers for the tables and text files that jobs produce.

Every writer refuses to replace an existing path (`errorifexists`), so a job
never overwrites its input or an earlier result. Spark's file commit protocol
publishes files only when the whole job succeeds, so a failed write leaves no
partial result behind a success marker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.ordering import ranking_order, shortest_text


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Writes `df` as a new Parquet table at `path` and returns the path."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def stored_partitions(spark, path: str, column: str) -> list[str]:
    """Values of `column` that already have a `column=<value>` folder at `path`.

    Lists folder names only (one entry per stored partition); no data is read.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    prefix = f"{column}="
    names = [status.getPath().getName() for status in fs.listStatus(root) if status.isDirectory()]
    return [n[len(prefix):] for n in names if n.startswith(prefix)]


def append_partitions(df: DataFrame, path: str, column: str) -> str:
    """Adds the partitions of `df` by `column` to the table at `path`.

    Partitions already stored at `path` are never replaced or added to: when
    `df` holds any of them, nothing is written and a ValueError is raised.
    Other stored partitions stay untouched, and a new path becomes a new table.
    """
    spark = df.sparkSession
    stored = stored_partitions(spark, path, column)
    if stored:
        existing = spark.createDataFrame([(v,) for v in stored], f"{column} string")
        clash = (
            df.select(F.col(column).cast("string").alias(column))
            .join(existing, column, "left_semi")
            .limit(1)
            .collect()
        )
        if clash:
            raise ValueError(f"{path} already holds {column}={clash[0][0]}; not replacing it")
    df.write.mode("append").partitionBy(column).parquet(path)
    return path


def ranking_lines(ranking: DataFrame, rank: str = "rank", title: str = "title") -> DataFrame:
    """The text form of a ranking row: title<TAB>rank, rank as the shortest decimal."""
    return F.concat_ws("\t", F.col(title), shortest_text(F.col(rank))).alias("value")


def write_ranking_text(ranking: DataFrame, path: str) -> str:
    """Writes a ranking as title<TAB>rank lines, rank descending then title, no header.

    `ranking` has the columns title, rank and tie_rank. The global sort range-partitions the rows, so part files are themselves in
    order: reading them by name gives the ranking from first to last line.
    """
    ordered = ranking.orderBy(*ranking_order()).select(ranking_lines(ranking))
    ordered.write.mode("errorifexists").text(path)
    return path


def write_run_rankings_text(positioned: DataFrame, path: str) -> str:
    """Writes one text ranking per run (a `run_id=<id>` folder each).

    `positioned` holds run_id, position, title and rank. Rows are range-sorted by
    run and position, so each run's part files are in position order.
    """
    ordered = positioned.repartitionByRange("run_id", "position").sortWithinPartitions(
        "run_id", "position"
    )
    out = ordered.select("run_id", ranking_lines(positioned))
    out.write.mode("errorifexists").partitionBy("run_id").text(path)
    return path

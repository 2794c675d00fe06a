"""Shared steps of the jobs: loading the input tables and storing results.

Jobs take the folder that holds the input tables and write their own results
below `sources.storage.work_root`, each run in a fresh folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.sources.sinks import write_table
from linkrank.sources.storage import new_output_dir
from linkrank.sources.tables import (
    CORPUS_TABLE,
    GRAPH_TABLE,
    LISTING_TABLE,
    NAMESPACE_TABLE,
    REVISION_TABLE,
    read_corpus_table,
    read_graph_table,
    read_listing_table,
    read_namespace_table,
    read_revision_table,
    table_path,
)


def load_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_corpus_table(spark, table_path(tables_dir, CORPUS_TABLE))


def load_saved_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_graph_table(spark, table_path(tables_dir, GRAPH_TABLE))


def load_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_listing_table(spark, table_path(tables_dir, LISTING_TABLE))


def load_namespaces(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_namespace_table(spark, table_path(tables_dir, NAMESPACE_TABLE))


def load_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_revision_table(spark, table_path(tables_dir, REVISION_TABLE))


def output_dir(spark: SparkSession, purpose: str, out_dir: str | None) -> str:
    """The caller's folder when given, else a fresh one below the work root."""
    return out_dir or new_output_dir(spark, purpose)


def store(df: DataFrame, path: str, partition_by: list[str] | None = None,
          schema=None) -> DataFrame:
    """Writes `df` as a new table and returns the table as read back."""
    write_table(df, path, partition_by)
    reader = df.sparkSession.read
    if schema is not None:
        reader = reader.schema(schema)
    stored = reader.parquet(path)
    columns = df.columns
    return stored.select(*columns)

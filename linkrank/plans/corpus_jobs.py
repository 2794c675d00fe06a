"""Jobs over the landed dump lines: reading, merging, extraction and checks.

Each job takes the session and the folder of input tables and returns the
result as a DataFrame. Jobs that keep a table write it into a fresh output
folder and return what reads back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.operators import corpus as C
from linkrank.operators.manifest import manifest_check
from linkrank.plans.common import load_corpus, load_listing, output_dir, store
from linkrank.sources.tables import CORPUS_SCHEMA


def read_corpus_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dump line (source_file, line_no, line), a null line read as ''."""
    return C.as_corpus(load_corpus(spark, tables_dir))


def upsert_corpus(spark: SparkSession, lines: DataFrame, table_dir: str) -> DataFrame:
    """Merges `lines` into the corpus table at `table_dir`, keyed by file and line.

    Only keys the table does not hold yet are appended, so merging the same
    lines again, in any order or in several batches, leaves the table as it
    is. Each append is one atomic Spark write.
    """
    merged = C.merge_corpus_keys(lines)
    existing = _read_if_exists(spark, table_dir)
    fresh = merged if existing is None else merged.join(
        existing.select("source_file", "line_no"), ["source_file", "line_no"], "left_anti"
    )
    fresh.select("source_file", "line_no", "line").write.mode("append").parquet(table_dir)
    return spark.read.schema(CORPUS_SCHEMA).parquet(table_dir)


def _read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return None
    return spark.read.schema(CORPUS_SCHEMA).parquet(path)


def upsert_corpus_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per (source_file, line_no) of the dump, merged into a corpus table."""
    table_dir = output_dir(spark, "corpus", out_dir)
    return upsert_corpus(spark, load_corpus(spark, tables_dir), table_dir)


def nonempty_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.nonempty_lines(load_corpus(spark, tables_dir))


def count_documents_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """N, stored as a one-row table for the graph job."""
    counted = C.count_documents(load_corpus(spark, tables_dir))
    return store(counted, output_dir(spark, "document-count", out_dir))


def extract_titles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.extract_titles(load_corpus(spark, tables_dir))


def extract_bodies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.extract_bodies(load_corpus(spark, tables_dir))


def extract_links_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.extract_links(load_corpus(spark, tables_dir))


def corpus_rejects_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lines without a page, with the reason, stored as a quarantine table."""
    rejects = C.corpus_rejects(load_corpus(spark, tables_dir))
    return store(rejects, output_dir(spark, "quarantine", out_dir))


def ignored_links_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.ignored_links(load_corpus(spark, tables_dir))


def lines_per_file_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.lines_per_file(load_corpus(spark, tables_dir))


def manifest_check_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The listing reconciled with the landed lines, stored as a table."""
    checked = manifest_check(load_listing(spark, tables_dir), load_corpus(spark, tables_dir))
    return store(checked, output_dir(spark, "manifest-check", out_dir))


"""Readers for the tables a ranking job receives, each with a declared schema.

No reader infers a schema: a file that does not fit fails loudly instead of
changing the meaning of a column. Parquet scans keep column pruning and filter
pushdown, so a job that needs two columns reads two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The landed dump: one row per line of a landed text file.
CORPUS_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# A stored link graph: one row per run and page, with its links and rank.
GRAPH_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("links", T.ArrayType(T.StringType())),
        T.StructField("rank", T.DoubleType()),
        T.StructField("iteration", T.IntegerType()),
    ]
)

# The listing of landed dump files.
LISTING_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("dump_name", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("line_count", T.LongType()),
        T.StructField("byte_count", T.LongType()),
    ]
)

# The wiki's namespace prefixes.
NAMESPACE_SCHEMA = T.StructType(
    [
        T.StructField("prefix", T.StringType()),
        T.StructField("ns_id", T.IntegerType()),
        T.StructField("canonical", T.StringType()),
        T.StructField("content", T.BooleanType()),
    ]
)

# When the revision on each dump line was saved.
REVISION_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("revision_id", T.LongType()),
        T.StructField("revised_at", T.TimestampType()),
    ]
)

CORPUS_TABLE = "wiki_lines"
GRAPH_TABLE = "saved_graph"
LISTING_TABLE = "dump_files"
NAMESPACE_TABLE = "namespaces"
REVISION_TABLE = "line_revisions"


def table_path(tables_dir: str, name: str) -> str:
    """Location of table `name` inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_corpus_table(spark: SparkSession, path: str) -> DataFrame:
    """Dump lines from a Parquet table (source_file, line_no, line)."""
    return spark.read.schema(CORPUS_SCHEMA).parquet(path)


def read_corpus_text(spark: SparkSession, path: str) -> DataFrame:
    """Dump lines from plain text files, one page per line, in the corpus schema.

    The read is splittable, so a large file spreads over many tasks. Text files
    carry no line numbers, so `line_no` is null; ranking does not need it.
    """
    raw = spark.read.text(path)
    return raw.select(
        F.col("_metadata.file_path").alias("source_file"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("value").alias("line"),
    )


def read_corpus_xml(spark: SparkSession, path: str) -> DataFrame:
    """Pages of published XML dumps, in the corpus schema with one page as one line.

    A page is the text from `<page>` to the next `</page>`, over as many text
    lines as it takes; each line break in it becomes a space. The opening tag
    separates records, so a large file (plain or bzip2) is read by many tasks,
    and a page cut off at the end of an incomplete file is left out. The markup
    is not parsed: pages may be malformed XML.
    """
    records = spark.read.option("lineSep", "<page>").text(path).where(F.contains("value", F.lit("</page>")))
    page = F.concat(F.lit("<page>"), F.substring_index("value", "</page>", 1), F.lit("</page>"))
    return records.select(
        F.col("_metadata.file_path").alias("source_file"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.regexp_replace(page, r"\r\n|\r|\n", " ").alias("line"),
    )


def read_graph_table(spark: SparkSession, path: str) -> DataFrame:
    """Stored graph runs (run_id, title, links, rank, iteration), rows as stored."""
    return spark.read.schema(GRAPH_SCHEMA).parquet(path)


def read_listing_table(spark: SparkSession, path: str) -> DataFrame:
    """The dump file listing (source_file, dump_name, landed_at, line_count, byte_count)."""
    return spark.read.schema(LISTING_SCHEMA).parquet(path)


def read_revision_table(spark: SparkSession, path: str) -> DataFrame:
    """Revision times of dump lines (source_file, line_no, revision_id, revised_at)."""
    return spark.read.schema(REVISION_SCHEMA).parquet(path)


def read_namespace_table(spark: SparkSession, path: str) -> DataFrame:
    """The namespace prefixes (prefix, ns_id, canonical, content)."""
    return spark.read.schema(NAMESPACE_SCHEMA).parquet(path)

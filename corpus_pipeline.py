"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept, as a table, and
returns those it keeps; the last returns the packed pieces. `run` stores the
result of every stage in the shared work folder, so a lost executor never
costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm import decontaminate, line_dedup, ngram_join, packing, quality_model
from linkrank.llm.common import load, stored


def drop_poor_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality model, trained on `labels`, scores 0.5 or more."""
    return quality_model.keep_good_texts(docs, quality_model.trained_model(spark, tables_dir, docs))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents without the lines that many share; `n_chars` follows the new text."""
    kept = line_dedup.drop_common_lines(docs).select(*[F.col(f"`{c}`") for c in docs.columns])
    return kept.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else kept


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of near duplicates, and all that have none."""
    return ngram_join.keep_one_of_each(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no item of `benchmark`."""
    return decontaminate.drop_leaked(docs, load(spark, tables_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", drop_poor_texts),
    ("line dedup", drop_shared_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_texts),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in order over the `documents` table."""
    docs = load(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs

"""Shared fixtures: one local Spark session and helpers to build small inputs."""

from __future__ import annotations

import os
import sys
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from linkrank.sources.tables import CORPUS_SCHEMA, GRAPH_SCHEMA


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .appName("linkrank-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


def corpus(spark: SparkSession, lines: list[str | None], source: str = "f") -> DataFrame:
    """Dump lines numbered 1.. in one source file."""
    rows = [(source, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, CORPUS_SCHEMA)


def graph_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, GRAPH_SCHEMA)

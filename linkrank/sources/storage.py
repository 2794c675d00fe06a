"""Where jobs keep what they write.

Jobs write their tables and text outputs below one shared folder. It comes from
the session: `spark.linkrank.workDir` when set, otherwise a `linkrank` folder
inside the cluster's checkpoint directory (`spark.checkpoint.dir`). Every run
takes a fresh sub-folder, so a job never overwrites or deletes earlier output.
Only a local-mode session without any checkpoint directory gets a temporary
folder of its own; on a cluster that is an error, because a machine-local
folder would not survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "spark.linkrank.workDir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint directory, set up on first use."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="linkrank-checkpoints-"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder (HDFS, S3, ...) for ranking jobs"
        )
    return sc.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """The folder below which jobs write their tables."""
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/linkrank"


def new_output_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing folder for one run of one job."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """`df` written once below the work folder and read back, for searches that go on from their last result.

    A checkpoint keeps the size that Spark guessed for its plan. Joins multiply
    these guesses, so a result that is joined with itself round after round has
    a guess whose digits double each time, until planning takes minutes. A
    table that is read back has its real size.
    """
    path = new_output_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Helpers that persist intermediate results to shared storage so they survive executor loss."""

import tempfile
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from undertone.sources.filesystem import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. ``spark.checkpoint.dir`` is required except in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if not sc.getCheckpointDir():
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="undertone-"))
    return configured_dir or sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared directory that is deleted when the application exits."""
    return Folder(spark, get_checkpoint_dir(spark)).make_temporary("undertone")


def materialize(rows: DataFrame) -> DataFrame:
    """Write a reliable checkpoint so that plans that reuse the DataFrame don't recompute it."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Checkpoint a DataFrame and compute an aggregate metric in the same pass.

    Retried tasks may double-count, so use this for min/max values and estimates, not sums.
    """
    observation = Observation()
    checkpointed_df = materialize(rows.observe(observation, metric.alias("value")))
    return checkpointed_df, observation.get["value"]


def scratch_table(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet to enable column pruning on wide rows.

    This also gives the planner accurate size statistics for choosing broadcast joins.
    """
    path = f"{scratch_folder(rows.sparkSession)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)

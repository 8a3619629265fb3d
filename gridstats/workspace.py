"""Checkpointing and scratch directories for intermediate results on shared cluster storage."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gridstats.sources.paths import SharedPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def is_local_mode(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_root(spark: SparkSession) -> str:
    """Return this application's directory under `spark.checkpoint.dir`.

    Local mode falls back to a temporary directory. The setting is required on a cluster, because
    a node's local disk is not accessible to other nodes and is lost if the node fails.
    """
    sc = spark.sparkContext
    if checkpoint_dir := sc.getCheckpointDir():
        return checkpoint_dir
    sc.setCheckpointDir(
        spark.conf.get(CHECKPOINT_SETTING, None) or _get_local_temp_dir(spark)
    )
    return sc.getCheckpointDir()


def _get_local_temp_dir(spark: SparkSession) -> str:
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="gridstats-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory on shared storage that is deleted when the application exits."""
    scratch_dir = SharedPath(
        spark, f"{get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"
    )
    scratch_dir.make_folder()
    scratch_dir.filesystem.deleteOnExit(scratch_dir.hadoop_path)
    return str(scratch_dir)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage so that it survives executor loss."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, *agg_exprs: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `df` and evaluate named SQL aggregates over it in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(df.observe(observation, *map(F.expr, agg_exprs)))
    return checkpointed_df, observation.get


def checkpoint_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint `df` and count its rows in the same pass."""
    checkpointed_df, metrics = checkpoint_with_metrics(df, "count(*) AS row_count")
    return checkpointed_df, metrics["row_count"]

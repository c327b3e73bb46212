"""Shared cluster storage for intermediate results, so that they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The session's folder under `spark.checkpoint.dir`.

    Only a single-machine session may leave that unset; it then gets a temporary folder, which is
    removed when the program ends.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if checkpoint_dir is None and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or _create_temp_folder())
    return sc.getCheckpointDir()


def _create_temp_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="orderlake-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def fresh_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame in the shared directory and truncate its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()

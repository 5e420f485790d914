"""Session-level settings the jobs read: shared folders for checkpoints and outputs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "marketlens.output.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Falls back to the SparkContext's checkpoint directory when only that was set.
    Raises when neither is configured: a machine-local folder is never chosen here.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Folder for report outputs: ``marketlens.output.dir`` or ``<checkpoint dir>/marketlens``."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    return (configured or checkpoint_root(spark) + "/marketlens").rstrip("/")


def fresh_dir(root: str, prefix: str) -> str:
    """A new, unique folder name under ``root`` (not created yet)."""
    return f"{root}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    Used where a reduced intermediate (one row per seller, product or buyer)
    feeds several branches of a plan: it is computed once instead of once per
    branch, its lineage is cut, and a lost executor rereads the files rather
    than recomputing the joins behind them. The files live in the checkpoint
    folder, whose retention the cluster manages.
    """
    spark = df.sparkSession
    path = fresh_dir(checkpoint_root(spark) + "/tables", name)
    df.write.parquet(path)
    return spark.read.parquet(path)

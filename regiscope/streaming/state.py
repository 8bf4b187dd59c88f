"""Outputs of `foreachBatch` functions, kept by batch id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

BATCH_COL = "batch"


def _all_snapshots(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.parquet(root)
    except AnalysisException:
        return None


def write_snapshot(df: DataFrame, root: str, batch_id: int) -> None:
    """Write (or rewrite, on replay) the snapshot of one batch."""
    df.write.mode("overwrite").parquet(f"{root}/{BATCH_COL}={batch_id}")


def all_batches(spark: SparkSession, root: str) -> DataFrame | None:
    """Every per-batch output written under `root`, with its batch id."""
    return _all_snapshots(spark, root)

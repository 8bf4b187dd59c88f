"""Keyed merge of changed rows into a table (insert new keys, overwrite matched ones)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiscope.operators.joins import broadcast_if_small


def upsert_by_key(target: DataFrame, changes: DataFrame, stamp: Column, key: str = "npi",
                  created_col: str = "created_at", updated_col: str = "updated_at") -> DataFrame:
    """The target after merging `changes` (at most one row per key) into it.

    A change whose key exists overwrites every column but the key and `created_col`, and
    sets `updated_col` to `stamp`; a new key is inserted with both audit columns set to
    `stamp` (evaluated on the change row).  Target rows without a change are kept as they
    are and nothing is deleted, so applying the same changes twice gives the same table.

    The changed keys are usually far fewer than the table: they are broadcast when their
    size allows, so the target is only scanned, never shuffled.  Otherwise the joins
    shuffle on the key and adaptive execution splits skewed partitions.
    """
    cols = target.columns
    change_keys = broadcast_if_small(changes.select(F.col(key).alias("_key")))
    on = F.col(key) == F.col("_key")
    kept = target.join(change_keys, on, "left_anti")
    matched = (target.join(change_keys, on, "left_semi")
               .select(F.col(key).alias("_old_key"), F.col(created_col).alias("_old_created")))
    stamped = changes.withColumn("_stamp", stamp)
    merged = (stamped.join(matched, F.col(key) == F.col("_old_key"), "left")
              .withColumn(created_col, F.coalesce(F.col("_old_created"), F.col("_stamp")))
              .withColumn(updated_col, F.col("_stamp"))
              .select(*cols))
    return kept.unionByName(merged)

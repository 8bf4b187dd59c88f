"""Track each weekly update file as its rows arrive: volume, providers, new providers, lateness.

Each batch writes its partial counts per file and its distinct (file, NPI) pairs under
its batch id; the report sums the partials and counts distinct pairs over all batches,
so it is exact across restarts and replays.  Late rows are counted, never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from regiscope.functions.codes import npi_key
from regiscope.operators.joins import broadcast_if_small
from regiscope.streaming.state import all_batches, write_snapshot

LATE_AFTER_DAYS = 14


def monitor_batch_writer(root: str, late_after_days: int = LATE_AFTER_DAYS):
    def write(batch: DataFrame, batch_id: int) -> None:
        late = F.col("ingested_at") > F.col("file_week_start") + F.make_dt_interval(
            F.lit(late_after_days))
        counts = batch.groupBy("source_file").agg(
            F.min("file_week_start").alias("file_week_start"),
            F.count(F.lit(1)).alias("rows"),
            F.count_if(late).alias("late_rows"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"))
        pairs = (batch.select("source_file", npi_key(F.col("npi")).alias("npi"))
                 .where(F.col("npi").isNotNull()).distinct())
        write_snapshot(counts, f"{root}/counts", batch_id)
        write_snapshot(pairs, f"{root}/pairs", batch_id)
    return write


def start_monitor_stream(updates: DataFrame, root: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    writer = (updates.writeStream.foreachBatch(monitor_batch_writer(root))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def arrival_report(spark: SparkSession, root: str, registry: DataFrame) -> DataFrame:
    """Per update file: rows, distinct providers, new providers, late rows, arrival span."""
    counts = all_batches(spark, f"{root}/counts")
    pairs = all_batches(spark, f"{root}/pairs")
    if counts is None:
        return spark.createDataFrame(
            [], "source_file string, file_week_start timestamp, rows bigint, providers bigint, "
                "new_providers bigint, late_rows bigint, first_ingested_at timestamp, "
                "last_ingested_at timestamp")
    totals = counts.groupBy("source_file").agg(
        F.min("file_week_start").alias("file_week_start"), F.sum("rows").alias("rows"),
        F.sum("late_rows").alias("late_rows"),
        F.min("first_ingested_at").alias("first_ingested_at"),
        F.max("last_ingested_at").alias("last_ingested_at"))
    distinct_pairs = pairs.select("source_file", "npi").distinct()
    seen = broadcast_if_small(distinct_pairs.select(F.col("npi").alias("_seen")).distinct())
    known = (registry.select(npi_key(F.col("npi")).alias("_known"))
             .join(seen, F.col("_known") == F.col("_seen"), "left_semi").distinct())
    providers = (distinct_pairs.join(known, F.col("npi") == F.col("_known"), "left")
                 .groupBy(F.col("source_file").alias("_file"))
                 .agg(F.count(F.lit(1)).alias("providers"),
                      F.count_if(F.col("_known").isNull()).alias("new_providers")))
    return (totals.join(providers, F.col("source_file") == F.col("_file"), "left")
            .select("source_file", "file_week_start", F.col("rows").cast("bigint"),
                    F.coalesce(F.col("providers"), F.lit(0)).alias("providers"),
                    F.coalesce(F.col("new_providers"), F.lit(0)).alias("new_providers"),
                    F.col("late_rows").cast("bigint"), "first_ingested_at", "last_ingested_at"))

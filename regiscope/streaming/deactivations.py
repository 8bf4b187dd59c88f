"""Flag deactivated providers continuously in the stored table as deactivation list rows arrive.

Every stored provider carries its latest list with the greatest deactivation date of that list, and the same
for reactivation.  The greater of two such (list, date) pairs is the same whatever the batch split, and a
later list replaces the dates of an earlier one.  No provider is ever removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from regiscope.operators.joins import broadcast_if_small
from regiscope.plans.deactivations import deactivation_rows, is_active
from regiscope.sinks.parts import PartedTable
from regiscope.streaming.updates import stream_name

STATUS = {"_deactivated": "deactivated_on", "_reactivated": "reactivated_on"}
_STATUS_TYPE = "struct<list_published: timestamp, day: date>"


def _flagged(rows: DataFrame) -> DataFrame:
    dates = {day: F.col(f"{status}.day") for status, day in STATUS.items()}
    return rows.withColumns(dates).withColumn("is_active", is_active())


def create_flagged_table(table: PartedTable, clean: DataFrame) -> None:
    """Store the clean table with no provider deactivated."""
    table.commit(_flagged(clean.withColumns({s: F.lit(None).cast(_STATUS_TYPE) for s in STATUS})))


def batch_status(batch: DataFrame) -> DataFrame:
    """(npi, and the greatest list and date of each kind) for a batch of list rows."""
    def latest(day: str) -> Column:
        return F.max(F.struct("list_published", day).cast(_STATUS_TYPE))

    return deactivation_rows(batch).where("npi is not null").groupBy("npi").agg(
        *(latest(day).alias(status) for status, day in STATUS.items()))


def merge_status(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """The stored rows with later lists applied; unknown NPIs add nothing."""
    new = changes.select(F.col("npi").alias("_npi"), *(F.col(s).alias(f"{s}_new") for s in STATUS))
    met = stored.join(broadcast_if_small(new), F.col("npi") == F.col("_npi"), "left")
    return _flagged(met.withColumns({s: F.greatest(s, f"{s}_new") for s in STATUS})).select(*stored.columns)


def start_deactivation_stream(rows: DataFrame, table: PartedTable, checkpoint: str,
                              available_now: bool = True) -> StreamingQuery:
    """Start flagging a table made by `create_flagged_table`; each batch is one commit, applied once."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        table.apply_batch(batch_status(batch), merge_status, stream_name(checkpoint), batch_id)

    writer = rows.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_flags(table: PartedTable) -> DataFrame:
    """Every provider with its deactivation dates and whether it is active."""
    return table.read().drop(*STATUS)

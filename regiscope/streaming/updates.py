"""Apply weekly update rows continuously to the stored clean table.

Every stored provider carries the order (week, last update date, arrival) of the update row that it was
last taken from.  A row arriving late from an older week therefore never replaces a newer
week's row, and the table is the same whatever the arrival order or the split into batches.  A provider's
audit time is the arrival time of its winning row (UTC wall-clock).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from regiscope.functions.dates import utc_wall_clock
from regiscope.operators.joins import broadcast_if_small
from regiscope.plans.clean import Lookups, clean_valid_rows
from regiscope.plans.updates import invalid_update_rows, pick_winners, valid_update_rows, winner_order
from regiscope.schemas import CLEAN_COLS
from regiscope.sinks.parts import PartedTable

ORDER = "_order"  # of the update row that a provider was last taken from
FIRST_LOAD = "_first_load"  # whether the provider was in the table before any update
_ORDER_TYPE = "struct<week: timestamp, updated: date, arrived: timestamp, tie: bigint>"


def stream_name(checkpoint: str) -> str:
    """A name for the stream that keeps its progress in `checkpoint`."""
    return hashlib.sha256(checkpoint.encode()).hexdigest()[:16]


def create_clean_table(table: PartedTable, clean: DataFrame) -> None:
    """Store the clean table that a stream starts from."""
    table.commit(clean.select(*CLEAN_COLS, F.lit(None).cast(_ORDER_TYPE).alias(ORDER),
                              F.lit(True).alias(FIRST_LOAD)))


def batch_changes(batch: DataFrame, lookups: Lookups) -> DataFrame:
    """The cleaned winning row of each provider in a batch, as it would be inserted."""
    rows = valid_update_rows(batch).withColumn(ORDER, winner_order().cast(_ORDER_TYPE))
    cleaned = clean_valid_rows(pick_winners(rows), lookups, carry=("ingested_at", ORDER))
    arrived = utc_wall_clock(F.col("ingested_at"))
    return cleaned.withColumns({"created_at": arrived, "updated_at": arrived}).select(
        *CLEAN_COLS, ORDER, F.lit(False).alias(FIRST_LOAD))


def merge_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """The stored rows after each change that is newer than the row it meets.

    Only the keys of the changes are broadcast, so whole rows are shuffled for changed providers alone.
    """
    columns = stored.columns
    keys = broadcast_if_small(changes.select(F.col("npi").alias("_npi")))
    same = F.col("npi") == F.col("_npi")
    old = stored.join(keys, same, "left_semi").select(F.col("npi").alias("_npi"), F.struct(*columns).alias("_old"))
    met = changes.join(old, same, "left")
    newer = F.col(f"_old.{ORDER}").isNull() | (F.col(ORDER) > F.col(f"_old.{ORDER}"))
    taken = {FIRST_LOAD: F.coalesce(f"_old.{FIRST_LOAD}", FIRST_LOAD),
             "created_at": F.when(F.col(f"_old.{FIRST_LOAD}"), F.col("_old.created_at")).otherwise(F.col("created_at"))}
    merged = met.select(*(F.when(newer, taken.get(c, F.col(c))).otherwise(F.col(f"_old.{c}")).alias(c)
                          for c in columns))
    return stored.join(keys, same, "left_anti").unionByName(merged)


def start_update_stream(updates: DataFrame, table: PartedTable, lookups: Lookups, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Start merging a streaming DataFrame of update rows into a table made by `create_clean_table`.

    Each batch is one commit, with its invalid rows and the rule each breaks beside it
    (`table.rejected()`).  A stopped stream goes on from its checkpoint, and a batch that was committed
    before the stop is not applied again.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        table.apply_batch(batch_changes(batch, lookups), merge_changes, stream_name(checkpoint), batch_id,
                          invalid_update_rows(batch))

    writer = updates.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_clean_table(table: PartedTable) -> DataFrame:
    return table.read().select(*CLEAN_COLS)

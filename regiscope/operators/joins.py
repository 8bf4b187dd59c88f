"""Join helpers that broadcast a side only behind a check of its size."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count broadcast to every executor; above it joins shuffle both sides.
# Override per session with the setting below.
DEFAULT_BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_ROWS_SETTING = "regiscope.broadcast.maxRows"


def broadcast_limit(df: DataFrame) -> int:
    value = df.sparkSession.conf.get(BROADCAST_MAX_ROWS_SETTING, None)
    return int(value) if value else DEFAULT_BROADCAST_MAX_ROWS


def broadcast_if_small(df: DataFrame, max_rows: int | None = None,
                       persist: bool = False) -> DataFrame:
    """Mark `df` for broadcast when it has at most `max_rows` rows, else return it as is.

    The size check counts at most max_rows + 1 rows, so a large side is not scanned to
    the end.  With `persist`, a side that passes is kept for the join that follows, which
    saves recomputing an expensive derivation; a side that fails is released.
    """
    limit = broadcast_limit(df) if max_rows is None else max_rows
    if persist:
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
    small = df.limit(limit + 1).count() <= limit
    if small:
        return F.broadcast(df)
    if persist:
        df.unpersist()
    return df

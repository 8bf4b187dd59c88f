"""Keeps texts out of a join by doc_id when the other side cannot have them.

The ids of the other side are hashed to a fixed number of slots.  That table never exceeds
`SLOTS` rows however many ids there are, so it can be broadcast, and only documents in a taken slot
are shuffled for the exact join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 20


def split_by_ids(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of `docs` whose doc_id may be in `ids`, and rows whose doc_id is certainly not.

    `ids` is read for each use, so it should be a stored table.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS))
    taken = F.broadcast(ids.select(slot.alias("taken_slot")).distinct())
    same = slot == taken["taken_slot"]
    return docs.join(taken, same, "left_semi"), docs.join(taken, same, "left_anti")


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """`docs` without the rows whose doc_id is in `ids`."""
    maybe, never = split_by_ids(docs, ids)
    return never.union(maybe.join(ids.hint("merge"), "doc_id", "left_anti").select(docs.columns))

"""Exact duplicates by full digests, looked up in a minimal perfect hash table.

The table of earlier texts is dealt into buckets of a few hundred digests.  Each bucket has exactly one
slot per digest, which holds the digest, the document that stands for its text and the number of
copies.  The digests of a bucket fall into cells of about four; a number per cell, its step, is chosen so
that all digests of the bucket land in slots of their own.  A lookup computes the one slot
a digest could have and compares all its bytes, so texts that the table does not know are
told apart with certainty; these are grouped among themselves.

Only digests are shuffled, never texts, and a text with any number of copies has one slot.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiscope.workspace import new_run_dir

BUCKET_DIGESTS = 512  # on average
CELL_DIGESTS = 4
PRIME = 2**31 - 1
TRIES = 512  # steps tried at once
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_digest(text: Column) -> Column:
    """SHA-256 of a text with A-Z lower-cased; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.length(text)
    same_case = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))
    return F.unhex(F.sha2(same_case.cast("binary"), 256))


def _keys(buckets: int) -> dict[str, Column]:
    """Bucket of a digest, and the numbers that choose its cell and slot there."""
    first, second = F.xxhash64("digest"), F.xxhash64("digest", F.lit(1))
    return {"bucket": F.pmod(first, F.lit(buckets)),
            "spread": F.shiftrightunsigned(first, 32),
            "base": F.shiftrightunsigned(second, 33) % PRIME,
            "stride": F.pmod(second, F.lit(PRIME - 1)) + 1}


def place(spread: np.ndarray, base: np.ndarray, stride: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Steps of the cells, and the slot of every key; (base, stride) must differ between keys."""
    count = len(base)
    cell = spread % -(-count // CELL_DIGESTS)
    sizes = np.bincount(cell, minlength=-(-count // CELL_DIGESTS))
    members = np.split(np.argsort(cell, kind="stable"), np.cumsum(sizes)[:-1])
    steps, slots, taken = np.zeros(len(sizes), np.int64), np.empty(count, np.int64), np.zeros(count, bool)
    for at in np.argsort(-sizes, kind="stable"):
        keys, first = members[at], 0
        if len(keys) == 1:  # the step that leads to the next free slot
            free = int(np.argmin(taken))
            steps[at] = (free - int(base[keys[0]])) * pow(int(stride[keys[0]]), -1, PRIME) % PRIME
            slots[keys], taken[free] = free, True
        while len(keys) > 1:
            tried = np.arange(first, first + TRIES)
            found = (base[keys, None] + tried * stride[keys, None]) % PRIME % count
            apart = (np.diff(np.sort(found, axis=0), axis=0) > 0).all(axis=0) & ~taken[found].any(axis=0)
            if apart.any():
                best = int(np.argmax(apart))
                steps[at], slots[keys] = first + best, found[:, best]
                taken[found[:, best]] = True
                break
            first += TRIES
    return steps, slots


def _bucket_row(rows: pd.DataFrame) -> pd.DataFrame:
    # Digests that agree in both numbers, if that ever happens, stay out and count as unknown texts.
    rows = rows.drop_duplicates(["base", "stride"])
    steps, slots = place(*(rows[c].to_numpy() for c in ("spread", "base", "stride")))
    rows = rows.iloc[np.argsort(slots)]
    return pd.DataFrame({"buckets": rows["buckets"].iloc[:1].to_numpy(), "bucket": rows["bucket"].iloc[0],
                         "steps": [steps], "digests": [rows["digest"].tolist()],
                         "winners": [rows["winner"].to_numpy()], "copies": [rows["copies"].to_numpy()]})


def digest_index(texts: DataFrame) -> DataFrame:
    """A minimal perfect hash table of distinct digests (digest, winner, copies), one row a bucket."""
    buckets = -(-texts.count() // BUCKET_DIGESTS) or 1
    rows = texts.withColumns({**_keys(buckets), "buckets": F.lit(buckets)}).groupBy("bucket").applyInPandas(
        _bucket_row, "buckets long, bucket long, steps array<long>, digests array<binary>,"
                     " winners array<long>, copies array<long>")
    slots = F.arrays_zip("digests", "winners", "copies")
    return rows.select("buckets", "bucket", "steps", slots.alias("slots"))


def _grouped(digests: DataFrame) -> DataFrame:
    return digests.groupBy("digest").agg(F.max("doc_id").alias("winner"), F.count("*").alias("copies"))


def look_up(digests: DataFrame, index: DataFrame) -> DataFrame:
    """(doc_id, digest) with the winner and copies that the index has for the text, null if unknown."""
    first = index.select("buckets").first()
    keyed = digests.withColumns(_keys(first["buckets"] if first else 1))
    cell = (F.col("spread") % F.size("steps")).cast("int")
    slot = (F.col("base") + F.get("steps", cell) * F.col("stride")) % PRIME % F.size("slots")
    # Both sides grow with the corpus; a merge join streams the documents of a bucket past its row.
    found = (keyed.join(index.drop("buckets").hint("merge"), "bucket", "left")
             .select("doc_id", "digest", F.get("slots", slot.cast("int")).alias("slot")))
    known = F.col("slot.digests") == F.col("digest")
    return found.select("doc_id", "digest", F.when(known, F.col("slot.winners")).alias("winner"),
                        F.when(known, F.col("slot.copies")).alias("copies"))


def exact_duplicates(docs: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Which document stays of each group with the same text, A-Z and a-z being alike.

    Without `earlier`, the index holds the texts that `docs` has more than once, and the largest doc_id of
    each stays.  With `earlier`, a stored `digest_index` of another corpus, no document whose text is
    known there stays; the others are grouped among themselves.

    Returns doc_id, keep_id (the document that stays), group_size, kept and text_sha256.  A null text is an
    empty one.  Rows without doc_id are left out.  Rows that repeat a doc_id are all judged and
    returned.  Other columns are not read.
    """
    spark = docs.sparkSession
    run_dir = new_run_dir(spark, "exact-duplicates")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{run_dir}/{name}")
        return spark.read.parquet(f"{run_dir}/{name}")

    rows = docs.where("doc_id is not null")
    digests = stored(rows.select("doc_id", text_digest(F.col("text")).alias("digest")), "digests")
    index = earlier
    if index is None:
        repeated = stored(_grouped(digests).where("copies > 1"), "repeated")
        index = stored(digest_index(repeated), "index")
    found = stored(look_up(digests, index), "found")
    unknown = found.where("winner is null").select("doc_id", "digest")
    grouped = unknown.join(_grouped(unknown).hint("merge"), "digest").select(found.columns)
    known = found.where("winner is not null")
    stays = F.col("doc_id") == F.col("winner")
    judged = (known.withColumn("kept", stays if earlier is None else F.lit(False))
              .union(grouped.withColumn("kept", stays)))
    return judged.select("doc_id", F.col("winner").alias("keep_id"), F.col("copies").alias("group_size"),
                         "kept", F.lower(F.hex("digest")).alias("text_sha256"))

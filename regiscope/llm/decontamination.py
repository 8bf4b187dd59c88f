"""Benchmark passages in training documents, found by winnowed word fingerprints.

Of every `WINDOW - GRAM + 1` consecutive word grams a text keeps the one of least hash, so two
texts that share `WINDOW` consecutive words also share a kept fingerprint.  Documents
and benchmark items are joined on these fingerprints, and every hit is extended to the left
and right word by word, which confirms the shared words themselves.

A bitmap of the benchmark's fingerprints, whose size is fixed, travels to the executors and
lets documents drop fingerprints that no benchmark item has before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiscope.llm.words import gram_hashes, hashes, letter_digit_words
from regiscope.workspace import new_run_dir

WINDOW = 10  # consecutive words that count as contamination
GRAM = 5
BITMAP_WORDS = 1 << 17  # 64-bit words of the bitmap, 1 MB in all

# size is the length of an item shorter than WINDOW, all of whose words are hashed, or -GRAM.
_MARKS = ("array<struct<size: int, hash: bigint, start: int, before: array<string>,"
          " words: array<string>, after: array<string>>>")


def winnow(grams: np.ndarray, window: int) -> np.ndarray:
    """Positions of the least gram hash of each `window` consecutive ones, the last of equals."""
    if len(grams) <= window:
        return np.array([len(grams) - 1 - np.argmin(grams[::-1])]) if len(grams) else np.arange(0)
    views = np.lib.stride_tricks.sliding_window_view(grams, window)[:, ::-1]
    return np.unique(np.arange(len(views)) + window - 1 - np.argmin(views, axis=1))


def marks(words: list[bytes], short: list[int], bitmap: np.ndarray | None,
          item: bool) -> list[tuple]:
    """Kept fingerprints of a text with the words around them, nearest first.

    A text of at least WINDOW words is winnowed.  Items shorter than that have one fingerprint
    of all their words, and documents look for it at every position.
    """
    found, count, reach = hashes(words), len(words), WINDOW - GRAM
    sizes = [count] if item and 0 < count < WINDOW else short
    out = []
    for size, whole in [(GRAM, False)] * (count >= WINDOW) + [(n, True) for n in sizes]:
        grams = gram_hashes(found, size)
        at = np.arange(len(grams)) if whole else winnow(grams, WINDOW - GRAM + 1)
        values = grams[at]
        if bitmap is not None and len(at):
            slot = (values >> np.uint64(6)) % np.uint64(BITMAP_WORDS)
            hit = (bitmap[slot.astype(np.int64)] >> (values & np.uint64(63))) & np.uint64(1) == 1
            at, values = at[hit], values[hit]
        for start, value in zip(at.tolist(), values.view(np.int64).tolist()):
            span = 0 if whole else reach
            text = [w.decode("utf-8", "replace")
                    for w in words[max(0, start - span):start + size + span]]
            left = min(start, span)
            out.append((size if whole else -size, value, start, text[:left][::-1],
                        text[left:left + size], text[left + size:]))
    return out


def _mark(columns: list[str], short: list[int], bitmap: bytes | None):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = None if bitmap is None else np.frombuffer(bitmap, np.uint64)
        for batch in batches:
            counts, found = [], []
            for text in batch["text"]:  # one list of words at a time; they take several times the text
                words = letter_digit_words(text)
                counts.append(len(words))
                found.append([dict(zip(("size", "hash", "start", "before", "words", "after"), m))
                              for m in marks(words, short, bits, bitmap is None)])
            yield batch[columns].assign(n_words=counts, marks=found)
    return run


def _with_marks(texts: DataFrame, short: list[int], bitmap: bytes | None) -> DataFrame:
    columns = [c for c in texts.columns if c != "text"]
    schema = ", ".join(f"{c} {texts.schema[c].dataType.simpleString()}" for c in columns)
    return texts.mapInPandas(_mark(columns, short, bitmap),
                             f"{schema}, n_words long, marks {_MARKS}")


def _common(a: Column, b: Column) -> Column:
    """Number of leading elements in which two arrays agree."""
    same = F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False)))
    first = F.array_position(same, F.lit(False)).cast("int")
    return F.when(first == 0, F.size(same)).otherwise(first - 1)


def covered(spans: Column) -> Column:
    """Positions inside at least one of the (start, stop) spans of a sorted array."""
    start = F.struct(F.lit(0).alias("upto"), F.lit(0).cast("long").alias("total"))
    return F.aggregate(
        spans, start,
        lambda acc, s: F.struct(F.greatest(acc["upto"], s["stop"]).alias("upto"),
                                (acc["total"] + F.greatest(F.lit(0), s["stop"] - F.greatest(
                                    acc["upto"], s["start"]))).alias("total")),
        lambda acc: acc["total"])


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Words of each document that lie in a passage of the benchmark.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.  A
    passage is any 10 consecutive words of an item, or all words of a shorter item.

    Returns doc_id, n_words, n_hit, items (sorted ids, as text, of the items found) and spans
    (merged from start up to stop, counted in words).  A document without text has no words
    and no hits.  Items without words never hit; an item without id counts in n_hit only.
    Documents need a doc_id each; repeated rows of one doc_id become one row.  Other columns are
    not read.
    """
    spark = docs.sparkSession
    run_dir = new_run_dir(spark, "decontamination")
    items = benchmark.select(F.col("item_id").cast("string"), "text")
    _with_marks(items, [], None).write.parquet(f"{run_dir}/items")
    items = spark.read.parquet(f"{run_dir}/items")
    short = [row[0] for row in items.where(f"n_words between 1 and {WINDOW - 1}")
             .select(F.col("n_words").cast("int")).distinct().collect()]
    keys = items.select("item_id", F.explode("marks").alias("item")).select("item_id", "item.*")

    slot = F.pmod(F.shiftrightunsigned("hash", 6), F.lit(BITMAP_WORDS)).alias("slot")
    bits = keys.groupBy(slot).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(hash & 63 as int))")).alias("bits")).collect()
    bitmap = np.zeros(BITMAP_WORDS, np.uint64)  # `bits` has at most BITMAP_WORDS rows
    for row in bits:
        bitmap[row["slot"]] = row["bits"] % 2**64

    marked = _with_marks(docs.select("doc_id", "text"), sorted(short), bitmap.tobytes())
    one = marked.select("doc_id", "n_words", F.explode_outer("marks").alias("doc"))
    # Documents without a mark still need a row; their own key keeps them apart in the join.
    one = one.select("doc_id", "n_words", "doc", F.coalesce("doc.size", F.lit(0)).alias("size"),
                     F.coalesce("doc.hash", F.xxhash64("doc_id")).alias("hash"))
    hits = one.join(keys.select("item_id", "size", "hash", F.struct("before", "words", "after")
                                .alias("item")), ["size", "hash"], "left")
    left = _common(F.col("doc.before"), F.col("item.before"))
    right = _common(F.col("doc.after"), F.col("item.after"))
    long_enough = (F.col("size") > 0) | (left + right + GRAM >= WINDOW)
    hit = (F.col("doc.words") == F.col("item.words")) & long_enough
    start, stop = F.col("doc.start") - left, F.col("doc.start") + F.abs("size") + right
    found = (hits.select("doc_id", "n_words", F.when(hit, F.col("item_id")).alias("item_id"),
                         F.when(hit, F.struct(start.alias("start"), stop.alias("stop"))).alias("span"))
             .groupBy("doc_id").agg(F.max("n_words").alias("n_words"),
                                    F.array_sort(F.collect_set("item_id")).alias("items"),
                                    F.array_sort(F.collect_set("span")).alias("spans")))
    return found.select("doc_id", "n_words", covered(F.col("spans")).alias("n_hit"), "items", "spans")

"""Repeated passages of lines, removed from all documents but the first.

A document is cut into chunks of lines at places that the lines themselves choose: a hash over
each line and the one before it ends a chunk when it falls into one class of several, so a line put
in or taken out moves the nearest boundaries only.  A line of prose is a chunk of its own.  Chunks
that repeat anywhere and follow each other form a run, and runs that are long enough to be a passage are
compared byte by byte, chunk by chunk; all but the first occurrence are removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regiscope.llm.id_filter import split_by_ids
from regiscope.workspace import new_run_dir

MIN_WORDS = 25  # shorter runs are left alone
PROSE_WORDS = 8  # a line of so many words is a chunk of its own
WORD_CHARS = 10  # a text with few or no spaces has a word in so many characters at least
OUTPUT = ["n_removed", "removed_words"]
BOUNDARY_CLASSES = 2  # short lines per chunk, on average


def _word_count(text: Column) -> Column:
    """Words between blanks and line breaks, where each of these is a single character."""
    return F.length(text) - F.length(F.replace(F.replace(text, F.lit(" "), F.lit("")),
                                               F.lit("\n"), F.lit(""))) + 1


def _length(text: Column) -> Column:
    """Words, in whatever script; blank lines have none."""
    words = F.greatest(_word_count(text), F.floor(F.length(text) / WORD_CHARS))
    return F.when(F.trim(text) == "", 0).otherwise(words)


def with_chunks(docs: DataFrame) -> DataFrame:
    """`docs` with the chunks of its text in order; joined by line breaks they are the text."""
    lines = docs.withColumn("lines", F.split(F.coalesce("text", F.lit("")), "\n", -1))
    marked = lines.withColumn("marks", F.transform("lines", lambda line: F.struct(
        F.xxhash64(line).alias("hash"), (_length(line) >= PROSE_WORDS).alias("long"))))

    def ends(at: Column) -> Column:
        mark, before = F.get("marks", at), F.get("marks", at - 1)
        rolling = F.xxhash64(before["hash"], mark["hash"])
        return (mark["long"] | F.coalesce(F.get("marks", at + 1)["long"], F.lit(True))
                | (F.pmod(rolling, F.lit(BOUNDARY_CLASSES)) == 0))

    places = F.sequence(F.lit(0), F.size("lines") - 1)
    cut = marked.withColumn("ends", F.filter(places, ends))
    chunks = F.transform("ends", lambda end, i: F.array_join(F.slice(
        "lines", F.coalesce(F.get("ends", i - 1), F.lit(-1)) + 2,
        end - F.coalesce(F.get("ends", i - 1), F.lit(-1))), "\n"))
    # Spark would copy these expressions into later filters and compute them again for each line;
    # it moves no filter below a generator.
    return cut.select(*docs.columns, F.explode_outer(F.array(chunks)).alias("chunks"))


def _long_runs(chunks: DataFrame, min_words: int) -> DataFrame:
    """(doc_id, places) of the given chunks (doc_id, place, length) that lie in runs of `min_words`."""
    before = F.dense_rank().over(Window.partitionBy("doc_id").orderBy("place"))
    runs = chunks.withColumn("run", F.col("place") - before).groupBy("doc_id", "run").agg(
        F.collect_set(F.struct("place", "length")).alias("chunks"))
    total = F.aggregate("chunks", F.lit(0).cast("long"), lambda sum_, c: sum_ + c["length"])
    return (runs.where(total >= min_words).groupBy("doc_id")
            .agg(F.flatten(F.collect_list("chunks.place")).alias("places")))


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Every document without the passages that an earlier document, or it itself, already has.

    Earlier means a smaller doc_id, then a place further up.  Returns the columns of `docs` with
    the new text, and n_removed (passages) and removed_words, which replace columns of that name.
    A null text stays null, and a text that has nothing but repeated passages becomes empty.  Rows
    without doc_id are left out; a repeated row is returned as often, with the same passages removed.
    """
    spark = docs.sparkSession
    run_dir = new_run_dir(spark, "line-dedup")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{run_dir}/{name}")
        return spark.read.parquet(f"{run_dir}/{name}")

    # Both sides of the joins below grow with the corpus, so they are merge joins at every size.
    rows = docs.where("doc_id is not null").select(
        "doc_id", "text", F.struct(*[c for c in docs.columns if c not in OUTPUT]).alias("row"))
    texts = rows.select("doc_id", "text")
    placed = with_chunks(texts).select("doc_id", F.posexplode("chunks").alias("place", "chunk"))
    keys = stored(placed.select("doc_id", "place", _length(F.col("chunk")).cast("long").alias("length"),
                                F.xxhash64("chunk").alias("hash")), "keys")
    repeated = keys.groupBy("hash").count().where("count > 1").select("hash")
    suspects = stored(_long_runs(keys.join(repeated.hint("merge"), "hash"), min_words), "suspects")
    asked = split_by_ids(texts, suspects)[0].join(suspects.hint("merge"), "doc_id")
    seen = stored(with_chunks(asked).select("doc_id", F.explode("places").alias("place"), "chunks")
                  .select("doc_id", "place", F.get("chunks", F.col("place")).alias("chunk")), "seen")
    first = seen.groupBy("chunk").agg(F.min(F.struct("doc_id", "place")).alias("first"))
    again = (seen.join(first.hint("merge"), "chunk").where(F.struct("doc_id", "place") != F.col("first"))
             .select("doc_id", "place", _length(F.col("chunk")).cast("long").alias("length")))
    later = stored(_long_runs(again, min_words).withColumnRenamed("places", "later"), "later")

    maybe, unchanged = split_by_ids(rows, later)
    joined = with_chunks(maybe.join(later.hint("merge"), "doc_id", "left"))
    kept = F.filter("chunks", lambda _, i: ~F.array_contains("later", i))
    removed = F.filter("chunks", lambda _, i: F.array_contains("later", i))
    words = F.aggregate(removed, F.lit(0), lambda total, c: total + _word_count(c))
    text = F.when(F.col("later").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    changed = joined.select(
        F.col("row").withField("text", text).alias("row"),
        F.coalesce(F.size("later"), F.lit(0)).cast("long").alias("n_removed"),
        F.when(F.col("later").isNull(), 0).otherwise(words).cast("long").alias("removed_words"))
    none = F.lit(0).cast("long")
    return (unchanged.select("row", none.alias("n_removed"), none.alias("removed_words"))
            .union(changed).select("row.*", *OUTPUT))

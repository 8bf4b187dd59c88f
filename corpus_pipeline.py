"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns what it keeps, which is written as Parquet and read
again for the next one.  All but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiscope.llm.decontamination import contamination
from regiscope.llm.id_filter import without_ids
from regiscope.llm.language_id import UNDETERMINED, identify_languages, vocabulary_file
from regiscope.llm.line_dedup import remove_repeated_passages
from regiscope.llm.near_duplicates import near_duplicates
from regiscope.llm.packing import pack_documents, ranks_file
from regiscope.sources.tables import read_table
from regiscope.workspace import new_run_dir


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """`docs` without the rejected ones, which are written first, so that few texts are shuffled."""
    path = new_run_dir(docs.sparkSession, "rejected")
    rejected.select("doc_id").write.parquet(path)
    return without_ids(docs, docs.sparkSession.read.parquet(path))


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language can be told; the others have no text or no letters."""
    found = identify_languages(docs, docs, vocabulary_file())
    return _without(docs, found.where(F.col("lang_pred") == UNDETERMINED))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of earlier ones; those with nothing else are dropped."""
    cut = remove_repeated_passages(docs)
    left = cut.where((F.col("n_removed") == 0) | (F.trim("text") != ""))
    if "n_chars" in docs.columns:
        counted = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
        left = left.withColumn("n_chars", counted.cast(docs.schema["n_chars"].dataType))
    return left.select(docs.columns)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    return _without(docs, near_duplicates(docs).where("not kept"))


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    found = contamination(docs, read_table(spark, folder, "benchmark"))
    return _without(docs, found.where("n_hit > 0"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents in training sequences, with their token ids."""
    return pack_documents(docs, ranks_file())


STAGES = [("language ID", known_language),
          ("line dedup", without_repeated_passages),
          ("near-duplicates", one_of_near_duplicates),
          ("benchmark decontamination", without_benchmark_passages),
          ("packing", packed)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    run_dir = new_run_dir(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{run_dir}/{number}")
        docs = spark.read.parquet(f"{run_dir}/{number}")
    return docs

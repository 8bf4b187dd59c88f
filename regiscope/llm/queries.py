"""The operators applied to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiscope.llm.cotraining import classify_quality
from regiscope.llm.decontamination import contamination
from regiscope.llm.exact_duplicates import exact_duplicates
from regiscope.llm.html_text import extract_main_text
from regiscope.llm.language_id import identify_languages, vocabulary_file
from regiscope.llm.line_dedup import remove_repeated_passages
from regiscope.llm.near_duplicates import near_duplicates
from regiscope.llm.packing import pack_documents, ranks_file
from regiscope.llm.quality_rules import quality_outliers
from regiscope.llm.source_audit import source_divergence
from regiscope.llm.url_templates import judge_urls, url_path
from regiscope.llm.whitening import whiten
from regiscope.sources.tables import read_table


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of every document: 3-word shingles, similarity 0.85 or more."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, percent=85)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in passages of the benchmark, and of which items."""
    found = contamination(read_table(spark, folder, "documents"),
                          read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into 1,024-token sequences, with a checksum of each piece's ids."""
    pieces = pack_documents(read_table(spark, folder, "documents"), ranks_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three of four documents."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = identify_languages(docs, docs.where(~held_out), vocabulary_file())
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one already has."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs)


# (host, path, verdict)
URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"),
             ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"),
             ("net", "/fr/", "block")]


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its url.

    A page shows the document whose id is the last number of its path; it is bad when that document
    is labelled toxic or of low quality.
    """
    labels = read_table(spark, folder, "labels").where("doc_id is not null").groupBy("doc_id").agg(
        F.max((F.coalesce("toxic", F.lit(0)) == 1) | (F.coalesce("quality", F.lit(1)) == 0))
        .alias("bad"))
    number = F.regexp_extract(url_path(F.col("url")), r"(\d+)\D*$", 1)
    pages = (read_table(spark, folder, "pages").select("page_id", "url", number.alias("number"))
             .withColumn("doc_id", F.expr("try_cast(number as bigint)")))
    return judge_urls(pages.join(labels, "doc_id", "left"), URL_RULES)


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Base statistics of every document, and whether base rules and outlier limits keep it."""
    return quality_outliers(read_table(spark, folder, "documents"))


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    texts = extract_main_text(read_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable every document is of good quality and not toxic."""
    labels = read_table(spark, folder, "labels").select(
        "doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
    return classify_quality(read_table(spark, folder, "documents"), labels,
                            ["lang", "source", "n_chars"])


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group with the same text, whatever the case of A-Z."""
    return exact_duplicates(read_table(spark, folder, "documents"))


def source_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language are from each other, and the terms that set them apart."""
    return source_divergence(read_table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first four whitened components of every embedding."""
    return whiten(read_table(spark, folder, "embeddings"))

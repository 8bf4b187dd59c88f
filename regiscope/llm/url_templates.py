"""URL filters from path templates of each host, learned from labelled pages.

The paths of a host form a tree.  Level by level, a segment keeps a branch of its own only when
its pages are labelled bad at a rate that differs significantly from the other pages at that
node; all other segments, ids and names of single pages among them, are merged into the
wildcard `*`.  A template is rejected when most of its labelled pages are bad, after
smoothing.  Listed rules for hosts and paths come before the templates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiscope.operators.joins import broadcast_if_small
from regiscope.workspace import new_run_dir

DIFFERENCE = 3.0  # standard errors between a branch and its siblings that keep them apart
MIN_PAGES = 5  # labelled pages that a branch needs to be told apart
PRIOR_BAD, PRIOR_PAGES = 0.1, 10  # smoothing: share of bad pages, and how many pages it counts as
REJECT = 0.5


def url_host(url: Column) -> Column:
    """Between the first :// and the next /, ? or #, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, "://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """From the end of the host up to the next ? or #; else empty."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def listed_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """(rule, verdict) of the longest rule of (host, path, verdict) that fits, or null.

    A rule fits its host and all subdomains when the path starts with the rule's.
    """
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for of, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == of) | host.endswith("." + of)) & path.startswith(start)
        value = F.struct(F.lit(of + start).alias("rule"), F.lit(verdict).alias("verdict"))
        found = F.when(fits, value).otherwise(found)
    return found


def path_templates(pages: DataFrame) -> DataFrame:
    """`pages` (host, path, bad) with the template of each row.

    bad is null for pages without a label.
    """
    spark = pages.sparkSession
    run_dir = new_run_dir(spark, "url-templates")
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    rows = pages.withColumns({"segments": segments, "template": F.lit("")})
    level = 0
    while True:
        segment = F.get("segments", F.lit(level))
        branch = (rows.withColumn("segment", segment).where("segment is not null and bad is not null")
                  .groupBy("host", "template", "segment")
                  .agg(F.count("*").alias("n"), F.sum(F.col("bad").cast("int")).alias("b")))
        branch.write.parquet(f"{run_dir}/branches-{level}")
        branch = spark.read.parquet(f"{run_dir}/branches-{level}")
        # Nodes that could still be divided: enough labelled pages, some of them bad and some not.
        node = (branch.groupBy("host", "template").agg(F.sum("n").alias("all_n"), F.sum("b").alias("all_b"))
                .where((F.col("all_n") > MIN_PAGES) & F.col("all_b").between(1, F.col("all_n") - 1)))
        if node.isEmpty():  # the pages below a node are some of its own, so none can be divided there either
            left = F.greatest(F.size("segments") - level, F.lit(0))
            return rows.withColumn("template", F.concat("template", F.repeat(F.lit("/*"), left))).drop("segments")
        others, rate = F.col("all_n") - F.col("n"), F.col("all_b") / F.col("all_n")
        error = F.sqrt(rate * (1 - rate) * (1 / F.col("n") + 1 / others))
        apart = F.abs(F.col("b") / F.col("n") - (F.col("all_b") - F.col("b")) / others)
        own = (branch.join(node, ["host", "template"]).where((F.col("n") >= MIN_PAGES) & (others > 0))
               .where(apart > DIFFERENCE * error)
               .select("host", "template", "segment", F.lit(True).alias("own")))
        own.write.parquet(f"{run_dir}/level-{level}")
        # Few branches are told apart, so the pages of a large host stay where they are.
        own = broadcast_if_small(spark.read.parquet(f"{run_dir}/level-{level}"))
        step = (F.when(F.col("segment").isNull(), "")
                .when(F.col("own"), F.concat(F.lit("/"), F.col("segment"))).otherwise("/*"))
        rows = (rows.withColumn("segment", segment).join(own, ["host", "template", "segment"], "left")
                .withColumn("template", F.concat("template", step)).drop("own", "segment"))
        level += 1


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Allow or block every page by the listed rules, and else by its template.

    `pages` has page_id, url and bad (true, false, or null without a label).  Returns page_id,
    host, path, template, rule (null when none fits) and verdict.  A url that is null or has no
    :// has an empty host and path; these share a template.  Repeated rows are judged
    and returned again; other columns are not read.
    """
    split = pages.select("page_id", url_host(F.col("url")).alias("host"),
                         url_path(F.col("url")).alias("path"), "bad")
    rows = path_templates(split)
    purity = rows.groupBy("host", "template").agg(F.count("bad").alias("n"),
                                                  F.sum(F.col("bad").cast("int")).alias("b"))
    share = ((F.coalesce("b", F.lit(0)) + PRIOR_BAD * PRIOR_PAGES) / (F.col("n") + PRIOR_PAGES))
    rejected = purity.where(share > REJECT).select("host", "template", F.lit("block").alias("learned"))
    rejected.write.parquet(path := f"{new_run_dir(pages.sparkSession, 'url-templates')}/rejected")
    rejected = broadcast_if_small(pages.sparkSession.read.parquet(path))
    judged = rows.join(rejected, ["host", "template"], "left").withColumn(
        "listed", listed_rule(F.col("host"), F.col("path"), rules))
    return judged.select("page_id", "host", "path", "template", "listed.rule",
                         F.coalesce("listed.verdict", "learned", F.lit("allow")).alias("verdict"))

"""How the number of active providers develops over the years."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiscope.functions.dates import parse_mdy

GROUP = ["county_fips", "taxonomy_grouping"]


def county_supply_by_year(flags: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Providers enumerated in each year and active at its end, per county and taxonomy grouping.

    `flags` is the clean table with deactivated_on, reactivated_on and the raw
    provider_enumeration_date; providers without a valid one are left out.  A group has a row for
    every year since its first provider, also when all are deactivated.  Providers are
    counted by the years in which they came, left and returned before years are listed, so only
    these counts are multiplied.
    """
    left, back = F.col("deactivated_on"), F.col("reactivated_on")
    spans = (flags.select(*GROUP, F.year(parse_mdy(F.col("provider_enumeration_date"))).alias("came"),
                          F.year(left).alias("left"), F.when(back >= left, F.year(back)).alias("back"))
             .where(F.col("came") <= last_year)
             .groupBy(*GROUP, "came", "left", "back").agg(F.count("*").alias("n")))
    years = F.sequence(F.greatest("came", F.lit(first_year)), F.lit(last_year))
    yearly = spans.withColumn("year", F.explode(years))
    away = F.coalesce((F.col("left") <= F.col("year")), F.lit(False)) & ~F.coalesce(
        F.col("back") <= F.col("year"), F.lit(False))
    return yearly.groupBy("year", *GROUP).agg(
        F.sum(F.when(F.col("came") == F.col("year"), F.col("n")).otherwise(0)).alias("enumerated"),
        F.sum(F.when(~away, F.col("n")).otherwise(0)).alias("active"))

"""Where providers are week by week, as weekly update files move them between counties.

Only the columns that decide a provider's place are read: its ZIP5 gives the county, and the
winning update row of a week gives the ZIP5.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regiscope.functions.codes import zip5
from regiscope.functions.dates import parse_mdy
from regiscope.operators.geography import assign_county
from regiscope.operators.quarantine import KEY
from regiscope.plans.updates import valid_update_rows

PLACE_COLS = ["npi", "file_week_start", "provider_postal_code_clean", "county_fips"]


def weekly_places(updates: DataFrame, zip_winners: DataFrame) -> DataFrame:
    """ZIP5 and county of each provider after each week that has an update row for it.

    Within a week the latest last update date wins, then the latest arrival, then the least
    ZIP5; invalid dates and missing ZIPs come last.
    """
    rows = valid_update_rows(updates).select(
        F.col(KEY).alias("npi"), "file_week_start", "ingested_at",
        parse_mdy(F.col("last_update_date")).alias("dated"),
        zip5(F.col("provider_postal_code")).alias("zip5"))
    first = F.min(F.struct(
        F.col("dated").isNull().alias("undated"), (-F.unix_date("dated")).alias("newest"),
        (-F.unix_micros("ingested_at")).alias("last_arrived"),
        F.col("zip5").isNull().alias("no_zip"), "zip5"))
    winners = rows.groupBy("npi", "file_week_start").agg(first.alias("w")).select(
        "npi", "file_week_start", F.col("w.zip5").alias("provider_postal_code_clean"))
    return assign_county(winners, zip_winners).select(*PLACE_COLS)


def _places(clean: DataFrame, weekly: DataFrame) -> DataFrame:
    """Weekly places and, without a week, the clean table's place of the same providers."""
    first = clean.join(weekly.select("npi").distinct(), "npi", "left_semi").withColumn(
        "file_week_start", F.lit(None).cast("timestamp"))
    return first.select(*PLACE_COLS).unionByName(weekly)


def provider_address_changes(clean: DataFrame, updates: DataFrame,
                             zip_winners: DataFrame) -> DataFrame:
    """Weeks after which a provider is in another county than at its previous known place."""
    by_week = Window.partitionBy("npi").orderBy("file_week_start")
    known = _places(clean, weekly_places(updates, zip_winners)).where("county_fips is not null")
    return (known.withColumn("from_zip5", F.lag("provider_postal_code_clean").over(by_week))
            .withColumn("from_county_fips", F.lag("county_fips").over(by_week))
            .where(F.col("from_county_fips") != F.col("county_fips"))
            .select("npi", "file_week_start", "from_zip5", "from_county_fips",
                    F.col("provider_postal_code_clean").alias("to_zip5"),
                    F.col("county_fips").alias("to_county_fips")))


def weekly_county_flow(clean: DataFrame, updates: DataFrame, zip_winners: DataFrame) -> DataFrame:
    """Providers per county before and after each update week, and how they came and went.

    Providers without a county form a group of their own.  Changes are summed per county and
    week first, so the running totals handle at most one row per county and week.
    """
    by_week = Window.partitionBy("npi").orderBy("file_week_start")
    steps = (_places(clean, weekly_places(updates, zip_winners))
             .withColumn("existed", F.lag(F.lit(True), 1, False).over(by_week))
             .withColumn("from_county", F.lag("county_fips").over(by_week))
             .where("file_week_start is not null"
                    " and not (existed and from_county <=> county_fips)"))

    def change(county: str, start: str, added: str, moved_in: str, moved_out: str) -> str:
        return (f"struct({county} as county_fips, {start} as start, {added} as added,"
                f" {moved_in} as moved_in, {moved_out} as moved_out)")

    moved = "cast(existed as bigint)"
    changes = steps.selectExpr("file_week_start", "inline(array("
                               + change("county_fips", "0L", f"1L - {moved}", moved, "0L") + ", "
                               + change("from_county", "0L", "0L", "0L", moved) + "))")
    start = clean.groupBy("county_fips").agg(F.count(F.lit(1)).alias("start")).selectExpr(
        "cast(null as timestamp) as file_week_start", "county_fips", "start", "0L as added",
        "0L as moved_in", "0L as moved_out")
    counts = ["start", "added", "moved_in", "moved_out"]
    sums = [F.sum(c).alias(c) for c in counts]
    totals = start.unionByName(changes).groupBy("county_fips", "file_week_start").agg(*sums)

    # Every county also gets a row of zeros for every week, so that quiet weeks are listed.
    zeros = [F.lit(0).cast("bigint").alias(c) for c in counts]
    quiet = updates.select(F.collect_set(F.struct("file_week_start", *zeros))).scalar()
    listed = F.collect_list(F.struct("file_week_start", *counts))
    full = (totals.groupBy("county_fips").agg(listed.alias("listed"))
            .select("county_fips", F.inline(F.concat("listed", quiet)))
            .groupBy("county_fips", "file_week_start").agg(*sums))
    net = F.col("start") + F.col("added") + F.col("moved_in") - F.col("moved_out")
    closing = F.sum(net).over(Window.partitionBy("county_fips").orderBy("file_week_start"))
    return (full.withColumn("closing", closing).withColumn("opening", F.col("closing") - net)
            .where("file_week_start is not null and (opening > 0 or closing > 0)")
            .select("file_week_start", "county_fips", "opening", "added", "moved_in", "moved_out",
                    "closing"))

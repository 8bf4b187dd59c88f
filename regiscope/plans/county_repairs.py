"""Find the county of providers whose ZIP code is damaged, missing or unknown."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiscope.functions.text import squeeze_whitespace
from regiscope.operators.joins import broadcast_if_small

# Four digits are left of a ZIP that lost its leading zero, with or without the +4 part.
_LOST_ZERO = r"^[0-9]{4}(-?[0-9]{4})?\z"


def _same_place(c: Column) -> Column:
    """City or state for comparison: case and white space do not matter, blank matches nothing."""
    return F.nullif(F.upper(squeeze_whitespace(c)), F.lit(""))


def recover_missing_counties(clean: DataFrame, crosswalk: DataFrame,
                             zip_counties: DataFrame) -> DataFrame:
    """Providers that get another county by repairing their ZIP.

    A ZIP that lost its leading zero is restored when the crosswalk has it in the provider's
    state.  Otherwise a provider without a county gets the ZIP of its city whose county is the
    most populous.  `zip_counties` holds the county chosen for each ZIP.
    """
    places = (crosswalk.select("zip", _same_place(F.col("usps_zip_pref_city")).alias("_city"),
                               _same_place(F.col("usps_zip_pref_state")).alias("_state"))
              .distinct()
              .join(zip_counties.select("zip", "county_fips", "county_name", "population"), "zip"))
    found = F.struct(F.col("zip").alias("zip5"), "county_fips", "county_name")
    by_zip = (places.where("_state is not null").groupBy("zip", "_state")
              .agg(F.min(found).alias("_restored")))
    by_city = (places.where("_city is not null and _state is not null").groupBy("_city", "_state")
               .agg(F.min(F.struct(F.col("population").isNull().alias("unknown"),
                                   (-F.col("population").cast("bigint")).alias("largest"),
                                   F.col("county_fips").alias("first_county"),
                                   found.alias("found"))).alias("_w"))
               .select("_city", "_state", F.col("_w.found").alias("_in_city")))

    code = F.col("provider_postal_code")
    damaged = (clean.where(code.rlike(_LOST_ZERO) | F.col("county_fips").isNull())
               .select("npi", F.col("county_fips").alias("old_county_fips"),
                       F.when(code.rlike(_LOST_ZERO), F.concat(F.lit("0"), F.left(code, F.lit(4))))
                       .alias("zip"),
                       _same_place(F.col("provider_city")).alias("_city"),
                       _same_place(F.col("provider_state")).alias("_state")))
    repaired = (damaged.join(broadcast_if_small(by_zip), ["zip", "_state"], "left")
                .join(broadcast_if_small(by_city), ["_city", "_state"], "left"))
    by_name = F.when(F.col("old_county_fips").isNull(), F.col("_in_city"))
    new = repaired.withColumn("new", F.coalesce("_restored", by_name)).where("new is not null")
    return (new.where(~F.col("new.county_fips").eqNullSafe(F.col("old_county_fips")))
            .select("npi", F.when(F.col("_restored").isNotNull(), "leading_zero")
                    .otherwise("city").alias("method"),
                    F.col("new.zip5").alias("new_zip5"), "old_county_fips",
                    F.col("new.county_fips").alias("new_county_fips"),
                    F.col("new.county_name").alias("new_county_name")))

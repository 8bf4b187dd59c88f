"""Reports over the clean table and the raw inputs: counts, profiles and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiscope.functions.codes import npi_key, postal_code_form
from regiscope.functions.taxonomy import (code_at_slot, first_primary_slot,
                                          primary_switch_count)
from regiscope.functions.text import present, squeeze_whitespace, trim_spaces
from regiscope.operators.joins import broadcast_if_small
from regiscope.schemas import CROSSWALK_RATIO_COLS

# Relative standard deviation asked of the distinct-count sketch, and the estimate below
# which a group is recounted exactly (far above the 100 where exactness is required).
APPROX_RSD = 0.01
EXACT_BELOW = 1_000


def county_coverage_stats(clean: DataFrame) -> DataFrame:
    """One row: providers with and without a county name and the coverage percentage."""
    totals = clean.agg(F.count(F.lit(1)).alias("total_records"),
                       F.count("county_name").alias("records_with_county"))
    pct = F.round(F.try_divide(F.col("records_with_county").cast("decimal(20,0)") * 100,
                               F.col("total_records").cast("decimal(20,0)")), 2)
    return totals.select(
        F.col("total_records").cast("bigint"), F.col("records_with_county").cast("bigint"),
        (F.col("total_records") - F.col("records_with_county")).cast("bigint")
        .alias("records_without_county"),
        pct.cast("decimal(5,2)").alias("county_coverage_percentage"))


def county_provider_counts(clean: DataFrame) -> DataFrame:
    """Providers per (county FIPS, entity type, taxonomy grouping); NULLs are groups."""
    return (clean.groupBy("county_fips", "entity_type", "taxonomy_grouping")
            .agg(F.count(F.lit(1)).alias("providers")))


_LEVELS = {0: "grouping", 1: "county", 3: "state", 7: "total"}


def county_provider_rollup(clean: DataFrame) -> DataFrame:
    """Providers per state, county and grouping, with county, state and overall subtotals."""
    level = F.lit(None).cast("string")
    for gid, name in _LEVELS.items():
        level = F.when(F.col("_gid") == gid, name).otherwise(level)
    return (clean.withColumn("state_fips", F.substring("county_fips", 1, 2))
            .rollup("state_fips", "county_fips", "taxonomy_grouping")
            .agg(F.count(F.lit(1)).alias("providers"), F.grouping_id().alias("_gid"))
            .select(level.alias("level"), "state_fips", "county_fips", "taxonomy_grouping",
                    "providers"))


def state_quality_summary(clean: DataFrame) -> DataFrame:
    """Per practice state as stored: providers, mean score, share passing each flag."""
    def share(flag: str):
        return F.avg(F.col(flag).cast("double"))
    return clean.groupBy("provider_state").agg(
        F.count(F.lit(1)).alias("providers"),
        F.avg(F.col("data_quality_score").cast("double")).alias("avg_score"),
        share("has_complete_address").alias("complete_address_share"),
        share("has_valid_zip").alias("valid_zip_share"),
        share("has_primary_taxonomy").alias("primary_taxonomy_share"),
        share("has_county_info").alias("county_info_share"))


def colocated_providers(clean: DataFrame) -> DataFrame:
    """Practice sites (normalized street address and ZIP5) shared by two or more providers."""
    keyed = clean.select(F.upper(squeeze_whitespace(F.col("provider_location_address_1")))
                         .alias("address_key"),
                         "provider_postal_code_clean", "entity_type", "taxonomy_grouping")
    keyed = keyed.where(present(F.col("address_key"))
                        & F.col("provider_postal_code_clean").isNotNull())
    return (keyed.groupBy("address_key", "provider_postal_code_clean")
            .agg(F.count(F.lit(1)).alias("providers"),
                 F.count_if(F.col("entity_type") == "Individual").alias("individuals"),
                 F.count_if(F.col("entity_type") == "Organization").alias("organizations"),
                 F.countDistinct("taxonomy_grouping").alias("groupings"))
            .where(F.col("providers") >= 2))


def state_mismatch_report(clean: DataFrame, names: DataFrame) -> DataFrame:
    """Providers whose assigned county lies in none of the states of their practice address."""
    county_states = (names.groupBy(F.col("fipscounty").alias("_fips"))
                     .agg(F.collect_set("state").alias("_states"), F.min("state").alias("county_state")))
    candidates = clean.where(F.col("county_fips").isNotNull() & F.col("provider_state").isNotNull())
    joined = candidates.join(broadcast_if_small(county_states),
                             F.col("county_fips") == F.col("_fips"), "inner")
    wanted = F.upper(trim_spaces(F.col("provider_state")))
    return (joined.where(~F.array_contains(F.col("_states"), wanted))
            .select("npi", "provider_state", "county_fips", "county_state"))


def unknown_taxonomy_codes(primary: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Primary codes matching no code of the list, with provider counts and a trimmed-match hint."""
    codes = (primary.where(present(F.col("primary_taxonomy_code")))
             .groupBy("primary_taxonomy_code").agg(F.count(F.lit(1)).alias("providers")))
    known = taxonomy.select(F.col("code").alias("_code"))
    unknown = codes.join(known, F.col("primary_taxonomy_code") == F.col("_code"), "left_anti")
    trimmed = taxonomy.select(trim_spaces(F.col("code")).alias("_trimmed")).distinct()
    return (unknown.join(trimmed, trim_spaces(F.col("primary_taxonomy_code")) == F.col("_trimmed"),
                         "left")
            .select("primary_taxonomy_code", "providers",
                    F.col("_trimmed").isNotNull().alias("trimmed_match")))


def postal_code_forms(raw: DataFrame) -> DataFrame:
    """Raw postal codes by form per state as stored, with how many are space-padded."""
    code = F.col("provider_postal_code")
    return (raw.select("provider_state", postal_code_form(code).alias("form"),
                       (code != trim_spaces(code)).alias("_padded"))
            .groupBy("provider_state", "form")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if("_padded").alias("padded")))


def taxonomy_switch_profile(valid: DataFrame) -> DataFrame:
    """How valid providers mark their primary specialty: one, several or no 'Y', and where."""
    slot = first_primary_slot()
    with_slot = valid.select(slot.alias("first_y_slot"), primary_switch_count().alias("_ys"),
                             code_at_slot(slot).alias("_code"))
    pattern = (F.when(F.col("first_y_slot").isNull(), "no_y")
               .when(F.col("_code").isNull(), "y_on_null_code")
               .when(F.col("_ys") == 1, "single_y")
               .otherwise("multiple_y"))
    return (with_slot.groupBy(pattern.alias("pattern"), "first_y_slot")
            .agg(F.count(F.lit(1)).alias("providers")))


def duplicate_npi_report(raw: DataFrame) -> DataFrame:
    """NPIs held by two or more raw rows, and whether their copies disagree.

    Rows are counted per trimmed NPI on the NPI column alone; only rows of repeated NPIs
    are then compared over all columns.
    """
    cols = raw.columns
    keyed = raw.withColumn("_npi", npi_key(F.col("npi"))).where(F.col("_npi").isNotNull())
    repeated = (keyed.groupBy("_npi").agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1).select("_npi"))
    rows = keyed.join(broadcast_if_small(repeated), "_npi", "left_semi")
    distinct = rows.groupBy(*cols, "_npi").agg(F.count(F.lit(1)).alias("_rows"))
    return (distinct.groupBy(F.col("_npi").alias("npi"))
            .agg(F.sum("_rows").cast("bigint").alias("rows"),
                 F.count(F.lit(1)).alias("distinct_rows"))
            .withColumn("conflicting", F.col("distinct_rows") > 1))


def crosswalk_validation(crosswalk: DataFrame, names: DataFrame) -> DataFrame:
    """Per ZIP checks of the loaded crosswalk: repeats, missing ratios, sums, unnamed counties."""
    any_null = F.lit(False)
    for c in CROSSWALK_RATIO_COLS:
        any_null = any_null | F.col(c).isNull()
    per_zip = crosswalk.groupBy("zip").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("county").alias("distinct_counties"),
        F.count_if(any_null).alias("null_ratio_rows"),
        F.countDistinct(F.substring("county", 1, 2)).alias("states"))
    distinct = crosswalk.distinct().groupBy("zip").agg(
        F.count(F.lit(1)).alias("_distinct_rows"),
        F.sum("tot_ratio").cast("decimal(25,10)").alias("tot_ratio_sum"))
    named = names.select(F.col("fipscounty").alias("county")).distinct()
    unnamed = (crosswalk.select("zip", "county").distinct().join(named, "county", "left_anti")
               .groupBy("zip").agg(F.count(F.lit(1)).alias("_unnamed")))
    return (per_zip.join(distinct, "zip").join(unnamed, "zip", "left")
            .select("zip", "rows", "distinct_counties",
                    (F.col("rows") - F.col("_distinct_rows")).alias("repeated_rows"),
                    "null_ratio_rows", "tot_ratio_sum",
                    F.coalesce(F.col("_unnamed"), F.lit(0)).cast("bigint").alias("unnamed_counties"),
                    "states"))


def county_name_conflicts(names: DataFrame) -> DataFrame:
    """County FIPS codes listed more than once in the names table, with their spellings."""
    return (names.groupBy("fipscounty")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.countDistinct("countyname_fips").alias("distinct_names"),
                 F.array_sort(F.collect_set("countyname_fips")).alias("names"))
            .where(F.col("rows") >= 2))


def approx_distinct_npis_by_state(raw: DataFrame, rsd: float = APPROX_RSD,
                                  exact_below: int = EXACT_BELOW) -> DataFrame:
    """Estimated distinct trimmed NPIs per raw practice state, exact for small states.

    One pass builds a HyperLogLog++ sketch per state (combined map side, no shuffle of
    NPIs).  States whose estimate is under `exact_below` are recounted exactly from their
    own rows only, so small groups carry no sketch error while large ones cost one pass.
    """
    keyed = raw.select("provider_state", npi_key(F.col("npi")).alias("_npi"))
    approx = keyed.groupBy("provider_state").agg(
        F.approx_count_distinct("_npi", rsd).alias("_approx"))
    small = approx.where(F.col("_approx") < exact_below).select(
        F.col("provider_state").alias("_state"))
    exact = (keyed.join(broadcast_if_small(small),
                        keyed["provider_state"].eqNullSafe(F.col("_state")), "left_semi")
             .groupBy("provider_state").agg(F.countDistinct("_npi").alias("_exact")))
    return (approx.join(exact, approx["provider_state"].eqNullSafe(exact["provider_state"]), "left")
            .select(approx["provider_state"],
                    F.coalesce(F.col("_exact"), F.col("_approx")).cast("double")
                    .alias("approx_npis")))

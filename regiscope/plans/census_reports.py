"""County measures from the census replies, related to the clean providers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regiscope.operators.joins import broadcast_if_small
from regiscope.operators.specialty import taxonomy_labels
from regiscope.sources.census import MEASURE_FIELDS, census_measure_rows


def census_latest_population(census_rows: DataFrame) -> DataFrame:
    """One current row per county from the appended census rows (with `fetched_at`).

    The row comes from the latest reply holding the county; within that reply the greater
    population, then the lesser name.  `replies` counts the distinct replies holding it.
    The choice is a minimum over a struct whose leading fields encode that order, so it
    is a plain aggregate that combines map side.
    """
    pick = F.min(F.struct(
        (-F.unix_micros("fetched_at")).alias("k1"),
        (-F.col("population").cast("bigint")).alias("k2"),
        F.col("name").alias("k3"),
        F.col("payload_id").alias("k4"),
        F.col("population"), F.col("name"), F.col("payload_id")))
    return (census_rows.groupBy("state_fips", "county_fips")
            .agg(pick.alias("w"), F.countDistinct("payload_id").alias("replies"))
            .select("state_fips", "county_fips",
                    F.concat("state_fips", "county_fips").alias("county_fips5"),
                    F.col("w.name").alias("name"), F.col("w.population").alias("population"),
                    F.col("w.payload_id").alias("payload_id"), "replies"))


def county_measures(payloads: DataFrame) -> DataFrame:
    """Per 5-character county FIPS: population, median household income and home value.

    Each value comes from the latest good reply (by fetched_at) that has a counted value
    for that field.
    """
    measures = None
    for out_name, field in MEASURE_FIELDS.items():
        rows = census_measure_rows(payloads, field).where(F.col("value").isNotNull())
        latest = (rows.groupBy("county_fips5")
                  .agg(F.max_by("value", F.struct("fetched_at", "payload_id", "value"))
                       .alias(out_name)))
        measures = latest if measures is None else measures.join(latest, "county_fips5", "full")
    return measures


def county_extra_measures(clean: DataFrame, payloads: DataFrame) -> DataFrame:
    """Each clean provider with its county's population, median income and home value."""
    measures = county_measures(payloads).withColumnRenamed("county_fips5", "_fips")
    return (clean.select("npi", "county_fips")
            .join(broadcast_if_small(measures), F.col("county_fips") == F.col("_fips"), "left")
            .select("npi", "county_fips", *MEASURE_FIELDS.keys()))


def providers_per_capita(clean: DataFrame, latest_population: DataFrame) -> DataFrame:
    """Providers per 100,000 residents for each county that has clean providers."""
    counts = (clean.where(F.col("county_fips").isNotNull()).groupBy("county_fips")
              .agg(F.count(F.lit(1)).alias("providers"),
                   F.count_if(F.col("entity_type") == "Individual").alias("individuals"),
                   F.count_if(F.col("entity_type") == "Organization").alias("organizations")))
    pop = latest_population.select(F.col("county_fips5").alias("_fips"), "population")
    joined = counts.join(pop, F.col("county_fips") == F.col("_fips"), "left")
    per_100k = F.when(F.col("population") > 0,
                      F.col("providers").cast("double") * 100000 / F.col("population"))
    return joined.select("county_fips", "providers", "individuals", "organizations",
                         "population", per_100k.alias("per_100k"))


def county_specialty_gaps(latest_population: DataFrame, taxonomy: DataFrame, clean: DataFrame,
                          min_population: int = 1) -> DataFrame:
    """(county, grouping) pairs of populated counties with no clean provider in the grouping.

    The groupings of the code list are a scalar subquery (one array, computed once); each
    county keeps the groupings missing from the set its providers cover, so no county is
    paired with every grouping through a join.
    """
    all_groupings = taxonomy.select(F.array_sort(F.collect_set("grouping"))).scalar()
    counties = latest_population.where(F.col("population") >= min_population).select(
        F.col("county_fips5").alias("county_fips"), "name", "population")
    covered = (clean.where(F.col("county_fips").isNotNull() & F.col("taxonomy_grouping").isNotNull())
               .groupBy(F.col("county_fips").alias("_fips"))
               .agg(F.collect_set("taxonomy_grouping").alias("_covered")))
    joined = counties.join(covered, F.col("county_fips") == F.col("_fips"), "left")
    missing = F.array_except(all_groupings,
                             F.coalesce(F.col("_covered"), F.array().cast("array<string>")))
    return joined.select("county_fips", F.explode(missing).alias("grouping"), "name", "population")


def county_taxonomy_density(latest_population: DataFrame, taxonomy: DataFrame,
                            clean: DataFrame) -> DataFrame:
    """Providers per 100,000 residents of every populated county and taxonomy grouping.

    Within a grouping the county with the fewest providers per resident ranks first; of equal
    ones, the more populous.
    """
    counties = (latest_population.where(F.col("population") > 0)
                .groupBy(F.col("county_fips5").alias("county_fips"))
                .agg(F.max("population").alias("population")))
    groupings = taxonomy_labels(taxonomy).select(F.collect_set("taxonomy_grouping")).scalar()
    counts = (clean.groupBy("county_fips", "taxonomy_grouping")
              .agg(F.count(F.lit(1)).alias("_providers")))
    density = (counties.select("*", F.explode(groupings).alias("taxonomy_grouping"))
               .join(counts, ["county_fips", "taxonomy_grouping"], "left")
               .withColumn("providers", F.coalesce("_providers", F.lit(0)))
               .withColumn("per_100k", F.col("providers").cast("double") * 100000
                           / F.col("population")))
    scarcest = Window.partitionBy("taxonomy_grouping").orderBy("per_100k", F.desc("population"))
    return density.select("county_fips", "taxonomy_grouping", "providers", "population", "per_100k",
                          F.rank().over(scarcest).cast("bigint").alias("shortage_rank"))

"""County choice: candidates per ZIP, one winning county per ZIP, provider assignment.

The candidates of a ZIP and both ranking keys depend only on the ZIP, so the winner is
chosen once per ZIP over the small lookup tables and then attached to providers by a
broadcast join: the provider table is neither multiplied nor shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


FIVE_DIGITS = r"^[0-9]{5}\z"

WINNER_COLS = ["county_fips", "county_name", "state_name", "tot_ratio", "population"]


def county_population(census_rows: DataFrame) -> DataFrame:
    """Greatest loaded population per (state FIPS, county FIPS)."""
    return (census_rows.groupBy("state_fips", "county_fips")
            .agg(F.max("population").alias("population")))


def zip_candidates(crosswalk: DataFrame, names: DataFrame, census_rows: DataFrame) -> DataFrame:
    """Crosswalk rows (repeats kept) with county name, state name and population attached.

    Every names row of the county gives a candidate; a county without one gets NULL names.
    Population is looked up through the names row's FIPS (first two and last three
    characters), so a county missing from the names table has no population.
    """
    pop = county_population(census_rows)
    named = (names.select(F.col("fipscounty"), F.col("countyname_fips").alias("county_name"),
                          "state_name",
                          F.left(F.col("fipscounty"), F.lit(2)).alias("_st"),
                          F.right(F.col("fipscounty"), F.lit(3)).alias("_co"))
             .join(pop, (F.col("_st") == F.col("state_fips")) & (F.col("_co") == F.col("county_fips")),
                   "left")
             .select("fipscounty", "county_name", "state_name", "population"))
    return (crosswalk.select("zip", F.col("county").alias("county_fips"), "tot_ratio")
            .join(named, F.col("county_fips") == F.col("fipscounty"), "left")
            .drop("fipscounty"))


def _desc_nulls_last(c: Column) -> list[Column]:
    return [c.isNull(), -c]


def _asc_nulls_last(c: Column) -> list[Column]:
    return [c.isNull(), c]


def population_rank_key() -> list[Column]:
    """Population, then ratio, descending with NULLs last; then FIPS and names ascending."""
    return (_desc_nulls_last(F.col("population").cast("bigint"))
            + _desc_nulls_last(F.col("tot_ratio"))
            + _asc_nulls_last(F.col("county_fips")) + _asc_nulls_last(F.col("county_name"))
            + _asc_nulls_last(F.col("state_name")))


def ratio_rank_key() -> list[Column]:
    """Ratio, then population, descending with NULLs last; then FIPS and names ascending."""
    return (_desc_nulls_last(F.col("tot_ratio"))
            + _desc_nulls_last(F.col("population").cast("bigint"))
            + _asc_nulls_last(F.col("county_fips")) + _asc_nulls_last(F.col("county_name"))
            + _asc_nulls_last(F.col("state_name")))


def pick_per_zip(candidates: DataFrame, key: list[Column], name: str = "w") -> Column:
    """Aggregate giving the first candidate by `key` as a struct of the winner columns.

    The minimum of a struct whose leading fields are the ranking key is the first row in
    that order; as a plain aggregate it combines partially on the map side, with no sort.
    """
    fields = [k.alias(f"k{i}") for i, k in enumerate(key)] + [F.col(c) for c in WINNER_COLS]
    return F.min(F.struct(*fields)).alias(name)


def zip_primary_county(candidates: DataFrame) -> DataFrame:
    """One row per crosswalk ZIP: its winning county by population and its candidate count."""
    return (candidates.groupBy("zip")
            .agg(pick_per_zip(candidates, population_rank_key()),
                 F.count(F.lit(1)).alias("candidates"))
            .select("zip", *[F.col(f"w.{c}").alias(c) for c in WINNER_COLS], "candidates"))


def county_rule_disagreements(candidates: DataFrame) -> DataFrame:
    """ZIPs whose winner by population differs from the winner by total address ratio."""
    winners = candidates.groupBy("zip").agg(pick_per_zip(candidates, population_rank_key(), "p"),
                                            pick_per_zip(candidates, ratio_rank_key(), "r"))
    return (winners.where(F.col("p.county_fips") != F.col("r.county_fips"))
            .select("zip",
                    F.col("p.county_fips").alias("county_by_population"),
                    F.col("r.county_fips").alias("county_by_ratio"),
                    F.col("p.population").alias("population_of_population_pick"),
                    F.col("r.population").alias("population_of_ratio_pick"),
                    F.col("p.tot_ratio").alias("ratio_of_population_pick"),
                    F.col("r.tot_ratio").alias("ratio_of_ratio_pick")))


def assign_county(providers: DataFrame, zip_winners: DataFrame) -> DataFrame:
    """Attach each provider's county through its ZIP5: county_fips, county_name, state_name
    and the unrounded ratio as zip_county_ratio.  One winner per ZIP, so never more rows.
    """
    # Provider ZIP5 values are five ASCII digits, so only such crosswalk ZIPs can match and
    # the lookup holds at most 100,000 rows: a proven bound, so it is broadcast unchecked.
    lookup = (zip_winners.where(F.col("zip").rlike(FIVE_DIGITS))
              .select(F.col("zip").alias("_zip"), "county_fips", "county_name",
                      "state_name", F.col("tot_ratio").alias("zip_county_ratio")))
    return (providers.join(F.broadcast(lookup),
                           F.col("provider_postal_code_clean") == F.col("_zip"), "left")
            .drop("_zip"))


def ratio_weights(crosswalk: DataFrame) -> DataFrame:
    """Weight of each distinct (zip, county) crosswalk row: its share of the ZIP's total ratio.

    NULL ratios count as 0; when a ZIP's total is 0 every row weighs the same.  Weights of
    a ZIP sum to 1.  `touching` marks a positive weight.
    """
    rows = crosswalk.distinct().select("zip", "county", F.coalesce(F.col("tot_ratio"), F.lit(0))
                                       .alias("r"))
    per_zip = rows.groupBy("zip").agg(F.sum("r").alias("total"), F.count(F.lit(1)).alias("n"))
    weighted = rows.join(per_zip, "zip").select(
        "zip", "county",
        F.when(F.col("total") == 0, F.lit(1.0) / F.col("n"))
        .otherwise(F.col("r").cast("double") / F.col("total").cast("double")).alias("weight"))
    return (weighted.groupBy("zip", "county")
            .agg(F.sum("weight").alias("weight"))
            .withColumn("touching", F.col("weight") > 0))


def ratio_weighted_county_counts(providers: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Providers apportioned to counties by address ratio instead of one county each.

    Providers are first counted per ZIP (a partial aggregate, so a ZIP holding many
    providers costs one row), then spread over the ZIP's counties by weight.
    """
    per_zip = (providers.where(F.col("provider_postal_code_clean").isNotNull())
               .groupBy(F.col("provider_postal_code_clean").alias("zip"))
               .agg(F.count(F.lit(1)).alias("providers")))
    spread = per_zip.join(ratio_weights(crosswalk), "zip")
    return (spread.groupBy(F.col("county").alias("county_fips"))
            .agg(F.sum(F.col("providers") * F.col("weight")).alias("weighted_providers"),
                 F.sum(F.when(F.col("touching"), F.col("providers")).otherwise(0))
                 .cast("bigint").alias("providers_touching")))

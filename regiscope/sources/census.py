"""Saved replies of a county population service, parsed into county rows.

A good reply has HTTP status 200 and a body that is a JSON array of arrays of strings
(or nulls) whose first row names the fields.  Fields are found by name, so their order
may vary between replies.  Parsing runs on the executors with `from_json`; a body that
is empty, cut off or not JSON parses to NULL and adds nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiscope.functions.codes import strict_int
from regiscope.functions.text import strip_whitespace
from regiscope.schemas import (CENSUS_COUNTY, CENSUS_HOME_VALUE, CENSUS_INCOME, CENSUS_NAME,
                               CENSUS_POPULATION, CENSUS_STATE)

MATRIX_TYPE = "array<array<string>>"
LOAD_FIELDS = [CENSUS_NAME, CENSUS_POPULATION, CENSUS_STATE, CENSUS_COUNTY]
# Characters that make a loaded row unusable inside a field: tab and line breaks.
_INNER_BREAK = r"[\t\n\r]"


def _is_text_matrix(body: Column) -> Column:
    """Whether a body is nothing but an array of arrays of strings or nulls.

    from_json alone also takes numbers for text and ignores what follows the array.
    """
    values = F.regexp_replace(body, r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|null', "v")
    shape = F.regexp_replace(values, r"[ \t\r\n]", "")
    rows = F.regexp_replace(shape, r"\[(?:v(?:,v)*+)?+\]", "r")
    return (shape == "[]") | (F.regexp_replace(rows, "r,(?=r)", "") == "[r]")


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """One row per reply with its parsed matrix (`rows_`, NULL when not parseable) and header."""
    parsed = F.when(_is_text_matrix(F.col("body")), F.from_json(F.col("body"), MATRIX_TYPE))
    return (payloads
            .select("payload_id", "fetched_at", "http_status", parsed.alias("rows_"))
            .withColumn("header_", F.get("rows_", F.lit(0))))


def _has_fields(fields: list[str]) -> Column:
    cond = F.lit(True)
    for f in fields:
        cond = cond & F.coalesce(F.array_contains(F.col("header_"), F.lit(f)), F.lit(False))
    return cond


def payload_status(fields: list[str] = LOAD_FIELDS) -> Column:
    """bad_status, unparseable, missing_fields or loaded, the first that applies."""
    return (F.when(F.col("http_status") != 200, "bad_status")
            .when(F.col("rows_").isNull(), "unparseable")
            .when(~_has_fields(fields), "missing_fields")
            .otherwise("loaded"))


def good_payloads(payloads: DataFrame) -> DataFrame:
    """Parsed replies whose county population rows can be loaded."""
    return parse_payloads(payloads).where(payload_status() == "loaded")


def explode_fields(parsed: DataFrame, fields: list[str]) -> DataFrame:
    """Data rows of parsed replies with the named fields picked by their header position.

    Replies must already be filtered to good ones.  Missing positions give NULL.
    """
    rows = parsed.select("payload_id", "fetched_at", "header_",
                         F.posexplode(F.col("rows_")).alias("pos_", "row_"))
    rows = rows.where(F.col("pos_") > 0)
    return rows.select(
        "payload_id", "fetched_at",
        *[F.try_element_at(F.col("row_"),
                           F.array_position(F.col("header_"), F.lit(f)).cast("int")).alias(f)
          for f in fields])


def census_population_rows(payloads: DataFrame) -> DataFrame:
    """Validated county population rows of every good reply, appended per reply.

    population must be an optional sign and ASCII digits within 32 bits; rows with a
    NULL among name, population, state and county are dropped; then text fields lose
    surrounding Unicode white space and rows still holding a tab or line break inside
    a field are dropped.  A repeated reply contributes its rows again.
    """
    rows = explode_fields(good_payloads(payloads), LOAD_FIELDS)
    rows = rows.select(
        "payload_id",
        F.col(CENSUS_NAME).alias("name"),
        strict_int(F.col(CENSUS_POPULATION)).alias("population"),
        F.col(CENSUS_STATE).alias("state_fips"),
        F.col(CENSUS_COUNTY).alias("county_fips"),
        "fetched_at",
    ).dropna(subset=["name", "population", "state_fips", "county_fips"])
    rows = rows.select("payload_id",
                       strip_whitespace(F.col("name")).alias("name"),
                       "population",
                       strip_whitespace(F.col("state_fips")).alias("state_fips"),
                       strip_whitespace(F.col("county_fips")).alias("county_fips"),
                       "fetched_at")
    clean = ~(F.col("name").rlike(_INNER_BREAK) | F.col("state_fips").rlike(_INNER_BREAK)
              | F.col("county_fips").rlike(_INNER_BREAK))
    return rows.where(clean)


def census_population_load(payloads: DataFrame) -> DataFrame:
    """The rows appended to the stored census table: payload_id, name, population, FIPS parts."""
    return census_population_rows(payloads).select(
        "payload_id", "name", "population", "state_fips", "county_fips")


def census_payload_validation(payloads: DataFrame) -> DataFrame:
    """One row per reply: its load status and how many of its data rows loaded or were rejected."""
    parsed = parse_payloads(payloads)
    loaded = (census_population_rows(payloads).groupBy("payload_id")
              .agg(F.count(F.lit(1)).alias("loaded_rows")))
    data_rows = F.when(F.col("rows_").isNotNull(),
                       F.greatest(F.size("rows_") - 1, F.lit(0))).otherwise(0).cast("bigint")
    out = (parsed.select("payload_id", "fetched_at", "http_status",
                         payload_status().alias("status"), data_rows.alias("data_rows"))
           .join(loaded, "payload_id", "left"))
    loaded_rows = F.coalesce(F.col("loaded_rows"), F.lit(0)).cast("bigint")
    return out.select(
        "payload_id", "fetched_at", "http_status", "status", "data_rows",
        loaded_rows.alias("loaded_rows"),
        F.when(F.col("status") == "loaded", F.col("data_rows") - loaded_rows)
        .otherwise(F.lit(0)).cast("bigint").alias("rejected_rows"))


def census_measure_rows(payloads: DataFrame, field: str) -> DataFrame:
    """(county_fips5, fetched_at, payload_id, value) for one numeric field of good replies.

    A reply is good for the field when its header holds NAME, state, county and the
    field.  A value counts when, after trimming white space, it is an optional sign and
    digits within integer range and not negative; anything else is missing (NULL).
    """
    fields = [CENSUS_NAME, field, CENSUS_STATE, CENSUS_COUNTY]
    parsed = parse_payloads(payloads).where(payload_status(fields) == "loaded")
    rows = explode_fields(parsed, fields)
    value = strict_int(strip_whitespace(F.col(field)))
    return rows.select(
        F.concat(strip_whitespace(F.col(CENSUS_STATE)),
                 strip_whitespace(F.col(CENSUS_COUNTY))).alias("county_fips5"),
        "fetched_at", "payload_id",
        F.when(value >= 0, value).alias("value"))


MEASURE_FIELDS = {
    "county_population": CENSUS_POPULATION,
    "median_household_income": CENSUS_INCOME,
    "median_home_value": CENSUS_HOME_VALUE,
}

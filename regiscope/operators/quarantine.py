"""Registry table rules: screen raw rows, set aside those that break a rule, count violations.

Rules, in the order a row is tested (a row gets the first one it breaks):

* npi_format: the space-trimmed NPI is not exactly ten ASCII digits (NULL included);
* entity_code_format: the trimmed entity code is NULL, '' or not all ASCII digits;
* entity_code_value: the code's value is neither 1 nor 2;
* too_long: a kept column is longer than its stored width (trailing spaces ignored);
* duplicate_npi: another distinct row passing the rules above has the same trimmed NPI.

Exact repeats of a raw row count once.  The first four rules are row-local expressions.
The duplicate rule first counts the rows of each NPI, reading the NPI column alone (a narrow
shuffle with map-side partial counts).  Rows that break a rule or share their NPI, usually few, are
kept aside and compared column by column.  All others are passed on as they are read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiscope.functions.codes import (entity_code_is_known, entity_code_is_numeric,
                                       is_valid_npi, npi_key)
from regiscope.operators.joins import broadcast_if_small
from regiscope.schemas import STAGING_WIDTHS

NPI_FORMAT = "npi_format"
ENTITY_CODE_FORMAT = "entity_code_format"
ENTITY_CODE_VALUE = "entity_code_value"
TOO_LONG = "too_long"
DUPLICATE_NPI = "duplicate_npi"
REASONS = [NPI_FORMAT, ENTITY_CODE_FORMAT, ENTITY_CODE_VALUE, TOO_LONG, DUPLICATE_NPI]

KEY = "_npi"


def too_long(widths: dict[str, int] = STAGING_WIDTHS) -> Column:
    """True when any kept column is longer than its stored width; never NULL.

    A column is too long when something other than spaces follows its first `width` characters.  What
    follows in all columns is tested at once: a test per column generates a method that the JVM only
    interprets, which takes several times as long.
    """
    return F.rtrim(F.concat_ws("", *[F.substr(F.col(c), F.lit(w + 1)) for c, w in widths.items()])) != ""


def row_rule_reason() -> Column:
    """First broken row-local rule, or NULL when the row passes them all."""
    npi, code = F.col("npi"), F.col("entity_type_code")
    return (F.when(~is_valid_npi(npi), NPI_FORMAT)
            .when(~entity_code_is_numeric(code), ENTITY_CODE_FORMAT)
            .when(~entity_code_is_known(code), ENTITY_CODE_VALUE)
            .when(too_long(), TOO_LONG))


@dataclass
class Screened:
    """Outcome of screening raw registry rows.

    valid: distinct raw rows that pass every rule, with the trimmed NPI in `_npi`.
    failed: distinct raw rows that break a rule, with `reason` and `rows`, the number
    of raw rows (repeats counted).
    """

    valid: DataFrame
    failed: DataFrame


def screen_registry(raw: DataFrame, check_duplicates: bool = True,
                    empty_text: bool = False) -> Screened:
    """Screen raw rows; with `empty_text`, missing text other than the NPI counts as ''.

    The row-local rules give the same outcome for NULL and '' (both fail the code format,
    neither is too long), so the replacement is applied to passing rows only, before
    exact repeats and duplicates are found.  Applying it after the rule filter also keeps
    the filter over plain columns, which keeps query planning cheap.
    """
    cols = raw.columns
    rows = raw.withColumn(KEY, npi_key(F.col("npi"))).withColumn("_reason", row_rule_reason())
    passes = F.col("_reason").isNull()
    text = {f.name for f in raw.schema.fields if f.dataType.typeName() == "string"} - {"npi"}
    stored = [F.coalesce(F.col(c), F.lit("")).alias(c) if empty_text and c in text else F.col(c) for c in cols]
    if not check_duplicates:
        failed = rows.where(~passes).groupBy(*cols, "_reason").agg(F.count(F.lit(1)).alias("rows"))
        return Screened(rows.where(passes).select(*stored, KEY).dropDuplicates(cols),
                        failed.withColumnRenamed("_reason", "reason"))

    repeated = (raw.where(is_valid_npi(F.col("npi"))).groupBy(npi_key(F.col("npi")).alias(KEY)).agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1).select(KEY, F.lit(True).alias("_multi")))
    marked = rows.join(broadcast_if_small(repeated, persist=True), KEY, "left")
    aside = (marked.where(~passes | F.col("_multi")).groupBy(*cols, KEY, "_reason")
             .agg(F.count(F.lit(1)).alias("rows")).persist(StorageLevel.MEMORY_AND_DISK))
    # Other rows are told by their NPI, so that the widths of their columns are not tested again.
    aside_npis = aside.where(passes | (F.col("_reason") == TOO_LONG)).select(KEY)
    singles = (raw.where(is_valid_npi(F.col("npi")) & entity_code_is_known(F.col("entity_type_code")))
               .withColumn(KEY, npi_key(F.col("npi")))
               .join(broadcast_if_small(aside_npis), KEY, "left_anti").select(*stored, KEY))
    rule_failed = aside.where(~passes).select(*cols, F.col("_reason").alias("reason"), "rows")
    multi = aside.where(passes).select(*stored, KEY, "rows")
    if empty_text:  # rows that differed only in NULL and '' are now equal
        multi = multi.groupBy(*cols, KEY).agg(F.sum("rows").alias("rows"))
    variants = multi.groupBy(KEY).agg(F.count(F.lit(1)).alias("_variants"))
    multi = multi.join(variants, KEY)
    valid = singles.unionByName(multi.where(F.col("_variants") == 1).select(*cols, KEY))
    dup_failed = multi.where(F.col("_variants") > 1).select(*cols, F.lit(DUPLICATE_NPI).alias("reason"), "rows")
    return Screened(valid, rule_failed.unionByName(dup_failed))


def registry_quarantine(raw: DataFrame) -> DataFrame:
    """Rows set aside: one row per (raw npi, raw entity code, reason) with its raw row count."""
    failed = screen_registry(raw).failed
    return (failed.groupBy("npi", "entity_type_code", "reason")
            .agg(F.sum("rows").cast("bigint").alias("rows")))


def constraint_violations(raw: DataFrame) -> DataFrame:
    """Rows breaking each table rule, one row per rule, counted over raw rows.

    npi_null: NULL NPI.  npi_repeated: rows whose trimmed NPI occurs in two or more rows,
    exact repeats included.  entity_code_value: all-digit trimmed code whose value is not
    1 or 2.  too_long: a kept column longer than its stored width.
    """
    per_row = raw.select(
        npi_key(F.col("npi")).alias(KEY),
        F.col("npi").isNull().alias("npi_null"),
        (entity_code_is_numeric(F.col("entity_type_code"))
         & ~entity_code_is_known(F.col("entity_type_code"))).alias("entity_code_value"),
        too_long().alias("too_long"))
    flags = per_row.agg(
        F.count_if(F.col("npi_null")).alias("npi_null"),
        F.count_if(F.col("entity_code_value")).alias("entity_code_value"),
        F.count_if(F.col("too_long")).alias("too_long"))
    flag_rows = flags.selectExpr(
        "stack(3, 'npi_null', npi_null, 'entity_code_value', entity_code_value, "
        "'too_long', too_long) as (rule, violations)")
    repeated = (per_row.where(F.col(KEY).isNotNull()).groupBy(KEY)
                .agg(F.count(F.lit(1)).alias("n"))
                .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0))
                     .alias("violations"))
                .select(F.lit("npi_repeated").alias("rule"), "violations"))
    return (flag_rows.unionByName(repeated)
            .select("rule", F.col("violations").cast("bigint").alias("violations")))

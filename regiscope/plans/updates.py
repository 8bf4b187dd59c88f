"""Weekly update files: pick each provider's winning row, merge it, audit and version it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regiscope.functions.codes import TEN_DIGITS, npi_key
from regiscope.functions.dates import instant_literal, ntz_literal, parse_mdy
from regiscope.operators.merge import upsert_by_key
from regiscope.operators.quarantine import KEY, row_rule_reason
from regiscope.plans.clean import Lookups, clean_valid_rows
from regiscope.schemas import CLEAN_COLUMNS, REGISTRY_COLS

# Columns of an update file beyond the registry's own.
UPDATE_META_COLS = ["source_file", "file_week_start", "ingested_at"]
# Provider fields whose change opens a new version in the history.
TRACKED_COLS = ["provider_postal_code_clean", "county_fips", "primary_taxonomy_code",
                "entity_name", "data_quality_score"]
# Start of the history for providers of the baseline table, when a run passes none.
DEFAULT_BASELINE_TS = dt.datetime(2025, 4, 13, 0, 0, 0)


def valid_update_rows(updates: DataFrame) -> DataFrame:
    """Update rows passing the row-local table rules, with the trimmed NPI in `_npi`.

    The duplicate rule does not apply: several rows per NPI are expected and resolved by
    picking a winner.
    """
    return (updates.withColumn(KEY, npi_key(F.col("npi")))
            .where(row_rule_reason().isNull()))


def invalid_update_rows(updates: DataFrame) -> DataFrame:
    """Update rows that break a row-local table rule, with the first one broken as `reason`."""
    return updates.withColumn("reason", row_rule_reason()).where(F.col("reason").isNotNull())


def winner_order(include_week: bool = True) -> Column:
    """Order of update rows for one NPI: week, then valid last update date (invalid lowest),
    then arrival; a hash of the row breaks any remaining tie deterministically."""
    parts = ([F.col("file_week_start")] if include_week else []) + [
        parse_mdy(F.col("last_update_date")), F.col("ingested_at"),
        F.xxhash64(*REGISTRY_COLS)]
    return F.struct(*parts)


def pick_winners(rows: DataFrame, per_week: bool = False) -> DataFrame:
    """The winning row per NPI (or per NPI and week), as a plain `max_by` aggregate.

    The aggregate combines map side, so an NPI with many rows does not load one task.
    """
    cols = rows.columns
    keys = [KEY, "file_week_start"] if per_week else [KEY]
    order = winner_order(include_week=not per_week)
    row = F.struct(*[F.col(c) for c in cols if c not in keys])
    return (rows.groupBy(*keys).agg(F.max_by(row, order).alias("_w"))
            .select(*keys, "_w.*").select(*cols))


def cleaned_winners(updates: DataFrame, lookups: Lookups,
                    run_ts: dt.datetime | str) -> DataFrame:
    """Each NPI's winning update row, cleaned as the clean table cleans registry rows."""
    winners = pick_winners(valid_update_rows(updates))
    return clean_valid_rows(winners, lookups, run_ts, carry=("ingested_at",))


def weekly_update_merge(clean: DataFrame, updates: DataFrame, lookups: Lookups,
                        run_ts: dt.datetime | str) -> DataFrame:
    """The clean table after merging each NPI's newest update row (stamped `run_ts`)."""
    changes = cleaned_winners(updates, lookups, run_ts).drop("ingested_at")
    return upsert_by_key(clean, changes, ntz_literal(run_ts))


def _as_text(c: Column) -> Column:
    """Value as text: integers in digits, booleans 'true'/'false', ratios with 4 places."""
    return c.cast("string")


AUDIT_EXCLUDED = {"npi", "created_at", "updated_at"}


def update_change_audit(before: DataFrame, changes: DataFrame) -> DataFrame:
    """Which clean fields each applied update changed, and which providers it added.

    `changes` holds the merged rows of the providers that had a winning update; every
    other provider is unchanged by construction, so only these are compared with their
    previous row (found by a key join, broadcast when small).
    """
    compared = [c for c, _ in CLEAN_COLUMNS if c not in AUDIT_EXCLUDED]
    old = before.select(F.col("npi").alias("_old_npi"),
                        *[F.col(c).alias(f"_old_{c}") for c in compared])
    joined = changes.join(old, F.col("npi") == F.col("_old_npi"), "left")
    diffs = F.array(*[
        F.struct(F.lit("changed").alias("change"), F.lit(c).alias("column_name"),
                 _as_text(F.col(f"_old_{c}")).alias("old_value"),
                 _as_text(F.col(c)).alias("new_value"),
                 (~F.col(f"_old_{c}").eqNullSafe(F.col(c))).alias("differs"))
        for c in compared])
    nothing = F.lit(None).cast("string")
    added = F.array(F.struct(F.lit("added").alias("change"), nothing.alias("column_name"),
                             nothing.alias("old_value"), nothing.alias("new_value"),
                             F.lit(True).alias("differs")))
    # One list for both kinds of row, so that the updates are cleaned and joined once.
    return (joined.select("npi", F.explode(F.when(F.col("_old_npi").isNull(), added).otherwise(diffs))
                          .alias("d"))
            .where("d.differs")
            .select("npi", "d.change", "d.column_name", "d.old_value", "d.new_value"))


def out_of_order_updates(updates: DataFrame) -> DataFrame:
    """(NPI, update file) pairs whose latest update date is older than an earlier week's."""
    rows = (updates.select(npi_key(F.col("npi")).alias("npi"), "source_file", "file_week_start",
                           parse_mdy(F.col("last_update_date")).alias("d"))
            .where(F.col("npi").rlike(TEN_DIGITS)))
    per_file = rows.groupBy("npi", "source_file").agg(
        F.min("file_week_start").alias("file_week_start"), F.max("d").alias("file_date"))
    earlier = Window.partitionBy("npi").orderBy("file_week_start").rowsBetween(
        Window.unboundedPreceding, -1)
    per_week = (rows.groupBy("npi", "file_week_start").agg(F.max("d").alias("_week_date"))
                .withColumn("prior_date", F.max("_week_date").over(earlier))
                .select(F.col("npi").alias("_npi"), F.col("file_week_start").alias("_week"),
                        "prior_date"))
    return (per_file.join(per_week, (F.col("npi") == F.col("_npi"))
                          & (F.col("file_week_start") == F.col("_week")))
            .where(F.col("file_date") < F.col("prior_date"))
            .select("npi", "source_file", "file_week_start", "file_date", "prior_date"))


def provider_version_history(clean: DataFrame, updates: DataFrame, lookups: Lookups,
                             baseline_ts: dt.datetime | str = DEFAULT_BASELINE_TS) -> DataFrame:
    """Dated versions of each provider's location, county, specialty, name and score.

    Baseline rows open at `baseline_ts`; each week, the provider's winning row of that
    week is cleaned and opens a new version when a tracked value differs from the
    previous one (NULL equal to NULL).  A window per NPI (at most one row per week)
    compares consecutive states and closes each version at the next one's start.
    """
    weekly = pick_winners(valid_update_rows(updates), per_week=True)
    weekly = clean_valid_rows(weekly, lookups, carry=("file_week_start",)).select(
        "npi", F.col("file_week_start").alias("valid_from"), *TRACKED_COLS)
    base = clean.select("npi", instant_literal(baseline_ts).alias("valid_from"), *TRACKED_COLS)
    states = base.unionByName(weekly).withColumn("_t", F.struct(*TRACKED_COLS))
    by_time = Window.partitionBy("npi").orderBy("valid_from")
    versions = (states.withColumn("_prev", F.lag("_t").over(by_time))
                .where(F.col("_prev").isNull() | ~F.col("_t").eqNullSafe(F.col("_prev"))))
    return (versions.withColumn("valid_to", F.lead("valid_from").over(by_time))
            .select("npi", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"),
                    *TRACKED_COLS))

"""Whole-file changes to the stored clean table: the next full registry file, and restored rows."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiscope.functions.codes import npi_key
from regiscope.functions.dates import parse_mdy
from regiscope.operators.joins import broadcast_if_small
from regiscope.operators.quarantine import (ENTITY_CODE_FORMAT, ENTITY_CODE_VALUE, KEY, NPI_FORMAT,
                                            screen_registry)
from regiscope.plans.clean import Lookups, clean_valid_rows
from regiscope.plans.stored import CLEAN_TABLE
from regiscope.schemas import CLEAN_COLS
from regiscope.sinks.store import TableStore

QUARANTINE_TABLE = "registry_quarantine"
RESTORED_TABLE = "nppes_providers_restored"
AUDIT_COLS = ["created_at", "updated_at"]

_log = logging.getLogger(__name__)


def nulls_last(value: Column) -> Column:
    """A key that sorts ascending like `value`, with NULL after everything else."""
    return F.struct(value.isNull().alias("missing"), value.alias("value"))


# ---- the next full file -----------------------------------------------------------------

def compare_release(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """One row per provider of either table, with release_status.

    'new' is only in `fresh`, 'missing' only in `stored`; 'changed' differs in a column other than
    the audit stamps (NULL equals NULL), the rest is 'unchanged'.  New and changed providers take the
    fresh values and stamps, but keep their created_at; the others stay as stored.
    """
    compared = [c for c in CLEAN_COLS if c not in AUDIT_COLS]
    old = stored.select(F.col("npi").alias("_old"), F.struct(*CLEAN_COLS).alias("old"))
    new = fresh.select(F.col("npi").alias("_new"), F.struct(*CLEAN_COLS).alias("new"))
    same = F.struct(*[F.col(f"old.{c}") for c in compared]).eqNullSafe(
        F.struct(*[F.col(f"new.{c}") for c in compared]))
    status = (F.when(F.col("_old").isNull(), "new").when(F.col("_new").isNull(), "missing")
              .when(same, "unchanged").otherwise("changed"))
    joined = old.join(new, F.col("_old") == F.col("_new"), "full").withColumn("release_status", status)
    taken = F.col("release_status").isin("new", "changed")
    values = {c: F.when(taken, F.col(f"new.{c}")).otherwise(F.col(f"old.{c}")) for c in CLEAN_COLS}
    values["created_at"] = F.coalesce("old.created_at", "new.created_at")
    return joined.select(*[value.alias(c) for c, value in values.items()], "release_status")


def load_release(store: TableStore, registry: DataFrame, lookups: Lookups,
                 run_ts: dt.datetime | str) -> dict[str, int]:
    """Load a full registry file over the stored clean table; providers per release_status.

    Invalid rows of the file are kept in the quarantine table with their reasons.  Providers that
    the file no longer lists stay.  Loading the same file again changes only release_status.
    """
    screened = screen_registry(registry)
    store.write(QUARANTINE_TABLE, screened.failed, keep_when_empty=False)
    fresh = clean_valid_rows(screened.valid, lookups, run_ts)
    store.write(CLEAN_TABLE, compare_release(store.read(CLEAN_TABLE), fresh), keep_when_empty=False)
    report = {r["release_status"]: r["count"] for r in
              store.read(CLEAN_TABLE).groupBy("release_status").count().collect()}
    _log.info("full release loaded: %s", report)
    return report


# ---- restored rows ------------------------------------------------------------------------

def _entity_code() -> Column:
    """The code of a set-aside row; an unreadable one is told by which name is filled in, else NULL."""
    def filled(name: str) -> Column:
        return F.coalesce(F.col(name).rlike(r"(?U)\S"), F.lit(False))

    organization, person = filled("provider_organization_name"), filled("provider_last_name")
    return (F.when(~F.col("reason").isin(ENTITY_CODE_FORMAT, ENTITY_CODE_VALUE), F.col("entity_type_code"))
            .when(organization & ~person, "2").when(person & ~organization, "1"))


def restorable_rows(failed: DataFrame, clean: DataFrame) -> DataFrame:
    """The newest usable set-aside row of each provider that the clean table lacks.

    `failed` has distinct registry rows with `reason`.  Rows with a malformed NPI, or an unreadable
    entity code that the names do not settle, are not usable.  The latest valid last_update_date
    wins; among equal ones the row that sorts first, column by column.
    """
    cols = [c for c in failed.columns if c not in ("reason", "rows")]
    usable = (failed.where((F.col("reason") != NPI_FORMAT) & _entity_code().isNotNull())
              .withColumn(KEY, npi_key(F.col("npi"))))
    wanted = broadcast_if_small(usable.select(F.col(KEY).alias("_wanted")).distinct())
    present = clean.select("npi").join(wanted, F.col("npi") == F.col("_wanted"), "left_semi")
    absent = usable.join(broadcast_if_small(present.select(F.col("npi").alias("_present"))),
                         F.col(KEY) == F.col("_present"), "left_anti")
    # The sort key holds the whole row, so its minimum is the row itself.
    newest_first = nulls_last(-F.unix_date(parse_mdy(F.col("last_update_date"))))
    order = F.struct(newest_first.alias("_age"), *[nulls_last(F.col(c)).alias(c) for c in cols], "reason")
    return (absent.groupBy(KEY).agg(F.min(order).alias("_row"))
            .select(KEY, *[F.col(f"_row.{c}.value").alias(c) for c in cols], "_row.reason"))


def restore_quarantined(store: TableStore, registry: DataFrame, lookups: Lookups,
                        run_ts: dt.datetime | str) -> dict[str, int]:
    """Add providers that validation set aside to the stored clean table; providers per reason.

    Existing clean rows never change, and a second run restores nothing more.  The restored
    providers are written as a table of their own with their reasons; the rows that stay out are
    kept in the quarantine table, among them those of providers restored by an earlier run.
    """
    store.write(QUARANTINE_TABLE, screen_registry(registry).failed, keep_when_empty=False)
    failed = store.read(QUARANTINE_TABLE)
    chosen = restorable_rows(failed, store.read(CLEAN_TABLE))
    store.write(f"{RESTORED_TABLE}_raw", chosen, keep_when_empty=False)
    chosen = store.read(f"{RESTORED_TABLE}_raw")
    rows = chosen.withColumn("entity_type_code", _entity_code())
    store.write(RESTORED_TABLE, clean_valid_rows(rows, lookups, run_ts, carry=("reason",)),
                keep_when_empty=False)
    restored = store.read(RESTORED_TABLE)
    cols = [c for c in failed.columns if c != "rows"]
    mark = chosen.select(F.struct(*cols).alias("_chosen"))
    left = failed.join(mark, F.struct(*cols).eqNullSafe(F.col("_chosen")), "left_anti")
    store.write(CLEAN_TABLE, restored.drop("reason"), append=True)
    store.write(QUARANTINE_TABLE, left, keep_when_empty=False)
    report = {r["reason"]: r["count"] for r in restored.groupBy("reason").count().collect()}
    _log.info("providers restored: %s", report)
    return report

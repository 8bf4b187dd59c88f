"""Changes to the stored provider tables: every run writes a new version, then switches to it.

A run that fails leaves the version before it current.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiscope.functions.dates import ntz_literal
from regiscope.operators.joins import broadcast_if_small
from regiscope.operators.merge import upsert_by_key
from regiscope.plans.census_reports import county_measures
from regiscope.plans.clean import Lookups
from regiscope.plans.deactivations import deactivation_flags, deactivation_rows, latest_status
from regiscope.plans.updates import cleaned_winners, invalid_update_rows
from regiscope.schemas import CLEAN_COLS
from regiscope.sinks.store import TableStore
from regiscope.sources.census import census_population_load

CLEAN_TABLE = "nppes_providers_clean"
FLAGGED_TABLE = "nppes_providers_flagged"
CENSUS_TABLE = "census_county_population"
REJECTED_UPDATES = "npi_weekly_updates_rejected"
UPDATE_WINNERS = "npi_weekly_update_winners"

_log = logging.getLogger(__name__)


@dataclass
class MergeReport:
    """Providers inserted and updated by a merge, and update rows set aside."""

    inserted: int
    updated: int
    rejected: int


def append_census_replies(store: TableStore, payloads: DataFrame) -> int:
    """Append the county rows of all good replies in one commit, oldest first; rows appended.

    A reply that was appended before adds its rows again.
    """
    appended = store.write(CENSUS_TABLE, census_population_load(
        payloads.orderBy("fetched_at", "payload_id")), append=True)
    _log.info("census rows appended: %d", appended)
    return appended


def _merged(store: TableStore, updates: DataFrame, lookups: Lookups,
            run_ts: dt.datetime | str) -> tuple[DataFrame, int, int, int]:
    """The merged clean table, and the rows stored before, changed and rejected.

    The winning rows are written once, since the merge reads them several times.
    """
    clean = store.read(CLEAN_TABLE).select(*CLEAN_COLS)
    rejected = store.write(REJECTED_UPDATES, invalid_update_rows(updates), keep_when_empty=False)
    changed = store.write(UPDATE_WINNERS, cleaned_winners(updates, lookups, run_ts)
                          .drop("ingested_at"), keep_when_empty=False)
    merged = upsert_by_key(clean, store.read(UPDATE_WINNERS), ntz_literal(run_ts))
    return merged, clean.count(), changed, rejected


def _commit(store: TableStore, table: DataFrame, before: int, changed: int,
            rejected: int) -> MergeReport:
    inserted = store.write(CLEAN_TABLE, table, keep_when_empty=False) - before
    report = MergeReport(inserted, changed - inserted, rejected)
    _log.info("weekly updates merged: %s", report)
    return report


def merge_weekly_updates(store: TableStore, updates: DataFrame, lookups: Lookups,
                         run_ts: dt.datetime | str) -> MergeReport:
    """Merge each provider's newest valid update row into the stored clean table."""
    return _commit(store, *_merged(store, updates, lookups, run_ts))


def store_deactivation_flags(store: TableStore, deactivations: DataFrame) -> int:
    """Write the stored clean table with deactivation dates and is_active; rows written."""
    status = latest_status(deactivation_rows(deactivations))
    return store.write(FLAGGED_TABLE, deactivation_flags(store.read(CLEAN_TABLE), status),
                       keep_when_empty=False)


def bring_up_to_date(store: TableStore, updates: DataFrame, deactivations: DataFrame,
                     payloads: DataFrame, lookups: Lookups,
                     run_ts: dt.datetime | str) -> tuple[MergeReport, int]:
    """Merge updates, mark deactivated providers and attach county measures in one new version.

    Every provider is kept, and a second run with the same inputs changes nothing.  Returns the
    merge report and the number of deactivated providers.
    """
    merged, *counts = _merged(store, updates, lookups, run_ts)
    flagged = deactivation_flags(merged, latest_status(deactivation_rows(deactivations)))
    measures = county_measures(payloads).withColumnRenamed("county_fips5", "_fips")
    full = flagged.join(broadcast_if_small(measures), F.col("county_fips") == F.col("_fips"),
                        "left").drop("_fips")
    report = _commit(store, full, *counts)
    deactivated = store.read(CLEAN_TABLE).where("not is_active").count()
    _log.info("deactivated providers: %d", deactivated)
    return report, deactivated

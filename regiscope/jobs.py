"""Runnable jobs: each takes a SparkSession and a data folder holding the input tables.

Every job reads the folder's Parquet tables and returns a lazy DataFrame; nothing is
collected.  Jobs that write (exports, merges, streams, the full refresh) put their
output under the session's checkpoint folder (`spark.checkpoint.dir`), which on a
cluster is shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiscope.operators import geography as geo
from regiscope.operators import quarantine as rules
from regiscope.operators.normalize import NORMALIZED_COLS, normalize_providers
from regiscope.operators.scoring import add_entity_name_and_type, add_quality
from regiscope.operators.specialty import attach_primary_specialty
from regiscope.plans import (census_reports, county_moves, county_repairs, deactivations, drift,
                             inference, refresh, release, reports, stored, supply, updates, views)
from regiscope.plans.clean import (DEFAULT_RUN_TS, Lookups, clean_registry as build_clean,
                                   clean_valid_rows)
from regiscope.schemas import EXPORT_COLS
from regiscope.sinks import csv as csv_sink
from regiscope.sinks.parts import PartedTable
from regiscope.sinks.store import TableStore
from regiscope.sources import census
from regiscope.sources.crosswalk import county_names, load_zip_county as parse_crosswalk
from regiscope.sources.tables import (CENSUS_PAYLOADS, COUNTY_NAMES, CROSSWALK, DEACTIVATIONS,
                                      REGISTRY, TAXONOMY, WEEKLY_UPDATES, exact_path_glob,
                                      read_table, table_path)
from regiscope.streaming import deactivations as deactivation_stream_mod
from regiscope.streaming import monitor
from regiscope.streaming import updates as update_stream
from regiscope.workspace import new_run_dir

# Load time of the weekly update merge when a run passes none.
DEFAULT_MERGE_TS = "2025-07-21 00:00:00"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def lookups(spark: SparkSession, folder: str) -> Lookups:
    return Lookups.build(_table(spark, folder, TAXONOMY), _table(spark, folder, CROSSWALK),
                         _table(spark, folder, COUNTY_NAMES), _table(spark, folder, CENSUS_PAYLOADS))


def _candidates(spark: SparkSession, folder: str) -> DataFrame:
    return geo.zip_candidates(parse_crosswalk(_table(spark, folder, CROSSWALK)),
                              county_names(_table(spark, folder, COUNTY_NAMES)),
                              census.census_population_rows(_table(spark, folder, CENSUS_PAYLOADS)))


def _valid_rows(spark: SparkSession, folder: str) -> DataFrame:
    return rules.screen_registry(_table(spark, folder, REGISTRY)).valid


def _stored_clean(spark: SparkSession, folder: str, run: str) -> DataFrame:
    clean_registry(spark, folder).write.parquet(f"{run}/baseline")
    return spark.read.parquet(f"{run}/baseline")


def _clean_store(spark: SparkSession, folder: str, label: str) -> TableStore:
    """A new table store that holds the clean table."""
    store = TableStore(spark, new_run_dir(spark, label))
    store.write(stored.CLEAN_TABLE, clean_registry(spark, folder), keep_when_empty=False)
    return store


# ---- registry rules and cleaning ------------------------------------------------------

def clean_registry(spark: SparkSession, folder: str) -> DataFrame:
    """The clean provider table, one row per valid provider."""
    return build_clean(_table(spark, folder, REGISTRY), lookups(spark, folder), DEFAULT_RUN_TS)


def clean_registry_empty_text(spark: SparkSession, folder: str) -> DataFrame:
    """The clean table as a loader storing missing text as '' would have produced it."""
    return build_clean(_table(spark, folder, REGISTRY), lookups(spark, folder), DEFAULT_RUN_TS,
                       nulls_as_empty=True)


def registry_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Registry rows set aside by the table rules, with the first rule each breaks."""
    return rules.registry_quarantine(_table(spark, folder, REGISTRY))


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of each registry table rule."""
    return rules.constraint_violations(_table(spark, folder, REGISTRY))


def provider_normalization(spark: SparkSession, folder: str) -> DataFrame:
    """Trimmed, cut name and address fields and the ZIP5 of every valid provider."""
    return normalize_providers(_valid_rows(spark, folder), keep_slots=False).select(*NORMALIZED_COLS)


def primary_specialty(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid provider's primary taxonomy code and its labels."""
    providers = normalize_providers(_valid_rows(spark, folder))
    return attach_primary_specialty(providers, lookups(spark, folder).taxonomy).select(
        "npi", "primary_taxonomy_code", "taxonomy_grouping", "taxonomy_classification",
        "taxonomy_specialization")


def entity_name_and_type(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid provider's entity type label and display name."""
    providers = normalize_providers(_valid_rows(spark, folder), keep_slots=False)
    return add_entity_name_and_type(providers).select("npi", "entity_type", "entity_name")


def quality_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """The four quality flags and the score of each valid provider."""
    lk = lookups(spark, folder)
    providers = attach_primary_specialty(normalize_providers(_valid_rows(spark, folder)), lk.taxonomy)
    providers = add_quality(geo.assign_county(add_entity_name_and_type(providers), lk.zip_winners))
    return providers.select("npi", "has_complete_address", "has_valid_zip",
                            "has_primary_taxonomy", "has_county_info", "data_quality_score")


# ---- geography ------------------------------------------------------------------------

def load_zip_county(spark: SparkSession, folder: str) -> DataFrame:
    """The ZIP-to-county crosswalk with exact decimal ratios."""
    return parse_crosswalk(_table(spark, folder, CROSSWALK))


def zip_primary_county(spark: SparkSession, folder: str) -> DataFrame:
    """The county chosen for each crosswalk ZIP."""
    return geo.zip_primary_county(_candidates(spark, folder))


def county_rule_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    """ZIPs whose county changes when ranked by address ratio instead of population."""
    return geo.county_rule_disagreements(_candidates(spark, folder))


def provider_county_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """The county each valid provider is assigned to through its ZIP5."""
    providers = normalize_providers(_valid_rows(spark, folder), keep_slots=False)
    return geo.assign_county(providers.select("npi", "provider_postal_code_clean"),
                             lookups(spark, folder).zip_winners).select(
        "npi", "county_fips", "county_name", "state_name", "zip_county_ratio")


def ratio_weighted_county_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Providers apportioned to counties by the crosswalk's total address ratio."""
    providers = normalize_providers(_valid_rows(spark, folder), keep_slots=False)
    return geo.ratio_weighted_county_counts(providers,
                                            parse_crosswalk(_table(spark, folder, CROSSWALK)))


def recover_missing_counties(spark: SparkSession, folder: str) -> DataFrame:
    """Providers that get another county once their damaged or missing ZIP is repaired."""
    return county_repairs.recover_missing_counties(clean_registry(spark, folder),
                                                   _table(spark, folder, CROSSWALK),
                                                   lookups(spark, folder).zip_winners)


# ---- census ---------------------------------------------------------------------------

def census_population_load(spark: SparkSession, folder: str) -> DataFrame:
    """The stored census table after appending every good saved reply to it."""
    store = TableStore(spark, new_run_dir(spark, "census"))
    payloads = _table(spark, folder, CENSUS_PAYLOADS)
    appended = stored.append_census_replies(store, payloads)
    return (store.read(stored.CENSUS_TABLE) if appended
            else census.census_population_load(payloads))


def census_payload_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Load outcome of each saved census reply."""
    return census.census_payload_validation(_table(spark, folder, CENSUS_PAYLOADS))


def _census_rows(spark: SparkSession, folder: str) -> DataFrame:
    return census.census_population_rows(_table(spark, folder, CENSUS_PAYLOADS))


def census_latest_population(spark: SparkSession, folder: str) -> DataFrame:
    """One current population per county from the appended census rows."""
    return census_reports.census_latest_population(_census_rows(spark, folder))


def county_extra_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Each clean provider with its county's population, income and home value."""
    return census_reports.county_extra_measures(clean_registry(spark, folder),
                                                _table(spark, folder, CENSUS_PAYLOADS))


def providers_per_capita(spark: SparkSession, folder: str) -> DataFrame:
    """Clean providers per 100,000 residents of their county."""
    latest = census_reports.census_latest_population(_census_rows(spark, folder))
    return census_reports.providers_per_capita(clean_registry(spark, folder), latest)


def county_specialty_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Populated counties with no clean provider in a taxonomy grouping."""
    latest = census_reports.census_latest_population(_census_rows(spark, folder))
    return census_reports.county_specialty_gaps(latest, _table(spark, folder, TAXONOMY),
                                                clean_registry(spark, folder))


def county_taxonomy_density(spark: SparkSession, folder: str) -> DataFrame:
    """Providers per 100,000 residents per county and grouping, with shortage ranks."""
    latest = census_reports.census_latest_population(_census_rows(spark, folder))
    return census_reports.county_taxonomy_density(latest, _table(spark, folder, TAXONOMY),
                                                  clean_registry(spark, folder))


# ---- views and reports over the clean table --------------------------------------------

def export_view(spark: SparkSession, folder: str) -> DataFrame:
    """The 15-column export view in NPI order, published as a temp view."""
    return views.export_view(clean_registry(spark, folder))


def final_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 19-column report view, published as a temp view."""
    return views.final_report(clean_registry(spark, folder))


def export_page(spark: SparkSession, folder: str, chunk_size: int = 50_000,
                chunk_offset: int = 0) -> DataFrame:
    """One page of the export view in NPI order."""
    return views.export_page(views.export_view(clean_registry(spark, folder), name=None),
                             chunk_size, chunk_offset)


def county_coverage_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Clean providers with and without a county name, and the coverage percentage."""
    return reports.county_coverage_stats(clean_registry(spark, folder))


def county_provider_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clean providers per county, entity type and taxonomy grouping."""
    return reports.county_provider_counts(clean_registry(spark, folder))


def county_provider_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Clean providers per state, county and grouping with subtotals."""
    return reports.county_provider_rollup(clean_registry(spark, folder))


def state_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and flag shares per practice state."""
    return reports.state_quality_summary(clean_registry(spark, folder))


def colocated_providers(spark: SparkSession, folder: str) -> DataFrame:
    """Practice sites shared by two or more clean providers."""
    return reports.colocated_providers(clean_registry(spark, folder))


def state_mismatch_report(spark: SparkSession, folder: str) -> DataFrame:
    """Clean providers whose county lies outside their practice state."""
    return reports.state_mismatch_report(clean_registry(spark, folder),
                                         county_names(_table(spark, folder, COUNTY_NAMES)))


def unknown_taxonomy_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Primary codes that match no entry of the code list."""
    taxonomy = _table(spark, folder, TAXONOMY)
    providers = attach_primary_specialty(normalize_providers(_valid_rows(spark, folder)),
                                         lookups(spark, folder).taxonomy)
    return reports.unknown_taxonomy_codes(providers, taxonomy)


def postal_code_forms(spark: SparkSession, folder: str) -> DataFrame:
    """Raw postal codes by form per state."""
    return reports.postal_code_forms(_table(spark, folder, REGISTRY))


def taxonomy_switch_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How valid providers mark their primary specialty."""
    return reports.taxonomy_switch_profile(_valid_rows(spark, folder))


def duplicate_npi_report(spark: SparkSession, folder: str) -> DataFrame:
    """NPIs held by two or more registry rows and whether the copies disagree."""
    return reports.duplicate_npi_report(_table(spark, folder, REGISTRY))


def crosswalk_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Per ZIP checks of the crosswalk."""
    return reports.crosswalk_validation(parse_crosswalk(_table(spark, folder, CROSSWALK)),
                                        county_names(_table(spark, folder, COUNTY_NAMES)))


def county_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """County FIPS codes listed more than once in the names table."""
    return reports.county_name_conflicts(county_names(_table(spark, folder, COUNTY_NAMES)))


def approx_distinct_npis_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct NPIs per raw practice state."""
    return reports.approx_distinct_npis_by_state(_table(spark, folder, REGISTRY))


# ---- deactivations ----------------------------------------------------------------------

def deactivation_latest_status(spark: SparkSession, folder: str) -> DataFrame:
    """Each listed NPI's current deactivation status."""
    return deactivations.deactivation_latest_status(_table(spark, folder, DEACTIVATIONS),
                                                    _table(spark, folder, REGISTRY))


def deactivation_flags(spark: SparkSession, folder: str) -> DataFrame:
    """The clean table with deactivation dates and an is_active flag."""
    store = _clean_store(spark, folder, "deactivation-flags")
    stored.store_deactivation_flags(store, _table(spark, folder, DEACTIVATIONS))
    return store.read(stored.FLAGGED_TABLE)


def reactivated_providers(spark: SparkSession, folder: str) -> DataFrame:
    """Providers that are active again after a deactivation, with the gap in days."""
    return deactivations.reactivated_providers(deactivation_latest_status(spark, folder))


def deactivated_by_county(spark: SparkSession, folder: str) -> DataFrame:
    """Active and deactivated clean providers per county."""
    return deactivations.deactivated_by_county(deactivation_flags(spark, folder))


def county_supply_by_year(spark: SparkSession, folder: str, first_year: int = 2005,
                          last_year: int = 2025) -> DataFrame:
    """Providers enumerated and active per year, county and taxonomy grouping."""
    clean = clean_valid_rows(_valid_rows(spark, folder), lookups(spark, folder),
                             carry=("provider_enumeration_date",))
    status = deactivations.latest_status(
        deactivations.deactivation_rows(_table(spark, folder, DEACTIVATIONS)))
    return supply.county_supply_by_year(deactivations.deactivation_flags(clean, status),
                                        first_year, last_year)


# ---- weekly updates -----------------------------------------------------------------------

def weekly_update_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The stored clean table after merging the weekly update files into it."""
    store = _clean_store(spark, folder, "weekly-update-merge")
    stored.merge_weekly_updates(store, _table(spark, folder, WEEKLY_UPDATES),
                                lookups(spark, folder), DEFAULT_MERGE_TS)
    return store.read(stored.CLEAN_TABLE)


def current_provider_database(spark: SparkSession, folder: str) -> DataFrame:
    """Every provider with weekly updates, deactivation status and county measures applied."""
    store = _clean_store(spark, folder, "provider-database")
    stored.bring_up_to_date(store, _table(spark, folder, WEEKLY_UPDATES),
                            _table(spark, folder, DEACTIVATIONS),
                            _table(spark, folder, CENSUS_PAYLOADS), lookups(spark, folder),
                            DEFAULT_MERGE_TS)
    return store.read(stored.CLEAN_TABLE)


def provider_address_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Providers that weekly updates move to another county, and when."""
    return county_moves.provider_address_changes(clean_registry(spark, folder),
                                                 _table(spark, folder, WEEKLY_UPDATES),
                                                 lookups(spark, folder).zip_winners)


def weekly_county_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Providers per county before and after each update week, added and moved."""
    clean = _stored_clean(spark, folder, new_run_dir(spark, "county-flow"))
    return county_moves.weekly_county_flow(clean, _table(spark, folder, WEEKLY_UPDATES),
                                           lookups(spark, folder).zip_winners)


def update_change_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Fields changed and providers added by the weekly update merge."""
    changes = updates.cleaned_winners(_table(spark, folder, WEEKLY_UPDATES), lookups(spark, folder),
                                      DEFAULT_MERGE_TS)
    return updates.update_change_audit(clean_registry(spark, folder), changes)


def update_format_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each weekly file's values depart in form from the registry, per column."""
    return drift.update_format_drift(_table(spark, folder, REGISTRY), _table(spark, folder, WEEKLY_UPDATES))


def out_of_order_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Update rows older than the same provider's row in an earlier week."""
    return updates.out_of_order_updates(_table(spark, folder, WEEKLY_UPDATES))


def provider_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Dated versions of each provider's tracked fields across the baseline and weekly files."""
    return updates.provider_version_history(clean_registry(spark, folder),
                                            _table(spark, folder, WEEKLY_UPDATES),
                                            lookups(spark, folder))


def restore_quarantined_providers(spark: SparkSession, folder: str) -> DataFrame:
    """Providers brought back into the stored clean table after validation had set them aside."""
    store = _clean_store(spark, folder, "restore-quarantined")
    release.restore_quarantined(store, _table(spark, folder, REGISTRY), lookups(spark, folder),
                                DEFAULT_RUN_TS)
    return store.read(release.RESTORED_TABLE)


def entity_type_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted entity type of records set aside for an unreadable entity code."""
    screened = rules.screen_registry(_table(spark, folder, REGISTRY))
    return inference.entity_type_inference(screened.valid, screened.failed)


# ---- exports and the full run -----------------------------------------------------------

def export_clean_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the export view as one fully quoted CSV file and read it back as text."""
    target = f"{new_run_dir(spark, 'export')}/nppes_clean_export.csv"
    csv_sink.export_csv_quoted(views.export_view(clean_registry(spark, folder), name=None), target)
    return csv_sink.read_export(spark, target, EXPORT_COLS)


def export_csv_plain(spark: SparkSession, folder: str) -> DataFrame:
    """Write the export view as minimally quoted CSV and read it back as text."""
    target = f"{new_run_dir(spark, 'export')}/nppes_export_plain.csv"
    csv_sink.export_csv_plain(views.export_view(clean_registry(spark, folder), name=None), target)
    return csv_sink.read_export(spark, target, EXPORT_COLS)


def registry_refresh_run(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the five inputs, rebuild the clean table, publish and export; rows per stage."""
    return refresh.registry_refresh_run(spark, refresh.stored_inputs(spark, folder),
                                        new_run_dir(spark, "refresh"), DEFAULT_RUN_TS,
                                        export_csv=True)


# ---- streams ----------------------------------------------------------------------------

def _file_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stream of the table's files.  A batch takes every file that has arrived, since each one rewrites
    the stored rows that share a part with its changes, however few these are."""
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    return spark.readStream.schema(schema).parquet(exact_path_glob(path))


def weekly_update_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the weekly update rows as a stream; the stored clean table after every row."""
    run = new_run_dir(spark, "weekly-update-stream")
    table = PartedTable(spark, f"{run}/clean")
    update_stream.create_clean_table(table, clean_registry(spark, folder))
    update_stream.start_update_stream(_file_stream(spark, folder, WEEKLY_UPDATES), table,
                                      lookups(spark, folder), f"{run}/checkpoint").awaitTermination()
    return update_stream.current_clean_table(table)


def deactivation_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Flag deactivations as list rows stream in; the stored flagged table after every row."""
    run = new_run_dir(spark, "deactivation-stream")
    table = PartedTable(spark, f"{run}/flagged")
    deactivation_stream_mod.create_flagged_table(table, clean_registry(spark, folder))
    deactivation_stream_mod.start_deactivation_stream(
        _file_stream(spark, folder, DEACTIVATIONS), table, f"{run}/checkpoint").awaitTermination()
    return deactivation_stream_mod.current_flags(table)


def update_arrival_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Per weekly update file, as its rows stream in: volume, providers and lateness."""
    run = new_run_dir(spark, "update-arrivals")
    query = monitor.start_monitor_stream(_file_stream(spark, folder, WEEKLY_UPDATES),
                                         f"{run}/monitor", f"{run}/checkpoint")
    query.awaitTermination()
    return monitor.arrival_report(spark, f"{run}/monitor", _table(spark, folder, REGISTRY))

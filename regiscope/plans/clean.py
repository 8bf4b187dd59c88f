"""The clean provider table.

Chain: screen raw rows against the table rules, normalize text and ZIP, pick the primary
specialty, label and name the entity, attach the county chosen for the ZIP, flag and
score quality, and stamp the audit columns.  Lookups are joined by broadcast after a
size check; the only shuffles of registry data are the NPI counts of the duplicate rule.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiscope.functions.dates import ntz_literal
from regiscope.operators.geography import assign_county, zip_candidates, zip_primary_county
from regiscope.operators.normalize import normalize_providers
from regiscope.operators.quarantine import screen_registry
from regiscope.operators.scoring import add_entity_name_and_type, add_quality
from regiscope.operators.specialty import attach_primary_specialty, taxonomy_labels
from regiscope.schemas import CLEAN_COLUMNS, CLEAN_COLS
from regiscope.sources.census import census_population_rows
from regiscope.sources.crosswalk import county_names, load_zip_county

# Load time stamped on rows when a run passes none (kept fixed so reruns are repeatable).
DEFAULT_RUN_TS = dt.datetime(2025, 7, 1, 0, 0, 0)


@dataclass
class Lookups:
    """Lookup tables the cleaning job joins: specialty labels and the county of each ZIP."""

    taxonomy: DataFrame
    zip_winners: DataFrame

    @classmethod
    def build(cls, taxonomy: DataFrame, crosswalk: DataFrame, names: DataFrame,
              census_payloads: DataFrame) -> "Lookups":
        candidates = zip_candidates(load_zip_county(crosswalk), county_names(names),
                                    census_population_rows(census_payloads))
        return cls(taxonomy_labels(taxonomy), zip_primary_county(candidates))

    @classmethod
    def from_loaded(cls, taxonomy: DataFrame, zip_county: DataFrame, names: DataFrame,
                    census_rows: DataFrame | None) -> "Lookups":
        """Lookups from stored tables: a loaded crosswalk and loaded census rows."""
        if census_rows is None:
            census_rows = zip_county.sparkSession.createDataFrame(
                [], "name string, population int, state_fips string, county_fips string")
        candidates = zip_candidates(zip_county, county_names(names), census_rows)
        return cls(taxonomy_labels(taxonomy), zip_primary_county(candidates))


def clean_valid_rows(valid: DataFrame, lookups: Lookups,
                     run_ts: dt.datetime | str = DEFAULT_RUN_TS,
                     carry: tuple[str, ...] = ()) -> DataFrame:
    """Turn screened registry rows into clean-table rows, one per row given.

    `carry` names input columns kept after the clean columns (such as an update's week).
    """
    providers = normalize_providers(valid, carry=carry)
    providers = attach_primary_specialty(providers, lookups.taxonomy)
    providers = add_entity_name_and_type(providers)
    providers = assign_county(providers, lookups.zip_winners)
    providers = add_quality(providers)
    ts = ntz_literal(run_ts)
    providers = providers.withColumns({
        "primary_taxonomy_switch": F.lit(None).cast("string"),
        "zip_county_ratio": F.round(F.col("zip_county_ratio"), 4).cast("decimal(5,4)"),
        "created_at": ts,
        "updated_at": ts,
    })
    return providers.select(*[F.col(c).cast(t).alias(c) for c, t in CLEAN_COLUMNS], *carry)


def clean_registry(registry: DataFrame, lookups: Lookups,
                   run_ts: dt.datetime | str = DEFAULT_RUN_TS,
                   nulls_as_empty: bool = False) -> DataFrame:
    """Rebuild the clean provider table from the raw registry file.

    With `nulls_as_empty`, every missing text value other than the NPI is first stored
    as '', reproducing a loader that wrote NULL as an empty field: every address then
    counts as complete and the fallback primary code is always slot 1.
    """
    return clean_valid_rows(screen_registry(registry, empty_text=nulls_as_empty).valid,
                            lookups, run_ts)


__all__ = ["CLEAN_COLS", "DEFAULT_RUN_TS", "Lookups", "clean_registry", "clean_valid_rows"]

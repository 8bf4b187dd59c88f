"""A full refresh run: stage the five inputs, rebuild the clean table, publish and export.

Each input is staged as a stored table (a new version, switched to when written); census
replies are appended to theirs.  An input that is absent or empty leaves its stored table as it was, so the run rebuilds
from the last good copy.  The clean table is rebuilt from the stored inputs, written
through the same store, and the export view is published over it.  The run returns the
rows each stage handled.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from regiscope.operators.quarantine import screen_registry
from regiscope.plans.clean import DEFAULT_RUN_TS, Lookups, clean_valid_rows
from regiscope.plans.stored import CENSUS_TABLE, CLEAN_TABLE, append_census_replies
from regiscope.plans.views import export_view
from regiscope.schemas import (COUNTY_NAME_COLS, CROSSWALK_RATIO_COLS, CROSSWALK_TEXT_COLS,
                               PUBLISHED_HEADERS, REGISTRY_COLS, TAXONOMY_COLS)
from regiscope.sinks.csv import export_csv_quoted
from regiscope.sinks.files import copying_wide_rows
from regiscope.sinks.store import TableStore
from regiscope.sources.crosswalk import county_names, load_zip_county
from regiscope.sources.csv import bind_headers, read_csv_text
from regiscope.sources.tables import (CENSUS_PAYLOADS, COUNTY_NAMES, CROSSWALK, REGISTRY, TAXONOMY,
                                      read_table)


@dataclass
class RefreshInputs:
    """The five inputs; None stands for one that is absent."""

    registry: DataFrame | None
    taxonomy: DataFrame | None
    zip_county: DataFrame | None
    county_names: DataFrame | None
    census_payloads: DataFrame | None


def if_present(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What `read` returns, or None when its files are absent or have no columns."""
    try:
        df = read()
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
    return df if df.columns else None


def stored_inputs(spark: SparkSession, folder: str) -> RefreshInputs:
    """Inputs from the Parquet tables of a data folder."""
    return RefreshInputs(*[if_present(lambda: read_table(spark, folder, name)) for name in
                           (REGISTRY, TAXONOMY, CROSSWALK, COUNTY_NAMES, CENSUS_PAYLOADS)])


def published_inputs(spark: SparkSession, registry: str, taxonomy: str, zip_county: str,
                     county_names: str, census_payloads: str,
                     registry_format: str = "parquet") -> RefreshInputs:
    """Inputs from downloaded files: the registry under its published headers, lookups as CSV.

    Each path is a file or a folder of files.  `registry_format` is 'parquet' or 'csv'; CSV files
    are read by one task each, so a large registry should come as several.
    """
    if registry_format not in ("parquet", "csv"):
        raise ValueError(f"unknown registry format: {registry_format}")

    def bound(read: Callable[[], DataFrame], headers: dict[str, str]) -> DataFrame | None:
        df = if_present(read)
        return None if df is None else bind_headers(df, headers)

    def lookup(path: str, columns: list[str]) -> DataFrame | None:
        return bound(lambda: read_csv_text(spark, path), {c: c for c in columns})

    read_registry = spark.read.parquet if registry_format == "parquet" else partial(read_csv_text, spark)
    return RefreshInputs(
        bound(lambda: read_registry(registry), {c: PUBLISHED_HEADERS[c] for c in REGISTRY_COLS}),
        lookup(taxonomy, TAXONOMY_COLS),
        lookup(zip_county, CROSSWALK_TEXT_COLS + CROSSWALK_RATIO_COLS),
        lookup(county_names, COUNTY_NAME_COLS),
        if_present(lambda: spark.read.parquet(census_payloads)))


def registry_refresh_run(spark: SparkSession, inputs: RefreshInputs, out_root: str,
                         run_ts: dt.datetime | str = DEFAULT_RUN_TS,
                         export_csv: bool = True) -> DataFrame:
    """Run the whole refresh and return (stage, rows) for each stage."""
    store = TableStore(spark, out_root)
    stages: list[tuple[str, int]] = []
    staging = [
        ("registry_loaded", "npi_registry", inputs.registry, lambda df: df),
        ("taxonomy_loaded", "nucc_taxonomy", inputs.taxonomy, lambda df: df.select(*TAXONOMY_COLS)),
        ("zip_county_loaded", "zip_county", inputs.zip_county, load_zip_county),
        ("county_names_loaded", "ssa_fips_state_county", inputs.county_names, county_names),
    ]
    with copying_wide_rows(spark):
        for stage, table, df, prepare in staging:
            stages.append((stage, 0 if df is None else store.write(table, prepare(df))))
    stages.append(("census_loaded", 0 if inputs.census_payloads is None
                   else append_census_replies(store, inputs.census_payloads)))

    registry = store.read("npi_registry")
    taxonomy = store.read("nucc_taxonomy")
    crosswalk = store.read("zip_county")
    names = store.read("ssa_fips_state_county")
    missing = [n for n, d in [("registry", registry), ("taxonomy", taxonomy),
                              ("zip_county", crosswalk), ("county_names", names)] if d is None]
    if missing:
        raise ValueError(f"no stored copy of: {', '.join(missing)}")
    census_rows = store.read(CENSUS_TABLE)
    lookups = Lookups.from_loaded(taxonomy, crosswalk, names, census_rows)

    screened = screen_registry(registry)
    quarantined = store.write("registry_quarantine", screened.failed, keep_when_empty=False)
    quarantined_rows = (store.read("registry_quarantine")
                        .agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]) if quarantined else 0
    stages.append(("quarantined", int(quarantined_rows)))
    cleaned = store.write(CLEAN_TABLE, clean_valid_rows(screened.valid, lookups, run_ts),
                          keep_when_empty=False, analyze=True)
    stages.append(("cleaned", cleaned))
    clean = store.read(CLEAN_TABLE)
    view = export_view(clean)
    if export_csv:
        stages.append(("exported", export_csv_quoted(view, f"{out_root}/export/nppes_clean_export.csv")))
    return spark.createDataFrame(stages, "stage string, rows bigint")

"""Parquet tables of a registry data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

REGISTRY = "npi_registry"
WEEKLY_UPDATES = "npi_weekly_updates"
DEACTIVATIONS = "npi_deactivations"
TAXONOMY = "taxonomy_codes"
CROSSWALK = "zip_county_xwalk"
COUNTY_NAMES = "county_fips_names"
CENSUS_PAYLOADS = "census_payloads"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder; later selects prune the columns read."""
    return spark.read.parquet(table_path(folder, name))


def exact_path_glob(path: str) -> str:
    """A glob matching exactly `path`, so that a single file can feed a file stream source."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"

"""Deactivation status from the cumulative monthly lists, and flags on the clean table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiscope.functions.codes import npi_key
from regiscope.functions.dates import parse_mdy
from regiscope.operators.joins import broadcast_if_small


def deactivation_rows(deactivations: DataFrame) -> DataFrame:
    """List rows with the trimmed NPI and valid MM/DD/YYYY dates (others NULL)."""
    return deactivations.select(
        npi_key(F.col("npi")).alias("npi"), "list_published",
        parse_mdy(F.col("deactivation_date")).alias("deactivated_on"),
        parse_mdy(F.col("reactivation_date")).alias("reactivated_on"))


def latest_status(rows: DataFrame) -> DataFrame:
    """Per NPI: its latest list and the greatest dates among that list's rows.

    The maximum of (list_published, date) picks the latest list first and the greatest
    date within it, so one plain aggregate (combined map side) resolves the status; a
    later list replaces an earlier one even when its dates are NULL.
    """
    return (rows.groupBy("npi")
            .agg(F.max("list_published").alias("latest_list"),
                 F.max(F.struct("list_published", "deactivated_on")).alias("_d"),
                 F.max(F.struct("list_published", "reactivated_on")).alias("_r"),
                 F.countDistinct("list_published").alias("lists"))
            .select("npi", "latest_list", F.col("_d.deactivated_on").alias("deactivated_on"),
                    F.col("_r.reactivated_on").alias("reactivated_on"), "lists"))


def deactivation_latest_status(deactivations: DataFrame, registry: DataFrame) -> DataFrame:
    """Current deactivation status of every NPI on the lists, and whether the registry has it."""
    status = latest_status(deactivation_rows(deactivations))
    listed = broadcast_if_small(status.select(F.col("npi").alias("_listed")))
    known = (registry.select(npi_key(F.col("npi")).alias("_known"))
             .join(listed, F.col("_known") == F.col("_listed"), "left_semi").distinct())
    return (status.join(known, F.col("npi") == F.col("_known"), "left")
            .select("npi", "latest_list", "deactivated_on", "reactivated_on", "lists",
                    F.col("_known").isNotNull().alias("in_registry")))


def is_active():
    """False exactly when deactivated and not reactivated on or after that date."""
    deact, react = F.col("deactivated_on"), F.col("reactivated_on")
    inactive = deact.isNotNull() & (react.isNull() | (react < deact))
    return ~F.coalesce(inactive, F.lit(False))


def deactivation_flags(clean: DataFrame, status: DataFrame) -> DataFrame:
    """Every clean provider with deactivated_on, reactivated_on and is_active; none removed."""
    dates = status.select(F.col("npi").alias("_npi"), "deactivated_on", "reactivated_on")
    return (clean.join(broadcast_if_small(dates), F.col("npi") == F.col("_npi"), "left")
            .drop("_npi").withColumn("is_active", is_active()))


def deactivated_by_county(flags: DataFrame) -> DataFrame:
    """Active and deactivated providers per county FIPS (NULL a group of its own)."""
    return (flags.groupBy("county_fips")
            .agg(F.count(F.lit(1)).alias("providers"),
                 F.count_if(F.col("is_active")).alias("active"),
                 F.count_if(~F.col("is_active")).alias("deactivated")))


def reactivated_providers(status: DataFrame) -> DataFrame:
    """Providers that their latest list reactivates, and the days they were deactivated."""
    return (status.where(F.col("reactivated_on") >= F.col("deactivated_on"))
            .select("npi", "latest_list", "deactivated_on", "reactivated_on",
                    F.datediff("reactivated_on", "deactivated_on").alias("gap_days"),
                    "in_registry"))

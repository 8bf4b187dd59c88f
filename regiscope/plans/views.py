"""Published views of the clean table: the export view, the final report and export pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiscope.functions.names import REPORT_LABELS, entity_type_label
from regiscope.schemas import EXPORT_COLS

EXPORT_VIEW_NAME = "nppes_export_view"
FINAL_REPORT_NAME = "nppes_final_export"

FINAL_REPORT_COLS = [
    "npi", "entity_type", "entity_name", "provider_location_address_1",
    "provider_location_address_2", "provider_city", "provider_state", "provider_postal_code",
    "county_name", "state_name", "primary_taxonomy_code", "taxonomy_grouping",
    "taxonomy_classification", "taxonomy_specialization", "has_complete_address",
    "has_valid_zip", "has_primary_taxonomy", "has_county_info", "data_quality_score",
]


def export_view(clean: DataFrame, name: str | None = EXPORT_VIEW_NAME) -> DataFrame:
    """The 15 export columns, ordered by NPI; published as a temp view when `name` is given."""
    view = clean.select(*EXPORT_COLS).orderBy("npi")
    if name:
        view.createOrReplaceTempView(name)
    return view


def final_report(clean: DataFrame, name: str | None = FINAL_REPORT_NAME) -> DataFrame:
    """19-column report with Provider/Facility labels, the full cleaned postal code and flags.

    Ordered by state name, county name and entity name ascending in code-point order with
    NULLs last, then by NPI so the order is total.
    """
    report = (clean
              .withColumn("entity_type", entity_type_label(F.col("entity_type_code"), REPORT_LABELS))
              .select(*FINAL_REPORT_COLS)
              .orderBy(F.asc_nulls_last("state_name"), F.asc_nulls_last("county_name"),
                       F.asc_nulls_last("entity_name"), F.asc("npi")))
    if name:
        report.createOrReplaceTempView(name)
    return report


def export_page(view: DataFrame, chunk_size: int = 50_000, chunk_offset: int = 0) -> DataFrame:
    """Rows chunk_offset + 1 to chunk_offset + chunk_size of the view in NPI order.

    Meant for browsing: Spark plans it as a top-k over offset + size rows.  Bulk export
    writes the whole sorted view instead of paging through it.
    """
    if chunk_size < 0 or chunk_offset < 0:
        raise ValueError("chunk_size and chunk_offset must be non-negative")
    return view.orderBy("npi").offset(chunk_offset).limit(chunk_size)

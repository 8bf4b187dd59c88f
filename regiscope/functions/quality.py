"""Data quality flags and the 0 to 100 quality score."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from regiscope.functions.text import present

POINTS = 20
FLAG_COLS = ["has_complete_address", "has_valid_zip", "has_primary_taxonomy", "has_county_info"]


def quality_flags() -> dict[str, Column]:
    """The four flags; never NULL.  '' counts as present for the address parts."""
    return {
        "has_complete_address": (F.col("provider_location_address_1").isNotNull()
                                 & F.col("provider_city").isNotNull()
                                 & F.col("provider_state").isNotNull()),
        "has_valid_zip": F.col("provider_postal_code_clean").isNotNull(),
        "has_primary_taxonomy": present(F.col("primary_taxonomy_code")),
        "has_county_info": F.col("county_fips").isNotNull() & F.col("county_name").isNotNull(),
    }


def quality_score() -> Column:
    """20 points for a non-empty entity name and 20 for each true flag."""
    parts = [present(F.col("entity_name"))] + [F.col(c) for c in FLAG_COLS]
    return sum(F.when(p, F.lit(POINTS)).otherwise(F.lit(0)) for p in parts).cast("int")

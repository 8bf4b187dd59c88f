"""ZIP-to-county crosswalk and county names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiscope.schemas import (COUNTY_NAME_COLS, CROSSWALK_RATIO_COLS, CROSSWALK_TEXT_COLS,
                               RATIO_TYPE)


def load_zip_county(crosswalk: DataFrame) -> DataFrame:
    """The crosswalk with its four address ratios as exact decimal(15,10).

    Plain and exponent notation both parse ('5.2E-05' is 0.0000520000); digits past ten
    places round half up; NULL stays NULL.  ZIP, county, city and state stay text with
    their leading zeros.  Repeated pairs are kept.
    """
    return crosswalk.select(
        *[F.col(c) for c in CROSSWALK_TEXT_COLS],
        *[F.col(c).cast("string").try_cast(RATIO_TYPE).alias(c) for c in CROSSWALK_RATIO_COLS],
    )


def county_names(names: DataFrame) -> DataFrame:
    """The county names table, as stored."""
    return names.select(*COUNTY_NAME_COLS)

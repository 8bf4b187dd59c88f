"""Provider normalization: trimmed NPI, integer entity code, cut text, five-digit ZIP."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiscope.functions.codes import entity_code_value, zip5
from regiscope.functions.text import trim_and_cut
from regiscope.schemas import CLEAN_WIDTHS, TAXONOMY_SLOT_COLS, TEXT_COLS

NORMALIZED_COLS = (["npi", "entity_type_code"] + TEXT_COLS + ["provider_postal_code_clean"])


def normalize_providers(valid: DataFrame, keep_slots: bool = True,
                        carry: tuple[str, ...] = ()) -> DataFrame:
    """Normalize screened registry rows (raw columns plus the trimmed NPI in `_npi`).

    The 13 name and address columns lose leading and trailing spaces only, then keep
    their first n characters (the clean widths).  NULL and '' stay distinct.  The ZIP5 is
    the first five characters of the trimmed postal code when they are all digits; there
    is no zero padding.  With `keep_slots`, the raw taxonomy slots are carried along for
    the primary specialty; `carry` names other columns to pass through unchanged.
    """
    extra = TAXONOMY_SLOT_COLS if keep_slots else []
    return valid.select(
        F.col("_npi").alias("npi"),
        entity_code_value(F.col("entity_type_code")).alias("entity_type_code"),
        *[trim_and_cut(F.col(c), CLEAN_WIDTHS[c]).alias(c) for c in TEXT_COLS],
        zip5(F.col("provider_postal_code")).alias("provider_postal_code_clean"),
        *extra,
        *carry,
    )

"""Entity type labels and display names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from regiscope.schemas import ENTITY_NAME_WIDTH

# Labels of entity codes 1 and 2 in the clean table, and in the final report.
CLEAN_LABELS = ("Individual", "Organization")
REPORT_LABELS = ("Provider", "Facility")
OTHER_LABEL = "Unknown"
UNNAMED_ORGANIZATION = "Unknown Organization"

PERSON_NAME_PARTS = ["provider_name_prefix", "provider_first_name", "provider_middle_name",
                     "provider_last_name", "provider_name_suffix", "provider_credential"]


def entity_type_label(code: Column, labels: tuple[str, str] = CLEAN_LABELS) -> Column:
    """Label for entity code 1 or 2; anything else is 'Unknown'."""
    return F.when(code == 1, labels[0]).when(code == 2, labels[1]).otherwise(OTHER_LABEL)


def entity_name(code: Column, width: int = ENTITY_NAME_WIDTH) -> Column:
    """Display name from normalized name columns.

    Persons (code 1): prefix, first, middle, last, suffix and credential, skipping NULL
    and '', joined by single spaces and trimmed; '' when none.  Organizations (code 2):
    the organization name, or 'Unknown Organization' when it is NULL or ''.  The other
    organization name is not used.  Anything else: 'Unknown'.  Cut to `width`.
    """
    person = F.trim(F.concat_ws(" ", *[F.nullif(F.col(c), F.lit("")) for c in PERSON_NAME_PARTS]))
    org = F.col("provider_organization_name")
    organization = F.when(org.isNotNull() & (org != ""), org).otherwise(UNNAMED_ORGANIZATION)
    name = F.when(code == 1, person).when(code == 2, organization).otherwise(OTHER_LABEL)
    return F.substring(name, 1, width)

"""Primary specialty: pick the primary taxonomy code and attach its labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiscope.functions.taxonomy import primary_taxonomy_code
from regiscope.functions.text import cut
from regiscope.operators.joins import broadcast_if_small
from regiscope.schemas import TAXONOMY_LABEL_WIDTH, TAXONOMY_SLOT_COLS

LABEL_COLS = ["taxonomy_grouping", "taxonomy_classification", "taxonomy_specialization"]


def taxonomy_labels(taxonomy: DataFrame, width: int = TAXONOMY_LABEL_WIDTH) -> DataFrame:
    """The code list keyed by exact code, with labels cut to the clean width."""
    return taxonomy.select(
        F.col("code").alias("_tax_code"),
        cut(F.col("grouping"), width).alias("taxonomy_grouping"),
        cut(F.col("classification"), width).alias("taxonomy_classification"),
        cut(F.col("specialization"), width).alias("taxonomy_specialization"))


def attach_primary_specialty(providers: DataFrame, labels: DataFrame) -> DataFrame:
    """Add primary_taxonomy_code and its three labels; drop the raw slots.

    The code list is unique on its code, so the left join never multiplies providers;
    it is broadcast when its size allows, so providers are not shuffled.
    """
    with_code = providers.withColumn("primary_taxonomy_code", primary_taxonomy_code())
    joined = with_code.join(broadcast_if_small(labels),
                            F.col("primary_taxonomy_code") == F.col("_tax_code"), "left")
    return joined.drop("_tax_code", *TAXONOMY_SLOT_COLS)

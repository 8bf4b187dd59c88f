"""Entity labels and names, quality flags and the quality score, as column additions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiscope.functions.names import entity_name, entity_type_label
from regiscope.functions.quality import quality_flags, quality_score


def add_entity_name_and_type(providers: DataFrame) -> DataFrame:
    code = F.col("entity_type_code")
    return providers.withColumns({"entity_type": entity_type_label(code),
                                  "entity_name": entity_name(code)})


def add_quality(providers: DataFrame) -> DataFrame:
    """Add the four flags, then the score (which reads them)."""
    return providers.withColumns(quality_flags()).withColumn("data_quality_score", quality_score())

"""Predict individual versus organization for records whose entity type code is unreadable.

A logistic regression (Spark ML, trained on the executors) learns the entity type from
which name, credential and address fields a valid record fills in and a few shapes of
the organization name.  It never reads the entity code, and its predictions are a
separate table: they do not change the clean table.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiscope.functions.text import trim_spaces
from regiscope.operators.quarantine import ENTITY_CODE_FORMAT, ENTITY_CODE_VALUE

NAME_FIELDS = ["provider_organization_name", "provider_other_organization_name",
               "provider_last_name", "provider_first_name", "provider_middle_name",
               "provider_name_prefix", "provider_name_suffix", "provider_credential",
               "provider_location_address_1", "provider_location_address_2"]
# Words that mark a business name (upper-cased word match).
BUSINESS_WORDS = ["INC", "LLC", "PC", "PA", "PLLC", "LTD", "CORP", "CORPORATION", "COMPANY",
                  "GROUP", "CENTER", "CLINIC", "HOSPITAL", "SERVICES", "ASSOCIATES",
                  "PHARMACY", "CARE", "HEALTH", "MEDICAL", "LABORATORY", "LABORATORIES"]


def _filled(c: str) -> Column:
    return F.coalesce(F.length(trim_spaces(F.col(c))) > 0, F.lit(False)).cast("double")


def name_features(rows: DataFrame) -> DataFrame:
    """Numeric features from the raw name and address columns (no entity code)."""
    org = F.upper(F.coalesce(F.col("provider_organization_name"), F.lit("")))
    words = F.split(F.regexp_replace(org, r"[^A-Z0-9 ]", " "), " ")
    business = F.arrays_overlap(words, F.array(*[F.lit(w) for w in BUSINESS_WORDS]))
    feats = {f"f_{c}": _filled(c) for c in NAME_FIELDS}
    feats["f_business_word"] = F.coalesce(business, F.lit(False)).cast("double")
    feats["f_org_words"] = F.least(F.size(F.array_remove(words, "")), F.lit(10)).cast("double")
    return rows.withColumns(feats)


FEATURES = [f"f_{c}" for c in NAME_FIELDS] + ["f_business_word", "f_org_words"]


def feature_counts(training: DataFrame) -> DataFrame:
    """How many `providers` have each combination of label and features."""
    return (name_features(training).groupBy("label", *FEATURES)
            .agg(F.count(F.lit(1)).cast("double").alias("providers")))


def train_entity_model(training: DataFrame) -> tuple[float, list[float]]:
    """Intercept and weights learned from rows with `label` 1.0 (organization) or 0.0 (individual).

    Rows with the same features and label are counted and learned from as one row of that weight, so
    the fit passes over the few combinations that occur, however many providers there are.
    Only the numbers are returned: a fitted model keeps its training summary, and with it the
    session, which cannot be sent to executors.
    """
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="providers", maxIter=50,
                           regParam=0.0)])
    counts = feature_counts(training).persist()  # the fit reads them several times
    model = pipeline.fit(counts).stages[-1]
    counts.unpersist()
    return float(model.intercept), [float(w) for w in model.coefficients]


def predict_entity_type(model: tuple[float, list[float]], rows: DataFrame) -> DataFrame:
    """Rows with p_organization and predicted_type ('Organization' above 0.5)."""
    intercept, weights = model
    margin = F.lit(intercept)
    for name, weight in zip(FEATURES, weights):
        margin = margin + F.col(name) * weight
    return (name_features(rows).withColumn("p_organization", 1 / (1 + F.exp(-margin)))
            .withColumn("predicted_type",
                        F.when(F.col("p_organization") > 0.5, "Organization").otherwise("Individual")))


def training_rows(valid: DataFrame) -> DataFrame:
    """Valid registry rows labelled by their entity code (1 individual, 2 organization)."""
    code = trim_spaces(F.col("entity_type_code")).try_cast("int")
    return valid.withColumn("label", F.when(code == 2, 1.0).otherwise(0.0))


def entity_type_inference(valid: DataFrame, failed: DataFrame) -> DataFrame:
    """Predicted entity type of each distinct raw row set aside for its entity code."""
    model = train_entity_model(training_rows(valid))
    unreadable = failed.where(F.col("reason").isin(ENTITY_CODE_FORMAT, ENTITY_CODE_VALUE))
    return predict_entity_type(model, unreadable).select("npi", "predicted_type", "p_organization")

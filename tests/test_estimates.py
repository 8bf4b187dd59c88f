"""Queries without exact SQL: the distinct-count sketch and the entity type model."""

import os

from pyspark.sql import functions as F

from regiscope import jobs, reference
from regiscope.operators.quarantine import screen_registry
from regiscope.plans import inference
from regiscope.sources.tables import read_table
from tests.conftest import data_root
from tests.oracle import duckdb_rows


def test_approx_distinct_within_bounds(spark):
    for name in ("sf0.01", "odd"):
        folder = os.path.join(data_root(), name)
        _, exact_rows = duckdb_rows(folder, reference.reference_sql("distinct_npis_by_state"))
        exact = dict(exact_rows)
        got = {r[0]: r[1] for r in jobs.approx_distinct_npis_by_state(spark, folder).collect()}
        assert set(got) == set(exact)
        for state, n in exact.items():
            if n < 100:
                assert got[state] == n
            else:
                assert abs(got[state] - n) <= 0.05 * n


def test_entity_type_model_accuracy(spark):
    folder = os.path.join(data_root(), "sf0.01")
    valid = screen_registry(read_table(spark, folder, "npi_registry")).valid
    parity = F.substring(F.col("_npi"), 10, 1).cast("int") % 2
    train = inference.training_rows(valid.where(parity == 0))
    held_out = inference.training_rows(valid.where(parity == 1))
    model = inference.train_entity_model(train)
    scored = inference.predict_entity_type(model, held_out)
    right = scored.where((F.col("predicted_type") == "Organization") == (F.col("label") == 1.0)).count()
    assert right / scored.count() >= 0.97


def test_entity_type_inference_after_an_observed_write(spark, scratch_dir):
    folder = os.path.join(data_root(), "sf0.001")
    spark.range(3).observe("rows", F.count("*")).write.parquet(os.path.join(scratch_dir, "out"))
    out = jobs.entity_type_inference(spark, folder)
    rows = out.collect()
    assert out.columns == ["npi", "predicted_type", "p_organization"]
    assert rows and all(0.0 <= r["p_organization"] <= 1.0 for r in rows)
    assert {r["predicted_type"] for r in rows} <= {"Individual", "Organization"}


def test_equal_rows_are_learned_from_as_one(spark):
    valid = screen_registry(read_table(spark, os.path.join(data_root(), "sf0.001"), "npi_registry")).valid
    counts = inference.feature_counts(inference.training_rows(valid))
    rows = counts.collect()
    assert sum(r["providers"] for r in rows) == valid.count() > 2 * len(rows)
    assert len({tuple(r[c] for c in ["label", *inference.FEATURES]) for r in rows}) == len(rows)

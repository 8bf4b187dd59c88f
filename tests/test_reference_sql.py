"""Each query with reference SQL returns the same rows as DuckDB running that SQL."""

import os

import pytest

from regiscope import jobs, reference
from tests.conftest import data_root
from tests.oracle import assert_same_rows

CHECKED = [n for n in reference.available() if hasattr(jobs, n)]
ON_ODD = ["clean_registry", "clean_registry_empty_text", "registry_quarantine",
          "constraint_violations", "zip_primary_county", "duplicate_npi_report",
          "deactivation_latest_status", "census_latest_population", "crosswalk_validation",
          "postal_code_forms", "out_of_order_updates", "county_provider_rollup"]


@pytest.mark.parametrize("name", CHECKED)
def test_matches_reference_sql(spark, name):
    folder = os.path.join(data_root(), "sf0.001")
    assert_same_rows(getattr(jobs, name)(spark, folder), folder, reference.reference_sql(name))

"""Hand-worked weeks of providers moving between counties, and repaired ZIP codes."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from regiscope.plans.census_reports import county_taxonomy_density
from regiscope.plans.county_moves import provider_address_changes, weekly_county_flow
from regiscope.plans.county_repairs import recover_missing_counties
from regiscope.plans.deactivations import reactivated_providers
from tests.builders import as_table, registry_rows

A, B, C, D = ("1000000001", "1000000002", "1000000003", "1000000004")
W1, W2, W3 = (dt.datetime(2025, 4, day) for day in (14, 21, 28))


@pytest.fixture(scope="module")
def zip_counties(spark):
    return as_table(spark.createDataFrame(
        [("10001", "C1", "ONE", "S", 1.0, 100), ("10002", "C2", "TWO", "S", 1.0, 900),
         ("10003", "C1", "ONE", "S", 1.0, 100), ("01004", "C3", "THREE", "S", 1.0, None)],
        "zip string, county_fips string, county_name string, state_name string, tot_ratio double,"
        " population int"))


@pytest.fixture(scope="module")
def clean(spark):
    return as_table(spark.createDataFrame(
        [(A, "10001", "C1"), (B, "10002", "C2"), (D, None, None)],
        "npi string, provider_postal_code_clean string, county_fips string"))


@pytest.fixture(scope="module")
def updates(spark):
    def row(npi, week, dated, postal_code, arrived="2025-05-01"):
        return {"npi": npi, "entity_type_code": "1", "file_week_start": str(week),
                "last_update_date": dated, "provider_postal_code": postal_code,
                "ingested_at": arrived}
    rows = [
        row(A, W1, "04/10/2025", "10003"),  # a new ZIP in the same county
        row(f"{A} ", W2, "04/20/2025", "100021234"), row(A, W2, "13/45/2025", "10001"),
        row(B, W2, "04/20/2025", "unknown"),  # leaves its county without a known one
        row(B, W3, "04/20/2025", "10001", "2025-05-02"), row(B, W3, "04/20/2025", "10002"),
        row(C, W3, "04/20/2025", "10002"), row(C, W3, "04/20/2025", "10002"),
        row("12", W3, "04/20/2025", "10002"),  # not a valid NPI
    ]
    df = registry_rows(spark, rows, ("last_update_date", "file_week_start", "ingested_at"))
    return df.withColumns({c: F.col(c).cast("timestamp") for c in ("file_week_start", "ingested_at")})


def test_address_changes(clean, updates, zip_counties):
    got = {tuple(r) for r in provider_address_changes(clean, updates, zip_counties).collect()}
    assert got == {(A, W2, "10003", "C1", "10002", "C2"), (B, W3, "10002", "C2", "10001", "C1")}


def test_county_flow(clean, updates, zip_counties):
    got = {tuple(r) for r in weekly_county_flow(clean, updates, zip_counties).collect()}
    assert got == {
        (W1, "C1", 1, 0, 0, 0, 1), (W1, "C2", 1, 0, 0, 0, 1), (W1, None, 1, 0, 0, 0, 1),
        (W2, "C1", 1, 0, 0, 1, 0), (W2, "C2", 1, 0, 1, 1, 1), (W2, None, 1, 0, 1, 0, 2),
        (W3, "C1", 0, 0, 1, 0, 1), (W3, "C2", 1, 1, 0, 0, 2), (W3, None, 2, 0, 0, 1, 1)}


def test_recovered_counties(spark, zip_counties):
    crosswalk = as_table(spark.createDataFrame(
        [("10001", "Big  Town", "NY"), ("10002", "BIG TOWN", "NY"), ("01004", "Lost", "MA")],
        "zip string, usps_zip_pref_city string, usps_zip_pref_state string"))
    providers = as_table(spark.createDataFrame(
        [("a", "1004", "Else", "ma", None), ("b", "1004-1234", "Else", "NY", None),
         ("c", None, " big town ", "ny", None), ("d", None, "", "NY", None),
         ("e", "10001", "Big Town", "NY", "C1"), ("f", "10041234", None, "MA", "C9"),
         ("g", "1004", "Big Town", "NY", None)],
        "npi string, provider_postal_code string, provider_city string, provider_state string,"
        " county_fips string"))
    got = {tuple(r) for r in recover_missing_counties(providers, crosswalk, zip_counties).collect()}
    assert got == {("a", "leading_zero", "01004", None, "C3", "THREE"),
                   ("c", "city", "10002", None, "C2", "TWO"),
                   ("f", "leading_zero", "01004", "C9", "C3", "THREE"),
                   ("g", "city", "10002", None, "C2", "TWO")}


def test_taxonomy_density_ranks(spark):
    latest = as_table(spark.createDataFrame(
        [("01", 100), ("02", 200), ("03", 300), ("04", 0)], "county_fips5 string, population int"))
    codes = as_table(spark.createDataFrame(
        [("x", "G", None, None)],
        "code string, grouping string, classification string, specialization string"))
    providers = as_table(spark.createDataFrame(
        [("01", "G"), ("02", "G"), ("02", "G"), ("04", "G"), (None, "G"), ("03", "g")],
        "county_fips string, taxonomy_grouping string"))
    got = {tuple(r) for r in county_taxonomy_density(latest, codes, providers).collect()}
    assert got == {("03", "G", 0, 300, 0.0, 1), ("02", "G", 2, 200, 1000.0, 2),
                   ("01", "G", 1, 100, 1000.0, 3)}


def test_reactivated_providers(spark):
    day = dt.date(2025, 1, 1)
    status = spark.createDataFrame(
        [(A, W1, day, day, 1, True), (B, W1, day, dt.date(2024, 12, 31), 1, True),
         (C, W1, day, None, 1, True), (D, W1, day, dt.date(2025, 3, 1), 2, False)],
        "npi string, latest_list timestamp, deactivated_on date, reactivated_on date, lists int,"
        " in_registry boolean")
    got = {(r["npi"], r["gap_days"]) for r in reactivated_providers(status).collect()}
    assert got == {(A, 0), (D, 59)}

"""A hand-worked case for the cleaning job: one registry row per edge case."""

import re

import pytest
from pyspark.sql import functions as F

from regiscope.operators.geography import county_rule_disagreements, zip_candidates
from regiscope.operators.quarantine import registry_quarantine, row_rule_reason, screen_registry, too_long
from regiscope.plans.clean import Lookups, clean_registry
from regiscope.plans.reports import county_coverage_stats
from regiscope.sources.census import census_population_rows
from regiscope.sources.crosswalk import county_names, load_zip_county
from tests.builders import as_table, census_payloads, registry_rows, slots

ADDR = {"provider_location_address_1": "1 MAIN ST", "provider_city": "TOWN", "provider_state": "TN"}


@pytest.fixture(scope="module")
def inputs(spark):
    taxonomy = as_table(spark.createDataFrame(
        [("A", "Group A", "Class A", None), ("B", "Group B", "Class B", "Spec B"),
         ("C", "Group C", "Class C", None)],
        "code string, grouping string, classification string, specialization string"))
    names = as_table(spark.createDataFrame(
        [(f, n, "TN", None, None, "1", "TENNESSEE", n) for f, n in
         [("47001", "ALPHA"), ("47003", "BETA"), ("47005", "GAMMA"), ("36103", "DELTA")]],
        "fipscounty string, countyname_fips string, state string, cbsa_code string, "
        "cbsa_name string, ssa_code string, state_name string, countyname_rate string"))
    crosswalk = as_table(spark.createDataFrame(
        [(z, c, "CITY", "TN", "0", "0", "0", r) for z, c, r in
         [("37001", "47001", "0.87655"), ("37001", "47003", "0.12345"),
          ("37002", "47003", "0.3"), ("37002", "47005", "0.7"), ("37003", "47999", "1"),
          ("37004", "47999", "0.8"), ("37004", "47001", "0.2"), ("00501", "36103", "1")]],
        "zip string, county string, usps_zip_pref_city string, usps_zip_pref_state string, "
        "res_ratio string, bus_ratio string, oth_ratio string, tot_ratio string"))
    census = census_payloads(spark, [(1, "2025-04-15 06:00:00", 200, [
        ["NAME", "B01001_001E", "state", "county"],
        ["Alpha County, T", "12345", "47", "001"], ["Beta County, T", "67890", "47", "003"],
        ["Gamma County, T", "67890", "47", "005"], ["Nowhere County, T", "999999", "47", "999"]])])
    rows = [
        {"npi": "1000000001", "entity_type_code": "1", "provider_name_prefix": "DR.",
         "provider_first_name": " ANN ", "provider_middle_name": "", "provider_last_name": "LEE",
         "provider_credential": "MD", "provider_postal_code": "370011234", **ADDR,
         **slots(s1=("C", "N"), s2=("A", "Y"))},
        {"npi": "1000000002", "entity_type_code": "2", "provider_organization_name": 'ACME "EAST", INC',
         "provider_postal_code": "37002-0001", **ADDR, **slots(s15=("B", "Y"))},
        {"npi": "1000000003", "entity_type_code": "2", "provider_organization_name": "",
         "provider_other_organization_name": "OTHER", "provider_postal_code": "37003", **ADDR,
         **slots(s1=("Z", "N"))},
        {"npi": "1000000004", "entity_type_code": "1", "provider_postal_code": "501",
         **{**ADDR, "provider_city": None}, **slots(s4=("A", "N"))},
        {"npi": "1000000005", "entity_type_code": "01", "provider_last_name": "KIM",
         "provider_postal_code": "00501", **{**ADDR, "provider_city": ""},
         **slots(s1=(None, "Y"), s2=("A", "Y"))},
        {"npi": "1000000006", "entity_type_code": " 1", "provider_last_name": "ROY",
         "provider_postal_code": "37004", **ADDR, **slots(s2=("C", "N"))},
        {"npi": "1000000007", "entity_type_code": "1", "provider_last_name": "DOE",
         "provider_postal_code": "99999", **ADDR, **slots(s1=("A", "Y"))},
        # Rows the rules set aside.
        {"npi": "123456789", "entity_type_code": "1"},
        {"npi": "12345678AB", "entity_type_code": "1"},
        {"npi": "1000000011", "entity_type_code": None},
        {"npi": "1000000012", "entity_type_code": ""},
        {"npi": "1000000013", "entity_type_code": "A"},
        {"npi": "1000000014", "entity_type_code": "1.0"},
    ]
    registry = registry_rows(spark, rows)
    lookups = Lookups.build(taxonomy, crosswalk, names, census)
    return registry, lookups, (taxonomy, crosswalk, names, census)


EXPECTED = {
    # npi: (entity_name, zip5, primary code, county_fips, county_name, ratio, score)
    "1000000001": ("DR. ANN LEE MD", "37001", "A", "47003", "BETA", "0.1235", 100),
    "1000000002": ('ACME "EAST", INC', "37002", "B", "47005", "GAMMA", "0.7000", 100),
    "1000000003": ("Unknown Organization", "37003", "Z", "47999", None, "1.0000", 80),
    "1000000004": ("", None, None, None, None, None, 0),
    "1000000005": ("KIM", "00501", None, "36103", "DELTA", "1.0000", 80),
    "1000000006": ("ROY", "37004", "C", "47001", "ALPHA", "0.2000", 100),
    "1000000007": ("DOE", "99999", "A", None, None, None, 80),
}


def test_golden_rows(inputs):
    registry, lookups, _ = inputs
    clean = clean_registry(registry, lookups)
    got = {r["npi"]: (r["entity_name"], r["provider_postal_code_clean"], r["primary_taxonomy_code"],
                      r["county_fips"], r["county_name"],
                      None if r["zip_county_ratio"] is None else str(r["zip_county_ratio"]),
                      r["data_quality_score"])
           for r in clean.collect()}
    assert got == EXPECTED


def test_set_aside_rows(inputs):
    registry, _, _ = inputs
    reasons = {(r["npi"], r["reason"]) for r in registry_quarantine(registry).collect()}
    assert reasons == {("123456789", "npi_format"), ("12345678AB", "npi_format"),
                       ("1000000011", "entity_code_format"), ("1000000012", "entity_code_format"),
                       ("1000000013", "entity_code_format"), ("1000000014", "entity_code_format")}


def test_failing_inputs(spark, inputs):
    _, _, _ = inputs
    extra = registry_rows(spark, [
        {"npi": "1000000021", "entity_type_code": "3"},
        {"npi": "1000000022", "entity_type_code": "1", "provider_postal_code": "11111"},
        {"npi": "1000000022 ", "entity_type_code": "1", "provider_postal_code": "22222"},
        {"npi": " 1000000025", "entity_type_code": "1"},
        {"npi": "1000000023", "entity_type_code": "1", "provider_last_name": "X" * 101},
        {"npi": "1000000024", "entity_type_code": "2"},
        {"npi": "1000000024", "entity_type_code": "2"},
    ])
    reasons = {(r["npi"].strip(), r["reason"], r["rows"]) for r in registry_quarantine(extra).collect()}
    assert reasons == {("1000000021", "entity_code_value", 1), ("1000000022", "duplicate_npi", 1),
                       ("1000000023", "too_long", 1), ("1000000025", "too_long", 1)}
    valid = {r["_npi"] for r in screen_registry(extra).valid.collect()}
    assert valid == {"1000000024"}


def test_coverage(inputs):
    registry, lookups, _ = inputs
    row = county_coverage_stats(clean_registry(registry, lookups)).first()
    assert (row[0], row[1], row[2], str(row[3])) == (7, 4, 3, "57.14")


def test_coverage_of_empty_table(inputs):
    registry, lookups, _ = inputs
    row = county_coverage_stats(clean_registry(registry.limit(0), lookups)).first()
    assert tuple(row) == (0, 0, 0, None)


def test_ratio_rule_changes(inputs):
    _, _, (taxonomy, crosswalk, names, census) = inputs
    candidates = zip_candidates(load_zip_county(crosswalk), county_names(names),
                                census_population_rows(census))
    assert {r["zip"] for r in county_rule_disagreements(candidates).collect()} == {"37001", "37004"}


def test_nulls_as_empty(inputs):
    registry, lookups, _ = inputs
    clean = clean_registry(registry, lookups, nulls_as_empty=True)
    got = {r["npi"]: (r["data_quality_score"], r["primary_taxonomy_code"], r["has_complete_address"])
           for r in clean.collect()}
    assert got["1000000004"] == (20, "", True)
    assert got["1000000006"] == (80, "", True)
    assert got["1000000005"][1] == ""
    assert all(v[2] for v in got.values())


def test_no_python_udf_and_no_provider_shuffle_join(inputs):
    registry, lookups, _ = inputs
    plan = clean_registry(registry, lookups)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SortMergeJoin" not in plan


def test_rows_set_aside_are_read_once_for_both_outcomes(spark):
    rows = [{"npi": npi, "entity_type_code": code, "provider_city": city} for npi, code, city in [
        ("1000000001", "1", "A"), ("1000000002", "1", "A"), ("1000000002", "1", "A"), ("1000000003", "1", "A"),
        ("1000000003", "1", "B"), ("1000000004", "1", "A"), ("1000000004", "9", "A"), ("12", "1", "A")]]
    screened = screen_registry(registry_rows(spark, rows))
    assert sorted((r["npi"], r["reason"], r["rows"]) for r in screened.failed.collect()) == [
        ("1000000003", "duplicate_npi", 1), ("1000000003", "duplicate_npi", 1),
        ("1000000004", "entity_code_value", 1), ("12", "npi_format", 1)]
    assert sorted(r["npi"] for r in screened.valid.collect()) == ["1000000001", "1000000002", "1000000004"]
    plan = screened.valid._jdf.queryExecution().withCachedData().toString()
    assert len(re.findall(r"(?<!InMemory)Relation \[", plan)) == 1


def test_widths_ignore_trailing_spaces_only(spark):
    rows = [("abc", None), ("abc  ", ""), ("ab  c", "x"), (None, "xy  "), ("äöü ", "é"), (None, "é  y"), (None, None)]
    df = spark.createDataFrame(rows, "a string, b string").select(too_long({"a": 3, "b": 1}))
    assert [r[0] for r in df.collect()] == [False, False, True, True, False, True, False]


def test_row_rules_fit_a_method_that_the_jvm_compiles(spark, capsys, tmp_path):
    registry_rows(spark, [{"npi": "1000000001"}]).write.parquet(f"{tmp_path}/rows")
    spark.read.parquet(f"{tmp_path}/rows").where(row_rule_reason().isNotNull()).explain("codegen")
    sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert sizes and max(map(int, sizes)) <= 8000

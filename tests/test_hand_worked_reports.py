"""Reports worked out by hand on a few made-up rows."""

from regiscope.operators.geography import ratio_weighted_county_counts
from regiscope.plans.census_reports import county_extra_measures
from regiscope.plans.reports import colocated_providers, taxonomy_switch_profile
from regiscope.sources.crosswalk import load_zip_county
from tests.builders import as_table, census_payloads, registry_rows, slots


def test_county_measures_skip_missing_and_negative_values(spark):
    payloads = census_payloads(spark, [
        (1, "2025-01-01 00:00:00", 200, [["NAME", "B01001_001E", "B19013_001E", "B25077_001E", "state", "county"],
                                         ["A", "100", "50000", "200000", "01", "001"],
                                         ["B", "200", "60000", "300000", "01", "003"]]),
        (2, "2025-02-01 00:00:00", 200, [["state", "county", "NAME", "B19013_001E", "B25077_001E"],
                                         ["01", "001", "A", "-666666666", " 210000 "],
                                         ["01", "003", "B", None, "2.5"]]),
        (3, "2025-03-01 00:00:00", 200, [["NAME", "B01001_001E", "state", "county"],
                                         ["A", "", "01", "001"], ["B", "0", "01", "003"], ["C", "+7", "01", "005"]]),
        (4, "2025-04-01 00:00:00", 400, "error: unknown variable")])
    clean = as_table(spark.createDataFrame(
        [("1", "01001"), ("2", "01003"), ("3", "01005"), ("4", "99999"), ("5", None), ("6", "01001")],
        "npi string, county_fips string"))
    assert sorted(tuple(r) for r in county_extra_measures(clean, payloads).collect()) == [
        ("1", "01001", 100, 50000, 210000), ("2", "01003", 0, 60000, 300000), ("3", "01005", 7, None, None),
        ("4", "99999", None, None, None), ("5", None, None, None, None), ("6", "01001", 100, 50000, 210000)]


def test_shared_practice_sites(spark):
    clean = as_table(spark.createDataFrame(
        [(" 1 main  st", "10001", "Individual", "A"), ("1 MAIN ST ", "10001", "Organization", "B"),
         ("1 Main St", "10001", "Individual", None), ("1 MAIN ST", "10002", "Individual", "A"),
         ("2 ELM RD", None, "Individual", "A"), ("2 ELM RD", None, "Individual", "A"), ("", "10003", "Individual", "A"),
         ("", "10003", "Individual", "A")],
        "provider_location_address_1 string, provider_postal_code_clean string, entity_type string,"
        " taxonomy_grouping string"))
    assert [tuple(r) for r in colocated_providers(clean).collect()] == [("1 MAIN ST", "10001", 3, 2, 1, 2)]


def test_ways_to_mark_the_primary_specialty(spark):
    rows = [slots(s1=("A", "Y")), slots(s1=("A", "N"), s2=("B", "Y")), slots(s2=("B", "Y"), s3=("C", "Y")),
            slots(s1=("A", "N")), slots(s1=(None, "Y"), s2=("B", "N")), {}, slots(s1=("A", "Y"))]
    found = taxonomy_switch_profile(registry_rows(spark, rows)).collect()
    assert {tuple(r) for r in found} == {("single_y", 1, 2), ("single_y", 2, 1), ("multiple_y", 2, 1),
                                         ("no_y", None, 2), ("y_on_null_code", 1, 1)}


def test_providers_apportioned_by_address_ratio(spark):
    crosswalk = load_zip_county(as_table(spark.createDataFrame(
        [("10001", "36001", "0.75"), ("10001", "36003", "0.25"), ("10002", "36003", "1"), ("10003", "36005", "0")],
        "zip string, county string, tot_ratio string").selectExpr(
        "*", "'C' usps_zip_pref_city", "'NY' usps_zip_pref_state", "tot_ratio res_ratio", "tot_ratio bus_ratio",
        "tot_ratio oth_ratio")))
    providers = as_table(spark.createDataFrame(
        [("10001",)] * 4 + [("10002",), (None,), ("99999",)], "provider_postal_code_clean string"))
    found = {r["county_fips"]: (float(r["weighted_providers"]), r["providers_touching"])
             for r in ratio_weighted_county_counts(providers, crosswalk).collect()}
    assert found == {"36001": (3.0, 4), "36003": (2.0, 5)}

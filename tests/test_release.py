"""Loading the next full registry file, restoring set-aside providers, and supply over the years."""

import pytest
from pyspark.sql import functions as F

from regiscope import jobs
from regiscope.plans import release, stored
from regiscope.plans.clean import clean_registry
from regiscope.plans.supply import county_supply_by_year
from regiscope.sinks.store import TableStore
from tests.builders import registry_rows

FIRST, SECOND = "2025-01-01 00:00:00", "2025-02-01 00:00:00"


def _person(npi, **values):
    """A made-up person of the registry."""
    return {"npi": npi, "entity_type_code": "1", "provider_last_name": "Doe",
            "provider_city": "Springfield", "last_update_date": "01/02/2024", **values}


@pytest.fixture(scope="module")
def lookups(spark, sf001):
    return jobs.lookups(spark, sf001)


def _store(spark, folder, lookups, rows):
    store = TableStore(spark, folder)
    store.write(stored.CLEAN_TABLE, clean_registry(registry_rows(spark, rows, ("last_update_date",)), lookups, FIRST),
                keep_when_empty=False)
    return store


def test_next_full_file(spark, lookups, scratch_dir):
    store = _store(spark, scratch_dir, lookups, [
        _person("1000000001"), _person("1000000002"), _person("1000000003", provider_first_name=None)])
    file = registry_rows(spark, [
        _person("1000000001 "), _person("1000000002", provider_city="Shelbyville"), _person("1000000004"),
        _person("1000000005", entity_type_code="7")])
    report = release.load_release(store, file, lookups, SECOND)
    assert report == {"unchanged": 1, "changed": 1, "missing": 1, "new": 1}
    first = {r["npi"][-1]: r for r in store.read(stored.CLEAN_TABLE).collect()}
    assert {k: (r["release_status"], r["provider_city"], str(r["created_at"]), str(r["updated_at"]))
            for k, r in first.items()} == {
        "1": ("unchanged", "Springfield", FIRST, FIRST), "2": ("changed", "Shelbyville", FIRST, SECOND),
        "3": ("missing", "Springfield", FIRST, FIRST), "4": ("new", "Springfield", SECOND, SECOND)}
    assert [(r["npi"], r["reason"]) for r in store.read(release.QUARANTINE_TABLE).collect()] == [
        ("1000000005", "entity_code_value")]
    assert release.load_release(store, file, lookups, "2025-03-01 00:00:00") == {"unchanged": 3, "missing": 1}
    again = store.read(stored.CLEAN_TABLE).drop("release_status").collect()
    assert sorted(map(str, again)) == sorted(map(str, [
        r for r in spark.createDataFrame(first.values(), store.read(stored.CLEAN_TABLE).schema)
        .drop("release_status").collect()]))


def test_set_aside_providers_are_restored(spark, lookups, scratch_dir):
    rows = [
        _person("1000000001"), _person("1000000001", entity_type_code="x"),
        # Two copies that disagree: the newer one counts, and an impossible date is the oldest.
        _person("1000000002", provider_city="Old"),
        _person("1000000002", provider_city="New", last_update_date="03/01/2024"),
        _person("1000000002", provider_city="Never", last_update_date="13/41/2025"),
        # Equal dates: the row that sorts first, with missing values last.
        _person("1000000003", provider_city="B"), _person("1000000003", provider_city=None),
        _person("1000000004", entity_type_code=None),
        _person("1000000005", entity_type_code="9", provider_last_name=" \t", provider_organization_name="Clinic"),
        _person("1000000006", entity_type_code="", provider_organization_name="Clinic"),
        _person("1000000007", provider_last_name="L" * 400), _person("77", provider_city="Nowhere")]
    store = _store(spark, scratch_dir, lookups, rows)
    registry = registry_rows(spark, rows, ("last_update_date",))
    before = sorted(map(str, store.read(stored.CLEAN_TABLE).collect()))
    report = release.restore_quarantined(store, registry, lookups, SECOND)
    assert report == {"duplicate_npi": 2, "entity_code_format": 1, "entity_code_value": 1, "too_long": 1}
    found = {r["npi"][-1]: r for r in store.read(release.RESTORED_TABLE).collect()}
    assert {k: (r["entity_type_code"], r["provider_city"]) for k, r in found.items()} == {
        "2": (1, "New"), "3": (1, "B"), "4": (1, "Springfield"), "5": (2, "Springfield"), "7": (1, "Springfield")}
    assert len(found["7"]["provider_last_name"]) < 400
    after = store.read(stored.CLEAN_TABLE)
    assert after.count() == 6
    assert sorted(map(str, after.where("npi = '1000000001'").collect())) == before
    left = store.read(release.QUARANTINE_TABLE)
    assert sorted((r["npi"][-1], r["provider_city"] or "") for r in left.collect()) == [
        ("1", "Springfield"), ("2", "Never"), ("2", "Old"), ("3", ""), ("6", "Springfield"), ("7", "Nowhere")]
    assert release.restore_quarantined(store, registry, lookups, SECOND) == {}
    assert store.read(stored.CLEAN_TABLE).count() == 6


def test_supply_by_year(spark):
    rows = [("a", "01/01/2001", None, None), ("a", "06/30/2006", "2007-12-31", None),
            ("a", "06/30/2006", "2007-01-01", "2008-01-01"), ("a", "02/30/2006", None, None),
            ("a", None, None, None), (None, "12/31/2007", "2007-12-31", "2007-12-31"),
            (None, "01/01/2008", "2008-05-01", "2008-04-01"), ("b", "01/01/2009", None, None)]
    flags = spark.createDataFrame(rows, "county_fips string, provider_enumeration_date string, "
                                        "deactivated_on string, reactivated_on string").selectExpr(
        "county_fips", "cast(null as string) as taxonomy_grouping", "provider_enumeration_date",
        "cast(deactivated_on as date) as deactivated_on", "cast(reactivated_on as date) as reactivated_on")
    found = county_supply_by_year(flags, 2005, 2008).orderBy("year", F.desc("county_fips")).collect()
    assert [(r["year"], r["county_fips"], r["enumerated"], r["active"]) for r in found] == [
        (2005, "a", 0, 1), (2006, "a", 2, 3), (2007, "a", 0, 1), (2007, None, 1, 1),
        (2008, "a", 0, 2), (2008, None, 1, 1)]

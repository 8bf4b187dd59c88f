"""Runs that change stored tables: what they write, and what stays when they fail."""

import pytest
from pyspark.sql import functions as F

from regiscope import jobs
from regiscope.plans import refresh, stored
from regiscope.sinks.store import TableStore
from regiscope.sources.csv import bind_headers, read_csv_text
from regiscope.sources.tables import read_table
from tests.builders import census_payloads


def _rows(df):
    return sorted(map(str, df.collect()))


def test_provider_database_run_is_repeatable(spark, sf001, scratch_dir):
    store = TableStore(spark, scratch_dir)
    before = store.write(stored.CLEAN_TABLE, jobs.clean_registry(spark, sf001))
    inputs = [read_table(spark, sf001, name) for name in
              ("npi_weekly_updates", "npi_deactivations", "census_payloads")]
    lookups = jobs.lookups(spark, sf001)
    report, deactivated = stored.bring_up_to_date(store, *inputs, lookups, jobs.DEFAULT_MERGE_TS)
    first = store.read(stored.CLEAN_TABLE)
    assert first.count() == before + report.inserted
    stamped = first.where(F.col("updated_at") == F.lit(jobs.DEFAULT_MERGE_TS).cast("timestamp_ntz"))
    assert stamped.count() == report.inserted + report.updated
    assert store.read(stored.REJECTED_UPDATES).where("reason is not null").count() == report.rejected
    assert first.where("not is_active").count() == deactivated > 0
    again, _ = stored.bring_up_to_date(store, *inputs, lookups, jobs.DEFAULT_MERGE_TS)
    assert again.inserted == 0
    assert _rows(store.read(stored.CLEAN_TABLE)) == _rows(first)


def test_failed_write_keeps_the_stored_table(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.write("t", spark.range(3))
    with pytest.raises(Exception, match="made to fail"):
        store.write("t", spark.range(5).select(F.when(F.col("id") < 4, F.col("id")).otherwise(
            F.raise_error(F.lit("made to fail")).cast("bigint")).alias("id")))
    assert store.read("t").count() == 3
    assert store.write("t", spark.range(0)) == 0
    assert store.read("t").count() == 3


def test_census_replies_are_appended(spark, scratch_dir):
    header = ["NAME", "B01001_001E", "state", "county"]
    replies = census_payloads(spark, [
        (1, "2025-01-02 00:00:00", 200, [header, ["North", "5", "01", "001"]]),
        (2, "2025-01-01 00:00:00", 200, [header, ["South", "6", "01", "003"], ["East", "x", "01", "5"]]),
        (3, "2025-01-03 00:00:00", 200, "[]"), (4, "2025-01-03 00:00:00", 500, "")])
    store = TableStore(spark, scratch_dir)
    assert stored.append_census_replies(store, replies) == 2
    assert stored.append_census_replies(store, replies) == 2
    assert sorted(r["name"] for r in store.read(stored.CENSUS_TABLE).collect()) == [
        "North", "North", "South", "South"]


def test_census_replies_are_appended_in_one_commit(spark, scratch_dir):
    header = ["NAME", "B01001_001E", "state", "county"]
    replies = census_payloads(spark, [(i, f"2025-01-{30 - i} 00:00:00", 200, [header, [f"C{i}", "5", "01", "001"]])
                                      for i in range(1, 21)])
    store = TableStore(spark, scratch_dir)
    assert stored.append_census_replies(store, replies) == 20
    assert len(store.current_paths(stored.CENSUS_TABLE)) == 1
    assert sorted(r["payload_id"] for r in store.read(stored.CENSUS_TABLE).collect()) == list(range(1, 21))


def test_refresh_copies_the_registry_a_few_columns_at_a_time(spark, sf001, scratch_dir, monkeypatch):
    setting = "spark.sql.codegen.wholeStage"
    before, during = spark.conf.get(setting), {}

    def write_nothing(self, name, df, **options):
        during[name] = spark.conf.get(setting)
        return 0

    monkeypatch.setattr(TableStore, "write", write_nothing)
    with pytest.raises(ValueError, match="no stored copy"):
        refresh.registry_refresh_run(spark, refresh.stored_inputs(spark, sf001), scratch_dir)
    assert during["npi_registry"] == "false"
    assert during[stored.CENSUS_TABLE] == spark.conf.get(setting) == before


def test_refresh_keeps_tables_of_absent_inputs(spark, sf001, scratch_dir):
    inputs = refresh.stored_inputs(spark, sf001)
    refresh.registry_refresh_run(spark, inputs, scratch_dir, export_csv=False)
    store = TableStore(spark, scratch_dir)
    first = _rows(store.read(stored.CLEAN_TABLE))
    absent = refresh.stored_inputs(spark, f"{scratch_dir}/nothing-here")
    assert absent.registry is None
    stages = refresh.registry_refresh_run(spark, absent, scratch_dir, export_csv=False).collect()
    assert {r["stage"]: r["rows"] for r in stages}["cleaned"] == len(first)
    assert _rows(store.read(stored.CLEAN_TABLE)) == first


def test_csv_folder_with_columns_in_another_order(spark, scratch_dir):
    spark.createDataFrame([("01", "x")], "`Code (U.S.)` string, other string").coalesce(1).write.csv(
        f"{scratch_dir}/in", header=True)
    spark.createDataFrame([("y", "02")], "other string, `Code (U.S.)` string").coalesce(1).write.csv(
        f"{scratch_dir}/in", header=True, mode="append")
    text = read_csv_text(spark, f"{scratch_dir}/in")
    assert _rows(bind_headers(text, {"code": "CODE (U.S.)"})) == ["Row(code='01')", "Row(code='02')"]
    with pytest.raises(ValueError, match="absent"):
        bind_headers(text, {"code": "absent"})

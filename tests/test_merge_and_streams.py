"""Weekly merge, its audit, and the streams, checked against batch results and by hand."""

import datetime as dt
import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from regiscope import jobs
from regiscope.operators.merge import upsert_by_key
from regiscope.plans import deactivations, updates
from regiscope.plans.clean import DEFAULT_RUN_TS
from regiscope.sinks.parts import PartedTable
from regiscope.sources.tables import read_table
from regiscope.streaming import deactivations as deact_stream
from regiscope.streaming import monitor
from regiscope.streaming import updates as upd_stream
from tests.builders import as_table
from tests.conftest import data_root

FOLDER_NAME = "sf0.001"


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), FOLDER_NAME)


def _rows(df, drop=()):
    return sorted(tuple(r) for r in df.drop(*drop).collect())


def test_upsert_semantics(spark):
    target = spark.createDataFrame(
        [("a", 1, "t0", "t0"), ("b", 2, "t0", "t0")], "npi string, v int, created_at string, updated_at string")
    changes = spark.createDataFrame([("b", 20, None, None), ("c", 30, None, None)],
                                    "npi string, v int, created_at string, updated_at string")
    out = upsert_by_key(target, changes, F.lit("t1"))
    assert _rows(out) == [("a", 1, "t0", "t0"), ("b", 20, "t0", "t1"), ("c", 30, "t1", "t1")]
    again = upsert_by_key(out, changes, F.lit("t1"))
    assert _rows(again) == _rows(out)


def test_weekly_merge_is_idempotent_and_keeps_every_provider(spark, folder):
    clean = jobs.clean_registry(spark, folder)
    merged = jobs.weekly_update_merge(spark, folder)
    lookups = jobs.lookups(spark, folder)
    again = updates.weekly_update_merge(merged, read_table(spark, folder, "npi_weekly_updates"),
                                        lookups, jobs.DEFAULT_MERGE_TS)
    assert _rows(again) == _rows(merged)
    assert merged.select("npi").distinct().count() == merged.count()
    assert clean.join(merged, "npi", "left_anti").count() == 0


def test_change_audit_matches_brute_force(spark, folder):
    before = {r["npi"]: r.asDict() for r in jobs.clean_registry(spark, folder).collect()}
    after = {r["npi"]: r.asDict() for r in jobs.weekly_update_merge(spark, folder).collect()}
    expected = set()
    for npi, row in after.items():
        if npi not in before:
            expected.add((npi, "added", None))
            continue
        for c, v in row.items():
            if c not in ("npi", "created_at", "updated_at") and before[npi][c] != v:
                expected.add((npi, "changed", c))
    got = {(r["npi"], r["change"], r["column_name"])
           for r in jobs.update_change_audit(spark, folder).collect()}
    assert got == expected


def _split_into_files(spark, df, path, column):
    """Write one file per distinct value of `column`, oldest first, to feed a file stream."""
    values = sorted(r[0] for r in df.select(column).distinct().collect())
    for i, v in enumerate(values):
        df.where(F.col(column) == v).coalesce(1).write.parquet(f"{path}/part={i:03d}")
    return values


def _stream(spark, rows, src, column, files):
    _split_into_files(spark, rows, src, column)
    return (spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", files)
            .option("recursiveFileLookup", "true").parquet(src))


class _Stopped(PartedTable):
    """A table whose process stops right after the second batch was committed."""

    def commit(self, rows, stream=None, batch=None, rejected=None):
        super().commit(rows, stream, batch, rejected)
        if batch == 1:
            raise InterruptedError


def test_update_stream_equals_batch_merge_after_a_stop(spark, folder, scratch_dir):
    upd = read_table(spark, folder, "npi_weekly_updates")
    # One more row, made invalid for the test.
    broken = upd.orderBy("ingested_at", "npi").limit(1).withColumn("entity_type_code", F.lit("A"))
    upd = as_table(upd.unionByName(broken))
    # Arrival batches split by day of arrival, so late rows from old weeks come last.
    stream = _stream(spark, upd.withColumn("_day", F.to_date("ingested_at")), f"{scratch_dir}/arrivals", "_day", 3)
    root, ckpt, lookups = f"{scratch_dir}/clean", f"{scratch_dir}/ckpt", jobs.lookups(spark, folder)
    stopped = _Stopped(spark, root, parts=8)
    upd_stream.create_clean_table(stopped, jobs.clean_registry(spark, folder))
    with pytest.raises(StreamingQueryException):
        upd_stream.start_update_stream(stream, stopped, lookups, ckpt).awaitTermination()
    table = PartedTable(spark, root)
    upd_stream.start_update_stream(stream, table, lookups, ckpt).awaitTermination()
    streamed, batch = upd_stream.current_clean_table(table), jobs.weekly_update_merge(spark, folder)
    assert _rows(streamed, ("created_at", "updated_at")) == _rows(batch, ("created_at", "updated_at"))
    # Audit times: the arrival of the winning row; new providers have it twice, others keep their first time.
    winners = {r["npi"]: r["ingested_at"] for r in updates.cleaned_winners(upd, lookups, DEFAULT_RUN_TS).collect()}
    before = {r["npi"]: r["created_at"] for r in jobs.clean_registry(spark, folder).collect()}
    for row in streamed.collect():
        arrived = winners.get(row["npi"], before.get(row["npi"]))
        assert row["updated_at"] == arrived and row["created_at"] == before.get(row["npi"], arrived)
    rejected = updates.invalid_update_rows(upd)
    assert rejected.count() == 1
    assert _rows(table.rejected().select("npi", "ingested_at", "reason")) == _rows(
        rejected.select("npi", "ingested_at", "reason"))
    commits = spark.read.parquet(f"{root}/manifest").select("commit", "batch").distinct()
    assert commits.count() == commits.select("batch").distinct().count()
    # A restart with nothing new changes nothing.
    upd_stream.start_update_stream(stream, table, lookups, ckpt).awaitTermination()
    assert _rows(upd_stream.current_clean_table(PartedTable(spark, root))) == _rows(streamed)


def test_a_merge_broadcasts_keys_and_no_whole_rows(spark):
    types = {"npi": "string", "created_at": "int", upd_stream.FIRST_LOAD: "boolean", upd_stream.ORDER: "int", "v": "string"}
    schema = ", ".join(f"{c} {t}" for c, t in types.items())
    stored = as_table(spark.createDataFrame([("a", 1, True, None, "old"), ("b", 1, True, 9, "old"),
                                             ("c", 1, False, 2, "old"), ("d", 1, True, None, "old")], schema))
    changes = as_table(spark.createDataFrame([(npi, 5, False, 5, "new") for npi in "abce"], schema))
    merged = upd_stream.merge_changes(stored, changes)
    assert _rows(merged) == [("a", 1, True, 5, "new"), ("b", 1, True, 9, "old"), ("c", 5, False, 5, "new"),
                             ("d", 1, True, None, "old"), ("e", 5, False, 5, "new")]
    plan = merged._jdf.queryExecution().analyzed().toString().splitlines()
    sent = [plan[i + 1] for i, line in enumerate(plan) if "strategy=broadcast" in line]
    assert sent and not any("struct(" in line for line in sent)


def test_a_batch_takes_every_file_that_has_arrived(spark, folder, scratch_dir):
    read_table(spark, folder, "npi_deactivations").repartition(5).write.parquet(f"{scratch_dir}/npi_deactivations.parquet")
    batches = []
    (jobs._file_stream(spark, scratch_dir, "npi_deactivations").writeStream
     .foreachBatch(lambda rows, batch: batches.append(batch)).option("checkpointLocation", f"{scratch_dir}/ckpt")
     .trigger(availableNow=True).start().awaitTermination())
    assert batches == [0]


def test_a_batch_rewrites_only_the_parts_it_touches(spark, scratch_dir):
    table = PartedTable(spark, f"{scratch_dir}/t", parts=16)
    table.commit(spark.range(500).selectExpr("cast(id as string) npi", "0 v"))
    paths = [table.paths()]

    def replace(stored, changes):
        return stored.join(changes.select("npi"), "npi", "left_anti").unionByName(changes)

    for batch in range(4):
        change = spark.createDataFrame([("7", batch + 1)], "npi string, v int")
        table.apply_batch(change, replace, "s", batch)
        table.apply_batch(change.withColumn("v", F.lit(-1)), replace, "s", batch)  # delivered again
        paths.append(table.paths())
        assert len(set(paths[-1].items()) - set(paths[-2].items())) == 1
    assert {r["npi"]: r["v"] for r in table.read().collect()} == {str(i): 4 * (i == 7) for i in range(500)}
    touched = next(part for part in paths[0] if paths[0][part] != paths[-1][part])
    assert [os.path.exists(p[touched]) for p in paths] == [False, False, False, True, True]
    table.apply_batch(change.where("false"), replace, "s", 9)
    assert table.paths() == paths[-1] and table.has_batch("s", 9)


def test_deactivation_stream_equals_batch_flags(spark, folder, scratch_dir):
    rows = read_table(spark, folder, "npi_deactivations")
    stream = _stream(spark, rows, f"{scratch_dir}/lists", "list_published", 1)
    table = _Stopped(spark, f"{scratch_dir}/flagged", parts=8)
    deact_stream.create_flagged_table(table, jobs.clean_registry(spark, folder))
    with pytest.raises(StreamingQueryException):
        deact_stream.start_deactivation_stream(stream, table, f"{scratch_dir}/dckpt").awaitTermination()
    table = PartedTable(spark, f"{scratch_dir}/flagged")
    deact_stream.start_deactivation_stream(stream, table, f"{scratch_dir}/dckpt").awaitTermination()
    assert _rows(deact_stream.current_flags(table)) == _rows(jobs.deactivation_flags(spark, folder))


def test_arrival_monitor_matches_brute_force(spark, folder, scratch_dir):
    upd = read_table(spark, folder, "npi_weekly_updates")
    src = os.path.join(scratch_dir, "weeks")
    _split_into_files(spark, upd, src, "source_file")
    stream = (spark.readStream.schema(upd.schema).option("maxFilesPerTrigger", 2)
              .option("recursiveFileLookup", "true").parquet(src))
    root = os.path.join(scratch_dir, "mon")
    monitor.start_monitor_stream(stream, root, os.path.join(scratch_dir, "mckpt")).awaitTermination()
    report = {r["source_file"]: r.asDict() for r in
              monitor.arrival_report(spark, root, read_table(spark, folder, "npi_registry")).collect()}
    known = {r[0].strip() for r in read_table(spark, folder, "npi_registry").select("npi").collect()}
    rows = upd.collect()
    for f in {r["source_file"] for r in rows}:
        mine = [r for r in rows if r["source_file"] == f]
        npis = {r["npi"].strip() for r in mine}
        late = sum(1 for r in mine if r["ingested_at"] > r["file_week_start"] + dt.timedelta(days=14))
        got = report[f]
        assert (got["rows"], got["providers"], got["new_providers"], got["late_rows"]) == \
            (len(mine), len(npis), len(npis - known), late)


def test_version_history_is_consistent(spark, folder):
    hist = jobs.provider_version_history(spark, folder).collect()
    by_npi = {}
    for r in hist:
        by_npi.setdefault(r["npi"], []).append(r)
    clean_npis = {r[0] for r in jobs.clean_registry(spark, folder).select("npi").collect()}
    assert clean_npis <= set(by_npi)
    for versions in by_npi.values():
        versions.sort(key=lambda r: r["valid_from"])
        assert sum(1 for v in versions if v["is_current"]) == 1 and versions[-1]["is_current"]
        for a, b in zip(versions, versions[1:]):
            assert a["valid_to"] == b["valid_from"]
            assert tuple(a)[4:] != tuple(b)[4:]


def test_deactivation_status_brute_force(spark, folder):
    rows = read_table(spark, folder, "npi_deactivations").collect()

    def parse(s):
        try:
            return dt.datetime.strptime(s, "%m/%d/%Y").date() if s and len(s) == 10 else None
        except ValueError:
            return None
    latest = {}
    for r in rows:
        k = r["npi"].strip()
        latest[k] = max(latest.get(k, r["list_published"]), r["list_published"])
    expected = {}
    for r in rows:
        k = r["npi"].strip()
        if r["list_published"] != latest[k]:
            continue
        d, re_ = parse(r["deactivation_date"]), parse(r["reactivation_date"])
        cur = expected.get(k, (None, None))
        expected[k] = (max([x for x in (cur[0], d) if x], default=None),
                       max([x for x in (cur[1], re_) if x], default=None))
    got = {r["npi"]: (r["deactivated_on"], r["reactivated_on"])
           for r in jobs.deactivation_latest_status(spark, folder).collect()}
    assert got == expected

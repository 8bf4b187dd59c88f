"""Small hand-built inputs for tests (all values are made up for the tests)."""

from __future__ import annotations

import json
import tempfile

from regiscope.schemas import REGISTRY_COLS


def as_table(df):
    """Write rows to Parquet and read them back, so tests plan over a file scan as jobs do."""
    path = tempfile.mkdtemp(prefix="regiscope-input-") + "/t.parquet"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def registry_rows(spark, rows: list[dict], extra_cols: tuple[str, ...] = ()):
    cols = REGISTRY_COLS + list(extra_cols)
    data = [tuple(r.get(c) for c in cols) for r in rows]
    return as_table(spark.createDataFrame(data, ", ".join(f"{c} string" for c in cols)))


def slots(**pairs) -> dict:
    """slots(s1=("C", "N"), s2=("A", "Y")) -> the taxonomy slot columns."""
    out = {}
    for key, (code, switch) in pairs.items():
        i = int(key[1:])
        out[f"healthcare_provider_taxonomy_code_{i}"] = code
        out[f"healthcare_provider_primary_taxonomy_switch_{i}"] = switch
    return out


def census_payloads(spark, replies: list[tuple[int, str, int, object]]):
    """(payload_id, fetched_at, http_status, body matrix or raw text)."""
    data = [(pid, ts, status, body if isinstance(body, str) else json.dumps(body))
            for pid, ts, status, body in replies]
    df = spark.createDataFrame(data, "payload_id bigint, fetched_at string, http_status int, body string")
    return as_table(df.selectExpr("payload_id", "cast(fetched_at as timestamp) as fetched_at",
                                  "'survey' as dataset", "'NAME,B01001_001E' as variables",
                                  "http_status", "body"))

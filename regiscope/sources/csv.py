"""CSV readers: a generic mapped reader and the registry in its published CSV form.

Every column is read as text and bound by its header name, never by position: types are
applied afterwards, so codes keep their leading zeros.  Fields may hold quoted commas,
quotes and line breaks.  Only files that have such line breaks are read by one task each; all others are
split.  An empty unquoted field reads as NULL and a quoted empty field as '', so the two stay distinct.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regiscope.schemas import PUBLISHED_HEADERS, REGISTRY_COLS

# Stands for NULL while parsing so that only an unquoted empty field becomes NULL.
_NEVER = "\u0000"

_READ_OPTIONS = {"header": True, "quote": '"', "escape": '"',
                 "nullValue": _NEVER, "emptyValue": "", "ignoreLeadingWhiteSpace": False,
                 "ignoreTrailingWhiteSpace": False, "mode": "FAILFAST", "inferSchema": False}


def _column(name: str) -> Column:
    """A column by its whole name; published headers contain dots."""
    return F.col("`" + name.replace("`", "``") + "`")


def has_quoted_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether any field of the files has a line break: a line then has an odd number of quotes."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def _read_raw(spark: SparkSession, path: str) -> DataFrame:
    """One file, or a folder of files whose headers name the same columns in any order.

    Spark takes the header of a folder from one of its files, so files are read by header.
    """
    options = {**_READ_OPTIONS, "multiLine": has_quoted_line_breaks(spark, path)}
    raw = spark.read.options(**options).csv(path)
    files = [unquote(f) for f in raw.inputFiles()]
    if len(files) < 2:
        return raw
    by_header: dict[tuple[str, ...], list[str]] = {}
    for file in files:
        header = tuple(spark.read.options(**options).csv(file).columns)
        if header:
            by_header.setdefault(header, []).append(file)
    parts = [spark.read.options(**options).csv(same) for same in by_header.values()]
    return reduce(DataFrame.unionByName, parts) if parts else raw


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Every header column as text, unrenamed."""
    raw = _read_raw(spark, path)
    return raw.withColumns({c: F.when(_column(c) != _NEVER, _column(c)) for c in raw.columns})


def read_csv_mapped(spark: SparkSession, path: str, relevant_columns: list[str],
                    column_mapping: dict[str, str],
                    schema_overrides: dict[str, str] | None = None) -> DataFrame:
    """Project header columns, cast the overridden ones, then rename by the map.

    With an empty `relevant_columns`, every header column is kept and the rename map is
    ignored (only the type overrides apply).  A relevant column missing from the header
    is an error.
    """
    df = read_csv_text(spark, path)
    overrides = schema_overrides or {}
    if relevant_columns:
        missing = [c for c in relevant_columns if c not in df.columns]
        if missing:
            raise ValueError(f"columns not in the CSV header: {missing}")
        df = df.select(*map(_column, relevant_columns))
    df = df.select(*[_column(c).cast(overrides[c]).alias(c) if c in overrides
                     else _column(c) for c in df.columns])
    if relevant_columns:
        df = df.withColumnsRenamed({c: column_mapping[c] for c in df.columns
                                    if c in column_mapping})
    return df


def bind_headers(df: DataFrame, headers: dict[str, str]) -> DataFrame:
    """Text columns named by the keys of `headers`, taken from the columns that its values name.

    Other columns are ignored, and so is the case of headers; a missing one is an error.
    """
    present = {c.lower(): c for c in df.columns}
    missing = [h for h in headers.values() if h.lower() not in present]
    if missing:
        raise ValueError(f"columns not in the header: {missing}")
    return df.select(*[_column(present[h.lower()]).cast("string").alias(c)
                       for c, h in headers.items()])


def read_published_registry(spark: SparkSession, path: str) -> DataFrame:
    """The registry's published CSV (long headers) as the 45 staging columns, all text."""
    mapping = {PUBLISHED_HEADERS[c]: c for c in REGISTRY_COLS}
    return read_csv_mapped(spark, path, [PUBLISHED_HEADERS[c] for c in REGISTRY_COLS], mapping,
                           {h: "string" for h in mapping})

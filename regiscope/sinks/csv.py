"""CSV exports of the export view and reading them back.

Executors sort, format and write the rows as part files, in parallel.  For a one-file export these finished
files are then joined in the order of their partitions; `single_file=False` leaves them as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from regiscope.sinks.files import join_parts
from regiscope.sources.csv import has_quoted_line_breaks
from regiscope.workspace import new_run_dir

# Stands for NULL when reading back, so that only an unquoted empty field reads as NULL
# and a quoted empty field reads as ''.  It never occurs in the data.
_READ_NULL = "\u0000"

_COMMON = {"header": True, "escape": '"', "quote": '"', "ignoreLeadingWhiteSpace": False,
           "ignoreTrailingWhiteSpace": False, "encoding": "UTF-8", "lineSep": "\n"}


def _write(df: DataFrame, target: str, single_file: bool, options: dict) -> int:
    obs = Observation("exported")
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.options(**options)
    if single_file:
        parts = new_run_dir(df.sparkSession, "export-parts")
        writer.options(header=False).csv(parts)
        header = ",".join(f'"{c}"' if options.get("quoteAll") else c for c in df.columns)
        join_parts(df.sparkSession, parts, target, f"{header}\n")
    else:
        writer.mode("overwrite").csv(target)
    return int(obs.get["rows"])


def _text(c: str) -> F.Column:
    return F.make_valid_utf8(F.col(c).cast("string"))


def export_csv_quoted(view: DataFrame, target: str, single_file: bool = True) -> int:
    """Write the view with a header, every field quoted and inner quotes doubled.

    NULL is written as an empty quoted field; the ZIP5 is left-padded with zeros to 5
    characters when shorter, never cut; invalid UTF-8 is replaced, never dropped.  The
    target is replaced.  Returns the number of rows exported.
    """
    cols = []
    for c in view.columns:
        value = _text(c)
        if c == "provider_postal_code_clean":
            value = F.when(F.length(value) < 5, F.lpad(value, 5, "0")).otherwise(value)
        cols.append(F.coalesce(value, F.lit("")).alias(c))
    return _write(view.select(*cols), target, single_file, {**_COMMON, "quoteAll": True})


def export_csv_plain(view: DataFrame, target: str, single_file: bool = True) -> int:
    """Write the view with a header, quoting only fields that need it.

    NULL is written as nothing and '' as two quotes, so the two stay distinct when read
    back.  Values are written as they are (no ZIP padding).  The target is replaced.
    """
    cols = [_text(c).alias(c) for c in view.columns]
    return _write(view.select(*cols), target, single_file,
                  {**_COMMON, "nullValue": "", "emptyValue": '""'})


def read_export(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read an export back as text columns in header order, keeping NULL and '' apart."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return (spark.read.schema(schema)
            .options(header=True, multiLine=has_quoted_line_breaks(spark, path), escape='"', quote='"', nullValue=_READ_NULL,
                     emptyValue="", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
                     enforceSchema=False, mode="FAILFAST")
            .csv(path))

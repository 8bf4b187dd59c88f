"""Date and time expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MDY_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"


def parse_mdy(text: Column) -> Column:
    """A valid MM/DD/YYYY calendar date, else NULL (blank, ISO-style and impossible dates)."""
    return F.when(text.rlike(_MDY_SHAPE),
                  F.call_function("try_to_date", text, F.lit("MM/dd/yyyy")))


def ntz_literal(value: dt.datetime | str) -> Column:
    """A timestamp_ntz literal that does not depend on the session time zone."""
    if isinstance(value, dt.datetime):
        value = value.replace(tzinfo=None).isoformat(sep=" ")
    return F.lit(value).cast("timestamp_ntz")


def instant_literal(value: dt.datetime | str) -> Column:
    """A timestamp (instant) literal; naive values are read as UTC wall-clock time."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    micros = (value - epoch) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall-clock time of an instant, as timestamp_ntz, whatever the session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts),
                           F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))

"""Identifier and code checks: NPI, entity type code, ZIP, FIPS and strict integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from regiscope.functions.text import trim_spaces

# Anchors use \z: Java's $ also matches before a final line break.
TEN_DIGITS = r"^[0-9]{10}\z"
DIGITS = r"^[0-9]+\z"
ONE_OR_TWO = r"^0*[12]\z"
SIGNED_DIGITS = r"^[+-]?[0-9]+\z"
FIVE_DIGITS_PREFIX = "^[0-9]{5}"


def npi_key(npi: Column) -> Column:
    """The provider key: the NPI with surrounding spaces removed."""
    return trim_spaces(npi)


def is_valid_npi(npi: Column) -> Column:
    """Trimmed NPI is exactly ten ASCII digits (no check-digit test); NULL is invalid."""
    return F.coalesce(trim_spaces(npi).rlike(TEN_DIGITS), F.lit(False))


def entity_code_is_numeric(code: Column) -> Column:
    """Trimmed entity code is one or more ASCII digits ('1.0', 'A', '' and NULL are not)."""
    return F.coalesce(trim_spaces(code).rlike(DIGITS), F.lit(False))


def entity_code_is_known(code: Column) -> Column:
    """Trimmed numeric entity code has the value 1 or 2 (leading zeros allowed)."""
    return F.coalesce(trim_spaces(code).rlike(ONE_OR_TWO), F.lit(False))


def entity_code_value(code: Column) -> Column:
    """Integer value of the trimmed entity code, NULL when it does not fit."""
    return trim_spaces(code).try_cast("int")


def zip5(postal_code: Column) -> Column:
    """First five characters of the space-trimmed code when they are five ASCII digits, else NULL."""
    return F.regexp_substr(trim_spaces(postal_code), F.lit(FIVE_DIGITS_PREFIX))


def strict_int(text: Column) -> Column:
    """Integer from text that is an optional sign and ASCII digits within 32 bits, else NULL.

    Spaces, a decimal point or an exponent make the value NULL, unlike a plain cast,
    which would accept ' 12'.
    """
    return F.when(text.rlike(SIGNED_DIGITS), text.try_cast("int"))


def postal_code_form(postal_code: Column) -> Column:
    """Classify a raw postal code: null, empty, zip5, zip9, zip5_dash4, short, digits_other, other."""
    t = trim_spaces(postal_code)
    return (
        F.when(postal_code.isNull(), "null")
        .when(t == "", "empty")
        .when(t.rlike(r"^[0-9]{5}\z"), "zip5")
        .when(t.rlike(r"^[0-9]{9}\z"), "zip9")
        .when(t.rlike(r"^[0-9]{5}-[0-9]{4}\z"), "zip5_dash4")
        .when(t.rlike(r"^[0-9]{1,4}\z"), "short")
        .when(t.rlike(DIGITS), "digits_other")
        .otherwise("other")
    )

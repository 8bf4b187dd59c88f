"""Drift of value forms, against a count of all forms in plain Python."""

import re
from collections import Counter

import pytest

from regiscope.plans.drift import update_format_drift

KNOWN = [("02134-1000", "Main"), ("02134", "Élan vital"), (None, ""), ("02134", "a1")]
FILES = {"w1": [("99999", "Zoë"), ("9999", None), (None, "x y")], "w2": [("12345-6789", "Q")], "w3": KNOWN}


def _form(text):
    return text if text is None else re.sub("[0-9]", "9", re.sub(r"[^\W\d_]+", "A", text))


@pytest.mark.parametrize("known", [KNOWN, []])
def test_drift_matches_a_count_of_all_forms(spark, known):
    registry = spark.createDataFrame(known, "zip string, name string")
    rows = [(name, *row, 1) for name, values in FILES.items() for row in values]
    updates = spark.createDataFrame(rows, "source_file string, zip string, name string, extra int")
    found = {(r["source_file"], r["column_name"]): r[2:] for r in update_format_drift(registry, updates).collect()}
    assert len(found) == 6
    for (name, column), values in found.items():
        at = ["zip", "name"].index(column)
        new, old = (Counter(_form(row[at]) for row in table) for table in (FILES[name], known))
        size = len(FILES[name])
        apart = sum(abs(new[f] / size - old[f] / max(len(known), 1)) for f in new | old) / 2
        expected = (size, new[None] / size, sum(n for f, n in new.items() if f not in old) / size,
                    apart if known else 1.0)
        assert values == pytest.approx(expected)

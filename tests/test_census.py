"""Census replies: validation, whitespace, leading zeros and bad replies (made-up replies)."""

from pyspark.sql import functions as F

from regiscope.plans.census_reports import census_latest_population
from regiscope.sources.census import (census_payload_validation, census_population_load,
                                      census_population_rows)
from tests.builders import census_payloads


def test_unusable_rows_are_left_out(spark):
    payloads = census_payloads(spark, [(7, "2025-03-02 00:00:00", 200, [
        ["state", "NAME", "county", "B01001_001E"],
        ["36", "Alder County", "009", "5120"],
        ["36", None, "011", "88"],
        ["36", "Birch County", None, "901"],
        ["36", "Cedar County", "013", "4e3"],
        ["36", "Dogwood County", "015", "+17"]])])
    rows = {tuple(r) for r in census_population_load(payloads).collect()}
    assert rows == {(7, "Alder County", 5120, "36", "009"), (7, "Dogwood County", 17, "36", "015")}


def test_replies_that_are_no_array_of_text_rows_add_nothing(spark):
    header = '["NAME", "B01001_001E", "state", "county"]'
    bodies = ["[]", "[[]]", f'[{header}, ["A", 5, "01", "001"]]', f'[{header}] trailing', "{}", "null",
              f'[{header}, ["A [x], \\"q\\"", "5", "01", "001"]]']
    payloads = census_payloads(spark, [(i, "2025-01-01 00:00:00", 200, b)
                                       for i, b in enumerate(bodies)])
    assert [tuple(r) for r in census_population_load(payloads).collect()] == [
        (6, 'A [x], "q"', 5, "01", "001")]
    status = {r["payload_id"]: r["status"] for r in census_payload_validation(payloads).collect()}
    assert status == {0: "missing_fields", 1: "missing_fields", 2: "unparseable", 3: "unparseable",
                      4: "unparseable", 5: "unparseable", 6: "loaded"}


def test_bad_replies_and_strict_numbers(spark):
    payloads = census_payloads(spark, [
        (1, "2025-01-01 00:00:00", 200, [["county", "state", "B01001_001E", "NAME"],
                                          ["005", "01", " 12", "Pad County"],
                                          ["007", "01", "1234.0", "Point County"],
                                          ["009", "01", "-5", "  Neg County\t"],
                                          ["011", "01", "7", "Tab\tCounty"],
                                          ["013", "01", None, "Null County"]]),
        (2, "2025-01-02 00:00:00", 200, '[["NAME", "B01001_001E", "state", "county"], ["A"'),
        (3, "2025-01-03 00:00:00", 400, "error: unknown variable"),
        (4, "2025-01-04 00:00:00", 204, ""),
        (5, "2025-01-05 00:00:00", 200, [["NAME", "state", "county"], ["X", "01", "001"]]),
    ])
    rows = [tuple(r) for r in census_population_load(payloads).collect()]
    assert rows == [(1, "Neg County", -5, "01", "009")]
    status = {r["payload_id"]: (r["status"], r["data_rows"], r["loaded_rows"], r["rejected_rows"])
              for r in census_payload_validation(payloads).collect()}
    assert status == {1: ("loaded", 5, 1, 4), 2: ("unparseable", 0, 0, 0),
                      3: ("bad_status", 0, 0, 0), 4: ("bad_status", 0, 0, 0),
                      5: ("missing_fields", 1, 0, 0)}


def test_latest_population_prefers_newest_reply(spark):
    header = ["NAME", "B01001_001E", "state", "county"]
    payloads = census_payloads(spark, [
        (1, "2025-01-01 00:00:00", 200, [header, ["Old", "10", "01", "001"]]),
        (2, "2025-02-01 00:00:00", 200, [header, ["New", "20", "01", "001"], ["Newer", "30", "01", "001"]]),
        (3, "2025-01-15 00:00:00", 200, [header, ["Mid", "99", "01", "001"]]),
    ])
    row = census_latest_population(census_population_rows(payloads)).first()
    assert (row["name"], row["population"], row["payload_id"], row["replies"], row["county_fips5"]) == \
        ("Newer", 30, 2, 3, "01001")

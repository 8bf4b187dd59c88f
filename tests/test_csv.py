"""CSV exports and readers: exact round trips on small made-up rows, overwrite, quoting."""

import os

import pytest

from regiscope.schemas import REGISTRY_COLS
from regiscope.sinks.csv import export_csv_plain, export_csv_quoted, read_export
from regiscope.sources.csv import has_quoted_line_breaks, read_csv_mapped, read_published_registry
from tests.builders import registry_rows, slots

COLS = ["npi", "name", "provider_postal_code_clean", "data_quality_score"]


def _view(spark):
    return spark.createDataFrame(
        [("1000000002", 'ACME "EAST", INC', "501", 80), ("1000000001", None, "37001", 100),
         ("1000000003", "", None, 0), ("1000000004", " lead\nbreak ", "12345", 20),
         ("1000000005", "café, bar", "00501", 40)],
        "npi string, name string, provider_postal_code_clean string, data_quality_score int"
    ).orderBy("npi")


def _text(path):
    with open(path, encoding="utf-8", newline="") as f:
        return f.read()


@pytest.mark.parametrize("export", [export_csv_quoted, export_csv_plain])
def test_one_file_holds_all_partitions_in_order(spark, scratch_dir, export):
    rows = spark.range(5000, numPartitions=7).selectExpr(
        "format_string('%010d', (id * 7919) % 5000) npi", "if(id = 5, 'a\\nb', 'x') name")
    target = os.path.join(scratch_dir, "all.csv")
    view = rows.repartitionByRange(6, "npi").sortWithinPartitions("npi")
    assert view.rdd.getNumPartitions() == 6
    assert export(view, target) == 5000
    lines = _text(target).replace('"', "").replace("a\nb", "x").split("\n")
    assert lines == ["npi,name", *(f"{i:010d},x" for i in range(5000)), ""]
    assert [f for f in os.listdir(scratch_dir) if not f.startswith(".")] == ["all.csv"]
    assert export(view.where("name <> 'x'"), target) == 1
    assert read_export(spark, target, ["npi", "name"]).first()["name"] == "a\nb"
    assert export(view.where("npi = ''"), target) == 0
    assert _text(target).replace('"', "") == "npi,name\n"


def test_files_without_line_breaks_in_fields_are_split(spark, scratch_dir):
    for name, field, broken in [("plain", 'x, ""y""', False), ("broken", "x\ny", True), ("return", "x\ry", True)]:
        path = os.path.join(scratch_dir, name)
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write('id,text\n' + "".join(f'{i},"{field}"\n' for i in range(1000)))
        assert has_quoted_line_breaks(spark, path) == broken
        assert {r["text"] for r in read_csv_mapped(spark, path, [], {}).collect()} == {field.replace('""', '"')}


def test_quoted_export(spark, scratch_dir):
    target = os.path.join(scratch_dir, "out.csv")
    assert export_csv_quoted(_view(spark), target) == 5
    text = _text(target)
    lines = text.split("\n")
    assert lines[0] == '"npi","name","provider_postal_code_clean","data_quality_score"'
    assert lines[1] == '"1000000001","","37001","100"'
    assert lines[2] == '"1000000002","ACME ""EAST"", INC","00501","80"'
    back = [tuple(r) for r in read_export(spark, target, COLS).collect()]
    assert back[0] == ("1000000001", "", "37001", "100")
    assert back[3] == ("1000000004", " lead\nbreak ", "12345", "20")
    assert [r[0] for r in back] == sorted(r[0] for r in back)
    # Rewriting the same target replaces the old file.
    assert export_csv_quoted(_view(spark).limit(2), target) == 2
    assert read_export(spark, target, COLS).count() == 2


def test_plain_export_keeps_null_and_empty_apart(spark, scratch_dir):
    target = os.path.join(scratch_dir, "plain.csv")
    export_csv_plain(_view(spark), target)
    text = _text(target)
    assert "1000000001,,37001,100" in text
    assert '1000000003,"",,0' in text
    back = {r[0]: tuple(r) for r in read_export(spark, target, COLS).collect()}
    assert back["1000000001"][1] is None
    assert back["1000000003"][1:3] == ("", None)
    assert back["1000000002"][2] == "501"
    assert back["1000000005"][1] == "café, bar"


def test_mapped_reader(spark, scratch_dir):
    path = os.path.join(scratch_dir, "tax.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write('Code,Grouping,Definition,Classification\n'
                '00501X,"G, one","line\nbreak, ""quoted""",C1\n'
                '00502X,G2,,""\n')
    df = read_csv_mapped(spark, path, ["Code", "Grouping", "Classification"],
                         {"Code": "code", "Grouping": "grouping", "Classification": "classification"},
                         {"Code": "string"})
    assert df.columns == ["code", "grouping", "classification"]
    assert sorted(tuple(r) for r in df.collect()) == [("00501X", "G, one", "C1"), ("00502X", "G2", "")]
    every = read_csv_mapped(spark, path, [], {"Code": "renamed"}, {"Code": "string"})
    assert every.columns == ["Code", "Grouping", "Definition", "Classification"]
    assert sorted(r["Definition"] for r in every.collect() if r["Definition"]) == ['line\nbreak, "quoted"']
    assert [r["Definition"] for r in every.collect() if r["Code"] == "00502X"] == [None]
    with pytest.raises(ValueError):
        read_csv_mapped(spark, path, ["Code", "Missing"], {}, {})


def test_published_registry_round_trip(spark, scratch_dir):
    # Made-up registry rows with padding, tabs, quotes, commas, NULL and ''.
    rows = registry_rows(spark, [
        {"npi": " 1000000001", "entity_type_code": "01", "provider_last_name": 'O"NEIL, JR',
         "provider_middle_name": "", "provider_city": "\tTOWN ", "provider_postal_code": "00501",
         **slots(s1=("A ", "Y"))},
        {"npi": "1000000002", "entity_type_code": None, "provider_organization_name": "X\nY"},
    ])
    from regiscope.schemas import PUBLISHED_HEADERS
    from pyspark.sql import functions as F
    path = os.path.join(scratch_dir, "registry.csv")
    (rows.select([F.col(c).alias(PUBLISHED_HEADERS[c]) for c in reversed(REGISTRY_COLS)])
     .coalesce(1).write.options(header=True, escape='"', ignoreLeadingWhiteSpace=False,
                                ignoreTrailingWhiteSpace=False).csv(path))
    back = read_published_registry(spark, path)
    assert back.columns == REGISTRY_COLS
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in rows.collect())


def test_headers_with_dots(spark, scratch_dir):
    path = os.path.join(scratch_dir, "dots.csv")
    header = "Provider Business Mailing Address Country Code (If outside U.S.)"
    with open(path, "w", encoding="utf-8") as f:
        f.write(f'"NPI","{header}"\n"0001","CA"\n"0002",\n')
    everything = read_csv_mapped(spark, path, [], {})
    assert everything.columns == ["NPI", header]
    mapped = read_csv_mapped(spark, path, [header], {header: "country"}, {header: "string"})
    assert [tuple(r) for r in mapped.collect()] == [("CA",), (None,)]

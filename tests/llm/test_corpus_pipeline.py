"""All stages of the corpus pipeline on small rows made up for the test."""

import random

from corpus_pipeline import STAGES, run


def _text(seed, count):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(count))


def _write(spark, folder, benchmark, rows):
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame(benchmark, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_takes_out_what_it_is_for(spark, scratch_dir):
    item, passage = _text(1, 40), _text(2, 60)
    texts = {1: _text(10, 200), 2: _text(10, 200) + " end", 3: f"{_text(11, 90)} {item} {_text(12, 90)}", 4: None,
             5: "", 6: "12 ?!", 7: f"{_text(13, 80)}\n{passage}", 8: f"{passage}\n{_text(14, 80)}", 9: passage}
    rows = [(i, t, "xa", None, None if t is None else len(t)) for i, t in texts.items()]
    _write(spark, scratch_dir, [("i", item), (None, None)], rows)
    pieces = run(spark, scratch_dir).collect()
    assert [name for name, _ in STAGES] == ["language ID", "line dedup", "near-duplicates", "benchmark decontamination", "packing"]
    assert {p["doc_id"] for p in pieces} == {1, 7, 8}


def test_no_documents(spark, scratch_dir):
    _write(spark, scratch_dir, [], [])
    assert run(spark, scratch_dir).collect() == []

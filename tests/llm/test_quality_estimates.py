"""Robust estimates of ordinary documents, against exhaustive search and planted outliers."""

from itertools import combinations

import numpy as np

from regiscope.llm.quality_rules import (CORE_FACTOR, FLOOR, FLOOR_DOCS, LIMIT, PAIRS, VECTOR,
                                         least_determinant_estimates, quality_outliers)
from regiscope.workspace import new_run_dir


def _estimates(spark, groups, **options):
    """Group key to its estimate, for {(lang, source): values}."""
    rows = [(*key, *map(float, row)) for key, values in groups.items() for row in values]
    table = spark.createDataFrame(rows, ", ".join(
        ["lang string", "source string", *[f"{name} double" for name in VECTOR]]))
    found = least_determinant_estimates(table, new_run_dir(spark, "estimates"), **options)
    return {(r["lang"], r["source"]): r for r in found.collect()}


def _distances(values, estimate):
    factor = np.zeros((4, 4))
    for a, b in PAIRS:
        factor[VECTOR.index(a), VECTOR.index(b)] = estimate[f"l_{a}_{b}"]
    centred = values - np.array([estimate[f"m_{a}"] for a in VECTOR])
    return (np.linalg.solve(factor, centred.T) ** 2).sum(0)


def _log_det(core):
    floor = np.diag([FLOOR[a] * FLOOR_DOCS for a in VECTOR])
    shape = (CORE_FACTOR * len(core) * np.cov(core.T, bias=True) + floor) / (len(core) + FLOOR_DOCS)
    return np.linalg.slogdet(shape)[1]


def test_estimate_has_the_least_determinant_of_all_choices(spark):
    groups = {}
    for seed in range(4):
        draw = np.random.default_rng(seed)
        values = draw.normal(size=(12, 4)) * 5
        values[:3] += 200 + 50 * seed
        groups["en", f"s{seed}"] = values
    found = _estimates(spark, groups)
    for key, values in groups.items():
        least = min(_log_det(values[list(chosen)]) for chosen in combinations(range(12), 9))
        assert abs(found[key]["log_det"] - least) < 1e-6


def test_outliers_that_mislead_one_start_are_told_apart(spark):
    # Two values rise together; the outliers are ordinary in each of them, but not in both.
    draw = np.random.default_rng(334)
    along = draw.normal(size=400) * 30
    ordinary = np.c_[along, along + draw.normal(size=400), draw.normal(size=(400, 2))]
    outliers = np.c_[draw.normal(size=80) * 2 + 30, draw.normal(size=80) * 2 - 25, draw.normal(size=(80, 2))]
    groups = {("en", "web"): np.r_[ordinary, outliers]}
    misled = _estimates(spark, groups, starts=["axes"])["en", "web"]
    found = _estimates(spark, groups)["en", "web"]
    assert (_distances(outliers, misled) < LIMIT).all()
    assert (_distances(outliers, found) > LIMIT).all()
    assert (_distances(ordinary, found) < LIMIT).mean() > 0.99


def test_quality_rules_of_odd_tables(spark):
    schema = "doc_id long, text string, lang string, source string, start string, log_det double"
    text = " ".join(f"word{i}" for i in range(40))
    rows = [(1, text, None, None, "x", 1.0), (1, text, None, None, "x", 1.0), (2, text, "en", None, None, None),
            (None, "", "en", "a", None, None), (3, None, None, "a", None, None),
            (4, " ".join(f"w{i}" for i in range(200_000)), "en", None, None, None)]
    found = quality_outliers(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r["doc_id"] or 0, r["n_words"], r["kept"]) for r in found if r["doc_id"] != 4) == [
        (0, 0, False), (1, 40, True), (1, 40, True), (2, 40, True), (3, 0, False)]
    assert [r["n_words"] for r in found if r["doc_id"] == 4] == [200_000]
    assert quality_outliers(spark.createDataFrame([], schema)).count() == 0

"""Quality rules: base limits, and robust multivariate outliers per language and source.

Statistics of each text are transformed to a vector.  For every language and source, a minimum
covariance determinant estimate describes the ordinary documents.  From each of several robust first
guesses, concentration steps fit mean and covariance on the three quarters of the documents that
are nearest to the estimate so far, until the determinant falls no further; the estimate with the
least determinant counts.  Documents far from it by Mahalanobis distance are rejected.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiscope.operators.joins import broadcast_limit
from regiscope.workspace import new_run_dir

WINDOW = 8  # words of a repeated passage
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
CORE_SHARE = 0.75  # documents that an estimate is fitted on
# First guesses of a group's shape, around its medians: no correlation; that of the directions in which
# documents lie; that of values with their extremes drawn in.
STARTS = ("axes", "directions", "drawn in")
LEAST_GAIN = 0.001  # a start is followed while the logarithm of its determinant falls by this much
GROUP = ["lang", "source"]
# Covariance of the nearest three quarters of normal data in four dimensions is this much too small.
CORE_FACTOR = 1.49
# Squared distance beyond which a document is an outlier: one in 10,000 ordinary ones lies there when
# four values are normal (chi-square).
LIMIT = 23.51
# Variances that the estimate of a small or uniform group is drawn to, and how many documents they
# count as.
FLOOR = {"length": 0.5, "word_length": 0.5, "symbols": 0.02, "duplicates": 0.02}
FLOOR_DOCS = 50
VECTOR = list(FLOOR)
PAIRS = [(a, b) for i, a in enumerate(VECTOR) for b in VECTOR[:i + 1]]
_BLANKS = "[ \\t\\n\\x0B\\f\\r]+"


def text_statistics(docs: DataFrame) -> DataFrame:
    """`docs` with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words.

    Each step is a projection of its own, so Spark computes the arrays once.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike("[^ \\t\\n\\x0B\\f\\r]"))
    out = docs.withColumns({
        "words": F.filter(F.split(text, _BLANKS, -1), lambda w: w != ""), "lines": lines,
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long")})
    out = out.withColumns({
        "n_words": F.size("words").cast("long"),
        "word_chars": F.length(F.array_join("words", "")).cast("long"),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        "hashes": F.transform("words", lambda word: F.xxhash64(word))}).drop("words", "lines", "text")
    run = F.when(F.size("hashes") >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size("hashes") - WINDOW),
        lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(WINDOW)])))
    out = out.withColumn("runs", run).drop("hashes")
    # Only texts that repeat a run at all need the places of the repeated ones.
    repeats = F.size("runs") > F.size(F.array_distinct("runs"))
    sorted_runs = F.array_sort(F.transform("runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    out = out.withColumn("runs", F.when(repeats, sorted_runs))

    def repeated(run: Column, i: Column) -> Column:
        near = [F.get("runs", i - 1)["h"], F.get("runs", i + 1)["h"]]
        return reduce(lambda a, b: a | b, [F.coalesce(run["h"] == n, F.lit(False)) for n in near])

    places = F.array_sort(F.transform(F.filter("runs", repeated), lambda run: run["i"]))
    out = out.withColumn("runs", places)
    covered = F.transform("runs", lambda at, i: F.least(
        F.lit(WINDOW), F.coalesce(F.get("runs", i + 1) - at, F.lit(WINDOW))))
    return out.withColumn("n_repeat_words", F.coalesce(
        F.aggregate(covered, F.lit(0).cast("long"), lambda a, b: a + b), F.lit(0))).drop("runs")


def _median(value: Column) -> Column:
    return F.percentile_approx(value, 0.5, 10000)


def _lower_triangle(variance: dict[tuple[str, str], Column]) -> list[tuple[str, Column]]:
    """Columns of the Cholesky factor of a covariance matrix, one after the other."""
    factor: list[tuple[str, Column]] = []
    for i, a in enumerate(VECTOR):
        for b in VECTOR[:i + 1]:
            known = VECTOR[:VECTOR.index(b)]
            rest = variance[a, b] - sum((F.col(f"l_{a}_{k}") * F.col(f"l_{b}_{k}") for k in known),
                                        F.lit(0.0))
            factor.append((f"l_{a}_{b}", F.sqrt(rest) if a == b else rest / F.col(f"l_{b}_{b}")))
    return factor


def _distance() -> Column:
    """Squared Mahalanobis distance, from the columns of a group's mean and Cholesky factor."""
    solved: dict[str, Column] = {}
    for a in VECTOR:
        rest = F.col(a) - F.col(f"m_{a}")
        for b, value in solved.items():
            rest = rest - F.col(f"l_{a}_{b}") * value
        solved[a] = rest / F.col(f"l_{a}_{a}")
    return reduce(lambda x, y: x + y, [value * value for value in solved.values()])


def _estimate(core: DataFrame) -> DataFrame:
    """Mean, Cholesky factor and log determinant of the covariance of each group's and start's rows."""
    fitted = core.groupBy(*GROUP, "start").agg(
        F.count("*").alias("n"), *[F.avg(a).alias(f"m_{a}") for a in VECTOR],
        *[F.covar_pop(a, b).alias(f"c_{a}_{b}") for a, b in PAIRS])
    variance = {}
    for a, b in PAIRS:
        floor = FLOOR[a] * FLOOR_DOCS if a == b else 0.0
        variance[a, b] = ((CORE_FACTOR * F.col("n") * F.col(f"c_{a}_{b}") + floor)
                          / (F.col("n") + FLOOR_DOCS))
    return _with_factor(fitted, variance)


def _with_factor(fitted: DataFrame, variance: dict[tuple[str, str], Column]) -> DataFrame:
    for name, value in _lower_triangle(variance):
        fitted = fitted.withColumn(name, value)
    determinant = sum((2 * F.ln(f"l_{a}_{a}") for a in VECTOR), F.lit(0.0))
    return fitted.select(*GROUP, "start", *[f"m_{a}" for a in VECTOR],
                         *[f"l_{a}_{b}" for a, b in PAIRS], determinant.alias("log_det"))


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _first_guesses(rows: DataFrame, starts: Sequence[str], run_dir: str) -> DataFrame:
    """An estimate per group and start, from medians and the shape that the start stands for."""
    middle = rows.groupBy(GROUP).agg(*[_median(F.col(a)).alias(f"m_{a}") for a in VECTOR])
    near = rows.join(_attached(_stored(middle, f"{run_dir}/medians")), GROUP)
    spread = near.groupBy(GROUP).agg(
        *[F.first(f"m_{a}").alias(f"m_{a}") for a in VECTOR],
        *[(_median(F.abs(F.col(a) - F.col(f"m_{a}"))) + FLOOR[a] ** 0.5 / 10).alias(f"s_{a}")
          for a in VECTOR])
    scaled = rows.join(_attached(_stored(spread, f"{run_dir}/spreads")), GROUP).withColumns(
        {f"z_{a}": (F.col(a) - F.col(f"m_{a}")) / F.col(f"s_{a}") for a in VECTOR})
    size = F.sqrt(sum((F.col(f"z_{a}") ** 2 for a in VECTOR), F.lit(1e-12)))
    shapes = {"axes": lambda z: F.lit(0.0), "directions": lambda z: z / size, "drawn in": F.tanh}
    moved = scaled.select(
        *GROUP, *[f"{kind}_{a}" for a in VECTOR for kind in "ms"],
        F.explode(F.array(*[F.struct(F.lit(start).alias("start"), *[
            shapes[start](F.col(f"z_{a}")).alias(a) for a in VECTOR]) for start in starts])).alias("at"))
    shape = moved.groupBy(*GROUP, F.col("at.start").alias("start")).agg(
        *[F.first(f"{kind}_{a}").alias(f"{kind}_{a}") for a in VECTOR for kind in "ms"],
        *[F.avg(F.col(f"at.{a}") * F.col(f"at.{b}")).alias(f"c_{a}_{b}") for a, b in PAIRS])
    # A little of each axis keeps the shape of uniform groups invertible; "axes" has nothing else.
    return _with_factor(shape, {
        (a, b): (F.col(f"c_{a}_{b}") + (0.01 if a == b else 0.0)) * F.col(f"s_{a}") * F.col(f"s_{b}")
        for a, b in PAIRS})


def _attached(groups: DataFrame) -> DataFrame:
    """One row per group, broadcast while there are few enough groups, so that documents stay put."""
    few = groups.limit(broadcast_limit(groups) + 1).count() <= broadcast_limit(groups)
    return F.broadcast(groups) if few else groups


def least_determinant_estimates(rows: DataFrame, run_dir: str,
                                starts: Sequence[str] = STARTS) -> DataFrame:
    """Mean (m_), Cholesky factor (l_) and log_det of the ordinary rows of each lang and source.

    `rows` has lang, source and the columns of VECTOR, without nulls.  Steps are written below
    `run_dir`, an unused folder.
    """
    keys = [*GROUP, "start"]
    guesses = _stored(_first_guesses(rows, starts, run_dir), f"{run_dir}/guesses")
    followed = guesses.withColumn("log_det", F.lit(float("inf")))
    steps: list[DataFrame] = []
    while not followed.isEmpty():
        measured = rows.join(_attached(followed), GROUP).select(
            *keys, *VECTOR, _distance().alias("distance"))
        edge = _stored(measured.groupBy(keys).agg(
            F.percentile_approx("distance", CORE_SHARE, 10000).alias("edge")), f"{run_dir}/edge-{len(steps)}")
        core = measured.join(_attached(edge), keys).where("distance <= edge")
        steps.append(_stored(_estimate(core), f"{run_dir}/estimate-{len(steps)}"))
        before = followed.select(*keys, F.col("log_det").alias("before"))
        better = F.col("log_det") < F.col("before") - LEAST_GAIN
        followed = _stored(steps[-1].join(before, keys).where(better).drop("before"),
                           f"{run_dir}/followed-{len(steps)}")
    if not steps:
        return followed
    found = reduce(DataFrame.union, steps)
    values = [c for c in found.columns if c not in GROUP]
    best = found.groupBy(GROUP).agg(F.min_by(F.struct(*values), F.struct("log_det", "start")).alias("best"))
    return _stored(best.select(*GROUP, "best.*"), f"{run_dir}/estimate")


def quality_outliers(docs: DataFrame) -> DataFrame:
    """Base statistics of every text, and whether the rules keep it.

    A text fails the base rules with fewer than 20 words, or when more than 30% of its words lie in
    8-word runs that it repeats.  The others are compared with documents of their lang and source
    (nulls are a group like any other).

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, distance (null when the base rules fail) and kept.  A null text has no words.
    Repeated rows are judged and returned again; other columns are not read.
    """
    run_dir = new_run_dir(docs.sparkSession, "quality-rules")

    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    table = text_statistics(docs.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("lang"),
                                        F.coalesce("source", F.lit("")).alias("source")))
    per_word = 1 / F.greatest(F.col("n_words"), F.lit(1))
    table = _stored(table.withColumns({
        "base_failed": failed,
        "length": F.log1p("n_words"),
        "word_length": F.col("word_chars") * per_word,
        "symbols": F.sqrt(F.col("n_symbols") * per_word),
        "duplicates": F.sqrt(F.col("n_dup_lines") * 10 * per_word)}), f"{run_dir}/statistics")

    rows = table.where("not base_failed").select(*GROUP, *VECTOR)
    estimate = least_determinant_estimates(rows, f"{run_dir}/estimates")
    distance = F.when(~F.col("base_failed"), _distance())
    return (table.join(_attached(estimate), GROUP, "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", distance.alias("distance"))
            .withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= LIMIT)))

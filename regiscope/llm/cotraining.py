"""Quality classifier co-trained on two views of a document: its text and its metadata.

Each view has a logistic model of its own.  In every round, each model labels the unlabelled
documents that it is surest about for the other one.  Held-out labels then calibrate both, and their
calibrated log odds add up to the score of every document.

Every round scores all unlabelled documents; only the number of documents that a model is fitted on is bounded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiscope.llm.id_filter import without_ids
from regiscope.llm.words import letter_digit_words
from regiscope.workspace import new_run_dir

FEATURES = 1 << 17
SAMPLE = 4000  # labelled documents that the models are fitted on
ROUNDS = 3
SUREST = 200  # documents of either kind that a model labels for the other one in a round
_NO_LETTERS = bytes(b for b in range(256) if b >= 128 or chr(b).isalnum())


def text_features(text: str | None) -> np.ndarray:
    """Numbers of the distinct words and punctuation runs of a text, and of how much it repeats."""
    words = letter_digit_words(text)
    marks = (text or "").encode("utf-8", "surrogatepass").translate(None, _NO_LETTERS).split()
    distinct = set(words)
    names = [*distinct, *{b"mark " + m for m in marks},
             b"variety %d" % (10 * len(distinct) / max(1, len(words)) ** 0.8),
             b"marked %d" % (10 * len(marks) // max(1, len(words)))]
    return np.unique(np.fromiter(map(crc32, names), np.int64, len(names)) % FEATURES)


def metadata_features(*values: object) -> np.ndarray:
    """Numbers of the metadata values by their place; numbers count by their order of magnitude."""
    names = [f"{i} {int(v).bit_length() if isinstance(v, (int, float, np.number)) and v == v else v}"
             for i, v in enumerate(values)]
    return np.unique(np.array([crc32(n.encode("utf-8", "surrogatepass")) % FEATURES for n in names],
                              np.int64))


class LogisticModel:
    """Logistic regression on sets of feature numbers, each weighing 1 / sqrt(size of its set)."""

    def __init__(self) -> None:
        self.weights, self.bias = np.zeros(FEATURES), 0.0

    def fit(self, rows: list[np.ndarray], good: np.ndarray, steps: int = 150,
            penalty: float = 1e-4) -> LogisticModel:
        if not len(rows):
            return self
        sizes = np.array([len(r) for r in rows])
        columns, owner = np.concatenate(rows), np.repeat(np.arange(len(rows)), sizes)
        scale = 1 / np.sqrt(sizes)
        # Both classes weigh the same, so rare bad documents count.
        balance = np.where(good, 0.5 / max(1, good.sum()), 0.5 / max(1, (~good).sum()))
        mean, square = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)
        for step in range(1, steps + 1):
            margin = np.bincount(owner, self.weights[columns], len(rows)) * scale + self.bias
            error = balance * (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - good)
            slope = np.append(np.bincount(columns, (error * scale)[owner], FEATURES)
                              + penalty * self.weights, error.sum())
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
            move = 0.1 * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
            self.weights -= move[:-1]
            self.bias -= move[-1]
        return self

    def margin(self, row: np.ndarray) -> float:
        return float(self.weights[row].sum() / max(1, len(row)) ** 0.5 + self.bias)

    def margins(self, rows: list[np.ndarray]) -> np.ndarray:
        return np.array([self.margin(row) for row in rows])


def calibrate(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """(slope, shift) that turn margins into log odds, by a few Newton steps."""
    if len(np.unique(good)) < 2:
        return 1.0, 0.0
    x, at = np.stack([margins, np.ones(len(margins))], axis=1), np.array([1.0, 0.0])
    for _ in range(20):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.eye(2) * 0.01 * len(good) ** 0.5
        at = at - np.linalg.solve(curve, x.T @ (p - good) + 0.01 * len(good) ** 0.5 * (at - [1, 0]))
    return max(0.0, float(at[0])), float(at[1])


Views = tuple[np.ndarray, np.ndarray]


def cotrain(taught: list[tuple[Views, bool]], held: list[tuple[Views, bool]],
            surest: Callable[[list[LogisticModel]], list[list[tuple[int, Views, float]]]],
            rounds: int = ROUNDS) -> list[tuple[LogisticModel, float, float]]:
    """A model with its calibration for each view.

    `taught` and `held` have the features of both views and the label of documents to fit and to calibrate
    on.  `surest` gives, for each of two models, the unlabelled documents that it is surest about: an
    id, the features and the margin.
    """
    learned: list[dict[int, tuple[Views, bool]]] = [{}, {}]
    for round_ in range(rounds + 1):
        models = []
        for view in range(2):
            rows = [*taught, *learned[view].values()]
            models.append(LogisticModel().fit([r[0][view] for r in rows], np.array([r[1] for r in rows], bool)))
        if round_ < rounds:
            for view, documents in enumerate(surest(models)):
                for doc, views, margin in documents:
                    learned[1 - view].setdefault(doc, (views, margin > 0))
    good = np.array([label for _, label in held], bool)
    return [(model, *calibrate(model.margins([r[0][view] for r in held]), good)) for view, model in enumerate(models)]


def _sampled(docs: DataFrame, columns: list[str], size: int, total: int) -> DataFrame:
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    return docs.where(place < int((1 << 30) * min(1.0, size / max(1, total)))).select(
        "doc_id", "text", *columns)


def classify_quality(docs: DataFrame, labels: DataFrame, metadata: list[str],
                     sample: int = SAMPLE) -> DataFrame:
    """The probability of every document to be good, by its text and its metadata.

    `labels` has doc_id and good; `metadata` names the columns of `docs` in the metadata view.
    About `sample` labelled documents are used for fitting, every fifth of them for calibration, and in each
    round SUREST documents of either kind per model, found among all that have no label.

    Returns doc_id, text_score, metadata_score, score and kept (score of a half or more).
    Nulls are values like any other, and a null text has no words.  Without labels every score is a
    half.  Repeated rows are scored and returned again; other columns are not read.
    """
    spark = docs.sparkSession
    run_dir = new_run_dir(spark, "cotraining")
    labels.where("doc_id is not null and good is not null").groupBy("doc_id").agg(
        F.min("good").alias("good")).write.parquet(f"{run_dir}/labels")
    labels = spark.read.parquet(f"{run_dir}/labels")
    columns = ["text", *metadata]
    kind = docs.schema["doc_id"].dataType.simpleString()

    def described(batch: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({
            "doc_id": batch["doc_id"], "text": [text_features(t) for t in batch["text"]],
            "metadata": [metadata_features(*m) for m in batch[metadata].itertuples(False, None)]})

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield described(batch).assign(good=batch["good"])

    features = f"doc_id {kind}, text array<long>, metadata array<long>"
    known = (_sampled(docs, metadata, sample, labels.count()).join(labels, "doc_id")
             .select("doc_id", "good", *columns).mapInPandas(describe, f"{features}, good boolean")
             .toPandas().sort_values("doc_id"))
    taught = [((np.asarray(t), np.asarray(m)), bool(g)) for t, m, g in zip(known["text"], known["metadata"], known["good"])]
    unlabelled = without_ids(docs.where("doc_id is not null").select("doc_id", *columns), labels)
    ends = [("by_text", True), ("by_text", False), ("by_metadata", True), ("by_metadata", False)]

    def surest(models: list[LogisticModel]) -> list[list[tuple[int, Views, float]]]:
        shared = spark.sparkContext.broadcast(models)

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            by_text, by_metadata = shared.value
            best = []
            for batch in batches:
                for at in range(0, len(batch), 500):  # features take more room than their text
                    rows = described(batch.iloc[at:at + 500])
                    rows["by_text"], rows["by_metadata"] = by_text.margins(rows["text"]), by_metadata.margins(rows["metadata"])
                    rows = pd.concat([*best, rows], ignore_index=True)
                    chosen = set().union(*(rows[c].sort_values(ascending=up, kind="stable").index[:SUREST] for c, up in ends))
                    best = [rows.loc[sorted(chosen)]]
            yield from best

        path = new_run_dir(spark, "cotraining-round")
        unlabelled.mapInPandas(run, f"{features}, by_text double, by_metadata double").write.parquet(path)
        found: list[list[tuple[int, Views, float]]] = [[], []]
        for at, (column, up) in enumerate(ends):
            margin = F.col(column)
            sure = spark.read.parquet(path).where(margin < -1 if up else margin > 1)
            for row in sure.orderBy(margin if up else -margin, "doc_id").limit(SUREST).collect():
                found[at // 2].append((row["doc_id"], (np.array(row["text"]), np.array(row["metadata"])), row[column]))
        return found

    models = cotrain([r for i, r in enumerate(taught) if i % 5], taught[::5], surest)
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        (by_text, a, b), (by_metadata, c, d) = shared.value
        for batch in batches:
            odds = pd.DataFrame({
                "text": [a * by_text.margin(text_features(t)) + b for t in batch["text"]],
                "metadata": [c * by_metadata.margin(metadata_features(*m)) + d
                             for m in batch[metadata].itertuples(False, None)]}, dtype=float)
            chance = 1 / (1 + np.exp(-odds.clip(-30, 30)))
            both = 1 / (1 + np.exp(-(odds["text"] + odds["metadata"] - prior).clip(-30, 30)))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text_score": chance["text"].to_numpy(),
                                "metadata_score": chance["metadata"].to_numpy(),
                                "score": both.to_numpy(), "kept": (both >= 0.5).to_numpy()})

    # Both views have the share of good documents in their log odds; it counts once.
    good = sum(label for _, label in taught)
    prior = float(np.log((good + 1) / (len(taught) - good + 1)))
    return docs.select("doc_id", *columns).mapInPandas(
        score, f"doc_id {kind}, text_score double, metadata_score double, score double, kept boolean")

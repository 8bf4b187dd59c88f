"""Whitening of embeddings: components of equal variance without correlation.

Vectors are rounded to whole numbers, so that sums over them are exact and equal ones can be
recognised; each distinct vector counts once in the fit, whatever the number of copies.  Only sums over the
dimensions leave the executors: the covariance has one row per dimension.  Its components, found by
spectral division, are sent to all tasks, which whiten the rows where they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiscope.llm.spectral import eigenvectors
from regiscope.workspace import new_run_dir

STEPS = 256  # whole numbers per unit of an embedding
COMPONENTS = 4
RANK_TOLERANCE = 1e-12  # components of less variance, beside the largest, are rounding errors


def _products(mean: np.ndarray, directions: np.ndarray):
    """Sum over the rows of a task of the outer products of centred, projected vectors."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((directions.shape[1],) * 2)
        for batch in batches:
            if len(batch):
                centred = (np.stack(batch["x"].to_numpy()) - mean) @ directions
                total += centred.T @ centred
        yield pd.DataFrame({"i": range(len(total)), "products": list(total)})
    return run


def _covariance(fit: DataFrame, n: int, mean: np.ndarray, directions: np.ndarray) -> np.ndarray:
    cells = (fit.mapInPandas(_products(mean, directions), "i int, products array<double>")
             .select("i", F.posexplode("products").alias("j", "value"))
             .groupBy("i", "j").agg(F.sum("value").alias("value")))
    out = np.zeros((directions.shape[1],) * 2)
    for row in cells.collect():  # one per pair of dimensions
        out[row["i"], row["j"]] = row["value"]
    return out / n


def _deviation(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Sum over the dimensions of (n x - S)^2, exact; null where it is beyond 64 bits."""
    bound = n * max(int(np.abs(x.astype(float)).max()), 1) + max(map(abs, sums))
    exact = x if x.shape[1] * bound**2 < 2**62 else x.astype(object)
    found = ((exact * n - np.array(sums, exact.dtype))**2).sum(axis=1).tolist()
    return [v if v < 2**63 else None for v in found]


def _whitened(n: int, sums: list[int], directions: np.ndarray, explained: list[float]):
    mean = np.array([s / n for s in sums])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        width = directions.shape[1]
        for batch in batches:
            if not len(batch):
                continue
            x = np.stack(batch["x"].to_numpy())
            yield pd.DataFrame({
                "vec_id": np.repeat(batch["vec_id"].to_numpy(), width),
                "component": np.tile(np.arange(1, width + 1), len(batch)),
                "deviation": pd.Series(_deviation(x, n, sums), dtype="Int64").repeat(width).to_numpy(),
                "whitened": ((x - mean) @ directions).ravel(),
                "explained": np.tile(explained, len(batch))})
    return run


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """The first `components` whitened coordinates of every vector (vec_id, embedding).

    Vectors that are null or hold null or non-finite entries are left out, as are those whose length is not the
    commonest one (the longer of two).  An entry c becomes floor(256 c).  The fit uses each distinct vector
    once: n of them, with the sums S.

    Returns a row for each vector and component: vec_id, component (from 1, by falling variance), n, deviation
    (sum over dimensions of (n x - S)^2, null beyond 64 bits), whitened (x - S/n on the unit component, over
    its standard deviation), explained (share of the variance) and identity_error (largest departure of
    the covariance of the whitened vectors from the identity).  Components without variance are left
    out, so a table of equal vectors gives no rows.  Repeated rows are returned as often.
    """
    spark = vectors.sparkSession
    run_dir = new_run_dir(spark, "whitening")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{run_dir}/{name}")
        return spark.read.parquet(f"{run_dir}/{name}")

    finite = F.forall("embedding", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    usable = vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & finite)
    length = usable.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    schema = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, component int, deviation long," \
             " whitened double, explained double"
    rows = usable.where(F.size("embedding") == (length["length"] if length else 0)).select(
        "vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS)).alias("x"))
    fit = stored(rows.select("x").distinct(), "fit")
    n = fit.count()
    sums = [int(r["s"]) for r in fit.select(F.posexplode("x").alias("at", "x")).groupBy("at")
            .agg(F.sum(F.col("x").cast("decimal(20, 0)")).alias("s")).orderBy("at").collect()]

    values, directions, error = np.zeros(0), np.zeros((len(sums), 0)), 0.0
    if n:
        mean = np.array([s / n for s in sums])
        covariance = _covariance(fit, n, mean, np.eye(len(sums)))
        values, found = eigenvectors(covariance)
        kept = [i for i, v in enumerate(values[:components]) if v > RANK_TOLERANCE * values[0] and v > 0]
        directions = found[:, kept] / np.sqrt(values[kept])
        if kept:
            error = float(np.abs(_covariance(fit, n, mean, directions) - np.eye(len(kept))).max())
    if not directions.shape[1]:
        rows = rows.where("false")
    explained = (values[:directions.shape[1]] / (values.sum() or 1)).tolist()
    return rows.mapInPandas(_whitened(n, sums, directions, explained), schema).select(
        "vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened", "explained",
        F.lit(error).alias("identity_error"))

"""Connected components of a link table, computed by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, run_dir: str) -> DataFrame:
    """(id, component): the smallest id that each linked id reaches.

    `links` has the columns a and b.  Every step lowers the label of an id to the least label
    of its neighbours and then to the label of that label, so long chains shorten
    by half and few steps suffice.  Each step is written under `run_dir`, which the executors
    share, so a lost executor repeats one step only.
    """
    spark = links.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{run_dir}/{name}")
        return spark.read.parquet(f"{run_dir}/{name}")

    links = links.select("a", "b")
    edges = stored(links.union(links.select("b", "a")).distinct(), "edges")
    labels = stored(edges.groupBy(F.col("a").alias("id"))
                    .agg(F.least(F.min("b"), F.first("a")).alias("component")), "labels-0")
    step = 0
    while True:
        step += 1
        lowest = (edges.join(labels.withColumnRenamed("id", "b"), "b")
                  .groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near")))
        lowered = (labels.join(lowest, "id")
                   .select("id", F.col("component").alias("before"),
                           F.least("component", "near").alias("component")))
        onward = lowered.select(F.col("id").alias("component"), F.col("component").alias("next"))
        after = stored(lowered.join(onward, "component", "left")
                       .select("id", "before", F.coalesce("next", "component").alias("component")),
                       f"labels-{step}")
        settled = after.where("component <> before").isEmpty()
        labels = after.select("id", "component")
        if settled:
            return labels

"""How far the values of an incoming file depart in form from those of the registry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiscope.operators.joins import broadcast_if_small

MISSING = "null"  # the form of NULL; every other form has no letter but A


def value_form(value: Column) -> Column:
    """The form of a text: each run of letters is one A and each digit a 9; the rest stays."""
    letters = F.regexp_replace(value, r"\p{L}+", "A")
    return F.coalesce(F.regexp_replace(letters, "[0-9]", "9"), F.lit(MISSING))


def form_counts(rows: DataFrame, columns: list[str], *keys: str) -> DataFrame:
    """Rows by column_name, form and `keys`; counted map side, so that only counts are shuffled."""
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                                 for c in columns])).alias("at")
    return (rows.select(*keys, values)
            .groupBy(*keys, F.col("at.column_name").alias("column_name"),
                     value_form(F.col("at.value")).alias("form"))
            .agg(F.count("*").alias("n")))


def update_format_drift(registry: DataFrame, updates: DataFrame) -> DataFrame:
    """Per update file and shared column: rows, null_share, unseen_share and drift.

    unseen_share is the share of rows whose form the registry's column never has.  drift is half the
    summed difference between the shares of all forms: 0 for equal shares, 1 for no common form.
    Shares sum to 1 on both sides, so it equals what the file's forms have in excess, and forms that only
    the registry has need no join.
    """
    columns = [c for c in registry.columns if c in updates.columns]
    total = registry.count()
    known = form_counts(registry, columns).withColumnRenamed("n", "n_known")
    files = updates.groupBy("source_file").agg(F.count("*").alias("rows"))
    share = F.col("n") / F.col("rows")
    excess = share - F.coalesce(F.col("n_known"), F.lit(0)) / F.lit(max(total, 1))
    return (form_counts(updates, columns, "source_file")
            .join(known, ["column_name", "form"], "left")
            .join(broadcast_if_small(files), "source_file")
            .groupBy("source_file", "column_name", "rows").agg(
                (F.sum(F.when(F.col("form") == MISSING, F.col("n")).otherwise(0)) / F.col("rows"))
                .alias("null_share"),
                (F.sum(F.when(F.col("n_known").isNull(), F.col("n")).otherwise(0)) / F.col("rows"))
                .alias("unseen_share"),
                F.sum(F.greatest(excess, F.lit(0.0))).alias("drift"))
            .select("source_file", "column_name", "rows", "null_share", "unseen_share", "drift"))

"""Find the NPIs of providers on an outside list that has names and addresses but no identifiers.

Entries and providers that share one of several keys become candidate pairs: the name with something
else, or the address with something else, so that a provider who moved or changed names is still met.
A key that many providers share says little, and is left to the more special keys made from it.

How much each agreement between an entry and a candidate is worth is learned from the pairs
themselves, without known matches (Fellegi and Sunter's model, fitted by expectation maximisation).  Pairs are
first counted by their pattern of agreements, so the fit sees one row per pattern, however long
the list.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiscope.functions.text import squeeze_whitespace
from regiscope.operators.joins import broadcast_if_small
from regiscope.workspace import new_run_dir

ENTRY = "entry_id"
# What an entry tells of a provider; the clean table has the same columns.
ROSTER_COLS = [
    "entity_type_code", "provider_organization_name", "provider_last_name", "provider_first_name",
    "provider_middle_name", "provider_name_prefix", "provider_name_suffix", "provider_credential",
    "provider_location_address_1", "provider_city", "provider_state", "provider_postal_code_clean",
    "primary_taxonomy_code"]
MAX_HOLDERS = 64  # providers that may share a key
MIN_SCORE = 0.8
ITERATIONS = 60
# The values that an entry and a provider may share, besides type and first name.
KEYS = [("name",), ("name", "middle"), ("name", "specialty"), ("name", "state"), ("name", "zip"), ("line", "zip"),
        ("line", "zip", "specialty"), ("middle", "city", "specialty")]
COMPARED = ["name", "first", "middle", "place", "specialty", "credential", "prefix", "suffix"]


def _comparable(rows: DataFrame) -> DataFrame:
    """One column `who` with the compared values: upper case, single spaces, '' as missing."""
    def value(column: str) -> Column:
        text = F.upper(squeeze_whitespace(F.col(column).cast("string")))
        return F.when(text != "", text)

    name = F.when(F.col("entity_type_code") == 2, value("provider_organization_name")).otherwise(
        value("provider_last_name"))
    person = F.col("entity_type_code") == 1
    return rows.withColumn("who", F.struct(
        F.col("entity_type_code").alias("type"), name.alias("name"),
        F.when(person, value("provider_first_name")).alias("first"),
        F.when(person, value("provider_middle_name")).alias("middle"),
        value("provider_location_address_1").alias("line"), value("provider_city").alias("city"),
        value("provider_state").alias("state"), value("provider_postal_code_clean").alias("zip"),
        value("primary_taxonomy_code").alias("specialty"), value("provider_credential").alias("credential"),
        value("provider_name_prefix").alias("prefix"), value("provider_name_suffix").alias("suffix")))


def _keys(who: str, wanted: Column | None = None) -> Column:
    """Hashes of the value combinations by which an entry and a provider can meet, at the places of KEYS.

    A key is NULL when one of its values is missing, or its bit in `wanted` is not set.
    """
    def key(number: int, fields: tuple[str, ...]) -> Column:
        values = [F.col(who)[f] for f in fields]
        complete = reduce(and_, [value.isNotNull() for value in values])
        if wanted is not None:
            complete = complete & _has(wanted, number)
        return F.when(complete, F.xxhash64(F.lit(number), F.col(who)["type"], F.col(who)["first"], *values))

    return F.array(*[key(number, fields) for number, fields in enumerate(KEYS)])


def _has(bits: Column, number: int) -> Column:
    return bits.bitwiseAND(1 << number) != 0


def _first_shared_key(special: Column) -> Column:
    """The first of the special keys that `entry` and `provider` have in common."""
    a, b = F.col("entry"), F.col("provider")

    def same(number: int, fields: tuple[str, ...]) -> Column:
        return reduce(and_, [a[f] == b[f] for f in fields],
                      _has(special, number) & a["type"].eqNullSafe(b["type"]) & a["first"].eqNullSafe(b["first"]))

    return F.coalesce(*[F.when(same(number, fields), number) for number, fields in enumerate(KEYS)])


def _agreement(holders: Column, rare_specialty: Column) -> list[Column]:
    """A level per compared field; levels are categories, whose worth is learned."""
    a, b = F.col("entry"), F.col("provider")

    def same(field: str) -> Column:
        return F.coalesce(a[field] == b[field], F.lit(False))

    def presence(field: str) -> Column:
        return (F.when(same(field), 3).when(a[field].isNull() & b[field].isNull(), 2)
                .when(a[field].isNull() | b[field].isNull(), 1).otherwise(0))

    close = F.levenshtein(a["name"], b["name"]) * 4 <= F.length(a["name"])
    initial = F.substring(a["middle"], 1, 1) == F.substring(b["middle"], 1, 1)
    return [
        # The fewer providers have a name, the more it says.
        F.when(same("name"), 3 + F.least(F.floor(F.log2(F.greatest(holders, F.lit(1)))), F.lit(6)))
        .when(a["name"].isNull() | b["name"].isNull(), 2).when(close, 1).otherwise(0),
        presence("first"),
        F.when(initial & ~same("middle"), 4).otherwise(presence("middle")),
        F.when(same("line") & same("zip"), 4).when(same("zip"), 3).when(same("city") & same("state"), 2)
        .when(same("state"), 1).otherwise(0),
        F.when(same("specialty") & rare_specialty, 4).otherwise(presence("specialty")),
        presence("credential"), presence("prefix"), presence("suffix")]


def learn_weights(patterns: pd.DataFrame, iterations: int = ITERATIONS) -> tuple[float, list[list[float]]]:
    """Log odds of a match before any comparison, and what each level of each field adds to them.

    `patterns` has the levels of the compared fields and the number of pairs with them.
    """
    levels, pairs = patterns[COMPARED].to_numpy(), patterns["pairs"].to_numpy(float)
    sizes = levels.max(axis=0, initial=0) + 1
    place, name = levels[:, COMPARED.index("place")], levels[:, COMPARED.index("name")]
    specialty = levels[:, COMPARED.index("specialty")]
    # Start from pairs that agree on two of name, place and specialty.
    match = np.where((name >= 3).astype(int) + (place == 4) + (specialty >= 3) >= 2, 0.9, 0.1)
    for _ in range(iterations):
        weights = []
        for field, size in enumerate(sizes):
            yes = np.bincount(levels[:, field], match * pairs, size) + 0.5
            no = np.bincount(levels[:, field], (1 - match) * pairs, size) + 0.5
            weights.append(np.log(yes / yes.sum()) - np.log(no / no.sum()))
        prior = np.log((match * pairs).sum() + 1) - np.log(((1 - match) * pairs).sum() + 1)
        odds = prior + sum(w[levels[:, field]] for field, w in enumerate(weights))
        match = 1 / (1 + np.exp(-odds))
    return float(prior), [w.tolist() for w in weights]


def candidate_pairs(entries: DataFrame, providers: DataFrame, max_holders: int = MAX_HOLDERS) -> DataFrame:
    """(entry_id, npi) of entries and providers that share a key, with their levels of agreement.

    `entries` has entry_id and `entry`, `providers` npi and `provider`, the compared values.  Keys are counted
    and chosen without these values.  Each pair is met at every key it shares but kept at the first, so
    pairs, which are many more than entries, are never shuffled.
    """
    asked = entries.select(F.explode(F.array_compact(_keys("entry"))).alias("key")).distinct()
    held = (providers.select("npi", F.posexplode(_keys("provider")).alias("number", "key"))
            .join(broadcast_if_small(asked), "key", "left_semi"))
    holders = held.groupBy("key").agg(F.count("npi").alias("holders"))
    special = (held.join(holders.where(F.col("holders") <= max_holders), "key")
               .groupBy("npi").agg(F.bit_or(F.expr("shiftleft(1, number)")).alias("special")))
    known = (providers.join(special, "npi")
             .select("npi", "provider", "special", F.posexplode(_keys("provider", F.col("special"))).alias("number", "key"))
             .where(F.col("key").isNotNull()))
    by_name = F.xxhash64(F.lit(0), F.col("entry.type"), F.col("entry.first"), F.col("entry.name"))
    named = (entries.withColumn("name_key", by_name)
             .join(holders.withColumnRenamed("key", "name_key"), "name_key", "left")
             .select(ENTRY, "entry", "holders", F.explode(F.array_compact(_keys("entry"))).alias("key")))
    pairs = named.join(known, "key").where(_first_shared_key(F.col("special")) == F.col("number"))
    total = providers.count()
    common = [row[0] for row in providers.groupBy("provider.specialty").count()
              .where(F.col("count") * 50 > total).select("specialty").collect()]  # at most 50
    rare = ~F.col("entry.specialty").isin(common)
    levels = _agreement(F.coalesce("holders", F.lit(1)), rare)
    return pairs.select(ENTRY, "npi", *(level.cast("int").alias(c) for c, level in zip(COMPARED, levels)))


def match_roster(roster: DataFrame, providers: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """The provider that each entry of a roster most probably is.

    `roster` has entry_id (unique; carried along, never compared) and ROSTER_COLS; `providers` is the clean table.
    Returns every entry_id once, with matched_npi and score, the probability of that match among all
    candidates and none; both are NULL when it is below `min_score`.  Case and surrounding or repeated white space
    do not matter.  An entry without name and address matches nobody.
    """
    run = new_run_dir(roster.sparkSession, "roster")

    def stored(rows: DataFrame, name: str) -> DataFrame:  # each is read several times
        rows.write.parquet(f"{run}/{name}")
        return roster.sparkSession.read.parquet(f"{run}/{name}")

    entries = stored(_comparable(roster).select(ENTRY, F.col("who").alias("entry")), "entries")
    known = stored(_comparable(providers).select("npi", F.col("who").alias("provider")), "providers")
    pairs = stored(candidate_pairs(entries, known), "pairs")
    prior, weights = learn_weights(pairs.groupBy(*COMPARED).agg(F.count("*").alias("pairs")).toPandas())
    odds = F.lit(prior)
    for field, worth in zip(COMPARED, weights):
        odds = odds + F.get(F.array(*map(F.lit, worth)), F.col(field))
    best = (pairs.select(ENTRY, "npi", F.exp(odds).alias("odds")).groupBy(ENTRY)
            .agg(F.max_by("npi", F.struct("odds", "npi")).alias("npi"),
                 (F.max("odds") / (1 + F.sum("odds"))).alias("score"))
            .where(F.col("score") >= min_score))
    return (entries.select(ENTRY).join(best, ENTRY, "left")
            .select(ENTRY, F.col("npi").alias("matched_npi"), "score"))

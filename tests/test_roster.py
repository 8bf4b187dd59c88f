"""Roster matching on made-up providers who move, change names, or are unknown."""

import random

from pyspark.sql import functions as F

from regiscope.plans.roster import ENTRY, ROSTER_COLS, _comparable, candidate_pairs, match_roster
from tests.builders import as_table

_SCHEMA = ", ".join(f"{c} {'int' if c == 'entity_type_code' else 'string'}" for c in ROSTER_COLS)


def _provider(rng, person=True):
    def word(length=6):
        return "".join(rng.choices("ABCDEFGHIKLMNORSTU", k=length))

    return {"entity_type_code": 1 if person else 2,
            "provider_organization_name": None if person else f"{word()} CLINIC",
            "provider_last_name": word() if person else None,
            "provider_first_name": rng.choice(["ANNA", "OMAR", "LI", "JOSE", "MARY"]) if person else None,
            "provider_middle_name": rng.choice([None, "K", word(5)]) if person else None,
            "provider_credential": rng.choice(["MD", "RN", None]) if person else None,
            "provider_location_address_1": f"{rng.randrange(1, 9999)} {word()} ST", "provider_city": word(),
            "provider_state": rng.choice(["NY", "TX", "CA"]), "provider_postal_code_clean": f"{rng.randrange(10**5):05}",
            "primary_taxonomy_code": rng.choice(["207Q00000X", "363L00000X", "183500000X", "122300000X"])}


def _table(spark, rows, key):
    return as_table(spark.createDataFrame([(k, *(r.get(c) for c in ROSTER_COLS)) for k, r in rows], f"{key} string, {_SCHEMA}"))


def test_moved_and_renamed_providers_are_found(spark):
    rng = random.Random(7)
    known = {f"n{i}": _provider(rng, i % 4 > 0) for i in range(600)}
    namesake = {**_provider(rng), **{c: known["n1"][c] for c in ("provider_last_name", "provider_first_name")}}
    place = ("provider_location_address_1", "provider_city", "provider_state", "provider_postal_code_clean")
    roster = {}
    for i in range(0, 400):
        entry, other = dict(known[f"n{i}"]), _provider(rng, i % 4 > 0)
        if i % 5 == 1:  # moved to another state
            entry.update({c: other[c] for c in place})
        elif i % 5 == 2:  # new name
            entry.update({c: other[c] for c in ("provider_last_name", "provider_organization_name")})
        elif i % 5 == 3:  # written differently
            entry = {c: f"  {v.lower().replace(' ', '   ')} " if isinstance(v, str) else v for c, v in entry.items()}
        roster[f"n{i}"] = entry
    roster |= {f"unknown {i}": _provider(rng, i % 4 > 0) for i in range(100)}
    roster["blank"] = {"entity_type_code": 1}
    found = {r[ENTRY]: r for r in match_roster(_table(spark, roster.items(), ENTRY),
                                               _table(spark, [*known.items(), ("other", namesake)], "npi")).collect()}
    assert set(found) == set(roster)
    matched = {k: r["matched_npi"] for k, r in found.items() if r["matched_npi"] is not None}
    assert all(0.8 <= found[k]["score"] <= 1 for k in matched)
    assert sum(k == npi for k, npi in matched.items()) >= 0.98 * len(matched)
    for kind in range(5):
        entries = [f"n{i}" for i in range(kind, 400, 5)]
        assert sum(matched.get(k) == k for k in entries) >= 0.9 * len(entries), kind
    assert found["blank"]["matched_npi"] is None and found["blank"]["score"] is None


def test_an_empty_roster(spark):
    providers = _table(spark, [("n", _provider(random.Random(1)))], "npi")
    assert match_roster(_table(spark, [], ENTRY), providers).collect() == []


def test_pairs_that_share_several_keys_come_once_without_a_shuffle_of_pairs(spark):
    rng = random.Random(3)
    rows = {f"n{i}": _provider(rng, i % 4 > 0) for i in range(50)}
    entries = _comparable(_table(spark, rows.items(), ENTRY)).select(ENTRY, F.col("who").alias("entry"))
    providers = _comparable(_table(spark, rows.items(), "npi")).select("npi", F.col("who").alias("provider"))
    pairs = candidate_pairs(entries, providers)
    found = [(r[ENTRY], r["npi"]) for r in pairs.collect()]
    assert len(found) == len(set(found)) and {(k, k) for k in rows} <= set(found)
    assert f"Aggregate [{ENTRY}" not in pairs._jdf.queryExecution().optimizedPlan().toString()

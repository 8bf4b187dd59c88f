"""Exact duplicates, source audit and whitening against plain versions on small made-up rows."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from regiscope.llm.exact_duplicates import digest_index, exact_duplicates, place, text_digest
from regiscope.llm.source_audit import build_transducer, ordinals, source_divergence
from regiscope.llm.spectral import eigenvectors
from regiscope.llm.whitening import whiten

DOCS = "doc_id long, text string, lang string, source string, digest string, n int, part string"


def _docs(spark, rows):
    """(doc_id, text, lang, source), with further columns named like some that the operators make."""
    return spark.createDataFrame([(*r, "x", 7, None) for r in rows], DOCS)


def _sha(text):
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return hashlib.sha256((text or "").translate(str.maketrans(upper, upper.lower())).encode()).hexdigest()


def _texts():
    rng = random.Random(1)
    texts = [None, "", " ", "Ünïcode É", "ünïcode É", "ÜNïcode É", "a" * 100_000, "A" * 100_000]
    texts += [f"Text {rng.randrange(900)}" for _ in range(1500)] + ["one hot text"] * 700 + ["ONE hot text"] * 10
    rng.shuffle(texts)
    return texts


def test_exact_duplicates_match_grouping_by_digest(spark):
    texts = _texts()
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[_sha(text)].append(i)
    found = exact_duplicates(_docs(spark, [(i, t, None, None) for i, t in enumerate(texts)] + [(None, "x", None, None)]))
    assert {r["doc_id"]: tuple(r)[1:] for r in found.collect()} == {
        i: (max(ids), len(ids), i == max(ids), sha) for sha, ids in groups.items() for i in ids}


def test_texts_known_from_another_corpus_do_not_stay(spark, scratch_dir):
    before = spark.createDataFrame([(f"old {i}", 10_000 + i) for i in range(3000)], "text string, winner long")
    digest_index(before.select(text_digest(before["text"]).alias("digest"), "winner", before["winner"].alias("copies"))
                 ).write.parquet(f"{scratch_dir}/index")
    docs = [(i, f"OLD {i}" if i % 2 else f"new {i % 100}", None, None) for i in range(1000)] + [(10_001, "old 1", "", "")]
    found = exact_duplicates(_docs(spark, docs), spark.read.parquet(f"{scratch_dir}/index")).collect()
    assert {r["doc_id"]: (r["keep_id"], r["kept"]) for r in found} == {
        i: (10_000 + int(t[4:]), False) if t.lower().startswith("old") else (900 + i % 100, i >= 900) for i, t, *_ in docs}


@pytest.mark.parametrize("count", [1, 2, 3, 5, 100, 4000])
def test_every_digest_has_a_slot_of_its_own(count):
    rng = np.random.default_rng(count)
    spread, base, stride = (rng.integers(1, 2**31 - 2, count) for _ in range(3))
    steps, slots = place(spread, base, stride)
    assert sorted(slots) == list(range(count))
    cell = spread % len(steps)
    assert ((base + steps[cell] * stride) % (2**31 - 1) % count == slots).all()


def test_transducer_gives_the_place_in_the_sorted_vocabulary():
    rng = random.Random(2)
    words = sorted({"".join(rng.choices("abcé", k=rng.randint(1, 9))).encode() for _ in range(3000)} | {b"z" * 20_000})
    transducer = build_transducer(words)
    assert ordinals(transducer, words).tolist() == list(range(len(words)))
    assert (ordinals(transducer, [w + b"q" for w in words[:50]] + [b"y", b"z", b"z" * 20_001]) == -1).all()
    assert ordinals(transducer, []).tolist() == []
    endings = build_transducer(sorted(a + b for a in (b"a", b"b", b"c") for b in (b"ing", b"ed", b"s")))
    assert len(endings[3]) == 6  # one way to spell the endings, whatever comes before


def _audit(rows, top=200):
    """The same report from the definition alone."""
    texts = [(lang or "", source or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or ""))
             for _, text, lang, source in rows]
    texts = [(lang, source, [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in found]) for lang, source, found in texts]
    out = set()
    for lang in {t[0] for t in texts}:
        seen = Counter(t for of, _, found in texts if of == lang for t in set(found))
        kept = sorted((t for t, n in seen.items() if n >= 3), key=str.encode)
        counts = defaultdict(Counter)
        for of, source, found in texts:
            if of == lang:
                for group in (("source", source), "all"):
                    counts[group].update(t for t in found if seen[t] >= 3)

        def share(group, term):
            return 1 + 10**9 * (counts[group][term] + 1) // (counts[group].total() + len(kept))

        sources = [g for g in counts if g != "all"]
        for of in sources:
            pairs = [(-sum((share(of, t) - share(o, t))**2 // share(o, t) for t in kept), o[1]) for o in sources if o != of]
            own = [(-((share(of, t) - share("all", t))**2 // share("all", t)), t) for t in kept
                   if counts[of][t] and share(of, t) > share("all", t)]
            for part, items in (("pair", pairs), ("term", own)):
                ranked = sorted(items, key=lambda x: (x[0], x[1].encode()))
                out |= {(lang, of[1], part, item, -value, rank) for rank, (value, item) in enumerate(ranked, 1)
                        if part == "pair" or rank <= top}
    return out


def _audited_rows():
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdéß", k=rng.randint(1, 6))) for _ in range(400)]
    rows = [(i, " ".join(rng.choices(vocabulary[i % 5 * 30:], k=rng.randint(0, 60))).title(), rng.choice(["xa", "yb", None]),
             f"s{rng.randrange(4)}") for i in range(300)]
    return rows + [(900, None, "none", "s1"), (901, "?!", "none", None), (902, "once", "none", "s2"), (903, None, None, None),
                   (904, "w" * 60_000 + " ab", "xa", "s1")] * 3


@pytest.mark.parametrize("limits", [{}, {"range_terms": 32, "task_bytes": 500}])
def test_source_audit_matches_its_definition(spark, limits):
    rows = _audited_rows()
    found = [tuple(r) for r in source_divergence(_docs(spark, rows), top=20, **limits).collect()]
    assert len(found) == len(set(found))
    assert set(found) == _audit(rows, 20)


VECTORS = "vec_id long, embedding array<float>, component string, x int"


def test_whitened_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.standard_normal((400, 6)) @ rng.standard_normal((6, 6))).astype(np.float32)
    vectors[300:] = vectors[0]
    rows = [(i, v.tolist(), "c", 1) for i, v in enumerate(vectors)]
    odd = [(900, None, "c", 1), (901, [], "c", 1), (902, [1.0] * 5, "c", 1), (903, [None] + [1.0] * 5, "c", 1),
           (904, [math.nan] * 6, "c", 1), (905, [math.inf] * 6, "c", 1)]
    found = whiten(spark.createDataFrame(rows + odd, VECTORS)).collect()
    x = np.floor(vectors.astype(float) * 256).astype(int)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(found) == 1600 and {r["n"] for r in found} == {n} and max(r["identity_error"] for r in found) < 1e-10
    for component in range(1, 5):
        got = {r["vec_id"]: r for r in found if r["component"] == component}
        want = (x - sums / n) @ directions[:, -component] / values[-component]**0.5
        sign = np.sign(want[0] * got[0]["whitened"])
        assert np.allclose([got[i]["whitened"] * sign for i in range(400)], want, atol=1e-9)
        assert [got[i]["deviation"] for i in range(400)] == ((n * x - sums)**2).sum(axis=1).tolist()
        assert abs(got[0]["explained"] - values[-component] / values.sum()) < 1e-12


def test_whitening_without_variance(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0], "c", 1) for i in range(5)], VECTORS)
    assert whiten(same).collect() == []
    line = spark.createDataFrame([(i, [float(i), 2.0 * i], "c", 1) for i in range(5)], VECTORS)
    assert {r["component"] for r in whiten(line).collect()} == {1}
    huge = spark.createDataFrame([(i, [3e38 * (i % 2), float(i)], "c", 1) for i in range(5)], VECTORS)
    assert {r["deviation"] for r in whiten(huge).where("component = 1").collect()} == {None}


@pytest.mark.parametrize("values", [[5, 5, 5, 3, 3, 0, 0], [1, 1e-3, 1e-6, 1e-12], [2, 2, 2], [0, 0], [7]])
def test_spectral_division_of_repeated_and_tiny_eigenvalues(values):
    q, _ = np.linalg.qr(np.random.default_rng(5).standard_normal((len(values),) * 2))
    matrix = q @ np.diag(np.array(values, float)) @ q.T
    found, vectors = eigenvectors((matrix + matrix.T) / 2)
    assert np.allclose(found, values, atol=1e-14)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-14)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-14)


@pytest.mark.parametrize("operator", [exact_duplicates, source_divergence])
def test_no_documents(spark, operator):
    assert operator(_docs(spark, [])).collect() == []


def test_no_vectors(spark):
    assert whiten(spark.createDataFrame([], VECTORS)).collect() == []

"""How the sources of each language differ in their use of words.

The terms that enough documents of a language have are sorted and built into minimal acyclic transducers,
which share the beginnings and ends of terms and give each term its ordinal: its place in the sorted
vocabulary.  The texts are then streamed through the transducers to count the kept terms per source,
and all later steps work on ordinals; ties are settled by them.

A vocabulary grows with its corpus, so it is cut into ranges of a bounded number of terms, each
with its own transducer.  Terms travel to the transducer of their range, already counted per task;
a range that many texts use is dealt to several tasks.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regiscope.workspace import new_run_dir

MIN_DOCUMENTS = 3
RANGE_TERMS = 1 << 14
TASK_BYTES = 1 << 25  # of counted terms for one transducer in one task
HELD_TERMS = 1 << 18  # counted terms that a task holds before it passes them on
TOP_TERMS = 200
SCALE = 1_000_000_000
# Maps every ASCII character but letters to a space and A-Z to a-z.
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()


def terms(text: str) -> list[bytes]:
    """Lower-case runs (A-Z only) of ASCII letters and of any other script."""
    return text.encode("utf-8", "surrogatepass").translate(_LETTERS).split()


def build_transducer(words: list[bytes]) -> tuple[np.ndarray, ...]:
    """Minimal transducer of sorted distinct words: arcs (state * 256 + byte), their target states,
    the words that sort before those behind an arc, and which states end a word.
    """
    states, known, behind = [], {}, []

    def close(node: list) -> int:
        """The state that has the arcs of `node`, shared with all nodes that are equal."""
        key = tuple(node)
        state = known.setdefault(key, len(states))
        if state == len(states):
            states.append(key)
            behind.append(key[0] + sum(behind[target] for _, target in key[1:]))
        return state

    path, last = [[False]], b""  # open nodes along the last word: ends a word, then (byte, target)
    for word in [*words, b""]:
        shared = next((i for i, (a, b) in enumerate(zip(word, last)) if a != b), min(len(word), len(last)))
        while len(path) > shared + 1:
            state = close(path.pop())
            path[-1].append((last[len(path) - 1], state))
        path.extend([False] for _ in word[shared:])
        path[-1][0] = path[-1][0] or word != b""
        last = word
    close(path[0])

    arcs, targets, skipped = [], [], []
    for state, (ends, *out) in enumerate(states):
        before = int(ends)
        for byte, target in out:
            arcs.append(state * 256 + byte)
            targets.append(target)
            skipped.append(before)
            before += behind[target]
    return (np.array(arcs, np.int64), np.array(targets, np.int64), np.array(skipped, np.int64),
            np.array([s[0] for s in states], bool))


def ordinals(transducer: tuple[np.ndarray, ...], words: list[bytes]) -> np.ndarray:
    """Ordinal of each word, or -1 for words that the transducer does not accept."""
    arcs, targets, skipped, ends = transducer
    text = np.frombuffer(b"".join(words), np.uint8)
    length = np.fromiter(map(len, words), np.int64, len(words))
    start = np.cumsum(length) - length
    state = np.full(len(words), len(ends) - 1)  # the first state is closed last
    found = np.zeros(len(words), np.int64)
    going, depth = np.arange(len(words)), 0
    while len(going := going[length[going] > depth]):
        wanted = state[going] * 256 + text[start[going] + depth]
        arc = np.minimum(np.searchsorted(arcs, wanted), len(arcs) - 1)
        fits = arcs[arc] == wanted if len(arcs) else np.zeros(len(going), bool)
        found[going[~fits]] = -1
        going, arc = going[fits], arc[fits]
        state[going] = targets[arc]
        found[going] += skipped[arc]
        depth += 1
    return np.where((found >= 0) & ends[state], found, -1)


def _document_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents that have a term, by language, counted within the task."""
    counts: dict[str, Counter] = defaultdict(Counter)

    def counted():
        for lang, found in counts.items():
            if found:
                yield pd.DataFrame({"lang": lang, "term": [t.decode("utf-8", "replace") for t in found],
                                    "n": list(found.values())})
        counts.clear()

    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            counts[lang].update(set(terms(text)))
        if sum(map(len, counts.values())) > HELD_TERMS:
            yield from counted()
    yield from counted()


def _ranges(range_terms: int):
    """Transducers of the sorted terms of a partition, each for at most `range_terms`."""
    def row(lang: str, found: list[str]) -> pd.DataFrame:
        parts = build_transducer([t.encode() for t in found])
        return pd.DataFrame({"lang": [lang], "first": found[0], "terms": [found],
                             "transducer": [[p.tobytes() for p in parts]]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lang, held = None, []
        for batch in batches:
            for of, rows in batch.groupby("lang", sort=False):
                if of != lang and held:
                    yield row(lang, held)
                    held = []
                lang = of
                held += rows["term"].tolist()
                while len(held) > range_terms:
                    yield row(lang, held[:range_terms])
                    held = held[range_terms:]
        if held:
            yield row(lang, held)
    return run


def _sent_to_ranges(firsts: dict[str, list[bytes]]):
    """Counted terms of each language and source, packed by the range that would hold them."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[tuple, Counter] = defaultdict(Counter)

        def packed():
            rows = []
            for (lang, source), found in counts.items():
                words = sorted(found)
                cuts = [bisect_left(words, first) for first in firsts[lang]] + [len(words)]
                rows += [(lang, source, part, b" ".join(words[a:b]),
                          np.array([found[w] for w in words[a:b]], np.int64).tobytes())
                         for part, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
            counts.clear()
            return pd.DataFrame(rows, columns=["lang", "source", "part", "words", "counts"])

        for batch in batches:
            for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
                if lang in firsts:
                    counts[lang, source].update(terms(text))
            if sum(map(len, counts.values())) > HELD_TERMS:
                yield packed()
        yield packed()
    return run


def _recounted(texts: pd.DataFrame, vocabulary: pd.DataFrame) -> pd.DataFrame:
    """Occurrences of each ordinal by source, for the terms sent to one transducer."""
    out = {"lang": [], "source": [], "ordinal": [], "n": []}
    if len(texts):
        first = vocabulary.iloc[0]
        transducer = tuple(np.frombuffer(part, kind) for part, kind in
                           zip(first["transducer"], (np.int64, np.int64, np.int64, bool)))
        for source, rows in texts.groupby("source"):
            total = np.zeros(first["size"], np.int64)
            for words, counts in zip(rows["words"], rows["counts"]):
                found = ordinals(transducer, words.split(b" "))
                np.add.at(total, found[found >= 0], np.frombuffer(counts, np.int64)[found >= 0])
            seen = np.flatnonzero(total)
            out["lang"] += [first["lang"]] * len(seen)
            out["source"] += [source] * len(seen)
            out["ordinal"] += (seen + first["offset"]).tolist()
            out["n"] += total[seen].tolist()
    return pd.DataFrame(out, dtype=object)


def _pair_sums(groups: dict[str, tuple[list[int], int]]):
    """Divergence of each source from each other one, summed over the terms of a task."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {}
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                totals, size = groups[lang]
                width = len(totals)
                step = max(1, (1 << 21) // width**2)
                for at in range(0, len(rows), step):
                    part = rows.iloc[at:at + step]
                    counts = np.zeros((len(part), width), np.int64)
                    term = np.repeat(np.arange(len(part)), part["numbers"].map(len))
                    counts[term, np.concatenate(part["numbers"].tolist())] = np.concatenate(part["counts"].tolist())
                    # Beyond 64 bits Python's own integers take over.
                    exact = counts if counts.max() < 2**63 // SCALE - 1 else counts.astype(object)
                    share = (1 + SCALE * (exact + 1) // (np.array(totals) + size)).astype(np.int64)
                    apart = (share[:, :, None] - share[:, None, :])**2 // share[:, None, :]
                    sums[lang] = sums.get(lang, 0) + apart.sum(axis=0)
        for lang, total in sums.items():
            a, b = np.indices(total.shape)
            yield pd.DataFrame({"lang": lang, "a": a.ravel(), "b": b.ravel(), "value": total.ravel()})
    return run


def _share(n: str, total: str) -> str:
    """Smoothed frequency in billionths, plus one; decimals keep it exact at any size."""
    return f"1 + (cast({SCALE} as decimal(10, 0)) * cast({n} + 1 as decimal(20, 0))) div ({total} + size)"


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS,
                      range_terms: int = RANGE_TERMS, task_bytes: int = TASK_BYTES) -> DataFrame:
    """Report by language and source: how far each other source is, and the terms it uses most unlike the language.

    A language keeps the terms that at least `min_documents` of its documents have.  The share of a
    term in a group is 1 + floor(10^9 (n + 1) / (N + V)), with N occurrences of the V kept terms, and two
    shares p and q differ by floor((p - q)^2 / q).  Part `pair` sums this over all kept terms for every
    other source of the language; part `term` lists the `top` terms that are more frequent in the
    source than in the language.

    Returns lang, source, part, item, value and rank (by falling value, then by item).  Null text, lang
    and source count as ''.  Repeated rows count as often as they come.  Other columns are not read.
    """
    spark = docs.sparkSession
    run_dir = new_run_dir(spark, "source-audit")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{run_dir}/{name}")
        return spark.read.parquet(f"{run_dir}/{name}")

    texts = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    kept = stored(texts.select("lang", "text").mapInPandas(_document_counts, "lang string, term string, n long")
                  .groupBy("lang", "term").agg(F.sum("n").alias("n")).where(F.col("n") >= min_documents)
                  .select("lang", "term"), "kept")
    ranges = stored(kept.repartitionByRange("lang", "term").sortWithinPartitions("lang", "term").mapInPandas(
        _ranges(range_terms), "lang string, first string, terms array<string>, transducer array<binary>"), "ranges")
    # One row for thousands of terms each, numbered in the order of the terms.
    place = F.row_number().over(Window.partitionBy("lang").orderBy("first")) - 1
    ranges = stored(ranges.withColumns({"part": place, "size": F.size("terms"), "offset": place * F.lit(range_terms).cast("long")}),
                    "vocabulary")
    firsts: dict[str, list[bytes]] = defaultdict(list)
    sizes: Counter = Counter()
    for row in ranges.select("lang", "first", "size").orderBy("lang", "part").collect():
        firsts[row["lang"]].append(row["first"].encode())
        sizes[row["lang"]] += row["size"]

    sent = stored(texts.mapInPandas(
        _sent_to_ranges(dict(firsts)), "lang string, source string, part int, words binary, counts binary"), "sent")
    tasks = sent.groupBy("lang", "part").agg(
        F.ceil(F.sum(F.length("words") + F.length("counts")) / task_bytes).cast("int").alias("tasks"))
    keys = ["lang", "part", "task"]
    dealt = sent.join(F.broadcast(tasks), ["lang", "part"]).withColumn(
        "task", F.pmod(F.xxhash64("words"), F.col("tasks")).cast("int"))
    copies = ranges.drop("terms", "first").join(tasks.toDF(*tasks.columns), ["lang", "part"]).withColumn(
        "task", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)))
    counts = stored(dealt.groupBy(keys).cogroup(copies.groupBy(keys)).applyInPandas(
        _recounted, "lang string, source string, ordinal long, n long")
        .groupBy("lang", "source", "ordinal").agg(F.sum("n").alias("n")), "counts")
    return _report(texts, ranges, counts, sizes, top, range_terms, stored)


def _report(texts: DataFrame, ranges: DataFrame, counts: DataFrame, sizes: Counter, top: int,
            range_terms: int, stored) -> DataFrame:
    spark = texts.sparkSession
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = stored(texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
                    .na.fill(0, ["total"]).withColumn("number", number), "groups")
    # The report has a row for every two sources, so their list is short beside it.
    known: dict[str, tuple[list[int], int]] = {}
    for row in groups.orderBy("lang", "number").collect():
        known.setdefault(row["lang"], ([], sizes[row["lang"]]))[0].append(row["total"])
    languages = F.broadcast(spark.createDataFrame(
        [(lang, size, sum(total)) for lang, (total, size) in known.items()], "lang string, size long, lang_total long"))

    by_term = stored(counts.join(F.broadcast(groups), ["lang", "source"]).groupBy("lang", "ordinal").agg(
        F.collect_list("number").alias("numbers"), F.collect_list("n").alias("counts"),
        F.sum("n").alias("lang_n")), "by-term")
    sums = (by_term.select("lang", "numbers", "counts").mapInPandas(
        _pair_sums(known), "lang string, a int, b int, value long")
        .groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))
    one = groups.select("lang", "source", F.col("number").alias("a"))
    other = groups.select("lang", F.col("source").alias("item"), F.col("number").alias("b"))
    order = Window.partitionBy("lang", "source")
    pairs = (one.join(other, "lang").where("a <> b").join(sums, ["lang", "a", "b"], "left").na.fill(0, ["value"])
             .withColumn("rank", F.row_number().over(order.orderBy(F.desc("value"), "item")))
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value", "rank"))

    entries = by_term.select("lang", "ordinal", "lang_n", F.explode(F.arrays_zip("numbers", "counts")).alias("e"))
    shares = (entries.select("lang", "ordinal", "lang_n", F.col("e.numbers").alias("number"), F.col("e.counts").alias("n"))
              .join(F.broadcast(groups), ["lang", "number"]).join(languages, "lang")
              .withColumns({"p": F.expr(_share("n", "total")), "q": F.expr(_share("lang_n", "lang_total"))}))
    best = (shares.where("p > q").withColumn("value", F.expr("(p - q) * (p - q) div q"))
            .withColumn("rank", F.row_number().over(order.orderBy(F.desc("value"), "ordinal")))
            .where(F.col("rank") <= top).withColumn("range", F.floor(F.col("ordinal") / range_terms).cast("int")))
    vocabulary = ranges.select("lang", F.col("part").alias("range"), "terms")
    spelled = best.join(vocabulary, ["lang", "range"]).select(
        "lang", "source", F.lit("term").alias("part"),
        F.get("terms", (F.col("ordinal") % range_terms).cast("int")).alias("item"), "value", "rank")
    return pairs.union(spelled)

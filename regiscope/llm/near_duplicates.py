"""Near-duplicate groups by a chosen-path set similarity join.

Documents are sets of word shingles.  Every set gets a minhash signature, and several
independent trees branch the documents by minhash values chosen at random per node, until
a node is small enough to compare all its members by their signatures.  Two documents of
similarity s stay together at depth d with probability s^d, so repeated trees raise the
recall.  Members that look alike are confirmed on their full shingle sets, and confirmed
links are joined into components.

Many different edits of one text may be linked to that text only.  So the members nearest to the
commonest signature of a node, where such a text lies, go into all nodes below it, and every
edit meets them however large the group is.

Equal sets are one member of the trees, however many documents share them, and each small
group returns a spanning star of its confirmed links, so no group of copies is expanded
into pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from regiscope.llm.components import connected_components
from regiscope.llm.id_filter import split_by_ids
from regiscope.llm.words import MULTIPLIER, mix, shingle_set
from regiscope.workspace import new_run_dir

SIGNATURE = 64  # minhash values per document
TREES = 10
LEAF = 1024  # members of a node that are compared with each other
# Members of a node that one task branches on; larger nodes branch across the cluster first.
TASK_NODE = 200_000
SAMPLE = 20_000  # members that the commonest signature of such a larger node is taken from
_SEEDS = mix(np.arange(1, SIGNATURE + 1, dtype=np.uint64) * MULTIPLIER)
_SETS = "doc_id long, n_shingles long, high long, low long, signature binary"
_MEMBERS = "node long, level int, doc_id long, signature binary"


def minhashes(shingles: np.ndarray) -> np.ndarray:
    """The least hash of the set under each of the hash functions."""
    least = np.full(SIGNATURE, np.iinfo(np.uint64).max, np.uint64)
    odd = _SEEDS | np.uint64(1)
    for at in range(0, len(shingles), 4096):
        part = (shingles[at:at + 4096, None] ^ _SEEDS) * odd
        np.minimum(least, part.min(axis=0), out=least)
    return least


def _describe(size: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                found = shingle_set(text, size)
                digest = np.frombuffer(xxh3_128_digest(found.tobytes()), np.int64)
                rows.append((doc, len(found), digest[0], digest[1],
                             mix(minhashes(found)).astype("<u4").tobytes()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "high", "low", "signature"])
    return run


def _plant(trees: int):
    """One row per document and tree: its first node and the signature as single bytes."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            values = np.frombuffer(b"".join(batch["signature"]), "<u4").reshape(-1, SIGNATURE)
            short = [row.tobytes() for row in values.astype(np.uint8)]
            for tree in range(trees):
                node = mix(values[:, tree % SIGNATURE] * MULTIPLIER + _SEEDS[tree % SIGNATURE])
                yield pd.DataFrame({"node": node.astype(np.int64), "level": 1,
                                    "doc_id": batch["doc_id"], "signature": short})
    return run


def _branch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Move members of large nodes one level down, or deal them out when all look the same."""
    for batch in batches:
        if not len(batch):
            continue
        nodes = batch["node"].to_numpy().astype(np.uint64)
        values = np.frombuffer(b"".join(batch["signature"]), np.uint8).reshape(-1, SIGNATURE)
        chosen = values[np.arange(len(nodes)), (mix(nodes) % np.uint64(SIGNATURE)).astype(int)]
        dealt = (mix(batch["doc_id"].to_numpy().astype(np.uint64) ^ nodes) % np.uint64(64))
        step = np.where(batch["level"].to_numpy() < SIGNATURE, chosen, dealt).astype(np.uint64)
        below = mix(nodes * MULTIPLIER + step + np.uint64(1))
        yield batch.assign(node=below.astype(np.int64), level=batch["level"] + 1)


def _commonest(signatures: np.ndarray) -> np.ndarray:
    return np.array([np.bincount(column, minlength=256).argmax() for column in signatures.T], np.uint8)


def _centre(signatures: np.ndarray, least: int) -> tuple[np.ndarray, int]:
    """The commonest signature of a large group of look-alikes, and the size of that group.

    The commonest values of all members can mix several groups, so the member nearest to
    them picks one.
    """
    typical = signatures[(signatures == _commonest(signatures)).sum(axis=1).argmax()]
    group = signatures[(signatures == typical).sum(axis=1) >= least]
    return _commonest(group), len(group)


def _nearest(node: int, docs: np.ndarray, signatures: np.ndarray, centre: np.ndarray,
             count: int) -> np.ndarray:
    """Places of the members nearest to a signature; equally near ones in an order of the node's own."""
    chance = mix(docs.astype(np.uint64) * MULTIPLIER ^ np.uint64(node))
    return np.lexsort((chance, -(signatures == centre).sum(axis=1)))[:count]


def _pooled(parts: list[np.ndarray], size: int) -> list[np.ndarray]:
    """Small parts put together up to `size` members, so that few leaves get the central members."""
    pools: list[list[np.ndarray]] = []
    room = 0
    for part in sorted(parts, key=len):
        if len(part) > room:
            pools.append([])
            room = size
        pools[-1].append(part)
        room -= len(part)
    return [np.concatenate(pool) for pool in pools]


def _bytes(signatures: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(signatures), np.uint8).reshape(-1, SIGNATURE)


def _central_members(crowded: DataFrame, centres: DataFrame, count: int) -> DataFrame:
    """The `count` members of each node that are nearest to its centre."""
    def best(frame: pd.DataFrame) -> pd.DataFrame:
        node, centre = int(frame["node"].iloc[0]) % 2**64, np.frombuffer(frame["centre"].iloc[0], np.uint8)
        return frame.iloc[_nearest(node, frame["doc_id"].to_numpy(), _bytes(frame["signature"]),
                                   centre, count)]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[int, pd.DataFrame] = {}
        for batch in batches:
            for node, part in batch.groupby("node"):
                held[node] = best(pd.concat([held[node], part]) if node in held else part)
        yield from held.values()

    schema = f"{_MEMBERS}, centre binary"
    return (crowded.join(F.broadcast(centres), "node").select(*crowded.columns, "centre")
            .mapInPandas(run, schema).groupBy("node").applyInPandas(best, schema).drop("centre"))


def _branch_everywhere(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Copies of members for all nodes below theirs but the one that they branch to."""
    for batch in batches:
        own = next(_branch(iter([batch])), batch)["node"].to_numpy()
        nodes = batch["node"].to_numpy().astype(np.uint64)
        for step in range(256):
            below = mix(nodes * MULTIPLIER + np.uint64(step + 1)).astype(np.int64)
            yield batch.assign(node=below, level=batch["level"] + 1)[below != own]


def components_of(alike: np.ndarray) -> np.ndarray:
    """For each row of a symmetric boolean matrix, the least row that it is connected to."""
    label = np.arange(len(alike))
    while True:
        least = np.where(alike, label, len(alike)).min(axis=1)
        least = np.minimum(least, label)
        least = least[least]
        if (least == label).all():
            return label
        label = least


def _alike(signatures: np.ndarray, least: int) -> np.ndarray:
    if len(signatures) <= 16:
        return (signatures[:, None] == signatures[None]).sum(axis=2) >= least
    equal = np.zeros((len(signatures), len(signatures)), np.uint8)
    for column in np.ascontiguousarray(signatures.T):
        equal += column[:, None] == column
    return equal >= least


def _compare(node: int, docs: np.ndarray, signatures: np.ndarray, least: int, leaf: int,
             depth: int = 1) -> Iterator[np.ndarray]:
    """Groups of at least two members that look alike, from a node and the nodes below it."""
    if len(docs) < 2:
        return
    if len(docs) > leaf:
        at = np.full(1, node, np.uint64)
        if depth < SIGNATURE:
            step = signatures[:, int(mix(at)[0] % np.uint64(SIGNATURE))]
        else:
            step = (mix(docs.astype(np.uint64) ^ at) % np.uint64(2 + len(docs) // leaf))
        order = np.argsort(step, kind="stable")
        cuts = np.flatnonzero(np.diff(step[order])) + 1
        centre, alike = _centre(signatures, least)
        parts, central = np.split(order, cuts), order[:0]
        # Smaller groups come into a leaf as a whole when the other members branch off.
        if 2 * alike > leaf:
            count = max(1, min(leaf // 8, 8 + len(docs) // 128))
            central = _nearest(node, docs, signatures, centre, count)
            parts = _pooled(parts, leaf - count)
        for part in parts:
            below = int(mix(at * MULTIPLIER + np.uint64(step[part[0]]) + np.uint64(1))[0])
            part = np.union1d(part, central)
            yield from _compare(below, docs[part], signatures[part], least, leaf, depth + 1)
        return
    label = components_of(_alike(signatures, least))
    order = np.argsort(label, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(label[order])) + 1):
        if len(part) > 1:
            yield np.sort(docs[part])


def _candidates(least: int, leaf: int):
    """Groups of members that look alike; the input is sorted by node within its partition."""
    def groups(frame: pd.DataFrame) -> Iterator[pd.DataFrame]:
        nodes = frame["node"].to_numpy()
        starts = np.flatnonzero(np.diff(nodes, prepend=nodes[:1] - 1))
        ends = np.append(starts[1:], len(nodes))
        found = {}
        docs, signatures = frame["doc_id"].to_numpy(), frame["signature"].to_numpy()
        for start, end in zip(starts, ends):
            if end - start > 1:
                values = np.frombuffer(b"".join(signatures[start:end]), np.uint8)
                for group in _compare(int(nodes[start]) % 2**64, docs[start:end],
                                      values.reshape(-1, SIGNATURE), least, leaf):
                    found[xxh3_64_intdigest(group.tobytes()) - 2**63] = group
        if found:
            yield pd.DataFrame({"cluster": list(found), "members": list(found.values())})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            if not len(batch):
                continue
            last = batch["node"].iloc[-1]
            if held and batch["node"].iloc[0] == last == held[-1]["node"].iloc[-1]:
                held.append(batch)
                continue
            open_node = batch["node"] == last
            yield from groups(pd.concat([*held, batch[~open_node]]))
            held = [batch[open_node]]
        if held:
            yield from groups(pd.concat(held))
    return run


def shared_counts(sets: list[np.ndarray], columns: int = 8192) -> np.ndarray:
    """How many elements each two of the sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, element, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = times > 1  # an element of a single set is shared with no other
    number = np.cumsum(common) - 1
    inside = common[element]
    owner, element = owner[inside], number[element[inside]]
    order = np.argsort(element, kind="stable")
    owner, element = owner[order], element[order]
    total = np.zeros((len(sets), len(sets)), np.float64)
    for first in range(0, int(common.sum()), columns):
        start, end = np.searchsorted(element, [first, first + columns])
        block = np.zeros((len(sets), columns), np.float32)
        block[owner[start:end], element[start:end] - first] = 1
        total += block @ block.T
    return total


def _confirm(size: int, percent: int):
    """Star links of the components that the full sets of a group confirm."""
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("doc_id")
        docs = group["doc_id"].to_numpy()
        sets = [shingle_set(text, size) for text in group["text"]]
        shared, lengths = shared_counts(sets), np.array([len(s) for s in sets])
        union = lengths[:, None] + lengths - shared
        order = np.argsort(docs)
        label = components_of((100 * shared >= percent * union)[np.ix_(order, order)])
        docs = docs[order]
        return pd.DataFrame({"a": docs, "b": docs[label]})[docs != docs[label]]
    return run


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                    trees: int = TREES, leaf: int = LEAF,
                    task_node: int = TASK_NODE) -> DataFrame:
    """The near-duplicate component of every document.

    Words are lower-cased (A-Z) and separated by ASCII white space; a document is the set of
    its distinct runs of `shingle_words` words, or its whole word sequence when shorter.
    Documents are linked when 100 * intersection >= `percent` * union of their sets.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable over links) and
    kept (doc_id = component_id).  A document without text or words has no shingles and is its
    own component.  Rows without doc_id are left out; a repeated row is returned again, and rows
    of one doc_id are taken to hold one text.  Columns besides doc_id and text are not read.
    """
    spark = docs.sparkSession
    run_dir = new_run_dir(spark, "near-duplicates")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{run_dir}/{name}")
        return spark.read.parquet(f"{run_dir}/{name}")

    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    sets = stored(texts.mapInPandas(_describe(shingle_words), _SETS), "sets")
    same_set = (sets.where("n_shingles > 0").groupBy("high", "low")
                .agg(F.min(F.struct("doc_id", "signature")).alias("first")))
    members = stored(same_set.select("high", "low", "first.doc_id", "first.signature"), "members")

    planted = members.select("doc_id", "signature").mapInPandas(
        _plant(trees), _MEMBERS)
    # Signature bytes of linked documents agree with probability percent / 100 at least; a pair
    # is looked at unless it agrees on 4.5 standard deviations fewer.
    share = percent / 100
    least = int(SIGNATURE * share - 4.5 * (SIGNATURE * share * (1 - share)) ** 0.5)

    def centre_of(sample: pd.DataFrame) -> pd.DataFrame:
        return sample[["node"]][:1].assign(centre=_centre(_bytes(sample["signature"]), least)[0].tobytes())

    finished, level = [], 0
    while True:
        large = stored(planted.groupBy("node").count().where(F.col("count") > task_node),
                       f"large-{level}")
        if large.isEmpty():
            break
        finished.append(planted.join(large, "node", "left_anti"))
        crowded = planted.join(large, "node", "left_semi")
        drawn = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("count") / SAMPLE)) == 0
        centres = stored(planted.join(large, "node").where(drawn).groupBy("node")
                         .applyInPandas(centre_of, "node long, centre binary"), f"centres-{level}")
        central = stored(_central_members(crowded, centres, max(1, leaf // 8)), f"central-{level}")
        planted = (crowded.mapInPandas(_branch, _MEMBERS)
                   .union(central.mapInPandas(_branch_everywhere, _MEMBERS)))
        level += 1
    for part in finished:
        planted = planted.union(part)

    clusters = (planted.select("node", "doc_id", "signature").repartition("node")
                .sortWithinPartitions("node")
                .mapInPandas(_candidates(least, leaf), "cluster long, members array<long>")
                .dropDuplicates(["cluster"]))
    asked = stored(clusters.select("cluster", F.explode("members").alias("doc_id")), "clusters")
    links = (asked.hint("merge").join(split_by_ids(texts, asked)[0], "doc_id").groupBy("cluster")
             .applyInPandas(_confirm(shingle_words, percent), "a long, b long"))
    labels = connected_components(links, run_dir)

    groups = (members.select("high", "low", F.col("doc_id").alias("first_id"))
              .join(labels.withColumnRenamed("id", "first_id"), "first_id", "left")
              .select("high", "low", F.coalesce("component", "first_id").alias("component")))
    component = F.coalesce("component", "doc_id")
    return (sets.select("doc_id", "n_shingles", "high", "low").join(groups.hint("merge"), ["high", "low"], "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    (F.col("doc_id") == component).alias("kept")))

"""Packing of tokenized documents into fixed training windows without padding.

Each task packs blocks of its own documents.  Whole windows are cut off long documents first.
The lengths that are left form a histogram, and a non-negative least squares problem finds how
often each combination of two or three lengths that fills a window exactly should be used.
Its counts are rounded down and carried out; the remaining pieces are packed greedily, the
last of a window being cut to fill it.  What does not fill a window moves on to the next block,
and the end of a task is cut into sequences whose lengths are powers of two.
"""

from __future__ import annotations

import base64
import json
import os
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

WINDOW = 1024
BLOCK_TOKENS = 8_000_000  # tokens that a task packs at a time
END = 0  # the id that closes every document
# How the vocabulary splits a text before merging bytes.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,"
          " ids binary")


def byte_pair_encoding(ranks: bytes, added: dict[str, int]) -> tiktoken.Encoding:
    """An encoder from the content of a rank file and the ids of strings that are never split."""
    pairs = map(bytes.split, ranks.splitlines())
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, special_tokens=added,
                             mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs})


def combinations(lengths: np.ndarray, window: int) -> np.ndarray:
    """All pairs and triples of the given lengths that add up to the window, as rows of three.

    Pairs have a third length of 0.
    """
    present = np.zeros(window + 1, bool)
    present[lengths] = True
    sizes = np.append(0, np.flatnonzero(present))
    a, b = (m.ravel() for m in np.meshgrid(sizes, sizes[1:], indexing="ij"))
    c = window - a - b
    fits = (a <= b) & (b <= c)
    a, b, c = a[fits], b[fits], c[fits]
    return np.stack([a, b, c], axis=1)[present[c]]


def repeat_counts(histogram: np.ndarray, uses: np.ndarray, steps: int = 60) -> np.ndarray:
    """x >= 0 that brings the lengths used by x combinations close to the histogram.

    Minimises the squared difference by multiplicative updates, which keep x non-negative.
    """
    real = uses > 0
    target = histogram.astype(float)
    target[0] = 0
    pull = (target[uses] * real).sum(axis=1)
    x = np.full(len(uses), target.sum() / max(1, real.sum()))
    for _ in range(steps):
        used = np.bincount(uses.ravel(), np.repeat(x, 3), len(histogram))
        x *= pull / np.maximum((used[uses] * real).sum(axis=1), 1e-12)
    return x


def fill_windows(lengths: np.ndarray, window: int) -> tuple[list[list[int]], list[int]]:
    """Groups of pieces that fill a window exactly, and the pieces in no group, by index."""
    histogram = np.bincount(lengths, minlength=window + 1)
    uses = combinations(np.flatnonzero(histogram), window)
    order = np.argsort(lengths, kind="stable")
    ends = np.cumsum(histogram)
    at = ends - histogram  # the next free piece of each length, as a place in `order`
    groups = []
    if len(uses):
        counts = repeat_counts(histogram, uses)
        best = np.argsort(-counts, kind="stable")
        for row, count in zip(uses[best].tolist(), np.floor(counts[best]).tolist() + [0]):
            if count < 1:
                break
            for _ in range(int(count)):
                group, taken = [], []
                for size in filter(None, row):
                    if at[size] == ends[size]:
                        break
                    group.append(int(order[at[size]]))
                    at[size] += 1
                    taken.append(size)
                if sum(taken) < window:
                    for size in taken:
                        at[size] -= 1
                    break
                groups.append(group)
    rest = [int(i) for size in np.flatnonzero(ends - at) for i in order[at[size]:ends[size]]]
    return groups, rest


class _Packer:
    """Packs the pieces (document number, start, length) of one task."""

    def __init__(self, window: int, first_sequence: int):
        self.window, self.sequence = window, first_sequence
        self.rest: list[tuple[int, int, tuple]] = []  # (length, start, document), by length
        self.out: list[tuple] = []

    def emit(self, pieces: list[tuple[int, int, tuple]]) -> None:
        offset = 0
        for length, start, (doc, ids) in pieces:
            self.out.append((doc, start, length, len(ids), self.sequence, offset,
                             ids[start:start + length].tobytes()))
            offset += length
        self.sequence += 1

    def add(self, docs: list[tuple]) -> None:
        pieces = self.rest
        for number, (doc, ids) in enumerate(docs):
            whole = len(ids) - len(ids) % self.window
            for start in range(0, whole, self.window):
                self.emit([(self.window, start, (doc, ids))])
            if whole < len(ids):
                pieces.append((len(ids) - whole, whole, (doc, ids)))
        groups, rest = fill_windows(np.array([p[0] for p in pieces], int), self.window)
        for group in groups:
            self.emit([pieces[i] for i in group])
        self.rest = [pieces[i] for i in rest]
        while sum(p[0] for p in self.rest) >= 8 * self.window:
            self.greedy(self.window)

    def greedy(self, room: int) -> None:
        """Fill one sequence with the longest pieces that fit, cutting the last one."""
        chosen = []
        while room:
            at = bisect_right(self.rest, room, key=lambda p: p[0]) - 1
            if at >= 0:
                piece = self.rest.pop(at)
            else:
                length, start, doc = self.rest.pop(0)
                piece = (room, start, doc)
                insort(self.rest, (length - room, start + room, doc), key=lambda p: p[0])
            chosen.append(piece)
            room -= piece[0]
        self.emit(chosen)

    def finish(self) -> None:
        left = sum(p[0] for p in self.rest)
        while left:
            room = min(self.window, 1 << (left.bit_length() - 1))
            self.greedy(room)
            left -= room

    def frames(self, rows: int = 1000) -> Iterator[pd.DataFrame]:
        names = [part.split()[0] for part in PIECES.split(",")]
        for at in range(0, len(self.out), rows):
            yield pd.DataFrame(self.out[at:at + rows], columns=names)
        self.out = []


def pack_documents(docs: DataFrame, ranks_path: str, window: int = WINDOW,
                   block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Cut documents into pieces and place the pieces in sequences of at most `window` ids.

    A document is its token ids and a closing 0; one without text is just the 0.  Each id lies in
    exactly one piece.  `window` is a power of two; all sequences are full but a few at the end
    of each task, whose lengths are smaller powers of two, so none needs padding.

    Returns per piece doc_id, start, length, doc_tokens, sequence_id, offset (in the sequence)
    and ids (little-endian unsigned 32-bit).  Repeated rows are packed again; other columns are not
    read.  `ranks_path` names the vocabulary's rank file, which only the driver reads.  The tokenizer
    file beside it, of the same name with .json, has the strings with an id of their own.
    """
    with open(ranks_path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    with open(os.path.splitext(ranks_path)[0] + ".json", encoding="utf-8") as file:
        added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = byte_pair_encoding(shared.value, added)
        packer = _Packer(window, TaskContext.get().partitionId() << 36)
        block, tokens = [], 0
        for batch in batches:
            for doc, text in zip(batch["doc_id"], batch["text"]):
                ids = encoding.encode(text or "", allowed_special="all")
                ids.append(END)
                block.append((doc, np.array(ids, "<u4")))
                tokens += len(ids)
                if tokens >= block_tokens:
                    packer.add(block)
                    yield from packer.frames()
                    block, tokens = [], 0
        packer.add(block)
        packer.finish()
        yield from packer.frames()

    return docs.select("doc_id", "text").mapInPandas(run, PIECES)


def ranks_file(folder: str | None = None) -> str:
    """The rank file of the 50k byte-level vocabulary in `folder` (default: $TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

"""Language identification by unigram pieces with all segmentations summed.

Each language has a probability for every piece of a fixed public vocabulary.  The
probability of a word is the sum over all ways to cut it into pieces, which a forward pass
computes; a text is the product of its words.  The piece probabilities are fitted by
expectation maximisation on words of labelled texts.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_WORD = 24  # longer words are scored in parts of this many letters
MAX_PIECE = 12  # longest vocabulary piece that is used, in letters
SAMPLE_PER_LANGUAGE = 400  # labelled texts that the probabilities are fitted on, per language
ITERATIONS = 3
KNOWN_WORDS = 400_000  # word scores that a task remembers; they are recomputed when forgotten
TEXTS_AT_ONCE = 500  # texts whose new words are scored together
UNDETERMINED = "und"
_WORD = re.compile(r"[^\W\d_]+")
_BASE = np.uint64(0x100000001B3)
_POWERS = np.cumprod(np.full(MAX_WORD + 2, _BASE, np.uint64)) * np.uint64(0xCBF29CE484222325 | 1)


def words_of(text: str | None) -> list[str]:
    """Lower-case runs of letters; very long runs come in parts."""
    found = _WORD.findall((text or "").lower())
    if found and not "".join(found).isalpha():  # fractions and the like count as word characters
        found = ["".join(filter(str.isalpha, w)) for w in found if any(map(str.isalpha, w))]
    if found and len(max(found, key=len)) > MAX_WORD:
        found = [w[i:i + MAX_WORD] for w in found for i in range(0, len(w), MAX_WORD)]
    return found


def _codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the words, each after a space, and the lengths with that space."""
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    wide = int(lengths.max(initial=1))
    text = "".join([(" " + w).ljust(wide, "\0") for w in words])
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return codes.reshape(len(words), wide), lengths


class PieceTable:
    """Vocabulary pieces; characters that are none share one number."""

    def __init__(self, model_path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        pieces = {model.id_to_piece(i).replace("▁", " ").lower()
                  for i in range(model.get_piece_size())
                  if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
        letters = {chr(c) for c in range(32, 0x250) if chr(c) == chr(c).lower()}
        pieces = sorted(letters | {p for p in pieces if 1 <= len(p) <= MAX_PIECE})
        self.size = len(pieces) + 1  # the last number is any character that is no piece
        ends = sorted({p[i:] for p in pieces for i in range(len(p))})
        number = dict(zip(pieces, range(len(pieces))))
        keys = self._keys(ends)
        order = np.argsort(keys)
        self.keys = keys[order]  # of the pieces and of everything that a piece can end with
        self.number = np.array([number.get(e, -1) for e in ends])[order]

    @staticmethod
    def _keys(pieces: list[str]) -> np.ndarray:
        codes = [np.array([ord(c) for c in p], np.uint64) for p in pieces]
        return np.array([(c * _POWERS[:len(c)][::-1]).sum(dtype=np.uint64) for c in codes])

    def find(self, codes: np.ndarray, lengths: np.ndarray) -> Iterator[tuple]:
        """(end, length, words, piece numbers) for all pieces found in the words, by their end.

        A piece is read backwards from its end, as long as some piece ends that way.
        """
        wide = np.ascontiguousarray(codes.T).astype(np.uint64)
        for end in range(1, len(wide) + 1):
            rows = np.flatnonzero(lengths >= end)
            key = np.zeros(len(rows), np.uint64)
            for length in range(1, min(end, MAX_PIECE) + 1):
                key = key + wide[end - length][rows] * _POWERS[length - 1]
                at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
                known = self.keys[at] == key
                if length == 1:
                    single = np.where(known, self.number[at], -1)
                    yield end, 1, rows, np.where(single >= 0, single, self.size - 1)
                rows, key, number = rows[known], key[known], self.number[at[known]]
                whole = number >= 0
                if length > 1 and whole.any():
                    yield end, length, rows[whole], number[whole]
                if not len(rows):
                    break


def forward(table: PieceTable, probability: np.ndarray, words: list[str]) -> np.ndarray:
    """Log probability of each word under each language; `probability` is pieces x languages."""
    codes, lengths = _codes(words)
    alpha = np.zeros((codes.shape[1] + 1, len(words), probability.shape[1]))
    alpha[0] = 1
    for end, length, rows, pieces in table.find(codes, lengths):
        alpha[end, rows] += alpha[end - length, rows] * probability[pieces]
    return np.log(alpha[lengths, np.arange(len(words))])


def fit(table: PieceTable, words: list[str], counts: np.ndarray,
        iterations: int = ITERATIONS) -> np.ndarray:
    """Piece probabilities of one language from how often it has each word."""
    codes, lengths = _codes(words)
    found, every = list(table.find(codes, lengths)), np.arange(len(words))
    probability = np.full(table.size, 1 / table.size)
    for _ in range(iterations):
        alpha = np.zeros((codes.shape[1] + 1, len(words)))
        beta = np.zeros_like(alpha)
        alpha[0], beta[lengths, every] = 1, 1
        for end, length, rows, pieces in found:
            alpha[end, rows] += alpha[end - length, rows] * probability[pieces]
        share = counts / alpha[lengths, every]
        expected = np.full(table.size, 0.01)
        for end, length, rows, pieces in reversed(found):
            onward = beta[end, rows] * probability[pieces]
            beta[end - length, rows] += onward
            expected += np.bincount(pieces, alpha[end - length, rows] * onward * share[rows],
                                    table.size)
        probability = expected / expected.sum()
    return probability


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            counts = Counter(word for text in texts for word in words_of(text))
            if counts:
                yield pd.DataFrame({"lang": lang, "word": list(counts), "n": list(counts.values())})


def train(labelled: DataFrame, table: PieceTable,
          per_language: int = SAMPLE_PER_LANGUAGE) -> tuple[list[str], np.ndarray]:
    """Languages and their piece probabilities, from rows of doc_id, text and lang.

    About `per_language` texts of each language are used, chosen by a hash of their doc_id.
    """
    labelled = labelled.where("lang is not null and text is not null")
    # One row for each language learned, like the columns of the result.
    sizes = F.broadcast(labelled.groupBy("lang").count())
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    sample = (labelled.join(sizes, "lang")
              .where(place * F.col("count") < F.lit(per_language << 30))
              .select("lang", "text"))
    counted = (sample.mapInPandas(_count_words, "lang string, word string, n long")
               .groupBy("lang", "word").agg(F.sum("n").alias("n")).toPandas())
    languages, columns = [], []
    for lang, rows in counted.groupby("lang"):
        languages.append(lang)
        columns.append(fit(table, rows["word"].tolist(), rows["n"].to_numpy(float)))
    return languages, np.stack(columns, axis=1) if columns else np.empty((table.size, 0))


def _predict(languages: list[str], table: PieceTable, probability: np.ndarray, columns: list[str]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, int] = {}
        scores = np.empty((0, len(languages)))
        for batch in batches:
            predicted, certain = [], []
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                texts = [words_of(t) for t in batch["text"].iloc[at:at + TEXTS_AT_ONCE]]
                fresh = set().union(*texts).difference(known)
                if len(known) + len(fresh) > KNOWN_WORDS:
                    known, fresh, scores = {}, set().union(*texts), scores[:0]
                fresh = sorted(fresh, key=len)
                known.update(zip(fresh, range(len(known), len(known) + len(fresh))))
                scores = np.concatenate([scores] + [forward(table, probability, fresh[i:i + 4096])
                                                    for i in range(0, len(fresh), 4096)])
                for words in texts:
                    if not words or not languages:
                        predicted.append(UNDETERMINED)
                        certain.append(0.0)
                        continue
                    rows = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
                    total = scores[rows].sum(axis=0)
                    best = int(total.argmax())
                    predicted.append(languages[best])
                    certain.append(float(1 / np.exp(total - total[best]).sum()))
            yield batch[columns].assign(lang_pred=predicted, score=certain)
    return run


def identify_languages(docs: DataFrame, labelled: DataFrame, model_path: str,
                       per_language: int = SAMPLE_PER_LANGUAGE) -> DataFrame:
    """The most probable language of every text.

    `labelled` has doc_id, text and lang; rows without a text or language teach nothing.
    `model_path` names the file of the public piece vocabulary, which only the driver reads.

    Returns doc_id, lang_pred and score, the probability of that language when all learned ones
    are equally likely beforehand.  A text that is null or has no letter gets 'und' and score 0,
    and so does every text when no language was learned.  Of equal languages the first by name
    wins.  Repeated rows are returned again; other columns are not read.
    """
    table = PieceTable(model_path)
    languages, probability = train(labelled.select("doc_id", "text", "lang"), table, per_language)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        _predict(languages, table, probability, ["doc_id"]),
        f"doc_id {kind}, lang_pred string, score double")


def vocabulary_file(folder: str | None = None) -> str:
    """The 32k piece vocabulary in `folder` (default: $TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

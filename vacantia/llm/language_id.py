"""Language identification by unigram piece models summed over all segmentations.

The pieces come from a fixed public vocabulary. Each language has its own piece probabilities. A word's probability is
the sum over every way to cut it into pieces, computed by a forward pass; a text's score adds its words' logarithms
and the language's share of the training rows. Training counts pieces the same way: a forward and a backward pass give
how often each piece is expected in each word.

Words are lower-cased runs of letters. They are scored once per batch however often they occur, and all words of a
batch advance together, one letter at a time. Runs are cut after `LONGEST` letters, so that no probability vanishes.

Results in the corner cases: a null text or one without a letter is `und` with score 0; unknown letters count the same
for all languages, so such a text gets the most frequent one; without training rows every text is `und`.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacantia.llm.batches import map_rows

WORD = re.compile(r"[^\W\d_]+")
LONGEST, UNKNOWN, SMOOTH = 30, 1e-7, 0.05
CHARS_AT_ONCE, WORDS_AT_ONCE, WORDS_KEPT, FIT_TASKS = 4_000_000, 1 << 15, 400_000, 16
BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Pieces:
    """Hashes of the vocabulary's pieces in ascending order; a piece's number is its place there."""

    hashes: np.ndarray
    longest: int
    prior: np.ndarray

    def find(self, key: np.ndarray) -> np.ndarray:
        """Piece number of each hash, or the number of pieces where there is none."""
        at = np.searchsorted(self.hashes, key)
        return np.where(self.hashes[np.minimum(at, len(self.hashes) - 1)] == key, at, len(self.hashes))


def letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of each word in a matrix padded with zeros, and the word lengths."""
    size = np.fromiter(map(len, words), np.int64, len(words))
    width = int(size.max(initial=1))
    points = np.array(words, dtype=f"<U{width}").view(np.uint32).reshape(len(words), width)
    return points.astype(np.uint64), size


def hash_prefixes(points: np.ndarray) -> np.ndarray:
    """Rolling hashes of all prefixes; a span's hash is `prefix[end] - prefix[start] * BASE ** length`."""
    out = np.zeros((points.shape[0], points.shape[1] + 1), np.uint64)
    for i in range(points.shape[1]):
        out[:, i + 1] = out[:, i] * BASE + points[:, i]
    return out


@lru_cache(maxsize=2)
def load_pieces(model: str) -> Pieces:
    """The letter pieces of a SentencePiece vocabulary, with a prior that falls with their rank."""
    vocabulary = sentencepiece.SentencePieceProcessor(model_file=model)
    names = dict.fromkeys(vocabulary.id_to_piece(i).lstrip("▁").lower() for i in range(vocabulary.vocab_size()))
    names = [n for n in names if n.isalpha() and len(n) <= LONGEST]
    points, size = letters(names)
    hashes = hash_prefixes(points)[np.arange(len(names)), size]
    order = np.argsort(hashes)
    prior = 1 / (100 + np.arange(len(names), dtype=float))
    return Pieces(hashes[order], int(size.max()), (prior / prior.sum())[order])


def forward(words: list[str], pieces: Pieces, chance: np.ndarray, expected: np.ndarray | None = None) -> np.ndarray:
    """Probability of each word in each column of `chance` (pieces x models), over all its segmentations.

    With `expected` (words x classes, the words' weights) a matrix pieces x classes of expected piece counts is
    returned instead; `chance` then has one column.
    """
    points, size = letters(words)
    hashes, width = hash_prefixes(points), points.shape[1]
    powers = _powers(pieces.longest)
    table = np.vstack([chance, np.zeros(chance.shape[1])])
    alpha = np.zeros((width + 1, len(words), chance.shape[1]))
    alpha[0] = 1
    spans = []
    for end in range(1, width + 1):
        rows = np.flatnonzero(size >= end)
        for length in range(1, min(end, pieces.longest) + 1):
            found = pieces.find(hashes[rows, end] - hashes[rows, end - length] * powers[length])
            known = found < len(pieces.hashes)
            if length == 1:
                alpha[end, rows[~known]] += alpha[end - 1, rows[~known]] * UNKNOWN
            at, found = rows[known], found[known]
            alpha[end, at] += alpha[end - length, at] * table[found]
            if expected is not None:
                spans.append((end, length, at, found))
    total = alpha[size, np.arange(len(words))]
    if expected is None:
        return total
    beta = np.zeros((width + 1, len(words)))
    beta[size, np.arange(len(words))] = 1
    counts = np.zeros((len(pieces.hashes), expected.shape[1]))
    for end, length, at, found in reversed(spans):
        step = table[found, 0] * beta[end, at]
        share = alpha[end - length, at, 0] * step / total[at, 0]
        for k in range(expected.shape[1]):
            counts[:, k] += np.bincount(found, share * expected[at, k], len(counts))
        beta[end - length, at] += step
    return counts


def _powers(n: int) -> np.ndarray:
    out = [1]
    for _ in range(n):
        out.append(out[-1] * int(BASE) % (1 << 64))
    return np.array(out, np.uint64)


def text_words(text: str | None) -> list[str]:
    """Lower-cased letter runs of at most `LONGEST` letters."""
    found = WORD.findall((text or "").lower())
    if max(map(len, found), default=0) <= LONGEST:
        return found
    return [w[i:i + LONGEST] for w in found for i in range(0, len(w), LONGEST)]


@dataclass(frozen=True)
class LanguageModel:
    """Piece probabilities and row shares per language, over the vocabulary file `vocabulary`."""

    vocabulary: str
    languages: list[str]
    chance: np.ndarray
    share: np.ndarray

    def predict(self, texts: list[str | None], memo: WordScores | None = None) -> tuple[list[str], np.ndarray]:
        """The most probable language of each text and its probability. `memo` keeps word scores between calls."""
        names, scores = ["und"] * len(texts), np.zeros(len(texts))
        memo = memo or WordScores()
        begin = 0 if self.languages else len(texts)
        while begin < len(texts):  # whole texts, as many as fit the bound at a time
            end, chars = begin, 0
            while end < len(texts) and (end == begin or chars < CHARS_AT_ONCE):
                chars, end = chars + len(texts[end] or ""), end + 1
            for i, own in enumerate(memo.look_up(texts[begin:end], self), begin):
                if own[:, -1].any():
                    total = own[:, :-1].sum(0) + np.log(self.share)
                    best = int(total.argmax())
                    names[i], scores[i] = self.languages[best], 1 / np.exp(total - total[best]).sum()
            begin = end
        return names, scores


class WordScores:
    """Logarithmic word probabilities by language, and in a last column whether the word has a letter."""

    def __init__(self) -> None:
        self.place: dict[str, int] = {}
        self.rows = np.zeros((0, 0))

    def look_up(self, texts: list[str | None], model: LanguageModel) -> Iterator[np.ndarray]:
        """One matrix (words x columns) per text; words not met before are scored together."""
        if len(self.place) > WORDS_KEPT:
            self.place = {}
        known = len(self.place)
        ids = [np.array([self.place.setdefault(w, len(self.place)) for w in text_words(t)], np.int64) for t in texts]
        new = sorted(islice(self.place, known, None), key=len)
        rows = np.zeros((len(self.place), len(model.languages) + 1))
        rows[:known] = self.rows[:known] if known else 0
        for at in range(0, len(new), WORDS_AT_ONCE):
            part = new[at:at + WORDS_AT_ONCE]
            chance = forward(part, load_pieces(model.vocabulary), model.chance)
            rows[[self.place[w] for w in part]] = np.column_stack(
                [np.log(np.maximum(chance, 1e-300)), [w.isalpha() or any(map(str.isalpha, w)) for w in part]])
        self.rows = rows
        return (rows[i] for i in ids)


def rows_each(sizes: list[int], total: int) -> float:
    """The bound for every group's size at which all groups together have `total` rows, or the largest size."""
    left = total
    for i, size in enumerate(sorted(sizes)):
        if size * (len(sizes) - i) > left:
            return left / (len(sizes) - i)
        left -= size
    return max(sizes, default=0)


def fit_languages(docs: DataFrame, vocabulary: str, trainable: Column, max_rows: int = 20_000, doc_id: str = "doc_id",
                  text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn from rows where `trainable` holds and the language is known.

    Beyond `max_rows`, the most frequent languages are sampled by key down to one size; rarer ones keep all
    their rows."""
    rows = docs.where(trainable).select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    rows = rows.where("lang is not null")
    times = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(times)
    most = rows_each(list(times.values()), max_rows)
    parts = F.from_json(F.lit(json.dumps({x: math.ceil(min(1.0, most / n) * (1 << 20)) for x, n in times.items()})),
                        "map<string,int>")
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < parts[F.col("lang")]).repartition(FIT_TASKS)

    def count(batches):
        pieces, at = load_pieces(vocabulary), {x: i for i, x in enumerate(languages)}
        counts = np.zeros((len(pieces.hashes), len(languages)))
        for batch in batches:
            weight: dict[str, np.ndarray] = {}
            for body, name in zip(batch.column(0), batch.column(1).to_pylist()):
                for word in text_words(body.as_py()):
                    weight.setdefault(word, np.zeros(len(languages)))[at[name]] += 1
            words = sorted(weight, key=len)
            for i in range(0, len(words), WORDS_AT_ONCE):
                own = words[i:i + WORDS_AT_ONCE]
                counts += forward(own, pieces, pieces.prior[:, None], np.array([weight[w] for w in own]))
        piece, language = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(language), pa.array(counts[piece, language])],
                                         ["piece", "language", "n"])

    found: pd.DataFrame = (sample.select("text", "lang").mapInArrow(count, "piece long, language long, n double")
                           .groupBy("piece", "language").agg(F.sum("n").alias("n")).toPandas())
    counts = np.full((len(load_pieces(vocabulary).hashes), len(languages)), SMOOTH)
    counts[found["piece"], found["language"]] += found["n"]
    share = np.array([times[x] for x in languages], float)
    return LanguageModel(vocabulary, languages, counts / counts.sum(0), share / max(1.0, share.sum()))


def identify(docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score) of each whole text."""

    memo = WordScores()

    def work(batch: pa.RecordBatch) -> dict:
        names, scores = model.predict(batch.column(1).to_pylist(), memo)
        return {"doc_id": batch.column(0), "lang_pred": names, "score": scores}

    kind = docs.schema[doc_id].dataType.simpleString()
    return map_rows(docs, [doc_id, text], work, f"doc_id {kind}, lang_pred string, score double")

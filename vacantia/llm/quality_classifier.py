"""Learned document quality: random Fourier features, ridge regression and isotonic calibration.

Each text is described by fourteen statistics in a fixed range. Random Fourier features (cosines of random
projections) make a linear model on them behave like a Gaussian-kernel model. The fit needs only sums over rows, so
every task adds up its own normal equations and the driver adds those of a fixed number of tasks. Two half-models,
each fitted on the other half's rows, give honest scores from which an isotonic curve turns raw output into a
probability.

Results in the corner cases: a null or empty text has all statistics at zero and gets a score like any other; labels
that are null are ignored, and repeated or contradicting labels count as separate rows; without any usable label every
score is 0.5.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacantia.llm.batches import ascii_words, map_rows
from vacantia.session import checkpoint_dir

N_STATS, N_FEATURES, BANDWIDTH, RIDGE, SUM_TASKS, BINS = 14, 128, 0.6, 1e-3, 32, 1024


def statistics(text: str | None) -> list[float]:
    """Shares and scaled sizes that describe a text's form; most go through a square root to spread small values."""
    text = text or ""
    words = ascii_words(text)
    if not words:
        return [0.0] * N_STATS
    n, size = len(words), len(text)
    times = Counter(words)
    lines = [x for x in text.split("\n") if x.strip()]
    letters = sum(map(str.isalpha, text))
    share = (
        sum(map(text.count, "#*$%&<>")) / size, text.count("|") / n, text.count("!") / n,
        (text.count(".") + text.count(",")) / n, sum(map(str.isupper, text)) / size, letters / size,
        sum(map(str.isdigit, text)) / size, len(times) / n, max(times.values()) / n,
        sum(a == b for a, b in zip(words, words[1:])) / n, 1 - len(set(lines)) / len(lines))
    return [math.sqrt(min(1.0, x)) for x in share] + [
        min(1.0, math.log1p(n) / 10), min(1.0, letters / n / 20), min(1.0, math.log1p(n / len(lines)) / 8)]


def features(stats: np.ndarray) -> np.ndarray:
    """Random Fourier features with a constant; the projections come from a fixed seed, so every task draws the same."""
    rng = np.random.default_rng(7)
    directions = rng.normal(0, 1 / BANDWIDTH, (N_STATS, N_FEATURES))
    waves = np.cos(stats @ directions + rng.uniform(0, 2 * np.pi, N_FEATURES)) * math.sqrt(2 / N_FEATURES)
    return np.hstack([waves, np.ones((len(stats), 1))])


def isotonic(total: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The non-decreasing means closest to total / weight, by merging neighbours that are out of order."""
    blocks: list[list[float]] = []
    for t, w in zip(total, weight):
        blocks.append([t, w, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return np.concatenate([np.full(int(n), t / w) for t, w, n in blocks])


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and the calibration curve (raw value to probability)."""

    weights: np.ndarray
    raw: np.ndarray
    probability: np.ndarray

    def score(self, texts: list[str | None]) -> np.ndarray:
        if not texts:
            return np.zeros(0)
        return np.interp(features(np.array([statistics(t) for t in texts])) @ self.weights, self.raw, self.probability)


def fit_quality(docs: DataFrame, labels: DataFrame, max_labels: int = 200_000, doc_id: str = "doc_id",
                text: str = "text", label: str = "quality") -> QualityModel:
    """Fit on the labelled documents. Beyond `max_labels` labels, an even share of them chosen by key hash is used."""
    checkpoint_dir(docs.sparkSession)
    known = labels.select(F.col(doc_id).alias("id"), F.col(label).cast("double").alias("y")).where("y is not null")
    share = min(1.0, max_labels / max(1, known.count()))
    chosen = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(share * (1 << 20))
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).where(chosen)

    def describe(batch: pa.RecordBatch) -> dict:
        return {"id": batch.column(0), "x": [statistics(t.as_py()) for t in batch.column(1)]}

    kind = texts.schema["id"].dataType.simpleString()
    described = map_rows(texts, ["id", "text"], describe, f"id {kind}, x array<double>")
    rows = (described.join(known.where(chosen), "id")
            .select("x", "y", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(2)).cast("int").alias("half"))
            .coalesce(SUM_TASKS).checkpoint())

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, N_FEATURES + 1, N_FEATURES + 2))
        for batch in batches:
            y, half = batch.column(1).to_numpy(), batch.column(2).to_numpy()
            z = features(batch.column(0).flatten().to_numpy().reshape(-1, N_STATS))
            for k in (0, 1):
                own = z[half == k]
                sums[k] += own.T @ np.column_stack([own, y[half == k]])
        yield pa.RecordBatch.from_arrays([pa.array([sums.tobytes()], pa.binary())], ["sums"])

    parts = [np.frombuffer(r[0]) for r in rows.mapInArrow(add_up, "sums binary").collect()]
    sums = np.sum(parts, axis=0).reshape(2, N_FEATURES + 1, N_FEATURES + 2) if parts else \
        np.zeros((2, N_FEATURES + 1, N_FEATURES + 2))

    def solve(s: np.ndarray) -> np.ndarray:
        rows_seen = max(1.0, s[-1, N_FEATURES])
        return np.linalg.solve(s[:, :-1] + RIDGE * rows_seen * np.eye(len(s)), s[:, -1])

    if sums[:, -1, N_FEATURES].sum() == 0:
        return QualityModel(np.zeros(N_FEATURES + 1), np.zeros(1), np.full(1, 0.5))
    others = np.array([solve(sums[1]), solve(sums[0])])

    def grade(batch: pa.RecordBatch) -> dict:
        z = features(batch.column(0).flatten().to_numpy().reshape(-1, N_STATS))
        value = np.einsum("ij,ij->i", z, others[batch.column(2).to_numpy()])
        return {"bin": np.clip((value + 0.5) * BINS / 2, 0, BINS - 1).astype(int), "y": batch.column(1)}

    curve = np.array(map_rows(rows, ["x", "y", "half"], grade, "bin int, y double").groupBy("bin")
                     .agg(F.sum("y"), F.count("y")).orderBy("bin").collect(), float)
    return QualityModel(solve(sums.sum(0)), (curve[:, 0] + 0.5) * 2 / BINS - 0.5, isotonic(curve[:, 1], curve[:, 2]))


def score_quality(docs: DataFrame, model: QualityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key and the probability (0 to 1) that a reader would mark it as good."""

    def work(batch: pa.RecordBatch) -> dict:
        return {"doc_id": batch.column(0), "score": model.score(batch.column(1).to_pylist())}

    return map_rows(docs, [doc_id, text], work, f"doc_id {docs.schema[doc_id].dataType.simpleString()}, score double")


def keep_good(docs: DataFrame, model: QualityModel, threshold: float = 0.3, text: str = "text") -> DataFrame:
    """The documents, with all their columns, whose score reaches `threshold`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.score(batch.column(text).to_pylist()) >= threshold))

    return docs.mapInArrow(run, docs.schema)

"""Document quality by a linear classifier on scaled n-gram indicators.

Byte n-grams present in a text are scaled by the log ratio of their smoothed
frequencies in good and poor documents (naive Bayes), and a linear hinge-loss
model is fitted to them by dual coordinate descent. Scores are the model's
margins put through a logistic curve fitted to the training rows.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freedocks.llm.text_map import map_texts

#: Features: hashed byte n-grams of these lengths.
LENGTHS, BUCKETS = (2, 4), 1 << 18
#: Labelled rows that the model is fitted on, at most.
TRAINING_ROWS = 5_000


def features(text: str | None) -> np.ndarray:
    """Sorted distinct buckets of a text's byte n-grams; none for a null or empty text."""
    data = np.frombuffer((text or "").encode(), np.uint8).astype(np.uint32)
    present = np.zeros(BUCKETS, bool)
    for length in LENGTHS:
        if len(data) >= length:
            gram = np.zeros(len(data) - length + 1, np.uint32)
            for i in range(length):
                gram = gram << np.uint32(8) | data[i : i + len(gram)]
            present[(gram * np.uint32(0x9E3779B1) + np.uint32(length)) >> np.uint32(14)] = True
    return np.flatnonzero(present).astype(np.int32)


class Model(NamedTuple):
    """Log-count ratio and weight of each bucket, the bias, and the logistic curve's slope and shift."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def margin(self, row: np.ndarray) -> float:
        """Signed distance from the boundary; rows have unit length once scaled."""
        scaled = self.ratios[row]
        return float(self.weights[row] @ scaled) / (float(np.linalg.norm(scaled)) or 1.0) + self.bias

    def score(self, text: str | None) -> float:
        """Between 0 and 1; higher: label 1 is likelier. Empty texts get the bias's score."""
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, self.slope * self.margin(features(text)) + self.shift))))


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's smoothed share of good rows to its share of poor rows."""
    shares = [(np.bincount(np.concatenate([rows[i] for i in np.flatnonzero(of)]), minlength=BUCKETS) + 1.0) / (of.sum() + 2) for of in (good, ~good)]
    return np.log(shares[0] / shares[1])


def descend(rows: list[np.ndarray], good: np.ndarray, ratios: np.ndarray, cost: float, passes: int) -> tuple[np.ndarray, float]:
    """Weights and bias of the hinge-loss model, one dual variable after another in shuffled passes; both classes weigh the same."""
    signs = np.where(good, 1.0, -1.0)
    tops = cost * len(rows) / (2 * np.where(good, good.sum(), (~good).sum()))
    values = [ratios[row] / (np.linalg.norm(ratios[row]) or 1.0) for row in rows]
    weights, bias, dual = np.zeros(BUCKETS), 0.0, np.zeros(len(rows))
    shuffled = np.random.default_rng(0)
    for _ in range(passes):
        for i in shuffled.permutation(len(rows)):
            row, value, sign = rows[i], values[i], signs[i]
            loss = 1 - sign * (weights[row] @ value + bias)
            step = min(max(dual[i] + loss / (value @ value + 1), 0.0), tops[i]) - dual[i]
            if step:
                dual[i] += step
                weights[row] += step * sign * value
                bias += step * sign
    return weights, bias


def fit_logistic(margins: np.ndarray, good: np.ndarray, steps: int = 25) -> tuple[float, float]:
    """Slope and shift of the logistic curve through the margins, by damped Newton steps."""
    slope, shift = 1.0, 0.0
    inputs = np.stack([margins, np.ones_like(margins)])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(slope * margins + shift, -30, 30)))
        gradient = inputs @ (chance - good) + np.array([slope * 1e-3, 0])
        curvature = (inputs * (chance * (1 - chance))) @ inputs.T + np.eye(2) * 1e-3
        slope, shift = np.array([slope, shift]) - np.clip(np.linalg.solve(curvature, gradient), -2, 2)
    return max(float(slope), 1e-3), float(shift)


def fit(rows: list[np.ndarray], labels: list[int], cost: float = 1.0, passes: int = 12) -> Model:
    """The model for feature rows and their labels (0 or 1). With one label only, every text gets the same score."""
    good = np.array(labels, int) == 1
    if good.all() or not good.any():
        known = 0.0 if not len(good) else 3.0 if good.all() else -3.0
        return Model(np.zeros(BUCKETS, np.float32), np.zeros(BUCKETS, np.float32), known)
    ratios = log_count_ratios(rows, good)
    model = Model(ratios, *descend(rows, good, ratios, cost, passes))
    slope, shift = fit_logistic(np.array([model.margin(row) for row in rows]), good)
    return Model(ratios.astype(np.float32), model.weights.astype(np.float32), model.bias, slope, shift)


def train(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS, id_column: str = "doc_id", label_column: str = "quality", text_column: str = "text") -> Model:
    """The model fitted to the texts of at most ``max_rows`` labelled documents, chosen by a hash of their id.

    Labels other than 0 and 1 and rows without an id are left out. The sample's
    size doesn't grow with the corpus, so its ids are broadcast and its feature
    rows fitted in the driver.
    """
    sample = (
        labels.select(F.col(id_column).alias("_id"), F.col(label_column).cast("int").alias("_label"))
        .where("_id is not null and _label in (0, 1)")
        .orderBy(F.xxhash64("_id"), "_id", "_label")
        .limit(max_rows)
    )
    chosen = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text")).join(F.broadcast(sample), "_id")
    rows = map_texts(chosen, "_text", "_row binary", lambda: lambda texts: ((features(text).tobytes(),) for text in texts))
    rows = sorted(rows.select("_id", "_label", "_row").limit(max_rows).collect())
    return fit([np.frombuffer(row["_row"], np.int32) for row in rows], [row["_label"] for row in rows])


def score_documents(docs: DataFrame, model: Model, text_column: str = "text") -> DataFrame:
    """``docs`` with ``quality_score`` between 0 and 1, from the whole text alone; null texts score as empty ones."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, text_column, "quality_score double", lambda: lambda texts: ((shared.value.score(text),) for text in texts))

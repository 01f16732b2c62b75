"""Text quality by positive-unlabelled learning.

Good texts are easy to collect and trust; a complete set of bad ones is not.
The classifier therefore learns from trusted positives and from unlabelled web
text, of which a known share (the class prior) is good as well.  It minimises
the non-negative unbiased risk: the loss on positives plus the loss of calling
unlabelled text bad, less the part of it that the good share must cause.  When
that difference turns negative the model has begun to memorise, and the step
goes the other way.

Features are shares of characters and words of the whole text, so neither its
language nor its topic matters much.  Training runs on a bounded sample; scoring
is one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laneflow.llm.sampling import hash_sample
from laneflow.llm.tables import bound_text_batches, read_table

# Most rows of either kind that the classifier is fitted on.
MAX_TRAINING_ROWS = 15_000
THRESHOLD = 0.3  # texts that score less are rejected
PIECE = 1 << 20
SYMBOLS = [b for b in range(33, 127) if not chr(b).isalnum()]


def _piece_features(raw: bytes) -> np.ndarray:
    shares = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) / len(raw)
    words = raw.split()
    n = max(1, len(words))
    repeats = sum(map(eq, words, words[1:])) / n
    shouted = sum(map(bytes.isupper, words)) / n
    mixed = [shares[48:58].sum(), shares[65:91].sum(), shares[97:123].sum(), shares[128:].sum(), shares[10], shares[32],
             repeats, shouted, 1 - len(set(words)) / n]
    return np.array([*np.sqrt(shares[SYMBOLS]), *np.sqrt(mixed), len(raw) / n / 10])


N_FEATURES = len(SYMBOLS) + 11


def features(text: str | None) -> np.ndarray:
    """Shares that describe a text; long texts are averaged piece by piece."""
    raw = (text or "").encode()
    if not raw:
        return np.zeros(N_FEATURES, np.float32)
    pieces = [raw[i : i + PIECE] for i in range(0, len(raw), PIECE)]
    means = np.average([_piece_features(p) for p in pieces], axis=0, weights=[len(p) for p in pieces])
    return np.append(means, np.log1p(len(raw)) / 10).astype(np.float32)


@dataclass
class QualityModel:
    """A network with one hidden layer on standardised features."""

    center: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    output: np.ndarray

    def logits(self, rows: np.ndarray) -> np.ndarray:
        return np.append(np.tanh(self._standard(rows) @ self.hidden), np.ones((len(rows), 1)), axis=1) @ self.output

    def _standard(self, rows: np.ndarray) -> np.ndarray:
        scaled = np.clip((rows - self.center) / self.scale, -8, 8)
        return np.append(scaled, np.ones((len(rows), 1)), axis=1)

    def score(self, texts: pd.Series) -> np.ndarray:
        """Probability of good quality for each text."""
        if not len(texts):
            return np.zeros(0)
        return 1 / (1 + np.exp(-self.logits(np.stack([features(t) for t in texts]))))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, width: int = 16, epochs: int = 60,
        batch: int = 512, rate: float = 0.01) -> QualityModel:
    """Minimise the non-negative unbiased risk with the logistic loss (Adam)."""
    rng = np.random.default_rng(0)
    every = np.concatenate([positive, unlabelled])
    model = QualityModel(every.mean(axis=0), every.std(axis=0) + 1e-3,
                         rng.normal(0, 0.2, (every.shape[1] + 1, width)), np.zeros(width + 1))
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in (model.hidden, model.output)]
    steps = epochs * max(1, len(every) // (2 * batch))
    for step in range(1, steps + 1):
        p = positive[rng.integers(0, len(positive), batch)]
        u = unlabelled[rng.integers(0, len(unlabelled), batch)]
        rows = model._standard(np.concatenate([p, u]))
        inner = np.append(np.tanh(rows @ model.hidden), np.ones((2 * batch, 1)), axis=1)
        z = inner @ model.output
        chance = 1 / (1 + np.exp(-z))
        as_bad = np.logaddexp(0, z)  # loss of calling a row bad
        negative_risk = as_bad[batch:].mean() - prior * as_bad[:batch].mean()
        slope = np.concatenate([-prior * chance[:batch], chance[batch:]])
        if negative_risk >= 0:
            slope[:batch] += prior * (chance[:batch] - 1)
        else:
            slope = -slope
        slope /= batch
        back = np.outer(slope, model.output[:-1]) * (1 - inner[:, :-1] ** 2)
        gradients = (rows.T @ back + 1e-4 * model.hidden, inner.T @ slope + 1e-4 * model.output)
        pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for weights, gradient, (mean, square) in zip((model.hidden, model.output), gradients, moments, strict=True):
            mean += 0.1 * (gradient - mean)
            square += 0.001 * (gradient**2 - square)
            weights -= pace * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return model


def held_out(doc_id: Column) -> Column:
    """One document in five, by its id: labels of these are never learned from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def _feature_rows(docs: DataFrame) -> np.ndarray:
    """Features of a bounded sample, as an array on the driver."""
    bound_text_batches()

    @F.pandas_udf("array<float>")
    def describe(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t) for t in texts], dtype=object)

    rows = docs.select(describe("text").alias("x")).toPandas()["x"]
    return np.stack(rows.to_list()).astype(float) if len(rows) else np.zeros((0, N_FEATURES))


def train_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> QualityModel | None:
    """Fit on at most about ``max_rows`` trusted positives and as many unlabelled texts.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad).  Trusted
    positives are the documents marked good and never bad; the class prior is
    the share of good ones among all labelled.  Held-out documents are left
    out of both.  Returns None where there is no positive to learn from.
    """
    known = labels.where("doc_id is not null and quality is not null").where(~held_out(F.col("doc_id")))
    known = known.groupBy("doc_id").agg(F.min("quality").alias("good"))
    prior = known.agg(F.avg("good")).first()[0]
    trusted = hash_sample(known.where("good = 1"), max_rows, "doc_id", 1).select("doc_id")
    texts = docs.select("doc_id", "text")
    positive = _feature_rows(texts.join(F.broadcast(trusted), "doc_id", "left_semi"))
    if not len(positive):
        return None
    return fit(positive, _feature_rows(hash_sample(texts.where(~held_out(F.col("doc_id"))), max_rows, "doc_id", 2)), prior)


def quality_column(text: Column, model: QualityModel | None) -> Column:
    """Score from 0 to 1; without a model every text scores 1."""
    if model is None:
        return F.lit(1.0)
    bound_text_batches()

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.score(texts))

    return score(text)


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of every row of ``docs``.

    Null texts score as empty ones.  Repeated rows and null ids keep their own
    rows; columns other than ``doc_id`` and ``text`` are ignored.
    """
    model = train_quality_model(docs, labels)
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_column(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def score_quality_query(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents, learned from the labelled ones."""
    return score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))

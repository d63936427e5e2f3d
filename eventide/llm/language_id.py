"""Language identification: averaged hashed subword embeddings with a linear softmax.

A text is the mean of the embeddings of its 4-byte subwords (ASCII lower case; one starts at every
byte); a linear layer and a softmax turn the mean into one probability per language. Embeddings and
layer are trained together by stochastic gradient descent on a bounded sample. Part of the sample is
held back to calibrate the probabilities (one temperature) and the score below which a text is
rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.llm.features import bounded_sample, mean_weight, training_rows
from eventide.llm.texts import LOWER, Chunk, annotate, chunks

BITS = 16
UNKNOWN = "und"
_LEFT = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint64)


def _subwords(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of the subword at every byte; the last ones of a text are shorter."""
    size = len(chunk.data) - 8
    value = np.ndarray(size, "<u4", chunk.data, strides=(1,)).astype(np.uint64)
    for left in (1, 2, 3):
        at = chunk.offsets[1:] - left
        at = at[at >= chunk.offsets[:-1]]
        value[at] &= _LEFT[left]
    return ((value * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS)).astype(np.int32), chunk.offsets


@dataclass
class LanguageModel:
    """``weights``: for each language and subword bucket, its embedding times the linear layer."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    least_score: float = 0.0

    def probabilities(self, logits: np.ndarray) -> np.ndarray:
        """Rows of logits to rows of calibrated probabilities."""
        scaled = (logits - logits.max(axis=1, keepdims=True)) / self.temperature
        e = np.exp(scaled)
        return e / e.sum(axis=1, keepdims=True)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max())
    return e / e.sum()


def fit(labelled: DataFrame, sample_rows: int = 4000, dimensions: int = 16, epochs: int = 5,
        learning_rate: float = 2.0, seed: int = 0) -> LanguageModel:
    """Train on at most about ``sample_rows`` rows of ``labelled`` (doc_id, text, lang).

    Null languages are left out. Without any labelled row the model knows no language and every
    text is unknown.
    """
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    rows = training_rows(bounded_sample(known, "doc_id", sample_rows), "lang", LOWER, _subwords)
    languages = sorted({r[0] for r in rows})
    if not languages:
        return LanguageModel([], np.zeros((0, 1 << BITS), np.float32), np.zeros(0))
    rng = np.random.default_rng(seed)
    rows = [rows[i] for i in rng.permutation(len(rows))]
    held = rows[:len(rows) // 5]
    train = rows[len(held):]
    embedding = rng.normal(0, 0.1, (1 << BITS, dimensions)).astype(np.float32)
    layer = rng.normal(0, 0.1, (dimensions, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    place = {name: i for i, name in enumerate(languages)}
    for epoch in range(epochs):
        rate = learning_rate * (1 - epoch / epochs)
        for i in rng.permutation(len(train)):
            lang, buckets, shares = train[i]
            hidden = shares @ embedding[buckets]
            error = _softmax(hidden @ layer + bias)
            error[place[lang]] -= 1
            back = layer @ error
            layer -= rate * 0.1 * np.outer(hidden, error)
            bias -= rate * 0.01 * error
            embedding[buckets] -= rate * shares[:, None] * back / np.sqrt((shares ** 2).sum())
    model = LanguageModel(languages, np.ascontiguousarray((embedding @ layer).T), bias)
    return _calibrate(model, held, place)


def _calibrate(model: LanguageModel, held: list[tuple], place: dict[str, int]) -> LanguageModel:
    """Choose the temperature of least log loss, and the score that 99.9 % of right answers reach."""
    if not held:
        return model
    logits = np.stack([model.weights[:, b] @ s + model.bias for _, b, s in held]).astype(np.float64)
    truth = np.array([place[r[0]] for r in held])

    def loss(temperature: float) -> float:
        model.temperature = temperature
        return -np.log(model.probabilities(logits)[np.arange(len(truth)), truth] + 1e-12).mean()

    model.temperature = float(min(np.geomspace(0.1, 10, 41), key=loss))
    found = model.probabilities(logits)
    right = found.max(axis=1)[found.argmax(axis=1) == truth]
    model.least_score = float(np.quantile(right, 0.001)) if len(right) else 0.0
    return model


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``accepted``; same-named columns are replaced.

    A text that is null or has no letter is ``und`` with score 0 and is not accepted. Any other text
    gets the likeliest language, accepted if its score reaches the calibrated one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def describe(column: pa.Array) -> list[pa.Array]:
        m = shared.value
        best, scores = [], []
        for chunk in chunks(column, LOWER):
            if m.languages:
                buckets, bounds = _subwords(chunk)
                found = m.probabilities(np.stack(
                    [mean_weight(w, buckets, bounds) for w in m.weights], axis=1) + m.bias)
                best.append(found.argmax(axis=1))
                scores.append(found.max(axis=1))
            else:
                best.append(np.zeros(chunk.high - chunk.low, np.int64))
                scores.append(np.zeros(chunk.high - chunk.low))
        names = np.array(m.languages or [UNKNOWN], object)
        return [pa.array(names[np.concatenate(best)], pa.string()), pa.array(np.concatenate(scores))]

    found = annotate(docs, "text", describe, [
        T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) & (F.col("lang_pred") != UNKNOWN)
    return found.withColumns({
        "lang_pred": F.when(letters, F.col("lang_pred")).otherwise(UNKNOWN),
        "score": F.when(letters, F.col("score")).otherwise(0.0),
        "accepted": letters & (F.col("score") >= model.least_score)})

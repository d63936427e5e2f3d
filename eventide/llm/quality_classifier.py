"""Quality classifier: logistic regression on hashed word n-grams.

Features are a text's words, pairs of neighbouring words, and the word shapes (kinds of the first
and the last three characters), hashed into buckets and weighted by their share of the text. Weights
are trained one document at a time by follow-the-regularised-leader updates, which leave most of
them at zero. A score is a sparse dot product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.llm.features import bounded_sample, mean_weight, training_rows
from eventide.llm.texts import AS_IS, Chunk, annotate, chunks, mix

BITS = 20
#: Kinds of bytes: lower case and other scripts a, upper case A, digits 0; punctuation stays itself.
_KIND = AS_IS.copy()
_KIND[97:123], _KIND[128:], _KIND[65:91], _KIND[48:58] = 97, 97, 65, 48


def _ngrams(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Three buckets a word: the word, it with the next one of its text, and its shape."""
    word, doc = chunk.hashes(), chunk.doc
    follows = np.append(doc[1:] == doc[:-1], np.zeros(min(1, len(doc)), bool))
    pair = mix(word * np.uint64(3) + np.where(follows, np.roll(word, -1), np.uint64(1)))
    kind = _KIND[chunk.data].astype(np.uint64)
    shape = kind[chunk.start]
    for back in (1, 2, 3):
        shape = shape * np.uint64(257) + kind[np.maximum(chunk.end - back, chunk.start)]
    keys = np.stack([word, pair, mix(shape)], axis=1).reshape(-1)
    return (keys >> np.uint64(64 - BITS)).astype(np.int32), 3 * chunk.first


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float


def fit(labelled: DataFrame, sample_rows: int = 8000, epochs: int = 3, alpha: float = 1.0,
        beta: float = 0.1, l1: float = 0.001, l2: float = 0.0, seed: int = 0) -> QualityModel:
    """Train on at most about ``sample_rows`` rows of ``labelled`` (doc_id, text, label 0 or 1).

    Null labels and texts without words are left out. Without any row every score is one half.
    """
    rows = training_rows(bounded_sample(labelled.where("label is not null"), "doc_id", sample_rows), "label", AS_IS, _ngrams)
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)
    bias_z = bias_n = 0.0

    def weight(z, n):
        return np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2), 0.0)

    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            label, at, share = rows[i]
            x = share.astype(np.float64)
            w, b = weight(z[at], n[at]), float(weight(bias_z, bias_n))
            error = 1 / (1 + np.exp(-np.clip(SCALE * (x @ w) + b, -30, 30))) - label
            g = SCALE * error * x
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
            bias_z += error - (np.sqrt(bias_n + error * error) - np.sqrt(bias_n)) / alpha * b
            bias_n += error * error
    return QualityModel(weight(z, n).astype(np.float32), float(weight(bias_z, bias_n)))


#: Shares of a text's n-grams are small; this brings sums of their weights to the range of the bias.
SCALE = 10.0


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``score``, the probability of label 1; a same-named column is replaced.

    Null and empty texts have no n-grams; their score is that of the bias alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def describe(column: pa.Array) -> list[pa.Array]:
        m = shared.value
        found = [SCALE * mean_weight(m.weights, *_ngrams(chunk)) + m.bias for chunk in chunks(column)]
        return [pa.array(1 / (1 + np.exp(-np.clip(np.concatenate(found), -30, 30))))]

    return annotate(docs, "text", describe, [T.StructField("score", T.DoubleType())])

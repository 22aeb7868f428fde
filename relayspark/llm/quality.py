"""Quality classifier by positive-unlabelled learning.

Trusted good documents are the positives; the rest of the corpus is unlabelled
and holds good and bad ones.  With the share of good documents among them (the
class prior), the risk on bad documents follows from the unlabelled risk less the
part good ones add to it.  That difference cannot be negative in truth, so it is
kept from going below zero while fitting (the non-negative unbiased risk).

The model is linear over binned measures of how a text is written: its
characters, its words, how much it repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relayspark.llm.labelled import labelled_texts

# Trusted good documents, and unlabelled ones, that the model learns from at most.
GOOD_ROWS, UNLABELLED_ROWS = 6000, 12000
BINS = 12

_ALL = bytes(range(256))
_UPPER = bytes(range(65, 91))
_DIGITS = b"0123456789"
_LETTERS = _UPPER + _UPPER.lower() + bytes(range(128, 256))
_STOPS = b".,;:'\"-()"
_BLANKS = b" \t\n\r\x0b\x0c"
_OTHER = bytes(c for c in _ALL if c not in _LETTERS + _DIGITS + _STOPS + _BLANKS)


def measures(text: str | None) -> list[float]:
    """How a text is written, each measure independent of its length."""
    data = (text or "").encode()
    words = data.split()
    size, n = max(1, len(data)), max(1, len(words))
    share = lambda chars: (len(data) - len(data.translate(None, chars))) / size
    lines = [x for x in data.split(b"\n") if x]
    # Distinct words among the first and every later stretch of 100 words, so long texts compare with short ones.
    fresh = [len(set(words[a : a + 100])) / len(words[a : a + 100]) for a in range(0, len(words), 100)]
    return [
        share(_UPPER), share(_DIGITS), share(_STOPS), share(_OTHER), share(b"|"), share(b"!"), share(_BLANKS),
        sum(map(eq, words, words[1:])) / n, min(fresh, default=1.0), float(np.mean(fresh)) if fresh else 1.0,
        (size - len(words)) / n, len(set(lines)) / max(1, len(lines)), float(len(words) == 0),
    ]


@dataclass
class QualityModel:
    edges: np.ndarray  # measures x inner bin borders
    weights: np.ndarray  # measures x bins
    bias: float

    def scores(self, values: np.ndarray) -> np.ndarray:
        total = np.full(len(values), self.bias)
        for k, edges in enumerate(self.edges):
            total += self.weights[k][np.searchsorted(edges, values[:, k], side="right")]
        return 1 / (1 + np.exp(-np.clip(total, -50, 50)))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def train(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 800, rate: float = 0.2) -> QualityModel:
    """Minimise the non-negative unbiased risk of measures of good and of unlabelled texts.

    Without good or unlabelled texts every score is one half.
    """
    width = len(measures(""))
    if not len(good) or not len(unlabelled):
        return QualityModel(np.zeros((width, BINS - 1)), np.zeros((width, BINS)), 0.0)
    # Borders at the good texts' quantiles, with the outer ones close to their ends: bad texts lie outside.
    marks = np.concatenate([[0.0005, 0.005], np.linspace(0.05, 0.95, BINS - 5), [0.995, 0.9995]])
    edges = np.quantile(good, marks, axis=0).T
    # A hair outwards: a value that nearly all good texts share is not in a bin with those beyond it.
    edges[:, 0] -= 1e-6
    edges[:, -1] += 1e-6

    def binned(values: np.ndarray) -> np.ndarray:
        out = np.zeros((len(values), width * BINS), np.float32)
        for k in range(width):
            out[np.arange(len(values)), k * BINS + np.searchsorted(edges[k], values[:, k], side="right")] = 1
        return out

    p, u = binned(good), binned(unlabelled)
    weights, bias = np.zeros(width * BINS), 0.0
    first, second = np.zeros(width * BINS + 1), np.zeros(width * BINS + 1)
    for step in range(1, steps + 1):
        at_p, at_u = _sigmoid(p @ weights + bias), _sigmoid(u @ weights + bias)
        # Logistic loss as bad: -log(1 - s).
        bad_risk = -np.log(1 - at_u + 1e-12).mean() + prior * np.log(1 - at_p + 1e-12).mean()
        as_bad = np.append(at_u @ u / len(u) - prior * (at_p @ p) / len(p), at_u.mean() - prior * at_p.mean())
        as_good = prior * np.append((at_p - 1) @ p / len(p), (at_p - 1).mean())
        slope = as_good + as_bad if bad_risk >= 0 else -as_bad
        slope[:-1] += 1e-4 * weights
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        move = rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return QualityModel(edges, weights.reshape(width, BINS), float(bias))


def estimate_prior(good: np.ndarray, unlabelled: np.ndarray, start: float = 0.5) -> float:
    """Share of good texts among the unlabelled ones, from measures of both and no bad labels.

    A model of half the texts ranks the other half. Above any score, the unlabelled texts hold at least the
    good texts' share times the prior, and no more where bad texts do not reach. So the prior is the
    least ratio of the two shares; each is taken with its sampling error, so that a few top texts do not decide.
    """
    if min(len(good), len(unlabelled)) < 4:
        return start
    model = train(good[::2], unlabelled[::2], start)
    at_good, at_rest = np.sort(model.scores(good[1::2])), np.sort(model.scores(unlabelled[1::2]))
    above = lambda scores: 1 - np.searchsorted(scores, at_good, side="left") / len(scores)
    p, u = above(at_good), above(at_rest)
    error = np.sqrt(np.log(20) / 2) * (len(at_good) ** -0.5 + len(at_rest) ** -0.5)
    best = int(np.argmin((u + error) / p))
    return float(np.clip(u[best] / p[best], 0.01, 0.99))


def _measured(texts: DataFrame) -> np.ndarray:
    """Measures of a bounded sample, taken where the texts are: only the numbers come to the driver."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "measures": [measures(t) for t in batch["text"]]})

    found = texts.mapInPandas(run, "doc_id bigint, measures array<double>").toPandas()
    rows = sorted(zip(found["doc_id"], map(tuple, found["measures"])))
    return np.array([m for _, m in rows]).reshape(len(rows), len(measures("")))


def fit_quality(docs: DataFrame, labels: DataFrame, good_rows: int = GOOD_ROWS,
                unlabelled_rows: int = UNLABELLED_ROWS) -> QualityModel:
    """Train on trusted good documents of ``labels`` and unlabelled documents of ``docs``.

    The class prior is estimated from the same two samples; bad labels are not used.
    """
    good = labelled_texts(docs, labels, "quality", 1, good_rows)
    # The hash decides which rows, so the sample is spread over the whole corpus and reruns agree.
    chosen = (docs.select("doc_id").filter("doc_id is not null").distinct()
              .orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id").limit(unlabelled_rows))
    rest = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    trusted, unlabelled = _measured(good), _measured(rest)
    return train(trusted, unlabelled, estimate_prior(trusted, unlabelled))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """All columns of ``docs`` and ``quality_score``, the probability that a row's whole text is good.

    A null text scores as an empty one; each row is scored by itself; an empty
    table gives no rows.  An existing column of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def quality(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            values = np.array([measures(t) for t in batch]).reshape(len(batch), len(measures("")))
            yield pd.Series(shared.value.scores(values))

    return docs.withColumn("quality_score", quality("text"))

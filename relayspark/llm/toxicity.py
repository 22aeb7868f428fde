"""Toxicity: subword-bag embeddings averaged into a linear softmax.

A word is the average of the embeddings of its character n-grams, so an unseen
misspelling or inflection shares most of its vector with the words it came from.
A passage is the average of its words, and a linear softmax turns it into the
probability that it is toxic.  One remark makes a document toxic however long it
is, so the document's score is that of its worst passage.

Embeddings and softmax are trained together in numpy on a bounded sample of
labelled documents.  A label says nothing about where the remark is: training
first sees whole documents, then the passage the model finds worst in each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relayspark.llm.labelled import fold, labelled_texts

# Documents of each label that the model learns from at most.
TOXIC_ROWS, CLEAN_ROWS = 1500, 2500
BUCKETS, WIDTH = 1 << 17, 8
GRAMS = (3, 4, 5)
# Words in a passage.
PASSAGE = 4
# Words of a document that the first training steps look at together.
SAMPLED = 150
# Words whose scores a worker remembers before it starts over, and words whose n-grams are found at once.
REMEMBERED, AT_ONCE = 1 << 17, 1 << 14

_SEPARATORS = bytes(c if chr(c).isalnum() and c < 128 or c > 127 else 32 for c in range(256)).lower()


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words: runs of letters, digits and non-ASCII characters."""
    return (text or "").encode().translate(_SEPARATORS).split()


def subwords(words: list[bytes], buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all character n-grams of the words, each in word-boundary marks, and where each word starts."""
    if len(words) > AT_ONCE:
        parts = [subwords(words[a : a + AT_ONCE], buckets) for a in range(0, len(words), AT_ONCE)]
        before = np.cumsum([0, *(len(ids) for ids, _ in parts)])
        return np.concatenate([ids for ids, _ in parts]), np.concatenate([s + b for (_, s), b in zip(parts, before)])
    text = "".join(f"<{w.decode('utf-8', 'replace')}>" for w in words)
    chars = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    word = np.cumsum(chars == ord("<")) - 1
    ids, of = [], []
    for n in GRAMS:
        if len(chars) < n:
            break
        total = np.full(len(chars) - n + 1, n, np.uint64)
        for k in range(n):
            total = (total ^ chars[k : len(chars) - n + 1 + k]) * np.uint64(0x100000001B3)
        inside = word[: len(total)] == word[n - 1 :]
        total ^= total >> np.uint64(29)
        ids.append((total[inside] % np.uint64(buckets)).astype(np.int64))
        of.append(word[: len(total)][inside])
    ids, of = np.concatenate(ids), np.concatenate(of)
    order = np.argsort(of, kind="stable")
    return ids[order], np.searchsorted(of[order], np.arange(len(words)))


@dataclass
class ToxicModel:
    """``grams`` holds embedding times softmax direction per n-gram bucket: all that scoring needs."""

    grams: np.ndarray
    bias: float
    known: dict[bytes, float] = field(default_factory=dict)

    def learn(self, docs: list[list[bytes]]) -> None:
        """Score the words of ``docs`` that are new."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list(set().union(*docs) - self.known.keys())
        if new:
            ids, starts = subwords(new, len(self.grams))
            self.known.update(zip(new, (np.add.reduceat(self.grams[ids], starts) / np.diff(starts, append=len(ids))).tolist()))

    def scores(self, texts: list[str | None]) -> list[float]:
        """Probability that the worst passage of each text is toxic; a text without words counts as harmless ones."""
        docs = [words_of(t) for t in texts]
        self.learn(docs)
        worst = [passage_means(np.fromiter(map(self.known.__getitem__, d), np.float64, len(d))).max() if d else 0.0 for d in docs]
        return (1 / (1 + np.exp(-np.clip(np.array(worst) + self.bias, -50, 50)))).tolist()


def passage_means(scores: np.ndarray, passage: int = PASSAGE) -> np.ndarray:
    """Mean of each passage of neighbouring words; a shorter text is one passage."""
    if len(scores) <= passage:
        return scores.mean(keepdims=True) if len(scores) else scores
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    return (sums[passage:] - sums[:-passage]) / passage


def train(texts: list[str], toxic: np.ndarray, epochs: int = 20, whole: int = 4, rate: float = 0.3, seed: int = 1,
          buckets: int = BUCKETS) -> ToxicModel:
    """Fit embeddings and softmax by stochastic gradient steps with per-weight rates (Adagrad).

    Without examples of both labels every text scores below one half.
    """
    toxic = np.asarray(toxic, bool)
    if not toxic.any() or toxic.all():
        return ToxicModel(np.zeros(buckets, np.float32), -5.0 if not toxic.any() else 5.0)
    random = np.random.default_rng(seed)
    place: dict[bytes, int] = {}
    docs = [np.fromiter((place.setdefault(w, len(place)) for w in words_of(t)), np.int32) for t in texts]
    words = list(place)
    ids, starts = subwords(words, buckets)
    counts = np.diff(starts, append=len(ids))
    vectors = random.normal(0, 0.1, (buckets, WIDTH)).astype(np.float32)
    softmax, bias = random.normal(0, 0.1, WIDTH).astype(np.float32), 0.0
    vector_sum, softmax_sum, bias_sum = np.full(buckets, 1e-6, np.float32), np.full(WIDTH, 1e-6, np.float32), 1e-6
    weight = np.where(toxic, 0.5 / toxic.mean(), 0.5 / (1 - toxic.mean()))
    for epoch in range(epochs):
        scores = np.add.reduceat((vectors @ softmax)[ids], starts) / counts
        order = random.permutation(len(docs))
        for a in range(0, len(order), 256):
            rows = [i for i in order[a : a + 256] if len(docs[i])]
            if not rows:
                continue
            picked = []
            for i in rows:
                if epoch < whole:
                    picked.append(docs[i] if len(docs[i]) <= SAMPLED else random.choice(docs[i], SAMPLED))
                else:
                    at = int(np.argmax(passage_means(scores[docs[i]])))
                    picked.append(docs[i][at : at + PASSAGE])
            flat = np.concatenate(picked)
            of = np.repeat(np.arange(len(rows)), [len(p) for p in picked])
            share = 1.0 / np.array([len(p) for p in picked])[of] / counts[flat]
            grams = np.concatenate([ids[s : s + n] for s, n in zip(starts[flat], counts[flat])])
            gram_of, gram_share = np.repeat(of, counts[flat]), np.repeat(share, counts[flat]).astype(np.float32)
            means = np.stack([np.bincount(gram_of, gram_share * vectors[grams, k], len(rows)) for k in range(WIDTH)], 1)
            error = (1 / (1 + np.exp(-np.clip(means @ softmax + bias, -30, 30))) - toxic[rows]) * weight[rows]
            touched, inverse = np.unique(grams, return_inverse=True)
            pull = np.bincount(inverse, gram_share * error[gram_of], len(touched)).astype(np.float32)
            slope, bias_slope = error @ means, float(error.sum())
            vector_sum[touched] += pull**2 * float(softmax @ softmax)
            softmax_sum += slope**2
            bias_sum += bias_slope**2
            vectors[touched] -= rate * (pull / np.sqrt(vector_sum[touched]))[:, None] * softmax / (np.linalg.norm(softmax) + 1e-6)
            softmax -= (rate * 0.1 * slope / np.sqrt(softmax_sum)).astype(np.float32)
            bias -= rate * bias_slope / np.sqrt(bias_sum)
    return ToxicModel((vectors @ softmax).astype(np.float32), float(bias))


def fit_toxicity(docs: DataFrame, labels: DataFrame, toxic_rows: int = TOXIC_ROWS,
                 clean_rows: int = CLEAN_ROWS) -> ToxicModel:
    """Train on up to ``toxic_rows`` and ``clean_rows`` labelled documents."""
    found = [labelled_texts(docs, labels, "toxic", value, most).toPandas().sort_values(["doc_id", "text"])
             for value, most in ((1, toxic_rows), (0, clean_rows))]
    both = pd.concat(found, ignore_index=True)
    return train(list(both["text"]), np.repeat([True, False], [len(f) for f in found]))


def score_toxicity(docs: DataFrame, model: ToxicModel, name: str = "toxicity") -> DataFrame:
    """All columns of ``docs`` and column ``name``, the probability that a row's whole text is toxic.

    Null and empty texts score as text without any remark; each row is scored by
    itself; an empty table gives no rows.  An existing column of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.grams, model.bias))
    held: list[ToxicModel] = []

    @F.pandas_udf("double")
    def toxicity(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        if not held:
            held.append(ToxicModel(*shared.value))
        for batch in texts:
            texts = batch.tolist()
            yield pd.Series([s for a in range(0, len(texts), 256) for s in held[0].scores(texts[a : a + 256])], dtype="float64")

    return docs.withColumn(name, toxicity("text"))


def held_out(folds: int = 5) -> object:
    """Rows whose labels the toxicity model never sees."""
    return fold(folds) == 0

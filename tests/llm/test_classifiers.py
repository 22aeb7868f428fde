"""Toxicity and quality: held-out accuracy on made-up texts, and odd rows.

The insults and junk are invented for the test.
"""

import random

import numpy as np

from relayspark.llm import quality, toxicity
from rows import frame, odd_texts

SYLLABLES = ["ra", "to", "mi", "len", "so", "ka", "du", "ber", "in", "ast"]


def texts(r, count, stems=(), words=(5, 200)):
    out = []
    for _ in range(count):
        w = ["".join(r.choice(SYLLABLES) for _ in range(r.randint(1, 4))) for _ in range(r.randint(*words))]
        if stems:
            w.insert(r.randrange(len(w)), r.choice(stems) + r.choice(SYLLABLES) + r.choice(["", *SYLLABLES]))
        out.append(" ".join(w))
    return out


def test_toxic_remarks_are_found_by_their_stems(spark):
    r = random.Random(1)
    stems = ["grumf", "zwock", "pleff"]
    train = texts(r, 400, stems) + texts(r, 600)
    model = toxicity.train(train, np.arange(1000) < 400)
    held = texts(r, 100, stems) + texts(r, 200)
    scored = {x["doc_id"]: x["toxicity"] for x in toxicity.score_toxicity(frame(spark, held), model).collect()}
    right = sum((scored[i] >= 0.5) == (i < 100) for i in range(300))
    assert right >= 285


def test_toxicity_of_odd_rows(spark):
    r = random.Random(2)
    labels = spark.createDataFrame([(i, None, int(i < 60)) for i in range(200)] + [(300, 1, None), (None, 1, 1), (5, 0, 0)],
                                   "doc_id bigint, quality int, toxic int")
    docs = frame(spark, texts(r, 60, ["grumf"]) + texts(r, 140) + odd_texts())
    model = toxicity.fit_toxicity(docs, labels)
    rows = toxicity.score_toxicity(docs, model)
    assert rows.columns == [*docs.columns, "toxicity"]
    scores = {x["doc_id"]: x["toxicity"] for x in rows.collect()}
    assert all(0 <= s <= 1 for s in scores.values())
    assert all(scores[200 + i] < 0.5 for i, t in enumerate(odd_texts()) if not (t or "").strip())
    none = toxicity.fit_toxicity(docs.limit(0), labels.limit(0))
    assert toxicity.score_toxicity(docs, none).filter("toxicity >= 0.5").count() == 0
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0


def junk(r, text):
    words = text.split()
    kind = r.randrange(3)
    return " ".join(w + "$$" for w in words) if kind == 0 else text.upper() + "!!" if kind == 1 else " ".join(
        w for w in words for _ in range(8))


def test_quality_from_good_and_unlabelled_texts():
    r = random.Random(3)
    table = lambda many: np.array([quality.measures(t) for t in many])
    good = table(texts(r, 500))
    rest = texts(r, 800) + [junk(r, t) for t in texts(r, 200, words=(20, 200))]
    model = quality.train(good, table(rest), 0.8)
    clean, bad = texts(r, 200), [junk(r, t) for t in texts(r, 200, words=(20, 200))]
    assert (model.scores(table(clean)) >= 0.5).mean() >= 0.97
    assert (model.scores(table(bad)) < 0.5).mean() >= 0.95


def test_prior_follows_the_unlabelled_texts():
    """Good and bad texts are told apart without bad labels, whatever their mix."""
    r = random.Random(4)
    table = lambda many: np.array([quality.measures(t) for t in many])
    good = table(texts(r, 1500, words=(20, 200)))
    for bad in (200, 1000):
        mixed = texts(r, 2000 - bad, words=(20, 200)) + [junk(r, t) for t in texts(r, bad, words=(20, 200))]
        r.shuffle(mixed)
        assert abs(quality.estimate_prior(good, table(mixed)) - (1 - bad / 2000)) < 0.08
    assert quality.estimate_prior(good[:0], good) == 0.5


def test_quality_of_odd_rows(spark):
    docs = frame(spark, odd_texts())
    labels = spark.createDataFrame([(i, i % 2 if i % 5 else None, 0) for i in range(18)], "doc_id bigint, quality int, toxic int")
    model = quality.fit_quality(docs, labels)
    assert quality.score_quality(docs, model).filter("quality_score between 0 and 1").count() == len(odd_texts())
    assert quality.score_quality(docs.limit(0), quality.fit_quality(docs.limit(0), labels.limit(0))).count() == 0

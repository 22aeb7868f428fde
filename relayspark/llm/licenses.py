"""Find licence notices with a positional index of their rarest words.

Each notice is a template: words in order, with a key phrase that must be there.
The index keeps, for the rarest words of every key phrase by inverse document
frequency over the corpus, where they stand in the phrase.  A file looks up the words
it holds of that index; each occurrence proposes a place where a key phrase would
start, and only places that all its rare words agree on are compared.  Around each phrase
that does stand there, every place where its notice can start is weighed by the words
that agree, so no notice depends on how common its words are in the corpus to be found.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Phrases that settle a label by themselves.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Short notices as projects print them: label, notice, key phrases of which one must stand in the notice.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
            " documentation files the software to deal in the software without restriction",
     ["permission is hereby granted free of charge"]),
    ("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except in"
                 " compliance with the license", ["apache license version 2"]),
    ("gpl-3", "this work is licensed under the gnu general public license version 3",
     ["gnu general public license version 3", "gnu general public license v3"]),
    # The key phrase names the licence in full, as the lesser and Affero licences have the same header.
    ("gpl-3", "this program is free software you can redistribute it and or modify it under the terms of the gnu general"
              " public license as published by the free software foundation either version 3 of the license",
     ["gnu general public license as published by the free software foundation either version 3 of the license"]),
    ("gpl-2", "this program is free software you can redistribute it and or modify it under the terms of the gnu general"
              " public license as published by the free software foundation either version 2 of the license",
     ["either version 2 of the license"]),
    ("lgpl", "licensed under the gnu lesser general public license", ["gnu lesser general public license"]),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that"
            " the following conditions are met", ["redistribution and use in source and binary forms"]),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0",
     ["mozilla public license v 2", "mozilla public license version 2"]),
    ("cc-by-nc", "licensed under cc by nc 4 0", ["cc by nc"]),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license",
     ["creative commons attribution noncommercial"]),
    ("cc-by-sa", "licensed under cc by sa 4 0", ["cc by sa"]),
    ("proprietary", "all rights reserved", ["all rights reserved"]),
]
# Least share of a notice's words, weighted by rarity, that must agree.
LEAST_SHARE = 0.5
# Words of a key phrase that the index holds, the rarest first, and notices that a table may give at most.
RARE_WORDS, MOST_NOTICES = 3, 20_000

Template = tuple[str, tuple[bytes, ...], list[tuple[bytes, ...]], bool]

# Everything below "0", between "9" and "a" (capitals lower-cased) and above "z" in ASCII separates words.
_WORD_BYTES = bytes(c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in bytes(range(256)).lower())


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words: ASCII letters and digits, and all other characters beyond ASCII."""
    return (text or "").encode().translate(_WORD_BYTES).split()


def templates(notices: DataFrame | None = None) -> list[Template]:
    """Label, words, key phrases, and whether the words are a phrase that must stand whole.

    ``notices`` (``label``, ``notice`` and the array ``key_phrases``) replaces the notices given here; a row
    without a label, words or key phrases is left out.
    """
    given = NOTICES
    if notices is not None:
        given = notices.select("label", "notice", "key_phrases").limit(MOST_NOTICES + 1).collect()
        if len(given) > MOST_NOTICES:
            raise ValueError(f"more than {MOST_NOTICES} notices: scan with one part of them after another")
    split = lambda text: tuple(words_of(text))
    found = [(label, split(phrase), [split(phrase)], True) for phrase, label in PHRASES.items()]
    for label, notice, phrases in given:
        keys = [split(k) for k in phrases or [] if split(k)]
        if label and keys and split(notice):
            found.append((label, split(notice), keys, False))
    return found


def document_frequencies(docs: DataFrame, known: list[Template]) -> tuple[dict[bytes, int], int]:
    """In how many documents each template word occurs, over all rows, and the number of rows."""
    vocabulary = {w for _, words, keys, _ in known for phrase in (words, *keys) for w in phrase}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(vocabulary.intersection(words_of(text)))
            counts[b""] += len(batch)
        if counts:
            yield pd.DataFrame({"word": [w.decode() for w in counts], "n": list(counts.values())})

    # One row per template word.
    found = docs.select("text").mapInPandas(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n")).collect()
    counts = {r["word"].encode(): r["n"] for r in found}
    return counts, counts.pop(b"", 0)


class NoticeIndex:
    """Key phrases by their rarest word, each with its template and the places of its rare words, the rarest first."""

    def __init__(self, known: list[Template], frequencies: dict[bytes, int], documents: int):
        self.templates = known
        # A word that every document holds still weighs something.
        idf = lambda w: math.log(1 + (documents + 1) / (frequencies.get(w, 0) + 1))
        self.idf = {w: idf(w) for _, words, _, _ in self.templates for w in words}
        self.postings: dict[bytes, list[tuple[int, tuple[bytes, ...], list[int]]]] = defaultdict(list)
        self.places: list[dict[bytes, list[int]]] = []
        for t, (_, words, keys, _) in enumerate(self.templates):
            for key in keys:
                rare = sorted(range(len(key)), key=lambda k: (-idf(key[k]), key[k], k))[:RARE_WORDS]
                self.postings[key[rare[0]]].append((t, key, rare))
            self.places.append({w: [k for k, other in enumerate(words) if other == w] for w in words})
        self.postings = dict(self.postings)

    def find(self, words: list[bytes]) -> tuple[list[int], list[str], list[str], float]:
        """Starts of base phrases, their labels, all labels, and the best notice's share of weighted words."""
        starts, base, labels, best = [], set(), set(), 0.0
        held = set(words)
        found = [p for word in self.postings.keys() & held for p in self.postings[word] if all(p[1][k] in held for k in p[2])]
        if not found:
            return [], [], [], best
        places: dict[bytes, set[int]] = {key[k]: set() for _, key, rare in found for k in rare}
        for at, word in enumerate(words):
            if word in places:
                places[word].add(at)
        for template, key, (first, *others) in found:
            # Where the phrase would start by its rarest word, if the other rare words stand where they should.
            for start in (at - first for at in places[key[first]]):
                if start < 0 or any(start + k not in places[key[k]] for k in others) or tuple(words[start : start + len(key)]) != key:
                    continue
                label, _, _, whole = self.templates[template]
                if whole:
                    starts.append(start)
                    base.add(label)
                share = 1.0 if whole else self._share(template, words, start, start + len(key))
                if share >= LEAST_SHARE:
                    labels.add(label)
                    best = max(best, share)
        return sorted(starts), sorted(base), sorted(labels), best

    def _share(self, template: int, words: list[bytes], start: int, end: int) -> float:
        """Largest share of a notice's weighted words that agree, over all its places around words start to end."""
        notice, places = self.templates[template][1], self.places[template]
        first = end - len(notice)
        agreed: Counter = Counter()
        for at in range(max(0, first), min(len(words), start + len(notice))):
            for place in places.get(words[at], ()):
                if first <= at - place <= start:
                    agreed[at - place] += self.idf[words[at]]
        return min(1.0, max(agreed.values(), default=0.0) / sum(map(self.idf.get, notice)))


def scan_licenses(docs: DataFrame, notices: DataFrame | None = None) -> DataFrame:
    """Licence labels of every row's whole text.

    Returns ``doc_id``, ``n_words``, ``starts`` (word places of the base
    phrases), ``base_labels`` and ``labels`` (sorted arrays) and ``score``: the
    share of the best notice's words, weighted by rarity, that the text holds.

    ``notices`` optionally gives the notices to look for, see :func:`templates`.

    A null or empty text has no words and no labels; rows that repeat a doc_id
    are scanned one by one; an empty table gives no rows.
    """
    known = templates(notices)
    index = NoticeIndex(known, *document_frequencies(docs, known))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = words_of(text)
                rows.append((len(words), *index.find(words)))
            found = pd.DataFrame(rows, columns=["n_words", "starts", "base_labels", "labels", "score"])
            found.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield found

    return docs.select("doc_id", "text").mapInPandas(
        run, "doc_id bigint, n_words bigint, starts array<bigint>, base_labels array<string>, labels array<string>,"
             " score double")

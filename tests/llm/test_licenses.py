"""Licence scan: base phrases against a plain search, and notices with changes."""

import re

from relayspark.llm import licenses
from rows import frame, odd_texts


def plain(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    hits = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words))
            if words[i:i + len(phrase.split())] == phrase.split()]
    return len(words), sorted(i for i, _ in hits), sorted({label for _, label in hits})


def test_phrases_match_plain_search(spark):
    texts = odd_texts() + [
        "Released under the MIT License.", "under the MIT license, under the mit-license" * 3, "CC BY-NC 4.0", "cc by nc" * 2,
        "Apache License, Version 2.0 and CC BY-NC", "the mit license", "ünder the mit license", "under the MIT\x7fLicense",
        "license version 2 apache license version 2", "under the Kmit license", "cc by", "nc cc by nc cc by nc"]
    found = licenses.scan_licenses(frame(spark, texts)).collect()
    assert len(found) == len(texts)
    for r in found:
        assert (r["n_words"], list(r["starts"]), list(r["base_labels"])) == plain(texts[r["doc_id"]])
        assert set(r["base_labels"]) <= set(r["labels"]) and 0 <= r["score"] <= 1
        assert list(r["labels"]) == sorted(set(r["labels"]))


def test_notices_need_their_key_phrase(spark):
    bsd = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
    gpl = "This work is licensed under the GNU General Public License, version 3."
    texts = [f"// {bsd} following conditions are met:", gpl, gpl.replace("version 3", "whatever"), "a b c " * 50 + bsd,
             "redistribution of binary forms", "the use of source and binary"] + ["plain words"] * 12
    labels = {r["doc_id"]: list(r["labels"]) for r in licenses.scan_licenses(frame(spark, texts)).collect()}
    assert {i: found for i, found in labels.items() if found} == {0: ["bsd"], 1: ["gpl-3"], 3: ["bsd"]}


def test_common_notices_keep_their_label(spark):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
           " documentation files (the \"Software\"), to deal in the Software without restriction")
    cut = mit[: mit.index(" (the")]
    for others in (0, 2, 6, 60):
        texts = [cut, mit, mit, mit] + ["plain words"] * others
        found = {r["doc_id"]: r for r in licenses.scan_licenses(frame(spark, texts)).collect()}
        assert all(list(found[i]["labels"]) == ["mit"] for i in range(4)) and found[1]["score"] > 0.999
        assert licenses.LEAST_SHARE <= found[0]["score"] < 1
        assert not any(found[i]["labels"] for i in range(4, len(texts)))


def test_file_headers_of_the_gnu_licences(spark):
    gpl = ("# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General"
           " Public License as published by\n# the Free Software Foundation, either version 3 of the License, or\n"
           "# (at your option) any later version.")
    texts = [gpl, gpl.replace("version 3", "version 2"), gpl.replace("GNU General", "GNU Lesser General"),
             gpl.replace("GNU General", "GNU Affero General")] + ["plain words"] * 12
    labels = {r["doc_id"]: list(r["labels"]) for r in licenses.scan_licenses(frame(spark, texts)).collect()}
    assert {i: found for i, found in labels.items() if found} == {0: ["gpl-3"], 1: ["gpl-2"], 2: ["lgpl"]}


def test_notices_from_a_table(spark):
    """A caller's notices replace the given ones; incomplete ones are left out."""
    notices = spark.createDataFrame([
        ("beer", "as long as you retain this notice you can do whatever you want with this stuff", ["retain this notice", "with THIS stuff"]),
        ("none", "a notice without key phrases", None), (None, "plain words", ["plain words"]), ("empty", "", ["plain words"])],
        "label string, notice string, key_phrases array<string>")
    texts = ["As long as you retain this notice, you can do whatever you want", "notice this retain", "All rights reserved",
             "under the MIT license", "plain words", None]
    labels = {r["doc_id"]: list(r["labels"]) for r in licenses.scan_licenses(frame(spark, texts), notices).collect()}
    assert labels == {0: ["beer"], 1: [], 2: [], 3: ["mit"], 4: [], 5: []}


def test_empty_table(spark):
    assert licenses.scan_licenses(frame(spark, [])).count() == 0

"""The columns that the corpus jobs derive, against plain Python over the same documents."""

import hashlib
import re
import zlib
from collections import defaultdict

from relayspark.llm import jobs

SECRETS = [
    ("assign", re.compile(r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]"""
                          r"""|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 8),
    ("access", re.compile("(AKIA[A-Z0-9]+)"), 16),
    ("hex", re.compile("([0-9a-f]+)"), 32),
]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}


def test_exact_copies(spark, small):
    docs, groups = texts(spark, small), defaultdict(list)
    for doc_id, text in docs.items():
        groups[text].append(doc_id)
    want = {i: (max(groups[t]), len(groups[t]), i == max(groups[t]), sha(t)) for i, t in docs.items()}
    rows = jobs.exact_copies(spark, small).collect()
    assert len(rows) == len(docs)
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in rows} == want


def test_secret_spans(spark, small):
    want = {}
    for doc_id, text in texts(spark, small).items():
        spans = [(m.start(), k, m.end(), kind) for k, (kind, pattern, least) in enumerate(SECRETS)
                 for m in pattern.finditer(text) if len(m[1]) >= least]
        counts = tuple(sum(s[3] == kind for s in spans) for kind, _, _ in SECRETS)
        want[doc_id] = (*counts, sha(",".join(f"{kind}:{a}:{b}" for a, _, b, kind in sorted(spans))))
    rows = jobs.secret_spans(spark, small).collect()
    assert {r.doc_id: (r.n_assign, r.n_access, r.n_hex, r.base_sha256) for r in rows} == want


def test_quality_decisions(spark, small):
    rows = jobs.document_quality(spark, small).collect()
    assert len(rows) == len(texts(spark, small))
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and r.predicted == int(r.score >= 0.5)

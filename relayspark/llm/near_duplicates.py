"""N-gram Jaccard join with a token-group matrix.

Two documents link when their sets of word shingles have a Jaccard similarity
of at least a threshold.  The join is exact and runs in three steps, each of
which bounds an overlap by a union of tokens before it looks closer:

1. The whole corpus is the first group.  A document can only have a partner if
   enough of its own shingles occur in any other document.  For this each
   document sends the part of its shingles that must hold common ones (those
   with the smallest hashes) to buckets, which count the shared ones.
2. The documents left are sorted by a minimum hash, so that similar ones stand
   together, and neighbours are compared.  A few such rounds with other hashes
   join most similar documents into groups.
3. The matrix of tokens and groups says which of a document's tokens the union of
   any other group holds.  Only groups that can hold enough of them are opened for
   it, and it is compared with all their members, so no link is missed.

Equal shingle sets are one class throughout.  Of two groups the members of the
smaller one visit the larger, large groups are opened in parts, and links are
written as a forest of edges, never as all pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relayspark.llm.common import WORD, flag_ids, free_names, partitions, slices, stored, text_of
from relayspark.llm.components import connected_components

WORDS = 5
PERCENT = 80
# Neighbours, or members of a part of a group, that are compared at once; visitors of one part; rounds of sorting.
GROUP_ROWS = 256
VISITORS = 2048
ROUNDS = 3
# Characters of the documents whose shingles are sent to the buckets together, and bytes hashed at once.
BATCH_CHARS = 1 << 23
STRETCH = 1 << 18

_LOWER = bytes(range(256)).lower()
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASE = 0x9E3779B97F4A7C15 | 1
_U = np.uint64


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, from 0 to STRETCH."""
    up, down = np.full(STRETCH + 1, _BASE, _U), np.full(STRETCH + 1, pow(_BASE, -1, 1 << 64), _U)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def _word_hashes(data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """A polynomial hash of every word; ``edges`` holds where words start and end, by turns.

    The text is summed in stretches, so that only its words, not its bytes, take eight bytes each.
    """
    up, down = _powers()
    sums, back = np.empty(len(edges), _U), np.empty(len(edges), _U)
    total, scale, unscale = np.zeros(1, _U), np.ones(1, _U), np.ones(1, _U)
    for first in range(0, len(data) + 1, STRETCH):
        part = data[first : first + STRETCH]
        until = np.concatenate([np.zeros(1, _U), np.cumsum((part + _U(1)) * up[: len(part)])]) * scale + total
        a, b = np.searchsorted(edges, (first, first + STRETCH))
        inside = edges[a:b] - first
        sums[a:b], back[a:b] = until[inside], down[inside] * unscale
        total, scale, unscale = until[-1:], scale * up[-1:], unscale * down[-1:]
    return _mix((sums[1::2] - sums[::2]) * back[::2])


def shingle_set(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct word shingles, A-Z lower-cased.

    A text with fewer words is one shingle of all its words; one without words is
    the empty set.
    """
    data = np.frombuffer((text or "").encode().translate(_LOWER), np.uint8)
    edges = np.flatnonzero(np.diff(~_SPACE[data], prepend=False, append=False))
    if not len(edges):
        return np.zeros(0, _U)
    hashes = _word_hashes(data, edges)
    size = min(words, len(hashes))
    total = np.full(len(hashes) - size + 1, size, _U)
    for k in range(size):
        total = total * _U(_BASE) + hashes[k : len(hashes) - size + 1 + k]
    return np.unique(_mix(total))


def _least(percent: int, size) -> np.ndarray:
    """Smallest whole number not below ``percent`` of ``size``."""
    return -(-np.asarray(size) * percent // 100)


def _prefix(size: int, percent: int) -> int:
    """Smallest hashes of a set that must hold `_needed` shingles common with any partner."""
    return min(size, int(size - _least(percent, size) + max(1, _least(100 - percent, size))))


def _needed(size, percent: int) -> np.ndarray:
    """Common shingles that the prefixes of a set and any partner share at least."""
    return np.maximum(1, _least(100 - percent, _least(percent, size)))


_PROFILE = "doc_id bigint, size int, content bigint, bucket int, owners binary, counts binary, tokens binary"


def _profiles(buckets: int, words: int, percent: int):
    """One row per document, and per bucket the prefix shingles of each class new to the task."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for batch in slices(batches, BATCH_CHARS):
            sizes, contents, owners, prefixes = [], [], [], []
            for text in batch["text"]:
                shingles = shingle_set(text, words)
                content = int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)
                sizes.append(len(shingles))
                contents.append(content)
                if len(shingles) and content not in seen:
                    seen.add(content)
                    owners.append(content)
                    prefixes.append(shingles[: _prefix(len(shingles), percent)])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "size": sizes, "content": contents, "bucket": -1,
                                "owners": None, "counts": None, "tokens": None})
            if owners:
                yield _postings(np.array(owners), prefixes, buckets)

    return run


def _postings(owners: np.ndarray, prefixes: list[np.ndarray], buckets: int) -> pd.DataFrame:
    """Shingles by bucket.  One that several classes of the batch hold is sent once more in the name of nobody (0).

    Those classes already know that it is shared, so of a very common shingle a
    batch sends one entry, and the classes' counts go along as ready sums.
    """
    tokens, of = np.concatenate(prefixes), np.repeat(np.arange(len(prefixes)), [len(p) for p in prefixes])
    _, inverse, count = np.unique(tokens, return_inverse=True, return_counts=True)
    common = count[inverse] > 1
    known = np.bincount(of[common], minlength=len(owners))
    shared = np.unique(tokens[common])
    tokens = np.concatenate([shared, tokens[~common]])
    of = np.concatenate([np.zeros(len(shared), int), of[~common] + 1])
    names = np.concatenate([[0], owners])
    mixed = _mix(tokens)
    bucket = ((mixed >> _U(32)) * _U(buckets) >> _U(32)).astype(int)
    order = np.lexsort((of, bucket))
    bucket, of, low = bucket[order], of[order], mixed[order].astype(np.uint32)
    rows = [{"bucket": -2, "owners": owners.tobytes(), "counts": known.astype("u4").tobytes(), "tokens": b""}]
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1, append=buckets))
    for a, b in zip(cuts[:-1], cuts[1:]):
        who, counts = np.unique(of[a:b], return_counts=True)
        rows.append({"bucket": int(bucket[a]), "owners": names[who].tobytes(), "counts": counts.astype("u4").tobytes(),
                     "tokens": low[a:b].tobytes()})
    return pd.DataFrame(rows).assign(doc_id=None, size=0, content=0)[
        ["doc_id", "size", "content", "bucket", "owners", "counts", "tokens"]]


def _dealt(owners: np.ndarray, counts: np.ndarray, parts: int) -> pd.DataFrame:
    """Counts of classes, packed by the part of the classes that sums them."""
    owners, counts = owners[counts > 0], counts[counts > 0].astype("u4")
    part = (_mix(owners.view(_U)) % _U(parts)).astype(int)
    order = np.argsort(part, kind="stable")
    owners, counts, part = owners[order], counts[order], part[order]
    cuts = np.flatnonzero(np.diff(part, prepend=-1, append=parts)) if len(part) else np.zeros(1, int)
    return pd.DataFrame([(int(part[a]), owners[a:b].tobytes(), counts[a:b].tobytes()) for a, b in zip(cuts[:-1], cuts[1:])],
                        columns=["part", "owners", "counts"])


def _known_counts(parts: int):
    """The counts that were complete within a batch."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for owners, counts in zip(batch["owners"], batch["counts"]):
                yield _dealt(np.frombuffer(owners, "i8"), np.frombuffer(counts, "u4"), parts)

    return run


def _shared_counts(parts: int):
    """For the buckets of one partition, how many shingles of each class another class holds too."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [r for batch in batches for r in batch.itertuples(index=False)]
        if not rows:
            return
        tokens = np.concatenate([np.frombuffer(r.tokens, "u4") for r in rows])
        owners = np.concatenate([np.repeat(np.frombuffer(r.owners, "i8"), np.frombuffer(r.counts, "u4")) for r in rows])
        order = np.argsort(tokens, kind="stable")
        tokens, owners = tokens[order], owners[order]
        starts = np.flatnonzero(np.diff(tokens, prepend=tokens[0] ^ np.uint32(1)))
        lengths = np.diff(starts, append=len(tokens))
        mixed = np.minimum.reduceat(owners, starts) != np.maximum.reduceat(owners, starts)
        found, counts = np.unique(owners[np.repeat(mixed, lengths)], return_counts=True)
        yield _dealt(found[found != 0], counts[found != 0], parts)

    return run


def _summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per class of this part."""
    rows = [(np.frombuffer(o, "i8"), np.frombuffer(c, "u4")) for batch in batches for o, c in zip(batch["owners"], batch["counts"])]
    if rows:
        owners, place = np.unique(np.concatenate([o for o, _ in rows]), return_inverse=True)
        yield pd.DataFrame({"content": owners, "shared": np.bincount(place, np.concatenate([c for _, c in rows])).astype("i8")})


def _sets(words: int):
    """Shingle sets of texts that have any; an id may repeat with a blank text."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(text, words) for text in batch["text"]]
            batch, sets = batch[np.array([len(s) > 0 for s in sets], bool)], [s for s in sets if len(s)]
            if not sets:
                continue
            near = [[int(_mix(s + _U(k)).min() >> _U(1)) for k in range(ROUNDS)] for s in sets]
            yield pd.DataFrame({"id": batch["id"], "near": near, "tokens": [s.tobytes() for s in sets]})

    return run


def _neighbours(percent: int, group_rows: int):
    """Links between neighbours of a sorted partition; the last few of a group meet the next group too."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        link, held = _links(percent), None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            while len(held) >= group_rows:
                yield link(held[:group_rows].assign(visits=False))
                held = held[group_rows - group_rows // 8 :]
        if held is not None and len(held):
            yield link(held.assign(visits=False))

    return run


def _matrix(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """All shingles of each set with the group it is in."""
    for batch in batches:
        tokens = [np.frombuffer(t, "i8") for t in batch["tokens"]]
        of = np.repeat(np.arange(len(batch)), [len(t) for t in tokens])
        yield pd.DataFrame({"token": np.concatenate([*tokens, np.zeros(0, "i8")]),
                            "group": batch["group"].to_numpy()[of], "id": batch["id"].to_numpy()[of]})


def _links(percent: int):
    """Compare each visitor, and each member, with all members of one opened group; a forest of links."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["visits", "id"], ignore_index=True)
        sets = [np.frombuffer(t, _U) for t in rows["tokens"]]
        sizes, ids = np.array([len(s) for s in sets]), rows["id"].to_numpy()
        members = int((~rows["visits"]).sum())
        if not members:
            return pd.DataFrame({"a": [], "b": []}, dtype="i8")
        inside = np.concatenate(sets[:members])
        union, place = np.unique(inside, return_inverse=True)
        offsets = np.concatenate([[0], np.cumsum(sizes[:members])[:-1]])
        root = np.arange(len(rows))

        def top(i: int) -> int:
            while root[i] != i:
                root[i] = root[root[i]]
                i = root[i]
            return i

        for i, tokens in enumerate(sets):
            at = np.minimum(np.searchsorted(union, tokens), len(union) - 1)
            held = at[union[at] == tokens]
            if i >= members and len(held) * 100 < percent * sizes[i]:
                continue  # the group's union bounds every member's overlap
            mark = np.zeros(len(union), np.int64)
            mark[held] = 1
            overlap = np.add.reduceat(mark[place], offsets)
            near = np.flatnonzero(100 * overlap >= percent * (sizes[:members] + sizes[i] - overlap))
            for j in near[near != i]:
                root[top(i)] = top(int(j))
        # Each joined document with the smallest id of its kind: stars, which the component search ends soonest.
        first = pd.Series(ids).groupby([top(i) for i in range(len(ids))]).transform("min").to_numpy()
        return pd.DataFrame({"a": ids, "b": first})[ids != first]

    return run


def _visits(sets: DataFrame, own: DataFrame, percent: int, group_rows: int) -> DataFrame:
    """Links between the groups of ``own`` (``id``, ``group``, ``members``, ``least``, ``size``).

    A document's shingles that no other group holds bound its overlap with all of
    them.  Of the others the ones that fewest documents hold decide: a partner must
    hold one of as many as the document can miss, and one more.

    At the first of these that both hold, the shingles still to come bound the
    overlap, and so the size of a partner (``reach``).  A group is visited only if the
    bounds of its members allow it, which spares documents that merely share a common
    passage.  ``least`` and ``size`` differ only for an id that several texts repeat.
    """
    grouped = sets.select("id", "tokens").join(own.select("id", "group", "members"), "id")
    matrix = stored(grouped.mapInPandas(_matrix, "token bigint, group bigint, id bigint"), "token-groups")
    spread = (matrix.groupBy("token").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.count("*").alias("holders"))
              .filter("low <> high").select("token", "holders"))
    spread = stored(matrix.join(spread, "token"), "spread-tokens")
    missed = F.col("size") - F.ceil(F.col("size") * percent / 100)
    room = (spread.groupBy("id").agg(F.count("*").alias("spread")).join(own, "id")
            .withColumn("room", missed + 1 - (F.col("least") - F.col("spread"))).filter("room > 0")
            .select("id", "members", "least", "spread", "room"))
    reach = F.floor((F.col("spread") - F.col("place") + 1) * (100 + percent) / percent) - F.col("least")
    rarest = Window.partitionBy("id").orderBy("holders", "token")
    chosen = stored(spread.join(room, "id").withColumn("place", F.row_number().over(rarest)).filter("place <= room")
                    .select("token", "group", "members", "id", "least", reach.alias("reach")), "rare-tokens")
    union = chosen.groupBy("token", F.col("group").alias("other"), F.col("members").alias("size")).agg(
        F.min("least").alias("smallest"), F.max("reach").alias("furthest"))
    larger = F.struct("size", "other") > F.struct("members", "group")
    visits = stored(chosen.join(union, "token").filter(larger).filter("reach >= smallest and furthest >= least")
                    .select("id", F.col("other").alias("group"), "size").distinct(), "visits")
    # A large group is opened in parts, and many visitors of one part come in turns.
    turns = stored(visits.groupBy("group").agg(F.ceil(F.count("*") / VISITORS).cast("int").alias("turns")), "turns")
    parts = lambda size: F.ceil(F.col(size) / group_rows).cast("int")
    members = (grouped.join(turns, "group").withColumn("part", F.pmod(F.hash("id"), parts("members")))
               .withColumn("turn", F.explode(F.sequence(F.lit(0), F.col("turns") - 1))).withColumn("visits", F.lit(False)))
    guests = (visits.join(turns, "group").withColumn("turn", F.pmod(F.hash("id"), F.col("turns")))
              .withColumn("part", F.explode(F.sequence(F.lit(0), parts("size") - 1))).withColumn("visits", F.lit(True))
              .join(sets.select("id", "tokens"), "id"))
    columns = ["group", "part", "turn", "id", "tokens", "visits"]
    return members.select(columns).union(guests.select(columns)).groupBy("group", "part", "turn").applyInPandas(
        _links(percent), "a bigint, b bigint")


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT,
                    group_rows: int = GROUP_ROWS) -> DataFrame:
    """For each row its component of documents linked by shingle similarity.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``: the smallest doc_id
    reachable over links of at least ``percent`` Jaccard similarity, itself included.

    A null, empty or blank text has no shingles and links with nothing.  Rows
    that repeat a doc_id are judged by their own texts.  A null doc_id gets the
    component of its text but names none, so alone it has a null one.  An empty
    table gives no rows.
    """
    spark = docs.sparkSession
    buckets = partitions(spark)
    sent = stored(docs.select("doc_id", "text").mapInPandas(_profiles(buckets, words, percent), _PROFILE), "shingles")
    rows = sent.filter("bucket = -1").select("doc_id", "size", "content")
    classes = (rows.filter("size > 0 and doc_id is not null").groupBy("content", "size")
               .agg(F.min("doc_id").alias("id")))
    packed = "part int, owners binary, counts binary"
    known = sent.filter("bucket = -2").select("owners", "counts").mapInPandas(_known_counts(buckets), packed)
    counts = (sent.filter("bucket >= 0").select("bucket", "owners", "counts", "tokens")
              .repartition(buckets, "bucket").mapInPandas(_shared_counts(buckets), packed).union(known)
              .repartition(buckets, "part").mapInPandas(_summed, "content bigint, shared bigint"))
    needed = F.greatest(F.lit(1), F.ceil(F.ceil(F.col("size") * percent / 100) * (100 - percent) / 100))
    open_ids = stored(classes.join(counts, "content").filter(F.col("shared") >= needed)
                      .select("id", "size", "content").distinct(), "open-classes")

    # An id repeated with several texts stands for the class of each; content tells them apart.
    texts = (flag_ids(docs.select(F.col("doc_id").alias("id"), "text"), "id", open_ids.select("id"), "maybe")
             .filter("maybe").drop("maybe").join(open_ids.select("id").distinct(), "id"))
    sets = stored(texts.mapInPandas(_sets(words), "id bigint, near array<bigint>, tokens binary"), "shingle-sets")
    links = None
    for k in range(ROUNDS):
        order = [F.col("near")[k], F.col("near")[(k + 1) % ROUNDS], F.col("id")]
        found = (sets.repartitionByRange(buckets, *order).sortWithinPartitions(*order).select("id", "tokens")
                 .mapInPandas(_neighbours(percent, group_rows), "a bigint, b bigint"))
        links = found if links is None else links.union(found)
    joined = connected_components(links)
    own = open_ids.groupBy("id").agg(F.min("size").alias("least"), F.max("size").alias("size")).join(
        joined, "id", "left").select("id", "least", "size", F.coalesce("component", "id").alias("group"))
    own = stored(own.join(own.groupBy("group").agg(F.count("*").alias("members")), "group"), "groups")
    between = _visits(sets, own, percent, group_rows)
    for end in ("a", "b"):
        between = between.join(own.select(F.col("id").alias(end), F.col("group").alias(f"group_{end}")), end)
    merged = connected_components(between.select(F.col("group_a").alias("a"), F.col("group_b").alias("b")))
    found = own.join(merged.withColumnRenamed("id", "group"), "group", "left").select(
        "id", F.coalesce("component", "group").alias("component"))
    named = classes.join(found, "id", "left").select(
        "content", "size", F.coalesce("component", "id").alias("component"))
    alone = rows.filter("size = 0").withColumn("component", F.col("doc_id"))
    return (rows.filter("size > 0").join(named, ["content", "size"], "left").select("doc_id", "size", "component")
            .union(alone.select("doc_id", "size", "component"))
            .select("doc_id", F.col("size").cast("long").alias("n_shingles"), F.col("component").alias("component_id")))


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` with one document of each component, the one with the smallest doc_id.

    Rows with a null, empty or blank text all stay, even if a near copy has the same doc_id.
    """
    copy_id, maybe = free_names(docs, "copy_id", "maybe")
    dropped = stored(near_duplicates(docs, **options).filter("doc_id <> component_id")
                     .select(F.col("doc_id").alias(copy_id)).distinct(), "near-copies")
    copy = (F.col("doc_id") == F.col(copy_id)) & text_of().rlike(WORD)
    flagged = flag_ids(docs, "doc_id", dropped, maybe)
    rest = flagged.filter(F.col(maybe)).join(dropped, copy, "left_anti")
    return flagged.filter(~F.col(maybe)).unionByName(rest).drop(maybe)

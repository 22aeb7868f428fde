"""A hierarchical navigable small-world graph over the unit vectors of one shard.

Vectors are numbered so that each level holds the first few of the level below.
Levels are built from the top; points enter a level in batches, each searching
what is already linked from the best point of the level above.  All steps work on
whole batches, so numpy does the arithmetic.
"""

from __future__ import annotations

import numpy as np

# Links of a point, candidates it chooses them from, points of a level for one of the next.
LINKS = 24
CANDIDATES = 48
SHRINK = 16
BATCH = 1024


def beam_search(vectors, links, queries, start, width):
    """Ids and similarities of the ``width`` best points that a walk from ``start`` meets, best first.

    Each step opens every query's best unopened point and looks at its neighbours; a query ends
    when all points of its beam are open.  Places without a point have id -1.
    """
    count, size = len(queries), len(links)
    ids = np.full((count, width), -1)
    near = np.full((count, width), -np.inf, np.float32)
    ids[:, 0], near[:, 0] = start, np.einsum("qd,qd->q", vectors[start], queries)
    waits = ids >= 0
    seen = np.zeros((count, size + 1), bool)
    seen[:, size] = True  # where the missing neighbours (-1) point to
    seen[np.arange(count), start] = True
    rows = np.arange(count)
    while len(rows):
        best = np.argmax(np.where(waits[rows], near[rows], -np.inf), 1)
        waits[rows, best] = False
        found = links[ids[rows, best]]
        fresh = ~seen[rows[:, None], found]
        seen[rows[:, None], found] = True
        score = np.where(fresh, np.einsum("rmd,rd->rm", vectors[found], queries[rows]), -np.inf).astype(np.float32)
        all_near = np.concatenate([near[rows], score], 1)
        order = np.argsort(-all_near, 1, kind="stable")[:, :width]
        near[rows] = np.take_along_axis(all_near, order, 1)
        ids[rows] = np.take_along_axis(np.concatenate([ids[rows], np.where(fresh, found, -1)], 1), order, 1)
        waits[rows] = np.take_along_axis(np.concatenate([waits[rows], fresh], 1), order, 1)
        rows = rows[waits[rows].any(1)]
    return ids, near


def _choose(vectors, ids, near):
    """Up to LINKS of each row's candidates (best first): those nearer to the point than to one chosen before, then the rest."""
    among = np.matmul(vectors[ids], vectors[ids].transpose(0, 2, 1))
    kept = np.zeros(ids.shape, bool)
    for c in range(ids.shape[1]):
        kept[:, c] = (ids[:, c] >= 0) & ~((among[:, c, :c] > near[:, c, None]) & kept[:, :c]).any(1)
    order = np.argsort(np.where(kept, 0, np.where(ids >= 0, 1, 2)), 1, kind="stable")[:, :LINKS]
    chosen = np.take_along_axis(ids, order, 1)
    return np.pad(chosen, ((0, 0), (0, LINKS - chosen.shape[1])), constant_values=-1)


def _link_back(vectors, links, points):
    """Let the neighbours of new ``points`` choose their links anew, the new points among the candidates."""
    target, source = links[points].ravel(), np.repeat(points, LINKS)
    target, source = target[target >= 0], source[target >= 0]
    touched = np.unique(target)
    old = links[touched]
    target = np.concatenate([target, np.repeat(touched, LINKS)[old.ravel() >= 0]])
    source = np.concatenate([source, old.ravel()[old.ravel() >= 0]])
    target, source = np.unique(np.stack([target, source]), axis=1)
    near = np.einsum("ed,ed->e", vectors[target], vectors[source])
    order = np.lexsort((-near, target))
    target, source, near = target[order], source[order], near[order]
    row = np.searchsorted(touched, target)
    place = np.arange(len(row)) - np.searchsorted(target, touched)[row]
    fits = place < CANDIDATES
    ids = np.full((len(touched), CANDIDATES), -1)
    score = np.full((len(touched), CANDIDATES), -np.inf, np.float32)
    ids[row[fits], place[fits]], score[row[fits], place[fits]] = source[fits], near[fits]
    for a in range(0, len(touched), BATCH):
        links[touched[a : a + BATCH]] = _choose(vectors, ids[a : a + BATCH], score[a : a + BATCH])


def _level(vectors, start, first):
    """Links of one level; the ``first`` points, which the level above holds, enter together."""
    links = np.full((len(vectors), LINKS), -1)
    done = 0
    while done < len(vectors):
        points = np.arange(done, min(len(vectors), done + (min(done, BATCH) if done else first)))
        own = vectors[points] @ vectors[points].T
        np.fill_diagonal(own, -np.inf)
        order = np.argsort(-own, 1)[:, :CANDIDATES]
        near = np.take_along_axis(own, order, 1)
        ids = np.where(near > -np.inf, points[order], -1)
        if done:
            met, score = beam_search(vectors, links, vectors[points], start[points], CANDIDATES)
            ids, near = np.concatenate([ids, met], 1), np.concatenate([near, score], 1)
            order = np.argsort(-near, 1, kind="stable")[:, :CANDIDATES]
            ids, near = np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)
        for a in range(0, len(points), BATCH):
            links[points[a : a + BATCH]] = _choose(vectors, ids[a : a + BATCH], near[a : a + BATCH])
        _link_back(vectors, links, points)
        done = points[-1] + 1
    return links


def descend(vectors, levels, queries):
    """The best point of the lowest of ``levels`` that a greedy walk from the top finds for each query."""
    at = np.zeros(len(queries), np.int64)
    for links in levels:
        at = beam_search(vectors, links, queries, at, 1)[0][:, 0]
    return at


def build_levels(vectors) -> list[np.ndarray]:
    """The links of every level, top level first, over unit ``vectors`` in random order."""
    sizes = [len(vectors)]
    while sizes[-1] > 2 * SHRINK:
        sizes.append(-(-sizes[-1] // SHRINK))
    levels: list[np.ndarray] = []
    for size, above in zip(sizes[::-1], [sizes[-1], *sizes[:0:-1]]):
        start = np.concatenate([descend(vectors, levels, vectors[a : min(size, a + BATCH)]) for a in range(0, size, BATCH)])
        levels.append(_level(vectors[:size], start, above))
    return levels

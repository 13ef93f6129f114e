"""The nearest points of many points at once, with numpy inside tasks.

Points are places on the unit sphere, distances are chords. Both sides are
split into small blocks of neighbours, and only blocks close enough to hold an
answer are compared.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

# Ship this module's code with each task, so Python workers need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_POINTS = 64


def unit_vectors(latitude: np.ndarray, longitude: np.ndarray) -> np.ndarray:
    p, l = np.radians(latitude), np.radians(longitude)
    return np.stack([np.cos(p) * np.cos(l), np.cos(p) * np.sin(l), np.sin(p)], axis=1)


def with_slack(chord: np.ndarray) -> np.ndarray:
    """A little more than ``chord``, so that rounding never drops one of several equally near points."""
    return chord * (1 + 1e-9) + 1e-14


def gaps(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Distance of each point to each box, 0 inside."""
    total = np.zeros((len(points), len(low)))
    for axis in range(3):
        at = points[:, axis, None]
        total += np.maximum(np.maximum(low[:, axis] - at, at - high[:, axis]), 0.0) ** 2
    return np.sqrt(total)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    total = np.zeros((len(a), len(b)))
    for axis in range(3):
        total += (a[:, axis, None] - b[:, axis]) ** 2
    return np.sqrt(total)


def _blocks(points: np.ndarray) -> list[np.ndarray]:
    """Row numbers of ``points`` in blocks, halved along the longest side until they are small."""
    todo, done = [np.arange(len(points))] if len(points) else [], []
    while todo:
        rows = todo.pop()
        if len(rows) <= BLOCK_POINTS:
            done.append(rows)
            continue
        axis = np.ptp(points[rows], axis=0).argmax()
        order, half = np.argpartition(points[rows, axis], len(rows) // 2), len(rows) // 2
        todo += [rows[order[:half]], rows[order[half:]]]
    return done


def _kth(distances: np.ndarray, k: int) -> np.ndarray:
    if distances.shape[1] < k:
        return np.full(len(distances), np.inf)
    return np.partition(distances, k - 1, axis=1)[:, k - 1]


def nearest(queries: np.ndarray, points: np.ndarray, k: int, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` points nearest to each query and all that tie with the last, none beyond ``reach``.

    Returns the row numbers of queries and points, pair by pair and in order of
    the queries, and how far each query had to look (its old reach if fewer than ``k`` were near).
    """
    blocks, reach = _blocks(points), reach.copy()
    low, high = (np.array([f(points[b], axis=0) for b in blocks]).reshape(-1, 3) for f in (np.min, np.max))
    of, found = [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.int64)]
    for rows in _blocks(queries) if blocks else []:
        asked = queries[rows]
        apart = gaps(asked, low, high)
        first = _distances(asked, points[blocks[apart.sum(axis=0).argmin()]])
        limit = with_slack(np.minimum(reach[rows], _kth(first, k)))
        close = np.flatnonzero((apart <= limit[:, None]).any(axis=0))
        if not len(close):
            continue
        others = np.concatenate([blocks[i] for i in close])
        distances = _distances(asked, points[others])
        reach[rows] = np.minimum(reach[rows], _kth(distances, k))
        q, p = np.nonzero(distances <= with_slack(reach[rows])[:, None])
        of.append(rows[q])
        found.append(others[p])
    of, found = np.concatenate(of), np.concatenate(found)
    order = np.argsort(of, kind="stable")
    return of[order], found[order], reach

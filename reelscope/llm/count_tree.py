"""An R-tree over count vectors, and the self-join of near-equal sets that it serves.

A set of hashes is a point: its members are hashed into ``GROUPS`` groups and counted.
Two sets share at most ``sum(min(a[g], b[g]))`` members, and a box that holds points
bounds that sum for all of them by its largest counts. Pairs of boxes, then pairs of
points, whose bound is too small for the wanted similarity are dropped; the rest are
compared exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

GROUPS = 128
LEAF = 32


@dataclass
class Box:
    """A node: the largest count per group and the range of set sizes below it."""

    most: np.ndarray
    small: int
    large: int
    points: np.ndarray
    halves: tuple["Box", "Box"] | None = None


def count_vector(members: np.ndarray) -> np.ndarray:
    return np.bincount((members % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS).astype(np.int32)


def build(counts: np.ndarray, sizes: np.ndarray, points: np.ndarray) -> Box:
    """Split the points in half, by size where sizes differ much and otherwise by the
    group whose counts spread most, down to leaves of ``LEAF`` points."""
    own = sizes[points]
    box = Box(counts[points].max(axis=0), int(own.min()), int(own.max()), points)
    if len(points) > LEAF:
        if box.large > 1.1 * box.small:
            order = np.argsort(own, kind="stable")
        else:
            part = counts[points]
            order = np.argsort(part[:, part.std(axis=0).argmax()], kind="stable")
        middle = len(points) // 2
        box.halves = (build(counts, sizes, points[order[:middle]]), build(counts, sizes, points[order[middle:]]))
    return box


def linked(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Edges between positions in ``sets`` that connect all sets whose Jaccard similarity
    reaches ``percent`` per cent, directly or through others.

    The edges are a spanning forest: a pair already connected is not compared again, so
    m copies of one text give m - 1 edges and not m * m / 2.
    """
    if len(sets) < 2:
        return []
    sizes = np.array([len(s) for s in sets], np.int64)
    counts = np.stack([count_vector(s) for s in sets])
    root = np.arange(len(sets))
    edges = []

    def enough(shared, total):
        # |A & B| / |A | B| >= p / 100, in whole numbers, with total = |A| + |B|.
        return (100 + percent) * shared >= percent * total

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    tree = build(counts, sizes, np.arange(len(sets)))
    todo = [(tree, tree)]
    while todo:
        a, b = todo.pop()
        if 100 * min(a.large, b.large) < percent * max(a.small, b.small):
            continue
        if a is not b and not enough(np.minimum(a.most, b.most).sum(), a.small + b.small):
            continue
        if a.halves and (b.halves is None or len(a.points) >= len(b.points)):
            first, second = a.halves
            todo += [(first, second), (first, first), (second, second)] if a is b else [(first, b), (second, b)]
            continue
        if b.halves:
            todo += [(a, b.halves[0]), (a, b.halves[1])]
            continue
        p, q = a.points, b.points
        shared = np.minimum(counts[p][:, None, :], counts[q][None, :, :]).sum(axis=2)
        near = enough(shared, sizes[p][:, None] + sizes[q][None, :])
        if a is b:
            near &= p[:, None] < q[None, :]
        ends = [np.array([find(int(x)) for x in side]) for side in (p, q)]
        near &= ends[0][:, None] != ends[1][None, :]
        for i, j in zip(*np.nonzero(near)):
            x, y = int(p[i]), int(q[j])
            rx, ry = find(x), find(y)
            if rx != ry and enough(_common(sets[x], sets[y]), sizes[x] + sizes[y]):
                root[max(rx, ry)] = min(rx, ry)
                edges.append((x, y))
    return edges


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """Members shared by two sorted arrays without repeats."""
    if len(a) > len(b):
        a, b = b, a
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    return int((b[at] == a).sum())

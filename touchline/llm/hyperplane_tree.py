"""A multiway tree over vectors that rules out whole branches by ranges of distances.

Every inner node has a few split points, and each vector goes down the branch of its nearest
one. Next to a split point stands, for each branch of the node, the range of distances from
the point to the vectors in that branch. A query looks for vectors whose inner product with
it lies in a window. Those vectors lie in a ring around the query; seen from any split
point, so are their distances to it. A branch whose range does not meet that ring holds none
of them and is left out with everything below it.

Inner products are made distances by one more component, which brings all vectors to the
same length and is 0 in queries: then |q - x|^2 = |q|^2 + longest^2 - 2 q.x.

The split points come from a bounded sample of the vectors. The ranges are taken over all.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BRANCHES = 16


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    square = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)
    return np.sqrt(np.maximum(square, 0))


def _far_apart(points: np.ndarray, count: int) -> np.ndarray:
    """Numbers of at most ``count`` different points, each the farthest from those before it."""
    chosen, nearest = [0], _distances(points, points[:1])[:, 0]
    while len(chosen) < count and nearest.max() > 1e-9 * max(1.0, float(np.abs(points).max())):
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, _distances(points, points[chosen[-1:]])[:, 0])
    return np.array(chosen)


@dataclass
class Node:
    """``branches[j]`` is the number of the node below split point j, or -1 - leaf."""

    points: np.ndarray
    branches: np.ndarray


class HyperplaneTree:
    """Nodes in the order in which they are reached from the root, node 0."""

    def __init__(self, sample: np.ndarray, longest: float, leaves: int):
        """``sample`` are vectors, ``longest`` the largest length of all that will be
        entered; about ``leaves`` leaves are made, fewer if the sample does not allow it."""
        self.longest = longest
        self.nodes: list[Node] = []
        self.leaves = 0
        self.ranges: list[np.ndarray] = []
        points = self._lifted(sample)
        waiting = [(points, float(leaves), None)]
        for inside, share, above in waiting:
            chosen = _far_apart(inside, min(BRANCHES, max(2, round(share)))) if share >= 1.5 and len(inside) > 1 else np.empty(0, dtype=int)
            if len(chosen) < 2:
                number, self.leaves = -1 - self.leaves, self.leaves + 1
            else:
                number = len(self.nodes)
                self.nodes.append(Node(inside[chosen], np.zeros(len(chosen), dtype=np.int64)))
                nearest = _distances(inside, inside[chosen]).argmin(axis=1)
                for j in range(len(chosen)):
                    below = inside[nearest == j]
                    waiting.append((below, share * len(below) / len(inside), (number, j)))
            if above is not None:
                self.nodes[above[0]].branches[above[1]] = number

    def _lifted(self, vectors: np.ndarray) -> np.ndarray:
        vectors = vectors.astype(float)
        return np.column_stack((vectors, np.sqrt(np.maximum(self.longest**2 - (vectors * vectors).sum(axis=1), 0))))

    def enter(self, vectors: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, int, float, float]]]:
        """The leaf of each vector, and the ranges of distances that these vectors make:
        ``(node, point, branch, least, most)``."""
        lifted, at = self._lifted(vectors), np.full(len(vectors), 0 if self.nodes else -1)
        ranges = []
        for number, node in enumerate(self.nodes):
            here = np.flatnonzero(at == number)
            if not len(here):
                continue
            away = _distances(lifted[here], node.points)
            nearest = away.argmin(axis=1)
            at[here] = node.branches[nearest]
            for branch in np.unique(nearest):
                inside = away[nearest == branch]
                ranges += [(number, p, int(branch), lo, hi) for p, (lo, hi) in enumerate(zip(inside.min(axis=0).tolist(), inside.max(axis=0).tolist(), strict=True))]
        return -1 - at, ranges

    def set_ranges(self, rows: list[tuple[int, int, int, float, float]]) -> None:
        """Take over the ranges of all vectors. A branch without any is never searched."""
        self.ranges = [np.stack((np.full((len(n.points),) * 2, np.inf), np.full((len(n.points),) * 2, -np.inf))) for n in self.nodes]
        for number, point, branch, least, most in rows:
            self.ranges[number][:, point, branch] = least, most

    def search(self, queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(query, leaf) for every leaf that may hold a vector whose inner product with the
        query is at least ``low`` and at most ``high``."""
        queries = queries.astype(float)
        square = (queries * queries).sum(axis=1) + self.longest**2
        slack = 1e-6 * np.sqrt(square) + 1e-9
        inner = np.sqrt(np.maximum(square - 2.0 * high, 0)) - slack
        outer = np.sqrt(np.maximum(square - 2.0 * low, 0)) + slack
        inside = [np.empty(0, dtype=np.int64) for _ in self.nodes]
        found = [(np.empty(0, dtype=np.int64),) * 2]

        def go(branch: int, rows: np.ndarray) -> None:
            if branch >= 0:
                inside[branch] = rows
            else:
                found.append((rows, np.full(len(rows), -1 - branch)))

        go(0 if self.nodes else -1, np.flatnonzero(low <= high))
        flat = np.column_stack((queries, np.zeros(len(queries))))
        for number, node in enumerate(self.nodes):
            rows = inside[number]
            if not len(rows):
                continue
            away = _distances(flat[rows], node.points)[:, :, None]
            least, most = self.ranges[number]
            near, far = inner[rows][:, None, None], outer[rows][:, None, None]
            meets = (least <= away + far) & (most >= np.maximum(away - far, near - away))
            open_to = meets.all(axis=1)
            for j, branch in enumerate(node.branches.tolist()):
                go(branch, rows[open_to[:, j]])
        return np.concatenate([q for q, _ in found]), np.concatenate([leaf for _, leaf in found])

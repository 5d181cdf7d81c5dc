"""A search tree over vectors that rules out whole subtrees by ranges of distances.

Each inner node has several split points, and every vector belongs to the nearest of them, so
the borders between subtrees are hyperplanes. A node keeps, for every pair of split point and
subtree, the least and the greatest distance between them. A query asks for inner products within a
window. For a subtree, that window is a ring of distances around the query. The subtree is left
out if the distances from the query to the split points show that nothing in it lies on the ring.
Leaves are compared in full, so results are exact.
"""

from __future__ import annotations

import io

import numpy as np

WAYS = 8
LEAF_ROWS = 2048
# Room for rounding in distances; inner products themselves are exact.
SLACK = 1e-6


def squares(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64)


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole-number vectors; the shorter ones count as zero beyond their end.

    They are exact below 2^53. Where they stay below 2^24, single precision is exact as well.
    """
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    small = len(a) and len(b) and max(squares(a).max(), squares(b).max()) < 1 << 24
    kind = np.float32 if small else np.float64
    return a.astype(kind, copy=False) @ b.astype(kind, copy=False).T


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, squares(a)[:, None] + squares(b) - 2.0 * product(a, b)))


def _split_points(vectors: np.ndarray) -> np.ndarray:
    """Up to ``WAYS`` rows that lie far apart, chosen from an even sample."""
    sample = np.unique(np.linspace(0, len(vectors) - 1, 8 * WAYS).astype(np.int64))
    between = distances(vectors[sample], vectors[sample])
    chosen = [int(between.sum(axis=1).argmax())]
    while len(chosen) < WAYS:
        apart = between[:, chosen].min(axis=1)
        if apart.max() <= 0:
            break
        chosen.append(int(apart.argmax()))
    return sample[chosen]


class PlaneTree:
    """The tree over rows of whole-number ``vectors`` with their ``keys`` and ``labels``.

    Node 0 is the root. The vectors of a node are the rows from ``begin`` to ``end``, its children the
    nodes from ``child`` on, ``ways`` of them. ``split`` is a child's split point, and ``near`` and ``far``
    hold the range of distances from each split point of its parent to the child's vectors.
    """

    NODE = ("begin", "end", "child", "ways", "split", "near", "far", "least", "most")

    def __init__(self, **arrays: np.ndarray):
        self.arrays = arrays
        for name, array in arrays.items():
            setattr(self, name, array)

    @classmethod
    def build(cls, keys: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> PlaneTree:
        order, size = np.arange(len(keys)), squares(vectors)
        none = np.full(WAYS, 0.0)
        nodes = [[0, len(keys), 0, 0, 0, none, none]]
        for node in nodes:  # grows while it is read
            begin, end = node[:2]
            if end - begin <= LEAF_ROWS:
                continue
            rows = order[begin:end]
            points = rows[_split_points(vectors[rows])]
            apart = distances(vectors[rows], vectors[points])
            nearest = apart.argmin(axis=1)
            sizes = np.bincount(nearest, minlength=len(points))
            if sizes.max() == len(rows):  # equal vectors cannot be told apart
                continue
            node[2], node[3] = len(nodes), len(points)
            order[begin:end] = rows[np.argsort(nearest, kind="stable")]
            for way, point in enumerate(points):
                inside = apart[nearest == way]
                near, far = none.copy(), none.copy()
                near[: len(points)], far[: len(points)] = inside.min(axis=0), inside.max(axis=0)
                nodes.append([begin, begin + int(sizes[way]), 0, 0, point, near, far])
                begin += int(sizes[way])
        place = np.argsort(order)
        columns = [np.array(column) for column in zip(*nodes, strict=True)]
        columns[4] = place[columns[4]] if len(keys) else columns[4]
        bounds = [(size[order[a:b]].min(), size[order[a:b]].max()) if a < b else (0.0, 0.0) for a, b, *_ in nodes]
        named = dict(zip(cls.NODE, [*columns, *map(np.array, zip(*bounds, strict=True))], strict=True))
        return cls(keys=keys[order], labels=labels[order], vectors=vectors[order], **named)

    def save(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, **self.arrays)
        return buffer.getvalue()

    @classmethod
    def load(cls, data: bytes) -> PlaneTree:
        return cls(**np.load(io.BytesIO(data)))

    def search(self, best: BestRows) -> None:
        """Offer ``best`` every row that may belong to it."""
        todo = [(0, np.arange(len(best.keys)))]
        while todo:
            node, active = todo.pop()
            begin, end = int(self.begin[node]), int(self.end[node])
            if not self.ways[node]:
                best.offer(active, self.keys[begin:end], self.labels[begin:end], self.vectors[begin:end])
                continue
            first = int(self.child[node])
            children = range(first, first + int(self.ways[node]))
            apart = distances(best.vectors[active], self.vectors[self.split[first : first + len(children)]])
            for child in children:
                near, far = self.near[child, : len(children)], self.far[child, : len(children)]
                closest = np.maximum(near - apart, apart - far).max(axis=1).clip(0)
                farthest = (apart + far).min(axis=1)
                inner, outer = best.ring(active, self.least[child], self.most[child])
                met = active[(closest * (1 - SLACK) - SLACK <= outer) & (farthest * (1 + SLACK) + SLACK >= inner)]
                if len(met):
                    todo.append((child, met))


class BestRows:
    """For each query and each of its windows, the ``k`` rows with the highest inner products in the window.

    Equal products are ordered by key. ``alike`` asks for rows with the query's own label, without
    the query itself, otherwise for rows with any other label. ``low`` and ``high`` have one column
    per window, and a window without bounds is ``-inf`` to ``inf``.
    """

    def __init__(self, keys: np.ndarray, labels: np.ndarray, vectors: np.ndarray, low: np.ndarray, high: np.ndarray, k: int, alike: bool):
        self.keys, self.labels, self.vectors, self.size = keys, labels, vectors, squares(vectors)
        self.low, self.high, self.k, self.alike = low, high, k, alike
        self.scores = np.full((*low.shape, k), -np.inf)
        self.found = np.full((*low.shape, k), np.iinfo(np.int64).max)

    def _range(self, active: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lowest and the highest product that can still change a window of each query."""
        low = np.maximum(self.low[active], self.scores[active, :, -1])
        wanted = low <= self.high[active]
        return np.where(wanted, low, np.inf).min(axis=1), np.where(wanted, self.high[active], -np.inf).max(axis=1)

    def ring(self, active: np.ndarray, least: float, most: float) -> tuple[np.ndarray, np.ndarray]:
        """The distances at which vectors with squared lengths from ``least`` to ``most`` can be of use."""
        low, high = self._range(active)
        inner, outer = self.size[active] + least - 2 * high, self.size[active] + most - 2 * low
        return np.sqrt(np.maximum(inner, 0)), np.where(outer < 0, -np.inf, np.sqrt(np.maximum(outer, 0)))

    def offer(self, active: np.ndarray, keys: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        low, high = self._range(active)
        scores = product(self.vectors[active], vectors)
        query, row = np.nonzero((scores >= low[:, None]) & (scores <= high[:, None]))
        scores, query = scores[query, row].astype(np.float64), active[query]
        same = self.labels[query] == labels[row]
        fits = same & (self.keys[query] != keys[row]) if self.alike else ~same
        query, scores, keys = query[fits], scores[fits], keys[row[fits]]
        for window in range(self.low.shape[1]):
            last, last_key = self.scores[query, window, -1], self.found[query, window, -1]
            better = (scores > last) | ((scores == last) & (keys < last_key))
            inside = better & (scores >= self.low[query, window]) & (scores <= self.high[query, window])
            if inside.any():
                self._merge(window, query[inside], scores[inside], keys[inside])

    def _merge(self, window: int, query: np.ndarray, scores: np.ndarray, keys: np.ndarray) -> None:
        touched = np.unique(query)
        query = np.concatenate([np.repeat(touched, self.k), query])
        scores = np.concatenate([self.scores[touched, window].reshape(-1), scores])
        keys = np.concatenate([self.found[touched, window].reshape(-1), keys])
        order = np.lexsort((keys, -scores, query))
        query, scores, keys = query[order], scores[order], keys[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        top = rank < self.k
        self.scores[query[top], window, rank[top]], self.found[query[top], window, rank[top]] = scores[top], keys[top]

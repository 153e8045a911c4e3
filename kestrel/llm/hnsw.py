"""A hierarchical navigable small-world graph over unit vectors, built and searched in numpy batches."""

from __future__ import annotations

import numpy as np

NEIGHBOURS = 16
BATCH = 512


class Hnsw:
    """Layers of links between vectors; higher layers hold fewer vectors and longer links.

    Vectors are inserted from the highest layer down, so layer l consists of the
    first ``sizes[l]`` vectors in insertion order.
    """

    def __init__(self, vectors: np.ndarray, beam: int = 64, seed: int = 7) -> None:
        n = len(vectors)
        levels = np.floor(-np.log(1 - np.random.default_rng(seed).random(n)) / np.log(NEIGHBOURS)).astype(int)
        self.order = np.argsort(-levels, kind="stable")
        self.vectors = vectors[self.order].astype(np.float32)
        levels = levels[self.order]
        self.sizes = [int((levels >= level).sum()) for level in range(levels[0] + 1)]
        self.links = [np.full((size, 2 * NEIGHBOURS), -1, dtype=np.int32) for size in self.sizes]
        at = 1
        while at < n:
            to = min(n, at + min(at, BATCH))
            self._insert(at, to, beam)
            at = to

    @classmethod
    def restore(cls, vectors: np.ndarray, links: list[np.ndarray]) -> Hnsw:
        """A graph from its vectors in insertion order and each one's links, all layers in one array."""
        graph = cls.__new__(cls)
        graph.order, graph.vectors = np.arange(len(vectors)), vectors.astype(np.float32)
        width, layers = 2 * NEIGHBOURS, np.array([len(x) for x in links]) // (2 * NEIGHBOURS)
        graph.sizes = [int((layers > level).sum()) for level in range(layers[0])]
        graph.links = [np.stack([x[level * width:(level + 1) * width] for x in links[:size]]) for level, size in enumerate(graph.sizes)]
        return graph

    def links_of(self, row: int) -> np.ndarray:
        """The links of one vector, all layers in one array."""
        return np.concatenate([links[row] for links, size in zip(self.links, self.sizes, strict=True) if row < size])

    def _insert(self, at: int, to: int, beam: int) -> None:
        """Links vectors at..to with their nearest among all before and with each other."""
        fresh = self.vectors[at:to]
        start = np.zeros((to - at, 1), dtype=np.int64)
        for level in reversed(range(len(self.sizes))):
            here = min(to, self.sizes[level]) - at
            if here <= 0:
                start = self._beam(fresh, start[:, :1], level, 1)[0]
                continue
            found, sims = self._beam(fresh[:here], start[:here], level, beam)
            start[:here] = found[:, :1]
            if here < to - at:
                start[here:] = self._beam(fresh[here:], start[here:], level, 1)[0]
            among = fresh[:here] @ fresh[:here].T
            np.fill_diagonal(among, -2)
            near = np.argsort(-among, axis=1)[:, :beam // 2]
            ids = np.concatenate([found, near + at], axis=1)
            sims = np.concatenate([sims, np.take_along_axis(among, near, axis=1)], axis=1)
            best = np.argsort(-sims, axis=1, kind="stable")
            self._link(level, at, np.take_along_axis(ids, best, axis=1), np.take_along_axis(sims, best, axis=1))

    def _link(self, level: int, at: int, ids: np.ndarray, sims: np.ndarray) -> None:
        """Takes a candidate as neighbour if no neighbour taken before is nearer to it than the new vector is."""
        rows, links = np.arange(len(ids)), self.links[level]
        taken = np.full((len(ids), NEIGHBOURS), -1, dtype=np.int64)
        count = np.zeros(len(ids), dtype=np.int64)
        for k in range(ids.shape[1]):
            candidate = self.vectors[ids[:, k]]
            between = np.einsum("bmd,bd->bm", self.vectors[taken], candidate)
            between[taken < 0] = -2
            good = (sims[:, k] > -1.5) & (ids[:, k] >= 0) & (count < NEIGHBOURS) & (between.max(axis=1) < sims[:, k])
            taken[rows[good], count[good]] = ids[good, k]
            count += good
        links[at:at + len(ids), :NEIGHBOURS] = taken
        for row, slot in zip(*np.nonzero(taken >= 0), strict=True):
            back = links[taken[row, slot]]
            free = np.flatnonzero(back < 0)
            # A full list gives up one of its later links; its first ones keep the graph together.
            back[free[0] if len(free) else NEIGHBOURS + (row + slot) % NEIGHBOURS] = at + row

    def _beam(self, queries: np.ndarray, start: np.ndarray, level: int, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` best vectors that each query's walk over one layer meets, best first (-1: fewer met)."""
        q, links = len(queries), self.links[level]
        rows = np.arange(q)
        ids = np.full((q, beam), -1, dtype=np.int64)
        sims = np.full((q, beam), -2, dtype=np.float32)
        ids[:, 0] = start[:, 0]
        sims[:, 0] = np.einsum("bd,bd->b", self.vectors[start[:, 0]], queries)
        walked = np.zeros((q, beam), dtype=bool)
        seen = np.zeros((q, len(links) + 1), dtype=bool)  # the last column takes the empty links
        seen[:, -1] = True
        seen[rows, start[:, 0]] = True
        active = rows
        while len(active):
            waiting = np.where(walked[active] | (ids[active] < 0), -3, sims[active])
            nearest = waiting.argmax(axis=1)
            going = waiting[np.arange(len(active)), nearest] > -2.5
            active, nearest = active[going], nearest[going]
            if not len(active):
                break
            walked[active, nearest] = True
            near = links[ids[active, nearest]].astype(np.int64)
            new = ~seen[active[:, None], near]
            seen[active[:, None], near] = True
            reached = np.einsum("bmd,bd->bm", self.vectors[near], queries[active])
            reached[~new] = -2
            all_ids = np.concatenate([ids[active], np.where(new, near, -1)], axis=1)
            all_sims = np.concatenate([sims[active], reached], axis=1)
            all_walked = np.concatenate([walked[active], np.zeros_like(new)], axis=1)
            best = np.argsort(-all_sims, axis=1, kind="stable")[:, :beam]
            ids[active], sims[active], walked[active] = (np.take_along_axis(x, best, axis=1) for x in (all_ids, all_sims, all_walked))
        return ids, sims

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Row numbers (of the vectors as given) that each query's walk ends with; -1 where fewer were met."""
        queries = queries.astype(np.float32)
        start = np.zeros((len(queries), 1), dtype=np.int64)
        for level in reversed(range(1, len(self.sizes))):
            start = self._beam(queries, start, level, 1)[0]
        found = self._beam(queries, start, 0, beam)[0]
        return np.where(found >= 0, self.order[found], -1)

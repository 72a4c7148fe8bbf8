"""A hierarchical navigable small-world graph over unit vectors, in flat arrays.

Vectors are inserted in a random order.  Each is linked with near ones that were there before,
and they with it.  The upper levels are the graph as it was when it had a sixteenth of its
vectors, a sixteenth of those, and so on: the first vectors in the order belong to more levels
than the later ones.  A search runs down the levels, each time from the best vectors found.

Many searches advance together, so that each step is one operation on arrays.
"""

from __future__ import annotations

import numpy as np

LEVEL_SHRINKS = 16
TOP_SIZE = 64
INSERTED_AT_ONCE = 256
EXPANDED_AT_ONCE = 4
# Bytes that searches which advance together use to mark the vectors they have seen.
SEEN_BYTES = 32 << 20


class SmallWorld:
    """The graph of ``vectors``, the rows of a matrix, which must be in random order.

    ``links`` is the number of links that a new vector makes; a vector keeps up to twice as
    many.  ``effort`` is the number of candidates that an insertion looks at.
    """

    def __init__(self, vectors: np.ndarray, links: int = 16, effort: int = 64):
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        self.vectors = (vectors / np.where(norms > 0, norms, 1)).astype(np.float32)
        self.links = links
        count = len(self.vectors)
        self.neighbours = np.full((count, 2 * links), -1, np.int32)
        self.levels: list[np.ndarray] = []  # from the top, without the lowest
        sizes = [count]
        while sizes[-1] > TOP_SIZE:
            sizes.append(sizes[-1] // LEVEL_SHRINKS)
        done = 0
        for size in reversed(sizes):
            while done < size:
                # The graph at most doubles, so that new vectors find most of their neighbours in it.
                end = min(size, done + min(INSERTED_AT_ONCE, max(done, TOP_SIZE)))
                self._insert(done, end, effort)
                done = end
            if size < count:
                self.levels.append(self.neighbours[:size].copy())

    def _insert(self, start: int, end: int, effort: int) -> None:
        new = self.vectors[start:end]
        among = new @ new.T
        np.fill_diagonal(among, -2)
        nearest = np.argsort(-among, axis=1)[:, :self.links]
        ids = np.where(np.take_along_axis(among, nearest, 1) > -2, nearest + start, -1)
        near = np.take_along_axis(among, nearest, 1)
        if start:
            found, likeness = self.search(new, effort, start)
            ids, near = np.hstack([found, ids]), np.hstack([likeness, near])
        chosen = self._choose(ids, near, self.links)
        self.neighbours[start:end, :self.links] = chosen
        # The links back: each old neighbour chooses among those it has and the new ones.
        source, column = np.nonzero(chosen >= 0)
        target, source = chosen[source, column], source + start
        order = np.lexsort((source, target))
        target, source = target[order], source[order]
        targets, first, counts = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(first, counts)
        for low in range(0, len(targets), INSERTED_AT_ONCE * 4):
            part = slice(low, low + INSERTED_AT_ONCE * 4)
            rows = np.repeat(np.arange(len(targets[part])), counts[part])
            taken = slice(first[part][0], first[part][-1] + counts[part][-1])
            offered = np.full((len(targets[part]), counts[part].max()), -1, np.int32)
            offered[rows, place[taken]] = source[taken]
            have = self.neighbours[targets[part]]
            # A new vector may have chosen one that has chosen it as well.
            offered[(offered[:, :, None] == have[:, None, :]).any(axis=2)] = -1
            both = np.hstack([have, offered])
            full = (both >= 0).sum(axis=1) > have.shape[1]
            packed = np.take_along_axis(both, np.argsort(both < 0, axis=1, kind="stable"), 1)[:, :have.shape[1]]
            if full.any():
                ids = both[full]
                near = np.einsum("rcd,rd->rc", self.vectors[ids], self.vectors[targets[part][full]])
                packed[full] = self._choose(ids, np.where(ids >= 0, near, -2), have.shape[1])
            self.neighbours[targets[part]] = packed

    def _choose(self, ids: np.ndarray, near: np.ndarray, count: int) -> np.ndarray:
        """For each row ``count`` of its candidates, in different directions where possible.

        A candidate that is nearer to a chosen one than to the row's vector comes after all
        others: it can be reached through the chosen one.
        """
        order = np.argsort(-near, axis=1, kind="stable")[:, :4 * count]
        ids, near = np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)
        rows, width = ids.shape
        own = self.vectors[ids]
        between = np.matmul(own, own.transpose(0, 2, 1))
        valid = ids >= 0
        chosen, covered = np.zeros((rows, width), bool), np.zeros((rows, width), bool)
        for k in range(width):
            take = valid[:, k] & ~covered[:, k] & (chosen.sum(axis=1) < count)
            chosen[:, k] = take
            covered |= take[:, None] & (between[:, k] > near)
        # Chosen ones first, then the nearest others, then nothing.
        rank = np.where(chosen, 0, np.where(valid, 1, 2))
        first = np.argsort(rank, axis=1, kind="stable")[:, :count]
        found = np.full((rows, count), -1, np.int32)
        found[:, :first.shape[1]] = np.where(np.take_along_axis(valid, first, 1), np.take_along_axis(ids, first, 1), -1)
        return found

    def search(self, queries: np.ndarray, effort: int, size: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ``effort`` vectors that a search keeps for each query, nearest first, and their
        likeness; -1 and -2 where it found fewer.  Only the first ``size`` vectors take part, all of
        them if there are no more than ``effort``."""
        size = len(self.vectors) if size is None else size
        if size <= effort:
            near = queries @ self.vectors[:size].T
            order = np.argsort(-near, axis=1, kind="stable")
            return order.astype(np.int32), np.take_along_axis(near, order, 1)
        at_once = max(1, SEEN_BYTES // max(size, 1))
        found = [self._search(queries[k:k + at_once], effort, size) for k in range(0, max(len(queries), 1), at_once)]
        return tuple(np.concatenate(part) for part in zip(*found))

    def _search(self, queries: np.ndarray, effort: int, size: int) -> tuple[np.ndarray, np.ndarray]:
        ids = np.zeros((len(queries), 1), np.int32)
        for level in self.levels:
            if len(level) < size:
                ids = self._walk(queries, level, ids, EXPANDED_AT_ONCE)[0]
        return self._walk(queries, self.neighbours[:size], ids, effort)

    def _walk(self, queries: np.ndarray, links: np.ndarray, entry: np.ndarray,
              effort: int) -> tuple[np.ndarray, np.ndarray]:
        """Search one level from the vectors ``entry`` of each query until nothing nearer turns up."""
        count, size = len(queries), len(links)
        seen = np.zeros(count * size, bool)
        ids = np.full((count, effort), -1, np.int32)
        near = np.full((count, effort), -2, np.float32)
        done = np.ones((count, effort), bool)
        rows, column = np.nonzero(entry[:, :effort] >= 0)
        first = entry[rows, column]
        ids[rows, column], done[rows, column] = first, False
        near[rows, column] = np.einsum("ij,ij->i", self.vectors[first], queries[rows])
        seen[rows * size + first] = True
        active = np.arange(count)
        while len(active):
            open_rows, open_columns = np.nonzero(~done[active] & (np.cumsum(~done[active], axis=1) <= EXPANDED_AT_ONCE))
            open_rows = active[open_rows]
            done[open_rows, open_columns] = True
            reached = links[ids[open_rows, open_columns]]
            keys = (open_rows[:, None] * size + reached)[reached >= 0]
            keys = np.unique(keys[~seen[keys]])
            seen[keys] = True
            rows, reached = np.divmod(keys, size)
            likeness = np.einsum("ij,ij->i", self.vectors[reached], queries[rows])
            better = likeness > near[rows, -1]
            rows, reached, likeness = rows[better], reached[better], likeness[better]
            if len(rows):
                changed, begin, counts = np.unique(rows, return_index=True, return_counts=True)
                wide = (len(changed), counts.max())
                at = np.repeat(np.arange(len(changed)), counts), np.arange(len(rows)) - np.repeat(begin, counts)
                new_ids, new_near = np.full(wide, -1, np.int32), np.full(wide, -2, np.float32)
                new_ids[at], new_near[at] = reached, likeness
                all_near = np.hstack([near[changed], new_near])
                order = np.argsort(-all_near, axis=1, kind="stable")[:, :effort]
                near[changed] = np.take_along_axis(all_near, order, 1)
                ids[changed] = np.take_along_axis(np.hstack([ids[changed], new_ids]), order, 1)
                done[changed] = np.take_along_axis(np.hstack([done[changed], new_ids < 0]), order, 1)
            active = active[~done[active].all(axis=1)]
        return ids, near

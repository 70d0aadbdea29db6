"""Hierarchical navigable small-world graphs over unit vectors.

Vectors come in random order, so the first sixteenth of them is a random sample,
and a sixteenth of that one of the sample.  These prefixes are the layers.  A
search walks from the smallest layer down and keeps a beam of the nearest
vectors found.  All searches of a block advance together, step by step.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DEGREE = 16
BUILD_BEAM = 32
BLOCK = 512
EXPANDED = 4  # vectors whose neighbours are visited in one step
NONE = -1


def search_layer(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entries: np.ndarray,
                 beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest vectors found from the entries of each query, and their similarities, in any order."""
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(links) + 1), bool)  # the last column stands for no vector
    found = np.full((len(queries), beam), NONE)
    near = np.full(found.shape, -np.inf, np.float32)
    done = np.ones(found.shape, bool)
    reached = entries
    while True:
        reached = np.sort(reached, axis=1)
        fresh = (reached != NONE) & ~seen[rows, reached]
        fresh[:, 1:] &= reached[:, 1:] != reached[:, :-1]
        seen[rows, reached] = True
        similar = np.matmul(vectors[reached], queries[:, :, None])[:, :, 0]
        similar[~fresh] = -np.inf
        near = np.concatenate([near, similar], axis=1)
        best = np.argpartition(-near, beam - 1, axis=1)[:, :beam]
        near = near[rows, best]
        found = np.concatenate([found, reached], axis=1)[rows, best]
        done = np.concatenate([done, ~fresh], axis=1)[rows, best]
        waiting = np.where(done, -np.inf, near)
        picked = np.argpartition(-waiting, EXPANDED, axis=1)[:, :EXPANDED]
        active = waiting[rows, picked] > -np.inf
        if not active.any():
            return np.where(near > -np.inf, found, NONE), near
        done[rows, picked] = True
        reached = np.where(active[:, :, None], links[found[rows, picked]], NONE).reshape(len(queries), -1)


def choose_links(vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Up to ``DEGREE`` candidates for each node, each nearer to the node than to those already chosen.

    This keeps links between groups of near copies, which would else only know each other.
    """
    chosen = np.full((len(nodes), DEGREE), NONE)
    for at in range(0, len(nodes), BLOCK):
        some = candidates[at:at + BLOCK]
        rows = np.arange(len(some))[:, None]
        near = np.matmul(vectors[some], vectors[nodes[at:at + BLOCK]][:, :, None])[:, :, 0]
        near[(some == NONE) | (some == nodes[at:at + BLOCK, None])] = -np.inf
        order = np.argsort(-near, axis=1)
        some, near = some[rows, order], near[rows, order]
        among = np.matmul(vectors[some], vectors[some].transpose(0, 2, 1))
        nearest_chosen = np.full(some.shape, -np.inf, np.float32)
        count = np.zeros(len(some), int)
        for k in range(some.shape[1]):
            take = (near[:, k] > nearest_chosen[:, k]) & (count < DEGREE)
            chosen[at + np.flatnonzero(take), count[take]] = some[take, k]
            count += take
            nearest_chosen[take] = np.maximum(nearest_chosen[take], among[take, k])
    return chosen


def _link_back(vectors: np.ndarray, links: np.ndarray, first: int, last: int) -> None:
    """Let the neighbours of the nodes from ``first`` to ``last`` know them, too."""
    new, slot = np.nonzero(links[first:last] != NONE)
    targets, sources = links[first:last][new, slot], new + first
    order = np.argsort(targets, kind="stable")
    targets, sources = targets[order], sources[order]
    nodes, begins, counts = np.unique(targets, return_index=True, return_counts=True)
    incoming = np.full((len(nodes), min(2 * DEGREE, counts.max(initial=0))), NONE)
    place = np.arange(len(targets)) - np.repeat(begins, counts)
    fits = place < incoming.shape[1]
    incoming[np.repeat(np.arange(len(nodes)), counts)[fits], place[fits]] = sources[fits]
    links[nodes] = choose_links(vectors, nodes, np.concatenate([links[nodes], incoming], axis=1))


@dataclass
class SmallWorld:
    """Unit vectors and the links of each layer, the smallest layer first."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @staticmethod
    def build(vectors: np.ndarray) -> SmallWorld:
        graph, sizes = SmallWorld(vectors, []), [len(vectors)]
        while sizes[-1] > BLOCK:
            sizes.append(sizes[-1] // DEGREE)
        for size in reversed(sizes):
            links = np.full((size, DEGREE), NONE)
            if graph.layers:  # the layer above is the beginning of this one
                last = len(graph.layers[-1])
                links[:last] = graph.layers[-1]
            else:
                last = min(size, 2 * BUILD_BEAM)
                links[:last] = choose_links(vectors, np.arange(last), np.tile(np.arange(last), (last, 1)))
            while last < size:
                first, last = last, min(size, 2 * last, last + BLOCK)
                queries = vectors[first:last]
                entries = graph.descend(queries)
                known, _ = search_layer(vectors, links[:first], queries, entries, BUILD_BEAM)
                beside = queries @ queries.T
                np.fill_diagonal(beside, -np.inf)
                beside = np.argsort(-beside, axis=1)[:, :BUILD_BEAM // 2] + first
                links[first:last] = choose_links(vectors, np.arange(first, last), np.concatenate([known, beside], axis=1))
                _link_back(vectors, links, first, last)
            graph.layers.append(links)
        return graph

    def descend(self, queries: np.ndarray, layers: int | None = None) -> np.ndarray:
        """Entries to the next layer: the nearest vectors of the layers above it."""
        entries = np.zeros((len(queries), 1), np.int64)
        for links in self.layers[:layers]:
            entries, _ = search_layer(self.vectors, links, queries, entries, 2 * EXPANDED)
        return entries

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        return search_layer(self.vectors, self.layers[-1], queries, self.descend(queries, -1), beam)

"""Hierarchical navigable small-world graphs over unit vectors.

Nodes are numbered from the highest layer down, so layer ``l`` consists of the
first ``sizes[l]`` nodes and all layers share one numbering. Building and
searching handle many vectors at once: each step expands the most promising
nodes of every vector's beam with a few array operations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Neighbours of a node in an upper layer; twice as many in the lowest.
DEGREE = 16
#: Beam that finds the neighbours of a new node.
BUILD_BEAM = 48
#: Nodes inserted at once at most. They are compared with each other directly.
BATCH = 1024
#: Marks of visited nodes (searches x nodes) held at once.
VISITED = 1 << 25


@dataclass
class Graph:
    """``near[l]`` holds the neighbours of layer ``l``, with -1 for none."""

    vectors: np.ndarray
    near: list[np.ndarray]

    @property
    def sizes(self) -> list[int]:
        return [len(n) for n in self.near]


def layer_sizes(n: int) -> list[int]:
    """Nodes in each layer, the lowest first."""
    sizes = [n]
    while sizes[-1] > DEGREE:
        sizes.append(sizes[-1] // DEGREE)
    return sizes


def _best(ids: np.ndarray, scores: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` highest scores of each row."""
    if ids.shape[1] > width:
        at = np.argpartition(-scores, width - 1, axis=1)[:, :width]
        return np.take_along_axis(ids, at, 1), np.take_along_axis(scores, at, 1)
    return ids, scores


def _beam_search(
    graph: Graph, near: np.ndarray, queries: np.ndarray, start: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of one layer close to each query, and their similarities.

    ``start`` has one row of nodes per query. Unused places hold -1.
    """
    n = len(near)
    ids = np.full((len(queries), width), -1, np.int32)
    scores = np.full((len(queries), width), -np.inf, np.float32)
    opened = max(1, width // 8)
    step = max(1, VISITED // n)
    for a in range(0, len(queries), step):
        q = queries[a : a + step]
        rows = np.arange(len(q))[:, None]
        seen = np.zeros((len(q), n + 1), bool)  # the last column stands for no node
        seen[:, n] = True
        beam = start[a : a + step]
        seen[rows, beam] = True
        score = np.einsum("qkd,qd->qk", graph.vectors[beam], q)
        score[beam < 0] = -np.inf
        closed = beam < 0
        live = np.arange(len(q))
        while len(live):
            # expand the best open nodes of each live beam
            open_score = np.where(closed, -np.inf, score)
            k = min(opened, beam.shape[1])
            pick = np.argpartition(-open_score, k - 1, axis=1)[:, :k]
            usable = np.take_along_axis(open_score, pick, 1) > -np.inf
            going = usable.any(axis=1)
            if not going.all():
                for out, part in ((ids, beam), (scores, score)):
                    out[a + live[~going], : part.shape[1]] = part[~going]
                beam, score, closed, pick, usable, live = (x[going] for x in (beam, score, closed, pick, usable, live))
                if not len(live):
                    break
            np.put_along_axis(closed, pick, True, 1)
            found = near[np.where(usable, np.take_along_axis(beam, pick, 1), 0)]
            found[~usable] = -1
            found = np.sort(found.reshape(len(live), -1), axis=1)
            fresh = ~seen[live[:, None], found]
            fresh[:, 1:] &= found[:, 1:] != found[:, :-1]
            r, c = np.nonzero(fresh)
            seen[live[r], found[r, c]] = True
            new = np.full(found.shape, -np.inf, np.float32)
            new[r, c] = np.einsum("id,id->i", graph.vectors[found[r, c]], q[live[r]])
            beam = np.concatenate([beam, np.where(fresh, found, -1)], axis=1)
            score = np.concatenate([score, new], axis=1)
            closed = np.concatenate([closed, ~fresh], axis=1)
            if beam.shape[1] > width:
                at = np.argpartition(-score, width - 1, axis=1)[:, :width]
                beam, score, closed = (np.take_along_axis(x, at, 1) for x in (beam, score, closed))
    return ids, scores


def _descend(graph: Graph, queries: np.ndarray, layer: int) -> np.ndarray:
    """The closest node to each query that greedy steps above ``layer`` find."""
    start = np.zeros((len(queries), 1), np.int32)
    for near in graph.near[:layer:-1]:
        start = _beam_search(graph, near, queries, start, 1)[0]
    return start


def search(graph: Graph, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """``ids, similarities`` of about the ``width`` closest nodes, in no order."""
    return _beam_search(graph, graph.near[0], queries, _descend(graph, queries, 0), width)


def _spread_out(vectors: np.ndarray, ids: np.ndarray, scores: np.ndarray, degree: int) -> np.ndarray:
    """Choose up to ``degree`` neighbours of each row from its candidates.

    Candidates that are closer to the row than to any neighbour chosen before
    come first, so that links also lead out of dense groups. The closest of
    the others fill what is left.
    """
    order = np.argsort(-scores, axis=1, kind="stable")[:, : 3 * degree]
    ids, scores = np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)
    closest = np.full(ids.shape, -np.inf, np.float32)  # similarity to the neighbours chosen so far
    chosen = np.zeros(ids.shape, bool)
    v = vectors[ids]
    for j in range(ids.shape[1]):
        take = (scores[:, j] > closest[:, j]) & (scores[:, j] > -np.inf) & (chosen.sum(axis=1) < degree)
        chosen[:, j] = take
        if take.any() and j + 1 < ids.shape[1]:
            to_rest = np.einsum("rkd,rd->rk", v[take, j + 1 :], v[take, j])
            closest[take, j + 1 :] = np.maximum(closest[take, j + 1 :], to_rest)
    first = np.argsort(~chosen, axis=1, kind="stable")[:, :degree]
    out = np.where(np.take_along_axis(scores, first, 1) > -np.inf, np.take_along_axis(ids, first, 1), -1)
    return np.pad(out, ((0, 0), (0, degree - out.shape[1])), constant_values=-1).astype(np.int32)


def _link_back(graph: Graph, near: np.ndarray, first: int, last: int) -> None:
    """Make the new nodes ``first`` to ``last`` neighbours of their neighbours."""
    degree = near.shape[1]
    new = np.repeat(np.arange(first, last, dtype=np.int32), degree)
    old = near[first:last].ravel()
    new, old = new[old >= 0], old[old >= 0]
    if not len(old):
        return
    score = np.einsum("id,id->i", graph.vectors[new], graph.vectors[old])
    order = np.lexsort((-score, old))
    new, old = new[order], old[order]
    starts = np.flatnonzero(np.concatenate([[True], old[1:] != old[:-1]]))
    place = np.arange(len(old)) - np.repeat(starts, np.diff(np.append(starts, len(old))))
    keep = place < 2 * degree
    nodes = old[starts]
    added = np.full((len(nodes), 2 * degree), -1, np.int32)
    added[np.searchsorted(nodes, old[keep]), place[keep]] = new[keep]
    for a in range(0, len(nodes), BATCH):
        part = nodes[a : a + BATCH]
        own = near[part]
        more = added[a : a + BATCH]
        more = np.where((more[:, :, None] == own[:, None, :]).any(axis=2), -1, more)
        ids = np.concatenate([own, more], axis=1)
        scores = np.einsum("rkd,rd->rk", graph.vectors[ids], graph.vectors[part])
        scores[ids < 0] = -np.inf
        near[part] = _spread_out(graph.vectors, ids, scores, degree)


def build(vectors: np.ndarray) -> Graph:
    """A graph over unit vectors, which should come in random order."""
    sizes = layer_sizes(len(vectors))
    graph = Graph(vectors, [np.full((s, DEGREE * (1 if i else 2)), -1, np.int32) for i, s in enumerate(sizes)])
    done = 0
    while done < len(vectors):
        last = min(len(vectors), done + min(BATCH, max(DEGREE, done)))
        q = vectors[done:last]
        among = q @ q.T
        np.fill_diagonal(among, -np.inf)
        peers = np.broadcast_to(np.arange(done, last, dtype=np.int32), among.shape)
        built = Graph(vectors, [near[:done] for near in graph.near])
        start = np.zeros((len(q), 1), np.int32)
        for layer in range(len(sizes) - 1, -1, -1):
            near = graph.near[layer]
            within = min(last, len(near)) - done  # new nodes that this layer holds
            ids, scores = _best(peers[:, : max(within, 0)], among[:, : max(within, 0)], BUILD_BEAM)
            if done:
                width = BUILD_BEAM if within > 0 else 1
                found, score = _beam_search(built, near[:done], q, start, width)
                start = np.take_along_axis(found, np.argmax(score, axis=1)[:, None], 1)
                ids, scores = np.concatenate([found, ids], axis=1), np.concatenate([score, scores], axis=1)
            if within > 0:
                near[done : done + within] = _spread_out(vectors, ids[:within], scores[:within], near.shape[1])
                _link_back(graph, near, done, done + within)
        done = last
    return graph

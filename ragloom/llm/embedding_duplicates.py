"""Near-duplicate embeddings by small-world graphs over shards.

Equal vectors are merged first. The different ones are dealt into shards, each
shard gets a graph, and every vector searches the graph of every shard. A
search widens its beam while all of the beam links, and a task widens all
beams until an exact check of some of its searches finds what they found.
Links are counted where they are found; only enough of them to hold the
components together leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragloom.llm import small_world
from ragloom.llm.components import connected_components
from ragloom.sources.store import materialize, ship_package

#: Components of a shard's vectors on average at most; its graph must fit one task.
SHARD_VALUES = 1 << 23
#: Shards at least, so that small tables use several cores too.
MIN_SHARDS = 8
#: Beam of the first search.
BEAM = 16
#: Searches of each task that are checked exactly, and the share of their links to be found.
AUDITED = 256
AUDIT_RECALL = 0.99
#: Similarities that a task holds at once.
BLOCK = 1 << 22


def _vectors(table: pa.Table) -> np.ndarray:
    values = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.reshape(table.num_rows, -1).astype(np.float64)


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Scaled by the largest component first, so that no square overflows."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _build_shard(table: pa.Table) -> pa.Table:
    """One row per vector, with its neighbours in all layers, lowest first."""
    table = table.sort_by("node")  # hashes, so a random order
    graph = small_world.build(_unit(_vectors(table)).astype(np.float32))
    near = [np.concatenate([layer[i] for layer in graph.near if i < len(layer)]) for i in range(table.num_rows)]
    return table.append_column("near", pa.array(near, pa.list_(pa.int32())))


def _read_graph(table: pa.Table, unit: np.ndarray) -> small_world.Graph:
    lists = table["near"].combine_chunks()
    flat, begin = lists.flatten().to_numpy(), lists.offsets.to_numpy()[:-1]
    near, used = [], 0
    for i, size in enumerate(small_world.layer_sizes(table.num_rows)):
        degree = small_world.DEGREE * (1 if i else 2)
        near.append(flat[(begin[:size] - begin[0] + used)[:, None] + np.arange(degree)])
        used += degree
    return small_world.Graph(unit.astype(np.float32), near)


def _linked(q: np.ndarray, v: np.ndarray, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, least: float) -> np.ndarray:
    """Which similarities reach ``least``, decided in double precision where it is close."""
    slack = 1e-6 + 1e-7 * q.shape[1]
    linked = scores >= least + slack
    close = np.flatnonzero(~linked & (scores >= least - slack))
    for at in np.array_split(close, 1 + len(close) * q.shape[1] // BLOCK):
        linked[at] = np.einsum("id,id->i", q[rows[at]], v[ids[at]]) >= least
    return linked


def _scan(q: np.ndarray, v: np.ndarray, which: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``query, node`` of all links of some queries, by comparing every node."""
    step = max(1, BLOCK // len(v))
    for a in range(0, len(which), step):
        part = which[a : a + step]
        rows, ids = np.nonzero(q[part] @ v.T >= least)
        yield part[rows], ids


def _links(graph: small_world.Graph, v: np.ndarray, q: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``query, node`` of the links that searches in a shard find."""
    q32 = q.astype(np.float32)

    def widened(which: np.ndarray, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Links of some queries, with wider beams for those whose beam all links."""
        while len(which) and width < len(v) // 8:
            left = []
            for part in np.array_split(which, 1 + len(which) * width // BLOCK):
                ids, scores = small_world.search(graph, q32[part], width)
                rows, places = np.nonzero(scores >= least - 1e-2)
                ids = ids[rows, places]
                linked = _linked(q, v, part[rows], ids, scores[rows, places], least)
                full = np.bincount(rows[linked], minlength=len(part)) >= width
                keep = linked & ~full[rows]
                left.append(part[full])
                yield part[rows[keep]], ids[keep]
            which = np.concatenate(left)
            width *= 4
        # A wider beam would visit about every node, so the rest are compared with all.
        yield from _scan(q, v, which, least)

    audited = np.linspace(0, len(q) - 1, min(AUDITED, len(q))).astype(int)
    true = sum(len(rows) for rows, _ in _scan(q, v, audited, least))
    beam = BEAM
    while sum(len(rows) for rows, _ in widened(audited, beam)) < AUDIT_RECALL * true:
        beam *= 2
    yield from widened(np.arange(len(q)), beam)


def _join_trees(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root`` after linking ``a`` and ``b``: the smallest place that each one reaches."""
    while len(a):
        x, y = root[a], root[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root = root[root]
    return root


def _search_shard(graph: pa.Table, queries: pa.Table, least: float) -> pa.Table:
    """``node, links, other``: links counted per searching node, and links
    ``node, other`` that join all that a link joins."""
    columns = [np.empty(0, np.int64)] * 3
    if graph.num_rows and queries.num_rows:
        graph = graph.sort_by("node")
        v, q = _unit(_vectors(graph)), _unit(_vectors(queries))
        nodes, own = graph["node"].to_numpy(), queries["node"].to_numpy()
        copies, names = graph["copies"].to_numpy(), np.concatenate([nodes, own])
        count, root = np.zeros(len(q), np.int64), np.arange(len(names))
        for rows, ids in _links(_read_graph(graph, v), v, q, least):
            rows, ids = (x[own[rows] != nodes[ids]] for x in (rows, ids))
            np.add.at(count, rows, copies[ids])
            root = _join_trees(root, ids, rows + len(nodes))
        some, joined = np.flatnonzero(count), np.flatnonzero(root != np.arange(len(root)))
        columns = [
            np.concatenate([own[some], names[joined]]),
            np.concatenate([count[some], np.zeros(len(joined), np.int64)]),
            np.concatenate([own[some], names[root[joined]]]),
        ]
    return pa.table(dict(zip(("node", "links", "other"), columns)))


def near_duplicate_vectors(rows: DataFrame, least: float = 0.95) -> DataFrame:
    """``id, n_links, component_id`` per row of ``rows``, which has ``id, vector``.

    Rows link if their vectors have a cosine of ``least`` or more. ``n_links``
    counts the other rows linked directly, ``component_id`` is the smallest id
    that links reach, the row's own included.

    Vectors that are null, empty or zero, or have a null or non-finite
    component link with nothing, nor do vectors of different lengths. A
    repeated row is a row of its own. A null id counts as none: its row gets the
    component of its group, null if no member has an id.
    """
    ship_package(rows.sparkSession)
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    usable = F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    keyed = rows.select("id", F.when(usable, F.col("vector")).alias("vector"))
    keyed = keyed.withColumn("node", F.when(F.col("vector").isNotNull(), F.xxhash64("vector")))

    nodes = keyed.filter("node is not null").withColumn("size", F.size("vector"))
    shards = F.greatest(F.lit(MIN_SHARDS), F.ceil(F.count("*") * F.col("size") / SHARD_VALUES)).alias("shards")
    kind = rows.schema["vector"].dataType.simpleString()
    graphs = materialize(
        nodes.groupBy("node", "size")
        .agg(F.any_value("vector").alias("vector"), F.count("*").alias("copies"), F.min("id").alias("least"))
        .join(nodes.groupBy("size").agg(shards), "size")
        .withColumn("shard", F.pmod("node", "shards"))
        # With a number given, Spark doesn't merge small partitions: a graph takes long to build for its size.
        .repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "size", "shard")
        .groupBy("size", "shard")
        .applyInArrow(
            _build_shard,
            f"node long, size int, vector {kind}, copies long, least {rows.schema['id'].dataType.simpleString()},"
            " shards long, shard long, near array<int>",
        ),
        "vector-graphs",
    )
    # Every shard's graph meets the vectors of every shard.
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1))
    searched = graphs.select("size", "shard", every.alias("block"), "node", "vector", "copies", "near")
    searching = graphs.select("size", every.alias("shard"), F.col("shard").alias("block"), "node", "vector")
    keys = ["size", "shard", "block"]
    found = materialize(
        searched.groupBy(*keys)
        .cogroup(searching.toDF(*searching.columns).groupBy(*keys))
        .applyInArrow(lambda g, q: _search_shard(g, q, least), "node long, links long, other long"),
        "vector-links",
    )
    member = connected_components(found, "node", "other")
    least_ids = graphs.select("node", "least", "copies")
    named = member.join(least_ids, "node")
    component = named.groupBy("component").agg(F.min("least").alias("component_id"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = (
        least_ids.join(named.join(component, "component").select("node", "component_id"), "node", "left")
        .join(links, "node", "left")
        .select(
            "node",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "least").alias("component_id"),
        )
    )
    return keyed.select("id", "node").join(groups, "node", "left").select(
        "id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"),
    )

"""Hard negatives for contrastive training: close rows of another label.

Scores are exact integer inner products. The components of several rows are
packed into separated bit fields of one wide integer, so that one
multiplication by an anchor's component advances the products of all of them
(Kronecker substitution). Anchors meet all rows in tiles: first an anchor's
positives are found among the rows of its label, then its negatives between
bounds that the positives set.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ragloom.sources.store import materialize, ship_package

#: Rows of either side that meet in one task at most, on average.
TILE_ROWS = 1 << 14
#: Anchors whose scores one task holds at once.
BLOCK_ANCHORS = 256
#: Tiles of each side at least, so that small tables use several cores too.
MIN_TILES = 4
#: A double holds integers of this many bits exactly, so BLAS can multiply them.
EXACT_BITS = 53
#: Components beyond this are multiplied as Python's unbounded integers.
NARROW = 1 << 15
#: Scores are held within this, so that a hundredfold one fits 64 bits.
MAX_SCORE = 1 << 56


def packed_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of integer vectors, ``anchors x rows``.

    A bias makes every component non-negative, so no field borrows from the
    next one; its share is taken off the unpacked sums again.
    """
    size = anchors.shape[1]
    low_a, low_r = int(anchors.min()), int(rows.min())
    a, r = anchors - low_a, rows - low_r
    width = max(1, (size * int(a.max()) * int(r.max())).bit_length())
    fields = EXACT_BITS // width
    if not fields:
        a, r, fields = a.astype(object), r.astype(object), 8
    short = -len(r) % fields
    r = np.concatenate([r, np.zeros((short, size), r.dtype)]).reshape(-1, fields, size)
    wide = sum(r[:, f] << (f * width) for f in range(fields))
    sums = a @ wide.T if a.dtype == object else (a.astype(np.float64) @ wide.astype(np.float64).T).astype(np.int64)
    fields_of = [(sums >> (f * width)) & ((1 << width) - 1) for f in range(fields)]
    products = np.stack(fields_of, axis=2).reshape(len(a), -1)[:, : len(rows)]
    # With a = anchor - x and r = row - y: anchor * row = ar + xr + y * anchor.
    return products + low_a * r.reshape(-1, size)[: len(rows)].sum(axis=1) + low_r * anchors.sum(axis=1)[:, None]


def _scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """``packed_products`` with the few very large vectors multiplied apart."""
    out = np.empty((len(anchors), len(rows)), np.int64)
    large = [np.abs(side).max(axis=1) > NARROW for side in (anchors, rows)]
    for wide_a in (False, True):
        for wide_r in (False, True):
            i, j = np.flatnonzero(large[0] == wide_a), np.flatnonzero(large[1] == wide_r)
            if len(i) and len(j):
                kind = object if wide_a or wide_r else np.int64
                found = packed_products(_integers(anchors[i], kind), _integers(rows[j], kind))
                out[np.ix_(i, j)] = np.clip(found, -MAX_SCORE, MAX_SCORE).astype(np.int64)
    return out


def _integers(values: np.ndarray, kind: type) -> np.ndarray:
    return values.astype(np.int64) if kind is not object else np.frompyfunc(int, 1, 1)(values)


def _by_anchor(anchors: dict[str, np.ndarray], rows: dict[str, np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
    """Each anchor's place and its scores with all rows of the tile."""
    a, r = np.floor(anchors["vector"]), np.floor(rows["vector"])
    for start in range(0, len(a), BLOCK_ANCHORS):
        yield from enumerate(_scores(a[start : start + BLOCK_ANCHORS], r), start)


def _side(table: pa.Table) -> dict[str, np.ndarray]:
    """Columns of a tile, ordered by id; equal rows once."""
    columns = {c: table[c].to_numpy() for c in ("id", "version", "label") if c in table.column_names}
    order = np.lexsort((columns["version"], columns["id"]))
    i, v = columns["id"][order], columns["version"][order]
    order = order[np.concatenate([[True], (i[1:] != i[:-1]) | (v[1:] != v[:-1])])] if len(order) else order
    vectors = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return {c: x[order] for c, x in columns.items()} | {
        "vector": vectors.reshape(table.num_rows, -1)[order],
        "order": order,
    }


def _meet(anchors: DataFrame, rows: DataFrame, pick: Callable, schema: str) -> DataFrame:
    """``pick(anchor table, row table)`` for all tiles of every group.

    Both sides have columns ``group, id``. A group of any size is dealt by id
    into tiles of bounded size, and each tile of one side meets each of the other.
    """

    def tiles(side: DataFrame, name: str) -> DataFrame:
        return side.groupBy("group").agg(F.greatest(F.lit(MIN_TILES), F.ceil(F.count("*") / TILE_ROWS)).alias(name))

    counts = tiles(anchors, "a_tiles").join(tiles(rows, "r_tiles"), "group")

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        tile = F.pmod(F.xxhash64("id"), F.col(f"{own}_tiles")).alias(f"{own}_tile")
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}_tiles") - 1)).alias(f"{other}_tile")
        out = side.join(counts, "group").select(*side.columns, tile, every)
        return out.toDF(*out.columns)  # both sides may come from one table; this tells their columns apart

    keys = ["group", "a_tile", "r_tile"]
    return (
        dealt(anchors, "a", "r")
        .groupBy(*keys)
        .cogroup(dealt(rows, "r", "a").groupBy(*keys))
        .applyInArrow(pick, schema)
    )


def _first(scores: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """The first ``n`` of the places ``at``, by score; ties stay in their order."""
    if len(at) > n:
        least = np.partition(scores[at], len(at) - n)[len(at) - n]
        at = at[scores[at] >= least]
    return at[np.argsort(-scores[at], kind="stable")][:n]


def _table(rows: list[tuple], names: list[str]) -> pa.Table:
    columns = zip(*rows) if rows else [[] for _ in names]
    return pa.table({n: pa.array(np.asarray(c, np.int64)) for n, c in zip(names, columns)})


def mine_hard_negatives(
    anchors: DataFrame, rows: DataFrame, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Both tables have the columns ``id, vector, label``. A component ``x``
    counts as ``floor(scale * x)``. An anchor's positives are its ``positives``
    best other rows of the same label; for each, the ``negatives`` best rows of
    other labels follow that score no more than the positive and at least
    ``least_percent`` of it. Ties go to the smaller id.

    Rows with a null id, label or vector, an empty vector, or a component that is
    null or not finite once scaled take no part, and equal rows count once.
    Vectors meet only those of the same length. Scores are held within 2^56.
    """
    ship_package(rows.sparkSession)

    def integers(df: DataFrame) -> DataFrame:
        scaled = F.transform("vector", lambda x: scale * x.cast("double"))
        usable = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
        return (
            df.select("id", F.col("label").cast("long").alias("label"), scaled.alias("vector"))
            .filter(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & usable)
            .withColumn("version", F.xxhash64("label", "vector"))
        )

    names = ["anchor_id", "anchor_version", "id", "version", "score"]

    def best_positives(a: pa.Table, r: pa.Table) -> pa.Table:
        found = []
        if a.num_rows and r.num_rows:
            x, y = _side(a), _side(r)
            for i, s in _by_anchor(x, y):
                one, version = x["id"][i], x["version"][i]
                others = np.flatnonzero((y["id"] != one) | (y["version"] != version))
                for j in _first(s, others, positives):
                    found.append((one, version, y["id"][j], y["version"][j], s[j]))
        return _table(found, names)

    everything, chosen = integers(rows), integers(anchors)
    by_label = F.struct(F.size("vector").alias("size"), "label").alias("group")
    columns = ["id", "version", "vector"]
    near = _meet(
        chosen.select(by_label, *columns),
        everything.select(by_label, *columns),
        best_positives,
        ", ".join(f"{n} long" for n in names),
    )
    place = F.row_number().over(
        Window.partitionBy("anchor_id", "anchor_version").orderBy(F.desc("score"), "id", "version")
    )
    near = materialize(near.withColumn("place", place).filter(F.col("place") <= positives), "positives")

    # A positive of the anchor is told by its place, and no more than ``positives`` meet in one list.
    bounds = near.groupBy("anchor_id", "anchor_version").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("place", "score"))), lambda p: p["score"]).alias("bounds")
    )
    wanted = chosen.join(bounds.toDF("id", "version", "bounds"), ["id", "version"])

    def best_negatives(a: pa.Table, r: pa.Table) -> pa.Table:
        found = []
        if a.num_rows and r.num_rows:
            x, y = _side(a), _side(r)
            bounds = a["bounds"].take(pa.array(x["order"])).to_pylist()
            for i, s in _by_anchor(x, y):
                between = (s <= max(bounds[i])) & (100 * s >= least_percent * min(bounds[i]))
                open_to = np.flatnonzero(between & (y["label"] != x["label"][i]))
                for place, bound in enumerate(bounds[i], 1):
                    fit = open_to[(s[open_to] <= bound) & (100 * s[open_to] >= least_percent * bound)]
                    for j in _first(s, fit, negatives):
                        found.append((x["id"][i], x["version"][i], place, y["id"][j], y["version"][j], s[j]))
        return _table(found, [*names[:2], "place", *names[2:]])

    by_size = F.struct(F.size("vector").alias("size")).alias("group")
    far = _meet(
        wanted.select(by_size, *columns, "label", "bounds"),
        everything.select(by_size, *columns, "label"),
        best_negatives,
        ", ".join(f"{n} long" for n in [*names[:2], "place", *names[2:]]),
    )
    rank = F.row_number().over(
        Window.partitionBy("anchor_id", "anchor_version", "place").orderBy(F.desc("score"), "id", "version")
    )
    far = far.withColumn("rank", rank).filter(F.col("rank") <= negatives)
    return far.withColumnsRenamed({"id": "negative_id", "score": "negative_score"}).join(
        near.withColumnsRenamed({"id": "positive_id", "score": "positive_score"}).drop("version"),
        ["anchor_id", "anchor_version", "place"],
    ).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")

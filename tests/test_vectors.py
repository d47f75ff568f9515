"""Vector search and index maintenance against brute force and rebuilds."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from ragloom.plans import retrieval as rplan


def _brute(rows, k=5):
    ids = np.array([r["vec_id"] for r in rows])
    V = np.array([r["embedding"] for r in rows], dtype=np.float64)
    V = V / np.linalg.norm(V, axis=1, keepdims=True)
    S = V @ V.T
    out = {}
    for i, q in enumerate(ids):
        order = sorted((j for j in range(len(ids)) if ids[j] != q), key=lambda j: (-round(S[i, j], 10), ids[j]))[:k]
        for rank, j in enumerate(order, 1):
            out[(int(q), rank)] = (int(ids[j]), S[i, j])
    return out


def _usable_rows(path):
    rows = pq.read_table(path).to_pylist()
    return [r for r in rows if r["embedding"] and any(x != 0 for x in r["embedding"])]


def test_exact_search_matches_brute_force(spark, sf001):
    want = _brute(_usable_rows(f"{sf001}/embeddings.parquet"))
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in rplan.similarity_search(spark, sf001).collect()}
    assert set(got) == set(want)
    for key, (vid, score) in want.items():
        assert got[key][0] == vid
        assert abs(got[key][1] - score) <= 1e-9 * max(1.0, abs(score))


def _with_empty_partitions(spark, rows=60):
    """Vectors that fill one of several partitions."""
    rng = np.random.default_rng(4)
    data = [(i, i % 3, rng.normal(size=8).tolist()) for i in range(rows)]
    return spark.createDataFrame(data, "vec_id long, label int, embedding array<double>").coalesce(1)


@pytest.fixture
def in_parts(spark, tmp_path):
    """A folder of vectors that Spark reads in more parts than have rows."""
    settings = {"spark.sql.files.maxPartitionBytes": "2k", "spark.sql.files.openCostInBytes": "0"}
    before = {k: spark.conf.get(k) for k in settings}
    _with_empty_partitions(spark).write.parquet(str(tmp_path / "embeddings.parquet"))
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield str(tmp_path)
    for k, v in before.items():
        spark.conf.set(k, v)


def test_clustered_search_of_a_file_read_in_parts(spark, in_parts):
    hits = rplan.similarity_search_clustered(spark, in_parts, n_lists=3).select("query_id", "rank", "vec_id")
    assert sorted(map(tuple, hits.collect())) == sorted((q, r, x) for (q, r), (x, _) in _brute(_usable_rows(f"{in_parts}/embeddings.parquet")).items())


def test_recall_of_a_file_read_in_parts(spark, in_parts):
    rows = rplan.search_recall(spark, in_parts, n_lists=3, n_probe=3).collect()
    assert len(rows) == 60 and all(r.recall == 1 for r in rows)


def test_inverted_file_search_of_a_file_read_in_parts(spark, in_parts):
    hits = rplan.similarity_search_ivf(spark, in_parts, n_lists=3, n_probe=3).select("query_id", "rank", "vec_id")
    assert sorted(map(tuple, hits.collect())) == sorted((q, r, x) for (q, r), (x, _) in _brute(_usable_rows(f"{in_parts}/embeddings.parquet")).items())


def _pair_of_tiles(rows):
    """Two written tiles of ``rows`` vectors each, as a task of the exact search gets them."""
    rng = np.random.default_rng(2)

    def tile(side, first):
        hits = pa.StructArray.from_arrays([pa.array(np.arange(first, first + rows))], ["_id"])
        vectors = rng.normal(size=(rows, 64)).astype(np.float32)
        columns = [pa.ListArray.from_arrays(pa.array([0, rows], pa.int32()), hits), pa.array([vectors.tobytes()]), pa.array(["float32"])]
        return dict(zip((f"{side}_hits", f"{side}_vectors", f"{side}_precision"), columns)), vectors

    (q, Q), (x, X) = tile("q", 0), tile("x", rows // 2)
    return pa.record_batch(q | x), Q.astype(float), X.astype(float)

"""Removing repeats takes little memory however large Spark's batches are."""

import tracemalloc

import numpy as np
import pyarrow as pa

from ragloom.llm import repeated_text as rt


def test_stretches_are_cut_a_few_texts_at_a_time():
    wanted = [{"key": 1 << 40 | i, "first": i, "last": i + 150, "crowded": False} for i in range(100)]
    row = {"doc_id": 1, "version": 1, "text": "x" * 300, "wanted": wanted}
    batch = pa.concat_tables([pa.Table.from_pylist([row])] * 1500).combine_chunks().to_batches()[0]
    tracemalloc.start()
    n = sum(len(b) for b in rt._cut_stretches(iter([batch]), 100))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n == 150_000
    assert peak < 20e6


def test_shards_to_sort_stay_small(monkeypatch):
    sizes = []
    monkeypatch.setattr(rt, "_earlier_strings", lambda rows, _: sizes.append(sum(map(len, rows["bytes"].to_pylist()))))
    n = 20_000
    rows = pa.record_batch({"key": pa.array(np.arange(n) // 4), "bytes": pa.array([b"x" * 168] * n)})
    list(rt._sort_shards((rows.slice(i, 5000) for i in range(0, n, 5000)), 100))
    assert sum(sizes) == n * 168
    assert max(sizes) <= 1.1 * 2**20

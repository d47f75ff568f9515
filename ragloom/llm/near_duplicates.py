"""Near-duplicate documents by SimHash fingerprints a few bits apart.

A 64-bit fingerprint is cut into two halves. Of two fingerprints at most three
bits apart, one half differs by one bit at most. So every half is indexed 32
times, each time with another bit blanked out: halves that differ by one bit
agree once that bit is blank. Equal keys bring candidates together and their
full distance is checked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragloom.llm.components import connected_components
from ragloom.sources.store import materialize, ship_package

SEED = 42
#: Fingerprints that one task compares at once; larger groups are cut further.
MAX_GROUP = 1 << 14


def simhash(text: str | None, shingle: int) -> int:
    """Signed 64-bit SimHash of a text's word shingles, repeats included."""
    words = (text or "").encode("utf-8", "replace").lower().split()  # ASCII letters and spaces only
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        hashes = np.array([xxhash.xxh64_intdigest(joined, SEED)], np.uint64)
    else:
        length = np.fromiter(map(len, words), np.int64, len(words))
        end = np.cumsum(length + 1) - 1
        start = end - length
        spans = zip(start[: 1 - shingle or None].tolist(), end[shingle - 1 :].tolist())
        digest = xxhash.xxh64_intdigest
        hashes = np.fromiter((digest(joined[s:e], SEED) for s, e in spans), np.uint64, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """``doc_id, fp``: the fingerprint of every whole text (no words: zero)."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("long")
    def fp(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return docs.select(F.col(doc_id).alias("doc_id"), fp(F.col(text)).alias("fp"))


def _distance(a: np.ndarray, b: np.ndarray | np.int64) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))


def _spanning_links(fps: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what all pairs within ``radius`` would join.

    Grows one component at a time and compares only with fingerprints not yet
    reached, so a dense group costs far less than all its pairs.
    """
    left, a, b = fps, [], []
    while len(left) > 1:
        front, left = [left[0]], left[1:]
        while front and len(left):
            near = _distance(left, x := front.pop()) <= radius
            if near.any():
                found = left[near]
                a.append(np.full(len(found), x))
                b.append(found)
                front.extend(found)
                left = left[~near]
    none = np.empty(0, np.int64)
    return (np.concatenate(a), np.concatenate(b)) if a else (none, none)


def _link_equal_keys(batches: Iterator[pa.RecordBatch], radius: int, limit: int) -> Iterator[pa.RecordBatch]:
    """Links among fingerprints of equal key, from rows sorted by key.

    A group of more than ``limit`` rows is passed on with its key and no link
    (``b`` null), for another round with finer keys.
    """

    def out(a, b, key=None) -> pa.RecordBatch:
        n = len(a)
        return pa.record_batch(
            {
                "a": pa.array(a, pa.int64()),
                "b": pa.nulls(n, pa.int64()) if b is None else pa.array(b, pa.int64()),
                "key": pa.nulls(n, pa.int64()) if key is None else pa.array(np.full(n, key), pa.int64()),
            }
        )

    keys, fps = np.empty(0, np.int64), np.empty(0, np.int64)
    passed = None  # key of a group that is being passed on
    batches = iter(batches)
    more = True
    while more:
        batch = next(batches, None)
        more = batch is not None
        if more:
            keys = np.concatenate([keys, batch.column("key").to_numpy(zero_copy_only=False)])
            fps = np.concatenate([fps, batch.column("fp").to_numpy(zero_copy_only=False)])
        if not len(keys):
            continue
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        ends = np.append(starts[1:], len(keys))
        whole = len(starts) if not more else len(starts) - 1  # the last group may go on
        size = ends - starts
        for g in np.flatnonzero((size > limit) | (keys[starts] == passed)):
            passed = keys[starts[g]]
            yield out(fps[starts[g] : ends[g]], None, passed)
            size[g] = 0
        done = size[:whole]
        twos = starts[:whole][done == 2]
        near = _distance(fps[twos], fps[twos + 1]) <= radius
        if near.any():
            yield out(fps[twos][near], fps[twos + 1][near])
        for g in np.flatnonzero(done > 2):
            a, b = _spanning_links(fps[starts[g] : ends[g]], radius)
            if len(a):
                yield out(a, b)
        keep = starts[whole] if whole < len(starts) and size[whole] else len(keys)
        keys, fps = keys[keep:], fps[keep:]


def fingerprint_links(fps: DataFrame, radius: int = 3, max_group: int = MAX_GROUP) -> DataFrame:
    """``a, b``: links that connect all distinct ``fp`` within ``radius`` bits.

    Every chain of fingerprints no more than ``radius`` (0 to 3) bits apart is
    joined; pairs that add nothing are left out. A group of more than
    ``max_group`` fingerprints with the same blanked half is cut again by
    quarters of the other half, in the same way. These finer groups agree in
    46 bits, so none holds more than 2^18 fingerprints.
    """
    if not 0 <= radius <= 3:
        raise ValueError("two halves with one blank bit find distances up to 3")
    schema = "a long, b long, key long"
    half = F.expr(
        "shiftleft(v, 32) | (shiftrightunsigned(fp, cast(32 * (v div 32) as int)) & 4294967295L"
        " & ~shiftleft(1L, cast(v % 32 as int)))"
    )
    keyed = fps.select("fp", F.explode(F.expr("sequence(0L, 63L)")).alias("v")).select(half.alias("key"), "fp")

    def meet(rows: DataFrame, limit: int) -> DataFrame:
        dealt = rows.repartition("key").sortWithinPartitions("key", "fp")
        return dealt.mapInArrow(lambda it: _link_equal_keys(it, radius, limit), schema)

    first = materialize(meet(keyed, max_group), "simhash-links")
    # v // 32 tells which half the key holds; the other half's quarters follow.
    quarter = F.expr(
        "xxhash64(key, q, shiftrightunsigned(fp, cast(32 * (1 - shiftright(key, 37)) + 16 * (q div 16) as int))"
        " & 65535L & ~shiftleft(1L, cast(q % 16 as int)))"
    )
    large = (
        first.filter("b is null")
        .select("key", F.col("a").alias("fp"), F.explode(F.expr("sequence(0L, 31L)")).alias("q"))
        .select(quarter.alias("key"), "fp")
    )
    return first.filter("b is not null").select("a", "b").union(meet(large, 1 << 62).select("a", "b"))


def near_duplicate_groups(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 3
) -> DataFrame:
    """``doc_id, fp, component_id`` per row: groups of near-duplicate documents.

    ``component_id`` is the smallest ``doc_id`` that a chain of links reaches.
    Equal fingerprints are merged before any comparison, so copies cost one
    row each. Texts without words share fingerprint zero. A null id counts as
    none: its row gets its group's component, null if no member has an id.
    """
    fps = materialize(fingerprints(docs, doc_id, text, shingle), "fingerprints")
    distinct = fps.groupBy("fp").agg(F.min("doc_id").alias("least"))
    member = connected_components(fingerprint_links(distinct, radius), "a", "b")
    linked = member.withColumnRenamed("node", "fp").join(distinct, "fp")
    named = linked.groupBy("component").agg(F.min("least").alias("named"))
    linked = linked.join(named, "component").select("fp", "named")
    groups = distinct.join(linked, "fp", "left").select(
        "fp", F.coalesce("named", "least").alias("component_id")
    )
    return fps.join(groups, "fp").select("doc_id", "fp", "component_id")

"""Removing long passages that occur earlier in the corpus.

A byte goes if some ``min_length``-byte string that covers it also starts
earlier: in a document with a smaller id, or before it in the same document.

Sorting the suffixes of a whole corpus would shuffle it many times over, so
first every string is given an anchor: the 32 bytes in it with the smallest
hash. Equal strings have equal anchors, so a stretch whose anchor occurs once
holds no repeat, and of stretches equal as a whole all but the first go. What
is left, different stretches around one anchor, meets in shards. Each shard
sorts its suffixes and finds equal strings by their common prefixes.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ragloom.llm.suffix_arrays import permuted_common_prefixes, suffix_array
from ragloom.sources.store import materialize, ship_package

ANCHOR = 32
#: Bytes that a task reads or sorts at a time. Sorting takes about eighty times as much memory.
BUFFER = 1 << 20
#: Texts whose stretches a task holds as Python objects at a time.
CUT_ROWS = 64
#: Different stretches around one anchor that are sorted together; above it
#: every string of theirs is compared by its hash.
MAX_STRETCHES = 1 << 12

_STRETCH = "key long, whole long, doc_id long, version int, first long, last long"
_MIX = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)


def _anchors(data: np.ndarray, bounds: np.ndarray, min_length: int) -> np.ndarray:
    """Positions of the anchors of all ``min_length``-byte strings that lie
    within one text; text ``i`` spans ``bounds[i]`` to ``bounds[i + 1]``."""
    n = len(data) - min_length + 1
    if n <= 0:
        return np.empty(0, np.int64)
    h = _MIX[data]
    width = 1
    while width < ANCHOR:  # hashes of twice as many bytes
        h = h[:-width] * np.uint64(0x9E3779B97F4A7C15 + 2 * width) + h[width:]
        width *= 2
    h ^= h >> np.uint64(31)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    low = np.uint64((1 << len(data).bit_length()) - 1)
    least = (h & ~low) | np.arange(len(h), dtype=np.uint64)  # ties go to the leftmost
    span, width = min_length - ANCHOR + 1, 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[: n], least[span - width : span - width + n]) & low
    inside = np.ones(n, bool)
    for b in bounds[1:-1]:
        inside[max(0, b - min_length + 1) : b] = False
    least = least[inside].astype(np.int64)
    return least[np.concatenate([[True], least[1:] != least[:-1]])] if len(least) else least


def _version(data: bytes) -> int:
    """Tells apart different texts that share an id."""
    return zlib.crc32(data) & 0x7FFFFFFF


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[int, bytes]]]:
    """Ids and UTF-8 bytes in lists of about ``BUFFER`` bytes."""
    some, size = [], 0
    for batch in batches:
        for d, t in zip(batch.column(0), batch.column(1)):
            data = t.as_buffer().to_pybytes() if t.is_valid else b""
            some.append((d.as_py(), data))
            size += len(data)
            if size >= BUFFER:
                yield some
                some, size = [], 0
    if some:
        yield some


def _batch(**columns) -> pa.RecordBatch:
    kinds = {"version": pa.int32(), "bytes": pa.binary()}
    return pa.record_batch({k: pa.array(v, kinds.get(k, pa.int64())) for k, v in columns.items()})


def _drop_local_repeats(key, whole, doc, version, first, last) -> pa.RecordBatch:
    """Rows for the shuffle. Of equal stretches only the first is compared with
    the rest of the corpus. The others are repeats already: they travel under
    keys of their own, with ``whole`` zero. Equal rows of a table give the same stretch
    at the same place, which counts once."""
    order = np.lexsort((first, version, doc, whole, key))
    key, whole, doc, version, first, last = (x[order] for x in (key, whole, doc, version, first, last))
    equal = (key[1:] == key[:-1]) & (whole[1:] == whole[:-1])
    same = equal & (doc[1:] == doc[:-1]) & (version[1:] == version[:-1]) & (first[1:] == first[:-1])
    once = np.concatenate([[True], ~same])
    again = np.concatenate([[False], equal])[once]
    key, whole, doc, version, first, last = (x[once] for x in (key, whole, doc, version, first, last))
    key = np.where(again, first * 0x5851F42D4C957F2D + doc, key)
    return _batch(
        key=key, whole=np.where(again, 0, whole), doc_id=doc, version=version, first=first, last=last
    )


def _stretches(batches: Iterator[pa.RecordBatch], min_length: int) -> Iterator[pa.RecordBatch]:
    """One row per anchor: its hash and that of the bytes around it, which hold
    every string of ``min_length`` bytes that has this anchor."""
    digest = xxhash.xxh3_64_intdigest
    for some in _texts(batches):
        joined = b"".join(t for _, t in some)
        bounds = np.cumsum([0, *(len(t) for _, t in some)])
        at = _anchors(np.frombuffer(joined, np.uint8), bounds, min_length)
        if not len(at):
            continue
        text = np.searchsorted(bounds, at, "right") - 1
        first = np.maximum(at + ANCHOR - min_length, bounds[text])
        last = np.minimum(at + min_length, bounds[text + 1])
        n = len(at)
        key = np.fromiter((digest(joined[a : a + ANCHOR]) for a in at.tolist()), np.uint64, n)
        whole = np.fromiter(
            (digest(joined[a:b]) | 1 for a, b in zip(first.tolist(), last.tolist())), np.uint64, n
        )
        doc = np.array([d for d, _ in some], np.int64)[text]
        version = np.array([_version(t) for _, t in some], np.int64)[text]
        start = bounds[text]
        yield _drop_local_repeats(
            key.view(np.int64), whole.view(np.int64), doc, version, first - start, last - start
        )


def _repeats(stretches: DataFrame) -> DataFrame:
    """Mark each stretch: ``again`` if it occurs earlier as a whole, ``company``
    if other stretches have the same anchor. Of rows for the same place one stays."""
    same_key = Window.partitionBy("key")
    in_order = same_key.orderBy("whole", "doc_id", "version", "first")
    place = F.struct("whole", "doc_id", "version", "first")
    return stretches.select(
        "*",
        F.coalesce(F.lag(place).over(in_order) == place, F.lit(False)).alias("same"),
        ((F.col("whole") == 0) | F.coalesce(F.lag("whole").over(in_order) == F.col("whole"), F.lit(False))).alias("again"),
        (F.min("whole").over(same_key) != F.max("whole").over(same_key)).alias("company"),
    ).filter("not same and (again or company)").drop("same")


def _cut_stretches(batches: Iterator[pa.RecordBatch], min_length: int) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted stretches of each text. Where an anchor has very
    many, the hashes of all strings in them instead, as stretches of their own."""
    digest = xxhash.xxh3_64_intdigest
    for part in (b.slice(i, CUT_ROWS) for b in batches for i in range(0, len(b), CUT_ROWS)):
        for row in part.to_pylist():
            data = (row["text"] or "").encode()
            own = [w for w in row["wanted"] if not w["crowded"]]
            if own:
                yield _batch(
                    key=[w["key"] for w in own],
                    whole=[1] * len(own),
                    doc_id=[row["doc_id"]] * len(own),
                    version=[row["version"]] * len(own),
                    first=[w["first"] for w in own],
                    last=[w["last"] for w in own],
                    bytes=[data[w["first"] : w["last"]] for w in own],
                )
            starts = {
                a for w in row["wanted"] if w["crowded"] for a in range(w["first"], w["last"] - min_length + 1)
            }
            if starts:
                first = np.array(sorted(starts), np.int64)
                hashes = np.array([digest(data[a : a + min_length]) | 1 for a in first.tolist()], np.uint64)
                n = len(first)
                rows = _drop_local_repeats(
                    hashes.view(np.int64), hashes.view(np.int64), np.full(n, row["doc_id"]),
                    np.full(n, row["version"]), first, first + min_length,
                )
                yield rows.append_column("bytes", pa.nulls(n, pa.binary()))


def _earlier_strings(rows: pa.Table, min_length: int) -> pa.RecordBatch:
    """Parts of the given stretches made of strings that occur earlier in them."""
    texts = rows.column("bytes").to_pylist()
    length = np.array([len(t) for t in texts], np.int64)
    # Bytes become 2 to 257; 1 ends a stretch and 0 the whole.
    joined = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.int16) + 2
    start = np.concatenate([[0], np.cumsum(length + 1)[:-1]])
    joined[start + length] = 1
    s = np.append(joined, 0).astype(np.int16)
    fresh = np.zeros(len(s), bool)
    fresh[start] = True
    sa = suffix_array(s, min_length)
    shared = permuted_common_prefixes(s, sa, fresh)
    stretch = np.repeat(np.arange(len(texts)), length + 1)
    within = np.arange(len(stretch)) - start[stretch]
    fits = np.append(within + min_length <= length[stretch], False)
    doc, version, first = (rows.column(c).to_numpy() for c in ("doc_id", "version", "first"))
    order = np.lexsort((version, doc))
    text = np.empty(len(doc), np.int64)
    text[order] = np.cumsum(
        np.concatenate([[False], (np.diff(doc[order]) != 0) | (np.diff(version[order]) != 0)])
    )
    place = np.append((text[stretch] << 40) + first[stretch] + within, 0)
    new = shared[sa] < min_length  # where strings differ from those before
    new[0] = True
    group = np.flatnonzero(new)
    places = np.where(fits[sa], place[sa], np.iinfo(np.int64).max)
    earliest = np.repeat(np.minimum.reduceat(places, group), np.diff(np.append(group, len(sa))))
    again = np.zeros(len(s) + 1, bool)
    again[sa] = fits[sa] & (places > earliest)
    edges = np.flatnonzero(again[1:] != again[:-1]) + 1
    if again[0]:
        edges = np.concatenate([[0], edges])
    a, b = edges[::2], edges[1::2]  # runs of repeated strings, never across stretches
    of = stretch[a]
    return _batch(
        doc_id=doc[of],
        version=version[of],
        first=first[of] + within[a],
        last=first[of] + within[a] + (b - a) + min_length - 1,
    )


def _sort_shards(batches: Iterator[pa.RecordBatch], min_length: int) -> Iterator[pa.RecordBatch]:
    """Feed rows sorted by key to suffix arrays, keys together."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        key = batch.column("key").to_numpy()
        cuts = np.flatnonzero(key[1:] != key[:-1]) + 1
        if held and len(key) and held[-1].column("key")[-1].as_py() != key[0]:
            cuts = np.concatenate([[0], cuts])
        done = 0
        lengths = np.cumsum([len(b) + 1 for b in batch.column("bytes").to_pylist()])
        for cut in cuts.tolist():
            if size + (lengths[cut - 1] if cut else 0) - (lengths[done - 1] if done else 0) >= BUFFER:
                held.append(batch.slice(done, cut - done))
                yield _earlier_strings(pa.Table.from_batches(held), min_length)
                held, size, done = [], 0, cut
        if done < len(key):
            held.append(batch.slice(done))
            size += int(lengths[-1] - (lengths[done - 1] if done else 0))
    if size:
        yield _earlier_strings(pa.Table.from_batches(held), min_length)


def _without(data: bytes, first: np.ndarray, last: np.ndarray) -> tuple[bytes, int]:
    """What remains of ``data``, and how many separate parts were removed."""
    kept, at, parts, end = [], 0, 0, -1
    for a, b in sorted(zip(first.tolist(), last.tolist())):
        parts += a > end
        if a > at:
            kept.append(data[at:a])
        at = end = max(end, b)
    kept.append(data[at:])
    return b"".join(kept), parts


def remove_repeated_text(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_length: int = 100
) -> DataFrame:
    """``doc, n_bytes, n_removed, n_spans, kept_sha256, kept`` per row.

    ``doc`` is a struct of the row's own columns, whatever their names.
    Works on the UTF-8 bytes of whole texts, and the checksum is of the bytes
    that remain. ``kept`` is their text, without characters cut in two.
    A null text is an empty one. Rows without an id keep their text and are no
    source of repeats. Equal rows count as one document and get the same
    result; different texts that share an id are ordered by a checksum.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"),
        F.crc32(F.coalesce(F.col(text), F.lit(""))).bitwiseAND(0x7FFFFFFF).cast("int").alias("version"),
        F.col(text).alias("text"),
        F.struct(*(f"`{c}`" for c in docs.columns)).alias("doc"),
    )
    named = texts.filter("doc_id is not null")
    stretches = named.filter(F.octet_length("text") >= min_length).select("doc_id", "text").mapInArrow(
        lambda it: _stretches(it, min_length), _STRETCH
    )
    met = materialize(_repeats(stretches), "stretches")
    wanted = met.filter("not again")
    crowded = wanted.groupBy("key").count().filter(F.col("count") > MAX_STRETCHES).select("key", F.lit(True).alias("crowded"))
    by_text = (
        wanted.join(crowded, "key", "left")
        .groupBy("doc_id", "version")
        .agg(F.collect_list(F.struct("key", "first", "last", F.coalesce("crowded", F.lit(False)).alias("crowded"))).alias("wanted"))
    )
    cut = materialize(
        named.select("doc_id", "version", "text").join(by_text, ["doc_id", "version"]).mapInArrow(
            lambda it: _cut_stretches(it, min_length), f"{_STRETCH}, bytes binary"
        ),
        "shared-anchors",
    )
    place = ["doc_id", "version", "first", "last"]
    sorted_shards = (
        cut.filter("bytes is not null")
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(lambda it: _sort_shards(it, min_length), "doc_id long, version int, first long, last long")
    )
    spans = (
        met.filter("again").select(place)
        .union(sorted_shards.select(place))
        .union(_repeats(cut.filter("bytes is null").drop("bytes")).filter("again").select(place))
        .groupBy("doc_id", "version")
        .agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    )

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept string")
    def cut_out(texts: pd.Series, first: pd.Series, last: pd.Series) -> pd.DataFrame:
        rows = []
        for t, a, b in zip(texts, first, last):
            data = (t or "").encode()
            kept, parts = (data, 0) if a is None else _without(data, a, b)
            rows.append((len(data), len(data) - len(kept), parts, hashlib.sha256(kept).hexdigest(), kept.decode(errors="ignore")))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return (
        texts.join(spans, ["doc_id", "version"], "left")
        .select("doc", cut_out("doc.`" + text + "`", "spans.first", "spans.last").alias("cut"))
        .select("doc", "cut.*")
    )

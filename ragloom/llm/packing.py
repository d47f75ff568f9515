"""Packing tokenized documents into as few fixed-length sequences as possible.

How many pieces there are of each length is a short table, whatever the size
of the corpus. A linear program over it chooses how often to use each way of
filling a sequence (a configuration). It is solved by multiplicative weights:
lengths covered ahead of others lose weight, and a knapsack finds the
configurations worth most. The fractional answer is rounded, and best fit
places what remains. Pieces then take the places made for their length.
"""

from __future__ import annotations

import bisect
import os
import re
from array import array
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from ragloom.sources.store import materialize, ship_package

#: Distinct words whose token ids a task remembers.
CACHE = 1_000_000
#: Rows of three numbers that may be sent to every executor.
SMALL_TABLE = 500_000


#: How byte-level BPE tokenizers split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class _Words(dict):
    """The ids of words that follow a space, encoded when first asked for."""

    def __init__(self, encode: Callable[[str], bytes]):
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = self.encode(" " + word)
        return ids


class _Encoder:
    """Token ids as little-endian 32-bit bytes, remembering frequent words.

    Reads a byte-level BPE tokenizer's JSON file. A single space between two
    visible characters always starts a new token, so such texts are encoded
    word by word and known words are looked up. Texts that hold white space in
    a row are encoded in one go, texts with a special token by the tokenizer.
    """

    def __init__(self, path: str):
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        special = {str(t): i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.special = list(special)
        # The file writes bytes as printable characters: those that are
        # printable stand for themselves, the others follow from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        other = [b for b in range(256) if b not in plain]
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
        ranks = {
            bytes(byte[c] for c in token): i
            for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items()
            if token not in special
        }
        bpe = Encoding("bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.ids = lambda text: array("I", bpe.encode_ordinary(text)).tobytes()
        self.words = _Words(self.ids)
        self.in_a_row = re.compile(r"\s\s").search

    def __call__(self, text: str) -> bytes:
        if any(s in text for s in self.special):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if self.in_a_row(text):
            return self.ids(text)
        if len(self.words) > CACHE:
            self.words.clear()
        first, *rest = text.split(" ")
        return self.ids(first) + b"".join(map(self.words.__getitem__, rest))


def piece_lengths(n: int, capacity: int) -> list[tuple[int, int]]:
    """``(start, length)`` of a document's pieces: only documents longer than
    ``capacity`` are cut, and only their first piece may be shorter."""
    if n <= capacity:
        return [(0, n)]
    first = n % capacity
    return ([(0, first)] if first else []) + [(s, capacity) for s in range(first, n, capacity)]


def tokenized_pieces(
    docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id, piece, start, length, ids``: the ids of whole texts, each text
    closed by ``end_id``, cut where longer than ``capacity``. ``ids`` holds
    little-endian unsigned 32-bit numbers. A null text is an empty one.
    ``tokenizer`` is a file that every executor can read, or one sent to them
    with ``SparkContext.addFile``."""
    ship_package(docs.sparkSession)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import SparkFiles

        encode = _Encoder(tokenizer if os.path.exists(tokenizer) else SparkFiles.get(os.path.basename(tokenizer)))
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                some = batch.slice(at, 256)
                rows = []
                for d, text in zip(some.column(0).to_pylist(), some.column(1).to_pylist()):
                    ids = encode(text or "") + end
                    for k, (start, n) in enumerate(piece_lengths(len(ids) // 4, capacity)):
                        rows.append((d, k, start, n, ids[4 * start : 4 * (start + n)]))
                cols = list(zip(*rows))
                yield pa.record_batch(
                    [pa.array(c, t) for c, t in zip(cols, (some.column(0).type, pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                    names=["doc_id", "piece", "start", "length", "ids"],
                )

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids binary"
    )


def _fillings(value: np.ndarray, capacity: int, lengths: np.ndarray) -> Callable[[int], list[int]]:
    """An unbounded knapsack over ``lengths``, worth ``value[n]`` each: gives
    the lengths that fill a given room with the largest total value."""
    best = np.zeros(capacity + 1)
    last = np.zeros(capacity + 1, np.int64)
    worth = value[lengths]
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), "right")
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        k = fitting[room]
        if k:
            total = worth[:k] + best[room - lengths[:k]]
            i = int(total.argmax())
            if total[i] > best[room]:
                best[room], last[room] = total[i], lengths[i]
    # Some room may be left over: go on from the largest smaller one that is used up.
    used = np.maximum.accumulate(np.where(last > 0, np.arange(capacity + 1), 0)).tolist()
    last = last.tolist()

    def fill(room: int) -> list[int]:
        out = []
        while room := used[room]:
            out.append(last[room])
            room -= last[room]
        return out

    return fill


def _fractional_plan(count: dict[int, int], capacity: int, rounds: int, step: float) -> Counter:
    """How often to use each configuration, in fractions, so that all pieces are covered.

    Every round covers the same share of all lengths. Each length still behind
    takes the configuration worth most of those that hold it. Lengths that are
    ahead, as they filled up others' sequences, then lose weight.
    """
    lengths = np.array(sorted(count))
    need, covered, value = (np.zeros(capacity + 1) for _ in range(3))
    need[lengths] = [count[n] for n in lengths.tolist()]
    value[lengths] = lengths / capacity
    plan: Counter = Counter()
    for share in np.arange(1, rounds + 1) / rounds:
        fill = _fillings(value, capacity, lengths)
        for n in lengths[::-1].tolist():
            behind = need[n] * share - covered[n]
            if behind > 0:
                config = tuple(sorted([n, *fill(capacity - n)], reverse=True))
                times = behind / config.count(n)
                for k in config:
                    covered[k] += times
                plan[config] += times
        ahead = covered[lengths] / need[lengths] / share - 1
        value[lengths] *= np.exp(-step * ahead)
    return plan


def _best_fit(count: dict[int, int], capacity: int) -> Counter:
    """Longest pieces first, each into the fullest sequence that has room.

    Sequences with equal content are handled together, so the work depends on
    the number of different lengths, not of pieces.
    """
    open_: dict[int, Counter] = {}  # room -> {configuration: how many}
    rooms: list[int] = []

    def put(room: int, config: tuple, n: int) -> None:
        if room not in open_:
            open_[room] = Counter()
            bisect.insort(rooms, room)
        open_[room][config] += n

    for length in sorted(count, reverse=True):
        todo = count[length]
        while todo:
            at = bisect.bisect_left(rooms, length)
            if at == len(rooms):
                fit = capacity // length
                if todo >= fit:
                    put(capacity - fit * length, (length,) * fit, todo // fit)
                    todo %= fit
                else:
                    put(capacity - todo * length, (length,) * todo, 1)
                    todo = 0
                continue
            room = rooms[at]
            config, n = next(iter(open_[room].items()))
            used = min(n, todo)
            open_[room][config] -= used
            if not open_[room][config]:
                del open_[room][config]
            if not open_[room]:
                del open_[room]
                rooms.pop(at)
            put(room - length, (*config, length), used)
            todo -= used
    out: Counter = Counter()
    for group in open_.values():
        out.update(group)
    return out


def plan_sequences(
    count: dict[int, int], capacity: int, rounds: int = 50, step: float = 0.003
) -> list[tuple[tuple[int, ...], int]]:
    """``(lengths, times)``: which configurations to use, and how often, so
    that every piece has a place. ``count`` maps a length to its pieces.

    The fractional plan is rounded along a running total, fullest sequences
    first, as far as there are pieces. Best fit places the rest. Should best fit
    alone need fewer sequences, its plan is taken.
    """
    full = count.get(capacity, 0)
    left = {n: c for n, c in count.items() if c and 0 < n < capacity}
    out: Counter = Counter()
    if left:
        plain = _best_fit(left, capacity)
        plan = _fractional_plan(left, capacity, rounds, step)
        due = 0.0
        for config, times in sorted(plan.items(), key=lambda x: (-sum(x[0]), -x[1])):
            due += times
            parts = Counter(config)
            n = min(int(due), *(left[k] // v for k, v in parts.items()))
            due %= 1
            if n > 0:
                out[config] += n
                for k, v in parts.items():
                    left[k] -= n * v
        out += _best_fit({k: v for k, v in left.items() if v}, capacity)
        out = min(out, plain, key=Counter.total)
    if full:
        out[(capacity,)] += full
    return sorted(out.items(), reverse=True)


def _places(plan: list[tuple[tuple[int, ...], int]]) -> dict[int, np.ndarray]:
    """For each length, rows ``first rank, first sequence, offset``: pieces of
    consecutive rank go to consecutive sequences at the same offset."""
    out: dict[int, list[tuple[int, int, int]]] = {}
    rank: Counter = Counter()
    first = 0
    for config, times in plan:
        offset = 0
        for n in config:
            out.setdefault(n, []).append((rank[n], first, offset))
            rank[n] += times
            offset += n
        first += times
    return {n: np.array(rows, np.int64) for n, rows in out.items()}


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a table of pieces with a ``length``.

    Pieces are numbered per length without bringing a length together: every
    input partition numbers its own and starts after those before it. Only
    the table of lengths, at most ``capacity`` rows, reaches the driver. Other
    columns stay, whatever their names; those named like the two new ones are replaced.
    """
    spark = pieces.sparkSession
    kept = [F.col(f"piece.`{c}`") for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    pieces = pieces.select("length", F.struct("*").alias("piece"))
    ship_package(spark)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            ranks = np.empty(batch.num_rows, np.int64)
            for i, n in enumerate(batch.column("length").to_pylist()):
                ranks[i] = seen[n]
                seen[n] += 1
            yield batch.append_column("local", pa.array(ranks))

    part = pieces.withColumn("part", F.spark_partition_id())
    kinds = T.StructType([*part.schema.fields, T.StructField("local", T.LongType())])
    numbered = materialize(part.mapInArrow(number, kinds), "numbered-pieces")
    count = {r["length"]: r["count"] for r in numbered.groupBy("length").count().collect()}
    places = spark.sparkContext.broadcast(_places(plan_sequences(count, capacity)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    base = materialize(
        numbered.groupBy("length", "part")
        .count()
        .select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base")),
        "piece-ranks",
    )
    if base.count() <= SMALL_TABLE:  # else a join by length and partition
        base = F.broadcast(base)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        out = np.empty((len(length), 2), np.int64)
        lengths, ranks = length.to_numpy(), rank.to_numpy()
        for n in np.unique(lengths):
            mine = lengths == n
            rows = places.value[int(n)]
            at = np.searchsorted(rows[:, 0], ranks[mine], "right") - 1
            out[mine, 0] = rows[at, 1] + ranks[mine] - rows[at, 0]
            out[mine, 1] = rows[at, 2]
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    return (
        numbered.join(base, ["length", "part"])
        .withColumn("place", place("length", F.col("base") + F.col("local")))
        .select(*kept, "place.sequence_id", "place.offset")
    )


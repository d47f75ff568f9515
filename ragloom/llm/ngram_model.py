"""Scoring texts with a word-pair language model that grows with the corpus.

Every word is sent, with the word before it, to the shard of its hash. There
the words of training texts become a trie: words, and below each the words
seen before it. A level is a monotone sequence of numbers kept in Elias-Fano
form, pointers into the next level are monotone as well, and probabilities are
quantised to two bytes. A pair is looked up by a search among the successors
that its word points to, without unpacking the levels.

The pair probability is ``(c(u, w) + weight * p(w)) / (c(u) + weight)``. Its
logarithm is a sum of one term that only ``w``'s shard knows and one that only
``u``'s shard knows, so one shuffle is enough for any vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ragloom.sources.store import materialize, ship_package

#: Weight of the single-word probability among the words seen after another.
WEIGHT = 50.0
#: Tokens that a task packs at a time, and about how many a shard receives.
BLOCK = 1 << 21
SHARD = 1 << 21
#: Words that hold more than this share of all tokens are dealt over all shards.
FREQUENT = 0.002
END = np.uint64(xxhash.xxh64_intdigest(b"\n"))  # no word holds a line break


#: Set bits of every byte, and where its k-th one is, from the highest bit.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)
_ONES = _BITS.sum(axis=1, dtype=np.uint8)
_PLACE = np.argsort(1 - _BITS, axis=1, kind="stable").astype(np.uint8)
#: Searches done at a time, which bounds their memory.
_AT_A_TIME = 1 << 18


class _Bits:
    """Packed bits that are asked where their k-th set bit is."""

    def __init__(self, packed: np.ndarray):
        self.groups = np.concatenate([packed, np.zeros(-len(packed) % 8, np.uint8)]).reshape(-1, 8)
        # One number per 64 bits: the set bits before them.
        self.before = np.concatenate([[0], np.cumsum(_ONES[self.groups].sum(axis=1, dtype=np.int64))])

    def place(self, k: np.ndarray) -> np.ndarray:
        group = np.searchsorted(self.before, k, "right") - 1
        rest = k - self.before[group]
        some = self.groups[group]
        upto = np.cumsum(_ONES[some], axis=1, dtype=np.int64)
        byte = (upto <= rest[:, None]).sum(axis=1)
        row = np.arange(len(k))
        rest -= np.where(byte > 0, upto[row, byte - 1], 0)
        return group * 64 + byte * 8 + _PLACE[some[row, byte], rest]


class EliasFano:
    """A non-decreasing sequence: low bits side by side, high bits as gaps.

    Single values are read, and successors searched, in this form.
    """

    def __init__(self, values: np.ndarray):
        v = values.astype(np.uint64)
        self.n = len(v)
        self.last = int(v[-1]) if self.n else 0
        self.width = min(56, max(0, (self.last // max(self.n, 1)).bit_length() - 1))
        bits = np.empty((self.n, self.width), np.uint8)
        for i in range(self.width):
            bits[:, i] = (v >> np.uint64(i)) & np.uint64(1)
        self.low = np.concatenate([np.packbits(bits, bitorder="little"), np.zeros(8, np.uint8)])
        high = np.zeros(self.n + (self.last >> self.width) + 1, np.uint8)
        high[(v >> np.uint64(self.width)).astype(np.int64) + np.arange(self.n)] = 1
        self.ones, self.gaps = _Bits(np.packbits(high)), _Bits(np.packbits(1 - high))

    def _low(self, i: np.ndarray) -> np.ndarray:
        start = i * self.width
        eight = np.ndarray((len(self.low) - 7,), "<u8", self.low, strides=(1,))  # the 8 bytes from each byte on
        return (eight[start >> 3] >> (start & 7).astype(np.uint64)) & np.uint64((1 << self.width) - 1)

    def at(self, i: np.ndarray) -> np.ndarray:
        """The values at the places ``i``."""
        return ((self.ones.place(i) - i).astype(np.uint64) << np.uint64(self.width)) | self._low(i)

    def successor(self, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first place whose value is ``value`` or more (``n`` if there is
        none), and whether it is equal."""
        parts = [self._successor(value[a : a + _AT_A_TIME]) for a in range(0, len(value), _AT_A_TIME)]
        return tuple(map(np.concatenate, zip(*parts))) if parts else (np.empty(0, np.int64), np.empty(0, bool))

    def _successor(self, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inside = value <= np.uint64(self.last) if self.n else np.zeros(len(value), bool)
        wanted = value[inside]
        high = (wanted >> np.uint64(self.width)).astype(np.int64)
        low = wanted & np.uint64((1 << self.width) - 1)
        # Values with the same high bits lie between two gaps.
        a = np.where(high > 0, self.gaps.place(np.maximum(high - 1, 0)) - high + 1, 0)
        end = self.gaps.place(high) - high
        b = end.copy()
        while len(open_ := np.flatnonzero(a < b)):
            middle = (a[open_] + b[open_]) >> 1
            less = self._low(middle) < low[open_]
            a[open_[less]] = middle[less] + 1
            b[open_[~less]] = middle[~less]
        place, equal = np.full(len(value), self.n), np.zeros(len(value), bool)
        place[inside] = a
        equal[inside] = (a < end) & (self._low(np.minimum(a, self.n - 1)) == low)
        return place, equal


@dataclass(frozen=True)
class Quantised:
    """Numbers as two-byte steps between the smallest and the largest."""

    lowest: float
    step: float
    codes: np.ndarray

    @classmethod
    def of(cls, x: np.ndarray) -> Quantised:
        lowest = float(x.min(initial=np.inf)) if len(x) else 0.0
        step = (float(x.max()) - lowest) / 65535 or 1.0 if len(x) else 1.0
        return cls(lowest, step, np.rint((x - lowest) / step).astype(np.uint16))

    def at(self, i: np.ndarray) -> np.ndarray:
        return self.lowest + self.step * self.codes[i]


@dataclass(frozen=True)
class CorpusStatistics:
    tokens: int
    distinct: int
    once: int
    texts: int
    frequent: dict[int, int]  # count of the words that are dealt over all shards

    @property
    def unseen(self) -> float:
        """Probability of words that training never saw, by those seen once."""
        return (self.once + 1) / (self.tokens + self.once + 2)


class Trie:
    """Words of a shard and the words before them, from training tokens."""

    def __init__(self, word: np.ndarray, before: np.ndarray, stats: CorpusStatistics, weight: float):
        often = np.array(list(stats.frequent), np.uint64)
        words, number, count = np.unique(
            np.concatenate([word, often]), return_inverse=True, return_counts=True
        )
        number = number[: len(word)]
        # This shard has only some tokens of frequent words, or none.
        count[np.searchsorted(words, often)] = list(stats.frequent.values())
        pair, times = np.unique((number.astype(np.uint64) << np.uint64(32)) | before, return_counts=True)
        of = (pair >> np.uint64(32)).astype(np.int64)
        context = pair & np.uint64(0xFFFFFFFF)
        pointers = np.searchsorted(of, np.arange(len(words) + 1))
        # Contexts restart at every word. Counted on from the last one of the
        # word before, they keep the level monotone.
        largest = np.zeros(len(words), np.uint64)
        some = pointers[1:] > pointers[:-1]
        largest[some] = context[pointers[1:][some] - 1] + np.uint64(1)
        start = np.concatenate([[np.uint64(0)], np.cumsum(largest, dtype=np.uint64)])
        single = (1 - stats.unseen) * count / max(1, stats.tokens)
        self.words = EliasFano(words)
        self.pointers = EliasFano(pointers)
        self.contexts = EliasFano(start[of] + context)
        self.counts = count
        self.alone = Quantised.of(np.log10(weight * single))
        self.pairs = Quantised.of(np.log10(times + weight * single[of]))
        self.unseen = float(np.log10(weight * stats.unseen))

    def look_up(self, word: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's training count, and the logarithm of its share of the
        pairs that start with ``before``."""
        different, which = np.unique(word, return_inverse=True)
        i, known = self.words.successor(different)
        i = i[known]
        count = np.zeros(len(different), np.int64)
        count[known] = self.counts[i]
        alone = np.full(len(different), self.unseen)
        alone[known] = self.alone.at(i)
        # The contexts of a word lie between its pointer and the next one's.
        first, end = self.pointers.at(i), np.zeros(len(different), np.int64)
        end[known] = self.pointers.at(i + 1)
        start = np.zeros(len(different), np.uint64)
        later = first > 0
        start[np.flatnonzero(known)[later]] = self.contexts.at(first[later].astype(np.int64) - 1) + np.uint64(1)
        log = alone[which]
        maybe = np.flatnonzero(end[which] > 0)
        at, seen = self.contexts.successor(start[which[maybe]] + before[maybe])
        seen &= at < end[which[maybe]]
        log[maybe[seen]] = self.pairs.at(at[seen])
        return count[which], log


def _tokens(text: str | None) -> np.ndarray:
    """Hashes of the lower-cased (A-Z) words of a whole text and its end."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    out = np.empty(len(words) + 1, np.uint64)
    out[:-1] = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    out[-1] = END
    return out


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[bool], list[np.ndarray]]]:
    """Ids, training marks and tokens of texts, about ``BLOCK`` tokens at a time."""
    ids, learn, tokens, size = [], [], [], 0
    for batch in batches:
        for d, mark, text in zip(*(batch.column(i) for i in range(3))):
            ids.append(d.as_py())
            learn.append(bool(mark.as_py()))
            tokens.append(_tokens(text.as_py()))
            size += len(tokens[-1])
            if size >= BLOCK:
                yield ids, learn, tokens
                ids, learn, tokens, size = [], [], [], 0
    if ids:
        yield ids, learn, tokens


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, learn, tokens in _blocks(batches):
        if any(learn):
            word, n = np.unique(np.concatenate([t for t, mark in zip(tokens, learn) if mark]), return_counts=True)
            yield pa.record_batch({"word": pa.array(word.view(np.int64)), "n": pa.array(n.astype(np.int64))})


def corpus_statistics(texts: DataFrame, share: float) -> CorpusStatistics:
    """Counts over all training texts of ``texts`` (id, mark, text)."""
    counts = materialize(
        texts.filter(texts[1]).mapInArrow(_word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")),
        "word-counts",
    )
    end = int(END.astype(np.int64))
    s = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"),
        F.count("*").alias("words"),
        F.count_if(F.col("n") == 1).alias("once"),
        F.coalesce(F.max(F.when(F.col("word") == end, F.col("n"))), F.lit(0)).alias("texts"),
    ).first()
    often = counts.filter(F.col("n") > share * s["tokens"]).collect()  # at most 1 / share rows
    frequent = {r["word"] % (1 << 64): r["n"] for r in often}
    return CorpusStatistics(s["tokens"], s["words"], s["once"], s["texts"], frequent)


_DEALT = """shard int, block long, words array<long>, runs array<int>, before array<int>, doc array<int>,
    learn array<boolean>, ids array<long>, sizes array<int>"""
_PARTS = """block long, ids array<long>, learn array<boolean>, sizes array<int>, doc array<int>, known array<int>,
    base array<double>, score array<double>"""


def _deal(batches: Iterator[pa.RecordBatch], shards: int, frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row per block and shard with the shard's tokens, sorted by word, and
    one with the block's texts."""
    from pyspark import TaskContext

    block = TaskContext.get().partitionId() << 32  # the same if the task runs again
    for ids, learn, tokens in _blocks(batches):
        size = np.array([len(t) for t in tokens])
        word = np.concatenate(tokens)
        doc = np.repeat(np.arange(len(ids), dtype=np.int32), size)
        before = np.concatenate([[END], word[:-1]])  # a text starts after an end
        low = (before & np.uint64(0xFFFFFFFF)).astype(np.uint32)
        mixed = (before ^ word) * np.uint64(0x9E3779B97F4A7C15)
        way = np.where(np.isin(word, frequent), mixed, word)
        way = (way >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)
        order = np.lexsort((word, way))
        word, low, doc, way = word[order], low[order].view(np.int32), doc[order], way[order]
        ends = np.searchsorted(way, np.arange(shards + 1, dtype=np.uint64))
        marks = np.array(learn)
        kinds = [pa.int32(), pa.int64(), *[pa.list_(t) for t in (pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.bool_(), pa.int64(), pa.int32())]]
        names = ["shard", "block", "words", "runs", "before", "doc", "learn", "ids", "sizes"]
        rows = [(block % shards, block, None, None, None, None, marks, ids, size.astype(np.int32))]
        for k in range(shards):
            a, b = ends[k], ends[k + 1]
            if a < b:
                new = np.flatnonzero(np.concatenate([[True], word[a + 1 : b] != word[a : b - 1]]))
                runs = np.diff(np.append(new, b - a)).astype(np.int32)
                rows.append((k, block, word[a:b][new].view(np.int64), runs, low[a:b], doc[a:b], marks[doc[a:b]], None, None))
        for row in rows:
            yield pa.record_batch([pa.array([v], t) for v, t in zip(row, kinds)], names=names)
        block += 1


def _flat(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False)


def _score_shard(rows: pa.Table, stats: CorpusStatistics, weight: float) -> pa.Table:
    """Build the shard's trie from its training tokens and look up all tokens."""
    own = rows.filter(rows.column("words").is_valid())
    texts = rows.filter(rows.column("ids").is_valid())
    out = [dict(block=r["block"], ids=r["ids"], learn=r["learn"], sizes=r["sizes"]) for r in texts.select(["block", "ids", "learn", "sizes"]).to_pylist()]
    if own.num_rows:
        word = np.repeat(_flat(own.column("words")).view(np.uint64), _flat(own.column("runs")))
        before = _flat(own.column("before")).view(np.uint32).astype(np.uint64)
        learn = _flat(own.column("learn"))
        trie = Trie(word[learn], before[learn], stats, weight)
        count, log = trie.look_up(word, before)
        base = np.log10(count + 1)
        # A word is also what the next one follows.
        log -= np.where(word == END, 0, np.log10(count + weight))
        doc = _flat(own.column("doc"))
        at = 0
        for block, n in zip(own.column("block").to_pylist(), own.column("doc").combine_chunks().value_lengths().to_pylist()):
            d = doc[at : at + n]
            sums = [np.bincount(d, x[at : at + n]) for x in ((count > 0).astype(float), base, log)]
            has = np.unique(d)
            out.append(dict(block=block, doc=has, known=sums[0][has].astype(np.int32), base=sums[1][has], score=sums[2][has]))
            at += n
    return pa.Table.from_pylist(out, schema=_PARTS_ARROW)


_PARTS_ARROW = pa.schema(
    [("block", pa.int64())]
    + [
        (n, pa.list_(t))
        for n, t in {
            "ids": pa.int64(), "learn": pa.bool_(), "sizes": pa.int32(), "doc": pa.int32(),
            "known": pa.int32(), "base": pa.float64(), "score": pa.float64(),
        }.items()
    ]
)


def _add_up(rows: pa.Table) -> pa.Table:
    """The texts of a block with the sums of their parts from all shards."""
    texts = rows.filter(rows.column("ids").is_valid())
    parts = rows.filter(rows.column("doc").is_valid())
    ids = _flat(texts.column("ids"))
    doc = _flat(parts.column("doc"))
    known, base, score = (np.bincount(doc, _flat(parts.column(c)), len(ids)) for c in ("known", "base", "score"))
    return pa.table(
        {
            "doc_id": pa.array(texts.column("ids").combine_chunks().flatten()),
            "learned": texts.column("learn").combine_chunks().flatten(),
            "n_tokens": pa.array(_flat(texts.column("sizes")).astype(np.int64)),
            "n_known": pa.array(known.astype(np.int64)),
            "base": pa.array(base),
            "score": pa.array(score),
        }
    )


def score_texts(
    docs: DataFrame, learn: Column, doc_id: str = "doc_id", text: str = "text", weight: float = WEIGHT
) -> DataFrame:
    """``doc_id, learned, n_tokens, n_known, train_tokens, base_score, score`` per row.

    Learns from all whole texts where ``learn`` is true and scores every text.
    ``score`` is the model's log10 probability of the text, ``base_score`` that
    of single words with one added to every count. A null text is empty and
    consists of its end. Shards grow in number, not in size, with the corpus.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(learn, F.lit(False)).alias("learn"), F.col(text).alias("text"))
    stats = corpus_statistics(texts, FREQUENT)
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(1, round(size / 6 / SHARD))
    frequent = np.array(sorted(stats.frequent), np.uint64)
    dealt = texts.mapInArrow(lambda it: _deal(it, shards, frequent), _DEALT)
    parts = dealt.groupBy("shard").applyInArrow(lambda t: _score_shard(t, stats, weight), _PARTS)
    sums = parts.groupBy("block").applyInArrow(
        _add_up, "doc_id long, learned boolean, n_tokens long, n_known long, base double, score double"
    )
    return sums.select(
        "doc_id",
        "learned",
        "n_tokens",
        "n_known",
        F.lit(stats.tokens).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * float(np.log10(stats.tokens + stats.distinct + 1))).alias("base_score"),
        (F.col("score") - float(np.log10(stats.texts + weight))).alias("score"),
    )

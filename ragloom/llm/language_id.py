"""The languages of a text, word by word.

A word's script decides which languages are possible at all. Each of them
scores the word by its runs of three letters. A Viterbi pass then finds the
best labelling of the words in a row, where every change of language costs a
penalty, so single odd words don't split a text but quoted passages do.
"""

from __future__ import annotations

import bisect
import math
import unicodedata
from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ragloom.llm.native import labelled_sample
from ragloom.sources.store import ship_package

#: First code points of Unicode ranges and the script that their letters belong to.
SCRIPT_RANGES = [
    (0x0000, "latin"),
    (0x0370, "greek"),
    (0x0400, "cyrillic"),
    (0x0530, "armenian"),
    (0x0590, "hebrew"),
    (0x0600, "arabic"),
    (0x0900, "indic"),
    (0x0E00, "thai"),
    (0x10A0, "georgian"),
    (0x1100, "hangul"),
    (0x1200, "other"),
    (0x1E00, "latin"),
    (0x1F00, "greek"),
    (0x2000, "other"),
    (0x3040, "kana"),
    (0x3400, "han"),
    (0xA000, "other"),
    (0xAC00, "hangul"),
    (0xD7B0, "other"),
    (0xF900, "han"),
    (0xFB00, "other"),
]
_STARTS = [a for a, _ in SCRIPT_RANGES]
#: Log-probability that a change of language costs.
SWITCH = 12.0
#: Words whose scores a task remembers.
CACHE = 500_000
IMPOSSIBLE = -50.0


def script_of(letter: str) -> str:
    return SCRIPT_RANGES[bisect.bisect_right(_STARTS, ord(letter)) - 1][1]


def _letters(word: str) -> str:
    word = unicodedata.normalize("NFC", word)
    return word if word.isalpha() else "".join(filter(str.isalpha, word))


def _runs(word: str) -> list[str]:
    padded = f" {word} "
    return [padded[i : i + 3] for i in range(len(padded) - 2)]


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    runs: dict[str, tuple[float, ...]]  # log-probability per language
    unseen: tuple[float, ...]
    scripts: dict[str, tuple[bool, ...]]  # which languages use a script


def fit_language_model(texts: DataFrame, labels: DataFrame, rows_per_language: int = 1000) -> LanguageModel:
    """Count letter runs in at most ``rows_per_language`` texts of each language.

    ``texts`` has columns ``id, text`` and ``labels`` has ``id, language``. Nulls
    are left out.
    """
    found: dict[str, list[str]] = defaultdict(list)
    for r in labelled_sample(texts, labels, rows_per_language).collect():
        found[r["label"]].append(r["text"])
    languages = sorted(found)
    counts: list[Counter] = []
    scripts: dict[str, list[bool]] = defaultdict(lambda: [False] * len(languages))
    for i, name in enumerate(languages):
        words: Counter = Counter()
        for text in found[name]:
            words.update(text.lower().split())
        runs: Counter = Counter()
        letters: Counter = Counter()
        for raw, n in words.items():
            if word := _letters(raw):
                letters[script_of(word[0])] += n
                for run in _runs(word):
                    runs[run] += n
        for script, n in letters.items():  # stray words don't open a script
            scripts[script][i] = n > 0.001 * letters.total()
        counts.append(runs)
    every = set().union(*counts)
    total = [c.total() + 0.5 * (len(every) + 1) for c in counts]
    return LanguageModel(
        languages,
        {r: tuple(math.log((c[r] + 0.5) / t) for c, t in zip(counts, total)) for r in every},
        tuple(math.log(0.5 / t) for t in total),
        {s: tuple(v) for s, v in scripts.items()},
    )


class _Scores(dict):
    """Number of each word's row in a growing table of scores; 0: no letters."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.reset()

    def reset(self) -> None:
        self.clear()
        self.used = 1
        self.table = np.zeros((1024, len(self.model.languages)))

    def __missing__(self, raw: str) -> int:
        m = self.model
        word = _letters(raw)
        if not word:
            self[raw] = 0
            return 0
        if self.used == len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        rows = [m.runs.get(r, m.unseen) for r in _runs(word)]
        score = [sum(column) for column in zip(*rows)]
        allowed = m.scripts.get(script_of(word[0]))
        if allowed and any(allowed) and not all(allowed):
            score = [s if ok else s + IMPOSSIBLE for s, ok in zip(score, allowed)]
        self.table[self.used] = score
        self[raw] = self.used
        self.used += 1
        return self.used - 1


def best_labels(scores: np.ndarray, switch: float) -> np.ndarray:
    """The labelling of rows with the largest total score, less ``switch`` for
    every change of label."""
    total = scores.sum(axis=0)
    top = int(total.argmax())
    # Leaving the overall best language for a while costs a change at least, and
    # doing without it altogether one between the first and the last language.
    lead = np.cumsum(scores - scores[:, top : top + 1], axis=0)
    before = np.concatenate([np.zeros((1, lead.shape[1])), lead[:-1]])
    stretch = (lead - np.minimum.accumulate(before, axis=0)).max()
    ends = lead.max() + (lead[-1] - before).max()
    if stretch <= switch and ends <= switch:
        return np.full(len(scores), top)
    # Plain lists: there are few languages, and a step depends on the one before.
    value, values = [0.0] * scores.shape[1], []
    for row in scores.tolist():
        least = max(value) - switch
        value = [(v if v > least else least) + x for v, x in zip(value, row)]
        values.append(value)
    label = value.index(max(value))
    labels = [label]
    for value in reversed(values[:-1]):
        if value[label] < (best := max(value)) - switch:
            label = value.index(best)
        labels.append(label)
    return np.array(labels[::-1])


def language_spans(df: DataFrame, model: LanguageModel, text: str = "text", switch: float = SWITCH) -> Column:
    """A struct of ``language``, ``score`` and ``spans`` for each whole text.

    ``spans`` lists ``language, first_word, n_words`` over the words between
    white space. ``language`` is the one with most words that hold a letter,
    the first by name on a tie, and ``score`` its share of them. A text that is null or has no
    letter gets ``und``, 0 and no spans.
    """
    ship_package(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(model)  # bounded by the rows it was fitted on
    kind = "language string, score double, spans array<struct<language string, first_word int, n_words int>>"

    @F.pandas_udf(kind)
    def label(batches: pd.Series) -> pd.DataFrame:
        names = shared.value.languages
        known = _Scores(shared.value)
        out = []
        for t in batches:
            if len(known) > CACHE:
                known.reset()
            words = (t or "").lower().split()
            rows = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
            if not names or not rows.any():
                out.append(("und", 0.0, []))
                continue
            labels = best_labels(known.table[rows], switch)
            count = np.bincount(labels[rows > 0], minlength=len(names))
            top = int(count.argmax())
            first = np.flatnonzero(np.concatenate([[True], labels[1:] != labels[:-1]]))
            size = np.diff(np.append(first, len(labels)))
            spans = [
                {"language": names[labels[a]], "first_word": a, "n_words": n}
                for a, n in zip(first.tolist(), size.tolist())
            ]
            out.append((names[top], count[top] / count.sum(), spans))
        return pd.DataFrame(out, columns=["language", "score", "spans"])

    return label(F.col(text))

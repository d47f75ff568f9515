"""Text quality from how well a text compresses next to good and bad examples.

Two Zstandard dictionaries are built, one from good and one from bad labelled
texts. A text that shares patterns with one class compresses better with that
class's dictionary, so the difference of both compressed sizes, divided by the
text's length, says which class it resembles. A logistic curve, fitted on
labelled texts the dictionaries have not seen, turns it into a probability.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ragloom.llm.native import labelled_sample
from ragloom.sources.store import materialize, ship_package

#: Bytes compressed at a time: a dictionary helps most at the start of its
#: input, so long texts are measured in blocks that all get the same help.
BLOCK = 2048
LEVEL = 3
#: Length at which a text's own evidence counts half.
HALF_EVIDENCE = 300


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    slope: float
    bias: float


def _compressors(good: bytes, bad: bytes) -> list[zstandard.ZstdCompressor]:
    out = []
    for raw in (good, bad):
        d = zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        d.precompute_compress(level=LEVEL)
        out.append(
            zstandard.ZstdCompressor(
                dict_data=d, write_content_size=False, write_checksum=False, write_dict_id=False
            )
        )
    return out


def _size_difference(text: str | None, compressors: list[zstandard.ZstdCompressor]) -> float:
    """Bytes saved per byte by the good dictionary over the bad one, less for
    short texts, whose sizes say little."""
    data = (text or "").encode("utf-8", "replace")
    if not data:
        return 0.0
    good, bad = compressors
    saved = 0
    for at in range(0, len(data), BLOCK):
        block = data[at : at + BLOCK]
        saved += len(bad.compress(block)) - len(good.compress(block))
    return saved / (len(data) + HALF_EVIDENCE)


def _dictionary(excerpts: list[str]) -> bytes:
    return "\n".join(excerpts).encode("utf-8", "replace").ljust(8)  # shorter ones are not accepted


def _fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Newton steps on the weighted, lightly penalised log-likelihood."""
    scale = float(np.std(x)) or 1.0
    a = np.column_stack([x / scale, np.ones_like(x)])
    w = np.zeros(2)
    ridge = np.diag([1e-2, 1e-6])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        gradient = a.T @ (weight * (y - p)) - ridge @ w
        curve = (a * (weight * p * (1 - p))[:, None]).T @ a + ridge
        step = np.linalg.solve(curve, gradient)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(w[0] / scale), float(w[1])


def fit_quality_model(
    texts: DataFrame, labels: DataFrame, rows_per_class: int = 2000, dictionary_chars: int = 1 << 19
) -> QualityModel:
    """Learn from at most ``rows_per_class`` labelled texts of each class.

    ``texts`` has columns ``id, text`` and ``labels`` has ``id, label``, where 1
    is good and 0 bad. Texts go to one half of the sample or the other by their
    hash. One half fills the dictionaries: of each text the middle, as long as
    ``dictionary_chars`` allows when all texts of the class get the same share. The
    other half fits the curve, weighted to the classes' true shares. Whole texts
    stay on the executors. Nulls are left out. With one class only, every text
    gets that class's smoothed share.
    """
    known = labels.toDF("id", "label").filter("label in (0, 1)")
    counts = {int(r["label"]): r["count"] for r in known.groupBy("label").count().collect()}
    share = (counts.get(1, 0) + 1) / (sum(counts.values()) + 2)
    order = F.xxhash64("text")
    sample = materialize(
        labelled_sample(texts, known, rows_per_class).select("text", F.col("label").cast("int").alias("label"), order.alias("order")),
        "quality-sample",
    )
    fill, rest = sample.filter("order % 2 = 0"), sample.filter("order % 2 <> 0")
    each = F.floor(F.lit(dictionary_chars) / F.count("*").over(Window.partitionBy("label"))).cast("int")
    middle = F.substring("text", F.greatest(F.lit(1), F.floor((F.length("text") - F.col("each")) / 2).cast("int") + 1), F.col("each"))
    excerpts: dict[int, list[str]] = {0: [], 1: []}
    for r in fill.withColumn("each", each).select("label", "order", middle.alias("excerpt")).orderBy("order", "excerpt").collect():
        excerpts[r["label"]].append(r["excerpt"])
    blank = QualityModel(_dictionary(excerpts[1]), _dictionary(excerpts[0]), 0.0, float(np.log(share / (1 - share))))
    seen = rest.select("label", _differences(rest, blank)(F.col("text")).alias("x")).orderBy("label", "x").collect()
    y, x = np.array([r["label"] for r in seen], float), np.array([r["x"] for r in seen], float)
    n_good, n_bad = int(y.sum()), int((1 - y).sum())
    if not n_good or not n_bad:
        return blank
    weight = np.where(y == 1, share * len(y) / n_good, (1 - share) * len(y) / n_bad)
    slope, bias = _fit_logistic(x, y, weight)
    return QualityModel(blank.good, blank.bad, slope, bias)


def _differences(df: DataFrame, model: QualityModel) -> Callable[[Column], Column]:
    """``_size_difference`` of whole texts as a function of a column."""
    ship_package(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(model)  # two dictionaries of fixed size

    @F.pandas_udf("double")
    def differences(texts: pd.Series) -> pd.Series:
        pair = _compressors(shared.value.good, shared.value.bad)
        return pd.Series([_size_difference(t, pair) for t in texts], dtype=float)

    return differences


def quality_score(df: DataFrame, model: QualityModel, text: str = "text") -> Column:
    """Probability, 0 to 1, that a text is good; whole texts are compressed.

    A null or empty text gives no evidence and gets the curve's value at zero.
    """
    x = _differences(df, model)(F.col(text))
    return 1 / (1 + F.exp(-(x * model.slope + model.bias)))

"""Fill-in-the-middle texts against a plain rearrangement, and exact round trips."""

import hashlib
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ragloom.llm.fill_in_middle import (
    ORDERS,
    SENTINELS,
    arrange,
    cut,
    fill_in_middle,
    restore_text,
    restored,
    sha256_of,
    text_of,
)

MARKS = [s.encode() for s in SENTINELS]

# Made-up texts: no last newline, only newlines, a sentinel, wide characters, one very long text.
TEXTS = [None, "", "\n", "\n\n\n", "one", "a\nb", "a\nb\n", "ä\n€uro\r\n\U0001f600 x\n", "has <M> inside\nb", "<P", "a<\n<\n<", "x\n" * 200_000, "a\nb"]


def plain_version(text, doc_id, seed=7):
    """What the rules say, written with lists of lines."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or any(s in text for s in SENTINELS):
        return len(lines), "plain", None, None, text
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    p, m, s = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < 50:
        return len(lines), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(lines), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


@pytest.fixture(scope="module")
def made(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(None, "a\nb\nc", "clash"), (11, "x\n" * 200_000, "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string").withColumn("output", F.lit(1))
    out = docs.select("doc_id", "text", fill_in_middle(F.col("text"), F.col("doc_id")).alias("made"))
    return out.withColumn("back", restore_text(F.col("made.output"), F.col("made.form"))).collect()


def test_equals_plain_version(made):
    assert len(made) == len(TEXTS) + 2
    for r in made:
        n, form, prefix, middle, output = plain_version(r["text"], r["doc_id"])
        assert r["made"][:4] == (n, form, prefix, middle), r["doc_id"]
        assert bytes(r["made"]["output"]).decode() == output
        assert r["made"]["output_sha256"] == hashlib.sha256(output.encode()).hexdigest()
        assert bytes(r["back"]).decode() == (r["text"] or "")
    assert {r["made"]["form"] for r in made} == {"plain", "psm", "spm"}


def test_empty_table_and_shares(spark):
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.lit("a\nb\n").alias("text"))
    made = fill_in_middle(F.col("text"), F.col("doc_id"), percent=30, suffix_first_percent=0)
    assert docs.limit(0).select(made).count() == 0
    forms = dict(docs.select(made.alias("m")).groupBy("m.form").count().collect())
    assert 80 < forms["psm"] < 160 and set(forms) == {"plain", "psm"}


def test_sentinels_must_be_recognisable():
    for wrong in (("<P>", "<P>", "<S>"), ("a", "b", "c"), ("<a<", "<b", "<c"), ("", "<M>", "<S>")):
        with pytest.raises(ValueError):
            fill_in_middle(F.lit("x"), F.lit(1), sentinels=wrong)


@given(st.text(alphabet="<PMS\nx", max_size=30), st.integers(0, 30), st.integers(0, 30), st.sampled_from(sorted(ORDERS)))
def test_pieces_go_back_into_place(text, a, b, form):
    body = text.encode()
    a, b = sorted((min(a, len(body)), min(b, len(body))))
    if any(m in body for m in MARKS):
        return
    prefix, rest = cut([(body, 0, len(body))], a)
    middle, suffix = cut(rest, b - a)
    out = arrange((prefix, middle, suffix), ORDERS[form], MARKS)
    assert sha256_of(out) == hashlib.sha256(text_of(out)).hexdigest()
    assert text_of(restored(text_of(out), form, MARKS)) == body

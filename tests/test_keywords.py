"""Keyword search against plain Python, over made-up chunks of common and rare words."""

import math
import random
import re
from collections import Counter

import pytest
from ragloom.plans import retrieval


def plain_search(questions, chunks, k):
    split = lambda t: [w.lower() for w in re.findall(r"[^\W_]+", t or "")]
    texts = {i: Counter(split(t)) for i, t in chunks}
    n = Counter(w for c in texts.values() for w in c)
    mean = sum(c.total() for c in texts.values()) / len(texts)
    out = {}
    for q in {q for q in questions if q is not None}:
        scores = {}
        for i, c in texts.items():
            for w in set(split(q)) & set(c):
                length = 1.2 * (0.25 + 0.75 * c.total() / mean)
                scores[i] = scores.get(i, 0) + math.log(1 + (len(texts) - n[w] + 0.5) / (n[w] + 0.5)) * 2.2 * c[w] / (c[w] + length)
        best = sorted(scores, key=lambda i: (-round(scores[i], 6), i))[:k]
        out |= {(q, rank): (i, pytest.approx(scores[i])) for rank, i in enumerate(best, 1)}
    return out


def test_trace_questions_over_crawl(spark, sf0001):
    chunks = [(r.id, r.content) for r in retrieval.crawl_chunks(spark, sf0001).collect()]
    questions = [r.question for r in retrieval.load_traces(spark, sf0001).collect()]
    got = {(r.question, r.rank): (r.id, r.score) for r in retrieval.keyword_search(spark, sf0001).collect()}
    assert got and got == plain_search(questions, chunks, 5)


def _most_rows(df):
    """The most rows that a step of the query's plan put out."""
    df.collect()
    most, plans = 0, [df._jdf.queryExecution().executedPlan()]
    while plans:
        plan = plans.pop()
        kind, inner = plan.getClass().getSimpleName(), plan.children()
        if kind == "AdaptiveSparkPlanExec":
            plans.append(plan.executedPlan())
        elif kind.endswith("QueryStageExec"):
            plans.append(plan.plan())
        plans += [inner.apply(i) for i in range(inner.size())]
        rows = plan.metrics().get("numOutputRows")
        most = max(most, rows.get().value() if rows.isDefined() else 0)
    return most

"""Batch calls to outside models and judges that survive failures.

A model answers a batch of rows per call. When a call fails, its batch is cut
in half and each half is tried again, until a row that makes its call fail
stands alone. That row gets no answer and the error text, all others are
answered. A bad row in a batch of ``n`` costs about ``2 log2 n`` further calls.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Longest error text kept per row.
MAX_ERROR = 1000
NO_ANSWER = "the call returned no answer"


def answer_batch(call: Callable[..., pd.Series], *columns: pd.Series) -> tuple[list, list]:
    """``answers, errors``: what ``call`` returns for each row, and why it failed.

    Exactly one of the two is null for each row. A null answer counts as a failed
    call, and a call that returns another number of answers than rows as well.
    """
    n = len(columns[0])
    if n == 0:
        return [], []
    try:
        answers = list(call(*columns))
        if len(answers) != n:
            raise ValueError(f"{len(answers)} answers for {n} rows")
        missing = [bool(pd.isna(a)) if pd.api.types.is_scalar(a) else False for a in answers]
        return [None if m else a for a, m in zip(answers, missing)], [NO_ANSWER if m else None for m in missing]
    except Exception as e:
        if n == 1:
            return [None], [f"{type(e).__name__}: {e}"[:MAX_ERROR]]
    halves = [answer_batch(call, *(c.iloc[part] for c in columns)) for part in (slice(None, n // 2), slice(n // 2, None))]
    return halves[0][0] + halves[1][0], halves[0][1] + halves[1][1]


def batch_call(call: Callable[..., pd.Series], answer_type: T.DataType = T.StringType()) -> Callable[..., Column]:
    """``call`` as a function of columns, giving a struct ``(answer, error)``.

    A ``load`` method of ``call`` runs once per task before the first batch. If it
    fails, the task fails, as no row could be answered.
    """

    @F.pandas_udf(T.StructType([T.StructField("answer", answer_type), T.StructField("error", T.StringType())]))
    def run(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        load = getattr(call, "load", None)
        if load is not None:
            load()
        for columns in batches:
            answers, errors = answer_batch(call, *columns)
            yield pd.DataFrame({"answer": pd.Series(answers, dtype=object), "error": pd.Series(errors, dtype=object)})

    return run

"""Catalog functions: prompts over columns and the agent's deployable tools.

``apply_prompt`` renders a prompt template per row with native string
functions and sends the prompts, a batch at a time, to the caller's model;
answers are written once so the model is not called again by later actions.

``register_tool_functions`` makes every deployable tool of a catalogue
callable from SQL. A tool is implemented either by a SQL expression body
(registered as a temporary SQL function, which stays in the JVM) or by a
Python batch function (registered as an Arrow UDF). Deployable tools without
an implementation are reported and left unregistered; in particular nothing
here executes code taken from the data.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ragloom.functions.calls import batch_call
from ragloom.functions.judges import Model
from ragloom.sources.store import materialize, ship_package

# Prompt templates of the preset functions; {text} is the input column and
# the other fields are parameters.
SUMMARIZE = "Summarize the following text in at most {max_words} words.\n\n{text}"
TRANSLATE = "Translate the following text to {language}.\n\n{text}"
ASK = "{text}"


def render(template: str, text: F.Column, **params) -> F.Column:
    """The template with ``{text}`` replaced by the column and other fields by
    their parameter values (as literals)."""
    before, sep, after = template.partition("{text}")
    fmt = lambda s: s.format(**params) if params else s
    if not sep:
        return F.lit(fmt(before))
    return F.concat(F.lit(fmt(before)), F.coalesce(text, F.lit("")), F.lit(fmt(after)))


def apply_prompt(df: DataFrame, text_col: str, template: str, model: Model, out: str = "response", **params) -> DataFrame:
    """Adds ``out``, the model's answer to the rendered prompt of each row, and
    ``<out>_error``, why its call failed. One of the two is null."""
    ship_package(df.sparkSession)
    prompt = render(template, F.col(text_col), **params)
    asked = df.select("*", batch_call(model)(prompt, F.col(text_col)).alias("_call"))
    answers = {out: F.col("_call.answer"), f"{out}_error": F.col("_call.error")}
    return materialize(asked.withColumns(answers).drop("_call"), "prompt-answers")


def summarize(df: DataFrame, text_col: str, model: Model, max_words: int = 50, out: str = "summary") -> DataFrame:
    return apply_prompt(df, text_col, SUMMARIZE, model, out, max_words=max_words)


def translate(df: DataFrame, text_col: str, model: Model, language: str, out: str = "translation") -> DataFrame:
    return apply_prompt(df, text_col, TRANSLATE, model, out, language=language)


def ask_ai(df: DataFrame, text_col: str, model: Model, out: str = "answer") -> DataFrame:
    return apply_prompt(df, text_col, ASK, model, out)


@dataclass
class ToolImpl:
    """A tool body: ``sql`` (an expression over the parameter ``text``) or
    ``python`` (a batch function from a string Series to a string Series)."""

    sql: str | None = None
    python: Callable[[pd.Series], pd.Series] | None = None


def _python_tool(fn: Callable[[pd.Series], pd.Series]):
    @F.pandas_udf(T.StringType())
    def tool(s: pd.Series) -> pd.Series:
        return pd.Series(fn(s), index=s.index).astype(object)

    return tool


def register_tool_functions(
    spark: SparkSession,
    tools: DataFrame,
    impls: Mapping[str, ToolImpl],
    max_tools: int = 1000,
    prefix: str = "tool_",
) -> DataFrame:
    """Register each deployable tool that has an implementation.

    The function takes the tool's name unless that would shadow a function
    the session already has (such as the built-in ``translate``); then it is
    registered as ``prefix + name``. Returns one row per catalogue tool:
    ``(tool_name, deploy, registered, function_name, kind, reason)``.
    Registering again replaces the earlier function.
    """
    rows = tools.select("tool_name", "deploy").limit(max_tools + 1).collect()
    if len(rows) > max_tools:
        raise ValueError(f"catalogue holds more than {max_tools} tools")
    ours = set(getattr(spark, "_ragloom_tools", set()))
    report = []
    for r in sorted(rows, key=lambda r: r.tool_name):
        name, deploy = r.tool_name, bool(r.deploy)
        impl = impls.get(name)
        if not deploy:
            report.append((name, deploy, False, None, None, "not deployable"))
            continue
        if impl is None:
            report.append((name, deploy, False, None, None, "no implementation"))
            continue
        fname = name if (name in ours or not spark.catalog.functionExists(name)) else f"{prefix}{name}"
        if impl.sql is not None:
            spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION `{fname}`(text STRING) RETURNS STRING RETURN {impl.sql}")
            kind = "sql"
        else:
            ship_package(spark)
            spark.udf.register(fname, _python_tool(impl.python))
            kind = "python"
        ours.add(fname)
        report.append((name, deploy, True, fname, kind, None))
    spark._ragloom_tools = ours
    return spark.createDataFrame(
        report, "tool_name string, deploy boolean, registered boolean, function_name string, kind string, reason string"
    )


def lead_words_sql(n: int) -> str:
    """SQL body of an extractive summary: the first ``n`` words of ``text``."""
    return f"array_join(slice(split(trim(text), '\\\\s+'), 1, {int(n)}), ' ')"


def tagged_translation(language: str) -> Callable[[pd.Series], pd.Series]:
    """Stand-in translator: marks the text with the target language."""
    return lambda s: s.map(lambda t: None if t is None else f"[{language}] {t}")

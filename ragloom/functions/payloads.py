"""Reading chat payloads of any shape with native variant expressions.

Requests and responses arrive as JSON text in several shapes: a bare list of
messages, ``{"input": [...]}``, ``{"messages": [...]}``, ``{"choices": [...]}``
and ``{"output": [...]}``, with message content either a string or a list of
parts. The text is parsed once into a ``VARIANT`` and every lookup is a
``try_variant_get``, so malformed input gives null instead of an error and
the whole extraction stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ragloom.functions.text import strip

_ARR = "array<variant>"


def parse(c: Column | str) -> Column:
    """JSON text to VARIANT; null when the text is not valid JSON."""
    return F.try_parse_json(F.col(c) if isinstance(c, str) else c)


def as_array(v: Column, path: str = "$") -> Column:
    """The array at ``path``, or null when it is missing or not an array."""
    return F.try_variant_get(v, path, _ARR)


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def is_string(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v) == F.lit("STRING"), F.lit(False))


def is_json_null(v: Column) -> Column:
    """True for a missing value or a JSON null."""
    return v.isNull() | F.is_variant_null(v)


def scalar_text(v: Column) -> Column:
    """Message content that is not a list: a string stripped, missing or null
    as '', anything else as its JSON text, stripped."""
    return (
        F.when(is_json_null(v), F.lit(""))
        .when(is_string(v), strip(F.try_variant_get(v, "$", "string")))
        .otherwise(strip(F.to_json(v)))
    )


def content_text(v: Column) -> Column:
    """Message content as text: list parts joined by one space, then stripped.

    Each object part gives its ``text`` ('' when absent); parts that are not
    objects are skipped. Other content is read by :func:`scalar_text`.
    """
    parts = as_array(v)
    joined = F.array_join(
        F.transform(
            F.filter(parts, is_object),
            lambda p: F.coalesce(F.try_variant_get(p, "$.text", "string"), F.lit("")),
        ),
        " ",
    )
    return F.when(parts.isNotNull(), strip(joined)).otherwise(scalar_text(v))


def _first(arr: Column, pred) -> Column:
    return F.get(F.filter(arr, pred), 0)


def _field_equals(name: str, value: str):
    return lambda m: F.coalesce(
        F.try_variant_get(m, f"$.{name}", "string") == F.lit(value), F.lit(False)
    )


def question_of(request: Column | str) -> Column:
    """The user's question in a request payload.

    Looks for the first message whose role is exactly ``user``: in the value
    itself when it is a list, else in its ``input`` list and then its
    ``messages`` list. Null stays null; text that is not JSON, and JSON with no
    user message, is returned unchanged.
    """
    raw = F.col(request) if isinstance(request, str) else request
    v = parse(raw)
    candidates = F.coalesce(
        as_array(v),
        F.concat(
            F.coalesce(as_array(v, "$.input"), F.array()),
            F.coalesce(as_array(v, "$.messages"), F.array()),
        ),
    )
    msg = _first(candidates, _field_equals("role", "user"))
    text = content_text(F.try_variant_get(msg, "$.content", "variant"))
    return F.when(raw.isNull(), F.lit(None)).when(v.isNull() | msg.isNull(), raw).otherwise(text)


def response_of(response: Column | str) -> Column:
    """The assistant's answer in a response payload.

    A list (or an object's ``output`` list): the content of the first item
    whose type is exactly ``message``. An object with a non-empty ``choices``
    list: ``choices[0].message.content`` read as a scalar, parts never joined.
    Null stays null; anything else is returned unchanged.
    """
    raw = F.col(response) if isinstance(response, str) else response
    v = parse(raw)
    choices = as_array(v, "$.choices")
    has_choices = F.coalesce(F.size(choices) > 0, F.lit(False))
    items = F.coalesce(as_array(v), as_array(v, "$.output"))
    msg = _first(items, _field_equals("type", "message"))
    choice_text = scalar_text(F.try_variant_get(F.get(choices, 0), "$.message.content", "variant"))
    item_text = content_text(F.try_variant_get(msg, "$.content", "variant"))
    return (
        F.when(raw.isNull(), F.lit(None))
        .when(v.isNull(), raw)
        .when(has_choices, choice_text)
        .when(msg.isNotNull(), item_text)
        .otherwise(raw)
    )


def json_field_text(v: Column, path: str) -> Column:
    """A JSON field as text: a string as is, other values as JSON, null when
    missing or JSON null."""
    f = F.try_variant_get(v, path, "variant")
    return (
        F.when(is_json_null(f), F.lit(None))
        .when(is_string(f), F.try_variant_get(f, "$", "string"))
        .otherwise(F.to_json(f))
    )

"""Training texts for filling in a missing middle, by a piece table.

A document is never copied while it is rearranged. It is a list of pieces
``(buffer, start, end)`` over two immutable buffers, its UTF-8 text and the
sentinels. A cut splits a piece in two, an arrangement puts the parts in
another order with a sentinel before each, and the inverse order restores the
text. Only the finished list is written out or hashed, piece by piece.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ragloom.sources.store import ship_package

Piece = tuple[bytes, int, int]

#: Before prefix, middle and suffix.
SENTINELS = ("<P>", "<M>", "<S>")
#: Order of prefix (0), middle (1) and suffix (2) in each form.
ORDERS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}


def cut(pieces: list[Piece], at: int) -> tuple[list[Piece], list[Piece]]:
    """The pieces before and after byte ``at`` of what the list stands for."""
    left, right = [], []
    for buffer, start, end in pieces:
        middle = start + min(max(at, 0), end - start)
        if middle > start:
            left.append((buffer, start, middle))
        if middle < end:
            right.append((buffer, middle, end))
        at -= end - start
    return left, right


def arrange(parts: Sequence[list[Piece]], order: Sequence[int], sentinels: Sequence[bytes]) -> list[Piece]:
    """The parts in another order, each behind its sentinel."""
    return [p for i in order for p in [(sentinels[i], 0, len(sentinels[i])), *parts[i]]]


def text_of(pieces: list[Piece]) -> bytes:
    return b"".join(memoryview(buffer)[start:end] for buffer, start, end in pieces)


def sha256_of(pieces: list[Piece]) -> str:
    digest = hashlib.sha256()
    for buffer, start, end in pieces:
        digest.update(memoryview(buffer)[start:end])
    return digest.hexdigest()


def restored(output: bytes, form: str, sentinels: Sequence[bytes]) -> list[Piece]:
    """The original text as pieces of an arranged one."""
    if form not in ORDERS:
        return [(output, 0, len(output))]
    order = ORDERS[form]
    parts, rest = [], [(output, 0, len(output))]
    for i, after in zip(order, [*order[1:], None]):
        _, rest = cut(rest, len(sentinels[i]))
        start = rest[0][1] if rest else len(output)
        end = len(output) if after is None else output.index(sentinels[after], start)
        part, rest = cut(rest, end - start)
        parts.append(part)
    return [p for i in np.argsort(order) for p in parts[i]]


def line_ends(text: bytes) -> np.ndarray:
    """Where each line ends: behind its newline, or at the end of the text."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    return ends if text.endswith(b"\n") or not text else np.append(ends, len(text))


def _checked(sentinels: Sequence[str]) -> list[bytes]:
    marks = [s.encode() for s in sentinels]
    joined = b"".join(marks)
    if len(marks) != 3 or len(set(marks)) != 3 or any(not m or joined.count(m[:1]) != 3 for m in marks):
        raise ValueError("three different sentinels are needed, with the same first character and it nowhere else")
    return marks


def _code_points(pieces: list[Piece]) -> int:
    return sum(len(str(memoryview(b)[s:e], "utf-8", "replace")) for b, s, e in pieces)


def fill_in_middle(
    text: Column,
    doc_id: Column,
    seed: int = 7,
    percent: int = 100,
    suffix_first_percent: int = 50,
    sentinels: Sequence[str] = SENTINELS,
    units: Callable[[bytes], np.ndarray] = line_ends,
) -> Column:
    """A document arranged for filling in its middle.

    A struct of ``n`` (units, by default lines), ``form``, ``prefix_chars``,
    ``middle_chars`` (code points), ``output`` (UTF-8 bytes) and
    ``output_sha256``. The text is cut behind two units that the SHA-256 of
    ``seed:doc_id`` draws, so a rerun gives the same cuts; a null id counts as
    an empty one. ``percent`` of the texts are arranged, and of these
    ``suffix_first_percent`` in the form ``spm`` (suffix, prefix, middle), the
    others as ``psm``. Empty and null texts and texts that hold a sentinel stay
    ``plain``, with null lengths of their parts.
    """
    marks = _checked(sentinels)
    ship_package(SparkSession.active())

    @F.pandas_udf("n long, form string, prefix_chars long, middle_chars long, output binary, output_sha256 string")
    def arranged(texts: pd.Series, draws: pd.Series) -> pd.DataFrame:
        rows = []
        for body, draw in zip(texts, draws):
            body = bytes(body)
            ends = units(body)
            h = [int(draw[i : i + 8], 16) for i in (0, 8, 16, 24)]
            whole = [(body, 0, len(body))]
            if not body or any(m in body for m in marks) or h[2] % 100 >= percent:
                rows.append((len(ends), "plain", None, None, body, sha256_of(whole)))
                continue
            first, second = sorted(x % (len(ends) + 1) for x in h[:2])
            at = [0, *ends.tolist()]
            prefix, rest = cut(whole, at[first])
            middle, suffix = cut(rest, at[second] - at[first])
            form = "spm" if h[3] % 100 < suffix_first_percent else "psm"
            out = arrange((prefix, middle, suffix), ORDERS[form], marks)
            rows.append((len(ends), form, _code_points(prefix), _code_points(middle), text_of(out), sha256_of(out)))
        frame = pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "output", "output_sha256"])
        return frame.astype({"n": "int64", "prefix_chars": "Int64", "middle_chars": "Int64"})

    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return arranged(F.coalesce(text, F.lit("")).cast("binary"), draw)


def restore_text(output: Column, form: Column, sentinels: Sequence[str] = SENTINELS) -> Column:
    """The original text (UTF-8 bytes) of an arranged one."""
    marks = _checked(sentinels)
    ship_package(SparkSession.active())

    @F.pandas_udf("binary")
    def original(outputs: pd.Series, forms: pd.Series) -> pd.Series:
        return pd.Series([text_of(restored(bytes(o), f, marks)) for o, f in zip(outputs, forms)], dtype="object")

    return original(output, form)

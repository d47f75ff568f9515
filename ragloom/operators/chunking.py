"""Chunking: article HTML to token-bounded, overlapping chunks with stable ids.

A document is split into plain-text sections at its top-level headers
(``html_sections``), consecutive sections are packed greedily up to half the
chunk size (``pack_sections``), and each pack is cut into overlapping token
windows (``split_text``). Chunks at or below the minimum size are dropped.

Tokens are runs of non-white-space characters, so counts are additive and
the packing fold keeps a running count instead of re-tokenising its buffer.
Only the HTML step is Python; packing and windowing are array expressions
evaluated per row, so chunking a corpus is a narrow stage with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ragloom.functions import html as H
from ragloom.functions.batches import slices
from ragloom.functions.text import PIECE_PATTERN, count_tokens, lstrip, md5_id, strip
from ragloom.operators.ingest import spread
from ragloom.sources.store import materialize

MAX_CHUNK = 500
MIN_CHUNK = 20
OVERLAP = 50

_CHUNK = T.StructType([T.StructField("content", T.StringType()), T.StructField("n_tokens", T.IntegerType())])

_SECTIONS = T.StructType(
    [T.StructField("sections", T.ArrayType(T.StringType())), T.StructField("error", T.StringType())]
)


def _check(max_chunk_size: int, chunk_overlap: int) -> None:
    if max_chunk_size < 1:
        raise ValueError("max_chunk_size must be positive")
    if not 0 <= chunk_overlap < max_chunk_size:
        raise ValueError("chunk_overlap must be >= 0 and below max_chunk_size")


def token_pieces(text: Column) -> Column:
    """Each token with the white space in front of it, in order."""
    return F.regexp_extract_all(text, F.lit(PIECE_PATTERN), 1)


def windows_of_pieces(pieces: Column, max_chunk_size: int = MAX_CHUNK, chunk_overlap: int = OVERLAP) -> Column:
    """Overlapping windows of at most ``max_chunk_size`` tokens, as an array of
    ``(content, n_tokens)``, from the pieces of :func:`token_pieces`.

    Window k covers tokens ``k*(m-o)`` to ``k*(m-o)+m-1`` and the windows stop
    at the first one that reaches the last token. Content runs from the first
    character of the window's first token to the last character of its last
    token, inner white space unchanged. Null or blank text gives no window.

    ``pieces`` should be a column computed beforehand: it is referenced once
    per window, and an expression inside a lambda is evaluated each time.
    """
    _check(max_chunk_size, chunk_overlap)
    m, step = max_chunk_size, max_chunk_size - chunk_overlap
    n = F.coalesce(F.size(pieces), F.lit(0))
    k_last = F.when(n <= m, F.lit(0)).otherwise(F.ceil((n - F.lit(m)) / F.lit(step)).cast("int"))
    windows = F.transform(
        F.sequence(F.lit(0), k_last),
        lambda k: F.struct(
            lstrip(F.array_join(F.slice(pieces, k * step + 1, F.lit(m)), "")).alias("content"),
            F.least(F.lit(m), n - k * step).cast("int").alias("n_tokens"),
        ),
    )
    return F.when(n > 0, windows).otherwise(F.array().cast(T.ArrayType(_CHUNK)))


def pack(sections: Column, max_chunk_size: int = MAX_CHUNK) -> Column:
    """Greedy merge of consecutive sections into packs, as an array of text.

    With threshold ``t = max_chunk_size / 2``: a section joins the buffer
    (followed by a newline) while the buffer's tokens plus its own stay
    within ``t``; otherwise the stripped buffer is emitted (when not empty)
    and the section starts a new buffer. A section over ``t`` stands alone.
    """
    t = max_chunk_size / 2
    init = F.struct(
        F.array().cast("array<string>").alias("packs"),
        F.lit("").alias("buf"),
        F.lit(0).alias("bt"),
    )

    def flush(acc: Column) -> Column:
        s = strip(acc["buf"])
        return F.when(s != F.lit(""), F.array_append(acc["packs"], s)).otherwise(acc["packs"])

    def step(acc: Column, s: Column) -> Column:
        ts = F.coalesce(count_tokens(s), F.lit(0))
        fits = (acc["bt"] + ts) <= F.lit(t)
        return F.when(
            fits,
            F.struct(acc["packs"].alias("packs"), F.concat(acc["buf"], s, F.lit("\n")).alias("buf"), (acc["bt"] + ts).alias("bt")),
        ).otherwise(
            F.struct(flush(acc).alias("packs"), F.concat(s, F.lit("\n")).alias("buf"), ts.alias("bt"))
        )

    return F.aggregate(F.coalesce(sections, F.array().cast("array<string>")), init, step, flush)


def sections_udf(headers: tuple[str, ...] = ("h1",)):
    """Arrow UDF: HTML to ``(sections, error)``; a failing document gives
    null sections and the error instead of failing the task."""

    @F.arrow_udf(_SECTIONS)
    def sections(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("sections", pa.list_(pa.string())), ("error", pa.string())])
        for pages in slices(batches):
            out = []
            for page in pages:
                try:
                    out.append({"sections": H.html_sections(page.as_py(), headers), "error": None})
                except Exception as e:
                    out.append({"sections": None, "error": f"{type(e).__name__}: {e}"})
            yield pa.array(out, kind)

    # Spark may run a deterministic function again wherever its column is used.
    return sections.asNondeterministic()


def with_sections(docs: DataFrame, text_col: str = "text", key: str = "url", headers: tuple[str, ...] = ("h1",)) -> DataFrame:
    return spread(docs, key).withColumn("_sec", sections_udf(headers)(F.col(text_col)))


def html_sections(docs: DataFrame, key_cols: list[str], text_col: str = "text", headers: tuple[str, ...] = ("h1",)) -> DataFrame:
    """One row per non-empty section, ``section_pos`` 0-based."""
    s = with_sections(docs.filter(F.col(text_col).isNotNull()), text_col, key_cols[0], headers)
    return s.select(*key_cols, F.posexplode("_sec.sections").alias("section_pos", "content")).withColumn(
        "section_pos", F.col("section_pos").cast("int")
    )


def pack_sections(docs: DataFrame, key_cols: list[str], text_col: str = "text", max_chunk_size: int = MAX_CHUNK, headers: tuple[str, ...] = ("h1",)) -> DataFrame:
    """One row per pack of each document's sections."""
    s = with_sections(docs.filter(F.col(text_col).isNotNull()), text_col, key_cols[0], headers)
    return s.select(*key_cols, F.posexplode(pack(F.col("_sec.sections"), max_chunk_size)).alias("pack_pos", "content")).select(
        *key_cols, F.col("pack_pos").cast("int"), "content", count_tokens("content").alias("n_tokens")
    )


def split_text(docs: DataFrame, key_cols: list[str], text_col: str = "text", max_chunk_size: int = MAX_CHUNK, chunk_overlap: int = OVERLAP) -> DataFrame:
    """One row per token window of each text, ``chunk_pos`` the window number."""
    _check(max_chunk_size, chunk_overlap)
    pieces = spread(docs, key_cols[0]).select(*key_cols, token_pieces(F.col(text_col)).alias("_pieces"))
    return pieces.select(
        *key_cols, F.posexplode(windows_of_pieces(F.col("_pieces"), max_chunk_size, chunk_overlap)).alias("chunk_pos", "c")
    ).select(*key_cols, F.col("chunk_pos").cast("int"), F.col("c.content").alias("content"), F.col("c.n_tokens").alias("n_tokens"))


def drop_short_chunks(chunks: DataFrame, min_chunk_size: int = MIN_CHUNK) -> DataFrame:
    """Chunks with strictly more than ``min_chunk_size`` tokens."""
    return chunks.filter(F.col("n_tokens") > F.lit(min_chunk_size))


def assign_chunk_ids(chunks: DataFrame, key: str = "url", pos: str = "chunk_pos") -> DataFrame:
    """Adds ``id``: a stable hash of ``key || '#' || pos`` (see ``chunk_id``)."""
    return chunks.withColumn("id", chunk_id(F.col(key), F.col(pos)))


def subword_token_counts(text: Column, tokenizer_file: str) -> Column:
    """Token count under a subword tokenizer read from a local ``tokenizers``
    file (opt-in; the default tokenizer is white-space runs). The file is
    loaded once per task in an Arrow iterator UDF and each batch is encoded
    at once."""

    @F.pandas_udf(T.IntegerType())
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        from tokenizers import Tokenizer

        tok = Tokenizer.from_file(tokenizer_file)
        for texts in batches:
            mask = texts.notna()
            out = pd.Series([None] * len(texts), index=texts.index, dtype="Int32")
            if mask.any():
                enc = tok.encode_batch(texts[mask].tolist(), add_special_tokens=False)
                out.loc[mask] = [len(e.ids) for e in enc]
            yield out

    return count(text)


def chunk_id(*parts: Column) -> Column:
    """Stable chunk id: first 15 hex digits of MD5 of the parts joined by '#'."""
    return md5_id(F.concat_ws("#", *[p.cast("string") for p in parts]))


def chunk_plain_text(
    docs: DataFrame,
    key: str = "doc_id",
    text_col: str = "text",
    max_chunk_size: int = MAX_CHUNK,
    chunk_overlap: int = OVERLAP,
    min_chunk_size: int = MIN_CHUNK,
) -> DataFrame:
    """Windows of each plain text, keeping those over ``min_chunk_size``.

    ``chunk_pos`` is the window number before dropping; the id hashes
    ``key || '#' || chunk_pos``.
    """
    w = drop_short_chunks(split_text(docs, [key], text_col, max_chunk_size, chunk_overlap), min_chunk_size)
    return assign_chunk_ids(w, key).select("id", key, "chunk_pos", "content", "n_tokens")


def chunk_documents(
    docs: DataFrame,
    key: str = "url",
    text_col: str = "text",
    max_chunk_size: int = MAX_CHUNK,
    min_chunk_size: int = MIN_CHUNK,
    chunk_overlap: int = OVERLAP,
    headers: tuple[str, ...] = ("h1",),
) -> tuple[DataFrame, DataFrame]:
    """Article HTML to chunks: sections, packs, windows, then the size floor.

    Returns ``(chunks, rejects)``. ``chunk_pos`` numbers a document's kept
    chunks by pack and then window; the id hashes ``url || '#' || chunk_pos``.
    Null or empty texts give nothing; documents whose HTML step fails go to
    ``rejects`` with the error. The sections are written once, so that both
    tables come from one parse.
    """
    _check(max_chunk_size, chunk_overlap)
    usable = docs.filter(F.col(text_col).isNotNull() & (F.col(text_col) != F.lit("")))
    s = materialize(with_sections(usable.select(key, text_col), text_col, key, headers).select(key, "_sec"), "sections")
    ok = s.filter(F.col("_sec.error").isNull()).select(
        key, F.transform(pack(F.col("_sec.sections"), max_chunk_size), token_pieces).alias("_pp")
    )
    windows = F.flatten(F.transform("_pp", lambda p: windows_of_pieces(p, max_chunk_size, chunk_overlap)))
    kept = F.filter(windows, lambda c: c["n_tokens"] > F.lit(min_chunk_size))
    chunks = ok.select(key, F.posexplode(kept).alias("chunk_pos", "c")).select(
        chunk_id(F.col(key), F.col("chunk_pos")).alias("id"),
        key,
        F.col("chunk_pos").cast("int"),
        F.col("c.content").alias("content"),
        F.col("c.n_tokens").alias("n_tokens"),
    )
    rejects = s.filter(F.col("_sec.error").isNotNull()).select(key, F.col("_sec.error").alias("error"))
    return chunks, rejects


def id_collisions(chunks: DataFrame, key_cols: list[str]) -> DataFrame:
    """Ids shared by distinct chunk keys (empty when ids are sound)."""
    return (
        chunks.groupBy("id")
        .agg(F.count_distinct(*[F.col(c) for c in key_cols]).alias("n"))
        .filter(F.col("n") > 1)
    )

"""Chunking and ingestion against plain-Python versions and hand-made pages."""

import hashlib
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ragloom.functions import html as H
from ragloom.operators import chunking as ch
from ragloom.operators import ingest as ing
from ragloom.plans import chunking as cplan



def py_windows(text, m, o):
    if text is None:
        return []
    pieces = [(mm.start(), mm.end()) for mm in re.finditer(r"\S+", text)]
    if not pieces:
        return []
    out, k, step = [], 0, m - o
    while True:
        sel = pieces[k * step : k * step + m]
        out.append((text[sel[0][0] : sel[-1][1]], len(sel)))
        if k * step + m >= len(pieces):
            break
        k += 1
    return out


def py_id(s):
    return int(hashlib.md5(s.encode("utf-8")).hexdigest()[:15], 16)


def test_split_text_matches_python(spark, sf001):
    docs = pq.read_table(f"{sf001}/documents.parquet").to_pylist()
    want = {}
    for d in docs:
        for k, (c, n) in enumerate(py_windows(d["text"], 500, 50)):
            want[(d["doc_id"], k)] = (c, n)
    got = {(r.doc_id, r.chunk_pos): (r.content, r.n_tokens) for r in cplan.split_text(spark, sf001).collect()}
    assert got == want


def test_chunk_plain_text_ids_and_floor(spark, sf001):
    rows = cplan.chunk_plain_text(spark, sf001).collect()
    assert rows and all(r.n_tokens > 20 for r in rows)
    assert all(r.id == py_id(f"{r.doc_id}#{r.chunk_pos}") for r in rows)
    assert len({r.id for r in rows}) == len(rows)


def test_count_tokens_is_additive(spark):
    # made-up texts with unusual white space
    texts = ["a b", " a b　c ", "", "   ", None, "x\x1cy", "one"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(ch.count_tokens("t")).collect()]
    assert got == [None if t is None else len(t.split()) for t in texts]


def test_window_examples(spark):
    df = spark.createDataFrame([(1, "a b c d e f g"), (2, None), (3, "  "), (4, " x  y ")], "k int, t string")
    got = {(r.k, r.chunk_pos): r.content for r in ch.split_text(df, ["k"], "t", 4, 1).collect()}
    assert got == {(1, 0): "a b c d", (1, 1): "d e f g", (4, 0): "x  y"}
    with pytest.raises(ValueError):
        ch.split_text(df, ["k"], "t", 4, 4)


def _pack_sizes(spark, sizes, m):
    secs = [" ".join(f"w{i}_{j}" for j in range(n)) for i, n in enumerate(sizes)]
    df = spark.createDataFrame([(secs,)], "s array<string>")
    packs = df.select(ch.pack(F.col("s"), m).alias("p")).collect()[0].p
    return [len(p.split()) for p in packs]


def test_pack_examples(spark):
    assert _pack_sizes(spark, [2, 3, 1, 7, 2], 10) == [5, 1, 7, 2]
    assert _pack_sizes(spark, [7, 2], 10) == [7, 2]
    assert _pack_sizes(spark, [], 10) == []


PAGE = """<html><head><script>var x = "</p><h1>no</h1></div>";</script><style>h1{}</style></head>
<body><div class="nav">menu</div>
<!-- <div class="theme-doc-markdown markdown">commented</div> -->
<div class="theme-doc-markdown markdown"><h1>Title &amp; more</h1><p>Intro<p>Second<br/>line
<div><ul><li>one</li><li>two</li></ul></div><h2>Sub</h2><h1>Next</h1>text <b>bold</b></div>
<div class="theme-doc-markdown markdown">second article</div></body></html>"""


def test_extract_article_cases():
    art = H.extract_article(PAGE)
    assert art.startswith('<div class="theme-doc-markdown markdown"><h1>Title')
    assert art.endswith("text <b>bold</b></div>")
    assert H.extract_article('<div class="markdown theme-doc-markdown">x</div>') is None
    assert H.extract_article("") is None and H.extract_article(None) is None
    assert H.extract_article('<div class="theme-doc-markdown markdown"><div>a</div> tail  ') == (
        '<div class="theme-doc-markdown markdown"><div>a</div> tail'
    )
    assert H.extract_article("<p>a</p><article id=a><p>x</p></article>", tag="article", css_class=None) == (
        "<article id=a><p>x</p></article>"
    )


def test_html_sections_cases():
    secs = H.html_sections(H.extract_article(PAGE))
    assert secs == ["Title & more\nIntro\nSecond\nline\none\ntwo\nSub", "Next\ntext bold"]
    assert H.html_sections("before<h1>A</h1>after") == ["before", "A\nafter"]
    assert H.html_sections("<h1></h1><h1>B</h1>") == ["B"]
    assert H.html_sections("<p>x<!-- hidden --></p><script>y</script>") == ["x"]


SITEMAP_NS = "http://www.sitemaps.org/schemas/sitemap/0.9"


def test_sitemap_locs_cases():
    ok = f"""<?xml version="1.0" encoding="UTF-8"?>
<urlset xmlns="{SITEMAP_NS}" xmlns:image="http://www.google.com/schemas/sitemap-image/1.1">
  <url><loc>
     https://a.example/x?a=1&amp;b=2
  </loc><image:image><image:loc>https://a.example/i.png</image:loc></image:image></url>
  <url><loc>https://a.example/y</loc></url>
</urlset>"""
    locs, err = H.sitemap_locs(ok)
    assert err is None
    assert locs == ["\n     https://a.example/x?a=1&b=2\n  ", "https://a.example/y"]
    assert H.sitemap_locs("<urlset><url><loc>x</loc></url></urlset>") == ([], None)
    assert H.sitemap_locs(f'<urlset xmlns="{SITEMAP_NS}"><url><loc>x</loc>')[0] is None


def test_sitemap_urls_operator(spark):
    rows = [
        (1, 4, "s1", f'<urlset xmlns="{SITEMAP_NS}"><url><loc>a</loc></url><url><loc>b</loc></url></urlset>'),
        (2, 4, "s2", f'<sitemapindex xmlns="{SITEMAP_NS}"><sitemap><loc>c</loc></sitemap></sitemapindex>'),
        (3, 4, "s3", "<urlset><broken>"),
    ]
    df = spark.createDataFrame(rows, "sitemap_id long, crawl_id int, sitemap_url string, xml string")
    urls, rejects = ing.sitemap_urls(df)
    assert sorted((r.sitemap_id, r.pos, r.url) for r in urls.collect()) == [(1, 0, "a"), (1, 1, "b"), (2, 0, "c")]
    assert [r.sitemap_id for r in rejects.collect()] == [3]
    urls, _ = ing.sitemap_urls(df, max_documents=1)
    assert sorted((r.sitemap_id, r.pos) for r in urls.collect()) == [(1, 0), (2, 0)]


def test_preprocess_chunks_rules(spark, sf001):
    rows = cplan.preprocess_chunks(spark, sf001).collect()
    assert rows
    by_url = {}
    for r in rows:
        assert 20 < r.n_tokens <= 500
        assert r.id == py_id(f"{r.url}#{r.chunk_pos}")
        by_url.setdefault(r.url, []).append(r.chunk_pos)
    assert all(sorted(v) == list(range(len(v))) for v in by_url.values())


def test_small_chunk_helpers(spark, tmp_path):
    df = spark.createDataFrame([("u", 0, 3), ("u", 1, 21), ("v", 0, 20)], "url string, chunk_pos int, n_tokens int")
    kept = ch.assign_chunk_ids(ch.drop_short_chunks(df, 20)).collect()
    assert [(r.url, r.chunk_pos, r.id) for r in kept] == [("u", 1, py_id("u#1"))]


def test_subword_token_counts(spark, tmp_path):
    from tokenizers import Tokenizer, models, pre_tokenizers

    # a tiny word-level tokenizer built for the test
    tok = Tokenizer(models.WordLevel({"[UNK]": 0, "a": 1, "b": 2}, unk_token="[UNK]"))
    tok.pre_tokenizer = pre_tokenizers.Whitespace()
    path = str(tmp_path / "tok.json")
    tok.save(path)
    df = spark.createDataFrame([("a b c",), (None,), ("",)], "t string")
    got = [r[0] for r in df.select(ch.subword_token_counts(F.col("t"), path)).collect()]
    assert got == [3, None, 0]


def test_articles_of_a_large_batch_are_parsed_in_slices():
    pages = [None, *(f"<div><h1>Page {i}</h1>text</div>" for i in range(600))]
    sections = list(ch.sections_udf().func(iter([pa.array(pages)])))
    assert max(map(len, sections)) <= 256
    want = [[], *([f"Page {i}\ntext"] for i in range(600))]
    assert [s for part in sections for s in part.to_pylist()] == [{"sections": w, "error": None} for w in want]

"""The HTML helpers agree with independent versions built on html.parser,
over every successfully fetched page of the tables."""

import time
from html.parser import HTMLParser

import pyarrow.parquet as pq
import pytest

from ragloom.functions import html as H

BLOCK = set("p div h1 h2 h3 h4 h5 h6 li ul ol pre table tr section article header footer br".split())


class _Finder(HTMLParser):
    def __init__(self, tag, cls, offsets):
        super().__init__(convert_charrefs=False)
        self.tag, self.cls, self.offsets = tag, cls, offsets
        self.start = self.end = None
        self.depth = 0

    def _pos(self):
        line, col = self.getpos()
        return self.offsets[line - 1] + col

    def handle_starttag(self, t, attrs):
        if self.end is not None or t != self.tag:
            return
        if self.start is None:
            if dict(attrs).get("class") == self.cls:
                self.start, self.depth = self._pos(), 1
        else:
            self.depth += 1

    def handle_startendtag(self, t, attrs):
        if self.end is None and self.start is None and t == self.tag and dict(attrs).get("class") == self.cls:
            self.start = self._pos()
            self.end = self.start + len(self.get_starttag_text())

    def handle_endtag(self, t):
        if self.end is not None or t != self.tag or self.start is None:
            return
        self.depth -= 1
        if self.depth == 0:
            self.end = self.rawdata.index(">", self._pos()) + 1


def parser_article(page, tag="div", cls="theme-doc-markdown markdown"):
    if not page:
        return None
    offsets = [0]
    for line in page.split("\n")[:-1]:
        offsets.append(offsets[-1] + len(line) + 1)
    f = _Finder(tag, cls, offsets)
    f.feed(page)
    f.close()
    if f.start is None:
        return None
    return page[f.start : f.end if f.end is not None else len(page)].strip()


class _Sections(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.secs = [[]]
        self.skip = 0

    def _tag(self, t, opening):
        if opening and t == "h1":
            self.secs.append([])
        if t in BLOCK:
            self.secs[-1].append("\n")

    def handle_starttag(self, t, a):
        if t in ("script", "style"):
            self.skip += 1
        else:
            self._tag(t, True)

    def handle_startendtag(self, t, a):
        self._tag(t, True)

    def handle_endtag(self, t):
        if t in ("script", "style"):
            self.skip = max(0, self.skip - 1)
        else:
            self._tag(t, False)

    def handle_data(self, d):
        if not self.skip:
            self.secs[-1].append(d)


def parser_sections(page):
    p = _Sections()
    p.feed(page)
    p.close()
    out = []
    for s in p.secs:
        text = "\n".join(line.strip() for line in "".join(s).split("\n") if line.strip())
        if text:
            out.append(text)
    return out


def test_articles_and_sections_agree(sf001):
    pages = [r["html"] for r in pq.read_table(f"{sf001}/crawl_fetches.parquet").to_pylist() if r["http_status"] == 200]
    assert pages
    n_articles = 0
    for page in pages:
        art = H.extract_article(page)
        assert art == parser_article(page)
        if art is not None:
            n_articles += 1
            assert H.html_sections(art) == parser_sections(art)
    assert n_articles > 0


@pytest.mark.parametrize("piece", ['<a title="x ', "<b c='", "<!x", "<script ", '<p "\'>', "<"])
def test_time_grows_in_proportion_to_the_page(piece):
    """Made-up pages whose tags or quotes never close."""

    def seconds(n):
        page = piece * n
        best = []
        for _ in range(3):
            began = time.perf_counter()
            H.html_sections(page)
            H.extract_article(page)
            best.append(time.perf_counter() - began)
        return min(best)

    assert seconds(80_000) < 40 * seconds(8_000) + 0.05  # a quadratic scan takes 100 times as long


def test_unclosed_tags_are_text():
    assert H.html_sections('<h1>a</h1><p title="never closed>b</p> <i>c</i>') == ['a\n<p title="never closed>b\nc']
    assert H.html_sections("1 < 2 <b") == ["1 < 2 <b"]

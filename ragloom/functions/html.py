"""Per-row HTML and XML helpers run inside Arrow pandas UDFs.

Spark has no HTML parser, and an article cut out of a page needs nested
element counting that a regular expression cannot express, so these stay
small Python functions over one document. Spark partitions the documents and
feeds them in Arrow batches; nothing here sees more than one row at a time.
"""

from __future__ import annotations

import html as _html
import re
import xml.etree.ElementTree as ET
from bisect import bisect_left
from collections.abc import Iterator

# Start of an ordinary tag, and the rest of one: quoted values may hold '>'.
_TAG_NAME = re.compile(r"</?([A-Za-z][A-Za-z0-9:-]*)")
_TAG_REST = re.compile(r"""(?:"[^"]*"|'[^']*'|[^'">]+)*+>""")
# Elements whose content is not markup and may hold anything, including '</p>'.
_RAW_END = {name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style")}
_ATTR = re.compile(r"([^\s=/>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'=<>`]+)))?")

# Tags that end a line of text when they open or close.
BLOCK_TAGS = frozenset(
    "p div h1 h2 h3 h4 h5 h6 li ul ol pre table tr section article header footer br".split()
)


class _TagEnds:
    """Where a tag ends, for any place in a page.

    A tag whose quotes never close has to be read to the end of the page before
    it turns out to be plain text. Pages with many of these would take quadratic
    time, so after the first one the ends of all tags are worked out at once, from
    the last quote or '>' of the page back to the first.
    """

    def __init__(self, page: str):
        self.page = page
        self.places: list[int] | None = None

    def after(self, place: int) -> int:
        """The end of the tag whose name ends at ``place``, or -1."""
        if self.places is None:
            m = _TAG_REST.match(self.page, place)
            if m:
                return m.end()
            self._work_out()
        return self.ends[bisect_left(self.places, place)]

    def _work_out(self) -> None:
        marks = [(m.start(), m.group()) for m in re.finditer("[\"'>]", self.page)]
        outside = double = single = -1  # the end when the text from here on is outside or inside quotes
        ends = [outside]
        for place, mark in reversed(marks):
            if mark == ">":
                outside = place + 1
            elif mark == '"':
                outside, double = double, outside
            else:
                outside, single = single, outside
            ends.append(outside)
        self.places, self.ends = [place for place, _ in marks], ends[::-1]


def markup(page: str) -> Iterator[tuple[int, int, str | None, bool, str]]:
    """``start, end, name, closing, attributes`` of all markup, in document order.

    Comments, declarations, processing instructions and script and style
    elements with their content have no name. Anything else that looks like the
    start of a tag but never ends is text. Takes time in proportion to the page.
    """
    tags, last = _TagEnds(page), page.rfind(">")
    start = page.find("<")
    while start >= 0:
        end, name, closing, attrs = -1, None, False, ""
        if page.startswith("<!--", start):
            end = page.find("-->", start + 4)
            end = end + 3 if end >= 0 else len(page)
        elif page.startswith(("<!", "<?"), start):
            end = page.find(">", start) + 1 if start < last else -1
        elif (m := _TAG_NAME.match(page, start)) and start < last:
            closing = page[start + 1] == "/"
            raw = None if closing else _RAW_END.get(m.group(1).lower())
            if raw:
                over = raw.search(page, page.find(">", m.end()) + 1)
                end = over.end() if over else len(page)
            else:
                end = tags.after(m.end())
                name, attrs = m.group(1).lower(), page[m.end() : end - 1]
        if end >= 0:
            yield start, end, name, closing, attrs
        start = page.find("<", end if end >= 0 else start + 1)


def _attrs(text: str) -> dict[str, str]:
    out: dict[str, str] = {}
    for m in _ATTR.finditer(text):
        name = m.group(1).lower()
        if name in out:
            continue
        value = m.group(2) if m.group(2) is not None else m.group(3) if m.group(3) is not None else m.group(4)
        out[name] = _html.unescape(value) if value is not None else ""
    return out


def extract_article(page: str | None, tag: str = "div", css_class: str | None = "theme-doc-markdown markdown") -> str | None:
    """Source text of the first ``tag`` element whose class is exactly ``css_class``
    (any class when ``css_class`` is None).

    From the start of its opening tag through its matching closing tag,
    counting nested elements of the same tag; stripped. Script, style and
    comments are never searched. An element never closed runs to the end of
    the page. None when the page is empty or nothing matches.
    """
    if not page:
        return None
    tag = tag.lower()
    start = None
    depth = 0
    for opened, end, name, closing, attrs in markup(page):
        if name != tag:
            continue
        self_closing = attrs.rstrip().endswith("/")
        if start is None:
            if closing:
                continue
            if css_class is None or _attrs(attrs).get("class") == css_class:
                if self_closing:
                    return page[opened:end].strip()
                start = opened
                depth = 1
            continue
        if closing:
            depth -= 1
            if depth == 0:
                return page[start:end].strip()
        elif not self_closing:
            depth += 1
    if start is None:
        return None
    return page[start:].strip()


def _clean_lines(parts: list[str]) -> str:
    text = "".join(parts)
    lines = (line.strip() for line in text.split("\n"))
    return "\n".join(line for line in lines if line)


def html_sections(page: str | None, headers: tuple[str, ...] = ("h1",)) -> list[str]:
    """Plain-text sections of an HTML fragment, one per configured header.

    A section starts at each opening header tag; text before the first
    header is its own section. Block tags and ``br`` become line breaks,
    other tags vanish, entities are decoded, script, style and comments are
    dropped with their content. Lines are stripped, blank lines dropped, and
    empty sections left out.
    """
    if not page:
        return []
    heads = {h.lower() for h in headers}
    sections: list[list[str]] = [[]]
    pos = 0
    for start, end, name, closing, _ in markup(page):
        if start > pos:
            sections[-1].append(_html.unescape(page[pos:start]))
        pos = end
        if name in heads and not closing:
            sections.append([])
        if name in BLOCK_TAGS:
            sections[-1].append("\n")
    if pos < len(page):
        sections[-1].append(_html.unescape(page[pos:]))
    out = (_clean_lines(s) for s in sections)
    return [s for s in out if s]


SITEMAP_NS = "http://www.sitemaps.org/schemas/sitemap/0.9"


def sitemap_locs(xml: str | None, namespace: str = SITEMAP_NS) -> tuple[list[str] | None, str | None]:
    """Text of every ``loc`` element in ``namespace``, at any depth, in order.

    Returns ``(locs, None)`` for a well-formed document and ``(None, error)``
    otherwise. Entities are decoded; surrounding white space is kept.
    """
    if xml is None:
        return None, "null document"
    try:
        root = ET.fromstring(xml)
    except ET.ParseError as e:
        return None, f"malformed xml: {e}"
    want = f"{{{namespace}}}loc"
    return ["".join(el.itertext()) for el in root.iter(want)], None

"""Chart rows out of stored chart pages.

Finding "the labels under the title's parent" needs the element tree, and Spark's XPath
functions reject ordinary HTML, so this is the one step that runs Python on executors: a
small regular-expression tokenizer in a plain function over one page, which gives one row per
chart row. It keeps only what later steps need (rank text, title, label texts);
choosing the artist label, parsing the rank and filtering run as native expressions in
``chartlab.operators.extract``.

Tree rules follow a lenient parser: tag names are lower case; void elements (``br``,
``img``...) close at once; an end tag closes the most recent open element of its name and
everything opened inside it, and is ignored when no such element is open. An element's
text is its text nodes (entities decoded; script and style content and comments
excluded), each stripped of white space, joined with no separator.
"""

from __future__ import annotations

import re
import sys
from functools import partial
from html import unescape
from typing import Callable

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROW_CLASS = "o-chart-results-list-row-container"
LABEL_CLASS = "c-label"

# Elements that never have content or an end tag.
VOID_ELEMENTS = frozenset({
    "area", "base", "br", "col", "embed", "hr", "img", "input", "keygen", "link", "menuitem",
    "meta", "param", "source", "track", "wbr", "basefont", "bgsound", "command", "frame",
    "image", "isindex", "nextid", "spacer",
})
_RAW_TEXT = frozenset({"script", "style"})

CHART_ROWS = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("row_pos", T.IntegerType()),
    T.StructField("rank_text", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("near_labels", T.ArrayType(T.StringType())),
    T.StructField("row_labels", T.ArrayType(T.StringType())),
    T.StructField("rows_found", T.IntegerType()),
    T.StructField("html_closed", T.BooleanType()),
])

# The end of a complete page: a closing html tag, then only white space.
_CLOSED = re.compile(r"</html\s*>\s*\Z", re.I)


# One markup token: a comment, an end or start tag (a quote right after '=' may hold '>'), a
# declaration or a processing instruction. Text is whatever lies between tokens.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(/?)([a-zA-Z][^\t\n\r\f />\x00]*)((?:[^>=]++|=[\t\n\r\f ]*(?:\"[^\"]*\"|'[^']*')|=)*+)>"
    r"|<![^>]*>|<\?[^>]*>",
    re.S)
_CLASS_ATTR = re.compile(r"""(?:^|[\s/])class\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


class _Row:
    __slots__ = ("pos", "element", "rank", "title", "title_parent", "labels")

    def __init__(self, pos: int, element: int):
        self.pos = pos
        self.element = element
        self.rank: list[str] | None = None
        self.title: list[str] | None = None
        self.title_parent: int | None = None
        self.labels: list[tuple[list[str], frozenset[int]]] = []


def parse_chart_rows(html: str) -> list[tuple]:
    """(row_pos, rank_text, title, near_labels, row_labels) for every chart row of a page."""
    stack: list[tuple[str, int]] = []           # open elements: (tag, element id)
    collect: list[tuple[int, list[str]]] = []   # (element id, text pieces) being filled
    open_rows: list[_Row] = []
    rows: list[_Row] = []
    next_id = 0

    def add_text(raw: str) -> None:
        if collect:
            text = unescape(raw).strip()
            if text:
                for _, pieces in collect:
                    pieces.append(text)

    def pop_to(depth: int) -> None:
        nonlocal collect, open_rows
        closed = {e for _, e in stack[depth:]}
        del stack[depth:]
        if collect:
            collect = [c for c in collect if c[0] not in closed]
        if open_rows:
            open_rows = [r for r in open_rows if r.element not in closed]

    pos, n = 0, len(html)
    while pos < n:
        m = _TOKEN.search(html, pos)
        if m is None:
            add_text(html[pos:])
            break
        if m.start() > pos:
            add_text(html[pos:m.start()])
        pos = m.end()
        tag = m.group(2)
        if tag is None:
            continue                              # comment, declaration or instruction
        tag = tag.lower()
        if m.group(1):                            # end tag
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == tag:
                    pop_to(i)
                    break
            continue
        attrs = m.group(3)
        classes: list[str] = []
        if "class" in attrs or "CLASS" in attrs or "Class" in attrs:
            c = _CLASS_ATTR.search(attrs)
            if c:
                classes = unescape(next(g for g in c.groups() if g is not None)).split()
        next_id += 1
        element = next_id
        parent = stack[-1][1] if stack else 0
        if open_rows and tag in ("span", "h3"):
            ancestors = None
            for row in open_rows:
                if tag == "span":
                    if row.rank is None:
                        row.rank = []
                        collect.append((element, row.rank))
                    if LABEL_CLASS in classes:
                        if ancestors is None:
                            ancestors = frozenset(e for _, e in stack)
                        pieces: list[str] = []
                        row.labels.append((pieces, ancestors))
                        collect.append((element, pieces))
                elif row.title is None:
                    row.title = []
                    row.title_parent = parent
                    collect.append((element, row.title))
        if tag == "div" and ROW_CLASS in classes:
            row = _Row(len(rows) + 1, element)
            rows.append(row)
            open_rows.append(row)
        stack.append((tag, element))
        if tag in VOID_ELEMENTS or attrs.endswith("/"):
            pop_to(len(stack) - 1)
        elif tag in _RAW_TEXT:
            close = re.compile(rf"</{tag}\s*>", re.I).search(html, pos)
            pos = n if close is None else close.end()
            pop_to(len(stack) - 1)

    out = []
    for r in rows:
        near = None
        if r.title is not None:
            near = ["".join(p) for p, anc in r.labels if r.title_parent in anc]
        out.append((r.pos,
                    None if r.rank is None else "".join(r.rank),
                    None if r.title is None else "".join(r.title),
                    near,
                    ["".join(p) for p, _ in r.labels]))
    return out


def _rows_of_page(html: str | None, prepare: Callable[[str], str] | None = None) -> list[tuple]:
    """The marker row of a page, then its chart rows."""
    if html is None:
        return [(0, None, None, None, None, None, None)]
    rows = parse_chart_rows(prepare(html) if prepare else html)
    return [(0, None, None, None, None, len(rows), bool(_CLOSED.search(html))), *(row + (None, None) for row in rows)]


def chart_rows(pages: DataFrame, prepare: Callable[[str], str] | None = None) -> DataFrame:
    """One row per chart row (div with the row class) of every page, plus one marker row
    per page with row_pos 0 whose rows_found is the page's number of chart rows (NULL when
    the html is NULL) and whose html_closed tells whether the page ends with ``</html>``.

    Pages are parsed where they are read, so html never crosses a shuffle. ``prepare`` changes each
    page's html before it is parsed, such as ``chartlab.sources.mended_html.mended``.

    Pages are large rows: an Arrow batch, by default 10,000 rows, would hold gigabytes of them. A
    function without Arrow gets 100 pages at a time, so a worker's memory doesn't grow with the table.
    """
    # Ship this module's parser with the task itself, so executors need not have chartlab
    # installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    if prepare:
        cloudpickle.register_pickle_by_value(sys.modules[prepare.__module__])
    rows = F.udf(partial(_rows_of_page, prepare=prepare), T.ArrayType(T.StructType(CHART_ROWS.fields[1:])), useArrow=False)
    return pages.select("page_id", F.inline(rows("html")))

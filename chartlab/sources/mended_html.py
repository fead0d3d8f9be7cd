"""Damaged chart pages as clean markup.

Transfers break off, also inside a tag, and faulty markup lacks end tags or has them twice. Python's
HTML parser says what such a page still holds; its events are written out again as plain markup
that ``chartlab.sources.chart_html`` reads. The rules that follow:

- a tag cut off at the end of the page is text, from its ``<`` on;
- an element that is never closed ends with the one around it, or with the page;
- an end tag without an open element of its name is ignored, so doubled ones do no harm;
- ``</`` before anything but a letter is a comment, and comments part the texts around them;
- a script or style that is never closed swallows the rest of the page.
"""

from __future__ import annotations

from html import escape
from html.parser import HTMLParser


class _Writer(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.out: list[str] = []

    def _start(self, tag: str, attrs: list[tuple[str, str | None]], end: str) -> None:
        classes = [value for name, value in attrs if name == "class" and value is not None]
        label = f' class="{escape(classes[-1])}"' if classes else ""
        self.out.append(f"<{tag}{label}{end}")

    def handle_starttag(self, tag, attrs):
        self._start(tag, attrs, ">")

    def handle_startendtag(self, tag, attrs):
        self._start(tag, attrs, " />")

    def handle_endtag(self, tag):
        self.out.append(f"</{tag}>")

    def handle_data(self, data):
        if self.cdata_elem is None:
            self.out.append(escape(data))

    def handle_comment(self, data):
        self.out.append("<!---->")

    handle_decl = handle_pi = unknown_decl = handle_comment


def mended(html: str) -> str:
    """A page as clean markup with the same elements, classes and texts. A page that the parser
    rejects, because of an unknown ``<![...`` section, stays as it is."""
    writer = _Writer()
    try:
        writer.feed(html)
        writer.close()
    except AssertionError:
        return html
    return "".join(writer.out)

"""A brute-force chart-row extractor for tests: builds the whole element tree with the
standard library's HTML parser, then applies the row, title, rank and label rules literally."""

from __future__ import annotations

from html.parser import HTMLParser

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "keygen", "link", "menuitem",
        "meta", "param", "source", "track", "wbr", "basefont", "bgsound", "command", "frame",
        "image", "isindex", "nextid", "spacer"}


class Node:
    def __init__(self, tag, classes, parent):
        self.tag, self.classes, self.parent, self.children = tag, classes, parent, []


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", [], None)
        self.stack = [self.root]
        self.buf = []

    def flush(self):
        if self.buf:
            text = "".join(self.buf)
            self.buf = []
            if self.stack[-1].tag not in ("script", "style"):
                self.stack[-1].children.append(text)

    def handle_data(self, data):
        self.buf.append(data)

    def handle_comment(self, data):
        self.flush()

    handle_decl = handle_pi = unknown_decl = handle_comment

    def handle_starttag(self, tag, attrs):
        self.flush()
        classes = []
        for k, v in attrs:
            if k == "class" and v:
                classes = v.split()
        node = Node(tag, classes, self.stack[-1])
        self.stack[-1].children.append(node)
        self.stack.append(node)
        if tag in VOID:
            self.stack.pop()

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        self.flush()
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return


def descendants(node):
    for c in node.children:
        if isinstance(c, Node):
            yield c
            yield from descendants(c)


def text(node):
    parts = []
    for c in node.children:
        if isinstance(c, Node):
            parts.append(text(c))
        elif c.strip():
            parts.append(c.strip())
    return "".join(parts)


def extract(html):
    b = TreeBuilder()
    b.feed(html)
    b.close()
    b.flush()
    rows = [n for n in descendants(b.root)
            if n.tag == "div" and "o-chart-results-list-row-container" in n.classes]
    out = []
    for pos, row in enumerate(rows, 1):
        desc = list(descendants(row))
        h3 = next((n for n in desc if n.tag == "h3"), None)
        span = next((n for n in desc if n.tag == "span"), None)
        labels = lambda root: [text(n) for n in descendants(root) if n.tag == "span" and "c-label" in n.classes]
        out.append((pos, None if span is None else text(span), None if h3 is None else text(h3),
                    None if h3 is None else labels(h3.parent), labels(row)))
    return out

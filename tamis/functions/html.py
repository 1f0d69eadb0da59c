"""A small, forgiving HTML tree for extracting fields from stored pages.

Built on the standard library's ``html.parser``: character references are
decoded, ``<script>`` and ``<style>`` content is opaque text, void elements
never take children, an end tag closes the nearest open element of that
name (and any unclosed elements inside it), and a stray end tag is ignored.
Broken markup therefore yields a best-effort tree instead of an error. This
runs inside Spark tasks (``mapInPandas``), one page at a time.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
        "source", "track", "wbr"}
# Start tags that end an open element (first set) found below the nearest
# container (second set), as browsers do for unclosed rows, cells and items.
IMPLIED_END = {
    "tr": ({"tr", "td", "th"}, {"table", "tbody", "thead", "tfoot"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "p": ({"p"}, {"div", "body", "td", "th", "li", "section", "article", "table"}),
    "option": ({"option"}, {"select"}),
    "tbody": ({"tbody", "thead", "tfoot"}, {"table"}),
}


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict, parent: "Node | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def has_class(self, name: str) -> bool:
        return name in self.classes()

    def elements(self):
        """Descendant elements in document order (not including self)."""
        stack = list(reversed([c for c in self.children if isinstance(c, Node)]))
        while stack:
            n = stack.pop()
            yield n
            stack.extend(reversed([c for c in n.children if isinstance(c, Node)]))

    def find_all(self, tag: str | None = None, cls: str | None = None):
        return [n for n in self.elements()
                if (tag is None or n.tag == tag) and (cls is None or n.has_class(cls))]

    def find(self, tag: str | None = None, cls: str | None = None) -> "Node | None":
        for n in self.elements():
            if (tag is None or n.tag == tag) and (cls is None or n.has_class(cls)):
                return n
        return None

    def element_children(self, tag: str | None = None) -> list["Node"]:
        return [c for c in self.children if isinstance(c, Node) and (tag is None or c.tag == tag)]

    def text(self) -> str:
        """Concatenated text of every descendant, in document order."""
        out: list[str] = []
        stack = [iter(self.children)]
        while stack:
            try:
                c = next(stack[-1])
            except StopIteration:
                stack.pop()
                continue
            if isinstance(c, Node):
                stack.append(iter(c.children))
            else:
                out.append(c)
        return "".join(out)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {}, None)
        self.cur = self.root

    def handle_starttag(self, tag, attrs):
        if tag in IMPLIED_END:
            closers, boundary = IMPLIED_END[tag]
            n = self.cur
            while n is not self.root and n.tag not in boundary:
                if n.tag in closers:
                    self.cur = n.parent
                    break
                n = n.parent
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.cur)
        self.cur.children.append(node)
        if tag not in VOID:
            self.cur = node

    def handle_startendtag(self, tag, attrs):
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.cur)
        self.cur.children.append(node)

    def handle_endtag(self, tag):
        n = self.cur
        while n is not None and n.tag != tag:
            n = n.parent
        if n is not None and n is not self.root:
            self.cur = n.parent

    def handle_data(self, data):
        self.cur.children.append(data)


def parse(html: str | None) -> Node:
    """The tree of a page; an empty document for null or unparseable input."""
    builder = _TreeBuilder()
    if html:
        try:
            builder.feed(html)
            builder.close()
        except Exception:  # malformed input keeps what was parsed so far
            pass
    return builder.root


def clean_text(node: Node | None) -> str | None:
    return node.text().strip() if node is not None else None


def first_word(text: str | None) -> str | None:
    if text is None:
        return None
    parts = text.split()
    return parts[0] if parts else None


_INT = re.compile(r"[0-9]+")


def first_int(text: str | None) -> int | None:
    if text is None:
        return None
    m = _INT.search(text)
    return int(m.group(0)) if m else None

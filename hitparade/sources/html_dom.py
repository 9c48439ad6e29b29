"""A small, lenient HTML tree for reading stored chart pages inside Spark tasks.

Pages are cut into tags and texts by one regular expression, and a tag's
attributes are read only when they are asked for, since most elements are passed over.
Entities are decoded, unknown or unclosed tags are tolerated: an end tag
closes the nearest open element of that name and is ignored when none is open.
Only what the page extractors need is provided.
"""

from __future__ import annotations

import re
from html import unescape

VOID_TAGS = frozenset({
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source",
    "track", "wbr",
})
#: Elements whose contents are no markup.
RAW_TAGS = frozenset({"script", "style"})

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*'|["'])*+)>|<[!?/][^>]*>""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s/=>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+)))?""")
#: A slash that ends an unquoted value and doesn't close the element.
_VALUE_SLASH = re.compile(r"""=\s*[^\s"'=]*/$""")


class Node:
    """An element; ``children`` holds ``Node`` objects and text strings in document order."""

    __slots__ = ("tag", "_source", "_attrs", "children", "parent", "order")

    def __init__(self, tag: str, attributes: str, parent: "Node | None", order: int):
        self.tag = tag
        self._source = attributes
        self._attrs: dict[str, str] | None = None
        self.children: list = []
        self.parent = parent
        self.order = order

    @property
    def attrs(self) -> dict[str, str]:
        if self._attrs is None:
            self._attrs = {m[1].lower(): unescape(m[2] or m[3] or m[4] or "") for m in _ATTRIBUTE.finditer(self._source)}
        return self._attrs

    @property
    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def has_classes(self, *names: str) -> bool:
        own = self.classes
        return all(n in own for n in names)

    def elements(self):
        """Child elements (not text)."""
        return [c for c in self.children if isinstance(c, Node)]

    def iter(self):
        """All descendant elements in document order (excluding this one)."""
        stack = self.children[::-1]
        while stack:
            node = stack.pop()
            if isinstance(node, Node):
                yield node
                stack += node.children[::-1]

    def find(self, pred):
        for node in self.iter():
            if pred(node):
                return node
        return None

    def find_all(self, pred):
        return [node for node in self.iter() if pred(node)]

    def strings(self):
        """Descendant text pieces in document order, with their parent element."""
        stack = [(self, iter(self.children))]
        while stack:
            parent, it = stack[-1]
            for child in it:
                if isinstance(child, Node):
                    stack.append((child, iter(child.children)))
                    break
                yield parent, child
            else:
                stack.pop()

    def text(self) -> str:
        return "".join(s for _, s in self.strings())

    def next_sibling_element(self):
        if self.parent is None:
            return None
        siblings = self.parent.children
        seen = False
        for child in siblings:
            if child is self:
                seen = True
            elif seen and isinstance(child, Node):
                return child
        return None

    def remove(self) -> None:
        if self.parent is not None:
            self.parent.children = [c for c in self.parent.children if c is not self]
            self.parent = None


def parse_html(html: str) -> Node:
    """Parse a page into a tree rooted at a ``#document`` node."""
    root = Node("#document", "", None, 0)
    stack, at, count = [root], 0, 0

    def add_text(text: str) -> None:
        children = stack[-1].children
        if children and isinstance(children[-1], str):
            children[-1] += text
        elif text:
            children.append(text)

    while found := _TAG.search(html, at):
        if found.start() > at:
            add_text(unescape(html[at:found.start()]))
        at = found.end()
        closing, name, rest = found.groups()
        if not name:
            continue
        name = name.lower()
        if closing:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag == name:
                    del stack[i:]
                    break
            continue
        count += 1
        node = Node(name, rest, stack[-1], count)
        stack[-1].children.append(node)
        if name in VOID_TAGS or (rest.endswith("/") and not _VALUE_SLASH.search(rest)):
            continue
        stack.append(node)
        if name in RAW_TAGS:
            end = re.compile(f"</{name}", re.I).search(html, at)
            stop = end.start() if end else len(html)
            add_text(html[at:stop])
            at = stop
    add_text(unescape(html[at:]))
    return root

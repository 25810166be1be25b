"""A small element tree over the standard library's HTML tokenizer.

Extraction stages run this on executors, one page at a time, to find
elements by class, attribute or tag.  It tolerates what captured pages
contain: unclosed and stray end tags, scripts holding markup, and pages cut
off mid-document.  Only lookups the extractors need are provided.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from html import unescape
from html.parser import HTMLParser

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

# Text up to a plain tag, and the tag: an end tag, or a start tag whose
# attributes all have double quotes.  Elements that may hold markup as text,
# and all other tags, are left to the tokenizer.
PLAIN_TAG = re.compile(r"""([^<]*)<(?:/([a-z][a-z0-9]*)>
    |(?!(?:script|style|title|textarea|iframe|xmp|noembed|noframes|noscript|plaintext)[ \t\r\n>])
     ([a-z][a-z0-9]*)((?:[ \t\r\n]+[a-zA-Z][-a-zA-Z0-9_:.]*="[^"]*")*)>)""", re.VERBOSE)
ATTRIBUTE = re.compile(r'([a-zA-Z][-a-zA-Z0-9_:.]*)="([^"]*)"')


class Node:
    """An element.  It doesn't know its parent: without such a circle, a tree
    is freed as soon as its page is done."""

    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict[str, str]):
        self.tag = tag
        self.attrs = attrs
        self.children: list[Node | str] = []

    # -- attributes -------------------------------------------------------
    def get(self, name: str) -> str | None:
        return self.attrs.get(name)

    @property
    def cls(self) -> str:
        return self.attrs.get("class") or ""

    def has_class(self, name: str) -> bool:
        """``name`` is one of the element's class tokens."""
        cls = self.cls
        return name in cls and name in cls.split()

    def class_contains(self, part: str) -> bool:
        """The class attribute contains ``part`` as a substring."""
        return part in self.cls

    def class_starts(self, prefix: str) -> bool:
        """One of the class tokens starts with ``prefix``."""
        return any(tok.startswith(prefix) for tok in self.cls.split())

    # -- traversal --------------------------------------------------------
    def iter(self) -> Iterator["Node"]:
        """This element and its descendants in document order."""
        stack: list[Node] = [self]
        while stack:
            node = stack.pop()
            yield node
            if node.children:
                stack.extend([c for c in reversed(node.children) if c.__class__ is Node])

    def find_all(self, pred: Callable[["Node"], bool]) -> list["Node"]:
        return [n for n in self.iter() if n is not self and pred(n)]

    def find(self, pred: Callable[["Node"], bool]) -> "Node | None":
        for n in self.iter():
            if n is not self and pred(n):
                return n
        return None

    def parent_of(self, child: "Node") -> "Node | None":
        """The element of this subtree that directly holds ``child``."""
        return next((n for n in self.iter() if any(c is child for c in n.children)), None)

    def following(self, root: "Node", pred: Callable[["Node"], bool]) -> "Node | None":
        """The first element after this one's start, in document order, outside
        this element, that satisfies ``pred``."""
        inside = {id(n) for n in self.iter()}
        seen = False
        for n in root.iter():
            if n is self:
                seen = True
                continue
            if seen and id(n) not in inside and pred(n):
                return n
        return None

    def index(self) -> "Index":
        """Descendants grouped by class token, in document order."""
        return Index(self)

    # -- content ----------------------------------------------------------
    def text(self) -> str:
        parts: list[str] = []
        stack: list[Node | str] = [self]
        while stack:
            item = stack.pop()
            if isinstance(item, str):
                parts.append(item)
            else:
                stack.extend(reversed(item.children))
        return "".join(parts)

    def outer_html(self) -> str:
        out: list[str] = []
        waiting: list[Node | str] = [self]
        while waiting:
            item = waiting.pop()
            if isinstance(item, str):
                out.append(item)
                continue
            attrs = "".join(f' {k}="{v}"' if v is not None else f" {k}" for k, v in item.attrs.items())
            out.append(f"<{item.tag}{attrs}>")
            if item.tag not in VOID:
                waiting.append(f"</{item.tag}>")
            waiting.extend(reversed(item.children))
        return "".join(out)


class Index:
    """One walk over a subtree, answering class lookups afterwards."""

    __slots__ = ("by_class",)

    def __init__(self, node: Node):
        self.by_class: dict[str, list[Node]] = {}
        for n in node.iter():
            cls = n.attrs.get("class")
            if not cls or n is node:
                continue
            for tok in cls.split():
                if tok in self.by_class:
                    self.by_class[tok].append(n)
                else:
                    self.by_class[tok] = [n]

    def all(self, cls: str, tag: str | None = None) -> list[Node]:
        found = self.by_class.get(cls, [])
        return found if tag is None else [n for n in found if n.tag == tag]

    def first(self, cls: str, tag: str | None = None) -> Node | None:
        found = self.all(cls, tag)
        return found[0] if found else None


class _Builder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {})
        self.stack = [self.root]

    def parse_starttag(self, i):
        """Read the start tag at ``i`` and all plain tags that follow it, and
        return where they end.  One pattern per tag takes a fraction of the
        tokenizer's time."""
        match = PLAIN_TAG.match(self.rawdata, i)
        if match is None:
            return super().parse_starttag(i)
        stack, html, next_tag = self.stack, self.rawdata, PLAIN_TAG.match
        inside = stack[-1]
        while match is not None:
            text, closed, tag, attrs = match.groups()
            if text:
                inside.children.append(unescape(text) if "&" in text else text)
            if closed:
                if closed == inside.tag:
                    stack.pop()
                else:
                    self.handle_endtag(closed)
                inside = stack[-1]
            else:
                node = Node(tag, (_usual_attrs(attrs) if len(attrs) < 200 else _plain_attrs(attrs)) if attrs else {})
                inside.children.append(node)
                if tag not in VOID:
                    stack.append(node)
                    inside = node
            i = match.end()
            match = next_tag(html, i)
        return i

    def handle_starttag(self, tag, attrs):
        node = Node(tag, _first_attrs(attrs))
        self.stack[-1].children.append(node)
        if tag not in VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.stack[-1].children.append(Node(tag, _first_attrs(attrs)))

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def _first_attrs(attrs: list[tuple[str, str | None]]) -> dict[str, str]:
    out: dict[str, str] = {}
    for k, v in attrs:
        if k not in out:
            out[k] = v if v is not None else ""
    return out


def _plain_attrs(text: str) -> dict[str, str]:
    """Attributes of a plain tag."""
    return _first_attrs([(k.lower(), unescape(v)) for k, v in ATTRIBUTE.findall(text)])


#: The same for short texts, kept since a site writes most of its tags alike.
_usual_attrs = lru_cache(maxsize=4096)(_plain_attrs)


def parse(html: str | None) -> Node:
    """Parse a page into a tree; ``None`` gives an empty document."""
    b = _Builder()
    if html:
        try:
            b.feed(html)
            b.close()
        except Exception:
            # The tokenizer gives up only on pathological input; keep what it built.
            pass
    return b.root


def by_class(name: str) -> Callable[[Node], bool]:
    return lambda n: n.has_class(name)


def by_class_part(part: str) -> Callable[[Node], bool]:
    return lambda n: n.class_contains(part)


def by_attr(name: str, value: str) -> Callable[[Node], bool]:
    return lambda n: n.attrs.get(name) == value


def by_tag(tag: str, **attrs: str) -> Callable[[Node], bool]:
    return lambda n: n.tag == tag and all(n.attrs.get(k) == v for k, v in attrs.items())


def strip(s: str | None) -> str | None:
    return s.strip() if s is not None else None


def text_of(node: Node | None) -> str | None:
    return node.text() if node is not None else None

"""Parse HTML into text blocks annotated with their markup context, in linear time."""

import html
import re
from collections import Counter
from typing import NamedTuple

# Page zones, from least to most likely to hold the main content. FURNITURE is boilerplate.
FURNITURE, PLAIN, MAIN, ARTICLE = range(4)

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Block-level elements, void elements (no end tag), and elements whose end tag may be omitted.
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option td th tr".split())

# Tags, and keywords in a class, id or role, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
_BOILERPLATE_NAMES = re.compile(
    r"""(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(?<!tag-)(?<!category-)
    (?:ad|adsbygoogle|advert(?:isement|ising)?|banner|breadcrumb|comment(?:list)?|complementary
    |consent|contentinfo|cookie|copyright|dialog|disclaimer|disqus|footer|gdpr|masthead|menu|modal
    |nav(?:bar|igation)?|newsletter|notice|pager|pagination|popup|promo|related|repl(?:y|ie)|share
    |sharing|sidebar|social|sponsor(?:ed)?|subscribe|toolbar|topbar)s?(?![a-z])""",
    re.VERBOSE,
)
_HEADER_NAMES = re.compile(r"(?<![a-z])header(?![a-z])")
_ARTICLE_NAMES = re.compile(
    r"(?<!\S)(?:article|(?:article|entry|post|story)[-_]*(?:body|content|text))(?!\S)"
)

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
    |(script|style|title|textarea|noscript|iframe)(?=[\s>])(?![^<>]*/>).*?(?:</\1[^>]*>?|\Z)
    |(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
    |[!?/][^>]*>?)""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")


class Block(NamedTuple):
    """A ``text`` block with its ``zone``, element ``tag`` and the ID of the element's ``parent``."""

    text: str
    link_density: float
    zone: int
    tag: str
    parent: int

    @property
    def unlinked_chars(self) -> float:
        """The number of characters outside links."""
        return len(self.text) * (1 - self.link_density)


class Page(NamedTuple):
    """A page's ``blocks`` and the index range of each element that contains multiple blocks."""

    blocks: list[Block]
    elements: list[range]


class _Element(NamedTuple):
    """An open element, with the ``tag``, ``number`` and ``parent`` of its enclosing block."""

    name: str
    zone: int
    first_block: int
    tag: str
    number: int
    parent: int


def split_blocks(markup: str) -> Page:
    """Split HTML into non-empty blocks. One ``<br>`` becomes a space; two in a row end a block."""
    parser = _BlockParser()
    leading_text, *parts = _MARKUP.split(markup.removeprefix("\N{BYTE ORDER MARK}"))
    parser.add(leading_text)
    for element_id, (_, slash, name, attributes, text) in enumerate(
        zip(*[iter(parts)] * 5), 1
    ):
        if slash:
            parser.close(name.lower())
        elif name:
            parser.open(name.lower(), attributes, element_id)
        if text:
            parser.add(text)
    parser.end_block()
    return Page(parser.blocks, parser.elements)


class _BlockParser:
    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.elements: list[range] = []
        self.stack = [_Element("", PLAIN, 0, "", 0, 0)]
        self.open_names: Counter[str] = Counter()
        self.pieces: list[tuple[str, _Element, bool]] = []
        self.after_break = False

    def add(self, text: str) -> None:
        self.pieces.append(
            (html.unescape(text), self.stack[-1], self.open_names["a"] > 0)
        )
        self.after_break = self.after_break and text.isspace()

    def open(self, name: str, attributes: str, element_id: int) -> None:
        if name in _BLOCK_TAGS or (name == "br" and self.after_break):
            self.end_block()
        elif name == "br":
            self.add(" ")
            self.after_break = True
        if name in _BLOCK_TAGS and self.open_names["p"]:
            self.close("p")
        if name in _IMPLICITLY_CLOSED_TAGS and name in (
            self.stack[-1].name,
            self.stack[-1].tag,
        ):
            self.close(name)
        if (
            name in _VOID_TAGS
            or attributes.endswith((" /", '"/', "'/"))
            or attributes == "/"
        ):
            return
        parent = self.stack[-1]
        block_context = (
            (name, element_id, parent.number) if name in _BLOCK_TAGS else parent[-3:]
        )
        zone = _classify_zone(name, attributes, parent.zone)
        self.stack.append(_Element(name, zone, len(self.blocks), *block_context))
        self.open_names[name] += 1

    def close(self, name: str) -> None:
        if name in _BLOCK_TAGS:
            self.end_block()
        open_count = self.open_names[name]
        while open_count and self.open_names[name] == open_count:
            closed = self.stack.pop()
            self.open_names[closed.name] -= 1
            if len(self.blocks) > closed.first_block + 1:
                self.elements.append(range(closed.first_block, len(self.blocks)))

    def end_block(self) -> None:
        if not self.pieces:
            return
        pieces, self.pieces = self.pieces, []
        text_elements = [element for text, element, _ in pieces if text.strip()]
        if not text_elements:
            return
        best_element = max(text_elements, key=lambda element: element.zone)
        if best_element.zone != FURNITURE:
            pieces = [piece for piece in pieces if piece[1].zone != FURNITURE]
        block_text = " ".join("".join(text for text, _, _ in pieces).split())
        link_chars = sum(
            len(" ".join(text.split())) for text, _, is_linked in pieces if is_linked
        )
        density = link_chars / len(block_text)
        self.blocks.append(
            Block(
                block_text,
                density,
                best_element.zone,
                best_element.tag,
                best_element.parent,
            )
        )


def _classify_zone(name: str, attributes: str, parent_zone: int) -> int:
    """Return an element's zone based on its tag name, attributes and ``parent_zone``."""
    if name == "main":
        return max(parent_zone, MAIN)
    if parent_zone == FURNITURE or name in _BOILERPLATE_TAGS:
        return FURNITURE
    if name in ("html", "body") or not (attributes or name in ("article", "header")):
        return parent_zone
    attrs = {
        key: "".join(value) for key, *value in _ATTRIBUTE.findall(attributes.lower())
    }
    names = " ".join(
        [name, *(attrs.get(key, "") for key in ("class", "id", "role", "itemprop"))]
    )
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    if is_hidden or (name not in HEADINGS and _BOILERPLATE_NAMES.search(names)):
        return FURNITURE
    if parent_zone == PLAIN and name not in HEADINGS and _HEADER_NAMES.search(names):
        return FURNITURE
    if _ARTICLE_NAMES.search(names):
        return ARTICLE
    return max(parent_zone, MAIN) if attrs.get("role") == "main" else parent_zone

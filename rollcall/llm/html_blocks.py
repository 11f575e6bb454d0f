"""Parse HTML into text blocks annotated with features from their markup."""

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

# Page zone of a block: no semantic container, <main>, an article, or boilerplate (FURNITURE).
PLAIN, MAIN, ARTICLE, FURNITURE = range(4)

# Elements that delimit a block.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav
    ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
# Void elements have no content. Raw text content is neither parsed as markup nor shown as text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "a": ("a",),
}
# Tags, and keywords in a class, id or role, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav
    navbar navigation newsletter notice pagination popup promo related replies reply share sharing
    sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
# Class name prefixes that indicate a wrapper, as in "has-sidebar" or "tag-social".
_MODIFIERS = frozenset("category has no tag with without".split())

_TAG = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))|[!?][^>]*+>?
        |(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?)""",
    re.DOTALL | re.VERBOSE,
)
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for name in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_LONG_CHAR_REFERENCE = re.compile(r"&#([0-9]{9,})")


class Block(NamedTuple):
    """A span of text between block-level tags. Blocks with the same ``parent`` are siblings."""

    text: str
    link_chars: int
    zone: int
    heading: bool
    parent: int


class _Element(NamedTuple):
    """An open element and the state it inherits from its ancestors."""

    name: str = ""
    zone: int = PLAIN
    link: bool = False
    heading: bool = False
    header: bool = False
    container: int = 0
    parent: int = 0


def split_blocks(html: str) -> list[Block]:
    """Return blocks in document order, with character references decoded and whitespace collapsed.

    Any string is accepted: end tags may be missing, unmatched or misnested. A single ``<br>`` is
    treated as whitespace, and two in a row end a block.
    """
    parser = _BlockParser()
    for text, is_end_tag, name, attributes in _tokens(html):
        if text:
            parser.add_text(text)
        if name == "br":
            parser.add_break()
        elif is_end_tag:
            parser.close(name)
        elif name:
            parser.open(name, attributes)
    parser.end_block()
    return parser.blocks


def _tokens(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield ``(preceding_text, is_end_tag, name, attributes)`` for each tag.

    The name is empty for comments, declarations, raw text elements and the trailing text.
    """
    position = 0
    while tag := _TAG.search(html, position):
        text = html[position : tag.start()]
        position = tag.end()
        is_end_tag = bool(tag[1])
        name = (tag[2] or "").lower()
        if name in _RAW_TEXT_END_PATTERNS and not is_end_tag:
            if not tag[3].endswith("/"):
                position = _RAW_TEXT_END_PATTERNS[name].search(html, position).end()
            name = ""
        yield text, is_end_tag, name, tag[3]
    yield html[position:], False, "", ""


def _decode_char_references(text: str) -> str:
    """Decode character references, including numeric ones too long for Python to convert."""
    if "&" not in text:
        return text
    return unescape(
        _LONG_CHAR_REFERENCE.sub(lambda match: "&#0" + match[1].lstrip("0")[:8], text)
    )


def _detect_zone(name: str, attributes: str) -> tuple[int, bool]:
    """Return the zone indicated by a start tag and whether the element is a header."""
    attr_values = {
        key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes)
    }
    keywords = set()
    if name not in ("html", "body", "main"):
        # Ignore heading ids, which repeat the heading text rather than describe its role.
        keys = ("class", "role") if name in _HEADING_TAGS else ("class", "id", "role")
        for token in " ".join(attr_values.get(key, "") for key in keys).split():
            parts = [part.lower() for part in _NAME_WORD.findall(token)]
            if _MODIFIERS.isdisjoint(parts[:-1]):
                keywords.update(parts)
    is_hidden = "hidden" in attr_values or attr_values.get("aria-hidden") == "true"
    is_hidden = is_hidden or _HIDDEN_STYLE.search(attr_values.get("style", ""))
    if (
        is_hidden
        or name in _BOILERPLATE_TAGS
        or not keywords.isdisjoint(_BOILERPLATE_WORDS)
    ):
        return FURNITURE, False
    if name == "article" or attr_values.get("itemprop") == "articleBody":
        return ARTICLE, False
    if name == "main" or attr_values.get("role") == "main":
        return MAIN, False
    return PLAIN, name == "header" or "header" in keywords


class _BlockParser:
    """Collects text blocks while tracking the stack of open elements."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._stack = [_Element()]
        self._open: Counter[str] = Counter()
        self._containers = 0
        self._parts: list[str] = []
        self._link_chars = 0
        self._first: _Element | None = None
        self._after_break = False

    def add_text(self, text: str) -> None:
        element = self._stack[-1]
        text = _decode_char_references(text)
        if text.strip():
            # Skip inline boilerplate, such as a button, without splitting the sentence.
            if self._first and element.zone == FURNITURE != self._first.zone:
                return
            if self._first and self._first.zone == FURNITURE != element.zone:
                self.end_block()
            self._first, self._after_break = self._first or element, False
            if element.link:
                self._link_chars += len(" ".join(text.split()))
        self._parts.append(text)

    def add_break(self) -> None:
        if self._after_break:
            self.end_block()
        self._parts.append(" ")
        self._after_break = True

    def end_block(self) -> None:
        if first := self._first:
            is_title = first.heading and first.zone != PLAIN
            zone = FURNITURE if first.header and not is_title else first.zone
            text = " ".join("".join(self._parts).split())
            self.blocks.append(
                Block(text, self._link_chars, zone, first.heading, first.parent)
            )
        self._parts, self._link_chars, self._first = [], 0, None

    def open(self, name: str, attributes: str) -> None:
        if name in _BLOCK_TAGS:
            self.close("p")
        while self._stack[-1].name in _IMPLIED_END_TAGS.get(name, ()):
            self.close(self._stack[-1].name)
        if name in _VOID_TAGS or (
            attributes.endswith("/") and name != "a" and name not in _BLOCK_TAGS
        ):
            return
        enclosing = self._stack[-1]
        if name == "main" and enclosing.zone == FURNITURE:
            # Treat ancestors of <main> as wrappers, even a form or a "content-sidebar".
            enclosing = enclosing._replace(zone=PLAIN)
        zone, in_header = FURNITURE, False
        if enclosing.zone != FURNITURE:
            zone, in_header = _detect_zone(name, attributes)
        container = enclosing.container
        parent = enclosing.parent
        if name in _BLOCK_TAGS:
            self._containers += 1
            container = self._containers
            parent = enclosing.container
        in_link = enclosing.link or (name == "a" and "href" in attributes.lower())
        in_heading = enclosing.heading or name in _HEADING_TAGS
        in_header = in_header or (enclosing.header and zone == PLAIN)
        self._stack.append(
            _Element(
                name,
                max(zone, enclosing.zone),
                in_link,
                in_heading,
                in_header,
                container,
                parent,
            )
        )
        self._open[name] += 1

    def close(self, name: str) -> None:
        if name in _BLOCK_TAGS:
            self.end_block()
        target_depth = self._open[name] - 1
        while self._open[name] > max(target_depth, 0):
            self._open[self._stack.pop().name] -= 1

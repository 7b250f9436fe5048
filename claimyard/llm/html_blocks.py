"""Split an HTML page into text blocks, each annotated with its markup context.

The parser runs in linear time and accepts any input, since crawled pages are rarely well formed.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple


def _parse_names(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML tags, grouped by how they affect text extraction.
_HEADING_TAGS = _parse_names("h1 h2 h3 h4 h5 h6")
_BLOCK_TAGS = _HEADING_TAGS | _parse_names(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul"""
)
_VOID_TAGS = _parse_names(
    "area base br col embed hr img input link meta param source track wbr"
)
_BOILERPLATE_TAGS = _parse_names(
    "aside audio button canvas dialog footer label menu nav object select svg template video"
)
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])", re.IGNORECASE)
    for name in "iframe noscript script style textarea title".split()
}
# Maps an open element to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "a": {"a"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Keywords that commonly identify page sections in class names, ids and ARIA roles.
_BOILERPLATE_WORDS = _parse_names(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog disclaimer foot
    footer gdpr masthead menu modal nav navbar navigation newsletter notice pager pagination popup
    promo recommended related replies reply respond share sharing side sidebar signup social sponsor
    sponsored subscribe toolbar topbar widget"""
)
_ARTICLE_WORDS = _parse_names("article articlebody entry post story")
_MAIN_WORDS = _parse_names("content main")
# Names containing these words describe an element's state (e.g. "has-sidebar") and are ignored.
_MODIFIER_WORDS = _parse_names("category has layout no tag with without")

_TAG = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*>?
    |(/?)([A-Za-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_LABEL_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# How strongly the markup indicates that a block is main content, from weakest to strongest.
UNMARKED, NAMED_CONTENT, MAIN, ARTICLE = range(4)


class ElementContext(NamedTuple):
    """Context inherited from enclosing elements. ``heading`` is the heading level, or 0 if none."""

    claim: int = UNMARKED
    furniture: bool = False
    header: bool = False
    form: bool = False
    heading: int = 0
    link: bool = False


class Block(NamedTuple):
    """A paragraph, heading, list item or cell; ``link_density`` is its fraction of link text."""

    text: str
    link_density: float
    context: ElementContext


def _extract_label_words(attributes: dict[str, str]) -> set[str]:
    labels = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    word_sets = (
        {word.lower() for word in _LABEL_WORD.findall(label)}
        for label in labels.split()
    )
    return set().union(
        *(words for words in word_sets if words.isdisjoint(_MODIFIER_WORDS))
    )


def _derive_child_context(
    parent: ElementContext, tag: str, attribute_text: str
) -> ElementContext:
    """Derive an element's context from its parent context, tag and attributes."""
    if tag in ("html", "body"):
        return parent
    attributes = {
        k.lower(): v.strip("\"'") for k, v in _ATTRIBUTE.findall(attribute_text)
    }
    words = _extract_label_words(attributes) if attributes else set()
    hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )
    if tag == "main" or attributes.get("role") == "main":
        # A page has only one main element, so its ancestors are wrappers rather than boilerplate.
        return ElementContext(max(parent.claim, MAIN), furniture=hidden)
    if tag == "article":
        content_level = ARTICLE
    elif words & _ARTICLE_WORDS:
        content_level = MAIN
    else:
        content_level = NAMED_CONTENT if words & _MAIN_WORDS else UNMARKED
    return ElementContext(
        claim=max(parent.claim, content_level if tag in _BLOCK_TAGS else UNMARKED),
        furniture=parent.furniture
        or hidden
        or tag in _BOILERPLATE_TAGS
        or bool(words & _BOILERPLATE_WORDS),
        header=parent.header or tag == "header" or "header" in words,
        # Some frameworks wrap the whole page in a form.
        form=tag == "form" or (parent.form and content_level == UNMARKED),
        heading=int(tag[1]) if tag in _HEADING_TAGS else parent.heading,
        link=parent.link or (tag == "a" and "href" in attributes),
    )


class Page(NamedTuple):
    """A page's blocks, plus a slice for each element that starts with an h1, innermost first."""

    blocks: list[Block]
    titled: list[slice]


class _BlockParser:
    """Incremental parser that tracks the stack of open elements and the current block."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.titled: list[slice] = []
        self._open = [("", ElementContext())]
        self._open_count = Counter()
        self._open_blocks = [("", 0)]
        self._parts = []
        self._link_chars = 0
        self._context = None
        self._after_break = False

    def text(self, raw_text: str) -> None:
        context = self._open[-1][1]
        text = unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", raw_text))
        if text.strip():
            self._after_break = False
            if self._context and self._context.furniture != context.furniture:
                if context.furniture:
                    return
                self.finish_block()
            self._context = self._context or context
            if context.link:
                self._link_chars += len(" ".join(text.split()))
        self._parts.append(text)

    def finish_block(self) -> None:
        if self._context:
            text = " ".join("".join(self._parts).split())
            self.blocks.append(Block(text, self._link_chars / len(text), self._context))
        self._parts, self._link_chars, self._context = [], 0, None

    def start(self, tag: str, attribute_text: str) -> None:
        if tag in _BLOCK_TAGS or (tag == "br" and self._after_break):
            self.finish_block()
        if tag == "br":
            self._parts.append(" ")
            self._after_break = True
        while tag in _IMPLICITLY_CLOSED_BY.get(self._open_blocks[-1][0], ()):
            self.end(self._open_blocks[-1][0])
        if tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1][0], ()):
            self.end(self._open[-1][0])
        is_self_closing = f" {attribute_text}".endswith((" /", '"/', "'/"))
        if tag not in _VOID_TAGS and not is_self_closing:
            self._open.append(
                (tag, _derive_child_context(self._open[-1][1], tag, attribute_text))
            )
            self._open_count[tag] += 1
            if tag in _BLOCK_TAGS:
                self._open_blocks.append((tag, len(self.blocks)))

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.finish_block()
        closed_tag = None
        while self._open_count[tag] and closed_tag != tag:
            closed_tag, _ = self._open.pop()
            self._open_count[closed_tag] -= 1
            if closed_tag in _BLOCK_TAGS:
                _, start = self._open_blocks.pop()
                has_title = (
                    start < len(self.blocks) and self.blocks[start].context.heading == 1
                )
                if has_title and closed_tag not in ("html", "body"):
                    self.titled.append(slice(start, len(self.blocks)))


def split_blocks(html: str) -> Page:
    """Parse non-empty text blocks in document order, decoding entities and normalising whitespace.

    One ``<br>`` becomes a space; two in a row end the block. Scripts, styles and comments are dropped.
    """
    parser, position = _BlockParser(), 0
    while match := _TAG.search(html, position):
        if match.start() > position:
            parser.text(html[position : match.start()])
        position = match.end()
        is_end_tag = match[1]
        tag = (match[2] or "").lower()
        attribute_text = match[3]
        if is_end_tag:
            parser.end(tag)
        elif tag in _RAW_TEXT_END_PATTERNS and not attribute_text.endswith("/"):
            end_match = _RAW_TEXT_END_PATTERNS[tag].search(html, position)
            position = end_match.start() if end_match else len(html)
        elif tag:
            parser.start(tag, attribute_text)
    parser.text(html[position:])
    parser.finish_block()
    return Page(parser.blocks, parser.titled)

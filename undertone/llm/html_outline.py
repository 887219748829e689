"""Parse possibly malformed HTML into text blocks and their enclosing elements.

Parsing runs in time linear in the page length and never fails.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass

# Tags grouped by their role in text extraction.
_CONTAINER_TAGS = frozenset("body main article section div center td form".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog search".split())
_BLOCK_TAGS = _CONTAINER_TAGS.union(
    _HEADING_TAGS,
    _BOILERPLATE_TAGS,
    "p pre blockquote address ul ol li dl dt dd table caption thead tbody tfoot tr th".split(),
    "figure figcaption details summary fieldset legend hgroup".split(),
)
_WIDGET_TAGS = frozenset(
    "button select label svg canvas object audio video template".split()
)
_RAW_TEXT_TAGS = frozenset(
    "script style title textarea noscript iframe noframes".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IMPLIED_END_TAGS = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

# Words in a class, id or role that indicate boilerplate or article content.
_BOILERPLATE_WORDS = frozenset(
    """nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar topbar
    header masthead banner footer contentinfo copyright sidebar aside complementary widget related
    notice alert cookie cookies consent gdpr popup modal dialog newsletter subscribe signup login search
    ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo share sharing social
    comment comments commentlist replies reply respond disqus""".split()
)
_ARTICLE_WORDS = frozenset("article post entry story content main".split())
# Boilerplate stems also match as substrings; boilerplate names require an exact match.
_BOILERPLATE_STEM = re.compile(
    "sidebar|footer|navbar|breadcrumb|cookie|newsletter|advert|comment(?!ar)"
)
_BOILERPLATE_NAMES = frozenset("side rail foot bottom".split())
# Boilerplate words that mean something else on inline elements, such as a search hit or a code comment.
_ALLOWED_INLINE_WORDS = frozenset(
    "comment search alert header related reply side rail foot bottom".split()
)
# Boilerplate words that often appear on layout wrappers too, as in "page sidebar-right".
_LAYOUT_WORDS = frozenset(
    "nav navbar navigation menu header footer sidebar aside widget ad ads".split()
)

_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?"""
    r"|<!--(?:-?>|.*?(?:-->|\Z))|<[!?/][^>]*>?",
    re.DOTALL,
)
_END_TAGS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_STATE_CLASS = re.compile(
    r"(?<![a-z])(?:has|with|no|is|tag|category)[-_]\S*|(?<!\S)\S*[-_](?:open|closed|enabled|disabled)(?!\S)"
)
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_DIGITS = re.compile(r"\d+")
_NUMERIC_CHAR_REF = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning blocks [start, stop).

    ``name`` is the tag plus its first class or its id, with digits stripped from the class or id.
    ``furniture`` flags boilerplate. ``may_be_layout`` is set if the only evidence of boilerplate is a
    name that a layout wrapper around the article could also have.
    """

    tag: str
    name: str
    parent: "Element | None" = None
    furniture: bool = False
    header: bool = False
    article: bool = False
    may_be_layout: bool = False
    start: int = 0
    stop: int = 0
    n_nested: int = 0

    @property
    def is_container(self) -> bool:
        return self.tag in _CONTAINER_TAGS

    @property
    def is_heading(self) -> bool:
        return self.tag in _HEADING_TAGS


@dataclass(slots=True)
class Block:
    """Text between block-level tags. ``prose`` counts non-link characters, or is 0 if they only separate links."""

    text: str
    prose: int
    element: Element


def _is_self_closing(raw_attributes: str) -> bool:
    """Return whether a tag ends with a slash that isn't part of an unquoted attribute value."""
    return raw_attributes == "/" or raw_attributes.endswith((" /", '"/', "'/"))


def _element(tag: str, raw_attributes: str) -> Element:
    base = Element(
        tag, tag, None, tag in _BOILERPLATE_TAGS or tag in _WIDGET_TAGS, tag == "header"
    )
    base.article = tag in ("article", "main")
    if not raw_attributes:
        return base
    attributes = {
        name.lower(): "".join(values)
        for name, *values in _ATTRIBUTE.findall(raw_attributes)
    }
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
    labels = _STATE_CLASS.sub(
        "",
        " ".join([*names, attributes.get("role", ""), attributes.get("itemprop", "")]),
    )
    words = {word.lower() for word in _WORD.findall(labels)}
    hidden = _is_hidden(attributes)
    markers = _find_boilerplate_markers(tag, labels.lower(), words)
    return Element(
        tag,
        name=(
            f"{tag}.{_DIGITS.sub('', names[0]).lower()[:40]}"
            if names and tag != "body"
            else tag
        ),
        furniture=bool(base.furniture or markers or hidden),
        header=not hidden and markers <= {"header"} and (base.header or bool(markers)),
        article=base.article or not words.isdisjoint(_ARTICLE_WORDS),
        may_be_layout=bool(markers)
        and markers <= _LAYOUT_WORDS
        and not (base.furniture or hidden),
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    style_match = _HIDDEN_STYLE.search(attributes.get("style", ""))
    return (
        bool(style_match)
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )


def _find_boilerplate_markers(tag: str, labels: str, words: set[str]) -> set[str]:
    """Return the boilerplate markers in an element's labels. Skip headings, whose ids only repeat their text."""
    if tag in _HEADING_TAGS:
        return set()
    markers = {
        *(words & _BOILERPLATE_WORDS),
        *_BOILERPLATE_STEM.findall(labels),
        *(_BOILERPLATE_NAMES & {labels.strip()}),
    }
    return markers if tag in _BLOCK_TAGS else markers - _ALLOWED_INLINE_WORDS


class Outline:
    """A parsed page. ``elements`` lists block-level and inline boilerplate elements in preorder, under one root."""

    def __init__(self, page: str):
        self.blocks: list[Block] = []
        self.elements = [Element("body", "body")]
        self._top = self.elements[0]
        self._n_open = Counter()
        self._pieces = []
        self._unlinked = []
        self._in_link = False

        pos = 1 if page.startswith("\N{BYTE ORDER MARK}") else 0
        while match := _MARKUP.search(page, pos):
            if match.start() > pos:
                self._add_text(page[pos : match.start()])
            (closing, tag, raw_attributes), pos = match.groups(""), match.end()
            tag = tag.lower()
            if closing:
                self._end_tag(tag)
            elif tag in _RAW_TEXT_TAGS and not _is_self_closing(raw_attributes):
                pos = _END_TAGS[tag].search(page, pos).end()
            elif tag:
                self._start_tag(tag, raw_attributes)
        self._add_text(page[pos:])
        while self._top:
            self._close_top()

    def _add_text(self, text: str) -> None:
        if self._top.tag in _BLOCK_TAGS:
            decoded = (
                html.unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._pieces.append(decoded)
            if not self._in_link:
                self._unlinked.append(decoded)

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            block_element = (
                self._top if self._top.tag in _BLOCK_TAGS else self._top.parent
            )
            self.blocks.append(Block(text, self._prose_in(text), block_element))
        self._pieces, self._unlinked = [], []

    def _prose_in(self, text: str) -> int:
        if len(self._unlinked) == len(self._pieces):
            return len(text)
        non_link_text = " ".join("".join(self._unlinked).split())
        return len(non_link_text) if any(map(str.isalnum, non_link_text)) else 0

    def _start_tag(self, tag: str, raw_attributes: str) -> None:
        if tag == "br":
            self._add_text(" ")
        elif tag == "hr":
            self._end_block()
        elif tag in _BLOCK_TAGS and tag != "body":
            while (
                self._top.tag == "p"
                or self._top.tag in _IMPLIED_END_TAGS.get(tag, "").split()
            ):
                self._close_top()
            self._end_block()
            self._open(_element(tag, raw_attributes))
        elif (
            tag not in _VOID_TAGS
            and tag not in ("html", "head", "body")
            and not _is_self_closing(raw_attributes)
        ):
            self._in_link |= tag == "a" and "href" in raw_attributes.lower()
            if self._top.tag not in _BLOCK_TAGS:
                self._top.n_nested += self._top.tag == tag
            elif (element := _element(tag, raw_attributes)).furniture:
                self._open(element)

    def _end_tag(self, tag: str) -> None:
        self._in_link &= tag != "a" and tag not in _BLOCK_TAGS
        if self._top.tag == tag and self._top.n_nested:
            self._top.n_nested -= 1
        elif self._n_open[tag]:
            while self._close_top() != tag:
                pass
        elif tag in _BLOCK_TAGS:
            self._end_block()

    def _open(self, element: Element) -> None:
        element.parent, element.start, self._top = self._top, len(self.blocks), element
        self.elements.append(element)
        self._n_open[element.tag] += 1

    def _close_top(self) -> str:
        closed = self._top
        if closed.tag in _BLOCK_TAGS:
            self._end_block()
        closed.stop, self._top = len(self.blocks), closed.parent
        self._n_open[closed.tag] -= 1
        return closed.tag

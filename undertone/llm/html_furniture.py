"""Boilerplate detection: separate a page's boilerplate from elements that may contain its article.

Tags and names classify most elements. The rest need page-level context, because names can be
misleading and comment sections may be unnamed.
"""

import re
from collections import Counter
from itertools import accumulate

from undertone.llm.html_outline import Element, Outline

_MIN_ARTICLE_CHARS = 100
# Matches full headings of comment and related-content sections in English, German, French and Spanish.
_NON_ARTICLE_HEADING = re.compile(
    r"[\W\d]*(?:(?:reader |user )?comments?|replies|leave a (?:reply|comment)|related (?:articles|posts|stories)"
    r"|(?:leser)?kommentare?|commentaires?|comentarios?)[\W\d]*",
    re.IGNORECASE,
)


def find_content_elements(outline: Outline) -> set[Element]:
    """Return all elements except boilerplate and its descendants, keeping headings in an article's own header."""
    boilerplate = _find_boilerplate(outline)
    content = _exclude_boilerplate(boilerplate, outline)
    if any(element.tag in ("article", "main", "h1") for element in content):
        return content
    return _exclude_boilerplate(
        boilerplate - _find_article_wrappers(boilerplate, content, outline), outline
    )


def _find_boilerplate(outline: Outline) -> set[Element]:
    prose_cumsum = [0, *accumulate(block.prose for block in outline.blocks)]
    headline_cumsum = [
        0,
        *accumulate(block.element.tag == "h1" for block in outline.blocks),
    ]
    enclosing_article = {None: None}
    for element in outline.elements:
        enclosing_article[element] = (
            element if element.tag == "article" else enclosing_article[element.parent]
        )

    def has_headline(element: Element) -> bool:
        return headline_cumsum[element.stop] > headline_cumsum[element.start]

    def is_article_wrapper(element: Element) -> bool:
        """Check for an article wrapper, such as a page-wide form or a container named after a sidebar inside it."""
        n_chars = prose_cumsum[element.stop] - prose_cumsum[element.start]
        min_ratio = (
            0.25
            if has_headline(element) and not element.header
            else 0.9 if element.tag == "form" else None
        )
        return (
            element.is_container
            and min_ratio is not None
            and n_chars >= max(_MIN_ARTICLE_CHARS, min_ratio * prose_cumsum[-1])
        )

    def is_comment_or_teaser(element: Element) -> bool:
        """Check for a container with a comment or teaser heading, or a nested article after the outer one's text."""
        if (
            not element.is_container
            or element.start == element.stop
            or has_headline(element)
        ):
            return False
        first_block = outline.blocks[element.start]
        outer_article = enclosing_article[element.parent]
        if element.tag == "article" and outer_article:
            return (
                prose_cumsum[element.start] - prose_cumsum[outer_article.start]
                >= _MIN_ARTICLE_CHARS
            )
        heading_match = (
            first_block.element.is_heading
            and _NON_ARTICLE_HEADING.fullmatch(first_block.text)
        )
        return bool(heading_match) and prose_cumsum[element.start] > 0

    return {
        el
        for el in outline.elements
        if (not is_article_wrapper(el) if el.furniture else is_comment_or_teaser(el))
    }


def _exclude_boilerplate(boilerplate: set[Element], outline: Outline) -> set[Element]:
    content = set()
    in_article = set()
    in_article_header = set()
    for element in outline.elements:
        if element.article or element.parent in in_article:
            in_article.add(element)
        if element.parent is None or element.parent in content:
            if element not in boilerplate:
                content.add(element)
            elif element.header and element in in_article:
                in_article_header.add(element)
        elif element.parent in in_article_header and element not in boilerplate:
            (content if element.is_heading else in_article_header).add(element)
    return content


def _find_article_wrappers(
    boilerplate: set[Element], content: set[Element], outline: Outline
) -> set[Element]:
    """Return an article and its ancestors if only their names exclude it and it has more prose than ``content``."""
    prose_chars = Counter()
    for block in outline.blocks:
        prose_chars[block.element] += block.prose
    for element in reversed(outline.elements):
        prose_chars[element.parent] += prose_chars[element] * (
            element not in boilerplate
        )

    excluded_by_name = (
        _exclude_boilerplate(
            {el for el in boilerplate if not el.may_be_layout}, outline
        )
        - content
    )
    articles = (
        el
        for el in outline.elements
        if el.tag in ("article", "main") or el.article and not el.furniture
    )
    container = max(
        (el for el in articles if el in excluded_by_name),
        key=prose_chars.__getitem__,
        default=None,
    )
    wrappers = set()
    if container and prose_chars[container] > prose_chars[outline.elements[0]]:
        while container:
            wrappers.add(container)
            container = container.parent
    return wrappers

"""Main text extraction from web pages, using per-host voting to locate the content.

Scoring a single page is unreliable: a long, unmarked comment thread can outscore a short article.
Pages on a host share a template, so each page votes for the tag-class path of its best container,
Spark counts the votes per host, and a second pass extracts each page using its most voted path.
"""

from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from undertone.llm.frames import sanitize_utf8, with_struct_fields
from undertone.llm.html_furniture import find_content_elements
from undertone.llm.html_outline import Block, Element, Outline
from undertone.llm.texts import iter_texts
from undertone.llm.url_filter import url_host
from undertone.operators.selection import first_per_key
from undertone.operators.skew import salted_join
from undertone.sources.scratch import scratch_table

MIN_VOTES = 2
_PATH_STEPS = 6
# Fraction of a container's score propagated to its parent: higher for a single paragraph than a section.
_FROM_PARAGRAPH, _FROM_SECTION = 0.9, 0.6
# Score multipliers for containers with an <article> tag or an article-like name.
_ARTICLE_TAG_BONUS, _ARTICLE_NAME_BONUS = 2.0, 1.3
# Weights for prose in the same container as the headline, and for posts in a comment thread.
_BESIDE_HEADLINE, _IN_THREAD = 1.5, 0.1
_MIN_POSTS, _MAX_BYLINE_CHARS = 3, 40


class ScoredPage:
    """A page's non-boilerplate containers, with their paths and content scores."""

    def __init__(self, html: str):
        outline = Outline(html)
        self._blocks = outline.blocks
        self._readable = find_content_elements(outline)
        self._scores = self._score(outline.elements)
        self._containers: dict[str, list[Element]] = {}
        path_segments = {None: ()}
        for element in outline.elements:
            path_segments[element] = (*path_segments[element.parent], element.name)[
                -_PATH_STEPS:
            ]
            if element.is_container and element in self._readable:
                self._containers.setdefault(
                    "/".join(path_segments[element]), []
                ).append(element)

    def _score(self, elements: list[Element]) -> Counter:
        """Score elements by prose character count, discounted for each level of container nesting."""
        scores = self._own_prose(elements)
        posts = self._posts(elements)
        prose = scores.copy()
        for element in reversed(elements):
            if element in posts:
                scores[element] *= _IN_THREAD
            decay = _FROM_PARAGRAPH if self._is_paragraph(element) else _FROM_SECTION
            scores[element.parent] += scores[element] * (
                decay if element.is_container else 1
            )
            prose[element.parent] += prose[element]
            if element.tag == "article":
                scores[element] = prose[element] * _ARTICLE_TAG_BONUS
            elif element.article:
                scores[element] *= _ARTICLE_NAME_BONUS
        return scores

    def _own_prose(self, elements: list[Element]) -> Counter:
        container_of, prose = {}, Counter()
        for element in elements:
            container_of[element] = (
                element if element.is_container else container_of[element.parent]
            )
        blocks = self._readable_blocks(0, len(self._blocks))
        h1_containers = {
            container_of[block.element] for block in blocks if block.element.tag == "h1"
        }
        for block in blocks:
            prose[block.element] += block.prose * (
                _BESIDE_HEADLINE if container_of[block.element] in h1_containers else 1
            )
        return prose

    def _posts(self, elements: list[Element]) -> set[Element]:
        """Find likely thread posts: several sibling divs with the same name, each starting with a byline."""
        divs = (
            element
            for element in elements
            if element.tag == "div" and element.stop - element.start > 1
        )
        first_lines = ((div, self._blocks[div.start]) for div in divs)
        bylined = [
            div
            for div, line in first_lines
            if len(line.text) <= _MAX_BYLINE_CHARS and not line.element.is_heading
        ]
        sibling_counts = Counter((div.parent, div.name) for div in bylined)
        return {
            div for div in bylined if sibling_counts[div.parent, div.name] >= _MIN_POSTS
        }

    def _readable_blocks(self, start: int, stop: int) -> list[Block]:
        return [
            block
            for block in self._blocks[start:stop]
            if block.element in self._readable
        ]

    def _is_paragraph(self, element: Element) -> bool:
        return (
            element.stop - element.start == 1
            and self._blocks[element.start].element is element
        )

    def _best_at(self, path: str) -> Element:
        return max(self._containers[path], key=self._scores.__getitem__)

    def best_path(self) -> str | None:
        """Return the path of the highest-scoring container, or None if the page has no prose."""
        path = max(self._containers, key=lambda path: self._scores[self._best_at(path)])
        return path if self._scores[self._best_at(path)] else None

    def template_paths(self) -> set[str]:
        """Return the paths that can match this page to one of its host's templates."""
        # Every page has a body, so that path cannot distinguish between templates.
        return self._containers.keys() - {"body"}

    def text(self, host_paths: Sequence[str] = ()) -> str:
        """Extract the text at the first matching host path, falling back to this page's best path."""
        page_paths = self.template_paths()
        matching_paths = (path for path in host_paths if path in page_paths)
        path = next(matching_paths, None) or self.best_path() or "body"
        best, containers = self._best_at(path), self._containers[path]
        if best.name in ("div", "td") and not self._is_paragraph(best):
            # Without a class, the path also matches unrelated layout containers.
            containers = [
                element
                for element in containers
                if 4 * self._scores[element] >= self._scores[best]
            ]

        parts, cursor = [], 0
        for element in containers:
            parts.append(
                self._readable_blocks(
                    max(element.start - self._follows_its_heading(element), cursor),
                    element.stop,
                )
            )
            cursor = max(cursor, element.stop)
        if best.tag == "article":
            # If an article contains the headline, those without one are teasers or comments.
            parts = [
                part
                for part in parts
                if any(block.element.tag == "h1" for block in part)
            ] or parts
        blocks = [block for part in parts for block in part]
        return "\n".join(
            block.text
            for block in (blocks if best.article else _trim_link_blocks(blocks))
        )

    def _follows_its_heading(self, element: Element) -> bool:
        if (
            not 0 < element.start < element.stop
            or self._blocks[element.start].element.tag == "h1"
        ):
            return False
        return (
            element.start > element.parent.start
            and self._blocks[element.start - 1].element.is_heading
        )


def _trim_link_blocks(blocks: list[Block]) -> list[Block]:
    """Trim leading and trailing link blocks, which are treated as menus when the article's bounds are unmarked."""
    content_indices = [
        i for i, block in enumerate(blocks) if block.prose or block.element.tag == "h1"
    ]
    return (
        blocks[content_indices[0] : content_indices[-1] + 1] if content_indices else []
    )


def _compute_page_votes(host_pages: DataFrame) -> DataFrame:
    """Return the pages that have a ``host``, replacing ``html`` with their ``best`` path and ``candidates``."""
    vote_type = pa.struct(
        [("best", pa.string()), ("candidates", pa.list_(pa.string()))]
    )

    @F.arrow_udf("struct<best: string, candidates: array<string>>")
    def compute_votes(htmls: pa.Array) -> pa.Array:
        scored_pages = map(ScoredPage, iter_texts(htmls))
        return pa.array(
            [
                (page.best_path(), sorted(page.template_paths()))
                for page in scored_pages
            ],
            vote_type,
        )

    return with_struct_fields(
        host_pages.filter("host != ''"), compute_votes("html")
    ).drop("html")


def _rank_host_paths(page_votes: DataFrame, min_votes: int) -> DataFrame:
    """Rank each ``host`` and ``path`` with at least ``min_votes``. More votes give a lower ``rank``."""
    vote_counts = page_votes.groupBy("host", "best").agg(F.count("best").alias("votes"))
    return vote_counts.filter(F.col("votes") >= max(min_votes, 1)).selectExpr(
        "host", "best AS path", "-votes AS rank"
    )


def _find_path_overrides(page_votes: DataFrame, ranked_paths: DataFrame) -> DataFrame:
    """Return the most voted candidate ``path`` for each page where it differs from the page's best path."""
    candidates = page_votes.select(
        "host", "page", "best", F.explode("candidates").alias("path")
    )
    # Spark broadcasts the materialized paths if the table is small. Otherwise the paths of large hosts are salted.
    matched_paths = salted_join(
        candidates, scratch_table(ranked_paths), ["host", "path"], "inner", "page"
    )
    top_paths = first_per_key(matched_paths, ["host", "page"], ["rank", "path"])
    return top_paths.filter("path IS DISTINCT FROM best").select("host", "page", "path")


def elect_host_paths(
    pages: DataFrame,
    *,
    min_votes: int = MIN_VOTES,
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return, per ``host``, all ``paths`` with at least ``min_votes``, ordered by descending votes and then by path.

    Every page with a host and some prose gets a vote. Only counts are shuffled, never pages.
    """
    host_pages = pages.select(
        url_host(F.col(url_column)).alias("host"),
        sanitize_utf8(html_column).alias("html"),
    )
    ranked_paths = _rank_host_paths(_compute_page_votes(host_pages), min_votes)
    return ranked_paths.groupBy("host").agg(
        F.expr("sort_array(collect_list(struct(rank, path))).path AS paths")
    )


def extract_main_text(
    pages: DataFrame,
    host_paths: DataFrame | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return each row's id, URL and extracted article ``text``, with one block per line.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and reader comments are removed.
    Character entities are decoded, and whitespace in a block, including ``<br>``, collapses to one space.
    ``host_paths`` is the output of ``elect_host_paths``, computed from ``pages`` by default. A host may
    have any number of paths, since each page looks up only those it contains.

    A page with no matching host path, or a null URL, falls back to its own best container. Null or empty
    HTML yields empty text. Duplicate rows each vote and produce an output row. Other columns are ignored.
    """

    @F.arrow_udf("string")
    def extract_text(htmls: pa.Array, paths: pa.Array) -> pa.Array:
        pairs = zip(iter_texts(htmls), paths.to_pylist())
        return pa.array(
            [ScoredPage(html).text([path] if path else ()) for html, path in pairs],
            pa.string(),
        )

    url = F.col(url_column)
    host_pages = pages.select(
        id_column, url, url_host(url), sanitize_utf8(html_column)
    ).toDF("id", "url", "host", "html")
    keyed_pages = host_pages.withColumn("page", F.xxhash64("id", "url", "html"))
    page_votes = scratch_table(
        _compute_page_votes(keyed_pages.select("host", "page", "html"))
    )
    if host_paths is None:
        ranked_paths = _rank_host_paths(page_votes, MIN_VOTES)
    else:
        ranked_paths = host_paths.select(
            "host", F.posexplode("paths").alias("rank", "path")
        )
    # Pages are shuffled only if there are too many path overrides for Spark to broadcast.
    joined = keyed_pages.join(
        scratch_table(_find_path_overrides(page_votes, ranked_paths)),
        ["host", "page"],
        "left",
    )
    return joined.select("id", "url", extract_text("html", "path")).toDF(
        id_column, url_column, "text"
    )

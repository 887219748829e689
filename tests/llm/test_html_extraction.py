"""Tests for HTML main text extraction using hand-written cases. All pages, including malformed ones, are synthetic."""

import html
import re

import pytest

from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpora import prose, read_table_rows, with_conflicting_columns
from undertone.llm import queries
from undertone.llm.html_extraction import (
    ScoredPage,
    elect_host_paths,
    extract_main_text,
)

PAGES_SCHEMA = "page_id long, url string, html string"
ONE = prose(1, 40)
TWO = prose(2, 30)
NOISE = prose(3, 200)
BOILERPLATE = f"""<nav>{NOISE}</nav><aside><p>{NOISE}</aside><div class="cookie-notice">{NOISE}</div>
    <form><label>Mail</label><input><button>Go</button></form><div id=comments><article>{NOISE}</article></div>
    <div class="adSlot">{NOISE}</div><p hidden>x</p><script>a = "</p>" < 1</script><footer>{NOISE}</footer>"""
STORY, MINOR_STORY = (
    f"<{tag}>Title</{tag}><p>{ONE}</p><p>{TWO}</p>" for tag in ("h1", "h2")
)
COMMENT_THREAD = "".join(
    f"<div class=c><b>reader{n}</b><p>{prose(10 + n, 40)}</div>" for n in range(8)
)
LAYOUTS = {
    "article": f"<header><h1>Site</h1></header><article><h1>Title</h1><p>{ONE}<p>{TWO}</article>{BOILERPLATE}",
    "interrupted": f"<main><h1>Title</h1><p>{ONE}</p>{BOILERPLATE}<p>{TWO}<span class=ad><span>x</span>y</span></main>",
    "own header": f"<article><header><h1>Title</h1><p>By me</header><div><p>{ONE}</div><ul><li>{TWO}</ul></article>",
    "plain boxes": f"<div><a href=/>{NOISE}</a></div><div><h1>Title</h1><p>{ONE}<p>{TWO}</div><div>(c) us</div>",
    "title outside": f"<div class=a><h1>Title</h1><div class=b><p>{ONE}<p>{TWO}</div></div><div class=c>Bye</div>",
    "table": f"<table><tr><td><a href=/>Home</a><td><h2>Title</h2><p>{ONE}<p>{TWO}<td>Visit us</table>",
    "sections": f"<div class=x><h1>Title</h1><section><p>{ONE}</section><section><p>{TWO}</section></div>",
    "form around all": f"<form><div class=menu>Home</div><div><h1>Title</h1><p>{ONE}<p>{TWO}</div></form>",
    "split by an advert": f"""<div id=w><div><a href=/>Home</a></div><div class=t><h1>Title</h1><p>{ONE}</div>
        <div class=ad>{NOISE}</div><div class=t><p>{TWO}</div><div class=bottom>(c) us</div></div>""",
    "bare body": f"<div><a href=/>Home</a> | <a href=/a>About</a></div>{STORY}<p><a href=/i>Imprint</a>",
    "nested comments": f"<article>{STORY}<div><article><p>{NOISE}</article></div></article>",
    "announced comments": f"<main><div>{STORY}</div><section><h2>Comments (1)</h2><article>{NOISE}</article></section>",
    "unmarked thread": f"<div class=a>{STORY}</div><div class=b>{COMMENT_THREAD}</div>",
    "teaser": f"<main><article>{STORY}</article><article><h3>Next</h3><p>{ONE}</article></main>",
    "joined names": f"<main>{STORY}<div class=cookiebanner>{ONE}</div><div id=usercomments>{ONE}</div></main>",
    "short names": f"<div><div class=side><p>{NOISE}</div><div>{STORY}<p aria-hidden=true>x</div></div>",
    "harmless names": f"<h1>Title</h1><p class='commentary side-by-side'>{ONE}<p><span class=search-hit>{TWO}</span>",
    "named after its state": f"<article class='post comments-open'>{MINOR_STORY}</article>{BOILERPLATE}",
    "named after its sidebar": f"<div class=sidebar-right><article>{MINOR_STORY}</article>{BOILERPLATE}</div>",
    "named boxes only": f"<div class=layout-sidebar><div id=content>{MINOR_STORY}</div><div id=sidebar>{NOISE}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_each_layout(layout):
    assert (
        ScoredPage(f"<html><head><title>T</title></head><body>{LAYOUTS[layout]}").text()
        == f"Title\n{ONE}\n{TWO}"
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p> a &amp;amp; &#x41;\n\t<b>b</b>c<br>d </p><p></p>e", "a &amp; A bc d\ne"),
        (
            '<P title="a>b">1 < 2<!-- <p>no</p> --></div></span><p>open <!-- never closed',
            "1 < 2\nopen",
        ),
        ("<nav>only a menu</nav>", ""),
        (
            f"<article></article><div class=sidebar><div class=content>{NOISE}</div></div>{BOILERPLATE}",
            "",
        ),
        (
            "<article><p>See<ul><li><a href=/a>one</a><li><a href=/b>two</a></ul></article>",
            "See\none\ntwo",
        ),
        ("<div>" * 50_000 + "deep", "deep"),
        ("x&#" + "9" * 5000 + ";" + "<a " * 100_000, "x\N{REPLACEMENT CHARACTER}"),
    ],
    ids=[
        "entities",
        "broken",
        "furniture only",
        "empty article",
        "links in an article",
        "deep",
        "hostile",
    ],
)
def test_handles_markup_edge_cases(page, text):
    assert ScoredPage(page).text() == text


def test_host_consensus_overrides_outlier_page(spark):
    def make_page(class_suffix, article, comments):
        return f'<div class="k{class_suffix}"><p>{article}</p></div><div class="z"><p>{comments}</p></div>'

    outlier = make_page(9, ONE, NOISE)
    long_text = prose(4, 100_000)
    rows = [(n, f"https://A.example/{n}", make_page(n, TWO, "hi")) for n in (0, 1, 1)]
    rows += [
        (2, "http://a.example", outlier),
        (3, "http://other.example", outlier),
        (4, None, f"<p>{long_text}"),
    ]
    rows += [
        (5, "http://a.example", None),
        (6, "http://a.example", ""),
        (None, "http://a.example", "<main>own"),
    ]
    pages_df = with_conflicting_columns(make_df(spark, PAGES_SCHEMA, rows))
    assert collect_sorted_rows(elect_host_paths(pages_df)) == [
        ("a.example", ["body/div.k"])
    ]
    expected = [
        (None, "own"),
        (0, TWO),
        (1, TWO),
        (1, TWO),
        (2, ONE),
        (3, NOISE),
        (4, long_text),
        (5, ""),
        (6, ""),
    ]
    assert (
        collect_sorted_rows(extract_main_text(pages_df), "page_id", "text") == expected
    )


def test_elects_content_path_for_each_host_template(spark):
    def make_page(template, comments):
        return f'<div class="{template}"><p>{ONE}</p></div><div class="z{template}"><p>{comments}</p></div>'

    templates = [f"k{letter}" for letter in "ghijklmn"]
    html_pages = [
        make_page(template, comments)
        for template in templates
        for comments in ("hi", "ho", NOISE)
    ]
    pages_df = make_df(
        spark,
        PAGES_SCHEMA,
        [(n, f"https://a.example/{n}", page) for n, page in enumerate(html_pages)],
    )
    assert collect_sorted_rows(extract_main_text(pages_df), "text") == [(ONE,)] * 24
    host_paths_df = elect_host_paths(pages_df)
    assert collect_sorted_rows(host_paths_df) == [
        ("a.example", [f"body/div.{template}" for template in templates])
    ]
    assert (
        collect_sorted_rows(extract_main_text(pages_df, host_paths_df), "text")
        == [(ONE,)] * 24
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(make_df(spark, PAGES_SCHEMA, [])).collect() == []


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    expected = [
        (n, url, extract_article(page), len(extract_article(page)))
        for n, url, page in read_table_rows(sample_dir, "pages")
    ]
    assert collect_sorted_rows(queries.page_texts(spark, sample_dir)) == sorted(
        expected
    )

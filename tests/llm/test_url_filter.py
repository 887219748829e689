"""Tests for URL rules on hand-written cases and for model accuracy on held-out data. All URLs are synthetic."""

import pytest

from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpora import prose, with_conflicting_columns
from undertone.llm.url_filter import UrlRule, judge_urls, train_url_model

LABELLED_URLS_SCHEMA = "url string, blocked boolean"
RULES = [
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("allow", "tie.org", "/"),
    UrlRule("block", "org", "/tie/"),
]


def examples(seeds):
    for seed in seeds:
        name, page = prose(seed, 2).split()
        yield f"https://{name}-casino.example.com/{page}", True
        yield f"https://{name}.example.com/cheap-pills/{page}", True
        yield f"https://{name}-news.example.com/{page}", False
        yield f"https://{name}.example.com/recipes/{page}", False


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *examples(range(40)),
        (None, True),
        ("https://unlabelled.example.com", None),
    ]
    return train_url_model(
        with_conflicting_columns(make_df(spark, LABELLED_URLS_SCHEMA, rows * 2))
    )


def test_model_classifies_unseen_urls_without_python_udfs_or_shuffle(
    spark, model, capsys
):
    long_url_row = f"https://big-casino.example.com/{prose(0, 100_000)}", True
    classified_df = judge_urls(
        make_df(
            spark, LABELLED_URLS_SCHEMA, [*examples(range(100, 150)), long_url_row]
        ),
        model,
    )
    assert {
        tuple(row) for row in classified_df.select("blocked", "verdict").collect()
    } == {(True, "block"), (False, "allow")}
    classified_df.explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Exchange" not in plan


def test_longest_matching_rule_overrides_model(spark, model):
    cases = {
        "HTTP://Casino.Example.NET/en/A?x=/de/#y": (
            "casino.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "x://net/a://b": ("net", "/a://b", "net/", "block"),
        "http://tie.org/tie/": ("tie.org", "/tie/", "org/tie/", "block"),
        "http://É-news.net?q=/en/": ("É-news.net", "", None, "allow"),
    }
    input_df = with_conflicting_columns(
        make_df(spark, "url string", [(url,) for url in cases] * 2)
    )
    actual = collect_sorted_rows(
        judge_urls(input_df, model, RULES), "url", "host", "path", "rule", "verdict"
    )
    assert actual == sorted([(url, *expected) for url, expected in cases.items()] * 2)


@pytest.mark.parametrize(
    ("labelled", "verdict"), [([], "allow"), ([("http://a.example/", True)], "block")]
)
def test_handles_insufficient_training_data_and_urls_without_host(
    spark, labelled, verdict
):
    constant_model = train_url_model(make_df(spark, LABELLED_URLS_SCHEMA, labelled))
    no_host_df = make_df(spark, "url string", [(None,), ("",), ("example.net/en/",)])
    assert (
        collect_sorted_rows(
            judge_urls(no_host_df, constant_model, RULES),
            "host",
            "path",
            "rule",
            "verdict",
        )
        == [("", "", None, verdict)] * 3
    )
    assert judge_urls(no_host_df.limit(0), constant_model).collect() == []

"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from tests.builders import FIRST
from tests.faults import large_data_conf
from undertone.commands import dashboard
from undertone.operators import crawl
from undertone.queries import estimates, pages, scoring
from undertone.queries.layers import Layers


@pytest.fixture
def layers(spark, sample_dir):
    with large_data_conf(spark):
        yield Layers(spark, sample_dir)


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode=mode)
        return capsys.readouterr().out

    return explain


def test_text_cleaning_runs_once_without_python_udfs(layers, plan_of):
    plan = plan_of(layers.comments())
    assert sum("regexp_replace" in line for line in plan.splitlines()) == 1
    assert "Python" not in plan


def test_bodies_are_parsed_once_and_endpoint_filter_is_pushed_down(layers, plan_of):
    listings_df = crawl.extract_listings(layers.read("api_responses"))
    assert plan_of(listings_df).count("from_json(StructField(code") == 1
    assert re.search(
        r"PushedFilters: .*In\(endpoint", plan_of(listings_df, "formatted")
    )


def test_analyzed_comments_shuffle_text_twice_and_predictions_once(layers, plan_of):
    assert plan_of(layers.analyzed()).count("Exchange hashpartitioning") == 3


def test_deduplication_and_top_k_apply_group_limit_before_each_shuffle(
    spark, layers, plan_of
):
    plan = plan_of(pages.top_comments_per_video(spark, layers.data_dir))
    assert (
        len(re.findall(r"WindowGroupLimit .* Partial", plan))
        == plan.count("Window [")
        == 3
    )


def test_scoring_prunes_columns_and_pushes_down_filters(spark, layers, plan_of):
    plan = plan_of(scoring.dynamic_weights(spark, layers.data_dir), "formatted")
    read_schemas = " ".join(re.findall(r"ReadSchema: .*", plan))
    assert not re.search("description|uploader|coin_count|scored_at", read_schemas)
    assert "EqualTo(model_name,v2)" in plan and "GreaterThan(stat.view_count,0)" in plan


def test_scoring_and_category_lookup_avoid_nested_loop_joins(layers, plan_of):
    for df in (
        layers.unranked(),
        layers.new_scores(),
        layers.taxonomy().lookup(layers.videos()),
    ):
        assert not re.search("NestedLoop|Cartesian", plan_of(df))


def test_approx_frequent_messages_does_not_shuffle_by_message(spark, layers, plan_of):
    plan = plan_of(estimates.approx_frequent_messages(spark, layers.data_dir))
    assert "hashpartitioning(message" not in plan


def test_show_comments_pushes_down_video_filter(
    spark, small_site_dir, store_dir, plan_of
):
    Layers(spark, small_site_dir).serving_store(store_dir)
    plan = plan_of(dashboard.show_comments(spark, store_dir, FIRST), "formatted")
    assert f"EqualTo(bvid,{FIRST})" in plan and "TakeOrderedAndProject" in plan


def test_ranking_shuffles_exclude_text_columns(layers, plan_of):
    nodes = plan_of(layers.scored_in_full(), "formatted").split("\n\n")
    ranking_exchanges = [
        node for node in nodes if re.search(r"hashpartitioning\((_level|_band)", node)
    ]
    assert ranking_exchanges and not any(
        re.search("title|description", node) for node in ranking_exchanges
    )

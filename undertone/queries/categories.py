"""Queries that look up and repair video categories using the taxonomy."""

from pyspark.sql import DataFrame, SparkSession

from undertone.operators import documents
from undertone.plans import cleaning as jobs
from undertone.queries.layers import Layers
from undertone.sources.store import Store


def _video_files(layers: Layers) -> DataFrame:
    return layers.read("landing_files").filter("folder = 'videos'")


def lookup_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each video's category and subcategory by ``tid``, falling back to range rules, then ``tname``."""
    layers = Layers(spark, data_dir)
    return (
        layers.taxonomy()
        .lookup(layers.videos().select("bvid", "tid", "tname"))
        .drop("tname")
    )


def repair_category_files(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the raw video files with missing categories filled in, and return each file's repair status."""
    layers = Layers(spark, data_dir, checked=True)
    return jobs.repair_category_files(
        Store(spark, store_dir), _video_files(layers), layers.taxonomy()
    )


def category_repair_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize a dry run of the repair: statuses, categories filled in, and ids missing from the taxonomy."""
    layers = Layers(spark, data_dir)
    return documents.repair_report(
        documents.repair_video_files(_video_files(layers), layers.taxonomy())
    )

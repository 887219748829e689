"""Full rebuild from the raw tables to the serving tables. Each stage commits separately."""

import logging

from pyspark.sql import DataFrame

from undertone import tables
from undertone.operators import cleaning, quality, scoring
from undertone.operators.sentiment import CURRENT_MODEL
from undertone.operators.taxonomy import Taxonomy
from undertone.plans import analysis, serving
from undertone.plans.cleaning import write_cleaned_comments
from undertone.plans.ondemand import RESULT_COLUMNS
from undertone.sources.raw import RawTables
from undertone.sources.store import Store

log = logging.getLogger(__name__)

_PROGRESS_KEY = "rebuild"


def build_cleaned_video_layer(store: Store, raw: RawTables) -> None:
    """Clean the crawled videos and fill in missing categories from the taxonomy."""
    taxonomy = Taxonomy(raw.read("category_map"), raw.read("category_ranges"))
    repaired = taxonomy.repair(cleaning.clean_videos(raw.read_checked("raw_videos")))
    store.replace(tables.CLEANED_VIDEOS, repaired.drop("status"))


def build_cleaned_comment_layer(store: Store, raw: RawTables) -> None:
    """Clean the raw comments and invalidate the current model's previous analysis results."""
    with store.transaction():
        write_cleaned_comments(store, raw.read_checked("raw_comments"))
        analysis.reset_analysis(store, CURRENT_MODEL)


def build_analyzed_layer(store: Store, raw: RawTables, chunk_size: int) -> None:
    """Enrich the cleaned comments with sentiment from the current model."""
    comments = store.read(tables.CLEANED_COMMENTS)
    analysis.analyze_from_outputs(
        store, comments, raw.read_checked("model_outputs"), chunk_size=chunk_size
    )


def build_scored_layer(store: Store, model_name: str = CURRENT_MODEL) -> None:
    """Score and rank the cleaned videos using the given model's analyzed comments."""
    video_quality = quality.compute_comment_quality(
        store.read(tables.analyzed_comments(model_name))
    )
    scored_videos = scoring.score_videos(
        store.read(tables.CLEANED_VIDEOS), video_quality
    )
    store.replace(tables.SCORED_VIDEOS, scored_videos)


def build_serving_layer(store: Store, model_name: str = CURRENT_MODEL) -> None:
    """Overwrite the serving tables with the scored videos and the given model's analyzed comments."""
    analyzed_comments = store.read(tables.analyzed_comments(model_name))
    scored_videos = store.read(tables.SCORED_VIDEOS)
    serving.load_serving_tables(store, scored_videos, scored_videos, analyzed_comments)


def read_serving_ranking(store: Store) -> DataFrame:
    """Return the category, quality, scores and ranks of each video in the serving tables."""
    videos_with_scores = store.read(tables.VIDEOS).join(
        store.read(tables.VIDEO_SCORES), "bvid"
    )
    return videos_with_scores.select("bvid", "category", *RESULT_COLUMNS)


def rebuild_all_layers(
    store: Store, raw: RawTables, chunk_size: int = analysis.COMMENTS_PER_CHUNK
) -> None:
    """Run all stages, or resume the last rebuild if it is incomplete and used the same data directory."""
    stages = {
        "cleaned videos": lambda: build_cleaned_video_layer(store, raw),
        "cleaned comments": lambda: build_cleaned_comment_layer(store, raw),
        "analyzed comments": lambda: build_analyzed_layer(store, raw, chunk_size),
        "scored videos": lambda: build_scored_layer(store),
        "serving tables": lambda: build_serving_layer(store),
    }
    progress = store.note(_PROGRESS_KEY, {})
    start_index = (
        progress["next_stage"] if progress.get("data_dir") == raw.data_dir else 0
    )
    for index, (name, run_stage) in list(enumerate(stages.items()))[start_index:]:
        run_stage()
        store.set_note(
            _PROGRESS_KEY,
            {"data_dir": raw.data_dir, "next_stage": (index + 1) % len(stages)},
        )
        log.info("rebuild: finished %s", name)

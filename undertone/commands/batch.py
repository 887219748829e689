"""Batch jobs that process crawler files, incremental batches of raw rows, or stored layers."""

from pyspark.sql import DataFrame, SparkSession

from undertone import tables
from undertone.operators import cleaning as rules
from undertone.operators.sentiment import CURRENT_MODEL, NEUTRAL_THRESHOLD
from undertone.plans import (
    analysis,
    cleaning,
    crawl,
    incremental,
    rebuild,
    sharing,
    update,
)
from undertone.queries.layers import Layers
from undertone.sources.landing import read_document_files, read_done_log
from undertone.sources.raw import RawTables
from undertone.sources.store import Store


def clean_video_files(
    spark: SparkSession, folder: str, store_dir: str, one_per_line: bool = False
) -> int:
    """Overwrite the cleaned videos table from a directory of JSON files."""
    files_df = read_document_files(spark, folder, one_per_line)
    return cleaning.clean_video_files(Store(spark, store_dir), files_df)


def clean_comment_files(
    spark: SparkSession, folder: str, store_dir: str, one_per_line: bool = False
) -> int:
    """Overwrite the cleaned comments table from a directory of JSON files."""
    files_df = read_document_files(spark, folder, one_per_line)
    return cleaning.clean_comment_files(Store(spark, store_dir), files_df)


def repair_and_clean_videos(
    spark: SparkSession,
    folder: str,
    data_dir: str,
    repaired_folder: str,
    store_dir: str,
) -> None:
    """Repair the categories in video JSON files, then clean the repaired copies.

    Uses the taxonomy in ``data_dir`` and writes the copies to a new directory, ``repaired_folder``.
    """
    taxonomy = Layers(spark, data_dir, checked=True).taxonomy()
    cleaning.repair_and_clean_videos(
        Store(spark, store_dir), folder, repaired_folder, taxonomy
    )


def pending_videos(
    spark: SparkSession, data_dir: str, done_log: str, store_dir: str
) -> dict[str, int]:
    """Write the listed videos that are not marked as completed in the crawler's text log."""
    responses_df = RawTables(spark, data_dir).read_checked("api_responses")
    completed_df = read_done_log(spark, done_log)
    return crawl.write_pending_videos(
        Store(spark, store_dir), responses_df, completed_df
    )


def restore_text_times(spark: SparkSession, layer_path: str) -> DataFrame:
    """Read a Parquet layer and parse ``time_text`` into timestamps using the site's time zone."""
    return rules.restore_text_times(spark.read.parquet(layer_path))


def add_fetched_comments(
    spark: SparkSession, batch_dir: str, store_dir: str, batch_no: int
) -> int:
    """Ingest a batch's raw comments, skipping IDs that are already stored."""
    comments_df = RawTables(spark, batch_dir).read_checked("raw_comments")
    return incremental.add_fetched_comments(
        Store(spark, store_dir), comments_df, batch_no
    )


def merge_recrawl(
    spark: SparkSession, batch_dir: str, store_dir: str, batch_no: int
) -> bool:
    """Upsert a batch's crawled videos into the store, unless the batch was already applied."""
    videos_df = RawTables(spark, batch_dir).read_checked("raw_videos")
    return incremental.merge_recrawl(Store(spark, store_dir), videos_df, batch_no)


def refresh_quality(
    spark: SparkSession, batch_dir: str, store_dir: str, batch_no: int
) -> bool:
    """Update stored quality scores from a batch's model outputs, unless the batch was already applied."""
    outputs_df = RawTables(spark, batch_dir).read_checked("model_outputs")
    return incremental.refresh_quality(Store(spark, store_dir), outputs_df, batch_no)


def deliver_batch(
    spark: SparkSession, batch_dir: str, store_dir: str, batch_no: int
) -> bool:
    """Apply a batch to all layers of the store, unless the batch was already applied.

    ``batch_dir`` contains the batch's videos, comments and model outputs, plus the taxonomy.
    """
    layers = Layers(spark, batch_dir, checked=True)
    batch = update.Batch(
        *map(layers.read, ("raw_videos", "raw_comments", "model_outputs"))
    )
    return update.update_all_layers(
        Store(spark, store_dir), batch, batch_no, layers.taxonomy()
    )


def export_anonymous_folders(
    spark: SparkSession, folder: str, export_dir: str, salt: str = ""
) -> DataFrame:
    """Export the JSON files under ``videos`` and ``comments`` with IDs pseudonymized and names removed."""
    files_by_kind = {
        kind: read_document_files(spark, f"{folder}/{kind}") for kind in sharing.KINDS
    }
    return sharing.export_anonymous_files(files_by_kind, export_dir, salt)


def analyze_stored_comments(
    spark: SparkSession,
    store_dir: str,
    saved_model: str,
    model_name: str,
    threshold: float = NEUTRAL_THRESHOLD,
    chunk_size: int = analysis.COMMENTS_PER_CHUNK,
) -> None:
    """Run resumable batch inference on the store's cleaned comments using a saved text model."""
    store = Store(spark, store_dir)
    comments_df = store.read(tables.CLEANED_COMMENTS)
    analysis.analyze_with_model(
        store, comments_df, saved_model, model_name, threshold, chunk_size
    )


def score_stored_layers(
    spark: SparkSession, store_dir: str, model_name: str = CURRENT_MODEL
) -> None:
    """Score the store's cleaned videos using the stored comments analyzed by the given model."""
    rebuild.build_scored_layer(Store(spark, store_dir), model_name)


def publish_stored_layers(
    spark: SparkSession, store_dir: str, model_name: str = CURRENT_MODEL
) -> None:
    """Overwrite the serving tables with the scored videos and the given model's analyzed comments."""
    rebuild.build_serving_layer(Store(spark, store_dir), model_name)


def compact_table(spark: SparkSession, store_dir: str, table: str) -> None:
    """Compact a table written in many small batches into a single directory."""
    Store(spark, store_dir).compact(table)


def list_unused_paths(spark: SparkSession, store_dir: str) -> str:
    """List the store directories that are no longer referenced by any table, one per line."""
    return "\n".join(Store(spark, store_dir).unused_paths())

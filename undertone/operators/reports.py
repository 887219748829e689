"""Dashboard summaries of scored videos and analyzed comments."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from undertone.functions import display
from undertone.functions.numbers import precise_mean, quantize_score
from undertone.functions.times import age_text, epoch_to_local_time
from undertone.operators.numbering import number_rows
from undertone.operators.selection import top_rows
from undertone.operators.sentiment import LABELS
from undertone.operators.summaries import summary_rows

SHORT_TITLE_WIDTH = 18
DIRECTIONS = {"up": F.desc, "down": F.asc}


def label_distribution(comments: DataFrame) -> DataFrame:
    """Return each video's comment count, mean score and share of comments per sentiment label."""
    per_label = comments.groupBy("bvid", "sentiment_label").agg(
        F.expr("count(*) AS n_comments"),
        precise_mean("sentiment_score").alias("avg_score"),
    )
    label_share = "n_comments / sum(n_comments) OVER (PARTITION BY bvid) AS label_share"
    return per_label.selectExpr("*", label_share)


def sentiment_histogram(comments: DataFrame) -> DataFrame:
    """Count each video's comments per score bucket of width 0.2. Only a score of 1 falls in bucket 10."""
    bucket = F.expr("int(floor((sentiment_score + 1) * 5)) AS score_bucket")
    return comments.groupBy("bvid", bucket).agg(F.expr("count(*) AS n_comments"))


def category_stats(scored: DataFrame) -> DataFrame:
    """Return each category's video count, mean quality, mean dynamic score and ranks by count and quality."""
    categories = scored.groupBy(F.expr("coalesce(category, '') AS category")).agg(
        F.expr("count(*) AS n_videos"),
        F.expr("avg(quality_q) AS avg_q"),
        F.expr("avg(score_dynamic) AS avg_score"),
    )
    sort_keys = F.array("n_videos", quantize_score("avg_q"))
    exploded = categories.select("*", F.posexplode(sort_keys).alias("_by", "_key"))
    return (
        number_rows(exploded, ["_by"], [F.desc("_key"), "category"])
        .groupBy("category")
        .agg(
            *(F.max(name).alias(name) for name in categories.columns[1:]),
            F.expr("max(row_index) FILTER (WHERE _by = 0) AS place_by_size"),
            F.expr("max(row_index) FILTER (WHERE _by = 1) AS place_by_q"),
        )
    )


def overview(scored: DataFrame, comments: DataFrame) -> DataFrame:
    """Return one row of summary metrics for the scored videos and their comments."""
    count_cols = [f"n_{label}" for label in LABELS]
    per_video = comments.groupBy("bvid").agg(
        *(
            F.expr(f"count_if(sentiment_label = '{label}') AS n_{label}")
            for label in LABELS
        )
    )
    return scored.join(per_video, "bvid", "left").selectExpr(
        "count(*) AS total_videos",
        f"coalesce(sum({' + '.join(count_cols)}), 0) AS total_comments",
        "count(DISTINCT coalesce(category, '')) AS total_categories",
        "avg(quality_q) AS avg_q",
        "avg(view_count) AS avg_view",
        *(f"coalesce(sum({name}), 0) AS {name}" for name in count_cols),
    )


def get_top_movers(ranked: DataFrame, direction: str, k: int) -> DataFrame:
    """Return the top ``k`` videos by quality-driven rank change, ``up`` or ``down``, with their position."""
    if direction not in DIRECTIONS:
        raise ValueError(
            f"direction must be one of {tuple(DIRECTIONS)}, not {direction!r}"
        )
    top_movers = top_rows(ranked, [DIRECTIONS[direction]("rank_change"), "bvid"], k)
    return top_movers.selectExpr(
        f"'{direction}' AS direction", "place", *ranked.columns
    )


def rank_movers(ranked: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` videos with the largest rank change in each direction."""
    return get_top_movers(ranked, "up", k).union(get_top_movers(ranked, "down", k))


def movers_mean_quality(ranked: DataFrame, k: int = 10) -> DataFrame:
    """Summarize top movers by direction to check the reweighting: ``up`` should have higher mean quality."""
    per_direction = rank_movers(ranked, k).groupBy("direction")
    return per_direction.agg(
        F.expr("count(*) AS n_videos"),
        F.expr("count(quality_q) AS n_with_q"),
        F.expr("avg(quality_q) AS avg_q"),
        F.expr("avg(rank_change) AS avg_rank_change"),
    )


def quality_vs_rank_change(ranked: DataFrame) -> DataFrame:
    """Correlate comment quality with rank change per category, for videos that have comments."""
    has_variance = (
        "min(quality_q) < max(quality_q) AND min(rank_change) < max(rank_change)"
    )
    pearson = """try_divide(covar_pop(quality_q, rank_change),
                            stddev_pop(quality_q) * stddev_pop(rank_change))"""
    videos_with_comments = ranked.filter("quality_q IS NOT NULL")
    return videos_with_comments.groupBy(
        F.expr("coalesce(category, '') AS category")
    ).agg(
        F.expr("count(*) AS n_videos"),
        F.expr("avg(quality_q) AS avg_q"),
        F.expr("avg(rank_change) AS avg_rank_change"),
        F.expr(
            f"if({has_variance}, least(greatest({pearson}, -1), 1), NULL) AS correlation"
        ),
        F.expr(
            f"count_if(rank_change > {display.RANK_CHANGE_THRESHOLD}) AS n_underrated"
        ),
        F.expr(
            f"count_if(rank_change < -{display.RANK_CHANGE_THRESHOLD}) AS n_overrated"
        ),
    )


def quality_scatter(ranked: DataFrame, n_bins: int = 20) -> DataFrame:
    """Return binned video counts per category for a scatter plot of quality against rank change.

    Quality uses ``n_bins`` equal-width bins. Rank changes are binned by powers of two, so the plot
    stays small for any number of videos: a ``move_from`` of -8 means a drop of 8 to 15 ranks.
    """
    quality_bin = f"least(floor(quality_q * {n_bins:d}), {n_bins:d} - 1)"
    power_of_two = "shiftleft(1L, length(bin(abs(rank_change))) - 1)"
    binned = ranked.filter("quality_q IS NOT NULL").selectExpr(
        "coalesce(category, '') AS category",
        f"{quality_bin} / {n_bins:d} AS quality_from",
        f"bigint(sign(rank_change)) * {power_of_two} AS move_from",
    )
    return binned.groupBy(*binned.columns).agg(F.expr("count(*) AS n_videos"))


def quality_summary(quality: DataFrame) -> DataFrame:
    """Return summary statistics of the quality coefficient and its three components across videos."""
    row_exprs = (
        f"""'{name}' AS metric, count(*) AS n_videos, avg({name}) AS mean_value,
            stddev({name}) AS stddev_value, min({name}) AS min_value, max({name}) AS max_value"""
        for name in ("s_score", "c_score", "d_score", "quality_q")
    )
    return summary_rows(quality, row_exprs)


def video_display_columns(ranked: DataFrame) -> DataFrame:
    """Return the video card fields: short title, counts, quality band, rank change and radar values."""
    display_cols = {
        "short_title": display.ellipsize("title", SHORT_TITLE_WIDTH),
        "view_text": display.format_count("view_count"),
        "duration_text": display.duration_text("duration"),
        "quality_band": display.quality_band("quality_q"),
        "verdict": display.classify_rank_change("rank_change"),
        "change_text": display.format_rank_change("rank_change"),
        "radar_s": F.expr("(coalesce(s_score, 0) + 1) / 2"),
        "radar_c": F.expr("coalesce(c_score, 0)"),
        "radar_d": F.expr("coalesce(d_score, 0)"),
    }
    return ranked.withColumns(display_cols).selectExpr("bvid", *display_cols)


def comment_display_times(raw_comments: DataFrame, as_of: datetime) -> DataFrame:
    """Format each fetched comment's timestamp as site-local time and as an age relative to ``as_of``."""
    timestamps = raw_comments.select("arrival_id", "ctime").distinct()
    return timestamps.withColumn("clock", epoch_to_local_time("ctime")).select(
        "arrival_id",
        F.expr("string(clock) AS local_time"),
        age_text("ctime", "clock", as_of).alias("age_text"),
    )

"""Paginate rankings and video comments, for a single page or a batch of logged requests."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from undertone.functions.numbers import quantize_score
from undertone.operators.numbering import number_rows
from undertone.operators.scoring import MODES
from undertone.operators.selection import MAP_SIDE_LIMIT, top_per_key, top_rows
from undertone.operators.sentiment import LABELS
from undertone.operators.skew import salted_join
from undertone.sources.scratch import scratch_table

DEFAULT_PAGE_SIZE = 20
MAX_PAGE_SIZE = 1000
COMMENT_ORDERS = ("hot", "latest", "sentiment_pos", "sentiment_neg")

# A single page ending within this many rows uses top-k; deeper pages require numbering all rows.
_SHALLOW_PAGE_MAX_ROWS = 10_000
# Bin size, in row positions, for the range join between pages and rows.
_BLOCK_SIZE = 100


def paginate(
    df: DataFrame, order_by: Sequence[Column | str], page_size: int, offset: int
) -> DataFrame:
    """Return one page of ordered rows, with ``row_index`` and the total row count ``n_total``."""
    if page_size < 0 or offset < 0:
        raise ValueError("a page's size and offset must not be negative")
    end = offset + min(page_size, MAX_PAGE_SIZE)
    if end <= _SHALLOW_PAGE_MAX_ROWS:
        pagination_cols = {
            "row_index": F.expr("bigint(place)"),
            "n_total": df.groupBy().count().scalar(),
        }
        numbered = top_rows(df, order_by, end).withColumns(pagination_cols)
    else:
        numbered = number_rows(df.selectExpr("*", "0 AS _list"), ["_list"], order_by)
    page = numbered.filter(f"row_index > {offset:d} AND row_index <= {end:d}")
    return page.selectExpr("row_index", *df.columns, "n_total")


def get_ranking_page(
    videos: DataFrame,
    mode: str = "dynamic",
    category: str | None = None,
    page_size: int = DEFAULT_PAGE_SIZE,
    offset: int = 0,
) -> DataFrame:
    """Return one page of scored videos, optionally filtered by category. Any ranks remain global."""
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
    if category:
        videos = videos.filter(F.col("category") == category)
    return paginate(
        videos, [quantize_score(f"score_{mode}").desc(), "bvid"], page_size, offset
    )


def _comment_sort_key() -> Column:
    """Return the integer key to sort on in descending order, as selected by the ``sort_by`` column."""
    quantized_score = quantize_score("sentiment_score")
    return (
        F.when(F.expr("sort_by = 'latest'"), F.unix_micros("ctime"))
        .when(F.expr("sort_by = 'sentiment_pos'"), quantized_score)
        .when(F.expr("sort_by = 'sentiment_neg'"), -quantized_score)
        .otherwise(F.col("like_count"))
    )


def _comment_order() -> list[Column | str]:
    return [F.desc_nulls_last("_sort_key"), "rpid"]


def get_comment_page(
    comments: DataFrame,
    bvid: str,
    sort_by: str = "hot",
    label: str | None = None,
    page_size: int = DEFAULT_PAGE_SIZE,
    offset: int = 0,
) -> DataFrame:
    """Return one page of a video's comments. Unknown sort orders use ``hot``; unknown labels are ignored."""
    filtered = comments.filter(F.col("bvid") == bvid)
    if label in LABELS:
        filtered = filtered.filter(F.col("sentiment_label") == label)
    keyed = filtered.withColumn("sort_by", F.lit(sort_by)).withColumn(
        "_sort_key", _comment_sort_key()
    )
    return paginate(keyed, _comment_order(), page_size, offset).drop(
        "sort_by", "_sort_key"
    )


def _unpivot_by_mode(videos: DataFrame, *extra_cols: str) -> DataFrame:
    stack_args = ", ".join(f"'{mode}', rank_{mode}, score_{mode}" for mode in MODES)
    stack_expr = (
        f"stack({len(MODES)}, {stack_args}) AS (score_mode, current_rank, score)"
    )
    return videos.selectExpr(
        "bvid", "coalesce(category, '') AS category", *extra_cols, stack_expr
    )


def category_leaderboards(
    videos: DataFrame, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Return the first ranking page for each category and score mode."""
    entries = _unpivot_by_mode(videos, "title", "quality_q")
    return top_per_key(
        entries, ["category", "score_mode"], ["current_rank", "bvid"], page_size
    ).select(
        "category",
        "score_mode",
        "place",
        "bvid",
        "title",
        "current_rank",
        "score",
        "quality_q",
    )


def top_comments_per_video(
    comments: DataFrame, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Return the first comment page of every video in each of the four sort orders."""
    entries = comments.selectExpr("*", f"explode(array{COMMENT_ORDERS}) AS sort_by")
    keyed = entries.withColumn("_sort_key", _comment_sort_key())
    return top_per_key(keyed, ["bvid", "sort_by"], _comment_order(), page_size).select(
        "bvid", "sort_by", "place", "rpid", "like_count", "sentiment_score"
    )


def _parse_page_requests(
    requests: DataFrame, route: str, *list_key_exprs: str
) -> DataFrame:
    """Return a route's valid requests with their list key and row range, ``_first`` to ``_last``."""
    page_size = f"least(coalesce(page_size, {DEFAULT_PAGE_SIZE}), {MAX_PAGE_SIZE})"
    offset = "coalesce(page_offset, 0L)"
    return requests.filter(
        f"route = '{route}' AND {page_size} > 0 AND {offset} >= 0"
    ).selectExpr(
        "request_id",
        *list_key_exprs,
        f"{offset} + 1 AS _first",
        f"{offset} + {page_size} AS _last",
    )


def _get_page_rows(
    page_requests: DataFrame, numbered: DataFrame, list_key: Sequence[str]
) -> DataFrame:
    """Deduplicate the requested pages and return the numbered rows of each."""
    blocks = (
        page_requests.select(*list_key, "_first", "_last")
        .distinct()
        .selectExpr(
            "*",
            f"explode(sequence(_first DIV {_BLOCK_SIZE}, _last DIV {_BLOCK_SIZE})) AS _block",
        )
    )
    return (
        numbered.selectExpr("*", f"row_index DIV {_BLOCK_SIZE} AS _block")
        .join(blocks, [*list_key, "_block"])
        .filter("row_index BETWEEN _first AND _last")
    )


def _join_pages_to_requests(
    page_requests: DataFrame, page_rows: DataFrame, list_key: Sequence[str]
) -> DataFrame:
    return salted_join(
        page_requests, page_rows, [*list_key, "_first", "_last"], "inner", "request_id"
    )


def serve_rank_requests(requests: DataFrame, videos: DataFrame) -> DataFrame:
    """Return the rows of every requested ranking page. Requests with an unknown mode return no rows."""
    list_key = ["score_mode", "category"]
    page_requests = _parse_page_requests(
        requests,
        "rank",
        "coalesce(sort_by, 'dynamic') AS score_mode",
        "coalesce(category, '') AS category",
    )
    # Each video appears in both its category's list and the overall list, whose category is ''.
    entries = _unpivot_by_mode(videos, "rank_change").withColumn(
        "category", F.expr("explode(array_distinct(array('', category)))")
    )
    numbered = number_rows(entries, list_key, ["current_rank", "bvid"])
    return _join_pages_to_requests(
        page_requests, _get_page_rows(page_requests, numbered, list_key), list_key
    ).select(
        "request_id",
        "row_index",
        "bvid",
        "current_rank",
        "score",
        "rank_change",
        "n_total",
    )


def serve_comment_requests(requests: DataFrame, comments: DataFrame) -> DataFrame:
    """Return the rows of every requested comment page.

    Comment lists are sorted without their text columns. Only lists with a deep page request are
    fully numbered; the rest use a map-side top-k. ``comments`` is read
    more than once, so it should be a table or a checkpoint.
    """
    list_key = ["bvid", "label", "sort_by"]
    page_requests = _parse_page_requests(
        requests,
        "comments",
        "bvid",
        f"if(label_filter IN {LABELS}, label_filter, '') AS label",
        f"if(sort_by IN {COMMENT_ORDERS}, sort_by, 'hot') AS sort_by",
    )

    def get_list_entries(lists: DataFrame) -> DataFrame:
        matched = salted_join(comments, lists, ["bvid"], "inner", "rpid").filter(
            "label IN ('', sentiment_label)"
        )
        return matched.select(
            *list_key, "rpid", _comment_sort_key().alias("_sort_key"), "n_total"
        )

    labelled = comments.selectExpr(
        "bvid", "explode(array('', sentiment_label)) AS label"
    )
    totals = labelled.groupBy("bvid", "label").agg(F.expr("count(*) AS n_total"))
    nonempty_pages = (
        page_requests.drop("request_id")
        .distinct()
        .join(totals, ["bvid", "label"])
        .filter("_first <= n_total")
    )
    is_deep = F.expr(f"max(least(_last, n_total)) > {MAP_SIDE_LIMIT} AS is_deep")
    lists = scratch_table(nonempty_pages.groupBy(*list_key, "n_total").agg(is_deep))
    shallow_rows = top_per_key(
        get_list_entries(lists.filter("NOT is_deep")),
        list_key,
        _comment_order(),
        MAP_SIDE_LIMIT,
        "row_index",
    )
    deep_rows = number_rows(
        get_list_entries(lists.filter("is_deep")).drop("n_total"),
        list_key,
        _comment_order(),
    )
    numbered = deep_rows.unionByName(shallow_rows)
    output_cols = [
        "rpid",
        "uname",
        "ctime",
        "like_count",
        "message",
        "sentiment_label",
        "sentiment_score",
    ]
    page_rows = _get_page_rows(page_requests, numbered, list_key).join(
        comments.select(*output_cols), "rpid"
    )
    return _join_pages_to_requests(page_requests, page_rows, list_key).select(
        "request_id", "row_index", *output_cols, "n_total"
    )


def serve_detail_requests(requests: DataFrame, videos: DataFrame) -> DataFrame:
    """Return each detail request with ``is_found`` and the video's columns, null for unknown videos."""
    detail_requests = requests.filter("route = 'detail'").select("request_id", "bvid")
    video_lookup = videos.selectExpr("true AS is_found", "*")
    responses = salted_join(
        detail_requests, video_lookup, ["bvid"], "left", "request_id"
    ).fillna({"is_found": False})
    return responses.selectExpr("request_id", "* EXCEPT (request_id)")

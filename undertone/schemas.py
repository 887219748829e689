"""Schemas for the raw tables, JSON documents and serving tables.

``bvid`` is the case-sensitive video ID, ``aid`` the numeric video ID and ``rpid`` the comment ID.
``uid`` and ``mid`` are user IDs, and ``tid`` is the subcategory ID.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Engagement counter names as they appear in JSON documents; table columns add a "_count" suffix.
ENGAGEMENTS = ("view", "like", "coin", "favorite", "share", "reply", "danmaku")
COUNTERS = tuple(f"{name}_count" for name in ENGAGEMENTS)

_VIDEO_DETAIL = {
    "title": TEXT,
    "description": TEXT,
    "pubdate": LONG,
    "duration": INT,
    "uploader": _struct(mid=LONG, uname=TEXT),
    "stat": _struct(**dict.fromkeys(COUNTERS, LONG)),
    "tname": TEXT,
    "tid": LONG,
}

RAW_TABLES = {
    "raw_videos": _struct(
        fetch_id=LONG,
        bvid=TEXT,
        aid=LONG,
        category=TEXT,
        **_VIDEO_DETAIL,
        source_tag=TEXT,
        fetched_at=TIMESTAMP,
    ),
    "ondemand_videos": _struct(
        fetch_id=LONG, bvid=TEXT, aid=LONG, **_VIDEO_DETAIL, fetched_at=TIMESTAMP
    ),
    "raw_comments": _struct(
        arrival_id=LONG,
        bvid=TEXT,
        aid=LONG,
        rpid=LONG,
        uid=LONG,
        uname=TEXT,
        user_level=INT,
        ctime=LONG,
        like_count=LONG,
        reply_count=LONG,
        message=TEXT,
        fetched_at=TIMESTAMP,
    ),
    "model_outputs": _struct(
        rpid=LONG,
        model_name=TEXT,
        bvid=TEXT,
        like_count=LONG,
        logit_neg=DOUBLE,
        logit_pos=DOUBLE,
        scored_at=TIMESTAMP,
    ),
    "comment_labels": _struct(
        rpid=LONG, message=TEXT, is_positive=BOOLEAN, holdout=BOOLEAN
    ),
    "landing_files": _struct(
        file_id=LONG, folder=TEXT, file_name=TEXT, body=TEXT, written_at=TIMESTAMP
    ),
    "api_responses": _struct(
        call_id=LONG,
        endpoint=TEXT,
        bvid=TEXT,
        page_no=INT,
        http_status=INT,
        body=TEXT,
        called_at=TIMESTAMP,
    ),
    "done_log": _struct(bvid=TEXT),
    "analyze_requests": _struct(
        request_id=LONG, user_input=TEXT, requested_at=TIMESTAMP
    ),
    "page_requests": _struct(
        request_id=LONG,
        route=TEXT,
        bvid=TEXT,
        category=TEXT,
        sort_by=TEXT,
        label_filter=TEXT,
        page_size=INT,
        page_offset=INT,
        requested_at=TIMESTAMP,
    ),
    "category_map": _struct(tid=LONG, sub_name=TEXT, main_name=TEXT),
    "category_ranges": _struct(
        rule_id=LONG, tid_from=LONG, tid_to=LONG, main_name=TEXT
    ),
}

VIDEO_DOCUMENT = _struct(
    bvid=TEXT,
    aid=LONG,
    category=TEXT,
    title=TEXT,
    desc=TEXT,
    pubdate=LONG,
    duration=INT,
    owner=_struct(mid=LONG, name=TEXT),
    stat=_struct(**dict.fromkeys(ENGAGEMENTS, LONG)),
    tname=TEXT,
    tid=LONG,
    _source=TEXT,
)

_DOCUMENT_COMMENTS = ArrayType(
    _struct(
        rpid=LONG,
        uid=LONG,
        uname=TEXT,
        level=INT,
        ctime=LONG,
        like=LONG,
        rcount=LONG,
        message=TEXT,
    )
)
COMMENT_DOCUMENT = _struct(bvid=TEXT, aid=LONG, comments=_DOCUMENT_COMMENTS)
NUMBERED_COMMENT_DOCUMENT = _struct(
    bvid=TEXT, doc_no=INT, aid=LONG, comments=_DOCUMENT_COMMENTS
)

_REPLY = _struct(
    rpid=LONG,
    mid=LONG,
    ctime=LONG,
    like=LONG,
    rcount=LONG,
    member=_struct(uname=TEXT, level_info=_struct(current_level=INT)),
    content=_struct(message=TEXT),
)
ANY_RESPONSE = _struct(code=LONG)
LIST_RESPONSE = _struct(
    code=LONG, data=_struct(list=ArrayType(_struct(bvid=TEXT, aid=LONG)))
)
DETAIL_RESPONSE = _struct(code=LONG, data=VIDEO_DOCUMENT)
REPLY_RESPONSE = _struct(code=LONG, data=_struct(replies=ArrayType(_REPLY)))

VIDEO = _struct(
    bvid=TEXT,
    aid=LONG,
    category=TEXT,
    title=TEXT,
    description=TEXT,
    tname=TEXT,
    tid=LONG,
    duration=INT,
    pubdate=TIMESTAMP,
    owner_uid=LONG,
    owner_name=TEXT,
    **dict.fromkeys(COUNTERS, LONG),
)
VIDEO_WITH_FILE_ID = StructType([*VIDEO, *_struct(file_id=LONG)])

COMMENT = _struct(
    rpid=LONG,
    bvid=TEXT,
    aid=LONG,
    uid=LONG,
    uname=TEXT,
    user_level=INT,
    ctime=TIMESTAMP,
    like_count=LONG,
    reply_count=LONG,
    message=TEXT,
)

SENTIMENT = _struct(sentiment_label=TEXT, sentiment_score=DOUBLE, confidence=DOUBLE)
ANALYZED_COMMENT = StructType([*COMMENT, *SENTIMENT])

QUALITY = _struct(
    s_score=DOUBLE,
    c_score=DOUBLE,
    d_score=DOUBLE,
    quality_q=DOUBLE,
    comment_count_used=LONG,
)
SCORES = _struct(score_static=DOUBLE, score_dynamic=DOUBLE)
RANKS = _struct(rank_static=LONG, rank_dynamic=LONG, rank_change=LONG)
VIDEO_SCORE = StructType([VIDEO["bvid"], *QUALITY, *SCORES, *RANKS])
STORED_SCORE = StructType([*VIDEO_SCORE, *_struct(updated_at=TIMESTAMP)])
ADDED_VIDEO = _struct(bvid=TEXT, first_request_id=LONG)

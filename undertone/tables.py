"""Names of the tables that the jobs maintain in a store."""

# Crawl
VIDEO_SOURCES = "video_sources"
PENDING_VIDEOS = "pending_videos"
CRAWL_QUEUE = "crawl_queue"
VIDEO_DOCUMENTS = "video_documents"
COMMENT_DOCUMENTS = "comment_documents"
LANDED_LOG = "landed_log"
REPAIRED_VIDEO_FILES = "repaired_video_files"
NESTED_COMMENTS = "nested_comments"

# Cleaned layer and quarantine tables
CLEANED_VIDEOS = "cleaned_videos"
CLEANED_COMMENTS = "cleaned_comments"
UNREADABLE_VIDEO_FILES = "unreadable_video_files"
UNREADABLE_COMMENT_FILES = "unreadable_comment_files"
REJECTED_VIDEOS = "rejected_videos"
ACCEPTED_COMMENTS = "accepted_comments"
REFUSED_COMMENTS = "refused_comments"

# Scored layer
SCORED_VIDEOS = "scored_videos"
SCORE_SUMMARY = "score_summary"

# Serving layer, parent tables first
VIDEOS = "videos"
VIDEO_SCORES = "video_scores"
COMMENTS = "comments"
SERVING_KEYS = {VIDEOS: "bvid", VIDEO_SCORES: "bvid", COMMENTS: "rpid"}
ADDED_ON_DEMAND = "added_on_demand"

# Incrementally updated tables
DELIVERED_VIDEOS = "delivered_videos"
DELIVERED_COMMENTS = "delivered_comments"
DELIVERED_ANSWERS = "delivered_answers"
FETCHED_COMMENTS = "fetched_comments"
CRAWLED_VIDEOS = "crawled_videos"
VIDEO_QUALITY = "video_quality"
LIVE_QUALITY = "live_quality"
ANSWERED_COMMENTS = "answered_comments"
MODEL_ANSWERS = "model_answers"
WAITING_COMMENTS = "waiting_comments"
REQUESTED_VIDEOS = "requested_videos"
FIRST_FETCHES = "first_fetches"
DAILY_LABELS = "daily_labels"
LEADERBOARD = "leaderboard"
LEADERBOARD_VIDEOS = "leaderboard_videos"
BASELINE_RANGES = "baseline_ranges"
BASELINE_SCORES = "baseline_scores"


def analyzed_comments(model_name: str) -> str:
    """Return the name of the analyzed comments table for the given model."""
    return f"analyzed_comments_{model_name}"

"""Column expressions that format values for dashboard display."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A video is underrated or overrated when its absolute rank change exceeds this threshold.
RANK_CHANGE_THRESHOLD = 30
HIGH_QUALITY_THRESHOLD = 0.7
MID_QUALITY_THRESHOLD = 0.55


def ellipsize(text: str, width: int, suffix: str = "..") -> Column:
    """Truncate text to ``width`` code points, appending ``suffix`` if it was longer."""
    truncated = F.concat(F.substring(text, 1, width), F.lit(suffix))
    return F.when(F.length(text) > width, truncated).otherwise(F.col(text))


def format_count(count: str) -> Column:
    """Format a count like ``9,999``, abbreviating with the Chinese units wan (from 10^4) and yi (from 10^8)."""
    decimal_sql = f"CAST({count} AS DECIMAL(20))"
    return F.expr(
        f"""CASE WHEN {count} >= 100000000 THEN concat(round({decimal_sql} / 100000000, 1), '亿')
                 WHEN {count} >= 10000 THEN concat(round({decimal_sql} / 10000, 1), '万')
                 ELSE format_number({count}, 0) END"""
    )


def duration_text(seconds: str) -> Column:
    """Format a duration as minutes and seconds (e.g. ``600:05``), or ``-`` if null or non-positive."""
    duration_sql = f"concat({seconds} DIV 60, ':', lpad({seconds} % 60, 2, '0'))"
    return F.expr(f"if({seconds} > 0, {duration_sql}, '-')")


def quality_band(quality: str) -> Column:
    """Classify quality as ``high``, ``mid`` or ``low``, treating null as ``low``."""
    return F.expr(f"""CASE WHEN {quality} >= {HIGH_QUALITY_THRESHOLD} THEN 'high'
                 WHEN {quality} >= {MID_QUALITY_THRESHOLD} THEN 'mid' ELSE 'low' END""")


def classify_rank_change(rank_change: str) -> Column:
    """Return ``underrated`` for a large rank gain, ``overrated`` for a large loss, otherwise ``stable``."""
    return F.expr(
        f"""CASE WHEN {rank_change} > {RANK_CHANGE_THRESHOLD} THEN 'underrated'
                 WHEN {rank_change} < -{RANK_CHANGE_THRESHOLD} THEN 'overrated' ELSE 'stable' END"""
    )


def format_rank_change(rank_change: str) -> Column:
    """Format a rank change as an up arrow, down arrow or dash (no change), followed by its magnitude."""
    arrow_sql = f"CASE WHEN {rank_change} > 0 THEN '↑' WHEN {rank_change} < 0 THEN '↓' ELSE '—' END"
    return F.expr(f"concat({arrow_sql}, ' ', abs({rank_change}))")

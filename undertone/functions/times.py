"""Conversions between epoch seconds, timestamps and site-local time, independent of the session time zone."""

from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

SITE_ZONE = "Asia/Shanghai"
# Stored timestamp strings use the site's standard UTC offset to avoid ambiguity at DST transitions.
SITE_OFFSET = "+08:00"

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY
_END_OF_YEAR_9999 = 253_402_300_799

# Relative time formats: (exclusive age limit in seconds, unit in seconds, display suffix).
_AGE_UNITS = (
    (HOUR, MINUTE, "分钟前"),
    (DAY, HOUR, "小时前"),
    (WEEK, DAY, "天前"),
    (30 * DAY, WEEK, "周前"),
)


def _valid_epoch_sql(epoch: str) -> str:
    return f"if({epoch} BETWEEN 0 AND {_END_OF_YEAR_9999}, {epoch}, NULL)"


def _local_time_sql(epoch: str, zone: str) -> str:
    utc_time_sql = f"timestampadd(SECOND, {epoch}, TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    return f"convert_timezone('UTC', '{zone}', {utc_time_sql})"


def epoch_to_timestamp(epoch: str) -> Column:
    """Convert epoch seconds to a timestamp, or null if negative or past year 9999 (e.g. epoch milliseconds)."""
    return F.expr(f"timestamp_seconds({_valid_epoch_sql(epoch)})")


def local_day(timestamp: str, zone: str = SITE_ZONE) -> Column:
    """Return the calendar date of a timestamp in ``zone``."""
    return F.expr(f"date({_local_time_sql(f'unix_seconds({timestamp})', zone)})")


def epoch_to_local_time(epoch: str, zone: str = SITE_ZONE) -> Column:
    """Convert epoch seconds to local time in ``zone``, or null if negative or past local year 9999.

    Cast to a string, the result has the form ``2025-03-09 08:05:00``.
    """
    local_time_sql = _local_time_sql(_valid_epoch_sql(epoch), zone)
    return F.expr(f"if(year({local_time_sql}) <= 9999, {local_time_sql}, NULL)")


def parse_local_timestamp(text: str, offset: str = SITE_OFFSET) -> Column:
    """Parse a timestamp like ``2025-03-09 08:05:00`` at ``offset``, returning null for any other format."""
    matches_format_sql = rf"{text} RLIKE r'\A\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d\z'"
    return F.expr(
        f"if({matches_format_sql}, try_cast({text} || '{offset}' AS TIMESTAMP_LTZ), NULL)"
    )


def age_text(
    epoch: str, local_time: str, as_of: datetime, zone: str = SITE_ZONE
) -> Column:
    """Format ``epoch`` relative to ``as_of``, given its ``local_time`` from ``epoch_to_local_time``.

    Ages of 30 days or more show the date, with the year if it differs from that of ``as_of``.
    Null or invalid times show ``-``.
    """
    if as_of.tzinfo is None:
        raise ValueError("as_of needs a time zone")
    age_sql = f"({int(as_of.timestamp())}L - {epoch})"
    month_day_sql = f"concat(month({local_time}), ' 月 ', day({local_time}), ' 日')"
    unit_cases_sql = " ".join(
        f"WHEN {age_sql} < {limit} THEN concat({age_sql} DIV {unit}, ' {suffix}')"
        for limit, unit, suffix in _AGE_UNITS
    )
    return F.expr(f"""CASE WHEN {local_time} IS NULL THEN '-'
                 WHEN {age_sql} < {MINUTE} THEN '刚刚'
                 {unit_cases_sql}
                 WHEN year({local_time}) = {as_of.astimezone(ZoneInfo(zone)).year} THEN {month_day_sql}
                 ELSE concat(year({local_time}), ' 年 ', {month_day_sql}) END""")

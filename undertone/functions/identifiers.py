"""Column expressions that extract, normalize and pseudonymize IDs."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

VIDEO_ID_PATTERN = "BV[0-9A-Za-z]{10}"
PSEUDONYM_DIGITS = 8


def extract_video_id(text: str) -> Column:
    """Extract the first video ID from text such as a URL, or return null if there is none."""
    return F.regexp_substr(text, F.lit(VIDEO_ID_PATTERN))


def fold_ascii_case(text: str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def pseudonymize(identifier: str, prefix: str = "", salt: str = "") -> Column:
    """Return ``prefix`` plus a truncated SHA-256 digest of the ID's decimal string, preserving nulls.

    Without a secret ``salt``, pseudonyms can be reversed by brute force.
    """
    digest = F.sha2(F.concat(F.lit(salt), F.expr(f"string({identifier})")), 256)
    return F.concat(F.lit(prefix), F.substring(digest, 1, PSEUDONYM_DIGITS))

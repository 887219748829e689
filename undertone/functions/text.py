"""Column expressions that clean comment text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace; Java's \s matches only ASCII.
_WHITESPACE_CHARS = r"\p{Z}\x09-\x0d\x1c-\x1f\x85"

# Patterns to strip from comments, applied in this order.
_NOISE_PATTERNS = {
    "reply prefix": rf"\A回复[{_WHITESPACE_CHARS}]*@[^{_WHITESPACE_CHARS}:：]+[{_WHITESPACE_CHARS}]*[:：][{_WHITESPACE_CHARS}]*",
    "sticker tag": r"\[[^\[\]]{1,15}\]",
    "link": rf"(?:https?://|www\.)[^{_WHITESPACE_CHARS}]+",
    "mention": r"@[\p{L}\p{N}_-]{1,30}",
}
# Every match of a noise pattern contains one of these substrings.
_NOISE_MARKERS = ("@", "[", "://", "www.")


def clean_text(message: str) -> Column:
    """Remove the reply prefix, tags, links and mentions, then collapse and trim whitespace.

    Returns null if the result is empty. Most comments contain no noise, so a cheap substring check
    determines whether the regexes need to run.
    """
    stripped = original = F.expr(message)
    for pattern in _NOISE_PATTERNS.values():
        stripped = F.regexp_replace(stripped, pattern, "")
    is_noisy = F.expr(
        " OR ".join(f"contains({message}, '{marker}')" for marker in _NOISE_MARKERS)
    )
    content = F.when(is_noisy, stripped).otherwise(original)
    return F.nullif(
        F.trim(F.regexp_replace(content, f"[{_WHITESPACE_CHARS}]+", " ")), F.lit("")
    )


def prevent_filter_pushdown(expression: Column) -> Column:
    """Wrap an expensive expression in a generator to block filter pushdown without changing its value.

    Spark pushes a filter below a projection by inlining the projected expression into each
    predicate. It can't push one below a generator, so the expression is evaluated only once.
    """
    return F.explode(F.array(expression))

"""Numeric expressions that limit the effect of floating-point error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUANTIZATION_SCALE = 1 << 16


def quantize_score(score: str) -> Column:
    """Round a score to nine decimal places and return it as an integer scaled by 1e9.

    Sorting on quantized scores prevents floating-point error from breaking ties.
    """
    return F.expr(f"floor({score} * 1e9 + 0.5)")


def _precise_sum_sql(term: str) -> str:
    quantized_sql = f"rint(({term}) * {_QUANTIZATION_SCALE}) / {_QUANTIZATION_SCALE}"
    return f"(sum({quantized_sql}) + sum(({term}) - {quantized_sql}))"


def precise_sum(term: str) -> Column:
    """Compute a sum of small values that is numerically stable across row counts and row order.

    A naive sum of a million equal terms is off in its eleventh digit. Here each term is split into
    a binary fixed-point part, which sums exactly, and a residual whose rounding error is negligible.
    """
    return F.expr(_precise_sum_sql(term))


def precise_mean(term: str) -> Column:
    """Compute the mean using the same summation as ``precise_sum``."""
    return F.expr(f"{_precise_sum_sql(term)} / count({term})")

"""Strict text-to-number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, point and exponent, nothing else.
DECIMAL_TEXT_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal_text(c) -> Column:
    """Text to double under a strict rule.

    Outer spaces are trimmed; a plain decimal number (optional sign, point
    and exponent) gives its value, the text ``NaN`` gives NaN, anything else
    (thousands separators, letters, empty text) and NULL give NULL.
    """
    t = F.trim(_col(c))
    return (F.when(t == F.lit("NaN"), F.lit(float("nan")))
            .when(t.rlike(DECIMAL_TEXT_PATTERN), t.try_cast("double")))

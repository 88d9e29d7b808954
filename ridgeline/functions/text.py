"""Text forms of numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def two_decimals(value: Column) -> Column:
    """Number as text with two decimals, comma thousands separators and
    half-even rounding of the binary value (0.125 gives '0.12')."""
    return F.format_number(value, 2)

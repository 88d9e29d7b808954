"""Checks shared by the operators on embeddings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_whole(vector: str) -> Column:
    """Whether a vector is there, not empty, and all its components are finite."""
    value = F.col(vector)
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(value) > 0) & finite, F.lit(False))

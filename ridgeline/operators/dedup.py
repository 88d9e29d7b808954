"""Removal of repeated deliveries.

Source exports may deliver one record several times as exact copies sharing
their key. Because copies agree in every column, one row per key is the same
as the distinct rows of any projection that includes the key. That distinct
plans as a hash aggregate keyed on the kept columns: copies in the same input
partition are merged before the shuffle, and only one row per record crosses
it. (``dropDuplicates`` on the key alone would carry ``first()`` of every
other column, which Spark runs as a sort-based aggregate when strings are
among them.) Columns a query does not need are dropped first, and Catalyst
pushes that projection into the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def distinct_by_key(df: DataFrame, key: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key`` of a source whose rows sharing a key are exact copies.

    ``columns`` (plus the key) are kept; all columns when None.
    """
    if columns is not None:
        wanted = [key] + [c for c in dict.fromkeys(columns) if c != key]
        df = df.select(*wanted)
    return df.distinct()


def distinct_for_layout(df: DataFrame, layout: Sequence[str], key: str) -> DataFrame:
    """Distinct rows, range-partitioned by ``layout`` then ``key``, in one shuffle.

    Meant before a write partitioned by ``layout``. The range partitioning
    satisfies the distinct's clustering (all its keys are kept columns), so
    no second shuffle is planned. Each small layout value lands in one or two
    tasks and so in few files; a value holding many rows is split across
    tasks by ``key`` instead of overloading one. ``layout`` columns must be
    functions of the row, so copies still meet.
    """
    return df.repartitionByRange(*layout, key).distinct()

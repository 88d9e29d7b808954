"""Running totals over tables of any size.

A plain running sum orders a whole table, or a whole group, in one task. Here
rows carry a part number: each part is summed by its own task, the short list
of part totals is summed once, and every row adds its part's start to its
place within the part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F


def running_totals(
    rows: DataFrame,
    values: dict[str, Column],
    part: list[str],
    order: list[str],
    group: list[str] | None = None,
) -> DataFrame:
    """``rows`` with, for each entry of ``values``, the total of all rows before.

    Rows are ordered by ``part`` and then ``order``, within each ``group`` if
    given. ``part`` has to split the rows into pieces that one task can sort.
    Null group keys form a group of their own. ``rows`` is read twice, so pass
    a table whose order columns do not change between reads.
    """
    group = group or []
    keys = [*group, *part]
    within = W.partitionBy(*keys).orderBy(*order).rowsBetween(W.unboundedPreceding, -1)
    before = W.partitionBy(*group).orderBy(*part).rowsBetween(W.unboundedPreceding, -1)
    totals = rows.groupBy(*keys).agg(*[F.sum(v).alias(f"_{name}") for name, v in values.items()])
    starts = totals.select(
        *[F.col(k).alias(f"_{k}") for k in keys],
        *[F.coalesce(F.sum(f"_{name}").over(before), F.lit(0)).alias(f"_from_{name}") for name in values],
    )
    placed = rows.withColumns(
        {name: F.coalesce(F.sum(v).over(within), F.lit(0)) for name, v in values.items()}
    )
    same_part = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return (
        placed.join(starts, same_part)
        .withColumns({name: F.col(name) + F.col(f"_from_{name}") for name in values})
        .drop(*[f"_{k}" for k in keys], *[f"_from_{name}" for name in values])
    )

"""Ordering, global top-k and per-group top-N."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str = "rank",
    copies: bool = False,
) -> DataFrame:
    """The first ``n`` rows of each group by ``order``; ties at the cut are cut.

    The rank compared with a literal is planned as a ``WindowGroupLimit`` on
    both sides of the shuffle, so each map task sends at most ``n`` rows per
    group: a hot group costs no more than a cold one. With ``copies=True``
    the input may hold exact copies of a row; ``order`` must then end in a
    unique key. Copies share their rank under ``dense_rank`` (only distinct
    rows get distinct ranks), and the few surviving copies are dropped after
    the limit instead of deduplicating the whole input first.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    rank = F.dense_rank() if copies else F.row_number()
    top = df.withColumn(rank_col, rank.over(w)).where(F.col(rank_col) <= n)
    if copies:
        top = top.dropDuplicates([*group, rank_col])
    return top.withColumn(rank_col, F.col(rank_col).cast("int"))


def extreme_row(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """The first row by ``order`` (a one-row ``TakeOrderedAndProject``)."""
    return df.orderBy(*order).limit(1)


def positions(df: DataFrame, order: Sequence[Column], pos_col: str = "pos") -> DataFrame:
    """Add the 1-based position of each row in a total ``order``.

    A window ``row_number()`` with no partition would move every row into
    one task. Instead the rows are range-partitioned and sorted, each row
    takes its index inside its partition, and a running count over the
    partitions (one row per partition) gives each partition its offset. The
    sorted, indexed rows are checkpointed so both uses see one layout.
    """
    from ridgeline.operators.joins import broadcast_if_small
    from ridgeline.sources.storage import cut_lineage

    tagged = cut_lineage(
        df.orderBy(*order).select(
            "*",
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_seq"),
        )
    )
    counts = tagged.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first")
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    return tagged.join(broadcast_if_small(offsets), "_part").select(
        *df.columns,
        (F.col("_seq") - F.col("_first") + F.col("_offset") + 1).cast("int").alias(pos_col),
    )

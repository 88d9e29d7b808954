"""Grouped and whole-table statistics.

All measures of one grouping are computed in a single ``agg`` so Spark plans
one partial (map-side) and one final aggregation: only one row per group and
partition crosses the shuffle, however skewed the keys are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.sources.storage import cut_lineage


def spread(column: str, prefix: str | None = None) -> list[Column]:
    """Mean, minimum and maximum of ``column`` named avg_/min_/max_<prefix>."""
    name = prefix or column
    return [
        F.avg(column).alias(f"avg_{name}"),
        F.min(column).alias(f"min_{name}"),
        F.max(column).alias(f"max_{name}"),
    ]


def profile(
    df: DataFrame,
    columns: Sequence[str],
    quantiles: Sequence[float] = (0.25, 0.5, 0.75),
) -> DataFrame:
    """One typed row per column: n, mean, stddev, min, quartiles, max.

    Counts and moments of all columns come from one global aggregation,
    which yields a row even for empty input. Quartiles come from
    :func:`grouped_percentiles` over the columns unpivoted to (column, value):
    each is the value of the column at the exact rank.
    """
    aggs: list[Column] = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__n"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__stddev"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
    per_column = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.col(f"{c}__n").alias("n"),
                F.col(f"{c}__mean").alias("mean"),
                F.col(f"{c}__stddev").alias("stddev"),
                F.col(f"{c}__min").alias("min"),
                F.col(f"{c}__max").alias("max"),
            )
            for c in columns
        ]
    )
    basic = df.agg(*aggs).select(F.inline(per_column))
    long = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        [], list(columns), "column", "value"
    )
    quartiles = grouped_percentiles(long, ["column"], "value", quantiles)
    q = F.col("q")
    named = [q.getItem(i).alias(f"q{int(round(p * 100))}") for i, p in enumerate(quantiles)]
    return basic.join(quartiles.drop("n"), "column", "left").select(
        "column", "n", "mean", "stddev", "min", *named, "max"
    )


def grouped_percentiles(
    df: DataFrame, group: Sequence[str], value: str, percentiles: Sequence[float]
) -> DataFrame:
    """Exact percentiles per group: ``group`` columns, ``n`` and ``q``.

    ``n`` counts the non-null values and ``q``, aligned with ``percentiles``,
    holds for each p the value at rank ``ceil(p * n)``. Groups without values
    are left out.

    Repeated values are counted before they are ordered. The distinct ones are
    range-partitioned, so that a group with very many of them is spread over
    tasks: each task ranks its own range, starting from the totals of the
    ranges before it.
    """
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(*group, F.col(value).cast("double").alias("_value"))
        .agg(F.count(F.lit(1)).alias("_times"))
    )
    ranged = cut_lineage(
        counts.repartitionByRange(*group, "_value").withColumn("_range", F.spark_partition_id())
    )
    whole = Window.partitionBy(*group)
    upto = whole.orderBy("_range")
    starts = (
        ranged.groupBy(*group, "_range")
        .agg(F.sum("_times").alias("_held"))
        .select(
            *[F.col(g).alias(f"_{g}") for g in group],
            F.col("_range").alias("_start_range"),
            (F.sum("_held").over(upto) - F.col("_held")).alias("_before"),
            F.sum("_held").over(whole).alias("n"),
        )
    )
    same = [F.col(g).eqNullSafe(F.col(f"_{g}")) for g in group]
    within = Window.partitionBy(*group, "_range").orderBy("_value")
    ranked = ranged.withColumn("_rank", F.sum("_times").over(within)).join(
        starts, [*same, F.col("_range") == F.col("_start_range")]
    )
    rank = F.col("_before") + F.col("_rank")
    picks = [F.min(F.when(rank >= F.ceil(F.lit(p) * F.col("n")), F.col("_value"))) for p in percentiles]
    return ranked.groupBy(*group).agg(F.max("n").alias("n"), F.array(*picks).alias("q"))

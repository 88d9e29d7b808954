"""Amount statistics per state and year, kept current load by load.

Each load brings new transactions and withdraws the frauds of the load before it,
which have been refunded by then. The stored table gains one row for every state
and year that a load touches; all earlier rows stay, so past figures can be read
as they were.

A minimum or maximum cannot be taken back from a total. Each row therefore also
holds the measures of what remains once its load's frauds are withdrawn. The next
load starts from these, so it reads one row per group and no earlier transaction.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.operators.dedup import distinct_by_key
from ridgeline.sources.storage import committed_parts, new_version, write_table

TS = "trans_date_trans_time"
MEASURES = "struct<n: bigint, known: bigint, total: double, least: double, most: double>"
HISTORY = f"""state string, year int, loaded date, n bigint, avg_amt double, min_amt double, max_amt double,
    frauds bigint, remaining {MEASURES}"""


def _measures(chosen: Column) -> Column:
    amt = F.when(chosen, F.col("amt"))
    return F.struct(
        F.count_if(chosen).alias("n"),
        F.count(amt).alias("known"),
        F.sum(amt).alias("total"),
        F.min(amt).alias("least"),
        F.max(amt).alias("most"),
    )


def _together(one: str, other: str) -> Column:
    """Measures of two sets of transactions as one; either may be null."""

    def added(name: str) -> Column:
        a, b = F.col(one)[name], F.col(other)[name]
        return F.coalesce(a + b, a, b)

    return F.struct(
        F.coalesce(added("n"), F.lit(0)).alias("n"),
        F.coalesce(added("known"), F.lit(0)).alias("known"),
        added("total").alias("total"),
        F.least(F.col(one)["least"], F.col(other)["least"]).alias("least"),
        F.greatest(F.col(one)["most"], F.col(other)["most"]).alias("most"),
    )


def _stored(spark: SparkSession, parts: dict[str, str]) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], HISTORY)
    return spark.read.schema(HISTORY).parquet(*parts.values())


def apply_load(txns: DataFrame, loaded: date, table_dir: str) -> bool:
    """Add the transactions of one load to the statistics at ``table_dir``.

    Rows that share a ``txn_id`` are repeated deliveries and count once. Loads are
    applied in order of their dates. One that was applied before changes nothing
    and gives False. One that was interrupted can be applied again, since only
    complete writes are read.
    """
    parts = committed_parts(txns.sparkSession, table_dir, "load")
    name = loaded.isoformat()
    if name in parts:
        return False
    newest = max(parts, default=None)
    if newest and name < newest:
        raise ValueError(f"load {name} comes after {newest}, which is already applied")

    fraud = F.coalesce(F.col("is_fraud") == 1, F.lit(False))
    added = (
        distinct_by_key(txns, "txn_id", ["state", TS, "amt", "is_fraud"])
        .groupBy("state", F.year(TS).alias("year"))
        .agg(
            F.count_if(fraud).alias("frauds"),
            _measures(F.lit(True)).alias("added"),
            _measures(~fraud).alias("added_for_good"),
        )
    )
    latest = (
        _stored(txns.sparkSession, parts)
        .groupBy(F.col("state").alias("_state"), F.col("year").alias("_year"))
        .agg(F.max_by(F.struct("loaded", "frauds", "remaining"), "loaded").alias("latest"))
        .select("_state", "_year", "latest.loaded", F.col("latest.frauds").alias("refunded"), "latest.remaining")
    )
    withdrawn = (F.col("loaded") == F.lit(newest).cast("date")) & (F.col("refunded") > 0)
    touched = added.join(latest, F.col("state").eqNullSafe(F.col("_state")) & (F.col("year") == F.col("_year")), "full")
    now = _together("remaining", "added")
    rows = touched.where(F.col("added").isNotNull() | withdrawn).select(
        F.coalesce("state", "_state").alias("state"),
        F.coalesce("year", "_year").alias("year"),
        F.lit(loaded).alias("loaded"),
        now["n"].alias("n"),
        F.when(now["known"] > 0, now["total"] / now["known"]).alias("avg_amt"),
        now["least"].alias("min_amt"),
        now["most"].alias("max_amt"),
        F.coalesce("frauds", F.lit(0)).alias("frauds"),
        _together("remaining", "added_for_good").alias("remaining"),
    )
    write_table(rows.coalesce(1), new_version(f"{table_dir}/load={name}"))
    return True


def read_stats_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """All rows that loads have added: the figures of a state and year since ``loaded``."""
    return _stored(spark, committed_parts(spark, table_dir, "load")).drop("frauds", "remaining")

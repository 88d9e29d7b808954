"""Card transaction jobs that write tables: curation with quarantine, and the
exploration report.

Curation deduplicates on ``txn_id``, checks every transaction once and writes
curated and rejected rows in one pass, partitioned by outcome, year and month
of the transaction; ``outcome=curated`` and ``outcome=rejected`` are the two
tables. Each run writes a new committed version of the output folder and
readers take the newest, so a rerun over the same input leaves the same
tables, never added copies, and nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ridgeline.operators.dedup import distinct_by_key, distinct_for_layout
from ridgeline.plans import transactions as tx
from ridgeline.sources.schemas import CARD_TXNS
from ridgeline.sources.storage import (
    cut_lineage,
    latest_version,
    new_version,
    run_folder,
    table_folder,
    write_table,
    write_tables,
)
from ridgeline.sources.tables import read_table

TS = "trans_date_trans_time"
TXN_COLUMNS = CARD_TXNS.fieldNames()
REJECT_COLUMNS = ["txn_id", "reason", TS, "cc_num", "amt", "gender", "dob"]


def rejection_reason(txn_ts: str = TS) -> Column:
    """The first rule a transaction breaks, or null when it is valid."""
    amt, gender, dob = F.col("amt"), F.col("gender"), F.col("dob")
    return (
        F.when(amt.isNull(), "amt_missing")
        .when(amt <= 0, "amt_not_positive")
        .when(gender.isNull() | ~gender.isin("F", "M"), "gender_invalid")
        .when(dob.isNull(), "dob_missing")
        .when(dob > F.to_date(F.col(txn_ts)), "dob_after_txn")
    )


def classify_transactions(txns: DataFrame) -> DataFrame:
    """Distinct transactions with ``reason`` (null when valid), year and month.

    Rows are range-partitioned by year, month and ``txn_id`` while copies are
    removed, so the later write partitioned by month opens few files per task.
    """
    dated = txns.select(*TXN_COLUMNS, F.year(TS).alias("year"), F.month(TS).alias("month"))
    return distinct_for_layout(dated, ["year", "month"], "txn_id").select(
        *TXN_COLUMNS, rejection_reason().alias("reason"), "year", "month"
    )


def rejected_transactions(txns: DataFrame) -> DataFrame:
    """Distinct invalid transactions with the first rule each one breaks.

    Copies are invalid together, so only invalid rows are deduplicated.
    """
    invalid = txns.withColumn("reason", rejection_reason()).where(F.col("reason").isNotNull())
    return distinct_by_key(invalid, "txn_id", REJECT_COLUMNS).select(*REJECT_COLUMNS)


def ingest_transactions(txns: DataFrame, out_dir: str) -> str:
    """Write curated and rejected transactions as a new version under
    ``out_dir`` in one pass; returns the version folder."""
    classified = classify_transactions(txns).withColumn(
        "outcome", F.when(F.col("reason").isNull(), "curated").otherwise("rejected")
    )
    version = new_version(out_dir)
    write_table(classified, version, partition_by=["outcome", "year", "month"])
    return version


def _read_outcome(spark: SparkSession, out_dir: str, outcome: str) -> DataFrame:
    """Rows of one outcome; none if the latest run had no such rows."""
    schema = StructType([*CARD_TXNS.fields, StructField("reason", StringType()), StructField("outcome", StringType())])
    return spark.read.schema(schema).parquet(latest_version(spark, out_dir)).where(F.col("outcome") == outcome)


def read_curated(spark: SparkSession, out_dir: str) -> DataFrame:
    """The curated transactions of the latest run."""
    return _read_outcome(spark, out_dir, "curated").select(*TXN_COLUMNS)


def read_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rejected transactions, with their reason, of the latest run."""
    return _read_outcome(spark, out_dir, "rejected").select(*REJECT_COLUMNS)


# The exploration of card transactions, stage by stage; stage six gives two
# tables (the amount summary and the per-job means).
EXPLORATION_STAGES = {
    "gender_stats": tx.gender_stats,
    "gender_activity": tx.gender_activity,
    "category_activity": tx.category_activity,
    "busiest_cities": tx.busiest_cities,
    "quietest_states": tx.quietest_states,
    "amount_summary": tx.amount_summary,
    "job_amounts": tx.job_amounts,
    "under_age_profile": tx.under_age_profile,
    "activity_span": tx.activity_span,
}


def exploration_report(txns: DataFrame, out_dir: str, mode: str = "errorifexists") -> DataFrame:
    """Read transactions once and write every result set of the exploration.

    The columns the stages use are deduplicated once and checkpointed to the
    shared checkpoint folder; each stage then reads that narrow copy instead
    of the source. Returns one row per written table with its row count.
    """
    used = ["txn_id", TS, "gender", "city_pop", "amt", "category", "city", "state", "job", "dob"]
    once = cut_lineage(distinct_by_key(txns, "txn_id", used))
    spark = txns.sparkSession
    paths = write_tables({name: stage(once) for name, stage in EXPLORATION_STAGES.items()}, out_dir, mode)
    counts = None
    for name, path in paths.items():
        c = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("result"), F.lit(path).alias("path"), "rows"
        )
        counts = c if counts is None else counts.unionByName(c)
    return counts


# --------------------------------------------------------------------------
# Stored-table entry points
# --------------------------------------------------------------------------


def txn_ingest_curated_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = table_folder(spark, "txn_ingest", tables_dir)
    ingest_transactions(read_table(spark, tables_dir, "card_txns"), out)
    return read_curated(spark, out)


def txn_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rejected_transactions(read_table(spark, tables_dir, "card_txns"))


def txn_exploration_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    txns = read_table(spark, tables_dir, "card_txns")
    return exploration_report(txns, run_folder(spark, "txn_exploration"))


def state_year_stats_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State-by-year amount statistics, written as a table and read back."""
    out = run_folder(spark, "state_year_stats")
    write_table(tx.state_year_stats(read_table(spark, tables_dir, "card_txns")), out)
    return spark.read.parquet(out)


# --------------------------------------------------------------------------
# Answer SQL (DuckDB dialect): what each exact query returns
# --------------------------------------------------------------------------

_REASON = """CASE WHEN amt IS NULL THEN 'amt_missing'
  WHEN amt <= 0 THEN 'amt_not_positive'
  WHEN gender IS NULL OR gender NOT IN ('F', 'M') THEN 'gender_invalid'
  WHEN dob IS NULL THEN 'dob_missing'
  WHEN dob > CAST(trans_date_trans_time AS DATE) THEN 'dob_after_txn' END"""

TXN_INGEST_CURATED_SQL = f"""
SELECT DISTINCT * FROM card_txns WHERE ({_REASON}) IS NULL"""

TXN_REJECTS_SQL = f"""
SELECT txn_id, {_REASON} AS reason, trans_date_trans_time, cc_num, amt, gender, dob
FROM (SELECT DISTINCT * FROM card_txns) WHERE ({_REASON}) IS NOT NULL"""

"""Continuous processing of card transactions with Structured Streaming.

Every query keeps its progress and state in a checkpoint folder, so a
stopped query resumes where it left off without losing or recounting rows.

* No row is ever dropped for being late, however late it is: event time is
  never used as a watermark. Late rows count in their own year, hour or
  place in a card's sequence.
* Repeated deliveries are removed with ``dropDuplicates`` on ``txn_id``
  without a watermark: ids stay in the state, so a copy is recognised however
  long after the first delivery, or after how many restarts, it arrives. Use
  the RocksDB state store, which keeps the state off the heap.
* Curated ingest is an append-only file sink, exactly once through the
  sink's commit log. Curated and rejected rows go to one sink, partitioned by
  outcome, year and month, so one pass and one deduplication state serve
  both tables.
* Aggregates run in update mode and each micro-batch appends the groups it
  changed, tagged with the batch id, to a change log. Readers keep the
  latest version of each group. A batch replayed after a failure writes the
  same rows under the same id, so replays never double count.
* Card trends store their rows by month and their results per card and hour
  bucket (see ``ridgeline.operators.sequence``): each micro-batch recomputes
  only the buckets it touched, and a card with a large share of all rows
  never concentrates its work in one task. Copies need no removal there,
  since an exact copy next to its original is an equal pair.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridgeline.functions.calendar import hour_start
from ridgeline.operators.sequence import minute_bucket, pair_segments, stitch_segments
from ridgeline.plans.txn_jobs import TXN_COLUMNS, rejection_reason
from ridgeline.sources.schemas import CARD_TXNS

TS = "trans_date_trans_time"
AVAILABLE_NOW = {"availableNow": True}


def read_transaction_stream(
    spark: SparkSession, table_path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files of a transaction table with the declared schema.

    A table stored as a single file is streamed from its folder with a file
    name filter, since a stream source must be a folder.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(table_path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    # by default, files a week older than the newest one are ignored
    reader = spark.readStream.schema(CARD_TXNS).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.getFileStatus(hpath).isFile():
        folder = hpath.getParent().toString()
        return reader.option("pathGlobFilter", hpath.getName()).parquet(folder)
    return reader.parquet(table_path)


def _unique(stream: DataFrame) -> DataFrame:
    """Drop repeated deliveries, however far apart they arrive.

    The ids seen so far are kept in the stream's state for good.
    """
    return stream.dropDuplicates(["txn_id"])


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
    return query


# --------------------------------------------------------------------------
# Curated ingest
# --------------------------------------------------------------------------


def start_ingest(
    stream: DataFrame,
    out_dir: str,
    checkpoint: str,
    trigger: dict[str, Any] = AVAILABLE_NOW,
    wait: bool = True,
) -> StreamingQuery:
    """Deduplicate, check and append transactions to the curated and
    quarantine tables under ``out_dir``."""
    classified = _unique(stream).select(
        *TXN_COLUMNS,
        rejection_reason().alias("reason"),
        F.year(TS).alias("year"),
        F.month(TS).alias("month"),
    ).withColumn("outcome", F.when(F.col("reason").isNull(), "curated").otherwise("rejected"))
    query = (
        classified.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("outcome", "year", "month")
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start(out_dir)
    )
    return _run(query, wait)


def read_ingested(spark: SparkSession, out_dir: str, outcome: str = "curated") -> DataFrame:
    """Committed rows of one outcome; reading the sink root honours its commit log."""
    return spark.read.parquet(out_dir).where(F.col("outcome") == outcome)


# --------------------------------------------------------------------------
# Aggregates kept current through a change log
# --------------------------------------------------------------------------


def _append_changes(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(path)

    return write


def read_latest(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The latest version of each group in a change log."""
    log = spark.read.parquet(path)
    w = Window.partitionBy(*keys).orderBy(F.col("_batch").desc())
    return log.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "_batch")


def _start_changes(
    agg: DataFrame, out_dir: str, checkpoint: str, trigger: dict[str, Any], wait: bool
) -> StreamingQuery:
    query = (
        agg.writeStream.outputMode("update")
        .foreachBatch(_append_changes(out_dir))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )
    return _run(query, wait)


def start_state_year_stats(
    stream: DataFrame,
    out_dir: str,
    checkpoint: str,
    trigger: dict[str, Any] = AVAILABLE_NOW,
    wait: bool = True,
) -> StreamingQuery:
    """Distinct transactions and amount statistics per state and year."""
    agg = _unique(stream).groupBy("state", F.year(TS).alias("year")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("amt").alias("avg_amt"),
        F.min("amt").alias("min_amt"),
        F.max("amt").alias("max_amt"),
    )
    return _start_changes(agg, out_dir, checkpoint, trigger, wait)


def read_state_year_stats(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_latest(spark, out_dir, ["state", "year"]).select(
        "state", "year", "n", "avg_amt", "min_amt", "max_amt"
    )


def start_category_hourly(
    stream: DataFrame,
    out_dir: str,
    checkpoint: str,
    trigger: dict[str, Any] = AVAILABLE_NOW,
    wait: bool = True,
) -> StreamingQuery:
    """Transactions, frauds and spend per category and clock hour.

    The state holds one row per category and hour, bounded by the time span
    covered, not by the number of transactions.
    """
    agg = (
        _unique(stream)
        .groupBy("category", hour_start(TS).alias("window_start"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("is_fraud") == 1).alias("n_fraud"),
            F.sum("amt").alias("total_amt"),
        )
    )
    return _start_changes(agg, out_dir, checkpoint, trigger, wait)


def read_category_hourly(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_latest(spark, out_dir, ["category", "window_start"]).select(
        "category", "window_start", "n", "n_fraud", "total_amt"
    )


# --------------------------------------------------------------------------
# Card trends, kept per (card, bucket) segment
# --------------------------------------------------------------------------


def _segment_updater(rows_dir: str, segments_dir: str, bucket_minutes: int):
    """foreachBatch step: store the batch's rows, then recompute the segments
    of exactly the (card, bucket) keys the batch touched.

    Rows are stored by calendar month, so the recomputation reads only the
    months the batch touched. A replayed batch stores its rows again; exact
    copies form equal pairs, which change no count and no first or last
    value, and its segments are rewritten under the same batch id.
    """

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            months = [r["month"] for r in batch.select("month").distinct().collect()]
            if not months:
                return
            batch.write.mode("append").partitionBy("month").parquet(rows_dir)
            touched = batch.select("cc_num", "bucket").distinct()
            stored = spark.read.parquet(rows_dir).where(F.col("month").isin(months))
            rows = stored.join(touched, ["cc_num", "bucket"], "left_semi")
            segments = pair_segments(rows, "cc_num", TS, "txn_id", "amt", bucket_minutes)
            segments.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode(
                "append"
            ).parquet(segments_dir)
        finally:
            batch.unpersist()

    return update


def start_card_trend(
    stream: DataFrame,
    out_dir: str,
    checkpoint: str,
    trigger: dict[str, Any] = AVAILABLE_NOW,
    bucket_minutes: int = 60,
    wait: bool = True,
) -> StreamingQuery:
    """Keep the rising/falling segments of each (card, bucket) current.

    The per-card rows live beside the stream's progress in the checkpoint
    folder (``card_rows``); the segments are the output under ``out_dir``.

    A late row lands in the bucket of its own time and that bucket's segment
    is recomputed in order, so the pairs around the late row change as they
    should, however late it is. Buckets spread a card holding a large share
    of the rows over many keys and tasks.
    """
    rows = (
        stream.where(F.col("amt").isNotNull())
        .select(
            "cc_num",
            TS,
            "txn_id",
            "amt",
            minute_bucket(F.col(TS), bucket_minutes).alias("bucket"),
            F.date_format(TS, "yyyy-MM").alias("month"),
        )
    )
    query = (
        rows.writeStream.outputMode("append")
        .foreachBatch(
            _segment_updater(f"{checkpoint}/card_rows", f"{out_dir}/segments", bucket_minutes)
        )
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )
    return _run(query, wait)


def read_card_trend(spark: SparkSession, out_dir: str) -> DataFrame:
    segments = read_latest(spark, f"{out_dir}/segments", ["cc_num", "bucket"])
    return stitch_segments(segments, "cc_num").select("cc_num", "rising", "falling", "trend")


# --------------------------------------------------------------------------
# Stored-table entry points: consume the whole table, then read the result
# --------------------------------------------------------------------------


def _source(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ridgeline.sources.tables import table_path

    return read_transaction_stream(spark, table_path(tables_dir, "card_txns"))


def _folders(spark: SparkSession, job: str) -> tuple[str, str]:
    from ridgeline.sources.storage import run_folder

    root = run_folder(spark, job)
    return f"{root}/output", f"{root}/checkpoint"


def stream_txn_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, checkpoint = _folders(spark, "stream_txn_ingest")
    start_ingest(_source(spark, tables_dir), out, checkpoint)
    return read_ingested(spark, out).select(
        "txn_id", TS, "cc_num", "category", "amt", "state", "is_fraud"
    )


def stream_state_year_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, checkpoint = _folders(spark, "stream_state_year_stats")
    start_state_year_stats(_source(spark, tables_dir), out, checkpoint)
    return read_state_year_stats(spark, out)


def stream_category_hourly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, checkpoint = _folders(spark, "stream_category_hourly")
    start_category_hourly(_source(spark, tables_dir), out, checkpoint)
    return read_category_hourly(spark, out)


def stream_card_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, checkpoint = _folders(spark, "stream_card_trend")
    start_card_trend(_source(spark, tables_dir), out, checkpoint)
    return read_card_trend(spark, out)


# --------------------------------------------------------------------------
# Answer SQL (DuckDB dialect): what each exact query returns of the final results
# --------------------------------------------------------------------------

STREAM_TXN_INGEST_SQL = """
SELECT txn_id, trans_date_trans_time, cc_num, category, amt, state, is_fraud
FROM (SELECT DISTINCT * FROM card_txns)
WHERE amt IS NOT NULL AND amt > 0 AND gender IN ('F', 'M') AND dob IS NOT NULL
  AND dob <= CAST(trans_date_trans_time AS DATE)"""

STREAM_STATE_YEAR_STATS_SQL = """
SELECT state, CAST(year(trans_date_trans_time) AS INTEGER) AS year, count(*) AS n,
       avg(amt) AS avg_amt, min(amt) AS min_amt, max(amt) AS max_amt
FROM (SELECT DISTINCT * FROM card_txns) GROUP BY ALL"""

STREAM_CATEGORY_HOURLY_SQL = """
SELECT category, date_trunc('hour', trans_date_trans_time) AS window_start, count(*) AS n,
       CAST(count_if(is_fraud = 1) AS BIGINT) AS n_fraud, sum(amt) AS total_amt
FROM (SELECT DISTINCT * FROM card_txns) GROUP BY ALL"""

"""Contiguous shards of nearly equal byte size.

Every row's place in the table's bytes is a prefix sum: the totals of fixed
runs of rows are added up once, and rows are placed within their own run. The
byte line is then cut at equal distances.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.prefix_sums import running_totals
from ridgeline.llm.tables import ROWS_PER_RUN, file_order, scan
from ridgeline.sources.storage import cut_lineage

def contiguous_shards(rows: DataFrame, size: str, shards: int) -> DataFrame:
    """``rows`` with ``shard`` (int) and ``slot`` (long, from 0 without gaps).

    Shards are stretches of the rows in the order of ``_file`` and ``_row``
    (see ``file_order``), cut where the running total of column ``size``
    passes equal shares; a row belongs where its middle byte falls. Sizes of
    two shards differ by at most about one row's size. Sizes have to be
    positive. Equal rows are separate rows. An empty table gives an empty
    result; with fewer rows than shards, some shards stay empty. Columns of
    ``rows`` named ``shard`` or ``slot`` are replaced.
    """
    rows = rows.drop("shard", "slot").withColumn("_run", F.floor(F.col("_row") / ROWS_PER_RUN))
    placed = running_totals(
        rows, {"_bytes": F.col(size), "_rank": F.lit(1)}, ["_file", "_run"], ["_row"]
    )
    total = rows.agg(F.sum(size)).first()[0]
    middle = F.col("_bytes") + F.col(size) / 2
    cut = placed.withColumn(
        "shard", F.least(F.floor(middle * shards / F.lit(total)), F.lit(shards - 1)).cast("int")
    )
    starts = cut.groupBy("shard").agg(F.min("_rank").alias("_start"))
    return (
        cut.join(F.broadcast(starts), "shard")
        .withColumn("slot", F.col("_rank") - F.col("_start"))
        .drop("_file", "_row", "_run", "_bytes", "_rank", "_start")
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard among 16 and its slot there.

    ``size`` is the text's UTF-8 bytes plus 1, so null and empty texts count
    1; ``text_crc32`` is null for a null text.
    """
    documents = file_order(scan(spark, tables_dir, "documents")).select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        "_file",
        "_row",
    )
    shards = contiguous_shards(cut_lineage(documents), "size", 16)
    return shards.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )

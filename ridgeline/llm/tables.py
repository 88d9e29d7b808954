"""Scans of the document, page, label and embedding tables, and text measures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Runs of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Rows of one file that a single task puts in order.
ROWS_PER_RUN = 65_536


def scan(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def word_count(text: Column) -> Column:
    """Number of words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def file_order(table: DataFrame) -> DataFrame:
    """A table read from Parquet files with each row's file and place in it."""
    return table.select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")
    )

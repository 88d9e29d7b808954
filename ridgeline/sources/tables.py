"""Reading the stored source tables with their declared schemas.

A stored table is one Parquet file or folder named ``<table>.parquet`` under a
tables directory. Reads always pass the declared schema, so nothing is
inferred; Catalyst then prunes columns and pushes filters into the scan.
"""

from pyspark.sql import DataFrame, SparkSession

from ridgeline.sources.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan a stored table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))

"""File sources and sinks, and shared storage, on rows the tests build."""

from __future__ import annotations

import glob
import os
from ridgeline.sources.schemas import CARD_TXNS
from ridgeline.sources.storage import cut_lineage, run_folder, shared_root
from ridgeline.sources.tables import read_table
from tests.conftest import spark_rows


def _txn(**values):
    return tuple(values.get(n) for n in CARD_TXNS.fieldNames())


def test_run_folders_are_fresh_and_under_the_shared_root(spark):
    root = shared_root(spark)
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_cut_lineage_keeps_rows(spark):
    df = spark.range(10).selectExpr("id", "id * 2 AS twice")
    cut = cut_lineage(df)
    assert sorted(spark_rows(cut)) == sorted(spark_rows(df))
    assert "Scan ExistingRDD" in cut._jdf.queryExecution().executedPlan().toString()

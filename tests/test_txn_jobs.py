"""Transaction jobs that write tables: curation with quarantine, the report."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ridgeline.plans import transactions as tx
from ridgeline.plans import txn_jobs as tj
from ridgeline.sources.tables import read_table
from tests.conftest import assert_same_rows, data_dir, duck_for, duck_rows, spark_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_curated_and_rejects_cover_every_transaction_once(spark, scratch_dir, folder):
    d = data_dir(folder)
    txns = read_table(spark, d, "card_txns")
    out = os.path.join(scratch_dir, "ingest")
    tj.ingest_transactions(txns, out)
    con = duck_for(d)
    curated, rejects = tj.read_curated(spark, out), tj.read_rejects(spark, out)
    assert_same_rows(spark_rows(curated), duck_rows(con, tj.TXN_INGEST_CURATED_SQL))
    assert_same_rows(spark_rows(rejects), duck_rows(con, tj.TXN_REJECTS_SQL))
    ids = curated.select("txn_id").unionByName(rejects.select("txn_id"))
    assert ids.count() == ids.distinct().count() == txns.select("txn_id").distinct().count()


def test_rerun_replaces_without_copies(spark, scratch_dir):
    txns = read_table(spark, data_dir("sf0.001"), "card_txns")
    out = os.path.join(scratch_dir, "ingest")
    first_version = tj.ingest_transactions(txns, out)
    first = spark_rows(tj.read_curated(spark, out))
    second_version = tj.ingest_transactions(txns, out)
    assert second_version != first_version and os.path.isdir(first_version)
    again = spark_rows(tj.read_curated(spark, out))
    assert sorted(again, key=str) == sorted(first, key=str)
    curated = f"{second_version}/outcome=curated"
    months = spark.read.parquet(curated).select("year", "month").distinct().count()
    files = [f for _, _, fs in os.walk(curated) for f in fs if f.endswith(".parquet")]
    assert len(files) <= 2 * months + 8


def test_uncommitted_version_is_never_read(spark, scratch_dir):
    txns = read_table(spark, data_dir("sf0.001"), "card_txns")
    out = os.path.join(scratch_dir, "ingest")
    tj.ingest_transactions(txns, out)
    expected = tj.read_curated(spark, out).count()
    # a newer version folder without a commit marker, as a failed run leaves
    os.makedirs(os.path.join(out, "version=99990101T000000000000-deadbeef", "outcome=curated"))
    assert tj.read_curated(spark, out).count() == expected


def test_report_writes_each_result_set_once(spark, scratch_dir):
    txns = read_table(spark, data_dir("sf0.01"), "card_txns")
    out = os.path.join(scratch_dir, "report")
    listing = {r.result: r for r in tj.exploration_report(txns, out).collect()}
    assert set(listing) == set(tj.EXPLORATION_STAGES)
    for name, stage in tj.EXPLORATION_STAGES.items():
        written = spark.read.parquet(listing[name].path)
        assert listing[name].rows == written.count()
        if name != "under_age_profile":
            assert_same_rows(spark_rows(written), spark_rows(stage(txns)))
    (row,) = spark.read.parquet(listing["gender_activity"].path).agg(F.sum("n")).collect()
    assert row[0] == txns.select("txn_id").distinct().count()
    assert spark.read.parquet(listing["amount_summary"].path).count() == 1
    assert tx.amount_summary(txns).count() == 1


def test_a_side_without_rows_reads_as_an_empty_table(spark, scratch_dir):
    txns = read_table(spark, data_dir("sf0.001"), "card_txns")
    valid = tj.rejection_reason().isNull()
    for name, rows, empty in (("valid", txns.where(valid), tj.read_rejects), ("invalid", txns.where(~valid), tj.read_curated)):
        out = os.path.join(scratch_dir, name)
        tj.ingest_transactions(rows, out)
        assert spark_rows(empty(spark, out)) == []

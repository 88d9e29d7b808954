"""Streaming jobs: results after a stop and a restart equal the batch answers.

The input folder is filled in two steps from the stored table: a first run
consumes the first files, then more files arrive (among them repeated
deliveries of rows already consumed) and a second run resumes from the same
checkpoint.
"""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ridgeline.plans import transactions as tx
from ridgeline.streaming import transactions as st
from tests.conftest import assert_same_rows, data_dir, duck_rows, spark_rows

import duckdb


def _slices(folder: str):
    table = pq.read_table(os.path.join(folder, "card_txns.parquet"))
    n = table.num_rows
    cuts = [0, n // 4, n // 2, 3 * n // 4, n]
    parts = [table.slice(cuts[i], cuts[i + 1] - cuts[i]) for i in range(4)]
    # repeated deliveries of early rows arriving in a later file
    parts.append(table.slice(0, min(200, n)))
    return table, parts


def _write(parts, folder, names):
    os.makedirs(folder, exist_ok=True)
    for part, name in zip(parts, names):
        pq.write_table(part, os.path.join(folder, name))


def _duck(table):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.register("card_txns_arrow", table)
    con.execute("CREATE VIEW card_txns AS SELECT * FROM card_txns_arrow")
    return con


CASES = [
    ("ingest", st.start_ingest, lambda s, o: st.read_ingested(s, o).select(
        "txn_id", "trans_date_trans_time", "cc_num", "category", "amt", "state", "is_fraud"),
     st.STREAM_TXN_INGEST_SQL),
    ("state_year", st.start_state_year_stats, st.read_state_year_stats, st.STREAM_STATE_YEAR_STATS_SQL),
    ("category_hourly", st.start_category_hourly, st.read_category_hourly, st.STREAM_CATEGORY_HOURLY_SQL),
    ("card_trend", st.start_card_trend, st.read_card_trend, tx.CARD_TREND_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,start,read,sql", CASES, ids=[c[0] for c in CASES])
def test_restart_gives_batch_result(spark, scratch_dir, folder, name, start, read, sql):
    table, parts = _slices(data_dir(folder))
    source = os.path.join(scratch_dir, "in")
    names = [f"part-{i}.parquet" for i in range(len(parts))]
    _write(parts[:2], source, names[:2])
    out, checkpoint = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "cp")

    stream = st.read_transaction_stream(spark, source, max_files_per_trigger=1)
    start(stream, out, checkpoint)
    _write(parts[2:], source, names[2:])
    stream = st.read_transaction_stream(spark, source, max_files_per_trigger=1)
    start(stream, out, checkpoint)

    expected = duck_rows(_duck(pa.concat_tables(parts)), sql)
    assert_same_rows(spark_rows(read(spark, out)), expected)


def test_single_file_table_streams(spark):
    df = st.stream_state_year_stats_job(spark, data_dir("sf0.001"))
    con = duckdb.connect()
    con.execute(f"CREATE VIEW card_txns AS SELECT * FROM '{data_dir('sf0.001')}/card_txns.parquet'")
    assert_same_rows(spark_rows(df), duck_rows(con, st.STREAM_STATE_YEAR_STATS_SQL))

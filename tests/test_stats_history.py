"""Statistics kept over loads of made-up transactions, frauds withdrawn one load later."""

from datetime import date, datetime

import pytest

from ridgeline.plans.stats_history import apply_load, read_stats_history

SCHEMA = "txn_id long, state string, trans_date_trans_time timestamp, amt double, is_fraud int"
DECEMBER, JANUARY, MARCH = date(2019, 12, 1), date(2020, 1, 1), date(2020, 3, 1)
LOADS = {
    DECEMBER: [
        (1, "TX", datetime(2019, 12, 3), 10.0, 0),
        (1, "TX", datetime(2019, 12, 3), 10.0, 0),
        (2, "TX", datetime(2019, 12, 4), 90.0, 1),
        (3, "NY", datetime(2019, 12, 5), 7.0, 1),
        (4, "CA", datetime(2019, 12, 6), None, 0),
    ],
    JANUARY: [(5, "TX", datetime(2020, 1, 3), 20.0, 1)],
    MARCH: [(6, "CA", datetime(2020, 3, 3), 4.0, 0)],
}
EXPECTED = {
    ("TX", 2019, DECEMBER, 2, 50.0, 10.0, 90.0),
    ("NY", 2019, DECEMBER, 1, 7.0, 7.0, 7.0),
    ("CA", 2019, DECEMBER, 1, None, None, None),
    # the frauds of December are gone, in the year that they belong to
    ("TX", 2019, JANUARY, 1, 10.0, 10.0, 10.0),
    ("NY", 2019, JANUARY, 0, None, None, None),
    ("TX", 2020, JANUARY, 1, 20.0, 20.0, 20.0),
    ("TX", 2020, MARCH, 0, None, None, None),
    ("CA", 2020, MARCH, 1, 4.0, 4.0, 4.0),
}


def test_loads_update_only_what_they_touch(spark, scratch_dir):
    table = f"{scratch_dir}/stats"
    for loaded, rows in LOADS.items():
        txns = spark.createDataFrame(rows, SCHEMA)
        assert apply_load(txns, loaded, table)
        before = {tuple(r) for r in read_stats_history(spark, table).collect()}
        assert before == {r for r in EXPECTED if r[2] <= loaded}
        assert not apply_load(txns, loaded, table)
        assert {tuple(r) for r in read_stats_history(spark, table).collect()} == before
    with pytest.raises(ValueError, match="already applied"):
        apply_load(spark.createDataFrame(LOADS[MARCH], SCHEMA), date(2020, 2, 1), table)


def test_no_load_gives_an_empty_history(spark, scratch_dir):
    assert read_stats_history(spark, f"{scratch_dir}/none").count() == 0

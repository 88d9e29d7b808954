"""Transaction analyses against their answer SQL, plus edge cases."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from ridgeline.plans import transactions as tx
from ridgeline.sources.schemas import CARD_TXNS
from ridgeline.sources.tables import read_table
from tests.conftest import assert_same_rows, data_dir, duck_for, duck_rows, spark_rows

ORACLE_CASES = [
    (tx.state_year_stats, tx.STATE_YEAR_STATS_SQL),
    (tx.gender_stats, tx.GENDER_STATS_SQL),
    (tx.gender_activity, tx.GENDER_ACTIVITY_SQL),
    (tx.category_activity, tx.CATEGORY_ACTIVITY_SQL),
    (tx.job_amounts, tx.JOB_AMOUNTS_SQL),
    (tx.job_deviation, tx.JOB_DEVIATION_SQL),
    (tx.busiest_cities, tx.BUSIEST_CITIES_SQL),
    (tx.quietest_states, tx.QUIETEST_STATES_SQL),
    (tx.amount_summary, tx.AMOUNT_SUMMARY_SQL),
    (tx.card_monthly_spend, tx.CARD_MONTHLY_SPEND_SQL),
    (tx.fraud_rate_by_category, tx.FRAUD_RATE_BY_CATEGORY_SQL),
    (tx.fraud_rate_by_state_year, tx.FRAUD_RATE_BY_STATE_YEAR_SQL),
    (tx.under_age_transactions, tx.UNDER_AGE_TRANSACTIONS_SQL),
    (tx.under_age_count, tx.UNDER_AGE_COUNT_SQL),
    (tx.activity_span, tx.ACTIVITY_SPAN_SQL),
    (tx.state_activity_span, tx.STATE_ACTIVITY_SPAN_SQL),
    (tx.card_activity_span, tx.CARD_ACTIVITY_SPAN_SQL),
    (tx.first_last_transaction, tx.FIRST_LAST_TRANSACTION_SQL),
    (tx.top_amounts_per_category, tx.TOP_AMOUNTS_PER_CATEGORY_SQL),
    (tx.top_fraud_per_category, tx.TOP_FRAUD_PER_CATEGORY_SQL),
    (tx.card_trend, tx.CARD_TREND_SQL),
    (tx.cast_columns, tx.CAST_COLUMNS_SQL),
    (tx.fraud_rate_by_hour, tx.FRAUD_RATE_BY_HOUR_SQL),
    (tx.card_velocity, tx.CARD_VELOCITY_SQL),
    (tx.category_month_trend, tx.CATEGORY_MONTH_TREND_SQL),
    (tx.fraud_by_age_band, tx.FRAUD_BY_AGE_BAND_SQL),
    (tx.merchant_distance_by_category, tx.MERCHANT_DISTANCE_BY_CATEGORY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", ORACLE_CASES, ids=[q.__name__ for q, _ in ORACLE_CASES])
def test_matches_answer_sql(spark, folder, query, sql):
    txns = read_table(spark, data_dir(folder), "card_txns")
    con = duck_for(data_dir(folder))
    assert_same_rows(spark_rows(query(txns)), duck_rows(con, sql))


def _txns(spark, rows):
    """Transactions made up for the test; unnamed columns are null."""
    names = CARD_TXNS.fieldNames()
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, CARD_TXNS)


def test_order_of_ranked_counts(spark):
    folder = data_dir("sf0.01")
    txns = read_table(spark, folder, "card_txns")
    con = duck_for(folder)
    assert spark_rows(tx.busiest_cities(txns)) == duck_rows(con, tx.BUSIEST_CITIES_SQL)
    assert spark_rows(tx.quietest_states(txns)) == duck_rows(con, tx.QUIETEST_STATES_SQL)


def test_empty_input_gives_typed_nulls(spark):
    empty = _txns(spark, [])
    (row,) = tx.amount_summary(empty).collect()
    assert row.n == 0 and row.min_amt is None and row.mean_amt is None
    (row,) = tx.under_age_count(empty).collect()
    assert (row.n, row.cards) == (0, 0)
    prof = {r.column: r for r in tx.under_age_profile(empty).collect()}
    assert set(prof) == {"txn_year", "birth_year", "age"}
    assert all(r.n == 0 and r.mean is None and r.q50 is None for r in prof.values())
    assert tx.state_year_stats(empty).count() == 0


def test_copies_count_once_and_nulls_group(spark):
    ts = datetime(2019, 5, 1, 10, 0, 0)
    rows = [
        dict(txn_id=1, trans_date_trans_time=ts, gender="F", amt=10.0, state="AA", cc_num="1"),
        dict(txn_id=1, trans_date_trans_time=ts, gender="F", amt=10.0, state="AA", cc_num="1"),
        dict(txn_id=2, trans_date_trans_time=ts, gender=None, amt=None, state="AA", cc_num="1"),
        dict(txn_id=3, trans_date_trans_time=ts, gender="f", amt=30.0, state="AA", cc_num="2"),
    ]
    got = {r.gender: (r.n, r.avg_amt) for r in tx.gender_activity(_txns(spark, rows)).collect()}
    assert got == {"F": (1, 10.0), None: (1, None), "f": (1, 30.0)}
    (stats,) = tx.state_year_stats(_txns(spark, rows)).collect()
    assert (stats.year, stats.avg_amt, stats.min_amt, stats.max_amt) == (2019, 20.0, 10.0, 30.0)


def test_age_is_a_difference_of_calendar_years(spark):
    rows = [
        # turns 21 in December: a year difference of 21, so not under age
        dict(txn_id=1, trans_date_trans_time=datetime(2019, 1, 5), dob=date(1998, 12, 31)),
        dict(txn_id=2, trans_date_trans_time=datetime(2019, 1, 5), dob=date(1999, 1, 1)),
        dict(txn_id=3, trans_date_trans_time=datetime(2019, 1, 5), dob=None),
    ]
    got = {r.txn_id: r.age for r in tx.under_age_transactions(_txns(spark, rows)).collect()}
    assert got == {2: 20}


def test_top_n_cuts_ties_and_skips_null_amounts(spark):
    ts = datetime(2020, 1, 1)
    rows = [dict(txn_id=i, trans_date_trans_time=ts, category="a", amt=5.0) for i in (4, 2, 9, 7)]
    rows += [dict(txn_id=1, trans_date_trans_time=ts, category="a", amt=None)]
    rows += [dict(txn_id=2, trans_date_trans_time=ts, category="a", amt=5.0)]  # repeated delivery
    rows += [dict(txn_id=20, trans_date_trans_time=ts, category="b", amt=1.0)]
    got = sorted((r.category, r.rank, r.txn_id) for r in tx.top_amounts_per_category(_txns(spark, rows)).collect())
    assert got == [("a", 1, 2), ("a", 2, 4), ("a", 3, 7), ("b", 1, 20)]


def test_card_trend_orders_late_rows_by_time(spark):
    base = datetime(2020, 3, 1, 12, 0, 0)
    # (txn_id, minutes after base, amount), listed out of time order
    listed = [(1, 0, 10.0), (2, 90, 20.0), (3, 30, 15.0), (4, 3000, 5.0), (5, 3000, 5.0), (4, 3000, 5.0)]
    rows = [
        dict(txn_id=i, trans_date_trans_time=base + timedelta(minutes=m), cc_num="c", amt=a)
        for i, m, a in listed
    ]
    rows.append(dict(txn_id=9, trans_date_trans_time=base, cc_num="solo", amt=1.0))
    rows.append(dict(txn_id=10, trans_date_trans_time=base, cc_num="nulls", amt=None))
    # by time: 10, 15, 20, 5 (id 4), 5 (id 5): two rises, one fall, one equal pair
    for bucket in (1, 60, 100_000):
        got = {
            r.cc_num: (r.rising, r.falling, r.trend)
            for r in tx.card_trend(_txns(spark, rows), bucket).collect()
        }
        assert got == {"c": (2, 1, "rising"), "solo": (0, 0, "equal")}


def test_months_between_vectors(spark):
    from ridgeline.functions.calendar import months_between

    cases = [
        ("2020-06-21 12:13:37", "2019-01-01 00:00:18", 17.66158864),
        ("1997-02-28 10:30:00", "1996-10-30 00:00:00", 3.94959677),
        ("2020-02-29 23:00:00", "2020-01-31 00:00:00", 1.0),
        ("2020-03-15 23:00:00", "2020-01-15 00:00:00", 2.0),
    ]
    df = spark.createDataFrame([(a, b) for a, b, _ in cases], "a string, b string").select(
        months_between(F.col("a").cast("timestamp_ntz"), F.col("b").cast("timestamp_ntz")).alias("m")
    )
    assert [r.m for r in df.collect()] == [c for _, _, c in cases]


def test_quantiles_are_values_near_the_exact_rank(spark):
    import math

    folder = data_dir("sf0.01")
    txns = read_table(spark, folder, "card_txns")
    got = {r.category: r for r in tx.amount_quantiles_by_category(txns).collect()}
    con = duck_for(folder)
    amounts = {}
    sql = "SELECT category, amt FROM (SELECT DISTINCT * FROM card_txns) WHERE amt IS NOT NULL"
    for cat, amt in duck_rows(con, sql):
        amounts.setdefault(cat, []).append(amt)
    assert set(got) == set(amounts)
    for cat, values in amounts.items():
        values.sort()
        m = len(values)
        row = got[cat]
        assert row.n == m
        for p, q in ((0.5, row.q50), (0.9, row.q90), (0.99, row.q99)):
            exact = math.ceil(p * m)
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert ranks and min(abs(r - exact) for r in ranks) <= 0.001 * m + 1e-9


def test_approx_distinct_cards_within_bound(spark):
    folder = data_dir("sf0.01")
    txns = read_table(spark, folder, "card_txns")
    con = duck_for(folder)
    exact = dict(duck_rows(con, "SELECT state, count(DISTINCT cc_num) FROM card_txns GROUP BY state"))
    n = dict(duck_rows(con, "SELECT state, count(DISTINCT txn_id) FROM card_txns GROUP BY state"))
    for r in tx.approx_distinct_cards_by_state(txns).collect():
        assert r.n == n[r.state]
        e = exact[r.state]
        assert r.cards_approx == e if e < 100 else abs(r.cards_approx - e) <= 0.05 * e


def test_profile_quartiles_have_exact_ranks(spark):
    folder = data_dir("sf0.01")
    txns = read_table(spark, folder, "card_txns")
    rows = {r.column: r for r in tx.under_age_profile(txns).collect()}
    under = tx.under_age_transactions(txns).toPandas()
    for column, r in rows.items():
        s = under[column]
        assert r.n == len(s)
        assert r.min == s.min() and r.max == s.max()
        assert abs(r.mean - s.mean()) < 1e-9
        assert abs(r.stddev - s.std()) < 1e-9
        ordered = sorted(s.astype(float))
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert q == ordered[math.ceil(p * len(ordered)) - 1]


def test_velocity_of_a_busy_card_equals_direct_sums(spark):
    start = datetime(2020, 5, 1, 22, 0, 0)
    times = [start + timedelta(seconds=37 * (i // 2)) for i in range(600)]
    rows = [
        dict(txn_id=i, trans_date_trans_time=t, cc_num="c", amt=round(0.1 * (i % 7) + 0.01, 2))
        for i, t in enumerate(times)
    ]
    for r in tx.card_velocity(_txns(spark, rows)).collect():
        now = times[r.txn_id]
        hour = [x["amt"] for x, t in zip(rows, times) if now - timedelta(hours=1) <= t <= now]
        assert r.n_1h == len(hour) and r.amt_1h == pytest.approx(sum(hour))
        assert r.n_24h == sum(t <= now for t in times)


def test_velocity_window_edges(spark):
    base = datetime(2020, 5, 1, 10, 0, 0)
    rows = [
        dict(txn_id=1, trans_date_trans_time=base, cc_num="c", amt=1.0),
        dict(txn_id=2, trans_date_trans_time=base + timedelta(hours=1), cc_num="c", amt=2.0),
        dict(txn_id=3, trans_date_trans_time=base + timedelta(hours=1, microseconds=1), cc_num="c", amt=4.0),
        dict(txn_id=4, trans_date_trans_time=base + timedelta(hours=1, microseconds=1), cc_num="c", amt=None),
        dict(txn_id=5, trans_date_trans_time=base + timedelta(hours=25), cc_num="c", amt=8.0),
        dict(txn_id=2, trans_date_trans_time=base + timedelta(hours=1), cc_num="c", amt=2.0),
    ]
    got = {r.txn_id: (r.n_1h, r.amt_1h, r.n_24h, r.amt_24h) for r in tx.card_velocity(_txns(spark, rows)).collect()}
    assert got == {
        1: (1, 1.0, 1, 1.0),
        2: (2, 3.0, 2, 3.0),  # exactly one hour after txn 1: inside
        3: (3, 6.0, 4, 7.0),  # one microsecond later: txn 1 falls out of the hour
        4: (3, 6.0, 4, 7.0),
        5: (1, 8.0, 4, 14.0),  # the 24-hour window starts exactly at txn 2
    }

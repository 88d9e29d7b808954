"""Physical plan shapes that matter at scale, and independence from partitioning."""

from __future__ import annotations

from ridgeline.plans import roadworks as rw
from ridgeline.plans import transactions as tx
from ridgeline.sources.tables import read_table
from tests.conftest import assert_same_rows, data_dir, spark_rows


def _plan(df) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_top_n_limits_groups_before_the_shuffle(spark):
    txns = read_table(spark, data_dir("sf0.001"), "card_txns")
    plan = _plan(tx.top_amounts_per_category(txns))
    assert plan.count("WindowGroupLimit") >= 2


def test_year_filter_and_columns_reach_the_scan(spark):
    d = data_dir("sf0.001")
    plan = _plan(rw.works_with_city(read_table(spark, d, "road_works"), read_table(spark, d, "city_directory")))
    assert "GreaterThanOrEqual(start_time,2020-01-01T00:00)" in plan
    assert "LessThan(end_time,2021-01-01T00:00)" in plan
    assert "description" not in plan
    assert "BroadcastHashJoin" in plan


def test_dedup_is_a_hash_aggregate_with_one_shuffle(spark):
    txns = read_table(spark, data_dir("sf0.001"), "card_txns")
    plan = _plan(tx.state_year_stats(txns))
    assert "SortAggregate" not in plan
    assert plan.count("Exchange hashpartitioning") == 2
    assert "merchant" not in plan


def test_card_trend_shuffles_by_card_and_bucket(spark):
    txns = read_table(spark, data_dir("sf0.001"), "card_txns")
    plan = _plan(tx.card_trend(txns))
    assert "hashpartitioning(cc_num#" in plan and ", bucket#" in plan


def test_results_do_not_depend_on_partitioning(spark):
    txns = read_table(spark, data_dir("sf0.01"), "card_txns")
    for query in (tx.state_year_stats, tx.card_trend, tx.top_amounts_per_category, tx.card_activity_span):
        base = spark_rows(query(txns))
        for n in (1, 3, 17):
            assert_same_rows(spark_rows(query(txns.repartition(n))), base)


def test_skew_safe_join_matches_plain_join_and_spreads_hot_keys(spark):
    from pyspark.sql import functions as F

    from ridgeline.operators.joins import skew_safe_join

    facts = spark.range(20_000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 500).cast("string")).alias("k"),
        F.col("id").alias("row_id"),
    )
    dims = facts.groupBy("k").agg(F.count(F.lit(1)).alias("n")).withColumn("label", F.concat(F.lit("d"), "k"))
    plain = facts.join(dims, "k", "left")
    # no broadcast allowed, so the salted shuffle join is taken
    salted = skew_safe_join(facts, dims, "k", "n", "row_id", hot_share=0.01, salts=8, max_broadcast_rows=0)
    assert sorted(spark_rows(salted.select("k", "row_id", "n", "label"))) == sorted(
        spark_rows(plain.select("k", "row_id", "n", "label"))
    )
    plan = salted._jdf.queryExecution().executedPlan().toString()
    assert "_salt" in plan


def test_velocity_shuffles_once_per_window(spark):
    txns = read_table(spark, data_dir("sf0.001"), "card_txns")
    plan = _plan(tx.card_velocity(txns))
    # one shuffle removes copies, one per trailing window keyed by (card, bucket)
    assert plan.count("Exchange hashpartitioning") == 3
    assert plan.count("Exchange hashpartitioning(cc_num#") == 2

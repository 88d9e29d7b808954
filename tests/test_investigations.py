"""Investigations against their reference SQL, and on chains and edges."""

from __future__ import annotations

import pytest

from ridgeline.operators import components
from ridgeline.plans import investigations as inv
from tests.conftest import assert_same_rows, data_dir, duck_for, duck_rows, spark_rows

CASES = ["merchant_fraud_share", "fraud_episodes", "job_amount_effect", "peak_works_by_state", "linked_identities"]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, folder, name):
    found = getattr(inv, f"{name}_job")(spark, data_dir(folder))
    expected = duck_rows(duck_for(data_dir(folder)), getattr(inv, f"{name.upper()}_SQL"))
    assert_same_rows(spark_rows(found), expected, rel=1e-8)


def test_equal_amounts_have_no_effect(spark):
    txns = spark.createDataFrame([(1, "a", 0.1), (2, "a", 0.1), (3, "b", 0.1), (4, "b", 0.1), (5, "b", 0.1)], "txn_id long, job string, amt double")
    assert spark_rows(inv.job_amount_effect(txns)) == [(5, 2, None, None)]
    assert spark_rows(inv.job_amount_effect(txns.limit(0))) == [(0, 0, None, None)]


@pytest.mark.parametrize("edges_per_task", [5, 200_000])
def test_components_of_a_chain(spark, monkeypatch, edges_per_task):
    monkeypatch.setattr(components, "EDGES_PER_TASK", edges_per_task)
    edges = spark.range(40).filter("id != 20").selectExpr("id as a", "id + 1 as b")
    found = dict(spark_rows(components.connected_components(edges)))
    assert found == {n: 0 if n <= 20 else 21 for n in range(41)}

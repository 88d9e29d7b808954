"""Card holders against reference SQL, and spread risks against the solved equations."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from ridgeline.plans import card_network as cn
from ridgeline.sources.storage import latest_version, table_folder
from ridgeline.sources.tables import read_table
from tests.conftest import assert_same_rows, data_dir, duck_for, duck_rows, spark_rows


def solved(rows: set[tuple], spread: float) -> dict[tuple[str, str], float]:
    """Risks as the solution of one system of linear equations."""
    cards, merchants = (sorted({r[i] for r in rows}) for i in (1, 2))
    n = np.zeros((len(cards), len(merchants)))
    frauds = Counter()
    for _, card, merchant, fraud in rows:
        n[cards.index(card), merchants.index(merchant)] += 1
        frauds[card] += fraud
    share = np.array([frauds[c] for c in cards]) / n.sum(axis=1)
    from_cards, from_merchants = n / n.sum(axis=0), n / n.sum(axis=1, keepdims=True)
    risks = np.linalg.solve(np.eye(len(cards)) - spread * from_merchants @ from_cards.T, (1 - spread) * share)
    return {("card", c): r for c, r in zip(cards, risks)} | {
        ("merchant", m): r for m, r in zip(merchants, from_cards.T @ risks)
    }


@pytest.mark.parametrize("folder,spread", [("sf0.001", 0.5), ("odd", 0.5), ("odd", 0.0), ("sf0.001", 0.8)])
def test_risks_solve_their_equations(spark, folder, spread):
    txns = read_table(spark, data_dir(folder), "card_txns")
    rows = {tuple(r) for r in txns.select("txn_id", "cc_num", "merchant", "is_fraud").collect()}
    expected = solved(rows, spread)
    found = {(r.kind, r.name): r.risk for r in cn.fraud_risk_spread(txns, spread).collect()}
    assert set(found) == set(expected)
    assert all(found[k] == pytest.approx(risk, rel=1e-4, abs=1e-15) for k, risk in expected.items())


def test_cards_far_from_any_fraud(spark):
    # a chain of cards that share merchants with the next one, and a pair without any tie to fraud
    rows = [(i, f"c{i // 2}", f"m{(i + 1) // 2}", int(i == 0)) for i in range(16)] + [(20, "x", "y", 0)]
    txns = spark.createDataFrame(rows, "txn_id long, cc_num string, merchant string, is_fraud int")
    found = {(r.kind, r.name): r.risk for r in cn.fraud_risk_spread(txns).collect()}
    expected = solved(set(rows), 0.5)
    assert found[("card", "x")] == found[("merchant", "y")] == 0
    assert found[("card", "c7")] > 0
    assert all(found[k] == pytest.approx(risk, rel=1e-4, abs=1e-15) for k, risk in expected.items())
    assert cn.fraud_risk_spread(txns.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_card_holders_match_reference_sql(spark, folder):
    found = cn.card_holder_table_job(spark, data_dir(folder))
    con = duck_for(data_dir(folder))
    assert_same_rows(spark_rows(found), duck_rows(con, cn.CARD_HOLDER_TABLE_SQL))
    beside = spark.read.parquet(latest_version(spark, table_folder(spark, "card_transactions", data_dir(folder))))
    assert beside.count() == con.execute("SELECT count(DISTINCT txn_id) FROM card_txns").fetchone()[0]
    assert "cc_num" in beside.columns and not set(beside.columns) & set(cn.HOLDER)

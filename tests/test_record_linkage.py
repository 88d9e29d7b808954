"""Pairs of records found without numbers, against the card numbers that they share."""

from __future__ import annotations

from pyspark.sql import functions as F

from ridgeline.plans import record_linkage as rl
from ridgeline.sources.storage import latest_version, table_folder
from ridgeline.sources.tables import read_table
from tests.conftest import data_dir, duck_for, duck_rows, spark_rows

TRUE_PAIRS = """
WITH k AS (SELECT number, replace(replace(cc_number, ' ', ''), '-', '') AS card FROM identities)
SELECT a.number, b.number FROM k a JOIN k b USING (card) WHERE card != '' AND a.number < b.number"""


def test_pairs_share_their_card_number(spark):
    folder = data_dir("sf0.1")
    found = {(a, b): p for a, b, p in spark_rows(rl.probable_duplicates_job(spark, folder))}
    con = duck_for(folder)
    true = set(duck_rows(con, TRUE_PAIRS))
    with_card = {r[0] for r in duck_rows(con, "SELECT number FROM identities WHERE trim(cc_number) != ''")}
    judged = {pair for pair in found if set(pair) <= with_card}
    assert len(true) >= 30 and all(0.5 <= p <= 1 for p in found.values())
    assert len(true & set(found)) >= 0.9 * len(true)
    assert len(true & judged) >= 0.9 * len(judged)
    weights = spark.read.parquet(latest_version(spark, table_folder(spark, "duplicate_weights", folder)))
    by_detail = {r.detail: r for r in weights.collect()}
    assert set(by_detail) == set(rl.DETAILS) and by_detail["birthday"].weight_same > by_detail["gender"].weight_same > 0


def test_a_misspelt_name_and_unknown_details_still_match(spark):
    # people made up for the test; every tenth is registered twice, with a typing error or without a city
    rows = []
    for i in range(400):
        person = {c: f"{c}{(i * 7 + k) % 97}" for k, c in enumerate(rl.DETAILS)}
        person |= {"surname": f"s{i % 61}", "given_name": f"g{i % 83}", "birthday": f"{i}", "gender": "mf"[i % 2]}
        rows.append({"number": i, **person})
        if i % 10 == 0:
            changed = {"surname": f"s{i % 61}x"} if i % 20 else {"city": None}
            moved = {c: f"new {i}" for c in ("street_address", "email_address", "telephone_number")}
            rows.append({"number": 1000 + i, **person, **changed, **moved})
    people = spark.createDataFrame(rows, "number long, " + ", ".join(f"{c} string" for c in rl.DETAILS))
    pairs, _ = rl.probable_duplicates(people)
    assert {(a, b) for a, b, _ in spark_rows(pairs)} == {(i, 1000 + i) for i in range(0, 400, 10)}
    assert rl.probable_duplicates(people.where(F.lit(False)))[0].count() == 0

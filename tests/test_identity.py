"""PESEL and card-number rules: published vectors, answer SQL, properties."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from ridgeline.functions.identifiers import (
    card_network,
    luhn_is_valid,
    pesel_birth_date,
    pesel_is_valid,
    pesel_sex,
)
from ridgeline.plans import identity as idn
from ridgeline.sources.tables import read_table
from tests.conftest import assert_same_rows, data_dir, duck_for, duck_rows, spark_rows

# (input, valid checksum, birth date, sex); the IDs are made up for the test.
PESEL_VECTORS = [
    ("93032703296", True, date(1993, 3, 27), "M"),
    ("11111111111", False, date(1911, 11, 11), "M"),
    ("44051401359", True, date(1944, 5, 14), "M"),
    ("90010100030", True, date(1990, 1, 1), "M"),
    ("90010100031", False, date(1990, 1, 1), "M"),
    ("02070803628", True, date(1902, 7, 8), "F"),
    ("02270803624", True, date(2002, 7, 8), "F"),
    ("90023000000", True, None, "F"),
    ("123", False, None, None),
    ("9303270329X", False, None, None),
    (" 93032703296", False, None, None),
    ("93032703296\n", False, None, None),
    (None, False, None, None),
]


def test_pesel_vectors(spark):
    df = spark.createDataFrame([(v[0],) for v in PESEL_VECTORS], "p string").select(
        pesel_is_valid("p").alias("ok"), pesel_birth_date("p").alias("d"), pesel_sex("p").alias("s")
    )
    got = [(r.ok, r.d, r.s) for r in df.collect()]
    assert got == [v[1:] for v in PESEL_VECTORS]


def test_changing_one_digit_breaks_a_valid_pesel(spark):
    valid = "44051401359"
    variants = [valid[:i] + str((int(valid[i]) + k) % 10) + valid[i + 1 :] for i in range(11) for k in range(1, 10)]
    # weights 1, 3, 7 and 9 are coprime to 10, so every single-digit change is caught
    df = spark.createDataFrame([(v,) for v in variants], "p string")
    assert df.where(pesel_is_valid("p")).count() == 0


# Card numbers are standard public test numbers or made up for the test.
CARD_VECTORS = [
    ("4111111111111111", True, "Visa"),
    ("4111 1111 1111 1111", True, "Visa"),
    ("4111-1111-1111-1111", True, "Visa"),
    ("5555555555554444", True, "MasterCard"),
    ("2221000000000009", True, "MasterCard"),
    ("378282246310005", True, "American Express"),
    ("6011111111111117", True, "Discover"),
    ("6445644564456445", True, "Discover"),
    ("4111111111111112", False, "Visa"),
    ("0", False, "Other"),
    ("", False, "Other"),
    ("4111x111111111111", False, "Visa"),
    (None, False, None),
]


def test_card_vectors(spark):
    df = spark.createDataFrame([(v[0],) for v in CARD_VECTORS], "c string").select(
        luhn_is_valid("c").alias("ok"), card_network("c").alias("n")
    )
    assert [(r.ok, r.n) for r in df.collect()] == [v[1:] for v in CARD_VECTORS]


CASES = [
    (idn.validate_national_ids, idn.VALIDATE_NATIONAL_IDS_SQL),
    (idn.validate_card_numbers, idn.VALIDATE_CARD_NUMBERS_SQL),
    (idn.decode_identities, idn.DECODE_IDENTITIES_SQL),
    (idn.identity_validity_summary, idn.IDENTITY_VALIDITY_SUMMARY_SQL),
    (idn.flag_identities, idn.IDENTITY_CHECK_JOB_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_answer_sql(spark, folder, query, sql):
    d = data_dir(folder)
    assert_same_rows(spark_rows(query(read_table(spark, d, "identities"))), duck_rows(duck_for(d), sql))


def test_flagging_needs_no_python_and_no_shuffle(spark):
    df = idn.flag_identities(read_table(spark, data_dir("sf0.001"), "identities"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Exchange" not in plan


def test_check_job_writes_flagged_and_review_tables(spark, scratch_dir):
    d = data_dir("odd")
    ids = read_table(spark, d, "identities")
    out = f"{scratch_dir}/check"
    flagged = idn.identity_check_job(ids, out)
    assert flagged.count() == ids.count()
    review = spark.read.parquet(f"{out}/review")
    expected = flagged.where(~F.col("pesel_ok") | ~F.col("cc_ok")).count()
    assert review.count() == expected > 0


def test_custom_rule_flag(spark):
    # made-up addresses for the test
    df = spark.createDataFrame(
        [(1, "a@b.io"), (2, "no-at-sign"), (3, None), (4, "x@y")], "number bigint, email_address string"
    )
    got = {r.number: r.email_ok for r in idn.rule_flag(df, "email_address", idn.plausible_email, "email_ok", ("number",)).collect()}
    assert got == {1: True, 2: False, 3: False, 4: False}

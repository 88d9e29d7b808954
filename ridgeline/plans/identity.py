"""Validation of national IDs (PESEL) and card numbers over whole tables.

Every rule is a native column expression, so a table is flagged in one
narrow, codegen-compiled projection with no shuffle and no Python per row.
Identifiers are read as text so leading zeros survive; malformed and null
values give false rather than raising.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridgeline.functions.identifiers import (
    card_network,
    luhn_is_valid,
    pesel_birth_date,
    pesel_is_valid,
    pesel_sex,
)
from ridgeline.sources.storage import run_folder, write_table
from ridgeline.sources.tables import read_table


def validate_national_ids(identities: DataFrame) -> DataFrame:
    """Each record with ``pesel_ok``: 11 digits, as stored, with a valid checksum."""
    return identities.select("number", "national_id", pesel_is_valid("national_id").alias("pesel_ok"))


def validate_card_numbers(identities: DataFrame) -> DataFrame:
    """Each record with ``cc_ok``: 13-19 digits after removing separators, passing Luhn."""
    return identities.select("number", "cc_number", luhn_is_valid("cc_number").alias("cc_ok"))


def decode_identities(identities: DataFrame) -> DataFrame:
    """Birth date and sex from the PESEL and card network from the card prefix."""
    return identities.select(
        "number",
        pesel_birth_date("national_id").alias("birth_date"),
        pesel_sex("national_id").alias("sex"),
        card_network("cc_number").alias("card_network"),
    )


def identity_validity_summary(identities: DataFrame) -> DataFrame:
    """Per declared card type: records, valid PESELs, valid card numbers and
    records whose prefix names another network."""
    network = card_network("cc_number")
    return identities.groupBy("cc_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(pesel_is_valid("national_id")).alias("n_pesel_ok"),
        F.count_if(luhn_is_valid("cc_number")).alias("n_cc_ok"),
        F.count_if(network.isNotNull() & ~network.eqNullSafe(F.col("cc_type"))).alias(
            "n_network_mismatch"
        ),
    )


def flag_identities(identities: DataFrame) -> DataFrame:
    """Number, both identifiers as stored, and both validity flags."""
    return identities.select(
        "number",
        "national_id",
        "cc_number",
        pesel_is_valid("national_id").alias("pesel_ok"),
        luhn_is_valid("cc_number").alias("cc_ok"),
    )


def identity_check_job(
    identities: DataFrame, out_dir: str, mode: str = "errorifexists"
) -> DataFrame:
    """Flag the whole table and write it, plus a review table of the records
    failing either check; return the flagged table as written.

    Both tables come from one pass: the flagged rows are written once and
    the review table is read back from them.
    """
    spark = identities.sparkSession
    write_table(flag_identities(identities), f"{out_dir}/flagged", mode=mode)
    flagged = spark.read.parquet(f"{out_dir}/flagged")
    review = flagged.where(~F.col("pesel_ok") | ~F.col("cc_ok"))
    write_table(review, f"{out_dir}/review", mode=mode)
    return flagged


def rule_flag(
    df: DataFrame,
    column: str,
    rule: Callable[[pd.Series], pd.Series],
    flag: str = "flag",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Apply a caller-supplied vectorised rule to one column of any table.

    ``rule`` takes a pandas Series of the column's values and returns a
    boolean Series of the same length; Spark ships the column to it in Arrow
    batches. Null results become false.
    """

    @F.pandas_udf(T.BooleanType())
    def apply_rule(values: pd.Series) -> pd.Series:
        return rule(values).fillna(False).astype(bool)

    return df.select(*keep, F.col(column), apply_rule(F.col(column)).alias(flag))


def plausible_email(values: pd.Series) -> pd.Series:
    """Example rule: one '@' between a non-empty local part and a dotted domain."""
    return values.str.fullmatch(r"[^@\s]+@[^@\s]+\.[^@\s]+", na=False)


# --------------------------------------------------------------------------
# Stored-table entry points
# --------------------------------------------------------------------------


def _identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "identities")


def validate_national_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate_national_ids(_identities(spark, tables_dir))


def validate_card_numbers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate_card_numbers(_identities(spark, tables_dir))


def decode_identities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_identities(_identities(spark, tables_dir))


def identity_validity_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return identity_validity_summary(_identities(spark, tables_dir))


def identity_check_job_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return identity_check_job(_identities(spark, tables_dir), run_folder(spark, "identity_check"))


def custom_rule_flag_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The email plausibility rule applied to every identity record."""
    return rule_flag(_identities(spark, tables_dir), "email_address", plausible_email, "email_ok", ("number",))


# --------------------------------------------------------------------------
# Answer SQL (DuckDB dialect): what each exact query returns
# --------------------------------------------------------------------------

_PESEL_OK = """coalesce(regexp_full_match(national_id, '[0-9]{11}') AND (
  (1 * (ascii(substr(national_id, 1, 1)) - 48) + 3 * (ascii(substr(national_id, 2, 1)) - 48)
 + 7 * (ascii(substr(national_id, 3, 1)) - 48) + 9 * (ascii(substr(national_id, 4, 1)) - 48)
 + 1 * (ascii(substr(national_id, 5, 1)) - 48) + 3 * (ascii(substr(national_id, 6, 1)) - 48)
 + 7 * (ascii(substr(national_id, 7, 1)) - 48) + 9 * (ascii(substr(national_id, 8, 1)) - 48)
 + 1 * (ascii(substr(national_id, 9, 1)) - 48) + 3 * (ascii(substr(national_id, 10, 1)) - 48)
 + 1 * (ascii(substr(national_id, 11, 1)) - 48)) % 10 = 0), false)"""

_DIGITS = "regexp_replace(cc_number, '[ -]', '', 'g')"

_LUHN_OK = f"""coalesce(regexp_full_match({_DIGITS}, '[0-9]{{13,19}}') AND list_sum(
  list_transform(range(1, length({_DIGITS}) + 1), lambda i:
    CASE WHEN i % 2 = 0
         THEN (2 * (ascii(substr(reverse({_DIGITS}), i, 1)) - 48)) // 10
              + (2 * (ascii(substr(reverse({_DIGITS}), i, 1)) - 48)) % 10
         ELSE ascii(substr(reverse({_DIGITS}), i, 1)) - 48 END)) % 10 = 0, false)"""

_NETWORK = f"""CASE WHEN cc_number IS NULL THEN NULL
  WHEN regexp_matches({_DIGITS}, '^4') THEN 'Visa'
  WHEN regexp_matches({_DIGITS}, '^(5[1-5]|222[1-9]|22[3-9][0-9]|2[3-6][0-9]{{2}}|27[01][0-9]|2720)') THEN 'MasterCard'
  WHEN regexp_matches({_DIGITS}, '^3[47]') THEN 'American Express'
  WHEN regexp_matches({_DIGITS}, '^(6011|65|64[4-9])') THEN 'Discover'
  ELSE 'Other' END"""

VALIDATE_NATIONAL_IDS_SQL = f"SELECT number, national_id, {_PESEL_OK} AS pesel_ok FROM identities"

VALIDATE_CARD_NUMBERS_SQL = f"SELECT number, cc_number, {_LUHN_OK} AS cc_ok FROM identities"

DECODE_IDENTITIES_SQL = f"""
WITH d AS (
  SELECT number, national_id, cc_number,
         regexp_full_match(national_id, '[0-9]{{11}}') AS ok,
         CASE WHEN regexp_full_match(national_id, '[0-9]{{11}}')
              THEN CAST(substr(national_id, 1, 2) AS INTEGER) END AS yy,
         CASE WHEN regexp_full_match(national_id, '[0-9]{{11}}')
              THEN CAST(substr(national_id, 3, 2) AS INTEGER) END AS mm,
         CASE WHEN regexp_full_match(national_id, '[0-9]{{11}}')
              THEN CAST(substr(national_id, 5, 2) AS INTEGER) END AS dd
  FROM identities)
SELECT number,
       CAST(try_strptime(printf('%04d-%02d-%02d',
            CASE WHEN mm BETWEEN 81 AND 92 THEN 1800 WHEN mm BETWEEN 1 AND 12 THEN 1900
                 WHEN mm BETWEEN 21 AND 32 THEN 2000 WHEN mm BETWEEN 41 AND 52 THEN 2100
                 WHEN mm BETWEEN 61 AND 72 THEN 2200 END + yy,
            mm % 20, dd), '%Y-%m-%d') AS DATE) AS birth_date,
       CASE WHEN ok THEN CASE WHEN CAST(substr(national_id, 10, 1) AS INTEGER) % 2 = 1
                              THEN 'M' ELSE 'F' END END AS sex,
       {_NETWORK} AS card_network
FROM d"""

IDENTITY_VALIDITY_SUMMARY_SQL = f"""
SELECT cc_type, count(*) AS n, CAST(count_if({_PESEL_OK}) AS BIGINT) AS n_pesel_ok,
       CAST(count_if({_LUHN_OK}) AS BIGINT) AS n_cc_ok,
       CAST(count_if(({_NETWORK}) IS NOT NULL AND ({_NETWORK}) IS DISTINCT FROM cc_type)
         AS BIGINT) AS n_network_mismatch
FROM identities GROUP BY cc_type"""

IDENTITY_CHECK_JOB_SQL = f"""
SELECT number, national_id, cc_number, {_PESEL_OK} AS pesel_ok, {_LUHN_OK} AS cc_ok
FROM identities"""

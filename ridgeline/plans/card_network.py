"""Cards and merchants as a network: how fraud risk spreads through shared
transactions, and the card holders behind the transactions.

Rows that share a ``txn_id`` are repeated deliveries and count once.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.operators.dedup import distinct_by_key
from ridgeline.sources.schemas import CARD_TXNS
from ridgeline.sources.storage import replace_table, run_folder, table_folder, write_table
from ridgeline.sources.tables import read_table

TS = "trans_date_trans_time"
HOLDER = ["first", "last", "gender", "street", "city", "state", "zip", "lat", "long", "city_pop", "job", "dob"]


def fraud_risk_spread(txns: DataFrame, spread: float = 0.5, error: float = 1e-5) -> DataFrame:
    """Risk of every card and merchant, by how closely transactions tie it to fraud.

    A merchant's risk is the mean of the cards used there, weighted by their
    transactions. A card's is (1 - ``spread``) times its own share of frauds plus
    ``spread`` times the mean of its merchants. Risks start at what the first
    part gives and only grow from there. Each pass adds what came in one step
    further away, until no risk can be off by more than the share ``error``.

    Passes work on one row for each pair of a card and a merchant, however many
    transactions they share, and add up per side before they join again. Each
    one is stored as a table, from whose true size Spark plans the next.
    """
    folder = run_folder(txns.sparkSession, "fraud_risk")

    def stored(table: DataFrame, name: str) -> DataFrame:
        write_table(table, f"{folder}/{name}")
        return txns.sparkSession.read.parquet(f"{folder}/{name}")

    pairs = stored(
        distinct_by_key(txns, "txn_id", ["cc_num", "merchant", "is_fraud"])
        .groupBy("cc_num", "merchant")
        .agg(F.count("*").alias("n"), F.count_if(F.col("is_fraud") == 1).alias("frauds")),
        "pairs",
    )
    cards = pairs.groupBy("cc_num").agg(F.sum("n").alias("of_card"), (F.sum("frauds") / F.sum("n")).alias("share"))
    merchants = pairs.groupBy("merchant").agg(F.sum("n").alias("of_merchant"))
    weighed = pairs.join(cards.drop("share"), "cc_num").join(merchants, "merchant")
    weighed = stored(
        weighed.select(
            "cc_num",
            "merchant",
            (F.col("n") / F.col("of_card")).alias("in_card"),
            (F.col("n") / F.col("of_merchant")).alias("in_merchant"),
        ),
        "weighed",
    )

    def of_merchants(card_risks: DataFrame) -> DataFrame:
        met = weighed.join(card_risks, "cc_num")
        return met.groupBy("merchant").agg(F.sum(F.col("in_merchant") * F.col("risk")).alias("risk"))

    own = stored(cards.select("cc_num", ((1 - spread) * F.col("share")).alias("own")), "own")
    risks = own.select("cc_num", F.col("own").alias("risk"))
    for number in count():
        met = weighed.join(of_merchants(risks), "merchant")
        passed = met.groupBy("cc_num").agg((spread * F.sum(F.col("in_card") * F.col("risk"))).alias("passed"))
        steps = own.join(passed, "cc_num").join(risks.withColumnRenamed("risk", "before"), "cc_num")
        steps = steps.select("cc_num", (F.col("own") + F.col("passed")).alias("risk"), "before")
        steps = stored(steps, f"pass={number}")
        # what is still to come shrinks by the factor spread in every pass
        grown = F.max(F.when(F.col("risk") > 0, (F.col("risk") - F.col("before")) / F.col("risk")))
        most = steps.agg(F.coalesce(grown, F.lit(0.0))).first()[0]
        risks = steps.select("cc_num", "risk")
        if most * spread <= error * (1 - spread):
            break
    return risks.select(F.lit("card").alias("kind"), F.col("cc_num").alias("name"), "risk").union(
        of_merchants(risks).select(F.lit("merchant"), "merchant", "risk")
    )


def card_holders(txns: DataFrame) -> DataFrame:
    """One record per card with the latest known value of every detail.

    A detail that is missing from later transactions keeps its earlier value.
    Each is a maximum by time and ``txn_id``, so a card with very many rows
    is added up before the shuffle, and repeated deliveries change nothing.
    """
    latest = [
        F.max(F.when(F.col(c).isNotNull(), F.struct(F.col(TS), F.col("txn_id"), F.col(c).alias("value"))))["value"].alias(c)
        for c in HOLDER
    ]
    return txns.groupBy("cc_num").agg(*latest)


def transactions_without_holders(txns: DataFrame) -> DataFrame:
    """Every transaction once, with its card number but without the holder's details."""
    return distinct_by_key(txns, "txn_id", [c for c in CARD_TXNS.fieldNames() if c not in HOLDER])


def fraud_risk_spread_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fraud_risk_spread(read_table(spark, tables_dir, "card_txns"))


def card_holder_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The card-holder table; the transactions that refer to it are written beside it."""
    txns = read_table(spark, tables_dir, "card_txns")
    replace_table(transactions_without_holders(txns), table_folder(spark, "card_transactions", tables_dir))
    return replace_table(card_holders(txns), table_folder(spark, "card_holders", tables_dir))


# Reference SQL of the card-holder table

CARD_HOLDER_TABLE_SQL = "SELECT cc_num, " + ", ".join(
    f'max_by("{c}", (trans_date_trans_time, txn_id)) FILTER ("{c}" IS NOT NULL) AS "{c}"' for c in HOLDER
) + " FROM card_txns GROUP BY cc_num"

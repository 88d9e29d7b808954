"""People registered twice without a number that tells so.

Two records of one person agree in most details, two of different people only by
chance. How often chance makes a detail agree follows from how common its values
are. How often it agrees for one person is learned from the pairs themselves:
from the weights so far follows how likely each pair is one person, and from
that better weights, until they stay the same.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.sources.storage import cut_lineage, replace_table, table_folder
from ridgeline.sources.tables import read_table

#: Details that are compared, in lower case without outer spaces.
DETAILS = [
    "given_name", "surname", "birthday", "gender", "city", "zip_code", "street_address", "email_address",
    "telephone_number", "occupation", "kilograms", "centimeters", "cc_type",
]
#: Pairs are looked at where all details of one of these sets agree.
MEETINGS = [("surname", "birthday"), ("given_name", "birthday"), ("given_name", "surname", "city")]
#: Outcomes of a comparison.
UNKNOWN, SAME, OTHER = 0, 1, 2
ROUNDS = 200


def _details(identities: DataFrame) -> DataFrame:
    values = [F.lower(F.trim(F.col(c).cast("string"))) for c in DETAILS]
    return identities.select("number", *[F.when(v != "", v).alias(c) for c, v in zip(DETAILS, values)])


def _compared(people: DataFrame) -> DataFrame:
    """Pairs (number_a, number_b) that meet, with an outcome for every detail."""
    a, b = (people.select(F.struct("*").alias(side), *DETAILS) for side in "ab")
    met = [
        a.select("a", *keys).join(b.select("b", *keys), list(keys)).where("a.number < b.number").select("a", "b")
        for keys in MEETINGS
    ]
    # a pair that meets in several ways counts the first time
    earlier = [reduce(Column.__and__, [F.col(f"a.{c}") == F.col(f"b.{c}") for c in keys]) for keys in MEETINGS]
    fresh = [
        pairs.where(~reduce(Column.__or__, [F.coalesce(e, F.lit(False)) for e in earlier[:i]], F.lit(False)))
        for i, pairs in enumerate(met)
    ]
    outcomes = [
        F.coalesce(F.when(F.col(f"a.{c}") == F.col(f"b.{c}"), SAME).when(F.col(f"a.{c}") != F.col(f"b.{c}"), OTHER), F.lit(UNKNOWN))
        for c in DETAILS
    ]
    return reduce(DataFrame.union, fresh).select(
        F.col("a.number").alias("number_a"), F.col("b.number").alias("number_b"), F.array(*outcomes).alias("outcomes")
    )


def _chance(people: DataFrame) -> np.ndarray:
    """For each detail, the share of all pairs with known values that agree."""
    values = people.unpivot([], DETAILS, "detail", "value").where("value is not null")
    counts = values.groupBy("detail", "value").agg(F.count("*").cast("double").alias("n"))
    shares = counts.groupBy("detail").agg((F.sum(F.expr("n * (n - 1)")) + 1) / (F.sum("n") * F.sum("n") + 2))
    known = dict(shares.collect())
    return np.array([known.get(c, 0.5) for c in DETAILS])


def learn_weights(patterns: np.ndarray, n: np.ndarray, chance: np.ndarray, pairs: float) -> tuple[float, np.ndarray]:
    """The share of pairs that are one person, and how often each detail then agrees.

    ``patterns`` holds the outcomes that occur, ``n`` how many pairs have them,
    and ``pairs`` is the number of all pairs of records, met or not.
    """
    same, other = patterns == SAME, patterns == OTHER
    share, agree = min(0.5, 1 / max(2.0, pairs) ** 0.5), np.full(len(chance), 0.9)
    by_chance = np.where(same, chance, np.where(other, 1 - chance, 1)).prod(axis=1)
    for _ in range(ROUNDS):
        as_one = np.where(same, agree, np.where(other, 1 - agree, 1)).prod(axis=1) * share
        weight = n * as_one / (as_one + by_chance * (1 - share))
        before, agree = agree, (weight @ same + 1) / (weight @ (same | other) + 2)
        share = (weight.sum() + 0.5) / (pairs + 1)
        if np.abs(agree - before).max() < 1e-9:
            break
    return share, agree


def probable_duplicates(identities: DataFrame, least: float = 0.5) -> tuple[DataFrame, DataFrame]:
    """Pairs of records that are probably one person, and the weights learned.

    The pairs are (number_a, number_b, match_probability). The weights are one row
    per detail: how often it agrees for one person and by chance, and by how
    much, as a power of 2, an agreement or a difference moves the odds. Only
    outcomes of comparisons and their counts reach the Spark driver, which do not
    grow with the table.
    """
    people = _details(identities)
    compared = cut_lineage(_compared(people))
    found = compared.groupBy("outcomes").count().collect()
    patterns = np.array([r["outcomes"] for r in found]).reshape(-1, len(DETAILS))
    records = people.count()
    chance = _chance(people)
    share, agree = learn_weights(patterns, np.array([r["count"] for r in found], float), chance, records * (records - 1) / 2)
    same, other = np.log2(agree / chance), np.log2((1 - agree) / (1 - chance))
    weights = identities.sparkSession.createDataFrame(
        [(c, *map(float, row)) for c, row in zip(DETAILS, np.transpose([agree, chance, same, other]))],
        "detail string, agree_same_person double, agree_by_chance double, weight_same double, weight_other double",
    )
    odds = F.lit(float(np.log2(share / (1 - share))))
    for i in range(len(DETAILS)):
        outcome = F.col("outcomes")[i]
        odds += F.when(outcome == SAME, float(same[i])).when(outcome == OTHER, float(other[i])).otherwise(0.0)
    scored = compared.select("number_a", "number_b", (1 / (1 + F.pow(F.lit(2.0), -odds))).alias("match_probability"))
    return scored.where(F.col("match_probability") >= least), weights


def probable_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probable pairs; the learned weights are saved as a table."""
    pairs, weights = probable_duplicates(read_table(spark, tables_dir, "identities"))
    replace_table(weights, table_folder(spark, "duplicate_weights", tables_dir))
    return pairs

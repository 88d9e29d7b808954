"""Investigations over whole tables: risky merchants, fraud incidents, the effect
of occupations on amounts, the busiest moment of road works, and people who are
registered more than once.

Repeated deliveries of a transaction or a report count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ridgeline.operators.components import connected_components
from ridgeline.operators.dedup import distinct_by_key
from ridgeline.operators.ranking import positions
from ridgeline.sources.tables import read_table

TS = "trans_date_trans_time"


def merchant_fraud_share(txns: DataFrame) -> DataFrame:
    """Each merchant's volume, main category and share of fraud, ranked by that share.

    The main category has most of the merchant's transactions, the first by
    name among equals. Merchants with equal shares have equal ranks.
    """
    by_category = (
        distinct_by_key(txns, "txn_id", ["merchant", "category", "amt", "is_fraud"])
        .groupBy("merchant", "category")
        .agg(F.count("*").alias("n"), F.sum("amt").alias("amt"), F.count_if(F.col("is_fraud") == 1).alias("frauds"))
    )
    merchants = by_category.groupBy("merchant").agg(
        F.min(F.struct(-F.col("n"), "category"))["category"].alias("category"),
        F.sum("n").alias("n"),
        F.sum("amt").alias("total_amt"),
        F.sum("frauds").alias("n_fraud"),
    )
    rate = F.col("n_fraud") / F.col("n")
    placed = positions(merchants.withColumn("fraud_rate", rate), [F.desc("fraud_rate"), F.asc("merchant")])
    ranks = placed.groupBy("fraud_rate").agg(F.min("pos").alias("risk_rank"))
    return placed.drop("pos").join(ranks, "fraud_rate").select(*merchants.columns, "fraud_rate", "risk_rank")


def fraud_episodes(txns: DataFrame, gap_hours: int = 24) -> DataFrame:
    """Incidents of each card: frauds that follow each other within ``gap_hours``.

    Frauds are few, and those of one moment are added up before a card's
    moments are put in order.
    """
    moments = (
        distinct_by_key(txns.filter("is_fraud = 1"), "txn_id", ["cc_num", TS, "amt"])
        .groupBy("cc_num", F.col(TS).alias("ts"))
        .agg(F.count("*").alias("n"), F.sum("amt").alias("amt"))
    )
    in_order = W.partitionBy("cc_num").orderBy("ts")
    begins = F.col("ts") > F.lag("ts").over(in_order) + F.make_dt_interval(hours=F.lit(gap_hours))
    return (
        moments.withColumn("begins", F.coalesce(begins, F.lit(False)).cast("long"))
        .withColumn("episode", F.sum("begins").over(in_order))
        .groupBy("cc_num", "episode")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.sum("n").alias("n_fraud"),
            F.sum("amt").alias("fraud_amt"),
        )
        .drop("episode")
    )


def job_amount_effect(txns: DataFrame) -> DataFrame:
    """One-way analysis of variance of the amount by occupation, as one row.

    Amounts count from the smallest one, which changes no measure and keeps
    equal amounts free of rounding errors.
    """
    known = txns.filter("amt is not null and job is not null")
    amounts = distinct_by_key(known, "txn_id", ["job", "amt"])
    shifted = F.col("amt") - known.agg(F.min("amt")).scalar()
    jobs = (
        amounts.select("job", shifted.alias("x"))
        .groupBy("job")
        .agg(F.count("*").alias("n"), F.avg("x").alias("mean"), F.var_pop("x").alias("spread"))
    )
    overall = jobs.agg(F.sum(F.col("n") * F.col("mean")) / F.sum("n")).scalar()
    sums = jobs.withColumn("off", F.col("mean") - overall).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
        F.count("*").alias("jobs"),
        F.when(F.min("mean") == F.max("mean"), 0.0)
        .otherwise(F.sum(F.col("n") * F.col("off") * F.col("off")))
        .alias("between"),
        F.sum(F.col("n") * F.col("spread")).alias("within"),
    )
    f_value = F.expr("(between / nullif(jobs - 1, 0)) / nullif(within / nullif(n - jobs, 0), 0)")
    return sums.select(
        "n",
        "jobs",
        F.when(F.col("jobs") > 1, f_value).alias("f_value"),
        F.expr("between / nullif(between + within, 0)").alias("eta_squared"),
    )


def peak_works_by_state(works: DataFrame) -> DataFrame:
    """Most road works in progress at once in each state, and since when.

    Starts count up and ends count down. Running totals over days come first,
    so the moments of each day are added up by a task of their own.
    """
    valid = works.filter("end_time is null or end_time > start_time")
    valid = distinct_by_key(valid, "work_id", ["state", "start_time", "end_time"])
    starts = valid.select("state", F.col("start_time").alias("at"), F.lit(1).alias("change"))
    ends = valid.filter("end_time is not null").select("state", "end_time", F.lit(-1))
    moments = starts.union(ends).groupBy("state", "at").agg(F.sum("change").alias("change"))
    moments = moments.withColumn("day", F.to_date("at"))
    earlier = W.partitionBy("state").orderBy("day").rowsBetween(W.unboundedPreceding, -1)
    days = moments.groupBy("state", "day").agg(F.sum("change").alias("total"))
    days = days.select("state", "day", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    so_far = F.sum("change").over(W.partitionBy("state", "day").orderBy("at"))
    running = moments.withColumn("so_far", so_far).join(days, ["state", "day"])
    best = F.min(F.struct((-F.col("before") - F.col("so_far")).alias("below"), "at"))
    return (
        running.groupBy("state")
        .agg(best.alias("best"))
        .select("state", (-F.col("best.below")).alias("peak"), F.col("best.at").alias("peak_start"))
    )


def linked_identities(identities: DataFrame) -> DataFrame:
    """The person behind each record: records that share an ID or a card number.

    Sharing carries over from record to record. ``person_id`` is the smallest
    record number of the person.
    """
    keys = F.array(
        F.struct(F.lit("id").alias("kind"), F.trim("national_id").alias("value")),
        F.struct(F.lit("card").alias("kind"), F.regexp_replace("cc_number", "[ -]", "").alias("value")),
    )
    shared = identities.select("number", F.inline(keys)).filter("value != ''")
    first = shared.groupBy("kind", "value").agg(F.min("number").alias("b"), F.count("*").alias("n")).filter("n > 1")
    people = connected_components(shared.join(first, ["kind", "value"]).select(F.col("number").alias("a"), "b"))
    records = identities.select("number").join(people.withColumnRenamed("node", "number"), "number", "left")
    records = records.select("number", F.coalesce("component", "number").alias("person_id"))
    return records.join(records.groupBy("person_id").agg(F.count("*").alias("records")), "person_id").select(
        "number", "person_id", "records"
    )


def merchant_fraud_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merchant_fraud_share(read_table(spark, tables_dir, "card_txns"))


def fraud_episodes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fraud_episodes(read_table(spark, tables_dir, "card_txns"))


def job_amount_effect_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return job_amount_effect(read_table(spark, tables_dir, "card_txns"))


def peak_works_by_state_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return peak_works_by_state(read_table(spark, tables_dir, "road_works"))


def linked_identities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return linked_identities(read_table(spark, tables_dir, "identities"))


# Reference SQL of the same results

_TXNS = "WITH t AS (SELECT DISTINCT * FROM card_txns)"

MERCHANT_FRAUD_SHARE_SQL = _TXNS + """,
c AS (SELECT merchant, category, row_number() OVER (PARTITION BY merchant ORDER BY count(*) DESC, category) AS place
      FROM t GROUP BY merchant, category),
m AS (SELECT merchant, count(*) AS n, sum(amt) AS total_amt, CAST(count_if(is_fraud = 1) AS BIGINT) AS n_fraud
      FROM t GROUP BY merchant)
SELECT merchant, category, n, total_amt, n_fraud, n_fraud / n AS fraud_rate,
       CAST(rank() OVER (ORDER BY n_fraud / n DESC) AS INTEGER) AS risk_rank
FROM m JOIN c USING (merchant) WHERE place = 1"""

FRAUD_EPISODES_SQL = _TXNS + """,
f AS (SELECT cc_num, trans_date_trans_time AS ts, amt, txn_id,
             lag(trans_date_trans_time) OVER (PARTITION BY cc_num ORDER BY trans_date_trans_time, txn_id) AS prior
      FROM t WHERE is_fraud = 1),
e AS (SELECT *, count_if(prior IS NULL OR ts > prior + INTERVAL 24 HOUR)
             OVER (PARTITION BY cc_num ORDER BY ts, txn_id) AS episode FROM f)
SELECT cc_num, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_fraud, sum(amt) AS fraud_amt
FROM e GROUP BY cc_num, episode"""

JOB_AMOUNT_EFFECT_SQL = _TXNS + """,
x AS (SELECT amt, avg(amt) OVER (PARTITION BY job) AS own, avg(amt) OVER () AS overall, job
      FROM t WHERE amt IS NOT NULL AND job IS NOT NULL),
s AS (SELECT count(*) AS n, count(DISTINCT job) AS jobs, sum((own - overall) ** 2) AS between_jobs,
             sum((amt - own) ** 2) AS within_jobs FROM x)
SELECT n, jobs, (between_jobs / (jobs - 1)) / (within_jobs / (n - jobs)) AS f_value,
       between_jobs / (between_jobs + within_jobs) AS eta_squared FROM s"""

PEAK_WORKS_BY_STATE_SQL = """
WITH w AS (SELECT DISTINCT * FROM road_works WHERE end_time IS NULL OR end_time > start_time),
m AS (SELECT state, start_time AS moment, 1 AS change FROM w
      UNION ALL SELECT state, end_time, -1 FROM w WHERE end_time IS NOT NULL),
r AS (SELECT state, moment, CAST(sum(sum(change)) OVER (PARTITION BY state ORDER BY moment) AS BIGINT) AS n
      FROM m GROUP BY state, moment)
SELECT state, n AS peak, moment AS peak_start FROM r
QUALIFY row_number() OVER (PARTITION BY state ORDER BY n DESC, moment) = 1"""

LINKED_IDENTITIES_SQL = """
WITH RECURSIVE k AS (
  SELECT number, 'id' || trim(national_id, ' ') AS value FROM identities WHERE trim(national_id, ' ') != ''
  UNION ALL
  SELECT number, 'card' || replace(replace(cc_number, ' ', ''), '-', '') FROM identities
  WHERE replace(replace(cc_number, ' ', ''), '-', '') != ''),
e AS (SELECT DISTINCT a.number AS a, b.number AS b FROM k a JOIN k b USING (value) WHERE a.number != b.number),
r AS (SELECT number, number AS other FROM identities UNION SELECT r.number, e.b FROM r JOIN e ON r.other = e.a)
SELECT number, min(other) AS person_id, count(DISTINCT other) AS records FROM r GROUP BY number"""

"""Card transaction analyses.

Source rows sharing a ``txn_id`` are repeated deliveries of one transaction.
Measures that count or average deduplicate on ``txn_id`` first (one shuffle
of only the columns a query reads); measures that copies cannot change
(minimum and maximum, top-N by a unique key, rising/falling pairs) skip that
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.group import GroupedData
from pyspark.sql import functions as F

from ridgeline.functions.calendar import month_start, months_between
from ridgeline.functions.geo import haversine_km
from ridgeline.operators.dedup import distinct_by_key
from ridgeline.operators.ranking import top_n_per_group
from ridgeline.operators.sequence import epoch_micros, pair_trend, trailing_totals
from ridgeline.operators.stats import grouped_percentiles, profile, spread
from ridgeline.sources.tables import read_table

TS = "trans_date_trans_time"


def _unique(txns: DataFrame, *columns: str) -> DataFrame:
    return distinct_by_key(txns, "txn_id", columns)


def _year() -> Column:
    return F.year(TS).alias("year")


# --------------------------------------------------------------------------
# Grouped statistics
# --------------------------------------------------------------------------


def state_year_stats(txns: DataFrame) -> DataFrame:
    """Mean, minimum and maximum amount per state and calendar year.

    Plan: scan of four columns, one shuffle removing repeated deliveries,
    then partial and final aggregation on (state, year).
    """
    return (
        _unique(txns, "state", TS, "amt")
        .groupBy("state", _year())
        .agg(*spread("amt"))
    )


def gender_stats(txns: DataFrame) -> DataFrame:
    """Spread of home-city population and of amount per gender.

    A city counts once per transaction, so populous cities weigh more.
    """
    return (
        _unique(txns, "gender", "city_pop", "amt")
        .groupBy("gender")
        .agg(*spread("city_pop"), *spread("amt"))
    )


def _count_and_mean(txns: DataFrame, key: str) -> DataFrame:
    return (
        _unique(txns, key, "amt")
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"), F.avg("amt").alias("avg_amt"))
    )


def gender_activity(txns: DataFrame) -> DataFrame:
    """Number of transactions and mean amount per gender."""
    return _count_and_mean(txns, "gender")


def category_activity(txns: DataFrame) -> DataFrame:
    """Number of transactions and mean amount per merchant category."""
    return _count_and_mean(txns, "category")


def job_amounts(txns: DataFrame) -> DataFrame:
    """Number of transactions and mean amount per card-holder occupation."""
    return _count_and_mean(txns, "job")


def job_deviation(txns: DataFrame) -> DataFrame:
    """Each occupation's mean amount and its distance from the overall mean.

    The overall mean is a scalar subquery: Spark evaluates it once and the
    result enters the per-job projection as a literal.
    """
    unique = _unique(txns, "job", "amt")
    overall = unique.agg(F.avg("amt")).scalar()
    return (
        unique.groupBy("job")
        .agg(F.avg("amt").alias("avg_amt"))
        .select(
            "job",
            "avg_amt",
            overall.alias("overall_avg"),
            (F.col("avg_amt") - overall).alias("deviation"),
        )
    )


def _ranked_counts(txns: DataFrame, gender: str, key: str, most_first: bool) -> DataFrame:
    counts = (
        _unique(txns, "gender", key)
        .where(F.col("gender") == F.lit(gender))
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    n = F.col("n").desc() if most_first else F.col("n").asc()
    return counts.orderBy(n, F.col(key).asc_nulls_first())


def busiest_cities(txns: DataFrame, gender: str = "F") -> DataFrame:
    """Transactions per home-city name for one gender, most first.

    Same-named cities of different states merge into one row.
    """
    return _ranked_counts(txns, gender, "city", most_first=True)


def quietest_states(txns: DataFrame, gender: str = "M") -> DataFrame:
    """Transactions per state for one gender, fewest first."""
    return _ranked_counts(txns, gender, "state", most_first=False)


def amount_summary(txns: DataFrame) -> DataFrame:
    """Whole-table count, minimum, mean and maximum of non-null amounts."""
    return _unique(txns, "amt").agg(
        F.count("amt").alias("n"),
        F.min("amt").alias("min_amt"),
        F.avg("amt").alias("mean_amt"),
        F.max("amt").alias("max_amt"),
    )


def card_monthly_spend(txns: DataFrame) -> DataFrame:
    """Transactions, total spend and frauds per card and calendar month.

    Partial aggregation before the shuffle keeps a card holding a large share
    of all rows to one row per map task and month.
    """
    return (
        _unique(txns, "cc_num", TS, "amt", "is_fraud")
        .groupBy("cc_num", month_start(TS).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("amt").alias("total_amt"),
            F.count_if(F.col("is_fraud") == 1).alias("n_fraud"),
        )
    )


def fraud_rate_by_category(txns: DataFrame) -> DataFrame:
    """Share of fraudulent transactions and the fraudulent amount per category."""
    fraud = F.col("is_fraud") == 1
    return (
        _unique(txns, "category", "amt", "is_fraud")
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(fraud).alias("n_fraud"),
            F.coalesce(F.sum(F.when(fraud, F.col("amt"))), F.lit(0.0)).alias("fraud_amt"),
        )
        .select(
            "category", "n", "n_fraud", (F.col("n_fraud") / F.col("n")).alias("fraud_rate"),
            "fraud_amt",
        )
    )


def fraud_rate_by_state_year(txns: DataFrame) -> DataFrame:
    """Share of fraudulent transactions per state and calendar year."""
    return (
        _unique(txns, "state", TS, "is_fraud")
        .groupBy("state", _year())
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("is_fraud") == 1).alias("n_fraud"))
        .withColumn("fraud_rate", F.col("n_fraud") / F.col("n"))
    )


def amount_quantiles_by_category(txns: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of amount per category, each the amount
    at that rank, and the number of amounts."""
    amounts = _unique(txns, "category", "amt")
    return grouped_percentiles(amounts, ["category"], "amt", [0.5, 0.9, 0.99]).select(
        "category", "n",
        F.col("q")[0].alias("q50"), F.col("q")[1].alias("q90"), F.col("q")[2].alias("q99"),
    )


def approx_distinct_cards_by_state(txns: DataFrame, lg_k: int = 16, fan_in: int = 64) -> DataFrame:
    """Estimated distinct cards per state, with the exact number of transactions.

    Cards are counted with mergeable HLL sketches (relative error about 0.4%
    at ``lg_k`` 16, exact while a sketch is still a short list of coupons, as
    for small states). Sketches are merged in two levels: first per state
    and slice of map tasks, then per state, so no state funnels every map
    task's sketch into one task. Copies carry the same card, so only ``n``
    needs the distinct transaction ids.
    """
    sliced = (
        _unique(txns, "state", "cc_num")
        .groupBy("state", F.pmod(F.spark_partition_id(), F.lit(fan_in)).alias("_slice"))
        .agg(F.count(F.lit(1)).alias("_n"), F.hll_sketch_agg("cc_num", lg_k).alias("_sketch"))
    )
    return sliced.groupBy("state").agg(
        F.sum("_n").alias("n"),
        F.hll_sketch_estimate(F.hll_union_agg("_sketch")).alias("cards_approx"),
    )


def category_month_trend(txns: DataFrame) -> DataFrame:
    """Transactions, spend, frauds and fraud rate per category and calendar
    month (first day of the month), for seasonal comparison."""
    fraud = F.col("is_fraud") == 1
    return (
        _unique(txns, "category", TS, "amt", "is_fraud")
        .groupBy("category", month_start(TS).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("amt").alias("total_amt"),
            F.count_if(fraud).alias("n_fraud"),
        )
        .withColumn("fraud_rate", F.col("n_fraud") / F.col("n"))
    )


def fraud_by_age_band(txns: DataFrame, width: int = 10) -> DataFrame:
    """Transactions, frauds, fraud rate and mean amount per band of holder age.

    Age is the difference of calendar years (as for under-age transactions);
    ``band_start`` is the age rounded down to a multiple of ``width``, null
    for holders without a birth date.
    """
    age = F.year(TS) - F.year("dob")
    return (
        _unique(txns, TS, "dob", "amt", "is_fraud")
        .groupBy((F.floor(age / width) * width).cast("int").alias("band_start"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("is_fraud") == 1).alias("n_fraud"),
            F.avg("amt").alias("avg_amt"),
        )
        .select(
            "band_start", "n", "n_fraud", (F.col("n_fraud") / F.col("n")).alias("fraud_rate"),
            "avg_amt",
        )
    )


def fraud_rate_by_hour(txns: DataFrame) -> DataFrame:
    """Transactions, frauds, fraud rate and mean amount per hour of the day."""
    return (
        _unique(txns, TS, "amt", "is_fraud")
        .groupBy(F.hour(TS).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("is_fraud") == 1).alias("n_fraud"),
            F.avg("amt").alias("avg_amt"),
        )
        .select("hour", "n", "n_fraud", (F.col("n_fraud") / F.col("n")).alias("fraud_rate"), "avg_amt")
    )


def merchant_distance_by_category(txns: DataFrame) -> DataFrame:
    """Great-circle km from the holder's home to the merchant, per category and
    fraud flag: transactions with both positions, mean and largest distance."""
    km = haversine_km(F.col("lat"), F.col("long"), F.col("merch_lat"), F.col("merch_long"))
    return (
        _unique(txns, "category", "is_fraud", "lat", "long", "merch_lat", "merch_long")
        .select("category", "is_fraud", km.alias("km"))
        .where(F.col("km").isNotNull())
        .groupBy("category", "is_fraud")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("km").alias("avg_km"), F.max("km").alias("max_km"))
    )


# --------------------------------------------------------------------------
# Age of card holders
# --------------------------------------------------------------------------


def under_age_transactions(txns: DataFrame, limit: int = 21) -> DataFrame:
    """Transactions by holders younger than ``limit``.

    Age is the difference of calendar years, so a holder whose birthday is
    still ahead in that year counts a year older.
    """
    return (
        _unique(txns, TS, "dob")
        .where(F.col("dob").isNotNull())
        .select(
            "txn_id",
            F.year(TS).alias("txn_year"),
            F.year("dob").alias("birth_year"),
        )
        .withColumn("age", F.col("txn_year") - F.col("birth_year"))
        .where(F.col("age") < limit)
    )


def under_age_profile(txns: DataFrame, limit: int = 21) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of each column
    of the under-age transactions."""
    return profile(under_age_transactions(txns, limit), ["txn_year", "birth_year", "age"])


def under_age_count(txns: DataFrame, limit: int = 21) -> DataFrame:
    """Number of under-age transactions and of distinct cards among them."""
    rows = (
        _unique(txns, TS, "dob", "cc_num")
        .where(F.col("dob").isNotNull() & ((F.year(TS) - F.year("dob")) < limit))
    )
    return rows.agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("cc_num").alias("cards")
    )


# --------------------------------------------------------------------------
# Time spans and extremes
# --------------------------------------------------------------------------


def _span(grouped_rows: DataFrame | GroupedData, n: Column | None = None) -> DataFrame:
    aggs = [F.min(TS).alias("first_ts"), F.max(TS).alias("last_ts")]
    if n is not None:
        aggs.insert(0, n.alias("n"))
    return grouped_rows.agg(*aggs).withColumn(
        "months", months_between(F.col("last_ts"), F.col("first_ts"))
    )


def activity_span(txns: DataFrame) -> DataFrame:
    """Months between the earliest and the latest transaction."""
    return _span(txns.select(TS))


def state_activity_span(txns: DataFrame) -> DataFrame:
    """Per state: distinct transactions, first and last time, months between."""
    return _span(_unique(txns, "state", TS).groupBy("state"), F.count(F.lit(1)))


def card_activity_span(txns: DataFrame) -> DataFrame:
    """Per card: distinct transactions, first and last time, months between."""
    return _span(_unique(txns, "cc_num", TS).groupBy("cc_num"), F.count(F.lit(1)))


def first_last_transaction(txns: DataFrame) -> DataFrame:
    """The earliest and the latest transaction, by time then txn_id.

    One pass: the minimum and maximum of (time, txn_id, card, amount) in a
    single global aggregation, then one row for each end.
    """
    row = F.struct(F.col(TS).alias("ts"), "txn_id", "cc_num", "amt")
    ends = txns.agg(F.min(row).alias("first"), F.max(row).alias("last"))
    pair = F.array(
        F.struct(F.lit("first").alias("position"), F.col("first").alias("r")),
        F.struct(F.lit("last").alias("position"), F.col("last").alias("r")),
    )
    return ends.select(F.inline(pair)).select(
        "position", "r.txn_id", "r.ts", "r.cc_num", "r.amt"
    )


# --------------------------------------------------------------------------
# Ranking and sequences
# --------------------------------------------------------------------------


def _top_amounts(txns: DataFrame, n: int) -> DataFrame:
    # (amt, txn_id) is unique per transaction, so copies tie and never take a
    # second rank; no deduplication of the whole table is needed.
    order = [F.col("amt").desc(), F.col("txn_id").asc()]
    rows = txns.where(F.col("amt").isNotNull()).select("category", "txn_id", "amt")
    return top_n_per_group(rows, ["category"], order, n, copies=True).select(
        "category", "rank", "txn_id", "amt"
    )


def top_amounts_per_category(txns: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` largest transactions of each category, ties to smaller txn_id."""
    return _top_amounts(txns, n)


def top_fraud_per_category(txns: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` largest fraudulent transactions of each category."""
    return _top_amounts(txns.where(F.col("is_fraud") == 1), n)


def card_trend(txns: DataFrame, bucket_minutes: int = 60) -> DataFrame:
    """Per card: consecutive amount pairs that rose and fell, and the trend.

    Rows are ordered by time then txn_id; late rows take their place by time.
    """
    return pair_trend(txns, "cc_num", TS, "txn_id", "amt", bucket_minutes)


def card_velocity(txns: DataFrame) -> DataFrame:
    """Each transaction with its card's transactions and spend in the hour and
    in the 24 hours up to it (itself and same-instant transactions included),
    the velocity measures of card-fraud screening."""
    rows = _unique(txns, "cc_num", TS, "amt").withColumn("_us", epoch_micros(F.col(TS)))
    hour = trailing_totals(rows, "cc_num", "_us", "amt", 3_600 * 1_000_000, "n_1h", "amt_1h")
    day = trailing_totals(hour, "cc_num", "_us", "amt", 86_400 * 1_000_000, "n_24h", "amt_24h")
    return day.select("txn_id", "cc_num", TS, "n_1h", "amt_1h", "n_24h", "amt_24h")


# --------------------------------------------------------------------------
# Casts
# --------------------------------------------------------------------------


def cast_columns(txns: DataFrame) -> DataFrame:
    """Amount truncated toward zero, and identifiers and populations as text."""
    return _unique(txns, "amt", "city_pop").select(
        "txn_id",
        F.col("amt").try_cast("int").alias("amt_int"),
        F.col("txn_id").cast("string").alias("txn_id_text"),
        F.col("city_pop").cast("string").alias("city_pop_text"),
    )


# --------------------------------------------------------------------------
# Stored-table entry points
# --------------------------------------------------------------------------


def _txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "card_txns")


def state_year_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return state_year_stats(_txns(spark, tables_dir))


def gender_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gender_stats(_txns(spark, tables_dir))


def gender_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gender_activity(_txns(spark, tables_dir))


def category_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_activity(_txns(spark, tables_dir))


def busiest_cities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return busiest_cities(_txns(spark, tables_dir))


def quietest_states_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quietest_states(_txns(spark, tables_dir))


def amount_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return amount_summary(_txns(spark, tables_dir))


def job_amounts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return job_amounts(_txns(spark, tables_dir))


def job_deviation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return job_deviation(_txns(spark, tables_dir))


def under_age_transactions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return under_age_transactions(_txns(spark, tables_dir))


def under_age_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return under_age_profile(_txns(spark, tables_dir))


def under_age_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return under_age_count(_txns(spark, tables_dir))


def card_monthly_spend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return card_monthly_spend(_txns(spark, tables_dir))


def cast_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cast_columns(_txns(spark, tables_dir))


def amount_quantiles_by_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return amount_quantiles_by_category(_txns(spark, tables_dir))


def approx_distinct_cards_by_state_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_cards_by_state(_txns(spark, tables_dir))


def activity_span_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity_span(_txns(spark, tables_dir))


def state_activity_span_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return state_activity_span(_txns(spark, tables_dir))


def card_activity_span_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return card_activity_span(_txns(spark, tables_dir))


def first_last_transaction_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return first_last_transaction(_txns(spark, tables_dir))


def top_amounts_per_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_amounts_per_category(_txns(spark, tables_dir))


def top_fraud_per_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_fraud_per_category(_txns(spark, tables_dir))


def card_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return card_trend(_txns(spark, tables_dir))


def fraud_rate_by_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fraud_rate_by_category(_txns(spark, tables_dir))


def fraud_rate_by_state_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fraud_rate_by_state_year(_txns(spark, tables_dir))


def card_velocity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return card_velocity(_txns(spark, tables_dir))


def category_month_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_month_trend(_txns(spark, tables_dir))


def fraud_by_age_band_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fraud_by_age_band(_txns(spark, tables_dir))


def fraud_rate_by_hour_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fraud_rate_by_hour(_txns(spark, tables_dir))


def merchant_distance_by_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merchant_distance_by_category(_txns(spark, tables_dir))


# --------------------------------------------------------------------------
# Answer SQL (DuckDB dialect) stating what each exact query returns, over
# the stored tables registered as views under their own names.
# --------------------------------------------------------------------------

_UNIQUE_TXNS = "WITH t AS (SELECT DISTINCT * FROM card_txns) "

_MONTHS_SQL = """CASE WHEN day(l) = day(f) OR (day(l) = day(last_day(l)) AND day(f) = day(last_day(f)))
  THEN CAST(12 * (year(l) - year(f)) + month(l) - month(f) AS DOUBLE)
  ELSE round(12 * (year(l) - year(f)) + month(l) - month(f)
    + ((day(l) - day(f)) * 86400 + hour(l) * 3600 + minute(l) * 60 + second(l)
       - hour(f) * 3600 - minute(f) * 60 - second(f)) / 2678400.0, 8) END"""

STATE_YEAR_STATS_SQL = _UNIQUE_TXNS + """
SELECT state, CAST(year(trans_date_trans_time) AS INTEGER) AS year,
       avg(amt) AS avg_amt, min(amt) AS min_amt, max(amt) AS max_amt
FROM t GROUP BY ALL"""

GENDER_STATS_SQL = _UNIQUE_TXNS + """
SELECT gender, avg(city_pop) AS avg_city_pop, min(city_pop) AS min_city_pop,
       max(city_pop) AS max_city_pop, avg(amt) AS avg_amt, min(amt) AS min_amt,
       max(amt) AS max_amt
FROM t GROUP BY gender"""

GENDER_ACTIVITY_SQL = _UNIQUE_TXNS + """
SELECT gender, count(*) AS n, avg(amt) AS avg_amt FROM t GROUP BY gender"""

CATEGORY_ACTIVITY_SQL = _UNIQUE_TXNS + """
SELECT category, count(*) AS n, avg(amt) AS avg_amt FROM t GROUP BY category"""

JOB_AMOUNTS_SQL = _UNIQUE_TXNS + """
SELECT job, count(*) AS n, avg(amt) AS avg_amt FROM t GROUP BY job"""

JOB_DEVIATION_SQL = _UNIQUE_TXNS + """
SELECT job, avg(amt) AS avg_amt, (SELECT avg(amt) FROM t) AS overall_avg,
       avg(amt) - (SELECT avg(amt) FROM t) AS deviation
FROM t GROUP BY job"""

BUSIEST_CITIES_SQL = _UNIQUE_TXNS + """
SELECT city, count(*) AS n FROM t WHERE gender = 'F' GROUP BY city
ORDER BY n DESC, city"""

QUIETEST_STATES_SQL = _UNIQUE_TXNS + """
SELECT state, count(*) AS n FROM t WHERE gender = 'M' GROUP BY state
ORDER BY n, state"""

AMOUNT_SUMMARY_SQL = _UNIQUE_TXNS + """
SELECT count(amt) AS n, min(amt) AS min_amt, avg(amt) AS mean_amt, max(amt) AS max_amt
FROM t"""

CARD_MONTHLY_SPEND_SQL = _UNIQUE_TXNS + """
SELECT cc_num, CAST(date_trunc('month', trans_date_trans_time) AS DATE) AS month,
       count(*) AS n, sum(amt) AS total_amt, CAST(count_if(is_fraud = 1) AS BIGINT) AS n_fraud
FROM t GROUP BY ALL"""

FRAUD_RATE_BY_CATEGORY_SQL = _UNIQUE_TXNS + """
SELECT category, count(*) AS n, CAST(count_if(is_fraud = 1) AS BIGINT) AS n_fraud,
       count_if(is_fraud = 1) / count(*) AS fraud_rate,
       coalesce(sum(amt) FILTER (WHERE is_fraud = 1), 0.0) AS fraud_amt
FROM t GROUP BY category"""

FRAUD_RATE_BY_STATE_YEAR_SQL = _UNIQUE_TXNS + """
SELECT state, CAST(year(trans_date_trans_time) AS INTEGER) AS year, count(*) AS n,
       CAST(count_if(is_fraud = 1) AS BIGINT) AS n_fraud, count_if(is_fraud = 1) / count(*) AS fraud_rate
FROM t GROUP BY ALL"""

UNDER_AGE_TRANSACTIONS_SQL = _UNIQUE_TXNS + """
SELECT txn_id, CAST(year(trans_date_trans_time) AS INTEGER) AS txn_year,
       CAST(year(dob) AS INTEGER) AS birth_year,
       CAST(year(trans_date_trans_time) - year(dob) AS INTEGER) AS age
FROM t WHERE dob IS NOT NULL AND year(trans_date_trans_time) - year(dob) < 21"""

UNDER_AGE_COUNT_SQL = _UNIQUE_TXNS + """
SELECT count(*) AS n, count(DISTINCT cc_num) AS cards
FROM t WHERE dob IS NOT NULL AND year(trans_date_trans_time) - year(dob) < 21"""

ACTIVITY_SPAN_SQL = """
SELECT f AS first_ts, l AS last_ts, """ + _MONTHS_SQL + """ AS months
FROM (SELECT min(trans_date_trans_time) AS f, max(trans_date_trans_time) AS l FROM card_txns)"""

STATE_ACTIVITY_SPAN_SQL = _UNIQUE_TXNS + """
SELECT state, n, f AS first_ts, l AS last_ts, """ + _MONTHS_SQL + """ AS months
FROM (SELECT state, count(*) AS n, min(trans_date_trans_time) AS f,
             max(trans_date_trans_time) AS l FROM t GROUP BY state)"""

CARD_ACTIVITY_SPAN_SQL = _UNIQUE_TXNS + """
SELECT cc_num, n, f AS first_ts, l AS last_ts, """ + _MONTHS_SQL + """ AS months
FROM (SELECT cc_num, count(*) AS n, min(trans_date_trans_time) AS f,
             max(trans_date_trans_time) AS l FROM t GROUP BY cc_num)"""

FIRST_LAST_TRANSACTION_SQL = """
(SELECT 'first' AS position, txn_id, trans_date_trans_time AS ts, cc_num, amt
 FROM card_txns ORDER BY trans_date_trans_time, txn_id LIMIT 1)
UNION ALL
(SELECT 'last' AS position, txn_id, trans_date_trans_time AS ts, cc_num, amt
 FROM card_txns ORDER BY trans_date_trans_time DESC, txn_id DESC LIMIT 1)"""

_TOP_AMOUNTS = """
SELECT category, CAST(rank AS INTEGER) AS rank, txn_id, amt FROM (
  SELECT category, txn_id, amt,
         row_number() OVER (PARTITION BY category ORDER BY amt DESC, txn_id) AS rank
  FROM t WHERE amt IS NOT NULL {extra}) WHERE rank <= 3"""

TOP_AMOUNTS_PER_CATEGORY_SQL = _UNIQUE_TXNS + _TOP_AMOUNTS.format(extra="")

TOP_FRAUD_PER_CATEGORY_SQL = _UNIQUE_TXNS + _TOP_AMOUNTS.format(extra="AND is_fraud = 1")

CARD_TREND_SQL = """
WITH t AS (SELECT DISTINCT txn_id, cc_num, trans_date_trans_time, amt
           FROM card_txns WHERE amt IS NOT NULL),
p AS (SELECT cc_num, amt,
             lag(amt) OVER (PARTITION BY cc_num ORDER BY trans_date_trans_time, txn_id) AS prev
      FROM t)
SELECT cc_num, CAST(count_if(amt > prev) AS BIGINT) AS rising,
       CAST(count_if(amt < prev) AS BIGINT) AS falling,
       CASE WHEN count_if(amt > prev) > count_if(amt < prev) THEN 'rising'
            WHEN count_if(amt > prev) < count_if(amt < prev) THEN 'falling'
            ELSE 'equal' END AS trend
FROM p GROUP BY cc_num"""

CAST_COLUMNS_SQL = _UNIQUE_TXNS + """
SELECT txn_id, CAST(trunc(amt) AS INTEGER) AS amt_int, CAST(txn_id AS VARCHAR) AS txn_id_text,
       CAST(city_pop AS VARCHAR) AS city_pop_text
FROM t"""

FRAUD_RATE_BY_HOUR_SQL = _UNIQUE_TXNS + """
SELECT CAST(hour(trans_date_trans_time) AS INTEGER) AS hour, count(*) AS n,
       CAST(count_if(is_fraud = 1) AS BIGINT) AS n_fraud, count_if(is_fraud = 1) / count(*) AS fraud_rate,
       avg(amt) AS avg_amt
FROM t GROUP BY 1"""

MERCHANT_DISTANCE_BY_CATEGORY_SQL = _UNIQUE_TXNS + """
, d AS (SELECT category, is_fraud,
              2 * 6371.0 * asin(sqrt(least(1.0,
                pow(sin(radians(merch_lat - lat) / 2), 2)
                + cos(radians(lat)) * cos(radians(merch_lat))
                  * pow(sin(radians(merch_long - long) / 2), 2)))) AS km
       FROM t)
SELECT category, is_fraud, count(*) AS n, avg(km) AS avg_km, max(km) AS max_km
FROM d WHERE km IS NOT NULL GROUP BY ALL"""

CARD_VELOCITY_SQL = """
WITH t AS (SELECT DISTINCT txn_id, cc_num, trans_date_trans_time, amt FROM card_txns)
SELECT txn_id, cc_num, trans_date_trans_time,
       count(*) OVER h AS n_1h, sum(amt) OVER h AS amt_1h,
       count(*) OVER d AS n_24h, sum(amt) OVER d AS amt_24h
FROM t
WINDOW h AS (PARTITION BY cc_num ORDER BY trans_date_trans_time
             RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW),
       d AS (PARTITION BY cc_num ORDER BY trans_date_trans_time
             RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND CURRENT ROW)"""

CATEGORY_MONTH_TREND_SQL = _UNIQUE_TXNS + """
SELECT category, CAST(date_trunc('month', trans_date_trans_time) AS DATE) AS month,
       count(*) AS n, sum(amt) AS total_amt, CAST(count_if(is_fraud = 1) AS BIGINT) AS n_fraud,
       count_if(is_fraud = 1) / count(*) AS fraud_rate
FROM t GROUP BY ALL"""

FRAUD_BY_AGE_BAND_SQL = _UNIQUE_TXNS + """
SELECT CAST(floor((year(trans_date_trans_time) - year(dob)) / 10) * 10 AS INTEGER) AS band_start,
       count(*) AS n, CAST(count_if(is_fraud = 1) AS BIGINT) AS n_fraud,
       count_if(is_fraud = 1) / count(*) AS fraud_rate, avg(amt) AS avg_amt
FROM t GROUP BY 1"""

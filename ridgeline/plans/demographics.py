"""Cities joined to their state's race shares, populations and head counts.

A city matches a share row when ``state_name`` equals ``state`` exactly:
case-sensitive, untrimmed, nulls never matching. City populations are summed
per state before any join, so the joins see one row per state. The share
table is a small dimension and is broadcast once its size is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions.text import two_decimals
from ridgeline.operators.joins import broadcast_if_small
from ridgeline.sources.schemas import RACE_SHARES
from ridgeline.sources.storage import run_folder, write_tables
from ridgeline.sources.tables import read_table

SHARE_COLUMNS = [share for _, share in RACE_SHARES]
RACES = [race for race, _ in RACE_SHARES]


def _match(cities: DataFrame, shares: DataFrame):
    return cities["state_name"] == shares["state"]


def cities_with_shares(cities: DataFrame, shares: DataFrame) -> DataFrame:
    """Each city whose state has a share row, with that row's six shares."""
    s = broadcast_if_small(shares.select("state", *SHARE_COLUMNS))
    c = cities.select("city_id", "city", "state_id", "state_name", "population")
    return c.join(s, _match(c, s), "inner").select(
        "city_id", "city", "state_id", "state_name", "population", *SHARE_COLUMNS
    )


def unmatched_shares(shares: DataFrame, cities: DataFrame) -> DataFrame:
    """Share rows whose state name matches no city of the directory."""
    names = broadcast_if_small(cities.select("state_name").distinct())
    return shares.join(names, shares["state"] == names["state_name"], "left_anti")


def unmatched_cities(cities: DataFrame, shares: DataFrame) -> DataFrame:
    """Cities whose state has no row of race shares."""
    s = broadcast_if_small(shares.select("state"))
    return cities.join(s, cities["state_name"] == s["state"], "left_anti").select(
        "city_id", "city", "state_id", "state_name"
    )


def share_key_coverage(cities: DataFrame, shares: DataFrame) -> DataFrame:
    """Matched and total keys in both directions, as one row.

    Both sides are flagged by a semi-style left join on the distinct keys of
    the other side, tagged and unioned, and counted in one aggregation.
    """
    names = broadcast_if_small(cities.select("state_name").distinct())
    keys = broadcast_if_small(shares.select("state").distinct())
    share_side = shares.select("state").join(
        names, F.col("state") == names["state_name"], "left"
    ).select(
        F.lit("share").alias("side"),
        F.col("state").alias("key"),
        F.col("state_name").isNotNull().alias("matched"),
    )
    city_side = cities.select("state_name").join(
        keys, F.col("state_name") == keys["state"], "left"
    ).select(
        F.lit("city").alias("side"),
        F.col("state_name").alias("key"),
        F.col("state").isNotNull().alias("matched"),
    )
    both = share_side.unionByName(city_side)
    is_share, is_city = F.col("side") == "share", F.col("side") == "city"
    return both.agg(
        F.count_if(is_share).alias("share_rows"),
        F.count_if(is_share & F.col("matched")).alias("share_rows_matched"),
        F.count_if(is_city).alias("cities"),
        F.count_if(is_city & F.col("matched")).alias("cities_matched"),
        F.count_distinct(F.when(is_city, F.col("key"))).alias("states"),
        F.count_distinct(F.when(is_city & F.col("matched"), F.col("key"))).alias("states_matched"),
    )


def state_population(cities: DataFrame) -> DataFrame:
    """Sum of the listed cities' populations per state name (not a census)."""
    return cities.groupBy("state_name").agg(
        F.sum(F.col("population").cast("long")).alias("population")
    )


def _states_with_shares(cities: DataFrame, shares: DataFrame) -> DataFrame:
    pop = state_population(cities)
    s = broadcast_if_small(shares.select("state", *SHARE_COLUMNS))
    return pop.join(s, pop["state_name"] == s["state"], "inner")


def state_share_report(cities: DataFrame, shares: DataFrame) -> DataFrame:
    """State population beside each share as a two-decimal percentage text."""
    joined = _states_with_shares(cities, shares)
    return joined.select(
        "state_name",
        "population",
        *[two_decimals(F.col(share) * 100).alias(f"{race}_pct") for race, share in RACE_SHARES],
    )


def population_by_race(cities: DataFrame, shares: DataFrame) -> DataFrame:
    """Per state: population times each race share, unrounded.

    A null share or population gives a null head count, never the whole
    population; shares need not sum to one.
    """
    joined = _states_with_shares(cities, shares)
    return joined.select(
        "state_name",
        "population",
        *[(F.col("population") * F.col(share)).alias(race) for race, share in RACE_SHARES],
    )


def _long_form(by_race: DataFrame, ids: list[str]) -> DataFrame:
    return by_race.unpivot(ids, RACES, "race", "population")


def national_race_totals(cities: DataFrame, shares: DataFrame) -> DataFrame:
    """National head count per race, summed over states that have shares."""
    by_race = population_by_race(cities, shares)
    totals = by_race.agg(*[F.sum(r).alias(r) for r in RACES])
    return _long_form(totals, [])


def race_by_state_long(cities: DataFrame, shares: DataFrame) -> DataFrame:
    """State, race and head count: six rows per matched state."""
    return _long_form(population_by_race(cities, shares).drop("population"), ["state_name"])


def share_row_checks(shares: DataFrame) -> DataFrame:
    """Per share row: number of null shares, sum of the others, and whether
    the row is complete, within [0, 1] and sums to one within 0.01."""
    cols = [F.col(c) for c in SHARE_COLUMNS]
    n_null = sum(F.when(c.isNull(), 1).otherwise(0) for c in cols)
    total = sum(F.coalesce(c, F.lit(0.0)) for c in cols)
    in_range = F.lit(True)
    for c in cols:
        in_range = in_range & F.coalesce((c >= 0) & (c <= 1), F.lit(False))
    return shares.select(
        "state",
        n_null.cast("int").alias("n_null"),
        total.alias("share_sum"),
        ((n_null == 0) & in_range & (F.abs(total - 1) <= 0.01)).alias("ok"),
    )


def home_city_match(txns: DataFrame, cities: DataFrame) -> DataFrame:
    """Card holders' home cities checked against the directory.

    One row per home (state code, city name) of the transactions: distinct
    transactions, distinct cards, the largest ``city_pop`` stated, the number
    of directory cities with that exact name in that state (0 when none) and
    their summed population (null when none). Both sides are aggregated to
    one row per (state, city) before they meet, so the join is small whatever
    the size of the transactions.
    """
    homes = (
        txns.select("txn_id", "state", "city", "cc_num", "city_pop")
        .distinct()
        .groupBy("state", "city")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_distinct("cc_num").alias("cards"),
            F.max("city_pop").alias("city_pop"),
        )
    )
    listed = cities.groupBy(F.col("state_id").alias("state"), "city").agg(
        F.count(F.lit(1)).alias("dir_matches"),
        F.sum(F.col("population").cast("long")).alias("dir_population"),
    )
    return homes.join(broadcast_if_small(listed), ["state", "city"], "left").select(
        "state", "city", "n", "cards", "city_pop",
        F.coalesce(F.col("dir_matches"), F.lit(0)).alias("dir_matches"), "dir_population",
    )


def demographics_report(
    cities: DataFrame, shares: DataFrame, out_dir: str, mode: str = "errorifexists"
) -> DataFrame:
    """Write the chart and coverage tables under ``out_dir``; return the
    per-state head counts as written.

    Tables: state_population, population_by_race, national_race_totals,
    unmatched_shares and unmatched_cities.
    """
    outputs = {
        "state_population": state_population(cities),
        "population_by_race": population_by_race(cities, shares),
        "national_race_totals": national_race_totals(cities, shares),
        "unmatched_shares": unmatched_shares(shares, cities),
        "unmatched_cities": unmatched_cities(cities, shares),
    }
    paths = write_tables(outputs, out_dir, mode)
    return cities.sparkSession.read.parquet(paths["population_by_race"])


# --------------------------------------------------------------------------
# Stored-table entry points
# --------------------------------------------------------------------------


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return (
        read_table(spark, tables_dir, "city_directory"),
        read_table(spark, tables_dir, "state_race_shares"),
    )


def cities_with_shares_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cities_with_shares(*_inputs(spark, tables_dir))


def unmatched_shares_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    cities, shares = _inputs(spark, tables_dir)
    return unmatched_shares(shares, cities)


def unmatched_cities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unmatched_cities(*_inputs(spark, tables_dir))


def share_key_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return share_key_coverage(*_inputs(spark, tables_dir))


def state_population_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return state_population(read_table(spark, tables_dir, "city_directory"))


def state_share_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return state_share_report(*_inputs(spark, tables_dir))


def population_by_race_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return population_by_race(*_inputs(spark, tables_dir))


def national_race_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return national_race_totals(*_inputs(spark, tables_dir))


def race_by_state_long_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return race_by_state_long(*_inputs(spark, tables_dir))


def share_row_checks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return share_row_checks(read_table(spark, tables_dir, "state_race_shares"))


def home_city_match_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return home_city_match(
        read_table(spark, tables_dir, "card_txns"), read_table(spark, tables_dir, "city_directory")
    )


def demographics_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demographics_report(*_inputs(spark, tables_dir), run_folder(spark, "demographics_report"))


# --------------------------------------------------------------------------
# Answer SQL (DuckDB dialect): what each exact query returns
# --------------------------------------------------------------------------

_SHARES = ", ".join(SHARE_COLUMNS)

CITIES_WITH_SHARES_SQL = f"""
SELECT city_id, city, state_id, state_name, population, {_SHARES}
FROM city_directory JOIN state_race_shares ON state_name = state"""

UNMATCHED_SHARES_SQL = """
SELECT * FROM state_race_shares s
WHERE NOT EXISTS (SELECT 1 FROM city_directory c WHERE c.state_name = s.state)"""

UNMATCHED_CITIES_SQL = """
SELECT city_id, city, state_id, state_name FROM city_directory c
WHERE NOT EXISTS (SELECT 1 FROM state_race_shares s WHERE c.state_name = s.state)"""

SHARE_KEY_COVERAGE_SQL = """
SELECT (SELECT count(*) FROM state_race_shares) AS share_rows,
       (SELECT count(*) FROM state_race_shares
         WHERE state IN (SELECT state_name FROM city_directory)) AS share_rows_matched,
       (SELECT count(*) FROM city_directory) AS cities,
       (SELECT count(*) FROM city_directory
         WHERE state_name IN (SELECT state FROM state_race_shares)) AS cities_matched,
       (SELECT count(DISTINCT state_name) FROM city_directory) AS states,
       (SELECT count(DISTINCT state_name) FROM city_directory
         WHERE state_name IN (SELECT state FROM state_race_shares)) AS states_matched"""

STATE_POPULATION_SQL = """
SELECT state_name, CAST(sum(population) AS BIGINT) AS population
FROM city_directory GROUP BY state_name"""

_STATES_WITH_SHARES = """
WITH p AS (SELECT state_name, CAST(sum(population) AS BIGINT) AS population
           FROM city_directory GROUP BY state_name),
j AS (SELECT * FROM p JOIN state_race_shares ON state_name = state) """

STATE_SHARE_REPORT_SQL = _STATES_WITH_SHARES + "SELECT state_name, population, " + ", ".join(
    f"format('{{:,.2f}}', {share} * 100) AS {race}_pct" for race, share in RACE_SHARES
) + " FROM j"

POPULATION_BY_RACE_SQL = _STATES_WITH_SHARES + "SELECT state_name, population, " + ", ".join(
    f"population * {share} AS {race}" for race, share in RACE_SHARES
) + " FROM j"

NATIONAL_RACE_TOTALS_SQL = _STATES_WITH_SHARES + " UNION ALL ".join(
    f"SELECT '{race}' AS race, sum(population * {share}) AS population FROM j"
    for race, share in RACE_SHARES
)

RACE_BY_STATE_LONG_SQL = _STATES_WITH_SHARES + " UNION ALL ".join(
    f"SELECT state_name, '{race}' AS race, population * {share} AS population FROM j"
    for race, share in RACE_SHARES
)

SHARE_ROW_CHECKS_SQL = "SELECT state, CAST(" + " + ".join(
    f"({c} IS NULL)::INT" for c in SHARE_COLUMNS
) + " AS INTEGER) AS n_null, " + " + ".join(
    f"coalesce({c}, 0.0)" for c in SHARE_COLUMNS
) + " AS share_sum, (" + " AND ".join(
    f"coalesce({c} BETWEEN 0 AND 1, false)" for c in SHARE_COLUMNS
) + " AND abs(" + " + ".join(
    f"coalesce({c}, 0.0)" for c in SHARE_COLUMNS
) + " - 1) <= 0.01) AS ok FROM state_race_shares"

DEMOGRAPHICS_REPORT_SQL = POPULATION_BY_RACE_SQL

HOME_CITY_MATCH_SQL = """
WITH h AS (SELECT state, city, count(*) AS n, count(DISTINCT cc_num) AS cards,
                  max(city_pop) AS city_pop
           FROM (SELECT DISTINCT txn_id, state, city, cc_num, city_pop FROM card_txns)
           GROUP BY state, city),
d AS (SELECT state_id AS state, city, count(*) AS dir_matches,
             CAST(sum(population) AS BIGINT) AS dir_population
      FROM city_directory GROUP BY state_id, city)
SELECT h.state, h.city, n, cards, city_pop, coalesce(dir_matches, 0) AS dir_matches, dir_population
FROM h LEFT JOIN d ON h.state = d.state AND h.city = d.city"""

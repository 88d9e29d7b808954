"""Demographic joins, coverage and allocation against answer SQL."""

from __future__ import annotations

import pytest

from ridgeline.plans import demographics as dm
from ridgeline.sources.schemas import CITY_DIRECTORY, STATE_RACE_SHARES
from ridgeline.sources.tables import read_table
from tests.conftest import assert_same_rows, data_dir, duck_for, duck_rows, spark_rows

CASES = [
    ("cities_with_shares", lambda c, s: dm.cities_with_shares(c, s), dm.CITIES_WITH_SHARES_SQL),
    ("unmatched_shares", lambda c, s: dm.unmatched_shares(s, c), dm.UNMATCHED_SHARES_SQL),
    ("unmatched_cities", lambda c, s: dm.unmatched_cities(c, s), dm.UNMATCHED_CITIES_SQL),
    ("share_key_coverage", lambda c, s: dm.share_key_coverage(c, s), dm.SHARE_KEY_COVERAGE_SQL),
    ("state_population", lambda c, s: dm.state_population(c), dm.STATE_POPULATION_SQL),
    ("state_share_report", lambda c, s: dm.state_share_report(c, s), dm.STATE_SHARE_REPORT_SQL),
    ("population_by_race", lambda c, s: dm.population_by_race(c, s), dm.POPULATION_BY_RACE_SQL),
    ("national_race_totals", lambda c, s: dm.national_race_totals(c, s), dm.NATIONAL_RACE_TOTALS_SQL),
    ("race_by_state_long", lambda c, s: dm.race_by_state_long(c, s), dm.RACE_BY_STATE_LONG_SQL),
    ("share_row_checks", lambda c, s: dm.share_row_checks(s), dm.SHARE_ROW_CHECKS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_answer_sql(spark, folder, name, query, sql):
    d = data_dir(folder)
    cities = read_table(spark, d, "city_directory")
    shares = read_table(spark, d, "state_race_shares")
    assert_same_rows(spark_rows(query(cities, shares)), duck_rows(duck_for(d), sql))


def _tables(spark):
    # made-up cities and shares for the test
    cities = spark.createDataFrame(
        [
            (1, "Springfield", "AA", "Alpha", 100),
            (2, "Springfield", "BB", "Beta", 50),
            (3, "Shelby", "BB", "Beta", None),
            (4, "Lone", "CC", None, 7),
            (5, "Upper", "DD", "delta", 9),
        ],
        "city_id bigint, city string, state_id string, state_name string, population int",
    )
    full = [(r[0], r[1], None, r[2], r[3], None, 0.0, 0.0, r[4], None, None, None) for r in cities.collect()]
    cities = spark.createDataFrame(full, CITY_DIRECTORY)
    shares = spark.createDataFrame(
        [
            ("Alpha", 0.5, 0.25, 0.125, 0.0625, None, 0.0625),
            ("Beta", 0.5, 0.5, 0.0, 0.0, 0.0, 0.03),
            ("DELTA", 1.0, 0.0, 0.0, 0.0, 0.0, 0.0),
            ("Gamma", 1.0, 0.0, 0.0, 0.0, 0.0, 0.0),
        ],
        STATE_RACE_SHARES,
    )
    return cities, shares


def test_null_share_gives_null_count_not_whole_population(spark):
    cities, shares = _tables(spark)
    got = {r.state_name: r for r in dm.population_by_race(cities, shares).collect()}
    assert set(got) == {"Alpha", "Beta"}
    assert got["Alpha"].hawaiian is None and got["Alpha"].white == 50.0
    assert got["Beta"].population == 50 and got["Beta"].black == 25.0
    totals = dict((r.race, r.population) for r in dm.national_race_totals(cities, shares).collect())
    assert totals["hawaiian"] == 0.0 and totals["white"] == 75.0 and len(totals) == 6


def test_coverage_and_anti_joins_partition_the_inputs(spark):
    cities, shares = _tables(spark)
    (cov,) = dm.share_key_coverage(cities, shares).collect()
    assert (cov.share_rows, cov.share_rows_matched) == (4, 2)
    assert (cov.cities, cov.cities_matched, cov.states, cov.states_matched) == (5, 3, 3, 2)
    matched = {r.city_id for r in dm.cities_with_shares(cities, shares).collect()}
    unmatched = {r.city_id for r in dm.unmatched_cities(cities, shares).collect()}
    assert matched | unmatched == {1, 2, 3, 4, 5} and not matched & unmatched
    assert {r.state for r in dm.unmatched_shares(shares, cities).collect()} == {"DELTA", "Gamma"}


def test_percent_text_rounds_half_even(spark):
    cities, shares = _tables(spark)
    got = {r.state_name: r for r in dm.state_share_report(cities, shares).collect()}
    assert got["Alpha"].indian_pct == "12.50" and got["Alpha"].hawaiian_pct is None
    assert got["Beta"].white_pct == "50.00"


def test_share_row_checks(spark):
    _, shares = _tables(spark)
    got = {r.state: (r.n_null, r.ok) for r in dm.share_row_checks(shares).collect()}
    assert got == {"Alpha": (1, False), "Beta": (0, False), "DELTA": (0, True), "Gamma": (0, True)}


def test_report_writes_its_tables(spark, scratch_dir):
    cities, shares = _tables(spark)
    out = f"{scratch_dir}/report"
    rows = dm.demographics_report(cities, shares, out).collect()
    assert {r.state_name for r in rows} == {"Alpha", "Beta"}
    assert spark.read.parquet(f"{out}/unmatched_cities").count() == 2
    assert spark.read.parquet(f"{out}/national_race_totals").count() == 6


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_home_city_match(spark, folder):
    d = data_dir(folder)
    got = dm.home_city_match(read_table(spark, d, "card_txns"), read_table(spark, d, "city_directory"))
    assert_same_rows(spark_rows(got), duck_rows(duck_for(d), dm.HOME_CITY_MATCH_SQL))

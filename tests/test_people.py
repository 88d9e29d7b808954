"""Person records: round trips, partition pruning, names and birth months."""

from __future__ import annotations

import pytest

from ridgeline.plans import people as pp
from ridgeline.sources.schemas import PEOPLE
from ridgeline.sources.tables import read_table
from tests.conftest import assert_same_rows, data_dir, duck_for, duck_rows, spark_rows

CASES = [
    (pp.name_lengths, pp.NAME_LENGTHS_SQL),
    (pp.mean_name_length, pp.MEAN_NAME_LENGTH_SQL),
    (pp.births_per_month, pp.BIRTHS_PER_MONTH_SQL),
    (pp.peak_birth_month, pp.PEAK_BIRTH_MONTH_SQL),
    (pp.sorted_birth_dates, pp.SORTED_BIRTH_DATES_SQL),
    (pp.curate_people, pp.PEOPLE_INGEST_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_answer_sql(spark, folder, query, sql):
    d = data_dir(folder)
    assert_same_rows(spark_rows(query(read_table(spark, d, "people"))), duck_rows(duck_for(d), sql))


def test_name_length_order(spark):
    d = data_dir("odd")
    got = spark_rows(pp.name_lengths(read_table(spark, d, "people")))
    assert got == duck_rows(duck_for(d), pp.NAME_LENGTHS_SQL)


def _odd_people(spark):
    # made-up person records for the test, with the awkward values files must keep
    rows = [
        (1, "  Zoë  Ångström ", "1 Main St\nApt 2", "1990-02-28", "007-123", "Łódź"),
        (2, "Al \"Bo\" Cy", "x, y", "1990-02-30", "0012", "A/B"),
        (3, "", "", "", "", ""),
        (4, None, "addr", None, "1", None),
        (5, "Dup", "a\r\nb", "01.02.1990", "+1 (2) 3", "007"),
        (6, "Dup", "a\r\nb", "01.02.1990", "+1 (2) 3", "007"),
        (7, "Comma, Name", "\"quoted\"", "2000-01-01", " 9 ", "Łódź"),
    ]
    return spark.createDataFrame(rows, PEOPLE)


def test_json_roundtrip_is_lossless(spark, scratch_dir):
    df = _odd_people(spark)
    back = pp.people_json_roundtrip(df, f"{scratch_dir}/json")
    assert sorted(spark_rows(back), key=lambda r: r[0]) == sorted(spark_rows(df), key=lambda r: r[0])
    lines = spark.read.text(f"{scratch_dir}/json").count()
    assert lines == df.count()


def test_csv_roundtrip_is_lossless_but_for_empty_city(spark, scratch_dir):
    df = _odd_people(spark)
    back = pp.people_csv_roundtrip(df, f"{scratch_dir}/csv")
    expected = [r[:5] + ((r[5] or None),) for r in spark_rows(df)]
    assert sorted(spark_rows(back), key=lambda r: r[0]) == sorted(expected, key=lambda r: r[0])


def test_csv_export_refuses_an_existing_target_unless_told(spark, scratch_dir):
    df = _odd_people(spark)
    path = f"{scratch_dir}/csv"
    pp.export_by_city(df, path)
    with pytest.raises(Exception):
        pp.export_by_city(df, path)
    pp.export_by_city(df, path, mode="overwrite")
    assert pp.read_city_export(spark, path).count() == df.count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_roundtrips_match(spark, scratch_dir, folder):
    d = data_dir(folder)
    people = read_table(spark, d, "people")
    con = duck_for(d)
    back = pp.people_json_roundtrip(people, f"{scratch_dir}/json")
    assert sorted(spark_rows(back), key=str) == sorted(duck_rows(con, pp.PEOPLE_ROUNDTRIP_SQL), key=str)
    back = pp.people_csv_roundtrip(people, f"{scratch_dir}/csv")
    assert sorted(spark_rows(back), key=str) == sorted(duck_rows(con, pp.PEOPLE_CSV_ROUNDTRIP_SQL), key=str)


def test_lookup_reads_only_the_chosen_partition(spark, scratch_dir):
    d = data_dir("odd")
    people = read_table(spark, d, "people")
    got = pp.partitioned_lookup(people, f"{scratch_dir}/by_city")
    assert_same_rows(spark_rows(got), duck_rows(duck_for(d), pp.PARTITIONED_LOOKUP_SQL))
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(city" in plan
    slash = pp.partitioned_lookup(_odd_people(spark), f"{scratch_dir}/odd", city="A/B")
    assert [r.record_id for r in slash.collect()] == [2]


def test_sorted_birth_dates_put_invalid_last(spark):
    got = spark_rows(pp.sorted_birth_dates(_odd_people(spark), city="Łódź"))
    assert got == [(1, 1, "1990-02-28"), (2, 7, "2000-01-01")]
    got = spark_rows(pp.sorted_birth_dates(_odd_people(spark), city="007"))
    assert got == [(1, 5, "01.02.1990"), (2, 6, "01.02.1990")]


def test_ingest_writes_curated_and_quarantine(spark, scratch_dir):
    out = f"{scratch_dir}/ingest"
    curated = pp.people_ingest(_odd_people(spark), out)
    rows = {r.record_id: r for r in curated.collect()}
    assert rows[1].name == "Zoë  Ångström" and rows[1].birth_date_ok
    assert not rows[2].birth_date_ok and rows[2].birth_date is None
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert sorted(r.record_id for r in quarantine.collect()) == [2, 3, 4, 5, 6]
    assert spark.read.parquet(f"{out}/curated").count() == 7

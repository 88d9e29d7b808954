"""Person records: file round trips, partitioned lookups, names and births.

A birth date is valid only as exact ``yyyy-MM-dd`` text naming a real date;
other layouts, impossible dates, empty strings and nulls are invalid and
never raise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions.calendar import iso_date
from ridgeline.operators.ranking import extreme_row, positions
from ridgeline.sources.files import read_csv, read_json, write_csv, write_json
from ridgeline.sources.schemas import PEOPLE
from ridgeline.sources.storage import run_folder, write_table
from ridgeline.sources.tables import read_table

PEOPLE_FIELDS = ["record_id", "name", "address", "birth_date", "phone", "city"]


def people_json_roundtrip(people: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write people as JSON, one object per record, and read them back."""
    write_json(people.select(*PEOPLE_FIELDS), path, mode=mode)
    return read_json(people.sparkSession, path, PEOPLE)


def export_by_city(people: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Headerless CSV in one folder per city; the city lives only in the folder name."""
    write_csv(
        people.select(*PEOPLE_FIELDS),
        path,
        header=False,
        partition_by=["city"],
        spread=["record_id"],
        mode=mode,
    )


def read_city_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export of :func:`export_by_city`, the city recovered from folders."""
    return read_csv(spark, path, PEOPLE, header=False, multiline=True)


def people_csv_roundtrip(people: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Export people by city as headerless CSV and read the export back."""
    export_by_city(people, path, mode)
    return read_city_export(people.sparkSession, path).select(*PEOPLE_FIELDS)


def most_frequent_city(people: DataFrame) -> str | None:
    """The most frequent non-null city, ties to the smaller name (one small job)."""
    top = extreme_row(
        people.where(F.col("city").isNotNull()).groupBy("city").count(),
        [F.col("count").desc(), F.col("city").asc()],
    ).collect()
    return top[0]["city"] if top else None


def partitioned_lookup(
    people: DataFrame, path: str, city: str | None = None, mode: str = "errorifexists"
) -> DataFrame:
    """Export people by city, then read back only ``city``'s folder.

    The filter on the partition column prunes the scan to that one folder.
    """
    city = most_frequent_city(people) if city is None else city
    export_by_city(people, path, mode)
    return (
        read_city_export(people.sparkSession, path)
        .where(F.col("city") == F.lit(city))
        .select("record_id", "birth_date")
    )


def sorted_birth_dates(people: DataFrame, city: str | None = None) -> DataFrame:
    """One city's records numbered by birth date; invalid dates last, ties by record_id."""
    city = most_frequent_city(people) if city is None else city
    rows = people.where(F.col("city") == F.lit(city)).select(
        "record_id", "birth_date", iso_date("birth_date").alias("_d")
    )
    order = [F.col("_d").asc_nulls_last(), F.col("record_id").asc()]
    return positions(rows, order).select("pos", "record_id", "birth_date")


def _name_length() -> Column:
    return F.char_length("name")


def name_lengths(people: DataFrame) -> DataFrame:
    """Each record with its name length in code points, longest first."""
    return people.select("record_id", "name", _name_length().alias("name_length")).orderBy(
        F.col("name_length").desc_nulls_last(), F.col("record_id").asc()
    )


def mean_name_length(people: DataFrame) -> DataFrame:
    """Mean untrimmed name length over records with a name."""
    return people.where(F.col("name").isNotNull()).agg(
        F.count(F.lit(1)).alias("n"), F.avg(_name_length()).alias("mean_name_length")
    )


def births_per_month(people: DataFrame) -> DataFrame:
    """Records with a valid birth date per calendar month."""
    return (
        people.select(F.month(iso_date("birth_date")).alias("month"))
        .where(F.col("month").isNotNull())
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def peak_birth_month(people: DataFrame) -> DataFrame:
    """The month with the most valid births, ties to the smaller month."""
    return extreme_row(births_per_month(people), [F.col("n").desc(), F.col("month").asc()])


def curate_people(people: DataFrame) -> DataFrame:
    """Names trimmed of surrounding white space and birth dates typed."""
    d = iso_date("birth_date")
    return people.select(
        "record_id",
        F.regexp_replace("name", r"^\s+|\s+$", "").alias("name"),
        d.alias("birth_date"),
        d.isNotNull().alias("birth_date_ok"),
        "address",
        "phone",
        "city",
    )


def people_ingest(people: DataFrame, out_dir: str, mode: str = "errorifexists") -> DataFrame:
    """Write the curated table partitioned by city and a quarantine of records
    with invalid birth dates; return the curated records as written.

    The folders are named by a column of their own, as a folder name cannot tell
    an empty city from a missing one.
    The quarantine keeps the raw text of the rejected date.
    """
    curated = curate_people(people)
    write_table(
        curated.withColumn("by_city", F.col("city")).repartitionByRange("city", "record_id"),
        f"{out_dir}/curated",
        partition_by=["by_city"],
        mode=mode,
    )
    quarantine = people.where(iso_date("birth_date").isNull()).select(
        *PEOPLE_FIELDS, F.lit("birth_date_invalid").alias("reason")
    )
    write_table(quarantine, f"{out_dir}/quarantine", mode=mode)
    return people.sparkSession.read.schema(curated.schema).parquet(f"{out_dir}/curated").select(*curated.columns)


# --------------------------------------------------------------------------
# Stored-table entry points
# --------------------------------------------------------------------------


def _people(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "people")


def people_json_roundtrip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return people_json_roundtrip(_people(spark, tables_dir), run_folder(spark, "people_json"))


def people_csv_roundtrip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return people_csv_roundtrip(_people(spark, tables_dir), run_folder(spark, "people_csv"))


def partitioned_lookup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return partitioned_lookup(_people(spark, tables_dir), run_folder(spark, "people_by_city"))


def sorted_birth_dates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sorted_birth_dates(_people(spark, tables_dir))


def name_lengths_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return name_lengths(_people(spark, tables_dir))


def mean_name_length_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mean_name_length(_people(spark, tables_dir))


def births_per_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return births_per_month(_people(spark, tables_dir))


def peak_birth_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return peak_birth_month(_people(spark, tables_dir))


def people_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return people_ingest(_people(spark, tables_dir), run_folder(spark, "people_ingest"))


# --------------------------------------------------------------------------
# Answer SQL (DuckDB dialect): what each exact query returns
# --------------------------------------------------------------------------

_VALID_DATE = """CASE WHEN regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  THEN CAST(try_strptime(birth_date, '%Y-%m-%d') AS DATE) END"""

_TOP_CITY = """(SELECT city FROM people WHERE city IS NOT NULL GROUP BY city
               ORDER BY count(*) DESC, city LIMIT 1)"""

PEOPLE_ROUNDTRIP_SQL = "SELECT record_id, name, address, birth_date, phone, city FROM people"

PEOPLE_CSV_ROUNDTRIP_SQL = """
SELECT record_id, name, address, birth_date, phone, nullif(city, '') AS city FROM people"""

PARTITIONED_LOOKUP_SQL = f"SELECT record_id, birth_date FROM people WHERE city = {_TOP_CITY}"

SORTED_BIRTH_DATES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {_VALID_DATE} NULLS LAST, record_id) AS INTEGER) AS pos,
       record_id, birth_date
FROM people WHERE city = {_TOP_CITY}"""

NAME_LENGTHS_SQL = """
SELECT record_id, name, CAST(length(name) AS INTEGER) AS name_length FROM people
ORDER BY name_length DESC NULLS LAST, record_id"""

MEAN_NAME_LENGTH_SQL = """
SELECT count(*) AS n, avg(length(name)) AS mean_name_length FROM people WHERE name IS NOT NULL"""

BIRTHS_PER_MONTH_SQL = f"""
SELECT CAST(month({_VALID_DATE}) AS INTEGER) AS month, count(*) AS n
FROM people WHERE {_VALID_DATE} IS NOT NULL GROUP BY 1"""

PEAK_BIRTH_MONTH_SQL = BIRTHS_PER_MONTH_SQL + " ORDER BY n DESC, month LIMIT 1"

PEOPLE_INGEST_SQL = f"""
SELECT record_id, regexp_replace(name, '^\\s+|\\s+$', '', 'g') AS name,
       {_VALID_DATE} AS birth_date, {_VALID_DATE} IS NOT NULL AS birth_date_ok,
       address, phone, city
FROM people"""

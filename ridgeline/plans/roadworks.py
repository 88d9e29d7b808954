"""Road-work reports: lengths, durations, matching to directory cities.

Rows sharing a ``work_id`` are exact copies of one report. Filters run
before deduplication (copies pass or fail together), so only the reports a
query keeps cross the shuffle on ``work_id``. The city directory is a small
dimension, broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions.calendar import calendar_days, within_year
from ridgeline.functions.text import two_decimals
from ridgeline.operators.dedup import distinct_by_key, distinct_for_layout
from ridgeline.operators.joins import broadcast_if_small
from ridgeline.operators.nearest import nearest_target
from ridgeline.sources.schemas import ROAD_WORKS
from ridgeline.sources.storage import latest_version, new_version, run_folder, table_folder, write_table
from ridgeline.sources.tables import read_table

KM_PER_MILE = 1.61


def _unique(works: DataFrame, *columns: str) -> DataFrame:
    return distinct_by_key(works, "work_id", columns)


def work_distance_km(works: DataFrame, factor: float = KM_PER_MILE) -> DataFrame:
    """Length of each work in km, as a number and as two-decimal text."""
    km = F.col("distance_mi") * F.lit(factor)
    return _unique(works, "distance_mi").select(
        "work_id", "distance_mi", km.alias("distance_km"), two_decimals(km).alias("distance_km_text")
    )


def work_duration_days(works: DataFrame) -> DataFrame:
    """Calendar days from the start date to the end date of each work."""
    return _unique(works, "start_time", "end_time").select(
        "work_id", "start_time", "end_time",
        calendar_days("end_time", "start_time").alias("days"),
    )


def works_in_year(works: DataFrame, year: int, *columns: str) -> DataFrame:
    """Distinct works that start and end within ``year``; ongoing works never do.

    The bounds are half-open timestamp ranges, which reach the Parquet scan
    as pushed filters.
    """
    kept = works.where(within_year("start_time", year) & within_year("end_time", year))
    return _unique(kept, "start_time", "end_time", *columns)


def _city_keys(cities: DataFrame) -> DataFrame:
    return broadcast_if_small(
        cities.select(
            F.col("state_id"), F.col("city").alias("dir_city"), "city_id", "lat", "lng"
        )
    )


def _matched(works: DataFrame, cities: DataFrame, year: int, *extra: str) -> DataFrame:
    w = works_in_year(
        works, year, "start_lat", "start_lng", "end_lat", "end_lng", "city", "state", *extra
    )
    c = _city_keys(cities)
    return w.join(c, (w["state"] == c["state_id"]) & (w["city"] == c["dir_city"]), "inner")


def works_with_city(works: DataFrame, cities: DataFrame, year: int = 2020) -> DataFrame:
    """Works of ``year`` matched to cities by state code and exact city name."""
    return _matched(works, cities, year).select(
        "work_id", "start_time", "end_time", "start_lat", "start_lng", "end_lat", "end_lng",
        "city", "state", "city_id", "lat", "lng",
    )


def unmatched_work_cities(works: DataFrame, cities: DataFrame, year: int = 2020) -> DataFrame:
    """Works of ``year`` whose state and city name match no directory city."""
    w = works_in_year(works, year, "city", "state")
    c = _city_keys(cities)
    return w.join(
        c, (w["state"] == c["state_id"]) & (w["city"] == c["dir_city"]), "left_anti"
    ).select("work_id", "city", "state")


def nearest_city(works: DataFrame, cities: DataFrame, year: int = 2020) -> DataFrame:
    """The closest directory city to the start point of each work of ``year``."""
    kept = works.where(within_year("start_time", year) & within_year("end_time", year))
    w = kept.select("work_id", "start_lat", "start_lng")
    return nearest_target(
        w, cities,
        "work_id", "start_lat", "start_lng",
        "city_id", "lat", "lng",
        target_columns=("city", "state_id"),
    ).select("work_id", "city_id", "city", "state_id", "distance_km")


def works_per_state_year(works: DataFrame) -> DataFrame:
    """Works, miles affected and mean duration per state and start year.

    The mean counts only works with an end not before their start.
    """
    days = calendar_days("end_time", "start_time")
    return (
        _unique(works, "state", "start_time", "end_time", "distance_mi")
        .groupBy("state", F.year("start_time").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("distance_mi").alias("total_mi"),
            F.avg(F.when(F.col("end_time") >= F.col("start_time"), days)).alias("avg_days"),
        )
    )


def state_work_density(works: DataFrame, cities: DataFrame) -> DataFrame:
    """Distinct works per state code beside the state's listed population and
    works per 100,000 residents (null without a positive population).

    Both sides are aggregated to one row per state before they meet, so the
    join moves only a few rows whatever the size of the works table.
    """
    per_state = _unique(works, "state").groupBy("state").agg(F.count(F.lit(1)).alias("works"))
    population = cities.groupBy(F.col("state_id").alias("state")).agg(
        F.sum(F.col("population").cast("long")).alias("population")
    )
    joined = per_state.join(broadcast_if_small(population), "state", "left")
    return joined.select(
        "state",
        "works",
        "population",
        F.when(F.col("population") > 0, F.col("works") * 100_000 / F.col("population")).alias(
            "works_per_100k"
        ),
    )


def curate_works(works: DataFrame) -> DataFrame:
    """Distinct reports with km, days and start year; ``rejected`` when they end
    before they start. Rows come range-partitioned by state and start year,
    the layout of the curated table."""
    cols = ["work_id", "state", "city", "start_time", "end_time", "distance_mi", "description"]
    dated = works.select(*cols, F.year("start_time").alias("start_year"))
    unique = distinct_for_layout(dated, ["state", "start_year"], "work_id")
    return unique.select(
        "work_id", "state", "city", "start_time", "end_time", "distance_mi",
        (F.col("distance_mi") * F.lit(KM_PER_MILE)).alias("distance_km"),
        calendar_days("end_time", "start_time").alias("days"),
        "start_year",
        "description",
        F.coalesce(F.col("end_time") < F.col("start_time"), F.lit(False)).alias("rejected"),
    )


def roadworks_ingest(works: DataFrame, out_dir: str) -> DataFrame:
    """Write accepted reports partitioned by state and start year, and the
    rejected ones to a quarantine table; return the accepted reports.

    One pass writes both: the outcome is a partition column of a single
    write, so ``curated`` and ``quarantine`` are its two top-level folders.
    Each run adds a new committed version under ``out_dir`` and readers take
    the newest, so a rerun replaces the tables without deleting anything.
    """
    curated = curate_works(works).withColumn(
        "outcome", F.when(F.col("rejected"), "quarantine").otherwise("curated")
    ).drop("rejected")
    write_table(
        curated, new_version(out_dir), partition_by=["outcome", "state", "start_year"]
    )
    return read_curated_works(works.sparkSession, out_dir)


def _read_outcome(spark: SparkSession, out_dir: str, outcome: str) -> DataFrame:
    """Reports of one outcome; none if the latest run had no such reports."""
    curated = curate_works(spark.createDataFrame([], ROAD_WORKS)).drop("rejected")
    schema = curated.withColumn("outcome", F.lit(outcome)).schema
    stored = spark.read.schema(schema).parquet(latest_version(spark, out_dir))
    return stored.where(F.col("outcome") == outcome).select(*curated.columns)


def read_quarantined_works(spark: SparkSession, out_dir: str) -> DataFrame:
    """Reports of the latest run that end before they start."""
    return _read_outcome(spark, out_dir, "quarantine")


def read_curated_works(spark: SparkSession, out_dir: str) -> DataFrame:
    """Accepted reports of the latest run."""
    return _read_outcome(spark, out_dir, "curated")


def roadworks_enriched(works: DataFrame, cities: DataFrame, year: int = 2020) -> DataFrame:
    """Works of ``year`` matched to their city, with km and days added.

    One pass: the year filter, deduplication and city match carry the
    distance along, so the works table is not read twice.
    """
    return _matched(works, cities, year, "distance_mi").select(
        "work_id", "city_id", "state", "city", "start_time", "end_time",
        (F.col("distance_mi") * F.lit(KM_PER_MILE)).alias("distance_km"),
        calendar_days("end_time", "start_time").alias("days"),
        "lat", "lng",
    )


# --------------------------------------------------------------------------
# Stored-table entry points
# --------------------------------------------------------------------------


def _works(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "road_works")


def _cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "city_directory")


def work_distance_km_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return work_distance_km(_works(spark, tables_dir))


def work_duration_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return work_duration_days(_works(spark, tables_dir))


def works_with_city_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return works_with_city(_works(spark, tables_dir), _cities(spark, tables_dir))


def unmatched_work_cities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unmatched_work_cities(_works(spark, tables_dir), _cities(spark, tables_dir))


def nearest_city_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nearest_city(_works(spark, tables_dir), _cities(spark, tables_dir))


def works_per_state_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return works_per_state_year(_works(spark, tables_dir))


def state_work_density_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return state_work_density(_works(spark, tables_dir), _cities(spark, tables_dir))


def roadworks_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return roadworks_ingest(_works(spark, tables_dir), table_folder(spark, "roadworks_ingest", tables_dir))


def roadworks_enriched_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_folder(spark, "roadworks_enriched")
    enriched = roadworks_enriched(_works(spark, tables_dir), _cities(spark, tables_dir))
    write_table(enriched, out)
    return spark.read.parquet(out)


# --------------------------------------------------------------------------
# Answer SQL (DuckDB dialect): what each exact query returns
# --------------------------------------------------------------------------

_UNIQUE_WORKS = "WITH w AS (SELECT DISTINCT * FROM road_works) "

_IN_2020 = """start_time >= TIMESTAMP '2020-01-01' AND start_time < TIMESTAMP '2021-01-01'
  AND end_time >= TIMESTAMP '2020-01-01' AND end_time < TIMESTAMP '2021-01-01'"""

_DAYS = "CAST(date_diff('day', CAST(start_time AS DATE), CAST(end_time AS DATE)) AS INTEGER)"

WORK_DISTANCE_KM_SQL = _UNIQUE_WORKS + """
SELECT work_id, distance_mi, distance_mi * 1.61 AS distance_km,
       format('{:,.2f}', distance_mi * 1.61) AS distance_km_text
FROM w"""

WORK_DURATION_DAYS_SQL = _UNIQUE_WORKS + f"""
SELECT work_id, start_time, end_time, {_DAYS} AS days FROM w"""

WORKS_WITH_CITY_SQL = _UNIQUE_WORKS + f"""
SELECT work_id, start_time, end_time, start_lat, start_lng, end_lat, end_lng, w.city, w.state,
       c.city_id, c.lat, c.lng
FROM w JOIN city_directory c ON w.state = c.state_id AND w.city = c.city
WHERE {_IN_2020}"""

UNMATCHED_WORK_CITIES_SQL = _UNIQUE_WORKS + f"""
SELECT work_id, city, state FROM w
WHERE {_IN_2020} AND NOT EXISTS (
  SELECT 1 FROM city_directory c WHERE w.state = c.state_id AND w.city = c.city)"""

NEAREST_CITY_SQL = _UNIQUE_WORKS + f"""
, d AS (
  SELECT work_id, city_id, c.city, state_id,
         2 * 6371.0 * asin(sqrt(least(1.0,
           pow(sin(radians(c.lat - start_lat) / 2), 2)
           + cos(radians(start_lat)) * cos(radians(c.lat))
             * pow(sin(radians(c.lng - start_lng) / 2), 2)))) AS distance_km
  FROM w, city_directory c
  WHERE {_IN_2020} AND start_lat IS NOT NULL AND start_lng IS NOT NULL)
SELECT work_id, city_id, city, state_id, distance_km FROM (
  SELECT *, row_number() OVER (PARTITION BY work_id ORDER BY distance_km, city_id) AS r FROM d)
WHERE r = 1"""

WORKS_PER_STATE_YEAR_SQL = _UNIQUE_WORKS + f"""
SELECT state, CAST(year(start_time) AS INTEGER) AS year, count(*) AS n,
       sum(distance_mi) AS total_mi,
       avg(CASE WHEN end_time >= start_time THEN {_DAYS} END) AS avg_days
FROM w GROUP BY ALL"""

ROADWORKS_INGEST_SQL = _UNIQUE_WORKS + f"""
SELECT work_id, state, city, start_time, end_time, distance_mi, distance_mi * 1.61 AS distance_km,
       {_DAYS} AS days, CAST(year(start_time) AS INTEGER) AS start_year, description
FROM w WHERE end_time IS NULL OR end_time >= start_time"""

ROADWORKS_ENRICHED_SQL = _UNIQUE_WORKS + f"""
SELECT work_id, c.city_id, w.state, w.city, start_time, end_time,
       distance_mi * 1.61 AS distance_km, {_DAYS} AS days, c.lat, c.lng
FROM w JOIN city_directory c ON w.state = c.state_id AND w.city = c.city
WHERE {_IN_2020}"""

STATE_WORK_DENSITY_SQL = _UNIQUE_WORKS + """
, p AS (SELECT state_id AS state, CAST(sum(population) AS BIGINT) AS population
        FROM city_directory GROUP BY state_id),
n AS (SELECT state, count(*) AS works FROM w GROUP BY state)
SELECT n.state, works, population,
       CASE WHEN population > 0 THEN works * 100000 / population END AS works_per_100k
FROM n LEFT JOIN p ON n.state = p.state"""

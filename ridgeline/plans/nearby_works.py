"""Road works and what lies near them: other works at the same time, and the city
that a misspelt report means.

Rows that share a ``work_id`` are repeated copies of one report and count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions.geo import haversine_km
from ridgeline.operators.dedup import distinct_by_key
from ridgeline.operators.joins import broadcast_if_small
from ridgeline.operators.nearby import cubes_within, levels_for, own_cube, slices_at, slices_over
from ridgeline.sources.storage import replace_table, table_folder
from ridgeline.sources.tables import read_table


def _day(moment: Column) -> Column:
    return F.datediff(F.to_date(moment), F.lit("1970-01-01").cast("date"))


def overlapping_works(works: DataFrame, max_km: float = 1) -> DataFrame:
    """Pairs of works in progress at once whose start points lie close together.

    Of two such works, one starts while the other is in progress. So works meet
    in the places near the one and the days it lasts, where the other one starts.
    Works without an end last as long as new ones start.
    """
    valid = distinct_by_key(
        works.where("end_time is null or end_time > start_time"), "work_id", ["start_time", "end_time", "start_lat", "start_lng"]
    )
    first, last = works.agg(F.min(_day(F.col("start_time"))), F.max(_day(F.col("start_time")))).first()
    levels = levels_for((last or 0) - (first or 0) + 1)
    place = F.col("start_lat"), F.col("start_lng"), max_km
    begins = _day(F.col("start_time"))
    ends = F.least(_day(F.col("end_time")), F.lit(last))
    running = valid.select(
        *[F.col(c).alias(f"a_{c}") for c in valid.columns],
        F.explode(cubes_within(*place)).alias("cube"),
        slices_over(begins, ends, levels).alias("slices"),
    ).select("*", F.inline("slices")).drop("slices")
    starting = valid.select("*", own_cube(*place).alias("cube"), F.inline(slices_at(begins, levels)))
    distance = haversine_km(F.col("a_start_lat"), F.col("a_start_lng"), F.col("start_lat"), F.col("start_lng"))
    return (
        running.join(starting, ["cube", "level", "slice"])
        .where(F.struct("a_start_time", "a_work_id") < F.struct("start_time", "work_id"))
        .where("a_end_time is null or start_time < a_end_time")
        .select(
            F.least("a_work_id", "work_id").alias("work_id"),
            F.greatest("a_work_id", "work_id").alias("other_work_id"),
            distance.alias("distance_km"),
            F.col("start_time").alias("overlap_start"),
            F.least("a_end_time", "end_time").alias("overlap_end"),
        )
        .where(F.col("distance_km") <= max_km)
    )


def _name(city: Column) -> Column:
    return F.lower(F.trim(city))


def _similarity(a: Column, b: Column) -> Column:
    """1 less the share of characters to change, of the longer name."""
    return 1 - F.levenshtein(a, b) / F.greatest(F.char_length(a), F.char_length(b))


def work_city_resolution(works: DataFrame, cities: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """Each work with the directory city that its report means, or null.

    Every spelling is compared once with the cities of its state. A work then
    picks the nearest of those that its spelling resembles most.
    """
    once = distinct_by_key(works, "work_id", ["state", "city", "start_lat", "start_lng"])
    once = once.withColumn("name", F.when(F.trim("city") != "", _name(F.col("city"))))
    known = cities.select(
        F.col("state_id").alias("state"),
        F.struct("city_id", "lat", "lng").alias("found"),
        F.explode(F.array_distinct(F.array(_name(F.col("city")), _name(F.col("city_ascii"))))).alias("known"),
    )
    # names whose lengths differ too much are never alike enough
    shorter, longer = (pick(F.char_length("name"), F.char_length("known")) for pick in (F.least, F.greatest))
    alike = (
        works.select("state", _name(F.col("city")).alias("name"))
        .where("name != ''")
        .distinct()
        .join(broadcast_if_small(known), "state")
        .where(shorter >= longer * (min_similarity - 1e-9))
        .withColumn("similarity", _similarity(F.col("name"), F.col("known")))
        .where(F.col("similarity") >= min_similarity)
        .groupBy("state", "name")
        .agg(F.max("similarity").alias("similarity"), F.collect_list(F.struct("similarity", "found")).alias("all"))
    )
    best = F.transform(F.filter("all", lambda c: c["similarity"] == F.col("similarity")), lambda c: c["found"])
    spellings = alike.select("state", "name", "similarity", best.alias("best"))
    distances = F.transform(
        "best",
        lambda c: F.struct(haversine_km(F.col("start_lat"), F.col("start_lng"), c["lat"], c["lng"]), c["city_id"].alias("city_id")),
    )
    return once.join(broadcast_if_small(spellings), ["state", "name"], "left").select(
        "work_id", "state", "city", F.array_min(distances)["city_id"].alias("city_id"), "similarity"
    )


def unresolved_spellings(resolved: DataFrame) -> DataFrame:
    """City names, as reported, that mean no city of their state, with their works."""
    return (
        resolved.where("city_id is null and trim(city) != ''")
        .groupBy("state", "city")
        .agg(F.count("*").alias("works"))
    )


def overlapping_works_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overlapping_works(read_table(spark, tables_dir, "road_works"))


def work_city_resolution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The resolved works, written anew beside the spellings left without a city."""
    works, cities = (read_table(spark, tables_dir, name) for name in ("road_works", "city_directory"))
    resolved = replace_table(work_city_resolution(works, cities), table_folder(spark, "work_cities", tables_dir))
    replace_table(unresolved_spellings(resolved), table_folder(spark, "unresolved_spellings", tables_dir))
    return resolved


# Reference SQL of the same results

_KM = """2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians({1} - {0}) / 2), 2)
  + cos(radians({0})) * cos(radians({1})) * pow(sin(radians({3} - {2}) / 2), 2))))"""

OVERLAPPING_WORKS_SQL = f"""
WITH w AS (SELECT DISTINCT work_id, start_time, end_time, start_lat, start_lng FROM road_works
           WHERE end_time IS NULL OR end_time > start_time)
SELECT a.work_id, b.work_id AS other_work_id,
       {_KM.format('a.start_lat', 'b.start_lat', 'a.start_lng', 'b.start_lng')} AS distance_km,
       greatest(a.start_time, b.start_time) AS overlap_start, least(a.end_time, b.end_time) AS overlap_end
FROM w a JOIN w b ON a.work_id < b.work_id AND abs(a.start_lat - b.start_lat) < 0.01
  AND (a.end_time IS NULL OR b.start_time < a.end_time) AND (b.end_time IS NULL OR a.start_time < b.end_time)
WHERE distance_km <= 1"""

WORK_CITY_RESOLUTION_SQL = f"""
WITH w AS (SELECT DISTINCT * FROM road_works),
n AS (SELECT city_id, state_id, lat, lng, unnest([city, city_ascii]) AS known FROM city_directory),
s AS (SELECT w.*, city_id, lat, lng, lower(trim(w.city, ' ')) AS a, lower(trim(known, ' ')) AS b
      FROM w JOIN n ON state = state_id WHERE trim(w.city, ' ') != ''),
c AS (SELECT work_id, city_id, 1 - levenshtein(a, b) / greatest(length(a), length(b)) AS similarity,
             {_KM.format('start_lat', 'lat', 'start_lng', 'lng')} AS km FROM s),
r AS (SELECT * FROM c WHERE similarity >= 0.8
      QUALIFY row_number() OVER (PARTITION BY work_id ORDER BY similarity DESC, km, city_id) = 1)
SELECT work_id, state, city, city_id, similarity FROM w LEFT JOIN r USING (work_id)"""

"""Works near each other and the cities they name, against their reference SQL."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from ridgeline.operators.nearby import STEP, levels_for, slices_at, slices_over
from ridgeline.plans import nearby_works as nw
from tests.conftest import assert_same_rows, data_dir, duck_for, duck_rows, spark_rows


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", ["overlapping_works", "work_city_resolution"])
def test_matches_reference_sql(spark, folder, name):
    found = getattr(nw, f"{name}_job")(spark, data_dir(folder))
    expected = duck_rows(duck_for(data_dir(folder)), getattr(nw, f"{name.upper()}_SQL"))
    assert_same_rows(spark_rows(found), expected, abs_tol=1e-6)


def test_a_period_and_a_moment_share_one_slice_at_most(spark):
    periods = spark.range(40).select(F.col("id").cast("int").alias("a") - 20, F.explode(F.sequence(F.lit(0), F.lit(19))).alias("n"))
    periods = periods.toDF("a", "n").select("a", (F.col("a") + F.col("n")).alias("b"), F.inline(slices_over(F.col("a"), F.col("a") + F.col("n"), 5)))
    moments = spark.range(80).select((F.col("id").cast("int") - 30).alias("m")).select("m", F.inline(slices_at(F.col("m"), 5)))
    met = periods.join(moments, ["level", "slice"]).groupBy("a", "b", "m").count().collect()
    assert all(r["count"] == 1 for r in met)
    assert {(r.a, r.b, r.m) for r in met} == {(a, a + n, m) for a in range(-20, 20) for n in range(20) for m in range(a, a + n + 1)}


def test_overlaps_across_the_date_line_and_without_end(spark):
    noon = datetime(2020, 5, 1, 12)
    rows = [
        ("b", noon, None, 60.0, 179.9999),
        ("a", noon, noon + timedelta(hours=1), 60.0, -179.9999),
        ("c", noon + timedelta(hours=1), None, 60.0, 180.0),
        ("d", noon + timedelta(days=400), noon + timedelta(days=401), 60.0, -180.0),
        ("e", noon + timedelta(days=400), noon + timedelta(days=400), 60.0, -180.0),
    ]
    works = spark.createDataFrame(rows, "work_id string, start_time timestamp_ntz, end_time timestamp_ntz, start_lat double, start_lng double")
    found = {(r.work_id, r.other_work_id): r.overlap_end for r in nw.overlapping_works(works).collect()}
    assert found == {("a", "b"): rows[1][2], ("b", "c"): None, ("b", "d"): rows[3][2], ("c", "d"): rows[3][2]}
    assert nw.overlapping_works(works.limit(0)).count() == 0


def test_moments_of_many_years_need_few_slices(spark):
    days = 4000
    assert levels_for(days) == 4
    assert spark.range(1).select(F.size(slices_at(F.lit(17), levels_for(days)))).first()[0] == 4
    whole = spark.range(1).select(F.inline(slices_over(F.lit(-1), F.lit(days - 2), levels_for(days)))).collect()
    held = sorted(m for level, number in whole for m in range(number << STEP * level, (number + 1) << STEP * level))
    assert held == list(range(-1, days - 1)) and len(whole) <= 2 * 7 * 4

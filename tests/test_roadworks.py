"""Road-work analyses against answer SQL, plus year and distance edge cases."""

from __future__ import annotations

from datetime import datetime

import pytest

from ridgeline.operators.nearest import nearest_target
from ridgeline.plans import roadworks as rw
from ridgeline.sources.schemas import ROAD_WORKS
from ridgeline.sources.tables import read_table
from tests.conftest import assert_same_rows, data_dir, duck_for, duck_rows, spark_rows

CASES = [
    ("work_distance_km", lambda w, c: rw.work_distance_km(w), rw.WORK_DISTANCE_KM_SQL),
    ("work_duration_days", lambda w, c: rw.work_duration_days(w), rw.WORK_DURATION_DAYS_SQL),
    ("works_with_city", rw.works_with_city, rw.WORKS_WITH_CITY_SQL),
    ("unmatched_work_cities", rw.unmatched_work_cities, rw.UNMATCHED_WORK_CITIES_SQL),
    ("nearest_city", rw.nearest_city, rw.NEAREST_CITY_SQL),
    ("works_per_state_year", lambda w, c: rw.works_per_state_year(w), rw.WORKS_PER_STATE_YEAR_SQL),
    ("roadworks_enriched", rw.roadworks_enriched, rw.ROADWORKS_ENRICHED_SQL),
    ("state_work_density", rw.state_work_density, rw.STATE_WORK_DENSITY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_answer_sql(spark, folder, name, query, sql):
    d = data_dir(folder)
    works = read_table(spark, d, "road_works")
    cities = read_table(spark, d, "city_directory")
    assert_same_rows(spark_rows(query(works, cities)), duck_rows(duck_for(d), sql))


def _works(spark, rows):
    """Road-work reports made up for the test; unnamed columns are null."""
    names = ROAD_WORKS.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], ROAD_WORKS)


def test_year_needs_both_ends_inside(spark):
    rows = [
        dict(work_id="a", start_time=datetime(2020, 1, 1), end_time=datetime(2020, 12, 31, 23, 59)),
        dict(work_id="b", start_time=datetime(2019, 12, 31, 23), end_time=datetime(2020, 1, 2)),
        dict(work_id="c", start_time=datetime(2020, 6, 1), end_time=None),
        dict(work_id="d", start_time=datetime(2020, 12, 31), end_time=datetime(2021, 1, 1)),
        dict(work_id="e", start_time=datetime(2020, 6, 1, 12), end_time=datetime(2020, 6, 1, 13)),
    ]
    got = {r.work_id for r in rw.works_in_year(_works(spark, rows), 2020).collect()}
    assert got == {"a", "e"}


def test_days_ignore_time_of_day(spark):
    rows = [
        dict(work_id="a", start_time=datetime(2020, 1, 1, 23, 59), end_time=datetime(2020, 1, 2, 0, 1)),
        dict(work_id="b", start_time=datetime(2020, 1, 1, 0, 0), end_time=datetime(2020, 1, 1, 23, 0)),
        dict(work_id="c", start_time=datetime(2020, 1, 5), end_time=datetime(2020, 1, 3)),
        dict(work_id="d", start_time=datetime(2020, 1, 5), end_time=None),
    ]
    got = {r.work_id: r.days for r in rw.work_duration_days(_works(spark, rows)).collect()}
    assert got == {"a": 1, "b": 0, "c": -2, "d": None}


@pytest.mark.parametrize("cells", [(0.5, 4.0, 30.0), (0.5,)])
def test_nearest_target_equals_brute_force_worldwide(spark, cells):
    import math
    import random

    rnd = random.Random(7)
    # made-up points all over the globe, poles and the date line included
    targets = [(i, rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for i in range(1, 60)]
    targets += [(100, 89.9, 10.0), (101, -89.95, -170.0), (102, 0.0, 179.99), (103, 0.0, 179.99)]
    queries = [(f"q{i}", rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for i in range(300)]
    queries += [("pole", 90.0, 0.0), ("line", 0.0, -179.99), ("none", None, 1.0)]
    t = spark.createDataFrame(targets, "tid bigint, lat double, lng double")
    q = spark.createDataFrame(queries, "qid string, qlat double, qlng double")
    found = nearest_target(q, t, "qid", "qlat", "qlng", "tid", "lat", "lng", cell_degrees=cells)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    got = {r.qid: (r.tid, r.distance_km) for r in found.collect()}

    def hav(a, b, c, d):
        p1, p2 = math.radians(a), math.radians(c)
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
        return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))

    assert set(got) == {qid for qid, la, _ in queries if la is not None}
    for qid, la, ln in queries:
        if la is None:
            continue
        best = min((hav(la, ln, tl, tg), tid) for tid, tl, tg in targets)
        assert got[qid][0] == best[1] and abs(got[qid][1] - best[0]) < 1e-6


def test_ingest_splits_curated_and_quarantine(spark, scratch_dir):
    d = data_dir("odd")
    works = read_table(spark, d, "road_works")
    out = f"{scratch_dir}/works"
    curated = rw.roadworks_ingest(works, out)
    con = duck_for(d)
    assert_same_rows(spark_rows(curated), duck_rows(con, rw.ROADWORKS_INGEST_SQL))
    quarantined = rw.read_quarantined_works(spark, out).count()
    (expected,) = con.execute(
        "SELECT count(DISTINCT work_id) FROM road_works WHERE end_time < start_time"
    ).fetchone()
    assert quarantined == expected > 0
    before = rw.read_curated_works(spark, out).count()
    rerun = rw.roadworks_ingest(works, out)
    assert rerun.count() == before
    assert_same_rows(spark_rows(rerun), duck_rows(con, rw.ROADWORKS_INGEST_SQL))


def test_ingest_with_an_empty_side(spark, scratch_dir):
    works = read_table(spark, data_dir("odd"), "road_works")
    late = works.where("end_time < start_time")
    fine = works.where("end_time >= start_time")
    assert rw.roadworks_ingest(late, f"{scratch_dir}/late").isEmpty()
    assert not rw.read_quarantined_works(spark, f"{scratch_dir}/late").isEmpty()
    assert not rw.roadworks_ingest(fine, f"{scratch_dir}/fine").isEmpty()
    none = rw.read_quarantined_works(spark, f"{scratch_dir}/fine")
    assert none.isEmpty() and none.columns == rw.read_curated_works(spark, f"{scratch_dir}/fine").columns

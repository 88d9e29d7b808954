"""Grouped percentiles against exact ranks, on inputs spread over many tasks."""

from __future__ import annotations

import math
import random

import pytest

from ridgeline.operators.stats import grouped_percentiles

PERCENTILES = [0.01, 0.25, 0.5, 0.9, 0.99, 1.0]


@pytest.mark.parametrize("partitions", [1, 7, 40])
def test_values_have_exact_ranks(spark, partitions):
    rnd = random.Random(partitions)
    rows = [("big", round(rnd.lognormvariate(3, 1.5), 2)) for _ in range(30_000)]
    rows += [("small", float(rnd.randint(1, 20))) for _ in range(900)]  # heavy ties
    rows += [("one", 5.0), (None, 7.0), (None, 8.0)]
    rows += [("nulls", None)] * 3
    df = spark.createDataFrame(rows, "g string, v double").repartition(partitions)
    got = {r.g: (r.n, r.q) for r in grouped_percentiles(df, ["g"], "v", PERCENTILES).collect()}
    by_group = {}
    for g, v in rows:
        if v is not None:
            by_group.setdefault(g, []).append(v)
    expected = {
        g: (len(vs), [sorted(vs)[math.ceil(p * len(vs)) - 1] for p in PERCENTILES]) for g, vs in by_group.items()
    }
    assert got == expected


def test_no_values_give_no_groups(spark):
    df = spark.createDataFrame([("a", None)], "g string, v double")
    assert grouped_percentiles(df, ["g"], "v", PERCENTILES).isEmpty()

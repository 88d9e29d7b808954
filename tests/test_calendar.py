"""Calendar expressions on zone-free timestamps do not depend on the session zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from ridgeline.functions.calendar import (
    calendar_days,
    hour_start,
    iso_date,
    month_start,
    months_between,
    within_year,
)


def _eval(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        # 02:30 on 10 March 2019 does not exist in New York: clocks jumped to 03:00
        df = spark.createDataFrame(
            [("2019-03-10 02:30:00", "2019-01-31 23:59:59")], "a string, b string"
        ).select(
            F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b")
        )
        return df.select(
            months_between("a", "b").alias("m"),
            hour_start("a").alias("h"),
            calendar_days("a", "b").alias("d"),
            month_start("a").alias("ms"),
            within_year("a", 2019).alias("y"),
        ).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_same_answers_in_every_session_zone(spark):
    utc = _eval(spark, "UTC")
    assert utc.h == datetime(2019, 3, 10, 2, 0, 0)
    assert utc.d == 38 and utc.ms == date(2019, 3, 1) and utc.y
    assert utc.m == round(2 + ((10 - 31) * 86400 + 2 * 3600 + 1800 - 86399) / 2678400, 8)
    for zone in ("America/New_York", "Asia/Kathmandu", "Pacific/Chatham"):
        assert _eval(spark, zone) == utc


def test_iso_dates_are_strict(spark):
    cases = ["2020-02-29", "2019-02-29", "2020-2-3", "03.02.2020", "", None, "2020-02-29 ", "2020-02-29\n"]
    df = spark.createDataFrame([(c,) for c in cases], "t string").select(iso_date("t").alias("d"))
    assert [r.d for r in df.collect()] == [date(2020, 2, 29)] + [None] * 7

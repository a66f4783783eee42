"""Local time, half-even bucketing and day labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from conftest import local
from jamcurve.functions import timefn as tf


def _labels(spark, instants, tz="UTC"):
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        df = spark.createDataFrame([(i,) for i in instants], "ts timestamp")
        us = tf.local_micros("ts")
        out = df.select(tf.ntz_from_micros(us).alias("local"),
                        tf.ntz_from_micros(tf.round_micros(us, 30)).alias("b30"),
                        tf.ntz_from_micros(tf.round_micros(us, 5)).alias("b5"),
                        tf.hm_label(tf.round_micros(us, 30)).alias("hm"),
                        tf.weekday_number(tf.round_micros(us, 30)).alias("week"),
                        tf.day_class(tf.weekday_number(tf.round_micros(us, 30))).alias("cls"),
                        tf.local_date(us).alias("date"))
        rows = out.collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return rows


def test_thirty_minute_ties_go_to_the_even_multiple(spark):
    rows = _labels(spark, [local("2024-01-01 00:15"), local("2024-01-01 00:45"),
                           local("2024-01-01 01:15"), local("2024-01-01 23:52")])
    assert [r.b30 for r in rows] == [dt.datetime(2024, 1, 1, 0, 0), dt.datetime(2024, 1, 1, 1, 0),
                                     dt.datetime(2024, 1, 1, 1, 0), dt.datetime(2024, 1, 2, 0, 0)]


def test_five_minute_ties_go_to_the_even_multiple(spark):
    rows = _labels(spark, [local("2024-01-01 00:02:30"), local("2024-01-01 00:07:30"),
                           local("2024-01-01 00:12:30")])
    assert [r.b5 for r in rows] == [dt.datetime(2024, 1, 1, 0, 0), dt.datetime(2024, 1, 1, 0, 10),
                                    dt.datetime(2024, 1, 1, 0, 10)]


def test_microseconds_break_a_tie(spark):
    rows = _labels(spark, [local("2024-01-01 00:15:00.001000")])
    assert rows[0].b30 == dt.datetime(2024, 1, 1, 0, 30)
    assert rows[0].local == dt.datetime(2024, 1, 1, 0, 15, 0, 1000)


def test_friday_late_evening_belongs_to_the_weekend(spark):
    # 2024-03-08 is a Friday; 23:50 rounds to Saturday 00:00.
    rows = _labels(spark, [local("2024-03-08 23:50")])
    assert (rows[0].week, rows[0].cls, rows[0].hm) == (5, "FD", "00:00")
    assert rows[0].date == dt.date(2024, 3, 8)


def test_results_do_not_depend_on_the_session_time_zone(spark):
    instants = [local("2024-03-10 02:30"), local("2024-11-03 01:30"), local("2024-04-22 23:59:59")]
    assert _labels(spark, instants, "UTC") == _labels(spark, instants, "America/New_York")


def test_round_micros_matches_python_half_even(spark):
    width = 30 * tf.MICROS_PER_MINUTE
    values = [0, width // 2, 3 * width // 2, width // 2 + 1, 5 * width // 2 - 1, 123456789012345]
    df = spark.createDataFrame([(v,) for v in values], "us long")
    got = [r[0] for r in df.select(tf.round_micros("us", 30)).collect()]
    want = [round(v / width) * width for v in values]
    assert got == want


def test_utc_date_is_session_independent(spark):
    df = spark.createDataFrame([(local("2024-04-22 22:30"),)], "ts timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        d = df.select(tf.utc_date("ts")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert d == dt.date(2024, 4, 23)
    assert df.select(F.lit(1)).count() == 1


def test_time_parts_match_python_on_random_instants(spark):
    import random

    rnd = random.Random(11)
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    instants = [base + dt.timedelta(microseconds=rnd.randrange(0, 400 * 86_400_000_000)) for _ in range(400)]
    # exact halves of 5 and 30 minutes, in local time
    instants += [local("2024-05-05 10:02:30"), local("2024-05-05 10:15:00"), local("2024-12-31 23:45:00")]
    df = spark.createDataFrame([(i,) for i in instants], "ts timestamp")
    us = tf.local_micros("ts")
    rows = df.select(tf.round_micros(us, 30).alias("b30"), tf.round_micros(us, 5).alias("b5"),
                     tf.hm_label(us).alias("hm"), tf.weekday_number(us).alias("wd"),
                     tf.local_date(us).alias("d")).collect()
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    for ts, r in zip(instants, rows):
        local_us = (ts - epoch) // dt.timedelta(microseconds=1) - 3 * 3_600_000_000
        wall = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=local_us)
        for width, got in ((1_800_000_000, r.b30), (300_000_000, r.b5)):
            assert got == round(local_us / width) * width   # Python rounds halves to even
        assert r.hm == wall.strftime("%H:%M")
        assert r.wd == wall.weekday()
        assert r.d == wall.date()

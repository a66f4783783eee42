"""Loader jobs for the stored 30-minute base, partitioned by local bucket date.

* :func:`load_base_range` builds and replaces the bucket dates of a range from
  all observations that round into them, wherever their load partition is.
* :func:`refresh_base` finds the bucket dates that newly loaded partitions
  touch and rebuilds exactly those dates from every observation that can round
  into them, so the stored table always equals the base over all loaded rows.

Nothing is overwritten or deleted: every write adds a new version folder
``bucket_date=<date>/v=<name>`` for the dates it rebuilds, and readers take the
newest finished version of each date.  A rerun after a failure adds an equal version.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamcurve.functions import timefn as tf
from jamcurve.operators import base as base_ops
from jamcurve.operators import clean
from jamcurve.jobs import store
from jamcurve.sources import tables

HALF_BUCKET_US = 15 * tf.MICROS_PER_MINUTE


def _base_of(deduped: DataFrame, minutes: int = 30) -> DataFrame:
    base = base_ops.segment_base(deduped, minutes, in_time_order=True)
    return base_ops.with_calendar(base).withColumn("bucket_date", tf.local_date("bucket_us"))


def _write(base: DataFrame, base_path: str, dates: list[dt.date]) -> None:
    """Add the rows as a new version of each of the bucket ``dates``, also of those that have none any more."""
    store.add_days(base.select(*base_ops.BASE_COLUMNS, "bucket_us", "bucket_date"), base_path, "bucket_date", dates, in_time_order=True)


def load_base_range(spark: SparkSession, root: str, aliases: DataFrame, base_path: str,
                    start: str, end: str) -> DataFrame:
    """Build and store the base of the local bucket dates start..end; return the stored rows.

    Observations of the last minutes before ``start`` that round into it
    count, those of ``end`` that round into the next day belong to that day.
    So ranges can be loaded in any order, and again.
    """
    lo, hi = tables.local_day_range(start, end)
    jams = tables.read_jams_ranges(spark, root, [(lo - HALF_BUCKET_US, hi + HALF_BUCKET_US)])
    dates = store.day_range(start, end)
    base = _base_of(clean.dedup_observations(clean.map_streets(jams, aliases))).where(F.col("bucket_date").between(F.lit(dates[0]), F.lit(dates[-1])))
    _write(base, base_path, dates)
    return _read_latest(spark, base_path, start, end).select(*base_ops.BASE_COLUMNS)


def touched_dates(jams: DataFrame, minutes: int = 30) -> list[dt.date]:
    """Local bucket dates that rows of newly loaded partitions round into (a short list)."""
    us = tf.round_micros(tf.local_micros("pub_utc_date"), minutes)
    rows = jams.select(tf.local_date(us).alias("d")).distinct().collect()
    return sorted(r["d"] for r in rows if r["d"] is not None)


def refresh_base(spark: SparkSession, root: str, aliases: DataFrame, base_path: str,
                 load_dates: list[dt.date]) -> list[dt.date]:
    """Rebuild the bucket dates touched by the given load partitions; return them."""
    jams = tables.read_table(spark, root, "jams")
    load_date = F.make_date("year", "month", "day")
    new_rows = jams.where(load_date.isin(*load_dates))
    dates = touched_dates(new_rows)
    rebuild_dates(lambda ranges: tables.read_jams_ranges(spark, root, ranges), aliases, base_path, dates)
    return dates


def rebuild_dates(jams_of: Callable[[list[tuple[int, int]]], DataFrame], aliases: DataFrame, base_path: str,
                  dates: list[dt.date], minutes: int = 30) -> None:
    """Store the base of the given bucket dates anew; ``jams_of`` reads the jam rows of local-microsecond ranges."""
    if dates:
        store_dates(observations(jams_of, aliases, dates), base_path, dates, minutes)


def observations(jams_of: Callable[[list[tuple[int, int]]], DataFrame], aliases: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Every observation that can round into one of the bucket dates, once each."""
    # Read date by date (a single late row for an old date does not widen the scan to a long range).
    ranges = [(tf.day_start_micros(d.isoformat()) - HALF_BUCKET_US,
               tf.day_start_micros(d.isoformat()) + tf.MICROS_PER_DAY + HALF_BUCKET_US) for d in dates]
    return clean.dedup_observations(clean.map_streets(jams_of(ranges), aliases))


def store_dates(deduped: DataFrame, base_path: str, dates: list[dt.date], minutes: int = 30) -> None:
    """Store the base of the given bucket dates anew from all their observations."""
    _write(_base_of(deduped, minutes).where(F.col("bucket_date").isin(*dates)), base_path, dates)


STORED_BASE_SCHEMA = ("category string, bucket timestamp_ntz, new_street string, street string, "
                      "line_geojson string, length_km double, week int, weekday string, "
                      "time_hm string, bucket_us long")


def _read_latest(spark: SparkSession, base_path: str, start: str | None = None,
                 end: str | None = None) -> DataFrame:
    """Rows of the newest version of each stored bucket date (optionally start..end)."""
    days = store.day_range(start, end) if start and end else None
    return store.read_days(spark, base_path, "bucket_date", STORED_BASE_SCHEMA, days, newest=True)


def read_base(spark: SparkSession, base_path: str) -> DataFrame:
    """The stored base with its public columns."""
    return _read_latest(spark, base_path).select(*base_ops.BASE_COLUMNS)


def read_internal(spark: SparkSession, base_path: str, start: str | None = None,
                  end: str | None = None) -> DataFrame:
    """The stored base in the internal form of the profile operators.

    With ``start`` / ``end`` (local dates) only the bucket-date partitions of
    that range are listed and read.
    """
    stored = _read_latest(spark, base_path, start, end)
    return stored.select("category", "bucket_us", "new_street", "street", "line_geojson", "length_km")


# Column layout of a base exported as CSV: bucket as text, length in metres.
# Nulls are written as \N so that empty texts (an empty geometry) stay empty.
CSV_NULL = "\\N"
BASE_CSV_SCHEMA = ("category string, bucket string, new_street string, street string, "
                   "line_geojson string, length_m double, week int, weekday string, time_hm string")


def export_base_csv(base: DataFrame, path: str) -> None:
    """Write base rows (public columns) as CSV with a header; lengths in metres."""
    (base.select("category", F.date_format("bucket", "yyyy-MM-dd HH:mm:ss").alias("bucket"), "new_street",
                 "street", "line_geojson", (F.col("length_km") * 1000.0).alias("length_m"),
                 "week", "weekday", "time_hm")
     .write.option("header", True).option("nullValue", CSV_NULL)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def read_base_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV-exported base with an explicit schema: bucket parsed, metres to kilometres."""
    raw = (spark.read.schema(BASE_CSV_SCHEMA).option("header", True).option("mode", "FAILFAST")
           .option("nullValue", CSV_NULL).option("multiLine", True).csv(path))
    return raw.select("category", F.to_timestamp_ntz("bucket", F.lit("yyyy-MM-dd HH:mm:ss")).alias("bucket"),
                      "new_street", "street", "line_geojson", (F.col("length_m") / 1000.0).alias("length_km"),
                      "week", "weekday", "time_hm")

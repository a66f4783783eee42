"""Building-block queries of the loader, each exposed on its own.

scan -> clean rows -> local time -> alias mapping -> dedup; plus the alias
resolution and the time labels of every publication instant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamcurve.functions import timefn as tf
from jamcurve.operators import clean
from jamcurve.plans.common import DEFAULT_END, DEFAULT_START, alias_streets, aliases, deduplicated
from jamcurve.sources import tables

LOADER_COLUMNS = ["pub_utc_date", "street", "level", "length", "line_geojson"]


def scan_jams(spark: SparkSession, root: str, start: str = DEFAULT_START,
              end: str = DEFAULT_END) -> DataFrame:
    """Jam rows of local dates start..end (whole days), severe, in the city.

    The load-date partition filter is widened for late rows; the exact
    range is applied on the publication instant.
    """
    lo, hi = tables.local_day_range(start, end)
    jams = tables.read_jams(spark, root, lo, hi)
    return clean.severe_city(jams).select(*LOADER_COLUMNS)


def street_alias_map(spark: SparkSession, root: str) -> DataFrame:
    """One readable name per raw street: first alias line wins; fan-out counted."""
    return clean.alias_lookup(tables.read_table(spark, root, "street_aliases")) \
        .select("street", "new_street", "line_no", "n_aliases")


def known_streets(spark: SparkSession, root: str) -> DataFrame:
    """Clean rows: severe, in the city, street listed in the alias file."""
    jams = tables.read_table(spark, root, "jams")
    rows = clean.severe_city(jams).where(F.col("street").isNotNull())
    return rows.join(alias_streets(spark, root), "street", "left_semi").select(*LOADER_COLUMNS)


def _instants(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, "jams").select("pub_utc_date").distinct() \
        .withColumn("us", tf.local_micros("pub_utc_date"))


def local_time(spark: SparkSession, root: str) -> DataFrame:
    """Local wall time (UTC - 3 h) of every publication instant, with date parts."""
    return _instants(spark, root).select(
        "pub_utc_date", tf.ntz_from_micros("us").alias("ts_local"),
        tf.local_date("us").alias("local_date"), tf.hour_of("us").alias("hour"),
        tf.minute_of("us").alias("minute"))


def round_bucket(spark: SparkSession, root: str) -> DataFrame:
    """Nearest 30- and 5-minute buckets of every instant, halves to even."""
    return _instants(spark, root).select(
        "pub_utc_date", tf.ntz_from_micros(tf.round_micros("us", 30)).alias("b30"),
        tf.ntz_from_micros(tf.round_micros("us", 5)).alias("b5"))


def day_type(spark: SparkSession, root: str) -> DataFrame:
    """Weekday number, business-day/weekend class and slot label of each 30-minute bucket."""
    b30 = tf.round_micros("us", 30)
    week = tf.weekday_number(b30)
    return _instants(spark, root).select(
        "pub_utc_date", week.alias("week"), tf.day_class(week).alias("weekday"),
        tf.hm_label(b30).alias("time_hm"))


def map_streets(spark: SparkSession, root: str) -> DataFrame:
    """Clean rows with readable names, one row per matching alias line."""
    jams = tables.read_table(spark, root, "jams")
    mapped = clean.map_streets(jams, aliases(spark, root))
    return mapped.select(tf.ntz_from_micros("ts_us").alias("ts_local"), "street", "new_street",
                         "line_no", "level", "length", "line_geojson")


def dedup_jams(spark: SparkSession, root: str) -> DataFrame:
    """One observation per (local instant, geometry) by the loader's order."""
    return deduplicated(spark, root).select(
        tf.ntz_from_micros("ts_us").alias("ts_local"), "line_geojson", "street", "new_street",
        "level", "length", "line_no")


def distinct_segments_approx(spark: SparkSession, root: str, log2_size: int = 14) -> DataFrame:
    """Approximate count of distinct segment geometries per street (HyperLogLog sketches, exact for small streets).

    Only fixed-size sketches cross the shuffle, not the geometry texts.  Sketches
    leave out empty texts, hence the prefix.
    """
    return (deduplicated(spark, root)
            .groupBy("new_street")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), "line_geojson"), log2_size)).cast("double").alias("n_segments")))

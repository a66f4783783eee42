"""Live-feed building blocks: 5-minute buckets, the live log, the latest map, live profiles.

Shared by the batch queries and the streaming recorder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jamcurve.functions import geo
from jamcurve.functions import timefn as tf
from jamcurve.sources import feed


def with_bucket5(rows: DataFrame) -> DataFrame:
    """Add ``bucket5_us`` (nearest 5 minutes, halves to even) and its ``time_hm`` label."""
    b5 = tf.round_micros("ts_us", 5)
    return rows.withColumn("bucket5_us", b5).withColumn("time_hm", tf.hm_label("bucket5_us"))


def live_log_rows(deduped: DataFrame) -> DataFrame:
    """Deduplicated live rows in the live-log shape."""
    rows = with_bucket5(deduped)
    return rows.select(feed.ts_local(), "street", "level", "length",
                       tf.ntz_from_micros("bucket5_us").alias("bucket5"), "time_hm", "line")


def snapshot_entries(entries: DataFrame, docs: DataFrame) -> DataFrame:
    """Severe known-street jams of the newest publication, each jam once.

    The newest publication is the greatest endTime among all valid ``docs``
    (whether or not it holds a severe jam); it is found by a global max and
    matched back by an equi-join on the publication instant.
    """
    latest = feed.valid_documents(docs).agg(F.max("end_ts").alias("end_ts"))
    newest = entries.join(F.broadcast(latest), "end_ts", "left_semi")
    return (newest.groupBy("end_ts", "jam_uuid")
            .agg(F.max(F.struct("level", "line")).alias("j"))
            .select("end_ts", "jam_uuid", F.col("j.level").alias("level"), F.col("j.line").alias("line")))


def snapshot_points(jams: DataFrame) -> DataFrame:
    """One row per (jam, point) of the snapshot jams: lat = y, lon = x, level, local time."""
    return (jams.select(tf.ntz_from_micros(tf.local_micros("end_ts")).alias("ts_local"), "jam_uuid",
                        "level", F.posexplode("line").alias("pos", "p"))
            .select("ts_local", "jam_uuid", F.col("pos").cast("int").alias("pos"),
                    F.col("p.y").alias("lat"), F.col("p.x").alias("lon"), "level"))


def live_profile_of(sums: DataFrame, as_of: str) -> DataFrame:
    """(category, time_hm, length_km): live profiles of the day ``as_of`` from five-minute sums per street.

    Buckets from ``as_of`` 00:00 to the next day's 00:00 count, both included.
    """
    lo = tf.day_start_micros(as_of)
    km = F.stack(F.lit(2), F.lit("3-4-5"), F.col("whole_km"), F.lit("4-5"), F.col("severe_km")).alias("category", "km")
    today = sums.where(F.col("bucket_us").between(lo, lo + tf.MICROS_PER_DAY)).select("street", tf.hm_label("bucket_us").alias("time_hm"), km).where("km is not null")
    means = today.groupBy("category", "time_hm", "street").agg(F.avg("km").alias("km"))
    return means.groupBy("category", "time_hm").agg(F.sum("km").alias("length_km"))


def feed_jam_rows(docs: DataFrame) -> DataFrame:
    """Feed entries in the shape of the historical jam table, one per (publication, jam)."""
    entries = feed.jam_entries(docs)
    one = (entries.groupBy(F.col("end_ms_ts").alias("pub_utc_date"), "jam_uuid")
           .agg(F.max(F.struct("city", "street", "level", "length", "speed", "delay",
                               "road_type", "line")).alias("e")))
    day = tf.utc_date("pub_utc_date")
    return one.select(
        "pub_utc_date", "jam_uuid", "e.city", "e.street", "e.level", "e.length",
        F.col("e.speed").alias("speed_kmh"), F.col("e.delay").alias("delay_s"), "e.road_type",
        geo.line_to_geojson("e.line").alias("line_geojson"),
        F.year(day).alias("year"), F.month(day).alias("month"), F.dayofmonth(day).alias("day"))

"""Alerts for streets that are more congested than usual, corrected as documents arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jamcurve.functions import timefn as tf
from jamcurve.operators import base as base_ops
from jamcurve.operators import clean
from jamcurve.operators.live import feed_jam_rows
from jamcurve.streaming import live_store, recorder

STREET_KM = "bucket_us long, new_street string, km double"


def street_km(base: DataFrame) -> DataFrame:
    """Kilometres per 30-minute bucket and street, category 3-4-5; null where no length is known."""
    return base.where(F.col("category") == base_ops.CATEGORY_ALL).groupBy("bucket_us", "new_street").agg(F.sum("length_km").alias("km"))


def usual_levels(base: DataFrame) -> DataFrame:
    """Mean and sample deviation of each street's kilometres by time of day and day type."""
    slot = [tf.hm_label("bucket_us").alias("time_hm"), tf.day_class(tf.weekday_number("bucket_us")).alias("weekday")]
    return street_km(base).where("km is not null").groupBy("new_street", *slot).agg(F.avg("km").alias("mean_km"), F.stddev_samp("km").alias("std_km"))


def start_street_km(spark: SparkSession, feed_path: str, aliases: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                    processing_time: str | None = "5 minutes", max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep each live bucket's kilometres per street up to date from landing feed documents."""
    def update(docs: DataFrame, batch: int) -> None:
        mapped = clean.map_streets(feed_jam_rows(docs), aliases).select("ts_us", "line_geojson", "street", "new_street", "line_no", "level", "length")
        live_store.update_buckets(mapped, path, 30, lambda rows: street_km(base_ops.segment_base(clean.dedup_observations(rows), 30)))

    stream = recorder.read_feed_stream(spark, feed_path, max_files_per_trigger)
    return recorder._start(stream.writeStream.foreachBatch(update), checkpoint, available_now, processing_time)


def read_alerts(spark: SparkSession, path: str, usual: DataFrame, days: list | None = None) -> DataFrame:
    """The alerts that hold by what has arrived so far, of all buckets or those of the given local days.

    A street is reported while its kilometres exceed the usual mean by more
    than one deviation, so documents that lower them withdraw the alert.
    """
    live = live_store.read_results(spark, path, STREET_KM, days)
    slotted = live.withColumns({"time_hm": tf.hm_label("bucket_us"), "weekday": tf.day_class(tf.weekday_number("bucket_us"))})
    return slotted.join(usual, ["new_street", "time_hm", "weekday"]).where(F.col("km") > F.col("mean_km") + F.col("std_km")).select(
        tf.ntz_from_micros("bucket_us").alias("bucket"), "new_street", "km", "mean_km", "std_km")

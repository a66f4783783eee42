"""Live results kept up to date by time bucket.

Each micro-batch adds its rows to the days they belong to, then recomputes just
the buckets it touched from all their rows.  So a bucket is final once its
documents are in, a late document opens it again, and readers open only the
days that they ask for.  Recomputing a bucket again changes nothing, which
makes a repeated micro-batch harmless.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jamcurve.functions import timefn as tf
from jamcurve.jobs import store
from jamcurve.sources import feed
from jamcurve.streaming import recorder

SUMS_SCHEMA = "bucket_us long, street string, length_km double, n_jams long, whole_km double, severe_km double"


def update_buckets(rows: DataFrame, path: str, minutes: int, summary: Callable[[DataFrame], DataFrame]) -> None:
    """Add ``rows`` (with ``ts_us``) to ``path``/rows and bring the results of their buckets in ``path``/results up to date.

    ``summary`` turns all rows of some buckets into results with ``bucket_us``.
    """
    spark = rows.sparkSession
    bucketed = rows.withColumn("bucket_us", tf.round_micros("ts_us", minutes)).persist()
    try:
        touched = bucketed.select("bucket_us").distinct().withColumn("day", tf.local_date("bucket_us")).persist()
        days = [r["day"] for r in touched.select("day").distinct().collect()]
        if days:
            store.add_days(bucketed.withColumn("day", tf.local_date("bucket_us")), f"{path}/rows", "day", days)
            every = store.read_days(spark, f"{path}/rows", "day", bucketed.schema, days)
            results = summary(every.join(touched, ["day", "bucket_us"], "left_semi"))
            store.add_days(results.withColumn("day", tf.local_date("bucket_us")), f"{path}/results", "day", days)
        touched.unpersist()
    finally:
        bucketed.unpersist()


def read_results(spark: SparkSession, path: str, schema: str, days: list[dt.date] | None = None) -> DataFrame:
    """The newest results of every bucket, or of those of the given local days."""
    results = store.read_days(spark, f"{path}/results", "day", schema, days)
    newest = F.max("v").over(Window.partitionBy("bucket_us"))
    return results.withColumn("newest", newest).where("v = newest").drop("newest", "v", "day")


def street_sums(rows: DataFrame) -> DataFrame:
    """Per five-minute bucket and raw street: kilometres, jams, and the kilometres of rows without nulls, in all and of level 4 and 5."""
    whole = F.when(F.col("line").isNotNull(), F.col("length"))
    km = lambda length: F.sum(length) / 1000.0
    one = rows.groupBy("bucket_us", "ts_us", "street", "line").agg(F.max(F.struct("level", "length")).alias("m")).select("*", "m.*")
    return one.groupBy("bucket_us", "street").agg(
        km("length").alias("length_km"), F.count("*").alias("n_jams"), km(whole).alias("whole_km"), km(F.when(F.col("level") >= 4, whole)).alias("severe_km"))


def start_live_sums(spark: SparkSession, feed_path: str, streets: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                    processing_time: str | None = "5 minutes", max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the five-minute sums of severe jams on known streets up to date from landing feed documents."""
    def update(docs: DataFrame, batch: int) -> None:
        seen = feed.dedup_live(feed.severe_known(feed.jam_entries(docs), streets))
        update_buckets(seen, path, 5, street_sums)

    stream = recorder.read_feed_stream(spark, feed_path, max_files_per_trigger)
    return recorder._start(stream.writeStream.foreachBatch(update), checkpoint, available_now, processing_time)


def read_live_sums(spark: SparkSession, path: str, days: list[dt.date] | None = None) -> DataFrame:
    """The current sums, of all buckets or those of the given local days."""
    return read_results(spark, path, SUMS_SCHEMA, days)

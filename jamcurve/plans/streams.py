"""Streaming queries run to completion over the landed feed documents.

Each function starts its Structured Streaming job with an ``availableNow``
trigger into fresh folders below the shared work root (``spark.checkpoint.dir``),
waits for it to drain the landing table, and returns the stored result as a
batch DataFrame.  In production the same ``start_*`` functions run with a
processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamcurve.functions import timefn as tf
from jamcurve.plans.common import DEFAULT_AS_OF, alias_streets, aliases, live_sums_path, segment_base
from jamcurve.session import fresh_dir
from jamcurve.sources import tables
from jamcurve.sources.feed import ts_local
from jamcurve.streaming import alerts, live_store, recorder


def _feed_path(root: str) -> str:
    return tables.table_path(root, "feed_docs")


def stream_feed(spark: SparkSession, root: str) -> DataFrame:
    """Flattened severe known-street entries of the feed, one row per (doc_id, idx)."""
    out, chk = fresh_dir(spark, "stream-feed"), fresh_dir(spark, "stream-feed-chk")
    q = recorder.start_feed_stream(spark, _feed_path(root), alias_streets(spark, root), out, chk)
    q.awaitTermination()
    return recorder.read_feed_entries(spark, out)


def _live_dedup_log(spark: SparkSession, root: str, on_time_only: bool = False) -> str:
    log, chk = fresh_dir(spark, "live-dedup"), fresh_dir(spark, "live-dedup-chk")
    q = recorder.start_live_dedup(spark, _feed_path(root), alias_streets(spark, root), log, chk,
                                  on_time_only=on_time_only)
    q.awaitTermination()
    return log


def stream_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Live observations without repeats: one row per (local instant, raw street, line)."""
    rows = recorder.read_live_dedup(spark, _live_dedup_log(spark, root))
    return rows.select(ts_local(), "street", "line", "level", "length")


def stream_5min(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute live kilometres per raw street, each bucket recomputed when the stream brings rows for it."""
    sums = live_store.read_live_sums(spark, live_sums_path(spark, root))
    return sums.select(tf.ntz_from_micros("bucket_us").alias("bucket5"), "street", tf.hm_label("bucket_us").alias("time_hm"), "length_km", "n_jams")


def stream_on_time_5min(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute sums from documents landed within 15 minutes of publication.

    The late documents left out are written by a second query to a side table.
    """
    late, chk = fresh_dir(spark, "late-docs"), fresh_dir(spark, "late-docs-chk")
    side = recorder.start_late_doc_log(spark, _feed_path(root), late, chk)
    result = recorder.read_street_5min(spark, _live_dedup_log(spark, root, on_time_only=True))
    side.awaitTermination()
    return result


def stream_street_latest(spark: SparkSession, root: str) -> DataFrame:
    """Per raw street: its latest five-minute bucket and that bucket's kilometres."""
    sums = stream_5min(spark, root)
    latest = F.max_by(F.struct("bucket5", "length_km", "n_jams"), "bucket5")
    return (sums.groupBy("street").agg(latest.alias("l"))
            .select("street", F.col("l.bucket5").alias("last_bucket5"), "l.length_km", "l.n_jams"))


def live_feed_recorder(spark: SparkSession, root: str) -> DataFrame:
    """Run the recorder over the landing table; return the live log it appended."""
    log = fresh_dir(spark, "live-log")
    snapshot = fresh_dir(spark, "live-map")
    quarantine = fresh_dir(spark, "feed-quarantine")
    chk = fresh_dir(spark, "recorder-chk")
    q = recorder.start_recorder(spark, _feed_path(root), alias_streets(spark, root), log, snapshot,
                                quarantine, chk)
    q.awaitTermination()
    return recorder.read_live_log(spark, log)


def street_alerts(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Streets whose live kilometres exceed their usual level before ``as_of`` by more than one deviation."""
    path = fresh_dir(spark, "alerts")
    alerts.start_street_km(spark, _feed_path(root), aliases(spark, root), path, fresh_dir(spark, "alerts-chk")).awaitTermination()
    until = tf.day_start_micros(as_of)
    history = segment_base(spark, root, 30, None, until).where(F.col("bucket_us") < until)
    return alerts.read_alerts(spark, path, alerts.usual_levels(history))

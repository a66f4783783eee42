"""Structured Streaming jobs over landed feed documents.

* :func:`start_feed_stream` -- flattened severe known-street entries.
* :func:`start_live_dedup` -- observations with their greatest (level, length);
  five-minute sums per street are taken from them when they are read.
* :func:`start_recorder` -- the recorder: per micro-batch it quarantines unusable
  documents, appends the live log and refreshes the latest-map snapshot, never
  with an older publication.

Every stream appends each micro-batch to a log, one folder per micro-batch, and
readers merge repeats.  No stream keeps state or has a watermark, so documents
count however late and in whatever order they land.  A micro-batch replayed
after a failure finds its committed folder and adds nothing, so a restart
neither loses nor duplicates rows.  Nothing is overwritten or deleted.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from jamcurve import schemas
from jamcurve.functions import timefn as tf
from jamcurve.jobs import store
from jamcurve.operators.live import live_log_rows, snapshot_entries, snapshot_points
from jamcurve.sources import feed

# A document is on time when it lands at most this long after its publication.
ON_TIME_LIMIT_MINUTES = 15


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a folder as is, a single file as a glob."""
    fs, hpath = store._fs(spark, path)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed feed documents as a stream, with the explicit table schema."""
    reader = spark.readStream.schema(schemas.FEED_DOCS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, path))


def on_time(docs: DataFrame, minutes: int = ON_TIME_LIMIT_MINUTES) -> DataFrame:
    """Documents that landed at most ``minutes`` after their publication (data time only)."""
    end_ms = feed.end_time_millis(feed.end_time_text("payload"))
    return docs.where(F.col("received_at") <= end_ms + F.expr(f"INTERVAL {minutes} MINUTES"))


def late_docs(docs: DataFrame, minutes: int = ON_TIME_LIMIT_MINUTES) -> DataFrame:
    """Valid documents that landed later than ``minutes`` after their publication."""
    valid = feed.valid_documents(docs)
    return (valid.where(F.col("received_at") > F.col("end_ms_ts") + F.expr(f"INTERVAL {minutes} MINUTES"))
            .select("doc_id", "zone", "received_at", "end_ms_ts"))


def _start(writer, checkpoint: str, available_now: bool, processing_time: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _start_log(spark: SparkSession, feed_path: str, rows: Callable[[DataFrame], DataFrame], log_path: str,
               checkpoint: str, available_now: bool, processing_time: str | None) -> StreamingQuery:
    """Append what ``rows`` makes of each micro-batch of documents to the log."""
    def write(docs: DataFrame, batch_id: int) -> None:
        store.write_batch_once(spark, rows(docs), log_path, batch_id)
    return _start(read_feed_stream(spark, feed_path).writeStream.foreachBatch(write), checkpoint, available_now,
                  processing_time)


def _log_schema(schema: str) -> T.StructType:
    """A log row: the given columns plus the stream, batch and attempt folder columns."""
    return T.StructType.fromDDL(schema).add("stream", "string").add("batch_id", "long").add("attempt", "string")


# --- flattened entries --------------------------------------------------------------------

FEED_LOG_SCHEMA = ("doc_id long, idx int, zone string, ts_local timestamp_ntz, street string, level int, "
                   "length double, line array<struct<x:double,y:double>>")


def start_feed_stream(spark: SparkSession, feed_path: str, streets: DataFrame, log_path: str,
                      checkpoint: str, available_now: bool = True,
                      processing_time: str | None = "5 minutes") -> StreamingQuery:
    """Append flattened severe entries of known streets."""
    def entries(docs: DataFrame) -> DataFrame:
        rows = feed.severe_known(feed.jam_entries(docs.dropDuplicates(["doc_id"])), streets)
        return rows.select("doc_id", "idx", "zone", feed.ts_local(), "street", "level", "length", "line")
    return _start_log(spark, feed_path, entries, log_path, checkpoint, available_now, processing_time)


def read_feed_entries(spark: SparkSession, log_path: str) -> DataFrame:
    """The flattened entries, those of a document that landed several times once."""
    log = store.read_or_empty(spark, log_path, _log_schema(FEED_LOG_SCHEMA))
    return log.dropDuplicates(["doc_id", "idx"]).drop("stream", "batch_id", "attempt")


# --- deduplicated live rows ---------------------------------------------------------------

LIVE_DEDUP_SCHEMA = "end_ts timestamp, street string, line array<struct<x:double,y:double>>, " \
                    "level int, length double"


def start_live_dedup(spark: SparkSession, feed_path: str, streets: DataFrame, log_path: str,
                     checkpoint: str, available_now: bool = True, on_time_only: bool = False,
                     processing_time: str | None = "5 minutes") -> StreamingQuery:
    """Append the greatest (level, length) per (publication, street, line); optionally of on-time documents only."""
    def observations(docs: DataFrame) -> DataFrame:
        rows = feed.severe_known(feed.jam_entries(on_time(docs) if on_time_only else docs), streets)
        return (rows.groupBy("end_ts", "street", "line").agg(F.max(F.struct("level", "length")).alias("m"))
                .select("end_ts", "street", "line", "m.level", "m.length"))
    return _start_log(spark, feed_path, observations, log_path, checkpoint, available_now, processing_time)


def read_live_dedup(spark: SparkSession, log_path: str) -> DataFrame:
    """Deduplicated live rows from the log (``max`` merges micro-batches exactly)."""
    log = store.read_or_empty(spark, log_path, _log_schema(LIVE_DEDUP_SCHEMA))
    return (log.withColumn("ts_us", tf.local_micros("end_ts"))
            .groupBy("ts_us", "street", "line")
            .agg(F.max(F.struct("level", "length")).alias("m"))
            .select("ts_us", "street", "line", "m.level", "m.length"))


def read_street_5min(spark: SparkSession, log_path: str) -> DataFrame:
    """Five-minute sums per raw street over the deduplicated live rows."""
    sums = (read_live_dedup(spark, log_path).groupBy(tf.round_micros("ts_us", 5).alias("bucket5_us"), "street")
            .agg((F.sum("length") / 1000.0).alias("length_km"), F.count("*").alias("n_jams")))
    return sums.select(tf.ntz_from_micros("bucket5_us").alias("bucket5"), "street",
                       tf.hm_label("bucket5_us").alias("time_hm"), "length_km", "n_jams")


def start_late_doc_log(spark: SparkSession, feed_path: str, log_path: str, checkpoint: str,
                       available_now: bool = True, processing_time: str | None = "5 minutes") -> StreamingQuery:
    """Side output of the on-time sums: the documents left out as late, once per micro-batch they land in."""
    return _start_log(spark, feed_path, lambda docs: late_docs(docs.dropDuplicates(["doc_id"])), log_path, checkpoint,
                      available_now, processing_time)


# --- recorder -----------------------------------------------------------------------------

def _recorder_batch(spark: SparkSession, streets: DataFrame, log_path: str, snapshot_path: str,
                    quarantine_path: str):
    def process(batch: DataFrame, batch_id: int) -> None:
        docs = batch.dropDuplicates(["doc_id"]).persist()
        try:
            bad = docs.withColumn("reason", feed.quarantine_reason("payload")).where(F.col("reason").isNotNull())
            store.write_batch_once(spark, bad, quarantine_path, batch_id)

            rows = feed.severe_known(feed.jam_entries(docs), streets)
            live = live_log_rows(feed.dedup_live(rows))
            store.write_batch_once(spark, live, log_path, batch_id)

            _refresh_snapshot(spark, docs, snapshot_entries(rows, docs), snapshot_path)
        finally:
            docs.unpersist()
    return process


LIVE_LOG_SCHEMA = ("ts_local timestamp_ntz, street string, level int, length double, "
                   "bucket5 timestamp_ntz, time_hm string, line array<struct<x:double,y:double>>")
SNAPSHOT_SCHEMA = "ts_local timestamp_ntz, jam_uuid long, pos int, lat double, lon double, level int"


def _publication_tag(ts) -> str:
    """Version-name prefix that sorts versions by publication time first."""
    return ts.strftime("%Y%m%d%H%M%S") + "-"


def read_snapshot(spark: SparkSession, snapshot_path: str) -> DataFrame | None:
    """The stored latest map (newest publication, newest version of it); None before the first."""
    path = store.latest_version_path(spark, snapshot_path)
    if path is None:
        return None
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(path)


def _stored_publication(spark: SparkSession, snapshot_path: str):
    path = store.latest_version_path(spark, snapshot_path)
    if path is None:
        return None
    return dt.datetime.strptime(path.rsplit("/v=", 1)[1].split("-")[0], "%Y%m%d%H%M%S")


def _refresh_snapshot(spark, docs: DataFrame, jams: DataFrame, snapshot_path: str) -> None:
    """Store the batch's newest publication as the latest map, never an older one.

    The publication is the newest valid document of the batch, whether or not
    it holds a severe jam (then the snapshot is empty).  Each refresh writes a
    new version named by publication time, so the newest publication always
    wins; more documents of the stored publication (other zones, landing in a
    later batch) are merged into a new version of it.
    """
    newest = (feed.valid_documents(docs).agg(F.max("end_ts").alias("t"))
              .select(tf.ntz_from_micros(tf.local_micros("t"))).first()[0])
    if newest is None:
        return
    stored = _stored_publication(spark, snapshot_path)
    if stored is not None and stored > newest:
        return
    points = snapshot_points(jams)
    if stored is not None and stored == newest:
        points = points.unionByName(read_snapshot(spark, snapshot_path)).dropDuplicates(["jam_uuid", "pos"])
    store.write_version(points, snapshot_path, _publication_tag(newest))


def start_recorder(spark: SparkSession, feed_path: str, streets: DataFrame, log_path: str,
                   snapshot_path: str, quarantine_path: str, checkpoint: str,
                   available_now: bool = True, processing_time: str | None = "5 minutes",
                   max_files_per_trigger: int | None = None) -> StreamingQuery:
    """The live recorder: quarantine, append the live log, refresh the latest map."""
    docs = read_feed_stream(spark, feed_path, max_files_per_trigger)
    writer = docs.writeStream.foreachBatch(
        _recorder_batch(spark, streets, log_path, snapshot_path, quarantine_path))
    return _start(writer, checkpoint, available_now, processing_time)


def read_live_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The recorded live log, repeats across micro-batches merged (greatest level, length)."""
    log = store.read_or_empty(spark, log_path, _log_schema(LIVE_LOG_SCHEMA))
    return (log.groupBy("ts_local", "street", "line")
            .agg(F.max(F.struct("level", "length", "bucket5", "time_hm")).alias("m"))
            .select("ts_local", "street", "m.level", "m.length", "m.bucket5", "m.time_hm", "line"))

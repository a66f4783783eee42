"""Landed feed documents: validation, parsing and flattening of jam entries.

Every function works on a batch or a streaming DataFrame of ``feed_docs``
rows (doc_id, zone, received_at, payload); parsing is a native ``from_json``
with an explicit document schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jamcurve import schemas
from jamcurve.domain import SAO_PAULO
from jamcurve.functions import timefn as tf

# Publication time format of the feed: 'YYYY-MM-DD HH:MM:SS:mmm' (UTC).
END_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}:\d{3}$"


def end_time_text(payload: Column | str = "payload") -> Column:
    return F.get_json_object(F.col(payload) if isinstance(payload, str) else payload, "$.endTime")


def end_time_second(end_time: Column) -> Column:
    """endTime with its last 4 characters (':mmm') cut, read as a UTC instant to the second."""
    return _try_utc(F.substring(end_time, 1, 19))


def _try_utc(text: Column) -> Column:
    # Parse the wall-clock text as UTC whatever the session time zone.
    return F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))


def end_time_millis(end_time: Column) -> Column:
    """endTime read to the millisecond as a UTC instant."""
    text = F.concat(F.substring(end_time, 1, 19), F.lit("."), F.substring(end_time, 21, 3), F.lit("Z"))
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss.SSSX"))


def quarantine_reason(payload: Column | str = "payload") -> Column:
    """First reason a document is unusable, or null for a valid one.

    'unparseable': not a complete JSON object; 'no_end_time': endTime missing
    or not a valid 'YYYY-MM-DD HH:MM:SS:mmm'; 'no_jams': jams missing or not
    an array.
    """
    p = F.col(payload) if isinstance(payload, str) else payload
    end = end_time_text(p)
    end_ok = end.rlike(END_TIME_PATTERN) & end_time_millis(end).isNotNull()
    # Read as the first of two array elements, so that nothing may follow the object.
    listed = F.from_json(F.concat(F.lit("["), p, F.lit(",0]")), "array<string>")
    whole = F.json_object_keys(p).isNotNull() & (F.size(listed) == 2)
    return (F.when(~F.coalesce(whole, F.lit(False)), F.lit("unparseable"))
            .when(~F.coalesce(end_ok, F.lit(False)), F.lit("no_end_time"))
            .when(F.from_json(p, "jams array<string>")["jams"].isNull(), F.lit("no_jams")))


def usable_documents(docs: DataFrame) -> DataFrame:
    """Documents that no reason puts in quarantine, with ``end_ts`` (to the second)."""
    return docs.where(quarantine_reason("payload").isNull()).withColumn("end_ts", end_time_second(end_time_text("payload")))


def valid_documents(docs: DataFrame) -> DataFrame:
    """Documents that parse, with ``end_ts`` (to the second), ``end_ms_ts`` and parsed ``doc``."""
    return (usable_documents(docs)
            .withColumn("end_ms_ts", end_time_millis(end_time_text("payload")))
            .withColumn("doc", F.from_json("payload", schemas.FEED_PAYLOAD)))


def jam_entries(docs: DataFrame) -> DataFrame:
    """One row per (document, jam entry) of the valid documents, ``idx`` 0-based."""
    valid = valid_documents(docs)
    flat = valid.select("doc_id", "zone", "received_at", "end_ts", "end_ms_ts",
                        F.posexplode("doc.jams").alias("idx", "j"))
    return flat.select("doc_id", F.col("idx").cast("int").alias("idx"), "zone", "received_at",
                       "end_ts", "end_ms_ts",
                       F.col("j.uuid").alias("jam_uuid"), F.col("j.city").alias("city"),
                       F.col("j.street").alias("street"), F.col("j.level").alias("level"),
                       F.col("j.length").alias("length"), F.col("j.speed").alias("speed"),
                       F.col("j.delay").alias("delay"), F.col("j.roadType").alias("road_type"),
                       F.col("j.line").alias("line"))


def severe_known(entries: DataFrame, streets: DataFrame) -> DataFrame:
    """Entries in the city with level >= 3 on a street the alias file lists (byte-exact).

    ``streets`` holds the distinct alias-file streets (a small, size-checked
    dimension); the join is a stream-static join when ``entries`` streams.
    Adds ``ts_us``: local microseconds of the publication second.
    """
    kept = entries.where((F.col("city") == F.lit(SAO_PAULO)) & (F.col("level") >= 3)
                         & F.col("street").isNotNull())
    return (kept.join(streets, "street", "left_semi")
            .withColumn("ts_us", tf.local_micros("end_ts")))


def ts_local(us: str = "ts_us") -> Column:
    return tf.ntz_from_micros(us).alias("ts_local")


def dedup_live(rows: DataFrame) -> DataFrame:
    """One row per (local instant, raw street, line): greatest level, then greatest length."""
    return (rows.groupBy("ts_us", "street", "line")
            .agg(F.max(F.struct("level", "length")).alias("m"))
            .select("ts_us", "street", "line", F.col("m.level").alias("level"),
                    F.col("m.length").alias("length")))

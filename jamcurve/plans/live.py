"""Live-feed queries in batch form over the landed feed documents.

The same transformations back the Structured Streaming jobs of
:mod:`jamcurve.streaming.recorder`; run over the whole landing table they give
the final state that the streams converge to.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jamcurve import schemas
from jamcurve.functions import timefn as tf
from jamcurve.jobs.feed_append import append_feed
from jamcurve.operators import profile
from jamcurve.operators.live import feed_jam_rows, live_profile_of, snapshot_entries, snapshot_points
from jamcurve.plans.common import DEFAULT_AS_OF, alias_streets, live_sums_path, segment_base
from jamcurve.plans.indicators import scan_baseline
from jamcurve.session import fresh_dir
from jamcurve.sources import feed, tables
from jamcurve.streaming import live_store


def feed_docs(spark: SparkSession, root: str) -> DataFrame:
    """The landed feed documents, read with their explicit schema."""
    return tables.read_table(spark, root, "feed_docs")


def live_rows(spark: SparkSession, root: str, docs: DataFrame | None = None) -> DataFrame:
    """Severe jam entries on known streets in the city (internal, with ``ts_us``)."""
    docs = feed_docs(spark, root) if docs is None else docs
    return feed.severe_known(feed.jam_entries(docs), alias_streets(spark, root))


def quarantined_documents(docs: DataFrame) -> DataFrame:
    """Unusable documents, one row per doc_id, with reason and payload.

    The reason is computed row by row before any shuffle; only failing
    documents are then reduced to one row per id.
    """
    bad = docs.withColumn("reason", feed.quarantine_reason("payload")).where(F.col("reason").isNotNull())
    return (bad.groupBy("doc_id")
            .agg(F.min(F.struct("zone", "received_at", "reason", "payload")).alias("d"))
            .select("doc_id", "d.zone", "d.received_at", "d.reason", "d.payload"))


def feed_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Write unusable documents with their payload to a quarantine table; report them."""
    path = fresh_dir(spark, "feed-quarantine")
    quarantined_documents(feed_docs(spark, root)).write.parquet(path)
    stored = spark.read.schema("doc_id long, zone string, received_at timestamp, reason string, "
                               "payload string").parquet(path)
    return stored.select("doc_id", "zone", "received_at", "reason")


def feed_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of five-minute slots in which a zone delivered no usable document while the feed was recorded.

    ``n_partial`` of a gap's slots have documents of other zones: live sums
    exist there but are too low.  A zone that never delivered has one gap, the
    whole recording; without any usable document there is no recording and no gap.
    """
    width = 5 * tf.MICROS_PER_MINUTE
    path = fresh_dir(spark, "feed-slots")
    feed.usable_documents(feed_docs(spark, root)).select("zone", tf.round_micros(tf.local_micros("end_ts"), 5).alias("slot")).distinct().write.parquet(path)
    seen = spark.read.schema("zone string, slot long").parquet(path)
    first, last = seen.select(F.min("slot")).scalar(), seen.select(F.max("slot")).scalar()
    # The slots just outside the recording close the gaps at its ends.
    zones = tables.read_table(spark, root, "zones").select(F.col("name").alias("zone")).distinct()
    ends = zones.select("zone", F.explode(F.array(first - width, last + width)).alias("slot"))
    following = F.lead("slot").over(Window.partitionBy("zone").orderBy("slot"))
    gaps = (seen.join(zones, "zone", "left_semi").union(ends).withColumn("next", following).where(F.col("next") - F.col("slot") > width)
            .select("zone", (F.col("slot") + width).alias("start"), (F.col("next") - width).alias("end")))
    missing = gaps.withColumn("slot", F.explode(F.sequence("start", "end", F.lit(width).cast("long"))))
    return (missing.join(seen.select("slot", F.lit(1).alias("partial")).distinct(), "slot", "left").groupBy("zone", "start", "end")
            .agg(F.count(F.lit(1)).alias("n_slots"), F.count("partial").alias("n_partial"))
            .select("zone", tf.ntz_from_micros("start").alias("start_slot"), tf.ntz_from_micros("end").alias("end_slot"), "n_slots", "n_partial"))


def union_zones(spark: SparkSession, root: str) -> DataFrame:
    """Per publication, zone and jam one row: each zone document counted once."""
    entries = feed.jam_entries(feed_docs(spark, root))
    return (entries.groupBy(F.col("end_ts").alias("end_time_utc"), "zone", "jam_uuid")
            .agg(F.max(F.struct("street", "level", "length")).alias("e"))
            .select("end_time_utc", "zone", "jam_uuid", "e.street", "e.level", "e.length"))


def stream_zone_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Jams that two or more overlapping zones report in the same publication."""
    rows = union_zones(spark, root)
    return (rows.groupBy("end_time_utc", "jam_uuid")
            .agg(F.sort_array(F.collect_set("zone")).alias("zones"))
            .withColumn("n_zones", F.size("zones").cast("int"))
            .where(F.col("n_zones") >= 2)
            .select("end_time_utc", "jam_uuid", "n_zones", "zones"))


def live_map_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Points of the severe known-street jams of the newest feed publication."""
    docs = feed_docs(spark, root)
    return snapshot_points(snapshot_entries(live_rows(spark, root, docs), docs))


def live_map_45(spark: SparkSession, root: str) -> DataFrame:
    """Latest live map as one polyline sequence with null separators, level-3 points removed.

    Each jam contributes its points unless its level is 3, then always one
    separator row (a null level is not 3).  Row numbers come from a running
    sum of these sizes over the jams of the single newest publication.
    """
    docs = feed_docs(spark, root)
    jams = snapshot_entries(live_rows(spark, root, docs), docs).where(F.size("line") > 0)
    sized = jams.withColumn(
        "n", F.when(F.col("level") == 3, F.lit(0)).otherwise(F.size("line")) + 1)
    w = Window.partitionBy("end_ts").orderBy("jam_uuid") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sized = sized.withColumn("offset", F.sum("n").over(w) - F.col("n"))
    kept_points = F.when(F.col("level") == 3, F.array().cast("array<struct<x:double,y:double>>")) \
        .otherwise(F.col("line"))
    rows = F.concat(
        F.transform(kept_points, lambda p: F.struct(p["y"].alias("lat"), p["x"].alias("lon"),
                                                    F.col("level").alias("level"))),
        F.array(F.struct(F.lit(None).cast("double").alias("lat"), F.lit(None).cast("double").alias("lon"),
                         F.lit(None).cast("int").alias("level"))))
    return (sized.select("offset", F.posexplode(rows).alias("pos", "r"))
            .select((F.col("offset") + F.col("pos") + 1).cast("long").alias("row_no"),
                    "r.lat", "r.lon", "r.level"))


def feed_to_jams(spark: SparkSession, root: str) -> DataFrame:
    """Append the feed to a jam table and return that table."""
    target, ledger = fresh_dir(spark, "feed-jams"), fresh_dir(spark, "feed-jams-ledger")
    append_feed(spark, feed_docs(spark, root), feed_jam_rows, target, ledger)
    return spark.read.schema(schemas.JAMS).parquet(target).select(*schemas.JAMS.fieldNames())


# --- live profiles ------------------------------------------------------------------------

def live_category_profiles(spark: SparkSession, root: str, as_of: str) -> DataFrame:
    """Both categories' live profiles of a day, from the stored sums of that day and the next."""
    day = dt.date.fromisoformat(as_of)
    sums = live_store.read_live_sums(spark, live_sums_path(spark, root), [day, day + dt.timedelta(days=1)])
    return live_profile_of(sums, as_of)


def live_profile(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Today's live 5-minute congestion profile, category 3-4-5, raw street names."""
    return live_category_profiles(spark, root, as_of).where("category = '3-4-5'").select("time_hm", "length_km")


def live_category_view(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Both categories' live profiles on all published baseline slots of the category."""
    live = live_category_profiles(spark, root, as_of).withColumnRenamed("length_km", "live_km")
    base = scan_baseline(spark, root)
    return (base.join(live, ["category", "time_hm"], "left")
            .select("category", "time_hm", "live_km", "mean", "mean_m10", "mean_p10"))


def live_vs_baseline(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Today's live profile on all 288 slots of the published 3-4-5 baseline."""
    live = live_profile(spark, root, as_of).withColumnRenamed("length_km", "live_km")
    base = scan_baseline(spark, root).where(F.col("category") == "3-4-5")
    return (base.join(live, "time_hm", "left")
            .select("time_hm", "live_km", "mean", "mean_m10", "mean_p10"))


def live_indicator(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Latest live slot (greatest 'HH:MM') against the published baseline at that slot."""
    live = live_profile(spark, root, as_of)
    latest = live.agg(F.max_by(F.struct("time_hm", "length_km"), "time_hm").alias("l")) \
        .where(F.col("l").isNotNull()).select("l.time_hm", "l.length_km")
    base = scan_baseline(spark, root).where(F.col("category") == "3-4-5").select("time_hm", "mean")
    out = latest.join(base, "time_hm", "left")
    return out.select("time_hm", "length_km", "mean",
                      F.when(F.col("mean") != 0, F.try_divide(F.col("length_km") - F.col("mean"),
                                                              F.col("mean"))).alias("rel_change"))



def live_vs_history_day(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Today's live 5-minute profile against the same weekday's profile rebuilt from history.

    The history curve is the three-step profile of category 3-4-5 over the
    5-minute base rows (nulls dropped) of every earlier date with the same day
    of week as ``as_of``.  One row per slot present in either curve.
    """
    today_us = tf.day_start_micros(as_of)
    week = dt.date.fromisoformat(as_of).weekday()
    base = segment_base(spark, root, 5)
    history = base.where((F.col("category") == "3-4-5") & F.col("length_km").isNotNull()
                         & (tf.weekday_number("bucket_us") == week) & (F.col("bucket_us") < today_us))
    hist = profile.three_step(history).select("time_hm", F.col("length_km").alias("hist_km"))
    live = live_profile(spark, root, as_of).select("time_hm", F.col("length_km").alias("live_km"))
    both = (live.select("time_hm", "live_km", F.lit(None).cast("double").alias("hist_km"))
            .unionByName(hist.select("time_hm", F.lit(None).cast("double").alias("live_km"), "hist_km"))
            .groupBy("time_hm").agg(F.max("live_km").alias("live_km"), F.max("hist_km").alias("hist_km")))
    return both.withColumn("rel_change", F.when(F.col("hist_km") != 0,
                                                F.try_divide(F.col("live_km") - F.col("hist_km"),
                                                             F.col("hist_km"))))

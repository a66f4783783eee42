"""Shared inputs of the named queries: the cleaned, deduplicated and bucketed jam base."""

from __future__ import annotations

from zlib import crc32

from pyspark.sql import DataFrame, SparkSession

from jamcurve.functions import timefn as tf
from jamcurve.jobs import base_load
from jamcurve.operators import base as base_ops
from jamcurve.operators import clean, profile
from jamcurve.session import work_root
from jamcurve.sources import tables
from jamcurve.streaming import live_store

# Default parameters of the dashboard queries (local dates).
DEFAULT_START = "2024-03-11"
DEFAULT_END = "2024-03-25"
# The live queries' "today".
DEFAULT_AS_OF = "2024-04-22"


def aliases(spark: SparkSession, root: str) -> DataFrame:
    """The alias file, broadcast-hinted when its size is checked to be small."""
    df = tables.read_table(spark, root, "street_aliases")
    return tables.bounded_broadcast(spark, root, "street_aliases", df)


def alias_streets(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw streets of the alias file, broadcast-hinted when checked small."""
    df = tables.read_table(spark, root, "street_aliases").select("street").distinct()
    return tables.bounded_broadcast(spark, root, "street_aliases", df)


def deduplicated(spark: SparkSession, root: str,
                 local_from_us: int | None = None, local_to_us: int | None = None) -> DataFrame:
    """Deduplicated clean rows (``ts_us`` local micros), optionally for a local time range."""
    jams = tables.read_jams(spark, root, local_from_us, local_to_us)
    return clean.dedup_observations(clean.map_streets(jams, aliases(spark, root)))


def segment_base(spark: SparkSession, root: str, minutes: int = 30,
                 local_from_us: int | None = None, local_to_us: int | None = None,
                 stored_base: str | None = None) -> DataFrame:
    """Base rows (internal form with ``bucket_us``) over the whole history or a time range.

    With ``stored_base`` (a 30-minute base written by the loader jobs) the rows
    are read from that table instead of being rebuilt from the jam history.
    """
    if stored_base is not None:
        if minutes != 30:
            raise ValueError("the stored base holds 30-minute buckets")
        return base_load.read_internal(spark, stored_base)
    return base_ops.segment_base(deduplicated(spark, root, local_from_us, local_to_us), minutes)


def period_segment_base(spark: SparkSession, root: str, start: str, end: str | None,
                        minutes: int = 30, stored_base: str | None = None) -> DataFrame:
    """Base rows whose bucket lies in [start 00:00, end 00:00] (``end`` None: on the day ``start``), nulls dropped.

    Only observations that can round into the period are read: local time
    within half a bucket of its ends.  Every row of a (local instant,
    geometry) group shares the instant, so this pre-filter leaves the
    deduplication and the per-bucket means unchanged.
    """
    lo, hi = profile.period_bounds(start, end)
    if stored_base is not None:
        if minutes != 30:
            raise ValueError("the stored base holds 30-minute buckets")
        return profile.in_period(base_load.read_internal(spark, stored_base, start, end or start), start, end)
    half = minutes * tf.MICROS_PER_MINUTE // 2
    base = segment_base(spark, root, minutes, lo - half, hi + half)
    return profile.in_period(base, start, end)


def live_sums_path(spark: SparkSession, root: str) -> str:
    """The application's store of five-minute live sums for a landing table, after taking in what landed since the last call."""
    path = f"{work_root(spark)}/live-{spark.sparkContext.applicationId}-{crc32(root.encode()):08x}"
    live_store.start_live_sums(spark, tables.table_path(root, "feed_docs"), alias_streets(spark, root), f"{path}/sums",
                               f"{path}/checkpoint").awaitTermination()
    return f"{path}/sums"

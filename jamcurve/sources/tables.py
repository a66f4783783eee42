"""Readers for the input tables, always with explicit schemas.

A table ``name`` lives at ``<root>/<name>.parquet``: either one Parquet file or
a folder of files, for the jam table typically partitioned ``year=/month=/day=``
by load date.  Date-scoped reads of the jam table read only the load partitions
that hold rows of these dates (see :mod:`jamcurve.sources.load_index`) and filter
on ``pub_utc_date`` (pushed to the Parquet reader as a row-group filter).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jamcurve import schemas
from jamcurve.functions import timefn as tf
from jamcurve.jobs import store
from jamcurve.sources import load_index

# Dimension tables above this many rows are joined without a broadcast.
BROADCAST_MAX_ROWS = 200_000

_dimension_rows: dict[str, int] = {}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table by name with its explicit schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def bounded_broadcast(spark: SparkSession, root: str, name: str, df: DataFrame,
                      max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast-hint a dimension only when its row count is known to be small.

    The count is taken once per table path and Spark application; a dimension
    that has grown past ``max_rows`` is left to the planner (sort-merge join).
    """
    key = f"{spark.sparkContext.applicationId}:{table_path(root, name)}"
    if key not in _dimension_rows:
        _dimension_rows[key] = read_table(spark, root, name).count()
    return F.broadcast(df) if _dimension_rows[key] <= max_rows else df


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast-hint a small derived table after counting it (one cheap action).

    For tables derived from a dimension (e.g. the grid cells of the zones),
    whose size depends on the derivation rather than on the file.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def utc_instant(utc_us: int) -> Column:
    """A foldable timestamp literal for a UTC instant in microseconds."""
    return F.timestamp_micros(F.lit(utc_us).cast("long"))


def read_jams(spark: SparkSession, root: str,
              local_from_us: int | None = None, local_to_us: int | None = None) -> DataFrame:
    """Jam observations, optionally limited to a local wall-time range.

    ``local_from_us`` / ``local_to_us`` are inclusive bounds in local
    microseconds (see :mod:`jamcurve.functions.timefn`).  A range with both
    ends reads as in :func:`read_jams_ranges`; an open one only skips row groups.
    """
    if local_from_us is not None and local_to_us is not None:
        return read_jams_ranges(spark, root, [(local_from_us, local_to_us)])
    jams = read_table(spark, root, "jams")
    if local_from_us is not None:
        jams = jams.where(F.col("pub_utc_date") >= utc_instant(tf.utc_micros_of_local(local_from_us)))
    if local_to_us is not None:
        jams = jams.where(F.col("pub_utc_date") <= utc_instant(tf.utc_micros_of_local(local_to_us)))
    return jams


def read_jams_ranges(spark: SparkSession, root: str, ranges: list[tuple[int, int]]) -> DataFrame:
    """Jam rows whose local time lies in any of the inclusive local-microsecond ``ranges``.

    The ranges are applied exactly on ``pub_utc_date``, which also skips row
    groups.  Of a table partitioned by load date only the partitions that hold
    rows of these days are read, however late these landed.  Overlapping or
    touching ranges are merged.
    """
    merged: list[list[int]] = []
    for lo, hi in sorted((tf.utc_micros_of_local(lo), tf.utc_micros_of_local(hi)) for lo, hi in ranges):
        if merged and lo <= merged[-1][1] + 1:
            merged[-1][1] = max(merged[-1][1], hi)
        else:
            merged.append([lo, hi])
    jams = read_table(spark, root, "jams")
    cond = F.lit(False)
    for lo, hi in merged:
        cond = cond | F.col("pub_utc_date").between(utc_instant(lo), utc_instant(hi))
    days = [day for lo, hi in merged for day in store.day_range(_utc_date(lo), _utc_date(hi))]
    loaded = load_index.load_dates_with(spark, table_path(root, "jams"), days) if days else []
    return jams.where(cond) if loaded is None else jams.where(F.make_date("year", "month", "day").isin(*loaded) & cond)


def _utc_date(utc_us: int) -> dt.date:
    return dt.date(1970, 1, 1) + dt.timedelta(days=utc_us // tf.MICROS_PER_DAY)


def local_day_range(start: str, end: str) -> tuple[int, int]:
    """Inclusive local-microsecond bounds of whole days ``start`` .. ``end``."""
    return tf.day_start_micros(start), tf.day_start_micros(end) + tf.MICROS_PER_DAY - 1

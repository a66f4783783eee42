"""Nightly rollover: the recorded feed joins the history, and what is derived from it follows.

A store holds, below one folder, the feed's rows (``jams``), the ids of the
documents they came from (``documents``), the bases of both bucket widths
(``base30``, ``base5``) and the baseline curves (``curves``).  The jam table
itself is only read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamcurve import schemas
from jamcurve.functions import timefn as tf
from jamcurve.jobs import base_load, store
from jamcurve.jobs.feed_append import append_feed
from jamcurve.operators import profile
from jamcurve.operators.live import feed_jam_rows
from jamcurve.session import fresh_dir
from jamcurve.sources import tables

WIDTHS = (30, 5)


def whole_history(spark: SparkSession, root: str, path: str, ranges: list[tuple[int, int]]) -> DataFrame:
    """Rows of the jam table in the given local-microsecond ranges, and the stored feed rows of their days."""
    days = {day for lo, hi in ranges for day in store.day_range(*(dt.date(1970, 1, 1) + dt.timedelta(microseconds=tf.utc_micros_of_local(us)) for us in (lo, hi)))}
    fed = store.read_or_empty(spark, f"{path}/jams", schemas.JAMS).where(F.make_date("year", "month", "day").isin(*days))
    return tables.read_jams_ranges(spark, root, ranges).unionByName(fed)


def refresh(spark: SparkSession, root: str, aliases: DataFrame, path: str, rows: DataFrame) -> None:
    """Rebuild the bucket dates that ``rows`` touch in both bases, then release new curves.

    The observations are reduced to one each once, for both bases.
    """
    dates = {minutes: base_load.touched_dates(rows, minutes) for minutes in WIDTHS}
    if any(dates.values()):
        found = base_load.observations(lambda ranges: whole_history(spark, root, path, ranges), aliases, sorted(set().union(*dates.values())))
        kept = fresh_dir(spark, "observations")
        found.drop("line_no").write.option("compression", "zstd").parquet(kept)
        for minutes in WIDTHS:
            if dates[minutes]:
                base_load.store_dates(spark.read.schema(found.drop("line_no").schema).parquet(kept), f"{path}/base{minutes}", dates[minutes], minutes)
    store.write_version(profile.baseline_curves(base_load.read_internal(spark, f"{path}/base5")), f"{path}/curves")


def roll_over(spark: SparkSession, root: str, aliases: DataFrame, docs: DataFrame, path: str) -> None:
    """Take the documents that landed since the last run into the store.

    Documents count as done last.  So a run after a stop takes the same ones
    again, finds their stored rows and only repeats what may be missing.
    """
    append_feed(spark, docs, feed_jam_rows, f"{path}/jams", f"{path}/documents", lambda rows: refresh(spark, root, aliases, path, rows))


def read_curves(spark: SparkSession, path: str) -> DataFrame:
    """The curves released last."""
    return spark.read.schema("category string, time_hm string, mean double, mean_m10 double, mean_p10 double").parquet(
        store.latest_version_path(spark, f"{path}/curves"))

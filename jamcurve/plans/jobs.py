"""Stored-table jobs run end to end: base load, incremental base refresh, observed upsert.

Each writes into a fresh folder below the shared work root and returns the
stored table as it stands after the job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jamcurve.jobs import base_load, observed, rollover
from jamcurve.plans.common import DEFAULT_END, DEFAULT_START, aliases
from jamcurve.plans.profiles import base_30min
from jamcurve.session import fresh_dir
from jamcurve.sources import load_index, tables


def historical_base_load(spark: SparkSession, root: str, start: str = DEFAULT_START,
                         end: str = DEFAULT_END) -> DataFrame:
    """Load the 30-minute base of local dates start..end and return the stored rows."""
    path = fresh_dir(spark, "base30")
    return base_load.load_base_range(spark, root, aliases(spark, root), path, start, end)


def load_dates(spark: SparkSession, root: str) -> list[dt.date]:
    """Load partitions present in the jam table (one small row per day).

    A ``year=/month=/day=`` layout is answered from one directory listing;
    otherwise the three partition columns are scanned.
    """
    if listed := load_index.load_partitions(spark, tables.table_path(root, "jams")):
        return sorted(listed)
    jams = tables.read_table(spark, root, "jams")
    rows = jams.select(F.make_date("year", "month", "day").alias("d")).distinct().collect()
    return sorted(r["d"] for r in rows)


def base_incremental_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Keep the stored base equal to the base over all loaded partitions, refreshing by arrival.

    The load partitions arrive in two groups, the later half first; each
    refresh rebuilds only the bucket dates its partitions touch.
    """
    path = fresh_dir(spark, "base30-incremental")
    dims = aliases(spark, root)
    dates = load_dates(spark, root)
    half = len(dates) // 2
    for group in (dates[half:], dates[:half]):
        if group:
            base_load.refresh_base(spark, root, dims, path, group)
    return base_load.read_base(spark, path)


def history_rollover(spark: SparkSession, root: str) -> DataFrame:
    """Add the recorded feed to the history and release new baseline curves; return them beside the old means."""
    path, dims = fresh_dir(spark, "rollover"), aliases(spark, root)
    rollover.refresh(spark, root, dims, path, tables.read_table(spark, root, "jams"))
    old = rollover.read_curves(spark, path).select("category", "time_hm", F.col("mean").alias("old_mean"))
    rollover.roll_over(spark, root, dims, tables.read_table(spark, root, "feed_docs"), path)
    return rollover.read_curves(spark, path).join(old, ["category", "time_hm"], "left")


def observed_curve_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge the slowness report's revisions into the stored current table.

    The newest revision of every pair arrives first, then all revisions
    (older ones late, newest ones again): the stored value must not move back.
    """
    path = fresh_dir(spark, "observed-current")
    revisions = tables.read_table(spark, root, "observed_slowness")
    newest_first = revisions.withColumn(
        "rank", F.row_number().over(Window.partitionBy("obs_date", "slot").orderBy(F.col("published_at").desc())))
    observed.upsert_observed(spark, path, newest_first.where(F.col("rank") == 1).drop("rank"))
    observed.upsert_observed(spark, path, revisions)
    return observed.read_current(spark, path)


def scan_base(spark: SparkSession, root: str) -> DataFrame:
    """Export the 30-minute base as CSV (lengths in metres) and read it back as base rows."""
    path = fresh_dir(spark, "base30-csv")
    base_load.export_base_csv(base_30min(spark, root), path)
    return base_load.read_base_csv(spark, path)
